"""Queries that store, rewrite, describe and profile the trip table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField

from meterline import schema
from meterline.analytics import profiling
from meterline.analytics.zones import BOTH_ENDS
from meterline.functions.trips import finite_or_null
from meterline.ingest import feed, years
from meterline.operators.clustering import get_file_count
from meterline.plans.sql_terms import parse_number_sql
from meterline.sources import files, tables, views
from meterline.sources.dataset import load, load_trips, table_path
from meterline.workspace import scratch_folder, get_checkpoint_root

_ROWS_PER_LARGE_FILE = 5_000_000


def _write_scratch_table(rows: DataFrame) -> str:
    path = f"{scratch_folder(rows.sparkSession, 'table')}/trips"
    tables.write_table(rows, path)
    return path


def replace_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the raw feed with curated trips and count non-null values per column.

    An overwrite may change the schema; the result confirms that no old rows or columns remain.
    """
    path = _write_scratch_table(load(spark, data_dir, "raw_trips"))
    tables.write_table(load_trips(spark, data_dir), path)
    return profiling.count_non_null_values(tables.read_table(spark, path))


REPLACE_TRIP_TABLE_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {position} AS column_position,
               count(*) AS row_count, count({column}) AS value_count FROM curated_trips"""
    for position, column in enumerate(schema.TRIP_COLUMNS, start=1)
)


def cluster_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a fragmented trip table to a quarter of its files and return each file's time range.

    The ranges don't overlap, which enables file skipping for filters on pickup time.
    """
    trips = load_trips(spark, data_dir)
    file_count = 2 * max(4, get_file_count(trips.count(), _ROWS_PER_LARGE_FILE))
    fragmented_path = _write_scratch_table(trips.repartition(4 * file_count))
    compacted_path = f"{fragmented_path}-compacted"
    feed.compact_table(
        spark, fragmented_path, compacted_path, max_files=file_count, split_ties=False
    )
    compacted_trips = tables.read_table(spark, compacted_path, schema.TRIPS)
    return profiling.compute_file_ranges(
        compacted_trips, {("first_pickup", "last_pickup"): "pickup_datetime"}
    )


def cluster_trips_by_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips by both pickup and dropoff zone and return each file's zone id ranges.

    A filter on either zone column can then skip most files.
    """
    file_count = max(
        64, get_file_count(load_trips(spark, data_dir).count(), _ROWS_PER_LARGE_FILE)
    )
    source_path = table_path(data_dir, "curated_trips")
    target_path = f"{scratch_folder(spark, 'zones')}/trips"
    feed.compact_table(
        spark, source_path, target_path, by=schema.ROUTE_COLUMNS, max_files=file_count
    )
    range_cols = {
        (f"min_{end}_id", f"max_{end}_id"): finite_or_null(f"{end}_location_id")
        for end in BOTH_ENDS
    }
    return profiling.compute_file_ranges(
        tables.read_table(spark, target_path, schema.TRIPS), range_cols
    )


def trip_table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the trips and return its file count, size, modification time and row count.

    The result includes the table's path, so unlike a scratch table it is kept after the run ends.
    """
    trips = load_trips(spark, data_dir)
    path = f"{files.create_unique_folder(spark, get_checkpoint_root(spark), 'meterline-table')}/trips"
    tables.write_table(trips, path, rows_per_file=trips.count() // 4 + 1)
    return tables.table_detail(spark, path)


def read_year_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one trip table per year and return the union of 2019 to 2021.

    Years without a table are skipped, so a report can request them before the data arrives.
    """
    table_root = scratch_folder(spark, "years")
    years.write_yearly_tables(load_trips(spark, data_dir), table_root)
    return years.read_yearly_tables(spark, table_root, (2019, 2020, 2021))


READ_YEAR_TABLES_SQL = """
SELECT year(pickup_datetime)::INTEGER AS table_year, * FROM curated_trips
WHERE year(pickup_datetime) IN (2019, 2020, 2021)
"""

_PICKUPS_BY_BOROUGH = """
SELECT borough, sum(trips) AS trip_count, min(first) AS first_pickup, max(last) AS last_pickup
FROM (
    SELECT pickup_location_id, count(*) AS trips,
           min(pickup_datetime) AS first, max(pickup_datetime) AS last
    FROM {trips}
    GROUP BY pickup_location_id
)
LEFT JOIN taxi_zones ON locationid = pickup_location_id
GROUP BY borough
"""


def sql_over_stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per borough by running SQL against a table path and a view.

    This shows how to query a stored table that is not registered in a catalog.
    """
    return views.run_sql(
        spark,
        _PICKUPS_BY_BOROUGH,
        tables={"trips": _write_scratch_table(load_trips(spark, data_dir))},
        views={"taxi_zones": load(spark, data_dir, "zone_lookup")},
    )


SQL_OVER_STORED_TRIPS_SQL = """
SELECT borough, count(*) AS trip_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM curated_trips LEFT JOIN zone_lookup ON locationid = pickup_location_id
GROUP BY borough
"""


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per partition of the loaded trips to detect skew from uneven file sizes."""
    return profiling.count_rows_per_partition(load_trips(spark, data_dir))


def describe_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics for each of the 16 trip columns.

    Min/max values and non-null counts are a useful first check for data quality issues.
    """
    return profiling.describe_columns(load_trips(spark, data_dir))


def _column_summary_sql(column: StructField) -> str:
    name = column.name
    is_numeric = isinstance(column.dataType, NumericType)
    numeric_expr = f"{name}::DOUBLE" if is_numeric else "NULL::DOUBLE"
    if column.dataType == StringType():
        amount_expr = parse_number_sql(name)
        text_expr = name
    else:
        amount_expr = numeric_expr
        text_expr = (
            "NULL::VARCHAR" if is_numeric else f"strftime({name}, '%Y-%m-%d %H:%M:%S')"
        )
    return f"""
    SELECT '{name}' AS column_name, count({name}) AS value_count, avg(amount) AS mean,
           IF(count(amount) > 1 AND NOT bool_and(isfinite(amount)), 'NaN'::DOUBLE,
              stddev_samp(amount) FILTER (isfinite(amount))) AS stddev,
           min({numeric_expr}) AS min_number, max({numeric_expr}) AS max_number,
           min({text_expr}) AS min_text, max({text_expr}) AS max_text
    FROM (SELECT *, {amount_expr} AS amount FROM curated_trips)"""


DESCRIBE_TRIP_COLUMNS_SQL = " UNION ALL ".join(map(_column_summary_sql, schema.TRIPS))
