"""Queries on the raw trip feed."""

from pyspark.sql import DataFrame, SparkSession

from meterline import schema
from meterline.ingest import feed, years
from meterline.plans.sql_terms import parse_number_sql
from meterline.sources import views
from meterline.sources.dataset import load, table_path
from meterline.sources.tables import read_table
from meterline.workspace import scratch_folder


def preview_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten raw feed rows through the SQL view ``trip_feed``.

    A quick smoke test that the source is reachable and has the expected columns.
    """
    views.register_parquet_view(spark, table_path(data_dir, "raw_trips"), "trip_feed")
    return views.preview(spark, "trip_feed")


def normalize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize feed rows from all years to the curated schema.

    Nothing is filtered, so the result can be reconciled with the feed row for row.
    """
    return feed.normalize(read_table(spark, table_path(data_dir, "raw_trips")))


NORMALIZE_TRIPS_SQL = f"""
SELECT vendorid AS vendor_id,
       date_trunc('second', tpeppickupdatetime) AS pickup_datetime,
       date_trunc('second', tpepdropoffdatetime) AS dropoff_datetime,
       storeandfwdflag AS store_and_fwd_flag,
       ratecodeid AS rate_code_id,
       {parse_number_sql("pulocationid")} AS pickup_location_id,
       {parse_number_sql("dolocationid")} AS dropoff_location_id,
       passengercount AS passenger_count,
       tripdistance AS trip_distance,
       fareamount AS fare_amount,
       {parse_number_sql("improvementsurcharge")} AS extra,
       mtatax AS mta_tax,
       tipamount AS tip_amount,
       tollsamount AS tolls_amount,
       totalamount AS total_amount,
       paymenttype AS payment_type
FROM raw_trips
"""


def feed_conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and type conversion failures in the feed, by year and column.

    A jump from one year to the next usually means that a supplier changed its format.
    """
    return feed.count_conversion_failures(load(spark, data_dir, "raw_trips"))


def _column_losses_sql(name: str, source_col: str) -> str:
    needs_parsing = schema.FEED[source_col].dataType != schema.TRIPS[name].dataType
    return f"""
    SELECT year(tpeppickupdatetime)::INTEGER AS year, '{name}' AS column_name,
           count(*) AS row_count, count(*) - count(text) AS missing,
           count(text) - count({parse_number_sql("text") if needs_parsing else "text"}) AS unreadable
    FROM (SELECT *, nullif(trim({source_col}::VARCHAR, ' '), '') AS text FROM raw_trips)
    GROUP BY ALL"""


FEED_CONVERSION_LOSSES_SQL = " UNION ALL ".join(
    _column_losses_sql(name, source_col)
    for name, source_col in schema.FEED_NAMES.items()
)


def filter_pickup_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the standard ingest and return the rows it would write."""
    return feed.curate_trips(load(spark, data_dir, "raw_trips"))


FILTER_PICKUP_RANGE_SQL = f"""
SELECT * FROM ({NORMALIZE_TRIPS_SQL})
WHERE pickup_datetime >= '2018-01-01' AND pickup_datetime < '2019-12-31'
"""


def ingest_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard ingest for 2018 and 2019 and return the written table.

    The table is clustered by pickup time, so downstream time-range filters skip most files.
    """
    output_path = f"{scratch_folder(spark, 'ingest')}/trips"
    feed.ingest_feed(spark, table_path(data_dir, "raw_trips"), output_path)
    return read_table(spark, output_path, schema.TRIPS)


INGEST_TRIP_FEED_SQL = FILTER_PICKUP_RANGE_SQL


def build_year_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly tables for 2012 to 2022 from the feed and return their control totals.

    Separate tables let a team work on one year, or rebuild it, without touching the others.
    """
    output_dir = scratch_folder(spark, "years")
    years.rebuild_yearly_tables(
        spark, table_path(data_dir, "raw_trips"), output_dir, years.PUBLISHED_YEARS
    )
    return years.compute_yearly_totals(
        years.read_yearly_tables(spark, output_dir, years.PUBLISHED_YEARS)
    )


BUILD_YEAR_TABLES_SQL = f"""
SELECT year(pickup_datetime)::INTEGER AS year,
       count(*) AS trip_count,
       min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup,
       count(pickup_location_id) FILTER (dropoff_location_id IS NOT NULL) AS zoned_trips,
       sum(extra) AS extra_sum,
       sum(total_amount) AS total_sum
FROM ({NORMALIZE_TRIPS_SQL})
WHERE year(pickup_datetime) BETWEEN 2012 AND 2022
GROUP BY ALL
"""
