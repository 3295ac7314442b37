"""Ingest the raw trip feed into the curated table."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import StringType, TimestampType

from meterline import schema
from meterline.functions.text import parse_iso_time
from meterline.functions.trips import in_period
from meterline.operators.clustering import cluster_by_range, get_clustered_file_count
from meterline.operators.conform import conform_to_schema, find_columns
from meterline.sources.tables import (
    read_table,
    require_disjoint_paths,
    table_detail,
    write_table,
)

log = logging.getLogger(__name__)

# Default date range of the curated table. The end is exclusive, so 31 December 2019 is omitted.
PERIOD_START = "2018-01-01"
PERIOD_END = "2019-12-31"


def normalize(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map a batch or stream of feed rows to the 16 curated columns, keeping every row."""
    return conform_to_schema(
        feed, schema.TRIPS, schema.FEED_NAMES, keep=keep, time_parser=parse_iso_time
    )


def filter_by_pickup_time(trips: DataFrame, start: str, end: str) -> DataFrame:
    """Return trips picked up between ``start`` (inclusive) and ``end`` (exclusive)."""
    return trips.filter(in_period("pickup_datetime", start, end))


def curate_trips(
    feed: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Return the curated trips for a period. The bounds must be dates or whole seconds."""
    (pickup_field,) = find_columns(
        feed, [schema.FEED_NAMES["pickup_datetime"]]
    ).values()
    if pickup_field.dataType == TimestampType():
        # Filter on the source column, since the truncated timestamp prevents predicate pushdown.
        return normalize(feed.filter(in_period(pickup_field.name, start, end)))
    return filter_by_pickup_time(normalize(feed), start, end)


def count_conversion_failures(feed: DataFrame) -> DataFrame:
    """Count ``missing`` and ``unreadable`` values per pickup year and curated column.

    :func:`normalize` silently converts unparseable strings to null. These counts show how much is
    lost, and when a supplier changed its format. Blank strings count as missing.
    """
    fields = find_columns(feed, schema.FEED_NAMES.values())

    def is_present_sql(source: str) -> str:
        is_string = fields[source].dataType == StringType()
        return (
            f"(trim({source}) <> '') IS TRUE" if is_string else f"{source} IS NOT NULL"
        )

    presence_flags = [
        expr(is_present_sql(source)).alias(name)
        for name, source in schema.FEED_NAMES.items()
    ]
    counts_sql = ", ".join(
        f"""struct('{name}' AS column_name, count(*) AS row_count,
                   count_if(NOT given.{name}) AS missing,
                   count_if(given.{name} AND {name} IS NULL) AS unreadable)"""
        for name in schema.TRIP_COLUMNS
    )
    return (
        normalize(feed.withColumn("given", struct(*presence_flags)), keep=["given"])
        .groupBy(expr("year(pickup_datetime) AS year"))
        .agg(expr(f"array({counts_sql}) AS tallies"))
        .selectExpr("year", "inline(tallies)")
    )


def prune_files_to_period(
    feed: DataFrame, start: str, end: str
) -> tuple[DataFrame, int]:
    """Return a period's curated trips and their count, skipping files with no matching rows.

    Spark cannot prune files on string or timezone-naive timestamps, so the pickup column is
    scanned first to find the files that need a full read.
    """
    trips = curate_trips(feed, start, end)
    file_hash_sql = "xxhash64(_metadata.file_path)"
    counts_by_file = dict(trips.groupBy(expr(file_hash_sql)).count().collect())
    matching_hashes = ", ".join(
        ["NULL", *(f"{file_hash}L" for file_hash in counts_by_file)]
    )
    return trips.filter(f"{file_hash_sql} IN ({matching_hashes})"), sum(
        counts_by_file.values()
    )


def ingest_feed(
    spark: SparkSession,
    source: str,
    target: str,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
    options: Mapping[str, str] | None = None,
    rows_per_file: int | None = None,
) -> Row:
    """Overwrite ``target`` with the feed's trips for a period and return the table details.

    Rows are written once, already compacted and clustered by pickup time. The file count comes
    from :func:`~meterline.operators.clustering.get_clustered_file_count`. The result contains the
    table's format, location, file count, size in bytes and row count.
    """
    feed = read_table(spark, source, options=options)
    require_disjoint_paths(spark, source, target)
    trips, row_count = prune_files_to_period(feed, start, end)
    num_files = get_clustered_file_count(spark, row_count, rows_per_file)
    write_table(
        cluster_by_range(trips, ["pickup_datetime"], num_files, row_count), target
    )
    (detail,) = table_detail(spark, target).collect()
    log.info("Ingested the trips from %s up to %s: %s", start, end, detail.asDict())
    return detail


def compact_table(
    spark: SparkSession,
    source: str,
    target: str,
    by: str | Sequence[str] = "pickup_datetime",
    rows_per_file: int | None = None,
    max_files: int | None = None,
    split_ties: bool = True,
) -> None:
    """Compact a table's small files into larger ones, range-partitioned and sorted on ``by``.

    The file count comes from :func:`~meterline.operators.clustering.get_clustered_file_count`,
    unless ``max_files`` overrides it. See :func:`~meterline.operators.clustering.cluster_by_range`
    for multi-column clustering and ``split_ties``. The source is not modified.
    """
    require_disjoint_paths(spark, source, target)
    df = read_table(spark, source)
    row_count = df.count()
    cluster_cols = [by] if isinstance(by, str) else by
    num_files = max_files or get_clustered_file_count(spark, row_count, rows_per_file)
    write_table(
        cluster_by_range(df, cluster_cols, num_files, row_count, split_ties), target
    )
