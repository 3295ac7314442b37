"""Stage and read the publisher's monthly files, which usually store all trip fields as strings."""

import logging
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterline import schema
from meterline.ingest.layouts import LAYOUTS, Layouts, read_trip_files
from meterline.operators.conform import conform_to_schema
from meterline.sources import files
from meterline.sources.tables import write_tables_by_key
from meterline.workspace import snapshot

log = logging.getLogger(__name__)

ALL_MONTHS = range(1, 13)
FILE_PREFIX = "trips_"


def has_valid_file_month() -> Column:
    """Check whether ``file_month`` matches the ``YYYY-MM`` format."""
    return expr(r"file_month RLIKE r'\A\d{4}-\d\d\z'")


def with_curated_types(
    df: DataFrame, keep: Sequence[str] = schema.DELIVERY_COLUMNS
) -> DataFrame:
    """Return the ``keep`` columns and the 16 curated columns. Unparseable values become null."""
    return conform_to_schema(df, schema.TRIPS, schema.MONTHLY_NAMES, keep=keep)


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return ``file_month`` and ``delivered_at`` for each month's latest delivery."""
    return deliveries.groupBy("file_month").agg(
        expr("max(delivered_at) AS delivered_at")
    )


def stage_monthly_files(
    deliveries: DataFrame, folder: str, prefix: str = FILE_PREFIX
) -> None:
    """Write each month's latest delivery to ``{folder}/{prefix}{YYYY}-{MM}.parquet``."""
    latest = snapshot(get_latest_deliveries(deliveries).filter(has_valid_file_month()))
    trips = deliveries.join(
        latest.as_lookup(), list(schema.DELIVERY_COLUMNS), "left_semi"
    )
    write_tables_by_key(
        trips.select("file_month", *schema.MONTHLY_FIELDS),
        "file_month",
        folder,
        lambda month: f"{prefix}{month}.parquet",
    )


def read_monthly_files(
    spark: SparkSession,
    folder: str,
    years: Iterable[int],
    months: Iterable[int] = ALL_MONTHS,
    prefix: str = FILE_PREFIX,
    layouts: Layouts = LAYOUTS,
) -> DataFrame:
    """Read a period's monthly files into one DataFrame of ``file_month`` and the curated columns.

    Only the requested files are opened. Each may be a single file or a directory of part files,
    with typed or string columns, in any of the ``layouts``. A missing column raises an error.
    Unpublished months are logged and skipped.
    """
    file_names = {
        f"{prefix}{year:04d}-{month:02d}.parquet"
        for year, month in product(years, months)
    }
    published = {name for name in file_names if files.exists(spark, f"{folder}/{name}")}
    if missing := sorted(file_names - published):
        log.warning("Missing from %s: %s", folder, ", ".join(missing))
    paths = [f"{folder}/{name}" for name in sorted(published)]
    month_sql = r"regexp_extract(file_path, r'(\d{4}-\d\d)\.parquet(?:/[^/]*)?\z')"
    trips = read_trip_files(spark, paths, layouts)
    return trips.selectExpr(f"{month_sql} AS file_month", *schema.TRIP_COLUMNS)
