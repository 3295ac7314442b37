"""Read and write one curated table per pickup year, at ``{root}/{YYYY}``."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterline import schema
from meterline.ingest.feed import curate_trips
from meterline.sources import files
from meterline.sources.tables import (
    read_paths,
    read_table,
    require_disjoint_paths,
    write_tables_by_key,
    write_table,
)

log = logging.getLogger(__name__)

PUBLISHED_YEARS = range(2012, 2023)


def write_yearly_tables(trips: DataFrame, root: str) -> set[int]:
    """Write trips to one table per pickup year and return the years written."""
    trips_with_year = trips.selectExpr("*", "year(pickup_datetime) AS year").filter(
        "year IS NOT NULL"
    )
    return {
        int(year)
        for year in write_tables_by_key(
            trips_with_year, "year", root, lambda year: year.zfill(4)
        )
    }


def rebuild_yearly_tables(
    spark: SparkSession, source: str, root: str, years: Iterable[int] = PUBLISHED_YEARS
) -> None:
    """Rebuild the tables for ``years`` in one pass over the raw feed, leaving others unchanged.

    If a year has no trips, no table is created for it and any existing table is truncated.
    """
    requested_years = set(years)
    if not requested_years:
        raise ValueError("Name at least one year to build")
    require_disjoint_paths(spark, source, root)
    start = f"{min(requested_years):04d}-01-01"
    end = f"{max(requested_years) + 1:04d}-01-01"
    trips = curate_trips(read_table(spark, source), start, end)
    written_years = write_yearly_tables(
        trips.filter(F.year("pickup_datetime").isin(requested_years)), root
    )
    for stale_path in _find_existing_tables(
        spark, root, requested_years - written_years
    ).values():
        write_table(trips.limit(0), stale_path)


def _find_existing_tables(
    spark: SparkSession, root: str, years: set[int]
) -> dict[int, str]:
    paths = {year: f"{root}/{year:04d}" for year in sorted(years)}
    return {year: path for year, path in paths.items() if files.exists(spark, path)}


def read_yearly_tables(
    spark: SparkSession, root: str, years: Iterable[int]
) -> DataFrame:
    """Read the tables for ``years`` into one DataFrame, without listing files for other years.

    The first column, ``table_year``, comes from the directory name, so it can be used to detect
    rows stored under the wrong year.
    """
    requested_years = set(years)
    paths_by_year = _find_existing_tables(spark, root, requested_years)
    if missing_years := sorted(requested_years - paths_by_year.keys()):
        log.info("No table under %s for the years %s", root, missing_years)
    trips = read_paths(spark, list(paths_by_year.values()), schema.TRIPS)
    parent_dir_sql = "element_at(split(_metadata.file_path, '/'), -2)"
    return trips.selectExpr(f"int({parent_dir_sql}) AS table_year", "*")


def compute_yearly_totals(yearly_trips: DataFrame) -> DataFrame:
    """Compute per-table control totals from :func:`read_yearly_tables` for feed reconciliation."""
    return yearly_trips.groupBy(expr("table_year AS year")).agg(
        expr("count(*) AS trip_count"),
        expr("min(pickup_datetime) AS first_pickup"),
        expr("max(pickup_datetime) AS last_pickup"),
        expr("count(pickup_location_id, dropoff_location_id) AS zoned_trips"),
        expr("sum(extra) AS extra_sum"),
        expr("sum(total_amount) AS total_sum"),
    )
