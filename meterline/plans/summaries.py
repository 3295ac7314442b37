"""Approximate and sampling queries. Their tests check error bounds rather than exact rows."""

from pyspark.sql import DataFrame, SparkSession

from meterline.analytics import summaries
from meterline.plans.sql_terms import HAS_KNOWN_ZONES, hour_sql
from meterline.sources.dataset import load_trips
from meterline.sources.tables import read_table, write_table
from meterline.workspace import scratch_folder


def approx_monthly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly 50th, 90th and 99th percentiles of duration, distance and total.

    Unlike a mean, percentiles distinguish typical trips from outliers.
    """
    return summaries.estimate_monthly_quantiles(load_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall from stored daily sketches.

    Distinct counts are not additive, but sketches can be merged, so a new period needs no rescan.
    """
    path = f"{scratch_folder(spark, 'sketches')}/daily_routes"
    sketches = summaries.build_daily_route_sketches(load_trips(spark, data_dir))
    write_table(sketches, path)
    return summaries.estimate_distinct_routes(read_table(spark, path, sketches.schema))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (route, hour of day) pairs that account for at least 0.1% of all trips.

    These heavy hitters are candidates for a shuttle or a shared ride.
    """
    return summaries.find_frequent_route_hours(load_trips(spark, data_dir))


APPROX_HEAVY_ROUTES_SQL = f"""
SELECT *, sum(estimated_trips) OVER ()::BIGINT AS all_trips
FROM (
    SELECT pickup_location_id, dropoff_location_id, {hour_sql("pickup_datetime")} AS pickup_hour,
           count(*) AS estimated_trips
    FROM curated_trips WHERE {HAS_KNOWN_ZONES} GROUP BY ALL
)
QUALIFY 1000 * estimated_trips >= all_trips
"""


def sample_trips_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of 100 trips per pickup zone, with sampling weights.

    A simple random sample of this size would be mostly city centre and miss low-volume zones.
    """
    return summaries.sample_by_zone(load_trips(spark, data_dir))
