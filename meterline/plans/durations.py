"""Queries on trip durations."""

from pyspark.sql import DataFrame, SparkSession

from meterline.analytics import durations
from meterline.plans.sql_terms import (
    HAS_KNOWN_ZONES,
    DURATION_SECONDS,
    day_number,
    hour_sql,
)
from meterline.sources.dataset import load_trips


def duration_by_pickup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average trip duration in seconds by pickup hour, to show when traffic is slow."""
    return durations.avg_duration_by_hour(load_trips(spark, data_dir), "pickup")


DURATION_BY_PICKUP_HOUR_SQL = f"""
SELECT {hour_sql("pickup_datetime")} AS pickup_hour, avg({DURATION_SECONDS}) AS trip_duration
FROM curated_trips GROUP BY ALL ORDER BY pickup_hour
"""


def duration_by_dropoff_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average trip duration in seconds by dropoff hour."""
    return durations.avg_duration_by_hour(load_trips(spark, data_dir), "dropoff")


DURATION_BY_DROPOFF_HOUR_SQL = f"""
SELECT {hour_sql("dropoff_datetime")} AS dropoff_hour, avg({DURATION_SECONDS}) AS trip_duration
FROM curated_trips GROUP BY ALL ORDER BY dropoff_hour NULLS FIRST
"""


def duration_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average trip duration in seconds by day of week, from Sunday to Saturday."""
    return durations.duration_by_weekday(load_trips(spark, data_dir))


DURATION_BY_WEEKDAY_SQL = f"""
SELECT dayname(pickup_datetime) AS weekday, {day_number("pickup_datetime")} AS day_number,
       avg({DURATION_SECONDS}) AS trip_duration
FROM curated_trips GROUP BY ALL ORDER BY day_number
"""


def duration_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average trip duration in seconds for each passenger count up to 14."""
    return durations.duration_by_passenger_count(load_trips(spark, data_dir))


DURATION_BY_PASSENGER_COUNT_SQL = f"""
SELECT passenger_count, avg({DURATION_SECONDS}) AS trip_duration
FROM curated_trips WHERE passenger_count < 15 GROUP BY ALL ORDER BY passenger_count
"""


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th percentile of trip duration for each route.

    Outliers, such as meters left running for days, skew the mean. Percentiles give passengers a
    more reliable estimate.
    """
    return durations.compute_route_duration_percentiles(load_trips(spark, data_dir))


ROUTE_DURATION_PERCENTILES_SQL = f"""
SELECT pickup_location_id, dropoff_location_id, count(*) AS trip_count,
       quantile_cont({DURATION_SECONDS}, 0.5) AS median_seconds,
       quantile_cont({DURATION_SECONDS}, 0.9) AS p90_seconds
FROM curated_trips WHERE {HAS_KNOWN_ZONES} AND {DURATION_SECONDS} > 0 GROUP BY ALL
"""
