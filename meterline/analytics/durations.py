"""Trip duration statistics. Averages use raw durations, including negative and multi-day values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from meterline.functions.trips import duration_seconds, has_known_route, weekday_name
from meterline.operators.quantiles import exact_percentiles
from meterline.schema import ROUTE_COLUMNS

# Passenger counts at or above this limit are treated as data entry errors.
PASSENGER_COUNT_LIMIT = 15


def _avg_duration_by(trips: DataFrame, group_expr: str) -> DataFrame:
    return trips.groupBy(expr(group_expr)).agg(
        avg(duration_seconds()).alias("trip_duration")
    )


def avg_duration_by_hour(trips: DataFrame, trip_end: str) -> DataFrame:
    """Return the average duration in seconds by ``pickup`` or ``dropoff`` hour."""
    return _avg_duration_by(
        trips, f"hour({trip_end}_datetime) AS {trip_end}_hour"
    ).orderBy(f"{trip_end}_hour")


def duration_by_weekday(trips: DataFrame) -> DataFrame:
    """Return the average duration in seconds by weekday, from Sunday (1) to Saturday (7)."""
    return (
        _avg_duration_by(trips, "dayofweek(pickup_datetime) AS day_number")
        .select(weekday_name("day_number").alias("weekday"), "*")
        .orderBy("day_number")
    )


def duration_by_passenger_count(
    trips: DataFrame, upper_bound: int = PASSENGER_COUNT_LIMIT
) -> DataFrame:
    """Return the average duration in seconds for each passenger count below ``upper_bound``."""
    valid_trips = trips.filter(f"passenger_count < {upper_bound:d}")
    return _avg_duration_by(valid_trips, "passenger_count").orderBy("passenger_count")


def get_route_durations(trips: DataFrame) -> DataFrame:
    """Return the route and ``seconds`` of each trip with known zones and a positive duration."""
    durations = trips.filter(has_known_route()).select(
        *ROUTE_COLUMNS, duration_seconds().alias("seconds")
    )
    return durations.filter("seconds > 0")


def compute_route_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile duration for each route."""
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    route_stats = exact_percentiles(
        get_route_durations(trips), ROUTE_COLUMNS, "seconds", percentiles
    )
    return route_stats.withColumnRenamed("count", "trip_count")
