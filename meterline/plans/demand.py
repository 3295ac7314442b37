"""Queries on trip counts over time."""

from pyspark.sql import DataFrame, SparkSession

from meterline.analytics import demand, timeline
from meterline.plans.sql_terms import PICKUP_DATE, day_number, hour_sql
from meterline.sources.dataset import load, load_trips


def total_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all trip records, as a control total for reconciling other counts."""
    return demand.total_trips(load_trips(spark, data_dir))


TOTAL_TRIPS_SQL = "SELECT count(*) AS trip_count FROM curated_trips"


def trips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup date, omitting dates with no trips."""
    return demand.trips_by_date(load_trips(spark, data_dir))


TRIPS_BY_DATE_SQL = f"""
SELECT count(*) AS trip_count, {PICKUP_DATE} AS date FROM curated_trips GROUP BY ALL ORDER BY date
"""


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by day of week, from Sunday to Saturday."""
    return demand.trips_by_weekday(load_trips(spark, data_dir))


TRIPS_BY_WEEKDAY_SQL = f"""
SELECT dayname(pickup_datetime) AS day, {day_number("pickup_datetime")} AS day_number,
       count(*) AS trip_count
FROM curated_trips GROUP BY ALL ORDER BY day_number
"""


def pickups_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup hour of day."""
    return demand.count_trips_by_hour(load_trips(spark, data_dir), "pickup")


PICKUPS_BY_HOUR_SQL = f"""
SELECT {hour_sql("pickup_datetime")} AS hour, count(*) AS pickups
FROM curated_trips GROUP BY ALL ORDER BY hour
"""


def dropoffs_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by dropoff hour of day."""
    return demand.count_trips_by_hour(load_trips(spark, data_dir), "dropoff")


DROPOFFS_BY_HOUR_SQL = f"""
SELECT {hour_sql("dropoff_datetime")} AS hour, count(dropoff_datetime) AS dropoffs
FROM curated_trips GROUP BY ALL ORDER BY hour NULLS FIRST
"""


def trips_by_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by recorded passenger count, including data entry errors."""
    return demand.trips_by_passenger_count(load_trips(spark, data_dir))


TRIPS_BY_PASSENGER_COUNT_SQL = """
SELECT passenger_count, count(passenger_count) AS trip_count
FROM curated_trips GROUP BY ALL ORDER BY passenger_count NULLS FIRST
"""


def tag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily trip counts with holiday names, which explain many dips in demand."""
    return demand.tag_holidays(
        load_trips(spark, data_dir), load(spark, data_dir, "holidays")
    )


TAG_HOLIDAYS_SQL = f"""
SELECT date, trip_count,
       (SELECT string_agg(DISTINCT holiday, '; ' ORDER BY holiday)
        FROM holidays WHERE holiday_date = date) AS holiday
FROM ({TRIPS_BY_DATE_SQL})
"""

_GAP_FREE_DAYS = f"""
SELECT date, coalesce(trip_count, 0) AS trip_count
FROM (
    SELECT unnest(generate_series(min({PICKUP_DATE}), max({PICKUP_DATE}), INTERVAL 1 DAY))::DATE
    FROM curated_trips
) calendar(date)
LEFT JOIN ({TRIPS_BY_DATE_SQL}) USING (date)
"""


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily trip counts with a 7-day moving average and year-over-year change.

    Both metrics remove weekly seasonality to show the underlying trend.
    """
    return demand.compute_daily_trend(load_trips(spark, data_dir))


DAILY_DEMAND_TREND_SQL = f"""
WITH days AS ({_GAP_FREE_DAYS})
SELECT d.date, d.trip_count,
       (SELECT avg(trip_count) FROM days WHERE date BETWEEN d.date - 6 AND d.date) AS avg_7d,
       100 * (d.trip_count - y.trip_count) / nullif(y.trip_count, 0) AS year_change_pct
FROM days d LEFT JOIN days y ON y.date = d.date - 364
"""


def holiday_demand_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each holiday's demand to the same weekday in the surrounding weeks.

    Planners use it to size the fleet for the holiday's next occurrence.
    """
    return demand.compute_holiday_effect(
        load_trips(spark, data_dir), load(spark, data_dir, "holidays")
    )


HOLIDAY_DEMAND_EFFECT_SQL = f"""
WITH days AS (
    SELECT *, date IN (SELECT holiday_date FROM holidays) AS is_holiday FROM ({_GAP_FREE_DAYS})
)
SELECT h.date AS holiday_date, h.trip_count,
       count(b.date)::INTEGER AS baseline_days,
       avg(b.trip_count) AS baseline_trips,
       h.trip_count / nullif(avg(b.trip_count), 0) AS demand_ratio
FROM days h LEFT JOIN days b ON abs(b.date - h.date) IN (7, 14, 21, 28) AND NOT b.is_holiday
WHERE h.is_holiday
GROUP BY h.date, h.trip_count
"""


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent trips and when it was first reached.

    The peak is the minimum fleet size needed to serve that day.
    """
    return timeline.peak_trips_in_progress(load_trips(spark, data_dir))


PEAK_TRIPS_IN_PROGRESS_SQL = """
WITH rides AS (SELECT * FROM curated_trips WHERE dropoff_datetime > pickup_datetime),
events AS (
    SELECT pickup_datetime AS instant, 1 AS change FROM rides
    UNION ALL
    SELECT dropoff_datetime, -1 FROM rides
    UNION ALL
    SELECT unnest(generate_series(
        date_trunc('day', min(pickup_datetime)), max(dropoff_datetime), INTERVAL 1 DAY)), 0
    FROM rides
),
levels AS (SELECT instant, sum(change) OVER (ORDER BY instant) AS under_way FROM events)
SELECT instant::DATE AS date, under_way::BIGINT AS peak_trips, instant AS peak_at
FROM levels WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY under_way DESC, instant) = 1
"""


def zone_pickup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and longest gap between consecutive pickups in each zone.

    The gaps indicate how long a cab may have to wait there for a fare.
    """
    return timeline.compute_pickup_gaps(load_trips(spark, data_dir))


ZONE_PICKUP_GAPS_SQL = """
WITH pickups AS (
    SELECT pickup_location_id, date_trunc('second', pickup_datetime) AS start
    FROM curated_trips WHERE pickup_location_id < 264
),
gaps AS (
    SELECT *, date_diff(
        'second', start, lead(start) OVER (PARTITION BY pickup_location_id ORDER BY start)) AS gap
    FROM pickups
)
SELECT pickup_location_id, count(*) AS gap_count, median(gap)::DOUBLE AS median_gap,
       max(gap) AS longest_gap, first(start ORDER BY gap DESC, start) AS longest_gap_start
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
"""
