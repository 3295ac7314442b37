"""Trip counts by date, weekday, hour and passenger count.

Daily series are built after aggregation, so their window functions process one row per calendar
day regardless of trip volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dayofweek,
    expr,
    lag,
    to_date,
    try_divide,
)

from meterline.functions.trips import pickup_date, weekday_name

YOY_LAG_DAYS = 364


def total_trips(trips: DataFrame) -> DataFrame:
    """Return the total trip count as a single row."""
    return trips.selectExpr("count(*) AS trip_count")


def _count_daily_trips(trips: DataFrame) -> DataFrame:
    return trips.groupBy(pickup_date().alias("date")).agg(
        expr("count(*) AS trip_count")
    )


def trips_by_date(trips: DataFrame) -> DataFrame:
    """Count trips per pickup date, ordered by date. Dates without trips are omitted."""
    return _count_daily_trips(trips).select("trip_count", "date").orderBy("date")


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Count trips per day of the week, from Sunday (1) to Saturday (7)."""
    return (
        trips.groupBy(expr("dayofweek(pickup_datetime) AS day_number"))
        .agg(expr("count(*) AS trip_count"))
        .select(weekday_name("day_number").alias("day"), "*")
        .orderBy("day_number")
    )


def count_trips_by_hour(trips: DataFrame, trip_end: str) -> DataFrame:
    """Count ``pickups`` or ``dropoffs`` by hour. Null timestamps yield a null hour with count 0."""
    return (
        trips.groupBy(expr(f"hour({trip_end}_datetime) AS hour"))
        .agg(expr(f"count({trip_end}_datetime) AS {trip_end}s"))
        .orderBy("hour")
    )


def trips_by_passenger_count(trips: DataFrame) -> DataFrame:
    """Count trips by passenger count, including outliers. Nulls form a group with count 0."""
    return (
        trips.groupBy("passenger_count")
        .agg(expr("count(passenger_count) AS trip_count"))
        .orderBy("passenger_count")
    )


def compute_gap_filled_daily_counts(trips: DataFrame) -> DataFrame:
    """Return ``trip_count`` per ``date`` from the first pickup to the last, filling gaps with 0."""
    return (
        _count_daily_trips(trips)
        .selectExpr(
            "date AS counted", "trip_count", "lead(date) OVER (ORDER BY date) AS next"
        )
        .selectExpr(
            "*", "explode(sequence(counted, coalesce(next - 1, counted))) AS date"
        )
        .selectExpr("date", "IF(date = counted, trip_count, 0) AS trip_count")
    )


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Return gap-filled daily counts with a trailing 7-day average and year-over-year change."""
    date_window = Window.orderBy("date")
    prior_year_count = lag("trip_count", YOY_LAG_DAYS).over(date_window)
    return compute_gap_filled_daily_counts(trips).select(
        "*",
        avg("trip_count").over(date_window.rowsBetween(-6, 0)).alias("avg_7d"),
        try_divide(
            100 * (col("trip_count") - prior_year_count), prior_year_count
        ).alias("year_change_pct"),
    )


def build_holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Return one row per holiday ``date``, with its distinct names concatenated in ``holiday``."""
    return holidays.groupBy(expr("holiday_date AS date")).agg(
        expr("array_join(array_sort(collect_set(holiday)), '; ') AS holiday")
    )


def with_holiday_flag(
    df: DataFrame, holidays: DataFrame, date_col: str = "date"
) -> DataFrame:
    """Add ``is_holiday`` for a date or timestamp column. Duplicate holiday dates do not fan out."""
    holiday_dates = holidays.selectExpr("holiday_date AS _holiday").distinct()
    return df.join(
        holiday_dates, to_date(date_col) == col("_holiday"), "left"
    ).selectExpr("* EXCEPT (_holiday)", "_holiday IS NOT NULL AS is_holiday")


def tag_holidays(trips: DataFrame, holidays: DataFrame) -> DataFrame:
    """Count trips per pickup date and add that date's holiday names, if any."""
    return _count_daily_trips(trips).join(
        build_holiday_calendar(holidays), "date", "left"
    )


def compute_holiday_effect(
    trips: DataFrame, holidays: DataFrame, weeks: int = 4
) -> DataFrame:
    """Compare each holiday's trips to the same-weekday, non-holiday mean within +/- ``weeks``."""
    baseline_window = (
        Window.partitionBy(dayofweek("date")).orderBy("date").rowsBetween(-weeks, weeks)
    )
    non_holiday_trips = expr("IF(is_holiday, NULL, trip_count)")
    return (
        with_holiday_flag(compute_gap_filled_daily_counts(trips), holidays)
        .withColumn(
            "baseline_days", count(non_holiday_trips).over(baseline_window).cast("int")
        )
        .withColumn("baseline_trips", avg(non_holiday_trips).over(baseline_window))
        .filter("is_holiday")
        .selectExpr(
            "date AS holiday_date",
            "trip_count",
            "baseline_days",
            "baseline_trips",
            "try_divide(trip_count, baseline_trips) AS demand_ratio",
        )
    )
