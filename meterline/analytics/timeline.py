"""Analyses that depend on trip time order.

These avoid sorting a whole table or zone. Events are aggregated by timestamp, window functions
run within each time bucket, and the buckets are combined using one summary row each.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, to_date

from meterline.functions.trips import is_known_zone
from meterline.operators.quantiles import histogram_percentiles

_GAP_BLOCK_SECONDS = 7 * 86_400


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per date and when it was first reached.

    A trip is active from pickup (inclusive) to dropoff (exclusive), and may span midnight.
    """
    deltas = (
        trips.filter("dropoff_datetime > pickup_datetime")
        .selectExpr(
            "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (instant, change)"
        )
        .groupBy("instant")
        .agg(expr("sum(change) AS change"))
        .withColumn("day", to_date("instant"))
    )
    day_window = Window.partitionBy("day")
    running_window = day_window.orderBy("instant").rowsBetween(
        Window.unboundedPreceding, 0
    )
    daily_stats = (
        deltas.withColumn("rise", F.sum("change").over(running_window))
        .withColumn("top_rise", F.max("rise").over(day_window))
        .groupBy("day", "top_rise")
        .agg(
            expr("min(instant) FILTER (WHERE rise = top_rise) AS top_at"),
            expr("min(instant) AS first_change"),
            expr("sum(change) AS net"),
        )
    )
    # Forward-fill each day's closing count into the following days that have no events.
    return (
        daily_stats.selectExpr(
            "*",
            "sum(net) OVER (ORDER BY day) AS at_close",
            "lead(day) OVER (ORDER BY day) AS next_day",
        )
        .selectExpr(
            "*",
            "explode(sequence(day, IF(at_close > 0, next_day - 1, day))) AS date",
            "top_rise <= 0 AND first_change > timestamp(day) AS peaks_at_midnight",
        )
        .selectExpr(
            "date",
            "at_close + IF(date > day, 0, IF(peaks_at_midnight, 0, top_rise) - net) AS peak_trips",
            "IF(date > day OR peaks_at_midnight, timestamp(date), top_at) AS peak_at",
        )
        .filter("peak_trips > 0")
    )


def compute_pickup_gaps(trips: DataFrame) -> DataFrame:
    """Return the exact median and maximum gap between consecutive pickups per known zone."""
    zone_col = "pickup_location_id"
    pickups_per_second = (
        trips.filter(is_known_zone(zone_col))
        .groupBy(zone_col, expr("unix_seconds(pickup_datetime) AS second"))
        .count()
        .selectExpr("*", f"floor(second / {_GAP_BLOCK_SECONDS}) AS block")
    )
    block_window = f"OVER (PARTITION BY {zone_col}, block ORDER BY second)"
    # Each second with pickups yields one gap to the next such second, plus a gap of 0 for each
    # additional pickup. A block's trailing gap stays null until it is filled from the next block.
    gap_counts = (
        pickups_per_second.selectExpr(
            "*",
            f"lead(second) {block_window} AS next",
            f"first(second) {block_window} AS block_first",
        )
        .selectExpr(
            zone_col,
            "block_first",
            "second",
            "stack(2, next - second, 1L, 0L, count - 1) AS (gap, n)",
        )
        .filter("n > 0")
        .groupBy(
            zone_col, "gap", expr("IF(gap IS NULL, block_first, NULL) AS open_block")
        )
        .agg(expr("sum(n) AS count"), expr("min(second) AS start"))
    )
    next_block_start = lead("open_block").over(
        Window.partitionBy(zone_col).orderBy("open_block")
    )
    histogram = gap_counts.withColumn(
        "gap", coalesce("gap", next_block_start - col("start"))
    )
    return histogram_percentiles(
        histogram.filter("gap IS NOT NULL"),
        [zone_col],
        "gap",
        {"median_gap": 50},
        also=[
            expr("max(gap) AS longest_gap"),
            expr(
                "timestamp_seconds(max_by(start, (gap, -start))) AS longest_gap_start"
            ),
        ],
    ).withColumnRenamed("count", "gap_count")
