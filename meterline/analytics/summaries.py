"""Compact summaries of a large trip table: sketches, heavy hitters and samples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, xxhash64

from meterline.functions.trips import (
    duration_seconds,
    finite_or_null,
    month_start,
    has_known_route,
    pickup_date,
)
from meterline.operators.sampling import sample_per_group
from meterline.schema import ROUTE_COLUMNS

# 2^14 registers: 8 kB per sketch, and a standard error of 0.8%.
_ROUTE_SKETCH_BITS = 14


def estimate_monthly_quantiles(
    trips: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 of duration, distance and total amount.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the count.
    """
    measures = {
        "duration": duration_seconds().cast("double"),
        "distance": finite_or_null("trip_distance"),
        "total": finite_or_null("total_amount"),
    }
    accuracy = int(1 / rank_error)
    summary_structs = ", ".join(
        f"""struct('{name}' AS measure, count({name}) AS value_count,
                   percentile_approx({name}, array(0.5, 0.9, 0.99), {accuracy}) AS estimates)"""
        for name in measures
    )
    return (
        trips.withColumns(measures)
        .groupBy(month_start("pickup_datetime").alias("month"))
        .agg(expr(f"array({summary_structs}) AS summaries"))
        .selectExpr("month", "inline(summaries)")
        .filter("value_count > 0")
        .selectExpr(
            "* EXCEPT (estimates)",
            "estimates[0] AS p50",
            "estimates[1] AS p90",
            "estimates[2] AS p99",
        )
    )


def build_daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Return daily trip counts and HyperLogLog route sketches for trips between known zones."""
    return (
        trips.filter(has_known_route())
        .groupBy(pickup_date().alias("date"))
        .agg(
            expr("count(*) AS trip_count"),
            hll_sketch_agg(xxhash64(*ROUTE_COLUMNS), _ROUTE_SKETCH_BITS).alias(
                "routes"
            ),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per day, per month and overall (``all``) from daily sketches."""
    periods = (
        "array(date_format(date, 'yyyy-MM-dd'), date_format(date, 'yyyy-MM'), 'all')"
    )
    return (
        sketches.selectExpr("*", f"explode({periods}) AS period")
        .groupBy("period")
        .agg(
            expr("sum(trip_count) AS trip_count"),
            expr("hll_sketch_estimate(hll_union_agg(routes)) AS distinct_routes"),
        )
    )


def find_frequent_route_hours(
    trips: DataFrame, support_divisor: int = 1000
) -> DataFrame:
    """Find (route, pickup hour) pairs with at least ``1 / support_divisor`` of known-route trips.

    Counts are exact. With only 24 counters per route, map-side aggregation is cheaper than a
    frequent-items sketch.
    """
    counts = (
        trips.filter(has_known_route())
        .groupBy(*ROUTE_COLUMNS, expr("hour(pickup_datetime) AS pickup_hour"))
        .agg(expr("count(*) AS estimated_trips"))
    )
    with_total = counts.withColumn(
        "all_trips", counts.selectExpr("sum(estimated_trips)").scalar()
    )
    return with_total.filter(f"estimated_trips * {support_divisor:d} >= all_trips")


def sample_by_zone(
    stored_trips: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` trips per pickup zone, weighted to represent all its trips.

    Sampling hashes each row's file position, so the trips must be read from files. Duplicate
    records are therefore separate candidates, and the sample is reproducible across clusters.
    """
    row_hash = f"xxhash64({seed:d}L, _metadata.file_name, _metadata.row_index, pickup_datetime)"
    random_value = expr(f"shiftrightunsigned({row_hash}, 11) / {2**53}D")
    return sample_per_group(
        stored_trips, "pickup_location_id", sample_size, random_value
    )
