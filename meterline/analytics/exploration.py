"""Standard exploratory analysis of a stored trip table, run as a single job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, grouping, spark_partition_id, when

from meterline import schema
from meterline.analytics.durations import PASSENGER_COUNT_LIMIT
from meterline.analytics.fares import label_payments
from meterline.analytics.heatmap import RouteMatrix
from meterline.analytics.profiling import describe_columns, summarize_partition_counts
from meterline.analytics.routes import top_routes
from meterline.functions.trips import (
    duration_seconds,
    in_period,
    has_known_route,
    pickup_date,
)
from meterline.sources.tables import (
    read_table,
    require_disjoint_paths,
    table_detail,
    write_table,
)
from meterline.sources.zone_csv import register_zone_views
from meterline.spatial.maps import (
    ANIMATED_PERIOD,
    join_daily_counts_to_shapes,
    build_zone_layer,
)
from meterline.workspace import run_concurrently, snapshot

_NON_NEGATIVE_AMOUNTS = "tip_amount >= 0 AND total_amount >= 0"

# Counts and sums used to derive every chart. They are additive across all dimensions.
_BASE_AGGREGATES = {
    "trips": "count(*)",
    "timed": "count(seconds)",
    "seconds": "sum(double(seconds))",
    "charged": "count_if(total_amount >= 0)",
    "totals": "sum(total_amount) FILTER (WHERE total_amount >= 0)",
    "tippable": "count_if(tip_amount >= 0)",
    "tips": "sum(tip_amount) FILTER (WHERE tip_amount >= 0)",
    "metered": "count(trip_distance)",
    "miles": "sum(trip_distance)",
    "billed_tips": f"sum(tip_amount) FILTER (WHERE {_NON_NEGATIVE_AMOUNTS})",
    "bills": f"sum(total_amount - tip_amount) FILTER (WHERE {_NON_NEGATIVE_AMOUNTS})",
}

# Bucket and value expressions for each series. Rows with a null bucket are dropped.
_MEAN_DURATION = "try_divide(seconds, timed)"
_CHART_SERIES = {
    "total": ("everything", "trips"),
    "by_date": ("date", "trips"),
    "by_weekday": ("weekday", "trips"),
    "by_pickup_hour": ("pickup_hour", "trips"),
    "by_dropoff_hour": ("dropoff_hour", "trips"),
    "by_passengers": ("passengers", "trips"),
    "duration_by_pickup_hour": ("pickup_hour", _MEAN_DURATION),
    "duration_by_dropoff_hour": ("dropoff_hour", _MEAN_DURATION),
    "duration_by_weekday": ("weekday", _MEAN_DURATION),
    "duration_by_passengers": (
        f"IF(passengers < {PASSENGER_COUNT_LIMIT}, passengers, NULL)",
        _MEAN_DURATION,
    ),
    "avg_total": ("IF(charged > 0, date, NULL)", "try_divide(totals, charged)"),
    "avg_tip": ("IF(tippable > 0, date, NULL)", "try_divide(tips, tippable)"),
    "avg_distance": ("date", "try_divide(miles, metered)"),
    "tip_percentage": (
        "IF(bills IS NULL, NULL, date)",
        "100 * try_divide(billed_tips, bills)",
    ),
}
_CHART_DIMENSIONS = (
    "everything",
    "date",
    "weekday",
    "pickup_hour",
    "dropoff_hour",
    "passengers",
)

# Grouping sets shared by report sections. The last key of each must be unique to that set.
_COUNT_GROUPING_SETS = {
    "pairs": schema.ROUTE_COLUMNS,
    "zone_days": ("pickup_location_id", "trip_date"),
    "payments": ("date", "payment_type"),
    "splits": ("partition_id",),
}


def build_chart_series(trips: DataFrame) -> DataFrame:
    """Return all demand, duration and fare chart data as ``series``, ``bucket`` and ``value``.

    Trips are scanned and aggregated once; each series is rolled up from those base aggregates.
    """
    base_aggregates = (
        trips.withColumn("seconds", duration_seconds())
        .groupBy(
            pickup_date().alias("date"),
            expr("hour(pickup_datetime) AS pickup_hour"),
            expr("hour(dropoff_datetime) AS dropoff_hour"),
            expr("passenger_count AS passengers"),
        )
        .agg(
            *(
                expr(f"{agg_expr} AS {name}")
                for name, agg_expr in _BASE_AGGREGATES.items()
            )
        )
        .selectExpr("*", "dayofweek(date) AS weekday", "'all' AS everything")
    )
    stack_args = ", ".join(
        f"'{name}', string({bucket}), double({value})"
        for name, (bucket, value) in _CHART_SERIES.items()
    )
    return (
        base_aggregates.groupingSets(
            [[dim] for dim in _CHART_DIMENSIONS], *_CHART_DIMENSIONS
        )
        .agg(*(expr(f"sum({name}) AS {name}") for name in _BASE_AGGREGATES))
        .selectExpr(
            f"stack({len(_CHART_SERIES)}, {stack_args}) AS (series, bucket, value)"
        )
        .filter("bucket IS NOT NULL")
    )


def _compute_shared_counts(trips: DataFrame) -> dict[str, DataFrame]:
    """Compute ``trip_count`` for each of ``_COUNT_GROUPING_SETS`` in a single scan."""
    animation_date = when(in_period("pickup_datetime", *ANIMATED_PERIOD), pickup_date())
    derived_cols = {
        "date": pickup_date(),
        "trip_date": animation_date,
        "partition_id": spark_partition_id(),
    }
    group_keys = sorted({key for keys in _COUNT_GROUPING_SETS.values() for key in keys})
    grouping_flags = (
        (grouping(keys[-1]) == 0).alias(name)
        for name, keys in _COUNT_GROUPING_SETS.items()
    )
    grouped = trips.withColumns(derived_cols).groupingSets(
        list(_COUNT_GROUPING_SETS.values()), *group_keys
    )
    counts = snapshot(
        grouped.agg(expr("count(*) AS trip_count"), *grouping_flags)
    ).frame
    return {
        name: counts.filter(name).select(*keys, "trip_count")
        for name, keys in _COUNT_GROUPING_SETS.items()
    }


def write_exploration_report(
    spark: SparkSession,
    table: str,
    shapes_csv: str,
    lookup_csv: str,
    report_folder: str,
) -> dict[str, DataFrame]:
    """Write each section of the exploration report to ``{report_folder}/{section}``.

    Returns the written sections keyed by name. Sections run concurrently, and the seven that only
    need trip counts share a single scan.
    """
    require_disjoint_paths(spark, table, report_folder)
    trips = read_table(spark, table, schema.TRIPS)
    zones = register_zone_views(spark, lookup_csv, shapes_csv)
    shared_counts = _compute_shared_counts(trips)
    pair_counts = shared_counts["pairs"]
    partition_counts = shared_counts["splits"].toDF("partition_id", "row_count")
    route_counts = pair_counts.filter(has_known_route())

    def build_zone_map(trip_end: str) -> DataFrame:
        counts = pair_counts.groupBy(f"{trip_end}_location_id").agg(
            expr("sum(trip_count) AS trip_count")
        )
        return build_zone_layer(counts, zones.shapes, trip_end)

    sections = {
        "chart_series": lambda: build_chart_series(trips),
        "column_summary": lambda: describe_columns(trips),
        "route_matrix": lambda: RouteMatrix.of(route_counts, zones.lookup).wide(),
        "top_routes": lambda: top_routes(route_counts, zones.lookup),
        "pickups_by_zone": lambda: build_zone_map("pickup"),
        "dropoffs_by_zone": lambda: build_zone_map("dropoff"),
        "pickups_by_zone_date": lambda: join_daily_counts_to_shapes(
            shared_counts["zone_days"], zones.shapes
        ),
        "payment_mix": lambda: label_payments(shared_counts["payments"]).orderBy(
            "date"
        ),
        "partition_balance": lambda: summarize_partition_counts(partition_counts),
        "table_detail": lambda: table_detail(spark, table),
    }

    def write_section(name: str) -> DataFrame:
        df = sections[name]()
        path = f"{report_folder}/{name}"
        write_table(df, path)
        return read_table(spark, path, df.schema)

    return dict(
        zip(
            sections,
            run_concurrently(
                spark, [partial(write_section, name) for name in sections]
            ),
        )
    )
