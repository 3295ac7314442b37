"""Data quality checks for the trip table: invalid records, refunds and fare outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterline.analytics.durations import PASSENGER_COUNT_LIMIT
from meterline.analytics.zones import BOTH_ENDS, trip_zone_id
from meterline.functions.trips import is_finite, month_start, has_known_route
from meterline.operators.quantiles import lower_medians
from meterline.schema import ROUTE_COLUMNS, TRIP_COLUMNS
from meterline.workspace import as_lookup

_QUALITY_CHECKS = {
    "missing_values": " OR ".join(f"{column} IS NULL" for column in TRIP_COLUMNS),
    "bad_duration": "dropoff_datetime <= pickup_datetime",
    "bad_distance": "trip_distance <= 0",
    "bad_passengers": f"passenger_count < 1 OR passenger_count >= {PASSENGER_COUNT_LIMIT}",
    "negative_amount": "tip_amount < 0 OR total_amount < 0",
    "unmapped_zone": " OR ".join(
        f"{trip_end}_location_id IS NOT NULL AND {trip_end}_shape IS NULL"
        for trip_end in BOTH_ENDS
    ),
}

# Composite key that matches a refund to its original charge.
_REFUND_KEY = (
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_COLUMNS,
    "amount",
)


def count_quality_issues_by_month(trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """Count duplicate rows and rows failing each quality check, by month and vendor.

    Duplicates are counted by aggregation, so heavily duplicated records are combined map-side
    before the shuffle.
    """
    record_counts = trips.groupBy(*TRIP_COLUMNS).agg(expr("count(*) AS copies"))
    mapped_zone_ids = as_lookup(shapes.select(trip_zone_id())).distinct()
    for trip_end in BOTH_ENDS:
        join_condition = expr(f"{trip_end}_location_id = {trip_end}_shape")
        record_counts = record_counts.join(
            mapped_zone_ids.toDF(f"{trip_end}_shape"), join_condition, "left"
        )
    return record_counts.groupBy(
        month_start("pickup_datetime").alias("month"), "vendor_id"
    ).agg(
        expr("sum(copies) AS trip_count"),
        expr("sum(copies - 1) AS repeated_rows"),
        *(
            expr(f"sum(IF({predicate}, copies, 0)) AS {name}")
            for name, predicate in _QUALITY_CHECKS.items()
        ),
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match refunds to charges with the same vendor, timestamps, zones and amount.

    A charge can be refunded only once, so counting refunds and charges per key is sufficient.
    This takes one scan and one aggregation, which combines hot keys map-side.
    """
    return (
        trips.filter(is_finite("total_amount"))
        .filter("total_amount <> 0")
        .withColumn("amount", F.abs("total_amount"))
        .groupBy(*_REFUND_KEY)
        .agg(
            expr("count_if(total_amount < 0) AS refunds"),
            expr("count_if(total_amount > 0) AS charges"),
        )
        .filter("refunds > 0")
        .selectExpr("*", "least(refunds, charges) AS matched")
        .selectExpr("*", "refunds - matched AS unmatched_refunds")
    )


def route_fare_outliers(
    trips: DataFrame, factor: float = 3, min_trips: int = 20
) -> DataFrame:
    """Find trips whose fare exceeds ``factor`` times the exact median fare for their route.

    Routes with fewer than ``min_trips`` paid trips have no reliable baseline and are skipped.
    """
    paid_trips = (
        trips.filter(has_known_route())
        .filter(is_finite("fare_amount"))
        .filter("fare_amount > 0")
    )
    return (
        paid_trips.join(
            lower_medians(paid_trips, ROUTE_COLUMNS, "fare_amount").as_lookup(),
            list(ROUTE_COLUMNS),
        )
        .filter(f"count >= {min_trips:d} AND fare_amount > {factor}D * median")
        .selectExpr(
            "vendor_id",
            "pickup_datetime",
            *ROUTE_COLUMNS,
            "trip_distance",
            "fare_amount",
            "count AS route_trips",
            "median AS route_median_fare",
        )
    )
