"""Fare, tip, payment type and trip distance statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterline.analytics.zones import with_zone_names
from meterline.functions.trips import (
    charged_amount,
    is_finite,
    month_start,
    payment_label,
    pickup_date,
)
from meterline.schema import ROUTE_COLUMNS

# Effective date of the congestion surcharge.
SURCHARGE_START = "2019-02-01"


def _aggregate_by_date(trips: DataFrame, output_col: str, agg_expr: str) -> DataFrame:
    by_date = trips.groupBy(pickup_date().alias("date")).agg(
        expr(f"{agg_expr} AS {output_col}")
    )
    return by_date.select(output_col, "date").orderBy("date")


def avg_total_by_date(trips: DataFrame) -> DataFrame:
    """Return the average trip total by date, including tips and tolls but excluding refunds."""
    return _aggregate_by_date(
        trips.filter("total_amount >= 0"), "avg_total_amount", "avg(total_amount)"
    )


def avg_tip_by_date(trips: DataFrame) -> DataFrame:
    """Return the average tip by date across all payment types, excluding negative tips."""
    return _aggregate_by_date(
        trips.filter("tip_amount >= 0"), "avg_tip_amount", "avg(tip_amount)"
    )


def tip_percentage_by_date(trips: DataFrame) -> DataFrame:
    """Compute the daily mean tip as a percentage of the mean pre-tip total (a ratio of means)."""
    return _aggregate_by_date(
        trips.filter("tip_amount >= 0 AND total_amount >= 0"),
        "tip_percentage_of_total_amount",
        "100 * try_divide(avg(tip_amount), avg(total_amount - tip_amount))",
    )


def avg_distance_by_date(trips: DataFrame) -> DataFrame:
    """Return the average metered distance in miles by date, without filtering any trips."""
    return _aggregate_by_date(trips, "avg_trip_distance", "avg(trip_distance)")


def label_payments(counts: DataFrame) -> DataFrame:
    """Replace payment codes in daily counts with labels and rename ``trip_count`` to ``trips``."""
    label = payment_label().alias("payment_type")
    return counts.select(expr("trip_count AS trips"), "date", label)


def _count_labelled_payments(trips: DataFrame) -> DataFrame:
    # Aggregate first so that codes are parsed once per group instead of once per trip.
    by_code = trips.groupBy(pickup_date().alias("date"), "payment_type")
    return label_payments(by_code.agg(expr("count(*) AS trip_count")))


def payment_mix_by_date(trips: DataFrame) -> DataFrame:
    """Return labelled trip counts per date and payment code. Codes sharing a label aren't merged."""
    return _count_labelled_payments(trips).orderBy("date")


def payment_share_by_date(trips: DataFrame) -> DataFrame:
    """Compute each payment label's trip count and percentage share per date."""
    return (
        _count_labelled_payments(trips)
        .groupBy("date", "payment_type")
        .agg(expr("sum(trips) AS trips"))
        .selectExpr(
            "*", "100 * trips / sum(trips) OVER (PARTITION BY date) AS share_pct"
        )
        .orderBy("date")
    )


def price_rise_effect(
    trips: DataFrame, zone_lookup: DataFrame, effective_date: str = SURCHARGE_START
) -> DataFrame:
    """Compare the average total per borough pair before and on or after ``effective_date``."""
    route_totals = (
        trips.filter(charged_amount("total_amount").isNotNull())
        .groupBy(
            *ROUTE_COLUMNS, (col("pickup_datetime") >= effective_date).alias("is_after")
        )
        .agg(expr("count(*) AS trips"), expr("sum(total_amount) AS takings"))
    )
    return (
        with_zone_names(route_totals, zone_lookup)
        .groupBy("pickup_borough", "dropoff_borough")
        .agg(
            expr("sum(IF(is_after, 0, trips)) AS trips_before"),
            expr("sum(IF(is_after, trips, 0)) AS trips_after"),
            expr("sum(IF(is_after, NULL, takings)) AS takings_before"),
            expr("sum(IF(is_after, takings, NULL)) AS takings_after"),
        )
        .selectExpr(
            "* EXCEPT (takings_before, takings_after)",
            "try_divide(takings_before, trips_before) AS avg_total_before",
            "try_divide(takings_after, trips_after) AS avg_total_after",
        )
        .selectExpr("*", "try_divide(avg_total_after, avg_total_before) AS price_ratio")
    )


def find_unitemised_charges(trips: DataFrame, min_share_pct: int = 1) -> DataFrame:
    """Find frequent differences between trip totals and their itemised components, by month.

    Night, rush-hour and congestion charges have no column, so a new one appears here as a new
    ``charge``. Returns those on at least ``min_share_pct`` of the month's fully billed trips.
    """
    itemised_total = "fare_amount + extra + mta_tax + tip_amount + tolls_amount"
    charge_counts = (
        trips.filter("total_amount >= 0")
        .withColumn(
            "charge", expr(f"rint(100 * (total_amount - ({itemised_total}))) / 100")
        )
        .filter(is_finite("charge"))
        .groupBy(month_start("pickup_datetime").alias("month"), "charge")
        .agg(expr("count(*) AS trip_count"))
    )
    monthly_counts = charge_counts.groupBy("month").agg(
        expr("sum(trip_count) AS billed")
    )
    return (
        charge_counts.join(monthly_counts, "month")
        .filter(f"100 * trip_count >= {min_share_pct:d} * billed")
        .selectExpr("* EXCEPT (billed)", "100 * trip_count / billed AS share_pct")
    )
