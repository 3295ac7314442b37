"""Queries on payments, amounts and distances."""

from pyspark.sql import DataFrame, SparkSession

from meterline.analytics import fares
from meterline.plans.sql_terms import (
    ZONE_LOOKUP_JOINS,
    PAYMENT_LABEL,
    PICKUP_DATE,
    PICKUP_MONTH,
)
from meterline.sources.dataset import load, load_trips


def payment_mix_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by date and raw payment code, showing each code's label.

    Different codes with the same label get separate rows. ``payment_share_by_date`` merges them.
    """
    return fares.payment_mix_by_date(load_trips(spark, data_dir))


PAYMENT_MIX_BY_DATE_SQL = f"""
SELECT count(*) AS trips, {PICKUP_DATE} AS date, {PAYMENT_LABEL} AS payment_type
FROM curated_trips GROUP BY date, curated_trips.payment_type ORDER BY date
"""


def payment_share_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment type's percentage share of daily trips."""
    return fares.payment_share_by_date(load_trips(spark, data_dir))


PAYMENT_SHARE_BY_DATE_SQL = f"""
SELECT date, payment_type, count(*) AS trips,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY date) AS share_pct
FROM (SELECT {PICKUP_DATE} AS date, {PAYMENT_LABEL} AS payment_type FROM curated_trips)
GROUP BY date, payment_type ORDER BY date
"""


def avg_total_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average total amount by date, to show price changes."""
    return fares.avg_total_by_date(load_trips(spark, data_dir))


AVG_TOTAL_BY_DATE_SQL = f"""
SELECT avg(total_amount) AS avg_total_amount, {PICKUP_DATE} AS date
FROM curated_trips WHERE total_amount >= 0 GROUP BY ALL ORDER BY date
"""


def avg_tip_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average recorded tip by date, including zero tips."""
    return fares.avg_tip_by_date(load_trips(spark, data_dir))


AVG_TIP_BY_DATE_SQL = f"""
SELECT avg(tip_amount) AS avg_tip_amount, {PICKUP_DATE} AS date
FROM curated_trips WHERE tip_amount >= 0 GROUP BY ALL ORDER BY date
"""


def tip_percentage_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily tips as a percentage of the pre-tip total.

    Unlike the average tip, this metric does not scale with prices.
    """
    return fares.tip_percentage_by_date(load_trips(spark, data_dir))


TIP_PERCENTAGE_BY_DATE_SQL = f"""
SELECT 100 * avg(tip_amount) / nullif(avg(total_amount - tip_amount), 0)
           AS tip_percentage_of_total_amount,
       {PICKUP_DATE} AS date
FROM curated_trips WHERE tip_amount >= 0 AND total_amount >= 0 GROUP BY ALL ORDER BY date
"""


def avg_distance_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average trip distance in miles by date."""
    return fares.avg_distance_by_date(load_trips(spark, data_dir))


AVG_DISTANCE_BY_DATE_SQL = f"""
SELECT avg(trip_distance) AS avg_trip_distance, {PICKUP_DATE} AS date
FROM curated_trips GROUP BY ALL ORDER BY date
"""


def price_rise_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average totals before and after the February 2019 surcharge, per borough pair.

    A citywide average would hide which routes are affected.
    """
    zone_lookup = load(spark, data_dir, "zone_lookup")
    return fares.price_rise_effect(load_trips(spark, data_dir), zone_lookup)


PRICE_RISE_EFFECT_SQL = f"""
SELECT origin.borough AS pickup_borough, destination.borough AS dropoff_borough,
       count(*) FILTER (pickup_datetime < '2019-02-01') AS trips_before,
       count(*) FILTER (pickup_datetime >= '2019-02-01') AS trips_after,
       avg(total_amount) FILTER (pickup_datetime < '2019-02-01') AS avg_total_before,
       avg(total_amount) FILTER (pickup_datetime >= '2019-02-01') AS avg_total_after,
       avg_total_after / nullif(avg_total_before, 0) AS price_ratio
FROM curated_trips {ZONE_LOOKUP_JOINS}
WHERE isfinite(total_amount) AND total_amount >= 0
GROUP BY pickup_borough, dropoff_borough
"""


def unitemised_charges_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common charges that are included in the total but not itemised, by month."""
    return fares.find_unitemised_charges(load_trips(spark, data_dir))


UNITEMISED_CHARGES_BY_MONTH_SQL = f"""
SELECT month, charge, count(*) AS trip_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY month) AS share_pct
FROM (
    SELECT {PICKUP_MONTH} AS month,
           total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount) AS rest,
           round_even(100 * rest, 0) / 100 AS charge
    FROM curated_trips WHERE total_amount >= 0
)
WHERE isfinite(rest) GROUP BY month, charge QUALIFY share_pct >= 1
"""
