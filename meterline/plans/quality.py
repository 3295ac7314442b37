"""Data quality queries on the trip table."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from meterline.analytics import correlations, quality
from meterline.ingest import cleaning
from meterline.plans.sql_terms import HAS_KNOWN_ZONES, PICKUP_MONTH, DURATION_SECONDS
from meterline.schema import TRIP_COLUMNS
from meterline.sources.dataset import load, load_trips, table_path
from meterline.workspace import scratch_folder


def trip_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and rows with missing or implausible values by month and meter vendor.

    Other queries don't clean their input, so these counts indicate how reliable their results are.
    """
    shapes = load(spark, data_dir, "zone_shapes")
    return quality.count_quality_issues_by_month(load_trips(spark, data_dir), shapes)


TRIP_QUALITY_BY_MONTH_SQL = f"""
WITH mapped AS (SELECT locationid FROM zone_shapes WHERE locationid IS NOT NULL)
SELECT {PICKUP_MONTH} AS month, vendor_id, count(*) AS trip_count,
       count(*) - count(DISTINCT curated_trips) AS repeated_rows,
       count(*) FILTER ({" OR ".join(f"{name} IS NULL" for name in TRIP_COLUMNS)})
           AS missing_values,
       count(*) FILTER (dropoff_datetime <= pickup_datetime) AS bad_duration,
       count(*) FILTER (trip_distance <= 0) AS bad_distance,
       count(*) FILTER (passenger_count NOT BETWEEN 1 AND 14) AS bad_passengers,
       count(*) FILTER (tip_amount < 0 OR total_amount < 0) AS negative_amount,
       count(*) FILTER (pickup_location_id NOT IN (FROM mapped) AND pickup_location_id IS NOT NULL
           OR dropoff_location_id NOT IN (FROM mapped) AND dropoff_location_id IS NOT NULL)
           AS unmapped_zone
FROM curated_trips GROUP BY month, vendor_id
"""


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile refunds against charges for the same trip and amount.

    Unmatched or duplicate refunds should be investigated.
    """
    return quality.match_refunds(load_trips(spark, data_dir))


MATCH_REFUNDS_SQL = """
SELECT *, least(refunds, charges) AS matched, greatest(refunds - charges, 0) AS unmatched_refunds
FROM (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           abs(total_amount) AS amount,
           count(*) FILTER (total_amount < 0) AS refunds,
           count(*) FILTER (total_amount > 0) AS charges
    FROM curated_trips WHERE isfinite(total_amount) GROUP BY ALL
)
WHERE refunds > 0
"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely overcharges: trips with a fare more than three times the route median."""
    return quality.route_fare_outliers(load_trips(spark, data_dir))


ROUTE_FARE_OUTLIERS_SQL = f"""
SELECT vendor_id, pickup_datetime, pickup_location_id, dropoff_location_id, trip_distance,
       fare_amount, count(*) OVER route AS route_trips,
       quantile_disc(fare_amount, 0.5) OVER route AS route_median_fare
FROM curated_trips WHERE {HAS_KNOWN_ZONES} AND isfinite(fare_amount) AND fare_amount > 0
WINDOW route AS (PARTITION BY pickup_location_id, dropoff_location_id)
QUALIFY route_trips >= 20 AND fare_amount > 3 * route_median_fare
"""


def build_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trip table and count retained and quarantined rows by month and reason.

    The counts sum to the source row count, so every row is accounted for.
    """
    output_dir = scratch_folder(spark, "cleaning")
    output_paths = f"{output_dir}/trips", f"{output_dir}/quarantine"
    cleaning.clean_table(spark, table_path(data_dir, "curated_trips"), *output_paths)
    return cleaning.summarize_verdicts(spark, *output_paths)


BUILD_CLEAN_TRIPS_SQL = f"""
WITH faulted AS (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY {", ".join(TRIP_COLUMNS)}) > 1 THEN 'repeat'
        WHEN isfinite(total_amount) AND total_amount < 0 THEN 'refund'
        WHEN (isfinite(tip_amount) AND tip_amount >= 0 AND isfinite(total_amount)) IS NOT TRUE
            THEN 'bad_amount'
        WHEN dropoff_datetime IS NULL OR dropoff_datetime <= pickup_datetime THEN 'bad_duration'
        WHEN passenger_count IS NULL OR passenger_count >= 15 THEN 'bad_passengers'
        WHEN ({HAS_KNOWN_ZONES}) IS NOT TRUE THEN 'unknown_zone' END AS fault,
        (vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
         abs(total_amount)) AS bill
    FROM curated_trips
),
judged AS (
    SELECT *, coalesce(fault, IF(
        row_number() OVER (PARTITION BY bill, fault)
            <= count(*) FILTER (fault = 'refund') OVER (PARTITION BY bill),
        'reversed', 'kept')) AS verdict
    FROM faulted
)
SELECT {PICKUP_MONTH} AS month, verdict, count(*) AS row_count,
       sum(total_amount) FILTER (isfinite(total_amount)) AS total_sum
FROM judged GROUP BY ALL
"""


def trip_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between duration, distance, passenger count and amounts.

    A few meter errors can distort Pearson correlation, so Spearman correlation is also reported.
    """
    return correlations.compute_trip_correlations(load_trips(spark, data_dir))


def _correlation_sql(col_a: str, col_b: str) -> str:
    def corr_or_null(suffix: str) -> str:
        both_vary = f"min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b})"
        return f"IF({both_vary}, corr({col_a}_{suffix}, {col_b}_{suffix}), NULL)"

    return f"""
    SELECT '{col_a}' AS measure_a, '{col_b}' AS measure_b, count(*) AS trip_count,
           {corr_or_null("scaled")} AS pearson, {corr_or_null("rank")} AS spearman
    FROM ranked"""


_SCALED_AND_RANKED = ", ".join(
    f"""{name}, {name} / greatest(max(abs({name})) OVER (), 1) AS {name}_scaled,
        rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2
        AS {name}_rank""" for name in correlations.CORRELATION_COLUMNS
)

TRIP_CORRELATIONS_SQL = f"""
WITH ranked AS MATERIALIZED (
    SELECT {_SCALED_AND_RANKED} FROM (SELECT *, {DURATION_SECONDS} AS duration FROM curated_trips)
    WHERE {" AND ".join(f"isfinite({name}::DOUBLE)" for name in correlations.CORRELATION_COLUMNS)}
)
{" UNION ALL ".join(_correlation_sql(*pair) for pair in combinations(correlations.CORRELATION_COLUMNS, 2))}
"""
