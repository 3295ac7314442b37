"""Queries that publish tables for charts and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from meterline.analytics.enrichment import enrich
from meterline.analytics.exploration import write_exploration_report
from meterline.plans import demand, durations, fares
from meterline.plans.sql_terms import (
    ZONE_LOOKUP_JOINS,
    PAYMENT_LABEL,
    PICKUP_DATE,
    DURATION_SECONDS,
)
from meterline.plans.staging import stage_csv
from meterline.sources.dataset import load, load_trips, table_path
from meterline.sources.tables import read_table, write_table
from meterline.workspace import scratch_folder


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration report and return all standard charts as (series, bucket, value) rows.

    Also writes the accompanying map layers, route tables and profiles.
    """
    sections = write_exploration_report(
        spark,
        table=table_path(data_dir, "curated_trips"),
        shapes_csv=stage_csv(spark, data_dir, "zone_shapes"),
        lookup_csv=stage_csv(spark, data_dir, "zone_lookup"),
        report_folder=scratch_folder(spark, "exploration"),
    )
    return sections["chart_series"]


# Series name -> (bucket expression, value column, SQL of the equivalent standalone query).
_CHARTS = {
    "total": ("IF(trip_count > 0, 'all', NULL)", "trip_count", demand.TOTAL_TRIPS_SQL),
    "by_date": ("date", "trip_count", demand.TRIPS_BY_DATE_SQL),
    "by_weekday": ("day_number", "trip_count", demand.TRIPS_BY_WEEKDAY_SQL),
    "by_pickup_hour": ("hour", "pickups", demand.PICKUPS_BY_HOUR_SQL),
    "by_dropoff_hour": ("hour", "dropoffs", demand.DROPOFFS_BY_HOUR_SQL),
    "by_passengers": (
        "passenger_count",
        "trip_count",
        demand.TRIPS_BY_PASSENGER_COUNT_SQL,
    ),
    "duration_by_pickup_hour": (
        "pickup_hour",
        "trip_duration",
        durations.DURATION_BY_PICKUP_HOUR_SQL,
    ),
    "duration_by_dropoff_hour": (
        "dropoff_hour",
        "trip_duration",
        durations.DURATION_BY_DROPOFF_HOUR_SQL,
    ),
    "duration_by_weekday": (
        "day_number",
        "trip_duration",
        durations.DURATION_BY_WEEKDAY_SQL,
    ),
    "duration_by_passengers": (
        "passenger_count",
        "trip_duration",
        durations.DURATION_BY_PASSENGER_COUNT_SQL,
    ),
    "avg_total": ("date", "avg_total_amount", fares.AVG_TOTAL_BY_DATE_SQL),
    "avg_tip": ("date", "avg_tip_amount", fares.AVG_TIP_BY_DATE_SQL),
    "avg_distance": ("date", "avg_trip_distance", fares.AVG_DISTANCE_BY_DATE_SQL),
    "tip_percentage": (
        "date",
        "tip_percentage_of_total_amount",
        fares.TIP_PERCENTAGE_BY_DATE_SQL,
    ),
}

EXPLORATION_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{series}' AS series, {bucket}::VARCHAR AS bucket, {value}::DOUBLE AS value
        FROM ({chart_sql}) WHERE {bucket} IS NOT NULL"""
    for series, (bucket, value, chart_sql) in _CHARTS.items()
)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalised trip table with codes resolved to names and labels.

    Dashboard tools can then filter by borough, payment or holiday without a join.
    """
    lookup = load(spark, data_dir, "zone_lookup")
    holidays = load(spark, data_dir, "holidays")
    enriched_trips = enrich(load_trips(spark, data_dir), lookup, holidays)
    path = f"{scratch_folder(spark, 'dashboard')}/trips"
    write_table(enriched_trips, path)
    return read_table(spark, path, enriched_trips.schema)


ENRICH_TRIPS_SQL = f"""
SELECT curated_trips.*,
       origin.zone AS pickup_zone, origin.borough AS pickup_borough,
       destination.zone AS dropoff_zone, destination.borough AS dropoff_borough,
       {PAYMENT_LABEL} AS payment_label,
       {DURATION_SECONDS} AS duration_seconds,
       {PICKUP_DATE} IN (SELECT holiday_date FROM holidays) AS is_holiday
FROM curated_trips {ZONE_LOOKUP_JOINS}
"""
