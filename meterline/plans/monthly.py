"""Queries on the publisher's monthly deliveries."""

from pyspark.sql import DataFrame, SparkSession

from meterline.ingest import deliveries, monthly, validation
from meterline.plans.sql_terms import parse_number_sql, parse_timestamp_sql
from meterline.sources.dataset import load
from meterline.workspace import scratch_folder

_LATEST_DELIVERIES = """
SELECT * FROM monthly_trips
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY file_month)
"""


def load_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest versions of the 24 monthly files for 2018 and 2019 into one typed table.

    All rows are kept, including embedded header lines. Unparseable values become null.
    """
    staging_dir = scratch_folder(spark, "monthly")
    monthly.stage_monthly_files(load(spark, data_dir, "monthly_trips"), staging_dir)
    return monthly.read_monthly_files(spark, staging_dir, years=(2018, 2019))


CURATED_COLUMNS = f"""
       vendor_name AS vendor_id,
       {parse_timestamp_sql("tpep_pickup_datetime")} AS pickup_datetime,
       {parse_timestamp_sql("tpep_dropoff_datetime")} AS dropoff_datetime,
       store_and_fwd_flag,
       ratecodeid AS rate_code_id,
       {parse_number_sql("pickup_location_id")} AS pickup_location_id,
       {parse_number_sql("dropoff_location_id")} AS dropoff_location_id,
       try_cast(trunc({parse_number_sql("passenger_count")}) AS INTEGER) AS passenger_count,
       {parse_number_sql("trip_distance")} AS trip_distance,
       {parse_number_sql("fare_amount")} AS fare_amount,
       {parse_number_sql("surcharge")} AS extra,
       {parse_number_sql("mta_tax")} AS mta_tax,
       {parse_number_sql("tip_amount")} AS tip_amount,
       {parse_number_sql("tolls_amount")} AS tolls_amount,
       {parse_number_sql("total_amount")} AS total_amount,
       payment_type"""

LOAD_MONTHLY_FILES_SQL = f"""
SELECT file_month, {CURATED_COLUMNS}
FROM ({_LATEST_DELIVERIES})
WHERE regexp_full_match(file_month, '201[89]-(0[1-9]|1[0-2])')
"""


def upsert_monthly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into an empty table and return monthly control totals.

    Applies the earlier batch, then the later batch, then replays the earlier batch to simulate
    a scheduler retrying an old run.
    """
    table_root = scratch_folder(spark, "deliveries")
    monthly_trips = load(spark, data_dir, "monthly_trips")
    (cutoff_seconds,) = monthly_trips.selectExpr(
        "coalesce(avg(unix_seconds(delivered_at)), 0)"
    ).first()
    earlier_batch = monthly_trips.filter(
        f"delivered_at <= timestamp_seconds({int(cutoff_seconds)})"
    )
    later_batch = monthly_trips.filter(
        f"delivered_at > timestamp_seconds({int(cutoff_seconds)})"
    )
    for batch in (earlier_batch, later_batch, earlier_batch):
        deliveries.DeliveryTable(spark, table_root).apply(batch)
    return deliveries.DeliveryTable(spark, table_root).month_totals()


UPSERT_MONTHLY_DELIVERIES_SQL = f"""
SELECT file_month, delivered_at, count(*) AS trip_count,
       sum({parse_number_sql("tip_amount")}) AS tip_sum,
       sum({parse_number_sql("total_amount")}) AS total_sum
FROM ({_LATEST_DELIVERIES})
GROUP BY ALL
"""


def validate_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and quarantined rows per delivery, broken down by rejection reason.

    The counts show whether a file is fit to load or should be requested again.
    """
    validated = validation.ValidatedDeliveries(
        spark, f"{scratch_folder(spark, 'validation')}/trips"
    )
    validated.write(load(spark, data_dir, "monthly_trips"))
    return validated.verdict_counts()


VALIDATE_MONTHLY_TRIPS_SQL = f"""
SELECT file_month, delivered_at,
       CASE WHEN {parse_timestamp_sql("tpep_pickup_datetime")} IS NULL THEN 'bad_pickup_time'
            WHEN {parse_timestamp_sql("tpep_dropoff_datetime")} IS NULL THEN 'bad_dropoff_time'
            WHEN list_bool_or([trim(field, ' ') <> '' AND {parse_number_sql("field")} IS NULL FOR field IN [
                passenger_count, trip_distance, pickup_location_id, dropoff_location_id,
                fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount]])
                THEN 'bad_number'
            WHEN strftime({parse_timestamp_sql("tpep_pickup_datetime")}, '%Y-%m') <> file_month
                THEN 'outside_month'
            ELSE 'accepted' END AS verdict,
       count(*) AS row_count
FROM monthly_trips
GROUP BY ALL
"""


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each redelivered monthly file against its previous version.

    The publisher provides no change log. A corrected record appears as one deletion and one
    insertion.
    """
    return deliveries.diff_deliveries(load(spark, data_dir, "monthly_trips"))


DELIVERY_CHANGES_SQL = """
WITH pairs AS (
    SELECT file_month, delivered_at AS later,
           lag(delivered_at) OVER (PARTITION BY file_month ORDER BY delivered_at) AS earlier
    FROM (SELECT DISTINCT file_month, delivered_at FROM monthly_trips)
    QUALIFY earlier IS NOT NULL
),
new_rows AS (
    SELECT m.* FROM monthly_trips m JOIN pairs USING (file_month) WHERE delivered_at = later
),
old_rows AS (
    SELECT m.* REPLACE (later AS delivered_at)
    FROM monthly_trips m JOIN pairs USING (file_month) WHERE m.delivered_at = earlier
)
SELECT *, count(*) AS copies_change FROM (FROM new_rows EXCEPT ALL FROM old_rows) GROUP BY ALL
UNION ALL
SELECT *, -count(*) FROM (FROM old_rows EXCEPT ALL FROM new_rows) GROUP BY ALL
"""
