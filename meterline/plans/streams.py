"""Queries that run a streaming job over a stored table and return its final state.

The table is replayed in several micro-batches, and the job restarts from its checkpoint between
batches.
"""

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.feed import INGEST_TRIP_FEED_SQL
from meterline.plans.sql_terms import (
    ZONE_LOOKUP_JOINS,
    HAS_KNOWN_ZONES,
    PICKUP_DATE,
    PICKUP_MONTH,
    hour_sql,
    parse_timestamp_sql,
)
from meterline.schema import ROUTE_COLUMNS
from meterline.sources.dataset import load, load_trips
from meterline.streaming.arrivals import replay_in_stored_order, replay_in_time_order
from meterline.streaming.ingestion import (
    TripDeduplicator,
    FeedIngest,
    LateTripClassifier,
)
from meterline.streaming.sequences import PickupSessions, DropoffFollowups
from meterline.streaming.summaries import (
    DailySummary,
    RouteLeaderboard,
    ZoneDemandWindows,
)
from meterline.workspace import scratch_folder


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the curated table with streaming ingestion. The result matches batch ingestion."""
    job = FeedIngest(spark, scratch_folder(spark, "feed-ingest"))
    return job.catch_up(replay_in_stored_order(load(spark, data_dir, "raw_trips")))


STREAM_INGEST_FEED_SQL = INGEST_TRIP_FEED_SQL


def stream_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate meter records, keeping the first occurrence of each.

    A cab that lost its connection resends records, sometimes weeks later.
    """
    job = TripDeduplicator(spark, scratch_folder(spark, "distinct-trips"))
    return job.catch_up(replay_in_stored_order(load_trips(spark, data_dir)))


STREAM_DISTINCT_TRIPS_SQL = "SELECT DISTINCT * FROM curated_trips"


def stream_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows classified as timely, late and unusable in each delivery.

    Late-arriving rows change metrics that have already been reported.
    """
    job = LateTripClassifier(spark, scratch_folder(spark, "late-trips"))
    deliveries = load(spark, data_dir, "monthly_trips")
    return job.catch_up(replay_in_time_order(deliveries, "delivered_at"))


STREAM_LATE_TRIPS_SQL = f"""
WITH timed AS (
    SELECT file_month, delivered_at, {parse_timestamp_sql("tpep_pickup_datetime")} AS pickup FROM monthly_trips
),
cutoffs AS (
    SELECT delivered_at,
           (SELECT max(pickup) - INTERVAL 7 DAY FROM timed
            WHERE timed.delivered_at < d.delivered_at AND strftime(pickup, '%Y-%m') <= file_month)
           AS cutoff
    FROM (SELECT DISTINCT delivered_at FROM timed) d
)
SELECT file_month, delivered_at, cutoff,
       count(pickup) FILTER (pickup >= cutoff OR cutoff IS NULL) AS timely_rows,
       count(*) FILTER (pickup < cutoff) AS late_rows,
       count(*) FILTER (pickup IS NULL) AS unusable_rows
FROM timed JOIN cutoffs USING (delivered_at) GROUP BY ALL
"""


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily trip count and average total, tip and distance."""
    job = DailySummary(spark, scratch_folder(spark, "daily-summary"))
    columns = ("pickup_datetime", "total_amount", "tip_amount", "trip_distance")
    return job.catch_up(
        replay_in_stored_order(load_trips(spark, data_dir).select(*columns))
    )


STREAM_DAILY_SUMMARY_SQL = f"""
SELECT {PICKUP_DATE} AS date, count(*) AS trip_count,
       avg(total_amount) FILTER (isfinite(total_amount) AND total_amount >= 0) AS avg_total_amount,
       avg(tip_amount) FILTER (isfinite(tip_amount) AND tip_amount >= 0) AS avg_tip_amount,
       avg(trip_distance) FILTER (isfinite(trip_distance)) AS avg_trip_distance
FROM curated_trips GROUP BY ALL
"""


def stream_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the top ten routes per month, with zone names."""
    lookup = load(spark, data_dir, "zone_lookup")
    job = RouteLeaderboard(spark, scratch_folder(spark, "leaderboard"), lookup)
    trips = load_trips(spark, data_dir).select("pickup_datetime", *ROUTE_COLUMNS)
    return job.catch_up(replay_in_stored_order(trips))


STREAM_TOP_ROUTES_SQL = f"""
SELECT month,
       row_number() OVER (
           PARTITION BY month ORDER BY trip_count DESC, pickup_location_id, dropoff_location_id
       )::INTEGER AS route_rank,
       pickup_location_id, dropoff_location_id,
       origin.zone AS pickup_zone, destination.zone AS dropoff_zone, trip_count
FROM (
    SELECT {PICKUP_MONTH} AS month, pickup_location_id, dropoff_location_id, count(*) AS trip_count
    FROM curated_trips WHERE {HAS_KNOWN_ZONES} GROUP BY ALL
) {ZONE_LOOKUP_JOINS}
QUALIFY route_rank <= 10
"""


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and passengers per zone in one-hour windows that slide every 30 minutes."""
    job = ZoneDemandWindows(spark, scratch_folder(spark, "demand-windows"))
    columns = ("pickup_datetime", "pickup_location_id", "passenger_count")
    return job.catch_up(
        replay_in_stored_order(load_trips(spark, data_dir).select(*columns))
    )


STREAM_ZONE_DEMAND_WINDOWS_SQL = """
SELECT pickup_location_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS pickups, coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, pickup_datetime) - to_minutes(unnest([0, 30]))
              AS window_start
    FROM curated_trips WHERE pickup_location_id < 264
)
GROUP BY pickup_location_id, window_start
"""


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups per zone, starting a new session after a gap of more than 15 minutes.

    The sessions show when a taxi rank in the zone would stay in use.
    """
    job = PickupSessions(spark, scratch_folder(spark, "busy-spells"))
    trips = load_trips(spark, data_dir).select("pickup_datetime", "pickup_location_id")
    return job.catch_up(replay_in_stored_order(trips))


STREAM_ZONE_BUSY_SPELLS_SQL = """
WITH marked AS (
    SELECT pickup_location_id, pickup_datetime,
           pickup_datetime > INTERVAL 900 SECOND + lag(pickup_datetime) OVER (
               PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS is_break
    FROM curated_trips WHERE pickup_location_id < 264
),
numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (
        PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS spell
    FROM marked
)
SELECT pickup_location_id, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup, count(*) AS pickups
FROM numbered GROUP BY pickup_location_id, spell HAVING count(*) >= 2
"""


def stream_dropoff_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropoffs followed by a same-zone pickup within ten minutes, per zone and hour.

    This helps a cab driver decide whether to wait in the zone or move on.
    """
    job = DropoffFollowups(spark, scratch_folder(spark, "followups"))
    trips = load_trips(spark, data_dir).select(
        "pickup_datetime", "dropoff_datetime", *ROUTE_COLUMNS
    )
    return job.catch_up(replay_in_stored_order(trips))


STREAM_DROPOFF_FOLLOWUPS_SQL = f"""
SELECT location_id, {hour_sql("dropoff_datetime")} AS hour, count(*) AS dropoffs,
       count(*) FILTER (pickup_datetime <= dropoff_datetime + INTERVAL 600 SECOND) AS followed
FROM (
    SELECT dropoff_location_id AS location_id, dropoff_datetime FROM curated_trips
    WHERE dropoff_location_id < 264 AND dropoff_datetime IS NOT NULL
)
ASOF LEFT JOIN (SELECT pickup_location_id, pickup_datetime FROM curated_trips)
    ON location_id = pickup_location_id AND dropoff_datetime < pickup_datetime
GROUP BY ALL
"""
