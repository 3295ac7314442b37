"""Per-zone sessionization and event sequence matching that handle out-of-order events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, unix_micros

from meterline.functions.trips import is_known_zone, pickup_date
from meterline.streaming.job import UpsertJob

_MICROS_PER_SECOND = 1_000_000


class PickupSessions(UpsertJob):
    """Sessionizes pickups per known zone. A late row may extend a session or merge two.

    Stored sessions are split at midnight, so even a continuously active zone is processed one day
    at a time. :meth:`result` merges the partial sessions.
    """

    COLUMNS = """pickup_location_id double, first_pickup timestamp, last_pickup timestamp,
                 pickups bigint"""

    def __init__(
        self, spark: SparkSession, root: str, max_gap_seconds: int = 900
    ) -> None:
        super().__init__(spark, root)
        self.max_gap = max_gap_seconds * _MICROS_PER_SECOND

    def changes(self, trips: DataFrame) -> DataFrame:
        return trips.filter(is_known_zone("pickup_location_id")).select(
            "pickup_location_id",
            expr("pickup_datetime AS first_pickup"),
            expr("pickup_datetime AS last_pickup"),
            expr("1L AS pickups"),
            pickup_date().alias("period"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        # Rows that start in the same max_gap-wide bucket belong to one session. Pre-aggregating
        # them leaves about a hundred rows to sort per zone and day, regardless of trip volume.
        keys = ("period", "pickup_location_id")
        time_bucket = expr(f"floor(unix_micros(first_pickup) / {self.max_gap})")
        return self._link(
            _merge_sessions(df.withColumn("spell", time_bucket), keys), keys
        )

    def result(self) -> DataFrame:
        """Return sessions with at least two pickups, including those that may still be open."""
        return self._link(super().result(), ("pickup_location_id",)).filter(
            "pickups >= 2"
        )

    def _link(self, partial_sessions: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("first_pickup")
        prev_end = F.max("last_pickup").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = (
            unix_micros("first_pickup") - unix_micros(prev_end) > self.max_gap
        )
        sessionized = partial_sessions.withColumn(
            "is_break", is_new_session
        ).withColumn("spell", count_if("is_break").over(window))
        return _merge_sessions(sessionized, keys)


def _merge_sessions(partial_sessions: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return (
        partial_sessions.groupBy(*keys, "spell")
        .agg(
            expr("min(first_pickup) AS first_pickup"),
            expr("max(last_pickup) AS last_pickup"),
            expr("sum(pickups) AS pickups"),
        )
        .drop("spell")
    )


class DropoffFollowups(UpsertJob):
    """Counts dropoffs per zone and hour, and those followed by a pickup in the same zone.

    A stream-stream join would pair every dropoff with every subsequent pickup. Instead, time is
    bucketed into slots of ``wait_seconds``. A dropoff is matched if and only if the last pickup in
    its slot is later, or the first pickup in the next slot is within ``wait_seconds``. Each slot
    therefore stores those two timestamps and a count of matched dropoffs, and only unmatched
    dropoffs keep separate rows. Timestamps are stored as microseconds since the Unix epoch.
    """

    COLUMNS = """location_id double, slot bigint, waiting_since bigint, waiting bigint,
                 followed bigint, last_pickup bigint, next_pickup bigint"""

    def __init__(self, spark: SparkSession, root: str, wait_seconds: int = 600) -> None:
        if wait_seconds <= 0 or 3600 % wait_seconds:
            raise ValueError("wait_seconds must divide an hour")
        super().__init__(spark, root)
        self.wait = wait_seconds * _MICROS_PER_SECOND

    def changes(self, trips: DataFrame) -> DataFrame:
        def extract_events(endpoint: str) -> DataFrame:
            zone_col = f"{endpoint}_location_id"
            time_col = f"{endpoint}_datetime"
            return (
                trips.filter(is_known_zone(zone_col))
                .selectExpr(
                    f"{zone_col} AS location_id", f"unix_micros({time_col}) AS at"
                )
                .filter("at IS NOT NULL")
                .selectExpr("*", f"at - pmod(at, {self.wait}) AS slot")
            )

        dropoffs = extract_events("dropoff").selectExpr(
            "location_id", "slot", "at AS waiting_since", "1L AS waiting"
        )
        current_and_previous_slot = (
            f"stack(2, slot, at, NULL, slot - {self.wait}, NULL, at)"
        )
        pickups = extract_events("pickup").selectExpr(
            "location_id",
            f"{current_and_previous_slot} AS (slot, last_pickup, next_pickup)",
        )
        events = dropoffs.unionByName(pickups, allowMissingColumns=True)
        return events.selectExpr("*", "to_date(timestamp_micros(slot)) AS period")

    def merge(self, df: DataFrame) -> DataFrame:
        slot_window = "OVER (PARTITION BY location_id, slot)"
        is_followed = f"""max(last_pickup) {slot_window} > waiting_since
                       OR min(next_pickup) {slot_window} <= waiting_since + {self.wait}"""
        column_updates = {
            "waiting_since": expr("IF(is_followed, NULL, waiting_since)"),
            "waiting": expr("IF(is_followed, NULL, waiting)"),
            "followed": expr("IF(is_followed, waiting, followed)"),
        }
        # Pre-aggregation leaves each slot with at most one row per zone and second. A single
        # repartition by slot then serves both the window and the final aggregation.
        flagged = (
            _aggregate_followups(df)
            .repartition("slot")
            .withColumn("is_followed", expr(is_followed))
        )
        return _aggregate_followups(flagged.withColumns(column_updates))

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .fillna(0, ["waiting", "followed"])
            .groupBy("location_id", expr("hour(timestamp_micros(slot)) AS hour"))
            .agg(
                expr("sum(waiting + followed) AS dropoffs"),
                expr("sum(followed) AS followed"),
            )
            .filter("dropoffs > 0")
        )


def _aggregate_followups(df: DataFrame) -> DataFrame:
    return df.groupBy("period", "location_id", "slot", "waiting_since").agg(
        expr("sum(waiting) AS waiting"),
        expr("sum(followed) AS followed"),
        expr("max(last_pickup) AS last_pickup"),
        expr("min(next_pickup) AS next_pickup"),
    )
