"""Incremental aggregates: the daily summary, the route leaderboard and demand per time window."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, expr, to_date, trunc

from meterline.analytics.zones import with_zone_names
from meterline.functions.trips import (
    charged_amount,
    finite_or_null,
    is_known_zone,
    month_start,
    has_known_route,
    pickup_date,
)
from meterline.schema import ROUTE_COLUMNS
from meterline.streaming.job import UpsertJob


class DailySummary(UpsertJob):
    """Maintains trip count and mean total, tip and distance by pickup date, late trips included."""

    COLUMNS = """date date, trip_count bigint,
                 avg_total_amount double, avg_tip_amount double, avg_trip_distance double"""
    USES_STATE_STORE = True

    def changes(self, trips: DataFrame) -> DataFrame:
        return (
            trips.groupBy(pickup_date().alias("date"))
            .agg(
                expr("count(*) AS trip_count"),
                avg(charged_amount("total_amount")).alias("avg_total_amount"),
                avg(charged_amount("tip_amount")).alias("avg_tip_amount"),
                avg(finite_or_null("trip_distance")).alias("avg_trip_distance"),
            )
            .withColumn("period", trunc("date", "year"))
        )

    def merge(self, df: DataFrame) -> DataFrame:
        # Counts only increase, so the row with the highest trip count is the latest for its date.
        row_number = F.row_number().over(
            Window.partitionBy("date").orderBy(desc("trip_count"))
        )
        return df.withColumn("age", row_number).filter("age = 1").drop("age")


class RouteLeaderboard(UpsertJob):
    """Maintains each month's top routes by trip count, with zone names from a static ``lookup``."""

    COLUMNS = """month date, route_rank int, pickup_location_id double, dropoff_location_id double,
                 pickup_zone string, dropoff_zone string, trip_count bigint"""
    USES_STATE_STORE = True

    def __init__(
        self, spark: SparkSession, root: str, lookup: DataFrame, places: int = 10
    ) -> None:
        super().__init__(spark, root)
        self.lookup = lookup
        self.places = places

    def changes(self, trips: DataFrame) -> DataFrame:
        return (
            trips.filter(has_known_route())
            .groupBy(month_start("pickup_datetime").alias("month"), *ROUTE_COLUMNS)
            .agg(expr("count(*) AS trip_count"))
            .withColumn("period", trunc("month", "year"))
        )

    def merge(self, df: DataFrame) -> DataFrame:
        # Counts only increase, so it is enough to rank the previous top routes and the updated ones.
        window = Window.partitionBy("month").orderBy(desc("trip_count"), *ROUTE_COLUMNS)
        top_routes = (
            df.groupBy("period", "month", *ROUTE_COLUMNS)
            .agg(expr("max(trip_count) AS trip_count"))
            .withColumn("route_rank", F.row_number().over(window))
            .filter(f"route_rank <= {self.places:d}")
        )
        return with_zone_names(top_routes, self.lookup).select(*df.columns)


class ZoneDemandWindows(UpsertJob):
    """Counts pickups and passengers per known zone over sliding time windows."""

    COLUMNS = """pickup_location_id double, window_start timestamp, window_end timestamp,
                 pickups bigint, passengers bigint"""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        length: str = "1 hour",
        slide: str = "30 minutes",
    ) -> None:
        super().__init__(spark, root)
        self.length = length
        self.slide = slide

    def changes(self, trips: DataFrame) -> DataFrame:
        return (
            trips.filter(is_known_zone("pickup_location_id"))
            .withColumn("window", F.window("pickup_datetime", self.length, self.slide))
            .selectExpr(
                "pickup_location_id",
                "window.start AS window_start",
                "window.end AS window_end",
                "1L AS pickups",
                "coalesce(passenger_count, 0L) AS passengers",
            )
            .withColumn("period", to_date("window_start"))
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(
            "period", "pickup_location_id", "window_start", "window_end"
        ).agg(expr("sum(pickups) AS pickups"), expr("sum(passengers) AS passengers"))
