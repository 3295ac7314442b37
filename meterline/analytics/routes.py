"""Trip flows between zones and boroughs.

A route is a directed pair of known zones, which may be the same. Trips are aggregated by route
first, so name lookups and ranking run on a table whose size does not grow with trip volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_last, expr, row_number

from meterline.analytics.zones import with_zone_names
from meterline.functions.trips import finite_or_null, is_known_zone, has_known_route
from meterline.schema import ROUTE_COLUMNS


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Return ``trip_count`` per route."""
    return (
        trips.filter(has_known_route())
        .groupBy(*ROUTE_COLUMNS)
        .agg(expr("count(*) AS trip_count"))
    )


def top_routes(
    route_counts: DataFrame, zone_lookup: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top ``limit`` routes by trip count, ranked from 1, with their zone names.

    Ties are broken by pickup and dropoff borough, descending, then by the two location IDs.
    """
    sort_keys = [
        *map(desc_nulls_last, ("trip_count", "pickup_borough", "dropoff_borough")),
        *ROUTE_COLUMNS,
    ]
    return (
        with_zone_names(route_counts, zone_lookup)
        .orderBy(*sort_keys)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*sort_keys)).alias("route_rank"),
            expr("pickup_zone AS pickup_location"),
            expr("dropoff_zone AS dropoff_location"),
            "trip_count",
        )
    )


def get_top_destinations(
    route_counts: DataFrame, zone_lookup: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each pickup zone's top destinations, with their share of trips on all its routes."""
    origin_window = Window.partitionBy("pickup_location_id")
    rank = row_number().over(
        origin_window.orderBy(desc("trip_count"), "dropoff_location_id")
    )
    share_pct = expr("100 * trip_count") / F.sum("trip_count").over(origin_window)
    top_destinations = route_counts.withColumns(
        {"share_pct": share_pct, "destination_rank": rank}
    ).filter(f"destination_rank <= {limit:d}")
    return with_zone_names(top_destinations, zone_lookup, ["dropoff"]).select(
        "pickup_location_id",
        "destination_rank",
        "dropoff_location_id",
        "dropoff_zone",
        "trip_count",
        "share_pct",
    )


def borough_flow_totals(trips: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Compute trip counts and revenue per borough pair, per origin, per destination and overall.

    ``level`` distinguishes nulls in subtotal and total rows from nulls for unknown boroughs.
    """
    pair_totals = trips.groupBy(*ROUTE_COLUMNS).agg(
        expr("count(*) AS trips"),
        F.sum(finite_or_null("total_amount")).alias("takings"),
    )
    return (
        with_zone_names(pair_totals, zone_lookup)
        .cube("pickup_borough", "dropoff_borough")
        .agg(
            expr("array('pair', 'pickup', 'dropoff', 'all')[grouping_id()] AS level"),
            expr("sum(trips) AS trip_count"),
            expr("sum(takings) AS total_sum"),
        )
        .select("level", "pickup_borough", "dropoff_borough", "trip_count", "total_sum")
    )


def compute_net_flow_by_hour(trips: DataFrame) -> DataFrame:
    """Compute net taxi inflow (dropoffs minus pickups) per known zone, weekday and hour."""

    def select_events(trip_end: str) -> DataFrame:
        valid_trips = trips.filter(is_known_zone(f"{trip_end}_location_id")).dropna(
            subset=[f"{trip_end}_datetime"]
        )
        return valid_trips.selectExpr(
            f"{trip_end}_location_id AS location_id",
            f"dayofweek({trip_end}_datetime) AS day_number",
            f"hour({trip_end}_datetime) AS hour",
            f"{trip_end == 'pickup'} AS is_pickup",
        )

    return (
        select_events("pickup")
        .union(select_events("dropoff"))
        .groupBy("location_id", "day_number", "hour")
        .agg(
            expr("count_if(is_pickup) AS pickups"),
            expr("count_if(NOT is_pickup) AS dropoffs"),
        )
        .selectExpr("*", "dropoffs - pickups AS net_inflow")
    )
