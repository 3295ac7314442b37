"""Spatial statistics based on zone area and adjacency."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterline.analytics.zones import trip_zone_id
from meterline.functions.geometry import area_km2
from meterline.schema import ROUTE_COLUMNS
from meterline.spatial.maps import with_outline, count_trips_by_zone
from meterline.workspace import snapshot


def _parse_zone_outlines(shapes: DataFrame) -> DataFrame:
    return with_outline(shapes.filter("locationid IS NOT NULL")).select(
        "locationid", "outline"
    )


def compute_zone_areas(shapes: DataFrame) -> DataFrame:
    """Sum ``area_km2`` over each zone's well-formed geometries, omitting zones that have none."""
    return (
        _parse_zone_outlines(shapes)
        .select("locationid", area_km2("outline").alias("area_km2"))
        .groupBy("locationid")
        .agg(expr("sum(area_km2) AS area_km2"))
        .filter("area_km2 IS NOT NULL")
    )


def find_zone_neighbours(shapes: DataFrame) -> DataFrame:
    """Return zone pairs that share a vertex, in both directions, with a ``shared_points`` count.

    Vertices are first aggregated by the set of zones that share them, so a long border is
    exploded into pairs once rather than once per vertex.
    """
    return (
        _parse_zone_outlines(shapes)
        .selectExpr(
            "locationid", "explode(flatten(flatten(outline.polygons))) AS point"
        )
        .groupBy(expr("point[0]"), expr("point[1]"))
        .agg(expr("array_sort(collect_set(locationid)) AS meeting"))
        .filter("size(meeting) > 1")
        .groupBy("meeting")
        .count()
        .selectExpr("*", "explode(meeting) AS locationid")
        .selectExpr("*", "explode(array_remove(meeting, locationid)) AS neighbour_id")
        .groupBy("locationid", "neighbour_id")
        .agg(expr("sum(count) AS shared_points"))
    )


def _with_pickup_counts(zones: DataFrame, trips: DataFrame) -> DataFrame:
    join_condition = col("pickup_location_id") == trip_zone_id()
    return zones.join(
        count_trips_by_zone(trips, "pickup"), join_condition, "left"
    ).selectExpr(*zones.columns, "coalesce(trip_count, 0) AS pickups")


def compute_pickup_density(trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute pickups per square kilometre, making zones of different sizes comparable."""
    return _with_pickup_counts(compute_zone_areas(shapes), trips).selectExpr(
        "*", "try_divide(pickups, area_km2) AS pickups_per_km2"
    )


def compute_neighbour_flows(trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """Count trips from each zone to each of its neighbours, including pairs with zero trips."""
    join_condition = expr(
        "pickup_location_id = locationid AND dropoff_location_id = neighbour_id"
    )
    return (
        find_zone_neighbours(shapes)
        .join(trips.groupBy(*ROUTE_COLUMNS).count(), join_condition, "left")
        .withColumn("trip_count", expr("coalesce(count, 0)"))
        .select("locationid", "neighbour_id", "shared_points", "trip_count")
    )


def find_demand_hotspots(trips: DataFrame, shapes: DataFrame) -> DataFrame:
    """Compute Local Moran's I (Anselin, 1995) of pickups and the ``quadrant`` for each zone.

    ``HH`` and ``LL`` are high- and low-demand clusters; ``HL`` and ``LH`` are spatial outliers.
    Both columns are null for a zone without neighbours, or if all zones have the same count.
    """
    zone_ids = (
        _parse_zone_outlines(shapes)
        .filter("outline IS NOT NULL")
        .select("locationid")
        .distinct()
    )
    zone_pickups = snapshot(
        _with_pickup_counts(zone_ids, trips),
        total=expr("coalesce(sum(pickups), 0)"),
        variance=expr("IF(min(pickups) < max(pickups), var_pop(pickups), 0)"),
    )
    neighbour_totals = (
        find_zone_neighbours(shapes)
        .join(zone_pickups.frame.toDF("neighbour_id", "nearby"), "neighbour_id")
        .groupBy("locationid")
        .agg(expr("count(*) AS neighbours"), expr("sum(nearby) AS nearby"))
    )
    # Subtract integers before dividing, so a zone at the mean has a deviation of exactly 0.
    n = zone_pickups.rows
    total = zone_pickups.metrics["total"]
    variance = zone_pickups.metrics["variance"]
    return (
        zone_pickups.frame.join(neighbour_totals, "locationid", "left")
        .selectExpr(
            "locationid",
            "pickups",
            "int(coalesce(neighbours, 0)) AS neighbour_count",
            f"(pickups * {n} - {total}) / {n} AS own",
            f"(nearby * {n} - neighbours * {total}) / (neighbours * {n}) AS lag",
        )
        .selectExpr("*", f"try_divide(own * lag, {variance}D) AS local_moran")
        .selectExpr(
            "* EXCEPT (own, lag)",
            "nvl2(local_moran, IF(own > 0, 'H', 'L') || IF(lag > 0, 'H', 'L'), NULL) AS quadrant",
        )
    )
