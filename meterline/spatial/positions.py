"""Zone lookup for legacy feed rows, which have coordinates instead of zone ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterline.functions.geometry import is_valid_position
from meterline.functions.text import parse_number
from meterline.operators.spatial_join import OutlineIndex
from meterline.spatial.maps import with_outline

# Maps each curated zone column to the feed's raw zone id, longitude and latitude columns.
_LOCATION_SOURCE_COLUMNS = {
    "pickup_location_id": ("pulocationid", "startlon", "startlat"),
    "dropoff_location_id": ("dolocationid", "endlon", "endlat"),
}


def build_zone_index(shapes: DataFrame) -> OutlineIndex:
    """Build a spatial index of the well-formed geometries, labelled by ``locationid``."""
    return OutlineIndex.build(
        with_outline(shapes), row_key="objectid", label="locationid"
    )


def with_resolved_zone_ids(
    feed: DataFrame,
    zone_index: OutlineIndex,
    columns: Sequence[str] = tuple(_LOCATION_SOURCE_COLUMNS),
) -> DataFrame:
    """Add curated zone ids by parsing the raw id, falling back to a point-in-polygon lookup."""
    for zone_col in columns:
        raw_id_col, lon_col, lat_col = _LOCATION_SOURCE_COLUMNS[zone_col]
        # A null longitude matches no index cell, so rows with an id skip the point-in-polygon test.
        parsed = feed.withColumn(zone_col, parse_number(raw_id_col)).selectExpr(
            "*", f"IF({zone_col} IS NULL, {lon_col}, NULL) AS _lon"
        )
        feed = (
            zone_index.with_covering(parsed, "_lon", lat_col, "_located")
            .withColumn(zone_col, expr(f"coalesce({zone_col}, double(_located))"))
            .drop("_lon", "_located")
        )
    return feed


def zone_pickups_by_year(feed: DataFrame, zone_index: OutlineIndex) -> DataFrame:
    """Compute each zone's yearly pickup count and share, from either coordinates or zone ids.

    Unresolved pickups are counted under a null zone, so each year's shares sum to 100.
    """
    feed_with_year = feed.selectExpr("*", "year(tpeppickupdatetime) AS year").filter(
        "year IS NOT NULL"
    )
    return (
        with_resolved_zone_ids(feed_with_year, zone_index, ["pickup_location_id"])
        .groupBy("year", "pickup_location_id")
        .agg(expr("count(*) AS pickups"))
        .selectExpr(
            "*", "100 * pickups / sum(pickups) OVER (PARTITION BY year) AS share_pct"
        )
    )


def snap_unmatched_pickups(
    feed: DataFrame, zone_index: OutlineIndex, max_distance: float = 0.01
) -> DataFrame:
    """Snap valid pickup points outside all zones to the nearest within ``max_distance`` degrees."""
    coord_cols = ("startlon", "startlat")
    valid_points = feed.select(*coord_cols).filter(is_valid_position(*coord_cols))
    unmatched_points = (
        zone_index.with_covering(valid_points, *coord_cols, "zone")
        .filter("zone IS NULL")
        .groupBy(*coord_cols)
        .agg(expr("count(*) AS pickups"))
    )
    return zone_index.with_nearest(
        unmatched_points, *coord_cols, max_distance
    ).withColumnsRenamed({"label": "locationid", "distance": "distance_degrees"})
