"""Map layers: trip counts joined to zone geometries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterline.analytics.zones import trip_zone_id
from meterline.functions.geometry import (
    geometry_to_geojson,
    geometry_from_wkt,
    point_count,
)
from meterline.functions.trips import in_period, pickup_date
from meterline.operators.quantiles import with_quantile_classes

ANIMATED_PERIOD = ("2018-01-01", "2018-02-01")


def with_outline(shapes: DataFrame, wkt_col: str = "the_geom") -> DataFrame:
    """Parse the WKT column into an EPSG:4326 ``outline`` column, null if the WKT is malformed."""
    return shapes.withColumn("outline", geometry_from_wkt(wkt_col))


def count_trips_by_zone(trips: DataFrame, endpoint: str) -> DataFrame:
    """Return ``trip_count`` per location id for the ``pickup`` or ``dropoff`` endpoint."""
    return trips.groupBy(f"{endpoint}_location_id").agg(expr("count(*) AS trip_count"))


def join_counts_to_shapes(
    counts: DataFrame, shapes: DataFrame, endpoint: str
) -> DataFrame:
    """Join counts from :func:`count_trips_by_zone` to each shape's WKT ``geometry``.

    The result is sorted by zone id. Zones without a shape or without trips are omitted, and a
    zone with several shapes repeats its full count on each.
    """
    zone_col = f"{endpoint}_location_id"
    return _join_shapes(counts, shapes, zone_col).orderBy(zone_col, "objectid")


def build_zone_layer(
    counts: DataFrame, shapes: DataFrame, endpoint: str, num_classes: int = 5
) -> DataFrame:
    """Build a choropleth: :func:`join_counts_to_shapes` rows with colour classes and ``outline``.

    Quantile classes are computed from the counts alone, one per shape, to avoid shuffling all
    geometries into a single task. Row order is not guaranteed.
    """
    zone_col = f"{endpoint}_location_id"
    shape_counts = _join_shapes(counts, shapes, zone_col).select(zone_col, "trip_count")
    classified_counts = with_quantile_classes(
        shape_counts, "trip_count", num_classes
    ).distinct()
    layer = _join_shapes(
        classified_counts, shapes, zone_col, "class_index", "class_upper"
    )
    return with_outline(layer, "geometry")


def _join_shapes(
    counts: DataFrame, shapes: DataFrame, zone_col: str, *extra_cols: str
) -> DataFrame:
    return counts.join(shapes, col(zone_col) == trip_zone_id()).selectExpr(
        "objectid", "zone", zone_col, "the_geom AS geometry", "trip_count", *extra_cols
    )


def build_daily_zone_layer(
    trips: DataFrame, shapes: DataFrame, period: tuple[str, str] = ANIMATED_PERIOD
) -> DataFrame:
    """Build an animated map layer: pickups per shape and date, with GeoJSON ``geometry``.

    The start of ``period`` is inclusive and its end is exclusive.
    """
    counts = (
        trips.filter(in_period("pickup_datetime", *period))
        .groupBy("pickup_location_id", pickup_date().alias("trip_date"))
        .agg(expr("count(*) AS trip_count"))
    )
    return join_daily_counts_to_shapes(counts, shapes)


def join_daily_counts_to_shapes(counts: DataFrame, shapes: DataFrame) -> DataFrame:
    """Like :func:`build_daily_zone_layer`, given ``trip_count`` by pickup zone and ``trip_date``."""
    # Parse geometries before the join: once per shape rather than once per shape and date.
    geojson_shapes = with_outline(shapes).withColumns(
        {
            "geometry": geometry_to_geojson("outline"),
            "point_count": point_count("outline"),
        }
    )
    return (
        counts.join(geojson_shapes, col("pickup_location_id") == trip_zone_id())
        .select(
            "objectid",
            "zone",
            "pickup_location_id",
            "geometry",
            "point_count",
            "trip_count",
            "trip_date",
        )
        .orderBy("pickup_location_id", "objectid", "trip_date")
    )
