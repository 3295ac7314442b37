"""Join the zone dimensions to trips and trip aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

BOTH_ENDS = ("pickup", "dropoff")


def trip_zone_id() -> Column:
    """Cast ``locationid`` to double to match the trip join key; null if the cast is lossy."""
    as_double = "double(locationid)"
    return expr(f"IF(try_cast({as_double} AS BIGINT) = locationid, {as_double}, NULL)")


def with_zone_names(
    df: DataFrame, lookup: DataFrame, prefixes: Sequence[str] = BOTH_ENDS
) -> DataFrame:
    """Add ``{prefix}_zone`` and ``{prefix}_borough`` by joining on ``{prefix}_location_id``.

    Both are null for unmatched IDs.
    """
    for prefix in prefixes:
        zone_names = lookup.select(trip_zone_id(), "zone", "borough").toDF(
            "_zone_id", f"{prefix}_zone", f"{prefix}_borough"
        )
        df = df.join(zone_names, expr(f"{prefix}_location_id = _zone_id"), "left").drop(
            "_zone_id"
        )
    return df


def build_zone_directory(lookup: DataFrame, shapes: DataFrame) -> DataFrame:
    """Full outer join zone names and geometries, converting empty strings to null."""
    geometries = shapes.selectExpr(
        "locationid", "objectid", "zone AS shape_zone", "the_geom"
    )
    string_cols = ("borough", "zone", "service_zone", "shape_zone", "the_geom")
    return geometries.join(lookup, "locationid", "full").selectExpr(
        "locationid",
        "objectid",
        *(f"nullif({name}, '') AS {name}" for name in string_cols),
    )
