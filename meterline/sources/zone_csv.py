"""The two zone dimensions, which the city publishes as CSV files with a header."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterline import schema
from meterline.operators.conform import conform_to_schema
from meterline.session import configure

_CSV_OPTIONS = {"header": True, "escape": '"'}


class ZoneDimensions(NamedTuple):
    """Zone names (one row per ID) and zone outlines (any number of rows per ID)."""

    lookup: DataFrame
    shapes: DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new CSV folder so that string values round-trip unchanged."""
    df.write.csv(
        path,
        **_CSV_OPTIONS,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False
    )


def _read_csv(spark: SparkSession, path: str, target_schema: StructType) -> DataFrame:
    # By default Spark also reads quoted empty strings as null. With a null marker that never
    # occurs in the data, only unquoted empty fields are null.
    null_marker = uuid.uuid4().hex
    raw_df = configure(spark).read.csv(
        path, **_CSV_OPTIONS, multiLine=True, nullValue=null_marker
    )
    # A schema passed to the reader would match columns by position; match by header name instead.
    return conform_to_schema(raw_df, target_schema)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Load the CSV of zone, borough and service area names."""
    return _read_csv(spark, path, schema.ZONE_LOOKUP)


def read_zone_shapes(spark: SparkSession, path: str) -> DataFrame:
    """Load the CSV of zone outlines, leaving them as WKT strings."""
    return _read_csv(spark, path, schema.ZONE_SHAPES)


def register_zone_views(
    spark: SparkSession, lookup_csv: str, shapes_csv: str
) -> ZoneDimensions:
    """Load both dimensions and register the ``taxi_zones`` and ``taxi_zone_shapes`` temp views."""
    zones = ZoneDimensions(
        read_zone_lookup(spark, lookup_csv), read_zone_shapes(spark, shapes_csv)
    )
    zones.lookup.createOrReplaceTempView("taxi_zones")
    zones.shapes.createOrReplaceTempView("taxi_zone_shapes")
    return zones
