"""The standard data folder layout: each table is stored at ``{folder}/{name}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from meterline import schema
from meterline.sources.tables import read_table

TABLES = {
    "curated_trips": schema.TRIPS,
    "raw_trips": schema.FEED,
    "monthly_trips": schema.DELIVERIES,
    "zone_lookup": schema.ZONE_LOOKUP,
    "zone_shapes": schema.ZONE_SHAPES,
    "zone_geojson": schema.DOWNLOADS,
    "holidays": schema.HOLIDAYS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named table with its declared schema, avoiding a schema inference job."""
    return read_table(spark, table_path(data_dir, name), TABLES[name])


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated trip table, the input to most analyses."""
    return load(spark, data_dir, "curated_trips")
