"""Helpers that stage zone tables in the file formats published by the city."""

from pyspark.sql import DataFrame, SparkSession

from meterline.sources.dataset import load
from meterline.sources.geojson import stage_downloads
from meterline.sources.zone_csv import write_csv
from meterline.workspace import scratch_folder


def stage_csv(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export a table as CSV with a header, and return its path."""
    path = f"{scratch_folder(spark, 'csv')}/{table}.csv"
    write_csv(load(spark, data_dir, table), path)
    return path


def stage_geojson(downloads: DataFrame) -> str:
    """Save downloaded GeoJSON bodies as files, and return the staging directory."""
    staging_dir = f"{scratch_folder(downloads.sparkSession, 'geojson')}/zones"
    stage_downloads(downloads, staging_dir)
    return staging_dir
