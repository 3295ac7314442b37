"""Staging and loading of downloaded GeoJSON zone files."""

import uuid
from collections.abc import Iterable

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    lit,
    regexp_replace,
    replace,
)

from meterline.functions.geometry import geometry_from_geojson
from meterline.functions.text import parse_whole_number
from meterline.sources import files

# Hadoop URI schemes that PyArrow can write to, mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
_PLAIN_FILE_NAME = """IF(file_name IN ('', '.', '..') OR contains(file_name, '/'),
    raise_error(file_name || ' is not a plain file name'), file_name)"""

# Spark's readers skip names that start with _ or . or end in ._COPYING_, and fail on a colon.
_ESCAPES = {"%": "%25", ":": "%3A", "_": "%5F", ".": "%2E"}
_NEEDS_ESCAPE = {"%": "%", ":": ":", "_": r"\A_|_\z", ".": r"\A\."}

# Reading a JSON value as a string preserves its raw text, so one malformed feature cannot
# invalidate the whole file, and coordinate nesting depth can vary by geometry type.
_ENVELOPE = (
    "file struct<type: string, features: array<string>>, complete boolean, error string"
)
_FEATURE = """properties struct<location_id: string, zone: string, borough: string>,
              geometry struct<type: string, coordinates: string>"""
_STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "error"}


def stage_downloads(downloads: DataFrame, folder: str) -> None:
    """Write each ``body`` unchanged, as UTF-8, under its ``file_name`` in ``folder``.

    Existing files of the same name are overwritten. Spark's writers generate file names and append
    a newline, so the executors write the files directly. On file systems that only Hadoop
    supports, the driver writes them instead, fetching one partition at a time.
    """
    spark = downloads.sparkSession
    validated_df = downloads.selectExpr(_PLAIN_FILE_NAME, "binary(body)")
    files.make_folder(spark, folder)
    scheme, location = files.qualified_uri(spark, folder).split(":", 1)
    if scheme in _ARROW_SCHEMES:
        _save_from_executors(validated_df, f"{_ARROW_SCHEMES[scheme]}:{location}")
    else:
        for name, content in validated_df.toLocalIterator():
            files.write_file(spark, f"{folder}/{name}", content)


def with_escaped_file_names(downloads: DataFrame) -> DataFrame:
    """Percent-encode ``file_name`` so Spark can read the file. This module's readers decode it."""
    name = col("file_name")
    for character, pattern in _NEEDS_ESCAPE.items():
        name = regexp_replace(name, pattern, _ESCAPES[character])
    return downloads.withColumn("file_name", name)


def _with_unescaped_file_names(staged: DataFrame) -> DataFrame:
    name = col("file_name")
    for character, escape in reversed(_ESCAPES.items()):
        name = replace(name, lit(escape), lit(character))
    return staged.withColumn("file_name", name)


def _save_from_executors(files_df: DataFrame, folder_uri: str) -> None:
    # Nested functions are pickled by value, so executors do not need this library installed.
    # Write to a temp file and rename it, so failed or retried tasks leave no half-written output.
    def write_partition(rows: Iterable[Row]) -> None:
        fs, root = FileSystem.from_uri(folder_uri)
        for name, content in rows:
            temp_path = f"{root}/.{uuid.uuid4().hex}.part"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content)
            fs.move(temp_path, f"{root}/{name}")

    files_df.foreachPartition(write_partition)


def _read_feature_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``features`` of each file that is a complete FeatureCollection."""
    # The parser reaches the trailing ``complete`` field only if the file is one whole JSON value.
    wrapped_json = expr("""concat('{"file":', string(content), ',"complete":true}')""")
    return (
        spark.read.load(folder, "binaryFile")
        .select("path", inline(array(from_json(wrapped_json, _ENVELOPE, _STRICT_JSON))))
        .filter("complete AND error IS NULL AND file.type = 'FeatureCollection'")
        .selectExpr("substring_index(path, '/', -1) AS file_name", "file.features")
        .filter("features IS NOT NULL")
        .transform(_with_unescaped_file_names)
    )


def read_geojson_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of GeoJSON files into one row per feature, with its parsed ``outline``.

    Failed downloads, such as truncated files and error pages, produce no rows;
    :func:`find_unreadable_files` lists them.
    """
    return (
        _read_feature_collections(spark, folder)
        .selectExpr("file_name", "posexplode(features) AS (position, text)")
        .select("file_name", "position", inline(array(from_json("text", _FEATURE))))
        .select("file_name", "position", "properties.*", "geometry.*")
        .select(
            "file_name",
            expr("position + 1 AS feature_no"),
            parse_whole_number("location_id").alias("location_id"),
            "zone",
            "borough",
            expr("type AS geometry_type"),
            geometry_from_geojson("type", "coordinates").alias("outline"),
        )
    )


def find_unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files whose content or name prevents reading them as a FeatureCollection."""
    readable_files = _read_feature_collections(spark, folder).select("file_name")
    all_files = _with_unescaped_file_names(files.list_files(spark, folder))
    return all_files.join(readable_files, "file_name", "left_anti")
