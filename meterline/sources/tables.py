"""Readers and writers for path-based tables that have no catalog entry."""

import logging
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType, TimestampNTZType

from meterline.functions.text import quoted
from meterline.session import configure, with_own_setting
from meterline.sources import files

log = logging.getLogger(__name__)

REPLACED_FOLDER = "_replaced"

# Formats that natively support atomic overwrites.
_TRANSACTIONAL_FORMATS = ("delta", "iceberg")

# Parquet write buffers cannot spill, so cap the number of open files per task.
_MAX_OPEN_FILES = 32
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table by path or URI. Timestamps without a time zone are interpreted as UTC.

    ``options`` are passed to both the reader and the file system, so they can include object
    store credentials.
    """
    df = configure(spark).read.load(path, file_format, schema, **(options or {}))
    ntz_columns = [
        field.name for field in df.schema if field.dataType == TimestampNTZType()
    ]
    if not ntz_columns:
        return df
    return df.withColumns(
        {name: col(quoted(name)).cast("timestamp") for name in ntz_columns}
    )


def read_paths(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read Parquet paths into one DataFrame, which is empty if ``paths`` is empty."""
    return configure(spark).read.schema(schema).parquet(*paths)


def _paths_overlap(uri: str, other_uri: str) -> bool:
    parsed_uris = urlsplit(uri), urlsplit(other_uri)
    path, other_path = (
        parts.netloc + unquote(parts.path).rstrip("/") + "/" for parts in parsed_uris
    )
    return path.startswith(other_path) or other_path.startswith(path)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if ``target`` equals, contains or is inside ``source``, to avoid overwriting input."""
    if _paths_overlap(
        files.qualified_uri(spark, source), files.qualified_uri(spark, target)
    ):
        raise ValueError(f"The target {target} overlaps the source {source}")


def write_table(
    df: DataFrame,
    path: str,
    *,
    file_format: str = "parquet",
    partition_by: str | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Overwrite the data and schema of the table at ``path``.

    Non-transactional formats are staged beside the table, then :func:`promote_staged_table` swaps
    them in. A failed write leaves the old table intact and no orphan files, and ``df`` may read
    from the old table.
    """
    spark = configure(df.sparkSession)
    writer = df.write.options(
        overwriteSchema=True, maxRecordsPerFile=rows_per_file or 0
    )
    if file_format in _TRANSACTIONAL_FORMATS:
        writer.save(path, file_format, "overwrite", partition_by)
        return
    with files.staging_folder(spark, files.get_parent_path(spark, path)) as staging:
        writer.save(f"{staging}/table", file_format, partitionBy=partition_by)
        promote_staged_table(spark, f"{staging}/table", path)


def promote_staged_table(spark: SparkSession, staged_path: str, path: str) -> None:
    """Promote the fully written table at ``staged_path`` by renaming it to ``path``.

    Any existing table is moved to the sibling ``_replaced`` folder rather than deleted. From there
    it can be restored, or expired by the storage retention policy.
    """
    parent = files.get_parent_path(spark, path)
    if not files.exists(spark, path):
        files.make_folder(spark, parent)
        files.move(spark, staged_path, path)
        return
    name = files.get_basename(spark, path)
    timestamp = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
    backup_path = f"{files.create_unique_folder(spark, f'{parent}/{REPLACED_FOLDER}', timestamp)}/{name}"
    files.move(spark, path, backup_path)
    try:
        files.move(spark, staged_path, path)
    except BaseException:
        files.move(spark, backup_path, path)
        raise
    log.info("The earlier table at %s is now at %s", path, backup_path)


def append_partitions(df: DataFrame, key: str, path: str) -> None:
    """Append rows to the Parquet partitions ``{path}/{key}={value}`` of a low-cardinality ``key``.

    By default each task would buffer all its rows, uncompressed, to sort them by the key. This uses
    one concurrent writer per value instead, and falls back to sorting if there are too many values.
    """
    configure(df.sparkSession)
    # Another thread's write fails if this setting changes between its planning and execution.
    with with_own_setting(df, _OPEN_FILES_SETTING, str(_MAX_OPEN_FILES)) as isolated_df:
        isolated_df.write.parquet(path, "append", partitionBy=key)


def write_tables_by_key(
    df: DataFrame, key: str, root: str, name_fn: Callable[[str], str]
) -> list[str]:
    """Write the rows for each ``key`` value to a separate table at ``{root}/{name_fn(value)}``.

    The input is read and written in a single pass with no shuffle, so a high-volume value is
    written by many tasks. Tables for other values are left unchanged, and no table is modified
    until all rows are staged. Returns the key values written, as strings.
    """
    spark = configure(df.sparkSession)
    with files.staging_folder(spark, root) as staging:
        append_partitions(df, key, staging)
        staged_paths = {
            path.rsplit("=", 1)[1]: path
            for path in files.glob(spark, f"{staging}/{key}=*")
        }
        for value, path in staged_paths.items():
            promote_staged_table(spark, path, f"{root}/{name_fn(value)}")
    return list(staged_paths)


def table_detail(
    spark: SparkSession, path: str, *, file_format: str = "parquet"
) -> DataFrame:
    """Describe a table in one row: format, location, size, mtime and file, row and column counts.

    Only the file listing and file footers are read; no column data is scanned.
    """
    df = read_table(spark, path, file_format=file_format)
    data_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return data_files.selectExpr(
        "count(*) AS num_files",
        "sum(length) AS size_bytes",
        "max(modificationTime) AS last_modified",
    ).select(
        lit(file_format).alias("format"),
        lit(path).alias("location"),
        "*",
        df.selectExpr("count(*)").scalar().alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
    )
