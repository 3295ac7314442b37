"""File and folder operations on any Hadoop file system configured for the cluster."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_LISTING = pa.schema(
    {
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("ms", "UTC"),
    }
)

# Non-data files left by writers: commit markers, summary metadata, checksums and partial files.
_BOOKKEEPING = re.compile(
    r"_SUCCESS|_(common_)?metadata|_(started|committed)_\d+|\..+\.crc|\.[0-9a-f]{32}\.part"
    r"|.+\._COPYING_",
    re.DOTALL,
)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified URI of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_parent_path(spark: SparkSession, path: str) -> str:
    """Return the parent folder of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def get_basename(spark: SparkSession, path: str) -> str:
    """Return the final component of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).getName()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing file at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the files that Spark would read at ``path``, in sorted order."""
    files_df = spark.read.load(
        escape_glob(path), "binaryFile", recursiveFileLookup=True
    )
    return sorted(map(unquote, files_df.inputFiles()))


def parquet_schema(spark: SparkSession, path: str) -> str:
    """Return a Parquet file's schema as a string, reading only the footer."""
    package, (_, hadoop_path) = (
        spark._jvm.org.apache.parquet.hadoop,
        _resolve_hadoop_path(spark, path),
    )
    input_file = package.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(package.ParquetFileReader.open(input_file)) as reader:
        return reader.getFileMetaData().getSchema().toString()


def create_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent``."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, path)
    return path


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder under ``parent``. Only that folder is deleted on JVM exit."""
    path = create_unique_folder(spark, parent, prefix)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden folder under ``parent``. Only that folder is deleted after the block."""
    path = create_unique_folder(spark, parent, "_staging")
    try:
        yield path
    finally:
        remove_own_folder(spark, path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the name, size and modification time of each file in a folder, including empty files.

    Markers, checksums and partial files are excluded. All other files are listed, regardless of
    their name prefix.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = [
        {
            "file_name": status.getPath().getName(),
            "size_bytes": status.getLen(),
            "modified_at": status.getModificationTime(),
        }
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    ]
    data_entries = [
        entry for entry in entries if not _BOOKKEEPING.fullmatch(entry["file_name"])
    ]
    return spark.createDataFrame(pa.Table.from_pylist(data_entries, _LISTING))
