"""File-based streaming sources, either live or replayed from a stored table."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_seconds
from pyspark.sql.types import StructType

from meterline.session import configure
from meterline.sources import files
from meterline.sources.tables import append_partitions
from meterline.workspace import scratch_folder

DEFAULT_REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_batch_bytes: int = 2**40,
) -> DataFrame:
    """Stream Parquet files from a directory, splitting any backlog by ``max_batch_bytes``.

    Overrides ``maxFileAge``, as by default Spark ignores files a week older than the newest.
    """
    return (
        configure(spark)
        .readStream.schema(schema)
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=max_batch_bytes,
            maxFileAge="36500d",
        )
        .parquet(input_dir)
    )


def replay(df: DataFrame, arrival_index: Column) -> Iterator[DataFrame]:
    """Replay stored rows as a file stream, in order of the integer ``arrival_index``.

    Yields the stream after moving each group of files into its input directory. Use this to run
    a streaming job over historical data.
    """
    spark = df.sparkSession
    replay_dir = scratch_folder(spark, "replay")
    append_partitions(
        df.withColumn("arrival", arrival_index), "arrival", f"{replay_dir}/waiting"
    )
    files.make_folder(spark, f"{replay_dir}/inbox")
    stream = read_parquet_stream(spark, f"{replay_dir}/inbox", df.schema)
    staged_paths = files.glob(spark, f"{replay_dir}/waiting/arrival=*")
    for index, path in sorted(
        (int(path.rsplit("=", 1)[1]), path) for path in staged_paths
    ):
        files.move(spark, path, f"{replay_dir}/inbox/{index}")
        yield stream


def replay_in_stored_order(
    df: DataFrame, arrivals: int = DEFAULT_REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Replay a file-backed DataFrame in order of row index within each source file."""
    max_file_rows = df.selectExpr("max(_metadata.row_index) + 1").scalar()
    return replay(df, floor(col("_metadata.row_index") * arrivals / max_file_rows))


def replay_in_time_order(
    df: DataFrame, time_col: str, arrivals: int = DEFAULT_REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Replay rows in equal intervals of a non-null ``time_col``. Ties arrive together."""
    epoch_seconds = unix_seconds(time_col)
    min_ts, max_ts = df.select(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    if min_ts is None:
        return iter(())
    return replay(
        df, floor((epoch_seconds - min_ts) * arrivals / (max_ts - min_ts + 1))
    )
