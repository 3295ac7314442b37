"""Range clustering, which enables file skipping for filters on the clustering columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from meterline.functions.text import quoted

ROWS_PER_FILE = 8_000_000
_MIN_ROWS_PER_TASK = 1_000_000
_SAMPLES_PER_FILE = 128
_EXTRA_SAMPLES = 30_000


def get_file_count(row_count: int, rows_per_file: int) -> int:
    """Return the number of files needed to hold the rows, with a minimum of one."""
    return max(1, math.ceil(row_count / rows_per_file))


def get_clustered_file_count(
    spark: SparkSession, row_count: int, rows_per_file: int | None = None
) -> int:
    """Return the number of files for clustered output, where each file is sorted by one task.

    Unless ``rows_per_file`` sets the size explicitly, files exceed a million rows only once there
    is one file per core, and then grow up to ``ROWS_PER_FILE``.
    """
    if rows_per_file is not None:
        return get_file_count(row_count, rows_per_file)
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        get_file_count(row_count, _MIN_ROWS_PER_TASK),
    )
    return max(parallelism, get_file_count(row_count, ROWS_PER_FILE))


def cluster_by_range(
    df: DataFrame,
    cluster_cols: Sequence[str],
    files: int,
    row_count: int,
    split_ties: bool = True,
) -> DataFrame:
    """Range-partition by ``cluster_cols`` into at most ``files`` sorted, similarly sized partitions.

    The columns may have any orderable type. With multiple columns, each range of one column is
    subdivided by the next, so a filter on any one of them skips most files.

    Boundaries come from a sample of only those columns, whereas Spark's range partitioning would
    read all columns. Equal values share a partition, so ranges are disjoint. The exception is a
    skewed value with more rows than a range holds, such as the timestamp of a stuck clock. With
    ``split_ties``, it is salted by source file path and row index, so the ``row_count`` rows must
    be read from Parquet. Otherwise, it gets its own range once it would fill two.
    """
    assigned_df = df.withColumns(
        {
            "_row": xxhash64("_metadata.file_path", "_metadata.row_index"),
            "_range": lit(0),
        }
    )
    sample_rate = (_SAMPLES_PER_FILE * files + _EXTRA_SAMPLES) / max(row_count, 1)
    num_ranges = 1
    for level, column in enumerate(cluster_cols, start=1):
        num_splits = int(
            (files // num_ranges + 0.5) ** (1 / (len(cluster_cols) - level + 1))
        )
        if num_splits > 1:
            bounds_df = _compute_range_boundaries(
                assigned_df.filter(f"{_row_random_sql(0)} < {sample_rate}D"),
                column,
                num_splits,
                split_ties,
            )
            num_ranges *= num_splits
            assigned_df = _assign_ranges(
                assigned_df,
                _sort_key_sql(quoted(column), _row_random_sql(level)),
                bounds_df,
                num_ranges,
            )
    partitioned_df = assigned_df.repartitionById(num_ranges, col("_range"))
    return partitioned_df.drop("_row", "_range").sortWithinPartitions(
        *map(quoted, cluster_cols)
    )


def _row_random_sql(seed: int) -> str:
    """Return SQL for a deterministic per-row random number in [0, 1), independent across seeds."""
    return f"pmod(xxhash64(_row, {seed}), {2**52}) / {2**52}"


def _sort_key_sql(value_sql: str, salt_sql: str) -> str:
    """Return SQL for a salted sort key. Salt 0 sorts before all rows of a value, and 1 after."""
    return f"struct(_range AS parent, {value_sql} AS value, double({salt_sql}) AS lot)"


def _compute_range_boundaries(
    sample_df: DataFrame, column: str, num_splits: int, split_ties: bool
) -> DataFrame:
    """Return one row of sorted lower bounds dividing each sampled range into ``num_splits`` parts."""
    partition_clause = "PARTITION BY _range"
    fraction_sql = f"(part * total / {num_splits} - before) / count"
    salt_sql = f"IF({split_ties} AND count * {num_splits} > total, {fraction_sql}, round({fraction_sql}))"
    return (
        sample_df.groupBy("_range", col(quoted(column)).alias("value"))
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_clause} ORDER BY value) - count AS before",
            f"sum(count) OVER ({partition_clause}) AS total",
        )
        .selectExpr(
            "*",
            f"ceil(before * {num_splits} / total) AS first_part",
            f"ceil((before + count) * {num_splits} / total) - 1 AS last_part",
        )
        .filter("first_part <= last_part")
        .selectExpr("*", "explode(sequence(first_part, last_part)) AS part")
        .selectExpr(f"sort_array(collect_list({_sort_key_sql('value', salt_sql)}))")
    )


def _assign_ranges(
    df: DataFrame, key_sql: str, bounds_df: DataFrame, num_ranges: int
) -> DataFrame:
    """Set ``_range`` to the index of the last boundary at or before the key, by binary search."""
    df = df.withColumns(
        {"_key": expr(key_sql), "_cuts": bounds_df.scalar(), "_range": lit(0)}
    )
    for power in reversed(range((num_ranges - 1).bit_length())):
        candidate_sql = f"_range + {2**power}"
        next_range = expr(
            f"IF(get(_cuts, {candidate_sql}) <= _key, {candidate_sql}, _range)"
        )
        df = df.withColumn("_range", next_range)
    return df.drop("_key", "_cuts")
