"""Deterministic, size-limited stratified sampling for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_distinct, lit, pmod, row_number, xxhash64

from meterline.llm.frames import materialize

_HASH_RANGE = 1 << 53


def sample_per_label(
    df: DataFrame, label_col: str, sample_key: Column, size: int
) -> DataFrame:
    """Sample up to ``size`` distinct rows per ``label_col`` value by hashing ``sample_key``.

    Adds a 1-based ``rank`` and ``population``, the number of distinct keys with that label. Each
    label is prefiltered to slightly more than ``size`` rows before ranking, to avoid shuffling all
    rows of a frequent label into one task. Rows with a null label are dropped.
    """
    hashed_df = df.filter(col(label_col).isNotNull()).withColumn(
        "draw", pmod(xxhash64(sample_key), lit(_HASH_RANGE)) / _HASH_RANGE
    )
    label_counts = materialize(
        hashed_df.groupBy(label_col).agg(count_distinct("draw").alias("population"))
    )
    rank_window = Window.partitionBy(label_col).orderBy("draw", *df.columns)
    return (
        hashed_df.join(label_counts.as_lookup(), label_col)
        .filter(col("draw") * col("population") < size + 6 * size**0.5 + 12)
        .distinct()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= size)
        .drop("draw")
    )
