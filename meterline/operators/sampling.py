"""Stratified sampling with an exact sample size per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterline.workspace import snapshot


def sample_per_group(
    df: DataFrame, key: str, size: int, random_value: Column, *, oversample: float = 2.5
) -> DataFrame:
    """Sample the ``size`` rows with the lowest ``random_value`` in each group.

    Null keys form their own group. ``random_value`` must be uniform between 0 and 1, and
    deterministic across task retries. ``sample_weight`` is the number of input rows that each
    sampled row represents.

    A group of n rows shuffles only those with a random value below ``oversample * size / n``, so
    a large group costs no more than a small one. In the very unlikely case that too few rows
    pass, sampling is retried with a higher threshold, which does not change the final sample.
    """
    group_counts = snapshot(
        df.groupBy(col(key).alias("_group")).agg(expr("count(*) AS _rows")),
        wanted=expr(f"coalesce(sum(least(_rows, {size:d})), 0)"),
    )
    candidates = df.withColumn("_draw", random_value).join(
        group_counts.as_lookup(), col(key).eqNullSafe(col("_group"))
    )
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("_draw"))
    threshold = oversample * (size + 10)
    while True:
        sample = snapshot(
            candidates.filter(f"_draw * _rows <= {threshold}")
            .withColumn("_place", row_number)
            .filter(f"_place <= {size:d}")
            .select(
                *df.columns, expr(f"_rows / least(_rows, {size:d}) AS sample_weight")
            )
        )
        if sample.rows >= group_counts.metrics["wanted"]:
            return sample.frame
        threshold *= 4
