"""Exact per-group quantiles, computed from histograms rather than individual rows."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from meterline.functions.text import quoted
from meterline.workspace import Snapshot, snapshot

_NUM_BUCKETS = 2**14


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *,
    interpolate: bool = True,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute percentiles of ``value_col`` per ``keys``, using ``count`` as each row's frequency.

    Returns the keys, the group's total ``count``, one column per entry of ``percentiles`` and the
    extra aggregates in ``also``. Percentile p is at zero-based position p(n-1)/100 of the sorted
    values, computed with integer arithmetic. A position between two values is interpolated
    linearly, or takes the lower value if ``interpolate`` is false.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_sum = F.sum("count")

    def percentile_expr(name: str, percent: int) -> Column:
        lower, upper = (
            f"min({quoted(value_col)}) FILTER (WHERE _upto > ({percent:d} * (_n - 1) + {offset}) DIV 100)"
            for offset in (0, 99)
        )
        if not interpolate:
            return expr(f"{lower} AS {quoted(name)}")
        fraction = f"({percent:d} * (sum(count) - 1) % 100) / 100"
        return expr(f"{lower} + ({upper} - {lower}) * {fraction} AS {quoted(name)}")

    return (
        histogram.withColumns(
            {"_upto": count_sum.over(running_window), "_n": count_sum.over(full_window)}
        )
        .groupBy(*keys)
        .agg(
            count_sum.alias("count"),
            *(percentile_expr(*entry) for entry in percentiles.items()),
            *also,
        )
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *,
    interpolate: bool = True,
) -> DataFrame:
    """Compute exact percentiles per ``keys`` of a discrete column, such as whole seconds.

    Pre-aggregating by group and value spreads a skewed group across all tasks. A single task then
    sorts only the group's distinct values, regardless of its row count. Nulls are ignored. See
    :func:`histogram_percentiles` for the output columns.
    """
    histogram = df.dropna(subset=[value_col]).groupBy(*keys, value_col).count()
    return histogram_percentiles(
        histogram, keys, value_col, percentiles, interpolate=interpolate
    )


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> Snapshot:
    """Compute the ``count`` and exact ``median`` of finite doubles per non-null ``keys``.

    Even-sized groups use the lower middle value. A group's values may all be distinct, so they
    are counted in narrow buckets, and only the bucket containing the median is subdivided, until
    it holds one distinct value. Amounts in cents usually resolve in the first pass.
    """
    value_sql = quoted(value_col)
    sub_bucket_sql = (
        f"floor(({value_sql} - median) / (_high - median) * {_NUM_BUCKETS})"
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_band")
    unresolved_count = expr("count_if(median < _high)")

    def count_by_bucket(
        candidates: DataFrame, bucket_sql: str, *extra_keys: str
    ) -> DataFrame:
        return candidates.groupBy(
            *keys, *extra_keys, expr(f"{bucket_sql} AS _band")
        ).agg(
            expr("count(*) AS _rows"),
            expr(f"min({value_sql}) AS median"),
            expr(f"max({value_sql}) AS _high"),
        )

    def select_median_bucket(buckets: DataFrame) -> DataFrame:
        rank_offset = F.sum("_rows").over(bucket_window) - col("_rows")
        ranked = buckets.withColumn("_rank", col("_rank") - rank_offset)
        return ranked.filter("_rank >= 0 AND _rank < _rows").drop("_band", "_rows")

    buckets = (
        count_by_bucket(df, _bucket_sql(value_sql))
        .withColumn("count", F.sum("_rows").over(Window.partitionBy(*keys)))
        .withColumn("_rank", expr("(count - 1) DIV 2"))
    )
    state = snapshot(select_median_bucket(buckets), unsettled=unresolved_count)
    while state.metrics["unsettled"]:
        candidates = df.join(state.as_lookup(), list(keys)).filter(
            f"median < _high AND {value_sql} BETWEEN median AND _high"
        )
        refined = select_median_bucket(
            count_by_bucket(candidates, sub_bucket_sql, "count", "_rank")
        )
        resolved = state.frame.filter("median = _high")
        state = state.advance(resolved.unionByName(refined), unsettled=unresolved_count)
    return replace(
        state, frame=state.frame.select(*keys, "count", "median"), metrics={}
    )


def mean_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the 1-based ``rank`` of each distinct finite value per non-null ``keys``.

    Ties get their average rank. Values are ranked within narrow buckets and offset by the
    cumulative count of earlier buckets, which avoids sorting a whole group in one task.
    """
    counts = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("_band", expr(_bucket_sql(quoted(value_col))))
    )
    rank_offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_band")) - col(
        "count"
    )
    buckets = counts.groupBy(*keys, "_band").agg(F.sum("count").alias("count"))
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    rank = col("_below") + running_count - (col("count") - 1) / 2
    ranked = counts.join(
        buckets.select(*keys, "_band", rank_offset.alias("_below")), [*keys, "_band"]
    )
    return ranked.select(*keys, value_col, rank.alias("rank"))


def _bucket_sql(value_sql: str) -> str:
    """Build SQL for the order-preserving, log-scale bucket index of a finite number."""
    return f"floor(signum({value_sql}) * log1p(abs({value_sql})) * {_NUM_BUCKETS})"


def with_quantile_classes(
    df: DataFrame, count_col: str, num_classes: int = 5
) -> DataFrame:
    """Add quantile classes for a choropleth legend, with roughly equal row counts per class.

    Class breaks are the distinct, linearly interpolated quantiles of the integer ``count_col``.
    ``class_index`` is the number of breaks below the row's count and ``class_upper`` is the next
    break, so equal counts share a class. Intended for map layers, which have one row per outline.
    """
    fractions = ", ".join(f"{i} / {num_classes:d}" for i in range(1, num_classes + 1))
    # Scaling by the number of classes makes every break an integer. Rounding then removes the
    # floating-point error that would misclassify a count lying exactly on a break.
    scaled = f"{quoted(count_col)} * {num_classes:d}"
    breaks = f"transform(percentile({scaled}, array({fractions})) OVER (), edge -> bigint(rint(edge)))"
    return (
        df.selectExpr("*", f"array_distinct({breaks}) AS _edges")
        .selectExpr(
            "*", f"size(filter(_edges, edge -> edge < {scaled})) AS class_index"
        )
        .selectExpr(
            "* EXCEPT (_edges)", f"_edges[class_index] / {num_classes:d} AS class_upper"
        )
    )
