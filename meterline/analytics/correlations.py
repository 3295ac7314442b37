"""Pairwise correlations between numeric trip columns."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterline.functions.trips import duration_seconds, finite_or_null
from meterline.operators.quantiles import mean_ranks
from meterline.workspace import as_lookup, snapshot

CORRELATION_COLUMNS = (
    "duration",
    "fare_amount",
    "passenger_count",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "trip_distance",
)


def compute_trip_correlations(trips: DataFrame) -> DataFrame:
    """Compute ``pearson`` and exact ``spearman`` for each pair of ``CORRELATION_COLUMNS``.

    Only trips with finite values in all these columns are included. Both coefficients are null if
    either column is constant. Ranks are computed on distinct values to avoid sorting the trips.
    """
    measures = (
        trips.withColumn("duration", duration_seconds())
        .selectExpr(*(f"double({name}) AS {name}" for name in CORRELATION_COLUMNS))
        .select(*(finite_or_null(name).alias(name) for name in CORRELATION_COLUMNS))
        .dropna()
    )
    stack_args = ", ".join(
        f"{index}, {name}" for index, name in enumerate(CORRELATION_COLUMNS)
    )
    unpivoted = measures.selectExpr(
        f"stack({len(CORRELATION_COLUMNS)}, {stack_args}) AS (measure, value)"
    )
    metric_exprs = {}
    for index, name in enumerate(CORRELATION_COLUMNS):
        metric_exprs[f"{name}_values"] = expr(f"count_if(measure = {index})")
        metric_exprs[f"{name}_largest"] = expr(
            f"max(IF(measure = {index}, abs(value), 0))"
        )
    ranks = snapshot(mean_ranks(unpivoted, ["measure"], "value"), **metric_exprs)

    for index, name in enumerate(CORRELATION_COLUMNS):
        column_ranks = (
            ranks.frame.filter(f"measure = {index}")
            .drop("measure")
            .toDF(name, f"{name}_rank")
        )
        # Scale to [-1, 1] so that extreme meter values cannot overflow the sum of squares.
        scaled = col(name) / (ranks.metrics[f"{name}_largest"] or 1.0)
        measures = measures.join(
            as_lookup(column_ranks, ranks.metrics[f"{name}_values"]), name
        )
        measures = measures.withColumn(name, scaled)

    def build_corr_sql(col_a: str, col_b: str, suffix: str) -> str:
        has_variance = (
            min(ranks.metrics[f"{col_a}_values"], ranks.metrics[f"{col_b}_values"]) > 1
        )
        return (
            f"corr({col_a}{suffix}, {col_b}{suffix})"
            if has_variance
            else "double(NULL)"
        )

    pair_structs = ", ".join(
        f"""struct('{col_a}' AS measure_a, '{col_b}' AS measure_b, count(*) AS trip_count,
                   {build_corr_sql(col_a, col_b, "")} AS pearson,
                   {build_corr_sql(col_a, col_b, "_rank")} AS spearman)"""
        for col_a, col_b in combinations(CORRELATION_COLUMNS, 2)
    )
    return measures.selectExpr(f"array({pair_structs}) AS pairs").selectExpr(
        "inline(pairs)"
    )
