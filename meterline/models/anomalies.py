"""Peer-group anomaly scoring, used to prioritize trips for audit.

Each signal is compared with the median and interquartile range of comparable trips. Unlike the
mean and standard deviation, these are robust to the outliers being detected. Small peer groups
are shrunk toward their parent group, so anomalies on rare routes or rate codes are still found.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, expr, rint
from pyspark.sql.types import DoubleType

from meterline.functions.trips import (
    duration_seconds,
    finite_or_null,
    month_start,
    traffic_hour,
)
from meterline.operators.quantiles import histogram_percentiles
from meterline.schema import ROUTE_COLUMNS, TRIPS
from meterline.workspace import Snapshot, snapshot


class _Signal(NamedTuple):
    value: str
    peers: tuple[str, ...]
    least_spread: float


# ``peers`` defines a hierarchy: starting citywide, each column narrows the group.
# asinh compares by ratio, like a logarithm, but is also defined for zero and negative values.
_SIGNALS = {
    "distance_for_route": _Signal(
        value="asinh(trip_distance)",
        peers=ROUTE_COLUMNS,
        least_spread=0.15,
    ),
    "time_for_distance": _Signal(
        value="asinh(_seconds / 60) - asinh(4 * trip_distance)",
        peers=("_hour",),
        least_spread=0.15,
    ),
    "fare_for_ride": _Signal(
        value="asinh(4 * fare_amount / (3 + 2 * abs(trip_distance)))",
        peers=("rate_code_id",),
        least_spread=0.1,
    ),
    "tip_for_fare": _Signal(
        value="asinh(5 * tip_amount / (1 + abs(fare_amount)))",
        peers=("payment_type",),
        least_spread=0.25,
    ),
    "unexplained_charge": _Signal(
        value="asinh(total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount)",
        peers=("_month",),
        least_spread=0.75,
    ),
}
_NUMERIC_COLUMNS = [field.name for field in TRIPS if field.dataType == DoubleType()]
_BINS_PER_UNIT = 50
_NORMAL_IQR = 1.349
# Group size at which a group's own statistics and its parent's have equal weight.
_SHRINKAGE_PEER_COUNT = 8
# Deviation assigned to values that cannot be real meter readings.
_FAULT_SCORE = 100


def _peer_group_keys_sql(signal_name: str) -> list[str]:
    """Return SQL for a trip's peer group keys, ordered from citywide to most specific."""
    keys = [f"{column}, {column} IS NULL" for column in _SIGNALS[signal_name].peers]
    signal_id = str(list(_SIGNALS).index(signal_name))
    return [
        f"xxhash64({', '.join([signal_id, *keys[:depth]])})"
        for depth in range(len(keys) + 1)
    ]


def _compute_peer_quartiles(trips: DataFrame) -> DataFrame:
    """Compute quartiles per ``peers`` group, with its ``depth`` and parent group (``wider``).

    Trips are counted only at the finest grain, then rolled up to the parent groups.
    """
    group_keys = {name: _peer_group_keys_sql(name) for name in _SIGNALS}
    level_cols = [
        f"level_{depth}" for depth in range(max(map(len, group_keys.values())))
    ]
    stack_args = ", ".join(
        ", ".join(
            [_SIGNALS[name].value, *keys, *["NULL"] * (len(level_cols) - len(keys))]
        )
        for name, keys in group_keys.items()
    )
    histogram_df = (
        trips.selectExpr(
            f"stack({len(group_keys)}, {stack_args}) AS (value, {', '.join(level_cols)})"
        )
        .select(
            *level_cols,
            rint(finite_or_null("value") * _BINS_PER_UNIT).cast("int").alias("step"),
        )
        .filter("step IS NOT NULL")
        .groupBy(*level_cols, "step")
        .count()
        .select("step", "count", array_compact(array(*level_cols)).alias("chain"))
        .selectExpr("*", "posexplode(chain) AS (depth, peers)")
        .groupBy("peers", "depth", expr("get(chain, depth - 1) AS wider"), "step")
        .agg(expr("sum(count) AS count"))
    )
    quartiles = {"low": 25, "middle": 50, "high": 75}
    return histogram_percentiles(
        histogram_df, ["peers", "depth", "wider"], "step", quartiles
    )


def _compute_peer_baselines(trips: DataFrame) -> Snapshot:
    """Compute each group's median (``usual``) and ``spread``, shrunk toward its parent groups."""
    group_stats_df = snapshot(
        _compute_peer_quartiles(trips).selectExpr(
            "peers",
            "depth",
            "wider",
            f"1 / (1 + pow({_SHRINKAGE_PEER_COUNT} / count, 2)) AS reliance",
            f"middle / {_BINS_PER_UNIT} AS usual",
            f"greatest(high - low, 1) / {_BINS_PER_UNIT * _NORMAL_IQR}D AS spread",
        )
    ).frame
    level_dfs = [group_stats_df.filter("depth = 0").select("peers", "usual", "spread")]
    for _ in range(max(len(signal.peers) for signal in _SIGNALS.values())):
        level_dfs.append(
            group_stats_df.join(
                level_dfs[-1].toDF("wider", "wider_usual", "wider_spread"), "wider"
            ).selectExpr(
                "peers",
                "reliance * usual + (1 - reliance) * wider_usual AS usual",
                "pow(spread, reliance) * pow(wider_spread, 1 - reliance) AS spread",
            )
        )
    return snapshot(reduce(DataFrame.union, level_dfs))


def with_anomaly_scores(trips: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``main_reason`` and a signed deviation per signal to every trip.

    A deviation is a robust z-score relative to the trip's peers, and is null if the value is
    missing. ``impossible_number`` is 100 if any numeric value is NaN, infinite or large enough to
    overflow, else 0. The score is the L2 norm of the deviations: about 2 for a typical trip, and
    worth reviewing from about 6. ``main_reason`` names the largest absolute deviation.
    """
    df = trips.withColumns(
        {"_hour": traffic_hour(), "_month": month_start("pickup_datetime")}
    )
    baselines_df = _compute_peer_baselines(
        df.withColumn("_seconds", duration_seconds())
    ).as_lookup()
    for name in _SIGNALS:
        lookup_df = baselines_df.toDF(
            *(f"{name}_{column}" for column in baselines_df.columns)
        )
        df = df.join(
            lookup_df, expr(f"{name}_peers = {_peer_group_keys_sql(name)[-1]}"), "left"
        )
    deviations = {
        name: expr(f"({value} - {name}_usual) / greatest({name}_spread, {min_spread}D)")
        for name, (value, _, min_spread) in _SIGNALS.items()
    }
    # NaN sorts above all other numbers, and values above 1e150 risk overflow when squared.
    max_abs_sql = f"greatest({', '.join(f'abs({name})' for name in _NUMERIC_COLUMNS)})"
    deviations["impossible_number"] = expr(
        f"IF({max_abs_sql} > 1e150, {_FAULT_SCORE}D, 0D)"
    )
    sum_squares_sql = " + ".join(f"coalesce({name} * {name}, 0)" for name in deviations)
    magnitudes_sql = ", ".join(f"abs({name})" for name in deviations)
    reason_clauses = " ".join(f"WHEN abs({name}) THEN '{name}'" for name in deviations)
    return (
        df.withColumn("_seconds", duration_seconds())
        .withColumns(deviations)
        .withColumns({name: finite_or_null(name) for name in _SIGNALS})
        .selectExpr("*", f"nullif(greatest({magnitudes_sql}), 0) AS _largest")
        .selectExpr(
            *trips.columns,
            f"sqrt({sum_squares_sql}) AS anomaly_score",
            f"CASE _largest {reason_clauses} END AS main_reason",
            *deviations,
        )
    )
