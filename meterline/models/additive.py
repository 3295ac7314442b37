"""Additive models over categorical features, fitted with MLlib and scored with column expressions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, coalesce, col, collect_set, expr, get, lit

from meterline.workspace import Snapshot, snapshot


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and one effect per feature level, held as plain data for easy serialization."""

    intercept: float
    effects: Mapping[str, Mapping[int, float]] = field(default_factory=dict)

    def score(self, features: Mapping[str, Column]) -> Column:
        """Sum the intercept and the row's effects. Levels unseen in training contribute 0."""
        terms = (
            _lookup_effect(effect, features[name])
            for name, effect in self.effects.items()
        )
        return sum(terms, lit(self.intercept))


def _lookup_effect(effects: Mapping[int, float], level: Column) -> Column:
    values = ", ".join(f"{effects.get(index, 0)}D" for index in range(max(effects) + 1))
    return coalesce(get(expr(f"array({values})"), level), lit(0.0))


def fit_additive(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    estimator: LinearRegression | LogisticRegression,
    *,
    penalty: float,
    untrained_score: float,
) -> AdditiveModel:
    """Fit ``label`` on ``features``, each a non-null int from 0 up to a few hundred.

    Rows with the same levels are pre-aggregated into one weighted row. The fit is identical, and
    the solver iterates over a table whose size does not grow with the row count. ``penalty`` is a
    ridge penalty on the summed loss, so it shrinks rare levels toward 0 and matters less with
    more data. For empty input, the model always returns ``untrained_score``.
    """
    labelled_df = df.withColumns({**features, "label": label.cast("double")})
    weighted = _aggregate_to_weighted_rows(
        labelled_df, list(features), isinstance(estimator, LogisticRegression)
    )
    if not weighted.rows:
        return AdditiveModel(untrained_score)
    levels = {
        name: weighted.metrics[name]
        for name in features
        if len(weighted.metrics[name]) > 1
    }
    if not levels:
        return AdditiveModel(weighted.metrics["overall_score"])

    solver = estimator.copy().setParams(
        weightCol="weight",
        regParam=penalty / weighted.metrics["examples"],
        standardization=False,
    )
    model = solver.fit(_with_indicator_features(weighted.frame, levels))
    coefficients = iter(model.coefficients.toArray().tolist())
    effects = {
        name: {level: next(coefficients) for level in observed}
        for name, observed in levels.items()
    }
    return AdditiveModel(model.intercept, effects)


def _aggregate_to_weighted_rows(
    df: DataFrame, feature_cols: list[str], is_binary: bool
) -> Snapshot:
    """Aggregate to one ``label`` and ``weight`` per level combination (and outcome, if binary)."""
    mean_sql = "sum(label * weight) / sum(weight)"
    log_odds_sql = "ln((sum(label * weight) + 0.5) / (sum((1 - label) * weight) + 0.5))"
    group_keys = (
        [*feature_cols, expr("label AS outcome")] if is_binary else feature_cols
    )
    return snapshot(
        df.groupBy(group_keys).agg(
            expr("avg(label) AS label"), expr("double(count(*)) AS weight")
        ),
        examples=F.sum("weight"),
        overall_score=expr(log_odds_sql if is_binary else mean_sql),
        **{name: array_sort(collect_set(name)) for name in feature_cols},
    )


def _with_indicator_features(
    weighted_df: DataFrame, levels: Mapping[str, list[int]]
) -> DataFrame:
    """One-hot encode observed levels as ``features``. An unused level would make the fit singular."""
    indexed_cols = [
        _lookup_effect(
            {level: index for index, level in enumerate(observed)}, col(name)
        ).alias(
            name, metadata={"ml_attr": {"type": "nominal", "num_vals": len(observed)}}
        )
        for name, observed in levels.items()
    ]
    indexed_df = weighted_df.select(*indexed_cols, "label", "weight")
    indicator_cols = [f"{name}_indicators" for name in levels]
    encoder = OneHotEncoder(
        inputCols=list(levels), outputCols=indicator_cols, dropLast=False
    )
    assembler = VectorAssembler(inputCols=indicator_cols, outputCol="features")
    return assembler.transform(encoder.fit(indexed_df).transform(indexed_df))
