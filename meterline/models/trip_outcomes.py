"""Trip duration and tip probability models, using features available at pickup time."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, hour, log, log2, when

from meterline.functions.trips import (
    charged_amount,
    duration_seconds,
    is_plausible_trip,
    traffic_hour,
)
from meterline.models.additive import AdditiveModel, fit_additive
from meterline.schema import FIRST_UNKNOWN_ZONE

_CITY_SECONDS_PER_MILE = 300
_SHORTEST_MILES, _LONGEST_MILES = 0.125, 128
_VENDOR_HASH_BUCKETS = 256


def _encode_zone(prefix: str) -> Column:
    zone_col = f"{prefix}_location_id"
    return expr(
        f"IF({zone_col} BETWEEN 1 AND {FIRST_UNKNOWN_ZONE + 1}, int({zone_col}), 0)"
    )


def _clamp_distance() -> Column:
    return expr(
        f"least(greatest(trip_distance, {_SHORTEST_MILES}D), {_LONGEST_MILES}D)"
    )


def _bucketize_distance() -> Column:
    """Return a 1-based log-scale bucket (two per doubling), or 0 for null or non-positive distance."""
    bucket = (2 * log2(_clamp_distance() / _SHORTEST_MILES) + 1).cast("int")
    return when(expr("trip_distance > 0"), bucket).otherwise(0)


def split_by_date(trips: DataFrame, cutoff_date: str) -> tuple[DataFrame, DataFrame]:
    """Split trips into train (picked up before ``cutoff_date``) and test (on or after) sets."""
    is_train = col("pickup_datetime") < cutoff_date
    return trips.filter(is_train), trips.filter(~is_train)


def prepare_duration_data(trips: DataFrame) -> DataFrame:
    """Filter to trips with a plausible duration and distance, and add ``actual_seconds``."""
    return trips.filter(is_plausible_trip()).withColumn(
        "actual_seconds", duration_seconds()
    )


def _build_pace_features() -> dict[str, Column]:
    return {
        "traffic_hour": traffic_hour(),
        "distance_band": _bucketize_distance(),
        "pickup_zone": _encode_zone("pickup"),
        "dropoff_zone": _encode_zone("dropoff"),
    }


def fit_duration_model(train_df: DataFrame) -> AdditiveModel:
    """Fit log seconds per mile on the output of :func:`prepare_duration_data`.

    Rush hour and slow zones affect pace multiplicatively, so their effects are additive on a log
    scale. Predictions also target the median trip rather than being skewed by long delays.
    """
    return fit_additive(
        train_df,
        _build_pace_features(),
        log(col("actual_seconds") / _clamp_distance()),
        LinearRegression(solver="normal"),
        penalty=5,
        untrained_score=math.log(_CITY_SECONDS_PER_MILE),
    )


def with_predicted_duration(trips: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``predicted_seconds`` based on pickup time, pickup and dropoff zones, and distance."""
    return trips.withColumn(
        "predicted_seconds",
        exp(model.score(_build_pace_features())) * _clamp_distance(),
    )


def prepare_tip_data(trips: DataFrame) -> DataFrame:
    """Filter to card payments and add the ``tipped`` label. Only card tips are fully recorded."""
    card_df = trips.filter("payment_type = '1'").filter(
        charged_amount("tip_amount").isNotNull()
    )
    return card_df.selectExpr("*", "tip_amount > 0 AS tipped")


def _build_tip_features() -> dict[str, Column]:
    return {
        "vendor": expr(f"pmod(hash(vendor_id), {_VENDOR_HASH_BUCKETS})"),
        "pickup_hour": hour("pickup_datetime"),
        "distance_band": _bucketize_distance(),
        "pickup_zone": _encode_zone("pickup"),
    }


def fit_tip_model(train_df: DataFrame) -> AdditiveModel:
    """Fit tip log-odds on :func:`prepare_tip_data` output. Amounts are not used as features."""
    return fit_additive(
        train_df,
        _build_tip_features(),
        col("tipped"),
        LogisticRegression(family="binomial", tol=1e-4),
        penalty=3,
        untrained_score=0.0,
    )


def with_tip_probability(trips: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``tip_probability`` based on vendor, pickup time, pickup zone and distance."""
    return trips.withColumn(
        "tip_probability", 1 / (1 + exp(-model.score(_build_tip_features())))
    )
