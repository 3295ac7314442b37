"""Queries that fit models. Predictions are made on held-out trips."""

from pyspark.sql import DataFrame, SparkSession

from meterline.models import anomalies, forecast, rhythms, tariff, trip_outcomes
from meterline.schema import ROUTE_COLUMNS
from meterline.sources.dataset import load, load_trips

FIRST_HELD_OUT_DATE = "2019-07-01"


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's base fare, per-mile rate and per-minute rate from charged fares.

    The estimates can be compared with the official tariff.
    """
    return tariff.fit_tariff(load_trips(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual trip durations from July 2019 onwards.

    The model is trained on earlier trips and can be used to estimate arrival times.
    """
    trips = trip_outcomes.prepare_duration_data(load_trips(spark, data_dir))
    train, test = trip_outcomes.split_by_date(trips, FIRST_HELD_OUT_DATE)
    model = trip_outcomes.fit_duration_model(train)
    return trip_outcomes.with_predicted_duration(test, model).select(
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "trip_distance",
        "actual_seconds",
        "predicted_seconds"
    )


def card_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on card payments before July 2019 and predict tip probability for the rest."""
    payments = trip_outcomes.prepare_tip_data(load_trips(spark, data_dir))
    train, test = trip_outcomes.split_by_date(payments, FIRST_HELD_OUT_DATE)
    model = trip_outcomes.fit_tip_model(train)
    return trip_outcomes.with_tip_probability(test, model).select(
        "vendor_id",
        "pickup_datetime",
        *ROUTE_COLUMNS,
        "trip_distance",
        "tipped",
        "tip_probability"
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the four-week forecast of daily pickups per zone on the last 28 days."""
    return forecast.backtest(
        load_trips(spark, data_dir), load(spark, data_dir, "holidays")
    )


def zone_rhythm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly pickup profiles.

    Zones in the same cluster can share a shift plan regardless of location.
    """
    return rhythms.cluster_hourly_profiles(load_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its anomaly score relative to comparable trips and the main reason.

    Auditors can use the scores to prioritise which meters to inspect.
    """
    return anomalies.with_anomaly_scores(load_trips(spark, data_dir))
