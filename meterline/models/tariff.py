"""Estimation of the meter tariff from observed fares."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterline.functions.trips import duration_seconds, is_plausible_trip

# Relative tolerance: a smaller determinant or residual is floating-point noise and treated as 0.
_EPSILON = 1e-13

_MOMENTS = {
    "mean_miles": "avg(miles)",
    "mean_minutes": "avg(minutes)",
    "mean_fare": "avg(fare)",
    "var_miles": "IF(min(miles) < max(miles), var_pop(miles), 0)",
    "var_minutes": "IF(min(minutes) < max(minutes), var_pop(minutes), 0)",
    "var_fare": "var_pop(fare)",
    "miles_minutes": "covar_pop(miles, minutes)",
    "miles_fare": "covar_pop(miles, fare)",
    "minutes_fare": "covar_pop(minutes, fare)",
}


def fit_tariff(trips: DataFrame) -> DataFrame:
    """Fit ``base_fare``, ``per_mile`` and ``per_minute`` per year by least squares, with ``rmse``.

    Only plausible trips at the metered rate are used. All years are fitted in one aggregation of
    centred moments, from which the normal equations are solved in closed form. All four values
    are null if distance and duration are collinear or either is constant.
    """
    metered_df = trips.filter(is_plausible_trip()).filter(
        "rate_code_id = '1' AND fare_amount > 0 AND fare_amount <= 200"
    )
    moments_df = (
        metered_df.withColumnsRenamed({"trip_distance": "miles", "fare_amount": "fare"})
        .withColumn("minutes", duration_seconds() / 60)
        .groupBy(expr("year(pickup_datetime) AS year"))
        .agg(
            expr("count(*) AS trip_count"),
            *(expr(f"{moment} AS {name}") for name, moment in _MOMENTS.items()),
        )
    )
    return (
        moments_df.selectExpr(
            "*", "var_miles * var_minutes - miles_minutes * miles_minutes AS det"
        )
        .withColumn(
            "det", expr(f"IF(det > {_EPSILON} * var_miles * var_minutes, det, NULL)")
        )
        .selectExpr(
            "*",
            "(miles_fare * var_minutes - minutes_fare * miles_minutes) / det AS per_mile",
            "(minutes_fare * var_miles - miles_fare * miles_minutes) / det AS per_minute",
        )
        .selectExpr(
            "*",
            "var_fare - per_mile * miles_fare - per_minute * minutes_fare AS residual",
        )
        .selectExpr(
            "year",
            "trip_count",
            "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS base_fare",
            "per_mile",
            "per_minute",
            f"sqrt(IF(residual <= {_EPSILON} * var_fare, 0, residual)) AS rmse",
        )
    )
