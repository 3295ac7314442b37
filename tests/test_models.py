"""Tests that models recover known patterns from synthetic trips without data leakage."""

import math
import random
from datetime import date, timedelta

import pytest

from meterline import schema
from meterline.models import trip_outcomes
from meterline.models.anomalies import with_anomaly_scores
from meterline.models.forecast import forecast_pickups
from meterline.models.rhythms import cluster_hourly_profiles
from meterline.models.tariff import fit_tariff
from tests.support import (
    assert_same_rows,
    parse_datetime,
    frame,
    collect_pandas,
    collect_rows,
    trips,
)

HISTORY_SCHEMA = "pickup_location_id double, date date, pickups bigint"


def make_trip(start: str, miles: float, minutes: float, **overrides) -> dict:
    fare = 2.5 + 2 * miles + 0.25 * minutes
    return {
        "pickup_datetime": start,
        "dropoff_datetime": parse_datetime(start) + timedelta(minutes=minutes),
        "trip_distance": miles,
        "fare_amount": fare,
        "total_amount": fare + 1.75,
        **overrides,
    }


def test_fit_tariff_recovers_coefficients_and_returns_null_when_underdetermined(spark):
    varied = [
        make_trip("2018-05-01", miles, minutes)
        for miles, minutes in ((1, 9), (3, 7), (6, 30))
    ]
    constant_speed = [make_trip("2019-05-01", n / 10, 3 * n) for n in range(1, 9)]
    constant_distance = [
        make_trip("2020-05-01", 0.7, minutes) for minutes in range(1, 9)
    ]
    assert_same_rows(
        fit_tariff(
            trips(
                spark,
                *varied,
                *constant_speed,
                *constant_distance,
                make_trip("2021-05-01", 1, 5),
            )
        ),
        [
            (2018, 3, 2.5, 2.0, 0.25, 0.0),
            *(
                (year, n, None, None, None, None)
                for year, n in ((2019, 8), (2020, 8), (2021, 1))
            ),
        ],
    )


def test_duration_model_learns_rush_hour_and_handles_unseen_zones(spark):
    rush_trip = make_trip("2018-01-10 08:00", 2, 20)
    night_trip = make_trip("2018-01-10 02:00", 2, 5)
    train_df = trip_outcomes.prepare_duration_data(
        trips(spark, *[rush_trip, night_trip] * 500)
    )
    model = trip_outcomes.fit_duration_model(train_df)
    unseen_zones = {"pickup_location_id": None, "dropoff_location_id": 1e99}
    predictions_df = trip_outcomes.with_predicted_duration(
        trips(spark, rush_trip, night_trip | unseen_zones), model
    )
    assert list(collect_pandas(predictions_df).predicted_seconds) == pytest.approx(
        [1200, 300], rel=0.03
    )


@pytest.mark.parametrize(
    ("tips", "share"), [([1.0], 1), ([0.0], 0), ([0.0, 1.0, 1.0, 1.0], 0.75)]
)
@pytest.mark.parametrize("vendors", ["1", "12"])
def test_tip_model_predicts_base_rate_without_signal(spark, tips, share, vendors):
    overrides = [
        {"tip_amount": tip, "vendor_id": vendor} for tip in tips for vendor in vendors
    ]
    train_df = trip_outcomes.prepare_tip_data(trips(spark, *overrides * 100))
    scored_df = trip_outcomes.with_tip_probability(
        train_df, trip_outcomes.fit_tip_model(train_df)
    )
    assert collect_pandas(scored_df).tip_probability.to_numpy() == pytest.approx(
        share, abs=0.02
    )


def test_forecast_learns_calendar_effects_and_ignores_outliers_and_future_data(spark):
    start = date(2019, 3, 1)
    holidays = [date(2018, 6, 5), date(2018, 11, 8), date(2019, 3, 6)]

    def get_expected_pickups(zone: float, day: date) -> int:
        baseline = {1.0: 10_000, 2.0: 40_000 if day.weekday() >= 5 else 20_000}[zone]
        return baseline // 2 if day in holidays else baseline

    days = [start + timedelta(n) for n in range(-420, 14)]
    history = [
        (z, day, get_expected_pickups(z, day) if day < start else 7)
        for z in (1.0, 2.0)
        for day in days
    ]
    history[410] = (1.0, days[410], 10**9)
    holidays_df = frame(
        spark, schema.HOLIDAYS, [(day, "Made-up Day") for day in holidays]
    )
    forecasts = collect_rows(
        forecast_pickups(frame(spark, HISTORY_SCHEMA, history), holidays_df, start, 14)
    )
    assert len(forecasts) == 28
    for zone, day, forecast in forecasts:
        assert forecast == pytest.approx(get_expected_pickups(zone, day), rel=0.02)


def forecast_four_weeks(spark, history: list[tuple], start: date) -> list[tuple]:
    empty_holidays_df = frame(spark, schema.HOLIDAYS, [])
    forecasts = collect_rows(
        forecast_pickups(
            frame(spark, HISTORY_SCHEMA, history), empty_holidays_df, start, 28
        )
    )
    assert len(forecasts) == 28 * len({zone for zone, _, _ in history})
    return forecasts


def test_forecast_tracks_level_shifts_without_treating_them_as_seasonal(spark):
    start = date(2019, 9, 1)
    demand = {
        1.0: lambda days_ago: 400 if days_ago <= 21 else 100,
        2.0: lambda days_ago: 3000 if days_ago <= 355 else 500,
        3.0: lambda days_ago: 0 if days_ago <= 14 else 50,
    }
    zone_days = [
        (zone, days_ago)
        for zone in demand
        for days_ago in range(1, 601)
        if demand[zone](days_ago)
    ]
    history = [
        (zone, start - timedelta(days_ago), demand[zone](days_ago))
        for zone, days_ago in zone_days
    ]
    for zone, _, forecast in forecast_four_weeks(spark, history, start):
        assert forecast == pytest.approx(demand[zone](0), rel=0.03)


def test_forecast_learns_yearly_seasonality_from_two_cycles(spark):
    def get_expected_pickups(day: int) -> float:
        return 1000 * math.exp(math.sin(2 * math.pi * day / 364))

    start = date(2019, 9, 1)
    history = [
        (1.0, start + timedelta(day), round(get_expected_pickups(day)))
        for day in range(-728, 0)
    ]
    for _, day, forecast in forecast_four_weeks(spark, history, start):
        assert forecast == pytest.approx(
            get_expected_pickups((day - start).days), rel=0.1
        )


def test_forecast_carries_single_day_of_history_forward(spark):
    history_df = frame(spark, HISTORY_SCHEMA, [(1.0, "2018-01-01", 6)])
    forecast_df = forecast_pickups(
        history_df, frame(spark, schema.HOLIDAYS, []), date(2018, 1, 2), 7
    )
    assert list(collect_pandas(forecast_df).forecast_pickups) == pytest.approx([6] * 7)


@pytest.mark.parametrize("hours", [[8, 8, 8], [8, 23, 8, 23], [23, 8, 17, 8, 3]])
def test_cluster_count_does_not_exceed_distinct_hourly_profiles(spark, hours):
    zone_trips = [
        {
            "pickup_location_id": float(zone),
            "pickup_datetime": f"2018-01-10 {hour:02d}:00",
        }
        for zone, hour in enumerate(hours)
    ]
    distinct_hours = list(dict.fromkeys(hours))
    expected = [
        (float(zone), 50, distinct_hours.index(hour), 0.0)
        for zone, hour in enumerate(hours)
    ]
    assert_same_rows(cluster_hourly_profiles(trips(spark, *zone_trips * 50)), expected)


def test_injected_anomalies_get_highest_scores_and_correct_reasons(spark):
    rng, start = random.Random(4), "2018-01-10 08:00"
    normal_trips = [
        make_trip(start, rng.uniform(1.5, 2.5), rng.uniform(8, 12)) for _ in range(300)
    ]
    anomalies = {
        "distance_for_route": make_trip(start, 25, 125),
        "time_for_distance": make_trip(
            start, 2, 10, dropoff_datetime="2018-01-10 07:00"
        ),
        "fare_for_ride": make_trip(start, 2, 10, fare_amount=90.0, total_amount=91.75),
        "tip_for_fare": make_trip(start, 2, 10, tip_amount=50.0, total_amount=59.75),
        "unexplained_charge": make_trip(start, 2, 10, total_amount=400.0),
    }
    labeled_anomalies = [
        trip | {"vendor_id": reason} for reason, trip in anomalies.items()
    ]
    scores = collect_pandas(
        with_anomaly_scores(trips(spark, *normal_trips, *labeled_anomalies))
    )
    flagged = scores[scores.anomaly_score > 6]
    assert sorted(flagged.vendor_id) == sorted(anomalies)
    assert list(flagged.main_reason) == list(flagged.vendor_id)


def test_detects_anomalies_in_rare_groups_and_infinite_values(spark):
    rng, start = random.Random(4), "2018-01-10 08:00"
    normal_trips = [
        make_trip(start, rng.uniform(1.5, 2.5), rng.uniform(8, 12)) for _ in range(300)
    ]
    rare_valid_trip = make_trip(start, 2, 10, rate_code_id="x", pickup_location_id=7.0)
    anomalies = {
        "fare_for_ride": make_trip(
            start, 2, 10, rate_code_id="x", fare_amount=5e3, total_amount=5002
        ),
        "distance_for_route": make_trip(start, 60, 300, pickup_location_id=8.0),
        "impossible_number": make_trip(start, 2, 10, fare_amount=math.inf),
    }
    labeled_anomalies = [
        trip | {"vendor_id": reason} for reason, trip in anomalies.items()
    ]
    scores = collect_pandas(
        with_anomaly_scores(
            trips(spark, *normal_trips, rare_valid_trip, *labeled_anomalies)
        )
    )
    flagged = scores[scores.anomaly_score > 6]
    assert (
        sorted(flagged.vendor_id) == sorted(anomalies)
        and flagged.anomaly_score.min() > 15
    )
    assert list(flagged.main_reason) == list(flagged.vendor_id)
