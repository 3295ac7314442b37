"""Test named queries on small inputs against hand-calculated results."""

from datetime import date

import pytest

from meterline.plans.catalog import QUERIES
from tests.odd_data import write_tables
from tests.support import DEFAULT_TRIP, assert_same_rows, parse_datetime, collect_rows

LOOKUP = [{"locationid": 1, "borough": "North"}, {"locationid": 2, "borough": "South"}]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a named query on default trips with overrides and extra tables."""

    def run_query(name: str, trip_overrides: list[dict], **tables: list[dict]):
        tables["curated_trips"] = [
            DEFAULT_TRIP | overrides for overrides in trip_overrides
        ]
        return QUERIES[name].run(spark, write_tables(str(tmp_path), tables))

    return run_query


def make_daily_trips(counts: dict[str, int]) -> list[dict]:
    return [
        {"pickup_datetime": day} for day, count in counts.items() for _ in range(count)
    ]


def test_demand_trend_fills_missing_dates_and_uses_52_week_lag(run):
    result_df = run(
        "daily_demand_trend",
        make_daily_trips({"2018-01-01": 4, "2018-12-31": 5, "2019-01-01": 2}),
    )
    actual = sorted(collect_rows(result_df))
    assert len(actual) == 366
    assert [actual[day][1:] for day in (0, 1, 6, 7, 364, 365)] == [
        (4, 4.0, None),
        (0, 2.0, None),
        (0, 4 / 7, None),
        (0, 0.0, None),
        (5, 5 / 7, 25.0),
        (2, 1.0, None),
    ]


def test_holiday_baseline_uses_non_holidays_within_date_range(run):
    monday_trips = make_daily_trips(
        {"2018-01-01": 1, "2018-01-08": 6, "2018-01-15": 3, "2018-02-05": 9}
    )
    dates = ["2018-01-01", "2018-01-15", "2018-01-15", "2018-12-25"]
    holidays = [{"holiday_date": day, "holiday": "Made-up Day"} for day in dates]
    assert_same_rows(
        run("holiday_demand_effect", monday_trips, holidays=holidays),
        [(date(2018, 1, 1), 1, 3, 2.0, 0.5), (date(2018, 1, 15), 3, 4, 3.75, 0.8)],
    )


def test_price_change_effect_splits_at_midnight_and_excludes_refunds(run):
    charges = [("2019-01-31 23:59:59", 8.0), ("2018-01-01", 12.0), ("2019-02-01", 15.0)]
    charges += [("2019-03-01", -15.0), ("2019-03-01", float("inf"))]
    trip_overrides = [
        {"pickup_datetime": time, "total_amount": total} for time, total in charges
    ]
    assert_same_rows(
        run(
            "price_rise_effect",
            [*trip_overrides, {"dropoff_location_id": 9.0}],
            zone_lookup=LOOKUP,
        ),
        [
            ("North", "South", 2, 1, 10.0, 15.0, 1.5),
            ("North", None, 1, 0, 10.75, None, None),
        ],
    )


def test_borough_flow_totals_distinguish_null_boroughs_from_subtotals(run):
    unknown_pickup = {"pickup_location_id": None, "total_amount": float("nan")}
    assert_same_rows(
        run(
            "borough_flow_totals",
            [{}, {"total_amount": -0.75}, unknown_pickup],
            zone_lookup=LOOKUP,
        ),
        [
            ("pair", "North", "South", 2, 10.0),
            ("pair", None, "South", 1, None),
            ("pickup", "North", None, 2, 10.0),
            ("pickup", None, None, 1, None),
            ("dropoff", None, "South", 3, 10.0),
            ("all", None, None, 3, 10.0),
        ],
    )


def test_local_morans_i_for_three_contiguous_zones_and_one_isolated_zone(run):
    make_square_wkt = "POLYGON (({0} 0, {1} 0, {1} 1, {0} 1, {0} 0))".format
    shapes = [
        {"objectid": x, "locationid": x, "the_geom": make_square_wkt(x, x + 1)}
        for x in (1, 2, 3, 9)
    ]
    trip_overrides = [{"pickup_location_id": zone} for zone in [1.0] * 5 + [2.0] * 3]
    # The deviations from the mean are 3, 1, -2 and -2, so the population variance is 4.5.
    assert_same_rows(
        run("zone_demand_hotspots", trip_overrides, zone_shapes=shapes),
        [
            (1, 5, 1, 3 / 4.5, "HH"),
            (2, 3, 2, 0.5 / 4.5, "HH"),
            (3, 0, 1, -2 / 4.5, "LH"),
            (9, 0, 0, None, None),
        ],
    )


def test_trip_can_fail_multiple_quality_checks(run):
    invalid_trip = {
        "passenger_count": 0,
        "trip_distance": 0.0,
        "dropoff_location_id": 3.0,
    }
    zero_duration_trip = {
        "dropoff_datetime": DEFAULT_TRIP["pickup_datetime"],
        "tip_amount": -1.0,
    }
    trip_overrides = [
        {},
        invalid_trip,
        invalid_trip,
        zero_duration_trip,
        {"vendor_id": None, "passenger_count": None},
    ]
    shapes = [{"objectid": zone, "locationid": zone} for zone in (1, 2)]
    assert_same_rows(
        run("trip_quality_by_month", trip_overrides, zone_shapes=shapes),
        [
            (date(2018, 1, 1), "1", 4, 1, 0, 1, 2, 2, 1, 2),
            (date(2018, 1, 1), None, 1, 0, 1, 0, 0, 0, 0, 0),
        ],
    )


def test_each_delivery_is_diffed_against_previous_delivery(run):
    totals_by_delivery = {
        "2018-03-01": ["1", "1", None],
        "2018-04-01": ["1", ""],
        "2018-05-01": ["", "1", "1"],
    }
    rows = [
        {"file_month": "2018-01", "delivered_at": delivered_at, "total_amount": total}
        for delivered_at, totals in totals_by_delivery.items()
        for total in totals
    ]
    result_df = run("delivery_changes", [], monthly_trips=rows)
    april = parse_datetime("2018-04-01")
    may = parse_datetime("2018-05-01")
    assert_same_rows(
        result_df.select("delivered_at", "total_amount", "copies_change"),
        [(april, "1", -1), (april, None, -1), (april, "", 1), (may, "1", 1)],
    )
