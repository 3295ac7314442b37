"""Hand-computed test cases for analyses whose definitions are easy to get wrong."""

from datetime import date, timedelta

import numpy as np
import pytest

from meterline import schema
from meterline.analytics import (
    demand,
    durations,
    fares,
    quality,
    routes,
    summaries,
    timeline,
)
from meterline.analytics.exploration import write_exploration_report
from meterline.analytics.heatmap import RouteMatrix
from meterline.plans.catalog import QUERIES
from meterline.plans.staging import stage_csv
from meterline.sources.dataset import table_path
from meterline.sources.tables import read_table, write_table
from meterline.spatial.grid import count_pickups_by_cell, find_hotspot_areas
from tests import brute_force
from tests.support import (
    assert_same_rows,
    assert_same_table,
    parse_datetime,
    frame,
    collect_rows,
    run_sql,
    trips,
)

ROUTE_SCHEMA = (
    "pickup_location_id double, dropoff_location_id double, trip_count bigint"
)
DEFAULT_DATE = date(2018, 1, 10)


def test_tip_percentage_is_ratio_of_means(spark):
    trips_df = trips(
        spark,
        {"tip_amount": 1.0, "total_amount": 11.0},
        {"tip_amount": 9.0, "total_amount": 39.0},
        {"tip_amount": -1.0, "total_amount": 10.0},
        {"tip_amount": 5.0, "total_amount": 5.0, "pickup_datetime": "2018-01-11"},
    )
    expected = [(25.0, DEFAULT_DATE), (None, date(2018, 1, 11))]
    assert collect_rows(fares.tip_percentage_by_date(trips_df)) == expected


def test_payment_mix_groups_by_code_and_share_groups_by_label(spark):
    trips_df = trips(spark, *({"payment_type": code} for code in ("0", "6", None, "2")))
    expected_mix = [(1, DEFAULT_DATE, "Voided trip")] * 3 + [(1, DEFAULT_DATE, "Cash")]
    assert_same_rows(fares.payment_mix_by_date(trips_df), expected_mix)
    expected_shares = [
        (DEFAULT_DATE, "Voided trip", 3, 75.0),
        (DEFAULT_DATE, "Cash", 1, 25.0),
    ]
    assert_same_rows(fares.payment_share_by_date(trips_df), expected_shares)


def test_handles_null_and_outlier_passenger_counts(spark):
    trips_df = trips(
        spark, *({"passenger_count": count} for count in (None, None, 14, 15))
    )
    assert collect_rows(demand.trips_by_passenger_count(trips_df)) == [
        (None, 0),
        (14, 1),
        (15, 1),
    ]
    assert collect_rows(durations.duration_by_passenger_count(trips_df)) == [
        (14, 600.0)
    ]


def test_top_routes_breaks_ties_by_borough_then_id(spark):
    lookup_df = frame(
        spark, schema.ZONE_LOOKUP, [(1, "A", "one"), (2, "b", "two"), (3, "b", "three")]
    )
    counts_df = frame(
        spark, ROUTE_SCHEMA, [(zone_id, 1.0, 5) for zone_id in (9.0, 1.0, 3.0, 2.0)]
    )
    ranked = collect_rows(
        routes.top_routes(counts_df, lookup_df).select("route_rank", "pickup_location")
    )
    assert ranked == [(1, "two"), (2, "three"), (3, "one"), (4, None)]


def test_route_matrix_averages_duplicate_zone_names_and_nulls_low_counts(
    spark, tmp_path
):
    zones = [(1, "", "Quay"), (2, "", "Quay"), (3, "", "QUAY"), (4, "", "St. Ann")]
    counts = [(4.0, 1.0, 900), (4.0, 2.0, 1100), (4.0, 3.0, 999), (3.0, 4.0, 2000)]
    counts.append((9.0, 1.0, 5000))  # The pickup zone is missing from the lookup table.
    matrix = RouteMatrix.of(
        frame(spark, ROUTE_SCHEMA, counts), frame(spark, schema.ZONE_LOOKUP, zones)
    )
    write_table(matrix.wide(), str(tmp_path))
    wide_df = read_table(spark, str(tmp_path))
    assert wide_df.columns == ["pickup_location", "QUAY", "Quay (2)", "St. Ann"]
    assert collect_rows(wide_df) == [
        ("QUAY", None, None, 2000.0),
        ("St. Ann", None, 1000.0, None),
    ]


def test_concurrent_trips_span_midnight_and_use_half_open_intervals(spark):
    intervals = [
        ("2018-01-01 10:00", "2018-01-01 11:00"),
        ("2018-01-01 11:00", "2018-01-04 00:00"),
        ("2018-01-03 08:00", "2018-01-03 09:00"),
        ("2018-01-06 23:00", "2018-01-07 01:00"),
        ("2018-01-09 12:00", "2018-01-09 12:00"),
    ]
    trips_df = trips(
        spark,
        *(
            {"pickup_datetime": start, "dropoff_datetime": end}
            for start, end in intervals
        ),
    )
    expected = [
        ("01 10:00", 1),
        ("02 00:00", 1),
        ("03 08:00", 2),
        ("06 23:00", 1),
        ("07 00:00", 1),
    ]
    assert_same_rows(
        timeline.peak_trips_in_progress(trips_df).select("peak_at", "peak_trips"),
        [
            (parse_datetime(f"2018-01-{peak_at}"), peak_trips)
            for peak_at, peak_trips in expected
        ],
    )


def test_pickup_gaps_span_weeks_and_report_earliest_longest_gap(spark):
    days = ["2018-01-01", "2018-01-01", "2018-01-21", "2018-01-22", "2018-02-11"]
    gaps_df = timeline.compute_pickup_gaps(
        trips(spark, *({"pickup_datetime": day} for day in days))
    )
    assert collect_rows(gaps_df) == [
        (1.0, 4, 10.5 * 86_400, 20 * 86_400, parse_datetime("2018-01-01"))
    ]


def test_charge_matches_at_most_one_refund(spark):
    totals = (10.0, -10.0, -10.0, -3.0, 4.0)
    trips_df = trips(
        spark, *({"total_amount": total, "vendor_id": None} for total in totals)
    )
    refunds_df = quality.match_refunds(trips_df).select(
        "amount", "matched", "unmatched_refunds"
    )
    assert_same_rows(refunds_df, [(10.0, 1, 1), (3.0, 0, 1)])


def test_sample_is_uniform_over_time_and_deterministic_per_seed(spark, tmp_path):
    start = parse_datetime("2018-01-01")
    overrides = (
        {
            "pickup_datetime": start + timedelta(seconds=i),
            "pickup_location_id": float(i % 4),
        }
        for i in range(8000)
    )
    write_table(trips(spark, *overrides), str(tmp_path))
    trips_df = read_table(spark, str(tmp_path))
    sample, same_seed_sample, other_seed_sample = (
        sorted(collect_rows(summaries.sample_by_zone(trips_df, seed=seed)))
        for seed in (1, 1, 2)
    )
    assert sample == same_seed_sample != other_seed_sample
    normalized_times = [(row[1] - start).total_seconds() / 8000 for row in sample]
    assert np.mean(normalized_times) == pytest.approx(
        0.5, abs=1 / len(normalized_times) ** 0.5
    )


def test_hotspot_cells_connect_diagonally_and_across_origin(spark):
    zigzag_cells = [(x, x % 2 - 1) for x in range(-20, 20)]
    hook_shaped_cells = [(30, y) for y in range(5)] + [
        (31, 5),
        (32, 4),
        (32, 3),
        (32, 0),
    ]
    polar_cells = [(0, 90 * 512), (1, -90 * 512)]
    dense = zigzag_cells + hook_shaped_cells + polar_cells
    sparse = [(x, 100) for x in range(200)]
    feed_rows = [
        {"startlon": x / 512, "startlat": y / 512} for x, y in dense * 5 + sparse
    ]
    hotspots_df = find_hotspot_areas(frame(spark, schema.FEED, feed_rows))
    assert_same_rows(
        hotspots_df, brute_force.find_connected_areas([(*cell, 5) for cell in dense])
    )


def test_grid_levels_must_nest(spark):
    with pytest.raises(ValueError, match="divide"):
        count_pickups_by_cell(frame(spark, schema.FEED, []), levels=(3, 8))


def test_exploration_report_writes_all_sections(spark, odd_dir, tmp_path):
    shapes_csv, lookup_csv = (
        stage_csv(spark, odd_dir, name) for name in ("zone_shapes", "zone_lookup")
    )
    sections = write_exploration_report(
        spark,
        table_path(odd_dir, "curated_trips"),
        shapes_csv,
        lookup_csv,
        str(tmp_path),
    )
    assert {section_dir.name for section_dir in tmp_path.iterdir()} == set(sections)
    assert len(sections) == 10 and not any(
        section.isEmpty() for section in sections.values()
    )
    query_by_section = {
        "column_summary": "describe_trip_columns",
        "payment_mix": "payment_mix_by_date",
        "top_routes": "top_routes",
        "pickups_by_zone": "pickup_zone_map",
        "dropoffs_by_zone": "dropoff_zone_map",
    }
    for section, query in query_by_section.items():
        assert_same_table(
            sections[section].drop("outline"), run_sql(odd_dir, QUERIES[query].sql)
        )
    assert set(collect_rows(sections["pickups_by_zone"].select("outline.srid"))) == {
        (4326,),
        (None,),
    }
