"""Validate queries without reference SQL using brute force, error bounds and holdout accuracy."""

import json
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from meterline import schema
from meterline.plans import (
    feed,
    maps,
    models,
    positions,
    routes,
    storage,
    summaries,
    zone_files,
)
from meterline.plans.sql_terms import (
    HAS_KNOWN_ZONES,
    OUTLINE_PARTS_CTES,
    DURATION_SECONDS,
    HAS_VALID_PICKUP_POSITION,
)
from tests import brute_force
from tests.support import assert_same_rows, collect_pandas, collect_rows, run_sql


def select(data_dir: str, statement: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, statement))


def trip_count(data_dir: str) -> int:
    return select(data_dir, "SELECT count(*) FROM curated_trips")[0][0]


def get_route_weights(data_dir: str) -> list[tuple]:
    return select(
        data_dir,
        f"""SELECT pickup_location_id, dropoff_location_id, count(*)
            FROM curated_trips WHERE {HAS_KNOWN_ZONES} GROUP BY ALL""",
    )


def is_multiset_subset(rows: list[tuple], table_rows: list[tuple]) -> bool:
    return Counter(map(repr, rows)) <= Counter(map(repr, table_rows))


def test_preview_returns_subset_of_feed(spark, data_dir):
    preview_rows = collect_rows(feed.preview_trip_feed(spark, data_dir))
    table_rows = select(data_dir, "FROM raw_trips")
    assert len(preview_rows) == min(10, len(table_rows))
    assert is_multiset_subset(preview_rows, table_rows)


def test_compaction_writes_few_balanced_files_with_disjoint_ranges(spark, data_dir):
    ranges = sorted(collect_rows(storage.cluster_trip_table(spark, data_dir)))
    total = trip_count(data_dir)
    assert len(ranges) <= 8
    assert sum(row_count for _, _, row_count, _ in ranges) == total
    assert all(prev[1] < curr[0] for prev, curr in zip(ranges, ranges[1:]))
    for min_key, max_key, row_count, table_row_count in ranges:
        assert table_row_count == total
        assert row_count <= total / 4 or min_key == max_key


def test_zone_clustering_enables_data_skipping_on_either_zone_column(
    spark, data_dir, sample_dir
):
    ranges = collect_rows(storage.cluster_trips_by_zones(spark, data_dir))
    total = trip_count(data_dir)
    assert len(ranges) <= 64 and sum(row[4] for row in ranges) == total
    assert all(row[4] <= -(-4 * total // 64) and row[5] == total for row in ranges)
    for column, min_index in (
        zip(schema.ROUTE_COLUMNS, (0, 2)) if data_dir == sample_dir else ()
    ):
        zones = select(
            data_dir, f"SELECT DISTINCT {column} FROM curated_trips WHERE {column} >= 0"
        )
        rows_scanned = [
            sum(r[4] for r in ranges if r[min_index] <= zone <= r[min_index + 1])
            for (zone,) in zones
        ]
        assert np.mean(rows_scanned) < 0.2 * total


def test_table_detail_matches_stored_files(spark, data_dir):
    (detail,) = collect_pandas(storage.trip_table_detail(spark, data_dir)).itertuples()
    file_stats = [
        file.stat()
        for file in Path(detail.location.removeprefix("file:")).glob("part-*")
    ]
    assert (detail.format, detail.column_count) == ("parquet", 16)
    assert detail.row_count == trip_count(data_dir)
    assert (detail.num_files, detail.size_bytes) == (
        len(file_stats),
        sum(s.st_size for s in file_stats),
    )
    assert detail.last_modified.timestamp() == pytest.approx(
        max(s.st_mtime for s in file_stats), abs=1
    )
    assert detail.num_files > 1 or detail.row_count <= 1


def test_partition_row_counts_sum_to_table_total(spark, data_dir):
    counts = collect_pandas(storage.partition_row_counts(spark, data_dir))
    assert counts.partition_id.is_unique and counts.row_count.is_monotonic_increasing
    assert counts.row_count.sum() == trip_count(data_dir)
    assert (counts.table_rows == trip_count(data_dir)).all()


def test_staged_file_sizes_match_body_lengths(spark, data_dir):
    listing = collect_rows(zone_files.stage_zone_files(spark, data_dir))
    sizes = select(data_dir, "SELECT file_name, strlen(body) FROM zone_geojson")
    assert_same_rows(
        [(name, size) for name, size, modified in listing if modified], sizes
    )


def test_daily_zone_layer_has_trip_counts_and_full_geometry(spark, data_dir):
    expected = select(
        data_dir,
        f"""WITH {OUTLINE_PARTS_CTES}
            SELECT objectid, zone, pickup_location_id, points, len(points), trips, date
            FROM (SELECT pickup_location_id, pickup_datetime::DATE AS date, count(*) AS trips
                  FROM curated_trips WHERE strftime(pickup_datetime, '%Y-%m') = '2018-01'
                  GROUP BY ALL)
            JOIN zone_shapes ON locationid = pickup_location_id
            LEFT JOIN (SELECT objectid, list([polygon_no, ring_no, x, y]
                              ORDER BY polygon_no, ring_no, point_no) AS points
                       FROM points GROUP BY ALL) USING (objectid)""",
    )

    def parse_points(geometry_json: str) -> list:
        geometry = json.loads(geometry_json)
        polygons_by_type = {
            "Polygon": [geometry["coordinates"]],
            "MultiPolygon": geometry["coordinates"],
        }
        return [
            [float(polygon_no), float(ring_no), *point]
            for polygon_no, polygon in enumerate(
                polygons_by_type[geometry["type"]], start=1
            )
            for ring_no, ring in enumerate(polygon, start=1)
            for point in ring
        ]

    layer = collect_rows(maps.pickups_by_zone_date(spark, data_dir))
    assert [row[2] for row in layer] == sorted(row[2] for row in layer)
    parsed = [(*row[:3], row[3] and parse_points(row[3]), *row[4:]) for row in layer]
    assert_same_rows(parsed, expected)


def test_monthly_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = select(
        data_dir,
        f"""SELECT date_trunc('month', pickup_datetime)::DATE, measure, list(value ORDER BY value)
            FROM (SELECT pickup_datetime, unnest(['duration', 'distance', 'total']) AS measure,
                         unnest([{DURATION_SECONDS}, trip_distance, total_amount]) AS value
                  FROM curated_trips)
            WHERE isfinite(value) GROUP BY ALL""",
    )
    values = {
        (month, measure): np.array(sorted_values)
        for month, measure, sorted_values in groups
    }
    actual = collect_rows(summaries.approx_monthly_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(v)) for key, v in values.items()
    )
    for month, measure, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(values[month, measure] == estimate) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.002 * count + 1


def test_approx_distinct_route_counts_are_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        f"""SELECT period, count(*), count(DISTINCT (pickup_location_id, dropoff_location_id))
            FROM (SELECT *, unnest([strftime(pickup_datetime, '%Y-%m-%d'),
                                    strftime(pickup_datetime, '%Y-%m'), 'all']) AS period
                  FROM curated_trips WHERE {HAS_KNOWN_ZONES})
            GROUP BY ALL ORDER BY period""",
    )
    actual = sorted(collect_rows(summaries.approx_distinct_routes(spark, data_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=2
    )


def test_stratified_sample_has_expected_size_and_weight_per_zone(spark, data_dir):
    sample = collect_rows(summaries.sample_trips_by_zone(spark, data_dir))
    table_rows = select(data_dir, "FROM curated_trips")
    zone_index = schema.TRIP_COLUMNS.index("pickup_location_id")

    def get_zone_key(row: tuple) -> str:
        return "null" if row[zone_index] is None else str(row[zone_index] + 0.0)

    zone_counts = Counter(map(get_zone_key, table_rows))
    assert is_multiset_subset([row[:-1] for row in sample], table_rows)
    assert Counter(map(get_zone_key, sample)) == {
        key: min(count, 100) for key, count in zone_counts.items()
    }
    assert all(
        row[-1] == max(zone_counts[get_zone_key(row)] / 100, 1) for row in sample
    )


def test_flow_rank_matches_reference_pagerank(spark, data_dir):
    edges = get_route_weights(data_dir)
    expected = brute_force.pagerank(edges)
    actual = collect_rows(routes.zone_flow_rank(spark, data_dir))
    assert {zone: rank for zone, _, _, rank in actual} == pytest.approx(
        expected, abs=1e-9
    )
    for zone, trips_out, trips_in, _ in actual:
        assert trips_out == sum(weight for src, _, weight in edges if src == zone)
        assert trips_in == sum(weight for _, dst, weight in edges if dst == zone)


def test_travel_times_match_shortest_paths(spark, data_dir):
    edges = select(
        data_dir,
        f"""SELECT pickup_location_id, dropoff_location_id, quantile_disc({DURATION_SECONDS}, 0.5)
            FROM curated_trips WHERE {HAS_KNOWN_ZONES} AND {DURATION_SECONDS} > 0 GROUP BY ALL""",
    )
    assert_same_rows(
        routes.zone_travel_times(spark, data_dir), brute_force.shortest_paths(edges)
    )


def test_zone_communities_outperform_boroughs_and_are_locally_optimal(spark, data_dir):
    edges = [edge for edge in get_route_weights(data_dir) if edge[0] != edge[1]]
    boroughs = dict(select(data_dir, "SELECT locationid, borough FROM zone_lookup"))
    communities = collect_rows(routes.zone_communities(spark, data_dir))
    brute_force.assert_locally_optimal_communities(communities, edges, boroughs)


def test_hotspot_areas_match_flood_fill(spark, data_dir):
    dense_cells = select(
        data_dir,
        f"""SELECT floor(startlon * 512)::INTEGER, floor(startlat * 512)::INTEGER, count(*)
            FROM raw_trips WHERE {HAS_VALID_PICKUP_POSITION} GROUP BY 1, 2
            QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()""",
    )
    assert_same_rows(
        positions.pickup_hotspot_areas(spark, data_dir),
        brute_force.find_connected_areas(dense_cells),
    )


def test_tariff_matches_least_squares(spark, data_dir):
    trips_by_year = select(
        data_dir,
        f"""SELECT year(pickup_datetime), list([1, trip_distance, {DURATION_SECONDS} / 60, fare_amount])
            FROM curated_trips
            WHERE rate_code_id = '1' AND {DURATION_SECONDS} BETWEEN 60 AND 10800
              AND trip_distance > 0 AND trip_distance <= 100
              AND fare_amount > 0 AND fare_amount <= 200
            GROUP BY ALL""",
    )
    expected = []
    for year, trips in trips_by_year:
        features = np.array(trips)[:, :3]
        fares = np.array(trips)[:, 3]
        coefficients, _, rank, _ = np.linalg.lstsq(features, fares)
        fit = [*coefficients, np.sqrt(np.mean((features @ coefficients - fares) ** 2))]
        expected.append((year, len(trips), *(fit if rank == 3 else [None] * 4)))
    assert_same_rows(models.fare_tariff_fit(spark, data_dir), expected)


def test_duration_model_outperforms_median_baseline(spark, data_dir, sample_dir):
    trips_clause = f"""FROM curated_trips WHERE {DURATION_SECONDS} BETWEEN 60 AND 10800
                AND trip_distance > 0 AND trip_distance <= 100 AND pickup_datetime"""
    columns = f"pickup_datetime, pickup_location_id, dropoff_location_id, trip_distance, {DURATION_SECONDS}"
    predictions = collect_rows(models.trip_duration_model(spark, data_dir))
    holdout = select(data_dir, f"SELECT {columns} {trips_clause} >= '2019-07-01'")
    assert_same_rows([row[:-1] for row in predictions], holdout)
    assert all(0 < row[-1] < np.inf for row in predictions)
    if data_dir == sample_dir:
        ((median,),) = select(
            data_dir, f"SELECT median({DURATION_SECONDS}) {trips_clause} < '2019-07-01'"
        )
        actual, predicted = np.array([row[-2:] for row in predictions]).T
        assert np.abs(actual - predicted).mean() <= 0.4 * np.abs(actual - median).mean()


def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, data_dir, sample_dir):
    predictions = collect_rows(models.card_tip_model(spark, data_dir))
    holdout = select(
        data_dir,
        """SELECT vendor_id, pickup_datetime, pickup_location_id, dropoff_location_id,
                  trip_distance, tip_amount > 0
           FROM curated_trips WHERE payment_type = '1' AND isfinite(tip_amount) AND tip_amount >= 0
           AND pickup_datetime >= '2019-07-01'""",
    )
    assert_same_rows([row[:-1] for row in predictions], holdout)
    assert all(0 <= row[-1] <= 1 for row in predictions)
    if data_dir == sample_dir:
        tipped, probability = np.array([row[-2:] for row in predictions]).T
        ranks = pd.Series(probability).rank()
        positives = tipped.sum()
        roc_auc = (ranks[tipped == 1].mean() - (positives + 1) / 2) / (
            len(tipped) - positives
        )
        assert roc_auc >= 0.74
        assert probability.mean() == pytest.approx(tipped.mean(), abs=0.02)


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir, sample_dir):
    expected = select(
        data_dir,
        """WITH days AS (SELECT pickup_location_id AS zone, pickup_datetime::DATE AS date,
                                count(*) AS n
                         FROM curated_trips WHERE pickup_location_id < 264 GROUP BY ALL),
           zones AS (SELECT DISTINCT zone, (SELECT max(date) - 27 FROM days) AS start
                     FROM days WHERE date < start)
           SELECT z.zone, start + ahead::INTEGER, coalesce(actual.n, 0), coalesce(naive.n, 0)
           FROM (SELECT *, unnest(range(28)) AS ahead FROM zones) z
           LEFT JOIN days actual ON actual.zone = z.zone AND actual.date - start = ahead
           LEFT JOIN days naive ON naive.zone = z.zone AND naive.date - start = ahead % 7 - 7""",
    )
    predictions = collect_rows(models.zone_demand_forecast(spark, data_dir))
    assert_same_rows([row[:3] for row in predictions], [row[:3] for row in expected])
    assert all(0 <= row[3] < np.inf for row in predictions)
    if data_dir == sample_dir:
        model_sse, naive_sse = (
            sum((r[2] - r[3]) ** 2 for r in rows) for rows in (predictions, expected)
        )
        assert model_sse < 0.7 * naive_sse


def test_hourly_profile_clusters_converge_with_low_inertia(spark, data_dir, sample_dir):
    zones = select(
        data_dir,
        """SELECT pickup_location_id, list(hour(pickup_datetime)) FROM curated_trips
           WHERE pickup_location_id < 264 GROUP BY ALL HAVING count(*) >= 50 ORDER BY 1""",
    )
    actual = sorted(collect_rows(models.zone_rhythm_clusters(spark, data_dir)))
    assert [row[:2] for row in actual] == [(zone, len(hours)) for zone, hours in zones]
    if not zones:
        return
    profiles = np.array(
        [np.bincount(hours, minlength=24) / len(hours) for _, hours in zones]
    )
    clusters, distances = (np.array([row[i] for row in actual]) for i in (2, 3))
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(zones)), clusters], abs=1e-12
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-6)
    if data_dir == sample_dir:
        assert distances.sum() <= 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_every_trip_gets_a_finite_anomaly_score(spark, data_dir):
    actual = collect_rows(models.trip_anomaly_scores(spark, data_dir))
    column_count = len(schema.TRIP_COLUMNS)
    assert_same_rows(
        [row[:column_count] for row in actual], select(data_dir, "FROM curated_trips")
    )
    assert all(0 <= row[column_count] < np.inf for row in actual)
    distance_index = schema.TRIP_COLUMNS.index("trip_distance")
    valid_distance_rows = [
        row
        for row in actual
        if row[distance_index] is not None and abs(row[distance_index]) < 1e6
    ]
    assert all(row[column_count + 2] is not None for row in valid_distance_rows)
