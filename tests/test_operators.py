"""Tests for the generic operators on edge cases that the sample tables don't cover."""

import random
from collections import Counter
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql.functions import expr

from meterline import workspace
from meterline.operators.communities import find_communities
from meterline.operators.graph import connected_components, pagerank, shortest_paths
from meterline.operators.quantiles import (
    exact_percentiles,
    lower_medians,
    with_quantile_classes,
)
from meterline.operators.sampling import sample_per_group
from meterline.spatial.positions import build_zone_index
from tests import brute_force
from tests.support import assert_same_rows, frame, collect_rows

WEIGHTED_EDGE_SCHEMA = "src bigint, dst bigint, weight bigint"
SHAPE_SCHEMA = "objectid bigint, locationid bigint, the_geom string"


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    """Run a test with the default broadcast limit, then with lookup broadcasts disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", -1)


def test_percentiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.randint(-5, 20) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 500)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    percentiles = {f"p{percent}": percent for percent in (0, 10, 50, 90, 100)}
    result_df = exact_percentiles(
        frame(spark, "key int, value int", rows), ["key"], "value", percentiles
    )
    expected = [
        (n, n, *np.percentile(groups[n], list(percentiles.values()))) for n in groups
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.usefixtures("either_join")
def test_medians_are_exact_for_nearly_equal_values(spark):
    rng = random.Random(2)
    groups = {
        "cents": [rng.randint(1, 9000) / 100 for _ in range(200)],
        "crowded": [7 + rng.randint(0, 99) * 2**-50 for _ in range(300)]
        + [7.00001, 6.99999],
        "negative": [-1e300, -2.0, -1e-300, 0.0, 5e-324, 1e300],
        "alone": [3.5],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians = lower_medians(
        frame(spark, "key string, value double", rows), ["key"], "value"
    )
    assert sorted(collect_rows(medians.frame)) == [
        (key, len(values), median_low(values)) for key, values in sorted(groups.items())
    ]


@pytest.mark.parametrize(
    ("counts", "classes"),
    [
        ([7], [(0, 7.0)]),
        ([1, 2], [(0, 1.2), (4, 2.0)]),
        ([1, 1, 1, 1, 9], [(0, 1.0)] * 4 + [(2, 9.0)]),
        (
            [1, 2, 3, 4, 5, 6],
            [(0, 2.0), (0, 2.0), (1, 3.0), (2, 4.0), (3, 5.0), (4, 6.0)],
        ),
    ],
)
def test_value_on_quantile_boundary_is_assigned_to_lower_class(spark, counts, classes):
    result_df = with_quantile_classes(
        frame(spark, "n bigint", [(n,) for n in counts]), "n"
    )
    assert [row[1:] for row in sorted(collect_rows(result_df))] == classes


def test_undersized_sample_is_retried_with_same_result(spark):
    df = spark.range(3000).selectExpr("id", "IF(id < 5, NULL, id % 2) AS key")
    uniform_hash = expr("pmod(xxhash64(id), 1000000) / 1000000")
    default_sample = collect_rows(sample_per_group(df, "key", 20, uniform_hash))
    assert Counter(key for _, key, _ in default_sample) == {0: 20, 1: 20, None: 5}
    assert sum(weight for _, _, weight in default_sample) == pytest.approx(3000)
    assert_same_rows(
        sample_per_group(df, "key", 20, uniform_hash, oversample=0.2), default_sample
    )


@pytest.mark.usefixtures("either_join")
def test_pagerank_handles_dangling_nodes_self_loops_and_unreachable_nodes(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 2, 1), (2, 3, 4), (2, 4, 4), (5, 1, 1)]
    ranks = collect_rows(
        pagerank(frame(spark, WEIGHTED_EDGE_SCHEMA, edges)).select("node", "rank")
    )
    assert dict(ranks) == pytest.approx(brute_force.pagerank(edges), abs=1e-9)


def test_shortest_paths_follow_long_chains_and_prefer_fewer_hops(spark, new_tables):
    edges = [(n, n + 1, 1) for n in range(40)] + [
        (0, 2, 2),
        (3, 30, 100),
        (40, 39, 5),
        (7, 7, 1),
    ]
    paths_df = shortest_paths(
        frame(spark, "src bigint, dst bigint, cost bigint", edges)
    )
    assert_same_rows(paths_df, brute_force.shortest_paths(edges))
    assert len(new_tables()) == 1


def test_connected_components_of_long_random_chain_and_star(spark, new_tables):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(900, 950)),
        (2000, 2000),
    ]
    components_df = connected_components(frame(spark, "src bigint, dst bigint", edges))
    expected = [(n, 0) for n in range(1, 300)] + [
        (n, 900) for n in [*range(901, 950), 1000]
    ]
    assert_same_rows(components_df, expected)
    assert len(new_tables()) == 1


@pytest.mark.parametrize("nodes", [15, 1000])
def test_find_communities_recovers_cliques(spark, nodes):
    clique_edges = [(a, b, 5) for a in range(nodes) for b in range(a - a % 5, a)]
    edges = [*clique_edges, (0, 5, 1), (5, 10, 1), (10, 0, 1)]
    assignments = collect_rows(
        find_communities(frame(spark, WEIGHTED_EDGE_SCHEMA, edges))
    )
    assert {row[0]: row[2] for row in assignments} == {
        n: n - n % 5 for n in range(nodes)
    }


def test_communities_are_at_least_as_good_as_optimal_baseline(spark):
    ring = [(n, (n + 1) % 16, 1) for n in range(16)]
    optimal_labels = {n: f"arc {n // 4}" for n in range(12)}
    baseline_df = frame(spark, "node bigint, label string", optimal_labels.items())
    assignments = collect_rows(
        find_communities(frame(spark, WEIGHTED_EDGE_SCHEMA, ring), baseline_df)
    )
    brute_force.assert_locally_optimal_communities(assignments, ring, optimal_labels)


@pytest.mark.usefixtures("either_join")
def test_point_in_polygon_includes_boundaries_and_excludes_holes(spark):
    shapes = [
        (1, 5, "POLYGON ((0 0, 8 0, 8 8, 0 8, 0 0), (2 2, 6 2, 6 6, 2 6, 2 2))"),
        (2, 3, "POLYGON ((8 0, 12 4, 8 8, 8 0))"),
        (
            3,
            9,
            "MULTIPOLYGON (((3 3, 4 3, 4 4, 3 3)), ((-90 -80, -1 -80, -1 -1, -90 -80)))",
        ),
        (4, 1, "POLYGON ((0 0, 8 0, 8 8, 0 8))"),
    ]
    expected = {
        "inside": (1.0, 1.0, 5),
        "level with a hole's edge": (1.0, 2.0, 5),
        "top corner": (0.0, 8.0, 5),
        "shared border": (8.0, 4.0, 3),
        "slanted border": (10.0, 2.0, 3),
        "level with a tip": (9.0, 4.0, 3),
        "in line with an edge": (-1.0, 8.0, None),
        "shore of the hole": (2.0, 4.0, 5),
        "in the hole": (5.0, 5.0, None),
        "islet in the hole": (3.75, 3.25, 9),
        "second polygon": (-2.0, -70.0, 9),
        "half missing": (None, 1.0, None),
    }
    points_df = frame(
        spark, "name string, x double, y double", [(k, *v) for k, v in expected.items()]
    )
    result_df = build_zone_index(frame(spark, SHAPE_SCHEMA, shapes)).with_covering(
        points_df, "x", "y", "zone"
    )
    assert {
        name: tuple(values) for name, *values in collect_rows(result_df)
    } == expected


@pytest.mark.usefixtures("either_join")
def test_nearest_zone_respects_max_distance_and_breaks_ties_by_lowest_id(spark):
    shapes = [
        (1, 7, "POLYGON ((0 0, 4 0, 4 4, 4 4, 0 4, 0 0))"),
        (2, 2, "POLYGON ((6 0, 9 0, 9 4, 6 4, 6 0))"),
    ]
    expected = [
        (5.0, 1.0, 2, 1.0),
        (4.5, 1.0, 7, 0.5),
        (-3.0, -4.0, 7, 5.0),
        (-3.0, -4.1, None, None),
    ]
    points_df = frame(spark, "x double, y double", expected)
    result_df = build_zone_index(frame(spark, SHAPE_SCHEMA, shapes)).with_nearest(
        points_df, "x", "y", within=5
    )
    assert_same_rows(result_df, expected)


def test_cell_pruning_preserves_nearest_edge_of_irregular_polygon(spark):
    rng = np.random.default_rng(4)
    vertices = rng.uniform(3, 5, 300) * np.exp(2j * np.pi * np.arange(300) / 300)
    ring = ", ".join(
        f"{vertex.real} {vertex.imag}" for vertex in [*vertices, vertices[0]]
    )
    index = build_zone_index(
        frame(spark, SHAPE_SCHEMA, [(1, 1, f"POLYGON (({ring}))")])
    )
    edges = np.roll(vertices, -1) - vertices
    expected = []
    for x, y in rng.uniform(-7, 7, (2000, 2)).tolist():
        offsets = complex(x, y) - vertices
        min_distance = float(
            abs(offsets - (offsets / edges).real.clip(0, 1) * edges).min()
        )
        expected.append(
            (x, y, 1, min_distance) if min_distance <= 2 else (x, y, None, None)
        )
    points_df = frame(spark, "x double, y double", expected)
    assert_same_rows(index.with_nearest(points_df, "x", "y", within=2), expected)
