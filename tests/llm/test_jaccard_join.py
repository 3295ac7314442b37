"""Tests that the parity-sketch join exactly matches a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm import jaccard_join, parity
from meterline.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    records,
    words,
)
from tests.support import assert_same_rows, collect_rows


def get_shingles(text: str | None, width: int) -> set:
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - width + 1, 1))
    return {tuple(tokens[start : start + width]) for start in starts if tokens}


def brute_force_groups(texts: list[str], width: int, percent: int) -> list[tuple]:
    shingle_sets = [get_shingles(text, width) for text in texts]
    labels = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [(n, len(shingle_sets[n]), labels[n]) for n in range(len(texts))]


def make_near_duplicate_texts() -> list[str]:
    """Generate clusters of edited copies at various text lengths, near the similarity threshold."""
    rng = random.Random(7)
    texts = []
    boilerplate = words(0, 30)
    for seed, size in enumerate(
        [1, 2, 4, 6, 9, 12, 20, 35, 60, 90, 140, 220, 350] * 2, 1
    ):
        cluster = [words(seed, size) + boilerplate * (seed > 13)]
        for edit in range(15):
            variant = list(rng.choice(cluster))
            position = rng.choice([0, len(variant), rng.randint(0, len(variant))])
            n_removed, n_added = (
                rng.randint(0, 1 + len(variant) // 8) for _ in range(2)
            )
            variant[position : position + n_removed] = words(
                1000 * seed + edit, n_added
            )
            cluster.append(variant)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return [*texts, texts[0].upper(), texts[1].replace(" ", "\n\t")]


@pytest.mark.parametrize(
    ("width", "percent", "tile"),
    [(3, 90, 1 << 19), (5, 80, 900), (1, 50, 5000), (2, 100, 900)],
)
def test_groups_match_brute_force(spark, width, percent, tile):
    texts = make_near_duplicate_texts()
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), width, percent / 100, tile
    )
    assert_same_rows(groups_df, brute_force_groups(texts, width, percent))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = [*make_near_duplicate_texts(), None, ""]
    shingle_sets = [frozenset(get_shingles(text, 3)) for text in texts]
    representatives = [
        n
        for n, shingles in enumerate(shingle_sets)
        if shingles and shingle_sets.index(shingles) == n
    ]
    pairs = [
        (a, b, shingle_sets[a] & shingle_sets[b], shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(representatives, 2)
    ]
    scored_pairs = [
        (a, b, len(intersection) / len(union)) for a, b, intersection, union in pairs
    ]
    classes_df, pairs_df = find_similar_pairs(
        make_documents(spark, texts), width=3, tile_shingles=1500
    )
    match_counts = [
        sum(5 * len(left & right) >= 4 * len(left | right) for right in shingle_sets)
        for left in shingle_sets
    ]
    expected = [
        (
            (n, shingle_sets.index(shingles), match_counts[n] - 1)
            if shingles
            else (n, n, 0)
        )
        for n, shingles in enumerate(shingle_sets)
    ]
    assert_same_rows(classes_df, expected)
    assert_same_rows(pairs_df, [pair for pair in scored_pairs if pair[2] >= 0.8])


def test_similarity_threshold_is_inclusive(spark):
    word_lists = [
        words(seed, count) for seed, count in [(1, 92), (1, 102), (2, 91), (2, 102)]
    ]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, map(" ".join, word_lists)), width=3, threshold=0.9
    )
    assert_same_rows(groups_df, [(0, 90, 0), (1, 100, 0), (2, 89, 2), (3, 100, 3)])


def test_large_near_duplicate_cluster_avoids_all_pairs_join_and_task_skew(
    spark, monkeypatch
):
    tile_sizes_per_call = []
    original_components = jaccard_join._components

    def record_tile_sizes(members, *args):
        tile_sizes_per_call.append(
            [size for _, size in collect_rows(members.groupBy("tile").count())]
        )
        return original_components(members, *args)

    monkeypatch.setattr(jaccard_join, "_components", record_tile_sizes)
    near_duplicates = [f"{generate_prose(0, 100)} signed {n}" for n in range(600)]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, near_duplicates), tile_shingles=10_000
    )
    assert collect_rows(groups_df.select("component_id").distinct()) == [(0,)]
    (tile_sizes,) = tile_sizes_per_call
    assert max(tile_sizes) < 60 and sum(tile_sizes) < 10 * len(near_duplicates)


def test_documents_sharing_only_boilerplate_are_not_candidates(spark):
    texts = [
        f"{generate_prose(0, 40)}\n{generate_prose(seed, 100)}"
        for seed in range(1, 300)
    ]
    config = parity.SimilarityConfig(5, Fraction(4, 5))
    assert (
        jaccard_join._build_candidate_pools(
            make_documents(spark, texts), config, 1 << 19
        ).count()
        == 0
    )


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n\x00", max_size=40), min_size=1), st.integers(1, 5))
def test_hashing_preserves_shingle_set_sizes_and_overlap(texts, width):
    hashed_sets = parity.SimilarityConfig(width, Fraction(1)).shingle_sets(
        pa.array(texts)
    )
    for text, hashes in zip(texts, hashed_sets):
        assert len(hashes) == len(get_shingles(text, width))
        shared = get_shingles(text, width) & get_shingles(texts[0], width)
        assert len(np.intersect1d(hashes, hashed_sets[0])) == len(shared)


@settings(deadline=None)
@given(st.integers(1, 400), st.integers(0, 40), st.integers(0, 40), st.integers(70, 99))
def test_sketches_bound_symmetric_difference_and_similar_sets_share_blocks(
    n_shared, n_left_only, n_right_only, percent
):
    hashes = np.random.default_rng(n_shared).integers(
        2**64, size=n_left_only + n_shared + n_right_only, dtype=np.uint64
    )
    left = np.sort(hashes[: n_left_only + n_shared])
    right = np.sort(hashes[n_left_only:])
    assert parity.symmetric_difference_size(left, right) == n_left_only + n_right_only
    assert (
        np.bitwise_count(
            parity.compute_parity_sketch(left, 3)
            ^ parity.compute_parity_sketch(right, 3)
        ).sum()
        <= n_left_only + n_right_only
    )

    config = parity.SimilarityConfig(1, Fraction(percent, 100))
    if (
        n_left_only + n_right_only
        and Fraction(n_shared, len(hashes)) >= config.threshold
    ):
        band = max(set(config.bands(len(left))) & set(config.bands(len(right))))
        mismatches = parity.compute_block_keys(left, band) != parity.compute_block_keys(
            right, band
        )
        assert mismatches.sum() <= band


def test_keeps_one_row_per_duplicate_group(spark, new_tables):
    rows = [
        (9, generate_prose(1)),
        (3, generate_prose(1) + " more"),
        (3, generate_prose(1).upper() + " more"),
        (5, generate_prose(2)),
    ]
    rows += [
        (None, generate_prose(2)),
        (None, generate_prose(3)),
        (None, generate_prose(3) + " more"),
        (7, ""),
        (8, ""),
    ]
    deduplicated_df = drop_near_duplicates(make_documents(spark, rows * 2))
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(3,), (5,), (None,), (7,), (8,)]
    )
    assert len(new_tables()) == 1


def test_handles_edge_case_rows_and_extra_columns(spark):
    near_duplicates_df = make_documents(
        spark, [(8, f"{LONG_TEXT} more"), (9, generate_prose(1) + " more")]
    )
    docs = make_edge_case_documents(spark).unionByName(
        near_duplicates_df, allowMissingColumns=True
    )
    expected = [
        (n, 9 if text == generate_prose(1) else n) for n, text in EDGE_CASE_ROWS
    ] + [(8, 7), (9, 9)]
    assert_same_rows(find_near_duplicate_groups(docs).drop("n_shingles"), expected)
    deduplicated = records(drop_near_duplicates(make_edge_case_documents(spark)))
    assert len(deduplicated) == len(set(EDGE_CASE_ROWS))
    assert_extra_columns_preserved(deduplicated)
    assert find_near_duplicate_groups(make_documents(spark, [])).count() == 0
