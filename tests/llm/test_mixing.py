"""Tests for hierarchical token budgets (domain, language, source) and sampling to fill them."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from meterline.llm.columns import row_key
from meterline.llm.mixing import MixtureLevel, MixtureConfig, mix_sources, plan_mixture
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_edge_case_documents,
    get_physical_plan,
    records,
)
from tests.support import assert_same_rows, frame, collect_rows

COLUMNS = "doc_id long, text string, domain string, lang string, source string"
LEVELS = (
    MixtureLevel("domain", {"web": 3}),
    MixtureLevel("lang", {"web/en": 2, "xx": 0}),
    MixtureLevel("source"),
)
SOURCE_SIZES = {
    "web/en/a": 50,
    "web/en/b": 1000,
    "web/de/a": 400,
    "books/en/c": 1000,
    "books/xx/c": 90,
}


def corpus(spark):
    """Build a corpus of ten-word documents with the token counts in ``SOURCE_SIZES``."""
    paths = [path for path, tokens in SOURCE_SIZES.items() for _ in range(tokens // 10)]
    return frame(
        spark, COLUMNS, [(n, "word " * 10, *p.split("/")) for n, p in enumerate(paths)]
    )


@pytest.mark.parametrize(
    ("tokens", "epochs", "expected"),
    [
        (160, 1, [40, 40, 40, 40, 0]),
        (800, 1, [50, 350, 200, 200, 0]),
        (1800, 1, [50, 900, 400, 450, 0]),
        (2400, 1, [50, 1000, 400, 950, 0]),
        (9999, 1, [50, 1000, 400, 1000, 0]),
        (800, 2.5, [125, 275, 200, 200, 0]),
    ],
    ids=[
        "weights",
        "source short",
        "language short",
        "domain short",
        "all short",
        "epochs",
    ],
)
def test_unused_budget_is_redistributed_to_siblings_first(
    spark, tokens, epochs, expected
):
    plan = records(
        plan_mixture(corpus(spark), MixtureConfig(LEVELS, tokens, max_epochs=epochs))
    )
    assert {"/".join(leaf["path"]): leaf["quota"] for leaf in plan} == dict(
        zip(SOURCE_SIZES, expected)
    )


def test_leaf_quota_is_filled_with_full_epochs_then_a_partial_epoch(spark):
    mixed_df = mix_sources(corpus(spark), MixtureConfig(LEVELS, 800, max_epochs=2.5))
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed_df)
    rows = records(mixed_df)
    doc_counts = Counter(
        ("{domain}/{lang}/{source}".format(**row), row["epoch"]) for row in rows
    )
    assert [doc_counts["web/en/a", epoch] for epoch in range(4)] == [5, 5, 3, 0]
    assert [doc_counts[path, 0] for path in SOURCE_SIZES] == [5, 28, 20, 20, 0]
    assert len({(row["doc_id"], row["epoch"]) for row in rows}) == len(rows) == 81


def test_last_epoch_is_shortest_prefix_of_seeded_order_that_fills_quota(spark):
    sizes = [1 + n * 7 % 40 for n in range(2000)]
    docs = frame(spark, COLUMNS, [(n, "w " * size) for n, size in enumerate(sizes)])
    config = MixtureConfig([MixtureLevel("source")], corpus_share=1.25, max_epochs=2)
    prefixes = []
    for seed in (0, 1):
        ordered_rows = collect_rows(
            docs.orderBy(xxhash64(lit(seed), expr("1L"), row_key()))
        )
        prefix, remaining_tokens = set(), sum(sizes) // 4
        for doc_id, *_ in ordered_rows:
            if remaining_tokens > 0:
                prefix.add(doc_id)
                remaining_tokens -= sizes[doc_id]
        mixed_rows = records(
            mix_sources(docs.repartition(3 + seed), replace(config, seed=seed))
        )
        assert {row["doc_id"] for row in mixed_rows if row["epoch"] == 1} == prefix
        prefixes.append(prefix)
    assert prefixes[0] != prefixes[1]


def test_budget_can_use_a_token_count_column(spark):
    token_counts = {"de": [30] * 20, "en": [10] * 40, "fr": [None, 0, -5]}
    rows = [
        (n, "word", lang, count)
        for lang in token_counts
        for n, count in enumerate(token_counts[lang])
    ]
    docs = frame(spark, "doc_id long, text string, lang string, tokens int", rows)
    mixed_df = mix_sources(
        docs, MixtureConfig([MixtureLevel("lang")], 600, token_column="tokens")
    )
    assert_same_rows(mixed_df.groupBy("lang").count(), [("de", 10), ("en", 30)])


def test_rejects_negative_weights_and_budgets():
    with pytest.raises(ValueError, match="negative"):
        MixtureLevel("lang", {"en": -1})
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(LEVELS, total_tokens=-1)


def test_handles_edge_case_rows_and_extra_columns(spark):
    docs = make_edge_case_documents(spark).selectExpr(
        "*", "string(NULL) AS source", "'old' AS epoch"
    )
    unknown_only_level = MixtureLevel("source", {"unknown": 1}, default_weight=0)
    config = MixtureConfig([unknown_only_level], corpus_share=2, max_epochs=2)
    rows = records(mix_sources(docs, config))
    assert_same_rows(
        [(row["doc_id"], row["text"], row["epoch"]) for row in rows],
        [
            (n, text, epoch)
            for n, text in EDGE_CASE_ROWS
            if text and text.strip()
            for epoch in (0, 1)
        ],
    )
    assert_extra_columns_preserved(rows)
    assert (
        mix_sources(docs.filter("doc_id = 4"), replace(config, total_tokens=1)).count()
        == 2
    )
    assert mix_sources(frame(spark, COLUMNS, []), MixtureConfig(LEVELS)).count() == 0
