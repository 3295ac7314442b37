"""Tests for Merkle fingerprints: equality, similarity and change detection."""

from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from meterline.llm.fingerprints import (
    with_fingerprints,
    tree_similarity,
    find_changed_paragraphs,
    build_merkle_tree,
)
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    records,
)
from tests.support import assert_same_rows, frame, collect_rows


def reference_root_hash(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return sha256(":".join(parts).encode()).hexdigest()

    section_hashes = [
        digest(
            "paragraphs", *(digest("paragraph", line) for line in section.split("\n"))
        )
        for section in (text or "").split("\n\n")
    ]
    return digest("sections", *section_hashes)


def test_texts_differing_only_in_line_breaks_have_distinct_root_hashes(spark):
    texts = [
        "".join(parts) for length in range(7) for parts in product("a\n", repeat=length)
    ]
    root_hashes = dict(
        collect_rows(
            with_fingerprints(make_documents(spark, texts)).select(
                "text", "fingerprint"
            )
        )
    )
    assert root_hashes == {text: reference_root_hash(text) for text in texts}
    assert len(set(root_hashes.values())) == len(texts)


def test_similarity_decreases_with_edit_size(spark):
    text = "One. Two.\nThree. Four."
    variants = [
        text,
        "Two. One.\nThree. Four.",
        "One. Two.\nThree. Five.",
        "One. Six.",
        "Six.",
        None,
    ]
    pairs_df = frame(
        spark, "one string, other string", [(text, variant) for variant in variants]
    )
    similarity_df = pairs_df.select(
        tree_similarity(build_merkle_tree(col("one")), build_merkle_tree(col("other")))
    )
    assert [value for (value,) in collect_rows(similarity_df)] == pytest.approx(
        [1, 4 / 5, 3 / 6, 1 / 6, 0, 0]
    )


def test_locates_changed_paragraphs_in_both_versions(spark):
    old = {
        1: "Title\n\nré🙂\nold\nend\n\nNotes",
        2: "same",
        3: "a\nb",
        4: "gone",
        6: "x\n\ny",
    }
    new = {
        1: "Foreword\n\nTitle\n\nré🙂\nnewer\nend\n\nNotes",
        2: "same",
        3: "b\na",
        5: "new",
    }
    new[6] = "x\n\ny\nx"
    versions = (
        with_fingerprints(make_documents(spark, [*texts.items()] * 2))
        for texts in (old, new)
    )
    texts_by_change = {"removed": old, "added": new}
    actual = [
        (doc_id, change, section, paragraph, texts_by_change[change][doc_id][start:end])
        for doc_id, change, section, paragraph, start, end in collect_rows(
            find_changed_paragraphs(*versions)
        )
    ]
    assert_same_rows(
        actual,
        [
            (1, "added", 0, 0, "Foreword"),
            (1, "removed", 1, 1, "old"),
            (1, "added", 2, 1, "newer"),
            (4, "removed", 0, 0, "gone"),
            (5, "added", 0, 0, "new"),
            (6, "added", 1, 1, "x"),
        ],
    )


def test_handles_edge_case_rows_and_extra_columns(spark):
    fingerprinted_df = with_fingerprints(
        make_edge_case_documents(spark).withColumn("tree", lit("old"))
    )
    rows = records(fingerprinted_df)
    assert [row["fingerprint"] for row in rows] == [
        reference_root_hash(row["text"]) for row in rows
    ]
    assert_extra_columns_preserved(rows)
    assert find_changed_paragraphs(fingerprinted_df, fingerprinted_df).count() == 0
    empty_df = with_fingerprints(make_documents(spark, []))
    assert empty_df.count() == find_changed_paragraphs(empty_df, empty_df).count() == 0
