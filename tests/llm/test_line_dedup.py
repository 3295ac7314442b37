"""Tests for removing lines that appear in many documents."""

from meterline.llm.line_dedup import drop_common_lines
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    records,
)
from tests.support import assert_same_rows


def test_drops_common_lines_from_all_documents_and_preserves_order(spark):
    texts = [
        "first\nSubscribe NOW\n\nsecond\n subscribe now\r\nÉcole",
        "\tsubscribe now\n\nécole\ntwice\ntwice\ntwice",
        "SUBSCRIBE NOW",
        "subscribe  now\n\nécole\ntwice\n",
    ]
    assert_same_rows(
        drop_common_lines(make_documents(spark, texts), min_documents=3),
        [
            (0, "first\n\nsecond\nÉcole", 6, 2),
            (1, "\nécole\ntwice\ntwice\ntwice", 6, 1),
            (2, "", 1, 1),
            (3, texts[3], 5, 0),
        ],
    )


def test_keeps_lines_shorter_than_min_chars(spark):
    docs = make_documents(spark, ["}\nfooter", "footer\n}"])
    cleaned_df = drop_common_lines(
        docs, min_documents=2, min_chars=2, with_counts=False
    )
    assert_same_rows(cleaned_df, [(0, "}"), (1, "}")])


def test_rows_with_null_or_duplicate_ids_are_cleaned_independently(spark):
    rows = [
        (None, "a\nmenu"),
        (None, "menu\nb"),
        (1, "menu\nc"),
        (1, "d\nmenu"),
        (1, "d\nmenu"),
    ]
    cleaned_df = drop_common_lines(
        make_documents(spark, rows), min_documents=2, with_counts=False
    )
    assert_same_rows(
        cleaned_df, [(None, "a"), (None, "b"), (1, "c"), (1, "d"), (1, "d")]
    )


def test_handles_edge_case_rows_and_extra_columns(spark):
    rows = records(drop_common_lines(make_edge_case_documents(spark), min_documents=2))
    assert_same_rows(
        [
            (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"])
            for row in rows
        ],
        [
            (n, text or "", (text or "").count("\n") + 1, 0)
            for n, text in EDGE_CASE_ROWS
        ],
    )
    assert_extra_columns_preserved(rows)
    assert drop_common_lines(make_documents(spark, [])).count() == 0
