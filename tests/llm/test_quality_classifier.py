"""Tests for the subword quality classifier and its bounded training sample."""

import pytest
from pyspark.sql.functions import col, expr

from meterline.llm.quality_classifier import (
    TrainingConfig,
    load_quality_classifier,
    train_quality_classifier,
)
from meterline.llm.sampling import sample_per_label
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    generate_prose,
    records,
)
from tests.support import assert_same_rows, frame, collect_rows

LABEL_SCHEMA = "doc_id long, quality int"
FAST_TRAINING_CONFIG = TrainingConfig(examples_per_label=100, steps=8000)


def text_of(doc_id: int) -> str:
    """Generate clean prose for even ids; apply one of three synthetic corruptions for odd ids."""
    text = generate_prose(doc_id)
    repetitive_text = " ".join(word for word in text.split()[:15] for _ in range(4))
    return {1: text.upper(), 3: text.replace(" ", " | "), 5: repetitive_text}.get(
        doc_id % 6, text
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, 1 - n % 2) for n in range(300)] + [
        (0, 1),
        (None, 1),
        (2, None),
        (4, 7),
        (-1, 0),
    ]
    docs = make_documents(spark, map(text_of, range(300)))
    return train_quality_classifier(
        docs, frame(spark, LABEL_SCHEMA, labels), FAST_TRAINING_CONFIG
    )


def test_accuracy_on_held_out_texts(spark, model):
    scored = records(
        model.score(make_documents(spark, [(n, text_of(n)) for n in range(300, 600)]))
    )
    n_correct = sum((row["score"] >= 0.7) == (row["doc_id"] % 2 == 0) for row in scored)
    assert n_correct >= 0.98 * len(scored)


def test_score_uses_full_text_and_is_independent_of_adjacent_rows(spark, model):
    texts = [
        generate_prose(0, 2000),
        generate_prose(0, 2000) + text_of(3) * 200,
        "the",
        "the",
        "the",
    ]
    clean_score, corrupted_score, *duplicate_scores = (
        row[-1] for row in collect_rows(model.score(make_documents(spark, texts)))
    )
    assert (
        corrupted_score < 0.3 and clean_score > 0.7 and len(set(duplicate_scores)) == 1
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = load_quality_classifier(spark, f"{tmp_path}/model")
    docs = make_documents(spark, map(text_of, range(12)))
    assert collect_rows(loaded.score(docs)) == collect_rows(model.score(docs))


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(0, 1)], 1), ([(0, 0)], 0)]
)
def test_trains_with_zero_or_one_label(spark, labels, expected):
    docs = make_documents(spark, [None])
    model = train_quality_classifier(
        docs, frame(spark, LABEL_SCHEMA, labels), FAST_TRAINING_CONFIG
    )
    assert model.score(docs).first().score == pytest.approx(expected, abs=0.01)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    label_col = expr("IF(id < 3, 'rare', IF(id > 9, 'common', NULL))")
    labelled_df = spark.range(5000).withColumn("kind", label_col)
    sample_df, union_sample_df = (
        sample_per_label(df, "kind", col("id"), 20)
        for df in (labelled_df, labelled_df.union(labelled_df))
    )
    assert_same_rows(sample_df, collect_rows(union_sample_df))
    counts_df = sample_df.groupBy("kind", "population").count()
    assert_same_rows(counts_df, [("rare", 3, 3), ("common", 4990, 20)])


def test_handles_edge_case_rows_and_extra_columns(spark, model):
    rows = records(
        model.score(make_edge_case_documents(spark).selectExpr("*", "'old' AS score"))
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert len({row["score"] for row in rows if not row["text"]}) == 1
    assert_extra_columns_preserved(rows)
    assert model.score(make_documents(spark, [])).collect() == []
