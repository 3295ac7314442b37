"""Tests for the named text queries on the sample corpus, via SQL, held-out labels or round trips."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from meterline.llm import queries
from meterline.llm.corpus import load
from tests.support import assert_same_table


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.similar_document_groups, queries.SIMILAR_DOCUMENT_GROUPS_SQL),
        (queries.quality_verdicts, queries.QUALITY_COUNTS_SQL),
        (queries.boilerplate_removal, queries.BOILERPLATE_REMOVAL_SQL),
    ],
    ids=["groups", "quality", "boilerplate"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create("documents")
        expected = pa.table(connection.sql(sql))
    assert_same_table(query(spark, sample_dir).select(expected.column_names), expected)


def fraction_matching(df, condition: str) -> float:
    return df.select(avg(expr(condition).cast("int"))).first()[0]


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.predict_languages(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(load(spark, sample_dir, "documents"), "doc_id")
    assert fraction_matching(labelled_df, "lang_pred = lang") >= 0.98


def test_quality_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.score_document_quality(spark, sample_dir).filter(
        "held_out"
    )
    labelled_df = predictions_df.join(load(spark, sample_dir, "labels"), "doc_id")
    assert fraction_matching(labelled_df, "predicted = quality") >= 0.97


def test_encoding_round_trips_for_every_document(spark, sample_dir):
    assert (
        fraction_matching(queries.encode_documents(spark, sample_dir), "round_trip")
        == 1
    )


def test_pii_and_secrets_are_replaced_and_texts_without_digits_are_unchanged(
    spark, sample_dir
):
    originals_df = load(spark, sample_dir, "documents").selectExpr(
        "doc_id", "text AS original"
    )
    joined_df = queries.pseudonymize_documents(spark, sample_dir).join(
        originals_df, "doc_id"
    )
    pii_pattern = r"r'[\w.]+@[\w.]+|(\d+\.){3}\d+|\(\d+\) \d+-\d+|\p{XDigit}{40}'"
    leaks_pii = f"exists(regexp_extract_all(original, {pii_pattern}, 0), it -> contains(text, it))"
    assert (
        fraction_matching(
            joined_df, rf"NOT {leaks_pii} AND (text = original OR original RLIKE r'\d')"
        )
        == 1
    )
