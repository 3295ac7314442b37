"""End-to-end tests that verify the effect of each corpus pipeline stage."""

import corpus_pipeline
from meterline.llm.corpus import TABLE_SCHEMAS
from meterline.llm.frames import materialize
from meterline.llm.tokenization import decode, load_model
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    generate_prose,
    records,
)
from tests.support import frame

FOOTER = "All rights reserved by the owner."


def run_pipeline_stages(spark, docs) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], "")).frame)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def test_each_stage_processes_previous_stage_output(spark):
    clean_texts = {n: generate_prose(n, 100) for n in range(40)}
    texts = {
        n: f"{text}\n{FOOTER}" if n < 12 else text for n, text in clean_texts.items()
    }
    texts |= {
        40: "too short",
        41: "spam " * 50,
        42: clean_texts[20],
        43: f"{clean_texts[21]} with more",
    }
    rows = [
        (n, text, "de" if n < 4 else "en", "src0", len(text))
        for n, text in texts.items()
    ]
    *stage_outputs, encoded_df = run_pipeline_stages(
        spark, frame(spark, TABLE_SCHEMAS["documents"], rows)
    )
    filtered, stripped, deduplicated, mixed = map(records, stage_outputs)

    assert {row["doc_id"] for row in filtered} == texts.keys() - {40, 41}
    assert len(stripped) == len(filtered)
    assert all(row["n_chars"] == len(row["text"]) for row in stripped)
    assert {row["doc_id"]: row["text"] for row in deduplicated} == clean_texts
    assert sorted(row["lang"] for row in mixed) == ["de"] * 8 + ["en"] * 24
    decoded = records(decode(encoded_df, load_model()))
    assert sorted(row["text"] for row in decoded) == sorted(
        row["text"] for row in mixed
    )


def test_handles_edge_case_rows_and_extra_columns(spark):
    null_columns = (
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    )
    docs = make_edge_case_documents(spark).selectExpr(
        "*", *null_columns, "7 AS epoch", "8 AS n_lines"
    )
    rows = records(run_pipeline_stages(spark, docs)[-1])
    assert {(row["round_trip"], row["epoch"], row["n_lines"]) for row in rows} == {
        (True, 7, 8)
    }
    assert_extra_columns_preserved(rows)


def test_empty_corpus_returns_no_rows_and_leaves_one_snapshot(
    spark, tmp_path, new_tables
):
    frame(spark, TABLE_SCHEMAS["documents"], []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids").collect()
        == []
    )
    assert len(new_tables()) == 1
