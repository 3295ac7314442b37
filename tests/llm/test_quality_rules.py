"""Tests for quality signals and threshold rules."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from meterline.llm.quality_rules import QualityRule, assess_quality, filter_quality
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_prose,
    records,
    words,
)
from tests.support import collect_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a\t", "b ", "\n", "é🙂#\v", "\xa0", "<a>\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(300)]
    texts += ["x " * 8, "x " * 9, *(text for _, text in EDGE_CASE_ROWS)]
    for text, *counts in collect_rows(
        assess_quality(make_documents(spark, texts)).select("text", *COUNT_COLUMNS)
    ):
        assert tuple(counts) == reference_counts(text)


def test_each_rule_flags_its_violation_and_clean_prose_passes(spark):
    lines = [f"the {a} of {b}" for a, b in zip(words(1, 12), words(2, 12))]
    # Synthetic texts that each violate exactly one rule.
    failing_texts = {
        "n_words": generate_prose(0, 19),
        "mean_word_length": " the ".join(word * 9 for word in words(0, 20)),
        "symbols_per_word": generate_prose(0).replace("the", "the ###"),
        "stop_word_share": " ".join(words(0, 60)),
        "repeat_word_share": f"{generate_prose(0, 25)} {generate_prose(0, 25)}",
        "dup_line_share": "\n".join(f"{line}\nmenu\nmenu" for line in lines),
        "bullet_line_share": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_share": "\n".join(f"{line}..." for line in lines),
        "words_per_line": generate_prose(0).replace(" ", "\n"),
    }
    assessed_df = assess_quality(
        make_documents(spark, [*failing_texts.values(), generate_prose(0)])
    ).orderBy("doc_id")
    expected = [([name], False) for name in failing_texts] + [([], True)]
    assert collect_rows(assessed_df.select("failed_rules", "kept")) == expected


def test_thresholds_are_inclusive_and_stop_words_are_configurable(spark):
    docs = make_documents(
        spark, ["og", "og så", "Og så sov", "og så sov han", "han sov"]
    )
    rules = [QualityRule("n_words", 2, 3), QualityRule("n_stop_words", minimum=1)]
    assert sorted(
        collect_rows(filter_quality(docs, rules, ["og"]).select("doc_id"))
    ) == [(1,), (2,)]
    assert filter_quality(docs, []).count() == 5
    with pytest.raises(ValueError, match="No such signal: n_verbs"):
        assess_quality(docs, [QualityRule("n_verbs", 1)])


def test_plan_has_no_shuffle_python_udf_or_explode(spark, sample_dir):
    plan = get_physical_plan(
        assess_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Generate", plan)


def test_handles_edge_case_rows_and_extra_columns(spark):
    docs = make_edge_case_documents(spark)
    rows = records(assess_quality(docs.withColumn("KEPT", lit("old"))))
    assert [row["kept"] for row in rows] == [
        len(text or "") > 100 for _, text in EDGE_CASE_ROWS
    ]
    assert rows[0]["n_words"] == rows[0]["mean_word_length"] == 0
    assert_extra_columns_preserved(rows)
    assert filter_quality(docs).columns == docs.columns
    assert assess_quality(make_documents(spark, [])).count() == 0
