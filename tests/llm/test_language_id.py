"""Tests for language identification, using synthetic languages of a few syllables each."""

import pytest

from meterline.llm.language_id import (
    load_language_identifier,
    train_language_identifier,
)
from tests.llm.texts import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_documents,
    records,
    words,
)
from tests.support import frame, collect_rows

COLUMNS = "doc_id long, text string, lang string"

# Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "sk en et lig hed øj".split(),
    "sv": "sk en et lig het äj".split(),
    "es": "la do ra que ción ll".split(),
    "pt": "la do ra que ção lh".split(),
    "it": "la do ra che zione gl".split(),
    "ja": "の に は を た が".split(),
}


def make_labelled_examples(
    first_id: int, count: int, languages=tuple(SYLLABLES)
) -> list[tuple]:
    lang_by_id = {
        n: languages[n % len(languages)] for n in range(first_id, first_id + count)
    }
    return [
        (n, " ".join(words(n, 12, SYLLABLES[lang])), lang)
        for n, lang in lang_by_id.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    noisy_rows = [
        (None, "sk en hed", "da"),
        (-1, None, "xx"),
        (-2, "123", "yy"),
        (-3, "abc", None),
    ]
    return train_language_identifier(
        frame(spark, COLUMNS, make_labelled_examples(0, 600) + noisy_rows * 2), 60
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert model.families == [("da", "sv"), ("es", "it", "pt"), ("ja",)]
    assert len(model.machines) == 3 + 1 + 3
    held_out = records(
        model.identify(frame(spark, COLUMNS, make_labelled_examples(1000, 600)))
    )
    assert sum(row["lang_pred"] == row["lang"] for row in held_out) >= 0.99 * len(
        held_out
    )
    assert all(0 < row["score"] <= 1 for row in held_out)


def test_prediction_uses_full_text_and_ambiguous_text_scores_lower(spark, model):
    danish, spanish = (
        " ".join(words(1, 500, SYLLABLES[lang])) for lang in ("da", "es")
    )
    texts = [f"{danish} {spanish * 20}", spanish.upper(), "lado rado dola"]
    mixed, unambiguous, ambiguous = records(
        model.identify(make_documents(spark, texts))
    )
    assert mixed["lang_pred"] == unambiguous["lang_pred"] == "es"
    assert ambiguous["score"] < 0.8 < unambiguous["score"]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = load_language_identifier(spark, f"{tmp_path}/model")
    docs = frame(spark, COLUMNS, make_labelled_examples(1000, 30))
    assert collect_rows(loaded.identify(docs)) == collect_rows(model.identify(docs))


def test_training_is_independent_of_partitioning(spark):
    train_df = frame(spark, COLUMNS, make_labelled_examples(0, 200, ["da", "sv"]))
    expected, actual = (
        train_language_identifier(train_df.repartition(n), 20).machines for n in (1, 5)
    )
    assert all((expected[key] == actual[key]).all() for key in expected)


@pytest.mark.parametrize(("count", "expected"), [(0, ("und", 0.0)), (3, ("da", 1.0))])
def test_zero_or_one_language_needs_no_classifier(spark, tmp_path, count, expected):
    model = train_language_identifier(
        frame(spark, COLUMNS, make_labelled_examples(0, count, ["da"]))
    )
    assert (
        collect_rows(model.identify(make_documents(spark, ["ord"])))[0][2:] == expected
    )
    model.save(spark, f"{tmp_path}/model")
    assert load_language_identifier(spark, f"{tmp_path}/model") == model


def test_handles_edge_case_rows_and_extra_columns(spark, model):
    rows = records(
        model.identify(
            make_edge_case_documents(spark).selectExpr("*", "'old' AS score")
        )
    )
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] in SYLLABLES) == (row["score"] > 0) == has_letter
    assert_extra_columns_preserved(rows)
    assert model.identify(make_documents(spark, [])).collect() == []
