"""Synthetic documents and helpers for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()

# Names that the operators also use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "result found found_key row_key position path node rank tokens set a.b".split()
)


def words(seed: int, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(seed: int, word_count: int = 60) -> str:
    """Generate sentences of synthetic words and English stop words, a few sentences per line."""
    tokens = words(seed, word_count)
    tokens[::5] = ["the"] * len(tokens[::5])
    separators = {9: ". ", 19: ". ", 29: ".\n"}
    return "".join(
        word + separators.get(i % 30, " ") for i, word in enumerate(tokens)
    ).strip()


LONG_TEXT = generate_prose(99, 40_000)

# Nulls, blank and very long texts, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (None, generate_prose(1)),
    (None, None),
    (4, generate_prose(2)),
    (4, generate_prose(2)),
    (5, generate_prose(3)),
    (5, generate_prose(4)),
    (-6, "naïve 🙂 漢字\x00"),
    (7, LONG_TEXT),
]


def make_documents(
    spark: SparkSession, rows: Iterable[tuple | str | None]
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from texts using their index as the ID."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return frame(spark, "doc_id long, text string", pairs)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``EDGE_CASE_ROWS`` with extra columns, each set to its own name."""
    extra_columns = (lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return make_documents(spark, EDGE_CASE_ROWS).select("*", *extra_columns)


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def records(result: DataFrame) -> list[dict]:
    assert len(set(result.columns)) == len(result.columns)
    return result.toArrow().to_pylist()


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()
