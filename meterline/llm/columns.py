"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    regexp_extract_all,
    split,
    transform,
    translate,
    try_element_at,
    xxhash64,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds. An empty string yields one empty line."""
    return split(text, "\n")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Build a non-null key shared only by rows with the same ``doc_id`` and ``text``."""
    return concat_ws(":", col("doc_id").cast("string"), xxhash64("text").cast("string"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def lookup_constant(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small mapping of literals, returning null if it is missing."""
    if not mapping:
        return lit(None)
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(mapping.items()))), key
    )
