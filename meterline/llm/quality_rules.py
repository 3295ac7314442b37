"""Rule-based quality filtering, with thresholds compiled into a single Spark projection."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from meterline.llm.columns import (
    WORD_PATTERN,
    bind,
    split_lines,
    text_or_empty,
    split_words,
)
from meterline.llm.frames import with_struct_fields

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"\A\s*[-*•‣◦]\s"

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not this are or from at",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "nl": "de het een van en in is dat op te zijn met voor niet",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur",
    "es": "de la que el en y a los del se las por un para con no una su al lo",
    "it": "di che il la e in un per non una sono del con della",
    "pt": "de que o a e do da em um para com não uma os",
}

# Each ratio is a (numerator, denominator) pair of counts, and is 0 when the denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


class QualityRule(NamedTuple):
    """Inclusive bounds that a count or ratio must satisfy for a text to pass."""

    signal: str
    minimum: float = float("-inf")
    maximum: float = float("inf")


PROSE_RULES = (
    QualityRule("n_words", minimum=20),
    QualityRule("mean_word_length", minimum=2, maximum=12),
    QualityRule("symbols_per_word", maximum=0.1),
    QualityRule("stop_word_share", minimum=0.02),
    QualityRule("repeat_word_share", maximum=0.3),
    QualityRule("dup_line_share", maximum=0.5),
    QualityRule("bullet_line_share", maximum=0.9),
    QualityRule("ellipsis_line_share", maximum=0.5),
    QualityRule("words_per_line", minimum=2),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Add count and ``RATIOS`` columns, ``failed_rules`` and a ``kept`` flag to each document.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_stop_words``,
    ``n_repeat_words`` (words covered by a duplicate 8-gram), ``n_lines`` (non-blank
    lines), ``n_dup_lines`` (duplicates of an earlier line), ``n_bullet_lines`` and
    ``n_ellipsis_lines``. Pass ``stop_words`` for languages not covered by ``STOP_WORDS``.

    Each row is evaluated independently on its full text, so duplicate rows are preserved and empty
    input gives empty output. All signals are 0 for null or empty text. Thresholds are inclusive.
    Existing columns with the same name as an output column are overwritten.
    """
    return with_struct_fields(docs, _build_assessment(rules, stop_words))


def filter_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Iterable[str] | None = None,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving the input schema."""
    return docs.filter(_build_assessment(rules, stop_words)["kept"])


def _build_assessment(
    rules: Sequence[QualityRule], stop_words: Iterable[str] | None
) -> Column:
    stop_list = (
        " ".join(STOP_WORDS.values()).split() if stop_words is None else stop_words
    )
    counters = _build_counters(
        sorted({form for word in stop_list for form in (word, word.capitalize())})
    )
    unknown = {rule.signal for rule in rules} - {*counters, *RATIOS}
    if unknown:
        raise ValueError(f"No such signal: {', '.join(sorted(unknown))}")

    def compute_counts(doc: Column) -> Column:
        return struct(
            *(
                counter(doc).cast("long").alias(name)
                for name, counter in counters.items()
            )
        )

    def evaluate_rules(counts: Column) -> Column:
        signals = {name: counts[name] for name in counters}
        for name, (numerator, denominator) in RATIOS.items():
            signals[name] = coalesce(
                try_divide(counts[numerator], counts[denominator]), lit(0.0)
            )
        failures = (
            when(~signals[name].between(low, high), name) for name, low, high in rules
        )
        failed_rules = array_compact(array(*failures).cast("array<string>"))
        signals |= {"failed_rules": failed_rules, "kept": size(failed_rules) == 0}
        return struct(*(value.alias(name) for name, value in signals.items()))

    text = text_or_empty()
    lines = F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))
    doc = struct(
        text.alias("text"), split_words(text).alias("words"), lines.alias("lines")
    )
    return bind(bind(doc, compute_counts), evaluate_rules)


def _build_counters(stop_words: list[str]) -> dict[str, Callable[[Column], Column]]:
    """Map each count name to a function over a struct of ``text``, ``words`` and ``lines``."""

    def count_matching(
        field: str, predicate: Callable[[Column], Column]
    ) -> Callable[[Column], Column]:
        return lambda doc: size(F.filter(doc[field], predicate))

    return {
        "n_words": lambda doc: size(doc.words),
        "word_chars": lambda doc: length(concat_ws("", doc.words)),
        "n_symbols": lambda doc: regexp_count(doc.text, lit(SYMBOL_PATTERN)),
        "n_stop_words": count_matching("words", lambda word: word.isin(stop_words)),
        "n_repeat_words": lambda doc: _count_repeated_words(doc.words),
        "n_lines": lambda doc: size(doc.lines),
        "n_dup_lines": lambda doc: size(doc.lines) - size(array_distinct(doc.lines)),
        "n_bullet_lines": count_matching(
            "lines", lambda line: line.rlike(_BULLET_LINE_PATTERN)
        ),
        "n_ellipsis_lines": count_matching(
            "lines", lambda line: line.endswith("...") | line.endswith("…")
        ),
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a sliding window that occurs more than once.

    Most texts have no duplicate windows, which a hash comparison is enough to confirm. Window
    strings are built and sorted only for the remaining texts.
    """

    def build_window(start: Column) -> Column:
        ngram = concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return struct(ngram.alias("run"), start.alias("at"))

    num_windows = size(words) - REPEAT_WINDOW + 1
    windows = transform(sequence(lit(0), num_windows - 1), build_window)
    num_covered = bind(
        bind(sort_array(windows), _find_repeat_starts), _count_covered_words
    )
    all_distinct = (
        size(array_distinct(F.slice(_hash_windows(words), 1, num_windows)))
        == num_windows
    )
    return when(num_windows < 2, 0).when(all_distinct, 0).otherwise(num_covered)


def _hash_windows(words: Column) -> Column:
    """Hash the window starting at each word by combining the hashes of half-width windows."""

    def combine_hashes(shift: int, hashes: Column) -> Column:
        shifted = F.slice(hashes, shift + 1, size(hashes))
        return zip_with(hashes, shifted, lambda left, right: xxhash64(left, right))

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while width < REPEAT_WINDOW:
        shift = min(width, REPEAT_WINDOW - width)
        hashes, width = bind(hashes, partial(combine_hashes, shift)), width + shift
    return hashes


def _find_repeat_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return window.run.isin(get(ordered, index - 1).run, get(ordered, index + 1).run)

    return sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(REPEAT_WINDOW)),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
