"""Line-level deduplication: remove boilerplate such as menus and licence notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from meterline.llm.columns import (
    WHITE_SPACE,
    ascii_lower,
    bind,
    split_lines,
    row_key,
    text_or_empty,
)
from meterline.llm.frames import (
    left_join_as_struct,
    hint_shuffle_join,
    materialize,
    stored,
    with_struct_fields,
)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from every ``text``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. Normalized lines
    shorter than ``min_chars`` are always kept. Retained lines keep their order and original text.
    ``with_counts`` adds ``n_lines``, counted before removal, and ``n_dropped``.

    Lines are counted by 128-bit hash, with partial aggregation in each task. The texts are
    shuffled only once, to join them with the line positions to drop.

    Every row is returned, even if all its lines are dropped, and texts are processed in full. A
    null text counts as one empty line and becomes an empty string. Rows with the same id and text
    count as one document but are all preserved; a null id is treated like any other. Empty input
    gives empty output. Existing columns with the same names as the output columns are overwritten.
    """
    common_positions = _find_common_line_positions(docs, min_documents, min_chars)
    joined, struct_name = left_join_as_struct(
        docs, row_key(), hint_shuffle_join(common_positions)
    )
    drop_positions = coalesce(col(struct_name).positions, array())
    rebuilt = bind(
        split_lines(text_or_empty()),
        lambda lines: _reassemble_text(lines, drop_positions),
    )
    if not with_counts:
        return joined.withColumn("text", rebuilt.text).drop(struct_name)
    return with_struct_fields(joined, rebuilt).drop(struct_name)


@stored
def _find_common_line_positions(
    docs: DataFrame, min_documents: int, min_chars: int
) -> DataFrame:
    """Return the ``positions`` of common lines for each ``row_key`` that has any."""
    line_hashes = materialize(_hash_lines(docs, min_chars)).frame
    common_hashes = materialize(
        line_hashes.groupBy("high", "low")
        .agg(count_distinct("row_key").alias("documents"))
        .filter(col("documents") >= min_documents)
    ).frame
    return (
        line_hashes.join(common_hashes, ["high", "low"], "semi")
        .groupBy("row_key")
        .agg(collect_set("position").alias("positions"))
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(row_key().alias("row_key"), "text").select(
        "row_key",
        posexplode(split_lines(ascii_lower(text_or_empty()))).alias("position", "line"),
    )
    key = btrim("line", lit(WHITE_SPACE))
    return lines.filter(length(key) >= min_chars).select(
        "row_key",
        "position",
        xxhash64(key).alias("high"),
        xxhash64(lit(1), key).alias("low"),
    )


def _reassemble_text(lines: Column, drop_positions: Column) -> Column:
    keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
    return struct(
        concat_ws("\n", transform(keep_positions, lambda pos: lines[pos])).alias(
            "text"
        ),
        size(lines).cast("long").alias("n_lines"),
        size(drop_positions).cast("long").alias("n_dropped"),
    )
