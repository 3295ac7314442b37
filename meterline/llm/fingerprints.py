"""Merkle tree fingerprints for testing document equality and locating edits.

Text is split into sections on blank lines, and sections into paragraphs on line feeds. The split
is lossless, so two root hashes are equal only if the texts are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    array_union,
    col,
    concat_ws,
    count,
    flatten,
    length,
    lit,
    posexplode,
    row_number,
    sha2,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from meterline.llm.columns import bind, text_or_empty
from meterline.llm.frames import with_struct_fields

SECTION_DELIMITER = "\n\n"
PARAGRAPH_DELIMITER = "\n"
_SENTENCE_DELIMITER_PATTERN = r"\."


def build_merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree as a struct of ``hash`` (the hex root hash) and ``sections``.

    A section has a ``hash`` and ``paragraphs``. A paragraph has a ``hash``, ``n_chars`` and short
    hashes of its ``sentences``, which distinguish small edits from large ones. Null text is treated
    as empty.
    """

    def build_paragraph_node(paragraph: Column) -> Column:
        sentences = array_remove(split(paragraph, _SENTENCE_DELIMITER_PATTERN), "")
        return struct(
            _digest("paragraph", paragraph).alias("hash"),
            length(paragraph).alias("n_chars"),
            transform(sentences, lambda sentence: xxhash64(trim(sentence))).alias(
                "sentences"
            ),
        )

    def build_section_node(section: Column) -> Column:
        return _build_branch_node(
            "paragraphs",
            transform(split(section, PARAGRAPH_DELIMITER), build_paragraph_node),
        )

    sections = split(text_or_empty(text), SECTION_DELIMITER)
    return _build_branch_node("sections", transform(sections, build_section_node))


def _digest(level: str, content: Column) -> Column:
    """Hash ``content`` prefixed with its level, so a leaf cannot collide with a branch node."""
    return sha2(concat_ws(":", lit(level), content), 256)


def _build_branch_node(level: str, children: Column) -> Column:
    def build_node(child_nodes: Column) -> Column:
        return struct(
            _digest(level, child_nodes["hash"]).alias("hash"), child_nodes.alias(level)
        )

    return bind(children, build_node)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree``, and its root hash as ``fingerprint``.

    Each row is hashed independently over its full text, so duplicate rows are preserved and empty
    input returns no rows. Null text has the same fingerprint as an empty string. Existing columns
    with the same names are replaced.
    """

    def build_result(tree: Column) -> Column:
        return struct(tree["hash"].alias("fingerprint"), tree.alias("tree"))

    return with_struct_fields(docs, bind(build_merkle_tree(col("text")), build_result))


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return 1 for equal root hashes, otherwise an adjusted Jaccard similarity of the sentences.

    The differing root adds one to the union size, so a text whose sentences were only reordered
    scores just below 1.
    """

    def get_sentence_hashes(root: Column) -> Column:
        return flatten(flatten(root["sections"]["paragraphs"])["sentences"])

    intersection_size = size(
        array_intersect(get_sentence_hashes(tree), get_sentence_hashes(other))
    )
    union_size = size(
        array_union(get_sentence_hashes(tree), get_sentence_hashes(other))
    )
    return when(tree["hash"] == other["hash"], 1.0).otherwise(
        intersection_size / (union_size + 1)
    )


def find_changed_paragraphs(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Return the paragraphs that differ between two fingerprinted versions of a corpus.

    Requires only ``doc_id`` and ``tree``, not the text. Returns ``doc_id``, ``change`` (``removed``
    from the old text or ``added`` in the new one), the ``section`` and ``paragraph`` indices, and
    the ``start`` and ``end`` character offsets in that text, all zero-based.

    Documents with equal root hashes and sections present in both versions are skipped. In the
    remaining sections, a paragraph is reported once per extra occurrence in either version, taking
    the last occurrences first, so moving a paragraph is not a change. If a document exists in only
    one version, all its paragraphs are reported. Duplicate rows count once, the lowest root hash
    is used when several texts share an id, and rows with a null id are dropped.
    """

    def deduplicate_trees(docs: DataFrame, alias: str) -> DataFrame:
        return (
            docs.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.min("tree").alias(alias))
        )

    doc_window = Window.partitionBy("doc_id", "change").orderBy("section", "paragraph")
    hash_window = Window.partitionBy("doc_id", "change", "hash").orderBy(
        "section", "paragraph"
    )
    preceding_newlines = row_number().over(doc_window) - 1 + col("section")
    sections = (
        deduplicate_trees(old_docs, "old")
        .join(deduplicate_trees(new_docs, "new"), "doc_id", "full")
        .filter("NOT old.hash <=> new.hash")
        .selectExpr(
            "doc_id", "stack(2, 'removed', old, 'added', new) AS (change, tree)"
        )
        .selectExpr("doc_id", "change", "posexplode(tree.sections) AS (section, node)")
        .selectExpr("doc_id", "change", "section", "0 AS paragraph", "node.*")
    )

    def flag_unmatched(nodes: DataFrame) -> DataFrame:
        numbered = nodes.withColumn("occurrence", row_number().over(hash_window))
        version_count = count("*").over(
            Window.partitionBy("doc_id", "hash", "occurrence")
        )
        return numbered.withColumn("differs", version_count == 1)

    paragraphs = (
        flag_unmatched(sections)
        .select("doc_id", "change", "section", "differs", posexplode("paragraphs"))
        .selectExpr(
            "doc_id", "change", "section", "differs", "pos AS paragraph", "col.*"
        )
        .withColumn("end", F.sum("n_chars").over(doc_window) + preceding_newlines)
    )
    return (
        flag_unmatched(paragraphs.filter("differs"))
        .filter("differs")
        .selectExpr(
            "doc_id", "change", "section", "paragraph", "end - n_chars AS start", "end"
        )
    )
