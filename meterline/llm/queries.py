"""Named queries that run the text operators on a data directory, some with equivalent SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from meterline.llm.chats import format_chats
from meterline.llm.corpus import load, default_mixture_config
from meterline.llm.jaccard_join import find_near_duplicate_groups
from meterline.llm.language_id import train_language_identifier
from meterline.llm.line_dedup import drop_common_lines
from meterline.llm.mixing import mix_sources
from meterline.llm.pii import pseudonymize_pii
from meterline.llm.quality_classifier import train_quality_classifier
from meterline.llm.quality_rules import assess_quality
from meterline.llm.tokenization import encode, load_model

SURROGATE_KEY_SETTING = "spark.meterline.surrogate.secret"


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold using the CRC32 of its id. Return null for a null id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with format-preserving surrogates.

    The key is read from the session config named by ``SURROGATE_KEY_SETTING``. If unset, it
    defaults to a publicly known key that is only suitable for testing.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "trial key")
    pseudonymized = pseudonymize_pii(load(spark, data_dir, "documents"), key)
    return pseudonymized.select("doc_id", "text", "n_replaced", "replaced_kinds")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents with three-word shingle Jaccard similarity >= 0.9."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"), width=3, threshold=0.9
    )


SIMILAR_DOCUMENT_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 90 * (a.size + b.size - shared.size)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, size AS n_shingles, min(target) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts and whether it passes the prose quality rules.

    ``base_failed`` flags a failure of either language-independent rule: length or repetition.
    """
    return assess_quality(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('n_words', 'repeat_word_share')) AS base_failed",
        "kept",
        "concat_ws(',', failed_rules) AS failed_rules",
    )


QUALITY_COUNTS_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM parts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed QUALIFY place + 7 <= n
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeats) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% and marking the rest as ``held_out``."""
    docs = load(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(5).eqNullSafe(0)
    )
    model = train_language_identifier(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    encoded = encode(load(spark, data_dir, "documents"), load_model(), verify=True)
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on 75% of the labels; scores >= 0.7 pass."""
    held_out = _assign_fold(4).eqNullSafe(2)
    docs = load(spark, data_dir, "documents")
    model = train_quality_classifier(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.7).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def format_chat_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with loss spans, dropping prefixes of longer conversations."""
    return format_chats(load(spark, data_dir, "conversations"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default domain, language and source mixture, one row per document and epoch."""
    return mix_sources(load(spark, data_dir, "documents"), default_mixture_config())


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10+ documents; return line counts and a hash of each remaining text."""
    return drop_common_lines(
        load(spark, data_dir, "documents"), min_documents=10
    ).select("doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256"))


BOILERPLATE_REMOVAL_SQL = r"""
WITH parts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), placed AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM parts
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM placed
), judged AS (
    SELECT *,
        line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""
