"""Pseudonymize PII with surrogate values, so that texts still read naturally."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    count_if,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
)

from meterline.llm.columns import lookup_constant, row_key
from meterline.llm.frames import (
    left_join_as_struct,
    hint_shuffle_join,
    materialize,
    stored,
)
from meterline.llm.pii_entities import (
    GIVEN_NAMES,
    GivenNames,
    normalize_mention,
    classify_mention,
    build_mention_pattern,
)
from meterline.llm.pii_surrogates import (
    interleave,
    generate_surrogate_candidate,
    build_given_name_mapping,
    format_surrogate,
)


def pseudonymize_pii(
    docs: DataFrame,
    key: str,
    given_names: GivenNames = GIVEN_NAMES,
    attempts_per_format: int = 8,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add ``n_replaced`` and ``replaced_kinds``.

    Covers names, email and IP addresses, phone, card and social security numbers, and access
    tokens. Each entity maps to one unique surrogate across the corpus, regardless of formatting,
    and no surrogate collides with a real value in the corpus. The exception is ``given_names``,
    which are permuted within the same gender and script. Email addresses that share a domain get
    the same surrogate domain; two short domains may collide by chance.

    Surrogates are derived from ``key``. Anyone with the key, or with access to this job's Spark
    query plans, can verify a guessed original value. Intermediate tables containing original
    values are deleted immediately.

    Every row is returned and texts are processed in full. Texts without PII, including null and
    empty ones, are unchanged and get a count of 0. Duplicate rows are preserved, ids may be null,
    and empty input gives empty output. Existing columns with the same names as the output columns
    are overwritten.
    """
    text = col("text")
    replacements = _build_replacements(docs, key, given_names, attempts_per_format)
    joined, struct_name = left_join_as_struct(
        docs, row_key(), hint_shuffle_join(replacements)
    )
    edits = col(struct_name).edits
    kinds = coalesce(array_compact(edits.kind), array())
    rewritten = interleave(
        split(text, build_mention_pattern(text, given_names)), edits.text
    )
    return joined.withColumns(
        {
            "text": when(edits.isNull(), text).otherwise(rewritten),
            "n_replaced": size(kinds).cast("long"),
            "replaced_kinds": sort_array(array_distinct(kinds)),
        }
    ).drop(struct_name)


@stored
def _build_replacements(
    docs: DataFrame, key: str, given_names: GivenNames, attempts_per_format: int
) -> DataFrame:
    """Return the replacements (``edits``), in text order, for each ``row_key`` with mentions."""
    text = col("text")
    pattern = build_mention_pattern(text, given_names)
    mention = col("mention")
    kind = col("kind")
    entity = col("entity")
    mentions = materialize(
        docs.select(
            row_key().alias("row_key"),
            regexp_extract_all(text, pattern, 0).alias("mentions"),
        )
        .select("row_key", posexplode_outer("mentions").alias("position", "mention"))
        .filter(mention.isNotNull())
        .withColumn("kind", classify_mention(mention))
        .withColumn("entity", normalize_mention(mention, kind))
    ).frame

    name_mapping = build_given_name_mapping(given_names, key)
    mapped_name = when(kind == "name", lookup_constant(entity, name_mapping))
    entities = (
        mentions.filter(kind.isNotNull() & mapped_name.isNull())
        .select(kind, entity)
        .distinct()
    )
    surrogates = assign_surrogates(
        entities, key, list(name_mapping), attempts_per_format
    )

    surrogate = format_surrogate(
        mention, kind, entity, coalesce("surrogate", mapped_name)
    )
    edit = struct(
        "position", when(kind.isNull(), mention).otherwise(surrogate).alias("text")
    )
    return (
        mentions.join(surrogates, ["kind", "entity"], "left")
        .groupBy("row_key")
        .agg(sort_array(collect_set(edit.withField("kind", kind))).alias("edits"))
    )


def assign_surrogates(
    entities: DataFrame, key: str, reserved: list[str], attempts_per_format: int
) -> DataFrame:
    """Assign each distinct (``kind``, ``entity``) a unique ``surrogate`` that matches no entity.

    Each attempt generates a candidate for every pending entity. Candidates that are already used or
    ``reserved`` are rejected, and collisions go to the entity that sorts first. The format widens
    every ``attempts_per_format`` attempts, so the loop ends even if the corpus exhausts a format.
    """
    pending = materialize(entities).frame
    used_values = pending.selectExpr("kind", "entity AS surrogate")
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        asc_nulls_first("entity")
    )
    is_accepted = (row_number().over(collision_window) == 1) & ~col("surrogate").isin(
        reserved
    )
    assignments = []
    for attempt in count():
        widening = attempt // attempts_per_format
        candidate = generate_surrogate_candidate(
            col("kind"), col("entity"), key, attempt, widening
        )
        candidates = materialize(
            pending.select("kind", "entity", candidate.alias("surrogate"))
            .unionByName(used_values, allowMissingColumns=True)
            .withColumn("is_granted", is_accepted)
            .filter("entity IS NOT NULL"),
            refused=count_if(~col("is_granted")),
        )
        assignments.append(candidates.frame.filter("is_granted").drop("is_granted"))
        if not candidates.metrics["refused"]:
            return reduce(DataFrame.union, assignments)
        pending = candidates.frame.filter("NOT is_granted")
        used_values = used_values.union(assignments[-1].select("kind", "surrogate"))
