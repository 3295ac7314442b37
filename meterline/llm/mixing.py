"""Mix sources to target weights by allocating a token budget hierarchically.

The tree's levels are usually domain, language and source. A node's weight is relative to those of
its siblings. Budget that exceeds a node's capacity is redistributed to its siblings first, and
only then to the siblings of its parent.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

from meterline.llm.columns import (
    WORD_PATTERN,
    lookup_constant,
    row_key,
    text_or_empty,
    split_words,
)
from meterline.llm.frames import left_join_as_struct, materialize
from meterline.workspace import Snapshot

UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the ``column`` that names its nodes, and their weights.

    Weights are keyed by node name, such as ``en``, or by path, such as ``books/en``. Paths take
    precedence. A null name becomes ``unknown``. A weight of 0 excludes a subtree.
    """

    column: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("Weights must not be negative")


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mixture of ``total_tokens`` or, if unset, ``corpus_share`` of corpus tokens.

    No leaf is read more than ``max_epochs`` times. Words count as tokens unless ``token_column``
    provides per-document counts, e.g. from a tokenizer. Null or negative counts are treated as 0.
    """

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0
    token_column: str | None = None

    def __post_init__(self) -> None:
        if (
            not self.levels
            or min(self.total_tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError(
                "A recipe needs a level, and no negative budget or number of epochs"
            )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, epoch_column: str = "epoch"
) -> DataFrame:
    """Sample the mixture, returning each document once per zero-based epoch that includes it.

    Each leaf is read epoch by epoch, in a separate seeded order per epoch, up to and including
    the document that fills its quota. The result doesn't depend on the partitioning.

    Texts without tokens, such as null and empty ones, are excluded; long ones are never truncated.
    Rows with the same id and text each count, and are included or excluded together. A budget above
    the total capacity returns all available data, and empty input gives empty output. An existing
    ``epoch_column`` is overwritten.
    """
    token_counts = materialize(_count_document_tokens(docs, config)).frame
    quotas = materialize(
        _allocate_quotas(token_counts, config)
        .filter("quota > 0")
        .selectExpr(
            "path", "documents", "quota DIV tokens AS epochs", "quota % tokens AS rest"
        )
    )
    cutoffs = _cutoffs(token_counts, quotas, config.seed)
    plan = materialize(
        quotas.frame.join(cutoffs, "path", "left").select("path", "epochs", "cutoff")
    )

    has_tokens = (
        _token_count(config) > 0
        if config.token_column
        else col("text").rlike(WORD_PATTERN)
    )
    joined, struct_name = left_join_as_struct(
        docs.filter(has_tokens), _leaf_path(config), plan.as_lookup()
    )
    leaf = col(struct_name)
    in_partial_epoch = (
        _epoch_sort_key(config.seed, leaf.epochs, row_key()) <= leaf.cutoff
    )
    num_copies = (leaf.epochs + when(in_partial_epoch, 1).otherwise(0)).cast("int")
    epochs = when(num_copies > 0, sequence(lit(0), num_copies - 1))
    return joined.withColumn(epoch_column, explode(epochs)).drop(struct_name)


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each leaf's ``path``, ``documents``, ``tokens`` and ``quota`` as a dry run."""
    return _allocate_quotas(_count_document_tokens(docs, config), config)


def _leaf_path(config: MixtureConfig) -> Column:
    columns = (
        col(c) if isinstance(c, str) else c
        for c in (level.column for level in config.levels)
    )
    return array(*(coalesce(column.cast("string"), lit(UNKNOWN)) for column in columns))


def _token_count(config: MixtureConfig) -> Column:
    if config.token_column:
        return greatest(col(config.token_column).cast("long"), lit(0))
    return size(split_words(text_or_empty()))


def _count_document_tokens(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    return docs.select(_leaf_path(config), row_key(), _token_count(config)).toDF(
        "path", "row_key", "tokens"
    )


def _node_weight(level: MixtureLevel, depth: int) -> Column:
    """Return the weight of the node identified by the first ``depth`` elements of ``path``."""
    weights = {name: float(weight) for name, weight in level.weights.items()}
    return coalesce(
        lookup_constant(concat_ws("/", F.slice("path", 1, depth)), weights),
        lookup_constant(element_at("path", depth), weights),
        lit(float(level.default_weight)),
    )


def _allocate_quotas(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    weights = [
        _node_weight(level, depth) for depth, level in enumerate(config.levels, 1)
    ]
    eligible_tokens = when(array_min(array(*weights)) > 0, col("tokens")).otherwise(0)
    leaves = materialize(
        token_counts.groupBy("path")
        .agg(count("*").alias("documents"), F.sum("tokens").alias("tokens"))
        .withColumn("capacity", floor(eligible_tokens * config.max_epochs)),
        supply=coalesce(F.sum("tokens"), lit(0)),
    )
    budget = config.total_tokens
    if budget is None:
        budget = config.corpus_share * leaves.metrics["supply"]

    allocations = None
    for depth, weight in enumerate(weights, 1):
        nodes = (
            leaves.frame.filter("capacity > 0")
            .groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumns({"parent": F.slice("path", 1, depth - 1), "weight": weight})
        )
        if allocations is None:
            allocations = _distribute_budget(
                nodes.withColumn("budget", lit(float(budget)))
            )
        else:
            allocations = _distribute_budget(
                nodes.join(allocations.toDF("parent", "budget"), "parent")
            )
    return leaves.frame.join(allocations, "path", "left").selectExpr(
        "path", "documents", "tokens", "bigint(round(coalesce(share, 0))) AS quota"
    )


def _distribute_budget(nodes: DataFrame) -> DataFrame:
    """Divide each parent's ``budget`` among its children by ``weight``, up to their ``capacity``.

    Uses water-filling: children saturate in order of capacity per weight. Each child's rate is the
    remaining budget per remaining weight, assuming all earlier children are saturated. The highest
    of these rates exhausts the budget.
    """
    parent_window = Window.partitionBy("parent")
    prefix_window = parent_window.orderBy(col("capacity") / col("weight"), "path")
    suffix_window = parent_window.orderBy(
        desc(col("capacity") / col("weight")), desc("path")
    )
    remaining_budget = (
        col("budget") - F.sum("capacity").over(prefix_window) + col("capacity")
    )
    with_rates = nodes.withColumn(
        "rate", remaining_budget / F.sum("weight").over(suffix_window)
    )
    share = least("capacity", F.max("rate").over(parent_window) * col("weight"))
    return with_rates.select("path", share.alias("share"))


def _epoch_sort_key(seed: int, epoch: Column, key: Column) -> Column:
    """Return a document's seeded pseudorandom sort key for an epoch."""
    return xxhash64(lit(seed), epoch, key)


def _cutoffs(token_counts: DataFrame, quotas: Snapshot, seed: int) -> DataFrame:
    """Return the sort key at which each leaf's final, partial epoch reaches ``rest`` tokens.

    A leaf of n documents is aggregated into about sqrt(n) sort key ranges (slices), and only the
    slice containing the cutoff is sorted. No task processes more of a leaf than that.
    """
    keyed_docs = (
        token_counts.join(quotas.as_lookup().filter("rest > 0"), "path")
        .withColumn("draw", _epoch_sort_key(seed, col("epochs"), col("row_key")))
        .withColumn("slice", expr("shiftright(draw, 63 - int(log2(documents) / 2))"))
    )
    cutoff_slices = materialize(_find_quota_cutoff(keyed_docs, "slice"))
    cutoff_slice_docs = keyed_docs.drop("rest").join(
        cutoff_slices.as_lookup(), ["path", "slice"]
    )
    return _find_quota_cutoff(cutoff_slice_docs, "draw").selectExpr(
        "path", "draw AS cutoff"
    )


def _find_quota_cutoff(keyed_docs: DataFrame, sort_column: str) -> DataFrame:
    """Find the ``sort_column`` value at which each leaf's cumulative tokens reach ``rest``.

    The returned ``rest`` is the quota still unfilled just before that value.
    """
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(sort_column)
    ) - col("tokens")
    return (
        keyed_docs.groupBy("path", "rest", sort_column)
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("rest", col("rest") - prior_tokens)
        .filter("rest BETWEEN 1 AND tokens")
        .select("path", sort_column, "rest")
    )
