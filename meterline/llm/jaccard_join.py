"""Exact Jaccard self-join on word shingles, using parity sketches.

1. Documents with the same shingle set are deduplicated into one node.
2. Within each size band, nodes are joined on their sketch blocks. Similar sets match on more
   blocks than the number of spare blocks, so each set can skip that many of its most frequent
   blocks. This stops boilerplate from making unrelated documents candidates.
3. The join buckets are merged into candidate pools by their minimum member, so a pair that shares
   many blocks is compared in only a few pools.
4. Pools are split into tiles of bounded size. Each tile filters pairs by Hamming distance, verifies
   them against the shingles, and emits only the links that merge separate components.
5. In a pool with multiple tiles, every node outside the largest component is then compared with
   all other nodes. No link is missed, and the cost of a near-duplicate cluster is linear in its
   size.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from meterline.llm import parity
from meterline.llm.batches import map_text_batches, lengths_to_offsets
from meterline.llm.columns import row_key
from meterline.llm.frames import (
    hint_shuffle_join,
    materialize,
    stored,
    unique_column_name,
)
from meterline.llm.parity import SimilarityConfig
from meterline.operators.graph import connected_components

TILE_SHINGLES = 1 << 19

# Fixed overhead added to each node's shingle count, which also bounds the nodes per tile.
_NODE_WEIGHT = 256
# The first pass over a pool only has to connect dense clusters, which is cheaper with small tiles.
_FIRST_TILE_NODES = 64
_NO_ID = 2**63 - 1
_SET = ["set_sum", "set_xor"]
_NODE = "struct<first_id: long, set_sum: long, set_xor: long>"


class SimilarPairs(NamedTuple):
    """Each row's ``doc_id``, ``class_id`` and ``n_links``, and the ``links`` between classes."""

    classes: DataFrame
    links: DataFrame


class _Candidates(NamedTuple):
    """One node per distinct shingle set, the candidate pool members, and their shingles."""

    nodes: DataFrame
    members: DataFrame
    shingles: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in the component.

    Two documents are linked if the Jaccard similarity of their ASCII-lowercased ``width``-word
    shingle sets is at least ``threshold``. A text with fewer words forms a single shingle. Shingles
    are compared as 64-bit hashes. The result is exact for any threshold, but sketches only prune
    well at about 0.75 and above. A task compares about ``tile_shingles`` shingles at a time.

    There is one output row per input row, and text is never truncated. A text that is null or has
    no words is never linked and keeps its own id. Rows with duplicate ids are each grouped by their
    own text. ``component_id`` is null only if every member's id is null. Extra columns are dropped,
    and empty input returns no rows.
    """
    similarity = SimilarityConfig(width, Fraction(threshold).limit_denominator())
    row_components = _assign_row_components(docs, similarity, tile_shingles)
    return row_components.select(
        "doc_id", "n_shingles", _group_id("component").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep the row with the lowest id in each group from :func:`find_near_duplicate_groups`.

    All columns are preserved, and texts with no words are kept. Rows with the same id and text are
    deduplicated.
    """
    similarity = SimilarityConfig(width, Fraction(threshold).limit_denominator())
    key_name = unique_column_name(docs, "row_key")
    representatives = _select_representatives(docs, similarity, tile_shingles).toDF(
        key_name
    )
    deduplicated = docs.withColumn(key_name, row_key()).dropDuplicates([key_name])
    return deduplicated.join(hint_shuffle_join(representatives), key_name, "semi").drop(
        key_name
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> SimilarPairs:
    """Return every link underlying :func:`find_near_duplicate_groups`, with the same edge cases.

    Documents with identical shingle sets form a class identified by their lowest id, and are not
    paired with each other. A link has the lower ``class_id``, the ``other_class_id`` and their
    ``jaccard`` similarity. A cluster of n distinct near duplicates has n * (n - 1) / 2 links, so
    prefer groups when pairs are not needed. ``n_links`` counts the other rows similar to a row,
    including those in its own class.
    """
    similarity = SimilarityConfig(width, Fraction(threshold).limit_denominator())

    def find_tile_links(tile: pa.Table) -> pa.Table:
        links = similarity.links(_decode_shingle_sets(tile), np.arange(len(tile)))
        src_indices, dst_indices, jaccard = np.array(list(links)).reshape(-1, 3).T
        endpoints = (
            tile["node"].take(indices.astype(int))
            for indices in (src_indices, dst_indices)
        )
        return pa.table([*endpoints, jaccard], ["src", "dst", "jaccard"])

    rows = _compute_row_signatures(docs, similarity)
    nodes, members, shingles = _candidates(docs, rows, similarity, tile_shingles)
    tiles = _build_non_core_tiles(
        members.join(
            materialize(_find_core_components(members, tile_shingles)).frame, "pool"
        )
    )
    pairs = materialize(
        _load_tiles(tiles, shingles)
        .applyInArrow(find_tile_links, f"src {_NODE}, dst {_NODE}, jaccard double")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst", "jaccard")
        .distinct()
    ).frame
    classes = rows.join(
        hint_shuffle_join(_count_links(rows, nodes, pairs)), _SET
    ).select(
        "doc_id",
        _group_id("node").alias("class_id"),
        expr("IF(n_shingles > 0, n_links, 0) AS n_links"),
    )
    id_pairs = pairs.select(_first_id("src"), _first_id("dst"), "jaccard")
    return SimilarPairs(classes, id_pairs.toDF("class_id", "other_class_id", "jaccard"))


@stored
def _count_links(rows: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the per-row ``n_links`` to ``nodes``, counting duplicates without pairing them."""
    set_counts = rows.groupBy(*_SET).count()
    neighbours = (
        pairs.selectExpr("stack(2, src, dst, dst, src) AS (node, other)")
        .union(nodes.select("node", "node"))
        .select("node", "other.*")
    )
    link_counts = (
        neighbours.join(set_counts, _SET)
        .groupBy("node")
        .agg(expr("sum(count) - 1 AS n_links"))
    )
    return link_counts.select("*", "node.*")


@stored
def _select_representatives(
    docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return the ``row_key`` of each group's representative and of each text with no words."""
    return (
        _assign_row_components(docs, similarity, tile_shingles)
        .filter(
            (col("n_shingles") == 0) | (_build_node(col("doc_id")) == col("component"))
        )
        .groupBy(*_SET, when(col("n_shingles") == 0, col("row_key")))
        .agg(F.min("row_key").alias("row_key"))
        .select("row_key")
    )


def _first_id(node_column: str) -> Column:
    return nullif(col(node_column).first_id, lit(_NO_ID))


def _group_id(node_column: str) -> Column:
    """Return the node's id, or the row's own ``doc_id`` if its text has no words."""
    return when(col("n_shingles") > 0, _first_id(node_column)).otherwise(col("doc_id"))


def _build_node(doc_id: Column) -> Column:
    """Build a node struct that sorts by id. Its set digest distinguishes texts that share an id."""
    return struct(coalesce(doc_id.cast("long"), lit(_NO_ID)).alias("first_id"), *_SET)


@stored
def _compute_row_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``row_key``, ``doc_id``, shingle set digest and ``n_shingles``."""
    signatures = docs.select(
        row_key().alias("row_key"),
        "doc_id",
        _shingle_set_struct(similarity).alias("set"),
    )
    return signatures.select("row_key", "doc_id", "set.*")


def _candidates(
    docs: DataFrame, rows: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> _Candidates:
    docs = docs.select("doc_id", "text")
    nodes = materialize(
        rows.groupBy(*_SET).agg(_build_node(F.min("doc_id")).alias("node"))
    ).frame

    pool_assignments = _build_candidate_pools(docs, similarity, tile_shingles)
    candidate_sets = _fetch_shingle_sets(
        docs, nodes.join(pool_assignments, "set_sum", "semi"), similarity
    )
    members = pool_assignments.join(candidate_sets.drop("shingles"), "set_sum")
    return _Candidates(nodes, members, candidate_sets.select(*_SET, "shingles"))


def _assign_row_components(
    docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return each row's ``row_key``, ``doc_id``, digest, ``n_shingles`` and ``component`` node."""
    rows = _compute_row_signatures(docs, similarity)
    return rows.join(
        hint_shuffle_join(
            _assign_set_components(docs, rows, similarity, tile_shingles)
        ),
        _SET,
    )


@stored
def _assign_set_components(
    docs: DataFrame, rows: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Assign a ``component`` to each distinct shingle set among the signatures in ``rows``."""
    nodes, members, shingles = _candidates(docs, rows, similarity, tile_shingles)
    initial_components = _components(_assign_tiles(members), shingles, similarity)
    nodes = _map_to_component_roots(nodes, initial_components)

    multi_tile_members = materialize(
        _map_to_component_roots(members.filter("tiles > 1"), initial_components)
    ).frame
    cores = materialize(_find_core_components(multi_tile_members, tile_shingles))
    if cores.rows:
        tiles = _build_non_core_tiles(multi_tile_members.join(cores.frame, "pool"))
        nodes = _map_to_component_roots(nodes, _components(tiles, shingles, similarity))
    return nodes.withColumnRenamed("node", "component")


def _shingle_set_struct(
    similarity: SimilarityConfig, *, blocks: bool = False, shingles: bool = False
) -> Column:
    """Build a struct of each shingle set's 128-bit digest, size, and optional blocks and shingles."""
    fields = {"set_sum": "long", "set_xor": "long", "n_shingles": "long"}
    if blocks:
        fields["blocks"] = "array<struct<band: int, block: long>>"
    if shingles:
        fields["shingles"] = "binary"

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = similarity.shingle_sets(texts)
        arrays = [
            np.array([np.add.reduce(hashes) for hashes in shingle_sets]).view(np.int64),
            np.array([np.bitwise_xor.reduce(hashes) for hashes in shingle_sets]).view(
                np.int64
            ),
            np.array([len(hashes) for hashes in shingle_sets]),
        ]
        if blocks:
            arrays.append(_compute_sketch_blocks(shingle_sets, similarity))
        if shingles:
            arrays.append(
                pa.array([hashes.tobytes() for hashes in shingle_sets], pa.binary())
            )
        return pa.StructArray.from_arrays(arrays, list(fields))

    return map_text_batches(
        compute_signatures,
        ", ".join(f"{name} {dtype}" for name, dtype in fields.items()),
    )


def _compute_sketch_blocks(
    shingle_sets: list[np.ndarray], similarity: SimilarityConfig
) -> pa.ListArray:
    bands = []
    block_keys = [np.empty(0, np.int64)]
    sketch_counts = []
    for shingles in shingle_sets:
        set_bands = similarity.bands(len(shingles))
        bands += set_bands
        block_keys += [parity.compute_block_keys(shingles, band) for band in set_bands]
        sketch_counts.append(len(set_bands))
    bands = np.array(bands, np.int32)
    block_counts = parity.block_count(bands)
    blocks = [np.repeat(bands, block_counts), np.concatenate(block_keys)]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(block_counts)[lengths_to_offsets(sketch_counts)],
        pa.StructArray.from_arrays(blocks, ["band", "block"]),
    )


@stored
def _build_candidate_pools(
    docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Assign shingle sets to candidate pools so that similar sets share at least one pool.

    Returns ``set_sum``, ``weight``, ``pool`` and the pool's number of ``tiles``. Blocks are computed
    twice, which is cheaper than materializing them: most belong to a single set and are discarded
    right after counting.
    """
    blocks = docs.select(
        _shingle_set_struct(similarity, blocks=True).alias("set")
    ).select("set.set_sum", "set.n_shingles", "set.blocks")
    blocks = blocks.select("set_sum", "n_shingles", inline_outer("blocks"))
    shared_blocks = materialize(
        blocks.groupBy("block")
        .agg(
            count("*").alias("holders"),
            F.min("set_sum").alias("pool"),
            F.max("set_sum").alias("last_holder"),
        )
        .filter("pool < last_holder")
        .drop("last_holder")
    ).frame
    frequency_window = Window.partitionBy("set_sum", "band").orderBy(
        desc("holders"), "block"
    )
    n_spare_blocks = expr(
        f"{parity.SPARE_BLOCKS} + band DIV {parity.DISTANCE_PER_SPARE_BLOCK}"
    )
    pool_assignments = materialize(
        blocks.join(hint_shuffle_join(shared_blocks), "block")
        .distinct()
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") > n_spare_blocks)
        .select("set_sum", (col("n_shingles") + _NODE_WEIGHT).alias("weight"), "pool")
        .distinct()
    ).frame
    tile_counts = materialize(
        pool_assignments.groupBy("pool")
        .agg(
            count("*").alias("sets"),
            ceil(F.sum("weight") / tile_shingles).alias("tiles"),
        )
        .filter("sets > 1")
        .withColumn("tiles", greatest("tiles", ceil(col("sets") / _FIRST_TILE_NODES)))
        .selectExpr("pool", "least(tiles, sets - 1) AS tiles")
    ).frame
    return pool_assignments.join(tile_counts, "pool")


@stored
def _fetch_shingle_sets(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``shingles`` to ``nodes``, computed from the text of each node's lowest-id document."""
    nodes = materialize(nodes).frame
    representative_ids = nodes.select(_first_id("node").alias("wanted"))
    shingle_sets = (
        docs.join(
            hint_shuffle_join(representative_ids),
            col("doc_id").eqNullSafe(col("wanted")),
            "semi",
        )
        .select(_shingle_set_struct(similarity, shingles=True).alias("set"))
        .select("set.*")
    )
    return shingle_sets.dropDuplicates(_SET).join(nodes, _SET)


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each pool into tiles, using two salts for large pools so that tiles overlap."""
    salt = explode(sequence(lit(1), least("tiles", lit(2))))
    bucket = pmod(xxhash64("deal", "pool", "set_sum"), "tiles")
    return members.withColumn("deal", salt).withColumn(
        "tile", array("pool", "deal", bucket)
    )


def _find_core_components(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Find the highest-weight component (``core``) of each pool with multiple components.

    Also returns the number of core and non-core chunks, as ``core_chunks`` and ``stray_chunks``.
    """
    return (
        members.groupBy("pool", "node")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pool")
        .agg(
            F.max(struct("weight", "node"))["node"].alias("core"),
            ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias(
                "stray_chunks"
            ),
            ceil(F.max("weight") / tile_shingles).alias("core_chunks"),
        )
        .filter("stray_chunks > 0")
    )


def _build_non_core_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in a pool with at least one member outside the core.

    Core and non-core members are hashed into separate chunks. Each tile pairs a non-core chunk
    with a chunk of either kind.
    """
    hash_sql = "xxhash64(pool, set_sum)"
    chunk_sql = f"IF(node = core, stray_chunks + pmod({hash_sql}, core_chunks), pmod({hash_sql}, stray_chunks))"
    partner_chunks_sql = (
        "sequence(0, stray_chunks + IF(node = core, 0, core_chunks) - 1)"
    )
    paired = members.selectExpr(
        "*", f"{chunk_sql} AS chunk", f"explode({partner_chunks_sql}) AS partner"
    )
    tile = array("pool", least("chunk", "partner"), greatest("chunk", "partner"))
    return paired.withColumn("tile", tile)


def _load_tiles(members: DataFrame, shingles: DataFrame) -> GroupedData:
    with_shingles = members.join(hint_shuffle_join(shingles), _SET)
    return with_shingles.select("tile", "node", "shingles").groupBy("tile")


def _decode_shingle_sets(tile: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]


def _components(
    members: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links within each ``tile``, then compute connected components across all tiles."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        nodes = [tuple(node.values()) for node in tile["node"].to_pylist()]
        row_by_node = {node: row for row, node in enumerate(nodes)}
        label_by_node = {node: label for label, node in enumerate(sorted(row_by_node))}
        labels = np.array([label_by_node[node] for node in nodes])
        merged_labels = similarity.merge_similar(_decode_shingle_sets(tile), labels)
        rows = np.array([row_by_node[node] for node in label_by_node])
        endpoints = {"src": rows, "dst": rows[merged_labels[rows]]}
        return pa.table(
            {name: tile["node"].take(indices) for name, indices in endpoints.items()}
        )

    tiles = _load_tiles(members, shingles)
    return connected_components(
        tiles.applyInArrow(find_tile_links, f"src {_NODE}, dst {_NODE}")
    )


def _map_to_component_roots(frame: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``node`` with the minimum node of its component."""
    joined = frame.join(components, "node", "left")
    return joined.withColumn("node", coalesce("component", "node")).drop("component")
