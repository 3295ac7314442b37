"""Community detection on a weighted, undirected graph by greedy modularity optimization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from meterline.workspace import Snapshot, snapshot


def find_communities(
    edges: DataFrame, baseline: DataFrame | None = None, min_gain: float = 0.0009
) -> DataFrame:
    """Detect communities in a graph of ``(src, dst, weight)`` edges by optimizing modularity.

    Edge direction and self-loops are ignored. Returns ``node``, ``degree``, ``community`` (its
    minimum node id) and the overall ``modularity``. No single node move or merge of two communities
    would improve modularity by more than ``min_gain``. The result never scores below the
    ``(node, label)`` assignment in ``baseline``, where unlabelled nodes form one community.
    """
    adjacency = snapshot(
        edges.filter("src <> dst")
        .selectExpr("stack(2, src, dst, dst, src) AS (node, neighbour)", "weight")
        .groupBy("node", "neighbour")
        .agg(expr("sum(weight) AS weight")),
        volume=expr("coalesce(sum(weight), 1)"),
    )
    nodes_df = snapshot(
        adjacency.frame.groupBy("node").agg(expr("sum(weight) AS degree"))
    ).frame
    best = _optimize_modularity(
        adjacency,
        _evaluate_communities(adjacency, nodes_df.selectExpr("*", "node AS community")),
        min_gain,
    )
    if baseline is not None:
        labelled_df = nodes_df.join(baseline, "node", "left")
        community_sql = "min(node) OVER (PARTITION BY label) AS community"
        baseline_result = _evaluate_communities(
            adjacency, labelled_df.selectExpr("node", "degree", community_sql)
        )
        if baseline_result.metrics["modularity"] > best.metrics["modularity"]:
            best = _optimize_modularity(adjacency, baseline_result, min_gain)
    return best.frame.selectExpr(
        "node",
        "degree",
        "min(node) OVER (PARTITION BY community) AS community",
        f"{best.metrics['modularity']}D AS modularity",
    )


def _optimize_modularity(
    adjacency: Snapshot, current: Snapshot, min_gain: float
) -> Snapshot:
    """Improve a community assignment until no single move or merge gains more than ``min_gain``.

    Each iteration applies all improving moves, or all improving merges, as a batch. Simultaneous
    updates can cancel out, in which case only the best one is applied, since its gain is exact.
    Modularity therefore increases every iteration, which guarantees termination. Individual gains
    are tiny in a large graph, so the search also continues while the combined gain is large.
    """
    while True:
        metrics = current.metrics
        has_improving_step = (
            max(metrics["best_move"], metrics["best_merger"]) > min_gain
        )
        if (
            not has_improving_step
            and max(metrics["all_moves"], metrics["all_mergers"]) <= 10 * min_gain
        ):
            return current
        candidate = _evaluate_communities(
            adjacency, current.frame.withColumn("community", _apply_all_moves(current))
        )
        if candidate.metrics["modularity"] <= metrics["modularity"] + min_gain:
            candidate.release()
            if not has_improving_step:
                return current
            candidate = _evaluate_communities(
                adjacency,
                current.frame.withColumn("community", _apply_best_move(current)),
            )
        current.release()
        current = candidate


def _apply_all_moves(assignment: Snapshot) -> Column:
    if assignment.metrics["all_mergers"] > assignment.metrics["all_moves"]:
        return expr("IF(merger.gain > 0 AND merger.uphill, merger.target, community)")
    return expr(
        "IF(move_gain > 0 AND (move.uphill OR degree < volume), move.target, community)"
    )


def _apply_best_move(assignment: Snapshot) -> Column:
    metrics = assignment.metrics
    if metrics["best_merger"] > metrics["best_move"]:
        new_community = when(
            col("community") == metrics["merging_community"], col("merger.target")
        )
    else:
        new_community = when(col("node") == metrics["moving_node"], col("move.target"))
    return new_community.otherwise(col("community"))


def _evaluate_communities(adjacency: Snapshot, membership_df: DataFrame) -> Snapshot:
    """Compute modularity, each node's best move and each community's best merge.

    A community's volume is the sum of its node degrees. Merging two sets of nodes gains
    ``2 * (weight between them - product of their volumes / total) / total``. ``uphill`` flags steps
    into a larger community; restricting updates to those prevents two sets from swapping labels.
    """
    total_volume = f"{adjacency.metrics['volume']}D"

    def gain_sql(edge_weight: str, volume: str, other_volume: str) -> str:
        return f"2 * ({edge_weight} - {volume} / {total_volume} * {other_volume}) / {total_volume}"

    def best_target_sql(edge_weight: str, volume: str) -> str:
        return f"""max(struct({gain_sql(edge_weight, volume, "target_volume")} AS gain, uphill, target))
                   FILTER (WHERE target <> community)"""

    volumes_df = membership_df.selectExpr(
        "node",
        "degree",
        "community",
        "sum(degree) OVER (PARTITION BY community) AS volume",
    )
    targets_df = volumes_df.drop("degree").toDF("neighbour", "target", "target_volume")
    candidates_df = (
        adjacency.frame.join(targets_df, "neighbour")
        .groupBy("node", "target", "target_volume")
        .agg(expr("sum(weight) AS weight"))
        .join(volumes_df, "node")
        .selectExpr(
            "*",
            "sum(weight) OVER (PARTITION BY community, target) AS community_weight",
            "target_volume > volume OR target_volume = volume AND target < community AS uphill",
        )
        .groupBy("community", "volume", "node", "degree")
        .agg(
            expr("sum(IF(target = community, weight, 0)) AS inside"),
            expr(f"{best_target_sql('weight', 'degree')} AS move"),
            expr(f"{best_target_sql('community_weight', 'volume')} AS merger"),
        )
        .selectExpr(
            "* EXCEPT (merger)",
            f"move.gain - {gain_sql('inside', 'degree', '(volume - degree)')} AS move_gain",
            "max(merger) OVER (PARTITION BY community) AS merger",
        )
    )
    metric_exprs = {
        "modularity": f"sum({gain_sql('inside', 'degree', 'volume')}) / 2",
        "all_moves": "sum(greatest(move_gain, 0))",
        "all_mergers": "sum(IF(merger.uphill, greatest(merger.gain, 0), 0) * degree / volume)",
        "best_move": "max(move_gain)",
        "best_merger": "max(merger.gain)",
    }
    return snapshot(
        candidates_df,
        **{
            name: expr(f"coalesce({aggregate}, 0)")
            for name, aggregate in metric_exprs.items()
        },
        moving_node=expr("max_by(node, (move_gain, node))"),
        merging_community=expr("max_by(community, (merger.gain, community))"),
    )
