"""Graph algorithms on edge DataFrames, implemented as iterative joins and aggregations.

Each pass materializes a snapshot that replaces the previous one, and its metrics are used to
check convergence. There is no iteration limit: every algorithm runs until it converges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from meterline.workspace import snapshot

_ITERATIONS_PER_PASS = 12


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute weighted PageRank over ``(src, dst, weight)`` edges.

    With probability ``damping`` the random walk follows an edge, chosen by weight. Otherwise, and
    always from a dangling node, it teleports to a random node. Returns ``node``, ``weight_out``,
    ``weight_in`` and ``rank``. The L1 error of the ranks is at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    edges = snapshot(edges).frame
    # Iterate on arrivals per node to factor out self-loops. Each visit lasts ``stay`` steps on
    # average and ends in a teleport with probability ``leak``.
    total_metrics = {
        "time": expr("sum(arrivals * stay)"),
        "jumps": expr("sum(arrivals * leak)"),
    }
    stay_sql = f"weight_out / (weight_out - {damping}D * loops)"
    nodes = snapshot(
        _compute_node_weights(edges)
        .selectExpr("*", f"IF(weight_out = 0, 1, {stay_sql}) AS stay")
        .selectExpr(
            "*",
            f"IF(weight_out = 0, 1, {1 - damping}D * stay) AS leak",
            "1D AS arrivals",
        ),
        **total_metrics,
    )
    node_constants = nodes.as_lookup().drop("arrivals")
    # Add a zero-weight self-loop to every node so iterations retain nodes with no incoming edges.
    transitions = snapshot(
        edges.join(node_constants, expr("src = node AND dst <> node"))
        .selectExpr("src", "dst", f"{damping}D * stay * weight / weight_out AS share")
        .union(nodes.frame.selectExpr("node", "node", "0D"))
    ).as_lookup()

    state, converged = nodes, nodes.rows == 0
    while not converged:
        # At convergence there is one teleport per node. Normalizing to that total removes the
        # slowest-decaying error term.
        scale = nodes.rows / state.metrics["jumps"]
        updated_nodes = _run_power_iterations(
            state.frame.selectExpr("node", f"arrivals * {scale}D AS arrivals"),
            transitions,
        )
        change = expr("sum(abs(arrivals - before))")
        store = snapshot if state is nodes else state.advance
        state = store(
            updated_nodes.join(node_constants, "node"), change=change, **total_metrics
        )
        error_bound = 2 * state.metrics["change"] * damping / (1 - damping)
        converged = error_bound <= tolerance * state.metrics["time"]
    rank = expr("arrivals * stay") / state.metrics["time"]
    return state.frame.select("node", "weight_out", "weight_in", rank.alias("rank"))


def _compute_node_weights(edges: DataFrame) -> DataFrame:
    return (
        edges.selectExpr("*", "explode(array_distinct(array(src, dst))) AS node")
        .groupBy("node")
        .agg(
            expr("sum(IF(node = src, weight, 0)) AS weight_out"),
            expr("sum(IF(node = dst, weight, 0)) AS weight_in"),
            expr("sum(IF(src = dst, weight, 0)) AS loops"),
        )
    )


def _run_power_iterations(nodes: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one pass, returning final ``arrivals`` and the previous iteration's as ``before``."""
    join_condition = expr("node = src")
    group_key = expr("dst AS node")
    arrivals = expr("1 + sum(share * arrivals) AS arrivals")
    previous_arrivals = expr("max(IF(src = dst, arrivals, 0)) AS before")
    for _ in range(_ITERATIONS_PER_PASS):
        nodes = (
            nodes.join(transitions, join_condition)
            .groupBy(group_key)
            .agg(arrivals, previous_arrivals)
        )
    return nodes


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute shortest paths between all connected pairs of distinct nodes.

    ``edges`` must have one ``(src, dst, cost)`` row per pair, with a positive integer cost.
    Returns ``src``, ``dst``, the minimum ``cost``, the fewest ``hops`` at that cost and
    ``direct_cost``, which is null if there is no direct edge.

    The maximum path length doubles with each pass. A shortest path of more than k hops starts
    with one of exactly k hops, so only those are extended, and the search ends when none remain.
    """
    direct_paths = edges.selectExpr(
        "src", "dst", "cost", "1 AS hops", "cost AS direct_cost"
    )
    best_paths = snapshot(direct_paths.filter("src <> dst"), open_paths=count("*"))
    max_hops = 1
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    while best_paths.metrics["open_paths"]:
        # Pack cost and hops into one integer so Spark can use hash aggregation.
        base = 2 * max_hops + 1
        packed_cost_sql = f"cost * {base} + hops"
        path_suffixes = best_paths.as_lookup().selectExpr(
            "src AS via", "dst", f"{packed_cost_sql} AS tail"
        )
        extended_paths = (
            best_paths.frame.filter(f"hops = {max_hops}")
            .selectExpr("src", "dst AS via", f"{packed_cost_sql} AS head")
            .repartition(num_partitions, "src")
            .join(path_suffixes, "via")
            .filter("src <> dst")
            .selectExpr("src", "dst", "head + tail AS rating", "NULL AS direct_cost")
        )
        max_hops *= 2
        best_paths = best_paths.advance(
            extended_paths.union(
                best_paths.frame.selectExpr(
                    "src", "dst", packed_cost_sql, "direct_cost"
                )
            )
            .groupBy("src", "dst")
            .agg(
                expr(f"min(rating) DIV {base} AS cost"),
                expr(f"int(min(rating) % {base}) AS hops"),
                expr("min(direct_cost) AS direct_cost"),
            ),
            open_paths=expr(f"count_if(hops = {max_hops})"),
        )
    return best_paths.frame


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute connected components over undirected ``(src, dst)`` edges.

    Returns ``node`` and ``component``, the minimum node ID in its component. The minimum node
    itself has no row. Uses the alternating large-star and small-star algorithm (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The edge count never increases, and a
    chain of n nodes takes about log n passes.
    """

    def with_least_neighbour(edges_df: DataFrame, of: str) -> DataFrame:
        # Deriving the join key from an aggregate forces a new shuffle, which Spark needs in
        # order to split the skewed join partition at the centre of a large star.
        by_node = edges_df.groupBy(expr("high AS node"))
        min_neighbours = by_node.agg(
            F.min("high").alias(of), F.min("low").alias("least")
        ).drop("node")
        return edges_df.join(min_neighbours, of, "left")

    state = snapshot(
        edges.filter("src <> dst")
        .selectExpr("greatest(src, dst) AS high", "least(src, dst) AS low")
        .distinct(),
        moved=count("*"),
    )
    while state.metrics["moved"]:
        large_star = with_least_neighbour(state.frame, of="low").selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        small_star = with_least_neighbour(large_star, of="high").selectExpr(
            "IF(low = least, high, low) AS high",
            "least AS low",
            "moved OR low <> least AS moved",
        )
        state = state.advance(
            small_star.groupBy("high", "low").agg(expr("any(moved) AS moved")),
            moved=count_if("moved"),
        )
    return state.frame.selectExpr("high AS node", "low AS component")
