"""Single-machine reference implementations used to verify the Spark graph algorithms."""

from itertools import product

import numpy as np
import pytest


def _build_adjacency_matrix(edges: list[tuple]) -> tuple[list, np.ndarray]:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] += weight
    return nodes, weights


def pagerank(edges: list[tuple]) -> dict:
    """Compute each node's PageRank by solving the random walk's linear system."""
    nodes, weights = _build_adjacency_matrix(edges)
    if not nodes:
        return {}
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transition.T, teleport))
    )


def shortest_paths(edges: list[tuple]) -> list[tuple]:
    """Return ``(src, dst, cost, hops, direct cost)`` rows computed with Floyd-Warshall."""
    nodes, direct_cost = _build_adjacency_matrix(edges)
    cost, hops = np.where(direct_cost > 0, direct_cost, np.inf), np.ones_like(
        direct_cost
    )
    for via in range(len(nodes)):
        new_cost = cost[:, [via]] + cost[[via]]
        new_hops = hops[:, [via]] + hops[[via]]
        improved = (new_cost < cost) | ((new_cost == cost) & (new_hops < hops))
        cost, hops = np.where(improved, new_cost, cost), np.where(
            improved, new_hops, hops
        )
    return [
        (
            nodes[i],
            nodes[j],
            int(cost[i, j]),
            int(hops[i, j]),
            int(direct_cost[i, j]) or None,
        )
        for i, j in np.argwhere(np.isfinite(cost))
        if i != j
    ]


def assert_locally_optimal_communities(
    actual: list[tuple], edges: list[tuple], baseline: dict
) -> None:
    """Validate ``(node, degree, community, modularity)`` rows against all merges and node moves."""
    nodes, weights = _build_adjacency_matrix(edges)
    undirected, actual = weights + weights.T, sorted(actual)
    degrees = undirected.sum(axis=1)
    assert [row[:2] for row in actual] == list(zip(nodes, degrees))
    if not nodes:
        return
    modularity_matrix = (
        undirected - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def one_hot_encode(labels: list) -> np.ndarray:
        return np.array(
            [[label == group for group in set(labels)] for label in labels], float
        )

    communities = [row[2] for row in actual]
    assert all(
        nodes[communities.index(community)] == community for community in communities
    )
    membership = one_hot_encode(communities)
    baseline_membership = one_hot_encode([baseline.get(node) for node in nodes])
    community_matrix = membership.T @ modularity_matrix @ membership
    assert [row[3] for row in actual] == pytest.approx(
        [np.trace(community_matrix)] * len(nodes), abs=1e-12
    )
    assert (
        np.trace(community_matrix)
        >= np.trace(baseline_membership.T @ modularity_matrix @ baseline_membership)
        - 1e-12
    )
    assert (2 * (community_matrix - np.diag(np.diag(community_matrix)))).max() <= 0.001
    affinity = (modularity_matrix - np.diag(np.diag(modularity_matrix))) @ membership
    assert (
        2 * (affinity - (affinity * membership).sum(axis=1, keepdims=True))
    ).max() <= 0.001


def find_connected_areas(cells: list[tuple]) -> list[tuple]:
    """Label each ``(x, y, pickups)`` cell with its area's minimum cell, size and total pickups."""
    unvisited = {(x, y): pickups for x, y, pickups in cells}
    rows = []
    while unvisited:
        min_cell = min(unvisited)
        area = [(*min_cell, unvisited.pop(min_cell))]
        for x, y, _ in area:
            neighbours = product(range(x - 1, x + 2), range(y - 1, y + 2))
            area += [
                (*cell, unvisited.pop(cell)) for cell in neighbours if cell in unvisited
            ]
        rows += [
            (*cell, *min_cell, len(area), sum(cell[2] for cell in area))
            for cell in area
        ]
    return rows
