"""Local (single-task) and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from marketlake.llm.staging import stored
from marketlake.operators.frames import aggregate, project
from marketlake.operators.joins import lookup


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node in the edge list (`a`, `b`). A component's ID is one of its nodes.

    Each iteration contracts every node into the lowest-ranked of itself and its neighbours, then drops self-loops.
    The first iteration ranks by ID, which collapses stars centred on their smallest node. Each later iteration ranks
    by a new hash, which shrinks any graph, including long chains, by a constant factor.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        adjacency = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
        )
        rank_expr = f"xxhash64(neighbour, {len(mappings)})" if mappings else "neighbour"
        mapping = stored(
            aggregate(adjacency, ["node"], component=f"min_by(neighbour, {rank_expr})")
        )
        remapped = lookup(edges, project(mapping, a="node", new_a="component"), "a")
        remapped = lookup(
            remapped, project(mapping, b="node", new_b="component"), "b"
        ).filter("new_a != new_b")
        edges = stored(
            project(
                remapped, a="least(new_a, new_b)", b="greatest(new_a, new_b)"
            ).distinct()
        )
        mappings.append(mapping)

    # Labels can repeat across iterations, but never across components, since each is a node of its own component.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup(
            mapping, project(labels, component="node", final="component"), "component"
        )
        labels = project(joined, "node", component="coalesce(final, component)")
    return labels
