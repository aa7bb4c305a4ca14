"""Naive reference implementations of the library's distributed algorithms."""

from collections.abc import Iterable, Mapping

import numpy as np


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    previous_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
        previous_row = row
    return previous_row[-1]


def stationary_distribution(nodes: Iterable, weights: Mapping[tuple, int]) -> dict:
    """Compute weighted PageRank by power iteration on the dense transition matrix."""
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        adjacency[node_index[source], node_index[target]] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / len(
        node_index
    )
    ranks = np.full(len(node_index), 1 / len(node_index))
    for _ in range(300):
        ranks = ranks @ transition
    return dict(zip(node_index, ranks.tolist()))
