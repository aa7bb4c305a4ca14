"""Numerical routines for context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is decomposed into eight binary decisions. Each of the 255 possible decisions has a tree
whose nodes at depth ``d`` represent the preceding ``d`` bytes. A node's weighted probability is the
mean of its Krichevsky-Trofimov (KT) estimate and the product of its children's weighted
probabilities, which averages over all prunings of the tree. A prediction mixes the estimates on the
path from a leaf to the root, each weighted by its posterior probability at that node.

A *gram* packs a context and the next byte into one integer, with the oldest byte least significant.
A *node* packs the decision in the bits above the context, so a one-byte right shift gives its parent.
"""

import math
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from paystrata.llm.arrays import parent_indices, run_offsets

_LOG_2 = math.log(2)
# Log-gamma uses a lookup table for multiples of 0.5 below this limit and Stirling's series otherwise.
_LOG_GAMMA_TABLE_LIMIT = 256
_LOG_GAMMA = np.array(
    [0.0, *(math.lgamma(i / 2) for i in range(1, 2 * _LOG_GAMMA_TABLE_LIMIT))]
)


class TreeLevel(NamedTuple):
    """Sorted nodes and their statistics at one tree depth."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: (
        np.ndarray
    )  # weighted log-probability of the bits observed in the subtree
    own_share: np.ndarray  # posterior weight of the node's own KT estimate

    def mix(
        self, indices: np.ndarray, bits: ArrayLike, child_probs: ArrayLike
    ) -> np.ndarray:
        """Return bit probabilities that mix these nodes' KT estimates with ``child_probs``."""
        zeros = self.zeros[indices]
        ones = self.ones[indices]
        weight = self.own_share[indices]
        estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return weight * estimate + (1 - weight) * child_probs


def get_leaf_and_bit(
    grams: np.ndarray, depth: int, bit_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each gram's leaf node and bit value at ``bit_index`` (0 is the most significant)."""
    byte, context = np.divmod(grams, 256**depth)
    prefix_bits = (byte | 256) >> (8 - bit_index)
    return prefix_bits << 8 * depth | context, (byte >> (7 - bit_index) & 1).astype(
        bool
    )


def leaves(
    nodes: np.ndarray, bits: np.ndarray, counts: np.ndarray
) -> tuple[TreeLevel, np.ndarray]:
    """Build the leaf level from decision counts; also return each decision's leaf index."""
    nodes, inverse = np.unique(nodes, return_inverse=True)
    zeros, ones = (
        np.bincount(inverse, counts * mask, len(nodes)) for mask in (~bits, bits)
    )
    return (
        TreeLevel(
            nodes, zeros, ones, _kt_log_probability(zeros, ones), np.ones(len(nodes))
        ),
        inverse,
    )


def parents(children: TreeLevel) -> tuple[TreeLevel, np.ndarray]:
    """Build the parent level; also return each child's parent index."""
    parent_nodes = children.nodes >> 8
    offsets = run_offsets(parent_nodes)
    sums = (np.add.reduceat(values, offsets[:-1]) for values in children[1:4])
    return build_weighted_level(parent_nodes[offsets[:-1]], *sums), parent_indices(
        offsets
    )


def build_weighted_level(
    nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray
) -> TreeLevel:
    """Build a level from its bit counts and the sum of ``log_weighted`` over each node's children."""
    log_kt = _kt_log_probability(zeros, ones)
    log_total = np.logaddexp(log_kt, log_children)
    return TreeLevel(nodes, zeros, ones, log_total - _LOG_2, np.exp(log_kt - log_total))


def upper_tree_mixture(
    level: TreeLevel, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collapse the mixture along the path from each node at ``depth`` to the root into an affine map.

    Returns ``(bias_zero, bias_one, scale)``. A bit's final probability is its bias plus ``scale``
    times the prediction from deeper levels.
    """
    indices = np.arange(len(level.nodes))
    bias_zero = 0.0
    bias_one = 0.0
    scale = 1.0
    for current_depth in range(depth, -1, -1):
        bias_zero = level.mix(indices, False, bias_zero)
        bias_one = level.mix(indices, True, bias_one)
        scale = scale * (1 - level.own_share[indices])
        if current_depth:
            level, child_to_parent = parents(level)
            indices = child_to_parent[indices]
    return bias_zero, bias_one, scale


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log-probability of a sequence with the given bit counts."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    result = _LOG_GAMMA.take((2 * values).astype(np.int64), mode="clip")
    large_indices = np.flatnonzero(values >= _LOG_GAMMA_TABLE_LIMIT)
    x = values[large_indices]
    result[large_indices] = (
        (x - 0.5) * np.log(x) - x + math.log(2 * math.pi) / 2 + 1 / (12 * x)
    )
    return result
