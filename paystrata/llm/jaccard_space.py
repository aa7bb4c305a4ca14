"""Task-local Jaccard similarity search using pivot-based partitioning and exact comparison.

Two sets match if their distance is at most the *radius*, one minus the threshold. Each set is a
*primary* member of its nearest pivot's region. By the triangle inequality, any matching set is at
most two radii farther from that pivot than from its own, so such sets are replicated into the
region. Comparing each region's primary rows with all of its rows therefore finds every match.

Disjoint sets are all at distance 1 and would be replicated into every region. A virtual pivot at
distance 1/2 from every set, which preserves the metric, assigns them to an *outer* region instead.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from paystrata.llm.arrays import flatten_lists, concat_ranges, hash64

PIVOT_CANDIDATES = 16
# A region that retains more than this fraction of its parent's rows is not worth splitting again.
MIN_PROGRESS = 0.9

_LEAF_SIZE = 24
_OUTER_DISTANCE = 0.5
_EPSILON = 1e-9
_COLUMN_BATCH_SIZE = 2048


class ShingleSets:
    """Shingle sets, each with a ``text_id``, full ``size`` and potentially shared ``shingles``."""

    def __init__(self, table: pa.Table, threshold: Fraction):
        self.ids = table["text_id"].to_numpy()
        self._sizes = table["size"].to_numpy()
        self._shingles = flatten_lists(table["shingles"])
        self._threshold = threshold

    def compare(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise Jaccard distances and a match mask computed with exact integer math."""
        intersection = intersection_sizes(*self._shingles, left, right)
        sizes = self._sizes[left, None]
        intersection = np.where(
            self.ids[left, None] == self.ids[right], sizes, intersection
        )
        union = sizes + self._sizes[right] - intersection
        threshold = self._threshold
        return (
            1 - intersection / union,
            intersection * threshold.denominator >= union * threshold.numerator,
        )

    def regions(
        self, rows: np.ndarray, is_primary: np.ndarray, candidates: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Partition rows around candidate pivots and return each region's rows and primary mask.

        Candidates close to an earlier pivot are skipped, since their regions would overlap.
        """
        radius = float(1 - self._threshold) + _EPSILON
        candidate_distances, _ = self.compare(candidates, candidates)
        pivots: list[int] = []
        for candidate, distances in enumerate(candidate_distances):
            if (distances[pivots] > min(4 * radius, 0.9)).all():
                pivots.append(candidate)

        distances, _ = self.compare(rows, candidates[pivots])
        nearest = distances.min(axis=1)
        primary_region = np.where(
            nearest <= _OUTER_DISTANCE, distances.argmin(axis=1), len(pivots)
        )
        # The distance to the outer pivot is constant, so its replication margin is only one radius.
        cutoff = np.minimum(nearest + 2 * radius, _OUTER_DISTANCE + radius)
        region_masks = [
            *(distances <= cutoff[:, None]).T,
            nearest >= _OUTER_DISTANCE - radius,
        ]
        return [
            (rows[mask], (is_primary & (primary_region == region_id))[mask])
            for region_id, mask in enumerate(region_masks)
        ]

    def leaves(
        self, rows: np.ndarray, is_primary: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Partition a region recursively, yielding the primary rows and all rows of each leaf."""
        stack = [(rows, is_primary, True)]
        while stack:
            rows, is_primary, has_shrunk = stack.pop()
            primary_rows = rows[is_primary]
            if not len(primary_rows):
                continue
            if len(rows) <= _LEAF_SIZE or not has_shrunk:
                yield primary_rows, rows
                continue
            hashes = hash64(self.ids[primary_rows] + len(rows))
            candidates = primary_rows[np.argsort(hashes)[:PIVOT_CANDIDATES]]
            for region, primary_mask in self.regions(rows, is_primary, candidates):
                stack.append(
                    (region, primary_mask, len(region) <= MIN_PROGRESS * len(rows))
                )


def intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of two lists of flattened sets with a matrix product."""
    rows = np.concatenate([left, right])
    sizes = offsets[rows + 1] - offsets[rows]
    row_idx = np.repeat(np.arange(len(rows)), sizes)
    distinct, value_idx = np.unique(
        values[concat_ranges(offsets[rows], sizes)], return_inverse=True
    )
    on_side = np.zeros((2, len(distinct)), bool)
    on_side[(row_idx >= len(left)).astype(np.intp), value_idx] = True
    is_common = on_side.all(axis=0)
    common_mask = is_common[value_idx]
    row_idx = row_idx[common_mask]
    col_idx = (np.cumsum(is_common) - 1)[value_idx[common_mask]]

    counts = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(is_common.sum())
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        incidence = np.zeros(
            (len(rows), min(n_columns - start, _COLUMN_BATCH_SIZE)), np.float32
        )
        in_batch = (col_idx >= start) & (col_idx < start + _COLUMN_BATCH_SIZE)
        incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of ``a`` and ``b`` in place in a fully compressed union-find forest."""
    while (roots[a] != roots[b]).any():
        a, b = roots[a], roots[b]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
