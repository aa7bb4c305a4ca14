"""NumPy and Arrow helpers for the work inside a task.

Lists of lists are held flat: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on about this many bytes at a time, which keeps temporary arrays small.
BATCH_BYTES = 2**20

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each integer."""
    hashes = values.astype(np.uint64)
    for multiplier in _MIX_MULTIPLIERS:
        hashes ^= hashes >> np.uint64(30)
        hashes *= multiplier
    return hashes ^ (hashes >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes of two things in a row, from the hashes of each."""
    return (first ^ (first >> np.uint64(29))) * _GOLDEN_GAMMA + second


def sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` hashes in a row, by doubling the width that is covered."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of lists with these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the list that it belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal rows."""
    is_bound = np.ones(len(columns[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_bound)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for many, sorting beats the hashing of ``np.unique``."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, owner: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Unite the sorted spans that overlap or touch and have one owner: starts, ends and owners."""
    reach = np.maximum.accumulate(ends)
    gaps = np.cumsum(starts > np.roll(reach, 1))
    runs = run_offsets(gaps, owner)
    return starts[runs[:-1]], reach[runs[1:] - 1], owner[runs[:-1]]


def sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the sum of the counts of each, and where each key went."""
    distinct, places = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, places, counts.astype(np.int64, copy=False))
    return distinct, sums, places


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the bounds of each; null has none."""
    texts = _combine_chunks(texts).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all lists and the bounds of each; no list may be null."""
    lists = _combine_chunks(lists)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), bounds - bounds[0]


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Flat lists as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Flat byte strings as an Arrow column."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Columns as the fields of one Arrow column."""
    return pa.record_batch(fields).to_struct_array()


def batch_slices(
    texts: pa.Array | pa.ChunkedArray, most_rows: int = 2**16
) -> Iterator[slice]:
    """Cut a column between texts, about every ``PIECE_BYTES``."""
    sizes = pc.binary_length(_combine_chunks(texts)).fill_null(0).to_numpy()
    bounds = run_offsets(
        sizes_to_offsets(sizes)[:-1] // BATCH_BYTES, np.arange(len(sizes)) // most_rows
    )
    return map(slice, bounds[:-1].tolist(), bounds[1:].tolist())


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
