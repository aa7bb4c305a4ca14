"""Content-defined position sampling by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of ``width`` consecutive positions, the one whose n-gram has the lowest hash is
selected. Identical strings are therefore sampled at the same relative offsets wherever they occur.
"""

import numpy as np

from paystrata.llm.arrays import combine_hashes, hash64

# Positions per block; small enough for the working arrays to fit in the CPU cache.
_BLOCK_SIZE = 2**14
_POSITION_MASK = np.uint64(2**32 - 1)


def minimizers(data: np.ndarray, gram_size: int, width: int) -> tuple[np.ndarray, ...]:
    """Return sorted minimizer positions, their hashes, and the start of each one's first window.

    The window starting at ``s`` selects among positions ``s`` to ``s + width - 1`` by the hash of
    their ``gram_size`` bytes, taking the leftmost on ties. Incomplete trailing windows are skipped.
    """
    results = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    window_bytes = width + gram_size - 1
    last_position = -1
    offsets = np.arange(_BLOCK_SIZE + width, dtype=np.uint64)
    for start in range(0, len(data) - window_bytes + 1, _BLOCK_SIZE):
        hashes = _gram_hashes(
            data[start : start + _BLOCK_SIZE + window_bytes - 1], gram_size
        )
        minima = hashes & ~_POSITION_MASK | offsets[: len(hashes)]
        span = 1
        while span < width:
            step = min(span, width - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        run_starts = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
        selected = (minima[run_starts] & _POSITION_MASK).astype(np.int64)
        unseen = slice(int(start + selected[0] == last_position), None)
        results.append(
            (
                start + selected[unseen],
                hashes[selected[unseen]],
                start + run_starts[unseen],
            )
        )
        last_position = start + selected[-1]
    positions, hashes, window_starts = map(np.concatenate, zip(*results))
    return positions, hash64(hashes), window_starts


def _gram_hashes(data: np.ndarray, gram_size: int) -> np.ndarray:
    span = min(8, 1 << gram_size.bit_length() - 1)
    words = np.ndarray(len(data) - span + 1, f"<u{span}", data, strides=(1,))
    hashes = combine_hashes(words.astype(np.uint64), 1)
    while span < gram_size:
        step = min(span, gram_size - span)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        span = span + step
    return hashes
