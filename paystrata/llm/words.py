"""Tokenize a batch of texts into normalized, hashed words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from paystrata.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_bytes,
    concat_ranges,
    sliding_hashes,
)

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")


class Words(NamedTuple):
    """A tokenized batch of texts, with words indexed consecutively across the batch."""

    bounds: np.ndarray  # index of the first word of each text
    hashes: np.ndarray
    vocabulary: np.ndarray  # hashes of the distinct words
    entries: np.ndarray  # index of each word in ``vocabulary``
    spelling: np.ndarray  # normalized bytes of all words, each followed by one space
    offsets: np.ndarray  # byte offset of each word in ``spelling``
    origins: np.ndarray  # byte offset of each word in its source text

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram within each text."""
        starts = concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - ngram_size + 1, 0)
        )
        return starts, sliding_hashes(self.hashes, ngram_size)[starts]

    def shingles(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``windows``, but a text of 1 to ``ngram_size - 1`` words yields one shingle."""
        parts = [self.windows(ngram_size)]
        word_counts = np.diff(self.bounds)
        for n_words in np.unique(
            word_counts[(word_counts > 0) & (word_counts < ngram_size)]
        ).tolist():
            starts = self.bounds[:-1][word_counts == n_words]
            word_hashes = self.hashes[(starts[:, None] + np.arange(n_words)).ravel()]
            parts.append((starts, sliding_hashes(word_hashes, n_words)[::n_words]))
        starts, hashes = map(np.concatenate, zip(*parts))
        return starts, hashes

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> Words:
    """Lowercase ASCII letters and split on runs of ``separators``, which must include a space."""
    data, text_bounds = flatten_bytes(texts)
    translation_table = bytes(
        _SPACE if code in separators else code for code in bytes(range(256)).lower()
    )
    delimited = np.insert(data, text_bounds[1:], _SPACE)
    normalized = np.frombuffer(
        delimited.tobytes().translate(translation_table), np.uint8
    )
    text_bounds = text_bounds + np.arange(len(text_bounds))

    in_word = normalized != _SPACE
    previous_in_word = np.roll(in_word, 1)
    word_boundaries = np.flatnonzero(in_word != previous_in_word)
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    word_bytes = normalized[in_word | previous_in_word]
    offsets = sizes_to_offsets(ends - starts + 1)

    encoded = binary_array(word_bytes, offsets).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_ids = encoded.indices.to_numpy()
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    bounds = np.searchsorted(starts, text_bounds)
    source_offsets = starts - np.repeat(text_bounds[:-1], np.diff(bounds))
    return Words(
        bounds,
        vocabulary[word_ids],
        vocabulary,
        word_ids,
        word_bytes,
        offsets,
        source_offsets,
    )
