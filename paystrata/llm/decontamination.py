"""Detect and remove benchmark contamination in training documents.

Word n-grams from the benchmark items are hashed and broadcast. Each task hashes the n-grams of its
documents, probes the index, and verifies every hit against the item's words, so hash collisions
cannot cause false positives. The corpus is never shuffled. A benchmark too large for one broadcast
is split into chunks, with one corpus scan per chunk.
"""

from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    lit,
    octet_length,
    when,
    xxhash64,
)

from paystrata.llm.arrays import list_array, merge_spans, batch_slices, struct_array
from paystrata.llm.frames import (
    SPANS_TYPE,
    PassthroughColumns,
    stage_table,
    total,
    utf8_bytes,
    remove_spans,
)
from paystrata.llm.prefix_sums import PrefixSums
from paystrata.llm.words import NOT_ALPHANUMERIC, Words, split_words

_MATCH_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {SPANS_TYPE}"
)
_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans")
# Hash filter slots per n-gram; more slots mean fewer false positives to check.
_SLOTS_PER_WINDOW = 16


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, *, window: int = 10, part_bytes: int = 2**23
) -> DataFrame:
    """Find where each document's ``text`` overlaps a benchmark item (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each item is
    split into n-grams of ``window`` words; a shorter item is a single n-gram. Adds ``n_words``,
    ``n_hit`` (words covered by a matching n-gram), the matching ``item_ids`` as sorted strings, and
    the byte ``spans`` of the matches. Each broadcast is built from at most ``part_bytes`` of
    items, plus the one item that crosses that limit.

    Documents and items with null or empty text never match. An item with a null id can match but
    is not listed, and ids are deduplicated. Duplicate documents each keep their row. An empty
    benchmark produces no matches, and an empty corpus produces no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    passthrough = PassthroughColumns(docs, "text")
    df = passthrough.rows.withColumn(
        "found", lit(None).cast(f"struct<{_MATCH_SCHEMA}>")
    )
    for chunk_index, chunk in enumerate(_split_benchmark(benchmark, part_bytes)):
        if chunk_index:
            df = stage_table(df, "contamination")
        df = df.withColumn("found", _scan_for_matches(chunk, window))
    return passthrough.restore(df.select("*", "found.*"), *_RESULT_COLUMNS)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the documents with no ``find_contamination`` matches, unchanged."""
    passthrough = PassthroughColumns(docs, "text")
    annotated = find_contamination(passthrough.rows, benchmark, **options)
    return passthrough.restore(annotated.where(col("n_hit") == 0))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the spans matched by ``find_contamination`` from ``text``, keeping all documents."""
    passthrough = PassthroughColumns(docs, "text")
    annotated = find_contamination(passthrough.rows, benchmark, **options)
    clean_text = remove_spans(utf8_bytes("text"), col("spans")).cast("string")
    cleaned = annotated.withColumn(
        "text", when(col("n_hit") > 0, clean_text).otherwise(col("text"))
    )
    return passthrough.restore(cleaned)


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Split the benchmark items into chunks of roughly ``part_bytes`` bytes."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    total_bytes = total(items, item_bytes)
    if total_bytes <= part_bytes:
        return [items]
    keyed = items.withColumns(
        {"group": lit(0), "key": xxhash64("item_id", "text"), "size": item_bytes}
    )
    with_offsets = stage_table(PrefixSums(keyed).rows(), "benchmark")
    return [
        with_offsets.where(col("before").between(start, start + part_bytes - 1)).select(
            *items.columns
        )
        for start in range(0, total_bytes, part_bytes)
    ]


def _scan_for_matches(items: DataFrame, window: int) -> Column:
    """Return an expression that merges matches against ``items`` into the ``found`` column."""
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        _build_index(items.toArrow(), window)
    )

    @arrow_udf(_MATCH_SCHEMA)
    def scan(texts: pa.Array, prior_matches: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_matches(
                    texts[batch], prior_matches[batch], broadcast_index.value
                )
                for batch in batch_slices(texts)
            ]
        )

    # Marked nondeterministic only so that a filter on the result does not evaluate the UDF twice.
    return scan.asNondeterministic()(col("text").cast("string"), "found")


def _build_index(items: pa.Table, window: int) -> dict:
    """Build an index of the items' n-grams sorted by hash, with a ``slots`` mask as a prefilter."""
    words = split_words(items[1], NOT_ALPHANUMERIC)
    positions, hashes = words.shingles(window)
    order = np.argsort(hashes)
    positions = positions[order]
    hashes = hashes[order]
    item_indices = words.text_of(positions)
    widths = np.minimum(np.diff(words.bounds)[item_indices], window)
    slots = np.zeros(2 ** (_SLOTS_PER_WINDOW * len(hashes)).bit_length(), bool)
    slots[_hash_slot(hashes, slots)] = True
    return {
        "slots": slots,
        "hashes": hashes,
        "widths": np.unique(widths).tolist(),
        "spelling": words.spelling.tobytes(),
        "item_ids": items[0].to_pylist(),
        "windows": np.stack(
            [words.offsets[positions], words.offsets[positions + widths], item_indices],
            axis=1,
            dtype=np.int32,
        ),
    }


def _hash_slot(hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(slots) - 1)


def _verified_hits(words: Words, index: dict):
    """Yield (word position, width, item ids) for each n-gram that occurs in a benchmark item."""
    hashes = index["hashes"]
    normalized_text = words.spelling.tobytes()

    @cache
    def lookup_item_ids(window: bytes, low: int, high: int) -> frozenset:
        return frozenset(
            index["item_ids"][item_index]
            for start, end, item_index in index["windows"][low:high].tolist()
            if index["spelling"][start:end] == window
        )

    for width in index["widths"]:
        positions, probes = words.windows(width)
        occupied = index["slots"][_hash_slot(probes, index["slots"])]
        positions = positions[occupied]
        probes = probes[occupied]
        lows = hashes.searchsorted(probes)
        highs = hashes.searchsorted(probes, side="right")
        candidates = np.stack(
            [positions, *words.offsets[[positions, positions + width]], lows, highs]
        )
        for position, start, end, low, high in candidates[:, lows < highs].T.tolist():
            if item_ids := lookup_item_ids(normalized_text[start:end], low, high):
                yield position, width, item_ids


def _compute_matches(
    texts: pa.Array, prior_matches: pa.StructArray, index: dict
) -> pa.StructArray:
    words = split_words(texts, NOT_ALPHANUMERIC)
    hits = sorted(
        [*_verified_hits(words, index), *_matches_to_hits(prior_matches, words)],
        key=lambda h: h[0],
    )
    positions, widths = np.array([hit[:2] for hit in hits], np.int64).reshape(-1, 2).T
    item_ids = defaultdict(set)
    for doc_index, hit in zip(words.text_of(positions).tolist(), hits):
        item_ids[doc_index] |= hit[2] - {None}

    starts, ends, doc_index = merge_spans(
        positions, positions + widths, words.text_of(positions)
    )
    last_word_length = words.offsets[ends] - words.offsets[ends - 1] - 1
    spans = struct_array(
        start=words.origins[starts], end=words.origins[ends - 1] + last_word_length
    )
    return struct_array(
        n_words=np.diff(words.bounds),
        n_hit=np.bincount(doc_index, ends - starts, len(texts)).astype(np.int64),
        item_ids=pa.array(
            [sorted(item_ids[i]) for i in range(len(texts))], pa.list_(pa.string())
        ),
        spans=list_array(spans, np.searchsorted(doc_index, np.arange(len(texts) + 1))),
    )


def _matches_to_hits(matches: pa.StructArray, words: Words):
    """Convert matches from earlier benchmark chunks to (word position, width, item ids) hits."""
    for doc_index, match in enumerate(matches.to_pylist()):
        for span in match["spans"] if match else ():
            byte_offsets = words.origins[
                words.bounds[doc_index] : words.bounds[doc_index + 1]
            ]
            start, end = byte_offsets.searchsorted([span["start"], span["end"]])
            yield words.bounds[doc_index] + start, end - start, frozenset(
                match["item_ids"]
            )
