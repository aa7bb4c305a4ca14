"""Exact substring deduplication using a sparse suffix array.

A *window* is a substring of the threshold length. Ranking a suffix at every byte would shuffle
about a hundred times the corpus size, so suffixes are sampled by content using minimizers, which
misses no duplicates:

1. A window whose minimizer is unique in the corpus is itself unique. Only the candidate *segments*
   (``stretches``), whose windows may be duplicated, are extracted for further processing.
2. Each window has an *anchor* near its start, at the same offset in identical windows. The
   substrings between consecutive anchors become the symbols of a shorter text.
3. Prefix doubling ranks the suffixes at the anchors until each is unique or reaches the depth
   covered by all windows of its anchor. Identical windows then have anchors of equal rank and
   belong to the same *family*.
4. A final ranking compares full-length windows within each family. Windows that share an anchor
   form a *window group*. Identical groups are matched by hash, and the rest byte by byte.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    unhex,
    when,
    xxhash64,
)

from paystrata.llm.arrays import flatten_bytes, merge_spans, batch_slices
from paystrata.llm.exchange import Exchange, LookupFn
from paystrata.llm.frames import (
    SPANS_TYPE,
    PassthroughColumns,
    hash_bucket,
    stage_with_cleanup,
    group_count,
    stage_table,
    total,
    utf8_bytes,
    remove_spans,
)
from paystrata.llm.minimizers import minimizers
from paystrata.llm.prefix_doubling import rank_tied_suffixes
from paystrata.llm.texts import distinct_texts, join_text_results

# Columns that locate a window group: segment id, anchor, and first and last window start offsets.
_WINDOW_GROUP_COLUMNS = ["stretch", "anchor", "first", "last"]
_WINDOW_GROUPS_PER_TASK = 2**16
_SPLIT_FACTOR = 8


def remove_repeats(
    docs: DataFrame,
    *,
    length: int = 200,
    piece_bytes: int = 2**16,
    family_limit: int = 1000,
) -> DataFrame:
    """Remove all bytes of each ``text`` covered by a duplicated ``length``-byte substring.

    Occurrences may overlap and may be in any document, but never cross a document boundary. Every
    occurrence is removed. Adds the maximal removed ``spans`` and the ``kept`` bytes, which may end
    mid-character. Texts are processed in overlapping chunks of ``piece_bytes``, and families with
    more than ``family_limit`` distinct window groups are split; neither affects the result.

    Null text is treated as empty, and texts shorter than ``length`` are left intact. Rows with the
    same text are duplicates regardless of their ids. Empty input produces an empty result.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    passthrough = PassthroughColumns(docs, "text")
    find_spans = partial(
        _repeated_spans, passthrough.rows, length, piece_bytes, family_limit
    )
    with_spans = join_text_results(
        passthrough.rows, stage_with_cleanup(docs.sparkSession, find_spans, "spans")
    )
    with_spans = with_spans.withColumn(
        "spans", coalesce("spans", array().cast(SPANS_TYPE))
    )
    deduplicated = with_spans.withColumn(
        "kept", remove_spans(utf8_bytes("text"), col("spans"))
    )
    return passthrough.restore(deduplicated, "spans", "kept")


def _repeated_spans(
    rows: DataFrame, length: int, piece_bytes: int, family_limit: int
) -> DataFrame:
    """Return the ``digest`` and duplicate ``spans`` of each distinct text that has such spans."""
    texts = distinct_texts(rows.where(octet_length("text") >= length))
    stretches = _candidate_segments(texts, length, piece_bytes)
    window_groups = stage_with_cleanup(
        rows.sparkSession, partial(_build_window_groups, stretches, length), "bundles"
    )
    windows = reduce(
        DataFrame.union,
        _repeated_windows(window_groups, stretches, length, family_limit),
    )
    spans = _spans(windows.join(stretches.drop("bytes"), "stretch"), length)
    full_text_span = array(struct(lit(0), "n_bytes")).cast(SPANS_TYPE)
    removed_spans = (
        when(col("copies") > 1, full_text_span).otherwise(col("spans")).alias("spans")
    )
    return texts.join(spans, "text_id", "left").select("digest", removed_spans).dropna()


def _candidate_segments(texts: DataFrame, length: int, piece_bytes: int) -> DataFrame:
    """Return the ``start`` offset and ``bytes`` of each run of potentially duplicated windows."""
    piece_starts = sequence(
        lit(0), (col("n_bytes") - length).cast("int"), lit(piece_bytes)
    )
    piece = substr(utf8_bytes("text"), col("start") + 1, lit(piece_bytes + length - 1))
    exploded = texts.select("text_id", "text", explode(piece_starts).alias("start"))
    exchange = Exchange(
        exploded.select("text_id", "start", piece.alias("bytes")),
        ["text_id", "start"],
        total(texts, col("n_bytes")),
        chunk_bytes=2**23,
        bucket_bytes=2**18 * length,
    )
    ngram_size = length // 2

    def sample_minimizers(chunk: pa.Table):
        data, bounds = flatten_bytes(chunk["bytes"])
        positions, hashes, first_windows = minimizers(
            data, ngram_size, length - ngram_size + 1
        )
        row, first, last = _sample_window_ranges(
            positions, first_windows, bounds, length
        )
        has_windows = first <= last
        return (
            data,
            bounds,
            *(column[has_windows] for column in (hashes, row, first, last)),
        )

    def count_minimizers(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(sample_minimizers(chunk)[2], return_counts=True)

    def extract_segments(chunk: pa.Table, lookup: LookupFn) -> pa.Table:
        data, bounds, hashes, row, first, last = sample_minimizers(chunk)
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        is_candidate = lookup(unique_hashes)[inverse] > 0
        starts, ends, row = merge_spans(
            first[is_candidate], last[is_candidate] + 1, row[is_candidate]
        )
        text_offsets = chunk["start"].to_numpy()[row] + starts - bounds[row]
        segment_bytes = _slice_bytes(data, starts, ends - 1 + length)
        return pa.table(
            {
                "text_id": chunk["text_id"].take(row),
                "start": text_offsets,
                "bytes": segment_bytes,
            }
        )

    grades = stage_table(
        exchange.grades(exchange.tallies(count_minimizers, abridged=True)),
        "sample-grades",
    )
    stretches = exchange.revisit(
        grades, extract_segments, "text_id bigint, start bigint, bytes binary"
    )
    stretches = stretches.sortWithinPartitions("text_id", "start")
    return stage_table(
        stretches.withColumn("stretch", monotonically_increasing_id()), "stretches"
    )


def _minimizer_params(length: int) -> tuple[int, int]:
    """Return the n-gram size in bytes and the number of leading positions eligible as anchors."""
    ngram_size = min(8, max(length // 4, 1))
    return ngram_size, max((length - ngram_size) // 3, 1)


def _build_window_groups(stretches: DataFrame, length: int) -> DataFrame:
    """Return the window groups whose anchor suffixes tie in rank, each with its ``family``."""
    suffixes = _sampled_suffixes(stretches, length)
    with_windows = suffixes.where("first <= last").drop("depth")
    tied = rank_tied_suffixes(suffixes).join(with_windows, "position")
    return tied.select(
        *_WINDOW_GROUP_COLUMNS, "content", xxhash64("depth", "rank").alias("family")
    )


def _sampled_suffixes(stretches: DataFrame, length: int) -> DataFrame:
    """Return each anchor's suffix for ``rank_tied_suffixes``, window group and ``content`` hash."""
    ngram_size, width = _minimizer_params(length)
    # Largest offset from an anchor whose minimizer search stays within all of the anchor's windows.
    lookahead = length - 2 * width - ngram_size + 2

    def sample_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = flatten_bytes(batch["bytes"])
        anchors, _, first_windows = minimizers(data, ngram_size, width)
        row, first, last = _sample_window_ranges(anchors, first_windows, bounds, length)
        max_start = np.minimum(
            anchors + lookahead, bounds[row + 1] - width - ngram_size + 1
        )
        depth = (
            first_windows.searchsorted(max_start, side="right")
            - 1
            - np.arange(len(anchors))
        )
        # Windows starting before a segment or near its end select anchors that don't belong to it.
        selected = np.flatnonzero((depth > 0) & (last >= bounds[row]))

        row = row[selected]
        first = first[selected]
        last = last[selected]
        raw = data.tobytes()
        byte_ranges = zip(first.tolist(), (last + length).tolist())
        content_hashes = [
            xxhash.xxh3_128_digest(raw[start:end]) for start, end in byte_ranges
        ]
        return pa.record_batch(
            {
                "stretch": batch["stretch"].take(row),
                "depth": depth[selected].astype(np.int32),
                "symbol": _slice_bytes(data, anchors[selected], anchors[selected + 1]),
                "anchor": (anchors[selected] - bounds[row]).astype(np.int32),
                "first": (first - bounds[row]).astype(np.int32),
                "last": (last - bounds[row]).astype(np.int32),
                "content": pa.array(content_hashes, pa.binary()),
            }
        )

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                sample_batch(batch[row_slice])
                for row_slice in batch_slices(batch["bytes"])
            )

    schema = "stretch bigint, depth int, symbol binary, anchor int, first int, last int, content binary"
    sampled = stretches.select("stretch", "bytes").mapInArrow(sample_partition, schema)
    # A segment's anchors are contiguous within a partition, so they get consecutive positions.
    return stage_table(
        sampled.withColumn("position", monotonically_increasing_id()), "suffixes"
    )


def _repeated_windows(
    window_groups: DataFrame, stretches: DataFrame, length: int, family_limit: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of each group's ``stretch`` and ``first`` and ``last`` duplicate window."""
    _, width = _minimizer_params(length)
    while True:
        variants = window_groups.groupBy("family", "content").agg(
            count("*").alias("copies"),
            *[F.first(name).alias(name) for name in _WINDOW_GROUP_COLUMNS],
        )
        variants = stage_table(variants, "variants")
        duplicate_groups = window_groups.join(
            variants.where("copies > 1"), ["family", "content"], "left_semi"
        )
        yield stage_table(
            duplicate_groups.select("stretch", "first", "last"), "windows"
        )

        families = variants.groupBy("family").agg(
            count("*").alias("n_variants"), F.min("copies").alias("fewest")
        )
        families = stage_table(
            families.where("n_variants > 1 AND fewest = 1"), "families"
        )
        n_unresolved, max_family_size = families.agg(
            F.sum("n_variants"), F.max("n_variants")
        ).first()
        if not n_unresolved:
            return
        unresolved = variants.join(families, "family").join(stretches, "stretch")
        is_oversized = (col("n_variants") > family_limit) & lit(width > 1)
        yield _find_tied_windows(unresolved.where(~is_oversized), n_unresolved, length)
        if max_family_size <= family_limit or width == 1:
            return
        width = -(-width // _SPLIT_FACTOR)
        window_groups = stage_table(
            _split_window_groups(unresolved.where(is_oversized), width, length),
            "bundles",
        )


def _split_window_groups(
    window_groups: DataFrame, width: int, length: int
) -> DataFrame:
    """Split groups at fixed offsets from the anchor into subgroups of at most ``width`` windows.

    Windows in a subgroup share more bytes, which are hashed to subdivide the family. At width 1
    the shared bytes cover the entire window.
    """
    anchor = col("anchor")
    steps = sequence(
        *[floor((anchor - col(bound)) / width) for bound in ("last", "first")]
    )
    max_start = (anchor - col("step") * width).cast("int")
    shared_bytes = substr("bytes", max_start + 1, lit(length - width + 1))
    subgroups = window_groups.withColumn("step", explode(steps)).withColumns(
        {
            "first": greatest("first", max_start - width + 1),
            "last": least("last", max_start),
            "family": xxhash64("step", shared_bytes),
        }
    )
    return subgroups.select(
        *_WINDOW_GROUP_COLUMNS,
        unhex(sha2(_window_group_bytes(length), 256)).alias("content"),
        "family",
    )


def _window_group_bytes(length: int) -> Column:
    """Return the bytes spanned by the windows of a group."""
    return substr("bytes", col("first") + 1, col("last") - col("first") + length)


def _find_tied_windows(
    window_groups: DataFrame, n_groups: int, length: int
) -> DataFrame:
    """Find duplicate windows by ranking the bytes on each side of the anchor and keeping ties."""
    _, width = _minimizer_params(length)

    def compare_windows(table: pa.Table) -> pa.Table:
        anchor, first, last = (
            table[name].to_numpy() for name in _WINDOW_GROUP_COLUMNS[1:]
        )
        data, bounds = flatten_bytes(table["bytes"])
        aligned = sliding_window_view(np.pad(data, (width, length)), width + length)
        aligned = aligned[bounds[:-1] + anchor - first]
        left_ranks = _PrefixRanks(aligned[:, width - 1 :: -1])
        right_ranks = _PrefixRanks(aligned[:, width:])

        first_match, last_match = last + 1, first - 1
        for anchor_offset in range(width):
            start = anchor - anchor_offset
            rows = np.flatnonzero((first <= start) & (start <= last))
            rank_pairs = left_ranks.of(rows, anchor_offset) << 32 | right_ranks.of(
                rows, length - anchor_offset
            )
            _, inverse, counts = np.unique(
                rank_pairs, return_inverse=True, return_counts=True
            )
            tied = rows[counts[inverse] > 1]
            first_match[tied], last_match[tied] = start[tied], np.maximum(
                last_match[tied], start[tied]
            )
        matches = pa.table(
            {"stretch": table["stretch"], "first": first_match, "last": last_match}
        )
        return matches.filter(first_match <= last_match)

    task_id = hash_bucket(
        group_count(window_groups, n_groups, _WINDOW_GROUPS_PER_TASK), "family"
    )
    bucketed = window_groups.select(
        *_WINDOW_GROUP_COLUMNS,
        _window_group_bytes(length).alias("bytes"),
        task_id.alias("task"),
    )
    return bucketed.groupBy("task").applyInArrow(
        compare_windows, "stretch bigint, first int, last int"
    )


class _PrefixRanks:
    """Rank the rows of a byte matrix by prefixes of any length, using a single sort."""

    def __init__(self, rows: np.ndarray):
        order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel())
        self._places = np.argsort(order)
        rows = rows[order]
        mismatches = rows != np.roll(rows, 1, axis=0)
        self._shared = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), rows.shape[1]
        )

    def of(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        return np.cumsum(self._shared < prefix_length)[self._places[rows]]


def _spans(windows: DataFrame, length: int) -> DataFrame:
    """Merge the overlapping or adjacent duplicate windows of each text into ``spans``."""
    intervals = windows.select(
        "text_id",
        (col("start") + col("first")).alias("start"),
        (col("start") + col("last") + length).alias("end"),
    )
    window_spec = Window.partitionBy("text_id").orderBy("start")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = coalesce(col("start") > previous_max_end, lit(True))
    with_span_ids = intervals.withColumn("opens", is_new_span).withColumn(
        "span",
        count_if("opens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0)),
    )
    spans = with_span_ids.groupBy("text_id", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return spans.groupBy("text_id").agg(sorted_spans.alias("spans"))


def _sample_window_ranges(
    positions: np.ndarray, first_windows: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each minimizer's row and the first and last window in that row that select it.

    The range is empty (first > last) if there is no such window.
    """
    row = bounds.searchsorted(positions, side="right") - 1
    last_windows = np.append(first_windows, bounds[-1])[1:] - 1
    return (
        row,
        np.maximum(first_windows, bounds[row]),
        np.minimum(last_windows, bounds[row + 1] - length),
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    raw = data.tobytes()
    return pa.array(
        [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
