"""Corpus-wide key counting and per-text lookups, without materializing a row per key.

A corpus has hundreds of shingles or contexts per document, too many to aggregate and join back as
rows, and too many distinct ones to broadcast. Instead, texts are hash-partitioned into chunks and
keys into buckets. Each chunk pre-aggregates its keys and sends one array to each bucket. The bucket
responds with an array of values in the same order, so responses can omit the keys. Each key is
shuffled once per chunk regardless of its frequency, and chunk and bucket sizes stay constant as the
corpus grows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from paystrata.llm.arrays import (
    flatten_lists,
    list_array,
    run_offsets,
    hash64,
    sum_by_key,
)
from paystrata.llm.frames import hash_bucket, group_count, shuffle_partitions

CountFn = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
LookupFn = Callable[[np.ndarray], np.ndarray]


class Exchange:
    """A request/response shuffle between the chunks of a materialized table and their key buckets.

    ``id_cols`` are the columns that uniquely identify a row, and ``n_bytes`` is the total text size.
    A chunk holds about ``chunk_bytes`` of text, and a bucket the keys for about ``bucket_bytes``.
    """

    def __init__(
        self,
        texts_df: DataFrame,
        id_cols: list[str],
        n_bytes: int,
        *,
        chunk_bytes: int,
        bucket_bytes: int,
    ):
        n_chunks = group_count(texts_df, n_bytes, chunk_bytes)
        self._chunks = texts_df.withColumn("chunk", hash_bucket(n_chunks, *id_cols))
        self._n_buckets = group_count(texts_df, n_bytes, bucket_bytes)

    def tallies(self, count_fn: CountFn, *, abridged: bool = False) -> DataFrame:
        """Compute partial key counts for each chunk and split them by bucket.

        ``count_fn`` returns a chunk's distinct 64-bit keys and their counts. With ``abridged``,
        keys are truncated to 32 bits for the shuffle. About one in a thousand then collides with
        another key in its bucket, consistently across chunks, so counts are never underestimated.
        """
        n_buckets = self._n_buckets
        key_dtype, key_sql_type = (
            (np.int32, "int") if abridged else (np.int64, "bigint")
        )

        def count_chunk_keys(chunk: pa.Table) -> pa.Table:
            keys, counts = count_fn(chunk)
            order, buckets = _sort_by_bucket(keys, n_buckets)
            offsets = run_offsets(buckets)
            return pa.table(
                {
                    "chunk": pa.repeat(chunk["chunk"][0], len(offsets) - 1),
                    "bucket": buckets[offsets[:-1]].astype(np.int32),
                    "keys": list_array(keys[order].astype(key_dtype), offsets),
                    "counts": list_array(counts[order].astype(np.int64), offsets),
                }
            )

        schema = (
            f"chunk int, bucket int, keys array<{key_sql_type}>, counts array<bigint>"
        )
        return _group_evenly(self._chunks, "chunk").applyInArrow(
            count_chunk_keys, schema
        )

    def grades(self, partial_counts_df: DataFrame) -> DataFrame:
        """Respond with each key's log-scaled frequency: 0 for a count of 1, plus 3 per doubling."""

        def respond(bucket: pa.Table) -> pa.Table:
            _, totals, key_indices = _sum_bucket_counts(bucket)
            log_counts = np.ceil(3 * np.log2(totals)).clip(max=127).astype(np.int8)
            return _build_responses(bucket, log_counts[key_indices])

        return _group_evenly(partial_counts_df, "bucket").applyInArrow(
            respond, _response_schema("tinyint")
        )

    def counts(self, partial_counts_df: DataFrame) -> DataFrame:
        """Return one row per ``key`` with its corpus-wide ``count``."""

        def sum_counts(bucket: pa.Table) -> pa.Table:
            keys, totals, _ = _sum_bucket_counts(bucket)
            return pa.table({"key": keys, "count": totals})

        return _group_evenly(partial_counts_df, "bucket").applyInArrow(
            sum_counts, "key bigint, count bigint"
        )

    def values(self, partial_counts_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Respond from ``lookup_df``, which must have a ``value`` for every counted ``key``."""

        def respond(bucket: pa.Table, entries: pa.Table) -> pa.Table:
            entries = entries.sort_by("key")
            key_indices = np.searchsorted(
                entries["key"].to_numpy(), flatten_lists(bucket["keys"])[0]
            )
            return _build_responses(bucket, entries["value"].to_numpy()[key_indices])

        n_buckets = self._n_buckets

        def add_bucket_column(batches):
            for batch in batches:
                buckets = _assign_buckets(batch["key"].to_numpy(), n_buckets)
                yield batch.append_column("bucket", pa.array(buckets, pa.int32()))

        entries_df = lookup_df.select("key", "value").mapInArrow(
            add_bucket_column, "key bigint, value bigint, bucket int"
        )
        cogrouped = _group_evenly(partial_counts_df.drop("counts"), "bucket").cogroup(
            _group_evenly(entries_df, "bucket")
        )
        return cogrouped.applyInArrow(respond, _response_schema("bigint"))

    def revisit(
        self,
        responses_df: DataFrame,
        transform_fn: Callable[[pa.Table, LookupFn], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``transform_fn`` with each chunk and a lookup from its counted keys to responses."""
        n_buckets = self._n_buckets

        def process_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
            def look_up(keys: np.ndarray) -> np.ndarray:
                values_in_request_order, _ = flatten_lists(
                    responses.sort_by("bucket")["values"]
                )
                values = np.empty_like(values_in_request_order)
                values[_sort_by_bucket(keys, n_buckets)[0]] = values_in_request_order
                return values

            return transform_fn(chunk, look_up)

        cogrouped = _group_evenly(self._chunks, "chunk").cogroup(
            _group_evenly(responses_df, "chunk")
        )
        return cogrouped.applyInArrow(process_chunk, schema)


def _group_evenly(df: DataFrame, group_id_col: str) -> GroupedData:
    """Group by a zero-based id column, distributing the groups evenly across partitions."""
    return df.repartitionById(shuffle_partitions(df), group_id_col).groupBy(
        group_id_col
    )


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (hash64(keys) % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))


def _sort_by_bucket(keys: np.ndarray, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    buckets = _assign_buckets(keys, n_buckets)
    order = np.argsort(buckets, kind="stable")
    return order, buckets[order]


def _sum_bucket_counts(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return sum_by_key(
        flatten_lists(bucket["keys"])[0], flatten_lists(bucket["counts"])[0]
    )


def _build_responses(bucket: pa.Table, values: np.ndarray) -> pa.Table:
    value_lists = list_array(values, flatten_lists(bucket["keys"])[1])
    return bucket.select(["chunk", "bucket"]).append_column("values", value_lists)


def _response_schema(value_type: str) -> str:
    return f"chunk int, bucket int, values array<{value_type}>"
