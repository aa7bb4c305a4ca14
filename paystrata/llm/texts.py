"""Deduplicate the texts of a corpus so that each distinct text is processed only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    unhex,
)

from paystrata.llm.frames import stage_table


def distinct_texts(df: DataFrame, **aggregations: Column) -> DataFrame:
    """Stage a table with one row per distinct ``text``, treating null as the empty string.

    Each row has a ``text_id``, ``digest``, ``n_bytes``, an occurrence count (``copies``) and the
    given aggregations. Results are computed per ``text_id`` and joined back on the digest, so the
    caller's ids do not need to be present or unique.
    """
    grouped = df.groupBy(_text_or_empty().alias("text")).agg(
        count("*").alias("copies"),
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    with_metadata = grouped.withColumns(
        {
            "text_id": monotonically_increasing_id(),
            "digest": text_digest(),
            "n_bytes": octet_length("text").cast("bigint"),
        }
    )
    return stage_table(with_metadata, "texts")


def join_text_results(df: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join per-text results to ``df`` on the ``digest`` of its ``text``.

    Follow this only with a projection, so Spark can split partitions skewed by duplicate texts.
    """
    return df.withColumn("digest", text_digest()).join(results, "digest", "left")


def text_digest() -> Column:
    """Return the binary SHA-256 digest of the ``text`` column."""
    return unhex(sha2(_text_or_empty(), 256))


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))
