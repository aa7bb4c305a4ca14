"""Skew detection: find hot keys, which have too many rows for one task.

Detection uses a small random sample, which affects only partitioning and never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from paystrata.session import get_setting
from paystrata.workspace import materialize

# A hot key is split into parts of about an eighth of a shuffle partition.
_PARTS_PER_PARTITION = 8
_MIN_PARTS = 256
_MAX_PARTS = 100_000
# A key with fewer sampled rows than this is probably sampling noise.
_MIN_HITS = 4
_SEED = 11


@dataclass(frozen=True)
class HotKeySample:
    """Sampled rows of the hot keys; each key is split into one part per sampled row.

    The sample has at most ``bound`` rows regardless of input size, so it and any aggregate
    of it can be broadcast.
    """

    rows: DataFrame
    bound: int


def may_be_hot(spark: SparkSession, n_rows: int) -> bool:
    """Return whether a key with this many rows could be too large for one task."""
    return n_rows >= int(get_setting(spark, "hotKeyMinRows"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeySample | None:
    """Sample ``df`` for hot keys in one pass; return None if none is hot. Null counts as a key."""
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_parts = min(max(n_partitions * _PARTS_PER_PARTITION, _MIN_PARTS), _MAX_PARTS)

    sample_rate = float(get_setting(spark, "hotKeyProbeRate"))
    sample = materialize(df.sample(sample_rate, _SEED))
    key_counts = sample.groupBy(*keys).agg(count("*").alias("_hits"))
    sample_size, max_count = key_counts.agg(F.sum("_hits"), F.max("_hits")).first()
    if sample_size is None:
        return None
    subsample_rate = min(1.0, n_parts / sample_size)
    threshold = max(
        _MIN_HITS / subsample_rate,
        sample_rate * int(get_setting(spark, "hotKeyMinRows")),
    )
    if max_count < threshold:
        return None

    # At most n_parts / _MIN_HITS keys can reach the threshold.
    hot_keys = key_counts.where(col("_hits") >= threshold).select(*keys)
    subsample = join_hot_keys(
        sample.sample(subsample_rate, _SEED + 1), hot_keys, keys, "left_semi"
    )
    max_rows = 2 * n_parts - 1
    return HotKeySample(subsample.limit(max_rows), max_rows)


def join_hot_keys(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join a table with one row per hot key onto ``df``, using null-safe equality."""
    aliases = {key: f"_hot_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = df.join(
        broadcast(hot_keys.withColumnsRenamed(aliases)), join_condition, how
    )
    return joined.drop(*aliases.values())
