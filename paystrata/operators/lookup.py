"""Many-to-one joins that stay balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from paystrata.operators.hot_keys import find_hot_keys, join_hot_keys
from paystrata.session import get_setting
from paystrata.workspace import materialize

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8


class Lookup:
    """A lookup table with one row per key, materialized once and reusable across joins.

    The table is broadcast if its measured size allows. Otherwise both sides are shuffled, hot
    keys are salted across many tasks, and only the lookup rows for those keys are replicated.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = materialize(table)
        self._keys = list(keys)
        self.is_small = fits_broadcast(self.table)

    def narrowed_to(self, df: DataFrame) -> Lookup:
        """Filter the lookup to the keys in ``df``, so a small input avoids a large shuffle."""
        distinct_keys = broadcast_if_small(df.select(*self._keys).distinct())
        return Lookup(
            self.table.join(distinct_keys, self._keys, "left_semi"), self._keys
        )

    def attach(self, df: DataFrame, *, spread_by: str, how: str = "left") -> DataFrame:
        """Join the lookup table onto ``df``. Null keys never match.

        ``spread_by`` names the column of ``df`` hashed for the salt, such as an id; it should
        vary within a key. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self._keys, how)
        hot_sample = find_hot_keys(df.select(*self._keys), self._keys)
        if hot_sample is None:
            return df.join(self.table, self._keys, how)

        salt_counts = materialize(
            hot_sample.rows.groupBy(*self._keys).agg(count("*").alias("_parts"))
        )
        n_salts = coalesce("_parts", lit(1))
        salted = join_hot_keys(df, salt_counts, self._keys).withColumn(
            "_salt", pmod(xxhash64(spread_by), n_salts)
        )
        replicated = join_hot_keys(self.table, salt_counts, self._keys).withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        joined = salted.drop("_parts").join(
            replicated.drop("_parts"), [*self._keys, "_salt"], how
        )
        return joined.drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size allows.

    Larger tables use a sort-merge join, whose skewed partitions Spark splits at run time.
    """
    df = materialize(df)
    return broadcast(df) if fits_broadcast(df) else df.hint("merge")


def broadcast_by_row_count(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` fixed-width rows fit the limit, without a scan."""
    size_bytes = max_rows * _fixed_bytes(df)
    return broadcast(df) if _is_within_limit(df, size_bytes) else df.hint("merge")


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a table against the setting ``spark.paystrata.broadcastBytes``."""
    row_bytes = sum(
        map(_variable_bytes, df.schema), lit(_fixed_bytes(df)).cast("bigint")
    )
    return _is_within_limit(df, df.agg(F.sum(row_bytes)).first()[0] or 0)


def _is_within_limit(df: DataFrame, size_bytes: int) -> bool:
    return size_bytes <= int(get_setting(df.sparkSession, "broadcastBytes"))


def _fixed_bytes(df: DataFrame) -> int:
    return _ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)


def _variable_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return coalesce(octet_length(to_json(field.name)), lit(0))
    return lit(0)
