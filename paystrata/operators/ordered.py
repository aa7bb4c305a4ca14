"""Skew-tolerant window functions over ordered groups of any size.

``Window.partitionBy(key)`` sends all rows of a key to one task, which fails for a company
account with a third of all payments. Here a hot group is range-partitioned into ordered slices.
Windows run within slices, and a small table of slice summaries carries values across boundaries.
Other groups are not split, and the rows are shuffled once, as for a plain window::

    OrderedGroups.of(payments, ["cuentacorriente"], ["fecha", "payment_id"]).annotate(
        spent=running_sum("importe"), before=lag_struct("ciudad")
    ).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from paystrata.operators.hot_keys import HotKeySample, find_hot_keys, join_hot_keys
from paystrata.workspace import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function, decomposed so that it can be computed per slice."""

    # The window function within a slice.
    local: Callable[[WindowSpec], Column]
    # The aggregate that summarizes a slice, given its sort key.
    summary: Callable[[Column], Column]
    # The value carried into a slice, computed from its group's slice summaries.
    carry: Callable[[Column, WindowSpec], Column]
    # The final value, combining the local value with the nullable carry.
    merge: Callable[[Column, Column], Column]


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within each group."""
    return replace(
        running_sum(lit(1)), local=lambda w: F.row_number().over(w).cast("bigint")
    )


def running_sum(column: Column | str) -> WindowMeasure:
    """Sum ``column`` up to and including the current row."""
    return WindowMeasure(
        local=lambda w: F.sum(column).over(w.rowsBetween(*_CUMULATIVE_FRAME)),
        summary=lambda _: F.sum(column),
        carry=lambda summary, w: F.sum(summary).over(w.rowsBetween(*_PRECEDING_FRAME)),
        merge=lambda local, carry: coalesce(local + carry, local, carry),
    )


def group_sum(column: Column | str) -> WindowMeasure:
    """Sum ``column`` over the current row's entire group."""
    return WindowMeasure(
        local=lambda w: F.sum(column).over(w.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda _: F.sum(column),
        carry=lambda summary, w: F.sum(summary).over(w.rowsBetween(*_UNBOUNDED_FRAME)),
        merge=lambda local, carry: coalesce(carry, local),
    )


def max_before(column: Column | str) -> WindowMeasure:
    """Compute the maximum of ``column`` over preceding rows; null if none has a value."""
    return WindowMeasure(
        local=lambda w: F.max(column).over(w.rowsBetween(*_PRECEDING_FRAME)),
        summary=lambda _: F.max(column),
        carry=lambda summary, w: F.max(summary).over(w.rowsBetween(*_PRECEDING_FRAME)),
        merge=greatest,
    )


def lag_struct(*columns: str) -> WindowMeasure:
    """Get ``columns`` from the previous row as a struct; null in a group's first row."""
    return WindowMeasure(
        local=lambda w: lag(struct(*columns)).over(w),
        summary=lambda sort_key: max_by(struct(*columns), sort_key),
        carry=lambda summary, w: lag(summary).over(w),
        merge=coalesce,
    )


def lead_struct(*columns: str) -> WindowMeasure:
    """Get ``columns`` from the next row as a struct; null in a group's last row."""
    return WindowMeasure(
        local=lambda w: lead(struct(*columns)).over(w),
        summary=lambda sort_key: min_by(struct(*columns), sort_key),
        carry=lambda summary, w: lead(summary).over(w),
        merge=coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped and ordered rows, with hot groups split into slices. Create one with ``of``."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_hot_groups: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``, including null keys, and order each group by ``order_by``.

        The order is ascending with nulls first, and must have no ties within a group. ``df``
        is evaluated more than once, so materialize it first if it is expensive to compute.
        """
        hot_sample = find_hot_keys(df.select(*keys, *order_by), keys)
        sliced = _with_slices(df, keys, order_by, hot_sample) if hot_sample else df
        return cls(sliced, tuple(keys), tuple(order_by), hot_sample is not None)

    @classmethod
    def of_small(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Like ``of``, but skip hot-key detection for groups already known to be small."""
        return cls(df, tuple(keys), tuple(order_by), has_hot_groups=False)

    @property
    def rows(self) -> DataFrame:
        """The annotated rows, without the internal slice columns."""
        return self.sliced.drop("_is_hot", "_slice")

    @property
    def rows_in_order(self) -> DataFrame:
        """The annotated rows, sorted so that each group is written contiguously and in order."""
        sort = (
            self.rows.orderBy if self.has_hot_groups else self.rows.sortWithinPartitions
        )
        return sort(*self.keys, *self.order)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows, preserving their groups and slices for further ``annotate`` calls."""
        filtered = self.sliced.where(condition)
        # Slice summaries need a separate pass, so materialize to avoid recomputing the lineage.
        return replace(
            self, sliced=materialize(filtered) if self.has_hot_groups else filtered
        )

    def annotate(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure."""
        partition_cols = (
            [*self.keys, "_is_hot", "_slice"] if self.has_hot_groups else self.keys
        )
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        local = self.sliced.withColumns(
            {name: m.local(window) for name, m in measures.items()}
        )
        if not self.has_hot_groups:
            return replace(self, sliced=local)
        with_carry = join_hot_keys(
            local, self._carries(measures), [*self.keys, "_slice"]
        )
        merged = {
            name: m.merge(col(name), col("_carry")[name])
            for name, m in measures.items()
        }
        return replace(self, sliced=with_carry.withColumns(merged).drop("_carry"))

    def _carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Return one row per slice of a hot group, with the values carried from other slices."""
        sort_key = struct(*self.order)
        summaries = (
            self.sliced.where("_is_hot")
            .groupBy(*self.keys, "_slice")
            .agg(*[m.summary(sort_key).alias(name) for name, m in measures.items()])
        )
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        carries = [
            m.carry(col(name), window).alias(name) for name, m in measures.items()
        ]
        return summaries.select(*self.keys, "_slice", struct(*carries).alias("_carry"))


def _with_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_sample: HotKeySample,
) -> DataFrame:
    """Add ``_is_hot`` and ``_slice``, the count of the group's sampled rows up to each row."""
    sort_key = struct(*order_by)
    boundaries = hot_sample.rows.groupBy(*keys).agg(
        sort_array(collect_list(sort_key)).alias("_cuts")
    )
    search = join_hot_keys(df, materialize(boundaries), keys).withColumn(
        "_passed", lit(0)
    )
    # Unroll the binary search into one projection per step to keep it in whole-stage codegen.
    for bit in reversed(range(hot_sample.bound.bit_length())):
        candidate = col("_passed") + 2**bit
        can_advance = get("_cuts", candidate - 1) <= sort_key
        search = search.withColumn(
            "_passed", when(can_advance, candidate).otherwise(col("_passed"))
        )
    # The explode stops the optimizer from inlining the whole search into downstream filters.
    return search.select(
        *df.columns,
        col("_cuts").isNotNull().alias("_is_hot"),
        explode(array("_passed")).alias("_slice"),
    )
