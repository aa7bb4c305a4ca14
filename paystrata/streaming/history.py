"""Partial results of earlier micro-batches, for jobs that update results when data arrives late."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from paystrata.functions.times import HOUR, period_number
from paystrata.sinks.tables import RollupTable

_WEEK = 7 * 24 * HOUR
# A backlog may cover thousands of hours, so its ranges are merged to keep the predicate short.
_MAX_RANGES = 32


class TimeRange(NamedTuple):
    """An inclusive range of epoch seconds; ``n`` is the maximum size value among its rows."""

    first: int
    last: int
    n: int

    def widened(self, seconds: int) -> TimeRange:
        """Return the range extended by ``seconds`` at both ends."""
        return TimeRange(self.first - seconds, self.last + seconds, self.n)


def get_hourly_time_ranges(
    df: DataFrame, time: str, size_col: str | None = None
) -> list[TimeRange]:
    """Return the time range covered in each hour, with the maximum of ``size_col``.

    Only one row per hour is collected, so the result is bounded regardless of data volume.
    """
    epoch_seconds = period_number(col(time), 1)
    max_size = F.max(size_col or lit(1))
    hourly_df = df.groupBy(floor(epoch_seconds / HOUR)).agg(
        F.min(epoch_seconds), F.max(epoch_seconds), max_size
    )
    return [TimeRange(*values) for _, *values in hourly_df.collect()]


class PartialResultStore:
    """Stores partial results partitioned by week and sorted by time.

    Range reads open only the matching weeks' files, and Parquet statistics skip most of each file.
    Read cost therefore grows with neither the stream's age nor the data in the current hour.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        time: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._time = time
        self._table = RollupTable(
            spark,
            root,
            f"{schema}, second bigint, week bigint",
            lambda df: self._with_periods(combine(df)).sortWithinPartitions(
                "week", "second"
            ),
            divided_by="week",
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's rows, unless the batch is already stored."""
        self._table.add(self._with_periods(df), batch_id)

    def await_merges(self) -> None:
        """Wait for in-progress small-file compactions to finish."""
        self._table.await_merges()

    def partials(self, last_batch_id: int, spans: Sequence[TimeRange]) -> DataFrame:
        """Read rows in ``spans`` up to ``last_batch_id``; may also include rows between spans."""
        weeks = {
            week for s in spans for week in range(s.first // _WEEK, s.last // _WEEK + 1)
        }
        predicate = " OR ".join(
            f"second BETWEEN {first} AND {last}" for first, last in _ranges(spans)
        )
        df = self._table.partials(last_batch_id, weeks)
        return df.where(predicate or "false").drop("second", "week")

    def _with_periods(self, df: DataFrame) -> DataFrame:
        # Spark pushes numeric predicates down to Parquet, but not predicates on timestamp_ntz.
        epoch_seconds = period_number(col(self._time), 1)
        return df.withColumns(
            {"second": epoch_seconds, "week": floor(epoch_seconds / _WEEK)}
        )


def _ranges(spans: Sequence[TimeRange]) -> list[tuple[int, int]]:
    """Merge spans into at most ``_MAX_RANGES`` covering ranges, split at the widest gaps."""
    if not spans:
        return []
    starts, ends, _ = zip(*sorted(spans))
    running_max_ends = list(accumulate(ends, max))
    gaps = [
        (end, start) for end, start in zip(running_max_ends, starts[1:]) if end < start
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [
        starts[0],
        *[bound for gap in widest_gaps for bound in gap],
        running_max_ends[-1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))
