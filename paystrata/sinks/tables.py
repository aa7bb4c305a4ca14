"""Parquet tables with idempotent batch writes.

Each table is a folder of ``batch=<number>`` partitions, optionally subpartitioned by one column:

* ``AppendTable``: each batch appends rows. Also readable with plain ``spark.read.parquet``.
* ``SnapshotTable``: each batch writes a full snapshot. For tables that stay small.
* ``RollupTable``: each batch appends partial aggregates, which are merged on read. For aggregates
  that are too large to rewrite with each batch.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial
from threading import Thread

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from paystrata.filesystem import glob_paths
from paystrata.session import run_in_background
from paystrata.sinks.folders import FolderSeries


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order and cast them to the declared types."""
    return df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in _parse_column_types(schema)
        ]
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _parse_column_types(schema)
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def _parse_column_types(schema: str) -> list[tuple[str, str]]:
    return [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]


class _BatchTable:
    def __init__(
        self, spark: SparkSession, root: str, schema: str, divided_by: str | None = None
    ):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.batches = FolderSeries(spark, f"{root}/batch=")
        self._divided_by = divided_by

    def _write(
        self, df: DataFrame, number: int, series: FolderSeries | None = None
    ) -> bool:
        write = partial(
            conform_to_schema(df, self.schema).write.parquet,
            partitionBy=self._divided_by,
        )
        return (series or self.batches).publish(number, write)

    def _read(
        self, paths: Sequence[str], partition_values: Collection[int] | None = None
    ) -> DataFrame:
        if partition_values is not None:
            partition_glob = (
                f"{self._divided_by}={{{','.join(map(str, partition_values))}}}"
            )
            paths = [
                partition_path
                for path in paths
                for partition_path in glob_paths(self.spark, f"{path}/{partition_glob}")
            ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return conform_to_schema(self._reader().parquet(*paths), self.schema)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(f"{self.schema}, batch string").option(
            "basePath", self.root
        )


class AppendTable(_BatchTable):
    """An append-only table written in batches."""

    def append(self, df: DataFrame, batch: int) -> bool:
        """Append a batch. Return False without writing if the batch already exists."""
        return self._write(df, batch)

    def batch(self, *batches: int) -> DataFrame:
        """Read the rows added by the given batches."""
        return self._read([self.batches.path(number) for number in batches])

    def read(self, first_batch: int = 0) -> DataFrame:
        """Read the rows added by ``first_batch`` and all later batches."""
        if not self.batches.has(first_batch):
            return empty_dataframe(self.spark, self.schema)
        df = self._reader().parquet(self.batches.pattern)
        return conform_to_schema(
            df.where(f"bigint(batch) >= {first_batch:d}"), self.schema
        )


class SnapshotTable(_BatchTable):
    """A table of versioned snapshots, where the highest version is current."""

    def write(self, df: DataFrame, version: int) -> bool:
        """Write a snapshot. Return False without writing if the version already exists."""
        return self._write(df, version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. Before version 0 the table is empty."""
        if version is None:
            version = self.batches.next_number() - 1
        return self._read([self.batches.path(version)] if version >= 0 else [])


class RollupTable(_BatchTable):
    """A merge-on-read table of associative aggregates, such as sums per key.

    ``combine`` reduces any union of partial aggregates to one result. Each batch writes only its
    own rows, regardless of table history. To keep reads cheap, every ``fan_in`` batches (16 by
    default) are compacted in the background, then every ``fan_in`` compacted folders, and so on.
    Reads use the largest completed compactions, found without listing directories. A failed
    compaction does not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = 16,
        divided_by: str | None = None,
    ):
        super().__init__(spark, root, schema, divided_by)
        self._combine = combine
        self._fan_in = fan_in
        self._merging: list[Thread] = []

    def add(self, df: DataFrame, batch: int) -> bool:
        """Aggregate and append a batch. Return False without writing if it already exists."""
        is_new = self._write(self._combine(conform_to_schema(df, self.schema)), batch)
        if is_new and self._spans(batch):
            self._merging = [thread for thread in self._merging if thread.is_alive()]
            self._merging.append(
                run_in_background(self.spark, partial(self._merge, batch))
            )
        return is_new

    def await_merges(self) -> None:
        """Wait for running background compactions to finish."""
        for thread in self._merging:
            thread.join()

    def read(self) -> DataFrame:
        """Return the combined result of all batches."""
        folders = self._folders(self.batches.next_number() - 1)
        df = self._read(folders)
        return (
            conform_to_schema(self._combine(df), self.schema)
            if len(folders) > 1
            else df
        )

    def partials(
        self, last_batch: int, partition_values: Collection[int] | None = None
    ) -> DataFrame:
        """Read the partial aggregates through ``last_batch`` without combining them.

        If ``partition_values`` is given, only files in those partitions are listed and read.
        """
        return self._read(self._folders(last_batch), partition_values)

    def _merge(self, last_batch: int) -> None:
        for span in self._spans(last_batch):
            compacted = self._combine(
                self._read(self._folders(last_batch, last_batch - span + 1))
            )
            self._write(compacted, last_batch, self._merges(span))

    def _spans(self, last_batch: int) -> list[int]:
        """Return the batch counts of the compactions ending at this batch, in ascending order."""
        spans = [self._fan_in]
        while (last_batch + 1) % spans[-1] == 0:
            spans.append(spans[-1] * self._fan_in)
        return spans[:-1]

    def _merges(self, span: int) -> FolderSeries:
        return FolderSeries(
            self.spark, f"{self.root}/batch=", f"-last{span}" if span > 1 else ""
        )

    def _folders(self, last_batch: int, first_batch: int = 0) -> list[str]:
        """Return folders covering each batch in the range once, preferring compacted folders."""
        paths = []
        while last_batch >= first_batch:
            available_spans = [
                span
                for span in self._spans(last_batch)
                if self._merges(span).has(last_batch)
            ]
            span = max(
                (
                    span
                    for span in available_spans
                    if last_batch - span + 1 >= first_batch
                ),
                default=1,
            )
            paths.append(self._merges(span).path(last_batch))
            last_batch -= span
        return paths
