"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    substr,
    transform,
    xxhash64,
    zip_with,
)

from paystrata.session import temporary_defaults
from paystrata.workspace import unique_folder_path

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Staged tables compress so well that Spark would broadcast them far beyond its size limit.
    "spark.sql.sources.fileCompressionFactor": "8",
}
_scratch_folder: ContextVar[str] = ContextVar("scratch_folder")


class PassthroughColumns:
    """Temporarily aliases a caller's columns so they cannot collide with an operator's own.

    In ``rows``, only the ``required_cols`` that the operator reads keep their names, and any
    ``extra_cols`` are appended.
    """

    def __init__(self, df: DataFrame, *required_cols: str, **extra_cols: Column):
        self._names = {
            name.lower() if name.lower() in required_cols else f"_carried{index}": name
            for index, name in enumerate(df.columns)
        }
        self.rows = df.select("*", *extra_cols.values()).toDF(*self._names, *extra_cols)

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the original columns plus ``result_cols``, which replace any of the same name."""
        columns = {}
        for alias, name in self._names.items():
            if name.lower() in result_cols:
                columns[name.lower()] = col(name.lower())
            else:
                columns[alias] = col(alias).alias(name)
        return df.select(
            *columns.values(), *[name for name in result_cols if name not in columns]
        )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    passthrough = PassthroughColumns(df, result=struct_col)
    field_names = passthrough.rows.schema["result"].dataType.names
    return passthrough.restore(passthrough.rows.select("*", "result.*"), *field_names)


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder, free its upstream shuffle files, and read it back."""
    return _stage_to_path(df, _new_table_path(df.sparkSession, label))


def stage_with_cleanup(
    spark: SparkSession, compute_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the result of ``compute_fn`` like ``stage_table``, then delete its intermediate tables.

    Intermediate tables go to a scratch folder unique to this call. Nothing else is ever deleted.
    """
    result_path = _new_table_path(spark, label)
    scratch_path = unique_folder_path(spark, "scratch")
    token = _scratch_folder.set(scratch_path)
    try:
        return _stage_to_path(compute_fn(), result_path)
    finally:
        _scratch_folder.reset(token)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def total(df: DataFrame, column: Column) -> int:
    """Return the sum of a column, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_count(df: DataFrame, total_load: int, load_per_group: int) -> int:
    """Return the number of task-sized groups for a load, at least one per shuffle partition."""
    return max(shuffle_partitions(df), -(-total_load // load_per_group))


def hash_bucket(n_buckets: int | Column, *keys: str | Column) -> Column:
    """Return a zero-based bucket id computed from the hash of the keys."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def cogroup_by_keys(
    left: DataFrame, right: DataFrame, *keys: str
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by ``keys``, even if they share lineage."""
    left, right = (df.toDF(*df.columns).groupBy(*keys) for df in (left, right))
    return left.cogroup(right)


def utf8_bytes(col_name: str) -> Column:
    """Cast a string column to binary, treating null as empty."""
    return coalesce(col_name, lit("")).cast("binary")


def valid_text(col_name: str) -> Column:
    """Cast a column to a string that Python can decode, replacing invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(col(col_name).cast("string")).alias(col_name)


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove byte ranges (``SPANS_TYPE``) that are sorted, disjoint, zero-based and end-exclusive."""
    starts = array_prepend(spans["end"], lit(0).cast("bigint"))
    ends = array_append(spans["start"], octet_length(data).cast("bigint"))

    def concat_remaining(source: Column) -> Column:
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substr(source, start + 1, end - start).cast("string"),
        )
        return array_join(segments, "").cast("binary")

    # Wrap the data in an array so it is evaluated once instead of once per span.
    return transform(array(data), concat_remaining)[0]


def _new_table_path(spark: SparkSession, label: str) -> str:
    scratch_path = _scratch_folder.get(None)
    return (
        f"{scratch_path}/{label}-{uuid.uuid4().hex}"
        if scratch_path
        else unique_folder_path(spark, label)
    )


def _stage_to_path(df: DataFrame, path: str) -> DataFrame:
    with temporary_defaults(df.sparkSession, _STAGING_SETTINGS):
        # Ids, hashes and texts have high cardinality, so dictionary encoding is wasted work.
        df.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="zstd"
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)
