"""Readers for the CSV exports, as rows of ``line_id``, ``file_name`` and ``line_text``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    col,
    concat,
    lit,
    min_by,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from paystrata.filesystem import exists
from paystrata.operators.lookup import Lookup
from paystrata.operators.numbering import read_order_id
from paystrata.schemas import TABLE_SCHEMAS
from paystrata.sources.records import (
    if_rejected,
    is_accepted,
    parse_records,
    to_typed_records,
)
from paystrata.sources.tables import table_path
from paystrata.workspace import materialize_as_parquet

# These columns identify a file split, which a single task reads sequentially.
_BLOCK_KEYS = ["file_name", "block"]


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export lines in ``data_dir``."""
    return read_lines(spark, export_location(spark, data_dir))


def export_location(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the line table, or of the ``exports`` CSV folder if only that exists."""
    parquet_path = table_path(data_dir, "payment_lines")
    csv_dir = f"{data_dir}/exports"
    return (
        csv_dir
        if exists(spark, csv_dir) and not exists(spark, parquet_path)
        else parquet_path
    )


def is_line_table(location: str) -> bool:
    """Return whether ``location`` refers to a Parquet table of lines rather than CSV files."""
    return location.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines from a ``*.parquet`` table or from a CSV file, folder or glob."""
    if is_line_table(location):
        return spark.read.schema(TABLE_SCHEMAS["payment_lines"]).parquet(location)
    return read_csv_lines(spark, [location])


def read_csv_lines(
    spark: SparkSession, patterns: list[str], first_id: int = 0
) -> DataFrame:
    """Read CSV files and assign line ids ordered by file name and position in the file.

    Ids start at 0 by default, so the records of a single file with a header get 1, 2, 3 and so on.
    """
    numbered = read_order_id(_scan_csv_lines(spark, patterns), _BLOCK_KEYS, "place")
    return numbered.select(
        (col("place") + first_id).alias("line_id"), "file_name", "line_text"
    )


def read_typed_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the non-header lines at ``location`` as untrimmed records (see ``to_typed_records``).

    The input is read, parsed and materialized once for reuse. Only rejected lines keep their
    ``line_text``.
    """

    def parse_lines(lines: DataFrame, text_if_valid: Column | None) -> DataFrame:
        records = to_typed_records(parse_records(lines, "line_text"), trim=False).drop(
            "c1", "c7"
        )
        text = when(is_accepted(), text_if_valid).otherwise(col("line_text"))
        return records.withColumn("line_text", text)

    if is_line_table(location):
        return materialize_as_parquet(
            parse_lines(drop_headers(read_lines(spark, location)), None), "records"
        )
    # Headers are known only after numbering, so keep a hash to detect repeated headers.
    # The newline prefix prevents the hash from colliding with a real line.
    digest = concat(lit("\n"), base64(unhex(sha2("line_text", 256))))
    numbered = read_order_id(
        parse_lines(_scan_csv_lines(spark, [location]), digest), _BLOCK_KEYS, "line_id"
    )
    return drop_headers(numbered.drop("block")).withColumn(
        "line_text", if_rejected("line_text")
    )


def list_csv_files(spark: SparkSession, location: str) -> DataFrame:
    """List each CSV file's ``file_name`` and glob-escaped ``pattern`` without opening it."""
    return (
        spark.read.format("binaryFile")
        .load(location)
        .select(
            col("_metadata.file_path").alias("file_name"),
            regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0").alias("pattern"),
        )
    )


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add ``is_header``: true for a file's first line and any duplicates of it in that file."""
    headers = Lookup(_get_file_headers(lines), ["file_name"])
    if headers.is_small:
        return _with_header_flag(lines, headers)

    # Even with many files, there are usually few distinct headers. Only lines matching one of
    # them are shuffled for the join with the per-file headers.
    distinct_headers = Lookup(
        headers.table.select("header").distinct().toDF("line_text"), ["line_text"]
    )
    if not distinct_headers.is_small:
        return _with_header_flag(lines, headers)
    header_candidates = distinct_headers.attach(
        lines, spread_by="line_id", how="left_semi"
    )
    data_lines = distinct_headers.attach(lines, spread_by="line_id", how="left_anti")
    data_lines_with_flag = data_lines.withColumn("is_header", lit(False))
    return _with_header_flag(header_candidates, headers).unionByName(
        data_lines_with_flag
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Filter out header lines."""
    return mark_headers(lines).where(~col("is_header")).drop("is_header")


def parse_export_records(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into a raw record with a validation ``verdict``."""
    return parse_records(drop_headers(lines), "line_text")


def _scan_csv_lines(spark: SparkSession, patterns: list[str]) -> DataFrame:
    return spark.read.text(patterns).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def _get_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``, by id if possible: aggregating strings sorts all lines."""
    min_line_ids = lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
    header_ids = Lookup(min_line_ids.select("line_id"), ["line_id"])
    if not header_ids.is_small:
        # Sorting within partitions is still cheaper than shuffling the lines to join on the ids.
        return lines.groupBy("file_name").agg(
            min_by("line_text", "line_id").alias("header")
        )
    header_lines = header_ids.attach(lines, spread_by="line_id", how="left_semi")
    return header_lines.select("file_name", col("line_text").alias("header"))


def _with_header_flag(lines: DataFrame, headers: Lookup) -> DataFrame:
    is_header = col("line_text").eqNullSafe(col("header")).alias("is_header")
    return headers.attach(lines, spread_by="line_id").select(*lines.columns, is_header)
