"""Line-level audits of the CSV exports: quarantine, control totals and row numbering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from paystrata.functions.amounts import cast_decimals_to_double, sum_amount_where
from paystrata.operators.numbering import dense_row_id
from paystrata.operators.ordered import OrderedGroups, row_number
from paystrata.sinks.files import write_files
from paystrata.sources.exports import (
    drop_headers,
    read_export_lines,
    parse_export_records,
    mark_headers,
)
from paystrata.sources.records import (
    is_accepted,
    filter_rejected,
    parse_records,
    to_typed_records,
)
from paystrata.workspace import unique_folder_path


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines that fail validation, unchanged, with a rejection ``reason``."""
    reason = col("verdict").alias("reason")
    return filter_rejected(parse_export_records(lines)).select(
        "line_id", "file_name", reason, "line_text"
    )


def control_totals(lines: DataFrame) -> DataFrame:
    """Count the total, header, valid and rejected lines in each file.

    Also return the total amount and time range of the file's valid payments.
    """
    is_header = col("is_header")
    is_payment = ~is_header & is_accepted()
    paid_at = when(is_payment, col("fecha"))
    return (
        to_typed_records(parse_records(mark_headers(lines), "line_text"))
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_header).alias("n_headers"),
            count_if(is_payment).alias("n_valid"),
            count_if(~is_header & ~is_accepted()).alias("n_rejected"),
            sum_amount_where(is_payment).alias("total"),
            F.min(paid_at).alias("first_fecha"),
            F.max(paid_at).alias("last_fecha"),
        )
    )


def number_data_lines(lines: DataFrame) -> DataFrame:
    """Number the data lines from 1, globally (``row_id``) and within each file (``file_row``)."""
    numbered = dense_row_id(
        drop_headers(lines).select("line_id", "file_name"), ["line_id"], "row_id"
    )
    lines_by_file = OrderedGroups.of(numbered, ["file_name"], ["line_id"])
    return lines_by_file.annotate(file_row=row_number()).rows


def csv_line_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid CSV lines and their rejection reasons to a quarantine table for repair."""
    output = output or unique_folder_path(spark, "quarantine")
    return write_files(
        find_invalid_lines(read_export_lines(spark, data_dir)), output, "parquet"
    )


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per CSV file to reconcile a load with the source export."""
    return cast_decimals_to_double(control_totals(read_export_lines(spark, data_dir)))


def dense_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive row numbers to the data lines of the CSV exports."""
    return number_data_lines(read_export_lines(spark, data_dir))
