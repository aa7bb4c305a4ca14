"""Export typed transactions for downstream systems."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paystrata.filesystem import assert_paths_absent
from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.operators.stacking import union_with_label
from paystrata.session import run_concurrently
from paystrata.sinks.files import FILE_FORMATS, write_files
from paystrata.sources.archive import read_archive_payments
from paystrata.workspace import unique_folder_path


def export_all_formats(df: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write ``df`` to new ``csv``, ``json`` and ``parquet`` directories and read each back."""
    spark = df.sparkSession
    assert_paths_absent(spark, [f"{output}/{fmt}" for fmt in FILE_FORMATS])
    # Derive the text formats from the Parquet export so that ``df`` is computed only once.
    parquet_df = write_files(df, f"{output}/parquet", "parquet")
    writers = [
        partial(write_files, parquet_df, f"{output}/{fmt}", fmt)
        for fmt in ("csv", "json")
    ]
    csv_df, json_df = run_concurrently(spark, writers)
    return {"csv": csv_df, "json": json_df, "parquet": parquet_df}


def export_three_formats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the transactions as CSV, JSON and Parquet, then read back and union the outputs."""
    payments = read_archive_payments(spark, data_dir, trim=False)
    df = payments.select(
        "payment_id", "fecha", "importe", "nombre", "ciudad", "descripcion"
    )
    exports = export_all_formats(df, output or unique_folder_path(spark, "export"))
    return cast_decimals_to_double(union_with_label(exports, "file_format"))
