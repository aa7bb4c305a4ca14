"""Export the archive to CSV so that the batch layer can reprocess historical data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from paystrata.filesystem import assert_paths_absent
from paystrata.functions.amounts import cast_decimals_to_double, count_and_total
from paystrata.functions.csv_line import has_line_break
from paystrata.functions.times import pay_day
from paystrata.schemas import RECORD_FIELDS
from paystrata.session import run_concurrently
from paystrata.sinks.files import write_csv_with_headers, write_files
from paystrata.sources.archive import read_archive_records
from paystrata.sources.exports import read_export_lines, parse_export_records
from paystrata.sources.records import to_typed_records
from paystrata.workspace import unique_folder_path


def write_exports(records: DataFrame, data_dir: str) -> DataFrame:
    """Write raw records verbatim, including invalid ones, to ``exports`` in a new data directory.

    Records containing line breaks cannot be written as one line and are quarantined and returned.
    """
    spark = records.sparkSession
    assert_paths_absent(spark, [data_dir])
    is_multiline = has_line_break(concat_ws(",", *RECORD_FIELDS))
    exportable = records.where(~is_multiline).select(*RECORD_FIELDS)
    write_csv = partial(write_csv_with_headers, exportable, f"{data_dir}/exports")
    write_quarantine = partial(
        write_files, records.where(is_multiline), f"{data_dir}/set_aside", "parquet"
    )
    _, quarantined = run_concurrently(spark, [write_csv, write_quarantine])
    return quarantined


def archive_csv_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the archive to CSV and return daily control totals as read by the batch layer.

    Invalid and quarantined (``set_aside``) records are counted by ``verdict`` with a null date.
    """
    output = output or unique_folder_path(spark, "exports")
    quarantined = write_exports(read_archive_records(spark, data_dir), output)
    exported = to_typed_records(parse_export_records(read_export_lines(spark, output)))
    quarantine_verdicts = quarantined.select(lit("set_aside").alias("verdict"))
    all_records = exported.unionByName(quarantine_verdicts, allowMissingColumns=True)
    return cast_decimals_to_double(
        all_records.groupBy("verdict", pay_day()).agg(*count_and_total())
    )
