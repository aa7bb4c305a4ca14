"""Track which export files have been ingested into a table."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from paystrata.operators.lookup import Lookup
from paystrata.sinks.folders import FolderSeries
from paystrata.sinks.tables import empty_dataframe
from paystrata.sources import exports
from paystrata.workspace import materialize

REJECT_SCHEMA = "line_id bigint, file_name string, verdict string, line_text string"

_LEDGER_SCHEMA = "file_name string, last_line_id bigint"


class FileLedger:
    """Track loaded files so that a table ingests each one exactly once.

    Each batch stores its file manifest in its own directory, hidden from table readers. Data and
    manifest are committed atomically, so an interrupted load never loses or duplicates rows.
    """

    def __init__(self, spark: SparkSession, batches: FolderSeries):
        self._spark = spark
        self._loads = batches

    def loaded_files(self) -> DataFrame:
        """Return the ``file_name`` of every file loaded so far."""
        return self._entries().select("file_name")

    def lines_on_offer(
        self, data_dir: str, files_at_once: int = 10_000
    ) -> Iterator[DataFrame]:
        """Yield the export lines in ``data_dir`` in batches to pass to ``load`` sequentially.

        For CSV input, only new files are read, and line IDs continue from the last loaded line.
        File names are collected to the driver one batch at a time.
        """
        location = exports.export_location(self._spark, data_dir)
        if exports.is_line_table(location):
            yield exports.read_lines(self._spark, location)
            return
        new_files = materialize(
            self._unknown(exports.list_csv_files(self._spark, location))
        )
        pending_files = new_files
        while files := pending_files.orderBy("file_name").take(files_at_once):
            (first_id,) = (
                self._entries().agg(zeroifnull(F.max("last_line_id") + 1)).first()
            )
            yield exports.read_csv_lines(
                self._spark, [file.pattern for file in files], first_id
            )
            pending_files = new_files.where(col("file_name") > files[-1].file_name)

    def side_table(self, name: str, schema: str) -> DataFrame:
        """Read the rows stored in the hidden subdirectory ``name`` of every batch."""
        if not self._loads.has(0):
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(
            f"{self._loads.pattern}/{name}/*.parquet"
        )

    def load(
        self, lines: DataFrame, write_batch: Callable[[DataFrame, str], None]
    ) -> bool:
        """Call ``write_batch`` with the lines from new files and the batch directory.

        Return False if there are no new files. Files are tracked by name, so all lines of a file
        must be passed in the same call.
        """
        incoming_files = lines.groupBy("file_name").agg(
            F.max("line_id").alias("last_line_id")
        )
        new_files = Lookup(self._unknown(incoming_files), ["file_name"])
        if new_files.table.isEmpty():
            return False

        batch_id = self._loads.next_number()
        new_lines = (
            new_files.attach(lines, spread_by="line_id", how="left_semi")
            if batch_id
            else lines
        )

        def write_with_manifest(batch_dir: str) -> None:
            write_batch(new_lines, batch_dir)
            new_files.table.write.parquet(f"{batch_dir}/_files")

        return self._loads.publish(batch_id, write_with_manifest)

    def _entries(self) -> DataFrame:
        return self.side_table("_files", _LEDGER_SCHEMA)

    def _unknown(self, files: DataFrame) -> DataFrame:
        return files.join(self.loaded_files(), "file_name", "left_anti")
