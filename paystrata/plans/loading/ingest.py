"""Tables loaded incrementally from CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from paystrata.functions.amounts import (
    TOTAL_TYPE,
    cast_decimals_to_double,
    count_and_total,
    sum_columns,
)
from paystrata.functions.times import pay_day
from paystrata.plans.loading.ledger import REJECT_SCHEMA, FileLedger
from paystrata.sinks.tables import AppendTable, SnapshotTable, conform_to_schema
from paystrata.sources.exports import parse_export_records
from paystrata.sources.records import filter_rejected, to_typed_payments
from paystrata.workspace import unique_folder_path

_PAYMENT_SCHEMA = (
    "line_id bigint, file_name string, pay_day date, fecha timestamp_ntz, importe decimal(11,2),"
    " tarjeta string, nombre string, ciudad string, cuentacorriente string, latitud double,"
    " longitud double, descripcion string"
)
_TOTALS_SCHEMA = (
    f"pay_day date, ciudad string, n bigint, total {TOTAL_TYPE}, n_files bigint"
)


class PaymentTable:
    """Typed payments from all loaded files, partitioned by day, with rejects stored separately."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = AppendTable(spark, root, _PAYMENT_SCHEMA)
        self.ledger = FileLedger(spark, self._table.batches)

    def load(self, lines: DataFrame) -> bool:
        """Ingest new files. Return False without changes if there are none."""
        return self.ledger.load(lines, self._write)

    def read(self) -> DataFrame:
        """Return the stored payments."""
        return self._table.read()

    def rejects(self) -> DataFrame:
        """Return the rejected lines, with the reason in ``verdict``."""
        return self.ledger.side_table("_rejects", REJECT_SCHEMA)

    @staticmethod
    def _write(lines: DataFrame, batch_dir: str) -> None:
        records = parse_export_records(lines)
        payments = conform_to_schema(
            to_typed_payments(records).select("*", pay_day()), _PAYMENT_SCHEMA
        )
        # Rebalance to avoid small files while still splitting skewed days across tasks.
        payments.hint("rebalance", "pay_day").write.partitionBy("pay_day").parquet(
            batch_dir
        )
        conform_to_schema(filter_rejected(records), REJECT_SCHEMA).write.parquet(
            f"{batch_dir}/_rejects"
        )


class DailyTotals:
    """Payment count, total amount and source file count per day and city, over all loaded files."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = SnapshotTable(spark, root, _TOTALS_SCHEMA)
        self.ledger = FileLedger(spark, self._table.batches)

    def load(self, lines: DataFrame) -> bool:
        """Merge new files into the totals. Return False without changes if there are none."""
        return self.ledger.load(lines, self._write)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read()

    def _write(self, lines: DataFrame, batch_dir: str) -> None:
        # Each file belongs to exactly one batch, so distinct file counts are additive.
        file_totals = (
            to_typed_payments(parse_export_records(lines))
            .groupBy(pay_day(), "ciudad", "file_name")
            .agg(*count_and_total(), lit(1).alias("n_files"))
        )
        merged = (
            conform_to_schema(file_totals, _TOTALS_SCHEMA)
            .unionByName(self.read())
            .groupBy("pay_day", "ciudad")
            .agg(*sum_columns("n", "total", "n_files"))
        )
        conform_to_schema(merged, _TOTALS_SCHEMA).write.parquet(batch_dir)


def csv_typed_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV exports into a typed payment table partitioned by day, skipping loaded files."""
    table = PaymentTable(spark, output or unique_folder_path(spark, "payments"))
    for lines in table.ledger.lines_on_offer(data_dir):
        table.load(lines)
    return cast_decimals_to_double(table.read())


def incremental_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the daily totals per city from the CSV exports, loading each file exactly once.

    A backlog is loaded in two batches so that a failure loses only half the work: about half of
    the files first, then any not yet recorded in the ledger.
    """
    totals = DailyTotals(spark, output or unique_folder_path(spark, "daily-totals"))
    for lines in totals.ledger.lines_on_offer(data_dir):
        totals.load(lines.where(xxhash64("file_name") < 0))
        totals.load(lines)
    return cast_decimals_to_double(totals.read())
