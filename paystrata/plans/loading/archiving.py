"""Load CSV exports into a data directory usable by any job that reads the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from paystrata.filesystem import exists
from paystrata.functions.fields import is_valid_payment
from paystrata.functions.text import as_written
from paystrata.operators.territories import with_box_country
from paystrata.plans.core.entities import print_previews
from paystrata.plans.loading.ledger import REJECT_SCHEMA, FileLedger
from paystrata.schemas import LOCATION_SCHEMA, RECORD_FIELDS, TABLE_SCHEMAS
from paystrata.sinks.tables import AppendTable, conform_to_schema
from paystrata.sources.exports import parse_export_records
from paystrata.sources.records import to_typed_payments
from paystrata.sources.tables import read_table, table_path
from paystrata.workspace import unique_folder_path


class Archive:
    """A data directory loaded incrementally from CSV exports.

    ``card_payments`` holds every well-formed line, including invalid payments, keyed by ``line_id``.
    The directory also contains ``country_boxes`` and the ``locations`` of the valid payments.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        def open_table(name: str, schema: str) -> AppendTable:
            return AppendTable(spark, table_path(data_dir, name), schema)

        self.records = open_table("card_payments", TABLE_SCHEMAS["card_payments"])
        self.locations = open_table("locations", LOCATION_SCHEMA)
        self._territories = open_table("country_boxes", TABLE_SCHEMAS["country_boxes"])
        self.ledger = FileLedger(spark, self.records.batches)

    def load(self, lines: DataFrame) -> bool:
        """Ingest new files. Return False without changes if there are none."""
        return self.ledger.load(lines, self._write)

    def locate(self, country_boxes: DataFrame) -> None:
        """Write locations, enriched with their country, for batches that have none yet."""
        if not exists(self._territories.spark, self._territories.root):
            self._territories.append(country_boxes, 0)
        for batch_id in range(
            self.locations.batches.next_number(), self.records.batches.next_number()
        ):
            payments = _payments(self.records.batch(batch_id))
            self.locations.append(with_box_country(payments, country_boxes), batch_id)

    def malformed_lines(self) -> DataFrame:
        """Return the lines rejected because they could not be parsed as records."""
        return self.ledger.side_table("_rejects", REJECT_SCHEMA)

    @staticmethod
    def _write(lines: DataFrame, batch_dir: str) -> None:
        records = parse_export_records(lines)
        is_malformed = col("verdict") == "malformed"
        fields = [as_written(name).alias(name) for name in RECORD_FIELDS]
        payment_id = col("line_id").alias("payment_id")
        records.where(~is_malformed).select(payment_id, *fields).write.parquet(
            batch_dir
        )
        conform_to_schema(records.where(is_malformed), REJECT_SCHEMA).write.parquet(
            f"{batch_dir}/_rejects"
        )


def csv_archive_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the CSV exports into an archive, store each location's country, and print previews."""
    archive = Archive(spark, output or unique_folder_path(spark, "archive"))
    for lines in archive.ledger.lines_on_offer(data_dir):
        archive.load(lines)
    archive.locate(read_table(spark, data_dir, "country_boxes"))

    records = archive.records.read()
    locations = archive.locations.read()
    print_previews(_payments(records), locations)
    # Locations have one row per payment, so avoid a broadcast join however well they compress.
    countries = locations.select(col("id").alias("payment_id"), "pais").hint("merge")
    return records.withColumn("is_valid", is_valid_payment()).join(
        countries, "payment_id", "left"
    )


def _payments(records: DataFrame) -> DataFrame:
    return to_typed_payments(records, trim=False).withColumnRenamed("payment_id", "id")
