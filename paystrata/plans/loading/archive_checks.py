"""Data quality checks for the archive: invalid fields, duplicate records and misspelled cities."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, lower, struct, when

from paystrata.functions import fields
from paystrata.functions.amounts import cast_decimals_to_double
from paystrata.functions.text import trimmed
from paystrata.operators.metrics import city_counts
from paystrata.operators.spelling import best_within_one_edit
from paystrata.schemas import RECORD_FIELDS
from paystrata.sinks.files import write_files
from paystrata.sources.archive import read_archive_payments, read_archive_records
from paystrata.sources.records import to_typed_payments
from paystrata.workspace import materialize, unique_folder_path


def profile_fields(records: DataFrame) -> DataFrame:
    """Return each field's missing, padded, unparseable and distinct counts and maximum length."""
    field = col("field_name")
    raw = col("raw")
    value = col("value")
    value_counts = (
        records.unpivot([], list(RECORD_FIELDS), "field_name", "raw")
        .groupBy(field, trimmed(raw).alias("value"))
        .agg(
            count("*").alias("n"),
            count_if(raw.startswith(" ") | raw.endswith(" ")).alias("padded"),
            F.max(length(raw)).cast("bigint").alias("length"),
        )
    )
    # Parse once per distinct value rather than once per row.
    is_unparseable = reduce(
        or_,
        [
            (field == name) & ~fields.is_parseable(name, value)
            for name in fields.VALIDATED_FIELDS
        ],
    )
    is_present = value.isNotNull()
    profile = value_counts.groupBy(field).agg(
        F.sum(when(~is_present, col("n"))).alias("n_missing"),
        F.sum(when(is_present, col("padded"))).alias("n_padded"),
        F.sum(when(is_present & is_unparseable, col("n"))).alias("n_unreadable"),
        count(value).alias("n_distinct"),
        F.max(when(is_present, col("length"))).alias("max_length"),
    )
    all_fields = records.sparkSession.tvf.explode(lit(list(RECORD_FIELDS))).toDF(
        "field_name"
    )
    return all_fields.join(profile, "field_name", "left").fillna(0)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate valid records on all eleven fields, returning one raw record per group.

    Timestamp and amount are compared by value and returned in canonical format; other fields are
    compared and returned trimmed. ``payment_id`` is the group's lowest ID and ``n_copies`` its size.
    """
    normalized_fields = {name: trimmed(name) for name in RECORD_FIELDS} | {
        "fecha": fields.parse_timestamp(col("fecha")),
        "importe": fields.parse_amount(col("importe")),
    }
    return (
        records.where(fields.is_valid_payment())
        .withColumns(normalized_fields)
        .groupBy(*RECORD_FIELDS)
        .agg(F.min("payment_id").alias("payment_id"), count("*").alias("n_copies"))
        .withColumn("fecha", fields.format_timestamp(col("fecha")))
        .withColumn("importe", col("importe").cast("string"))
        .select("payment_id", *RECORD_FIELDS, "n_copies")
    )


def suggest_city_spellings(payments: DataFrame) -> DataFrame:
    """Map each city name to the most frequent spelling within edit distance 1, ignoring case."""
    counts = city_counts(payments.where(col("ciudad").isNotNull()))
    spellings = materialize(counts.withColumn("text", lower("ciudad")))
    frequency_sort_key = struct((-col("n")).alias("minus_n"), "ciudad").alias("choice")
    best_matches = best_within_one_edit(
        spellings, spellings.select("text", frequency_sort_key)
    )
    return spellings.join(best_matches, "text").select(
        "ciudad",
        "n",
        col("choice.ciudad").alias("suggested"),
        (-col("choice.minus_n")).alias("n_suggested"),
    )


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw archive fields to assess which are reliable enough for metrics."""
    return profile_fields(read_archive_records(spark, data_dir))


def drop_repeated_payments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the archive's valid payments."""
    output = output or unique_folder_path(spark, "first-copies")
    deduplicated = write_files(
        deduplicate_records(read_archive_records(spark, data_dir)), output, "parquet"
    )
    columns = ("payment_id", "fecha", "importe", "cuentacorriente", "n_copies")
    return cast_decimals_to_double(to_typed_payments(deduplicated).select(*columns))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical spelling for each city, since case and typos split its counts."""
    return suggest_city_spellings(read_archive_payments(spark, data_dir))
