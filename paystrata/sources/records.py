"""Parse CSV lines into raw records, and convert raw records to typed payments.

A *raw record* has the eleven fields as strings. A *typed payment* is a valid record whose
``fecha`` is a timestamp without time zone, whose ``importe`` is an exact decimal, and whose
``latitud`` and ``longitud`` are doubles, both null unless both can be parsed. Other columns, such
as ids, pass through. All functions support both batch and streaming DataFrames.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, get, when

from paystrata.functions import fields
from paystrata.functions.csv_line import is_well_formed, split_line
from paystrata.functions.text import as_written, trimmed
from paystrata.schemas import RECORD_SCHEMA, TEXT_FIELDS

VALID = "valid"


def record_verdict() -> Column:
    """Classify a raw record as ``bad_fecha``, ``bad_importe`` or ``valid``, in that precedence."""
    return (
        when(~fields.is_parseable("fecha"), "bad_fecha")
        .when(~fields.is_parseable("importe"), "bad_importe")
        .otherwise(VALID)
    )


def parse_records(lines: DataFrame, text_column: str) -> DataFrame:
    """Parse each CSV line, adding the record schema's fields and a validation ``verdict``.

    A line that is not well-formed gets the verdict ``malformed`` and null in every field.
    """
    parts, field_columns, verdict = _split_columns(text_column)
    return (
        lines.select("*", parts)
        .withColumns(field_columns)
        .select("*", verdict)
        .drop("_parts")
    )


def to_typed_payments(records: DataFrame, *, trim: bool = True) -> DataFrame:
    """Filter to valid records and convert them to typed payments.

    With ``trim``, text fields are trimmed so that padded and unpadded values group together.
    Otherwise they are left unchanged. Empty strings become null either way.
    """
    return (
        records.where(fields.is_valid_payment())
        .withColumns(_typed_fields(trim))
        .drop("verdict")
    )


def filter_has_account(payments: DataFrame) -> DataFrame:
    """Return the typed payments with a non-null account."""
    return payments.where(col("cuentacorriente").isNotNull())


def to_typed_records(records: DataFrame, *, trim: bool = True) -> DataFrame:
    """Cast the fields of valid records, keeping invalid ones with null fields and a ``verdict``.

    Intended for jobs that need both from a single pass. Split the result with
    ``filter_accepted`` and ``filter_rejected``.
    """
    # Null out invalid records first: Spark would recompute common subexpressions in a conditional.
    return records.withColumns(_accepted_fields()).withColumns(_typed_fields(trim))


def is_accepted() -> Column:
    """Return whether a row's ``verdict`` is ``valid``."""
    return col("verdict") == VALID


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``verdict`` column."""
    return records.where(is_accepted()).drop("verdict")


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return records.where(~is_accepted())


def if_rejected(column: str) -> Column:
    """Keep ``column`` for rejected rows and null it for the rest, which no longer need it."""
    return when(~is_accepted(), col(column)).alias(column)


# Cached because every job uses these expressions and building them takes over 1,000 JVM calls.
@cache
def _split_columns(text_column: str) -> tuple[Column, dict[str, Column], Column]:
    # The generator blocks predicate pushdown, so each line is split once, not once per reference.
    parts = explode(array(split_line(col(text_column)))).alias("_parts")
    well_formed = is_well_formed(col("_parts"))
    field_columns = {
        name: when(well_formed, get("_parts", index))
        for index, name in enumerate(RECORD_SCHEMA.names)
    }
    verdict = (
        when(well_formed, record_verdict()).otherwise("malformed").alias("verdict")
    )
    return parts, field_columns, verdict


@cache
def _accepted_fields() -> dict[str, Column]:
    return {name: when(is_accepted(), col(name)) for name in RECORD_SCHEMA.names}


@cache
def _typed_fields(trim: bool) -> dict[str, Column]:
    clean_text = trimmed if trim else as_written
    has_coordinates = fields.has_coordinates()
    return {
        "fecha": fields.parse_timestamp(col("fecha")),
        "importe": fields.parse_amount(col("importe")),
        "latitud": when(has_coordinates, col("latitud").try_cast("double")),
        "longitud": when(has_coordinates, col("longitud").try_cast("double")),
        **{name: clean_text(name) for name in TEXT_FIELDS},
    }
