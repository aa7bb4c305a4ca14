"""Repair quarantined lines that have unambiguous formatting errors.

Repairs cover alternative delimiters, stray quotes and non-standard timestamp or amount formats.
Values are never inferred, so a line is not repaired if it is truncated, has an extra field, has a
quote that may be part of a name, is missing a value or specifies a currency.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
)

from paystrata.functions.csv_line import is_well_formed, join_line, split_line
from paystrata.functions.fields import is_valid_payment
from paystrata.plans.loading.line_checks import find_invalid_lines
from paystrata.schemas import RECORD_FIELDS
from paystrata.sinks.files import write_files
from paystrata.sources.exports import read_export_lines
from paystrata.sources.records import parse_records
from paystrata.workspace import materialize, unique_folder_path

# Regex patterns and their replacements, applied in order.
_LINE_REPAIRS = {
    # Drop a line's only quote if it opens one of the first seven fields. From the free-text note
    # onwards, it could instead open a correctly quoted value in a truncated line.
    r'\A((?:[^",]*+,){0,6})"([^"]*+)\z': "$1$2",
    r"\A([^,]*+,[^,]*+, *-?[1-9][0-9]{0,2}),([0-9]{3}(?:\.[0-9]+)? *,)": "$1$2",  # 1,200 unquoted
}
_TIME_REPAIRS = {
    r"\A\[": "",  # the opening bracket of a printed row
    r"\A20([0-9]{2})-([0-9]{2})-([0-9]{2})[ T]": "$2/$3/$1 ",  # 2009-01-23 14:02
    r"/20([0-9]{2}) ": "/$1 ",  # 1/25/2009 9:30
    r"(:[0-9]{2}):[0-5][0-9]\z": "$1",  # drop seconds; records have minute precision
}
_AMOUNT_REPAIRS = {
    r"\A\+(?!-)": "",  # +5600
    r"(?<![0-9])\.": "0.",  # .5
    r"\A(-?[1-9][0-9]{0,2})(?:,([0-9]{3}))?,([0-9]{3})(?![0-9,])": "$1$2$3",  # 1,200
}
_FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def with_repairs(lines: DataFrame, text_column: str = "line_text") -> DataFrame:
    """Add ``repaired_text``: a valid payment line, or null if there is no unambiguous repair."""
    text = col(text_column)
    candidates = [
        text,
        translate(text, ";", ","),
        _apply_replacements(text, _LINE_REPAIRS),
    ]
    well_formed_line = coalesce(
        *[when(is_well_formed(split_line(line)), line) for line in candidates]
    )
    amount = translate(trim("importe"), _FULL_WIDTH_DIGITS, "0123456789")
    repaired_fields = {
        "fecha": _apply_replacements(trim("fecha"), _TIME_REPAIRS),
        "importe": _apply_replacements(amount, _AMOUNT_REPAIRS),
    }
    repaired_text = when(
        is_valid_payment(), join_line([col(name) for name in RECORD_FIELDS])
    )
    packed = lines.select(struct("*").alias("_input"), well_formed_line.alias("_line"))
    records = parse_records(packed, "_line").withColumns(repaired_fields)
    return records.select("_input.*", repaired_text.alias("repaired_text"))


def csv_line_repairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each invalid CSV line, with a repaired version if it only has formatting errors."""
    invalid_lines = materialize(find_invalid_lines(read_export_lines(spark, data_dir)))
    output = output or unique_folder_path(spark, "repairs")
    return write_files(with_repairs(invalid_lines), output, "parquet")


def _apply_replacements(text: Column, replacements: Mapping[str, str]) -> Column:
    for pattern, replacement in replacements.items():
        text = regexp_replace(text, pattern, replacement)
    return text
