"""Parse and serialize payment records as CSV lines.

A well-formed line has no line breaks and exactly eleven fields. A field either contains no double
quotes or is fully quoted; within quotes, commas are literal and ``""`` is an escaped quote.
``from_csv`` is not used because it repairs malformed quoting instead of reporting it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    split,
    when,
)

from paystrata.schemas import RECORD_SCHEMA

_NUM_FIELDS = len(RECORD_SCHEMA)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"({_QUOTED_CONTENT})"|([^",]*+))'
_LINE = rf"\A{_FIELD}(?:,{_FIELD}){{{_NUM_FIELDS - 1}}}\z"


def split_line(line: Column) -> Column:
    """Split a line into an array of unquoted fields; validate it with ``is_well_formed``."""
    # Valid lines contain no line breaks, so a newline is safe as a temporary field delimiter.
    delimited = regexp_replace(concat(line, lit(",")), f"{_FIELD},", "$1$2\n")
    unquoted = F.slice(
        split(replace(delimited, lit('""'), lit('"')), "\n"), 1, _NUM_FIELDS
    )
    return (
        when(has_line_break(line), None)
        .when(~line.contains('"'), split(line, ","))
        .when(line.rlike(_LINE), unquoted)
    )


def has_line_break(text: Column) -> Column:
    """Return whether a string contains a newline or carriage return."""
    return text.contains("\n") | text.contains("\r")


def is_well_formed(fields: Column) -> Column:
    """Return whether the result of ``split_line`` came from a well-formed line."""
    return array_size(fields).eqNullSafe(_NUM_FIELDS)


def join_line(fields: Sequence[Column]) -> Column:
    """Join fields into a CSV line with minimal quoting; nulls become empty fields."""
    return concat_ws(
        ",", *[_quote_if_needed(coalesce(text, lit(""))) for text in fields]
    )


def _quote_if_needed(text: Column) -> Column:
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike('[",\r\n]'), quoted).otherwise(text)
