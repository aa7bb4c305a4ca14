"""Validate and parse raw string fields.

Validation uses only regular expressions, even for calendar dates and coordinate ranges. A job
therefore parses only the fields it needs, and malformed input cannot make it fail.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    try_make_timestamp_ntz,
)

AMOUNT_TYPE = "decimal(11,2)"

_DATE = "|".join(
    [
        "(?:1[0-2]|0?[1-9])/(?:1[0-9]|2[0-8]|0?[1-9])/[0-9]{2}",  # days 1 to 28 of any month
        "(?:1[0-2]|0?[13-9])/(?:29|30)/[0-9]{2}",  # days 29 and 30, except in February
        "(?:1[02]|0?[13578])/31/[0-9]{2}",  # last day of 31-day months
        "0?2/29/(?:[02468][048]|[13579][26])",  # leap days of 2000 to 2099
    ]
)
_FIELD_PATTERNS = {
    "fecha": f"(?:{_DATE}) (?:[01]?[0-9]|2[0-3]):[0-5][0-9]",
    "importe": r"-?[0-9]{1,9}(?:\.[0-9]{1,2})?",
    "latitud": r"-?0*(?:[0-8]?[0-9](?:\.[0-9]+)?|90(?:\.0+)?)",
    "longitud": r"-?0*(?:(?:1[0-7]|[0-9])?[0-9](?:\.[0-9]+)?|180(?:\.0+)?)",
}
VALIDATED_FIELDS = tuple(_FIELD_PATTERNS)


def is_parseable(field: str, text: Column | None = None) -> Column:
    """Return whether ``text`` (default: the column named ``field``) matches the field's format.

    Leading and trailing spaces are allowed. Null is not parseable.
    """
    text = col(field) if text is None else text
    return text.isNotNull() & text.rlike(rf"\A *{_FIELD_PATTERNS[field]} *\z")


def is_valid_payment() -> Column:
    """Return whether a raw record has a parseable timestamp and amount."""
    return is_parseable("fecha") & is_parseable("importe")


def has_coordinates() -> Column:
    """Return whether a raw record has a parseable latitude and longitude."""
    return is_parseable("latitud") & is_parseable("longitud")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``month/day/year hour:minute`` string as ``timestamp_ntz``; years are 20yy."""
    text = trim(text)
    date_part = substring_index(text, " ", 1)
    time_part = substring_index(text, " ", -1)
    month = substring_index(date_part, "/", 1).try_cast("int")
    day = substring_index(substring_index(date_part, "/", 2), "/", -1).try_cast("int")
    year = substring_index(date_part, "/", -1).try_cast("smallint") + 2000
    hour = substring_index(time_part, ":", 1).try_cast("int")
    minute = substring_index(time_part, ":", -1).try_cast("int")
    return try_make_timestamp_ntz(year, month, day, hour, minute, lit(0))


def format_timestamp(ts: Column) -> Column:
    """Format a ``timestamp_ntz`` in the canonical record format, ``MM/dd/yy HH:mm``."""
    # date_format would use the session time zone and shift timestamps that fall in a DST gap.
    return regexp_replace(
        ts.cast("string"), r"\A..(..)-(..)-(..) (..:..).*", "$2/$3/$1 $4"
    )


def parse_amount(text: Column) -> Column:
    """Parse a valid amount string as an exact decimal."""
    return text.try_cast(AMOUNT_TYPE)


def hundredths_floor(text: Column) -> Column:
    """Return ``floor(coordinate * 100)`` for a valid coordinate string.

    Uses the decimal digits to avoid floating-point error: as a double, 0.29 is just below 0.29.
    """
    text = trim(text)
    truncated = regexp_extract(text, r"-?[0-9]+(?:\.[0-9]{1,2})?", 0).try_cast(
        "decimal(5,2)"
    )
    has_negative_remainder = text.rlike(r"\A-[0-9]+\.[0-9]{2}0*[1-9]")
    return (truncated * 100).cast("int") - has_negative_remainder.cast("int")
