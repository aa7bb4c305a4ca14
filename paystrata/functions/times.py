"""Arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` use the session time zone and are affected
by daylight saving time transitions. These functions give the same result in every time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_micros,
)

MINUTE = 60
HOUR = 60 * MINUTE

_EPOCH = datetime(1970, 1, 1)


def time_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(seconds: int) -> Column:
    """Return an interval literal to add to timestamps or compare with their differences."""
    return expr(f"INTERVAL '{seconds:d}' SECOND")


def instant_to_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return time_literal(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(
        instant
    )


def ntz_to_instant(ts: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to an instant, as watermarks require."""
    return timestamp_seconds(seconds_between(time_literal(_EPOCH), ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def period_number(ts: Column, seconds: int) -> Column:
    """Count the whole periods of the given length from the Unix epoch to a later timestamp."""
    return floor((ts - time_literal(_EPOCH)).cast("bigint") / seconds)


def period_start(ts: Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``, which must divide a day evenly."""
    midnight = ts.cast("date").cast("timestamp_ntz")
    return midnight + interval_literal(seconds) * floor(
        (ts - midnight).cast("bigint") / seconds
    )


def pay_day() -> Column:
    """Return the date of a typed payment."""
    return col("fecha").cast("date").alias("pay_day")


def payment_month() -> Column:
    """Return the first day of a typed payment's month."""
    return trunc(col("fecha").cast("date"), "month").alias("pay_month")
