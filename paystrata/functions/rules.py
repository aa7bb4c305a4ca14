"""Business rules for typed payments, shared by the batch and speed layers."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from paystrata.functions.times import HOUR, interval_literal, time_literal

# Default thresholds, labels and rates for the seven metrics.
LARGE_AMOUNT = 5000
LEISURE_DESCRIPTIONS = ("Cinema", "Restaurant", "Sports")
LEISURE_CATEGORY = "Ocio"
NOT_AVAILABLE = "N/A"
RENT_DESCRIPTION = "leasing"
CUTOFF = datetime(2009, 1, 20)
COMMISSION_RATE = Decimal("0.02")

# Month-end period for January 2009 (start inclusive, end exclusive).
CLOSING_START = datetime(2009, 1, 21)
CLOSING_END = datetime(2009, 2, 1)

LATE_AFTER_SECONDS = HOUR


def is_large(threshold: Decimal | int = LARGE_AMOUNT) -> Column:
    """Return whether the amount is strictly above the threshold."""
    return col("importe") > threshold


def is_leisure(descriptions: Sequence[str] = LEISURE_DESCRIPTIONS) -> Column:
    """Return whether the description exactly matches a leisure description; never null."""
    return col("descripcion").isNotNull() & col("descripcion").isin(*descriptions)


def category(descriptions: Sequence[str] = LEISURE_DESCRIPTIONS) -> Column:
    """Build the ``categoria`` column: ``Ocio`` for leisure payments, otherwise ``N/A``."""
    leisure_case = when(is_leisure(descriptions), LEISURE_CATEGORY)
    return leisure_case.otherwise(NOT_AVAILABLE).alias("categoria")


def is_rent(description: str = RENT_DESCRIPTION) -> Column:
    """Return whether the description exactly matches the rent description; never null."""
    return col("descripcion").eqNullSafe(description)


def is_after(cutoff: datetime = CUTOFF) -> Column:
    """Return whether the payment was made strictly after the cutoff."""
    return col("fecha") > time_literal(cutoff)


def is_within(start: datetime, end: datetime) -> Column:
    """Return whether the payment was made at or after ``start`` and before ``end``."""
    return (col("fecha") >= time_literal(start)) & (col("fecha") < time_literal(end))


def is_late(max_delay_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Return whether a streamed payment's delay from event time to arrival exceeds the maximum."""
    return col("received_at") - col("fecha") > interval_literal(max_delay_seconds)


def has_gps_fix() -> Column:
    """Return whether the payment has a GPS fix; terminals without one report (0, 0)."""
    return coalesce((col("latitud") != 0) | (col("longitud") != 0), lit(False))


def commission(total: Column, rate: Decimal = COMMISSION_RATE) -> Column:
    """Compute the card company's exact, unrounded commission on a total amount."""
    return total * lit(rate)
