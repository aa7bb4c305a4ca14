"""The seven payment metrics, shared by the batch layer and the speed layer.

Each takes typed payments as a batch or streaming DataFrame. Filters keep every column.
Aggregations accept extra grouping columns in ``within``, such as a time window.
"""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from paystrata.functions import rules

Grouping = Sequence[Column | str]


def city_counts(payments: DataFrame, within: Grouping = ()) -> DataFrame:
    """Metric 1: count payments per city as ``n``."""
    return payments.groupBy(*within, "ciudad").agg(count("*").alias("n"))


def large_payments(
    payments: DataFrame, threshold: Decimal | int = rules.LARGE_AMOUNT
) -> DataFrame:
    """Metric 2: return payments strictly above a threshold."""
    return payments.where(rules.is_large(threshold))


def client_city_counts(payments: DataFrame, within: Grouping = ()) -> DataFrame:
    """Metric 3: count payments per client name and city as ``n``.

    Clients with the same name share a row; pass ``within=["cuentacorriente"]`` to separate them.
    """
    return city_counts(payments, [*within, "nombre"])


def leisure_payments(
    payments: DataFrame, descriptions: Sequence[str] = rules.LEISURE_DESCRIPTIONS
) -> DataFrame:
    """Metric 4: return payments in the leisure category, adding ``categoria``."""
    categorized = payments.withColumn("categoria", rules.category(descriptions))
    return categorized.where(rules.is_leisure(descriptions))


def payments_since(payments: DataFrame, cutoff: datetime = rules.CUTOFF) -> DataFrame:
    """Metric 5: return payments made strictly after a cutoff."""
    return payments.where(rules.is_after(cutoff))


def payments_between(payments: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Metric 5, bounded: return payments from ``start`` (inclusive) to ``end`` (exclusive)."""
    return payments.where(rules.is_within(start, end))


def card_commissions(
    payments: DataFrame, within: Grouping = (), rate: Decimal = rules.COMMISSION_RATE
) -> DataFrame:
    """Metric 6: compute each card company's exact ``commission``, net of refunds."""
    commission = rules.commission(F.sum("importe"), rate).alias("commission")
    return payments.groupBy(*within, "tarjeta").agg(commission)


def rent_payments(
    payments: DataFrame, description: str = rules.RENT_DESCRIPTION
) -> DataFrame:
    """Metric 7: return rent payments, without deduplicating by client."""
    return payments.where(rules.is_rent(description))
