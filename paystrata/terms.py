"""Configurable business rules shared by the batch and speed layers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from paystrata.functions import rules
from paystrata.operators import metrics
from paystrata.session import get_setting

# Commissions are stored with six decimal places, which is exact for rates with up to four.
_RATE_PRECISION = Decimal("0.0001")


@dataclass(frozen=True)
class Terms:
    """Criteria for large, leisure, recent and rent payments, plus the card commission rate."""

    large_amount: Decimal | int = rules.LARGE_AMOUNT
    leisure_descriptions: tuple[str, ...] = rules.LEISURE_DESCRIPTIONS
    cutoff: datetime = rules.CUTOFF
    commission_rate: Decimal = rules.COMMISSION_RATE
    rent_description: str = rules.RENT_DESCRIPTION

    def __post_init__(self) -> None:
        if self.commission_rate % _RATE_PRECISION:
            raise ValueError(
                f"the commission rate must be a multiple of {_RATE_PRECISION}"
            )
        if self.cutoff.tzinfo is not None:
            raise ValueError(
                "the cutoff must be a UTC time without a zone, like the payments'"
            )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Terms:
        """Load the business rules from the Spark session configuration."""
        return cls(
            large_amount=Decimal(get_setting(spark, "largeAmount")),
            leisure_descriptions=tuple(
                get_setting(spark, "leisureDescriptions").split(",")
            ),
            cutoff=datetime.fromisoformat(get_setting(spark, "cutoff")),
            commission_rate=Decimal(get_setting(spark, "commissionRate")),
            rent_description=get_setting(spark, "rentDescription"),
        )

    def applied_to(self, metric: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        """Bind these rules to one of the seven metric functions, overriding its defaults."""
        kwargs_by_metric = {
            metrics.large_payments: {"threshold": self.large_amount},
            metrics.leisure_payments: {"descriptions": self.leisure_descriptions},
            metrics.payments_since: {"cutoff": self.cutoff},
            metrics.card_commissions: {"rate": self.commission_rate},
            metrics.rent_payments: {"description": self.rent_description},
        }
        return partial(metric, **kwargs_by_metric.get(metric, {}))


DEFAULT_BUSINESS_RULES = Terms()
