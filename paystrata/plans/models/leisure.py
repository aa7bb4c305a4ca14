"""Classify leisure payments without using their description.

A logistic regression is trained on four bucketized features: hour, weekend flag, amount and the
account's historical share of leisure payments. Training payments are counted per bucket
combination in a single pass, so the regression iterates over a small set of weighted rows rather
than individual payments.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    hour,
    lit,
    log1p,
    weekday,
    when,
    zeroifnull,
)

from paystrata.functions import rules
from paystrata.functions.times import time_literal
from paystrata.operators.lookup import Lookup
from paystrata.sources.archive import read_archive_payments
from paystrata.workspace import materialize

_INPUT_COLUMNS = ("payment_id", "cuentacorriente", "fecha", "importe", "descripcion")
_BUCKET_COLUMNS = ["hour_band", "day_band", "amount_band", "habit_band"]
_N_LEISURE_SHARE_BUCKETS = 12
# Pseudo-count used to smooth each account's leisure share toward the overall share.
_PRIOR_PAYMENTS = 6


@dataclass(frozen=True)
class LeisureModel:
    """Trained classifier. Falls back to the overall share unless trained on both classes."""

    overall_share: float
    habits: Lookup
    regression: PipelineModel | None

    @classmethod
    def train(cls, labelled_payments: DataFrame) -> LeisureModel:
        """Fit the model on payments that have a description."""
        examples = labelled_payments.withColumn("label", rules.is_leisure().cast("int"))
        account_counts = examples.groupBy("cuentacorriente").agg(
            count("*").alias("n_seen"), F.sum("label").alias("n_leisure")
        )
        account_lookup = Lookup(account_counts, ["cuentacorriente"])
        n_examples, n_leisure = account_lookup.table.agg(
            F.sum("n_seen"), F.sum("n_leisure")
        ).first()
        overall_share = n_leisure / n_examples if n_examples else 0.0
        if overall_share in (0.0, 1.0):
            return cls(overall_share, account_lookup, None)

        # Exclude each example from its own account's counts to avoid target leakage.
        leave_one_out = {
            "n_seen": col("n_seen") - 1,
            "n_leisure": col("n_leisure") - col("label"),
        }
        weighted_examples = (
            account_lookup.attach(examples, spread_by="payment_id")
            .withColumns(leave_one_out)
            .withColumns(_bucketize_features(overall_share))
            .groupBy(*_BUCKET_COLUMNS, "label")
            .agg(count("*").alias("weight"))
        )
        return cls(
            overall_share,
            account_lookup,
            _build_regression_pipeline(penalty=0.5 / n_examples).fit(
                materialize(weighted_examples)
            ),
        )

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``p_leisure``, the probability that the payment was for leisure."""
        if self.regression is None:
            return payments.withColumn("p_leisure", lit(self.overall_share))
        enriched = self.habits.attach(payments, spread_by="payment_id")
        scored = self.regression.transform(
            enriched.withColumns(_bucketize_features(self.overall_share))
        )
        probability = vector_to_array("probability")[1].alias("p_leisure")
        return scored.select(*payments.columns, probability)


def predict_categories(payments: DataFrame, train_before: datetime) -> DataFrame:
    """Train on labelled payments before ``train_before`` and categorize all other payments.

    ``row_kind`` is ``test`` for payments with a description to check against, else ``unlabelled``.
    """
    payments = materialize(payments.select(*_INPUT_COLUMNS))
    is_labelled = col("descripcion").isNotNull()
    is_training = is_labelled & (col("fecha") < time_literal(train_before))
    model = LeisureModel.train(payments.where(is_training))
    row_kind = when(is_labelled, "test").otherwise("unlabelled")
    to_score = (
        payments.where(~is_training)
        .withColumn("row_kind", row_kind)
        .drop("descripcion")
    )
    leisure_prediction = when(col("p_leisure") >= 0.5, rules.LEISURE_CATEGORY)
    category = leisure_prediction.otherwise(rules.NOT_AVAILABLE).alias("categoria")
    return model.score(to_score).select("payment_id", "row_kind", "p_leisure", category)


def leisure_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a leisure classifier to categorize payments that have no description."""
    return predict_categories(
        read_archive_payments(spark, data_dir), rules.CLOSING_START
    )


def _bucketize_features(overall_share: float) -> dict[str, Column]:
    n_seen = zeroifnull("n_seen")
    n_leisure = zeroifnull("n_leisure")
    smoothed_share = (n_leisure + _PRIOR_PAYMENTS * overall_share) / (
        n_seen + _PRIOR_PAYMENTS
    )
    return {
        "hour_band": hour("fecha"),
        "day_band": (weekday(col("fecha").cast("date")) >= 5).cast("int"),
        "amount_band": floor(2 * log1p(F.abs("importe"))),
        "habit_band": floor(smoothed_share * _N_LEISURE_SHARE_BUCKETS),
    }


def _build_regression_pipeline(penalty: float) -> Pipeline:
    encoded_columns = [f"{column}_flags" for column in _BUCKET_COLUMNS]
    return Pipeline(
        stages=[
            OneHotEncoder(
                inputCols=_BUCKET_COLUMNS,
                outputCols=encoded_columns,
                handleInvalid="keep",
                dropLast=False,
            ),
            VectorAssembler(inputCols=encoded_columns, outputCol="features"),
            LogisticRegression(
                weightCol="weight", regParam=penalty, standardization=False, tol=1e-4
            ),
        ]
    )
