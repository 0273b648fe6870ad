"""Named queries that train a model on a capture, save it, and score with the saved model.

``location`` is a new directory for the model and defaults to a scratch location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loanlake.analytics.lifetimes import loan_lifetimes
from loanlake.capture import Capture
from loanlake.models import risk, segments
from loanlake.operators.histories import LOAN_MONTH_KEYS
from loanlake.workspace import materialize, new_scratch_location


def delinquency_risk_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Predict the 12-month probability of serious delinquency for each eligible loan month.

    Loan months at most two payments past due are eligible. ``label`` is the observed outcome, if
    known, and ``is_test`` flags the held-out loans.
    """
    capture = Capture(spark, data_dir)
    location = location or new_scratch_location(spark, "delinquency")
    examples = risk.delinquency_examples(capture.loan_months(), capture.terms())
    scored = risk.DELINQUENCY_MODEL.fit_and_score(examples, location)
    return scored.select(
        *LOAN_MONTH_KEYS, "is_test", "label", col("estimate").alias("probability")
    )


def prepayment_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Predict the next-month prepayment probability for each active loan month."""
    capture = Capture(spark, data_dir)
    location = location or new_scratch_location(spark, "prepayment")
    examples = risk.prepayment_examples(capture.loan_months())
    scored = risk.PREPAYMENT_MODEL.fit_and_score(examples, location)
    return scored.select(
        *LOAN_MONTH_KEYS, "is_test", "label", col("estimate").alias("probability")
    )


def loss_severity_model(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Predict the loss on each default as a fraction of the defaulted balance.

    Settlement takes months, but the prediction is available at the time of default.
    """
    capture = Capture(spark, data_dir)
    location = location or new_scratch_location(spark, "severity")
    examples = risk.severity_examples(capture.loan_months())
    return risk.SEVERITY_MODEL.fit_and_score(examples, location).select(
        *LOAN_MONTH_KEYS,
        "is_test",
        col("label").alias("severity"),
        col("estimate").alias("predicted"),
    )


def loan_segments(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Cluster loans into six segments by initial balance, lifetime and payment history."""
    capture = Capture(spark, data_dir)
    location = location or new_scratch_location(spark, "segments")
    features = segments.loan_measures(loan_lifetimes(capture.loan_months()))
    features = materialize(features, "loan_measures")
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    segments.fit_segments(features, location)
    return segments.assign_segments(features, location)
