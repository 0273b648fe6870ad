"""Loan segmentation by size, lifetime and payment behaviour."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, log

from loanlake.layout import LOAN_ID
from loanlake.models.training import clip
from loanlake.workspace import cached

FEATURE_COLUMNS = ["log_upb", "duration", "delinquent_share", "worst"]

_LOANS_PER_TASK = 200_000


def loan_measures(loans: DataFrame) -> DataFrame:
    """Compute the four clustering features for each loan with a positive initial balance."""
    return loans.filter(col("first_upb") > 0).select(
        LOAN_ID,
        log("first_upb").alias("log_upb"),
        "duration",
        (col("n_delinquent") / col("n_months")).alias("delinquent_share"),
        clip("worst_status", 0, 12).cast("int").alias("worst"),
    )


def fit_segments(
    features: DataFrame, location: str, n_segments: int = 6, seed: int = 0
) -> None:
    """Standardise the features, fit k-means, and save the scaler and centroids.

    Spark samples the initial centroids per partition. Loans are therefore partitioned and sorted
    by loan id alone, so that the segments are reproducible on any Spark cluster.
    """
    any_feature_varies = greatest(
        *(F.min(name) < F.max(name) for name in FEATURE_COLUMNS)
    )
    n_loans, has_distinct_points = features.agg(count("*"), any_feature_varies).first()
    if not n_loans:
        raise ValueError("There are no loans to segment")
    # KMeans fails when all points are identical, whereas BisectingKMeans returns a single cluster.
    estimator = (
        KMeans(maxIter=50, tol=0.01) if has_distinct_points else BisectingKMeans()
    )
    stages = [
        VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        estimator.setParams(k=n_segments, seed=seed, predictionCol="segment"),
    ]
    partitioned = features.repartition(math.ceil(n_loans / _LOANS_PER_TASK), LOAN_ID)
    with cached(partitioned.sortWithinPartitions(LOAN_ID)) as training_data:
        Pipeline(stages=stages).fit(training_data).save(location)


def assign_segments(features: DataFrame, location: str) -> DataFrame:
    """Add each loan's ``segment`` as predicted by the saved model."""
    return (
        PipelineModel.load(location)
        .transform(features)
        .select(*features.columns, "segment")
    )
