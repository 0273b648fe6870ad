"""Training, persistence, scoring and evaluation of supervised models.

The train/test split is by loan, never by month. Test loans do not influence the model: they are
excluded from both the training labels and the market-wide features. A model directory contains
``scorecard.json`` with the weight of each named feature, and ``quality.json`` with test metrics.
"""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    substring,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from loanlake.layout import LOAN_ID
from loanlake.sinks.raw_files import write_document
from loanlake.storage import qualify_location, read_document
from loanlake.workspace import materialize

log = logging.getLogger(__name__)

TEST_ID_SUFFIXES = ("0", "1", "2")

_SCORECARD = "scorecard.json"
_QUALITY = "quality.json"
_MIN_PROBABILITY = 1e-6
_RECENT_MONTHS = 12


def is_test() -> Column:
    """Flag loans in the held-out test set."""
    return substring(LOAN_ID, -1, 1).isin(*TEST_ID_SUFFIXES).alias("is_test")


def clip(
    value: Column | str, lower: float, upper: float, missing: float = 0.0
) -> Column:
    """Fill nulls with ``missing`` and clip to a range so that outliers cannot distort the fit."""
    imputed = coalesce(value, lit(missing)).cast("double")
    return least(greatest(imputed, lit(lower)), lit(upper))


def with_recent_mean(examples: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add the trailing 12-month exponentially weighted mean of a value over the training loans.

    The window ends at each example's month, and weights halve with each month of lag. The means
    have only one row per calendar month, so they are broadcast.
    """
    weight = F.pow(lit(0.5), "lag")
    means = (
        examples.filter(~col("is_test") & value.isNotNull())
        .groupBy("month")
        .agg(F.sum(value).alias("total"), count("*").alias("n"))
        .withColumn("lag", explode(lit(list(range(_RECENT_MONTHS)))))
        .groupBy(add_months("month", "lag").alias("month"))
        .agg(
            (F.sum(weight * col("total")) / F.sum(weight * col("n"))).alias(output_col)
        )
    )
    return examples.join(broadcast(materialize(means, output_col)), "month", "left")


def read_scorecard(spark: SparkSession, location: str) -> dict:
    """Read the ``intercept`` and ``weights`` of a saved model."""
    return json.loads(
        read_document(qualify_location(spark, f"{location}/{_SCORECARD}"))
    )


def read_metrics(spark: SparkSession, location: str) -> dict[str, float]:
    """Read the evaluation metrics saved by ``fit_and_score``."""
    return json.loads(read_document(qualify_location(spark, f"{location}/{_QUALITY}")))


@dataclass(frozen=True)
class SupervisedModel(ABC):
    """Base class for linear models that predict the ``label`` column from named ``features``."""

    features: Callable[[], dict[str, Column]]

    def fit(self, examples: DataFrame, location: str) -> None:
        """Fit the model on the labelled training examples and save it."""
        features = self.features()
        labelled = examples.filter(~col("is_test") & col("label").isNotNull())
        if labelled.isEmpty():
            log.warning(
                "Nothing to learn from: the model at %s has no weights", location
            )
            scorecard = {"intercept": 0.0, "weights": {}}
        else:
            vector = array_to_vector(
                array(*(feature.cast("double") for feature in features.values()))
            )
            training_data = labelled.select(
                vector.alias("features"), self._target().alias("label")
            )
            model = self._estimator().fit(training_data)
            weights = dict(zip(features, model.coefficients.toArray().tolist()))
            scorecard = {"intercept": model.intercept, "weights": weights}
        write_document(
            examples.sparkSession, location, _SCORECARD, json.dumps(scorecard, indent=2)
        )

    def score(self, examples: DataFrame, location: str) -> DataFrame:
        """Add the saved model's prediction as ``estimate`` to every example, labelled or not.

        The model is applied as a single column expression to avoid building a vector per row.
        """
        features = self.features()
        scorecard = read_scorecard(examples.sparkSession, location)
        linear_predictor = lit(scorecard["intercept"])
        for name, weight in scorecard["weights"].items():
            linear_predictor += features[name].cast("double") * weight
        return examples.withColumn("estimate", self._estimate(linear_predictor))

    def fit_and_score(self, examples: DataFrame, location: str) -> DataFrame:
        """Fit the model, score all examples, and save and log the test metrics."""
        self.fit(examples, location)
        scored = self.score(examples, location)
        metrics = self.quality(scored.filter(col("label").isNotNull())).first().asDict()
        write_document(
            examples.sparkSession, location, _QUALITY, json.dumps(metrics, indent=2)
        )
        log.info("Model %s: %s", location, metrics)
        return scored

    @abstractmethod
    def quality(self, labelled: DataFrame) -> DataFrame:
        """Return one row of test metrics, including a baseline that predicts the training mean."""

    @abstractmethod
    def _estimator(self) -> Estimator:
        """Return the Spark ML estimator used to fit the weights."""

    @abstractmethod
    def _estimate(self, linear_predictor: Column) -> Column:
        """Convert the linear predictor to a prediction."""

    def _target(self) -> Column:
        return col("label").cast("double")


class EventClassifier(SupervisedModel):
    """Logistic regression for event probability. Predictions lie strictly between 0 and 1."""

    def _estimator(self) -> Estimator:
        return LogisticRegression(
            family="binomial", regParam=1e-5, maxIter=50, tol=1e-4
        )

    def _estimate(self, linear_predictor: Column) -> Column:
        return clip(
            1 / (1 + exp(-linear_predictor)), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
        )

    def quality(self, labelled: DataFrame) -> DataFrame:
        """Compute test metrics. ROC AUC uses about 2,800 log-odds bins to avoid a full sort."""
        label = col("label")
        probability = col("estimate")
        is_test_row = col("is_test")
        positives = col("events")
        negatives = col("others")
        score_bin = floor(F.log(probability / (1 - probability)) * 100).alias("step")
        bins = labelled.groupBy(is_test_row, score_bin).agg(
            count_if(label).cast("double").alias("events"),
            count_if(~label).cast("double").alias("others"),
            F.sum(probability).alias("expected"),
            F.sum(-F.log(when(label, probability).otherwise(1 - probability))).alias(
                "loss"
            ),
        )
        negatives_below = (
            F.sum(negatives).over(Window.partitionBy(is_test_row).orderBy("step"))
            - negatives / 2
        )

        def sum_split(value: Column, split_filter: Column = is_test_row) -> Column:
            return F.sum(when(split_filter, value))

        n_test = sum_split(positives + negatives)
        base_rate = sum_split(positives, ~is_test_row) / sum_split(
            positives + negatives, ~is_test_row
        )
        baseline_loss = -sum_split(positives) * F.log(base_rate) - sum_split(
            negatives
        ) * F.log(1 - base_rate)
        return bins.withColumn("pairs_won", positives * negatives_below).agg(
            zeroifnull(n_test).cast("bigint").alias("n_test"),
            try_divide(
                sum_split(col("pairs_won")), sum_split(positives) * sum_split(negatives)
            ).alias("auc"),
            (sum_split(col("loss")) / n_test).alias("log_loss"),
            (baseline_loss / n_test).alias("baseline_log_loss"),
            (sum_split(col("expected")) / n_test).alias("mean_estimate"),
            (sum_split(positives) / n_test).alias("event_share"),
        )


@dataclass(frozen=True)
class FractionRegressor(SupervisedModel):
    """Ridge regression for a fractional target. Training labels are clipped to ``label_range``."""

    label_range: tuple[float, float] = (-1.0, 2.0)

    def _target(self) -> Column:
        return clip("label", *self.label_range)

    def _estimator(self) -> Estimator:
        return LinearRegression(solver="normal", regParam=0.003)

    def _estimate(self, linear_predictor: Column) -> Column:
        return clip(linear_predictor, *self.label_range)

    def quality(self, labelled: DataFrame) -> DataFrame:
        test_label = when(col("is_test"), col("label"))
        training_mean = avg(when(~col("is_test"), col("label")))
        return labelled.agg(
            count(test_label).alias("n_test"),
            sqrt(avg((test_label - col("estimate")) ** 2)).alias("rmse"),
            sqrt(var_pop(test_label) + (avg(test_label) - training_mean) ** 2).alias(
                "baseline_rmse"
            ),
        )
