"""Detect anomalous monthly batches by comparing them with earlier batches of the same file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    last,
    lit,
    max_by,
    size,
    sort_array,
    sqrt,
    stddev,
    struct,
    transform,
    trunc,
    try_divide,
    when,
)

from loanlake.layout import BALANCE, LOAN_ID, PERIOD, RATE, STATUS

_REQUIRED_COLUMNS = (LOAN_ID, PERIOD, BALANCE, STATUS, RATE, "loan_age")
_BASELINE_BATCHES = 6
_MIN_BASELINE_BATCHES = 4
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826


def _build_metric(
    name: str, kind: str, value: Column, standard_error: Column | None = None
) -> Column:
    return struct(
        lit(name).alias("measure"),
        lit(kind).alias("kind"),
        value.cast("double").alias("value"),
        lit(standard_error).cast("double").alias("error"),
    )


def _share(name: str, condition: Column) -> Column:
    return _build_metric(name, "share", count_if(condition) / count("*"))


def _build_mean_metric(name: str, value: Column) -> Column:
    standard_error = try_divide(stddev(value), sqrt(count(value)))
    return _build_metric(name, "mean", avg(value), standard_error)


def _array_median(values: Column) -> Column:
    return get(sort_array(values), (size(values) / 2).cast("int"))


def _compute_batch_metrics(curated_df: DataFrame) -> DataFrame:
    """Return one row per batch and metric."""
    metrics = [
        _build_metric("n_rows", "count", count("*")),
        *(_share(f"null_{name}", col(name).isNull()) for name in _REQUIRED_COLUMNS),
        _share("delinquent_share", col("is_delinquent")),
        _build_mean_metric("mean_balance", col(BALANCE)),
        _build_mean_metric("mean_rate", col(RATE)),
    ]
    return (
        curated_df.groupBy(
            "file_name", trunc("received_at", "month").alias("batch_month")
        )
        .agg(count("*").alias("n_rows"), array(*metrics).alias("measures"))
        .select("file_name", "batch_month", "n_rows", inline("measures"))
    )


def _with_baseline(curated_df: DataFrame, published: DataFrame | None) -> DataFrame:
    """Return ``_compute_batch_metrics`` with each metric's prior batch values in ``earlier``."""
    metric_window = Window.partitionBy("file_name", "measure")
    values = collect_list("value")
    ordered_window = metric_window.orderBy("batch_month")
    if published is None:
        baseline_window = ordered_window.rowsBetween(-_BASELINE_BATCHES, -1)
        return _compute_batch_metrics(curated_df).withColumn(
            "earlier", values.over(baseline_window)
        )
    recent_values = values.over(ordered_window.rowsBetween(1 - _BASELINE_BATCHES, 0))
    as_of_window = metric_window.orderBy("batch_month", col("recent").isNotNull())
    return (
        _compute_batch_metrics(curated_df)
        .unionByName(
            _compute_batch_metrics(published).withColumn("recent", recent_values),
            allowMissingColumns=True,
        )
        .withColumn("earlier", last("recent", ignorenulls=True).over(as_of_window))
        .filter(col("recent").isNull())
    )


def detect_batch_anomalies(
    curated_df: DataFrame, threshold: float = 6.0, published: DataFrame | None = None
) -> DataFrame:
    """Score each batch (one file's records received in one month) against a rolling baseline.

    Row count, null rates, delinquency rate, mean balance and mean interest rate are each compared
    with their median over the file's previous six batches. The deviation is normalized by the
    baseline's scaled MAD plus the sampling noise expected for the batch size. Only past batches are
    used, so a batch can be scored before it is published, and the baseline is robust to a single
    outlier. Returns each batch's highest-scoring metric; the first four batches have no score.
    If ``published`` is given, the baseline is computed from those records instead.
    """
    batch_columns = ["file_name", "batch_month", "n_rows"]
    value, expected, baseline, n_rows = map(
        col, ("value", "expected", "earlier", "n_rows")
    )
    sampling_noise = (
        when(col("kind") == "count", sqrt(expected) + 0.02 * expected)
        .when(col("kind") == "share", sqrt((expected + 1 / n_rows) / n_rows) + 0.002)
        .otherwise(coalesce("error", F.abs(expected)) + 0.02 * F.abs(expected))
    )
    scaled_mad = _MAD_SCALE_FACTOR * _array_median(
        transform(baseline, lambda x: F.abs(x - expected))
    )
    score = try_divide(F.abs(value - expected), scaled_mad + sampling_noise).alias(
        "score"
    )
    return (
        _with_baseline(curated_df, published)
        .withColumn(
            "expected",
            when(size(baseline) >= _MIN_BASELINE_BATCHES, _array_median(baseline)),
        )
        .groupBy(*batch_columns)
        .agg(max_by(struct("measure", value, expected, score), score).alias("worst"))
        .select(*batch_columns, "worst.*")
        .withColumn("is_unusual", coalesce(col("score") >= threshold, lit(False)))
    )
