"""Tests for model labels against reference SQL and model accuracy on held-out loans."""

import numpy as np
import pytest
from pyspark.sql.functions import col, year

from loanlake.capture import Capture
from loanlake.layout import LOAN_ID
from loanlake.models import queries, risk, segments
from loanlake.models.training import read_metrics
from tests.builders import record, write_records
from tests.support import assert_matches_statement, assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def large_capture(data_root):
    return str(data_root / "sf0.1")


def split(scored_df, label_col):
    pdf = (
        scored_df.toArrow()
        .to_pandas()
        .dropna(subset=label_col)
        .astype({label_col: float})
    )
    return pdf[~pdf.is_test], pdf[pdf.is_test]


def compute_auc(test):
    n_positives = test.label.sum()
    n_negatives = (1 - test.label).sum()
    rank_sum = test.probability.rank()[test.label == 1].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * n_negatives
    )


def log_loss(labels, probability):
    return -np.log(np.where(labels == 1, probability, 1 - probability)).mean()


@pytest.mark.parametrize(
    "query, least_auc",
    [(queries.delinquency_risk_model, 0.7), (queries.prepayment_model, 0.62)],
)
def test_classifiers_outperform_base_rate(
    spark, large_capture, tmp_path, query, least_auc
):
    scored_df = query(spark, large_capture, str(tmp_path))
    assert scored_df.where(
        "NOT coalesce(probability > 0 AND probability < 1, false)"
    ).isEmpty()
    train, test = split(scored_df, "label")
    metrics = {
        "n_test": len(test),
        "auc": compute_auc(test),
        "log_loss": log_loss(test.label, test.probability),
        "baseline_log_loss": log_loss(test.label, train.label.mean()),
        "mean_estimate": test.probability.mean(),
        "event_share": test.label.mean(),
    }
    assert metrics["auc"] >= least_auc
    assert metrics["log_loss"] < metrics["baseline_log_loss"]
    assert metrics["mean_estimate"] == pytest.approx(metrics["event_share"], rel=0.2)
    assert read_metrics(spark, str(tmp_path)) == pytest.approx(metrics, rel=1e-3)


def test_severity_model_outperforms_mean_baseline(spark, large_capture, tmp_path):
    scored_df = queries.loss_severity_model(spark, large_capture, str(tmp_path))
    train, test = split(scored_df, "severity")
    rmse = np.sqrt(((test.severity - test.predicted) ** 2).mean())
    baseline_rmse = np.sqrt(((test.severity - train.severity.mean()) ** 2).mean())
    assert rmse <= 0.9 * baseline_rmse
    metrics = {"n_test": len(test), "rmse": rmse, "baseline_rmse": baseline_rmse}
    assert read_metrics(spark, str(tmp_path)) == pytest.approx(metrics)


@pytest.fixture
def build_examples(spark, data_dir):
    terms_df = Capture(spark, data_dir).terms()
    return {
        "delinquency": lambda loan_months_df: risk.delinquency_examples(
            loan_months_df, terms_df
        ),
        "prepayment": risk.prepayment_examples,
        "severity": risk.severity_examples,
    }


@pytest.mark.parametrize("kind", ["delinquency", "prepayment", "severity"])
def test_labels_match_reference_sql(spark, any_capture, build_examples, kind):
    examples_df = build_examples[kind](Capture(spark, any_capture).loan_months())
    labels_df = examples_df.select(LOAN_ID, "month", "is_test", "label")
    assert_matches_statement(labels_df, f"{kind}_labels", any_capture)


@pytest.mark.parametrize("kind", ["delinquency", "prepayment", "severity"])
def test_features_do_not_leak_future_or_test_data(
    spark, data_dir, build_examples, kind
):
    loan_months_df = Capture(spark, data_dir).loan_months()
    train_filter = (year("month") < 2012) & ~col(LOAN_ID).rlike("[012]$")
    assert_same_rows(
        collect_rows(
            build_examples[kind](loan_months_df).where(train_filter).drop("label")
        ),
        collect_rows(
            build_examples[kind](loan_months_df.where(train_filter)).drop("label")
        ),
    )


@pytest.mark.parametrize("loan", ["held out 0", "training 9"])
def test_models_handle_single_loan_dataset(spark, tmp_path, loan):
    default_event = {
        "code": "03",
        "zero_balance_removal_upb": 10.0,
        "actual_loss_calculation": -3.0,
    }
    history = [record(1, loan, "202001"), record(2, loan, "202002", **default_event)]
    capture_dir = write_records(tmp_path, history)
    assert 0 < queries.prepayment_model(spark, capture_dir).first().probability < 1
    assert np.isfinite(
        queries.loss_severity_model(spark, capture_dir).first().predicted
    )


def test_segments_have_low_inertia_and_are_deterministic(spark, data_dir, tmp_path):
    segmented_df = queries.loan_segments(spark, data_dir)
    assert_matches_statement(segmented_df.drop("segment"), "loan_measures", data_dir)
    loans = segmented_df.toArrow().to_pandas()
    features = loans[segments.FEATURE_COLUMNS]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(loans.segment).mean()
    assert list(centroids.index) == list(range(6))
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == loans.segment).mean() >= 0.95
    assert (
        distances[loans.index, loans.segment].sum()
        <= 0.5 * (features.to_numpy() ** 2).sum()
    )

    reordered_df = segmented_df.drop("segment").orderBy("duration").repartition(5)
    segments.fit_segments(reordered_df, f"{tmp_path}/again")
    resegmented_df = segments.assign_segments(reordered_df, f"{tmp_path}/again")
    assert_same_rows(collect_rows(resegmented_df), collect_rows(segmented_df))


def test_single_loan_is_assigned_a_segment(spark, tmp_path):
    capture_dir = write_records(tmp_path, [record(1, "A", "202001", upb=5.0)])
    assert queries.loan_segments(spark, capture_dir).first().segment == 0
