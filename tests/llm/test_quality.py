import zlib

import numpy as np
import pytest

from loanlake.llm import queries
from loanlake.llm.boosting import BoostingSettings, fit_boosted_trees
from loanlake.llm.quality import (
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from tests.llm.corpus import (
    make_df,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    read_stored_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(data_dir, "labels")
    }
    predictions = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert (
            np.mean([row.predicted == label for row in held_out_rows])
            > (0.7, 0.97)[label]
        )


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(0).uniform(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > 0.6)).astype(float)
    model = fit_boosted_trees(
        rows[:2000], labels[:2000], BoostingSettings(trees=30, depth=3)
    )
    scores = model.probabilities(rows[2000:])
    assert np.mean((scores > 0.5) == labels[2000:]) > 0.97

    for row, score in zip(rows[2000:2020], scores):
        margin = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-margin)))


def test_text_statistics_match_known_values():
    stats = compute_text_statistics(b"Go go go now.\n- 12\n- 12\n")
    assert (stats.length, stats.words, stats.lines, stats.longest_word) == (24, 8, 3, 4)
    assert (stats.top_word_share, stats.stutter_share) == (3 / 8, 2 / 8)
    assert (stats.distinct_word_share, stats.distinct_line_share) == (4 / 8, 2 / 3)
    assert (stats.bullet_line_share, stats.finished_line_share) == (2 / 3, 1 / 3)
    assert stats.digit_share == pytest.approx(4 / 24)
    assert not any(compute_text_statistics(b""))


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    texts = [generate_text(i, 50) if i % 2 else "spam " * (30 + i) for i in range(80)]
    labels = [(i, i % 2) for i in range(80)] + [(1, None), (3, 7), (None, 0), (999, 0)]
    model = train_quality_model(
        with_conflicting_columns(make_documents_df(spark, texts)),
        make_df(spark, labels, LABELS_SCHEMA),
    )
    mostly_spam = f"{generate_text(1, 500)} {'spam ' * 300_000}"
    rows = [
        (1, None),
        (2, ""),
        (3, mostly_spam),
        (None, generate_text(99, 50)),
        (None, generate_text(99, 50)),
    ]
    scored_rows = collect_sorted_rows(
        score_quality(with_conflicting_columns(make_df(spark, rows)), model),
        "doc_id",
        "score",
    )
    null_score, empty_score, spam_score, good_score, duplicate_score = (
        score for _, score in scored_rows
    )
    assert (
        null_score == empty_score and spam_score < 0.3 < good_score == duplicate_score
    )


def test_score_defaults_to_half_without_labels(spark):
    model = train_quality_model(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(
        score_quality(make_documents_df(spark, ["x"]), model), "score", "predicted"
    ) == [(0.5, 1)]
    assert score_quality(make_df(spark, []), model).collect() == []
