import zlib

import numpy as np
import pytest

from loanlake.llm import queries
from loanlake.llm.byte_cnn import (
    Network,
    NetworkSettings,
    compute_gradients,
    probabilities,
)
from loanlake.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    make_df,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    read_stored_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
FAST_SETTINGS = NetworkSettings(steps=150)


def examples(spark, partitions=3):
    rows = [
        (i, generate_text(i, 40, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 20)
    ]
    invalid_rows = [
        (90, None, "dd"),
        (91, "12 34", "dd"),
        (92, generate_text(0, 9), None),
    ]
    return make_df(spark, rows + invalid_rows, LABELLED_SCHEMA, partitions)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(examples(spark), settings=FAST_SETTINGS)


def test_identifies_language_of_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(data_dir, "documents")
    }
    predictions = queries.language_id(spark, data_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(size=shape) for shape in [(256, 2), (4, 6), 4, (4, 3), 3])
    )
    windows = rng.integers(5, size=(6, 12))
    labels = rng.integers(3, size=6)

    def compute_loss(net):
        return -np.log(probabilities(net, windows)[np.arange(6), labels]).mean()

    for name, gradient in compute_gradients(network, windows, labels)._asdict().items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_prediction_uses_full_text(spark, model):
    texts = [
        generate_text(1, 2_000, "aa") + " " + generate_text(2, 150_000, "bb"),
        generate_text(3, 2, "cc"),
    ]
    result_df = identify_languages(make_documents_df(spark, texts), model)
    assert collect_sorted_rows(result_df, "doc_id", "lang_pred") == [
        (0, "bb"),
        (1, "cc"),
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = make_df(
        spark, [(1, None), (2, ""), (None, "12 – 34 …"), (None, "12 – 34 …")]
    )
    result_df = identify_languages(with_conflicting_columns(docs_df), model)
    assert model.languages == ("aa", "bb", "cc")
    assert (
        collect_sorted_rows(result_df, "lang_pred", "score", "fields")
        == [("und", 0.0, "mine")] * 4
    )


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = train_language_model(
        examples(spark, partitions=1), settings=FAST_SETTINGS
    )
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_filter_keeps_confident_predictions_and_fills_missing_language(spark, model):
    multilingual_text = " ".join(generate_text(5, 300, lang) for lang in SYLLABLES)
    rows = [
        (1, generate_text(1, 30, "bb"), None),
        (2, generate_text(2, 30), "xx"),
        (3, "?!", "aa"),
        (4, multilingual_text, "aa"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, LABELLED_SCHEMA))
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "lang", "guess") == [
        (1, "bb", "mine"),
        (2, "xx", "mine"),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs_df, model, languages=["aa"]), "doc_id"
    ) == [(2,)]


def test_model_without_training_data_predicts_undetermined(spark):
    untrained_model = train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_documents_df(spark, ["ka lo"]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_df(spark, []), untrained_model).collect() == []
