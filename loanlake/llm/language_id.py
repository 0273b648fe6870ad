"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Executors then split each full
text into overlapping windows, classify them in batches and average the results per document, so
inference needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    least,
    lit,
    octet_length,
    sequence,
    substring,
    transform,
    when,
)

from loanlake.frames import make_unique_column_name
from loanlake.llm.byte_cnn import (
    PAD_BYTE,
    Network,
    NetworkSettings,
    probabilities,
    train,
)
from loanlake.llm.columns import (
    make_batch_udf,
    slices,
    map_lookup,
    uniform,
    encode_utf8,
    expand_struct,
)

UNDETERMINED = "und"

# Matches ASCII letters and the leading bytes of multi-byte UTF-8 characters.
_IS_LETTER = np.array(
    [bytes([byte]).isalpha() or 0xC0 <= byte < PAD_BYTE for byte in range(256)]
)
_WINDOWS_PER_TRAINING_ROW = 8
_WINDOWS_PER_BATCH = 8192
_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: Network | None
    settings: NetworkSettings

    def _votes(self, texts: pa.Array) -> np.ndarray:
        """Sum window probabilities, weighted by letter count, for each text and language."""
        votes = np.zeros((len(texts), len(self.languages)))
        if self.network is None:
            return votes
        window_size = self.settings.window
        stride = self.settings.stride
        lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
        window_counts = -(-lengths // stride)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        offsets = (
            np.arange(len(text_indices))
            - (window_counts.cumsum() - window_counts)[text_indices]
        ) * stride
        remaining_bytes = lengths[text_indices] - offsets
        starts = lengths.cumsum()[text_indices] - remaining_bytes
        buffer = np.frombuffer(
            b"".join([*texts.to_pylist(), bytes(window_size)]), np.uint8
        )
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = sliding_window_view(buffer, window_size)[starts[batch]]
            windows[np.arange(window_size) >= remaining_bytes[batch, None]] = PAD_BYTE
            letter_counts = np.count_nonzero(_IS_LETTER.take(windows), axis=1)
            np.add.at(
                votes,
                text_indices[batch],
                probabilities(self.network, windows) * letter_counts[:, None],
            )
        return votes

    def _predict(self, texts: pa.Array) -> pa.Array:
        votes = np.concatenate(
            [self._votes(batch) for batch in slices(texts, _BYTES_PER_BATCH)]
        )
        # Prepend a zero column so that texts with no votes resolve to UNDETERMINED.
        votes = np.pad(votes, ((0, 0), (1, 0)))
        labels = pa.array([UNDETERMINED, *self.languages]).take(votes.argmax(axis=1))
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), np.finfo(float).tiny)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def prediction(self) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` predicted from the ``text`` column."""
        text_bytes = when(_has_letter(), encode_utf8("text")).otherwise(lit(b""))
        return make_batch_udf(self._predict, "lang_pred string, score double")(
            text_bytes
        )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_training_windows(window_size: int) -> Column:
    """Sample a bounded number of evenly spaced byte windows from ``text``."""
    length = octet_length("text").cast("long")
    num_windows = least(ceil(length / window_size), lit(_WINDOWS_PER_TRAINING_ROW))
    return transform(
        sequence(lit(0), num_windows - 1),
        lambda index: substring(
            encode_utf8("text"),
            (index * length / num_windows).cast("int") + 1,
            window_size,
        ),
    )


def train_language_model(
    labelled_docs: DataFrame,
    max_training_rows: int = 8_000,
    max_languages: int = 500,
    settings: NetworkSettings = NetworkSettings(),
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Samples at most ``max_training_rows`` rows, roughly balanced across the ``max_languages`` most
    frequent languages. Sampling uses a hash of ``doc_id``, so the model does not depend on how the
    table is partitioned.
    """
    lang_counts = labelled_docs.filter(col("lang").isNotNull()).groupBy("lang").count()
    lang_counts = dict(lang_counts.orderBy(desc("count"), "lang").take(max_languages))
    sampling_rates = {
        lang: max_training_rows / len(lang_counts) / count
        for lang, count in lang_counts.items()
    }
    sample_key = uniform("doc_id")
    sample = (
        labelled_docs.filter(
            (sample_key < map_lookup(col("lang"), sampling_rates, 0.0)) & _has_letter()
        )
        .select(
            sample_key.alias("draw"),
            "lang",
            _sample_training_windows(settings.window).alias("windows"),
        )
        .orderBy("draw", "lang", "windows")
        .take(max_training_rows)
    )
    if not sample:
        return LanguageModel((), None, settings)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    labels = np.repeat(labels, [len(row.windows) for row in sample])
    texts = (text for row in sample for text in row.windows)
    padded = b"".join(text.ljust(settings.window, bytes([PAD_BYTE])) for text in texts)
    windows = np.frombuffer(padded, np.uint8).reshape(-1, settings.window)
    network = train(windows, labels, len(languages), settings)
    return LanguageModel(tuple(languages.tolist()), network, settings)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its letter-weighted mean probability ``score``.

    Only ``text`` is read. Texts that are null or have no letters get ``und`` with score 0, as do
    all texts if the model had no training data. Ties go to the language that sorts first.
    """
    return expand_struct(docs, model.prediction())


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Input columns are preserved, except that a null ``lang`` is filled with the prediction.
    """
    prediction_col = make_unique_column_name(docs.columns, "guess")
    language = col(prediction_col)["lang_pred"]
    score = col(prediction_col)["score"]
    is_allowed = language.isin(
        list(model.languages if languages is None else languages)
    )
    filtered_docs = docs.withColumn(prediction_col, model.prediction()).filter(
        is_allowed & (score >= min_score)
    )
    return filtered_docs.withColumn("lang", coalesce("lang", language)).drop(
        prediction_col
    )
