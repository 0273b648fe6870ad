"""Text quality classification using gradient-boosted trees on document-level features.

The features describe length, character classes and repetition. None depends on a word list, so one
model supports all languages with whitespace-delimited words.
"""

from __future__ import annotations

import string
from collections import Counter
from itertools import pairwise
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from loanlake.llm.boosting import BoostingSettings, BoostedTrees, fit_boosted_trees
from loanlake.llm.columns import make_batch_udf, make_row_udf, uniform, encode_utf8

# The order must match the leading share fields of TextStatistics.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".!?",
    b",;:'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_BYTE_CLASS_MASKS = np.array(
    [[byte in byte_class for byte in range(256)] for byte_class in _BYTE_CLASSES], float
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_ELLIPSES = (b"...", "…".encode())
_BULLETS = (b"-", b"*", "•".encode())
_SHORT_WORD_BYTES = 3


class TextStatistics(NamedTuple):
    """Classifier features for one text. Lengths are in bytes; shares of an empty total are 0."""

    lower_case_share: float
    upper_case_share: float
    digit_share: float
    space_share: float
    sentence_end_share: float
    punctuation_share: float
    symbol_share: float
    non_ascii_share: float
    byte_entropy: float
    length: float
    words: float
    mean_word_length: float
    longest_word: float
    short_word_share: float
    distinct_word_share: float
    top_word_share: float
    stutter_share: float
    distinct_word_pair_share: float
    lines: float
    mean_line_length: float
    distinct_line_share: float
    distinct_line_byte_share: float
    finished_line_share: float
    ellipsis_line_share: float
    bullet_line_share: float


def compute_text_statistics(text: bytes) -> TextStatistics:
    """Compute the classifier features for UTF-8 encoded text."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = text.lower().split()
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, word_counts), np.int64, len(word_counts))
    occurrences = np.fromiter(word_counts.values(), np.int64, len(word_counts))
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    distinct_lines = set(lines)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    line_bytes = sum(map(len, lines))
    return TextStatistics(
        *(_BYTE_CLASS_MASKS @ byte_freqs),
        byte_entropy=-(nonzero_freqs @ np.log2(nonzero_freqs)),
        length=len(text),
        words=len(words),
        mean_word_length=word_lengths @ occurrences / n_words,
        longest_word=word_lengths.max(initial=0),
        short_word_share=occurrences @ (word_lengths <= _SHORT_WORD_BYTES) / n_words,
        distinct_word_share=len(word_counts) / n_words,
        top_word_share=occurrences.max(initial=0) / n_words,
        stutter_share=sum(map(eq, words, words[1:])) / n_words,
        distinct_word_pair_share=len(set(pairwise(words))) / max(len(words) - 1, 1),
        lines=len(lines),
        mean_line_length=line_bytes / n_lines,
        distinct_line_share=len(distinct_lines) / n_lines,
        distinct_line_byte_share=sum(map(len, distinct_lines)) / max(line_bytes, 1),
        finished_line_share=sum(line.endswith(_SENTENCE_ENDS) for line in lines)
        / n_lines,
        ellipsis_line_share=sum(line.endswith(_ELLIPSES) for line in lines) / n_lines,
        bullet_line_share=sum(line.startswith(_BULLETS) for line in lines) / n_lines,
    )


def _extract_features(text: bytes) -> np.ndarray:
    return np.array(compute_text_statistics(text), float)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train a binary classifier on the ``quality`` (0 or 1) of each ``doc_id`` in ``labels``.

    At most ``max_training_rows`` labels are used, sampled by a hash of the id. Labels with any
    other ``quality``, including null, or with no matching document are ignored.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample_key = uniform("doc_id")
    sampled_labels = valid_labels.filter(
        sample_key * valid_labels.count() < max_training_rows
    )
    sampled_labels = sampled_labels.orderBy(sample_key, "quality").limit(
        max_training_rows
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "quality",
            make_row_udf(_extract_features, "array<double>")(encode_utf8("text")).alias(
                "features"
            ),
        )
        .orderBy("features", "quality")
        .limit(max_training_rows)
        .toArrow()
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, len(TextStatistics._fields))
    return fit_boosted_trees(
        features, examples["quality"].to_numpy().astype(float), settings
    )


def score_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Reads only ``text``, treating null as empty. Scoring does not require a shuffle.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(
                np.stack([_extract_features(text.as_py()) for text in texts])
            )
        )

    scored = docs.withColumn(
        "score", make_batch_udf(score_batch, "double")(encode_utf8("text"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
