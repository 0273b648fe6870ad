"""Queries that run the operators with production parameters on the tables in a corpus directory.

Each table is stored as ``<name>.parquet``:

    documents    doc_id, text, lang, source, n_chars
    labels       doc_id, quality
    embeddings   vec_id, embedding
    pages        page_id, url, html
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from loanlake.llm.columns import encode_utf8
from loanlake.llm.embedding_dedup import find_embedding_duplicates
from loanlake.llm.exact_dedup import find_exact_duplicates
from loanlake.llm.html_extraction import extract_main_text, induce_wrappers
from loanlake.llm.language_id import identify_languages, train_language_model
from loanlake.llm.mixing import MixtureConfig, build_mixture, word_count
from loanlake.llm.near_dedup import find_near_duplicates
from loanlake.llm.packing import pack_pieces
from loanlake.llm.quality import score_quality, train_quality_model
from loanlake.llm.substring_dedup import remove_repeated_passages
from loanlake.llm.tokens import tokenize_into_pieces

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_NAME = "word_bpe_49k.json"

_SOURCE_NUMBERS = {"web": range(10), "books": range(10, 15), "forums": range(15, 20)}
MIXTURE = MixtureConfig(
    domain_of={
        f"src{n}": domain
        for domain, numbers in _SOURCE_NUMBERS.items()
        for n in numbers
    },
    domain_weights={"web": 10, "books": 6, "forums": 4},
    language_weights={"en": 10, "de": 4, "es": 3, "fr": 3},
    max_epochs=2,
    seed=17,
)


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether a document is in the given fold of a deterministic, hash-based split."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def exact_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalised text."""
    return find_exact_duplicates(table(spark, corpus_dir, "documents"))


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training for evaluation."""
    docs = table(spark, corpus_dir, "documents")
    is_held_out = _in_fold(4, 2)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's neighbour count and component at cosine similarity >= 0.9."""
    return find_embedding_duplicates(
        table(spark, corpus_dir, "embeddings"), min_cosine=0.9
    )


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture of at most two epochs, with one row per document occurrence."""
    samples = build_mixture(table(spark, corpus_dir, "documents"), MIXTURE).withColumn(
        "n_tokens", word_count()
    )
    return samples.select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch", "place"
    )


def minhash_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity of their five-word shingles."""
    return find_near_duplicates(table(spark, corpus_dir, "documents"), min_percent=75)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out 20% for evaluation."""
    docs = table(spark, corpus_dir, "documents")
    is_held_out = _in_fold(5, 0)
    model = train_quality_model(
        docs, table(spark, corpus_dir, "labels").filter(~is_held_out)
    )
    scored = score_quality(docs, model, threshold=0.3)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes.

    Returns removal statistics and a digest of the remaining bytes for each document.
    """
    cleaned = remove_repeated_passages(
        table(spark, corpus_dir, "documents"), min_bytes=400
    )
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return cleaned.select(
        "doc_id",
        octet_length(encode_utf8("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = table(spark, corpus_dir, "pages")
    texts = extract_main_text(pages, induce_wrappers(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum of its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def sequence_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens."""
    return packing_plan(table(spark, corpus_dir, "documents"))
