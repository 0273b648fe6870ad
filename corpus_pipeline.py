"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last
return a subset of the input rows with the same schema. The first stage drops texts that are null or
contain no letters and fills in null languages; the second removes duplicate rows. A null source is
treated as a separate source, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from loanlake.llm.exact_dedup import drop_exact_duplicates
from loanlake.llm.language_id import filter_by_language, train_language_model
from loanlake.llm.mixing import build_mixture
from loanlake.llm.near_dedup import drop_near_duplicates
from loanlake.llm.queries import MIXTURE, packing_plan, table
from loanlake.llm.scratch import staging, materialise

# Limit to one epoch so that mixing does not reintroduce duplicates after deduplication.
SINGLE_EPOCH_MIXTURE = replace(MIXTURE, corpus_share=0.8, max_epochs=1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not mostly in one of the corpus's labelled languages."""
    return filter_by_language(docs, train_language_model(docs), min_score=0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the first document."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (75% five-word shingle similarity)."""
    return drop_near_duplicates(docs, min_percent=75)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, as close to the target source weights as possible."""
    nested_docs = docs.select(
        "doc_id", "text", "lang", "source", struct("*").alias("document")
    )
    return build_mixture(nested_docs, SINGLE_EPOCH_MIXTURE).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a training sequence and an offset."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("minhash_dedup", drop_near_copies),
    ("source_mixture", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet."""
    *filter_stages, (final_name, final_transform) = STAGES
    docs = table(spark, sf_dir, "documents")
    with staging() as write_stage:
        for name, transform in filter_stages:
            docs = write_stage(transform(spark, docs, sf_dir), name)
        return materialise(final_transform(spark, docs, sf_dir), final_name)
