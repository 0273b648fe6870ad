"""Near-duplicate document detection using the Jaccard similarity of word shingles.

1. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
2. Assign each representative to one MinHash LSH bucket per band and pair it only with the bucket's
   smallest id, so each bucket produces a star graph instead of all pairs.
3. Verify candidate pairs with exact Jaccard similarity and compute connected components.
4. Recover the edges that a star misses between its leaves. These matter only when the leaves are in
   different components. Such documents are re-bucketed by prefix filtering: two similar documents
   share at least one of their rarest shingles (Xiao et al., "Efficient Similarity Joins for Near
   Duplicate Detection", 2008). This prunes documents that only share a passage. Remaining large
   buckets are merged with another star, and each of the few documents left then becomes a centre,
   so no match within a bucket is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    count,
    count_distinct,
    desc,
    explode,
    first,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loanlake.frames import create_empty_df
from loanlake.llm.columns import make_row_udf, encode_utf8, expand_struct
from loanlake.llm.components import connected_components
from loanlake.llm.minhash import MinHasher, hash_shingles, extract_shingles
from loanlake.llm.scratch import Stage, staging, materialise
from loanlake.llm.skew import MIN_ROWS_PER_SALT, salted_join

_SKETCH_SCHEMA = "n_shingles long, set_digest binary, buckets array<long>"
_LARGE_BUCKET_THRESHOLD = 32
_HISTOGRAM_BINS = 16


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _overlap_upper_bound(other_histogram_col: str) -> Column:
    """Bound the shingle overlap of two documents by summing their per-bin histogram minimums."""
    left_hist = F.col("tally")
    right_hist = F.col(other_histogram_col)
    return sum(least(left_hist[i], right_hist[i]) for i in range(_HISTOGRAM_BINS))


@dataclass(frozen=True)
class _NearDuplicateFinder:
    """Clusters representative documents into connected components of near-duplicates."""

    shingle_words: int
    min_percent: int
    stage: Stage

    def components(self, representatives: DataFrame, docs: DataFrame) -> DataFrame:
        leaves = self._star_tips(representatives)
        edges = self.stage(leaves.select("doc_id", "centre").distinct(), "stars")
        doc_ids = edges.select(
            explode(array("doc_id", "centre")).alias("doc_id")
        ).distinct()
        texts = docs.select("doc_id", encode_utf8("text").alias("text"))
        # The id set grows with the corpus. A shuffle hash join avoids sorting all the texts.
        texts = texts.join(doc_ids.hint("shuffle_hash"), "doc_id", "left_semi")
        texts = self.stage(texts.distinct(), "texts")
        components = connected_components(self._confirm(edges, texts), self.stage)

        while True:
            unresolved = self._in_mixed_buckets(
                _with_component(leaves.drop("centre"), components)
            )
            if unresolved.isEmpty():
                return components
            candidates = self._by_rarest_shingles(texts.join(unresolved, "doc_id"))
            if candidates.isEmpty():
                return components
            new_edges = self._link_crowds(candidates, texts)
            if new_edges.isEmpty():
                break
            components = connected_components(components.union(new_edges), self.stage)

        new_edges = self._confirm(self._further_stars(candidates), texts)
        if new_edges.isEmpty():
            return components
        return connected_components(components.union(new_edges), self.stage)

    def _star_tips(self, representatives: DataFrame) -> DataFrame:
        """Return the leaves of each bucket's star: every member except its ``centre``."""
        members = representatives.select("doc_id", explode("buckets").alias("bucket"))
        buckets = members.groupBy("bucket").agg(
            F.min("doc_id").alias("centre"), count("*").alias("size")
        )
        shared_buckets = self.stage(buckets.filter("size > 1"), "buckets")
        leaves = salted_join(
            members, shared_buckets, ["bucket"], "doc_id", row_counts="size"
        )
        return self.stage(leaves.filter("doc_id != centre").drop("size"), "tips")

    def _confirm(self, edges: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the candidate edges whose exact Jaccard similarity meets the threshold."""
        shingle_words = self.shingle_words
        min_percent = self.min_percent

        def is_similar(a: bytes, b: bytes) -> bool:
            set_a = extract_shingles(a, shingle_words)
            set_b = extract_shingles(b, shingle_words)
            overlap = len(set_a & set_b)
            return (
                100 * overlap >= min_percent * (len(set_a) + len(set_b) - overlap) > 0
            )

        centres = texts.toDF("centre", "centre_text")
        pairs = salted_join(edges, centres, ["centre"], "doc_id").join(texts, "doc_id")
        compared = pairs.withColumn(
            "similar", make_row_udf(is_similar, "boolean")("text", "centre_text")
        )
        return self.stage(
            compared.filter("similar").select("doc_id", "centre"), "links"
        )

    def _across_components(
        self, df: DataFrame, key: str, *extra_aggs: Column
    ) -> DataFrame:
        """Keep rows whose ``key`` spans multiple components, adding its count as ``holders``."""
        is_mixed = (F.min("component_id") != F.max("component_id")).alias("is_mixed")
        stats = df.groupBy(key).agg(count("*").alias("holders"), is_mixed, *extra_aggs)
        stats = self.stage(
            stats.filter(f"is_mixed OR holders > {MIN_ROWS_PER_SALT}"), "keys"
        )
        return salted_join(df, stats, [key], "doc_id", row_counts="holders").filter(
            "is_mixed"
        )

    def _in_mixed_buckets(self, leaves: DataFrame) -> DataFrame:
        mixed = self._across_components(self.stage(leaves, "placed"), "bucket")
        return self.stage(
            mixed.select("doc_id", "component_id").distinct(), "unsettled"
        )

    def _by_rarest_shingles(self, texts: DataFrame) -> DataFrame:
        """Assign documents to candidate buckets by prefix filtering on their rarest shingles.

        Shingles that occur in exactly the same documents, such as those of a shared passage, form
        one ``bucket``. ``common`` counts a document's shingles in this and more frequent buckets,
        out of ``size`` in total. It bounds the overlap of two documents that share no rarer
        shingle. Documents in a component that agree on these shingles can therefore be represented
        by the smallest one, regardless of their rarer shingles. ``tally`` is a histogram of
        ``common`` by bucket hash, which distinguishes texts made of different passages.
        """
        shingle_words = self.shingle_words
        hash_udf = make_row_udf(
            lambda text: hash_shingles(text, shingle_words).view(np.int64),
            "array<long>",
        )
        shingle_sets = self.stage(
            texts.withColumn("set", hash_udf("text")).drop("text"), "sets"
        )
        shingles = shingle_sets.withColumn("size", size("set").cast("long"))
        shingles = shingles.withColumn("shingle", explode("set")).drop("set")
        bucket = bit_xor(xxhash64("doc_id")).alias("bucket")
        freq_window = Window.partitionBy("doc_id", "size").orderBy(
            desc("holders"), "bucket"
        )
        bin_counts = (
            when(pmod("bucket", lit(_HISTOGRAM_BINS)) == i, F.col("count")).otherwise(0)
            for i in range(_HISTOGRAM_BINS)
        )
        candidates = (
            self._across_components(shingles, "shingle", bucket)
            .groupBy("doc_id", "component_id", "size", "holders", "bucket")
            .count()
            .withColumn("common", F.sum("count").over(freq_window))
            .withColumn(
                "tally", array(*(F.sum(col).over(freq_window) for col in bin_counts))
            )
            .withColumn(
                "shared", bit_xor(xxhash64("bucket", "count")).over(freq_window)
            )
            .filter(100 * F.col("common") >= self.min_percent * F.col("size"))
            .groupBy("component_id", "shared", "bucket", "common", "tally")
            .agg(F.min(struct("size", "doc_id")).alias("smallest"))
            .select("component_id", "bucket", "common", "tally", "smallest.*")
        )
        return self.stage(candidates, "hopeful")

    def _could_match(self, other_size_col: str, other_overlap: str | Column) -> Column:
        """Check whether a pair's sizes and overlap bounds allow it to reach the threshold."""
        overlap = least("common", other_overlap)
        size_sum = F.col("size") + F.col(other_size_col)
        return (100 + self.min_percent) * overlap >= self.min_percent * size_sum

    def _link_crowds(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the verified edges of one star per bucket with many candidate components."""
        leaves = candidates.filter(self._could_match("size", "common"))
        large_buckets = leaves.groupBy("bucket").agg(
            count_distinct("component_id").alias("components"),
            F.min(struct("size", "doc_id", "component_id", "tally")).alias("centre"),
        )
        large_buckets = self.stage(
            large_buckets.filter(F.col("components") > _LARGE_BUCKET_THRESHOLD),
            "crowds",
        )
        if large_buckets.isEmpty():
            return create_empty_df(
                candidates.sparkSession, StructType.fromDDL("doc_id long, centre long")
            )
        edges = salted_join(leaves, large_buckets, ["bucket"], "doc_id")
        edges = edges.filter("component_id != centre.component_id")
        edges = edges.filter(
            self._could_match("centre.size", _overlap_upper_bound("centre.tally"))
        )
        edges = edges.select(
            "doc_id", F.col("centre.doc_id").alias("centre")
        ).distinct()
        return self._confirm(self.stage(edges, "stars"), texts)

    def _further_stars(self, candidates: DataFrame) -> DataFrame:
        """Return candidate edges between each bucket member and the smaller ones it could match.

        Members are first joined to the other components in their bucket, which avoids generating
        pairs within a component.
        """
        join_keys = ["bucket", "component_id"]
        leaves = candidates.filter(self._could_match("size", "common"))
        component_bounds = leaves.groupBy(
            "bucket", F.col("component_id").alias("other")
        ).agg(F.min("size").alias("least_size"), F.max("common").alias("most_common"))
        centres = (
            salted_join(candidates, component_bounds, ["bucket"], "doc_id")
            .filter("component_id != other AND size >= least_size")
            .filter(self._could_match("least_size", "most_common"))
            .select("bucket", "other", "doc_id", "size", "tally")
            .toDF(*join_keys, "centre", "centre_size", "centre_tally")
        )
        edges = (
            salted_join(leaves, centres, join_keys, "doc_id")
            .filter(array("size", "doc_id") < array("centre_size", "centre"))
            .filter(
                self._could_match("centre_size", _overlap_upper_bound("centre_tally"))
            )
        )
        return self.stage(edges.select("doc_id", "centre").distinct(), "further_stars")


def find_near_duplicates(
    docs: DataFrame, min_percent: int = 75, hasher: MinHasher | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if the Jaccard similarity of their shingles is at least ``min_percent``.
    ``component_id`` is the smallest id in the connected component, and that document is kept. Rows
    with no words, text or id never match and are kept. Rows that share an id are treated as one
    document, combining the matches of all their texts. For thresholds below 75 percent, pass a
    ``hasher`` with fewer rows per band.
    """
    hasher = hasher or MinHasher()
    docs = docs.select("doc_id", "text")
    sketches = expand_struct(
        docs, make_row_udf(hasher.sketch, _SKETCH_SCHEMA)(encode_utf8("text"))
    )
    sketches = materialise(sketches.drop("text"), "sketches")
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    eligible = sketches.filter(is_eligible)

    with staging() as stage:
        representatives = eligible.groupBy("set_digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        representatives = stage(representatives, "representatives")
        components = _NearDuplicateFinder(
            hasher.shingle_words, min_percent, stage
        ).components(representatives, docs)
        component_lookup = _with_component(representatives, components).filter(
            "copies > 1 OR component_id != doc_id"
        )
        component_lookup = materialise(
            component_lookup.select("set_digest", "copies", "component_id"), "classes"
        )

    assigned = salted_join(
        eligible,
        component_lookup,
        ["set_digest"],
        "doc_id",
        "left",
        row_counts="copies",
    )
    component_id = coalesce("component_id", "doc_id")
    return assigned.unionByName(
        sketches.filter(~is_eligible), allowMissingColumns=True
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = 75, hasher: MinHasher | None = None
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` marks as kept, unchanged.

    Rows that share an id are kept or dropped together.
    """
    duplicate_ids = (
        find_near_duplicates(docs, min_percent, hasher)
        .filter("NOT kept")
        .select("doc_id")
    )
    duplicate_ids = materialise(duplicate_ids, "near_copies")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
