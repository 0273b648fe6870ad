"""Exact deduplication using a tree merge of sorted digest runs.

Every partition sorts its digests into a run. In each round, ``fan_in`` adjacent partition groups
shuffle and merge their runs, while the digest range assigned to each task shrinks by the same
factor. Each range is thus reduced over its own binomial tree, which keeps all tasks busy in every
round and run sizes stable. A merge keeps one entry per text, with its smallest id, so a task reads
even the most heavily duplicated text only once per input run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    when,
    xxhash64,
)

from loanlake.frames import make_unique_column_name
from loanlake.llm.scratch import materialise
from loanlake.llm.skew import salted_join
from loanlake.tasks import get_parallelism

_NON_SPACE_WHITESPACE = "\t\n\v\f\r"
_DIGEST_BYTES = 32
_KEY_BYTES = 48
_ENTRY_DTYPE = np.dtype(
    [("key", f"S{_KEY_BYTES}"), ("first", "<i8"), ("group_size", "<i8")]
)
_RUNS_SCHEMA = "group long, range long, run binary"
_ENTRIES_PER_RUN = 500_000
_MAX_RANK = 2**63 - 1


def _with_dedup_key(docs: DataFrame, key_col: str) -> DataFrame:
    """Add a key: the normalised text's SHA-256, plus its length and a second hash as collision checks.

    The regex costs several times as much as the hashes, so it only runs on texts with repeated spaces.
    """
    replaced = coalesce("text", lit(""))
    text = F.col(key_col)
    for character in _NON_SPACE_WHITESPACE:
        replaced = replace(replaced, lit(character), lit(" "))
    normalised = when(
        text.contains("  "), regexp_replace(text, " {2,}", " ")
    ).otherwise(text)
    collision_checks = (
        lpad(F.hex(col), 16, "0") for col in (octet_length(text), xxhash64(text))
    )
    key = unhex(concat(sha2(text, 256), *collision_checks))
    return (
        docs.withColumn(key_col, replaced)
        .withColumn(key_col, normalised)
        .withColumn(key_col, key)
    )


def _rank() -> Column:
    return coalesce(F.col("doc_id").cast("long"), lit(_MAX_RANK))


def merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge into one sorted run with one entry per key. NumPy's stable sort exploits presorted runs."""
    entries = np.concatenate(runs)
    entries = entries[np.argsort(entries["key"], kind="stable")]
    starts = np.flatnonzero(np.r_[True, entries["key"][1:] != entries["key"][:-1]])
    merged = entries[starts]
    merged["first"] = np.minimum.reduceat(entries["first"], starts)
    merged["group_size"] = np.add.reduceat(entries["group_size"], starts)
    return merged


def _partition_run(
    run: np.ndarray, group_id: int, fan_in: int, ranges: int
) -> pa.Table:
    """Partition a run by the next round's digest ranges and assign the chunks to the parent group."""
    key_prefixes = run["key"].astype("S4").view(">u4").astype(np.int64)
    range_ids = key_prefixes * ranges >> 32
    starts = np.flatnonzero(np.r_[True, range_ids[1:] != range_ids[:-1]])
    chunks = [run[start:end].tobytes() for start, end in pairwise([*starts, len(run)])]
    parent_groups = np.full(len(starts), group_id // fan_in)
    return pa.table({"group": parent_groups, "range": range_ids[starts], "run": chunks})


def _build_leaf_runs(
    fan_in: int, ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    runs, partition_id = [], 0
    for batch in batches:
        entries = np.ones(batch.num_rows, _ENTRY_DTYPE)
        entries["key"] = batch["key"].to_pylist()
        entries["first"] = batch["rank"].to_numpy()
        partition_id = batch["leaf"][0].as_py()
        runs.append(merge_runs([entries]))
        if sum(map(len, runs)) >= _ENTRIES_PER_RUN:
            yield from _partition_run(
                merge_runs(runs), partition_id, fan_in, ranges
            ).to_batches()
            runs = []
    if runs:
        yield from _partition_run(
            merge_runs(runs), partition_id, fan_in, ranges
        ).to_batches()


def _merge_node(node: pa.Table) -> np.ndarray:
    return merge_runs(
        [np.frombuffer(run.as_buffer(), _ENTRY_DTYPE) for run in node["run"]]
    )


def _run_merge_round(runs: DataFrame, fan_in: int, ranges: int) -> DataFrame:
    def merge(node: pa.Table) -> pa.Table:
        return _partition_run(
            _merge_node(node), node["group"][0].as_py(), fan_in, ranges
        )

    return runs.groupBy("group", "range").applyInArrow(merge, _RUNS_SCHEMA)


def _merge_root_node(node: pa.Table) -> pa.Table:
    run = _merge_node(node)
    buffers = [None, pa.py_buffer(run["key"].tobytes())]
    keys = pa.Array.from_buffers(pa.binary(_KEY_BYTES), len(run), buffers).cast(
        pa.binary()
    )
    return pa.table(
        {"key": keys, "first": run["first"], "group_size": run["group_size"]}
    )


def _group_duplicate_texts(digests: DataFrame, fan_in: int) -> DataFrame:
    """Return one row per distinct text: ``key``, ``first`` (its lowest rank) and ``group_size``."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    n_tasks = max(
        get_parallelism(digests.sparkSession),
        math.ceil(digests.count() / _ENTRIES_PER_RUN),
    )
    leaves = digests.select(
        "key", _rank().alias("rank"), spark_partition_id().alias("leaf")
    )
    n_groups = math.ceil(max(leaves.rdd.getNumPartitions(), 1) / fan_in)
    runs = leaves.mapInArrow(
        partial(_build_leaf_runs, fan_in, math.ceil(n_tasks / n_groups)), _RUNS_SCHEMA
    )
    while n_groups > 1:
        n_groups = math.ceil(n_groups / fan_in)
        runs = _run_merge_round(runs, fan_in, math.ceil(n_tasks / n_groups))
    schema = "key binary, first long, group_size long"
    return runs.groupBy("group", "range").applyInArrow(_merge_root_node, schema)


def _materialise_digests(docs: DataFrame) -> DataFrame:
    return materialise(_with_dedup_key(docs, "key").select("doc_id", "key"), "digests")


def find_exact_duplicates(docs: DataFrame, fan_in: int = 4) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Texts are compared after collapsing each run of ASCII whitespace to one space, with null treated
    as empty. The smallest id in each duplicate group is kept, and null ids sort last. Identical rows
    each count towards ``group_size`` and get the same result. The text itself is never shuffled.
    """
    digests = _materialise_digests(docs)
    duplicates = materialise(
        _group_duplicate_texts(digests, fan_in).filter("group_size > 1"), "copied_texts"
    )
    is_kept = F.col("first").isNull() | (F.col("first") == _rank())
    return salted_join(
        digests, duplicates, ["key"], "doc_id", "left", row_counts="group_size"
    ).select(
        "doc_id",
        when(is_kept, F.col("doc_id")).otherwise(F.col("first")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        is_kept.alias("kept"),
        lower(F.hex(substring("key", 1, _DIGEST_BYTES))).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 4) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, unchanged. Repeated rows appear once."""
    key_col = make_unique_column_name(docs.columns, "key")
    rank_col = make_unique_column_name(docs.columns, "first")
    canonical = (
        _group_duplicate_texts(_materialise_digests(docs), fan_in)
        .select("key", "first")
        .toDF(key_col, rank_col)
    )
    keyed = (
        _with_dedup_key(docs, key_col)
        .withColumn(rank_col, _rank())
        .dropDuplicates([key_col, rank_col])
    )
    return keyed.join(canonical, [key_col, rank_col], "left_semi").drop(
        key_col, rank_col
    )
