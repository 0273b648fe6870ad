"""Pack document pieces into training sequences using sum-of-squares bin packing.

Let ``N(g)`` be the number of open sequences with a gap of ``g`` unused tokens. Each piece is placed
to minimise the sum of ``N(g)`` squared (Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing", 2006). This keeps many different gap sizes available, so later pieces tend to find an
exact fit. The algorithm for unbounded streams also opens sequences in advance. On a finite corpus
those would stay underfilled, so this version opens a sequence only when a piece fits nowhere else.

Pieces are hash-partitioned into shards of bounded size, each reflecting the corpus's length
distribution, and the shards are packed independently. Packing uses only lengths, not token ids.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from loanlake.frames import make_unique_column_name
from loanlake.llm.scratch import materialise


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack lengths in order and return their sequence ids and offsets. Break ties by best fit."""
    open_counts = np.zeros(capacity, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in open_counts]
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    n_sequences = 0
    for index, length in enumerate(lengths.tolist()):
        gaps = np.flatnonzero(open_counts[length:] > 0) + length
        if len(gaps):
            # One sequence moves from N(gap) to N(gap - length), or is no longer counted if full.
            cost_delta = 2 * (open_counts[gaps - length] - open_counts[gaps]) + (
                gaps > length
            )
            gap = int(gaps[cost_delta.argmin()])
            sequence_id = sequences_by_gap[gap].pop()
            open_counts[gap] -= 1
        else:
            gap = capacity
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            open_counts[gap - length] += 1
        sequence_ids[index], offsets[index] = sequence_id, capacity - gap
    return sequence_ids, offsets


def pack_pieces(
    pieces: DataFrame, max_tokens: int, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``.

    Within a shard, pieces are placed by descending length, with ties broken by id. Sequences are
    filled contiguously from offset 0. Each row is packed as a separate piece, even if it is a
    duplicate or has no id. Rows whose length is null or outside 1 to ``max_tokens`` get nulls.
    """
    id_col = make_unique_column_name(pieces.columns, "row")
    pieces = pieces.drop("sequence_id", "offset").withColumn(
        id_col, monotonically_increasing_id()
    )
    pieces = materialise(pieces, "pieces")
    n_shards = max(math.ceil(pieces.count() / pieces_per_shard), 1)
    shard = pmod(xxhash64(coalesce("doc_id", id_col), "piece"), lit(n_shards))

    def pack_shard(table: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", id_col)]
        table = table.sort_by([("length", "descending"), *tie_breakers])
        sequence_ids, offsets = pack_by_sum_of_squares(
            table["length"].to_numpy(), max_tokens
        )
        sequence_ids += table["shard"][0].as_py() << 32
        return pa.table(
            {id_col: table[id_col], "sequence_id": sequence_ids, "offset": offsets}
        )

    assignments = (
        pieces.filter(col("length").between(1, max_tokens))
        .select(
            shard.alias("shard"), id_col, "doc_id", "piece", col("length").cast("long")
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, f"{id_col} long, sequence_id long, offset long")
    )
    return pieces.join(assignments, id_col, "left").drop(id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated token ``ids``, ``doc_ids`` and start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
