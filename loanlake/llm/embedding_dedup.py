"""Near-duplicate embedding detection using an epsilon grid order join (Böhm et al., 2001).

A minimum cosine similarity is equivalent to a maximum distance, epsilon, between unit vectors.
Distinct vectors are sorted by their cells in a grid of that width over the leading principal axes.
Two intervals of this sequence are joined by recursively joining their subintervals, pruning pairs
whose bounding boxes are more than epsilon apart. Spark runs the recursion down to blocks, and tasks
continue it down to matrix multiplications.

Projection never increases a distance, so the result is exact. How much is pruned depends on the
data: for vectors spread evenly over many dimensions, the cost is close to quadratic. Tasks never
emit the matching pairs, only each vector's edge count and local connected component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    zip_with,
)

from loanlake.llm.columns import make_batch_udf, uniform
from loanlake.llm.components import connected_components, union_sets
from loanlake.llm.scratch import Stage, staging, materialise
from loanlake.llm.skew import group_round_robin, salted_join
from loanlake.tasks import get_parallelism

_SPLITS_PER_INTERVAL = 8
_VALUES_PER_BLOCK = 1 << 22
# Per-vector memory overhead, expressed as a number of values.
_VECTOR_OVERHEAD = 16
_MATMUL_BATCH_SIZE = 512
_ROUNDING_TOLERANCE = 1e-9
_MATCHES_SCHEMA = "position long, vec_id long, n_links long, reaches long"


def _pad_and_scale(vectors: pa.Array, min_width: int) -> np.ndarray:
    """Return zero-padded float64 rows, each scaled by a power of two so squaring cannot overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    rows = np.zeros((len(vectors), max(min_width, lengths.max(initial=1))))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _l2_normalise(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass(frozen=True)
class Grid:
    """Orthonormal projection ``axes``, one per column, and the cosine similarity threshold."""

    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine + _ROUNDING_TOLERANCE)

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors[:, : len(self.axes)] @ self.axes

    def close_intervals(
        self, points: np.ndarray, left: slice, right: slice
    ) -> Iterator[tuple[slice, slice]]:
        """Yield batch-sized subinterval pairs that may match. Intervals must be equal or disjoint."""
        left_points = points[left]
        right_points = points[right]
        gaps = np.maximum(
            left_points.min(0) - right_points.max(0),
            right_points.min(0) - left_points.max(0),
        )
        if np.linalg.norm(gaps.clip(min=0)) > self.epsilon:
            return
        if max(len(left_points), len(right_points)) <= _MATMUL_BATCH_SIZE:
            yield left, right
            return
        for left_half in _bisect_interval(left):
            for right_half in _bisect_interval(right):
                if left_half.start <= right_half.start:
                    yield from self.close_intervals(points, left_half, right_half)

    def join_blocks(
        self, left: pa.StructArray, right: pa.StructArray | None = None
    ) -> pa.Table:
        """Similarity-join two blocks, or self-join one, returning edge counts and a spanning forest.

        A float32 prefilter, allowing for worst-case rounding error, prunes most pairs at half the cost.
        """
        members = left if right is None else pa.concat_arrays([left, right])
        position, vec_id, copies, vectors = members.flatten()
        copies = copies.to_numpy()
        lengths = pc.list_value_length(vectors).to_numpy()
        rows = _pad_and_scale(vectors, len(self.axes))
        unit_vectors = _l2_normalise(rows)
        squared_norms = (rows * rows).sum(axis=1)
        unit_vectors_f32 = unit_vectors.astype(np.float32)
        min_cosine_f32 = (
            self.min_cosine - (rows.shape[1] + 2) * np.finfo(np.float32).eps
        )
        n_links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))

        left_slice = slice(0, len(left))
        right_slice = left_slice if right is None else slice(len(left), len(rows))
        for left_idx, right_idx in self.close_intervals(
            self.project(unit_vectors), left_slice, right_slice
        ):
            cosines = unit_vectors_f32[left_idx] @ unit_vectors_f32[right_idx].T
            if cosines.max() < min_cosine_f32:
                continue
            candidates = np.flatnonzero(cosines.max(axis=1) >= min_cosine_f32)
            right_idx = right_idx.start + np.flatnonzero(
                cosines[candidates].max(axis=0) >= min_cosine_f32
            )
            left_idx = left_idx.start + candidates
            norms = np.sqrt(np.outer(squared_norms[left_idx], squared_norms[right_idx]))
            src, dst = np.nonzero(
                rows[left_idx] @ rows[right_idx].T / norms >= self.min_cosine
            )
            src, dst = left_idx[src], right_idx[dst]
            is_edge = (src < dst) & (lengths[src] == lengths[dst])
            src, dst = src[is_edge], dst[is_edge]
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
            union_sets(roots, src, dst)
        columns = [position, vec_id, pa.array(n_links), vec_id.take(roots)]
        matches = pa.table(columns, ["position", "vec_id", "n_links", "reaches"])
        return matches.filter(n_links > 0)


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _MATMUL_BATCH_SIZE:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]


def _compute_principal_axes(sample: DataFrame, dimensions: int) -> np.ndarray:
    unit_vectors = _l2_normalise(
        _pad_and_scale(sample.select("embedding").toArrow()[0].combine_chunks(), 1)
    )
    centred = unit_vectors - unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
    return (
        np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][:, :dimensions].copy()
    )


def _assign_grid_positions(vectors: DataFrame, grid: Grid, stage: Stage) -> DataFrame:
    """Add each vector's projected ``point`` and its global ``position`` in grid order."""

    def project(batch: pa.Array) -> pa.Array:
        points = grid.project(_l2_normalise(_pad_and_scale(batch, len(grid.axes))))
        offsets = np.arange(0, points.size + 1, points.shape[1])
        return pa.ListArray.from_arrays(offsets, points.ravel())

    sort_keys = (
        transform("point", lambda value: floor(value / grid.epsilon)),
        "point",
        "vec_id",
    )
    ordered = (
        vectors.withColumn(
            "point", make_batch_udf(project, "array<double>")("embedding")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
        .withColumn("serial", monotonically_increasing_id())
    )
    ordered = stage(ordered, "grid_order")
    partitions = ordered.groupBy("part").agg(
        count("*").alias("rows"), F.min("serial").alias("lowest")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("part")) - col("rows")
    id_offsets = broadcast(
        partitions.select("part", (preceding_rows - col("lowest")).alias("shift"))
    )
    return ordered.join(id_offsets, "part").withColumn(
        "position", col("serial") + col("shift")
    )


def _bounding_box(low_col: str, high_col: str, dimensions: int) -> list[Column]:
    return [
        array(*(F.min(col(low_col)[axis]) for axis in range(dimensions))).alias("low"),
        array(*(F.max(col(high_col)[axis]) for axis in range(dimensions))).alias(
            "high"
        ),
    ]


def find_candidate_block_pairs(
    boxes: DataFrame, n_blocks: int, grid: Grid
) -> DataFrame:
    """Return the block pairs (``left`` <= ``right``) whose bounding boxes are within epsilon.

    Starts from the whole sequence and splits only the interval pairs that are within epsilon.
    """

    def explode_subintervals(side: str) -> Column:
        start = col(side) * _SPLITS_PER_INTERVAL
        return explode(sequence(start, start + _SPLITS_PER_INTERVAL - 1))

    def sum_squared_gaps(low_col: str, high_col: str) -> Column:
        gaps = zip_with(
            low_col, high_col, lambda low, high: greatest(low - high, lit(0.0))
        )
        return aggregate(gaps, lit(0.0), lambda acc, gap: acc + gap * gap)

    spans = [1]
    while spans[-1] * _SPLITS_PER_INTERVAL < n_blocks:
        spans.append(spans[-1] * _SPLITS_PER_INTERVAL)
    distance = sqrt(
        sum_squared_gaps("left_low", "right_high")
        + sum_squared_gaps("right_low", "left_high")
    )
    pairs = boxes.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right"
    )
    for span in reversed(spans):
        intervals = boxes.groupBy(floor(col("block") / span))
        intervals = intervals.agg(*_bounding_box("low", "high", grid.axes.shape[1]))
        for side in ("left", "right"):
            bounds = intervals.toDF(side, f"{side}_low", f"{side}_high")
            pairs = pairs.withColumn(side, explode_subintervals(side)).join(
                bounds, side
            )
        is_candidate = (col("left") <= col("right")) & (distance <= grid.epsilon)
        pairs = pairs.filter(is_candidate).select("left", "right")
    return pairs


def _choose_block_size(n_vectors: int, dimensions: int, n_tasks: int) -> int:
    """Return the largest block size that fits in memory and yields enough pairs for all tasks.

    A block is replicated for each pair it belongs to, so larger blocks mean a smaller shuffle.
    """
    parallelism_limit = max(
        math.ceil(n_vectors / math.sqrt(2 * n_tasks)), _MATMUL_BATCH_SIZE
    )
    return min(
        parallelism_limit,
        math.ceil(_VALUES_PER_BLOCK / (dimensions + _VECTOR_OVERHEAD)),
    )


def _find_similarity_edges(
    ordered: DataFrame, n_blocks: int, grid: Grid, stage: Stage
) -> DataFrame:
    member = struct("position", "vec_id", "copies", "embedding")
    blocks = ordered.groupBy("block").agg(
        sort_array(collect_list(member)).alias("members"),
        *_bounding_box("point", "point", grid.axes.shape[1]),
    )
    blocks = stage(blocks, "blocks")
    pair_assignments = find_candidate_block_pairs(
        blocks.drop("members"), n_blocks, grid
    ).select(
        expr("right * (right + 1) div 2 + left").alias("pair"),
        explode(array_distinct(array("left", "right"))).alias("block"),
    )
    replicated = blocks.select("block", "members").join(pair_assignments, "block")

    def join_pair(pair: pa.Table) -> pa.Table:
        return grid.join_blocks(
            *(block.values for block in pair.sort_by("block")["members"])
        )

    return stage(
        group_round_robin(replicated, "pair").applyInArrow(join_pair, _MATCHES_SCHEMA),
        "findings",
    )


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    grid_dimensions: int = 16,
    block_rows: int | None = None,
    axis_sample_rows: int = 4096,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Vectors of the same dimension match if their cosine similarity, in double precision, is at least
    ``min_cosine``. ``n_links`` counts the other rows that match directly, including duplicate rows.
    ``component_id`` is the smallest id in the connected component, and that vector is kept. A row
    matches nothing, and is kept, if its id is null or its vector is null, empty, zero, or has a null
    or non-finite element.

    The principal axes are fitted on at most ``axis_sample_rows`` vectors. They only affect speed, as
    does ``block_rows``, which by default is derived from the vector dimension and the cluster size.
    """
    df = embeddings.select("vec_id", "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_finite_nonzero = is_finite & exists("embedding", lambda value: value != 0)
    is_valid = col("vec_id").isNotNull() & coalesce(is_finite_nonzero, lit(False))
    valid_df = df.filter(is_valid)

    with staging() as stage:
        vectors = valid_df.groupBy("embedding").agg(
            F.min("vec_id").cast("long").alias("vec_id"), count("*").alias("copies")
        )
        vectors = stage(vectors, "vectors")
        n_vectors = max(vectors.count(), 1)
        sample = vectors.filter(uniform("vec_id") * n_vectors < axis_sample_rows).limit(
            axis_sample_rows
        )
        grid = Grid(_compute_principal_axes(sample, grid_dimensions), min_cosine)

        n_tasks = get_parallelism(embeddings.sparkSession)
        n_blocks = math.ceil(
            n_vectors
            / (block_rows or _choose_block_size(n_vectors, len(grid.axes), n_tasks))
        )
        block_id = floor(col("position") / math.ceil(n_vectors / n_blocks))
        ordered = _assign_grid_positions(vectors, grid, stage).withColumn(
            "block", block_id
        )
        matches = _find_similarity_edges(ordered, n_blocks, grid, stage)
        components = connected_components(matches.select("vec_id", "reaches"), stage)
        edge_counts = matches.groupBy("position").agg(F.sum("n_links").alias("n_links"))
        duplicates = (
            ordered.join(edge_counts, "position", "left")
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select(
                "embedding",
                "copies",
                (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
                coalesce("component_id", "vec_id").alias("component_id"),
            )
        )
        duplicates = materialise(duplicates.filter("n_links > 0"), "vector_classes")

    joined = salted_join(
        valid_df, duplicates, ["embedding"], "vec_id", "left", row_counts="copies"
    )
    component_id = coalesce("component_id", "vec_id")
    return joined.unionByName(df.filter(~is_valid), allowMissingColumns=True).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
