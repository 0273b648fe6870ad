import math

import numpy as np
import pytest

from loanlake.llm import queries
from loanlake.llm.embedding_dedup import (
    Grid,
    find_candidate_block_pairs,
    find_embedding_duplicates,
)
from tests.llm.corpus import (
    make_df,
    collect_sorted_rows,
    find_connected_components,
    read_stored_rows,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


@pytest.mark.parametrize("dimensions, block_rows", [(6, 16), (32, 1200), (48, None)])
def test_duplicates_match_brute_force(spark, dimensions, block_rows):
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(150, dimensions))
    vectors = centroids[rng.integers(150, size=1800)] + rng.normal(
        0, 0.3, (1800, dimensions)
    )
    vectors[rng.integers(1800, size=300)] = vectors[5]
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    assert collect_sorted_rows(
        find_embedding_duplicates(embeddings_df, block_rows=block_rows)
    ) == brute_force_dedup(vectors)


def test_query_matches_brute_force(spark, data_dir):
    rows = sorted(
        read_stored_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert collect_sorted_rows(queries.embedding_dedup(spark, data_dir)) == expected


def test_cosine_threshold_uses_double_precision(spark):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(200, 200))).Q
    cosines = 0.9 + np.tile([1e-11, -1e-11], 50)[:, None]
    vectors = np.vstack(
        [basis[:100], cosines * basis[:100] + np.sqrt(1 - cosines**2) * basis[100:]]
    )
    result_df = find_embedding_duplicates(
        make_df(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    )
    assert collect_sorted_rows(result_df, "vec_id", "n_links") == [
        (i, 1 - i % 2) for i in range(200)
    ]


def test_prunes_distant_intervals(spark):
    grid = Grid(np.eye(1), 0.9)
    bounding_boxes = [(i, [i * 0.5], [i * 0.5 + 0.2]) for i in range(100)]
    bounding_boxes = make_df(
        spark, bounding_boxes, "block long, low array<double>, high array<double>"
    )
    expected_pairs = [(i, j) for i in range(100) for j in (i, i + 1) if j < 100]
    assert (
        collect_sorted_rows(find_candidate_block_pairs(bounding_boxes, 100, grid))
        == expected_pairs
    )

    points = np.repeat([[-1.0], [0.0], [1.0], [2.0]], 512, axis=0)
    full_slice = slice(0, 2048)
    pairs = list(grid.close_intervals(points, full_slice, full_slice))
    assert len(pairs) == 4 and all(left == right for left, right in pairs)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e300, 1e299]), (3, [1e-300, -0.0])]
    rows += [(4, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    rows += [(5, [3.0, 0.0, 0.0, 1.0]), (6, [3.0, 0.0, 1.0, 0.0])]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    )
    assert collect_sorted_rows(result_df) == [
        *[(1, 3, 1, True)] * 2,
        (2, 3, 1, False),
        (3, 3, 1, False),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
        *((i, 0, i, True) for i in range(100, 112)),
        (None, 0, None, True),
    ]


def test_handles_empty_input(spark):
    assert find_embedding_duplicates(make_df(spark, [], EMBEDDINGS_SCHEMA)).count() == 0
