"""Tests that jobs which write and read back their output also run on empty input."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanlake.catalog import discover_queries


@pytest.fixture(scope="module")
def empty_capture(tmp_path_factory, data_root):
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(data_root, "sf0.001").glob("*.parquet"):
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "source_profiles" else table[:0],
            output_dir / path.name,
        )
    return str(output_dir)


def test_cube_returns_grand_total_for_empty_input(spark, empty_capture):
    (total,) = discover_queries()["performance_cube"](spark, empty_capture).collect()
    assert total == (7, None, None, None, 0, 0, 0, 0, 0)
