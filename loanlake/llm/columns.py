"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    create_map,
    lit,
    shiftrightunsigned,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loanlake.frames import make_unique_column_name

_CONVERSION_BATCH_SIZE = 256


def encode_utf8(text_col: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_col).cast("binary"), lit(b""))


def uniform(*cols: str | Column) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def map_lookup(key: Column, mapping: Mapping[str, object], default: object) -> Column:
    """Look up ``key`` in a small mapping, returning ``default`` for null or missing keys."""
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(try_element_at(map_col, key), lit(default))


def make_batch_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with one Arrow array per argument.

    The UDF is marked non-deterministic only to stop Spark from inlining it into filters and joins,
    where it would be evaluated a second time.
    """
    return arrow_udf(lambda *arrays: func(*arrays), result_type).asNondeterministic()


def make_row_udf(
    func: Callable[..., object], result_type: str
) -> Callable[..., Column]:
    """Like ``make_batch_udf``, but call ``func`` once per row. Struct results are tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def compute_batch(*arrays: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for start in range(0, len(arrays[0]), _CONVERSION_BATCH_SIZE):
            values = (
                array.slice(start, _CONVERSION_BATCH_SIZE).to_pylist()
                for array in arrays
            )
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return make_batch_udf(compute_batch, result_type)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    temp_col = make_unique_column_name(df.columns, "fields")
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = (end_offsets[start - 1] if start else 0) + max_bytes
        end = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
        yield texts[start:end]
        start = end
