"""Run row-level Python code that has no Spark equivalent: HTML parsing, zip and raw file I/O."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000
_BATCH_BYTES = 8 << 20
_CONVERSION_CHUNK_ROWS = 512


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that uses every core and is at least the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_across_cluster(frame: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition a DataFrame to distribute its rows across the whole cluster.

    Use this for rows that are small but expensive to process, such as file names, which adaptive
    query execution would otherwise coalesce into a single partition.
    """
    return frame.repartition(get_parallelism(frame.sparkSession), *keys)


def map_rows(
    frame: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to an iterator over each partition's rows and emit the tuples it yields.

    Output Arrow batches are bounded by row count and payload size, so task memory does not depend
    on how much output a single input row produces.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _CONVERSION_CHUNK_ROWS):
                chunk = batch.slice(offset, _CONVERSION_CHUNK_ROWS)
                yield from zip(*(column.to_pylist() for column in chunk.columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, payload_size = [], 0
        for row in transform(iter_rows(batches)):
            rows.append(row)
            payload_size += sum(
                len(value) for value in row if isinstance(value, (bytes, str))
            )
            if len(rows) >= _BATCH_ROWS or payload_size >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                rows, payload_size = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return frame.mapInArrow(process_partition, spark_schema)


def flat_map(
    frame: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values as arguments and emit the tuples it yields."""
    return map_rows(
        frame, lambda rows: chain.from_iterable(starmap(func, rows)), schema
    )
