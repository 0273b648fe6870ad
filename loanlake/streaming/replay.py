"""Replay a stored table as a stream to backfill or test a streaming job."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from loanlake.sizing import small_tasks
from loanlake.workspace import new_scratch_location

N_BATCHES = 3


def split_by_time(
    df: DataFrame, time_column: str, n_batches: int = N_BATCHES
) -> list[DataFrame]:
    """Split a DataFrame into consecutive time ranges with roughly equal row counts.

    The bounds are timestamp literals, so each batch's filter is pushed down to the scan.
    """
    timestamp = col(time_column)
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = df.agg(
        percentile_approx(timestamp, quantiles, 100).cast("array<string>")
    ).first()[0]
    if not bounds:
        return [df] + [df.limit(0)] * (n_batches - 1)
    after_bound_conditions = [
        timestamp > lit(bound).cast("timestamp_ntz") for bound in bounds
    ]
    conditions = [lit(True), *after_bound_conditions, lit(False)]
    return [
        df.filter(after_start & ~after_end)
        for after_start, after_end in pairwise(conditions)
    ]


def replay(
    start_query: Callable[..., StreamingQuery], *inputs: list[DataFrame]
) -> None:
    """Append each input to a watched directory one batch at a time, running the job after each.

    ``start_query`` receives one stream per input. The job stops once it has caught up, so every
    run after the first restarts from the checkpoint. Larger batches increase the task count rather
    than the task size.
    """
    spark = inputs[0][0].sparkSession
    input_dirs = [new_scratch_location(spark, "inbox") for _ in inputs]
    with small_tasks(spark):
        for batch_dfs in zip(*inputs):
            streams = []
            for batch_df, input_dir in zip(batch_dfs, input_dirs):
                batch_df.write.mode("append").parquet(input_dir)
                streams.append(
                    spark.readStream.schema(batch_df.schema).parquet(input_dir)
                )
            start_query(*streams).awaitTermination()
