"""Materialise the intermediate tables of multi-step jobs on shared storage.

A materialised table truncates lineage and survives executor loss. Its upstream shuffle files are no
longer needed and are cleaned up immediately, so a job's peak disk usage is that of its largest step
rather than the sum of all steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from loanlake.workspace import materialize, staged

Stage = Callable[[DataFrame, str], DataFrame]

# Applied while a table is being materialised. Existing session settings take precedence.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending a batch of texts to Python holds several copies of it outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def _apply_step_conf(spark: SparkSession) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in _STEP_SPARK_CONF.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Materialise an intermediate table that must remain readable by the caller's result."""
    with _apply_step_conf(df.sparkSession):
        return materialize(df, label)


@contextmanager
def staging() -> Iterator[Stage]:
    """Yield a function like ``materialise`` whose tables are deleted when the context exits."""
    with ExitStack() as stack:

        def stage(df: DataFrame, label: str) -> DataFrame:
            with _apply_step_conf(df.sparkSession):
                return stack.enter_context(staged(df, label))

        yield stage
