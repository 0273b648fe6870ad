"""Task sizing that keeps per-task memory independent of table size.

Spark sizes tasks by compressed bytes. A feed row takes under 20 bytes in Parquet but about 400 in
a sort or hash table, so a default-sized split can expand to gigabytes in memory.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct

from loanlake.session import BROADCAST_THRESHOLD_KEY, get_conf_bytes, overridden
from loanlake.tasks import get_parallelism

# Each limit corresponds to roughly 100-200 MB of feed rows in memory.
ROWS_PER_TASK = 250_000
FILE_BYTES_PER_TASK = 8 << 20
SHUFFLE_BYTES_PER_TASK = 16 << 20

_SMALL_FILES_PER_TASK = 32
_HASH_ENTRY_BYTES = 128
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that fully utilizes the cluster and bounds the rows per task."""
    return max(get_parallelism(spark), ceil(n_rows / ROWS_PER_TASK))


def small_tasks(spark: SparkSession, n_rows: int = 0) -> AbstractContextManager:
    """Temporarily limit task sizes for sorting, joining or grouping full-width feed rows.

    The shuffle partition count scales with ``n_rows``. Session settings that already produce
    smaller tasks are preserved. A task cannot read less than one Parquet row group.
    """
    size_limits = {
        "spark.sql.files.maxPartitionBytes": FILE_BYTES_PER_TASK,
        "spark.sql.files.openCostInBytes": FILE_BYTES_PER_TASK // _SMALL_FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES_PER_TASK,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": SHUFFLE_BYTES_PER_TASK,
    }
    overrides = {
        key: min(value, get_conf_bytes(spark, key))
        for key, value in size_limits.items()
    }
    overrides[_INITIAL_PARTITION_NUM_KEY] = max(
        estimate_task_count(spark, n_rows),
        int(spark.conf.get(_INITIAL_PARTITION_NUM_KEY, "1")),
    )
    return overridden(spark, overrides)


def small_row_groups(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit the Parquet row group size so ``small_tasks`` can split large files."""
    return overridden(spark, {"parquet.block.size": FILE_BYTES_PER_TASK // 2})


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow stored table: broadcast if small in memory, else sort-merge.

    Spark's own estimate uses file size, which is too low because sorted keys compress very well.
    """
    remaining_bytes = (
        get_conf_bytes(df.sparkSession, BROADCAST_THRESHOLD_KEY)
        - df.count() * _HASH_ENTRY_BYTES
    )
    if remaining_bytes >= 0:
        remaining_bytes -= (
            df.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0] or 0
        )
    return df.hint("broadcast" if remaining_bytes >= 0 else "merge")
