"""Tests for conditions seen on a cluster: mid-task failures and data skew."""

from dataclasses import replace

from pyspark import TaskContext
from pyspark.sql.functions import add_months, col, explode, lit, sequence, when

from loanlake.layout import PERIOD
from loanlake.operators.histories import loan_months
from loanlake.sinks.parquet import write_partitioned
from loanlake.sinks.raw_files import AtomicFileWriter
from loanlake.tasks import flat_map
from tests.builders import make_curated_df, read_files, record, text
from tests.support import collect_rows, session_settings


def fail_on_first_attempt():
    if TaskContext.get().attemptNumber() == 0:
        raise ConnectionResetError


class FlakyStream:
    def __init__(self):
        self.chunks = [b"", b"second half", b"first half, "]

    def read(self, _):
        if len(self.chunks) == 2:
            fail_on_first_attempt()
        return self.chunks.pop()


def test_task_failure_during_write_leaves_no_partial_files(
    spark, tmp_path, sent_by_value
):
    with AtomicFileWriter(spark, str(tmp_path), overwrite=False) as writer:
        tasks_df = spark.range(3, numPartitions=3)
        flat_map(
            tasks_df,
            lambda task_id: [(writer.put(str(task_id), FlakyStream()),)],
            "done boolean",
        ).count()
    assert read_files(tmp_path) == dict.fromkeys("012", b"first half, second half")


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    month_col = when(col("id") % 1000 == 0, 2).otherwise(1).alias("month")
    skewed_df = spark.range(200_000, numPartitions=8).select("id", month_col)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        write_partitioned(skewed_df, str(tmp_path), ["month"])
    n_hot_files, n_cold_files = (
        len(list(tmp_path.glob(f"month={month}/*.parquet"))) for month in (1, 2)
    )
    assert n_hot_files > 2 and n_cold_files == 1


def test_skewed_loan_keeps_latest_record_per_month_across_partitions(spark):
    duplicates_df = make_curated_df(spark, record(0, "masked", "202001")).withColumn(
        "record_id", explode(sequence(lit(1), lit(120_000)))
    )
    records_df = duplicates_df.withColumn(
        PERIOD, add_months(PERIOD, col("record_id") % 12)
    )
    latest_ids = collect_rows(
        loan_months(records_df.repartition(8)).select("record_id")
    )
    assert sorted(latest_ids) == [(record_id,) for record_id in range(119_989, 120_001)]
