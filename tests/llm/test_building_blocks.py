import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from loanlake.llm.components import connected_components
from loanlake.llm.scratch import staging, materialise
from loanlake.llm.skew import group_round_robin, salted_join
from loanlake.tasks import get_parallelism
from tests.llm.corpus import make_df, collect_sorted_rows, find_connected_components
from tests.support import LARGE_DATA_CONF, session_settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(3000).select(
        "id", expr("if(id % 3 = 0, 0, id % 50)").alias("key")
    )
    lookup_df = spark.range(40).select(
        col("id").alias("key"), lit("mine").alias("salt")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(20_000).select(
        "id", expr("if(id % 2 = 0, 0, id)").alias("key")
    )
    lookup_df = spark.range(20_000).toDF("key")
    with session_settings(spark, LARGE_DATA_CONF):
        joined_df = salted_join(skewed_df, lookup_df, ["key"], "id").withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = [
            size for _, size in joined_df.groupBy("task").count().collect()
        ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_connected_components_handles_long_chain_large_star_and_self_loops(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ]
    with session_settings(spark, LARGE_DATA_CONF), staging() as stage:
        actual = connected_components(
            make_df(spark, edges * 2, "a long, b long", 7), stage
        ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_staging_cleans_up_tables_and_preserves_session_conf(spark):
    original_conf = dict(spark.conf.getAll)
    with staging() as stage:
        staged_df = stage(spark.range(3), "passing")
        materialised_df = materialise(staged_df, "lasting")
    assert not any(
        Path(uri.removeprefix("file:")).exists() for uri in staged_df.inputFiles()
    )
    assert materialised_df.count() == 3
    assert spark.conf.getAll == original_conf


def test_group_round_robin_balances_partitions_in_one_shuffle(spark):
    parallelism = get_parallelism(spark)
    df = spark.range(20 * parallelism).select(
        (col("id") % (2 * parallelism)).alias("task")
    )
    counts_df = (
        group_round_robin(df, "task")
        .count()
        .select("task", "count", spark_partition_id())
    )
    assert (
        counts_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    assert collect_sorted_rows(counts_df) == [
        (i, 10, i % parallelism) for i in range(2 * parallelism)
    ]
