"""Test streaming jobs against restarts, batch retries and micro-batch boundary edge cases."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from loanlake.operators.loan_rules import curate
from loanlake.sinks.landing import LandingZone
from loanlake.sinks.warehouse import CatalogTable
from loanlake.streaming.files import ArchiveLander, FeedLoader, LoadLatency
from loanlake.streaming.records import (
    ArrivalMonitor,
    DelinquencyAlerts,
    LatestLoanState,
    LiveMonthlyTotals,
    RecordDeduplicator,
)
from loanlake.streaming.replay import replay
from tests.builders import (
    PROFILE,
    RUN_TIME,
    read_files,
    make_df,
    line,
    create_files,
    raw_records,
    record,
    make_dirty_records,
    text,
    write_records,
    make_zip,
)
from tests.support import assert_matches_statement, assert_same_rows, collect_rows


def feed(spark, job, *batches):
    replay(
        lambda raw_df: job.start(curate(raw_df, RUN_TIME)),
        [raw_records(spark, b) for b in batches],
    )


@pytest.mark.parametrize(
    "job_type, name",
    [
        (LatestLoanState, "stream_latest_loan_state"),
        (LiveMonthlyTotals, "stream_monthly_flag_counts"),
    ],
)
def test_result_is_independent_of_arrival_order(spark, tmp_path, job_type, name):
    records = make_dirty_records(seed=2, n_loans=10)
    random.Random(0).shuffle(records)
    job = job_type(spark, f"{tmp_path}/job")
    feed(spark, job, records[:100], [], records[50:])
    result_df = job.read().drop("upb", "last_batch")
    assert_matches_statement(
        result_df, name, write_records(tmp_path / "capture", records)
    )


@pytest.mark.parametrize(
    "job_type, name",
    [
        (ArrivalMonitor, "stream_arrival_windows"),
        (DelinquencyAlerts, "stream_delinquency_alerts"),
    ],
)
def test_handles_equal_timestamps_across_batches(spark, tmp_path, job_type, name):
    received_at = datetime(2020, 1, 2)
    records = [
        record(i, "A", f"20190{i}", status=status, received_at=received_at)
        for i, status in enumerate("0330433", start=1)
    ]
    job = job_type(spark, f"{tmp_path}/job")
    feed(spark, job, records[:2], records[2:4], records[4:])
    assert_matches_statement(
        job.read(), name, write_records(tmp_path / "capture", records)
    )


@pytest.mark.parametrize(
    "job_type, name",
    [
        (LatestLoanState, "stream_latest_loan_state"),
        (DelinquencyAlerts, "stream_delinquency_alerts"),
    ],
)
def test_state_is_written_incrementally_and_preserved_by_compaction(
    spark, tmp_path, job_type, name
):
    jan_batch = [record(i, f"L{i}", "202001", status=str(i % 5)) for i in range(1000)]
    feb_batch = [record(2000 + i, f"L{i}", "202002", status="3") for i in range(100)]
    mar_batch = [record(3000 + i, f"L{i}", "202003", status="3") for i in range(150)]
    job = job_type(spark, f"{tmp_path}/job")
    input_dir = f"{tmp_path}/inbox"
    for batch in (jan_batch, feb_batch, mar_batch):
        df = raw_records(spark, batch)
        df.write.mode("append").parquet(input_dir)
        job.start(
            curate(spark.readStream.schema(df.schema).parquet(input_dir))
        ).awaitTermination()
        job.log.compact()
    assert spark.read.parquet(
        f"{tmp_path}/job/state/changes/batch_id=1"
    ).count() == len(feb_batch)
    assert_matches_statement(
        job.read(),
        name,
        write_records(tmp_path / "capture", jan_batch + feb_batch + mar_batch),
    )


def test_weekly_windows_include_arbitrarily_late_records(spark, tmp_path):
    timestamps = [
        datetime(2020, 1, 1),
        datetime(1969, 12, 31, 23),
        datetime(1950, 1, 1),
    ]
    records = [
        record(i, "A", "202001", received_at=ts) for i, ts in enumerate(timestamps)
    ]
    job = ArrivalMonitor(spark, f"{tmp_path}/job")
    feed(spark, job, records[:2], records[2:])
    capture_dir = write_records(tmp_path / "capture", records)
    assert_matches_statement(job.read(), "stream_arrival_windows", capture_dir)


def test_deduplicates_across_batches_and_evicts_old_ids(spark, tmp_path):
    class RetryingDeduplicator(RecordDeduplicator):
        def append_batch(self, records, batch_id):
            for _ in range(2):
                super().append_batch(records, batch_id)

    job = RetryingDeduplicator(spark, str(tmp_path), CatalogTable.scratch(spark))
    first = record(1, "A", "202001")
    latest = record(400, None, None)
    very_late = record(3, "B", "")
    feed(
        spark,
        job,
        [first, first],
        [first, {**first, "record_id": 2}],
        [latest],
        [very_late],
    )
    assert sorted(collect_rows(job.read().select("record_id"))) == [
        (1,),
        (2,),
        (3,),
        (400,),
    ]
    assert collect_rows(job.remembered(batch_id=4).select("record_id")) == [(400,)]


def test_batch_retry_does_not_duplicate_alerts(spark, tmp_path):
    class RetryingAlerts(DelinquencyAlerts):
        def check_batch(self, reports, batch_id):
            for _ in range(2):
                super().check_batch(reports, batch_id)

    job = RetryingAlerts(spark, str(tmp_path))
    feed(
        spark,
        job,
        *([record(i, "A", f"20200{i}", status=s)] for i, s in enumerate("303", 1)),
    )
    assert sorted(collect_rows(job.read().select("record_id", "previous_status"))) == [
        (1, None),
        (3, 0),
    ]


def test_loads_file_exactly_once_when_batch_fails_after_write(spark, tmp_path):
    class FailingFeedLoader(FeedLoader):
        def load_batch(self, raw_df, batch_id):
            super().load_batch(raw_df, batch_id)
            raise ConnectionError

    table = CatalogTable.scratch(spark)
    input_dir = tmp_path / "inbox"

    def write_file_and_run_job(job_type, file_id):
        create_files(
            input_dir, {f"file_id={file_id}/a.txt": text(*[line("A", "202001")] * 2)}
        )
        job = job_type(spark, f"{tmp_path}/job", PROFILE, table)
        job.start(job.watch(str(input_dir))).awaitTermination()
        return job

    write_file_and_run_job(FeedLoader, 1)
    with pytest.raises(StreamingQueryException):
        write_file_and_run_job(FailingFeedLoader, 2)
    job = write_file_and_run_job(FeedLoader, 3)
    stored_df = job.read()
    assert sorted(row.file_id for row in stored_df.collect()) == [1, 1, 2, 2, 3, 3]
    partitioned_df = spark.read.parquet(job.dataset).select(stored_df.columns)
    assert_same_rows(collect_rows(partitioned_df), collect_rows(stored_df))


def test_archive_landing_keeps_earliest_download_and_is_idempotent(spark, tmp_path):
    downloads_df = make_df(
        spark,
        "archive_id bigint, fetched_at timestamp_ntz, zip_bytes binary",
        (1, datetime(2024, 2, 1), make_zip(("a", b"later"))),
        (2, datetime(2024, 1, 1), make_zip(("a", b"earlier"))),
        (3, datetime(2024, 1, 1), None),
    )
    job = ArchiveLander(LandingZone(spark, f"{tmp_path}/zone"), f"{tmp_path}/job", "s")
    for _ in range(2):
        job.land_batch(downloads_df, 0)
    assert read_files(tmp_path / "zone") == {"s/raw/a": b"earlier"}
    assert sorted(collect_rows(job.read().select("archive_id", "status"))) == [
        (2, "new"),
        (3, "failed"),
    ]


def test_load_latency_matches_loads_within_one_day_after_landing_inclusive(
    spark, tmp_path
):
    landed_at = datetime(2024, 3, 9, 12)
    tick = timedelta(microseconds=1)
    day = timedelta(days=1)
    delays = {"early": -tick, "at once": 0 * tick}
    delays |= {"nearly": day - tick, "just": day, "late": day + tick}
    files = [(f"s/raw/{name}.txt", landed_at) for name in [*delays, "never"]]
    loads = [
        (f"s/raw/{name}.txt", "loaded", landed_at + delay)
        for name, delay in delays.items()
    ]
    landed_df = make_df(spark, "landing_path string, landed_at timestamp_ntz", *files)
    load_schema = "landing_path string, load_state string, logged_at timestamp_ntz"
    job = LoadLatency(spark, str(tmp_path))
    replay(
        lambda *streams: job.start(*streams, source="s"),
        [landed_df, landed_df.limit(0)],
        [
            make_df(spark, load_schema, *loads[:2]),
            make_df(spark, load_schema, *loads[1:]),
        ],
    )
    expected = {"at once": 0, "nearly": 86399, "just": 86400}
    assert_same_rows(
        collect_rows(job.read().select("landing_path", "wait_seconds", "overdue")),
        [
            (f"s/raw/{n}.txt", expected.get(n), n not in expected)
            for n in [*delays, "never"]
        ],
    )
    stored_df = spark.read.parquet(job.verdicts.location).select(job.read().columns)
    assert_same_rows(collect_rows(stored_df), collect_rows(job.read()))


def test_large_batch_is_deduplicated_across_multiple_tasks(spark, tmp_path, tiny_tasks):
    job = RecordDeduplicator(spark, str(tmp_path), CatalogTable.scratch(spark))
    records_df = raw_records(spark, [record(i, "A", "202001") for i in range(2000)] * 2)
    replay(lambda raw_df: job.start(curate(raw_df, RUN_TIME)), [records_df])
    assert sorted(collect_rows(job.read().select("record_id"))) == [
        (i,) for i in range(2000)
    ]
    rows_per_file_df = job.table.read().groupBy("_metadata.file_path").count()
    assert max(n_rows for _, n_rows in rows_per_file_df.collect()) <= 100
