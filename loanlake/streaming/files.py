"""Streaming jobs that extract archives, load feed files and monitor load latency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanlake.frames import create_empty_df, build_period_filter, build_range_filter
from loanlake.functions.dates import to_instant, week_start
from loanlake.functions.paths import is_feed_file
from loanlake.layout import MONTH_PARTITION_COLUMNS
from loanlake.operators.archives import expand_archives
from loanlake.plans.acquire import plan_landing
from loanlake.plans.ledger import LOADED
from loanlake.plans.load import curate_for_load, curated_once
from loanlake.profiles import SourceProfile
from loanlake.sinks.keyed import BatchLog, KeyedTable
from loanlake.sinks.landing import LandingZone, as_files
from loanlake.sinks.parquet import overwrite_partitions
from loanlake.sinks.warehouse import CatalogTable
from loanlake.sources.delimited import parse_lines
from loanlake.sources.feeds import read_delivered_lines
from loanlake.streaming.base import StreamJob
from loanlake.workspace import staged


class FeedLoader(StreamJob):
    """Loads each feed file exactly once into the warehouse table and month-partitioned Parquet.

    Both outputs are partitioned by ``batch_id``, nested under the month partitions in the Parquet
    output. A retried batch overwrites its own partitions instead of appending duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        profile: SourceProfile,
        table: CatalogTable,
        run_time: datetime | None = None,
        trigger_interval: str | None = None,
    ):
        super().__init__(spark, location, trigger_interval)
        self.profile = profile
        self.table = table
        self.run_time = run_time
        self.dataset = f"{location}/by_month"

    def watch(self, input_dir: str) -> DataFrame:
        """Return a stream of raw rows from the text files under ``<input_dir>/file_id=<id>``."""
        lines_df = read_delivered_lines(self.spark.readStream, input_dir)
        return parse_lines(lines_df, self.profile.schema, self.profile.separator)

    def start(self, raw_df: DataFrame) -> StreamingQuery:
        empty_df = create_empty_df(self.spark, raw_df.schema)
        schema = curate_for_load(empty_df, self.profile, None, "file_id").schema
        self.table.create_for_batches(schema)
        return self._writer(raw_df).foreachBatch(self.load_batch).start()

    def load_batch(self, raw_df: DataFrame, batch_id: int) -> None:
        with curated_once(raw_df, self.profile, self.run_time, "file_id") as curated_df:
            self.table.write_batch(curated_df, batch_id)
            output_df = curated_df.withColumn("batch_id", lit(batch_id))
            overwrite_partitions(
                output_df, self.dataset, [*MONTH_PARTITION_COLUMNS, "batch_id"]
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")


class ArchiveLander(StreamJob):
    """Extracts archive members to the landing zone, keeping the first occurrence of each name.

    Each batch's manifest is persisted before any file is written. A retried batch reuses that
    manifest, so files written by the failed attempt are still attributed to the batch.
    """

    _MANIFEST = (
        "landing_path string, archive_id bigint, part int, part_pos int, status string, "
        "reason string"
    )

    def __init__(
        self,
        zone: LandingZone,
        location: str,
        source: str,
        trigger_interval: str | None = None,
    ):
        super().__init__(zone.spark, location, trigger_interval)
        self.zone, self.source = zone, source
        self._manifests = BatchLog(zone.spark, f"{location}/manifests")
        self._schema = StructType.fromDDL(self._MANIFEST)

    def start(self, archives_df: DataFrame) -> StreamingQuery:
        return self._writer(archives_df).foreachBatch(self.land_batch).start()

    def land_batch(self, archives_df: DataFrame, batch_id: int) -> None:
        with as_files(archives_df) as files_df:
            if not self._manifests.has(batch_id):
                members_df = expand_archives(files_df, limits=self.zone.limits)
                members_df = members_df.join(
                    files_df.select("archive_id", "fetched_at"), "archive_id"
                )
                manifest_df = plan_landing(
                    members_df, self.zone, self.source, ("fetched_at",)
                )
                self._manifests.write(batch_id, manifest_df.select(self._schema.names))
            manifest_df = self._manifests.batch(batch_id, self._schema)
            self.zone.extract(files_df, manifest_df.filter(col("status") == "new"))

    def read(self) -> DataFrame:
        """Return the manifests of all batches, including failed archives and failure reasons."""
        return self._manifests.read(self._schema)


class LoadLatency(StreamJob):
    """Joins landed text files to load events to find files not loaded within 24 hours.

    ``verdicts`` holds one row per file, partitioned by landing week. A file is ``overdue`` while
    it has no on-time load, and that status is final once ``due_at`` has passed. Each batch rewrites
    only the affected partitions. Either input stream may run ahead of the other.
    """

    _VERDICT = (
        "landing_path string, landed_at timestamp_ntz, loaded_at timestamp_ntz, "
        "wait_seconds bigint, overdue boolean, due_at timestamp_ntz, week date"
    )
    _FILE = ["landing_path", "landed_at"]
    _ALLOWED = "INTERVAL 24 HOURS"

    @property
    def verdicts(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.location}/verdicts", self._FILE, ["week"])

    def start(
        self, landed_df: DataFrame, ledger_df: DataFrame, source: str
    ) -> StreamingQuery:
        files_df = landed_df.filter(is_feed_file(source, col("landing_path"))).select(
            self._FILE
        )
        loads_df = ledger_df.filter(col("load_state") == LOADED).select(
            "landing_path", "logged_at"
        )
        events_df = files_df.unionByName(loads_df, allowMissingColumns=True)
        return self._writer(events_df).foreachBatch(self.judge_batch).start()

    def judge_batch(self, events_df: DataFrame, batch_id: int) -> None:
        """Upsert the SLA status of new files and of earlier files this batch's loads may match."""
        load_log = BatchLog(self.spark, f"{self.location}/loads")
        sla_interval = expr(self._ALLOWED)
        loads_df = load_log.write(
            batch_id, events_df.select("landing_path", "logged_at").dropna().distinct()
        )
        landed_at_bounds = array(col("logged_at") - sla_interval, "logged_at")
        weeks_df = loads_df.select(
            explode(transform(landed_at_bounds, week_start)).alias("week")
        )
        existing_df = self.verdicts.read(StructType.fromDDL(self._VERDICT))
        existing_df = existing_df.filter(build_period_filter(weeks_df, col("week")))
        existing_df = existing_df.join(
            loads_df.select("landing_path").distinct(), "landing_path", "left_semi"
        )
        files_df = (
            events_df.select(self._FILE)
            .dropna()
            .union(existing_df.select(self._FILE))
            .distinct()
        )
        with staged(
            files_df.withColumn("due_at", col("landed_at") + sla_interval), "judged"
        ) as files_df:
            time_bounds_df = files_df.select(
                explode(array("landed_at", "due_at")).alias("logged_at")
            )
            candidate_loads_df = load_log.read(loads_df.schema).filter(
                build_range_filter(time_bounds_df, "logged_at")
            )
            self.verdicts.upsert(_match_files_to_loads(files_df, candidate_loads_df))

    def read(self) -> DataFrame:
        return self.verdicts.read(StructType.fromDDL(self._VERDICT)).drop(
            "due_at", "week"
        )


def _match_files_to_loads(files_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Match each file to its earliest on-time load.

    The join key includes an hour bucket to reduce skew from frequently loaded paths.
    """

    def epoch_micros(column_name: str) -> Column:
        return unix_micros(to_instant(col(column_name)))

    def hour_bucket(column_name: str) -> Column:
        return floor(epoch_micros(column_name) / 3_600_000_000)

    wait_seconds = floor(
        (epoch_micros("loaded_at") - epoch_micros("landed_at")) / 1_000_000
    )
    on_time_logged_at = when(
        expr("logged_at BETWEEN landed_at AND due_at"), col("logged_at")
    )
    return (
        files_df.withColumn(
            "hour", explode(sequence(hour_bucket("landed_at"), hour_bucket("due_at")))
        )
        .join(
            loads_df.withColumn("hour", hour_bucket("logged_at")),
            ["landing_path", "hour"],
            "left",
        )
        .groupBy(*files_df.columns)
        .agg(F.min(on_time_logged_at).alias("loaded_at"))
        .withColumn("wait_seconds", wait_seconds)
        .withColumns(
            {"overdue": col("loaded_at").isNull(), "week": week_start("landed_at")}
        )
    )
