"""Streaming jobs for curated loan records, which may be late, duplicated or restated."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lead, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanlake.functions.dates import is_late_arrival, utc_literal, week_start
from loanlake.functions.states import SERIOUS_DELINQUENCY_MONTHS
from loanlake.layout import BALANCE, EXIT_CODE, LOAN_ID, PERIOD, RATE, STATUS
from loanlake.operators.histories import LOAN_MONTH_KEYS, keyed_records
from loanlake.operators.latest import deduplicate_by_key
from loanlake.plans.incremental import MonthlyTotals
from loanlake.session import adaptive_broadcasts_only
from loanlake.sinks.keyed import BatchLog, BatchState
from loanlake.sinks.warehouse import CatalogTable
from loanlake.sizing import small_tasks
from loanlake.streaming.base import ChangeLogJob, StreamJob
from loanlake.workspace import staged, utc_now


class RecordDeduplicator(StreamJob):
    """Appends records deduplicated by ``record_id``. Restatements have their own IDs and are kept.

    An ID is evicted from state once it lags the latest record by more than ``state_ttl``. Spark's
    streaming deduplication would shuffle all duplicates of a record to one task and drop records
    behind the watermark. This job drops duplicates before the shuffle and appends late records.
    """

    _SEEN = "record_id bigint, received_at timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        table: CatalogTable,
        state_ttl: timedelta = timedelta(days=30),
        trigger_interval: str | None = None,
    ):
        super().__init__(spark, location, trigger_interval)
        self.table, self.memory = table, state_ttl
        self._seen = BatchState(spark, f"{location}/seen")

    def start(self, records_df: DataFrame) -> StreamingQuery:
        self.table.create_for_batches(records_df.schema)
        return self._writer(records_df).foreachBatch(self.append_batch).start()

    def remembered(self, batch_id: int) -> DataFrame:
        """Return the previously seen IDs that a batch is deduplicated against."""
        return self._seen.before(batch_id, StructType.fromDDL(self._SEEN))

    def append_batch(self, records_df: DataFrame, batch_id: int) -> None:
        spark = records_df.sparkSession
        previous_ids_df = self.remembered(batch_id)
        seen_ids_df = records_df.select(previous_ids_df.columns).unionByName(
            previous_ids_df
        )
        n_rows, max_received_at = seen_ids_df.agg(
            count("*"), F.max("received_at")
        ).first()
        is_within_ttl = col("received_at") >= utc_literal(
            (max_received_at or utc_now()) - self.memory
        )

        with small_tasks(spark, n_rows), adaptive_broadcasts_only(spark):
            deduped_df = deduplicate_by_key(records_df, ["record_id"], ["received_at"])
            self.table.write_batch(
                deduped_df.join(previous_ids_df, "record_id", "left_anti"), batch_id
            )
            self._seen.save(batch_id, seen_ids_df.filter(is_within_ttl).distinct())

    def read(self) -> DataFrame:
        return self.table.read().drop("batch_id")


class ArrivalMonitor(ChangeLogJob):
    """Counts total, late and invalid-month records per file and arrival week.

    Weekly totals are summed from per-batch partial counts, so late data is never dropped.
    """

    SCHEMA = (
        "window_start timestamp_ntz, file_name string, n_rows bigint, n_bad_month bigint, "
        "n_late bigint, oldest_month date"
    )

    def start(self, records_df: DataFrame) -> StreamingQuery:
        metrics_df = records_df.select(
            week_start("received_at").cast("timestamp_ntz").alias("window_start"),
            "file_name",
            lit(1).alias("n_rows"),
            col(PERIOD).isNull().cast("int").alias("n_bad_month"),
            is_late_arrival(PERIOD, "received_at")
            .eqNullSafe(True)
            .cast("int")
            .alias("n_late"),
            col(PERIOD).alias("oldest_month"),
        )
        return self._writer(metrics_df).foreachBatch(self.log_batch).start()

    def resolve(self, changes_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(name).alias(name) for name in ("n_rows", "n_bad_month", "n_late")
        ]
        oldest_month = F.min("oldest_month").alias("oldest_month")
        return changes_df.groupBy("window_start", "file_name").agg(
            *sum_exprs, oldest_month
        )


class LatestLoanState(ChangeLogJob):
    """Maintains a table of the latest record for each loan. Records may arrive out of order.

    Each batch writes one row per loan in that batch, without reading any previous state.
    """

    SCHEMA = (
        f"{LOAN_ID} string, record_id bigint, month date, first_month date, {BALANCE} double, "
        f"{RATE} double, {STATUS} int, {EXIT_CODE} string, received_at timestamp_ntz"
    )

    def start(self, records_df: DataFrame) -> StreamingQuery:
        updates_df = keyed_records(records_df).withColumn("first_month", col("month"))
        updates_df = updates_df.select(StructType.fromDDL(self.SCHEMA).names)
        return self._writer(updates_df).foreachBatch(self.log_batch).start()

    def resolve(self, changes_df: DataFrame) -> DataFrame:
        record_struct = struct(
            "month", "received_at", "record_id", BALANCE, RATE, STATUS, EXIT_CODE
        )
        return (
            changes_df.groupBy(LOAN_ID)
            .agg(
                F.max(record_struct).alias("report"),
                F.min("first_month").alias("first_month"),
            )
            .select(LOAN_ID, "first_month", "report.*")
        )

    def read(self) -> DataFrame:
        return super().read().drop("received_at")


class LiveMonthlyTotals(StreamJob):
    """Updates ``MonthlyTotals`` after each batch. Late corrections are always applied."""

    def start(self, records_df: DataFrame) -> StreamingQuery:
        totals = MonthlyTotals(self.spark, self.location)
        writer = self._writer(records_df.select(*MonthlyTotals.INPUTS))
        return writer.foreachBatch(
            lambda batch_df, batch_id: totals.merge(batch_id, batch_df)
        ).start()

    def read(self) -> DataFrame:
        return MonthlyTotals(self.spark, self.location).read()


class DelinquencyAlerts(ChangeLogJob):
    """Emits an alert when a loan becomes seriously delinquent, once per delinquency episode.

    A record is accepted only if its month is later than every month already seen for the loan, so
    duplicates, restatements and late records neither trigger nor retract alerts. The state is a
    high-water mark per loan: its latest accepted month and status. Each batch writes state only
    for loans whose high-water mark advances.
    """

    _ALERT = (
        f"{LOAN_ID} string, month date, record_id bigint, received_at timestamp_ntz, {STATUS} int, "
        "previous_status int"
    )
    SCHEMA = f"{LOAN_ID} string, month date, {STATUS} int"

    @property
    def _alerts(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.location}/alerts")

    def start(self, records_df: DataFrame) -> StreamingQuery:
        statuses_df = keyed_records(records_df).select(
            *LOAN_MONTH_KEYS, "record_id", "received_at", STATUS
        )
        statuses_df = statuses_df.filter(col(STATUS).isNotNull())
        return self._writer(statuses_df).foreachBatch(self.check_batch).start()

    def check_batch(self, statuses_df: DataFrame, batch_id: int) -> None:
        """Write the alerts and state updates for a micro-batch.

        Only the first record per loan and month can be accepted, which bounds the rows per loan.
        The loan's state row is unioned in with a null ``received_at``, so it sorts first.
        """
        first_records_df = deduplicate_by_key(
            statuses_df, LOAN_MONTH_KEYS, ["received_at", "record_id"]
        )
        with staged(first_records_df, "first_reports") as first_records_df:
            state_df = self.log.read(
                before=batch_id, keys=first_records_df.select(LOAN_ID).distinct()
            )
            with staged(
                self._notable(first_records_df, state_df), "notable"
            ) as flagged_df:
                alerts_df = flagged_df.filter("is_alert").select(
                    StructType.fromDDL(self._ALERT).names
                )
                self._alerts.write(batch_id, alerts_df)
                self.log.write(batch_id, flagged_df.filter("is_mark"))

    def _notable(self, first_records_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Return the accepted records that trigger an alert or set a loan's new high-water mark."""
        arrival_window = Window.partitionBy(LOAN_ID).orderBy("received_at", "record_id")
        preceding_window = arrival_window.rowsBetween(Window.unboundedPreceding, -1)
        status = col(STATUS)
        previous_status = col("previous_status")
        is_alert = (status >= SERIOUS_DELINQUENCY_MONTHS) & (
            previous_status.isNull() | (previous_status < SERIOUS_DELINQUENCY_MONTHS)
        )
        return (
            first_records_df.unionByName(state_df, allowMissingColumns=True)
            .withColumn("reached", F.max("month").over(preceding_window))
            .filter(col("reached").isNull() | (col("month") > col("reached")))
            .withColumn("previous_status", lag(status).over(arrival_window))
            .withColumn("is_mark", lead("month").over(arrival_window).isNull())
            .withColumn("is_alert", is_alert)
            .filter("record_id IS NOT NULL AND (is_alert OR is_mark)")
        )

    def resolve(self, changes_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(changes_df, [LOAN_ID], [desc("month")])

    def read(self) -> DataFrame:
        return self._alerts.read(StructType.fromDDL(self._ALERT)).drop("batch_id")
