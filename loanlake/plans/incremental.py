"""Incrementally maintained tables that handle late, duplicate and restated records.

Each table merges batches of curated records. Merges are idempotent for a given batch ID, so a
failed job or stream can safely replay a batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    rank,
    row_number,
    struct,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.types import StructType

from loanlake.frames import build_period_filter
from loanlake.functions.dates import month_index
from loanlake.functions.money import MONEY, cents
from loanlake.layout import (
    BALANCE,
    EXIT_CODE,
    LOAN_ID,
    MONTH_PARTITION_COLUMNS,
    PERIOD,
    RATE,
    STATUS,
)
from loanlake.operators.histories import (
    LOAN_MONTH_KEYS,
    has_valid_key,
    history,
    keyed_records,
    full_history_window,
)
from loanlake.operators.latest import arrival_sort_key, latest_per_key
from loanlake.session import adaptive_broadcasts_only
from loanlake.sinks.keyed import BatchLog, ChangeLog, KeyedTable
from loanlake.sizing import small_tasks
from loanlake.workspace import staged


class CurrentRecords:
    """The latest record for each loan and month, partitioned by month.

    Batches may arrive out of order: an older record never replaces a newer one. Records without a
    loan ID or a valid month are written to ``rejects``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = KeyedTable(
            spark, f"{location}/records", [LOAN_ID, PERIOD], MONTH_PARTITION_COLUMNS
        )
        self.rejects = BatchLog(spark, f"{location}/rejects")

    def merge(self, batch_id: int, records: DataFrame) -> None:
        """Upsert the latest record per key, rewriting only the month partitions that change."""
        self.rejects.write(batch_id, records.filter(~has_valid_key()))
        keys = list(self.table.keys)
        valid_df = records.filter(has_valid_key())
        changes = latest_per_key(valid_df, keys)
        n_rows = records.count()
        if self.table.exists():
            existing_df = self.table.folders_of(valid_df).select(
                *keys, arrival_sort_key().alias("_held")
            )
            changes = changes.join(existing_df, keys, "left").filter(
                _is_newer_than(col("_held"))
            )
            n_rows += existing_df.count()
        with small_tasks(records.sparkSession, n_rows), adaptive_broadcasts_only(
            records.sparkSession
        ):
            self.table.upsert(changes.select(records.columns))


def _is_newer_than(existing_sort_key: Column) -> Column:
    return existing_sort_key.isNull() | (arrival_sort_key() > existing_sort_key)


class MonthlyTotals:
    """Monthly loan counts, flag counts and balances, based on the latest record per loan and month.

    Each batch logs its records' contributions and a net delta per month: the new contributions
    minus those of the records they restate. Monthly totals are the sum of these deltas, so write
    volume is proportional to batch size. Batch IDs must be increasing.
    """

    _FLAGS = {
        f"n_{kind}": f"is_{kind}" for kind in ("delinquent", "prepaid", "defaulted")
    }
    INPUTS = (LOAN_ID, PERIOD, "received_at", "record_id", BALANCE, *_FLAGS.values())
    _MEASURES = ("n_loans", *_FLAGS, "upb")
    # Month comes first so the log files are sorted by it and month filters skip most data pages.
    _KEY = ["month", LOAN_ID]
    _TOTALS = (
        "month date, n_loans bigint, n_delinquent bigint, n_prepaid bigint, n_defaulted bigint, "
        f"upb {MONEY}, last_batch int, reporting_year int"
    )

    def __init__(self, spark: SparkSession, location: str):
        self._contributions = BatchLog(spark, f"{location}/contributions")
        self._differences = BatchLog(spark, f"{location}/differences")
        self._totals = KeyedTable(
            spark, f"{location}/totals", ["month"], ["reporting_year"]
        )
        self._schema = StructType.fromDDL(self._TOTALS)

    def read(self) -> DataFrame:
        """Return the stored totals. ``last_batch`` is the last batch that updated each month."""
        return self._totals.read(self._schema).drop("reporting_year")

    def merge(self, batch_id: int, records: DataFrame) -> None:
        """Update the totals for only the months affected by the batch."""
        incoming_df = self._contributions.write(batch_id, self._contributed(records))
        month_filter = build_period_filter(incoming_df, col("month"))
        previous_df = self._contributions.before(batch_id, incoming_df.schema).filter(
            month_filter
        )
        deltas = self._differences.write(batch_id, self._net(incoming_df, previous_df))
        sum_exprs = [F.sum(name).alias(name) for name in self._MEASURES]
        totals = (
            self._differences.read(deltas.schema)
            .filter(month_filter)
            .groupBy("month", year("month").alias("reporting_year"))
            .agg(F.max("batch_id").alias("last_batch"), *sum_exprs)
        )
        self._totals.upsert(totals.to(self._schema))

    def _contributed(self, records: DataFrame) -> DataFrame:
        """Compute the measures contributed by the batch's latest record per loan and month."""
        return latest_per_key(keyed_records(records), self._KEY).select(
            *self._KEY,
            "received_at",
            "record_id",
            lit(1).alias("n_loans"),
            *(
                when(col(flag), 1).otherwise(0).alias(name)
                for name, flag in self._FLAGS.items()
            ),
            zeroifnull(cents(BALANCE)).alias("upb"),
        )

    def _net(self, incoming_df: DataFrame, previous_df: DataFrame) -> DataFrame:
        """Compute monthly deltas: new or updated contributions minus those they supersede."""
        matched_df = previous_df.join(incoming_df, self._KEY, "left_semi")
        existing_df = latest_per_key(matched_df, self._KEY).select(
            *self._KEY,
            arrival_sort_key().alias("held_arrival"),
            struct(*self._MEASURES).alias("held"),
        )
        delta_exprs = [
            F.sum(col(name) - zeroifnull(col("held")[name])).alias(name)
            for name in self._MEASURES
        ]
        changes = incoming_df.join(existing_df, self._KEY, "left").filter(
            _is_newer_than(col("held_arrival"))
        )
        return changes.groupBy("month").agg(*delta_exprs)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each loan's versions from the latest batch that included the loan."""
    batch_rank = rank().over(Window.partitionBy(LOAN_ID).orderBy(desc("derived_in")))
    return versions.withColumn("age", batch_rank).filter("age = 1")


class StateHistory:
    """SCD Type 2 history of each loan's status, rate and exit code.

    A late record can split a version at any point, so the monthly facts are retained and each
    batch recomputes versions for only the loans it contains. Batch IDs must be increasing.
    """

    _TRACKED = (STATUS, RATE, EXIT_CODE)
    _STATE = f"{STATUS} int, {RATE} double, {EXIT_CODE} string"
    _FACTS = f"{LOAN_ID} string, month date, received_at timestamp_ntz, record_id bigint, {_STATE}"
    _VERSIONS = (
        f"{LOAN_ID} string, valid_from date, valid_to date, is_current boolean, n_months bigint, "
        f"{_STATE}, derived_in int"
    )

    def __init__(self, spark: SparkSession, location: str):
        deduplicate = partial(latest_per_key, keys=LOAN_MONTH_KEYS)
        self._facts = ChangeLog(spark, f"{location}/facts", self._FACTS, deduplicate)
        self._versions = ChangeLog(
            spark, f"{location}/versions", self._VERSIONS, _get_latest_versions
        )

    def read(self) -> DataFrame:
        return self._versions.read().drop("derived_in")

    def merge(self, batch_id: int, records: DataFrame) -> None:
        """Log the batch's facts and recompute the versions of the affected loans."""
        facts = self._facts.write(
            batch_id, latest_per_key(keyed_records(records), LOAN_MONTH_KEYS)
        )
        with staged(
            facts.select(LOAN_ID).distinct(), "mentioned_loans"
        ) as affected_loans:
            monthly_facts = self._facts.read(keys=affected_loans).withColumn(
                "month_no", month_index("month")
            )
            versions = self._derive(monthly_facts).withColumn(
                "derived_in", lit(batch_id)
            )
            self._versions.write(batch_id, versions)

    def compact(self) -> None:
        """Compact the logs so later batches and readers skip superseded facts and versions."""
        self._facts.compact()
        self._versions.compact()

    def _derive(self, monthly_facts: DataFrame) -> DataFrame:
        """Build one version per state change, each valid until the next version starts."""
        state = struct(*self._TRACKED)
        version_starts = monthly_facts.select(
            "*",
            row_number().over(history()).alias("row_no"),
            (count("*").over(full_history_window()) + 1).alias("end_no"),
            state.eqNullSafe(lag(state).over(history())).alias("unchanged"),
        ).filter(~col("unchanged"))
        valid_to = lead("month").over(history())
        next_row_no = coalesce(lead("row_no").over(history()), col("end_no"))
        return version_starts.select(
            LOAN_ID,
            col("month").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            (next_row_no - col("row_no")).alias("n_months"),
            *self._TRACKED,
        )
