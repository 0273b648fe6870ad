"""Loads that can resume after an interruption at any point without losing or duplicating rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from loanlake.frames import build_range_filter, named, make_unique_column_name
from loanlake.plans.ledger import (
    APPENDING,
    FAILED,
    LOADED,
    STARTED,
    Ledger,
    generate_run_id,
)
from loanlake.plans.load import Outputs, curate_for_load, curated_once
from loanlake.plans.outcomes import store_outcomes
from loanlake.profiles import SourceProfile
from loanlake.tasks import repartition_across_cluster
from loanlake.workspace import staged, utc_now

_COPIES_PER_BLOCK = 100_000


@dataclass(frozen=True)
class ResumableLoad:
    """Loads each file exactly once, regardless of where or how often earlier runs were interrupted.

    ``read`` maps a DataFrame of files to their raw rows, each tagged with its ``dataset``. A ledger
    entry is recorded before a file's dataset is written, and before and after its rows are
    appended. An interrupted append resumes from the dataset, which holds the exact rows being
    appended. Rules are not re-evaluated, so non-deterministic ones (current time, random numbers)
    cannot create duplicates. Files are split into ``n_batches`` batches, with progress recorded
    after each. Concurrent runs are not supported.
    """

    profile: SourceProfile
    read: Callable[[DataFrame], DataFrame]
    outputs: Outputs
    ledger: Ledger
    n_batches: int = 1

    def run(self, files: DataFrame, run_time: datetime | None = None) -> DataFrame:
        """Load the files returned by ``name_datasets`` and return a per-file report.

        The report's ``status`` is ``loaded``, ``resumed``, ``skipped`` or ``collision``.
        """
        run_time = run_time or utc_now()
        run_id = generate_run_id()
        report, counts = store_outcomes(
            self._plan(files), "files", ["loaded", "resumed", "skipped"], ["collision"]
        )
        pending_df = report.filter(col("status").isin("loaded", "resumed"))
        if counts["resumed"] and self.outputs.table.exists():
            interrupted_df = pending_df.filter("was_appending")
            pending_df = pending_df.filter("NOT was_appending")
            if not interrupted_df.isEmpty():
                self._finish_append(interrupted_df)
                self.ledger.record(interrupted_df, LOADED, run_id)

        for batch_id in range(self.n_batches):
            batch = pending_df.filter(
                pmod(xxhash64("file_path"), lit(self.n_batches)) == batch_id
            )
            # Create the table for downstream readers even if the first run has no files.
            if not (self.outputs.table.exists() and batch.isEmpty()):
                self._load(batch, run_time, run_id)
        return report.drop("was_appending")

    def _plan(self, files: DataFrame) -> DataFrame:
        state = col("load_state")
        attempted_files = (
            self.ledger.entries()
            .filter(state.isin(STARTED, APPENDING, LOADED))
            .groupBy(col("landing_path").alias("file_path"))
            .agg(
                bool_or(state == LOADED).alias("is_loaded"),
                F.max(struct("run_id", (state == APPENDING).alias("got_there"))).alias(
                    "last"
                ),
            )
        )
        status = (
            when(col("is_loaded"), "skipped")
            .when(col("collides"), "collision")
            .when(col("is_loaded").isNotNull(), "resumed")
            .otherwise("loaded")
        )
        return (
            files.join(attempted_files, "file_path", "left")
            .withColumns(
                {"status": status, "was_appending": expr("last.got_there IS TRUE")}
            )
            .drop("collides", "is_loaded", "last")
        )

    def _load(self, batch: DataFrame, run_time: datetime, run_id: int) -> None:
        self.ledger.record(batch, STARTED, run_id)
        try:
            with curated_once(
                self.read(batch), self.profile, run_time, "dataset"
            ) as curated_df:
                self.outputs.datasets.replace(curated_df, batch)
                self.ledger.record(batch, APPENDING, run_id)
                self.outputs.table.write(curated_df)
        except Exception:
            self.ledger.record(batch, FAILED, run_id)
            raise
        self.ledger.record(batch, LOADED, run_id)

    def _finish_append(self, files: DataFrame) -> None:
        """Append the rows from the files' datasets that are missing from the table.

        Filters on dataset name and run time prune the table scan to the interrupted attempt's
        files. Row counts identify datasets that were appended fully or not at all; only the rest
        are compared row by row.
        """
        schema = curate_for_load(
            self.read(files).limit(0), self.profile, None, "dataset"
        ).schema
        source_df = _filter_by_datasets(self.outputs.datasets.read(schema), files)
        source_df = source_df.filter(build_range_filter(files, "dataset"))
        pruning_columns = [
            name for name in ("dataset", "processing_date") if name in schema.names
        ]
        target_df = _filter_by_datasets(
            self.outputs.table.read().filter(
                build_range_filter(source_df, *pruning_columns)
            ),
            files,
        )

        source_counts, target_counts = (
            df.groupBy("dataset").count() for df in (source_df, target_df)
        )
        counts = source_counts.join(
            target_counts.toDF("dataset", "held"), "dataset", "left"
        )
        with staged(counts, "appended") as counts:
            missing_datasets = counts.filter("held IS NULL")
            partial_datasets = counts.filter("held != count")
            missing_rows = _find_missing_rows(
                _filter_by_datasets(source_df, partial_datasets),
                _filter_by_datasets(target_df, partial_datasets),
            )
            self.outputs.table.write(
                _filter_by_datasets(source_df, missing_datasets).unionByName(
                    missing_rows
                )
            )


def _filter_by_datasets(df: DataFrame, datasets: DataFrame) -> DataFrame:
    return df.join(datasets.select("dataset"), "dataset", "left_semi")


def _find_missing_rows(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return source rows missing from the target, preserving duplicates like ``EXCEPT ALL``."""
    count_column = make_unique_column_name(
        [*source_df.columns, *target_df.columns], "_copies"
    )
    net_counts = (
        source_df.withColumn(count_column, lit(1))
        .unionByName(
            target_df.withColumn(count_column, lit(-1)), allowMissingColumns=True
        )
        .groupBy(*map(named, source_df.columns))
        .agg(F.sum(count_column).alias(count_column))
    )
    return _replicate_rows(net_counts.filter(col(count_column) > 0), count_column)


def _replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, splitting large counts into blocks across tasks."""
    block_size = lit(_COPIES_PER_BLOCK)
    blocks = df.withColumn(
        "_start", explode(sequence(lit(0), col(count_column) - 1, block_size))
    )
    copies_in_block = least(col(count_column) - col("_start"), block_size)
    return (
        repartition_across_cluster(blocks, *blocks.columns)
        .withColumn("_copy", explode(sequence(lit(1), copies_in_block)))
        .drop(count_column, "_start", "_copy")
    )
