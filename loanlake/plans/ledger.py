"""The load ledger: a persistent, append-only log of which files have been loaded."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, xxhash64
from pyspark.sql.types import StructType

from loanlake.functions.dates import utc_literal
from loanlake.functions.paths import is_feed_file
from loanlake.sources.parquet import read_with_schema

STARTED = "started"
LOADED = "loaded"
FAILED = "failed"
# Between STARTED and LOADED: the file's dataset is complete and is being appended to the table.
APPENDING = "appending"
# The file has been written to the landing zone. These entries are the zone's inventory.
LANDED = "landed"
# All members of an archive have landed. The entry is keyed by the archive's location.
UNPACKED = "unpacked"

_ENTRY_SCHEMA = (
    "entry_id bigint, run_id bigint, landing_path string, load_state string, "
    "logged_at timestamp_ntz"
)


def generate_run_id() -> int:
    """Return a timestamp-based run ID that sorts after those of earlier runs."""
    return time.time_ns()


@dataclass(frozen=True)
class Ledger:
    spark: SparkSession
    location: str

    def entries(self) -> DataFrame:
        return read_with_schema(
            self.spark, self.location, StructType.fromDDL(_ENTRY_SCHEMA)
        )

    def paths(self, state: str) -> DataFrame:
        """Return each distinct ``landing_path`` that reached ``state`` in any run."""
        return (
            self.entries()
            .filter(col("load_state") == state)
            .select("landing_path")
            .distinct()
        )

    def append(self, entries: DataFrame) -> None:
        entries.to(StructType.fromDDL(_ENTRY_SCHEMA)).write.mode("append").parquet(
            self.location
        )

    def record(self, files: DataFrame, state: str, run_id: int) -> None:
        """Append an entry with the given state and run ID for each ``file_path``."""
        entries = files.select(
            xxhash64(lit(run_id), "file_path", lit(state)).alias("entry_id"),
            lit(run_id).alias("run_id"),
            col("file_path").alias("landing_path"),
            lit(state).alias("load_state"),
            utc_literal().alias("logged_at"),
        )
        self.append(entries)


def summarize_load_attempts(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries per path. A later failure does not reset ``is_loaded``."""
    state = col("load_state")
    latest_entry = F.max(struct("logged_at", "entry_id", "load_state", "run_id"))
    return (
        entries.distinct()
        .groupBy("landing_path")
        .agg(
            bool_or(state == LOADED).alias("is_loaded"),
            count_if(state == STARTED).alias("n_attempts"),
            count_if(state == FAILED).alias("n_failures"),
            latest_entry["load_state"].alias("last_state"),
            latest_entry["run_id"].alias("last_run_id"),
        )
    )


def find_pending_loads(landed: DataFrame, entries: DataFrame, source: str) -> DataFrame:
    """Return the source's landed text files that are not yet loaded, with their attempt summary."""
    return (
        landed.filter(is_feed_file(source, col("landing_path")))
        .join(summarize_load_attempts(entries), "landing_path", "left")
        .fillna({"is_loaded": False, "n_attempts": 0, "n_failures": 0})
        .filter(~col("is_loaded"))
        .drop("is_loaded")
    )
