"""Parquet sinks updated batch by batch by incremental and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import IntegerType, StructField, StructType

from loanlake.frames import create_empty_df, build_period_filter, build_range_filter
from loanlake.sinks.parquet import overwrite_partitions
from loanlake.sources.parquet import read_with_schema
from loanlake.storage import Folder
from loanlake.workspace import staged


@dataclass(frozen=True)
class KeyedTable:
    """A table partitioned by period and upserted by key. Each key must stay in one partition."""

    spark: SparkSession
    location: str
    keys: Sequence[str]
    folders: Sequence[str]

    def exists(self) -> bool:
        return Folder(self.spark, self.location).exists()

    def read(self, schema: StructType) -> DataFrame:
        return read_with_schema(self.spark, self.location, schema)

    def folders_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions that ``df`` touches, pruning all others."""
        return self.read(df.schema).filter(
            build_period_filter(df, concat_ws("/", *self.folders))
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, replacing all existing rows with matching keys.

        Only the affected partitions are read and rewritten, and they are swapped in after
        every task has succeeded.
        """
        if not self.exists():
            overwrite_partitions(df, self.location, self.folders)
            return
        with staged(df, "changes") as changes:
            unchanged = self.folders_of(changes).join(
                changes, list(self.keys), "left_anti"
            )
            merged = unchanged.unionByName(changes).select(df.columns)
            overwrite_partitions(merged, self.location, self.folders)


@dataclass(frozen=True)
class BatchLog:
    """A log partitioned by ``batch_id``. Rewriting a batch overwrites its partition."""

    spark: SparkSession
    location: str

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return it read back from storage."""
        df.write.mode("overwrite").parquet(f"{self.location}/batch_id={batch_id}")
        return self.batch(batch_id, df.schema)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch was committed, based on its ``_SUCCESS`` marker."""
        return Folder(self.spark, self.location).exists(f"batch_id={batch_id}/_SUCCESS")

    def last(self) -> int | None:
        """Return the highest committed batch ID, or ``None`` if there is none."""
        names = (path for path, _ in Folder(self.spark, self.location).entries())
        batch_ids = [
            int(name.partition("=")[2])
            for name in names
            if name.startswith("batch_id=")
        ]
        return next(filter(self.has, sorted(batch_ids, reverse=True)), None)

    def read(self, schema: StructType) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        log_schema = StructType(
            [*schema.fields, StructField("batch_id", IntegerType())]
        )
        return read_with_schema(self.spark, self.location, log_schema)

    def batch(self, batch_id: int, schema: StructType) -> DataFrame:
        return read_with_schema(
            self.spark, f"{self.location}/batch_id={batch_id}", schema
        )

    def before(self, batch_id: int, schema: StructType) -> DataFrame:
        """Read only earlier batches, so a replayed batch never sees its own output."""
        return self.read(schema).filter(col("batch_id") < batch_id).drop("batch_id")


class ChangeLog:
    """A merge-on-read table in which each batch writes only its own changes.

    ``resolve`` reduces change rows matching the DDL ``schema`` to the current state. Run
    ``compact`` periodically to save that state as a snapshot that readers can start from.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self._changes = BatchLog(spark, f"{location}/changes")
        self._snapshots = BatchLog(spark, f"{location}/snapshots")
        self._schema = StructType.fromDDL(schema)
        self._resolve = resolve

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write and return a batch's changes, overwriting any previous attempt."""
        return self._changes.write(batch_id, df.to(self._schema))

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` a batch and filtered to ``keys``."""
        snapshot_id = self._snapshots.last() or 0
        changes = self._changes.read(self._schema).filter(
            col("batch_id") >= snapshot_id
        )
        if before is not None:
            if before < snapshot_id:
                raise ValueError(
                    f"Batch {before} has been compacted, and cannot be repeated"
                )
            changes = changes.filter(col("batch_id") < before)
        df = changes.drop("batch_id").union(
            self._snapshots.batch(snapshot_id, self._schema)
        )
        if keys is not None:
            df = df.filter(build_range_filter(keys, *keys.columns))
            df = df.join(keys, keys.columns, "left_semi")
        return self._resolve(df).select(self._schema.names)

    def compact(self) -> None:
        """Compact all batches into a snapshot, except the latest, which may still be replayed."""
        last_batch_id = self._changes.last() or 0
        if last_batch_id > (self._snapshots.last() or 0):
            self._snapshots.write(last_batch_id, self.read(before=last_batch_id))


@dataclass(frozen=True)
class BatchState:
    """Double-buffered state passed between batches with consecutive IDs starting at 0.

    Batches alternate between two directories. A batch's input state therefore stays intact
    until the next batch starts, so the batch can be replayed after any failure.
    """

    spark: SparkSession
    location: str

    def before(self, batch_id: int, schema: StructType) -> DataFrame:
        if batch_id == 0:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self._folder(batch_id - 1))

    def save(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.location}/{'odd' if batch_id % 2 else 'even'}"
