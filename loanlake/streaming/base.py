"""Base classes for streaming jobs, with shared checkpoint and trigger configuration."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanlake.sinks.keyed import ChangeLog


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output under ``location``.

    By default it processes all available data and stops, which suits scheduled runs. Set
    ``trigger_interval``, e.g. ``"5 minutes"``, to keep it running on a processing-time trigger.
    """

    def __init__(
        self, spark: SparkSession, location: str, trigger_interval: str | None = None
    ):
        self.spark = spark
        self.location = location
        self._trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )

    @abstractmethod
    def start(self, *streams: DataFrame) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = stream.writeStream.trigger(**self._trigger)
        return writer.option("checkpointLocation", f"{self.location}/progress")


class ChangeLogJob(StreamJob):
    """A job that stores state in a ``ChangeLog`` of ``SCHEMA``, so writes scale with batch size."""

    SCHEMA: str

    @property
    def log(self) -> ChangeLog:
        return ChangeLog(
            self.spark, f"{self.location}/state", self.SCHEMA, self.resolve
        )

    @abstractmethod
    def resolve(self, changes_df: DataFrame) -> DataFrame:
        """Merge ``SCHEMA`` rows from any number of batches into one row per key."""

    def log_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        self.log.write(batch_id, self.resolve(changes_df))

    def read(self) -> DataFrame:
        return self.log.read()
