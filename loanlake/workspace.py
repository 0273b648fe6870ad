"""Scratch space on shared storage, and helpers for jobs that run multiple Spark actions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loanlake.storage import Folder

Result = TypeVar("Result")

_CONCURRENT_JOBS = 8


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps the library stores."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def generate_unique_name(label: str) -> str:
    """Return a name that is unique across runs and valid as a directory or table name."""
    return f"{label}_{uuid.uuid4().hex}"


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """A new location below ``spark.checkpoint.dir``, which every executor can reach.

    Without that setting it lies in the warehouse folder, which is shared as well. Frames that jobs
    return read from this space and so outlive the job; give the folder an expiry rule.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/loanlake.scratch"
    )
    return f"{root.rstrip('/')}/{generate_unique_name(label)}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    The result survives executor loss, is unaffected by later changes to its inputs, and has size
    statistics that Spark uses to decide whether to broadcast it.
    """
    return _stored(frame, new_scratch_location(frame.sparkSession, label))


@contextmanager
def staged(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame in a temporary directory that is deleted on exit."""
    with passing_folder(frame.sparkSession, label) as location:
        yield _stored(frame, location)


@contextmanager
def passing_folder(
    spark: SparkSession, label: str, below: str | None = None
) -> Iterator[str]:
    """Yield a unique temporary path under ``below`` or in scratch space, and delete it on exit."""
    location = (
        f"{below}/{generate_unique_name(label)}"
        if below
        else new_scratch_location(spark, label)
    )
    try:
        yield location
    finally:
        if (temp_dir := Folder(spark, location)).exists():
            temp_dir.system.delete_dir(temp_dir.base)


def _stored(frame: DataFrame, location: str) -> DataFrame:
    frame.write.mode("errorifexists").parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until exit. Lineage is preserved, so lost blocks are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
