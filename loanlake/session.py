"""Spark session configuration for loanlake jobs.

Only ``get_or_create_session`` applies the performance defaults, and existing session values take
precedence. Settings that limit a job's memory usage apply only while that job runs.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import SparkSession

# Performance tuning only; these never affect results.
DEFAULTS = {
    # A full feed row has about 40 sparse columns. With whole-stage codegen, the JVM spends longer
    # compiling than processing them. Narrower plans, including all analyses, still use it.
    "spark.sql.codegen.maxFields": "30",
    # A few megabytes can represent thousands of output files, too many for a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep a sketch per month or file in memory, avoiding the sort-based fallback at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# Spark's defaults are sized for a cluster. In local mode, these are set to the number of cores.
_PARALLELISM_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"

# Maps (session, config key) to the original value and the stack of active overrides.
_overrides: dict[tuple[SparkSession, str], tuple[str | None, list[str]]] = {}
_overrides_lock = threading.Lock()


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size-valued setting, such as ``64MB``, in bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark settings. Contexts may nest or overlap across threads."""

    def remove_override(key: str, value: str) -> None:
        with _overrides_lock:
            original_value, active_values = _overrides[spark, key]
            active_values.pop(-1 - active_values[::-1].index(value))
            if not active_values:
                del _overrides[spark, key]
            if (
                effective_value := (
                    active_values[-1] if active_values else original_value
                )
            ) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, effective_value)

    with ExitStack() as stack:
        for key, value in settings.items():
            with _overrides_lock:
                original_value = spark.conf.get(key, None)
                spark.conf.set(key, str(value))
                _overrides.setdefault((spark, key), (original_value, []))[1].append(
                    str(value)
                )
            stack.callback(remove_override, key, str(value))
        yield


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which unhinted joins broadcast based only on AQE runtime statistics.

    Spark's static estimate uses compressed file size, which can be 1% of the in-memory size.
    """
    threshold = spark.conf.get(
        _ADAPTIVE_BROADCAST_THRESHOLD_KEY, None
    ) or spark.conf.get(BROADCAST_THRESHOLD_KEY)
    return overridden(
        spark,
        {_ADAPTIVE_BROADCAST_THRESHOLD_KEY: threshold, BROADCAST_THRESHOLD_KEY: -1},
    )


def _set_conf_if_missing(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the performance defaults to a session without overriding existing values."""
    sc = spark.sparkContext
    _set_conf_if_missing(spark, DEFAULTS)
    if sc.master.startswith("local"):
        _set_conf_if_missing(
            spark, dict.fromkeys(_PARALLELISM_KEYS, str(sc.defaultParallelism))
        )
    return spark


def isolate_appends(spark: SparkSession) -> None:
    """Isolate this application's appends from uncommitted output left by a killed application.

    Task output is staged in ``_temporary/<attempt>`` until the job commits that whole directory.
    Every application defaults to attempt 0, so one could otherwise commit another's rows too.
    """
    start_seconds = spark.sparkContext.startTime // 1000
    _set_conf_if_missing(
        spark, {"mapreduce.job.application.attempt.id": str(start_seconds % 2**31)}
    )


def get_or_create_session(settings: Mapping[str, object] | None = None) -> SparkSession:
    """Return the active session or create one, with ``settings`` overriding the defaults."""
    builder = SparkSession.builder.appName("loanlake").config(map=dict(settings or {}))
    return apply_defaults(builder.getOrCreate())
