"""File-level quality checks: schema drift, redeliveries, landing audits and load reconciliation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    max_by,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import StructType

from loanlake.functions.paths import raw_prefix
from loanlake.layout import FEED_COLUMNS, FEED_SCHEMA, LOAN_ID, PERIOD
from loanlake.operators.archives import expand_archives, flat_map_members
from loanlake.operators.ranking import with_preceding_row_count
from loanlake.plans.acquire import resolve_path_conflicts
from loanlake.profiles import SourceProfile
from loanlake.sinks.landing import as_files
from loanlake.sizing import small_tasks
from loanlake.sources.delimited import (
    count_fields,
    is_non_blank,
    split_fields,
    with_parsed,
)
from loanlake.storage import CHUNK_BYTES
from loanlake.workspace import materialize


def detect_schema_drift(
    files: DataFrame, lines: DataFrame, profile: SourceProfile
) -> DataFrame:
    """Per delivery, count lines with missing or extra fields and find the most common field count.

    The reader silently pads or truncates such lines. That handles occasional malformed lines but
    would mask a source schema change, which is flagged here as ``has_drifted``.
    """
    n_expected = len(profile.schema)
    n_fields = col("n_fields")
    n_lines = col("count")
    field_stats = (
        lines.filter(is_non_blank("line_text"))
        .groupBy(
            "file_id",
            count_fields(col("line_text"), profile.separator).alias("n_fields"),
        )
        .count()
        .groupBy("file_id")
        .agg(
            F.sum(n_lines).alias("n_lines"),
            F.sum(when(n_fields < n_expected, n_lines)).alias("n_short"),
            F.sum(when(n_fields > n_expected, n_lines)).alias("n_long"),
            max_by(n_fields, struct(n_lines, n_fields)).alias("usual_fields"),
        )
    )
    return (
        files.select("file_id", "file_path")
        .join(field_stats, "file_id", "full")
        .fillna(0, ["n_lines", "n_short", "n_long"])
        .withColumn("has_drifted", (col("usual_fields") != n_expected).eqNullSafe(True))
    )


def diff_redeliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the loan months added, removed or changed between successive deliveries of a file.

    Each line appears in up to two comparisons, once as the newer side and once as the older, and a
    single aggregation matches the two sides. Only lines whose text differs are fully parsed.
    """
    key_columns = [LOAN_ID, PERIOD]
    is_newer = col("file_id") == col("newer_id")
    old, new = col("old"), col("new")

    def get_last_line(condition: Column) -> Column:
        return max_by("line_text", when(condition, col("line_id")))

    line_pairs = (
        lines.join(_pair_successive_deliveries(files), "file_id")
        .withColumn(
            "key",
            split_fields(
                "line_text", StructType([FEED_SCHEMA[c] for c in key_columns])
            ),
        )
        .groupBy(col("newer_id").alias("file_id"), "file_path", "key")
        .agg(
            get_last_line(~is_newer).alias("old"), get_last_line(is_newer).alias("new")
        )
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    in_both = old.isNotNull() & new.isNotNull()
    diff_columns = [
        when(in_both & ~old[name].eqNullSafe(new[name]), name) for name in FEED_COLUMNS
    ]
    return (
        line_pairs.filter(~old.eqNullSafe(new))
        .transform(with_parsed, "old", "old", FEED_SCHEMA)
        .transform(with_parsed, "new", "new", FEED_SCHEMA)
        .filter(~old.eqNullSafe(new))
        .withColumns(
            {
                "change": change_type,
                "changed_columns": array_compact(array(*diff_columns)),
            }
        )
        .select("file_id", "key.*", "file_path", "change", "changed_columns")
        .dropna(subset=key_columns)
    )


def _pair_successive_deliveries(files: DataFrame) -> DataFrame:
    """Return one row per ``file_id`` in each pair of successive deliveries, keyed by ``newer_id``.

    The pairs are materialized so Spark knows their size and can avoid shuffling the lines by file.
    """
    ranked = with_preceding_row_count(
        files, "no", ["file_path"], ["delivered_at", "file_id"]
    )
    newer = ranked.select("file_path", "no", col("file_id").alias("newer_id"))
    older = ranked.select("file_path", (col("no") + 1).alias("no"), "file_id")
    pairs = newer.join(older, ["file_path", "no"]).select(
        "file_path", "newer_id", explode(array("file_id", "newer_id")).alias("file_id")
    )
    return materialize(pairs, "comparisons")


def audit_landing_zone(
    archives: DataFrame, landed_files: DataFrame, source: str
) -> DataFrame:
    """Compare a source's landed ``file_bytes`` with the corresponding archive members.

    ``status`` is ``same``, ``truncated``, ``different``, ``not_landed`` or ``orphan``. Most paths
    are classified by size and checksum. An archive is reopened only if a member is larger than its
    landed file, to check whether that file is a prefix of the member.
    """
    actual = landed_files.filter(
        col("landing_path").startswith(raw_prefix(source))
    ).select(
        "landing_path",
        octet_length("file_bytes").cast("bigint").alias("landed_bytes"),
        sha2("file_bytes", 256).alias("landed_sha256"),
    )
    member_keys = ["landing_path", "archive_id", "part", "part_pos"]
    with as_files(archives) as files:
        expected = resolve_path_conflicts(
            expand_archives(files).filter(~col("failed")), source
        )
        expected = expected.select(
            *member_keys, "sha256", col("n_bytes").alias("expected_bytes")
        )
        joined = materialize(expected.join(actual, "landing_path", "full"), "audit")
        undersized = joined.filter("landed_bytes < expected_bytes").select(
            *member_keys, "landed_bytes"
        )
        prefix_hashes = flat_map_members(
            files, undersized, _hash_prefix, "landing_path string, beginning string"
        )
        prefix_hashes = materialize(prefix_hashes, "beginnings")
    status = (
        when(col("landed_bytes").isNull(), "not_landed")
        .when(col("expected_bytes").isNull(), "orphan")
        .when(col("sha256") == col("landed_sha256"), "same")
        .when(col("beginning") == col("landed_sha256"), "truncated")
        .otherwise("different")
    )
    return joined.join(prefix_hashes, "landing_path", "left").select(
        "landing_path",
        status.alias("status"),
        "archive_id",
        "expected_bytes",
        "landed_bytes",
    )


def _hash_prefix(
    content: BinaryIO, landing_path: str, landed_bytes: int
) -> Iterator[tuple]:
    """Yield the landing path and the SHA-256 of the member's first ``landed_bytes`` bytes."""
    digest = hashlib.sha256()
    while chunk := content.read(min(landed_bytes, CHUNK_BYTES)):
        digest.update(chunk)
        landed_bytes -= len(chunk)
    yield landing_path, digest.hexdigest()


def reconcile_outputs(outputs: DataFrame) -> DataFrame:
    """Reconcile the datasets with the table by dataset and month; see ``Outputs.read_both``.

    A table row is stale if its dataset has no identical row, e.g. after a corrected redelivery.
    With no stale rows, ``status`` is ``match``, or ``repeated`` if the row counts differ. The
    report is materialized so the comparison runs once, in tasks sized for full-width rows.
    """
    in_table = col("sink") == "table"
    n_dataset = col("dataset_rows")
    n_table = col("table_rows")
    row_counts = outputs.groupBy(*outputs.drop("sink", "file_id").columns).agg(
        count_if(~in_table).alias("dataset_rows"),
        count_if(in_table).alias("table_rows"),
    )
    status = (
        when(col("stale_rows") > 0, "stale")
        .when(n_dataset == n_table, "match")
        .otherwise("repeated")
    )
    report = (
        row_counts.groupBy("dataset", col(PERIOD).alias("month"))
        .agg(
            F.sum(n_dataset).alias("dataset_rows"),
            F.sum(n_table).alias("table_rows"),
            F.sum(when(n_dataset == 0, n_table).otherwise(0)).alias("stale_rows"),
        )
        .withColumn("status", status)
    )
    with small_tasks(outputs.sparkSession, 2 * outputs.filter(in_table).count()):
        return materialize(report, "reconciled")
