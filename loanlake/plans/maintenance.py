"""Table maintenance: remove duplicate rows caused by reruns and compact small files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    lit,
    pmod,
    struct,
    xxhash64,
)

from loanlake.layout import MONTH_PARTITION_COLUMNS
from loanlake.sinks.warehouse import CatalogTable
from loanlake.sources.parquet import read_with_schema
from loanlake.tasks import repartition_across_cluster
from loanlake.workspace import cached

ROWS_PER_FILE = 5_000_000


class RowCountMismatch(RuntimeError):
    """Raised when a rewritten output's row count does not reconcile with the original."""


def _verify_row_count(before: int | None, after: int | None) -> None:
    if (before or 0) != (after or 0):
        raise RowCountMismatch(
            f"{before} rows went in, but the result accounts for {after}"
        )


def collapse_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``processing_date``.

    Keeps the earliest date and stores the group size in ``n_copies``. Previously deduplicated rows
    contribute their existing ``n_copies``.
    """
    key_cols = [
        name for name in rows.columns if name not in ("processing_date", "n_copies")
    ]
    counted_df = _with_copy_count(rows)
    return (
        counted_df.groupBy(*key_cols)
        .agg(
            F.min("processing_date").alias("processing_date"),
            F.sum("n_copies").alias("n_copies"),
        )
        .select(counted_df.columns)
    )


def _with_copy_count(rows: DataFrame) -> DataFrame:
    if "n_copies" in rows.columns:
        return rows.fillna({"n_copies": 1})
    return rows.withColumn("n_copies", lit(1))


def deduplicate_table(table: CatalogTable, location: str) -> None:
    """Deduplicate an unpartitioned table. Pause its loads while this runs.

    Writes the deduplicated rows to ``location``, which must be new, and verifies the row count
    before switching the table to it in a single catalog update. The old files are retained, so a
    failure at any step causes no data loss.
    """
    spark, rows = table.spark, table.read()
    deduplicated_df = collapse_copies(rows)
    options = {**table.options, "path": location}
    deduplicated_df.write.format(table.format).options(**options).save()
    written_df = (
        spark.read.format(table.format)
        .schema(deduplicated_df.schema)
        .options(**options)
        .load()
    )
    _verify_row_count(
        *(
            _with_copy_count(df).agg(F.sum("n_copies")).first()[0]
            for df in (rows, written_df)
        )
    )
    table.add_columns(deduplicated_df.schema)
    table.move_to(location)


def compact_files(
    source_df: DataFrame, location: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact a Parquet scan into month partitions at a new location and verify the row count.

    A month with up to ``rows_per_file`` rows becomes exactly one file; larger months are salted
    across tasks in proportion to their size. The salt hashes the source file path and row index,
    so it also splits identical rows and is deterministic on task retry. Returns the data read back.
    """
    month = struct(*MONTH_PARTITION_COLUMNS).alias("_month")
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "_place"
    )
    salt = pmod("_place", ceil(col("_rows") / rows_per_file))
    # One row per calendar month, hence small enough to broadcast.
    with cached(
        source_df.groupBy(month).agg(count("*").alias("_rows"))
    ) as monthly_counts:
        expected_count = monthly_counts.agg(F.sum("_rows")).first()[0]
        with_counts_df = source_df.select("*", month, position_hash).join(
            broadcast(monthly_counts), "_month"
        )
        repartitioned_df = repartition_across_cluster(
            with_counts_df, "_month", salt
        ).select(source_df.columns)
        writer = repartitioned_df.write.option("maxRecordsPerFile", 2 * rows_per_file)
        writer.partitionBy(*MONTH_PARTITION_COLUMNS).parquet(location)
    compacted_df = read_with_schema(source_df.sparkSession, location, source_df.schema)
    _verify_row_count(expected_count, compacted_df.count())
    return compacted_df
