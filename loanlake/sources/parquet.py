"""Read month-partitioned Parquet datasets and Parquet files listed in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from loanlake.frames import create_empty_df
from loanlake.layout import MONTH_PARTITION_COLUMNS
from loanlake.sizing import estimate_task_count
from loanlake.storage import Folder, open_file
from loanlake.tasks import flat_map, repartition_across_cluster

_ROWS_PER_BATCH = 10_000


def read_with_schema(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a dataset with a known schema, returning no rows if it is empty or does not exist."""
    if not Folder(spark, location).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(location).select(*schema.names)


def read_monthly(
    spark: SparkSession, location: str, merge_schema: bool = False
) -> DataFrame:
    """Read a month-partitioned dataset using the schema stored in its files.

    Use ``merge_schema`` if mapping rules were added over time. The newer columns are then null in
    rows from older files. Schema merging reads every file's footer.
    """
    df = spark.read.option("mergeSchema", merge_schema).parquet(location)
    return df.withColumns(
        {name: col(name).cast("int") for name in MONTH_PARTITION_COLUMNS}
    )


def read_month_range(
    spark: SparkSession, location: str, start_month: date, end_month: date
) -> DataFrame:
    """Read ``start_month`` through ``end_month`` inclusive, pruning all other partitions."""
    year_month = col("reporting_year") * 100 + col("reporting_month")
    in_range = year_month.between(
        start_month.year * 100 + start_month.month,
        end_month.year * 100 + end_month.month,
    )
    return read_monthly(spark, location).where(in_range)


def is_parquet(location: str) -> bool:
    """Return whether a file has a readable Parquet footer."""
    with open_file(location) as stream:
        try:
            pq.read_metadata(stream)
        except pa.ArrowInvalid:
            return False
    return True


def _read_footers(files_df: DataFrame) -> tuple[StructType | None, int]:
    """Return the merged schema and total row count. Only distinct schemas are collected."""

    def read_footer(location: str) -> Iterator[tuple]:
        with open_file(location) as stream:
            parquet_file = pq.ParquetFile(stream)
            schema = parquet_file.schema.to_arrow_schema().remove_metadata()
            yield schema.serialize().to_pybytes(), parquet_file.metadata.num_rows

    locations_df = repartition_across_cluster(files_df.select("location"), "location")
    footers_df = flat_map(locations_df, read_footer, "schema binary, n_rows bigint")
    schema_row_counts = sorted(footers_df.groupBy("schema").sum("n_rows").collect())
    schemas = [
        pa.ipc.read_schema(pa.py_buffer(schema_bytes))
        for schema_bytes, _ in schema_row_counts
    ]
    if not schemas:
        return None, 0
    merged_schema = pa.unify_schemas(schemas, promote_options="permissive")
    spark_schema = from_arrow_schema(
        merged_schema, prefer_timestamp_ntz=True
    ).toNullable()
    return spark_schema, sum(n_rows for _, n_rows in schema_row_counts)


def read_parquet_files(files_df: DataFrame, if_none: StructType) -> DataFrame:
    """Replace each file's ``location`` with its rows. Other columns pass through.

    Unlike Spark's built-in reader, this accepts any file name and any number of files. Columns
    missing from a file are filled with null. ``if_none`` is the schema used if there are no files.

    Each file's row groups are assigned round-robin to tasks, with the task count based on the
    total row count. A later shuffle cannot split one task's output for a key, so the size of these
    tasks sets a lower bound on the size of downstream sort tasks.
    """
    merged_schema, n_rows = _read_footers(files_df)
    passthrough_df = files_df.drop("location")
    data_schema = merged_schema or if_none
    output_schema = StructType([*passthrough_df.schema.fields, *data_schema.fields])
    arrow_output_schema = to_arrow_schema(output_schema)
    arrow_data_schema = to_arrow_schema(data_schema)

    def list_row_groups(locations: pa.Array) -> pa.Array:
        row_group_indices = []
        for location in locations.to_pylist():
            with open_file(location) as stream:
                row_group_indices.append(range(pq.read_metadata(stream).num_row_groups))
        return pa.array(row_group_indices, pa.list_(pa.int32()))

    def read_row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location, row_group, *passthrough_values in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            with open_file(location.as_py()) as stream:
                for data_batch in pq.ParquetFile(stream).iter_batches(
                    _ROWS_PER_BATCH, [row_group.as_py()]
                ):
                    columns_by_name = dict(
                        zip(data_batch.schema.names, data_batch.columns)
                    )
                    arrays = [
                        pa.repeat(value, len(data_batch))
                        for value in passthrough_values
                    ] + [
                        columns_by_name.get(field.name, pa.nulls(len(data_batch))).cast(
                            field.type, safe=False
                        )
                        for field in arrow_data_schema
                    ]
                    yield pa.record_batch(arrays, schema=arrow_output_schema)

    row_group_col = explode(arrow_udf(list_row_groups, "array<int>")("location")).alias(
        "row_group"
    )
    row_groups_df = repartition_across_cluster(files_df, "location").select(
        "location", row_group_col, *passthrough_df.columns
    )
    n_tasks = estimate_task_count(files_df.sparkSession, n_rows)
    partition_id = pmod(
        F.hash("location").cast("long") + col("row_group"), lit(n_tasks)
    )
    return row_groups_df.repartitionById(n_tasks, partition_id.cast("int")).mapInArrow(
        read_row_groups, output_schema
    )
