"""Warehouse table sinks that accumulate rows from every load without deduplication."""

from __future__ import annotations

import json
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructField, StructType

from loanlake.session import isolate_appends
from loanlake.sinks.parquet import validate_mode
from loanlake.sinks.partitions import swap_partitions
from loanlake.storage import Folder
from loanlake.workspace import (
    passing_folder,
    new_scratch_location,
    generate_unique_name,
)

_SCHEMA_MERGE_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class CatalogTable:
    """A named table in the session catalog, created on first use.

    Setting ``partitioned_by`` allows rows to be deleted by partition value.
    """

    spark: SparkSession
    name: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partitioned_by: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "warehouse") -> CatalogTable:
        """Return a uniquely named table backed by a scratch location."""
        return cls(
            spark,
            generate_unique_name(label),
            options={"path": new_scratch_location(spark, label)},
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, so writes from other sessions or streams are visible."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def write(self, df: DataFrame, mode: str = "append") -> None:
        """Append to or overwrite the table.

        Appends support schema evolution so that a mapping can change between loads: new columns
        are added to the table, and columns missing from ``df`` are filled with null.
        """
        options = dict(self.options)
        partition_cols = [self.partitioned_by] if self.partitioned_by else []
        if validate_mode(mode) == "append":
            isolate_appends(df.sparkSession)
            options.pop("path", None)
            if self.exists():
                df = self._aligned(df)
            else:
                self._create(
                    df.schema,
                    f"PARTITIONED BY ({partition_cols[0]})" if partition_cols else "",
                )
        df.write.saveAsTable(
            self.name, self.format, mode, partition_cols or None, **options
        )

    def withdraw(self, partitions_df: DataFrame) -> None:
        """Drop the partitions listed in ``partitions_df`` without reading or rewriting others."""
        if not self.partitioned_by:
            raise ValueError(f"{self.name} has no partitions to withdraw")
        sql_args = {"name": self.name}
        details_df = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON", sql_args
        )
        location = json.loads(details_df.first()[0])["location"]
        swap_partitions(location, partitions_df.select(self.partitioned_by), write=None)
        self.spark.sql("REPAIR TABLE IDENTIFIER(:name) DROP PARTITIONS", sql_args)

    def _aligned(self, df: DataFrame) -> DataFrame:
        missing_fields = _find_missing_fields(self.read().schema, df.schema)
        self.add_columns(df.schema)
        return df.withColumns(
            {f.name: lit(None).cast(f.dataType) for f in missing_fields}
        )

    def _create(self, schema: StructType, partition_clause: str = "") -> None:
        """Register the table over any existing files at its path.

        If the first write created the table, Spark would clear that path. It may still hold a
        table whose catalog entry was lost, as happens with the default catalog whenever the
        application exits.
        """
        columns_ddl = StructType(
            [StructField(f.name, f.dataType) for f in schema]
        ).toDDL()
        sql_args = {"name": self.name}
        for i, (key, value) in enumerate(self.options.items()):
            sql_args |= {f"key{i}": key, f"value{i}": value}
        options_sql = ", ".join(
            f":key{i} = :value{i}" for i in range(len(self.options))
        )
        clauses = f"USING {self.format} {partition_clause}" + (
            f" OPTIONS ({options_sql})" if options_sql else ""
        )
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) {clauses}", sql_args
        )

    def create_for_batches(self, schema: StructType) -> None:
        """Create the table partitioned by ``batch_id`` if it does not exist."""
        if not self.exists():
            self._create(schema, "PARTITIONED BY (batch_id int)")
            if (
                "path" in self.options
                and Folder(self.spark, self.options["path"]).exists()
            ):
                self.spark.catalog.recoverPartitions(self.name)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the ``batch_id`` partition with ``df``, making retries idempotent."""
        statement = (
            f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION (batch_id = {batch_id:d}) "
            "BY NAME SELECT * FROM {rows}"
        )
        df.sparkSession.sql(statement, {"name": self.name}, rows=df)

    def move_to(self, location: str) -> None:
        """Point the table at a new location, which subsequent appends also write to."""
        statement = "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location"
        self.spark.sql(statement, {"name": self.name, "location": location})

    def add_columns(self, schema: StructType) -> None:
        """Add any columns of ``schema`` missing from the table. They are null in existing rows."""
        if new_fields := _find_missing_fields(
            schema, self.spark.table(self.name).schema
        ):
            statement = f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({StructType(new_fields).toDDL()})"
            self.spark.sql(statement, {"name": self.name})


def _find_missing_fields(expected: StructType, actual: StructType) -> list[StructField]:
    actual_names = {name.lower() for name in actual.names}
    return [
        StructField(f.name, f.dataType)
        for f in expected
        if f.name.lower() not in actual_names
    ]


@dataclass(frozen=True)
class ConnectorTable:
    """A table outside the catalog, accessed through a Spark connector such as ``jdbc``.

    ``options`` are connector-specific and identify the destination. If ``staging`` is set, rows
    are staged there as Parquet for the duration of the write. The destination then receives
    nothing until all rows have been computed, and a retried task sends identical rows.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(repr=False)
    staging: str | None = None

    def exists(self) -> bool:
        try:
            self.read()
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
                return False
            raise
        return True

    def read(self) -> DataFrame:
        """Read the table, merging schemas across files for Parquet and ORC."""
        options = (
            {"mergeSchema": "true"} if self.format in _SCHEMA_MERGE_FORMATS else {}
        )
        return (
            self.spark.read.format(self.format)
            .options(**options | dict(self.options))
            .load()
        )

    def write(self, df: DataFrame, mode: str = "append") -> None:
        validate_mode(mode)
        isolate_appends(self.spark)
        with ExitStack() as stack:
            if self.staging:
                staging_dir = stack.enter_context(
                    passing_folder(self.spark, "batch", self.staging)
                )
                df.write.parquet(staging_dir)
                df = self.spark.read.schema(df.schema).parquet(staging_dir)
            df.write.format(self.format).options(**self.options).mode(mode).save()


WarehouseTable = CatalogTable | ConnectorTable


def build_table_from_config(spark: SparkSession, config: Mapping) -> WarehouseTable:
    """Build the destination table described by ``config``.

    A ``name`` selects a catalog table; otherwise ``format`` and ``options`` configure a connector.
    """
    options = {key: str(value) for key, value in (config.get("options") or {}).items()}
    if config.get("name"):
        return CatalogTable(
            spark, config["name"], config.get("format", "parquet"), options
        )
    if not config.get("format"):
        raise ValueError("A table needs a name, or the format of a connector")
    return ConnectorTable(spark, config["format"], options, config.get("staging"))
