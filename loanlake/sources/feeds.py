"""Read source files according to their source profile."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamReader

from loanlake.operators.latest import deduplicate_by_key
from loanlake.profiles import SourceProfile
from loanlake.sources.delimited import parse_lines, read_delimited
from loanlake.sources.files import is_metadata_file, build_location, read_lines
from loanlake.sources.parquet import read_parquet_files
from loanlake.storage import Folder
from loanlake.tasks import flat_map, repartition_across_cluster


def read_source(spark: SparkSession, profile: SourceProfile, *paths: str) -> DataFrame:
    """Read files, directories or globs in the source's format. Parquet uses its own schema."""
    if profile.file_format == "parquet":
        return spark.read.parquet(*paths)
    return read_delimited(spark, list(paths), profile.schema, profile.separator)


def read_listed_files(files_df: DataFrame, profile: SourceProfile) -> DataFrame:
    """Replace each file's ``location`` and ``n_bytes`` with its raw rows, keeping other columns."""
    if profile.file_format == "parquet":
        return read_parquet_files(files_df.drop("n_bytes"), if_none=profile.schema)
    return parse_lines(read_lines(files_df), profile.schema, profile.separator)


def read_delivered_lines(
    reader: DataFrameReader | DataStreamReader, location: str
) -> DataFrame:
    """Read ``line_text`` and ``file_id`` for all deliveries stored at ``location``."""
    return reader.schema("line_text string, file_id bigint").text(location)


def get_earliest_deliveries(files_df: DataFrame) -> DataFrame:
    """Return the earliest delivery for each file path."""
    return deduplicate_by_key(files_df, ["file_path"], ["delivered_at", "file_id"])


def get_latest_deliveries(files_df: DataFrame) -> DataFrame:
    """Return the latest delivery for each file path, which supersedes earlier ones."""
    return deduplicate_by_key(
        files_df, ["file_path"], [desc("delivered_at"), desc("file_id")]
    )


@dataclass(frozen=True)
class Deliveries:
    """A store of delivered text files that retains every delivery of the same path.

    ``files`` has one row per delivery, with ``file_id``, ``file_path`` and ``delivered_at``. Each
    delivery is stored as one or more part files under ``<location>/file_id=<id>``.
    """

    files: DataFrame
    location: str

    def only(self, files_df: DataFrame) -> Deliveries:
        """Return a view of the same store restricted to the given deliveries."""
        return replace(self, files=files_df)

    def read(self, profile: SourceProfile) -> DataFrame:
        """Read the raw rows of each delivery along with its metadata columns.

        Executors list each delivery's directory directly, which avoids listing unrelated
        directories and joining the rows to their metadata.
        """
        spark = self.files.sparkSession
        folder = Folder(spark, self.location)
        file_id_index = self.files.columns.index("file_id")

        def list_part_files(*delivery: object) -> Iterator[tuple]:
            entries = folder.files(f"file_id={delivery[file_id_index]}")
            return (
                (*delivery, *entry)
                for entry in entries
                if not is_metadata_file(entry[0])
            )

        schema = f"{self.files.schema.toDDL()}, location string, n_bytes bigint"
        part_files_df = flat_map(
            repartition_across_cluster(self.files, "file_id"), list_part_files, schema
        )
        part_files_df = part_files_df.withColumn(
            "location", build_location(spark, self.location, "location")
        )
        return read_listed_files(part_files_df, profile)
