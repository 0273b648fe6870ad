"""Replace any number of entire top-level partitions in a fixed number of Spark jobs.

Spark's dynamic overwrite replaces only the leaf partitions that receive rows, so it can neither
truncate a partition nor remove a month from it. This module stages the new data alongside the old,
then swaps the directories on the executors. Nothing is deleted: replaced data is retained for
rollback in ``_superseded``, which readers ignore.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanlake.storage import Folder
from loanlake.tasks import flat_map, repartition_across_cluster
from loanlake.workspace import passing_folder, generate_unique_name, utc_now

SUPERSEDED = "_superseded"

# Spark's encoding of partition values in directory names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def format_partition_dir(column: str, value: str | None) -> str:
    """Return the Hive-style directory name that Spark uses for a partition value."""
    escaped = _ESCAPED.sub(lambda match: f"%{ord(match[0]):02X}", value or "")
    return f"{column}={escaped or _NULL_PARTITION_VALUE}"


def swap_partitions(
    location: str, partitions: DataFrame, write: Callable[[str], None] | None
) -> None:
    """Replace the given partitions with the data that ``write`` produces for them.

    ``partitions`` is a single-column DataFrame of partition values. ``write`` receives a staging
    location; if it is ``None``, the partitions are truncated. If it fails, the target is unchanged.
    """
    spark, (column,) = partitions.sparkSession, partitions.columns
    root = Folder(spark, location)
    backup_dir = generate_unique_name(f"{SUPERSEDED}/{utc_now():%Y%m%dT%H%M%S}")
    with passing_folder(spark, "_incoming", below=location) as staging_location:
        if write:
            write(staging_location)
        staging_dir = staging_location.rpartition("/")[2]

        def swap_partition(value: str) -> Iterator[tuple]:
            partition_dir = format_partition_dir(column, value)
            # The marker prevents a retried task from mistaking the new files for the old ones.
            if not root.exists(marker := f"{staging_dir}/_set_aside/{partition_dir}"):
                root.move_folder(partition_dir, f"{backup_dir}/{partition_dir}")
                root.system.create_dir(root.resolve(marker))
            root.move_folder(f"{staging_dir}/{partition_dir}", partition_dir)
            yield (partition_dir,)

        distinct_values = repartition_across_cluster(
            partitions.select(col(column).cast("string")), column
        ).distinct()
        flat_map(distinct_values, swap_partition, "folder string").count()
