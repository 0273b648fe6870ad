"""Write a source's rows using the partition layout declared in its profile."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from loanlake.profiles import ProfileError, SourceProfile
from loanlake.sinks.parquet import write_partitioned

_DEFAULT_PATTERN = "year={year}/quarter={quarter}"
_PARTITION_SEGMENT = re.compile(r"(year|quarter)=\{\1\}")


def parse_quarter_layout(profile: SourceProfile) -> tuple[str, list[str]]:
    """Split the profile's ``output_pattern`` into its root path, if any, and partition columns."""
    segments = (profile.output_pattern or _DEFAULT_PATTERN).rstrip("/").split("/")
    partition_columns: list[str] = []
    while segments and (match := _PARTITION_SEGMENT.fullmatch(segments[-1])):
        partition_columns.insert(0, match[1])
        segments.pop()
    root = "/".join(segments)
    if not partition_columns or "{" in root:
        message = (
            f"The output_pattern of {profile.name!r} must end like {_DEFAULT_PATTERN}"
        )
        raise ProfileError("bad_options", message)
    return root, partition_columns


def write_quarter_layout(
    df: DataFrame,
    profile: SourceProfile,
    location: str | None = None,
    mode: str = "overwrite",
) -> None:
    """Write ``df`` in ``year``/``quarter`` partitions under ``location`` or the pattern's root."""
    root, partition_columns = parse_quarter_layout(profile)
    if not (location or root):
        raise ValueError(
            f"Give a location: the output_pattern of {profile.name!r} names none"
        )
    write_partitioned(df, location or root, partition_columns, mode)
