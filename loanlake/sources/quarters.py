"""Read quarterly files that match a profile's file name pattern and year range."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from loanlake.frames import create_empty_df
from loanlake.functions.paths import last_path_segment, escape_glob, input_file_path
from loanlake.profiles import ProfileError, SourceProfile
from loanlake.sources.feeds import Deliveries, get_latest_deliveries, read_source

_PLACEHOLDER_PATTERNS = {"{year}": "([0-9]{4})", "{quarter}": "([1-4])"}


def _split_name_pattern(profile: SourceProfile) -> list[str]:
    """Split the file name pattern into its two placeholders and the surrounding literal text."""
    name_pattern = (profile.input_pattern or "").rpartition("/")[2]
    tokens = re.split(r"(\{year\}|\{quarter\})", name_pattern)
    if not profile.date_range or any(
        tokens.count(placeholder) != 1 for placeholder in _PLACEHOLDER_PATTERNS
    ):
        raise ProfileError(
            "bad_options",
            f"Source {profile.name!r} needs a date_range, and an input_pattern whose file name "
            "holds {year} and {quarter} once each",
        )
    return tokens


def _build_name_regex(profile: SourceProfile) -> str:
    return "".join(
        _PLACEHOLDER_PATTERNS.get(token, re.escape(token))
        for token in _split_name_pattern(profile)
    )


def _build_name_glob(profile: SourceProfile) -> str:
    tokens = _split_name_pattern(profile)
    years = ",".join(f"{year:04d}" for year in profile.years)
    placeholder_globs = {"{year}": f"{{{years}}}", "{quarter}": "[1-4]"}
    return "".join(placeholder_globs.get(token, escape_glob(token)) for token in tokens)


def filter_quarter_range(
    df: DataFrame, file_name: Column, profile: SourceProfile
) -> DataFrame:
    """Filter rows by file name pattern and year range, adding ``year`` and ``quarter`` columns."""
    placeholders = [
        token.strip("{}")
        for token in _split_name_pattern(profile)
        if token in _PLACEHOLDER_PATTERNS
    ]
    extracted_cols = {
        placeholder: regexp_extract(
            file_name, rf"\A{_build_name_regex(profile)}\z", group_index
        ).try_cast("int")
        for group_index, placeholder in enumerate(placeholders, start=1)
    }
    in_range = col("year").between(profile.years.start, profile.years.stop - 1)
    return df.withColumns(extracted_cols).filter(in_range)


def read_delivered_quarters(
    deliveries: Deliveries, profile: SourceProfile
) -> DataFrame:
    """Read the latest delivery of each ``file_path`` in the year range, regardless of directory."""
    selected_df = filter_quarter_range(
        get_latest_deliveries(deliveries.files), last_path_segment("file_path"), profile
    )
    selected_df = selected_df.select("file_id", "file_path", "year", "quarter")
    return deliveries.only(selected_df).read(profile).drop("file_id")


def read_quarter_range(
    spark: SparkSession, profile: SourceProfile, input_dir: str | None = None
) -> DataFrame:
    """Read all files in the year range from a directory in one scan, ignoring missing quarters.

    ``input_dir`` may be a glob and defaults to the input pattern's directory. A quarter may be one
    file or a directory of part files with the same name; either way, its path is ``file_path``.
    """
    name_glob = _build_name_glob(profile)
    input_dir = input_dir or profile.input_pattern.rpartition("/")[0] or "."
    try:
        df = read_source(spark, profile, f"{input_dir}/{name_glob}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        df, file_path = create_empty_df(spark, profile.schema), lit("")
    else:
        file_path = regexp_extract(
            input_file_path(), rf"(.*/{_build_name_regex(profile)})(?:/|\z)", 1
        )
    df = df.withColumn("file_path", file_path)
    return filter_quarter_range(df, last_path_segment("file_path"), profile)
