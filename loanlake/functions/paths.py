"""Path and naming conventions shared by downloads, landed files and datasets."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, substring_index, url_decode

FEED_SUFFIX = ".txt"


def raw_prefix(source: str) -> str:
    """Return the path prefix for a source's files in the landing zone."""
    return f"{source}/raw/"


def last_path_segment(path: Column | str) -> Column:
    """Return everything after the last slash, including any query string."""
    return substring_index(path, "/", -1)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def decode_uri(uri: Column | str) -> Column:
    """Percent-decode a file URI, preserving plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def input_file_path() -> Column:
    """Return the decoded path of the file that a row was read from."""
    return decode_uri("_metadata.file_path")


def landing_path(source: str, file_name: Column | str) -> Column:
    """Return the landing path for a source's file, or null if the file name is null."""
    return concat(lit(raw_prefix(source)), file_name)


def is_feed_file(source: str, path: Column) -> Column:
    """Check whether a landing path points to one of the source's text files."""
    return path.startswith(raw_prefix(source)) & path.endswith(FEED_SUFFIX)


def dataset_name(path: Column | str) -> Column:
    """Derive the target dataset name by removing every ``.txt`` from the file name."""
    return replace(last_path_segment(path), lit(FEED_SUFFIX))
