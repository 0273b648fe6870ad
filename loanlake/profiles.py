"""Source profiles: the format, schema and column rules of one feed.

Profiles are validated on construction, so an invalid configuration document cannot fail a job
after it has started writing.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from loanlake.functions.paths import FEED_SUFFIX
from loanlake.layout import DECLARED_TYPES, FEED_COLUMNS
from loanlake.operators.latest import deduplicate_by_key
from loanlake.operators.loan_rules import RULE_INPUTS, curate
from loanlake.operators.mapping import MappingError, Rule, apply_mapping, parse_mapping
from loanlake.storage import read_document

# Supported formats and their default file suffixes, which a profile can override.
FORMATS = {"csv": FEED_SUFFIX, "parquet": ".parquet"}
DEFAULT_SEPARATOR = "|"
STANDARD_MAPPING = '"standard"'
STANDARD_SCHEMA = json.dumps(
    {name: {"type": type_name} for name, type_name in FEED_COLUMNS.items()}
)

_OPTIONS = (
    "file_format",
    "separator",
    "suffix",
    "input_pattern",
    "output_pattern",
    "date_range",
)


class ProfileError(ValueError):
    """Raised for an invalid profile. ``status`` is the error code used in reports."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


class UnknownSource(ValueError):
    def __init__(self, name: str, known_sources: Iterable[str]):
        super().__init__(
            f"Unknown source {name!r}; known sources: {', '.join(sorted(set(known_sources)))}"
        )


def parse_schema(document: str) -> StructType:
    """Build a schema from a JSON object of the form ``{"column": {"type": "double"}}``.

    Key order is column order and every column is nullable. A type name other than exactly
    ``string``, ``double`` or ``integer`` means string, which loses nothing.
    """
    try:
        columns = json.loads(document)
    except json.JSONDecodeError as error:
        raise ProfileError(
            "bad_schema", f"The schema is not valid JSON: {error}"
        ) from error
    if not isinstance(columns, dict):
        raise ProfileError("bad_schema", "The schema must be a JSON object")
    fields = []
    for name, attributes in columns.items():
        if not isinstance(attributes, dict) or "type" not in attributes:
            raise ProfileError("bad_schema", f"Column {name!r} has no type")
        fields.append(
            StructField(name, DECLARED_TYPES.get(str(attributes["type"]), StringType()))
        )
    return StructType(fields)


def read_schema(location: str) -> StructType:
    """Build a schema from the document stored at ``location``."""
    return parse_schema(read_document(location))


@dataclass(frozen=True)
class SourceProfile:
    """Configuration for reading and curating a source. ``rules=None`` uses the standard loan rules.

    Only archive members ending in ``suffix`` are loaded; an empty suffix matches all files.
    """

    name: str
    schema: StructType
    rules: Mapping[str, Rule] | None = None
    file_format: str = "csv"
    separator: str = DEFAULT_SEPARATOR
    suffix: str | None = None
    input_pattern: str | None = None
    output_pattern: str | None = None
    date_range: Mapping[str, int] | None = None

    def __post_init__(self) -> None:
        if str(self.file_format) not in FORMATS:
            raise ProfileError(
                "unsupported_format",
                f"Source {self.name!r} has format {self.file_format!r}; use {' or '.join(FORMATS)}",
            )
        if not isinstance(self.separator, str) or not self.separator:
            raise ProfileError(
                "bad_options", f"Source {self.name!r} has no usable separator"
            )

    @property
    def feed_suffix(self) -> str:
        return FORMATS[self.file_format] if self.suffix is None else str(self.suffix)

    @property
    def years(self) -> range:
        """The years in ``date_range``, validated on access because only some jobs need them."""
        try:
            return range(self.date_range["start"], self.date_range["end"] + 1)
        except (KeyError, TypeError) as error:
            message = (
                f"Source {self.name!r} needs a date_range with the years start and end"
            )
            raise ProfileError("bad_options", message) from error

    @classmethod
    def from_documents(
        cls,
        name: str,
        options: Mapping[str, Any] | str,
        schema_doc: str,
        mapping_doc: str,
    ) -> SourceProfile:
        """Build a profile from its options (dict or JSON) and its schema and mapping documents.

        Raises on the first error, validating in order: schema, format and other options, mapping.
        """
        schema = parse_schema(schema_doc)
        options = _parse_options(options) if isinstance(options, str) else options
        settings = {
            key: options[key] for key in _OPTIONS if options.get(key) is not None
        }
        return replace(cls(name, schema, **settings), rules=_parse_rules(mapping_doc))

    @classmethod
    def from_row(cls, row: Row) -> SourceProfile:
        """Build a profile from a row of a profile table."""
        return cls.from_documents(
            row.source_name, row.options_doc, row.schema_doc, row.mapping_doc
        )

    def curate(
        self,
        raw_df: DataFrame,
        run_time: datetime | None = None,
        per: str | None = None,
    ) -> DataFrame:
        """Apply the source's rules to its raw rows, separately for each value of column ``per``."""
        if self.rules is not None:
            return apply_mapping(raw_df, self.rules, per)
        if missing_columns := sorted(
            set(RULE_INPUTS) - {name.lower() for name in raw_df.columns}
        ):
            raise MappingError(
                f"The standard rules need {missing_columns}, which {self.name!r} lacks"
            )
        return curate(raw_df, run_time)


def _parse_options(document: str) -> Mapping[str, Any]:
    try:
        return dict(json.loads(document))
    except (TypeError, ValueError) as error:
        raise ProfileError(
            "bad_options", "The options are not a JSON object"
        ) from error


def _parse_rules(document: str) -> Mapping[str, Rule] | None:
    if document.strip() == STANDARD_MAPPING:
        return None
    try:
        return parse_mapping(document)
    except MappingError as error:
        raise ProfileError("bad_mapping", str(error)) from error


def get_effective_profiles(profiles: DataFrame) -> list[Row]:
    """Return the row with the lowest ``profile_id`` for each source in a profile table."""
    rows = deduplicate_by_key(profiles, ["source_name"], ["profile_id"]).collect()
    return sorted(rows, key=lambda row: row.profile_id)


def find_profile(profiles: DataFrame, name: str) -> SourceProfile:
    """Return the effective profile for the named source in a profile table."""
    row = profiles.filter(col("source_name") == name).orderBy("profile_id").first()
    if row is None:
        raise UnknownSource(
            name, (profile.source_name for profile in get_effective_profiles(profiles))
        )
    return SourceProfile.from_row(row)
