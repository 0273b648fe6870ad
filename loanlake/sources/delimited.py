"""Parse delimited text from files or from a column of lines.

Input is read as lines, which Spark's CSV parser splits into fields. Empty fields and invalid
numbers become null without dropping the row. Short lines are padded and extra fields are dropped.
Separators inside double quotes are literal, blank lines are skipped, and headers are treated as
data. Numbers are validated before casting because the JVM would also accept ``12d`` or ``0x1p3``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    from_csv,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from loanlake.frames import quoted, make_unique_column_name
from loanlake.functions.parsing import AMOUNT_PATTERN
from loanlake.profiles import DEFAULT_SEPARATOR

# In a quoted CSV field, a literal quote is escaped by doubling it.
DOUBLED_QUOTES = {"escape": '"'}

_NUMBER_PATTERNS = {IntegerType(): r"\A[+-]?[0-9]+\z", DoubleType(): AMOUNT_PATTERN}


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType,
    separator: str = DEFAULT_SEPARATOR,
) -> DataFrame:
    """Read headerless delimited files, mapping fields to ``schema`` by position."""
    return parse_lines(
        spark.read.schema("line_text string").text(paths), schema, separator
    )


def read_inferred(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read CSV files with column names from the header and types inferred from all values.

    Schema inference requires an extra pass, so use an explicit schema for large inputs.
    """
    return spark.read.options(header=True, inferSchema=True, **DOUBLED_QUOTES).csv(
        paths
    )


def split_lines(text: Column) -> Column:
    """Split a string or UTF-8 binary column into lines on LF or CRLF."""
    return split(text.cast("string"), "\r?\n")


def is_non_blank(line: Column | str) -> Column:
    """Return whether a line contains anything other than spaces."""
    return trim(line) != ""


def count_fields(line: Column, separator: str = DEFAULT_SEPARATOR) -> Column:
    """Count the fields in a line, ignoring separators inside quoted fields."""
    escaped_sep = re.escape(separator)
    quoted_field_regex = (
        rf'(?<=\A|{escaped_sep})"[^"]*+(?:""[^"]*+)*+"(?={escaped_sep}|\z)'
    )
    stripped_line = when(
        line.contains('"'), regexp_replace(line, quoted_field_regex, "")
    ).otherwise(line)
    separator_bytes = octet_length(stripped_line) - octet_length(
        replace(stripped_line, lit(separator))
    )
    return (separator_bytes / len(separator.encode()) + 1).cast("int")


def split_fields(
    line: Column | str,
    schema: StructType,
    separator: str = DEFAULT_SEPARATOR,
    **options: str,
) -> Column:
    """Parse a line into a struct of the ``schema`` columns, leaving numeric fields as strings."""
    column_defs = [
        f"{quoted(field.name)} {'string' if is_number(field) else field.dataType.simpleString()}"
        for field in schema
    ]
    return from_csv(
        line,
        ", ".join(column_defs),
        {"sep": separator, "mode": "PERMISSIVE", **options},
    )


def is_number(column: StructField) -> bool:
    return column.dataType in _NUMBER_PATTERNS


def build_cast_exprs(struct_col: str, schema: StructType) -> list[str]:
    """Build SQL expressions that cast the fields of a ``split_fields`` struct to ``schema``."""

    def build_cast_expr(column: StructField) -> str:
        field_ref = f"{struct_col}.{quoted(column.name)}"
        data_type = column.dataType
        if not is_number(column):
            return field_ref
        cast_expr = f"try_cast({field_ref} AS {data_type.simpleString()})"
        return f"CASE WHEN {field_ref} RLIKE r'{_NUMBER_PATTERNS[data_type]}' THEN {cast_expr} END"

    return [f"{build_cast_expr(column)} AS {quoted(column.name)}" for column in schema]


def with_parsed(
    frame: DataFrame, name: str, line: str, schema: StructType
) -> DataFrame:
    """Parse column ``line`` into a typed struct column ``name``. A null line yields null."""
    typed_struct = expr(f"struct({', '.join(build_cast_exprs(name, schema))})")
    split_df = frame.withColumn(name, split_fields(line, schema))
    return split_df.withColumn(name, when(col(name).isNotNull(), typed_struct))


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    separator: str = DEFAULT_SEPARATOR,
    **options: str,
) -> DataFrame:
    """Replace ``line_text`` with the parsed ``schema`` columns. Other columns pass through."""
    passthrough_cols = [quoted(name) for name in lines.columns if name != "line_text"]
    struct_col = make_unique_column_name(lines.columns, "fields")
    return (
        lines.filter(is_non_blank("line_text"))
        .select(
            *passthrough_cols,
            split_fields("line_text", schema, separator, **options).alias(struct_col),
        )
        .selectExpr(*passthrough_cols, *build_cast_exprs(struct_col, schema))
    )
