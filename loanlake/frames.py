"""DataFrame helpers for scan pruning, column naming and handling empty inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


def build_period_filter(df: DataFrame, period: Column) -> Column:
    """Build a scan-pruning predicate that matches exactly the periods present in ``df``.

    ``period`` is a week, month or year, so the collected list stays small regardless of row count.
    """
    return period.isin([row[0] for row in df.select(period).distinct().collect()])


def build_range_filter(df: DataFrame, *columns: str) -> Column:
    """Build a scan-pruning predicate from each column's min/max range in ``df``. Nulls also pass."""
    min_max_exprs = [
        agg_fn(named(name)).cast("string")
        for name in columns
        for agg_fn in (F.min, F.max)
    ]
    bounds = iter(df.agg(*min_max_exprs).first())
    predicate = lit(True)
    for name in columns:
        lower, upper = (
            lit(next(bounds)).cast(df.schema[name].dataType) for _ in range(2)
        )
        predicate &= named(name).between(lower, upper) | named(name).isNull()
    return predicate


def make_unique_column_name(existing_names: Iterable[str], candidate: str) -> str:
    """Append underscores to ``candidate`` until it is not in ``existing_names``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, treating dots and backticks literally."""
    return col(quoted(name))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).filter(lit(False))


def read_or_empty(
    spark: SparkSession, read_fn: Callable[[], DataFrame], schema: StructType
) -> DataFrame:
    """Return ``read_fn()``, or an empty DataFrame if there are no files to infer a schema from."""
    try:
        return read_fn()
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_empty_df(spark, schema)
