"""Conform sources with different schemas and units into one table of current loan-month records."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct
from pyspark.sql.types import StructType

from loanlake.operators.latest import deduplicate_by_key
from loanlake.operators.mapping import Rule, apply_mapping
from loanlake.sinks.warehouse import WarehouseTable
from loanlake.workspace import staged

log = logging.getLogger(__name__)

CONFORMED_SCHEMA = (
    "loan_number string, month date, balance double, rate double, months_late int, "
    "is_delinquent boolean, is_prepaid boolean, is_defaulted boolean"
)
_KEY = ["source_name", "loan_number", "month"]


@dataclass(frozen=True)
class SourceRows:
    """A source's curated rows and the ``rules`` that map them to the conformed schema.

    Deduplication keeps the row with the highest ``newest_by`` values for each loan and month.
    """

    name: str
    rows: DataFrame
    rules: Mapping[str, Rule]
    newest_by: Sequence[str]

    def shared(self, order_col: str) -> DataFrame:
        """Map rows to the conformed schema, adding ``newest_by`` as the struct ``order_col``."""
        return apply_mapping(self.rows, self.rules).select(
            lit(self.name).alias("source_name"),
            *(
                col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(CONFORMED_SCHEMA)
            ),
            struct(*self.newest_by).alias(order_col),
        )


def conform(sources: Sequence[SourceRows], table: WarehouseTable) -> dict[str, int]:
    """Overwrite ``table`` with one row per source, loan and month.

    Rows are never deduplicated across sources. Returns and logs the number of rows dropped from
    each source because of a null loan number or month.
    """
    order_cols = [f"order_{index}" for index in range(len(sources))]
    conformed_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(SourceRows.shared, sources, order_cols),
    )
    with staged(conformed_df, "shared") as conformed_df:
        latest_df = deduplicate_by_key(
            conformed_df.dropna(subset=_KEY), _KEY, list(map(desc, order_cols))
        )
        table.write(latest_df.drop(*order_cols), mode="overwrite")
        null_keys_by_source = conformed_df.filter(
            "loan_number IS NULL OR month IS NULL"
        ).groupBy("source_name")
        dropped_counts = {source.name: 0 for source in sources} | dict(
            null_keys_by_source.count().collect()
        )
    level = logging.WARNING if any(dropped_counts.values()) else logging.INFO
    log.log(level, "Set aside: %s", dropped_counts)
    return dropped_counts
