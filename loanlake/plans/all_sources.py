"""Load every source in a profile table, each in its own format and into its own table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from loanlake.frames import create_empty_df
from loanlake.functions.states import flag_counts
from loanlake.operators.mapping import MappingError
from loanlake.profiles import ProfileError, SourceProfile, get_effective_profiles
from loanlake.sinks.warehouse import WarehouseTable
from loanlake.workspace import run_concurrently, utc_now

log = logging.getLogger(__name__)

_REPORT_INPUT_SCHEMA = "reporting_year int, is_delinquent boolean, is_prepaid boolean, is_defaulted boolean"


def load_all_sources(
    profiles: DataFrame,
    read_input: Callable[[SourceProfile], DataFrame | None],
    get_table: Callable[[SourceProfile], WarehouseTable],
    run_time: datetime | None = None,
) -> DataFrame:
    """Validate all profiles and rules, load the valid sources concurrently, and report on each.

    ``read_input`` returns a source's raw rows, or ``None`` if it has none. If the rows have a
    ``file_id``, rules are applied per file. An invalid source reports its error in ``status`` and
    does not block the others. Counts are computed from each source's target table.
    """
    spark, run_time = profiles.sparkSession, run_time or utc_now()
    empty_df = create_empty_df(spark, StructType.fromDDL(_REPORT_INPUT_SCHEMA))

    def load_source(
        row: Row, profile: SourceProfile, curated_df: DataFrame
    ) -> DataFrame:
        table = get_table(profile)
        table.write(curated_df)
        stored = table.read().unionByName(empty_df, allowMissingColumns=True)
        return _build_report_row(row, "loaded", stored)

    def build_load_task(row: Row) -> Callable[[], DataFrame]:
        try:
            profile = SourceProfile.from_row(row)
            if (raw_df := read_input(profile)) is None:
                return partial(_build_report_row, row, "loaded", empty_df)
            partition_col = "file_id" if "file_id" in raw_df.columns else None
            return partial(
                load_source,
                row,
                profile,
                profile.curate(raw_df, run_time, partition_col),
            )
        except (MappingError, ProfileError) as error:
            log.warning("Source %s is refused: %s", row.source_name, error)
            status = error.status if isinstance(error, ProfileError) else "bad_mapping"
            return partial(_build_report_row, row, status, empty_df)

    report_rows = run_concurrently(
        spark, [build_load_task(row) for row in get_effective_profiles(profiles)]
    )
    empty_report = _build_report_row(
        Row(source_name="", profile_id=0), "", empty_df
    ).limit(0)
    return reduce(DataFrame.unionByName, report_rows, empty_report)


def _build_report_row(row: Row, status: str, stored: DataFrame) -> DataFrame:
    return stored.agg(
        lit(row.source_name).alias("source_name"),
        lit(row.profile_id).cast("bigint").alias("profile_id"),
        lit(status).alias("status"),
        count("*").alias("n_rows"),
        count_if(col("reporting_year").isNull()).alias("n_null_month"),
        *flag_counts(),
    )
