"""End-to-end ingestion from download pages and archives to datasets and the warehouse table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, when

from loanlake.frames import create_empty_df
from loanlake.functions.paths import raw_prefix
from loanlake.operators.links import Portal
from loanlake.plans.acquire import acquire, land_archives, landed_files
from loanlake.plans.ledger import LANDED, LOADED, UNPACKED, Ledger, generate_run_id
from loanlake.plans.load import Outputs, curate_for_load, name_datasets
from loanlake.plans.outcomes import store_outcomes
from loanlake.plans.resumable import ResumableLoad
from loanlake.profiles import SourceProfile
from loanlake.sinks.landing import LandingZone
from loanlake.sources.feeds import read_listed_files
from loanlake.sources.files import build_location
from loanlake.sources.parquet import is_parquet
from loanlake.workspace import staged


@dataclass(frozen=True)
class IngestReport:
    """``manifest`` lists member paths and failed or missing archives; ``loads`` lists files."""

    manifest: DataFrame
    loads: DataFrame


@dataclass(frozen=True)
class Ingest:
    """Ingestion pipeline for one source. The profile is validated before any write."""

    profile: SourceProfile
    zone: LandingZone
    outputs: Outputs
    ledger: Ledger
    n_batches: int = 1

    def __post_init__(self) -> None:
        empty_df = create_empty_df(self.zone.spark, self.profile.schema)
        curate_for_load(
            empty_df.withColumn("dataset", lit("")), self.profile, None, "dataset"
        )

    def run(
        self,
        pages: DataFrame,
        archives: DataFrame,
        portal: Portal,
        run_time: datetime | None = None,
    ) -> IngestReport:
        """Land the linked archives and load their feed files. Reruns are idempotent."""
        manifest = acquire(pages, archives, self.zone, portal)
        return IngestReport(
            manifest, self.load_landed(landed_files(manifest), run_time)
        )

    def land_and_load(
        self,
        archives: DataFrame,
        run_time: datetime | None = None,
        refresh: bool = False,
    ) -> IngestReport:
        """Extract archive files to the landing zone, then load all pending files.

        The ledger tracks extracted archives and their files, so a run processes only new data.
        ``refresh`` reopens all archives and lists the landing zone to discover untracked files.
        """
        if not refresh:
            unpacked = self.ledger.paths(UNPACKED).toDF("location")
            archives = archives.join(unpacked, "location", "left_anti")
        with staged(archives, "archives") as archives:
            manifest = land_archives(archives, self.zone, self.profile.name)
            run_id = generate_run_id()
            landed = landed_files(manifest).selectExpr("landing_path AS file_path")
            self.ledger.record(landed, LANDED, run_id)
            valid_archives = archives.join(
                manifest.filter("status = 'failed'"), "archive_id", "left_anti"
            )
            self.ledger.record(
                valid_archives.selectExpr("location AS file_path"), UNPACKED, run_id
            )
        inventory = self.zone.listing() if refresh else self._known()
        return IngestReport(manifest, self.load_landed(inventory, run_time))

    def load_landed(
        self, landed: DataFrame | None = None, run_time: datetime | None = None
    ) -> DataFrame:
        """Load the source's pending files and return the status of all its files.

        ``landed`` lists each file's ``landing_path`` and ``n_bytes``, and defaults to the whole
        landing zone. The stored file is loaded even if it differs from the archive member. Files
        without the profile's suffix are ``ignored``; those not in its format are ``unreadable``.
        """
        landed = self.zone.listing() if landed is None else landed
        landed = landed.filter(
            col("landing_path").startswith(raw_prefix(self.profile.name))
        )
        with staged(
            landed.withColumnRenamed("landing_path", "file_path"), "landed"
        ) as landed:
            files = name_datasets(landed).withColumn("status", self._why_not_loadable())
            files, _ = store_outcomes(
                files, "members", [], troubled=["ignored", "unreadable"]
            )
        loader = ResumableLoad(
            self.profile, self._read, self.outputs, self.ledger, self.n_batches
        )
        loads = loader.run(files.filter("status IS NULL").drop("status"), run_time)
        return loads.unionByName(files.filter("status IS NOT NULL").drop("collides"))

    def _known(self) -> DataFrame:
        """Return the landed files tracked in the ledger, with ``n_bytes`` only for pending ones."""
        landed = self.ledger.paths(LANDED)
        loaded = self.ledger.paths(LOADED)
        pending = landed.join(loaded, "landing_path", "left_anti")
        pending = pending.withColumn(
            "n_bytes", self.zone.stored_size("landing_path")
        ).dropna()
        completed = landed.join(loaded, "landing_path", "left_semi")
        return pending.unionByName(completed, allowMissingColumns=True)

    def _location(self) -> Column:
        return build_location(self.zone.spark, self.zone.location, "file_path")

    def _why_not_loadable(self) -> Column:
        status = when(~col("file_path").endswith(self.profile.feed_suffix), "ignored")
        if self.profile.file_format == "csv":
            return status

        def is_invalid_parquet(locations: pa.Array) -> pa.Array:
            return pa.array(
                [bool(path) and not is_parquet(path) for path in locations.to_pylist()]
            )

        path_to_check = when(col("n_bytes").isNotNull(), self._location())
        return status.when(
            arrow_udf(is_invalid_parquet, "boolean")(path_to_check), "unreadable"
        )

    def _read(self, files: DataFrame) -> DataFrame:
        return read_listed_files(
            files.select("dataset", self._location(), "n_bytes"), self.profile
        )
