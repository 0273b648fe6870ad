"""Extract archives linked from download pages into the landing zone.

Landing takes two passes over the archives. The first validates their full contents and returns
only names and checksums, which are joined to decide what to write. The second opens only archives
with files to extract. As a result, a corrupt archive writes nothing and no payload is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    exists,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    size,
    split,
    struct,
    when,
)

from loanlake.functions.paths import landing_path
from loanlake.operators.archives import expand_archives
from loanlake.operators.links import Portal, get_linked_archives
from loanlake.plans.outcomes import store_outcomes
from loanlake.sinks.landing import LandingZone, as_files
from loanlake.workspace import materialize

_SELECTED_MEMBER_COLUMNS = ("part", "part_pos", "n_bytes", "sha256", "reason")
# Limits that fit common file systems (name length) and object store keys (path length).
_MAX_NAME_LENGTH = 255
_MAX_PATH_LENGTH = 900


def resolve_path_conflicts(
    members: DataFrame, source: str, precedence: tuple[str, ...] = ()
) -> DataFrame:
    """Select one archive member per landing path, plus one row per failed archive.

    Keeps the first member ordered by the ``precedence`` columns, then ``archive_id`` and ``pos``.
    ``n_members`` and ``n_contents`` count the candidate members and their distinct checksums.
    """
    candidate = struct(*precedence, "archive_id", "pos", *_SELECTED_MEMBER_COLUMNS)
    return (
        members.groupBy(
            landing_path(source, "member").alias("landing_path"),
            when(col("failed"), col("archive_id")).alias("failed_archive"),
        )
        .agg(
            F.min(candidate).alias("winner"),
            count("member").alias("n_members"),
            count_distinct("sha256").alias("n_contents"),
        )
        .select("landing_path", "winner.*", "n_members", "n_contents")
    )


def _get_landing_status(is_landed: Column) -> Column:
    is_failure = col("landing_path").isNull()
    return when(is_failure, "failed").when(is_landed, "existing").otherwise("new")


def _get_path_error(path: Column) -> Column:
    """Return an error message if the path is too long or not normalized, otherwise null."""
    segments = split(path, "/")
    is_too_long = exists(
        segments, lambda segment: octet_length(segment) > _MAX_NAME_LENGTH
    )
    is_unnormalized = exists(segments, lambda segment: segment.isin("", "."))
    error = when(
        is_too_long | (octet_length(path) > _MAX_PATH_LENGTH), "the name is too long"
    )
    return error.when(is_unnormalized, "the name is another spelling of a path")


def plan_landing(
    members: DataFrame, zone: LandingZone, source: str, precedence: tuple[str, ...] = ()
) -> DataFrame:
    """Build the landing manifest without writing any files.

    Extends ``resolve_path_conflicts`` with ``status`` and, for existing files, ``stored_bytes``.
    Paths are ``new`` or ``existing`` based on name only, and failed archives are marked ``failed``.
    An invalid path, such as ``./a``, or ``a`` alongside ``a/b``, is marked ``refused`` with a
    ``reason``; the rest of its archive is not affected.
    """
    path = landing_path(source, "member")
    probe_result = col("found")
    nested_members = members.filter(
        col("member").contains("/") & _get_path_error(path).isNull()
    )
    depth = explode(sequence(lit(1), size(split("member", "/")) - 1)).alias("depth")
    parent_dir = landing_path(source, expr("substring_index(member, '/', depth)"))
    parent_dirs = nested_members.select("member", depth).select(
        parent_dir.alias("landing_path"),
        lit("other members need it as a folder").alias("conflict"),
    )
    error = coalesce(
        _get_path_error(col("landing_path")),
        probe_result["obstacle"],
        when(probe_result["n_bytes"].isNull(), col("conflict")),
    )
    status = when(error.isNotNull(), "refused").otherwise(
        _get_landing_status(probe_result["n_bytes"].isNotNull())
    )
    return (
        resolve_path_conflicts(members, source, precedence)
        .join(parent_dirs.distinct(), "landing_path", "left")
        .withColumn("found", zone.probe("landing_path"))
        .withColumns({"status": status, "reason": coalesce("reason", error)})
        .withColumn("stored_bytes", probe_result["n_bytes"])
        .drop("n_contents", "conflict", "found")
    )


def landed_files(manifest: DataFrame) -> DataFrame:
    """Return ``landing_path`` and ``n_bytes`` for a manifest's files after extraction."""
    landed = manifest.filter(col("status").isin("new", "existing"))
    return landed.select(
        "landing_path", coalesce("stored_bytes", "n_bytes").alias("n_bytes")
    )


def preview_landing(members: DataFrame, landed: DataFrame, source: str) -> DataFrame:
    """Dry-run ``plan_landing`` against a file inventory, without accessing the landing zone."""
    existing_paths = landed.select("landing_path", lit(True).alias("taken"))
    resolved = resolve_path_conflicts(members, source).join(
        existing_paths, "landing_path", "left"
    )
    return resolved.withColumn("status", _get_landing_status(col("taken"))).drop(
        "taken"
    )


def plan_downloads(pages: DataFrame, zone: LandingZone, portal: Portal) -> DataFrame:
    """Return linked archives whose landing path does not exist yet. Only names are compared."""
    return get_linked_archives(pages, portal).filter(
        zone.stored_size("landing_path").isNull()
    )


def preview_downloads(pages: DataFrame, landed: DataFrame, portal: Portal) -> DataFrame:
    """Dry-run ``plan_downloads`` against a file inventory of the landing zone."""
    linked = get_linked_archives(pages, portal)
    return linked.join(landed, "landing_path", "left_anti").select(linked.columns)


def land_archives(
    archives: DataFrame, zone: LandingZone, source: str, overwrite: bool = False
) -> DataFrame:
    """Extract archive members to the landing zone and return the pre-extraction manifest.

    Existing files are skipped unless ``overwrite`` is set, so rerunning after an interruption
    writes only the missing files.
    """
    statuses_to_write = ("new", "existing") if overwrite else ("new",)
    with as_files(archives) as files:
        planned = plan_landing(expand_archives(files, limits=zone.limits), zone, source)
        manifest, counts = store_outcomes(
            planned,
            "manifest",
            normal=["new", "existing"],
            troubled=["failed", "refused"],
        )
        if any(counts[status] for status in statuses_to_write):
            zone.extract(
                files,
                manifest.filter(col("status").isin(*statuses_to_write)),
                overwrite,
            )
    return manifest


def acquire(
    pages: DataFrame, archives: DataFrame, zone: LandingZone, portal: Portal
) -> DataFrame:
    """Land the archives that the pages link to, and return the manifest with each ``url``.

    ``archives`` holds the download for each ``url``. A linked URL with no matching archive is
    reported as ``missing``.
    """
    urls = materialize(plan_downloads(pages, zone, portal).select("url"), "urls")
    with as_files(archives) as files:
        manifest = land_archives(
            files.join(urls, "url", "left_semi"), zone, portal.source
        )
    archive_urls = archives.select("archive_id", "url")
    missing = urls.join(archive_urls.select("url").distinct(), "url", "left_anti")
    return manifest.join(archive_urls, "archive_id").unionByName(
        missing.withColumn("status", lit("missing")), allowMissingColumns=True
    )
