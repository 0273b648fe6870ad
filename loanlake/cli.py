"""Command-line interface: ``python -m loanlake <command>``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlake.catalog import discover_queries
from loanlake.config import SourceConfig
from loanlake.operators.histories import with_arrival_metadata
from loanlake.plans.acquire import plan_downloads
from loanlake.plans.load import load_file, load_files
from loanlake.plans.reports import REPORTS, publish_reports
from loanlake.session import get_or_create_session
from loanlake.sinks.quarters import write_quarter_layout
from loanlake.sources.downloads import (
    list_archive_files,
    crawl,
    download,
    read_saved_pages,
)
from loanlake.sources.quarters import read_quarter_range
from loanlake.sources.web import Fetcher, FetchError
from loanlake.storage import read_document
from loanlake.workspace import utc_now

_PROBLEM_STATUSES = (
    "failed",
    "refused",
    "missing",
    "collision",
    "unreadable",
    "ignored",
)


def _init_session_and_config(
    arguments: argparse.Namespace,
) -> tuple[SparkSession, SourceConfig]:
    config = SourceConfig.read(arguments.config, arguments.source)
    config.profile()
    return get_or_create_session(config.spark_settings()), config


def _print_summary(outcomes_df: DataFrame, *detail_columns: str) -> None:
    """Print row counts by status and a sample of the rows with a problem status."""
    outcomes_df.groupBy("status").count().show()
    problems_df = outcomes_df.filter(col("status").isin(*_PROBLEM_STATUSES))
    if not problems_df.isEmpty():
        problems_df.select("status", *detail_columns).show(truncate=False)


def list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def run_query(arguments: argparse.Namespace) -> None:
    """Run a named query on a capture."""
    result_df = discover_queries()[arguments.name](
        get_or_create_session(), arguments.capture
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def load(arguments: argparse.Namespace) -> None:
    """Load files into their datasets and append them to the table."""
    spark, config = _init_session_and_config(arguments)
    profile = config.profile()
    outputs = config.outputs(spark)
    run_time = utc_now()
    if profile.file_format == "parquet":
        # A Parquet input is usually a directory of part files, and has its own schema.
        for path in arguments.paths:
            load_file(spark, profile, path, outputs, run_time)
    else:
        _print_summary(
            load_files(spark, profile, arguments.paths, outputs, run_time), "file_path"
        )


def backfill(arguments: argparse.Namespace) -> None:
    """Curate the configured years from the input pattern into the output pattern."""
    spark, config = _init_session_and_config(arguments)
    profile = config.profile()
    raw_df = read_quarter_range(spark, profile)
    if raw_df.isEmpty():
        raise ValueError(
            f"No rows match {profile.input_pattern}; the output is left as it is"
        )
    write_quarter_layout(
        profile.curate(raw_df, per="file_path").drop("file_path"), profile
    )


def ingest(arguments: argparse.Namespace) -> None:
    """Extract a directory of archives to the landing zone and load all pending files."""
    spark, config = _init_session_and_config(arguments)
    job = config.ingest(spark)
    archives_df = list_archive_files(spark, arguments.archives)
    outcome = job.land_and_load(archives_df, refresh=arguments.refresh)
    _print_summary(
        outcome.manifest.join(archives_df, "archive_id"),
        "location",
        "landing_path",
        "reason",
    )
    _print_summary(outcome.loads, "file_path")


def fetch(arguments: argparse.Namespace) -> None:
    """Run the full pipeline: sign in, download the linked archives, then land and load them."""
    spark, config = _init_session_and_config(arguments)
    job = config.ingest(spark)
    portal = config.portal()
    download_dir = config.required("downloads")
    headers = json.loads(read_document(arguments.headers)) if arguments.headers else {}
    fetcher = config.sign_in(Fetcher(headers))
    if arguments.pages:
        pages_df = read_saved_pages(spark, arguments.pages)
    else:
        pages_df = crawl(
            spark.createDataFrame(zip(config.required("pages")), ["url"]), fetcher
        )
        if failed_page := pages_df.filter(col("error").isNotNull()).first():
            raise FetchError(
                f"{failed_page.page_url} cannot be read: {failed_page.error}"
            )
    archives_df = download(
        plan_downloads(pages_df, job.zone, portal),
        download_dir,
        fetcher,
        arguments.refresh,
    )
    outcome = job.land_and_load(archives_df, refresh=arguments.refresh)
    manifest_df = outcome.manifest.join(archives_df, "archive_id")
    _print_summary(manifest_df, "url", "landing_path", "reason", "error")
    _print_summary(outcome.loads, "file_path")


def report(arguments: argparse.Namespace) -> None:
    """Write the portfolio reports for a source's table."""
    spark, config = _init_session_and_config(arguments)
    records_df = with_arrival_metadata(config.outputs(spark).table.read())
    publish_reports(records_df, arguments.output, arguments.only or REPORTS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanlake")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, needs_config: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if needs_config:
            subparser.add_argument(
                "--config", required=True, help="the YAML configuration"
            )
            subparser.add_argument(
                "--source", required=True, help="the name of one of its data_sources"
            )
        return subparser

    add_command("list", list_queries, needs_config=False)
    query_parser = add_command("query", run_query, needs_config=False)
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("capture", help="the folder of the capture's tables")
    query_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    add_command("load", load).add_argument(
        "paths", nargs="+", help="files, folders or globs"
    )
    add_command("backfill", backfill)
    ingest_parser = add_command("ingest", ingest)
    fetch_parser = add_command("fetch", fetch)
    for subparser in (ingest_parser, fetch_parser):
        subparser.add_argument(
            "--refresh", action="store_true", help="reopen archives and list the zone"
        )
    ingest_parser.add_argument("archives", help="a folder of zip archives")
    fetch_parser.add_argument(
        "pages", nargs="*", help="saved HTML pages, in place of the portal's own"
    )
    fetch_parser.add_argument(
        "--headers", help="a JSON file of HTTP headers, such as an access token"
    )
    report_parser = add_command("report", report)
    report_parser.add_argument(
        "output", help="a new folder, which gets one Parquet folder per report"
    )
    report_parser.add_argument(
        "--only", nargs="+", choices=REPORTS, metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanlake").setLevel(logging.INFO)
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.run(arguments)
    except (FetchError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"loanlake: {error}\n")
