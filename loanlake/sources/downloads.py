"""Fetch download pages and archives on the executors, or load them from a directory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlake.functions.dates import from_instant
from loanlake.operators.ranking import with_preceding_row_count
from loanlake.sinks.raw_files import TEMP_PREFIX, AtomicFileWriter
from loanlake.sources.files import list_files, build_location
from loanlake.sources.web import Fetcher, FetchError
from loanlake.storage import qualify_location
from loanlake.tasks import flat_map
from loanlake.workspace import materialize, staged, utc_now


def read_saved_pages(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read pages from files, directories or globs as ``page_url``, ``fetched_at`` and ``html``."""
    return spark.read.text(list(paths), wholetext=True).select(
        col("_metadata.file_path").alias("page_url"),
        from_instant(col("_metadata.file_modification_time")).alias("fetched_at"),
        col("value").alias("html"),
    )


def crawl(urls_df: DataFrame, fetcher: Fetcher = Fetcher()) -> DataFrame:
    """Fetch the page at each distinct ``url``, returning the columns of ``read_saved_pages``.

    For failed requests, ``html`` is null and an additional ``error`` column holds the reason.
    """

    def fetch_page(url: str) -> Iterator[tuple]:
        try:
            content = fetcher.fetch(url, lambda response: response.read())
        except FetchError as error:
            yield url, utc_now(), None, str(error)
        else:
            yield url, utc_now(), content.decode(errors="replace"), None

    schema = "page_url string, fetched_at timestamp_ntz, html string, error string"
    return materialize(
        flat_map(_repartition_by_connections(urls_df, fetcher), fetch_page, schema),
        "pages",
    )


def list_archive_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list files as ``archive_id`` and ``location``, assigning IDs in path order."""
    files_df = list_files(spark, location).filter(~col("path").startswith(TEMP_PREFIX))
    with staged(
        files_df.select(build_location(spark, location, "path")), "archives"
    ) as listing_df:
        return with_preceding_row_count(listing_df, "archive_id", [], ["location"])


def download(
    urls_df: DataFrame,
    location: str,
    fetcher: Fetcher = Fetcher(),
    refresh: bool = False,
) -> DataFrame:
    """Download each distinct ``url`` to a directory, skipping existing files unless ``refresh``.

    Returns a DataFrame of archives with their ``url``. A failed download has a null ``location``
    and the reason in ``error``, and does not stop the other downloads.
    """
    spark = urls_df.sparkSession
    root = qualify_location(spark, location)
    with AtomicFileWriter(spark, location, overwrite=refresh) as writer:

        def download_archive(url: str) -> Iterator[tuple]:
            url_hash = hashlib.sha256(url.encode()).hexdigest()
            path = f"{url_hash[:3]}/{url_hash}"
            try:
                if refresh or not writer.has(path):
                    fetcher.fetch(url, partial(writer.put, path))
            except FetchError as error:
                yield url, None, str(error)
            else:
                yield url, f"{root}/{path}", None

        schema = "url string, location string, error string"
        downloads_df = materialize(
            flat_map(
                _repartition_by_connections(urls_df, fetcher), download_archive, schema
            ),
            "downloads",
        )
    return with_preceding_row_count(downloads_df, "archive_id", [], ["url"])


def _repartition_by_connections(urls_df: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Deduplicate URLs and repartition them into one task per allowed portal connection."""
    return urls_df.select("url").distinct().repartition(fetcher.connections, "url")
