"""Extraction of download links from crawled index pages."""

from __future__ import annotations

from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    when,
)

from loanlake.functions.paths import landing_path, last_path_segment
from loanlake.operators.ranking import with_preceding_row_count


@dataclass(frozen=True)
class Portal:
    """A source's download site. Archive links contain ``marker`` and are relative to ``folder``."""

    source: str
    base_url: str
    marker: str = "data_time"
    folder: str = "/Data/"


class _AnchorParser(HTMLParser):
    """Collects anchor hrefs. Unlike a regex, a parser skips comments and scripts."""

    def __init__(self) -> None:
        super().__init__()
        self.targets: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a" and "href" in (attributes := dict(attrs)):
            self.targets.append(attributes["href"] or "")

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip an unknown ``<![...]>`` as a comment, as browsers do, instead of failing on it."""
        try:
            return super().parse_marked_section(start, report)
        except AssertionError:
            return self.parse_bogus_comment(start, report)


def _extract_hrefs(pages: pa.Array) -> pa.Array:
    hrefs_per_page = []
    for page in pages:
        parser = _AnchorParser()
        parser.feed(page.as_py() or "")
        parser.close()
        hrefs_per_page.append(parser.targets)
    return pa.array(hrefs_per_page, pa.list_(pa.string()))


def extract_links(pages: DataFrame) -> DataFrame:
    """Explode ``html`` into one row per anchor, with its position ``pos`` and decoded ``href``."""
    hrefs = arrow_udf(_extract_hrefs, "array<string>")("html")
    other_columns = [name for name in pages.columns if name != "html"]
    return pages.select(*other_columns, posexplode(hrefs).alias("pos", "href"))


def filter_download_links(pages: DataFrame, portal: Portal) -> DataFrame:
    """Return the archive links, with ``url`` and ``landing_path``.

    The portal expects hrefs to be appended verbatim, so they are not trimmed or resolved.
    """
    return (
        extract_links(pages)
        .filter(col("href").contains(portal.marker))
        .withColumn("url", concat(lit(portal.base_url + portal.folder), "href"))
        .withColumn(
            "landing_path", landing_path(portal.source, last_path_segment("url"))
        )
        .drop("href")
    )


def get_linked_archives(pages: DataFrame, portal: Portal) -> DataFrame:
    """Return the distinct archive URLs, with their link counts and first and last seen times."""
    return (
        filter_download_links(pages.select("fetched_at", "html"), portal)
        .groupBy("url", "landing_path")
        .agg(
            count("*").alias("n_links"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def detect_link_changes(pages: DataFrame, portal: Portal) -> DataFrame:
    """Return the archive URLs added or removed in each crawl since the page's previous crawl.

    Failed crawls are ignored. Each link is emitted for both its own crawl and the next one, so a
    single aggregation can filter out the links that consecutive crawls share.
    """
    fetched_df = pages.filter(col("html").isNotNull())
    crawls_df = with_preceding_row_count(
        fetched_df.select("page_id", "page_url", "fetched_at"),
        "crawl_no",
        group=["page_url"],
        order=["fetched_at", "page_id"],
    )
    changes_df = (
        filter_download_links(fetched_df.select("page_id", "html"), portal)
        .join(crawls_df, "page_id")
        .withColumn("ahead", explode(lit([0, 1])))
        .groupBy("page_url", (col("crawl_no") + col("ahead")).alias("crawl_no"), "url")
        .agg((F.min("ahead") == 0).alias("now"), (F.max("ahead") == 1).alias("before"))
        .filter(col("now") != col("before"))
    )
    change_type = when(col("now"), "added").otherwise("removed")
    return changes_df.join(crawls_df, ["page_url", "crawl_no"]).select(
        "page_id", "url", "page_url", "fetched_at", change_type.alias("change")
    )
