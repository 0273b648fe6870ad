"""Extract the main text of web pages using wrapper induction.

The most frequent DOM tree among a host's pages is used as its layout. Each page is aligned to the
layout with simple tree matching, which assigns each text block to a slot. Spark then counts text
occurrences per slot across the host's distinct pages. Constant texts and small sets of rotating
texts are classified as template; text that varies between pages is content. Ads and comments also
vary, and a host may have only one page, so blocks whose markup identifies them as boilerplate are
dropped as well.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from loanlake.frames import named, make_unique_column_name
from loanlake.llm.columns import make_row_udf, encode_utf8
from loanlake.llm.dom import Block, parse, slots
from loanlake.llm.scratch import Stage, staging, materialise
from loanlake.llm.skew import salted_join
from loanlake.tasks import flat_map

_ALIGNMENT_CACHE_SIZE = 2_000
# Minimum page fraction and page count for a constant text in a variable slot to count as template.
_CONSTANT_SHARE = 0.9
_CONSTANT_PAGES = 10
# Maximum rotating texts per slot (larger sets are content) and minimum page fraction for each.
_ROTATING_TEXTS = 16
_ROTATING_SHARE = 0.02


def _hash_text(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


class _AlignmentCache(dict):
    """Cache node-to-slot alignments by (page tree, layout) JSON, since most trees repeat."""

    def __missing__(self, trees: tuple[str, str]) -> list[int]:
        if len(self) >= _ALIGNMENT_CACHE_SIZE:
            self.clear()
        node_slots = self[trees] = list(map(_hash_text, slots(*map(json.loads, trees))))
        return node_slots


def _extract_host() -> Column:
    """Return the lowercase host of ``url``, or an empty string if it has none."""
    host = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return coalesce(lower(host), lit(""))


def _extract_outline(host: str, html: bytes) -> Iterator[tuple]:
    """Yield the host, DOM tree and each block's node, text hash and length (0 for boilerplate)."""
    tree, blocks = parse(html.decode(errors="replace"))
    if blocks:
        block_rows = [
            (b.node, _hash_text(b.text), 0 if b.is_ruled_out else len(b.text))
            for b in blocks
        ]
        yield host, json.dumps(tree), block_rows


def _assign_blocks_to_slots(outlines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return ``host``, ``page`` and aligned ``blocks`` (``slot``, ``text`` hash, ``length``)."""
    alignment_cache = _AlignmentCache()
    align_udf = make_row_udf(
        lambda tree, layout: alignment_cache[tree, layout], "array<long>"
    )
    pages = salted_join(outlines, layouts, ["host"], "page", row_counts="pages")
    blocks = transform(
        "blocks",
        lambda block: block.withField("slot", col("slots")[block.node]).dropFields(
            "node"
        ),
    )
    pages = pages.withColumn("slots", align_udf("tree", "layout"))
    return pages.select("host", "page", blocks.alias("blocks"))


def _find_main_slots(aligned_pages: DataFrame) -> DataFrame:
    """Return the ``main`` slot per ``host``: the one with the greatest distinct text length."""
    texts = (
        aligned_pages.select("host", inline("blocks")).filter("length > 0").distinct()
    )
    slot_lengths = texts.groupBy("host", "slot").agg(F.sum("length").alias("length"))
    return slot_lengths.groupBy("host").agg(
        F.max(struct("length", "slot")).slot.alias("main")
    )


def _get_slot_occurrences(aligned_pages: DataFrame, main_slots: DataFrame) -> DataFrame:
    """Return distinct ``host``, ``slot``, ``text`` and ``article`` rows.

    ``article`` is a content hash used to deduplicate copies of a page.
    """
    content_blocks = F.filter("blocks", lambda block: block.length > 0)
    main_blocks = F.filter(content_blocks, lambda block: block.slot == col("main"))
    article_hash = xxhash64(
        when(size(main_blocks) > 0, main_blocks).otherwise(content_blocks).text
    ).alias("article")
    pages = salted_join(aligned_pages, main_slots, ["host"], "page", row_counts="pages")
    return (
        pages.select("host", article_hash, inline("blocks")).drop("length").distinct()
    )


def _find_recurring_texts(
    occurrences: DataFrame, main_slots: DataFrame, min_recurrence: float, stage: Stage
) -> DataFrame:
    """Return candidate template texts with their distinct page counts in ``fills``.

    ``slot_fills`` is the sum of ``fills`` over all texts in the slot. ``slot_pages`` and ``pages``
    are the distinct page counts for the slot and the host.
    """
    text_counts = stage(
        occurrences.groupBy("host", "slot", "text").agg(count("*").alias("fills")),
        "texts",
    )
    occurrence_stats = text_counts.groupBy("host", "slot").agg(
        F.sum("fills").alias("slot_fills"), avg("fills").alias("recurrence")
    )
    slot_page_counts = occurrences.groupBy("host", "slot").agg(
        count_distinct("article").alias("slot_pages")
    )
    slot_stats = stage(
        occurrence_stats.join(slot_page_counts, ["host", "slot"]), "slots"
    )
    avg_recurrence = slot_stats.select("host", "slot", "recurrence").toDF(
        "host", "main", "usual"
    )
    host_page_counts = occurrences.groupBy("host").agg(
        count_distinct("article").alias("pages")
    )
    baselines = stage(
        main_slots.drop("pages")
        .join(avg_recurrence, ["host", "main"])
        .join(host_page_counts, "host"),
        "norms",
    )

    min_occurrences = greatest(
        min_recurrence * col("usual"), _ROTATING_SHARE * col("pages")
    )
    texts = salted_join(text_counts.filter("fills > 1"), baselines, ["host"], "text")
    texts = stage(texts.filter(col("fills") >= min_occurrences), "frequent")
    return texts.join(slot_stats, ["host", "slot"])


def _detect_template(
    occurrences: DataFrame, recurring_texts: DataFrame, stage: Stage
) -> DataFrame:
    """Return template entries as ``host``, ``slot`` and ``text``. A null text is a wildcard."""
    slot_keys = ["host", "slot"]
    min_pages = _CONSTANT_SHARE * col("pages")
    on_most_pages = 2 * col("fills") > col("pages")
    is_fixed = on_most_pages & (col("fills") >= _CONSTANT_SHARE * col("slot_pages"))
    is_fixed_with_support = is_fixed & (col("fills") >= _CONSTANT_PAGES)
    candidates = recurring_texts.groupBy(
        *slot_keys, "main", "pages", "slot_pages", "slot_fills"
    ).agg(
        collect_list(when(is_fixed, col("text"))).alias("fixed"),
        collect_list(when(is_fixed_with_support, col("text"))).alias("proven"),
        collect_list(when(~is_fixed, col("text"))).alias("rotating"),
        F.sum(when(is_fixed, col("fills")).otherwise(0)).alias("fixed_fills"),
        (col("slot_fills") - F.sum("fills")).alias("other_fills"),
    )
    candidates = stage(candidates, "candidates")

    within_rotation_limit = size("rotating") <= _ROTATING_TEXTS
    is_mostly_recurring = col("slot_pages") - col("other_fills") >= min_pages
    rotating_candidates = candidates.filter(within_rotation_limit & is_mostly_recurring)
    rotating_candidates = rotating_candidates.select(
        *slot_keys, explode("rotating").alias("text")
    )
    coverage = salted_join(
        occurrences,
        rotating_candidates,
        [*slot_keys, "text"],
        "article",
        measure_table=True,
    )
    coverage = coverage.groupBy(*slot_keys).agg(
        count_distinct("article").alias("covered")
    )

    # A mostly constant main slot indicates near-duplicates of a single article.
    is_variable = 2 * col("fixed_fills") < col("slot_fills")
    is_main = col("slot") == col("main")
    constant_texts = (
        when(is_variable, col("proven")).when(~is_main, col("fixed")).otherwise(array())
    )
    rotating_texts = when(col("covered") >= min_pages, col("rotating")).otherwise(
        array()
    )
    texts = concat(constant_texts, rotating_texts)
    is_template_only = (col("other_fills") == 0) & (
        size(texts) == size("fixed") + size("rotating")
    )
    wildcard = when(
        is_template_only & (col("slot_pages") >= min_pages), array(lit(None))
    )
    entries = explode(wildcard.otherwise(texts)).alias("text")
    return candidates.join(coverage, slot_keys, "left").select(*slot_keys, entries)


def induce_wrappers(pages: DataFrame, min_recurrence: float = 2.0) -> DataFrame:
    """Return the ``layout`` and ``template`` entries for each ``host`` that has a template.

    Each entry holds a ``slot`` and the hash of its template ``text``; null is a wildcard. Pages are
    deduplicated on the content of the host's main slot, the one with the most distinct text.
    A text is template if it recurs at least ``min_recurrence`` times as often as the main slot's
    texts, and is either constant in its slot or part of a small set that covers nearly all pages.
    A slot gets a wildcard only if it appears on nearly all pages and contains only template text.
    """
    pages_with_host = pages.select(
        _extract_host().alias("host"), encode_utf8("html")
    ).filter("host != ''")
    blocks_schema = "array<struct<node: int, text: long, length: int>>"
    with staging() as stage:
        outlines = flat_map(
            pages_with_host,
            _extract_outline,
            f"host string, tree string, blocks {blocks_schema}",
        )
        outlines = stage(
            outlines.withColumn("page", monotonically_increasing_id()), "outlines"
        )
        tree_counts = outlines.groupBy("host", "tree").count()
        layouts = tree_counts.groupBy("host").agg(
            F.sum("count").alias("pages"),
            F.max(struct("count", "tree")).tree.alias("layout"),
        )
        layouts = stage(layouts.filter("pages > 1"), "layouts")
        aligned_pages = stage(_assign_blocks_to_slots(outlines, layouts), "placed")
        main_slots = stage(
            _find_main_slots(aligned_pages).join(layouts.drop("layout"), "host"),
            "main_slots",
        )
        occurrences = stage(_get_slot_occurrences(aligned_pages, main_slots), "fills")
        recurring_texts = _find_recurring_texts(
            occurrences, main_slots, min_recurrence, stage
        )
        entries = sort_array(collect_list(struct("slot", "text"))).alias("template")
        templates = (
            _detect_template(occurrences, recurring_texts, stage)
            .groupBy("host")
            .agg(entries)
        )
        return materialise(layouts.join(templates, "host"), "wrappers")


def _filter_content_blocks(
    blocks: list[Block], node_slots: list[int], wrapper: dict
) -> Iterator[Block]:
    template = {(entry["slot"], entry["text"]) for entry in wrapper["template"]}
    for block in blocks:
        entries = (
            (node_slots[block.node], text_hash)
            for text_hash in (None, _hash_text(block.text))
        )
        if block.is_article_title or template.isdisjoint(entries):
            yield block


def extract_main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add a ``text`` column with each page's content after removing its host's template.

    Requires ``page_id``, ``url`` and ``html``. Blocks are separated by a blank line, with character
    references decoded and whitespace collapsed. Null HTML and pages without main text produce an
    empty string. For pages without a host or wrapper, only boilerplate identified by the markup is
    removed. Headings of a marked-up article are always kept. Duplicate rows are preserved.
    """
    alignment_cache = _AlignmentCache()

    def extract_text(html: bytes, wrapper: dict | None) -> str:
        tree, blocks = parse(html.decode(errors="replace"))
        if wrapper:
            blocks = _filter_content_blocks(
                blocks, alignment_cache[json.dumps(tree), wrapper["layout"]], wrapper
            )
        return "\n\n".join(block.text for block in blocks if not block.is_ruled_out)

    host_col = make_unique_column_name(pages.columns, "host")
    wrapper_col = make_unique_column_name(pages.columns, "wrapper")
    wrapper_lookup = wrappers.select("host", struct("layout", "template")).toDF(
        host_col, wrapper_col
    )
    salt_key = struct("page_id", "url")
    joined = salted_join(
        pages.withColumn(host_col, _extract_host()),
        wrapper_lookup,
        [host_col],
        salt_key,
        "left",
        measure_table=True,
    )
    joined = joined.select(*map(named, pages.columns), wrapper_col)
    return joined.withColumn(
        "text", make_row_udf(extract_text, "string")(encode_utf8("html"), wrapper_col)
    ).drop(wrapper_col)
