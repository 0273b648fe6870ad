"""Exact substring deduplication using a distributed merge sort of suffixes.

Map tasks sort the anchored suffixes of their documents (see ``suffixes``) into runs, front-code
them, and shuffle the blocks by range. Each reducer merges its blocks with a loser tree, producing
a slice of the sparse suffix array and its longest common prefix (LCP) lengths, from which it finds
duplicates. Hashes are only used to select anchors and partitions; matching compares bytes.

Suffixes with the same core go to one range, unless sampling identifies that core as a hot key. It
is then split across several ranges, and the few suffixes whose windows could match across a range
boundary are sorted again: first reversed, which separates the different texts preceding a common
passage, and finally as individual windows, where equal windows always land in the same range.
"""

from __future__ import annotations

import math
import pickle
import random
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, starmap
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    floor,
    md5,
    octet_length,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlake.frames import named, make_unique_column_name
from loanlake.llm.columns import make_row_udf, uniform, encode_utf8, expand_struct
from loanlake.llm.scratch import Stage, staging, materialise
from loanlake.llm.skew import group_round_robin, salted_join
from loanlake.llm.sorted_runs import (
    Entry,
    common_prefix_length,
    decode,
    front_code,
    merge,
)
from loanlake.llm.suffixes import Span, Suffix, Windows
from loanlake.tasks import get_parallelism, flat_map, map_rows

SuffixExpander = Callable[..., Iterable[Suffix]]

_SAMPLES_PER_RANGE = 4
_MAX_SPLIT_POINTS = 50_000
_MIN_RANGE_BYTES = 1 << 18
# Memory overhead per suffix in bytes, excluding its text.
_SUFFIX_OVERHEAD = 200
# Each row is either a duplicate span or an unresolved suffix that needs another sort pass.
_MATCHES_SCHEMA = "text binary, document binary, position long, before binary, end long"


@dataclass(frozen=True)
class _RangePartitioner:
    """Partitions suffixes by the hash of their core, then by the sorted split points ``cuts``."""

    windows: Windows
    buckets: int
    cuts: list[tuple[int, tuple]]
    run_bytes: int

    def bucket(self, text: bytes) -> int:
        return crc32(text[: self.windows.core]) % self.buckets

    def send(self, suffixes: Iterable[Suffix]) -> Iterator[tuple[int, int, bytes]]:
        """Yield sorted, deduplicated runs of bounded size, each split into one block per range."""
        run: dict[tuple[bytes, bytes], Suffix] = {}
        duplicates: dict[Suffix, list[Span]] = {}
        size = 0
        for suffix in suffixes:
            first = run.setdefault((suffix.text, suffix.before), suffix)
            extent = len(suffix.before), len(suffix.text)
            if first is suffix:
                size += sum(extent)
            else:
                _append_or_merge_span(
                    duplicates.setdefault(first, [first.span(*extent)]),
                    suffix.span(*extent),
                )
            size += _SUFFIX_OVERHEAD
            if size >= self.run_bytes:
                yield from self._pieces(run.values(), duplicates)
                run, duplicates, size = {}, {}, 0
        yield from self._pieces(run.values(), duplicates)

    def _pieces(
        self, run: Iterable[Suffix], duplicates: dict[Suffix, list[Span]]
    ) -> Iterator[tuple[int, int, bytes]]:
        by_range = defaultdict(list)
        for suffix in run:
            bucket = self.bucket(suffix.text)
            by_range[bucket + bisect(self.cuts, (bucket, suffix))].append(suffix)
        for range_id, suffixes in by_range.items():
            texts, *payloads = zip(*sorted(suffixes))
            spans = [span for suffix in suffixes for span in duplicates.get(suffix, ())]
            block = pickle.dumps((*front_code(texts), payloads, spans))
            yield range_id, len(block), pa.compress(block, "zstd", asbytes=True)

    def receive(self, blocks: pa.Table) -> Iterator[tuple]:
        """Merge the blocks of one range and yield its duplicate spans and unresolved suffixes."""
        runs = []
        for size, block in zip(blocks["size"].to_pylist(), blocks["piece"]):
            decompressed = pa.decompress(block.as_buffer(), size, "zstd")
            lcp_lengths, tails, payloads, spans = pickle.loads(decompressed)
            runs.append(decode(lcp_lengths, tails, zip(*payloads)))
            yield from starmap(_span_row, spans)

        # The first tail of a run is a complete suffix, so it identifies the range's bucket.
        core_length = self.windows.core
        index = blocks["range"][0].as_py() - self.bucket(tails[0])
        boundaries = [split[0] for _, split in self.cuts[max(index - 1, 0) : index + 1]]
        split_cores = tuple(boundary[:core_length] for boundary in boundaries)
        group = []
        for entry in chain(merge(runs), [(0, b"", ())]):
            if group and entry[0] < core_length:
                is_split = group[0][1].startswith(split_cores)
                if is_split or len(group) > 1:
                    yield from self._examine(group, boundaries if is_split else [])
                group = []
            group.append(entry)

    def _examine(
        self, entries: list[Entry], boundaries: list[bytes]
    ) -> Iterator[tuple]:
        """Yield one core's duplicate spans, plus suffixes that may match across a boundary."""
        group = [Suffix(text, *payload) for _, text, payload in entries]
        yield from starmap(
            _span_row, self.windows.repeats(group, [entry[0] for entry in entries])
        )
        unresolved = {}
        for text, document, position, before in group if boundaries else ():
            lcp_length = max(
                common_prefix_length(text, boundary) for boundary in boundaries
            )
            if len(before) + lcp_length >= self.windows.length:
                unresolved[text[:lcp_length], before] = document, position
        for (text, before), (document, position) in unresolved.items():
            yield text, document, position, before, None


def _span_row(document: bytes, start: int, end: int) -> tuple:
    return None, document, start, None, end


def _append_or_merge_span(spans: list[Span], span: Span) -> None:
    """Append a span, or merge it into the last span if it starts within or directly after it."""
    document, start, end = spans[-1]
    if span[0] == document and start <= span[1] <= end:
        spans[-1] = document, start, max(end, span[2])
    else:
        spans.append(span)


@dataclass(frozen=True)
class _SuffixSorter:
    """Expands rows of ``text``, ``document`` and any extra columns into suffixes and sorts them."""

    windows: Windows
    range_bytes: int
    stage: Stage

    def findings(
        self, rows: DataFrame, expand: SuffixExpander, size: Column, is_last: bool
    ) -> DataFrame:
        """Run one sort pass. ``size`` is the estimated size of a row's suffixes in bytes."""
        total_bytes = rows.agg(F.sum(size)).first()[0] or 1
        parallelism = min(
            get_parallelism(rows.sparkSession), total_bytes / _MIN_RANGE_BYTES
        )
        n_buckets = math.ceil(max(total_bytes / self.range_bytes, parallelism))
        samples = self._frequent_suffixes(
            rows, expand, size * (_SAMPLES_PER_RANGE * n_buckets / total_bytes)
        )
        partitioner = _RangePartitioner(self.windows, n_buckets, [], self.range_bytes)
        # Including the document can separate equal suffixes, so the last pass splits on text only.
        splits = {
            (partitioner.bucket(sample[0]), sample[:1] if is_last else sample)
            for sample in samples
        }
        splits = rows.sparkSession.sparkContext.broadcast(sorted(splits))
        arrow_schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

        def sort_partition(partition_rows: Iterator[tuple]) -> Iterator[tuple]:
            suffixes = chain.from_iterable(starmap(expand, partition_rows))
            return replace(partitioner, cuts=splits.value).send(suffixes)

        def merge_range(blocks: pa.Table) -> pa.Table:
            columns = list(
                zip(*replace(partitioner, cuts=splits.value).receive(blocks))
            )
            return (
                pa.table(columns, schema=arrow_schema)
                if columns
                else arrow_schema.empty_table()
            )

        blocks = map_rows(rows, sort_partition, "range long, size long, piece binary")
        matches = group_round_robin(blocks, "range").applyInArrow(
            merge_range, _MATCHES_SCHEMA
        )
        return self.stage(matches, "findings")

    def _frequent_suffixes(
        self, rows: DataFrame, expand: SuffixExpander, expected_samples: Column
    ) -> list[tuple]:
        """Return a bounded sample of ``(text, document)`` for cores sampled more than once."""

        def reservoir_sample(sample_size: int, *row: object) -> Iterator[tuple]:
            rng, reservoir = random.Random(row[1]), []
            for index, suffix in enumerate(expand(*row)):
                if index < sample_size:
                    reservoir.append(suffix)
                elif (slot := rng.randrange(index + 1)) < sample_size:
                    reservoir[slot] = suffix
            return (suffix[:2] for suffix in reservoir)

        sample_size = floor(expected_samples + uniform(*rows.columns[1:])).alias(
            "count"
        )
        sampled_rows = rows.select(sample_size, "*").where("count > 0")
        samples = self.stage(
            flat_map(sampled_rows, reservoir_sample, "text binary, document binary"),
            "drawn",
        )
        samples = samples.withColumn("core", substring("text", 1, self.windows.core))
        hot_cores = samples.groupBy("core").count().where("count > 1")
        splits = salted_join(
            samples, hot_cores, ["core"], "document", "left_semi", row_counts="count"
        )
        splits = splits.select("text", "document").orderBy(xxhash64("text", "document"))
        return [
            (bytes(text), bytes(document))
            for text, document in splits.take(_MAX_SPLIT_POINTS)
        ]


def _find_repeated_spans(texts: DataFrame, sorter: _SuffixSorter) -> DataFrame:
    """Return spans (``document``, ``position``, ``end``) that cover all duplicate windows."""
    windows = sorter.windows
    suffix_bytes = windows.length + _SUFFIX_OVERHEAD
    n_text_windows = octet_length("text").cast("long") - windows.length + 1
    n_suffix_windows = n_text_windows + octet_length("before")
    anchored_bytes = n_text_windows * (1 + 2 * suffix_bytes / (windows.choices + 1))

    eligible_texts = texts.where(n_text_windows > 0)
    matches = pass_matches = sorter.findings(
        eligible_texts, windows.anchored, anchored_bytes, is_last=False
    )
    for expand, size, is_last in (
        (windows.mirrored, n_suffix_windows + suffix_bytes, False),
        (windows.one_by_one, n_suffix_windows * suffix_bytes, True),
    ):
        unresolved = pass_matches.where(col("end").isNull()).drop("end")
        if unresolved.count() == 0:
            break
        pass_matches = sorter.findings(unresolved, expand, size, is_last)
        matches = matches.union(pass_matches)
    return matches.where(col("end").isNotNull())


def _remove_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[list[tuple[int, int]], bytes]:
    """Remove sorted spans from the text, returning the merged spans and the remaining bytes."""
    merged_spans, kept_chunks, cursor = [], [], 0
    for span in spans or ():
        start, end = span["position"], span["end"]
        if merged_spans and start <= cursor:
            start = merged_spans.pop()[0]
        else:
            kept_chunks.append(text[cursor:start])
        cursor = max(cursor, end)
        merged_spans.append((start, cursor))
    return merged_spans, b"".join([*kept_chunks, text[cursor:]])


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, range_bytes: int = 48 << 20
) -> DataFrame:
    """Deduplicate substrings, adding ``removed`` spans (``start``, ``end``) and ``kept_bytes``.

    A byte of the UTF-8 text is removed if it lies in a ``min_bytes`` window that also occurs at
    another position in any document, including overlapping positions. All occurrences are removed,
    and a span boundary can split a multi-byte character. Null text is treated as empty. Each row is
    a separate document regardless of its id, so identical rows count as duplicates. Each task holds
    roughly ``range_bytes`` of suffixes in memory at a time.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    key_col = make_unique_column_name(docs.columns, "document")
    spans_col = make_unique_column_name(docs.columns, "spans")
    document_key = unhex(md5(concat_ws(":", "doc_id", xxhash64("text"))))
    texts = docs.select(
        encode_utf8("text").alias("text"), document_key.alias("document")
    )
    with staging() as stage:
        matches = _find_repeated_spans(
            texts, _SuffixSorter(Windows(min_bytes), range_bytes, stage)
        )
        sorted_spans = sort_array(collect_set(struct("position", "end")))
        matches = materialise(
            matches.groupBy("document").agg(sorted_spans).toDF(key_col, spans_col),
            "repeated_spans",
        )

    docs_with_spans = docs.withColumn(key_col, document_key).join(
        matches, key_col, "left"
    )
    remove_spans_udf = make_row_udf(
        _remove_spans,
        "removed array<struct<start: long, end: long>>, kept_bytes binary",
    )
    docs_with_spans = docs_with_spans.select(*map(named, docs.columns), spans_col)
    return expand_struct(
        docs_with_spans, remove_spans_udf(encode_utf8("text"), spans_col)
    ).drop(spans_col)
