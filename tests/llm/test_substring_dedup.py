import hashlib
import os
import random
import re
from collections import Counter
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanlake.llm import queries, substring_dedup
from loanlake.llm.sorted_runs import decode, front_code, merge
from loanlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    make_df,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    read_stored_rows,
    with_conflicting_columns,
)

STRINGS = st.lists(st.sampled_from([b"a", b"b", b"\0", b"a" * 15]), max_size=6).map(
    b"".join
)


def brute_force_dedup(texts, length):
    """Yield the duplicate spans and remaining bytes of each text by counting every window."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def run_substring_dedup(spark, texts, **kwargs):
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, texts), **kwargs
    ).orderBy("doc_id")
    return [
        (list(map(tuple, row.removed)), row.kept_bytes) for row in deduped_df.collect()
    ]


@given(st.lists(st.lists(STRINGS).map(sorted), max_size=7))
def test_loser_tree_merge_returns_sorted_strings_and_lcp_lengths(runs):
    merged = list(merge([decode(*front_code(run), run) for run in runs]))
    expected = sorted(string for run in runs for string in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert merged == list(zip(lcp_lengths, expected, expected))


def test_query_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = read_stored_rows(data_dir, "documents")
    expected = []
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force_dedup([doc["text"] for doc in docs], 400)
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc["doc_id"], size, size - len(kept_bytes), len(spans), digest)
        )
    assert collect_sorted_rows(queries.substring_dedup(spark, data_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "length, range_bytes", [(1, 10**6), (7, 3000), (14, 3000), (15, 10**6)]
)
def test_handles_frequent_substrings_in_two_letter_alphabet(spark, length, range_bytes):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", k=rng.randrange(25 + 4 * length))) for _ in range(150)
    ]
    actual = run_substring_dedup(
        spark, texts, min_bytes=length, range_bytes=range_bytes
    )
    assert actual == list(brute_force_dedup(texts, length))


def test_frequent_passage_is_range_partitioned(spark, monkeypatch):
    map_rows_spy = Mock(wraps=substring_dedup.map_rows)
    monkeypatch.setattr(substring_dedup, "map_rows", map_rows_spy)
    passage = generate_text(-1, 70)
    rng = random.Random(2)
    texts = [
        f"{generate_text(i, i % 30)} {passage[start:]} {generate_text(i + 1000, i % 40)}"
        for i, start in enumerate(rng.choices([0, 0, 0, 150], k=490), start=10)
    ]
    assert run_substring_dedup(spark, texts, range_bytes=30_000) == list(
        brute_force_dedup(texts, 400)
    )
    assert map_rows_spy.call_count == 3


def test_handles_edge_case_texts_and_min_length_boundary(spark):
    short = generate_text(1, 90)[:399]
    exact = generate_text(2, 90)[:400]
    long = generate_text(3, 25_000)
    texts = [
        None,
        "",
        f"1{short}2",
        f"3{short}4",
        f"5{exact}6",
        f"7{exact}8",
        exact[:200],
        exact[200:],
    ]
    texts += ["x" * 400, "y" * 401, "é" * 5000, f"{long}#{long[65_300:66_000]}"]
    texts += [f"{generate_text(4, 90)}é", f"{generate_text(4, 90)}è"]
    assert run_substring_dedup(spark, texts) == list(brute_force_dedup(texts, 400))


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    duplicate_text = generate_text(1, 90)
    unique_text = generate_text(2, 90)
    other_text = generate_text(3, 90)
    docs_df = with_conflicting_columns(
        make_df(
            spark,
            [
                (1, duplicate_text),
                (1, duplicate_text),
                (1, unique_text),
                (None, other_text),
            ],
        )
    )
    deduped_df = remove_repeated_passages(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "removed", "kept_bytes"]
    expected = [
        (1, b""),
        (1, b""),
        (1, unique_text.encode()),
        (None, other_text.encode()),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "kept_bytes") == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []
