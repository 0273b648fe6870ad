import random
import re
from itertools import combinations

import numpy as np
import pytest

from loanlake.llm import near_dedup, queries
from loanlake.llm.minhash import MinHasher, hash_shingles
from loanlake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    make_df,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    find_connected_components,
    read_stored_rows,
    with_conflicting_columns,
    words,
)


class SingleBucketLSH(MinHasher):
    """Hash all documents to a single LSH bucket, the worst case for star-graph candidate pairs."""

    def sketch(self, text):
        return *super().sketch(text)[:2], np.zeros(1, np.int64)


def get_shingle_set(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {" ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {""}


def brute_force_dedup(texts):
    shingles = {doc_id: get_shingle_set(text) for doc_id, text in sorted(texts.items())}
    edges = [
        (left_id, right_id)
        for left_id, right_id in combinations(shingles, 2)
        if (intersection_size := len(shingles[left_id] & shingles[right_id]))
        and 4 * intersection_size >= 3 * len(shingles[left_id] | shingles[right_id])
    ]
    roots = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_near_duplicates(n_texts):
    """Generate texts by repeated small edits so that many pairs are near the Jaccard threshold."""
    rng = random.Random(3)
    texts = [words(seed, 70) for seed in range(6)]
    while len(texts) < n_texts:
        edited = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(70)] = f"edit{len(texts)}"
        texts.append(edited)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_query_matches_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(data_dir, "documents")
    }
    assert collect_sorted_rows(
        queries.minhash_dedup(spark, data_dir)
    ) == brute_force_dedup(texts)


@pytest.mark.parametrize("hasher", [MinHasher, SingleBucketLSH])
def test_finds_duplicates_between_star_graph_leaves(spark, sent_by_value, hasher):
    texts = make_near_duplicates(250)
    result_df = find_near_duplicates(make_documents_df(spark, texts), hasher=hasher())
    assert collect_sorted_rows(result_df) == brute_force_dedup(dict(enumerate(texts)))


def test_finds_all_duplicates_among_texts_with_shared_passages(spark, sent_by_value):
    rng = random.Random(8)
    bodies = [generate_text(seed, 60) for seed in range(5)]
    snippets = [generate_text(seed, rng.randrange(6, 30)) for seed in range(10, 30)]
    texts = [
        " ".join(
            [
                rng.choice(bodies),
                *rng.sample(snippets, 3),
                generate_text(seed, seed % 7),
            ]
        )
        for seed in range(100, 400)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), hasher=SingleBucketLSH()
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(dict(enumerate(texts)))


@pytest.mark.parametrize("ending", ["{family}-{no}", "{no}"])
def test_shared_passages_do_not_cause_quadratic_comparisons(
    spark, sent_by_value, monkeypatch, ending
):
    candidate_counts = []
    original_confirm = near_dedup._NearDuplicateFinder._confirm

    def confirm_spy(finder, candidates_df, texts):
        candidate_counts.append(candidates_df.count())
        return original_confirm(finder, candidates_df, texts)

    monkeypatch.setattr(near_dedup._NearDuplicateFinder, "_confirm", confirm_spy)
    passages = [generate_text(seed, 40) for seed in range(4)]
    texts = [
        f"{generate_text(seed, 25)} {generate_text(99, 70)}" for seed in range(100, 400)
    ]
    texts += [
        f"{first} {second} {ending.format(family=cluster_id, no=i)}"
        for cluster_id, (first, second) in enumerate(combinations(passages, 2))
        for i in range(80)
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), hasher=SingleBucketLSH()
    )
    assert result_df.filter("kept").count() == 300 + 6
    assert sum(candidate_counts) < 2 * len(texts)


@pytest.mark.parametrize("size", [12, 80, 4000])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    hasher, match_rates = MinHasher(), []
    for seed in range(30):
        tokens = words(seed, size + 4)
        full_set, subset = (
            hash_shingles(" ".join(tokens[offset:]).encode(), 5)
            for offset in (0, size // 4)
        )
        match_rates.append(
            np.mean(hasher.signature(full_set) == hasher.signature(subset))
        )
    assert np.mean(match_rates) == pytest.approx(0.75, abs=0.03)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = generate_text(0, 120_000)
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\ttwo ",
        "one two three",
        "Éa",
        "éa",
        long_text,
        f"{long_text} x",
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g",
        "a b c d e",
        "z z z z z z",
        "z z z z z",
        "z z z z",
    ]
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, texts))
    ) == brute_force_dedup(dict(enumerate(texts)))


def test_drop_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_text(1, 60)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (3, None),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (1, "mine"),
        (1, "mine"),
        (3, "mine"),
        (None, "mine"),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_df(spark, [])).count() == 0
