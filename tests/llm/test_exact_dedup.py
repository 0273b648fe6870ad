import hashlib
import random
from collections import Counter

import pytest

from loanlake.llm import queries
from loanlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from loanlake.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.corpus import (
    make_df,
    sort_rows,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import connect, session_settings


def test_query_matches_reference_sql(spark, data_dir):
    expected = connect(data_dir).sql(EXACT_DUPLICATES_SQL).fetchall()
    assert collect_sorted_rows(queries.exact_dedup(spark, data_dir)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("fan_in", [2, 3, 50])
def test_finds_min_ids_for_any_fan_in(spark, fan_in):
    rng = random.Random(fan_in)
    texts = [
        "hot" if rng.random() < 1 / 3 else str(rng.randrange(400)) for _ in range(1500)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        result_df = find_exact_duplicates(
            make_documents_df(spark, texts, partitions=11), fan_in
        )
    group_sizes = Counter(texts)
    expected = [
        (doc_id, texts.index(text), group_sizes[text])
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "keep_id", "group_size") == expected


def test_normalisation_only_collapses_ascii_whitespace(spark):
    long_text = generate_text(0, 200_000)
    texts = [
        "a b",
        "a\t\r\n b",
        "a\x0b\x0cb",
        " a b",
        "a\xa0b",
        "A b",
        "",
        None,
        long_text,
        long_text,
        long_text + ".",
    ]
    actual = (
        find_exact_duplicates(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.keep_id for row in actual] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 8, 10]
    assert actual[1].text_sha256 == hashlib.sha256(b"a b").hexdigest()


EDGE_CASE_ROWS = [(2, "x"), (2, "x"), (None, "x"), (None, "alone"), (-5, "y"), (2, "y")]


def test_handles_duplicate_rows_and_null_ids(spark):
    assert collect_sorted_rows(
        find_exact_duplicates(make_df(spark, EDGE_CASE_ROWS)).drop("text_sha256")
    ) == [
        (-5, -5, 2, True),
        (2, -5, 2, False),
        (2, 2, 3, True),
        (2, 2, 3, True),
        (None, 2, 3, False),
        (None, None, 1, True),
    ]


def test_drop_keeps_one_unchanged_row_per_text(spark):
    docs_df = with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "key") == [
        (-5, "y", "mine"),
        (2, "x", "mine"),
        (None, "alone", "mine"),
    ]


def test_handles_empty_input(spark):
    assert find_exact_duplicates(make_df(spark, [])).count() == 0
