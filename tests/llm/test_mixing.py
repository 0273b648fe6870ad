from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, lit

from loanlake.llm import queries
from loanlake.llm.mixing import (
    MixtureConfig,
    allocate_leaf_budgets,
    build_mixture,
    plan_mixture,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_df,
    collect_sorted_rows,
    read_stored_rows,
    with_conflicting_columns,
)

RECIPE = MixtureConfig(
    domain_of={"a": "web", "b": "web", "c": "books"},
    domain_weights={"web": 3, "books": 1},
    language_weights={"en": 2, "de": 1},
    total_tokens=1200,
)
LEAVES = [
    ["web", "en", "a"],
    ["web", "en", "b"],
    ["web", "de", "a"],
    ["books", "en", "c"],
]


@pytest.mark.parametrize(
    "supplies, changes, expected",
    [
        ([9000, 9000, 9000, 9000], {}, [300, 300, 300, 300]),
        # A source's shortfall is reallocated within its language first, then within its domain.
        ([100, 9000, 9000, 9000], {}, [100, 500, 300, 300]),
        ([100, 150, 9000, 9000], {}, [100, 150, 650, 300]),
        ([100, 150, 200, 9000], {}, [100, 150, 200, 750]),
        ([100, 150, 200, 250], {}, [100, 150, 200, 250]),
        ([100, 9000, 9000, 9000], {"max_epochs": 2}, [200, 400, 300, 300]),
        (
            [9000, 9000, 9000, 9000],
            {"source_weights": {"a": 0}},
            [None, 900, None, 300],
        ),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(
    spark, supplies, changes, expected
):
    leaves_df = make_df(
        spark, zip(LEAVES, supplies), "path array<string>, supply long", 1
    )
    budgets = allocate_leaf_budgets(leaves_df, replace(RECIPE, **changes)).collect()
    budgets = {tuple(row.path): row.budget for row in budgets}
    assert [budgets.get(tuple(path)) for path in LEAVES] == expected


def test_each_leaf_fills_budget_in_seeded_epoch_order(spark):
    config = replace(RECIPE, total_tokens=9000, max_epochs=3, seed=5)
    rows = [
        (i, "w " * (1 + i % 17), ("en", "de", None)[i % 7 % 3], "aaaaabcx"[i % 8])
        for i in range(900)
    ]
    docs_df = make_df(spark, rows, DOCUMENTS_SCHEMA)
    epochs_df = docs_df.withColumn("epoch", explode(lit([0, 1, 2])))
    candidates_by_leaf = defaultdict(list)
    for row in epochs_df.select(
        "*", config.leaf().alias("path"), config.place(col("epoch"))
    ).collect():
        candidates_by_leaf[tuple(row.path)].append(
            (row.epoch, row[-1], row.doc_id, len(row.text.split()))
        )

    expected = []
    plan = plan_mixture(docs_df, config).collect()
    for leaf in plan:
        cumulative_tokens = 0
        for epoch, _, doc_id, n_tokens in sorted(candidates_by_leaf[tuple(leaf.path)]):
            if cumulative_tokens < leaf.budget:
                expected.append((doc_id, epoch))
            cumulative_tokens += n_tokens
    assert sum(leaf.budget for leaf in plan) == 9000
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert collect_sorted_rows(
        build_mixture(docs_df.repartition(5), config), "doc_id", "epoch"
    ) == sorted(expected)


def test_query_matches_domain_weights(spark, data_dir):
    domain_tokens = Counter()
    for row in queries.source_mixture(spark, data_dir).collect():
        domain_tokens[row.domain] += row.n_tokens
    corpus_tokens = sum(
        len(row["text"].split()) for row in read_stored_rows(data_dir, "documents")
    )
    assert corpus_tokens <= domain_tokens.total() < 1.2 * corpus_tokens
    proportions = {
        domain: count / domain_tokens.total() for domain, count in domain_tokens.items()
    }
    assert proportions == pytest.approx(
        {"web": 0.5, "books": 0.3, "forums": 0.2}, abs=0.02
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "x y", None, None),
        (1, "x y", None, None),
        (None, "w " * 300_000, "en", "a"),
    ]
    rows += [(2, None, "en", "a"), (3, "", "en", "nothing else")]
    mixture_df = build_mixture(
        with_conflicting_columns(make_df(spark, rows, DOCUMENTS_SCHEMA)),
        replace(RECIPE, total_tokens=None),
    )
    assert collect_sorted_rows(mixture_df, "doc_id", "domain", "epoch", "path") == [
        *[(1, "other", 0, "mine")] * 2,
        (2, "web", 0, "mine"),
        (None, "web", 0, "mine"),
    ]


def test_handles_empty_input(spark):
    assert (
        build_mixture(make_df(spark, [], DOCUMENTS_SCHEMA), MixtureConfig()).count()
        == 0
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(language_weights={"en": -1})
