"""Mix data sources to target weights using hierarchical token budgets.

The token budget is allocated top-down over a tree of domains, languages and sources. Children split
their parent's budget by weight, and any allocation above a child's capacity is redistributed to its
siblings. A shortfall moves up a level only when all siblings are at capacity. Each leaf then
samples documents in a seeded order, different for each epoch, until its budget is exhausted.

To avoid sorting an entire leaf, documents are bucketed by sort key. Cumulative bucket totals locate
the bucket where the budget runs out, and only that bucket is sorted, giving one cutoff per leaf.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
)

from loanlake.frames import named, make_unique_column_name
from loanlake.llm.columns import map_lookup, uniform
from loanlake.llm.scratch import staging, materialise
from loanlake.llm.skew import salted_join

OTHER_DOMAIN = "other"


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture weights and token budget. Weights are relative among siblings; 0 excludes a node.

    Sources missing from ``domain_of`` belong to the ``other`` domain. Null or unweighted domains,
    languages and sources default to ``other_weight``. The budget is ``total_tokens`` if set,
    otherwise ``corpus_share`` times the input token count. No document is sampled more than
    ``max_epochs`` times, even if that leaves part of the budget unused.
    """

    domain_of: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            self.other_weight,
            *(w for level in self.levels for w in level.values()),
        ]
        if (
            min(*weights, self.total_tokens or 0, self.corpus_share) < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "Weights and budgets must not be negative, nor max_epochs below 1"
            )

    @property
    def levels(self) -> tuple[Mapping[str, float], ...]:
        return self.domain_weights, self.language_weights, self.source_weights

    def leaf(self) -> Column:
        """Return a document's leaf path as an array of domain, language and source."""
        source = col("source").cast("string")
        return array(map_lookup(source, self.domain_of, OTHER_DOMAIN), "lang", source)

    def weight(self, level: int) -> Column:
        """Return the weight of the node at the given level of ``path``."""
        weights = {name: float(weight) for name, weight in self.levels[level].items()}
        return map_lookup(col("path")[level], weights, float(self.other_weight))

    def place(self, epoch: Column) -> Column:
        """Return a document's seeded sort key for the given epoch, between 0 and 1."""
        return uniform(lit(self.seed), epoch.cast("long"), "doc_id")


def word_count() -> Column:
    """Count the words in ``text`` as the default token count. Null text counts as 0."""
    return coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each ``parent``'s ``budget`` by ``weight``, capping each child at its ``capacity``.

    Uses water-filling: with children ordered by capacity per unit weight, saturating each prefix
    leaves some number of tokens per unit weight for the rest. The maximum of these levels is the
    one that exactly exhausts the budget.
    """
    parent_window = Window.partitionBy("parent")
    capacity_window = parent_window.orderBy(col("capacity") / col("weight"), "path")
    preceding_window = capacity_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(col_name: str) -> Column:
        return coalesce(F.sum(col_name).over(preceding_window), lit(0))

    remaining_weight = greatest(
        F.sum("weight").over(parent_window) - sum_preceding("weight"), col("weight")
    )
    allocations = (
        children.withColumn(
            "level", (col("budget") - sum_preceding("capacity")) / remaining_weight
        )
        .withColumn(
            "share",
            least("capacity", col("weight") * F.max("level").over(parent_window)),
        )
        .withColumn("through", floor(F.sum("share").over(capacity_window) + 0.5))
    )
    rounded_tokens = col("through") - lag("through", 1, 0).over(capacity_window)
    return allocations.select("path", least(rounded_tokens, "capacity").alias("budget"))


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate a ``budget`` to each leaf ``path`` with positive weights and token ``supply``."""
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = round(
            config.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    levels = range(len(config.levels))
    eligible_leaves = leaves.filter(least("supply", *map(config.weight, levels)) > 0)

    budgets = None
    for level in levels:
        children = (
            eligible_leaves.groupBy(F.slice("path", 1, level + 1).alias("path"))
            .agg((F.sum("supply") * config.max_epochs).alias("capacity"))
            .withColumns(
                {"parent": F.slice("path", 1, level), "weight": config.weight(level)}
            )
        )
        if budgets is None:
            budgets = _allocate_child_budgets(
                children.withColumn("budget", lit(total_budget))
            )
        else:
            budgets = _allocate_child_budgets(
                children.join(budgets.toDF("parent", "budget"), "parent")
            )
    return eligible_leaves.join(budgets, "path")


def _find_partial_epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return each leaf's partial-epoch cutoff as ``last_place``.

    The cutoff is the sort key of the last document that starts within the budget.
    """
    docs = salted_join(token_counts, budgets.filter("rest > 0"), ["path"], "doc_id")
    docs = docs.withColumn("place", config.place(col("full_epochs")))
    docs = docs.withColumn("slice", floor(col("place") * ceil(sqrt("documents"))))

    buckets = docs.groupBy("path", "rest", "slice").agg(F.sum("tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy("slice")
    ) - col("tokens")
    buckets = buckets.withColumn("left", col("rest") - preceding_tokens)
    cutoff_buckets = buckets.filter("left > 0 AND left <= tokens").select(
        "path", "slice", "left"
    )

    positions = docs.join(cutoff_buckets, ["path", "slice"]).groupBy(
        "path", "left", "place"
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy("place")
    ) - col("tokens")
    positions = positions.agg(F.sum("tokens").alias("tokens")).withColumn(
        "earlier", preceding_tokens
    )
    return (
        positions.filter("earlier < left")
        .groupBy("path")
        .agg(F.max("place").alias("last_place"))
    )


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return ``path``, ``documents``, ``supply`` and ``budget`` for each eligible leaf.

    The budget covers ``full_epochs`` epochs, plus a partial epoch up to ``last_place`` if not null.
    """
    tokens = word_count() if tokens is None else greatest(tokens.cast("long"), lit(0))
    with staging() as stage:
        token_counts = docs.select(
            "doc_id", config.leaf().alias("path"), tokens.alias("tokens")
        )
        token_counts = stage(token_counts, "sizes")
        leaves = token_counts.groupBy("path").agg(
            count("*").alias("documents"), F.sum("tokens").alias("supply")
        )
        budgets = allocate_leaf_budgets(stage(leaves, "leaves"), config).selectExpr(
            "*", "budget div supply AS full_epochs", "budget % supply AS rest"
        )
        budgets = stage(budgets, "budgets")
        plan = budgets.join(
            _find_partial_epoch_cutoffs(token_counts, budgets, config), "path", "left"
        )
        return materialise(plan.drop("rest"), "mixture_plan")


def build_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``domain``, ``epoch`` and ``place``.

    Reads ``doc_id``, ``lang``, ``source`` and the ``tokens`` expression (default: word count). The
    document that crosses a leaf's budget is included in full. Null languages and sources form their
    own leaves. Null and empty texts count as zero tokens and are included if their sort key
    (``place``) is within the cutoff; leaves with only such texts are excluded. Rows with the same
    ID, including null, share a sort key and are sampled together.
    """
    path_col = make_unique_column_name(docs.columns, "path")
    quota_col = make_unique_column_name(docs.columns, "quota")
    plan = plan_mixture(docs, config, tokens)
    plan = plan.select("path", struct("full_epochs", "last_place")).toDF(
        path_col, quota_col
    )
    leaf_docs = docs.withColumn(path_col, config.leaf())
    leaf_docs = salted_join(leaf_docs, plan, [path_col], "doc_id", measure_table=True)

    full_epochs = col(quota_col)["full_epochs"]
    cutoff = col(quota_col)["last_place"]
    doc_epochs = (
        leaf_docs.select(*map(named, docs.columns), path_col, quota_col)
        .withColumn("domain", col(path_col)[0])
        .withColumn("epoch", explode(sequence(lit(0), full_epochs.cast("int"))))
        .withColumn("place", config.place(col("epoch")))
    )
    is_within_budget = (col("epoch") < full_epochs) | (col("place") <= cutoff)
    return doc_epochs.filter(is_within_budget).drop(path_col, quota_col)
