"""Mixing sources to target weights.

Targets form a tree, by default domain, language, source.  A node's weight is
relative to its siblings; a node without one weighs its share of their tokens.
The token budget flows down from the root: siblings
share their parent's budget by weight, and what a node cannot fill (its whole
subtree read ``max_epochs`` times) goes to its siblings.  Only what all of them
together cannot take is missing from the parent, so shortages are settled among
siblings before they reach an ancestor's siblings.

A leaf reads its documents in whole epochs plus a token prefix of one more.
Each epoch has its own seeded order, the order of a hash of epoch and id, so
the prefix is a threshold on that hash: one number per leaf, applied to the
documents without sorting or moving them.  The threshold is found from token
sums over ``SLICES`` slices of the hash and then inside a single slice, so no
task sorts a whole leaf.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.staging import staged
from candela.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
SLICE_BITS = 12
TARGETS = {("curated",): 0.7, ("crawl",): 0.3}


def domain_of(source: Column) -> Column:
    """The bulk crawl is one domain, every other source is curated."""
    return F.when(source == "src0", "crawl").otherwise("curated")


def _path(levels: tuple[str, ...]) -> Column:
    return F.to_json(F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in levels]))


def _weight(levels: tuple[str, ...], parent: str, targets: Mapping[tuple[str, ...], float]) -> Column:
    """The target weight of the node at ``levels``, or else its share of the siblings' tokens."""
    weight = F.greatest(F.try_divide("capacity", F.sum("capacity").over(Window.partitionBy(parent))), F.lit(1e-9))
    for names, value in targets.items():
        if len(names) == len(levels):
            same = [F.coalesce(F.col(c).cast("string"), F.lit("")) == n for c, n in zip(levels, names)]
            weight = F.when(F.array_contains(F.array(*same), False), weight).otherwise(F.lit(float(value)))
    return weight


def _share(nodes: DataFrame, parent: str) -> DataFrame:
    """Split each parent's ``budget`` among its children (path, weight, capacity).

    Children get ``min(capacity, rate * weight)``.  In order of capacity per
    weight, the rate is the largest quotient of the budget left and the weight left.
    """
    siblings = Window.partitionBy(parent)
    before = siblings.orderBy(F.col("capacity") / F.col("weight"), "path").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    weight_left = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        nodes.withColumn("rate", F.try_divide(left, F.greatest(weight_left, F.col("weight"))))
        .withColumn("rate", F.max("rate").over(siblings))
        .withColumn("budget", F.least(F.col("capacity"), F.floor(F.col("rate") * F.col("weight") + 1e-6)).cast("long"))
        .drop("rate")
    )


def leaf_budgets(
    leaves: DataFrame, levels: tuple[str, ...], targets: Mapping[tuple[str, ...], float], budget: int | None, max_epochs: int
) -> DataFrame:
    """Token budget of every leaf of ``leaves`` (the level columns and tokens)."""
    paths = [f"path_{i}" for i in range(len(levels) + 1)]
    tree = leaves.withColumns(dict(zip(paths, [F.lit("[]"), *[_path(levels[: i + 1]) for i in range(len(levels))]])))
    total = F.sum("tokens")
    level = tree.groupBy("path_0").agg(
        F.least(total * max_epochs, total if budget is None else F.lit(int(budget))).cast("long").alias("budget")
    )
    for i in range(len(levels)):
        nodes = tree.groupBy(*paths[: i + 2], *levels[: i + 1]).agg((total * max_epochs).alias("capacity"))
        nodes = nodes.withColumns({"weight": _weight(levels[: i + 1], paths[i], targets), "path": F.col(paths[i + 1])})
        level = _share(nodes.join(level.select(paths[i], "budget"), paths[i]), paths[i])
    return level.select(F.col("path").alias("leaf"), "budget")


def _order(seed: int, full_epochs: str = "full_epochs") -> Column:
    return F.xxhash64(F.lit(seed), F.col(full_epochs), F.col("doc_id"))


def mixture_plan(
    docs: DataFrame,
    levels: tuple[str, ...] = LEVELS,
    targets: Mapping[tuple[str, ...], float] | None = None,
    budget: int | None = None,
    max_epochs: int = 4,
    seed: int = 17,
) -> DataFrame:
    """How much of every leaf to read: leaf, tokens, budget, full_epochs, last_order.

    ``docs`` has doc_id, text and the level columns.  Tokens are runs of
    characters other than white space.  ``budget`` defaults to the tokens there are.  Null
    level values form a leaf of their own, named by the empty string.  A leaf without
    any tokens is read once.
    """
    sizes = staged(
        docs.select("doc_id", *levels, F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"))
        .withColumn("leaf", _path(levels)),
        "document-tokens",
    )
    leaves = sizes.groupBy("leaf", *levels).agg(F.sum("tokens").alias("tokens"))
    plan = staged(
        leaves.drop(*levels)
        .groupBy("leaf")
        .agg(F.sum("tokens").alias("tokens"))
        .join(leaf_budgets(leaves, levels, TARGETS if targets is None else targets, budget, max_epochs), "leaf")
        .withColumn("full_epochs", F.coalesce(F.floor(F.try_divide("budget", "tokens")), F.lit(1)).cast("int"))
        .withColumn("rest", F.col("budget") - F.col("full_epochs") * F.col("tokens")),
        "mixture-leaves",
    )
    partial = plan.where("rest > 0").select("leaf", "full_epochs", "rest")
    ordered = sizes.join(partial, "leaf").select("leaf", "rest", "tokens", _order(seed).alias("order"))
    ordered = ordered.withColumn("slice", F.shiftright("order", 64 - SLICE_BITS))
    slices = ordered.groupBy("leaf", "slice").agg(F.sum("tokens").alias("slice_tokens"))
    so_far = Window.partitionBy("leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("slice_tokens").over(so_far), F.lit(0)))
    inside = Window.partitionBy("leaf").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        ordered.join(slices, ["leaf", "slice"])
        .where("before < rest and before + slice_tokens >= rest")
        .withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
        .where("before < rest")
        .groupBy("leaf")
        .agg(F.max("order").alias("last_order"))
    )
    return staged(plan.join(last, "leaf", "left").select("leaf", "tokens", "budget", "full_epochs", "last_order"), "mixture-plan")


def mix(docs: DataFrame, plan: DataFrame, levels: tuple[str, ...] = LEVELS, seed: int = 17) -> DataFrame:
    """``docs`` once for every epoch that reads the document, with the epoch's number.

    It is in the column ``epoch``, or in ``mixture_epoch`` if ``docs`` has an
    ``epoch`` of its own.  All columns of ``docs`` are kept.  The document that
    crosses a leaf's budget is read whole.
    """
    own, name = docs.columns, "mixture_epoch" if "epoch" in docs.columns else "epoch"
    chosen = plan.select(F.col("leaf").alias("__leaf"), F.col("full_epochs").alias("__full_epochs"), F.col("last_order").alias("__last_order"))
    planned = docs.withColumn("__leaf", _path(levels)).join(chosen, "__leaf")
    prefix = F.coalesce((_order(seed, "__full_epochs") <= F.col("__last_order")).cast("int"), F.lit(0))
    return planned.withColumn("__epochs", F.col("__full_epochs") + prefix).where("__epochs > 0").select(
        *own, F.explode(F.sequence(F.lit(1), F.col("__epochs"))).alias(name)
    )


def weighted_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` in each epoch that the target weights give it."""
    docs = read_table(spark, data_dir, "documents").withColumn("domain", domain_of(F.col("source")))
    return mix(docs.select("doc_id", *LEVELS), mixture_plan(docs))
