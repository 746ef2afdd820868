"""Mixing documents to target weights over a tree of groups, such as domain, language and source.

A token budget flows from the root to the leaves. At every node it is shared among the children by
weight; what a child can't use, because it lacks text, goes to its siblings by their weights, and
only what all of them can't use stays with the parent's own siblings. Each leaf then fills its
budget with seeded epochs of its documents: whole epochs first, and the leading documents of the
next one in an order that the seed fixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.quality import WORDED, words_of
from eventide.llm.staging import saved

#: Slots of equal width that the order of an epoch falls into; running sums go by slot.
SLOT_BITS = 12


def _shared(nodes: DataFrame) -> DataFrame:
    """``budget`` of each node from its parent's ``total``: by ``weight``, up to ``capacity``, the rest shared again."""
    siblings = Window.partitionBy("parent")
    order = siblings.orderBy("ratio", "path")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("ratio", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf"))))
    nodes = nodes.withColumn("weight_left", F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    nodes = nodes.withColumn("spent", F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0)))
    # A node is full if the level that fills it, applied to all later siblings, is within the total.
    nodes = nodes.withColumn("full", (F.col("weight") > 0) & (F.col("ratio") * F.col("weight_left") + F.col("spent") <= F.col("total") * (1 + 1e-12)))
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(siblings)
    weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
    share = F.when(F.col("weight") > 0, F.col("weight") * rest / weight).otherwise(0.0)
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(share))


def leaf_budgets(
    leaves: DataFrame, levels: int, total: float | None = None, max_epochs: int = 4, targets: DataFrame | None = None, evenness: float = 0.3
) -> DataFrame:
    """``leaves (path array<string>, tokens)`` with the tokens to take from each as ``budget``.

    ``total`` is the whole budget (by default, as many tokens as there are); no leaf gives more than
    ``max_epochs`` times its tokens. ``targets (path, weight)`` sets weights of nodes at any level;
    other nodes weigh their tokens to the power ``1 - evenness``, so 0 keeps the natural shares and
    1 gives equal ones. A weight of 0 takes a node out.
    """
    targets = targets or leaves.sparkSession.createDataFrame([], "path array<string>, weight double")
    weights = targets.select("path", F.col("weight").cast("double").alias("target"))
    budgets = leaves.agg(F.sum("tokens").cast("double").alias("all")).select(
        F.array().cast("array<string>").alias("parent"), (F.lit(total).cast("double") if total is not None else F.col("all")).alias("total")
    )
    for depth in range(1, levels + 1):
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(F.sum("tokens").cast("double").alias("tokens"))
        nodes = nodes.withColumn("parent", F.slice("path", 1, depth - 1)).withColumn("capacity", F.col("tokens") * max_epochs)
        nodes = nodes.join(weights, "path", "left").withColumn("weight", F.coalesce("target", F.pow("tokens", F.lit(1.0 - evenness))))
        nodes = _shared(nodes.join(budgets, "parent"))
        budgets = nodes.select(F.col("path").alias("parent"), F.col("budget").alias("total"))
    return nodes.select("path", "tokens", "budget")


def mixed(
    docs: DataFrame,
    levels: Sequence[Column],
    total: float | None = None,
    max_epochs: int = 4,
    targets: DataFrame | None = None,
    evenness: float = 0.3,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with the column ``epochs``: how often each document is to be seen. Documents not taken are left out.

    ``levels`` are the tree's levels from the top; a null value is a group of its own. Tokens are the
    words of ``text``; documents without words are left out, and so are rows without a budget. Equal
    rows fall on the same place in the order and are taken alike; a leaf's last place may exceed its
    budget by the documents on it. An input column called ``epochs`` is replaced. See ``leaf_budgets``.
    """
    path = F.array(*(F.coalesce(level.cast("string"), F.lit("")) for level in levels))
    order = lambda text: F.xxhash64(F.lit(seed), "epoch", "doc_id", text)

    # Words are counted once; everything that follows needs a text's hash at most.
    tokens = F.size(words_of(F.col("text"))).cast("long")
    sized = saved(docs.select("doc_id", F.xxhash64("text").alias("text"), path.alias("path"), tokens.alias("tokens")), "sizes").filter("tokens > 0")
    leaves = sized.groupBy("path").agg(F.sum("tokens").alias("tokens"))
    plan = leaf_budgets(leaves, len(levels), total, max_epochs, targets, evenness)
    plan = plan.select("path", F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("epoch"), "budget", F.col("tokens").alias("held"))
    plan = plan.withColumn("part", F.greatest(F.col("budget") - F.col("epoch") * F.col("held"), F.lit(0.0))).select("path", "epoch", "part")

    # Where each leaf's order is cut: sums by slot find the slot, a running sum within it the document.
    placed = sized.join(plan, "path").select("path", "part", "tokens", order(F.col("text")).alias("place"))
    placed = placed.withColumn("slot", F.shiftright("place", 64 - SLOT_BITS))
    by_slot = placed.groupBy("path", "slot", "part").agg(F.sum("tokens").alias("tokens"))
    running = F.sum("tokens").over(Window.partitionBy("path").orderBy("slot"))
    cut_slot = (
        by_slot.withColumn("before", running - F.col("tokens"))
        .filter((F.col("before") < F.col("part")) & (F.col("before") + F.col("tokens") >= F.col("part")))
        .select("path", "slot", "before")
    )
    within = Window.partitionBy("path", "slot").orderBy("place")
    cuts = (
        placed.join(cut_slot, ["path", "slot"])
        .withColumn("sum", F.sum("tokens").over(within.rangeBetween(Window.unboundedPreceding, -1)))
        .filter(F.col("before") + F.coalesce("sum", F.lit(0)) < F.col("part"))
        .groupBy("path").agg(F.max("place").alias("cut"))
    )
    # A leaf without a cut takes no part of a further epoch. Once it is written, Spark knows how small the plan is
    # and sends it to the documents, not their texts to their leaf.
    plan = saved(plan.join(cuts, "path", "left").select(F.col("path").alias("_path"), "epoch", "cut"), "plan")
    own = [c for c in docs.columns if c != "epochs"]
    chosen = docs.withColumn("_path", path).join(plan, "_path")
    taken = F.col("epoch") + F.when(order(F.xxhash64("text")) <= F.col("cut"), 1).otherwise(0)
    return chosen.withColumn("epochs", taken.cast("int")).filter((F.col("epochs") > 0) & F.col("text").rlike(WORDED)).select(*own, "epochs")
