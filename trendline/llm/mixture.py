"""Mixing sources to target weights under one token budget.

Weights belong to the nodes of a tree such as domain, language and source. The
budget flows from the root to the leaves in proportion to the weights. A node
that can't use its share leaves the rest to its siblings; only what all of them
together can't use had already gone to the siblings of their parent. Each leaf
then fills its budget from its documents in a seeded random order, over several
epochs when the budget exceeds one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.llm.text import text_or_empty, words
from trendline.sources.tables import cut_lineage, table_path

#: A leaf's random order is cut into this many blocks, so that only the block
#: in which its budget ends is ever sorted.
BLOCKS = 4096


def _node(levels: Sequence[str]) -> Column:
    """A node's path; NULL names are a node of their own."""
    return F.to_json(F.struct(*levels)) if levels else F.lit("{}")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    given = weights.get(level, {})
    found = F.lit(None).cast("double")
    for name, weight in given.items():
        found = F.when(F.col(level).eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(found)
    return F.coalesce(found, F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 share: float, max_epochs: int) -> DataFrame:
    """``leaf``, ``available`` and ``budget`` in tokens for every leaf.

    ``leaves`` has one row per leaf with its ``levels`` and ``available``. The
    whole budget is ``share`` of all tokens, and no leaf gets more than
    ``max_epochs`` times its tokens. A leaf below a node of weight 0 has no
    room, so the others share all of the budget that they can use.
    """
    included = F.least(F.lit(1.0), F.lit(1.0), *(_weight(level, weights) for level in levels)) > 0
    nodes = leaves.withColumn("_room", F.when(included, F.col("available") * max_epochs).otherwise(0))
    given = nodes.agg(F.least(F.sum("available") * share, F.sum("_room").cast("double")).alias("_given")) \
        .select(F.lit("{}").alias("_parent"), "_given")
    for depth, level in enumerate(levels, 1):
        step = nodes.groupBy(_node(levels[:depth - 1]).alias("_parent"), _node(levels[:depth]).alias("_child"),
                             _weight(level, weights).alias("_weight")).agg(F.sum("_room").cast("double").alias("_room"))
        siblings = Window.partitionBy("_parent")
        by_need = siblings.orderBy(F.try_divide("_room", "_weight").asc_nulls_last(), "_child")
        step = step.join(given, "_parent").withColumns({
            "_before": F.coalesce(F.sum("_room").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
            "_rest": F.sum("_weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))})
        level_now = F.try_divide(F.col("_given") - F.col("_before"), F.col("_rest"))
        step = step.withColumn("_full", F.coalesce(F.col("_room") <= level_now * F.col("_weight"), F.lit(False)))
        left = F.col("_given") - F.sum(F.when(F.col("_full"), F.col("_room")).otherwise(0.0)).over(siblings)
        open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(siblings)
        got = F.when(F.col("_full"), F.col("_room")).otherwise(
            F.least("_room", F.coalesce(F.try_divide(left, open_weight), F.lit(0.0)) * F.col("_weight")))
        given = step.select(F.col("_child").alias("_parent"), got.alias("_given"))
    return nodes.select(_node(levels).alias("leaf"), "available").join(
        given.select(F.col("_parent").alias("leaf"), F.floor(F.col("_given") + 1e-6).alias("budget")), "leaf")


def mix(docs: DataFrame, levels: Sequence[str] = ("lang", "source"),
        weights: Mapping[str, Mapping[str, float]] | None = None, share: float = 0.8, max_epochs: int = 2,
        seed: int = 17, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per selected document and epoch: ``id_col``, ``levels``, ``epoch``, ``n_tokens``.

    Tokens are words between white space. ``weights`` maps a level to the
    weights of its names; names not listed weigh 1, and a weight of 0 excludes
    a node. In its last epoch a leaf takes the documents of a seeded order as
    long as they fit the budget in full. Texts without words, NULL ones
    included, are never selected. Repeated rows count and are selected singly.
    """
    counted = cut_lineage(docs.select(
        F.col(id_col).alias("_id"), *levels, _node(levels).alias("leaf"),
        F.size(words(text_or_empty(text))).cast("long").alias("n_tokens")).filter(F.col("n_tokens") > 0))
    leaves = counted.groupBy(*levels).agg(F.sum("n_tokens").alias("available"))
    plan = cut_lineage(leaf_budgets(leaves, levels, weights or {}, share, max_epochs).select(
        "leaf", F.floor(F.try_divide("budget", "available")).cast("int").alias("passes"),
        (F.col("budget") % F.col("available")).alias("rest")))
    order = F.xxhash64(F.lit(seed), "passes", "_id")
    drawn = counted.join(plan, "leaf").withColumn("_order", order).withColumn(
        "_block", F.pmod("_order", F.lit(BLOCKS)))
    sums = drawn.groupBy("leaf", "_block", "rest").agg(F.sum("n_tokens").alias("_sum"))
    through = F.sum("_sum").over(Window.partitionBy("leaf").orderBy("_block"))
    cut = (sums.withColumn("_through", through).filter(F.col("_through") > F.col("rest")).groupBy("leaf")
           .agg(F.min_by(F.struct(F.col("_block").alias("at"), (F.col("rest") - F.col("_through") + F.col("_sum"))
                                  .alias("room")), "_block").alias("_cut")))
    drawn = drawn.join(cut, "leaf", "left")
    names = ["_id", *levels, "n_tokens"]
    whole = drawn.select(*names, F.explode(F.sequence(F.lit(0), F.when(
        F.col("_block") < F.col("_cut.at"), F.col("passes")).otherwise(F.col("passes") - 1))).alias("epoch"),
        (F.col("_block") < F.col("_cut.at")).alias("_early"), "passes").filter(
        (F.col("epoch") >= 0) & ((F.col("epoch") < F.col("passes")) | F.col("_early")))
    last = drawn.filter(F.col("_block") == F.col("_cut.at")).withColumn("_used", F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy("_order", "_id").rowsBetween(Window.unboundedPreceding, 0)))
    last = last.filter(F.col("_used") <= F.col("_cut.room")).select(*names, F.col("passes").alias("epoch"))
    return whole.select(*names, "epoch").union(last).select(F.col("_id").alias(id_col), *levels, "epoch", "n_tokens")


#: Languages share the budget by these weights, the sources of a language equally.
LANGUAGE_WEIGHTS = {"lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def weighted_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents, with their epochs, of a mixture of four fifths of all tokens."""
    return mix(spark.read.parquet(table_path(data_dir, "documents")), weights=LANGUAGE_WEIGHTS)
