"""A training mix with chosen weights for domains, languages and sources.

The token budget is dealt down a tree, one level at a time, in proportion to
the weights.  A branch that has fewer tokens than its share gives the rest to
its siblings, and only what they can't use either goes back up to other
branches.  Each leaf then takes whole passes (epochs) over its documents, and of one more
pass, in a seeded order, the documents that still fit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import materialize


def _weight(name: str, weights: dict[str, float]) -> Column:
    """The weight of the value in column ``name``; a value that is not named weighs 1."""
    if not weights:
        return F.lit(1.0)
    given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(F.get(F.map_values(F.map_filter(given, lambda k, _: k == F.col(name))), F.lit(0)),
                      F.lit(1.0)).cast("double")


def _deal(leaves: DataFrame, names: list[str], weights: list[dict[str, float]], budget: float) -> DataFrame:
    """Add ``target``, the tokens each leaf shall give.

    Among siblings sorted by capacity over weight, those up to some point are
    exhausted and the others get their weight times one common rate: the
    largest of the rates found by taking each sibling as the first of the
    others.  A leaf below a branch of weight 0 can give nothing, so its branch
    is not counted on for it.
    """
    usable = reduce(lambda a, b: a & b, [_weight(n, w) > 0 for n, w in zip(names, weights)])
    dealt = leaves.select(*names, F.when(usable, F.col("capacity")).otherwise(0.0).alias("capacity"),
                          F.lit(float(budget)).alias("target"))
    for depth, weight in enumerate(weights, 1):
        parent, node = names[:depth - 1], names[:depth]
        nodes = dealt.groupBy(*node).agg(F.sum("capacity").alias("holds"), F.first("target").alias("share"))
        nodes = nodes.withColumn("weight", _weight(node[-1], weight)).withColumn("holds", F.when(F.col("weight") > 0, F.col("holds"))
                                                            .otherwise(0.0))
        order = Window.partitionBy(*parent).orderBy(F.expr("weight = 0"), F.expr("try_divide(holds, weight)"), node[-1])
        before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        nodes = nodes.withColumn("level", F.try_divide(
            F.col("share") - F.coalesce(F.sum("holds").over(before), F.lit(0.0)), F.sum("weight").over(after)))
        level = F.coalesce(F.max("level").over(Window.partitionBy(*parent)), F.lit(0.0))
        nodes = nodes.select(*node, F.least("holds", F.col("weight") * level).alias("target"))
        dealt = dealt.drop("target").join(nodes, node)
    return dealt


def mix_sources(docs: DataFrame, levels: list[tuple[str, dict[str, float]]], share: float = 0.5,
                max_epochs: int = 1, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pick documents so that their words follow the weights.

    ``levels`` names the columns of the tree from the root down, each with the
    weights of its values; a value that is not named weighs 1 and one of weight
    0 is left out.  The budget is ``share`` of all words, and no document is
    used more than ``max_epochs`` times.  Returns the rows of ``docs`` that are
    used, with ``times``, which replaces a column of that name; all other columns come back as they were.  Null values are a branch of
    their own.  Empty texts have no words and come with the pass their leaf
    begins.  Documents of a leaf's last pass are taken in the order of a seeded hash
    while the sum of their words fits, so the choice is the same whatever the
    partitions; equal rows are taken together.
    """
    docs = docs.drop("times")
    names = [f"_level{i}" for i in range(len(levels))]
    marked = docs.select(
        F.struct("*").alias("row"), docs[id_col].alias("id"), docs[text_col].alias("text"),
        *[F.coalesce(docs[c].cast("string"), F.lit("\0")).alias(n) for n, (c, _) in zip(names, levels)],
        F.regexp_count(F.coalesce(docs[text_col], F.lit("")), F.lit(r"\S+")).cast("long").alias("_words"))
    leaves = materialize(marked.groupBy(*names).agg(F.sum("_words").alias("_has")))
    total = leaves.agg(F.sum("_has")).first()[0] or 0
    capacity = leaves.withColumn("capacity", F.col("_has") * float(max_epochs))
    targets = _deal(capacity, names, [w for _, w in levels], share * total)
    plan = materialize(leaves.join(targets, names).select(
        *names, F.least(F.lit(max_epochs), F.coalesce(F.floor(F.expr("try_divide(target + 1e-6, _has)")), F.lit(0)))
        .cast("int").alias("_passes"), "_has", F.floor(F.expr("target + 1e-6")).alias("_target"))
        .withColumn("_open", F.col("_target") - F.col("_passes") * F.col("_has")))

    # The last pass takes the documents below a leaf's cut in the seeded order.  Sums over
    # ranges of the order find the range that holds the cut, and only its documents are sorted.
    rows = marked.join(plan, names).withColumn(
        "_order", F.xxhash64(F.lit(seed) + F.col("_passes"), F.col("id"), F.col("text")))
    rows = rows.withColumn("_range", F.shiftright("_order", 52))
    sums = rows.groupBy(*names, "_range").agg(F.sum("_words").alias("_sum"), F.first("_open").alias("_open"))
    upto = Window.partitionBy(*names).orderBy("_range")
    sums = sums.withColumn("_before", F.sum("_sum").over(upto) - F.col("_sum"))
    edge = materialize(sums.where("_before <= _open AND _before + _sum > _open")
                       .select(*names, "_range", "_before"))
    inside = Window.partitionBy(*names).orderBy("_order").rangeBetween(Window.unboundedPreceding, 0)
    first_out = (rows.select(*names, "_range", "_order", "_words", "_open").join(edge, [*names, "_range"])
                 .withColumn("_upto", F.col("_before") + F.sum("_words").over(inside))
                 .where("_upto > _open").groupBy(*names).agg(F.min("_order").alias("_cut")))
    cuts = materialize(plan.join(first_out, names, "left").select(*names, "_passes", "_open", "_cut"))
    order = F.xxhash64(F.lit(seed) + F.col("_passes"), F.col("id"), F.col("text"))
    # A leaf without a cut has used up its documents, or has none of its words wanted.
    extra = F.coalesce(order < F.col("_cut"), F.lit(False)).cast("int")
    return (marked.join(cuts, names).withColumn("times", F.col("_passes") + extra)
            .where("times > 0").select("row.*", "times"))
