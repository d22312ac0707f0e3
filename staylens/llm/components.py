"""Connected components of a large graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``, both long) with the smallest node it is connected to.

    Two kinds of steps alternate until nothing changes: every node hands its
    larger neighbours to its smallest one, then its smaller ones.  That keeps
    the number of edges within bounds and halves long chains, so few passes
    are needed.  Each pass is a written table.  Returns ``node`` and ``component``.
    """
    known = materialize(edges.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct())
    state = None
    while True:
        both = known.union(known.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) m")
        larger = both.where("b > a").join(least, "a").selectExpr("b a", "m b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        joined = larger.join(least, "a")
        known = materialize(joined.selectExpr("a", "m b").union(joined.where("b <> m").selectExpr("b a", "m b")).distinct())
        now = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return known.selectExpr("a node", "b component").union(known.selectExpr("b", "b").distinct())
        state = now
