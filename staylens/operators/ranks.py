"""Distributed mid-ranks and rank-sum statistics.

Rows are first reduced to counts per (value, group).  Distinct values are
split into value-range buckets from approximate quantile edges; a running
sum inside each bucket plus the bucket's offset (the total of earlier
buckets, a table with one row per bucket) gives the number of rows below
each value without a single-partition window.  The mid-rank of a value
with ``t`` ties is ``rows_below + (t + 1) / 2``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_ranks(df: DataFrame, value: str, group: str, buckets: int | None = None) -> DataFrame:
    """``(v, g, c, t, mid_rank)``: count ``c`` of group ``g`` at value ``v``,
    total ties ``t`` at ``v`` and its pooled mid-rank.  The bucket count
    (default: the shuffle partition count, at least 64) changes only how the
    work is spread, never the ranks."""
    if buckets is None:
        setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "64")
        buckets = max(64, int(setting)) if str(setting).isdigit() else 64
    counts = (df.filter(F.col(value).isNotNull())
              .groupBy(F.col(value).cast("double").alias("v"), F.col(group).alias("g"))
              .agg(F.count(F.lit(1)).alias("c")))
    ties = counts.groupBy("v").agg(F.sum("c").alias("t"))
    probs = [i / buckets for i in range(1, buckets)]
    edges = ties.agg(F.percentile_approx("v", probs, 10000).alias("edges"))
    bucketed = (ties.crossJoin(F.broadcast(edges))
                .withColumn("b", F.size(F.filter("edges", lambda e: e < F.col("v"))))
                .drop("edges"))
    within = bucketed.withColumn(
        "below_in_b", F.coalesce(F.sum("t").over(
            Window.partitionBy("b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    totals = bucketed.groupBy("b").agg(F.sum("t").alias("bt"))
    offsets = totals.withColumn("off", F.coalesce(F.sum("bt").over(
        Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("b", "off")
    ranked = (within.join(F.broadcast(offsets), "b")
              .withColumn("mid_rank", F.col("off") + F.col("below_in_b") + (F.col("t") + 1) / 2.0)
              .select("v", "t", "mid_rank"))
    return counts.join(ranked, "v")


def rank_sums(df: DataFrame, value: str, group: str) -> tuple[DataFrame, DataFrame]:
    """``(per_group, ties)``: rank sum and size per group, and one row with
    ``N`` and the tie term ``T = Σ(t³ - t)`` (in doubles)."""
    r = value_ranks(df, value, group)
    per_group = r.groupBy("g").agg(F.sum(F.col("c") * F.col("mid_rank")).alias("rank_sum"),
                                   F.sum("c").alias("n"))
    tv = r.select("v", "t").distinct()
    tie = tv.agg(F.sum(F.col("t").cast("double") ** 3 - F.col("t").cast("double")).alias("T"),
                 F.sum("t").alias("N"))
    return per_group, tie
