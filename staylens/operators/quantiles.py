"""Exact quantiles without holding a group's values in one task.

Spark's ``percentile`` is exact but keeps every distinct value of a group
in one aggregation buffer, which does not scale for continuous values such
as residuals.  Here a bounded ``percentile_approx`` sketch first brackets
each wanted rank; its rank error is at most ``n/accuracy``, so a bracket
five times that wide on each side contains both ranks that the linear
interpolation needs once a group has more than ``4·accuracy`` values.
Smaller groups are counted over their full range, which is bounded.  One more pass
counts, per group and bracket, the values below the bracket and the
distinct values inside it (everything below collapses into one counter),
and running counts over those few values give the exact order statistics.
Quantiles interpolate linearly at position ``(n - 1)·p`` of the sorted
values.  Should a bracket ever miss, the job fails loudly rather than
return a wrong value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles_long(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None,
                           accuracy: int = 10000) -> DataFrame:
    """``(by…, i, p, n, q)``: the exact ``probs[i]`` quantile of non-null ``value`` per group."""
    by = list(by or [])
    spark = df.sparkSession
    v = df.select(*by, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    delta = 5.0 / accuracy
    flat = []
    for p in probs:
        flat += [p - delta, p + delta]
    clipped = [min(1.0, max(0.0, b)) for b in flat]
    aggs = [F.count(F.lit(1)).alias("n"), F.percentile_approx("v", clipped, accuracy).alias("_br")]
    stats = (v.groupBy(*by).agg(*aggs) if by else v.agg(*aggs)).filter(F.col("n") > 0)
    probs_df = spark.createDataFrame([(i, float(p), flat[2 * i] <= 0.0, flat[2 * i + 1] >= 1.0)
                                      for i, p in enumerate(probs)],
                                     "i int, p double, open_lo boolean, open_hi boolean")
    brackets = (stats.crossJoin(F.broadcast(probs_df))
                .withColumn("_small", F.col("n") <= F.lit(4 * accuracy))
                .select(*by, "i", "p", "n",
                        F.when(F.col("open_lo") | F.col("_small"), F.lit(float("-inf")))
                        .otherwise(F.col("_br")[2 * F.col("i")]).alias("lo"),
                        F.when(F.col("open_hi") | F.col("_small"), F.lit(float("inf")))
                        .otherwise(F.col("_br")[2 * F.col("i") + 1]).alias("hi"),
                        ((F.col("n") - 1).cast("double") * F.col("p")).alias("pos")))
    tagged = v.join(brackets.select(*by, "i", "lo", "hi"), by) if by else \
        v.crossJoin(F.broadcast(brackets.select("i", "lo", "hi")))
    # Values below the bracket share one key (null); values above are dropped.
    keyed = (tagged.filter(F.col("v") <= F.col("hi"))
             .withColumn("k", F.when(F.col("v") >= F.col("lo"), F.col("v"))))
    counts = keyed.groupBy(*by, "i", "k").agg(F.count(F.lit(1)).alias("c"))
    running = counts.withColumn("cum", F.sum("c").over(
        Window.partitionBy(*by, "i").orderBy(F.col("k").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, 0)))
    r0 = F.floor(F.col("pos")).cast("bigint")
    r1 = F.ceil(F.col("pos")).cast("bigint")
    picked = (running.join(brackets.select(*by, "i", r0.alias("r0"), r1.alias("r1")), [*by, "i"])
              .groupBy(*by, "i")
              .agg(F.sum(F.when(F.col("k").isNull(), F.col("c")).otherwise(0)).alias("below"),
                   F.min(F.when(F.col("k").isNotNull() & (F.col("cum") > F.col("r0")), F.col("k"))).alias("a0"),
                   F.min(F.when(F.col("k").isNotNull() & (F.col("cum") > F.col("r1")), F.col("k"))).alias("a1")))
    frac = F.col("pos") - F.floor(F.col("pos"))
    ok = (F.col("below") <= F.floor(F.col("pos"))) & F.col("a1").isNotNull()
    q = F.col("a0") + frac * (F.col("a1") - F.col("a0"))
    return (brackets.join(picked, [*by, "i"], "left")
            .select(*by, "i", "p", "n",
                    F.when(ok, q).otherwise(F.raise_error(F.lit("quantile bracket missed its rank")))
                    .cast("double").alias("q")))


def exact_percentiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None,
                      accuracy: int = 10000) -> DataFrame:
    """One row per group: ``n`` and ``q0 … qk`` (for no ``by``, one row; null quantiles when empty).

    A small job first measures the largest group.  When no group holds
    more than ``4·accuracy`` values, Spark's exact ``percentile`` runs in
    one aggregation (its buffer is bounded by that check); otherwise the
    two-pass bracketed computation does.
    """
    by = list(by or [])
    v = df.select(*by, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    largest = (v.groupBy(*by).agg(F.count(F.lit(1)).alias("c")).agg(F.max("c")).first()[0]
               if by else v.count())
    if largest is not None and largest <= 4 * accuracy:
        arr = F.percentile("v", F.array(*[F.lit(float(p)) for p in probs]))
        aggs = [F.count(F.lit(1)).alias("n"), arr.alias("_q")]
        grouped = v.groupBy(*by).agg(*aggs) if by else v.agg(*aggs)
        return grouped.select(*by, F.col("n").cast("bigint").alias("n"),
                              *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))])
    long = exact_percentiles_long(df, value, probs, by, accuracy)
    cols = [F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))]
    if by:
        return long.groupBy(*by).agg(F.first("n").alias("n"), *cols)
    return long.agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n"), *cols)
