"""Tables behind the distribution, box-plot, density-map and grid charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.numeric import widen_constant_range
from staylens.operators.quantiles import exact_percentiles
from staylens.plans.market import with_host_segment
from staylens.plans.snapshot import snapshot

HEX_NX = 45


def numpy_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based equal-width bin as NumPy's histogram assigns it: the index from
    the scaled offset, corrected against the exact edges ``lo + i·w``; the
    last bin is closed."""
    w = (hi - lo) / F.lit(float(bins))
    i0 = F.least(F.greatest(F.floor((x - lo) * (F.lit(float(bins)) / (hi - lo))).cast("int"), F.lit(0)),
                 F.lit(bins - 1))
    down = x < (i0.cast("double") * w + lo)
    up = (x >= ((i0 + 1).cast("double") * w + lo)) & (i0 < bins - 1)
    return F.when(down, i0 - 1).when(up, i0 + 1).otherwise(i0)


def histogram(values: DataFrame, variable: str, bins: int) -> DataFrame:
    """All ``bins`` bins of column ``v`` with counts (empty bins 0)."""
    v = values.filter(F.col("v").isNotNull())
    ext = v.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    lo, hi = widen_constant_range("lo0", "hi0")
    ext = ext.filter(F.col("lo0").isNotNull()).select(lo.alias("lo"), hi.alias("hi"))
    counts = (v.crossJoin(F.broadcast(ext)).groupBy(numpy_bin(F.col("v"), F.col("lo"), F.col("hi"), bins)
                                                    .alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    spine = ext.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return (spine.join(counts, "bin", "left")
            .select(F.lit(variable).alias("variable"), F.col("bin").cast("int"),
                    (F.col("bin").cast("double") * w + F.col("lo")).alias("bin_low"),
                    F.when(F.col("bin") == bins - 1, F.col("hi"))
                    .otherwise((F.col("bin") + 1).cast("double") * w + F.col("lo")).alias("bin_high"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def value_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price (raw and capped at 1000) in 60 bins, rating and availability in 40."""
    m = snapshot(spark, tables_dir).master()
    price = F.col("price_clean")
    specs = [
        ("price_raw", price, 60),
        ("price_capped", F.when(price > 1000, F.lit(1000.0)).otherwise(price), 60),
        ("rating", F.col("review_scores_rating"), 40),
        ("availability", F.col("availability_365").cast("double"), 40),
    ]
    out = None
    for name, expr, bins in specs:
        h = histogram(m.select(expr.cast("double").alias("v")), name, bins)
        out = h if out is None else out.unionByName(h)
    return out


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, exact quartiles, and whiskers at the furthest values within 1.5 IQR."""
    v = df.filter(F.col(value).isNotNull()).select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    q = exact_percentiles(v, "v", [0.25, 0.5, 0.75], ["g"]).select(
        "g", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    wh = (v.join(q, "g")
          .groupBy("g").agg(
              F.min(F.when(F.col("v") >= F.col("q1") - 1.5 * iqr, F.col("v"))).alias("whisker_low"),
              F.max(F.when(F.col("v") <= F.col("q3") + 1.5 * iqr, F.col("v"))).alias("whisker_high")))
    return q.join(wh, "g").withColumnRenamed("g", group)


def group_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of price by room type and by host segment."""
    m = with_host_segment(snapshot(spark, tables_dir).master())
    parts = []
    for grouping in ("room_type", "host_segment"):
        b = box_stats(m, grouping, "price_clean")
        parts.append(b.select(F.lit(grouping).alias("grouping"), F.col(grouping).alias("group_value"),
                              F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_low", "whisker_high"))
    return parts[0].unionByName(parts[1])


def hex_extent(points: DataFrame, nx: int = HEX_NX) -> DataFrame:
    """One row: the padded grid extent and cell sizes of a hexagonal grid."""
    ny = int(nx / 3 ** 0.5)
    e = points.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"),
                   F.max("y").alias("y1")).filter(F.col("x0").isNotNull())

    def pad(lo, hi):
        lo, hi = F.col(lo), F.col(hi)
        same = lo == hi
        lo2 = F.when(same & (lo == 0), F.lit(-0.1)).when(same, lo - 0.1 * F.abs(lo)).otherwise(lo)
        hi2 = F.when(same & (hi == 0), F.lit(0.1)).when(same, hi + 0.1 * F.abs(hi)).otherwise(hi)
        padding = F.lit(1e-9) * (hi2 - lo2)
        return lo2 - padding, hi2 + padding

    xmin, xmax = pad("x0", "x1")
    ymin, ymax = pad("y0", "y1")
    e = e.select(xmin.alias("xmin"), xmax.alias("xmax"), ymin.alias("ymin"), ymax.alias("ymax"))
    return e.select("xmin", "ymin", ((F.col("xmax") - F.col("xmin")) / nx).alias("sx"),
                    ((F.col("ymax") - F.col("ymin")) / ny).alias("sy"))


def hex_cells(points: DataFrame, extent: DataFrame) -> DataFrame:
    """Assign each point (``x``, ``y``) to a cell ``(lattice, col, row_no)`` of the grid."""
    j = points.crossJoin(F.broadcast(extent))
    u = (F.col("x") - F.col("xmin")) / F.col("sx")
    v = (F.col("y") - F.col("ymin")) / F.col("sy")
    j = j.withColumn("_u", u).withColumn("_v", v)
    ru, rv = F.rint("_u"), F.rint("_v")
    fu, fv = F.floor("_u"), F.floor("_v")
    d1 = F.pow(F.col("_u") - ru, 2) + 3.0 * F.pow(F.col("_v") - rv, 2)
    d2 = F.pow(F.col("_u") - fu - 0.5, 2) + 3.0 * F.pow(F.col("_v") - fv - 0.5, 2)
    first = d1 < d2
    return (j.withColumn("lattice", F.when(first, 1).otherwise(2).cast("int"))
            .withColumn("col", F.when(first, ru).otherwise(fu).cast("int"))
            .withColumn("row_no", F.when(first, rv).otherwise(fv).cast("int"))
            .drop("_u", "_v"))


def _points(spark, tables_dir):
    m = snapshot(spark, tables_dir).master()
    pts = m.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).withColumn(
        "x", F.col("longitude")).withColumn("y", F.col("latitude"))
    return pts, hex_extent(pts)


def listing_hexbin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per non-empty hexagon of a 45-column grid."""
    pts, ext = _points(spark, tables_dir)
    cells = hex_cells(pts, ext)
    off = F.when(F.col("lattice") == 2, F.lit(0.5)).otherwise(F.lit(0.0))
    return (cells.groupBy("lattice", "col", "row_no", "xmin", "ymin", "sx", "sy")
            .agg(F.count(F.lit(1)).alias("n_listings"))
            .select("lattice", "col", "row_no",
                    (F.col("xmin") + (F.col("col") + off) * F.col("sx")).alias("centre_lon"),
                    (F.col("ymin") + (F.col("row_no") + off) * F.col("sy")).alias("centre_lat"),
                    "n_listings"))


def rating_hex_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, least and greatest rating per hexagon holding a rated listing."""
    pts, ext = _points(spark, tables_dir)
    rated = pts.filter(F.col("review_scores_rating").isNotNull())
    return (hex_cells(rated, ext).groupBy("lattice", "col", "row_no")
            .agg(F.count(F.lit(1)).alias("n_rated"), F.avg("review_scores_rating").alias("avg_rating"),
                 F.min("review_scores_rating").alias("min_rating"),
                 F.max("review_scores_rating").alias("max_rating")))


def category_mix_by_hex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and shares of room types and property groups per hexagon."""
    pts, ext = _points(spark, tables_dir)
    cells = hex_cells(pts, ext)
    long = cells.select("lattice", "col", "row_no", F.explode(F.array(
        F.struct(F.lit("room_type").alias("dimension"), F.col("room_type").alias("category")),
        F.struct(F.lit("property_type_group").alias("dimension"),
                 F.col("property_type_group").alias("category")))).alias("d")).select(
        "lattice", "col", "row_no", "d.dimension", "d.category")
    counts = long.groupBy("dimension", "lattice", "col", "row_no", "category").agg(
        F.count(F.lit(1)).alias("n_listings"))
    totals = cells.groupBy("lattice", "col", "row_no").agg(F.count(F.lit(1)).alias("_cell_n"))
    return (counts.join(totals, ["lattice", "col", "row_no"])
            .withColumn("share", F.col("n_listings") / F.col("_cell_n")).drop("_cell_n")
            .select("dimension", "lattice", "col", "row_no", "category", "n_listings", "share"))


def review_rating_price_grid(spark: SparkSession, tables_dir: str, bins: int = 30,
                             cap: float = 500.0) -> DataFrame:
    """Listings and mean capped price over a review-count × rating grid."""
    m = snapshot(spark, tables_dir).master().filter(
        F.col("number_of_reviews").isNotNull() & F.col("review_scores_rating").isNotNull())
    m = m.withColumn("rx", F.col("number_of_reviews").cast("double")).withColumn("ry", F.col("review_scores_rating"))
    ext = m.agg(F.min("rx").alias("a0"), F.max("rx").alias("a1"), F.min("ry").alias("b0"), F.max("ry").alias("b1"))
    alo, ahi = widen_constant_range("a0", "a1")
    blo, bhi = widen_constant_range("b0", "b1")
    ext = ext.select(alo.alias("alo"), ahi.alias("ahi"), blo.alias("blo"), bhi.alias("bhi"))
    price = F.col("price_clean")
    capped = F.when(price > cap, F.lit(cap)).otherwise(price)
    return (m.crossJoin(F.broadcast(ext))
            .groupBy(numpy_bin(F.col("rx"), F.col("alo"), F.col("ahi"), bins).alias("reviews_bin"),
                     numpy_bin(F.col("ry"), F.col("blo"), F.col("bhi"), bins).alias("rating_bin"))
            .agg(F.count(F.lit(1)).alias("n_listings"), F.avg(capped).alias("avg_price_capped")))
