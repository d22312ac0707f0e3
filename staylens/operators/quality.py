"""Data-quality operators: profiles, duplicates, IQR outliers and domain rules."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.config import DEFAULT_CONFIG, MarketConfig
from staylens.functions.text import parse_iso_date, parse_price


_CELLS_A_TASK = 6_000_000


# --------------------------------------------------------------------------- profile

def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString().lower()


def profile_columns(df: DataFrame, table_name: str, approximate: bool = False,
                    rsd: float = 0.01, exact_up_to: int = 100) -> DataFrame:
    """One row per column: declared type, null share and distinct count.

    The exact count unpivots the table to ``(column, value)`` cells, each
    value once for a batch of rows, and counts distinct values per column
    with a shuffle on both into tasks whose number grows with the table, so
    no task holds a column's or a file's values; doubles are normalised so
    -0.0 and 0.0 are one value.  The approximate count uses HyperLogLog++ (relative standard
    deviation ``rsd``), except that columns of up to ``exact_up_to`` values are
    counted exactly; it never exceeds the non-null count.
    """
    cols = df.columns
    n_cols = len(cols)
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"),
                    *[F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)])
    meta = df.sparkSession.createDataFrame(
        [(i + 1, c, _type_name(df.schema[c].dataType)) for i, c in enumerate(cols)],
        "column_position int, column_name string, data_type string")

    def norm(c: str) -> Column:
        dt = df.schema[c].dataType
        col = F.col(f"`{c}`")
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        return col

    def cell(c: str) -> Column:
        # Long text is compared by its SHA-256 digest, which differs whenever a
        # byte does, so free text is never shuffled; shorter text can't equal a digest.
        v = norm(c).cast("string")
        if isinstance(df.schema[c].dataType, T.StringType):
            v = F.when(F.octet_length(v) >= 64, F.sha2(v, 256)).otherwise(v)
        return v

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, column in enumerate(batch.columns):
                values = column.unique().drop_null()
                yield pa.RecordBatch.from_arrays([pa.array([i + 1] * len(values), pa.int32()), values], ["pos", "v"])

    cells = df.select(*[cell(c).alias(f"c{i}") for i, c in enumerate(cols)]).mapInArrow(different, "pos int, v string")

    def exact(subset):
        return (subset.repartition(1 + df.count() * n_cols // _CELLS_A_TASK, "pos", "v").distinct()
                .groupBy(F.col("pos").alias("column_position")).agg(F.count(F.lit(1)).alias("n_distinct")))

    if approximate:
        # One HyperLogLog++ sketch per column (unpivoted, so the aggregation
        # buffer holds one sketch); columns whose estimate is small get an
        # exact count, which is cheap precisely because they are small.
        est = (cells.groupBy(F.col("pos").alias("column_position"))
               .agg(F.approx_count_distinct("v", rsd).alias("est")))
        # Twice the limit leaves room for the estimate's error.
        small = [r["column_position"] for r in est.filter(F.col("est") <= 2 * exact_up_to).collect()]
        exact_part = exact(cells.filter(F.col("pos").isin(small))) if small else None
        distinct_long = est.select("column_position", F.col("est").alias("n_distinct"))
        if exact_part is not None:
            distinct_long = (distinct_long.join(exact_part.withColumnRenamed("n_distinct", "exact"),
                                                "column_position", "left")
                             .select("column_position", F.coalesce("exact", "n_distinct").alias("n_distinct")))
    else:
        distinct_long = exact(cells)
    nn_stack = ", ".join(f"{i + 1}, nn_{i}" for i in range(n_cols))
    nn_long = counts.selectExpr("n_rows", f"stack({n_cols}, {nn_stack}) as (column_position, n_non_null)")
    out = (F.broadcast(meta).join(nn_long, "column_position")
           .join(distinct_long, "column_position", "left"))
    null_pct = F.when(F.col("n_rows") > 0, F.round(
        F.lit(100.0) * (F.col("n_rows") - F.col("n_non_null")) / F.col("n_rows"), 1))
    return out.select(
        F.lit(table_name).alias("table_name"), "column_name",
        F.col("column_position").cast("int"), "data_type", F.col("n_rows").cast("bigint"),
        F.lit(n_cols).cast("int").alias("n_columns"), null_pct.alias("null_pct"),
        F.least(F.coalesce(F.col("n_distinct"), F.lit(0)), F.col("n_non_null")).cast("bigint").alias(
            "n_distinct_approx" if approximate else "n_distinct"))


# --------------------------------------------------------------------------- duplicates

def count_full_row_duplicates(df: DataFrame) -> DataFrame:
    """One row: rows that have an identical copy (all copies counted).

    Groups by all columns, with partial aggregation.
    """
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    return grouped.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                       .cast("bigint").alias("value"))


def count_repeated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return grouped.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                       .cast("bigint").alias("value"))


# --------------------------------------------------------------------------- IQR outliers

def iqr_fences(df: DataFrame, columns: list[str], k: float = 1.5) -> DataFrame:
    """One row with ``{c}_q1, {c}_q3, {c}_lo, {c}_hi`` for each column.

    Quartiles interpolate linearly at position (n-1)p of the sorted non-null
    values (exact ``percentile``, which keeps a count per distinct value).
    """
    aggs = [F.percentile(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75))).alias(f"_{c}_q")
            for c in columns]
    q = df.agg(*aggs)
    out = []
    for c in columns:
        q1 = F.col(f"_{c}_q")[0]
        q3 = F.col(f"_{c}_q")[1]
        out += [q1.alias(f"{c}_q1"), q3.alias(f"{c}_q3"),
                (q1 - F.lit(k) * (q3 - q1)).alias(f"{c}_lo"),
                (q3 + F.lit(k) * (q3 - q1)).alias(f"{c}_hi")]
    return q.select(*out)


def approx_iqr_fences(df: DataFrame, columns: list[str], k: float = 1.5,
                      accuracy: int = 10000) -> DataFrame:
    """As :func:`iqr_fences` with quartiles from ``percentile_approx``
    (rank error below n/accuracy), one bounded-memory sketch per column."""
    aggs = [F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], accuracy).alias(f"_{c}_q")
            for c in columns]
    q = df.agg(*aggs)
    out = []
    for c in columns:
        q1 = F.col(f"_{c}_q")[0]
        q3 = F.col(f"_{c}_q")[1]
        out += [q1.alias(f"{c}_q1"), q3.alias(f"{c}_q3"),
                (q1 - F.lit(k) * (q3 - q1)).alias(f"{c}_lo"),
                (q3 + F.lit(k) * (q3 - q1)).alias(f"{c}_hi")]
    return q.select(*out)


def outlier_test(c: str) -> Column:
    """True when ``c`` lies strictly outside its fences (null for null values)."""
    x = F.col(c).cast("double")
    return (x < F.col(f"{c}_lo")) | (x > F.col(f"{c}_hi"))


def outlier_summary(df: DataFrame, columns: list[str], fences: DataFrame) -> DataFrame:
    """Per column: fences, n (non-null), outlier count, % of non-null (2 dp), min and max."""
    joined = df.select(*columns).crossJoin(F.broadcast(fences))
    aggs = []
    for c in columns:
        aggs += [F.count(F.col(c)).alias(f"{c}__n"),
                 F.count_if(outlier_test(c)).alias(f"{c}__out"),
                 F.min(F.col(c).cast("double")).alias(f"{c}__min"),
                 F.max(F.col(c).cast("double")).alias(f"{c}__max")]
    stats = joined.groupBy(*[F.col(f"{c}_{s}") for c in columns for s in ("q1", "q3", "lo", "hi")]).agg(*aggs)
    rows = []
    for c in columns:
        rows.append(F.struct(
            F.lit(c).alias("field"), F.col(f"{c}__n").alias("n"),
            F.col(f"{c}_q1").alias("q1"), F.col(f"{c}_q3").alias("q3"),
            F.col(f"{c}_lo").alias("lower_fence"), F.col(f"{c}_hi").alias("upper_fence"),
            F.col(f"{c}__out").alias("n_outliers"),
            F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# --------------------------------------------------------------------------- domain rules

def rule_conditions(cfg: MarketConfig = DEFAULT_CONFIG) -> list[tuple[str, Column]]:
    """The seven listing rules as failing conditions.

    Range rules fail on null; the comparison rules pass on null.
    """
    price = parse_price("price")
    lat, lon = F.col("latitude"), F.col("longitude")
    avail = F.col("availability_365")
    return [
        ("price_missing_or_nonpositive", price.isNull() | (price <= 0)),
        ("latitude_outside", ~F.coalesce(lat.between(cfg.lat_min, cfg.lat_max), F.lit(False))),
        ("longitude_outside", ~F.coalesce(lon.between(cfg.lon_min, cfg.lon_max), F.lit(False))),
        ("minimum_nights_below_1", F.coalesce(F.col("minimum_nights") < 1, F.lit(False))),
        ("maximum_below_minimum",
         F.coalesce(F.col("maximum_nights") < F.col("minimum_nights"), F.lit(False))),
        ("availability_365_outside", ~F.coalesce(avail.between(0, 365), F.lit(False))),
        ("number_of_reviews_negative", F.coalesce(F.col("number_of_reviews") < 0, F.lit(False))),
    ]


def rule_failures(df: DataFrame, cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """``(rule, n_failing)`` from one aggregate pass."""
    rules = rule_conditions(cfg)
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).cast("bigint").alias("n_failing"))
        for name, _ in rules])).alias("r")).select("r.*")


# --------------------------------------------------------------------------- parse loss

DATE_COLUMNS = ["host_since", "first_review", "last_review"]


def date_parse_loss(df: DataFrame, columns: list[str] = DATE_COLUMNS) -> DataFrame:
    """Per present date column: non-null values, values that parse, values lost."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame(
            [], "column_name string, n_non_null bigint, n_parsed bigint, n_lost bigint")
    agg = df.agg(*[F.count(F.col(c)).alias(f"{c}__nn") for c in present],
                 *[F.count(parse_iso_date(c)).alias(f"{c}__ok") for c in present])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nn").alias("n_non_null"),
                     F.col(f"{c}__ok").alias("n_parsed"),
                     (F.col(f"{c}__nn") - F.col(f"{c}__ok")).alias("n_lost")) for c in present]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.column_name", *[F.col(f"r.{c}").cast("bigint").alias(c) for c in ("n_non_null", "n_parsed", "n_lost")])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def stage_audit(raw: DataFrame, clean: DataFrame, rejected: DataFrame, master: DataFrame,
                features: DataFrame) -> DataFrame:
    """``(stage, metric, value)`` counters of one run of the listing stages."""

    def rows(df, stage, pairs):
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(stage).alias("stage"), F.lit(name).alias("metric"), expr.cast("bigint").alias("value"))
            for name, expr in pairs])).alias("x")).select("x.*")

    raw_counts = raw.agg(F.count(F.lit(1)).alias("a"), F.count_distinct("id").alias("b"))
    clean_counts = clean.agg(
        F.count(F.lit(1)).alias("a"), F.count_if("coord_outside_expected_bbox").alias("b"),
        F.count_if("is_potential_duplicate").alias("c"), F.count_if("price_is_outlier").alias("d"))
    rej = rejected.agg(F.count(F.lit(1)).alias("r"))
    master_counts = master.agg(
        F.count_if(F.col("total_nights").isNull()).alias("a"),
        F.count_if(F.col("review_count_computed") == 0).alias("b"),
        F.count_if(F.col("host_tenure_years").isNull()).alias("c"),
        F.count_distinct("neighbourhood_cleansed").alias("d"),
        F.count(F.lit(1)).alias("e"))
    n_feat = features.agg(F.count(F.lit(1)).alias("f"))
    return (rows(raw_counts, "raw", [("n_rows", F.col("a")), ("n_ids", F.col("b"))])
            .unionByName(rows(clean_counts.crossJoin(rej), "clean", [
                ("n_kept", F.col("a")), ("n_rejected", F.col("r")), ("n_outside_bbox", F.col("b")),
                ("n_potential_duplicate", F.col("c")), ("n_price_outlier", F.col("d"))]))
            .unionByName(rows(master_counts, "enrich", [("n_no_calendar", F.col("a")),
                                                        ("n_no_reviews", F.col("b"))]))
            .unionByName(rows(master_counts, "master", [("n_no_tenure", F.col("c")),
                                                        ("n_neighbourhoods", F.col("d"))]))
            .unionByName(rows(master_counts.crossJoin(n_feat), "features", [
                ("n_rows", F.col("f")), ("n_dropped", F.col("e") - F.col("f"))])))
