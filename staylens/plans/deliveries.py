"""Quarterly listing deliveries: profiles, the stored history of every listing, and market trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.text import clean_category, parse_iso_date, parse_price
from staylens.operators.dedup import latest_per_id
from staylens.operators.quality import union_all
from staylens.session import materialize
from staylens.sources.raw import null_tokens_to_null, read_table, table_path
from staylens.sources.sinks import TableStore, results

#: 2^14 registers keep the error of a distinct count near 0.8%; up to a few hundred values it is exact.
SKETCH_SIZE = 14
PROFILES = "delivery_profiles"
HISTORY = "listing_history"
QUARANTINE = "listing_deliveries_without_date"


def _delivery_date():
    """The date in ``delivery_date``; null unless it is a real day written yyyy-mm-dd."""
    return F.when(F.col("delivery_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), parse_iso_date("delivery_date"))


def sketch_columns(rows: DataFrame, by: str) -> DataFrame:
    """For each value of ``by`` and every other column: rows, non-null cells and a sketch of the different values.

    One pass with partial aggregation: tasks exchange sketches, never cells.
    """
    columns = [c for c in rows.columns if c != by]

    def comparable(name: str):
        value = F.col(f"`{name}`")
        if isinstance(rows.schema[name].dataType, (T.DoubleType, T.FloatType)):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # -0.0 and 0.0 are one value
        return value.cast("string")

    found = rows.groupBy(by).agg(F.count("*").alias("n_rows"), *[
        F.struct(F.lit(c).alias("column_name"), F.count(f"`{c}`").alias("n_values"),
                 F.hll_sketch_agg(comparable(c), SKETCH_SIZE).alias("sketch")).alias(f"_{i}") for i, c in enumerate(columns)])
    return found.select(by, "n_rows", F.inline(F.array(*[f"_{i}" for i in range(len(columns))])))


def add_profiles(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """Profile the deliveries (by ``delivery_date``) that ``store`` does not know yet; returns all profiles.

    A known delivery is not read again, whether or not ``deliveries`` still holds it.
    """
    known = store.read(PROFILES) if store.path(PROFILES) else None
    dates = [] if known is None else [r.delivery_date for r in known.select("delivery_date").distinct().collect()]
    new = deliveries.where(~F.col("delivery_date").isin(dates)) if dates else deliveries
    if not new.isEmpty():
        store.write({PROFILES: union_all([*([] if known is None else [known]), sketch_columns(new, "delivery_date")])})
    return store.read(PROFILES) if store.path(PROFILES) else sketch_columns(new, "delivery_date")


def running_figures(profiles: DataFrame) -> DataFrame:
    """Figures of every delivery and column, alone and together with all earlier deliveries."""
    date = Window.partitionBy("column_name").orderBy("delivery_date")
    so_far = date.rowsBetween(Window.unboundedPreceding, 0)
    null_pct = F.lit(100.0) * (F.col("n_rows") - F.col("n_values")) / F.col("n_rows")
    rows = F.sum("n_rows").over(so_far)
    return profiles.withColumn("null_pct", null_pct).select(
        "delivery_date", "column_name", "n_rows", "null_pct",
        F.round(F.col("null_pct") - F.lag("null_pct").over(date), 6).alias("null_pct_change"),
        F.hll_sketch_estimate("sketch").alias("n_distinct"), rows.alias("n_rows_so_far"),
        (F.lit(100.0) * (rows - F.sum("n_values").over(so_far)) / rows).alias("null_pct_so_far"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("n_distinct_so_far"))


def profile_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each delivery as it arrives, with running figures over all so far.

    Rows without a valid delivery date are left out.  The profiles are kept as the
    result table ``delivery_profiles``, so only new deliveries are read.
    """
    rows = null_tokens_to_null(read_table(spark, table_path(tables_dir, "listing_deliveries")))
    rows = rows.withColumn("delivery_date", _delivery_date()).where("delivery_date is not null")
    return running_figures(add_profiles(results(spark, tables_dir), rows))


def listing_states(deliveries: DataFrame) -> DataFrame:
    """One row per delivery and listing, chosen as the cleaning job does, with its price if that is positive."""
    columns = ["delivery_date", "id", "last_scraped", "price", "availability_365", "neighbourhood_cleansed"]
    price = parse_price("price")
    return latest_per_id(deliveries.select(*columns), ["delivery_date", "id"]).select(
        "delivery_date", "id", F.when(price > 0, price).alias("price"), "availability_365",
        clean_category("neighbourhood_cleansed").alias("neighbourhood_cleansed"))


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extend the stored listing history by the deliveries it lacks and return it.

    Each delivery is a stored table of its own, published when it is complete, so
    a load that stops half-way leaves the earlier ones readable and the next
    load goes on from there.  A delivery is loaded again only if the source
    changed since.  Rows without a valid delivery date are stored apart.
    """
    path, store = table_path(tables_dir, "listing_deliveries"), results(spark, tables_dir)
    rows = null_tokens_to_null(read_table(spark, path))
    dated = rows.withColumn("delivery_date", _delivery_date()).where("delivery_date is not null")
    dates = sorted(r.delivery_date for r in dated.select("delivery_date").distinct().collect())
    changed = store.modified(path)
    new = [d for d in dates if (store.written_at(f"{HISTORY}/{d}") or -1) <= changed]
    if new:
        states = materialize(listing_states(dated.where(F.col("delivery_date").isin(new))))
        store.write({QUARANTINE: rows.where(_delivery_date().isNull())})
        for d in new:
            store.write({f"{HISTORY}/{d}": states.where(F.col("delivery_date") == F.lit(d))})
    return union_all([store.read(f"{HISTORY}/{d}") for d in dates]) if dates else listing_states(dated)


def delivery_changes(history: DataFrame) -> DataFrame:
    """What each delivery did to every listing in it or in the one before.

    A listing has one row per delivery in ``history``, so its window stays small.  The
    row before a gap also yields the removal that the next delivery shows.
    """
    dates = sorted(r.delivery_date for r in history.select("delivery_date").distinct().collect())
    order = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    of_listing = Window.partitionBy("id").orderBy("delivery_date")
    rows = history.withColumn("n", F.array_position(order, F.col("delivery_date")))
    rows = rows.withColumns({"before": F.lag(F.struct("n", "price", "availability_365")).over(of_listing),
                             "after": F.lead("n").over(of_listing)})
    follows = F.col("before.n") == F.col("n") - 1
    change = (F.when(F.col("before").isNull(), "added").when(~follows, "returned")
              .when(F.col("before.price").eqNullSafe(F.col("price")), "unchanged").otherwise("repriced"))

    def row(date, change, price, previous_price, availability, previous_availability):
        return F.struct(date.alias("delivery_date"), change.alias("change"), price.cast("double").alias("price"),
                        previous_price.cast("double").alias("previous_price"),
                        availability.cast("long").alias("availability_365"),
                        previous_availability.cast("long").alias("previous_availability_365"))

    nothing = F.lit(None)
    here = row(F.col("delivery_date"), change, F.col("price"), F.when(follows, F.col("before.price")),
               F.col("availability_365"), F.when(follows, F.col("before.availability_365")))
    gone = F.when((F.col("n") < len(dates)) & (F.coalesce("after", F.lit(0)) != F.col("n") + 1), row(
        F.get(order, F.col("n").cast("int")), F.lit("removed"), nothing, F.col("price"), nothing, F.col("availability_365")))
    found = rows.select("id", "neighbourhood_cleansed", F.explode(F.array_compact(F.array(here, gone))).alias("row"))
    return found.select("row.delivery_date", "id", "row.change", "row.price", "row.previous_price", "row.availability_365",
                        "row.previous_availability_365", "neighbourhood_cleansed")


def load_listing_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the deliveries into the stored history and report each listing's change: added, returned, repriced,
    unchanged or removed."""
    return delivery_changes(load_history(spark, tables_dir)).drop("neighbourhood_cleansed")


def market_trend_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supply and prices of each neighbourhood by delivery; price changes compare only listings in both deliveries."""
    present, entered = F.col("change") != "removed", F.col("change").isin("added", "returned")
    ratio = F.col("price") / F.col("previous_price")
    return delivery_changes(load_history(spark, tables_dir)).groupBy("delivery_date", "neighbourhood_cleansed").agg(
        F.count_if(present).alias("n_listings"), F.count_if(entered).alias("n_entered"),
        F.count_if(~present).alias("n_removed"), F.median("price").alias("median_price"),
        F.count(ratio).alias("n_compared"), F.median(100 * (ratio - 1)).alias("median_change_pct"))
