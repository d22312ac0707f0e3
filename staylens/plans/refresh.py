"""Rebuilding every table of one snapshot, stage by stage, restartably.

Stages run in order and each reads the previous stage's *written* table,
so a rerun after a stop picks up from disk.  A stage is redone when its
output is missing or older than any of its inputs, or when the parameters or
source files differ from the last run's; every output is
replaced whole (never appended), and a stage that stops leaves the earlier tables readable.  The run writes the stage audit
(``stage_audit``), the facts without a listing (``orphan_facts``) and the
key audit (``key_audit``), and fails if a primary key is violated.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.config import DEFAULT_CONFIG, MarketConfig
from staylens.operators.cleaning import REJECT_TEXTS, clean_listings
from staylens.operators.dedup import latest_per_id
from staylens.operators.enrichment import enrich_listings
from staylens.operators.features import build_price_features
from staylens.operators.master import build_master
from staylens.operators.quality import date_parse_loss, stage_audit
from staylens.operators.warehouse import build_star_schema, key_audit, orphan_facts
from staylens.session import checkpoint_dir
from staylens.sources.raw import empty_raw, load_raw, source_files, table_path
from staylens.sources.schemas import RAW_TABLES
from staylens.sources.sinks import TableStore

STAR_TABLES = ["dim_host", "dim_neighbourhood", "dim_listing", "dim_date", "fact_listing_snapshot",
               "fact_calendar_daily"]


def refresh_snapshot(spark: SparkSession, tables_dir: str, out_dir: str,
                     cfg: MarketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run every stage into ``out_dir``; one row per written table with its row count."""
    store = TableStore(spark, out_dir)
    raw_time = {t: store.modified(table_path(tables_dir, t)) if table_path(tables_dir, t) else 0
                for t in RAW_TABLES}

    # Other parameters or source files make every output stale: their record is an input of each stage.
    settings = repr((cfg, source_files(tables_dir)))
    if store.written_at("settings") is None or store.read("settings").first()[0] != settings:
        store.write({"settings": spark.createDataFrame([(settings,)], "settings string")})
    settings_time = store.written_at("settings")

    def stale(outputs: list[str], input_times: list[int]) -> bool:
        times = [store.written_at(o) for o in outputs]
        return any(t is None for t in times) or min(times) < max([*input_times, settings_time])

    # Land.
    for t in RAW_TABLES:
        name = f"landed_{t}"
        if stale([name], [raw_time[t]]):
            df = load_raw(spark, tables_dir, t, keep_texts=REJECT_TEXTS if t == "listings" else ())
            store.write({name: df if df is not None else empty_raw(spark, t)})
    landed_t = {t: store.written_at(f"landed_{t}") for t in RAW_TABLES}

    # Clean, with the reject log.
    if stale(["listings_clean", "rejected_rows"], [landed_t["listings"]]):
        res = clean_listings(latest_per_id(store.read("landed_listings")), cfg)
        store.write({"listings_clean": res.clean, "rejected_rows": res.rejected,
                     "date_parse_loss": date_parse_loss(store.read("landed_listings"))})

    # Enrich.
    if stale(["listings_enriched"], [store.written_at("listings_clean"), landed_t["calendar"],
                                     landed_t["reviews"]]):
        store.write({"listings_enriched": enrich_listings(
            store.read("listings_clean"), store.read("landed_calendar"), store.read("landed_reviews"), cfg)})

    # Derive the master table.
    if stale(["listings_master"], [store.written_at("listings_enriched")]):
        store.write({"listings_master": build_master(store.read("listings_enriched"), cfg)})

    # Star schema: dimensions before facts.
    if stale(STAR_TABLES, [store.written_at("listings_master"), landed_t["calendar"]]):
        star = build_star_schema(store.read("listings_master"), store.read("landed_calendar")).tables()
        store.write({name: star[name] for name in STAR_TABLES})

    # Audits.
    master = store.read("listings_master")
    store.write({"stage_audit": stage_audit(
        store.read("landed_listings"), store.read("listings_clean"), store.read("rejected_rows"), master,
        build_price_features(master, cfg.top_neighbourhoods))})
    star_written = {name: store.read(name) for name in STAR_TABLES}
    store.write({"orphan_facts": orphan_facts(star_written), "key_audit": key_audit(star_written)})
    audit = store.read("key_audit")
    pk_broken = audit.filter(F.col("constraint_name").startswith("pk_") & (F.col("violations") > 0)).collect()
    if pk_broken:
        raise RuntimeError("primary key violated: " + ", ".join(
            f"{r['constraint_name']}={r['violations']}" for r in pk_broken))

    names = ([f"landed_{t}" for t in RAW_TABLES] + ["listings_clean", "rejected_rows", "listings_enriched",
                                                    "listings_master"] + STAR_TABLES)
    counts = None
    for name in names:
        c = store.read(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def refresh_market_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild everything for the snapshot in ``tables_dir`` under the shared checkpoint folder."""
    checkpoint_dir(spark)
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for the written tables")
    tag = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    return refresh_snapshot(spark, tables_dir, f"{base.rstrip('/')}/staylens-warehouse/{tag}")
