"""One scrape's stage tables, built once per session and shared by the jobs.

``MarketSnapshot`` reads the four raw tables of a folder, lands them, and
builds the clean, enriched and master tables lazily.  The master table (and
the tables the model jobs share) is materialised once: with a shared
checkpoint folder it is written there, cutting lineage, so each analysis
starts from it rather than from the raw scrape.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from staylens.config import DEFAULT_CONFIG, MarketConfig
from staylens.operators.cleaning import REJECT_TEXTS, CleanResult, clean_listings
from staylens.operators.dedup import latest_per_id
from staylens.operators.enrichment import enrich_listings
from staylens.operators.master import build_master
from staylens.operators.warehouse import StarSchema, build_star_schema
from staylens.session import checkpoint_dir, materialize
from staylens.sources.raw import empty_raw, load_raw, source_files, table_path
from staylens.sources.sinks import stored


class MarketSnapshot:
    """Stage tables of one scrape folder under one configuration."""

    def __init__(self, spark: SparkSession, tables_dir: str, cfg: MarketConfig = DEFAULT_CONFIG):
        self.spark = spark
        self.tables_dir = tables_dir
        self.cfg = cfg
        self._cache: dict[str, object] = {}
        self._lock = threading.RLock()

    def _memo(self, key: str, build):
        with self._lock:
            if key not in self._cache:
                self._cache[key] = build()
            return self._cache[key]

    def _kept(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` as a result table; without a shared folder it is only persisted."""
        return stored(self.spark, self.tables_dir, name, df) if checkpoint_dir(self.spark) else materialize(df)

    # ----------------------------------------------------------------- raw
    def raw(self, table: str, land: bool = True) -> DataFrame:
        """A raw table bound to its declared schema (landed: null tokens as null)."""
        def build():
            df = load_raw(self.spark, self.tables_dir, table, land=land)
            if df is None:
                return empty_raw(self.spark, table)
            # CSV is parsed once; every job then reads only the columns it uses.
            return df if not land or table_path(self.tables_dir, table).endswith(".parquet") else materialize(df)
        return self._memo(f"raw:{table}:{land}", build)

    def has_table(self, table: str) -> bool:
        return table_path(self.tables_dir, table) is not None

    # ----------------------------------------------------------------- stages
    def listings_one_per_id(self) -> DataFrame:
        """Raw listings reduced to one row per id, materialised once (the
        cleaning job and the raw pair searches all start from it)."""
        def build():
            listings = load_raw(self.spark, self.tables_dir, "listings", keep_texts=REJECT_TEXTS)
            return materialize(latest_per_id(self.raw("listings") if listings is None else listings))
        return self._memo("dedup", build)

    def raw_near_duplicate_pairs(self) -> DataFrame:
        """Near-duplicate pairs of the raw one-per-id listings, materialised once."""
        from staylens.operators.near_duplicates import near_duplicate_pairs
        return self._memo("raw_pairs", lambda: self._kept("near_duplicate_pairs",
            near_duplicate_pairs(self.listings_one_per_id(), self.cfg.near_duplicate_threshold)))

    def cleaned(self) -> CleanResult:
        def build():
            res = clean_listings(self.listings_one_per_id(), self.cfg)
            return CleanResult(self._kept("listings_clean", res.clean), res.rejected)
        return self._memo("clean", build)

    def enriched(self) -> DataFrame:
        return self._memo("enriched", lambda: self._kept("listings_enriched", enrich_listings(
            self.cleaned().clean, self.raw("calendar"), self.raw("reviews"), self.cfg)))

    def master(self) -> DataFrame:
        return self._memo("master", lambda: self._kept("listings_master", build_master(self.enriched(), self.cfg)))

    def star(self) -> StarSchema:
        """The star schema; the daily fact (calendar-sized) is materialised once."""
        def build():
            star = build_star_schema(self.master(), self.raw("calendar"))
            star.fact_calendar_daily = materialize(star.fact_calendar_daily)
            return star
        return self._memo("star", build)

    def shared(self, key: str, build) -> DataFrame:
        """Memoise any further table derived from this snapshot."""
        return self._memo(key, build)


_SNAPSHOTS: dict[tuple, MarketSnapshot] = {}
_GLOBAL_LOCK = threading.Lock()


def snapshot(spark: SparkSession, tables_dir: str, cfg: MarketConfig = DEFAULT_CONFIG) -> MarketSnapshot:
    """The shared snapshot of ``tables_dir`` for this session, as long as its files stay the same."""
    key = (id(spark), spark.sparkContext.applicationId, tables_dir.rstrip("/"), source_files(tables_dir), cfg)
    with _GLOBAL_LOCK:
        snap = _SNAPSHOTS.get(key)
        if snap is None:
            snap = MarketSnapshot(spark, tables_dir, cfg)
            _SNAPSHOTS[key] = snap
        return snap
