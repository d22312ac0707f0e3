"""Listing changes between deliveries, against a plain loop, and words of low reviews."""

import datetime
import math
import os
import random

import pytest

from staylens.plans.deliveries import delivery_changes, load_listing_deliveries, market_trend_by_delivery
from staylens.plans.review_words import word_odds

SCHEMA = "delivery_date date, id long, price double, availability_365 long, neighbourhood_cleansed string"


def test_changes_match_a_plain_loop(spark):
    rng = random.Random(3)
    days = [datetime.date(2024, m, 1) for m in (1, 4, 7, 10)]
    held = [{i: (rng.choice([None, 50.0, 60.0]), rng.randint(0, 2)) for i in range(60) if rng.random() < 0.6} for _ in days]
    want = set()
    for k, day in enumerate(days):
        last = held[k - 1] if k else {}
        for i in held[k].keys() | last.keys():
            now, then = held[k].get(i, (None, None)), last.get(i, (None, None))
            if i not in held[k]:
                change = "removed"
            elif i not in last:
                change = "returned" if any(i in h for h in held[:k]) else "added"
            else:
                change = "unchanged" if now[0] == then[0] else "repriced"
            want.add((day, i, change, now[0], then[0], now[1], then[1]))
    rows = [(day, i, *state, "x") for day, h in zip(days, held) for i, state in h.items()]
    found = delivery_changes(spark.createDataFrame(rows, SCHEMA).repartition(3)).drop("neighbourhood_cleansed").collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert delivery_changes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_history_is_stored_and_loading_again_changes_nothing(spark, sf001):
    first = load_listing_deliveries(spark, sf001)
    rows = {tuple(r) for r in first.collect()}
    assert {tuple(r) for r in load_listing_deliveries(spark, sf001).collect()} == rows
    source = spark.read.parquet(os.path.join(sf001, "listing_deliveries.parquet"))
    assert sum(r[2] != "removed" for r in rows) == source.select("delivery_date", "id").distinct().count()
    trend = market_trend_by_delivery(spark, sf001).collect()
    assert sum(r.n_listings for r in trend) == sum(r[2] != "removed" for r in rows)
    assert sum(r.n_compared for r in trend) == sum(r[3] is not None and r[4] is not None for r in rows)


def test_words_count_once_per_review(spark):
    rows = [("Dirty DIRTY<br/>room", True), ("room", True), ("Nice room, d\u00e9j\u00e0 vu", False), ("", False), ("12 !", False)]
    found = {r.word: r for r in word_odds(spark.createDataFrame(rows, "comments string, low boolean")).collect()}
    assert set(found) == {"dirty", "room", "nice", "d\u00e9j\u00e0", "vu"}
    dirty = found["dirty"]
    assert (dirty.n_low, dirty.n_other, dirty.pct_low, dirty.pct_other) == (1, 0, 50.0, 0.0)
    assert dirty.log_odds == pytest.approx(math.log(1.5 / 1.5) - math.log(0.5 / 3.5))
    assert dirty.z == pytest.approx(dirty.log_odds / math.sqrt(2 / 1.5 + 1 / 0.5 + 1 / 3.5))
