"""Delivery profiles against exact counts."""

import os

import pandas as pd

from staylens.plans import deliveries
from staylens.plans.deliveries import add_profiles, profile_deliveries, running_figures
from staylens.sources.raw import NULL_TOKENS
from staylens.sources.sinks import TableStore


def test_figures_match_exact_counts(spark, sf001):
    table = pd.read_parquet(os.path.join(sf001, "listing_deliveries.parquet"))
    table = table.mask(table.isin(NULL_TOKENS))
    dates = sorted(table["delivery_date"].dropna().unique())
    got = {(str(r.delivery_date), r.column_name): r for r in profile_deliveries(spark, sf001).collect()}
    assert len(got) == len(dates) * (table.shape[1] - 1)
    for column in table.columns.drop("delivery_date"):
        before = None
        for date in dates:
            row, now, so_far = got[date, column], table[table.delivery_date == date][column], table[table.delivery_date <= date][column]
            assert (row.n_rows, row.n_rows_so_far) == (len(now), len(so_far))
            assert abs(row.null_pct - 100 * now.isna().mean()) < 1e-9 and abs(row.null_pct_so_far - 100 * so_far.isna().mean()) < 1e-9
            assert row.null_pct_change == (None if before is None else round(row.null_pct - before, 6))
            before = row.null_pct
            for count, cells in ((row.n_distinct, now), (row.n_distinct_so_far, so_far)):
                exact = cells.nunique()
                assert count == exact if exact <= 100 else abs(count - exact) <= 0.05 * exact


def test_known_deliveries_are_not_read_again(spark, tmp_path):
    """Made-up deliveries; the second call no longer holds the first one's rows."""
    store = TableStore(spark, str(tmp_path))
    first = spark.createDataFrame([("2025-01-01", i, None) for i in range(9)], "delivery_date string, id long, name string")
    second = spark.createDataFrame([("2025-04-01", i, "x") for i in range(5, 12)], first.schema)
    alone = sorted(map(tuple, running_figures(add_profiles(TableStore(spark, f"{tmp_path}/all"), first.union(second))).collect()))
    add_profiles(store, first)
    assert sorted(map(tuple, running_figures(add_profiles(store, second)).collect())) == alone
    path = store.path(deliveries.PROFILES)
    add_profiles(store, first)
    assert store.path(deliveries.PROFILES) == path
    assert {r.column_name: r.n_distinct_so_far for r in running_figures(store.read(deliveries.PROFILES)).where("delivery_date = '2025-04-01'").collect()} == {"id": 12, "name": 1}
