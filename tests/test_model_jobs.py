"""Model jobs against NumPy re-computations on the sf0.01 tables."""

import math
import os

import numpy as np
import pandas as pd

from staylens.operators.features import BINARY_FEATURES, CATEGORICAL_FEATURES, NUMERIC_FEATURES
from staylens.plans import market, models, regression


def _design(feats: pd.DataFrame) -> pd.DataFrame:
    x = feats[NUMERIC_FEATURES].astype(float)
    x = x.fillna(x.median())
    parts = [x, feats[BINARY_FEATURES].astype(float)]
    for col, prefix in CATEGORICAL_FEATURES:
        levels = sorted(feats[col].dropna().unique())
        for lvl in levels[1:]:
            parts.append(pd.DataFrame({f"{prefix}_{lvl}": (feats[col] == lvl).astype(float)}))
    return pd.concat(parts, axis=1)


def test_ridge_cv_matches_closed_form(spark, sf001):
    feats = models.price_features(spark, sf001).toPandas().set_index("id")
    pred = models.ridge_price_cv(spark, sf001).toPandas().set_index("id").loc[feats.index]
    x = _design(feats).to_numpy()
    y = feats["label"].to_numpy()
    folds = pred["fold"].to_numpy()
    sizes = np.bincount(folds)
    assert sizes.max() - sizes.min() <= 1 and len(pred) == len(feats)
    for f in np.unique(folds):
        tr, te = folds != f, folds == f
        mu, sd = x[tr].mean(0), x[tr].std(0)
        live = sd > 1e-12
        z = (x[tr][:, live] - mu[live]) / sd[live]
        w = np.linalg.solve(z.T @ z + np.eye(live.sum()), z.T @ (y[tr] - y[tr].mean()))
        want = y[tr].mean() + ((x[te][:, live] - mu[live]) / sd[live]) @ w
        got = pred["predicted"].to_numpy()[te]
        assert np.allclose(got, want, rtol=1e-6, atol=1e-9)


def test_ols_and_vif_match_numpy(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    m = market._master(spark, tables).toPandas()
    cols = regression.OLS_NUMERIC
    cc = m[m.host_is_superhost.isin(["t", "f"])].dropna(subset=["price_clean", "room_type", *cols])
    levels = sorted(cc.room_type.unique())
    x = pd.concat([cc[cols].astype(float)] + [(cc.room_type == lvl).astype(float).rename(f"room_{lvl}")
                                              for lvl in levels[1:]]
                  + [(cc.host_is_superhost == "t").astype(float).rename("is_superhost")], axis=1)
    design = np.column_stack([np.ones(len(x)), x.to_numpy()])
    y = np.log1p(cc.price_clean.to_numpy())
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    got = {r["term"]: r for r in regression.log_price_ols_coefficients(spark, tables).collect()}
    names = ["const", *x.columns]
    assert list(got) == names
    resid = y - design @ beta
    n, p = design.shape
    se = np.sqrt(np.diag(resid @ resid / (n - p) * np.linalg.inv(design.T @ design)))
    for i, t in enumerate(names):
        assert abs(got[t]["coef"] - beta[i]) <= 1e-8 * max(1.0, abs(beta[i]))
        assert abs(got[t]["std_err"] - se[i]) <= 1e-6 * se[i]
    fit = regression.log_price_ols_fit(spark, tables).first()
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert abs(fit["r_squared"] - r2) < 1e-9 and fit["n_obs"] == n and fit["n_params"] == p
    dw = (np.diff(resid[np.argsort(cc.id.to_numpy())]) ** 2).sum() / (resid @ resid)
    assert abs(fit["durbin_watson"] - dw) < 1e-9
    vif = {r["term"]: r["vif"] for r in regression.predictor_vif(spark, tables).collect()}
    for j, t in enumerate(x.columns):
        others = np.delete(design, j + 1, axis=1)
        target = design[:, j + 1]
        fitted = others @ np.linalg.lstsq(others, target, rcond=None)[0]
        r2j = 1 - ((target - fitted) ** 2).sum() / ((target - target.mean()) ** 2).sum()
        assert abs(vif[t] - 1 / (1 - r2j)) <= 1e-6 * vif[t]


def test_leaderboard_metrics_follow_definitions(spark, sf001):
    board = {r["model"]: r for r in models.price_model_leaderboard(spark, sf001).collect()}
    assert sum(r["is_best"] for r in board.values()) == 1
    for key, name in models.MODEL_NAMES.items():
        d = models._CV[key](spark, sf001).toPandas()
        actual, pred = np.expm1(d.label), np.expm1(d.predicted)
        err = actual - pred
        r = board[name]
        assert math.isclose(r["mae"], np.abs(err).mean(), rel_tol=1e-9)
        assert math.isclose(r["median_ae"], np.median(np.abs(err)), rel_tol=1e-9)
        assert math.isclose(r["rmse"], math.sqrt((err ** 2).mean()), rel_tol=1e-9)
        assert math.isclose(r["mape"], 100 * (np.abs(err) / actual).mean(), rel_tol=1e-9)
        if key != "ridge":
            naive = models.naive_price_baseline(spark, sf001).first()
            med = d.label.median()
            assert math.sqrt(((d.label - d.predicted) ** 2).mean()) < math.sqrt(((d.label - med) ** 2).mean())
            assert naive["n_rows"] == len(d)


def test_a_stored_model_reads_listings_as_in_training(spark, sf001):
    rows, names = models.design(spark, sf001)
    for kind in ("ridge", "boosted"):
        model = models.fitted_model(spark, sf001, kind)
        x, y = (np.array(v) for v in zip(*[(r.x, r.label) for r in rows.select("x", "label").collect()]))
        assert ((model.predict(x) - y) ** 2).mean() < y.var()


def test_attributions_show_the_values_that_the_model_reads(spark, sf001):
    rows, names = models.design(spark, sf001)
    want = {(r.id, n): v for r in rows.collect() for n, v in zip(names, r.x)}
    got = {(r.id, r.feature): r.feature_value for r in models.listing_price_attributions(spark, sf001).collect()}
    assert got == want


def test_tuning_ranks_stored_predictions(spark, sf001):
    from staylens.sources.sinks import results
    got = models.tune_price_models(spark, sf001).toPandas()
    assert got["rank_no"].tolist() == sorted(got["rank_no"]) == list(range(1, 8)) and got["rmse"].is_monotonic_increasing
    kept = results(spark, sf001).read("tuning_predictions").toPandas()
    for (model, setting), rows in kept.groupby(["model", "setting"]):
        error = np.expm1(rows["label"]) - np.expm1(rows["predicted"])
        row = got[(got["model"] == model) & (got["setting"] == setting)].iloc[0]
        assert np.isclose(row["rmse"], np.sqrt((error ** 2).mean())) and np.isclose(row["median_ae"], error.abs().median())
    assert kept.groupby("id")["fold"].nunique().max() == 1
    assert results(spark, sf001).read("tuned_price_model").count() > 1
