"""Price-model jobs: features, cross-validated models, errors and attributions."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.numeric import round_half_even_scaled
from staylens.operators.boosting import boost
from staylens.operators.cleaning import add_price_clean, categorical_columns, coordinate_columns, date_columns
from staylens.operators.features import (build_price_features, design_columns, dummy_levels, encode_features,
                                         feature_columns, with_folds)
from staylens.operators.forest import grow_forests
from staylens.operators.master import place_and_tenure, with_bathrooms
from staylens.operators.models import (LinearModel, assemble, error_metrics, fold_gram, ridge_cv, ridge_from_gram,
                                       ridge_standardised_coefficients)
from staylens.operators.quality import union_all
from staylens.operators.trees import TreeModel, shap_table, with_predictions
from staylens.plans.distributions import box_stats
from staylens.plans.snapshot import snapshot
from staylens.session import materialize
from staylens.sources.sinks import results, save_results

MODEL_NAMES = {"ridge": "Ridge Regression", "forest": "Random Forest", "boosted": "Gradient Boosting"}

FOREST_PARAMS = dict(trees=200, depth=12, seed=42)
BOOSTED_PARAMS = dict(rounds=200, depth=3, rate=0.05)


def price_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    snap = snapshot(spark, tables_dir)
    return snap.shared("features", lambda: materialize(
        build_price_features(snap.master(), snap.cfg.top_neighbourhoods)))


def price_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price-model feature table keyed by id."""
    return price_feature_table(spark, tables_dir)


def design(spark: SparkSession, tables_dir: str):
    """``(rows, names)``: feature rows with folds and the array ``x``, and feature names."""
    snap = snapshot(spark, tables_dir)

    def build():
        cols = model_inputs(spark, tables_dir)
        rows = materialize(assemble(with_folds(price_feature_table(spark, tables_dir)), cols, ["id", "fold", "label"]))
        return rows, [n for n, _ in cols]
    return snap.shared("design", build)


def model_inputs(spark: SparkSession, tables_dir: str) -> list[tuple[str, Column]]:
    """The models' inputs by name, as expressions over rows with the columns of the feature table."""
    feats = price_feature_table(spark, tables_dir)
    return snapshot(spark, tables_dir).shared("model inputs", lambda: design_columns(feats, dummy_levels(feats)))


def ridge_price_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold out-of-fold ridge predictions (penalty 1, standardised features)."""
    snap = snapshot(spark, tables_dir)

    def build():
        rows, names = design(spark, tables_dir)
        return materialize(ridge_cv(rows, len(names), alpha=1.0))
    return snap.shared("cv:ridge", build)


def _out_of_fold(rows: DataFrame, models: list[TreeModel]) -> DataFrame:
    """Each fold's rows with the predictions of the model that was fitted without them."""
    return union_all([with_predictions(rows.where(F.col("fold") == fold), model, ["id", "fold", "label"])
                      for fold, model in enumerate(models)])


def _forest_models(spark: SparkSession, tables_dir: str) -> list[TreeModel]:
    """The forests without each fold."""
    def build():
        rows, names = design(spark, tables_dir)
        return grow_forests(rows, len(names), list(range(5)), **FOREST_PARAMS)
    return snapshot(spark, tables_dir).shared("forests", build)


def forest_price_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold out-of-fold random-forest predictions (200 trees, depth 12, all features)."""
    def build():
        rows, _ = design(spark, tables_dir)
        return materialize(_out_of_fold(rows, _forest_models(spark, tables_dir)))
    return snapshot(spark, tables_dir).shared("cv:forest", build)


def _boosted_models(spark: SparkSession, tables_dir: str) -> list[TreeModel]:
    """The models without each fold, then the one of all rows; they share every pass over the rows."""
    def build():
        rows, names = design(spark, tables_dir)
        return boost(rows, len(names), [0, 1, 2, 3, 4, -1], **BOOSTED_PARAMS)
    return snapshot(spark, tables_dir).shared("boosted", build)


def boosted_price_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold out-of-fold gradient-boosting predictions (200 rounds, depth 3, every tree scaled by 0.05)."""
    def build():
        rows, _ = design(spark, tables_dir)
        return materialize(_out_of_fold(rows, _boosted_models(spark, tables_dir)[:5]))
    return snapshot(spark, tables_dir).shared("cv:boosted", build)


_CV = {"ridge": ridge_price_cv, "forest": forest_price_cv, "boosted": boosted_price_cv}


def price_model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three models by pooled out-of-fold error in price units."""
    snap = snapshot(spark, tables_dir)

    def build():
        parts = [error_metrics(_CV[k](spark, tables_dir)).withColumn("model", F.lit(v))
                 for k, v in MODEL_NAMES.items()]
        allm = parts[0].unionByName(parts[1]).unionByName(parts[2])
        order = [round_half_even_scaled("rmse", 2).asc(), F.col("model").asc()]
        ranked = allm.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
        return materialize(ranked.select("model", "mae", "median_ae", "rmse", "mape", "rank_no",
                                         (F.col("rank_no") == 1).alias("is_best")))
    return snap.shared("leaderboard", build)


def best_model_key(spark: SparkSession, tables_dir: str, trees_only: bool = False) -> str:
    board = price_model_leaderboard(spark, tables_dir)
    if trees_only:
        board = board.filter(F.col("model") != MODEL_NAMES["ridge"])
    best = board.orderBy("rank_no").first()["model"]
    return {v: k for k, v in MODEL_NAMES.items()}[best]


def best_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold rows of the best model, with price-unit actual, prediction and residual."""
    pred = _CV[best_model_key(spark, tables_dir)](spark, tables_dir)
    return (pred.withColumn("actual", F.expm1("label")).withColumn("pred", F.expm1("predicted"))
            .withColumn("residual", F.col("actual") - F.col("pred")))


def naive_price_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of predicting the median log price for every listing."""
    feats = price_feature_table(spark, tables_dir)
    med = feats.agg(F.median("label").alias("median_label"), F.count(F.lit(1)).alias("n_rows"))
    pred = feats.crossJoin(F.broadcast(med)).select("label", F.col("median_label").alias("predicted"))
    return med.crossJoin(error_metrics(pred)).select(
        "n_rows", "median_label", "mae", "median_ae", "rmse", "mape")


def residuals_by_price_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot numbers of the best model's residuals per price tertile (ties never split)."""
    best = best_predictions(spark, tables_dir)
    edges = best.agg(F.percentile("actual", F.array(F.lit(1 / 3), F.lit(2 / 3))).alias("e"))
    tiered = (best.crossJoin(F.broadcast(edges))
              .withColumn("price_tier", F.when(F.col("actual") <= F.col("e")[0], "Low")
                          .when(F.col("actual") <= F.col("e")[1], "Mid").otherwise("High")))
    out = box_stats(tiered, "price_tier", "residual")
    return out.select("price_tier", "n", "q1", "median", "q3", "whisker_low", "whisker_high")


def residuals_by_property_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample std and count of the best model's residuals per property group (2 dp)."""
    best = best_predictions(spark, tables_dir)
    feats = price_feature_table(spark, tables_dir).select("id", "property_type_group")
    return (best.join(feats, "id").groupBy("property_type_group")
            .agg(round_half_even_scaled(F.avg("residual"), 2).alias("mean_residual"),
                 round_half_even_scaled(F.stddev_samp("residual"), 2).alias("std_residual"),
                 F.count(F.lit(1)).alias("n")))


def outlier_error_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the best model's absolute error comes from price outliers."""
    best = best_predictions(spark, tables_dir)
    flags = snapshot(spark, tables_dir).cleaned().clean.select("id", "price_is_outlier")
    e = best.join(flags, "id", "left").withColumn("ae", F.abs("residual")).withColumn(
        "o", F.coalesce("price_is_outlier", F.lit(False)))
    return e.agg(
        F.count_if(~F.col("o")).alias("n_normal"), F.count_if(F.col("o")).alias("n_outliers"),
        (F.lit(100.0) * F.count_if(F.col("o")) / F.count(F.lit(1))).alias("pct_rows_outliers"),
        F.avg(F.when(~F.col("o"), F.col("ae"))).alias("mae_normal"),
        F.avg(F.when(F.col("o"), F.col("ae"))).alias("mae_outliers"),
        (F.lit(100.0) * F.sum(F.when(F.col("o"), F.col("ae")).otherwise(0.0)) / F.sum("ae"))
        .alias("pct_error_outliers"))


def ridge_top_coefficients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ridge refitted on all rows: the ten standardised coefficients of largest magnitude."""
    rows, names = design(spark, tables_dir)
    g = fold_gram(rows.withColumn("fold", F.lit(0)), len(names))[0]
    coef = ridge_standardised_coefficients(g, 1.0)
    df = spark.createDataFrame([(n, float(c)) for n, c in zip(names, coef)], "feature string, coefficient double")
    order = [F.abs("coefficient").desc(), F.col("feature").asc()]
    return (df.withColumn("rank_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .filter(F.col("rank_no") <= k).select("rank_no", "feature", "coefficient").orderBy("rank_no"))


def fitted_model(spark: SparkSession, tables_dir: str, kind: str) -> TreeModel | LinearModel:
    """A price model refitted on all feature rows, stored as the result table ``price_model_KIND`` and read back."""
    setting = {"ridge": 1.0, "forest": FOREST_PARAMS["depth"], "boosted": BOOSTED_PARAMS["rate"]}[kind]
    return snapshot(spark, tables_dir).shared(f"model:{kind}", lambda: _store_model(
        spark, tables_dir, f"price_model_{kind}", _fit_all(spark, tables_dir, kind, setting)))


def suggest_listing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A suggested nightly price for every listing, rejected ones included, and how far the asking price lies from it.

    Listings that the models learn from get the best model's out-of-fold
    prediction, so no asking price shapes its own suggestion.  The others are
    scored with the stored model; their missing features are read as medians,
    and categories the model never saw as its first ones.
    """
    snap, kind = snapshot(spark, tables_dir), best_model_key(spark, tables_dir)
    known = _CV[kind](spark, tables_dir).select("id", "predicted", F.lit(True).alias("is_out_of_fold"))
    listings = add_price_clean(snap.listings_one_per_id())
    others = listings.join(known, "id", "left_anti")
    others = others.withColumns({**date_columns(others), **categorical_columns(), **coordinate_columns(snap.cfg)})
    others = with_bathrooms(others.withColumns(place_and_tenure(snap.cfg)), snap.master())
    encoded = encode_features(others, snap.master(), snap.cfg.top_neighbourhoods).select(*feature_columns())
    inputs = [(name, F.coalesce(value, F.lit(0.0))) for name, value in model_inputs(spark, tables_dir)]
    scored = with_predictions(assemble(encoded, inputs, ["id"]), fitted_model(spark, tables_dir, kind), ["id"])
    price = F.col("suggested_price")
    return (listings.select("id", F.when(F.col("price_clean") > 0, F.col("price_clean")).alias("price_clean"))
            .join(known.unionByName(scored.withColumn("is_out_of_fold", F.lit(False))), "id")
            .withColumn("suggested_price", F.expm1("predicted"))
            .select("id", "price_clean", "suggested_price",
                    F.try_divide(F.lit(100.0) * (F.col("price_clean") - price), price).alias("gap_pct"), "is_out_of_fold"))


TUNED = [("ridge", "alpha", [0.1, 1.0, 10.0]), ("forest", "max_depth", [6.0, 12.0]), ("boosted", "learning_rate", [0.05, 0.1])]


def _predictions_with(spark: SparkSession, tables_dir: str, kind: str, setting: float) -> DataFrame:
    """Out-of-fold predictions of a model with another value of its tuned setting."""
    rows, names = design(spark, tables_dir)
    if kind == "ridge":
        return ridge_cv(rows, len(names), alpha=setting)
    if kind == "forest":
        if setting == FOREST_PARAMS["depth"]:
            return forest_price_cv(spark, tables_dir)
        if setting > FOREST_PARAMS["depth"]:
            return _out_of_fold(rows, grow_forests(rows, len(names), list(range(5)), **FOREST_PARAMS | {"depth": int(setting)}))
        # A tree's upper levels don't depend on how deep it may grow.
        return _out_of_fold(rows, [TreeModel(m.base, [t.cut(int(setting)) for t in m.trees])
                                   for m in _forest_models(spark, tables_dir)])
    if setting == BOOSTED_PARAMS["rate"]:
        return boosted_price_cv(spark, tables_dir)
    return _out_of_fold(rows, boost(rows, len(names), list(range(5)), **BOOSTED_PARAMS | {"rate": setting}))


def _fit_all(spark: SparkSession, tables_dir: str, kind: str, setting: float) -> TreeModel | LinearModel:
    rows, names = design(spark, tables_dir)
    if kind == "ridge":
        return LinearModel(*ridge_from_gram(fold_gram(rows.withColumn("fold", F.lit(0)), len(names))[0], setting))
    if kind == "boosted":
        return _boosted_models(spark, tables_dir)[-1] if setting == BOOSTED_PARAMS["rate"] else boost(
            rows, len(names), [-1], **BOOSTED_PARAMS | {"rate": setting})[0]
    return grow_forests(rows, len(names), [-1], **FOREST_PARAMS | {"depth": int(setting)})[0]


def _store_model(spark: SparkSession, tables_dir: str, name: str, model: TreeModel | LinearModel) -> TreeModel | LinearModel:
    """Publish a model as a result table and read it back."""
    store, version = results(spark, tables_dir), f"{name}/{uuid.uuid4().hex[:12]}"
    model.save(spark, f"{store.root}/{version}")
    store.publish({name: version})
    return type(model).load(spark, store.path(name))


def tune_price_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated errors of seven settings of the price models on shared folds, the best first.

    The out-of-fold predictions of every setting are kept as the result table
    ``tuning_predictions``, and the best setting, refitted on all rows, as
    ``tuned_price_model``.
    """
    tried = [(kind, parameter, setting) for kind, parameter, settings in TUNED for setting in settings]
    save_results(spark, tables_dir, {"tuning_predictions": union_all([
        _predictions_with(spark, tables_dir, kind, setting).select(
            F.lit(MODEL_NAMES[kind]).alias("model"), F.lit(parameter).alias("parameter"), F.lit(setting).alias("setting"),
            "id", "fold", "label", "predicted") for kind, parameter, setting in tried])})
    by = ["model", "parameter", "setting"]
    errors = error_metrics(results(spark, tables_dir).read("tuning_predictions"), by)
    rank = F.row_number().over(Window.orderBy("rmse", "model", "setting"))  # seven rows
    ranked = materialize(errors.withColumn("rank_no", rank.cast("int")).select(
        *by, "mae", "median_ae", "rmse", "mape", "rank_no", (F.col("rank_no") == 1).alias("is_best")))
    best = ranked.where("is_best").first()
    if best:
        kind = {name: k for k, name in MODEL_NAMES.items()}[best.model]
        _store_model(spark, tables_dir, "tuned_price_model", _fit_all(spark, tables_dir, kind, best.setting))
    return ranked


def _explained(spark: SparkSession, tables_dir: str, background_rows: int = 100, seed: int = 42) -> DataFrame:
    """Shapley values of the better tree model for every feature row, against a seeded background."""
    def build():
        rows, names = design(spark, tables_dir)
        model = fitted_model(spark, tables_dir, best_model_key(spark, tables_dir, trees_only=True))
        picked = rows.orderBy(F.xxhash64(F.col("id"), F.lit(seed)), "id").limit(background_rows).select("x").collect()
        background = np.array([r.x for r in picked], dtype="float64").reshape(len(picked), len(names))
        base = float(model.predict(background).mean()) if picked else 0.0
        return materialize(shap_table(rows, model, background, names).withColumn("base_value", F.lit(base)))
    return snapshot(spark, tables_dir).shared("shap", build)


def tree_shap_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the better tree model on all feature rows, attribute every prediction to
    the features with exact interventional Shapley values, and rank features by
    mean absolute value."""
    values = _explained(spark, tables_dir)
    importance = values.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("_imp"))
    ranked = importance.withColumn("importance_rank", F.row_number().over(
        Window.orderBy(F.col("_imp").desc(), F.col("feature").asc())).cast("int")).drop("_imp")
    return (values.join(F.broadcast(ranked), "feature")
            .select("id", "feature", "shap_value", "base_value", "prediction", "importance_rank"))


def listing_price_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each feature of every listing adds to or takes from its predicted log price, next to the feature's value."""
    return _explained(spark, tables_dir).select("id", "feature", "feature_value", "shap_value", "base_value", "prediction")
