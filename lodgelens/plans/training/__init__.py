"""Training jobs: the modelling table, the hotel split, experts, routers and classifiers.

Every model is fitted on training hotels only; test hotels are used only
for the predictions these queries return.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions import rules
from lodgelens.functions.prices import price_class_id, valid_price
from lodgelens.functions.text import nan_to_null
from lodgelens.operators import banding as B
from lodgelens.operators import encoders as E
from lodgelens.operators import listings as L
from lodgelens.operators import metrics as Mx
from lodgelens.operators import models as M
from lodgelens.operators import pricing as P
from lodgelens.operators.splits import group_folds
from lodgelens.operators.splits import group_split as split_groups
from lodgelens.operators.splits import split_side
from lodgelens.plans import banding, pricing
from lodgelens.session import stored, work_dir
from lodgelens.sources.tables import read_table

MODELING_COLUMNS = [
    "listing_id", "hotel_id", "price_vnd", "city", "source_city", "property_type", "district_clean",
    "star_rating_clean", "star_unknown", "quality_tier", "room_type", "bed_type", "bedroom_count",
    "luxury_route_score", "luxury_tail_score", "is_suspicious_price", "price_class_id", "routing_segment",
]
SEGMENT_CODES = {"<10M": 0, "10M-30M": 1, ">30M": 2}


def _cleaned(listings: DataFrame, feature_sets: Iterable[str] = tuple(M.FEATURE_SETS)) -> DataFrame:
    """Distinct listings with cleaned fields, the rule features of ``feature_sets`` and the labels of their price."""
    # Copies go while a listing has only its delivered columns. Dealt out by key first, listings are sorted once, not
    # before and after the exchange: few have copies, so a task would sort all its rows to drop next to none.
    feats = L.with_price_labels(L.with_rule_features(L.distinct_listings(listings.repartition("listing_id"))))
    extra = {
        "star_rating_clean": rules.stars_zero_as_null("star_rating"),
        "star_unknown": L.star_unknown("star_rating"),
        "district_clean": L.district_clean("district"),
        **{c: nan_to_null(c) for c in M.MEASURES},
        "property_type_code": F.col("property_type_id").try_cast("double"),
        "dest_ufi_code": F.col("dest_ufi").try_cast("double"),
        **{c: L.category(c) for c in M.LISTING_CATEGORIES},
    }
    cols = sorted({*MODELING_COLUMNS, "is_high", "is_tail"}.union(
        *[s.numeric + s.categorical + s.text for s in map(M.FEATURE_SETS.get, feature_sets)]))
    return feats.withColumns(extra).select(*cols)


def modeling_features(spark: SparkSession, tables_dir: str, feature_sets: Iterable[str] = tuple(M.FEATURE_SETS)) -> DataFrame:
    """Valid-price listings with cleaned fields, the rule features of ``feature_sets`` and the labels."""
    return _cleaned(read_table(spark, tables_dir, "listings").filter(valid_price(F.col("price_vnd"))), feature_sets)


def unpriced_features(spark: SparkSession, tables_dir: str, feature_sets: Iterable[str] = tuple(M.FEATURE_SETS)) -> DataFrame:
    """The same fields for listings that were delivered without a usable price."""
    usable = F.coalesce(valid_price(F.col("price_vnd")), F.lit(False))
    return _cleaned(read_table(spark, tables_dir, "listings").filter(~usable), feature_sets)


def build_price_modeling_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price modelling table: valid-price rows, cleaned fields, rule features and labels."""
    return modeling_features(spark, tables_dir).select(*MODELING_COLUMNS)


def dropped_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing columns the modelling table leaves out, with the reason."""
    roles = [(c, r) for c, r, dropped in L.column_roles(read_table(spark, tables_dir, "listings").schema) if dropped]
    return spark.createDataFrame(roles, "column_name string, reason string")


def write_price_modeling_table(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the modelling table and the dropped-column record as Parquet."""
    build_price_modeling_table(spark, tables_dir).write.parquet(f"{out_dir}/modeling_table")
    dropped_columns(spark, tables_dir).write.parquet(f"{out_dir}/dropped_columns")


def _priced_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hotel of every valid-price listing, repeated as delivered."""
    return read_table(spark, tables_dir, "listings").filter(valid_price(F.col("price_vnd"))).select("hotel_id")


def group_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """A fifth of the hotels with valid listings held out for testing, chosen by seed."""
    return split_groups(_priced_hotels(spark, tables_dir), "hotel_id", seed)


def split_features(spark: SparkSession, tables_dir: str, seed: int = 42,
                   feature_sets: Iterable[str] = tuple(M.FEATURE_SETS)) -> DataFrame:
    side = split_side(_priced_hotels(spark, tables_dir), "hotel_id", seed)
    return modeling_features(spark, tables_dir, feature_sets).filter(F.col("hotel_id").isNotNull()).withColumn("split", side)


def _train_test(spark, tables_dir, feature_sets=("standard",)):
    # Written once: every fit below scans the training rows several times.
    path = work_dir(spark, "features")
    split_features(spark, tables_dir, feature_sets=feature_sets).write.parquet(path)
    df = spark.read.parquet(path)
    return df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")


def _nested_split(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows to fit on, and those of a fifth of the training hotels to choose settings on."""
    nested = train.withColumn("split", split_side(train.select("hotel_id"), "hotel_id", seed=53, test_label="valid", train_label="fit"))
    return nested.filter(F.col("split") == "fit"), nested.filter(F.col("split") == "valid")


# What labels and weights are made from.
LABEL_COLUMNS = ["listing_id", "price_vnd", "price_class_id", "routing_segment", "is_high", "is_tail", "w"]


def _encoded(fitted: M.FittedFeatures, rows: DataFrame) -> DataFrame:
    """The feature vectors of ``rows`` with the columns for labels, written once: every fit scans them several times."""
    kept = [c for c in LABEL_COLUMNS if c in rows.columns]
    return stored(fitted.transform(rows).select(*kept, "features"), work_dir(rows.sparkSession, "encoded"))


# Each fit keeps its own form of the training rows in memory.
FITS_AT_ONCE = 3


def _side_by_side(spark: SparkSession, fits: Iterable[Callable]) -> list:
    """The results of ``fits``, a few at a time: a fit is many short jobs in a row, which leave cores idle."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda fit: fit()), fits, chunksize=1)


def _fit_regressor(data: DataFrame, kind: str):
    """A model of log price from encoded rows."""
    return M.regressor(kind).fit(data.withColumn("label", M.log_label()))


def _regression_output(model, fitted, test: DataFrame) -> DataFrame:
    return model.transform(fitted.transform(test)).select("listing_id", M.predicted_price().alias("pred_vnd"))


def forest_price_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest (2+ rows per leaf) on log price; VND predictions for held-out listings."""
    train, test = _train_test(spark, tables_dir)
    fitted = M.fit_features(train)
    return _regression_output(_fit_regressor(_encoded(fitted, train), "forest"), fitted, test)


ROBUST_LOSSES = ("absolute", "huber", "pseudo_huber")


def robust_price_regressor(spark: SparkSession, tables_dir: str, losses=ROBUST_LOSSES,
                           delta: float = 0.9) -> DataFrame:
    """Boosted trees with absolute, Huber or pseudo-Huber loss on log price, per loss."""
    train, test = _train_test(spark, tables_dir)
    fitted = M.fit_features(train)
    data = _encoded(fitted, train).withColumn("label", M.log_label())
    outs = []
    for loss in losses:
        if loss == "absolute":
            out = _regression_output(_fit_regressor(data, "absolute"), fitted, test)
        else:
            model = M.fit_leaf_boost(data, loss, delta=delta)
            out = model.predict(fitted.transform(test)).select("listing_id", M.predicted_price().alias("pred_vnd"))
        outs.append(out.withColumn("loss", F.lit(loss)))
    result = outs[0]
    for o in outs[1:]:
        result = result.unionByName(o)
    return result.select("listing_id", "loss", "pred_vnd")


def quantile_price_regressor(spark: SparkSession, tables_dir: str, alpha: float = 0.6) -> DataFrame:
    """Boosted pinball-loss model of the alpha quantile of log price."""
    train, test = _train_test(spark, tables_dir)
    fitted = M.fit_features(train)
    data = _encoded(fitted, train).withColumn("label", M.log_label())
    model = M.fit_leaf_boost(data, "quantile", alpha=alpha, rate=1.0, rounds=10)
    return model.predict(fitted.transform(test)).select("listing_id", M.predicted_price().alias("pred_vnd"))


def _segment_weight(weights=(1.0, 3.0, 8.0)) -> F.Column:
    seg = F.col("routing_segment")
    return (F.when(seg == "<10M", F.lit(weights[0])).when(seg == "10M-30M", F.lit(weights[1]))
            .otherwise(F.lit(weights[2])))


def _segment_label() -> F.Column:
    seg = F.col("routing_segment")
    return F.when(seg == "<10M", 0.0).when(seg == "10M-30M", 1.0).otherwise(2.0)


def segment_router(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted three-way classifier of the <10M, 10M-30M and >30M segments."""
    train, test = _train_test(spark, tables_dir)
    fitted = M.fit_features(train)
    data = _encoded(fitted, train).withColumns({"class": _segment_label(), "w": _segment_weight()})
    return _one_against_rest(data, fitted.transform(test), 3).select("listing_id", F.col("class_proba").alias("p_segment"))


def _fit_binary(data: DataFrame, kind: str, weight: str | None):
    """A fitted binary classifier, or the constant probability when training rows hold one label only."""
    labels = data.select("label").distinct().count()
    if labels < 2:
        return float(data.agg(F.avg("label")).first()[0] or 0.0)
    return M.classifier(kind, weight=weight).fit(data)


def _one_against_rest(data: DataFrame, scored: DataFrame, classes: int) -> DataFrame:
    """``scored`` with class_proba from one boosted model per ``class`` of ``data`` (weights ``w``), normalised."""
    present = {int(r[0]) for r in data.select("class").distinct().collect()}
    for k in range(classes):
        model = _fit_binary(data.withColumn("label", (F.col("class") == k).cast("double")), "boosted", "w") \
            if k in present else 0.0
        scored = M.add_probability(scored, model, f"_p{k}")
    raw = F.array(*[F.col(f"_p{k}") for k in range(classes)])
    total = F.aggregate(raw, F.lit(0.0), lambda a, x: a + x)
    even = F.array(*[F.lit(1.0 / len(present) if k in present else 0.0) for k in range(classes)])
    return scored.withColumn("class_proba", F.when(total == 0, even).otherwise(F.transform(raw, lambda x: x / total)))


def high_price_router(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted binary classifier of P(price >= 10M), weighted by segment."""
    train, test = _train_test(spark, tables_dir)
    fitted = M.fit_features(train)
    data = _encoded(fitted, train).withColumns({"label": F.col("is_high").cast("double"),
                                                "w": _segment_weight((1.0, 6.0, 12.0))})
    return M.add_probability(fitted.transform(test), _fit_binary(data, "boosted", "w"), "p_high").select("listing_id", "p_high")


def luxury_tail_router(spark: SparkSession, tables_dir: str, tail_weight: float = 6.0,
                       kind: str = "boosted") -> DataFrame:
    """P(price >= 30M), trained only on training rows of at least 10M."""
    train, test = _train_test(spark, tables_dir)
    fitted = M.fit_features(train)
    high = _encoded(fitted, train.filter(F.col("is_high") == 1)).withColumns({
        "label": F.col("is_tail").cast("double"),
        "w": F.when(F.col("is_tail") == 1, F.lit(tail_weight)).otherwise(F.lit(1.0))})
    model = _fit_binary(high, kind, None if kind == "logistic" else "w")
    return M.add_probability(fitted.transform(test), model, "p_tail").select("listing_id", "p_tail")


def _band_weights(train: DataFrame, multipliers=None) -> DataFrame:
    weights = E.balanced_weights(train.select("price_class_id"), "price_class_id", multipliers)
    return train.join(F.broadcast(weights.select("price_class_id", F.col("weight").alias("w"))), "price_class_id")


def _direct_classifier(spark, tables_dir, kind: str, multipliers=None) -> DataFrame:
    train, test = _train_test(spark, tables_dir)
    fitted = M.fit_features(train)
    data = _encoded(fitted, _band_weights(train, multipliers)).withColumn("label", F.col("price_class_id").cast("double"))
    model = M.classifier(kind, weight="w").fit(data)
    out = model.transform(fitted.transform(test)).withColumn("class_proba", M.proba_array(5))
    return out.select("listing_id", B.argmax_label(F.col("class_proba")).alias("pred_class"), "class_proba")


def logistic_band_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balanced multinomial logistic regression over the five bands."""
    return _direct_classifier(spark, tables_dir, "logistic")


def forest_band_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted random forest over the five bands."""
    return _direct_classifier(spark, tables_dir, "forest")


def boosted_band_classifier(spark: SparkSession, tables_dir: str, multipliers=None) -> DataFrame:
    """Weighted one-against-rest boosted trees per band, probabilities normalised."""
    train, test = _train_test(spark, tables_dir)
    fitted = M.fit_features(train)
    data = _encoded(fitted, _band_weights(train, multipliers)).withColumn("class", F.col("price_class_id"))
    return _one_against_rest(data, fitted.transform(test), 5).select(
        "listing_id", B.argmax_label(F.col("class_proba")).alias("pred_class"), "class_proba")


# Experiment comparison -------------------------------------------------------------------

# (name, model family, feature set, target, segment weights)
EXPERIMENTS = [
    ("boosted_log", "boosted", "standard", "log", None),
    ("forest_log", "forest", "standard", "log", None),
    ("boosted_capped", "boosted", "standard", "capped", None),
    ("boosted_segment_weighted", "boosted", "standard", "log", (1.0, 6.0, 12.0)),
    ("boosted_listing_facts", "boosted", "listing_facts", "log", None),
    ("boosted_baseline", "boosted", "baseline", "log", None),
    ("boosted_v2", "boosted", "v2", "log", None),
]


def compare_models(spark: SparkSession, tables_dir: str, experiments=EXPERIMENTS, out_dir: str | None = None) -> DataFrame:
    """Fit model, feature-set and target variants on one hotel split and tabulate test metrics and fit time.

    The predictions of every experiment for every test listing are written to
    ``predictions`` below ``out_dir``, a new folder.
    """
    out_dir = out_dir or work_dir(spark, "compare_models")
    train, test = _train_test(spark, tables_dir, {e[2] for e in experiments})
    encoded = {}
    for features in {e[2] for e in experiments}:
        fitted = M.fit_features(train, M.FEATURE_SETS[features])
        encoded[features] = _encoded(fitted, train), _encoded(fitted, test)

    def run(experiment) -> tuple[str, float]:
        name, kind, features, target, weights = experiment
        data, test_x = encoded[features]
        if target == "capped":
            data = E.cap_at_quantile(data.withColumn("split", F.lit("train")), "price_vnd", 0.99) \
                .withColumn("label", F.log1p("target"))
        else:
            data = data.withColumn("label", M.log_label())
        if weights:
            data = data.withColumn("w", _segment_weight(weights))
        t0 = time.perf_counter()
        model = M.regressor(kind, weight="w" if weights else None).fit(data)
        seconds = time.perf_counter() - t0
        model.transform(test_x).select("listing_id", F.col("price_vnd").alias("actual"), M.predicted_price().alias("pred_vnd")) \
            .write.parquet(f"{out_dir}/predictions/experiment_name={name}")
        return name, seconds

    times = _side_by_side(spark, [partial(run, e) for e in experiments])
    metrics = spark.read.parquet(f"{out_dir}/predictions").groupBy("experiment_name").agg(*Mx.regression_aggs())
    return spark.createDataFrame(times, "experiment_name string, fit_seconds double").join(metrics, "experiment_name", "left").select(
        "experiment_name", F.col("n").alias("n_test"), "mae", "rmse", "mape", "r2", "fit_seconds")


# Records of a training run ---------------------------------------------------------------


def _write_report(spark: SparkSession, path: str, run_name: str, body: dict) -> None:
    """One row in the form that scan_prior_reports reads."""
    row = spark.createDataFrame([(uuid.uuid4().hex, run_name, json.dumps(body))], "report_id string, run_name string, body string")
    row.select("report_id", "run_name", F.current_timestamp().alias("written_at"), "body").write.parquet(path)


def _records(df: DataFrame) -> list[dict]:
    """The rows of a small table of metrics."""
    return [r.asDict() for r in df.collect()]


def _split_facts(train: DataFrame, test: DataFrame) -> dict:
    """Rows, hotels and rows per routing segment on both sides of the split."""
    segments = {f"rows {name}": F.count_if(F.col("routing_segment") == name) for name in SEGMENT_CODES}
    return {side: rows.agg(F.count("*").alias("rows"), F.countDistinct("hotel_id").alias("hotels"),
                           *[n.alias(k) for k, n in segments.items()]).first().asDict() for side, rows in (("train", train), ("test", test))}


# Routed price regression -----------------------------------------------------------------

TAIL_EXPERT_MIN_ROWS = 10


EXPERTS = {  # training prices of each expert: from, below
    "pred_low": (None, 10_000_000), "pred_mid": (10_000_000, 30_000_000),
    "pred_shared": (10_000_000, None), "pred_tail": (30_000_000, None),
}
CALIBRATIONS = ("uncalibrated", "two_level", "gated", "tail")


def _calibrated(kind: str, s: P.RouteSettings) -> F.Column:
    c = F.col
    value = {
        "uncalibrated": lambda: c("pred_vnd"),
        "two_level": lambda: P.calibrate_two_level(c("pred_vnd"), c("is_high_route"), c("luxury_route_score"), s.rule_cutoff)[1],
        "gated": lambda: P.calibrate_gated(c("pred_vnd"), c("route"), c("p_tail"), c("luxury_tail_score"), s.tail_cutoff,
                                           s.tail_score_cutoff)[1],
        "tail": lambda: P.calibrate_tail(c("pred_vnd"), c("route")),
    }[kind]()
    return F.greatest(value, F.lit(0.0))


# Band classifiers --------------------------------------------------------------------------


def _fit_binary_band(data: DataFrame, positive, multipliers=None):
    labelled = data.withColumn("label", F.col("price_class_id").isin(*positive).cast("double"))
    w = E.balanced_weights(labelled.select("label"), "label", multipliers)
    return _fit_binary(labelled.join(F.broadcast(w.select("label", F.col("weight").alias("w"))), "label"), "boosted", "w")


CUMULATIVE = ("from_1", "from_2", "from_3", "from_4")  # models of P(band >= k)


def tuned_cutoffs(scored: DataFrame) -> tuple[float, ...]:
    """Cut-offs chosen on validation rows by the mid-range selection keys."""
    best = banding.tune_cutoffs(scored.withColumn("actual_class", F.col("price_class_id").cast("int"))).first()
    return (best["t1"], best["t2"], best["t3"], best["t4"])


# Bundles and reports -------------------------------------------------------------------------
