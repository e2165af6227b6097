"""Queries over stored band-classifier scores: decoding, error tables and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.functions.prices import price_class_id
from lodgelens.operators import banding as B
from lodgelens.operators import listings as L
from lodgelens.operators import metrics as Mx

from lodgelens.sources.tables import read_table


def _class_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "class_scores").dropDuplicates(["experiment_name", "listing_id"])


def _listing_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = L.with_rule_features(read_table(spark, tables_dir, "listings"))
    return L.with_boundary(L.distinct_listings(feats.select(
        "listing_id", "price_vnd", "stars", "luxury_tail_score", "max_persons", "source_city")))


def ordinal_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monotone cumulative probabilities and five band probabilities of ordinal rows."""
    df = _class_scores(spark, tables_dir).filter(F.col("model_family") == "ordinal")
    m = B.monotone(F.col("cumulative_proba"))
    return df.select("listing_id", "experiment_name", m.alias("monotone_proba"),
                     B.ordinal_class_proba(m).alias("class_proba"))


def ordinal_decode(spark: SparkSession, tables_dir: str, cutoffs=(0.5, 0.5, 0.5, 0.5)) -> DataFrame:
    """Ordinal label: the number of monotone cumulative probabilities reaching their cut-offs."""
    df = _class_scores(spark, tables_dir).filter(F.col("model_family") == "ordinal")
    return df.select("listing_id", "experiment_name",
                     B.ordinal_decode(B.monotone(F.col("cumulative_proba")), cutoffs).alias("pred_class"))


def hierarchy_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five band probabilities and the stage-led label of hierarchical rows."""
    df = _class_scores(spark, tables_dir).filter(F.col("model_family") == "hierarchical")
    s, lo, hi = F.col("stage_proba"), F.col("low_proba"), F.col("high_proba")
    return df.select("listing_id", "experiment_name", B.hierarchy_label(s, lo, hi).alias("pred_class"),
                     B.hierarchy_proba(s, lo, hi).alias("class_proba"))


def prediction_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top band probability and its gap to the second for every classified row."""
    df = B.decode(_class_scores(spark, tables_dir))
    top, gap = B.confidence(F.col("proba"))
    return df.select("listing_id", "experiment_name", top.alias("confidence"), gap.alias("margin"))


def _error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_band_errors(B.decode(_class_scores(spark, tables_dir)).join(_listing_facts(spark, tables_dir), "listing_id"))


def with_band_errors(df: DataFrame) -> DataFrame:
    """Rows with proba, pred_class and listing facts, with their true band, confidence and error flags added."""
    top, gap = B.confidence(F.col("proba"))
    d = F.abs(F.col("actual_class") - F.col("pred_class"))
    known = F.col("actual_class").isNotNull()
    return df.withColumns({"actual_class": price_class_id(F.col("price_vnd")),
                           "confidence": top, "margin": gap}).withColumns({
        "class_distance": F.abs(F.col("actual_class") - F.col("pred_class")).cast("int"),
        "is_adjacent": (d <= 1).cast("int"), "is_severe": (d >= 2).cast("int"),
        "is_near_boundary": F.when(known, F.col("is_near_boundary"))})


def _judged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rows with a known band and a prediction, the only ones a band metric can judge.

    A listing without a valid price has no band, and a row whose stored
    probabilities are missing has no prediction.
    """
    return _error_rows(spark, tables_dir).filter(
        F.col("actual_class").isNotNull() & F.col("pred_class").isNotNull())


def classification_error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-listing band predictions with distance, flags, confidence and boundary facts."""
    return _error_rows(spark, tables_dir).select(
        "listing_id", "experiment_name", "actual_class", "pred_class", "class_distance", "is_adjacent",
        "is_severe", "confidence", "margin", "nearest_boundary_vnd", "is_near_boundary")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out counts by actual and predicted band, all 25 cells per experiment."""
    return B.confusion(_judged_rows(spark, tables_dir)).select(
        "experiment_name", "actual_class", "pred_class", "rows")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-band precision, recall, F1 and support with experiment-level averages."""
    return B.classification_report(_judged_rows(spark, tables_dir)).select(
        "experiment_name", "band", "precision", "recall", "f1", "support", "accuracy",
        "balanced_accuracy", "macro_f1", "weighted_f1")


def ordinal_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-distance statistics per experiment, overall and per true band."""
    df = _judged_rows(spark, tables_dir)
    per_band = df.groupBy("experiment_name", "actual_class").agg(*B.distance_aggs())
    overall = df.groupBy("experiment_name").agg(*B.distance_aggs()) \
        .withColumn("actual_class", F.lit(None).cast("int"))
    return per_band.unionByName(overall).select(
        "experiment_name", "actual_class", "n", "mean_distance", "median_distance", "adjacent_rate",
        "severe_rate")


def business_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium and budget recall and far misses between cheap and premium bands."""
    return _judged_rows(spark, tables_dir).groupBy("experiment_name").agg(*B.business_aggs())


def boundary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mid-range quality, neighbouring-band errors and error rates near and far from cuts."""
    return _judged_rows(spark, tables_dir).groupBy("experiment_name").agg(*B.boundary_aggs())


CUTOFF_STEPS = [0.40, 0.45, 0.50, 0.55, 0.60]


def tune_ordinal_thresholds(spark: SparkSession, tables_dir: str, experiment: str | None = None) -> DataFrame:
    """The best of 625 ordinal cut-off tuples for the mid-range band.

    Rows are first reduced to counts per (true band, bin of each monotone
    probability among the cut-off steps): at most 5 x 6^4 cells whatever the
    input size. The 625 tuples are then scored on those counts.
    """
    df = _judged_rows(spark, tables_dir).filter(F.col("model_family") == "ordinal")
    if experiment is not None:
        df = df.filter(F.col("experiment_name") == experiment)
    return tune_cutoffs(df)


def tune_cutoffs(df: DataFrame) -> DataFrame:
    """The winning cut-off tuple for rows with ``cumulative_proba`` and ``actual_class``."""
    m = B.monotone(F.col("cumulative_proba"))
    bins = {f"b{k}": sum((F.when(m[k] >= F.lit(t), 1).otherwise(0) for t in CUTOFF_STEPS), F.lit(0))
            for k in range(4)}
    cells = df.withColumns(bins).groupBy("actual_class", "b0", "b1", "b2", "b3").agg(F.count("*").alias("w"))
    grid = F.explode(F.array(*[F.struct(*[F.lit(i).alias(f"i{k}") for k, i in enumerate(t)])
                               for t in _tuples()]))
    scored = cells.withColumn("_t", grid).withColumn("pred_class", sum(
        (F.when(F.col(f"b{k}") > F.col("_t")[f"i{k}"], 1).otherwise(0) for k in range(4)), F.lit(0)))
    tkeys = [F.col("_t")[f"i{k}"].alias(f"i{k}") for k in range(4)]
    cm = scored.groupBy(*tkeys, "actual_class", "pred_class").agg(F.sum("w").alias("rows"))
    cm = cm.withColumn("tuple", F.struct("i0", "i1", "i2", "i3"))
    pb = B.band_scores(B.per_band(cm, "tuple"))
    band_part = pb.groupBy("tuple").agg(
        F.round(F.max(F.when(F.col("band") == 2, F.col("f1"))), 6).alias("mid_f1"),
        F.round(F.max(F.when(F.col("band") == 2, F.col("recall"))), 6).alias("mid_recall"),
        F.round(F.avg(F.when((F.col("support") > 0) | (F.col("predicted") > 0), F.col("f1"))), 6)
        .alias("macro_f1"))
    d = F.abs(F.col("actual_class") - F.col("pred_class"))
    dist_part = cm.groupBy("tuple").agg(
        F.round(F.sum(F.when(d <= 1, F.col("rows")).otherwise(0)) / F.sum("rows"), 6).alias("adjacent_rate"),
        F.round(F.sum(F.when(d >= 2, F.col("rows")).otherwise(0)) / F.sum("rows"), 6).alias("severe_rate"))
    res = band_part.join(dist_part, "tuple").fillna(0.0, ["mid_f1", "mid_recall"])
    steps = F.array(*[F.lit(s) for s in CUTOFF_STEPS])
    best = res.orderBy(F.desc("mid_f1"), F.desc("mid_recall"), F.desc("adjacent_rate"), F.asc("severe_rate"),
                       F.desc("macro_f1"), *[F.asc(F.col("tuple")[f"i{k}"]) for k in range(4)]).limit(1)
    return best.select(*[F.element_at(steps, F.col("tuple")[f"i{k}"] + 1).alias(f"t{k + 1}") for k in range(4)],
                       "mid_f1", "mid_recall", "adjacent_rate", "severe_rate", "macro_f1")


def _tuples():
    n = len(CUTOFF_STEPS)
    return [(a, b, c, d) for a in range(n) for b in range(n) for c in range(n) for d in range(n)]


def experiment_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of selection metrics per classifier experiment."""
    return selection_metrics(_judged_rows(spark, tables_dir))


def selection_metrics(rows: DataFrame) -> DataFrame:
    """experiment_metrics of any table of judged rows."""
    rep = B.classification_report(rows)
    mid = rep.filter(F.col("band") == 2).select(
        "experiment_name", F.col("f1").alias("mid_f1"), F.col("recall").alias("mid_recall"), "macro_f1",
        "balanced_accuracy", "accuracy", "weighted_f1")
    dist = rows.groupBy("experiment_name").agg(*B.distance_aggs()).select(
        "experiment_name", "adjacent_rate", "severe_rate")
    biz = rows.groupBy("experiment_name").agg(*B.business_aggs())
    return mid.join(dist, "experiment_name").join(biz, "experiment_name")


SELECTION_POLICIES = {
    "mid_range": [("mid_f1", True), ("mid_recall", True), ("macro_f1", True)],
    "ordinal_safety": [("adjacent_rate", True), ("severe_rate", False), ("macro_f1", True), ("mid_f1", True)],
    "business_safety": [("severe_rate", False), ("high_to_low", False), ("low_to_high", False),
                        ("premium_recall", True)],
}


def select_best_experiment(spark: SparkSession, tables_dir: str, policy: str = "mid_range") -> DataFrame:
    """Rank experiments under a named selection policy and mark the winner."""
    if policy not in SELECTION_POLICIES:
        raise ValueError(f"unknown selection policy {policy!r}")
    order = [F.desc(k) if up else F.asc(k) for k, up in SELECTION_POLICIES[policy]] + [F.asc("experiment_name")]
    # One row per experiment: the ranking window holds a handful of rows.
    ranked = experiment_metrics(spark, tables_dir).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("experiment_name", F.col("rank").cast("int"), (F.col("rank") == 1).alias("is_winner"))


GATE = {"mid_f1": 0.55, "mid_recall": 0.55, "macro_f1_drop": 0.01, "adjacent_rate": 0.975,
        "severe_rate": 0.025, "premium_recall": 0.65}



