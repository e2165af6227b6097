"""Queries over stored price-expert scores: routing, calibration, errors and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.prices import HIGH_PRICE, TAIL_PRICE, routing_segment, valid_price
from lodgelens.functions.text import nan_to_null
from lodgelens.operators import listings as L
from lodgelens.operators import metrics as Mx
from lodgelens.operators import pricing as P
from lodgelens.sources.tables import read_table

DEFAULT_ROUTES = P.RouteSettings()


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "regression_scores")


def _listing_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = L.with_rule_features(read_table(spark, tables_dir, "listings"))
    return L.distinct_listings(feats.select(
        "listing_id", "hotel_id", "room_name", nan_to_null("price_vnd").alias("price_vnd"),
        "luxury_route_score", "luxury_tail_score", "luxury_signal_count", "is_suspicious_price"))


def scored_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored scores with each listing's price and luxury rule scores (left join)."""
    return _scores(spark, tables_dir).join(_listing_facts(spark, tables_dir), "listing_id", "left")


def _routed(spark: SparkSession, tables_dir: str, s: P.RouteSettings = DEFAULT_ROUTES) -> DataFrame:
    return P.with_routes(scored_listings(spark, tables_dir), s)


def calibration_params(spark: SparkSession, tables_dir: str) -> dict:
    """Fitted multipliers and floors (a handful of numbers) from training rows."""
    train = _routed(spark, tables_dir).filter(
        (F.col("split") == "train") & valid_price(F.col("price_vnd")))
    return P.fit_calibration(train).first().asDict()


def _with_params(df: DataFrame, params: dict) -> DataFrame:
    return df.withColumns({k: F.lit(v).cast("double") for k, v in params.items()})


def route_three_way(spark: SparkSession, tables_dir: str, tail_cutoff: float = 0.25,
                    mid_cutoff: float = 0.35, mode: str = "threshold") -> DataFrame:
    """Low, mid or tail expert from the three-way router's probabilities."""
    return _scores(spark, tables_dir).select(
        "listing_id", P.route_three_way(F.col("p_segment"), tail_cutoff, mid_cutoff, mode).alias("route"))


def route_with_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-price route from the router probability or the luxury rule score."""
    return _routed(spark, tables_dir).select("listing_id", "is_high_route", "rule_override")


def route_luxury_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-routed listings split into 10M-30M-like and over-30M-like."""
    return _routed(spark, tables_dir).select("listing_id", "route")


def routed_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's prediction from the expert of its route, with the tail blend."""
    return _routed(spark, tables_dir).select("listing_id", "route", "expert", "pred_vnd")


def route_by_truth(spark: SparkSession, tables_dir: str, blend: float = 0.35) -> DataFrame:
    """Prediction of the true segment's expert, separating router from expert error."""
    df = _scores(spark, tables_dir).join(_listing_facts(spark, tables_dir), "listing_id")
    seg = routing_segment(F.col("price_vnd"))
    return df.withColumn("routing_segment", seg).select(
        "listing_id", "routing_segment",
        P.by_truth_prediction(F.col("routing_segment"), blend).alias("pred_vnd"))


def fit_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High and tail multipliers and price floors fitted on training rows."""
    train = _routed(spark, tables_dir).filter(
        (F.col("split") == "train") & valid_price(F.col("price_vnd")))
    return P.fit_calibration(train)


def calibrate_two_level(spark: SparkSession, tables_dir: str, rule_cutoff: int = 4) -> DataFrame:
    """High multiplier and floor, then tail multiplier and floor for luxury-like rows."""
    df = _with_params(_routed(spark, tables_dir), calibration_params(spark, tables_dir))
    group, value = P.calibrate_two_level(F.col("pred_vnd"), F.col("is_high_route"),
                                         F.col("luxury_route_score"), rule_cutoff)
    return df.select("listing_id", group.alias("calibration_group"), value.alias("calibrated_vnd"))


def calibrate_gated(spark: SparkSession, tables_dir: str, tail_cutoff: float = 0.20,
                    tail_score_cutoff: int = 5) -> DataFrame:
    """Tail multiplier and floor only where tail probability and tail score both pass."""
    df = _with_params(_routed(spark, tables_dir), calibration_params(spark, tables_dir))
    group, value = P.calibrate_gated(F.col("pred_vnd"), F.col("route"), F.col("p_tail"),
                                     F.col("luxury_tail_score"), tail_cutoff, tail_score_cutoff)
    return df.select("listing_id", group.alias("calibration_group"), value.alias("calibrated_vnd"))


def calibrate_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tail-routed predictions raised by the tail multiplier with the tail q25 floor."""
    df = _with_params(_routed(spark, tables_dir), calibration_params(spark, tables_dir))
    return df.select("listing_id", P.calibrate_tail(F.col("pred_vnd"), F.col("route"))
                     .alias("calibrated_vnd"))


def _test_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _scores(spark, tables_dir).filter(F.col("split") == "test").join(
        _listing_facts(spark, tables_dir), "listing_id")
    return P.error_rows(P.with_routes(df, DEFAULT_ROUTES))


def regression_error_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-listing errors, ratio, flags and routing trace of held-out predictions."""
    return _test_errors(spark, tables_dir).select(
        "listing_id", "hotel_id", "route", "expert", "actual", "pred_vnd", "abs_error", "pct_error",
        "signed_error", "ratio", "is_under", "is_severe")


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, MAE, RMSE, MAPE, RMSLE, R-squared and error percentiles on held-out rows."""
    out = Mx.metric_table(_test_errors(spark, tables_dir), [], Mx.regression_aggs(with_percentiles=False),
                          Mx.regression_percentiles())
    return out.select("n", "mae", "rmse", "mape", "rmsle", "r2", "median_abs_error", "p90_abs_error")


def underprediction_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how badly held-out predictions fall short of the actual price."""
    out = Mx.metric_table(_test_errors(spark, tables_dir), [], Mx.underprediction_aggs(with_percentiles=False),
                          Mx.underprediction_percentiles())
    return out.select(F.col("n_under_rows").alias("n"), "under_rate", "mean_signed_error",
                      "median_ratio", "p10_ratio", "p90_shortfall", "severe_count")


SEGMENT_SLICES = ([("overall", "<all>")] + [("true_segment", s) for s in P.SEGMENT_ROUTES]
                  + [("route", r) for r in (P.LOW, P.MID_LIKE, P.TAIL_LIKE)])


def metrics_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regression and underprediction metrics overall, by true segment and by route."""
    return slice_metrics(_test_errors(spark, tables_dir))


def slice_metrics(errors: DataFrame) -> DataFrame:
    """The slices of metrics_by_segment for any table of error rows with a route."""
    spark = errors.sparkSession
    df = errors.withColumn("routing_segment", routing_segment(F.col("actual")))
    sliced = df.withColumn("_s", F.explode(F.array(
        F.struct(F.lit("overall").alias("slice_type"), F.lit("<all>").alias("slice")),
        F.struct(F.lit("true_segment").alias("slice_type"), F.col("routing_segment").alias("slice")),
        F.struct(F.lit("route").alias("slice_type"), F.col("route").alias("slice")))))
    sliced = sliced.withColumns({"slice_type": F.col("_s.slice_type"), "slice": F.col("_s.slice")})
    wanted = {"median_abs_error", "median_ratio"}
    agg = Mx.metric_table(
        sliced, ["slice_type", "slice"],
        Mx.regression_aggs(with_percentiles=False) + Mx.underprediction_aggs(with_percentiles=False),
        [s for s in Mx.regression_percentiles() + Mx.underprediction_percentiles() if s[0] in wanted])
    slices = spark.createDataFrame(SEGMENT_SLICES, "slice_type string, slice string")
    out = slices.join(agg, ["slice_type", "slice"], "left")
    return out.select("slice_type", "slice", F.coalesce("n", F.lit(0)).alias("n"), "mae", "rmse",
                      "mape", "r2", "median_abs_error", "under_rate", "median_ratio",
                      F.coalesce("severe_count", F.lit(0)).alias("severe_count"))


def focus_cohort_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors and routing recall for overlapping price cohorts, from under 10M to 100M+."""
    df = _test_errors(spark, tables_dir).withColumn("cohort", F.explode(P.cohort_names(F.col("actual"))))
    ratio = F.when(F.col("actual") > 0, F.greatest(F.col("pred_vnd"), F.lit(0.0)) / F.col("actual"))
    agg = Mx.metric_table(df, ["cohort"], P.cohort_aggs(with_percentiles=False),
                          [("median_ratio", ratio, 0.5, 6)])
    names = spark.createDataFrame([(c[0],) for c in P.COHORTS], "cohort string")
    out = names.join(agg, "cohort", "left")
    return out.select("cohort", F.coalesce("n", F.lit(0)).alias("n"), "mae", "mape", "median_ratio",
                      F.coalesce("route_recall", F.lit(0.0)).alias("route_recall"),
                      F.coalesce("subroute_recall", F.lit(0.0)).alias("subroute_recall"),
                      F.coalesce("route_misses", F.lit(0)).alias("route_misses"))


def binary_router_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high-price and tail routes scored as two-class decisions."""
    df = _test_errors(spark, tables_dir).filter(F.col("actual") > 0)
    a = F.col("actual")
    rows = df.withColumn("_r", F.explode(F.array(
        F.struct(F.lit("high").alias("router"), (a >= HIGH_PRICE).cast("int").alias("truth"),
                 F.col("is_high_route").alias("decision")),
        F.when(a >= HIGH_PRICE, F.struct(F.lit("tail").alias("router"),
                                          (a >= TAIL_PRICE).cast("int").alias("truth"),
                                          (F.col("route") == P.TAIL_LIKE).cast("int").alias("decision"))))))
    rows = rows.filter(F.col("_r").isNotNull())
    agg = rows.groupBy(F.col("_r.router").alias("router")).agg(
        *Mx.binary_counts(F.col("_r.truth"), F.col("_r.decision")))
    names = spark.createDataFrame([("high",), ("tail",)], "router string")
    out = names.join(agg, "router", "left").fillna(0, ["tp", "fp", "fn", "tn"])
    return Mx.binary_rates(out).select("router", "tp", "fp", "fn", "tn", "precision", "recall",
                                       "f1", "accuracy")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct hotels and rows per routing segment for all, train and test."""
    df = _scores(spark, tables_dir).join(_listing_facts(spark, tables_dir), "listing_id")
    df = df.withColumns({"routing_segment": routing_segment(F.col("price_vnd")),
                         "_scope": F.explode(F.array(F.lit("all"), F.col("split")))})
    seg = F.col("routing_segment")
    agg = df.groupBy(F.col("_scope").alias("split")).agg(
        F.count("*").alias("rows"), F.count_distinct("hotel_id").alias("hotels"),
        F.count_if(seg == "<10M").alias("rows_lt_10m"),
        F.count_if(seg == "10M-30M").alias("rows_10m_30m"),
        F.count_if(seg == ">30M").alias("rows_ge_30m"))
    names = spark.createDataFrame([("all",), ("train",), ("test",)], "split string")
    return names.join(agg, "split", "left").fillna(0)


AUDIT_BUCKETS = ["ge_30m", "ge_50m", "ge_100m", "top_price", "top_error"]


def _test_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _scores(spark, tables_dir).filter(F.col("split") == "test").join(
        _listing_facts(spark, tables_dir), "listing_id")
    return df.filter(valid_price(F.col("price_vnd")))


BINARY_GRID = [(pc, rc, cal) for pc in (0.10, 0.15, 0.20, 0.25, 0.30) for rc in (2, 3, 4)
               for cal in (False, True)]


def sweep_binary_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A grid of high-price routing cut-offs, raw and calibrated, scored in one pass."""
    params = calibration_params(spark, tables_dir)
    grid = F.array(*[F.struct(F.lit(pc).alias("prob_cutoff"), F.lit(rc).alias("rule_cutoff"),
                              F.lit(cal).alias("calibrated")) for pc, rc, cal in BINARY_GRID])
    df = _with_params(_test_valid(spark, tables_dir), params).withColumn("_g", F.explode(grid))
    g = F.col("_g")
    high = P.is_high_route(F.col("p_high"), F.col("luxury_route_score"), g["prob_cutoff"], g["rule_cutoff"])
    raw = F.when(high == 1, F.col("pred_shared")).otherwise(F.col("pred_low"))
    _, cal = P.calibrate_two_level(raw, high, F.col("luxury_route_score"), g["rule_cutoff"])
    df = df.withColumns({"is_high_route": high, "pred_vnd": F.when(g["calibrated"], cal).otherwise(raw)})
    return _sweep_metrics(df, ["prob_cutoff", "rule_cutoff", "calibrated"], mid=False)


TAIL_TRIPLES = [(0.20, 0.15, 5), (0.25, 0.20, 5), (0.30, 0.20, 6), (0.35, 0.25, 6)]
TAIL_GRID = [(h, t, s, b, c) for h, t, s in TAIL_TRIPLES for b in (0.0, 0.35) for c in ("none", "gated")]


def sweep_tail_routing(spark: SparkSession, tables_dir: str, rule_cutoff: int = 4) -> DataFrame:
    """A grid of tail-routing cut-offs, blend weights and calibration modes in one pass."""
    params = calibration_params(spark, tables_dir)
    grid = F.array(*[F.struct(F.lit(h).alias("high_cutoff"), F.lit(t).alias("tail_cutoff"),
                              F.lit(s).alias("tail_score_cutoff"), F.lit(b).alias("blend"),
                              F.lit(c).alias("calibration")) for h, t, s, b, c in TAIL_GRID])
    df = _with_params(_test_valid(spark, tables_dir), params).withColumn("_g", F.explode(grid))
    g, c = F.col("_g"), F.col
    high = P.is_high_route(c("p_high"), c("luxury_route_score"), g["high_cutoff"], rule_cutoff)
    df = df.withColumn("is_high_route", high)
    df = df.withColumn("route", P.tail_route(c("is_high_route"), c("p_tail"), c("luxury_tail_score"),
                                             g["tail_cutoff"], g["tail_score_cutoff"]))
    _, raw = P.routed_prediction(c("route"), g["blend"])
    _, gated = P.calibrate_gated(raw, c("route"), c("p_tail"), c("luxury_tail_score"),
                                 g["tail_cutoff"], g["tail_score_cutoff"])
    df = df.withColumn("pred_vnd", F.when(g["calibration"] == "gated", gated).otherwise(raw))
    return _sweep_metrics(df, ["high_cutoff", "tail_cutoff", "tail_score_cutoff", "blend", "calibration"],
                          mid=True)


def _sweep_metrics(df: DataFrame, keys: list[str], mid: bool) -> DataFrame:
    a = F.col("price_vnd")
    p = F.greatest(F.col("pred_vnd"), F.lit(0.0))
    err = F.abs(p - a)
    high, tail = a >= HIGH_PRICE, a >= TAIL_PRICE
    n_high = F.greatest(F.count_if(high), F.lit(1))
    aggs = [F.count("*").alias("n"), F.round(F.avg(err), 2).alias("mae")]
    if mid:
        aggs.append(F.round(100 * F.avg(F.when(high & ~tail, err / a)), 4).alias("mid_mape"))
    else:
        aggs.append(F.round(100 * F.avg(F.when(a < HIGH_PRICE, err / a)), 4).alias("low_mape"))
    aggs.append(F.round(F.count_if(high & (F.col("is_high_route") == 1)) / n_high, 6).alias("route_recall"))
    if mid:
        aggs.append(F.round(F.count_if(tail & (F.col("route") == P.TAIL_LIKE))
                            / F.greatest(F.count_if(tail), F.lit(1)), 6).alias("subroute_recall"))
    else:
        aggs.append(F.count_if(high & (F.col("is_high_route") != 1)).alias("route_misses"))
    aggs.append(F.count_if(tail & (p / a < 0.5)).alias("tail_severe_count"))
    df = df.withColumns({k: F.col("_g")[k] for k in keys})
    out = Mx.metric_table(df, keys, aggs, [("tail_median_ratio", F.when(tail, p / a), 0.5, 6)])
    order = ["n", "mae", "mid_mape" if mid else "low_mape", "route_recall",
             "subroute_recall" if mid else "route_misses"]
    return out.select(*keys, *order, F.coalesce("tail_median_ratio", F.lit(0.0)).alias("tail_median_ratio"),
                      "tail_severe_count")
