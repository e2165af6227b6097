"""Routing, blending and calibration of stored price-expert predictions.

The inputs are scored listings: one row per listing with the experts'
VND predictions, router probabilities, the true price and the luxury rule
scores. Every step is a projection, so routing a billion rows costs one
pass, and grids of routing settings are evaluated by exploding a literal
grid (a fixed, small fan-out) and aggregating per cell.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.prices import HIGH_PRICE, TAIL_PRICE
from lodgelens.functions.text import flag
from lodgelens.operators import metrics as Mx

SEGMENT_ROUTES = ["<10M", "10M-30M", ">30M"]
LOW, MID_LIKE, TAIL_LIKE = "<10M", "10M-30M_like", ">30M_like"


@dataclass(frozen=True)
class RouteSettings:
    """Cut-offs of the high-price and tail routes and the tail blend weight."""

    high_cutoff: float = 0.25
    rule_cutoff: int = 4
    tail_cutoff: float = 0.20
    tail_score_cutoff: int = 5
    blend: float = 0.35


def route_three_way(p_segment: Column, tail_cutoff: float = 0.25, mid_cutoff: float = 0.35,
                    mode: str = "threshold") -> Column:
    if mode == "argmax":
        best = F.array_max(p_segment)
        return (F.when(p_segment[0] == best, F.lit(SEGMENT_ROUTES[0]))
                .when(p_segment[1] == best, F.lit(SEGMENT_ROUTES[1]))
                .otherwise(F.lit(SEGMENT_ROUTES[2])))
    if mode != "threshold":
        raise ValueError(f"unknown routing mode {mode!r}")
    return (F.when(p_segment[2] >= tail_cutoff, F.lit(">30M"))
            .when(p_segment[1] >= mid_cutoff, F.lit("10M-30M"))
            .otherwise(F.lit("<10M")))


def is_high_route(p_high: Column, route_score: Column, high_cutoff, rule_cutoff) -> Column:
    return flag((p_high >= high_cutoff) | (route_score >= rule_cutoff))


def rule_override(p_high: Column, route_score: Column, high_cutoff, rule_cutoff) -> Column:
    return flag((p_high < high_cutoff) & (route_score >= rule_cutoff))


def tail_route(high: Column, p_tail: Column, tail_score: Column, tail_cutoff,
               tail_score_cutoff) -> Column:
    return (F.when(high != 1, F.lit(LOW))
            .when((p_tail >= tail_cutoff) | (tail_score >= tail_score_cutoff), F.lit(TAIL_LIKE))
            .otherwise(F.lit(MID_LIKE)))


def blended_tail(blend) -> Column:
    """(1 - b) shared + b tail in VND, or shared alone without a tail expert or weight."""
    shared, tail = F.col("pred_shared"), F.col("pred_tail")
    b = blend if isinstance(blend, Column) else F.lit(float(blend))
    return F.when(tail.isNull() | (b == 0), shared).otherwise((1 - b) * shared + b * tail)


def routed_prediction(route: Column, blend) -> tuple[Column, Column]:
    """(expert, pred_vnd) of the route's expert."""
    b = blend if isinstance(blend, Column) else F.lit(float(blend))
    single = F.col("pred_tail").isNull() | (b == 0)
    expert = (F.when(route == LOW, F.lit("low")).when(route == MID_LIKE, F.lit("mid"))
              .when(single, F.lit("shared")).otherwise(F.lit("shared+tail")))
    pred = (F.when(route == LOW, F.col("pred_low")).when(route == MID_LIKE, F.col("pred_mid"))
            .otherwise(blended_tail(b)))
    return expert, pred


def with_routes(df: DataFrame, s: RouteSettings = RouteSettings()) -> DataFrame:
    """Add is_high_route, rule_override, route, expert and pred_vnd."""
    c = F.col
    out = df.withColumns({
        "is_high_route": is_high_route(c("p_high"), c("luxury_route_score"), s.high_cutoff,
                                       s.rule_cutoff),
        "rule_override": rule_override(c("p_high"), c("luxury_route_score"), s.high_cutoff,
                                       s.rule_cutoff),
    })
    out = out.withColumn("route", tail_route(c("is_high_route"), c("p_tail"),
                                             c("luxury_tail_score"), s.tail_cutoff,
                                             s.tail_score_cutoff))
    expert, pred = routed_prediction(c("route"), s.blend)
    return out.withColumns({"expert": expert, "pred_vnd": pred})


def by_truth_prediction(segment: Column, blend: float = 0.35) -> Column:
    return (F.when(segment == "<10M", F.col("pred_low"))
            .when(segment == "10M-30M", F.col("pred_mid"))
            .when(segment == ">30M", blended_tail(blend)))


def fit_calibration(train: DataFrame, price: str = "price_vnd", pred: str = "pred_vnd",
                    max_multiplier: float = 2.5) -> DataFrame:
    """One row of multipliers and floors fitted on training rows.

    The medians and floors are exact percentiles of possibly billions of
    expensive rows, so they come from :func:`metrics.exact_percentiles`.
    """
    p, y = F.col(price), F.col(pred)
    ratio = p / F.greatest(y, F.lit(1.0))
    high, tail = p >= HIGH_PRICE, p >= TAIL_PRICE
    mid = high & (p < TAIL_PRICE)
    found = Mx.metric_table(train, [], [F.count("*").alias("_rows")], [
        ("_high_ratio", F.when(high, ratio), 0.5, None), ("_tail_ratio", F.when(tail, ratio), 0.5, None),
        ("mid_q10", F.when(mid, p), 0.1, 2), ("tail_q10", F.when(tail, p), 0.1, 2),
        ("tail_q25", F.when(tail, p), 0.25, 2), ("tail_q40", F.when(tail, p), 0.4, 2)])

    def multiplier(col: str) -> Column:
        m = F.least(F.greatest(F.col(col), F.lit(1.0)), F.lit(max_multiplier))
        return F.round(F.coalesce(m, F.lit(1.0)), 6)

    return found.select(multiplier("_high_ratio").alias("high_multiplier"),
                        multiplier("_tail_ratio").alias("tail_multiplier"),
                        "mid_q10", "tail_q10", "tail_q25", "tail_q40")


def calibrate_two_level(pred: Column, high: Column, route_score: Column, rule_cutoff) -> tuple[Column, Column]:
    """Needs the fit_calibration columns; returns (group, calibrated)."""
    c = F.col
    first = F.greatest(pred * c("high_multiplier"), c("mid_q10"))
    second = F.greatest(first * c("tail_multiplier"), c("tail_q25"))
    is_high = high == 1
    lux = route_score >= rule_cutoff
    group = F.when(~is_high, F.lit("none")).when(lux, F.lit("high+tail")).otherwise(F.lit("high"))
    value = F.when(~is_high, pred).when(lux, second).otherwise(first)
    return group, value


def calibrate_gated(pred: Column, route: Column, p_tail: Column, tail_score: Column,
                    tail_cutoff, tail_score_cutoff) -> tuple[Column, Column]:
    c = F.col
    gate = route.isin(MID_LIKE, TAIL_LIKE) & (p_tail >= tail_cutoff) & (tail_score >= tail_score_cutoff)
    value = F.greatest(pred * c("tail_multiplier"), c("tail_q25"))
    return (F.when(gate, F.lit("tail_gated")).otherwise(F.lit("none")),
            F.when(gate, value).otherwise(pred))


def calibrate_tail(pred: Column, route: Column) -> Column:
    c = F.col
    return F.when(route == TAIL_LIKE, F.greatest(pred * c("tail_multiplier"), c("tail_q25"))) \
        .otherwise(pred)


def error_rows(df: DataFrame, actual: str = "price_vnd", pred: str = "pred_vnd") -> DataFrame:
    """Absolute, percent and signed errors, ratio and flags per row with a known actual."""
    a, p = F.col(actual), F.col(pred)
    ok = df.filter(a.isNotNull() & ~F.isnan(a))
    ratio = F.try_divide(p, a)
    return ok.withColumns({
        "actual": a,
        "abs_error": F.abs(p - a),
        "pct_error": F.try_divide(100 * F.abs(p - a), a),
        "signed_error": p - a,
        "ratio": ratio,
        "is_under": p < a,
        "is_severe": ratio < 0.5,
    })


# Cohorts and grids -------------------------------------------------------------------------

COHORTS = [("<10M", None, HIGH_PRICE), ("10M-30M", HIGH_PRICE, TAIL_PRICE), (">=10M", HIGH_PRICE, None),
           (">=30M", TAIL_PRICE, None), (">=50M", 50_000_000, None), (">=100M", 100_000_000, None)]


def cohort_names(actual: Column) -> Column:
    """The overlapping price cohorts a row belongs to."""
    items = []
    for name, lo, hi in COHORTS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (actual >= lo)
        if hi is not None:
            cond = cond & (actual < hi)
        items.append(F.when(cond, F.lit(name)))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def cohort_aggs(exact: bool = True, with_percentiles: bool = True) -> list[Column]:
    a = F.col("actual")
    p = F.greatest(F.col("pred_vnd"), F.lit(0.0))
    n = F.count("*")
    den = F.greatest(n, F.lit(1))
    return [
        n.alias("n"),
        F.round(F.avg(F.abs(p - a)), 2).alias("mae"),
        F.round(100 * F.avg(F.when(a > 0, F.abs(p - a) / a)), 4).alias("mape"),
        *([F.round(Mx.pct(F.when(a > 0, p / a), 0.5, exact), 6).alias("median_ratio")]
          if with_percentiles else []),
        F.round(F.count_if(F.col("is_high_route") == 1) / den, 6).alias("route_recall"),
        F.round(F.count_if(F.col("route") == TAIL_LIKE) / den, 6).alias("subroute_recall"),
        F.count_if(F.col("is_high_route") != 1).alias("route_misses"),
    ]
