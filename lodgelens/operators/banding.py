"""Decoding and evaluation of five-band price classifiers.

Probabilities are array columns, so decoding is element arithmetic inside
one projection; metrics come from a (experiment, actual, predicted) count
table that is tiny (at most 25 cells per experiment) whatever the input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.operators.metrics import safe_rate

BANDS = [0, 1, 2, 3, 4]


def monotone(cum: Column) -> Column:
    """Suffix maxima of P(band >= k), clipped to [0, 1]: earlier values are raised."""
    m = [F.least(F.greatest(F.greatest(*[cum[j] for j in range(k, 4)]) if k < 3 else cum[3], F.lit(0.0)),
                 F.lit(1.0)) for k in range(4)]
    return F.array(*m)


def ordinal_class_proba(m: Column) -> Column:
    return F.array(1 - m[0], m[0] - m[1], m[1] - m[2], m[2] - m[3], m[3])


def ordinal_decode(m: Column, cutoffs=(0.5, 0.5, 0.5, 0.5)) -> Column:
    return sum((F.when(m[k] >= F.lit(float(t)), 1).otherwise(0) for k, t in enumerate(cutoffs)),
               F.lit(0)).cast("int")


def hierarchy_proba(stage: Column, low: Column, high: Column) -> Column:
    raw = F.array(stage[0] * low[0], stage[0] * low[1], stage[1], stage[2] * high[0], stage[2] * high[1])
    total = F.aggregate(raw, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(total == 0, F.array(*[F.lit(0.2)] * 5)).otherwise(F.transform(raw, lambda x: x / total))


def hierarchy_label(stage: Column, low: Column, high: Column) -> Column:
    s0, s1, s2 = stage[0], stage[1], stage[2]
    win0 = (s0 >= s1) & (s0 >= s2)
    win1 = ~win0 & (s1 >= s2)
    return (F.when(win0, F.when(low[0] >= low[1], 0).otherwise(1))
            .when(win1, F.lit(2))
            .otherwise(F.when(high[0] >= high[1], 3).otherwise(4))).cast("int")


def argmax_label(proba: Column) -> Column:
    """Index of the largest probability, ties to the lowest band."""
    best = F.array_max(proba)
    return (F.array_position(proba, best) - 1).cast("int")


def decode(scores: DataFrame, ordinal_cutoffs=(0.5, 0.5, 0.5, 0.5)) -> DataFrame:
    """Add five band probabilities (``proba``) and a label (``pred_class``) for every family."""
    fam = F.col("model_family")
    m = monotone(F.col("cumulative_proba"))
    proba = (F.when(fam == "direct", F.col("class_proba"))
             .when(fam == "ordinal", ordinal_class_proba(m))
             .when(fam == "hierarchical", hierarchy_proba(F.col("stage_proba"), F.col("low_proba"),
                                                          F.col("high_proba"))))
    label = (F.when(fam == "direct", argmax_label(F.col("class_proba")))
             .when(fam == "ordinal", ordinal_decode(m, ordinal_cutoffs))
             .when(fam == "hierarchical", hierarchy_label(F.col("stage_proba"), F.col("low_proba"),
                                                          F.col("high_proba"))))
    return scores.withColumns({"proba": proba, "pred_class": label})


def confidence(proba: Column) -> tuple[Column, Column]:
    """(top probability, gap to the second) from the values sorted descending."""
    s = F.sort_array(proba, asc=False)
    return s[0], s[0] - s[1]


def confusion(rows: DataFrame, group: str = "experiment_name") -> DataFrame:
    """Dense (group, actual, predicted) counts with all 25 cells per group."""
    counts = rows.groupBy(group, "actual_class", "pred_class").agg(F.count("*").alias("rows"))
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("actual_class"), F.lit(p).alias("pred_class"))
                                for a in BANDS for p in BANDS]))
    grid = rows.select(group).distinct().select(group, cells.alias("_c")) \
        .select(group, "_c.actual_class", "_c.pred_class")
    return grid.join(counts, [group, "actual_class", "pred_class"], "left").fillna(0, ["rows"])


def per_band(cm: DataFrame, group: str = "experiment_name") -> DataFrame:
    """Per band: tp, support and predicted counts from a dense confusion table."""
    a, p, n = F.col("actual_class"), F.col("pred_class"), F.col("rows")
    exploded = cm.withColumn("band", F.explode(F.array_distinct(F.array(a, p))))
    b = F.col("band")
    return exploded.groupBy(group, "band").agg(
        F.sum(F.when((a == b) & (p == b), n).otherwise(0)).alias("tp"),
        F.sum(F.when(a == b, n).otherwise(0)).alias("support"),
        F.sum(F.when(p == b, n).otherwise(0)).alias("predicted"))


def band_scores(pb: DataFrame) -> DataFrame:
    c = F.col
    precision = safe_rate(c("tp"), c("predicted"))
    recall = safe_rate(c("tp"), c("support"))
    return pb.withColumns({"precision": precision, "recall": recall,
                           "f1": safe_rate(2 * precision * recall, precision + recall)})


def classification_report(rows: DataFrame, group: str = "experiment_name") -> DataFrame:
    """Per band precision, recall, f1, support and the group-level averages."""
    scores = band_scores(per_band(confusion(rows, group), group))
    w = Window.partitionBy(group)
    c = F.col
    present = c("support") > 0
    seen = present | (c("predicted") > 0)
    out = scores.withColumns({
        "accuracy": F.sum("tp").over(w) / F.sum("support").over(w),
        "balanced_accuracy": F.avg(F.when(present, c("recall"))).over(w),
        "macro_f1": F.avg(F.when(seen, c("f1"))).over(w),
        "weighted_f1": F.sum(c("f1") * c("support")).over(w) / F.sum("support").over(w),
    })
    rates = ["precision", "recall", "f1", "accuracy", "balanced_accuracy", "macro_f1", "weighted_f1"]
    return out.withColumns({r: F.round(c(r), 6) for r in rates})


def distance_aggs() -> list[Column]:
    d = F.col("class_distance")
    return [F.count("*").alias("n"), F.round(F.avg(d), 6).alias("mean_distance"),
            F.round(F.percentile(d, 0.5), 6).alias("median_distance"),
            F.round(F.avg((d <= 1).cast("double")), 6).alias("adjacent_rate"),
            F.round(F.avg((d >= 2).cast("double")), 6).alias("severe_rate")]


def business_aggs() -> list[Column]:
    a, p = F.col("actual_class"), F.col("pred_class")
    return [
        F.round(safe_rate(F.count_if((a == 4) & (p == 4)), F.count_if(a == 4)), 6).alias("premium_recall"),
        F.round(safe_rate(F.count_if((a == 4) & (p == 4)), F.count_if(p == 4)), 6).alias("premium_precision"),
        F.round(safe_rate(F.count_if((a == 0) & (p == 0)), F.count_if(a == 0)), 6).alias("budget_recall"),
        F.count_if((a == 4) & (p <= 1)).alias("high_to_low"),
        F.count_if((a <= 1) & (p == 4)).alias("low_to_high"),
    ]


NEIGHBOUR_PAIRS = [(0, 1), (1, 0), (1, 2), (2, 1), (2, 3), (3, 2), (3, 4), (4, 3)]


def boundary_aggs() -> list[Column]:
    a, p = F.col("actual_class"), F.col("pred_class")
    tp, pred_n, act_n = F.count_if((a == 2) & (p == 2)), F.count_if(p == 2), F.count_if(a == 2)
    prec, rec = safe_rate(tp, pred_n), safe_rate(tp, act_n)
    wrong = a != p
    near = F.col("is_near_boundary") == 1
    far = F.col("is_near_boundary") == 0
    return [
        F.round(prec, 6).alias("mid_precision"), F.round(rec, 6).alias("mid_recall"),
        F.round(safe_rate(2 * prec * rec, prec + rec), 6).alias("mid_f1"),
        *[F.count_if((a == x) & (p == y)).alias(f"err_{x}_{y}") for x, y in NEIGHBOUR_PAIRS],
        F.count_if(wrong & (F.abs(a - p) == 1)).alias("adjacent_errors"),
        F.count_if(F.abs(a - p) >= 2).alias("non_adjacent_errors"),
        F.round(F.count_if(near & wrong) / F.when(F.count_if(near) > 0, F.count_if(near)), 6)
        .alias("near_error_rate"),
        F.round(F.count_if(far & wrong) / F.when(F.count_if(far) > 0, F.count_if(far)), 6)
        .alias("far_error_rate"),
    ]
