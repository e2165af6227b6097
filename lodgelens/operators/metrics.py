"""Regression and classification metrics as grouped aggregations.

Every metric takes the grouping columns as a parameter, so one
implementation serves overall, per-segment, per-cohort, per-experiment and
per-grid-cell results in a single aggregation pass.

Percentiles are exact with linear interpolation (``percentile``), which
keeps a count per distinct value of a group. ``exact=False`` switches to
``percentile_approx`` sketches whose memory is bounded per group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pct(col: Column, q: float, exact: bool = True) -> Column:
    return F.percentile(col, q) if exact else F.percentile_approx(col, q, 100_000).cast("double")


def safe_rate(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def regression_aggs(actual: str = "actual", pred: str = "pred_vnd", exact: bool = True,
                    with_percentiles: bool = True) -> list[Column]:
    """n, mae, rmse, mape, rmsle, r2 and error percentiles with predictions floored at 0.

    With ``with_percentiles=False`` the two error percentiles are left out, to be
    computed by :func:`metric_table` from :func:`regression_percentiles`.
    """
    a = F.col(actual)
    p = F.greatest(F.col(pred), F.lit(0.0))
    err = F.abs(p - a)
    n = F.count(a)
    mse = F.avg((p - a) * (p - a))
    var = F.var_pop(a)
    r2 = F.when((n >= 2) & (var != 0), 1 - mse / var)
    return [
        n.alias("n"),
        F.round(F.avg(err), 2).alias("mae"),
        F.round(F.sqrt(mse), 2).alias("rmse"),
        F.round(100 * F.avg(F.when(a > 0, err / a)), 4).alias("mape"),
        F.round(F.sqrt(F.avg(F.pow(F.log1p(p) - F.log1p(a), 2))), 6).alias("rmsle"),
        F.round(r2, 6).alias("r2"),
    ] + ([
        F.round(pct(err, 0.5, exact), 2).alias("median_abs_error"),
        F.round(pct(err, 0.9, exact), 2).alias("p90_abs_error"),
    ] if with_percentiles else [])


def regression_percentiles(actual: str = "actual", pred: str = "pred_vnd") -> list[tuple]:
    """(alias, value, q, digits) of the absolute-error percentiles of :func:`regression_aggs`."""
    err = F.abs(F.greatest(F.col(pred), F.lit(0.0)) - F.col(actual))
    return [("median_abs_error", err, 0.5, 2), ("p90_abs_error", err, 0.9, 2)]


def underprediction_percentiles(actual: str = "actual", pred: str = "pred_vnd") -> list[tuple]:
    """(alias, value, q, digits) of the ratio and shortfall percentiles of :func:`underprediction_aggs`."""
    a = F.col(actual)
    p = F.greatest(F.col(pred), F.lit(0.0))
    pos = a > 0
    ratio = F.when(pos, p / a)
    return [("median_ratio", ratio, 0.5, 6), ("p10_ratio", ratio, 0.1, 6),
            ("p90_shortfall", F.when(pos, F.greatest(a - p, F.lit(0.0))), 0.9, 2)]


def metric_table(df: DataFrame, keys: list[str], aggs: list[Column], percentiles: list[tuple]) -> DataFrame:
    """``aggs`` per group of ``keys`` with the exact ``percentiles`` joined on.

    ``percentiles`` holds (alias, value, q, digits); digits None keeps the
    value unrounded.
    The percentiles come from :func:`exact_percentiles`, so no group is ever
    held in one aggregation buffer; a group without values gets null.
    """
    plain = df.groupBy(*keys).agg(*aggs)
    if not percentiles:
        return plain
    found = exact_percentiles(df, keys, [(name, value, q) for name, value, q, _ in percentiles])
    found = found.select(*keys, *[(F.col(name) if d is None else F.round(name, d)).alias(name)
                                  for name, _, _, d in percentiles])
    if keys:
        return plain.join(found, keys, "left")
    return plain.join(found, on=F.lit(True), how="left")


def underprediction_aggs(actual: str = "actual", pred: str = "pred_vnd",
                         exact: bool = True, with_percentiles: bool = True) -> list[Column]:
    """Under-rate, signed error, ratio percentiles, shortfall and severe count (actual > 0)."""
    a = F.col(actual)
    pos = a > 0
    p = F.greatest(F.col(pred), F.lit(0.0))
    ratio = F.when(pos, p / a)
    return [
        F.count_if(pos).alias("n_under_rows"),
        F.round(F.avg(F.when(pos, (p < a).cast("double"))), 6).alias("under_rate"),
        F.round(F.avg(F.when(pos, p - a)), 2).alias("mean_signed_error"),
        F.count_if(pos & (ratio < 0.5)).alias("severe_count"),
    ] + ([
        F.round(pct(ratio, 0.5, exact), 6).alias("median_ratio"),
        F.round(pct(ratio, 0.1, exact), 6).alias("p10_ratio"),
        F.round(pct(F.when(pos, F.greatest(a - p, F.lit(0.0))), 0.9, exact), 2).alias("p90_shortfall"),
    ] if with_percentiles else [])


def binary_counts(truth: Column, decision: Column) -> list[Column]:
    t, d = truth == 1, decision == 1
    return [F.count_if(t & d).alias("tp"), F.count_if(~t & d).alias("fp"),
            F.count_if(t & ~d).alias("fn"), F.count_if(~t & ~d).alias("tn")]


def binary_rates(df: DataFrame) -> DataFrame:
    c = F.col
    precision = safe_rate(c("tp"), c("tp") + c("fp"))
    recall = safe_rate(c("tp"), c("tp") + c("fn"))
    return df.withColumns({
        "precision": F.round(precision, 6),
        "recall": F.round(recall, 6),
        "f1": F.round(safe_rate(2 * precision * recall, precision + recall), 6),
        "accuracy": F.round(safe_rate(c("tp") + c("tn"), c("tp") + c("fp") + c("fn") + c("tn")), 6),
    })


# Exact percentiles with bounded memory -------------------------------------------------

SKETCH_ACCURACY = 100_000
# Of the sketches that only propose a bracket. A sketch keeps about as many values as its accuracy, for every
# task and percentile, and all sketches of a group meet in one task.
BRACKET_ACCURACY = 1_000
# Bracket half-width in sketch rank errors (1 / accuracy each).
_MARGIN_ERRORS = 5.0


def exact_percentiles(df: DataFrame, keys: list[str], specs: list[tuple[str, Column, float]],
                      accuracy: int = BRACKET_ACCURACY) -> DataFrame:
    """Exact, linearly interpolated percentiles per group without holding a group in one task.

    ``specs`` holds (alias, value, q). ``F.percentile`` keeps every distinct
    value of a group in one aggregation buffer, which does not fit for a
    billion-row group of continuous errors. Here a quantile sketch per group
    proposes a narrow bracket around q (n - 1), and the values below it and
    up to its end are counted. Those counts tell for certain which of the
    three ranges hold the wanted ranks, so a bracket that misses costs time
    but not the answer. The values of these ranges are counted per distinct
    value, and only the distinct values are sorted, however many ties there
    are. All specs share one pass: their values are stacked under a spec index
    that joins the grouping key. The result has one row per group with at
    least one non-null value in some spec.
    """
    k = keys or ["_all"]
    g = k + ["_s"]
    stacked = F.explode(F.array(*[F.struct(F.lit(i).alias("_s"), value.cast("double").alias("_v"))
                                  for i, (_, value, _) in enumerate(specs)]))
    lead = [F.col(c) for c in keys] if keys else [F.lit(0).alias("_all")]
    base = df.select(*lead, stacked.alias("_x")).select(*k, "_x._s", "_x._v").filter(F.col("_v").isNotNull())
    margin = _MARGIN_ERRORS / accuracy
    fractions = [f for _, _, q in specs for f in (max(q - margin, 0.0), min(q + margin, 1.0))]
    q = F.element_at(F.array(*[F.lit(float(q)) for _, _, q in specs]), F.col("_s") + 1)
    pos = q * (F.col("_n") - 1)
    v, lo, hi, first, last, below, upto, end = map(F.col, ("_v", "_lo", "_hi", "_r0", "_r1", "_below", "_upto", "_end"))
    brackets = base.groupBy(*g).agg(F.count("*").alias("_n"), F.percentile_approx("_v", fractions, accuracy).alias("_a")).select(
        *g, F.element_at("_a", 2 * F.col("_s") + 1).alias("_lo"), F.element_at("_a", 2 * F.col("_s") + 2).alias("_hi"),
        F.floor(pos).alias("_r0"), F.ceil(pos).alias("_r1"), pos.alias("_pos"))
    # One row per group and spec: a broadcast when there are few groups, a shuffle join otherwise. Without
    # keys it is one row per spec, and shuffling would send all values of a spec to one task.
    per_group = (lambda rows: rows) if keys else F.broadcast
    ranges = base.join(per_group(brackets), g).groupBy(*brackets.columns).agg(F.count_if(v < lo).alias("_below"), F.count_if(v <= hi).alias("_upto"))
    wanted = F.when(v < lo, first < below).when(v <= hi, (first < upto) & (last >= below)).otherwise(last >= upto)
    values = base.join(per_group(ranges), g).filter(wanted).groupBy(*g, "_v").agg(F.count("*").alias("_c"))
    before = F.when(first < below, 0).when(first < upto, below).otherwise(upto)
    running = F.sum("_c").over(Window.partitionBy(*g).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = values.join(per_group(ranges), g).withColumn("_end", before + running)
    at = lambda rank: F.max(F.when((end - F.col("_c") <= rank) & (rank < end), v))
    picked = ranked.groupBy(*g, "_pos", "_r0", "_r1").agg(at(first).alias("_v0"), at(last).alias("_v1"))
    # The same interpolation formula as Spark's exact percentile, to the last bit.
    value = F.when(first == last, F.col("_v0")).otherwise(
        (last - F.col("_pos")) * F.col("_v0") + (F.col("_pos") - first) * F.col("_v1"))
    out = picked.groupBy(*k).agg(*[F.max(F.when(F.col("_s") == i, value)).alias(alias)
                                   for i, (alias, _, _) in enumerate(specs)])
    return out if keys else out.drop("_all")


def overall_percentiles(df: DataFrame, specs: list[tuple[str, Column, float]], accuracy: int = BRACKET_ACCURACY) -> dict[str, float | None]:
    """The exact percentiles of all rows by alias, None where there are no values.

    The search is that of :func:`exact_percentiles`. As there is one bracket per
    spec, all brackets and counts fit in one row each, and only values of the
    ranges that hold a wanted rank are stacked: none where such a range is a
    single value, as in flags and small counts.
    """
    margin = _MARGIN_ERRORS / accuracy
    values = [value.cast("double") for _, value, _ in specs]
    sketched = df.agg(*[F.struct(F.count(v), F.percentile_approx(v, [max(q - margin, 0.0), min(q + margin, 1.0)], accuracy))
                        for v, (_, _, q) in zip(values, specs)]).first()
    brackets = {i: (n, *ends) for i, (n, ends) in enumerate(sketched) if n}
    result = dict.fromkeys(alias for alias, _, _ in specs)
    if not brackets:
        return result
    counts = df.agg(*[F.struct(F.count_if(values[i] < lo), F.count_if(values[i] <= hi)) for i, (_, lo, hi) in brackets.items()]).first()
    found, wanted, ranks = {}, [], {}
    for (i, (n, lo, hi)), (below, upto) in zip(brackets.items(), counts):
        position = specs[i][2] * (n - 1)
        first, last = math.floor(position), math.ceil(position)
        ranks[i] = position, first, last
        if lo == hi and below <= first and last < upto:
            found[i] = lo, lo
            continue
        v, before = values[i], 0 if first < below else below if first < upto else upto
        inside = F.when(v < lo, F.lit(first < below)).when(v <= hi, F.lit(first < upto and last >= below)).otherwise(F.lit(last >= upto))
        wanted.append(F.when(v.isNotNull() & inside, F.struct(
            F.lit(i).alias("_s"), v.alias("_v"), *[F.lit(x).cast("bigint").alias(c) for c, x in (("_before", before), ("_r0", first), ("_r1", last))])))
    if wanted:
        keys = ["_s", "_before", "_r0", "_r1"]
        counted = df.select(F.explode(F.array(*wanted)).alias("_x")).where("_x IS NOT NULL").select("_x.*").groupBy(*keys, "_v").agg(F.count("*").alias("_c"))
        end = F.col("_before") + F.sum("_c").over(Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
        at = lambda rank: F.max(F.when((F.col("_end") - F.col("_c") <= F.col(rank)) & (F.col(rank) < F.col("_end")), F.col("_v")))
        picked = counted.withColumn("_end", end).groupBy("_s").agg(at("_r0").alias("_v0"), at("_r1").alias("_v1"))
        found |= {r["_s"]: (r["_v0"], r["_v1"]) for r in picked.collect()}
    for i, (low, high) in found.items():
        position, first, last = ranks[i]
        result[specs[i][0]] = low if first == last else (last - position) * low + (position - first) * high
    return result
