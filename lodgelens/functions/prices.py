"""Price bands, segments and the log-scale target."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgelens.functions.text import flag

M = 1_000_000

# Ordered price bands: lower bound (inclusive) and label, ids 0 to 4.
PRICE_CLASS_CUTS = [500_000, 1_000_000, 2_000_000, 5_000_000]
PRICE_CLASS_LABELS = ["budget", "economy", "mid_range", "upscale", "premium_luxury"]
# Distance to a cut below which a price counts as near it, by band id 0 to 4.
NEAR_BOUNDARY_VND = [75_000, 75_000, 150_000, 450_000, 1_000_000]
# Band bounds used when a request budget lacks one side (None is open-ended).
PRICE_CLASS_BOUNDS = [(None, 500_000), (500_000, 1_000_000), (1_000_000, 2_000_000),
                      (2_000_000, 5_000_000), (5_000_000, None)]

# Reporting segments: lower bound (inclusive) and label.
PRICE_SEGMENTS = [(0, "<1M"), (1 * M, "1M-3M"), (3 * M, "3M-10M"), (10 * M, "10M-30M"),
                  (30 * M, ">30M")]
# Routing segments in their fixed order.
ROUTING_SEGMENTS = ["<10M", "10M-30M", ">30M"]
HIGH_PRICE = 10 * M
TAIL_PRICE = 30 * M
MAX_PRICE_LOG = math.log1p(1e9)


def valid_price(price: Column) -> Column:
    """Present, not NaN and above 0."""
    return price.isNotNull() & ~F.isnan(price) & (price > 0)


def price_class_id(price: Column) -> Column:
    """Band id 0-4 by the inclusive lower cuts; null for a missing price."""
    expr = F.when(price.isNull() | F.isnan(price), F.lit(None)).when(price < PRICE_CLASS_CUTS[0], F.lit(0))
    for i, cut in enumerate(PRICE_CLASS_CUTS[1:], start=1):
        expr = expr.when(price < cut, F.lit(i))
    return expr.otherwise(F.lit(4)).cast("int")


def price_class_label(class_id: Column) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in PRICE_CLASS_LABELS]), class_id + 1)


def stage_class(class_id: Column) -> Column:
    """Low {0, 1} is 0, middle {2} is 1, high {3, 4} is 2."""
    return F.when(class_id <= 1, F.lit(0)).when(class_id == 2, F.lit(1)).otherwise(F.lit(2))


def price_segment(price: Column) -> Column:
    bad = price.isNull() | F.isnan(price) | (price < 0)
    expr = F.when(bad, F.lit("Unknown"))
    for lower, label in reversed(PRICE_SEGMENTS):
        expr = expr.when(price >= lower, F.lit(label))
    return expr


def routing_segment(price: Column) -> Column:
    return (F.when(price.isNull() | F.isnan(price), F.lit("Unknown"))
            .when(price >= TAIL_PRICE, F.lit(">30M"))
            .when(price >= HIGH_PRICE, F.lit("10M-30M"))
            .otherwise(F.lit("<10M")))


def is_high(price: Column) -> Column:
    return flag(~F.isnan(price) & (price >= HIGH_PRICE))


def is_tail(price: Column) -> Column:
    return flag(~F.isnan(price) & (price >= TAIL_PRICE))


def nearest_boundary(price: Column) -> Column:
    """The band cut closest to the price; a tie takes the lower cut."""
    dists = [F.abs(price - F.lit(float(c))) for c in PRICE_CLASS_CUTS]
    best = F.least(*dists)
    expr = None
    for d, cut in zip(dists, PRICE_CLASS_CUTS):
        expr = (F.when(d == best, F.lit(float(cut))) if expr is None
                else expr.when(d == best, F.lit(float(cut))))
    return expr


def is_near_boundary(distance: Column, class_id: Column) -> Column:
    limit = F.element_at(F.array(*[F.lit(float(x)) for x in NEAR_BOUNDARY_VND]), class_id + 1)
    return flag(distance <= limit)


def log_price(price: Column) -> Column:
    return F.log1p(price)


def price_from_log(pred: Column) -> Column:
    """Map a log-scale output back to VND: NaN and -inf give 0, clamp, then expm1."""
    safe = F.when(F.isnan(pred) | (pred == float("-inf")), F.lit(0.0)).otherwise(pred)
    return F.expm1(F.least(F.greatest(safe, F.lit(0.0)), F.lit(MAX_PRICE_LOG)))
