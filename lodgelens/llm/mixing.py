"""Mixing of corpus sources to target weights by iterative proportional fitting.

Documents fall into cells by source, language and topic. The token weight of
the cells is raked: scaled to the target share of every source, then of every
language, then of every topic, again and again until all three hold together.
A cell never gets more tokens than it has. A document is then sampled with the
probability raked tokens / available tokens of its cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.session import checkpoint_root

MARGINS = ("source", "lang", "topic")
SWEEPS_PER_CHECKPOINT = 4


def text_form(text: Column) -> Column:
    """A coarse topic for corpora without topic labels: what kind of writing a text is.

    ``table`` (fields between bars), ``code`` (braces or assignments ending in
    semicolons), ``notices`` (lines with contact or licence words), ``short``
    (under 500 characters) and ``prose``.
    """
    return (F.when(F.coalesce(F.length(text), F.lit(0)) < 500, "short")
            .when(text.contains(" | "), "table")
            .when(text.rlike(r"[{;]\s*\n"), "code")
            .when(text.rlike(r"(?i)\blicen[sc]ed?\b|copyright|@\w+\."), "notices")
            .otherwise("prose"))


def smoothed_targets(cells: DataFrame, margin: str, exponent: float) -> DataFrame:
    """(margin, share): shares in proportion to tokens ** exponent; under 1 it lifts the small ones."""
    sizes = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1.0
    return sizes.select(margin, (F.col("size") / total).alias("share"))


def rake(cells: DataFrame, budget: float, sweeps: int = 12) -> DataFrame:
    """``cells`` with ``weight``: tokens that meet the target shares of all margins within the budget.

    ``cells`` has one row per combination of the margins with ``tokens`` and
    the targets ``source_share``, ``lang_share`` and ``topic_share``. Each step
    scales a margin's cells to its target and cuts them at what they have.
    """
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for sweep in range(1, sweeps + 1):
        for margin in MARGINS:
            own = F.sum("weight").over(Window.partitionBy(margin))
            target = F.col(f"{margin}_share") * F.lit(float(budget))
            # A margin that is left without weight, because its target or that of all its cells is 0, stays so.
            cells = cells.withColumn("weight", F.when(own > 0, F.least(
                F.col("tokens").cast("double"), F.col("weight") * target / own)).otherwise(0.0))
        if sweep % SWEEPS_PER_CHECKPOINT == 0:
            cells = cells.checkpoint()
    return cells


def sampling_rates(docs: DataFrame, keep_share: float = 0.6, exponents: tuple[float, float, float] = (0.8, 0.8, 1.0),
                   targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """(doc_id, source, lang, topic, tokens, probability, sampled) of every row of ``docs``.

    ``docs`` has doc_id, text, source and lang; a missing source or language is a
    category of its own, named ``unknown``. ``targets`` may give a table (margin,
    share) per margin; a margin without one aims at its tokens to the power of its
    exponent. The sample holds about ``keep_share`` of all tokens, counted as
    words. Whether a row is sampled depends on a hash of its doc_id and text
    only, so repeated rows are sampled or left together, and a second run gives
    the same sample. Rows without words have probability 1.
    """
    checkpoint_root(docs.sparkSession)
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id", name("source"), name("lang"), text_form(text).alias("topic"),
        F.regexp_count(text, F.lit(r"\S+")).cast("bigint").alias("tokens"),
        (F.pmod(F.xxhash64("doc_id", text), F.lit(1 << 32)) / float(1 << 32)).alias("draw"))
    cells = rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").checkpoint()
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    for margin, exponent in zip(MARGINS, exponents):
        share = (targets or {}).get(margin)
        share = smoothed_targets(cells, margin, exponent) if share is None else share
        cells = (cells.join(share.withColumnRenamed("share", f"{margin}_share"), margin, "left")
                 .fillna(0.0, [f"{margin}_share"]))
    rates = rake(cells.checkpoint(), keep_share * total).select(
        *MARGINS, (F.col("weight") / F.col("tokens")).alias("probability"))
    return (rows.join(rates, [*MARGINS], "left").withColumn("probability", F.coalesce("probability", F.lit(1.0)))
            .select("doc_id", *MARGINS, "tokens", "probability", (F.col("draw") < F.col("probability")).alias("sampled")))
