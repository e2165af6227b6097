"""Bounded-memory exact percentiles agree with Spark's exact percentile aggregate."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lodgelens.operators.metrics import exact_percentiles, overall_percentiles


@pytest.mark.parametrize("accuracy", [100, 100_000])
def test_exact_percentiles_match_percentile(spark, accuracy):
    rng = random.Random(7)
    rows = []
    for group, n in [("one", 1), ("two", 2), ("seven", 7), ("thousand", 1000), ("many", 20000)]:
        for i in range(n):
            # Half the values are rounded so that ties occur.
            v = rng.random() if i % 2 else round(rng.random(), 1)
            rows.append((group, v))
    rows += [("seven", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    specs = [("p10", F.col("v"), 0.1), ("p50", F.col("v"), 0.5), ("p90", F.col("v"), 0.9),
             ("p100", F.col("v"), 1.0), ("p0", F.col("v"), 0.0)]
    got = {r.g: tuple(r)[1:] for r in exact_percentiles(df, ["g"], specs, accuracy).collect()}
    want = {r.g: tuple(r)[1:] for r in df.groupBy("g").agg(
        *[F.percentile("v", q).alias(a) for a, _, q in specs]).collect() if r.p50 is not None}
    assert got == want
    overall = exact_percentiles(df, [], [("p50", F.col("v"), 0.5)], accuracy).first().p50
    assert overall == df.agg(F.percentile("v", 0.5)).first()[0]


def test_a_bracket_that_misses_does_not_lose_the_answer(spark):
    # A sketch of accuracy 2 is far off, and nine of ten values are equal.
    df = spark.range(5000).select(F.when(F.col("id") % 10 > 0, 0.0).otherwise(F.col("id") * 1.0).alias("v"))
    specs = [(f"p{q}", F.col("v"), q / 100) for q in (3, 50, 89, 90, 91, 97, 99)]
    got = exact_percentiles(df, [], specs, accuracy=2).first()
    assert tuple(got) == tuple(df.agg(*[F.percentile("v", q) for _, _, q in specs]).first())


def test_overall_percentiles_send_no_values_to_one_task(spark, capsys):
    specs = [("p50", F.col("id"), 0.5), ("p90", F.col("id"), 0.9)]
    exact_percentiles(spark.range(1000), [], specs).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("accuracy", [2, 100, 1000])
def test_percentiles_of_all_rows_match_percentile(spark, accuracy):
    i = F.col("id")
    df = spark.range(5000).select(F.when(i % 10 > 0, 0.0).otherwise(i * 1.0).alias("ties"), F.when(i % 3 > 0, F.sqrt(i)).alias("roots"),
                                  (i % 2).cast("int").alias("flag"), F.lit(None).cast("double").alias("none"))
    specs = [(f"{c}{q}", F.col(c), q / 100) for c in df.columns for q in (0, 3, 50, 89, 90, 91, 99, 100)]
    assert overall_percentiles(df, specs, accuracy) == df.agg(*[F.percentile(v, q).alias(a) for a, v, q in specs]).first().asDict()
    assert set(overall_percentiles(df.limit(0), specs).values()) == {None}


def test_percentiles_of_flags_need_no_list_of_values(spark, monkeypatch):
    df = spark.range(1000).select((F.col("id") % 5 == 0).cast("int").alias("flag"))
    monkeypatch.setattr(F, "explode", None)
    assert overall_percentiles(df, [("median", F.col("flag"), 0.5)]) == {"median": 0.0}
