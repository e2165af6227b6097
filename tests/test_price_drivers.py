"""Importance of listing columns: parts of a prediction against features computed again from exchanged values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lodgelens.operators import feature_matrix as FM
from lodgelens.operators import listings as L
from lodgelens.operators import price_drivers as PD
from lodgelens.plans import encoding
from lodgelens.session import stored, work_dir


def test_exchanged_parts_equal_features_of_exchanged_values(spark, small_tables_dir):
    raw = stored(encoding.split_listings(spark, small_tables_dir).where("price_vnd > 0 AND NOT isnan(price_vnd)"), work_dir(spark, "raw"))
    columns = encoding.matrix_columns(spark, small_tables_dir)
    names = [c for c, role, _ in L.column_roles(raw.drop("split").schema) if role in ("text", "binary", "categorical", "numeric")]
    train = stored(encoding.matrix_inputs(raw.where("split = 'train'")), work_dir(spark, "train"))
    matrix = FM.fit(train, columns, "listing_id")
    model = PD.fit_linear(matrix.transform(train, "listing_id"), train.select("listing_id", "price_vnd"), "listing_id")
    listings = raw.where("split = 'test'").orderBy("room_name", "listing_id").collect()
    a, b = listings[0].asDict(), listings[-1].asDict()
    # Made up for the test: the first listing with one value of the second.
    mixed = [a | {"listing_id": 1}, b | {"listing_id": 2}] + [a | {"listing_id": 10 + i, c: b[c]} for i, c in enumerate(names)]
    rows = stored(encoding.matrix_inputs(spark.createDataFrame(mixed, raw.schema)), work_dir(spark, "exchanged"))
    features = stored(matrix.transform(rows, "listing_id"), work_dir(spark, "mixed"))
    whole = {}
    for r in features.collect():
        whole[r.listing_id] = whole.get(r.listing_id, 0.0) + r.value * model.weights.get(r.feature, 0.0)
    parts = {r.listing_id: r for r in encoding.column_parts(features, rows, model, matrix.spreads, names).where("listing_id < 3").collect()}
    assert sum(parts[1][c] for c in names) + parts[1].rest == pytest.approx(whole[1], abs=1e-9)
    for i, c in enumerate(names):
        assert whole[1] - parts[1][c] + parts[2][c] == pytest.approx(whole[10 + i], abs=1e-9), c
    assert sum(parts[1][c] != parts[2][c] for c in names) > 3


def test_only_columns_that_vary_and_count_have_importance(spark):
    rows = spark.range(500).select(F.col("id").alias("listing_id"), F.exp(10 + F.col("id") % 7).alias("price_vnd"), F.lit(0.0).alias("rest"),
                                   (F.col("id") % 7).cast("double").alias("telling"), F.lit(0.3).alias("same"))
    model = PD.LinearPriceModel({}, 9.7, 0.0, 30.0)

    def measured(seed):
        return {r.column_name: r for r in PD.shuffled_errors(rows, model, ["telling", "same"], "listing_id", seed).collect()}

    one = measured(1)
    assert one["same"].mae == one["telling"].mae == 0 and one["same"].mae_shuffled == 0
    prices = [math.exp(10 + i % 7) for i in range(500)]
    expected = sum(abs(p - q) for p in prices for q in prices) / 500 ** 2
    assert one["telling"].mae_shuffled == pytest.approx(expected, rel=0.2)
    assert one == measured(1) != measured(2)


def test_price_drivers(spark, tables_dir):
    found = {r.column_name: r for r in encoding.price_drivers(spark, tables_dir).collect()}
    priced = encoding.split_listings(spark, tables_dir).where("price_vnd > 0 AND NOT isnan(price_vnd)")
    middle = priced.where("split = 'train'").agg(F.median("price_vnd")).first()[0]
    plain = priced.where("split = 'test'").agg(F.avg(F.abs(F.col("price_vnd") - middle))).first()[0]
    assert {r.mae for r in found.values()} == {found["city"].mae} and found["city"].mae < plain
    assert found["room_name"].importance > 0.1
    assert all(r.importance == pytest.approx(r.mae_shuffled / r.mae - 1) for r in found.values())
    varied = priced.where("split = 'test'").agg(*[F.count_distinct(F.coalesce(F.col(c).cast("string"), F.lit("none"))).alias(c) for c in found]).first()
    assert all(found[c].importance == 0 for c in found if varied[c] == 1)
    assert not {"hotel_name", "price_vnd", "price_usd"} & set(found)


def test_a_fit_computes_its_features_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def size(i: int) -> float:
        computed.add(1)
        return i % 7 + 1.0

    features = spark.range(100).select("id", F.lit("size").alias("feature"), F.udf(size, "double")("id").alias("value"))
    model = PD.fit_linear(features, spark.range(100).select("id", F.exp(F.col("id") % 7).alias("price_vnd")), "id")
    assert 0.9 < model.weights["size"] < 1.1
    assert computed.value == 100
