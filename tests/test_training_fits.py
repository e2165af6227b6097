"""The models of one job are fitted side by side, and listings get their side of the hotel split without a join."""

from __future__ import annotations

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from lodgelens.operators.splits import group_split
from lodgelens.plans import training


@pytest.fixture(scope="module")
def train(spark, small_tables_dir):
    return training.split_features(spark, small_tables_dir, feature_sets=("standard",)).filter(F.col("split") == "train").checkpoint()


@pytest.fixture
def in_pairs(monkeypatch):
    """Binary fits that end only when another one runs at the same time."""
    pair = Barrier(2, timeout=60)

    def fit(*_):
        pair.wait()
        return 0.5

    monkeypatch.setattr(training, "_fit_binary", fit)


def test_split_listings_without_a_join(spark, small_tables_dir):
    rows = training.split_features(spark, small_tables_dir)
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
    sides = group_split(rows.select("hotel_id")).withColumnRenamed("split", "side")
    assert {r["split"] for r in rows.select("split").distinct().collect()} == {"train", "test"}
    assert rows.join(sides, "hotel_id").filter("split = side").count() == rows.count()


def test_copies_go_before_rule_features_in_one_sort(spark, small_tables_dir):
    plan = training.modeling_features(spark, small_tables_dir)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.index("SortAggregate"):]
    assert below.count("Sort [") == below.count("Exchange ") == 1
    assert "luxury_route_score" not in below


def test_copied_listings_count_once(spark, small_tables_dir, tmp_path):
    rows = spark.read.parquet(f"{small_tables_dir}/listings.parquet")
    rows.unionByName(rows).write.parquet(f"{tmp_path}/listings.parquet")
    once, twice = (training.split_features(spark, d).select("listing_id", "hotel_id", "split", "luxury_route_score") for d in (small_tables_dir, str(tmp_path)))
    assert sorted(once.collect()) == sorted(twice.collect())
