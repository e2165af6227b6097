"""Saved price models score listings that were delivered without a price, and beat plain baselines."""

from __future__ import annotations

import json

import pytest

from lodgelens.plans import training


@pytest.fixture(scope="module")
def held_out(spark, tables_dir):
    """Prices of the held-out listings, and the median price of training listings."""
    rows = training.split_features(spark, tables_dir).select("listing_id", "split", "price_vnd", "price_class_id").toPandas()
    return rows[rows.split == "test"].set_index("listing_id"), rows[rows.split == "train"].price_vnd.median()


@pytest.mark.parametrize("job", ["forest_price_regressor", "quantile_price_regressor"])
def test_price_models_beat_the_median(job, spark, tables_dir, held_out):
    test, median = held_out
    got = getattr(training, job)(spark, tables_dir).toPandas().set_index("listing_id").join(test)
    assert len(got) == len(test) and (got.pred_vnd >= 0).all()
    assert (got.pred_vnd - got.price_vnd).abs().mean() < (test.price_vnd - median).abs().mean()


@pytest.mark.parametrize("job", ["logistic_band_classifier", "forest_band_classifier", "boosted_band_classifier"])
def test_band_models_beat_the_most_common_band(job, spark, tables_dir, held_out):
    test, _ = held_out
    got = getattr(training, job)(spark, tables_dir).toPandas().set_index("listing_id").join(test)
    recalls = [(part.pred_class == band).mean() for band, part in got.groupby("price_class_id")]
    assert len(got) == len(test) and sum(recalls) / len(recalls) > 1.5 / len(recalls)


@pytest.mark.parametrize("job, column, cut", [("high_price_router", "p_high", 10_000_000), ("luxury_tail_router", "p_tail", 30_000_000)])
def test_routers_rank_expensive_listings_higher(job, column, cut, spark, tables_dir, held_out):
    test, _ = held_out
    got = getattr(training, job)(spark, tables_dir).toPandas().set_index("listing_id").join(test)
    if job == "luxury_tail_router":
        got = got[got.price_vnd >= 10_000_000]
    above, ranks = got.price_vnd >= cut, got[column].rank()
    n = above.sum()
    auc = (ranks[above].sum() - n * (n + 1) / 2) / (n * (len(got) - n))
    assert got[column].between(0, 1).all() and auc > 0.55
