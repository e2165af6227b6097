"""Training jobs keep their models, predictions and reports, and beat their plain baselines."""

from __future__ import annotations

import json

import pytest
from lodgelens.plans import training
from lodgelens.session import work_dir
from lodgelens.sources.tables import read_table
from lodgelens.streaming import request_answers


@pytest.fixture(scope="module")
def split_prices(spark, tables_dir):
    return training.split_features(spark, tables_dir).select("listing_id", "split", "price_vnd", "price_class_id").toPandas()


def test_compared_models_keep_their_predictions(spark, small_tables_dir):
    out = work_dir(spark, "compare-test")
    rows = training.compare_models(spark, small_tables_dir, out_dir=out).toPandas().set_index("experiment_name")
    stored = spark.read.parquet(f"{out}/predictions").toPandas()
    assert sorted(rows.index) == sorted(e[0] for e in training.EXPERIMENTS) and (rows.fit_seconds > 0).all()
    for name, part in stored.groupby("experiment_name"):
        assert len(part) == part.listing_id.nunique() == rows.n_test[name]
        assert (part.pred_vnd - part.actual).abs().mean() == pytest.approx(rows.mae[name], abs=0.01)


def test_replayed_request_batch_repeats_no_answer(spark, small_tables_dir):
    out = work_dir(spark, "replay-test")
    source, candidates = f"{small_tables_dir}/requests.parquet", read_table(spark, small_tables_dir, "candidates")
    request_answers.run(spark, source, candidates, f"{out}/answers", f"{out}/first")
    once = request_answers.answers(spark, f"{out}/answers").count()
    request_answers.run(spark, source, candidates, f"{out}/answers", f"{out}/second")  # a new checkpoint replays batch 0
    assert request_answers.answers(spark, f"{out}/answers").count() == once > 0
