"""Own Spark ML stages work in a Pipeline and give the same rows after saving and loading."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel

from lodgelens.operators.market import STATISTICS, MarketEncoder
from lodgelens.plans import encoding, training
from lodgelens.plans.training.stages import HierarchicalBandClassifier
from lodgelens.session import work_dir


def reloaded(spark, model, name):
    path = f"{work_dir(spark, name)}/pipeline"
    model.write().save(path)
    return PipelineModel.load(path)


def test_market_encoder_in_a_pipeline(spark, small_tables_dir):
    rows = encoding.market_inputs(spark, small_tables_dir)
    model = Pipeline(stages=[MarketEncoder(bandCol="band")]).fit(rows.where("split = 'train'"))
    names = ["listing_id", *[name for name, _, _ in STATISTICS]]
    before = sorted(map(tuple, model.transform(rows).select(*names).collect()))
    assert before == sorted(map(tuple, reloaded(spark, model, "market-test").transform(rows).select(*names).collect()))
    assert before == sorted(map(tuple, encoding.market_context_encode(spark, small_tables_dir).select(*names).collect()))


def test_band_classifier_in_a_pipeline(spark, small_tables_dir):
    rows = training.split_features(spark, small_tables_dir).drop("split").checkpoint()
    model = Pipeline(stages=[HierarchicalBandClassifier(middleWeight=1.5)]).fit(rows)
    columns = ["listing_id", "pred_class", "proba"]
    before = sorted(map(str, model.transform(rows).select(*columns).collect()))
    assert before == sorted(map(str, reloaded(spark, model, "bands-test").transform(rows).select(*columns).collect())) and before
