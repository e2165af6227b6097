"""The hierarchical band classifier as a Spark ML stage, for use in a Pipeline."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import DataFrame

from lodgelens.plans.training import fit_bands, score_bands
from lodgelens.sources.bundles import ModelBundle


class HierarchicalBandClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a stage model and two specialists on modelling rows with their ``price_class_id``."""

    middleWeight = Param(Params._dummy(), "middleWeight", "extra weight of the middle band in the stage model", TypeConverters.toFloat)
    premiumWeight = Param(Params._dummy(), "premiumWeight", "extra weight of the highest band in the high specialist", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, middleWeight: float = 1.0, premiumWeight: float = 1.0):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(middleWeight=1.0, premiumWeight=1.0)

    def _fit(self, dataset: DataFrame) -> "HierarchicalBandModel":
        return HierarchicalBandModel(fit_bands(dataset, self.getOrDefault(self.middleWeight), self.getOrDefault(self.premiumWeight)))


class HierarchicalBandModel(Model, MLWritable, MLReadable):
    """Adds five band probabilities (``proba``) and the label ``pred_class``."""

    def __init__(self, bundle: ModelBundle):
        super().__init__()
        self.bundle = bundle

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score_bands(self.bundle, dataset)

    def write(self) -> MLWriter:
        return _BandWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _BandReader()


class _BandWriter(MLWriter):
    def __init__(self, model: HierarchicalBandModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.bundle.save(self.sparkSession, f"{path}/bundle")


class _BandReader(MLReader):
    def load(self, path: str) -> HierarchicalBandModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = HierarchicalBandModel(ModelBundle.load(self.sparkSession, f"{path}/bundle"))
        model._resetUid(metadata["uid"])
        return model
