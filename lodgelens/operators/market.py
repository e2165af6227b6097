"""Market statistics of listings as a fitted Spark ML stage.

The encoder learns how the price bands of training listings lie in each market,
a market being a city, a property type, a star class or a pair of them, and
adds these statistics to any listing. All markets are summarised in one
aggregation over grouping sets.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["city", "source_city", "region", "property_type", "stars"]

# Output column, the keys of its market, and the statistic of the market's bands.
STATISTICS = [
    ("city_median", ["city"], "median"),
    ("source_city_median", ["source_city"], "median"),
    ("region_median", ["region"], "median"),
    ("type_median", ["property_type"], "median"),
    ("stars_median", ["stars"], "median"),
    ("city_type_median", ["city", "property_type"], "median"),
    ("source_city_type_median", ["source_city", "property_type"], "median"),
    ("city_stars_median", ["city", "stars"], "median"),
    ("type_stars_median", ["property_type", "stars"], "median"),
    ("city_mean", ["city"], "mean"),
]


class _MarketParams(Params):
    bandCol = Param(Params._dummy(), "bandCol", "column with the price band", TypeConverters.toString)


class MarketEncoder(Estimator, _MarketParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits on listings with the text columns ``KEYS``, none of them null, and a numeric ``bandCol``."""

    @keyword_only
    def __init__(self, *, bandCol: str = "band"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MarketModel":
        band = F.col(self.getOrDefault(self.bandCol)).cast("double")
        sets = [[], *dict.fromkeys(tuple(keys) for _, keys, _ in STATISTICS)]
        # Bands are few, so an exact median keeps few distinct values per market.
        statistics = dataset.groupingSets([[F.col(k) for k in keys] for keys in sets], *[F.col(k) for k in KEYS]).agg(
            F.grouping_id().alias("market"), F.percentile(band, 0.5).alias("median"), F.avg(band).alias("mean"))
        return self._copyValues(MarketModel(statistics))


class MarketModel(Model, _MarketParams, MLWritable, MLReadable):
    """Adds the columns of ``STATISTICS``; markets unknown in training get the median band of all training listings."""

    def __init__(self, statistics: DataFrame):
        super().__init__()
        self.statistics = statistics

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        number = lambda keys: sum(1 << i for i, k in enumerate(reversed(KEYS)) if k not in keys)
        for name, keys, statistic in STATISTICS:
            market = self.statistics.where(F.col("market") == number(keys)).select(*keys, F.col(statistic).alias(name))
            out = out.join(market, keys, "left")
        overall = self.statistics.where(F.col("market") == number([])).select(F.col("median").alias("_overall"))
        names = [name for name, _, _ in STATISTICS]
        return out.join(F.broadcast(overall), how="left", on=F.lit(True)).select(  # one row
            *dataset.columns, *[F.coalesce(n, "_overall").alias(n) for n in names])

    def write(self) -> MLWriter:
        return _MarketWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _MarketReader()


class _MarketWriter(MLWriter):
    def __init__(self, model: MarketModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.statistics.write.parquet(f"{path}/statistics")


class _MarketReader(MLReader):
    def load(self, path: str) -> MarketModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = MarketModel(self.sparkSession.read.parquet(f"{path}/statistics"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
