"""How much a price model depends on each input column.

The model is linear in log price, so a prediction is a sum of parts, one per
input column. Exchanging a column between listings exchanges its parts; no
feature is computed again and the model scores every listing once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.session import stored, work_dir

# Listings among which values are exchanged; a window holds one such group.
GROUP_ROWS = 10_000


@dataclass
class LinearPriceModel:
    """Log price as ``intercept`` plus weighted features, kept within the ``lowest`` and ``highest`` log price seen."""

    weights: dict[str, float]
    intercept: float
    lowest: float
    highest: float

    def price(self, total: Column) -> Column:
        """The price for a sum of parts."""
        return F.exp(F.least(F.greatest(total + self.intercept, F.lit(self.lowest)), F.lit(self.highest)))


def fit_linear(features: DataFrame, prices: DataFrame, key: str, regularisation: float = 0.01) -> LinearPriceModel:
    """Fit on (key, feature, value) rows and (key, price_vnd) rows; the features reach the driver, as the weights do."""
    names = sorted(r["feature"] for r in features.select("feature").distinct().collect())
    size, spark = len(names), features.sparkSession
    places = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "feature string, place int")
    placed = features.join(F.broadcast(places), "feature").groupBy(key).agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("values"))
    vector = F.udf(lambda at, values: Vectors.sparse(size, at or [], values or []), VectorUDT())
    # Written once: the fit reads the vectors more than once.
    rows = stored(prices.join(placed, key, "left").select(F.log("price_vnd").alias("label"), vector("values.place", "values.value").alias("features")),
                  work_dir(spark, "price_vectors"))
    fitted = LinearRegression(regParam=regularisation, solver="l-bfgs").fit(rows)
    ends = prices.agg(F.min(F.log("price_vnd")), F.max(F.log("price_vnd"))).first()
    return LinearPriceModel(dict(zip(names, map(float, fitted.coefficients))), float(fitted.intercept), *ends)


def shuffled_errors(parts: DataFrame, model: LinearPriceModel, columns: list[str], key: str, seed: int) -> DataFrame:
    """(column_name, mae, mae_shuffled, importance) from rows of key, price_vnd, ``rest`` and one part per column.

    Listings are dealt at random into groups of about ``GROUP_ROWS``, put in
    random order there, and each takes the part of the next one, the last that of
    the first. Errors are in whole VND, so that the order of summing doesn't show.
    """
    groups = max(1, round(parts.count() / GROUP_ROWS))
    order = Window.partitionBy("group").orderBy(F.xxhash64(F.lit(seed), key), key)
    own = F.array(*columns)
    rows = parts.select("price_vnd", key, "rest", own.alias("own"), F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(groups)).alias("group"))
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    paired = rows.withColumn("other", F.coalesce(F.lead("own").over(order), F.first("own").over(whole))) \
        .withColumn("total", F.aggregate("own", F.col("rest"), lambda a, b: a + b))

    def error(total: Column) -> Column:
        return F.round(F.avg(F.abs(F.col("price_vnd") - model.price(total))))

    errors = paired.agg(error(F.col("total")).alias("mae"), F.array(*[
        error(F.col("total") + (F.col("other")[i] - F.col("own")[i])) for i in range(len(columns))]).alias("shuffled"))
    names = F.array(*map(F.lit, columns))
    return errors.select("mae", F.explode(F.arrays_zip(names.alias("column_name"), F.col("shuffled").alias("mae_shuffled"))).alias("c")) \
        .select("c.column_name", "mae", "c.mae_shuffled", (F.try_divide("c.mae_shuffled", "mae") - 1).alias("importance"))
