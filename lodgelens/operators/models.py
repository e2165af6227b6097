"""Model fitting on the price modelling table with MLlib.

Features are imputed with training medians, categories are one-hot
encoded from training values, and everything is assembled into one vector
column. Learners are MLlib's distributed trees, forests and logistic
regression; losses MLlib lacks (Huber, pseudo-Huber, pinball) are boosted
here round by round, each round one distributed tree fit, with the
lineage cut by writing the rows every few rounds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions import rules
from lodgelens.functions.prices import price_from_log
from lodgelens.functions.text import lower_or_empty
from lodgelens.operators import encoders as E
from lodgelens.operators import metrics as Mx
from lodgelens.session import stored, work_dir

NUMERIC_FEATURES = [
    "star_rating_clean", "star_unknown", "review_score", "max_persons", "amenities_count",
    "review_count", "num_room_types", "num_rate_options", "desc_word_count", "quality_tier",
    "bedroom_count", "luxury_amenity_score", "wellness_amenity_score", "family_amenity_score",
    "luxury_route_score", "luxury_tail_score", "breakfast_included", "has_view", "has_sea_view",
    "has_ocean_view", "has_private_pool", "has_villa", "has_suite", "has_presidential",
    "has_penthouse", "has_residence", "has_beachfront", "has_private_beach", "is_shared_room",
    "is_family_room", "name_has_resort", "name_has_villa", "name_has_luxury", "name_has_hostel",
    "name_has_homestay", "strong_keyword", "five_star_luxury", "midscale_amenity_score",
]
CATEGORICAL_FEATURES = ["city", "property_type", "room_type", "bed_type"]
# Measures of the listing table that may hold NaN, and its category columns with missing values.
MEASURES = ["review_score", "latitude", "longitude", "amenity_density", "popularity_proxy", "review_to_star"]
LISTING_CATEGORIES = ["city", "source_city", "region", "property_type", "property_type_id", "dest_ufi", "local_currency", "score_tier"]
# Vocabulary of a text column: least number of training rows that hold a term, and most terms.
TEXT_TERMS = {"room_name": (3, 200), "description": (10, 300)}


@dataclass
class FeatureSpec:
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC_FEATURES))
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL_FEATURES))
    text: list[str] = field(default_factory=list)


# Inputs of the feature sets "baseline" and "v2", which differ in their rules over names and amenities,
# in how they take the two code columns, and in the description.
_MEASURED = ["star_rating_clean", "star_unknown", "room_index", "max_persons", "num_rate_options", "review_score", "latitude",
             "longitude", "review_count", "num_room_types", "desc_word_count", "amenities_count", "amenity_density",
             "popularity_proxy", "review_to_star", "breakfast_included", "has_breakfast_option", "quality_tier", "bedroom_count",
             "has_view", "has_sea_view", "has_ocean_view", "has_city_view", "has_mountain_view", "has_garden_view",
             "has_balcony_room", "has_terrace", "has_private_pool", "is_family_room", "is_shared_room"]
_NAMED = ["source_city", "city", "district_clean", "region", "property_type", "local_currency", "score_tier", "room_type", "bed_type"]

FEATURE_SETS = {
    "standard": FeatureSpec(),
    "listing_facts": FeatureSpec(numeric=["star_rating_clean", "star_unknown", "review_score", "review_count", "max_persons",
                                          "amenities_count", "num_room_types", "num_rate_options", "bedroom_count"]),
    "baseline": FeatureSpec(_MEASURED + ["property_type_code", "dest_ufi_code"], _NAMED, ["room_name"]),
    "v2": FeatureSpec(
        _MEASURED + ["has_multi_bedroom", "has_four_bedroom_plus"] + [name for name, _ in rules.AMENITY_GROUPS]
        + [name for name, _ in rules.ROOM_KEYWORD_FLAGS + rules.HOTEL_NAME_FLAGS if name not in _MEASURED],
        _NAMED + ["property_type_id", "dest_ufi"], ["room_name", "description"]),
}


@dataclass
class FittedFeatures:
    """Training medians and the fitted encoding pipeline."""

    spec: FeatureSpec
    medians: dict
    pipeline: PipelineModel

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(_filled(df, self.medians, self.spec))


def _filled(df: DataFrame, medians: dict, spec: FeatureSpec) -> DataFrame:
    filled = E.impute(df, medians, [], spec.categorical)
    return filled.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in spec.numeric}
                              | {f"{c}_terms": E.terms(lower_or_empty(c)) for c in spec.text})


def fit_features(train: DataFrame, spec: FeatureSpec = FeatureSpec()) -> FittedFeatures:
    medians = Mx.overall_percentiles(train, [(c, F.col(c), 0.5) for c in spec.numeric])
    text = [stage for c in spec.text for stage in (
        CountVectorizer(inputCol=f"{c}_terms", outputCol=f"{c}_counts", minDF=TEXT_TERMS[c][0], vocabSize=TEXT_TERMS[c][1]),
        IDF(inputCol=f"{c}_counts", outputCol=f"{c}_weights"), Normalizer(inputCol=f"{c}_weights", outputCol=f"{c}_tfidf"))]
    stages = text + [StringIndexer(inputCols=spec.categorical, outputCols=[f"{c}_ix" for c in spec.categorical],
                            handleInvalid="keep", stringOrderType="alphabetAsc"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in spec.categorical],
                            outputCols=[f"{c}_oh" for c in spec.categorical], handleInvalid="keep"),
              VectorAssembler(inputCols=spec.numeric + [f"{c}_oh" for c in spec.categorical] + [f"{c}_tfidf" for c in spec.text],
                              outputCol="features", handleInvalid="keep")]
    return FittedFeatures(spec, medians, Pipeline(stages=stages).fit(_filled(train, medians, spec)))


def regressor(kind: str, seed: int = 42, rounds: int = 30, weight: str | None = None):
    if kind == "boosted":
        # Ten rows a leaf: one odd price must not become the price of all listings like it.
        m = GBTRegressor(maxIter=rounds, maxDepth=5, minInstancesPerNode=10, stepSize=0.1, subsamplingRate=0.9, seed=seed)
    elif kind == "absolute":
        m = GBTRegressor(maxIter=rounds, maxDepth=5, stepSize=0.1, subsamplingRate=0.9, seed=seed,
                         lossType="absolute")
    elif kind == "forest":
        m = RandomForestRegressor(numTrees=40, maxDepth=10, minInstancesPerNode=2, seed=seed)
    else:
        raise ValueError(f"unknown regressor {kind!r}")
    m.setLabelCol("label").setFeaturesCol("features")
    if weight:
        m.setWeightCol(weight)
    return m


def classifier(kind: str, seed: int = 42, rounds: int = 20, weight: str | None = None):
    if kind == "boosted":
        m = GBTClassifier(maxIter=rounds, maxDepth=4, stepSize=0.2, seed=seed)
    elif kind == "forest":
        m = RandomForestClassifier(numTrees=40, maxDepth=8, minInstancesPerNode=2, seed=seed)
    elif kind == "logistic":
        m = LogisticRegression(family="multinomial", maxIter=50, regParam=0.01, standardization=True)
    else:
        raise ValueError(f"unknown classifier {kind!r}")
    m.setLabelCol("label").setFeaturesCol("features")
    if weight:
        m.setWeightCol(weight)
    return m


def log_label(price: str = "price_vnd") -> Column:
    return F.log1p(F.col(price))


def predicted_price(pred: str = "prediction") -> Column:
    return price_from_log(F.col(pred))


def proba_array(n: int, col: str = "probability") -> Column:
    """A probability vector as an n-slot array, padding classes unseen in training with 0."""
    arr = vector_to_array(F.col(col))
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.coalesce(F.try_element_at(arr, i + 1), F.lit(0.0)))


def positive_proba(col: str = "probability") -> Column:
    arr = vector_to_array(F.col(col))
    return F.coalesce(F.try_element_at(arr, F.lit(2)), F.lit(0.0))


def add_probability(df: DataFrame, model, out: str) -> DataFrame:
    """``df`` with the positive probability of a binary ``model``, or of the constant that stands in for it."""
    if isinstance(model, float):
        return df.withColumn(out, F.lit(model))
    return model.setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pc") \
        .transform(df).withColumn(out, positive_proba("_prob")).drop("_prob", "_raw", "_pc")


# Boosting for losses MLlib lacks ----------------------------------------------------------


@dataclass
class LeafBoostModel:
    """Boosted trees whose leaf values were set by the loss: F0 + rate * sum(leaf values)."""

    init: float
    rate: float
    trees: list
    leaf_values: list[dict]

    def predict(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        total = F.lit(self.init)
        cur = df
        for i, (tree, values) in enumerate(zip(self.trees, self.leaf_values)):
            leaf = f"_leaf{i}"
            cur = tree.setLeafCol(leaf).setPredictionCol(f"_tp{i}").transform(cur).drop(f"_tp{i}")
            lookup = F.create_map(*[x for k, v in values.items() for x in (F.lit(float(k)), F.lit(float(v)))])
            total = total + F.lit(self.rate) * F.coalesce(F.element_at(lookup, F.col(leaf)), F.lit(0.0))
        return cur.withColumn(out, total).drop(*[f"_leaf{i}" for i in range(len(self.trees))])


def _negative_gradient(loss: str, resid: Column, alpha: float, delta: float) -> Column:
    if loss == "quantile":
        return F.when(resid > 0, F.lit(alpha)).otherwise(F.lit(alpha - 1.0))
    if loss == "huber":
        return F.least(F.greatest(resid, F.lit(-delta)), F.lit(delta))
    if loss == "pseudo_huber":
        return resid / F.sqrt(1 + (resid / delta) * (resid / delta))
    raise ValueError(f"unknown loss {loss!r}")


def _leaf_step(loss: str, resid: Column, alpha: float, delta: float) -> Column:
    if loss == "quantile":
        return F.percentile_approx(resid, alpha, Mx.SKETCH_ACCURACY)
    return F.avg(_negative_gradient(loss, resid, alpha, delta))


def fit_leaf_boost(train: DataFrame, loss: str, rounds: int = 15, rate: float = 0.5, depth: int = 4,
                   alpha: float = 0.5, delta: float = 0.9, seed: int = 42,
                   checkpoint_every: int = 5) -> LeafBoostModel:
    """Gradient boosting (Friedman 2001) with trees fitted to the negative gradient.

    Leaf values are the loss's own step: the alpha-quantile of the leaf's
    residuals for the pinball loss, the mean clipped residual for Huber.
    """
    init_col = F.percentile_approx("label", alpha if loss == "quantile" else 0.5, Mx.SKETCH_ACCURACY)
    init = float(train.agg(init_col).first()[0])
    cur = train.select("features", "label").withColumn("_f", F.lit(init))
    trees, leaves = [], []
    for i in range(rounds):
        resid = F.col("label") - F.col("_f")
        step = cur.withColumn("_g", _negative_gradient(loss, resid, alpha, delta))
        tree = DecisionTreeRegressor(maxDepth=depth, minInstancesPerNode=5, seed=seed + i,
                                     labelCol="_g", featuresCol="features").fit(step)
        leafed = tree.setLeafCol("_leaf").setPredictionCol("_tp").transform(step)
        values = {r["_leaf"]: r["v"] for r in leafed.groupBy("_leaf").agg(
            _leaf_step(loss, F.col("label") - F.col("_f"), alpha, delta).alias("v")).collect()}
        lookup = F.create_map(*[x for k, v in values.items() for x in (F.lit(float(k)), F.lit(float(v)))])
        cur = leafed.withColumn("_f", F.col("_f") + F.lit(rate) * F.coalesce(
            F.element_at(lookup, F.col("_leaf")), F.lit(0.0))).select("features", "label", "_f")
        if (i + 1) % checkpoint_every == 0:
            cur = stored(cur, work_dir(train.sparkSession, "boosting"))
        trees.append(tree)
        leaves.append(values)
    return LeafBoostModel(init, rate, trees, leaves)
