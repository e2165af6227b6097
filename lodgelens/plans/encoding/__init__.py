"""Queries that fit encoders and weights on training rows and apply them to all rows.

The train/test split comes from the stored ``regression_scores`` table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.prices import PRICE_CLASS_LABELS, price_class_id, valid_price
from lodgelens.functions import rules
from lodgelens.functions.rules import stars_zero_as_null
from lodgelens.functions.text import lower_or_empty, nan_to_null
from lodgelens.operators import encoders as E
from lodgelens.operators import feature_matrix as FM
from lodgelens.operators import listings as L
from lodgelens.operators import price_drivers as PD
from lodgelens.operators.market import STATISTICS, MarketEncoder
from lodgelens.session import stored, work_dir
from lodgelens.sources.tables import read_table

NUMERIC = ["star_rating_clean", "review_score", "max_persons", "amenities_count"]
FLAGS = ["amenity_outdoor_pool", "breakfast_included"]
CATEGORIES = ["city", "district_clean"]


def split_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings with the split of the stored scores (inner join)."""
    listings = L.distinct_listings(read_table(spark, tables_dir, "listings"))
    split = read_table(spark, tables_dir, "regression_scores").select("listing_id", "split")
    return listings.join(split, "listing_id")


def _model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_listings(spark, tables_dir).select(
        "listing_id", "split", stars_zero_as_null("star_rating").alias("star_rating_clean"),
        nan_to_null("review_score").alias("review_score"), "max_persons", "amenities_count",
        *FLAGS, "city", L.district_clean("district").alias("district_clean"),
        L.category("property_type").alias("property_type"))


def _imputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _model_inputs(spark, tables_dir)
    return E.impute(df, E.fit_medians(df, NUMERIC), FLAGS, CATEGORIES)


def impute_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric medians, 0 for flags and 'Unknown' for categories, fitted on training rows."""
    return _imputed(spark, tables_dir).select("listing_id", "split", *NUMERIC, *FLAGS, *CATEGORIES)


def scale_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed numerics divided by their training population spread, not centred."""
    df = _imputed(spark, tables_dir)
    out = E.scale(df, E.fit_spread(df, NUMERIC))
    return out.select("listing_id", F.col("star_rating_clean").alias("star_rating_scaled"),
                      F.col("review_score").alias("review_score_scaled"),
                      F.col("max_persons").alias("max_persons_scaled"),
                      F.col("amenities_count").alias("amenities_count_scaled"))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form indicators of the categories seen in training; unseen values give no row."""
    return E.one_hot_long(_imputed(spark, tables_dir), "listing_id", ["city", "district_clean", "property_type"])


def tfidf_features(spark: SparkSession, tables_dir: str, min_df: int = 3, vocab_size: int = 200) -> DataFrame:
    """TF-IDF weights of room-name words and word pairs, fitted on training rows."""
    df = split_listings(spark, tables_dir).select("listing_id", "split", "room_name")
    return E.tfidf(df, "listing_id", lower_or_empty("room_name"), min_df, vocab_size)


MEASURES = ["room_index", "max_persons", "num_rate_options", "review_score", "latitude", "longitude", "review_count",
            "num_room_types", "desc_word_count", "amenities_count", "amenity_density", "popularity_proxy", "review_to_star"]
RULE_FEATURES = ["quality_tier", "bedroom_count", "has_multi_bedroom", "has_four_bedroom_plus",
                 *[name for name, _ in rules.AMENITY_GROUPS + rules.ROOM_KEYWORD_FLAGS + rules.HOTEL_NAME_FLAGS]]
MATRIX_CATEGORIES = ["source_city", "city", "district_clean", "region", "property_type", "property_type_id", "dest_ufi",
                     "local_currency", "score_tier", "room_type", "bed_type"]


def matrix_columns(spark: SparkSession, tables_dir: str) -> FM.MatrixColumns:
    """The inputs of the feature matrix; amenity columns count as flags where they hold nothing but 0 and 1."""
    amenities = L.detect_binary_columns(read_table(spark, tables_dir, "listings")).where("is_binary").collect()
    return FM.MatrixColumns(["star_rating_clean", "star_unknown", *MEASURES, *RULE_FEATURES],
                            ["breakfast_included", "has_breakfast_option", *[r["column_name"] for r in amenities]],
                            MATRIX_CATEGORIES, {"room_name": (3, 200), "description": (10, 300)})


def matrix_inputs(listings: DataFrame) -> DataFrame:
    """Listings with the cleaned and derived columns that the feature matrix takes."""
    return L.with_rule_features(listings).withColumns({
        "star_rating_clean": stars_zero_as_null("star_rating"), "star_unknown": L.star_unknown("star_rating"),
        "district_clean": L.district_clean("district")})


def price_feature_matrix(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full input of the price models: one row per listing and feature with a value other than 0.

    Numbers are imputed and scaled, categories give ``column=value`` features and
    texts ``column:term`` features, all fitted on training listings. Written to
    ``feature_matrix`` below ``out_dir``, a new folder.
    """
    out_dir = out_dir or work_dir(spark, "feature_matrix")
    columns = matrix_columns(spark, tables_dir)
    # Written once: fitting and applying read the derived columns several times.
    used = [*columns.numbers, *columns.flags, *columns.categories, *columns.texts]
    matrix_inputs(split_listings(spark, tables_dir)).select("listing_id", "split", *used).write.parquet(f"{out_dir}/inputs")
    rows = spark.read.parquet(f"{out_dir}/inputs")
    fitted = FM.fit(rows.where("split = 'train'"), columns, "listing_id")
    # Written once: Spark then knows how small it is, and needn't shuffle every category value of every listing to meet it.
    fitted.categories = stored(fitted.categories, f"{out_dir}/categories")
    fitted.transform(rows, "listing_id").write.parquet(f"{out_dir}/feature_matrix")
    return spark.read.parquet(f"{out_dir}/feature_matrix")


# Columns that features with another name are made from.
MADE_FROM = {
    "star_rating_clean": "star_rating", "star_unknown": "star_rating", "district_clean": "district",
    **dict.fromkeys(["quality_tier", "bedroom_count", "has_multi_bedroom", "has_four_bedroom_plus", "room_type", "bed_type",
                     *[name for name, _ in rules.ROOM_KEYWORD_FLAGS]], "room_name"),
    **dict.fromkeys([name for name, _ in rules.HOTEL_NAME_FLAGS], "hotel_name"),
}


def column_parts(features: DataFrame, rows: DataFrame, model: PD.LinearPriceModel, spreads: dict[str, float | None],
                  columns: list[str]) -> DataFrame:
    """What each listing column adds to the log price of ``rows``; ``rest`` is the sum over other columns.

    ``columns`` has every amenity that counts in a group score.
    """
    scores = {name: members for name, members in rules.AMENITY_GROUPS}
    weights = [(f, MADE_FROM.get(name, name), w) for f, w in model.weights.items()
               if (name := re.split("[=:]", f, maxsplit=1)[0]) not in scores]
    table = rows.sparkSession.createDataFrame(weights, "feature string, column_name string, weight double")
    part = F.col("value") * F.col("weight")
    known = F.col("column_name").isin(columns)
    sums = features.join(table, "feature").groupBy("listing_id").agg(
        F.sum(F.when(~known, part)).alias("_rest"), *[F.sum(F.when(F.col("column_name") == c, part)).alias(f"_{c}") for c in columns])
    # A group score is a sum of amenities, so its weight goes to each of them.
    shares = {c: sum(model.weights.get(name, 0.0) / (spreads[name] or 1.0) for name, members in scores.items()
                     if c in [f"amenity_{m}" for m in members]) for c in columns}
    return rows.join(sums, "listing_id", "left").select(
        "listing_id", "price_vnd", F.coalesce("_rest", F.lit(0.0)).alias("rest"),
        *[(F.coalesce(f"_{c}", F.lit(0.0)) + (F.coalesce(F.col(c), F.lit(0)) * F.lit(shares[c]) if shares[c] else F.lit(0.0))).alias(c)
          for c in columns])


def price_drivers(spark: SparkSession, tables_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """How much the error on test listings grows when one listing column is exchanged between them.

    A linear model of log price is fitted on the feature matrix of training
    listings with a valid price. Every column that models may use has a row;
    those that no feature is made from have importance 0. Without training or
    test listings there are no rows. Intermediate tables go below ``out_dir``, a new folder.
    """
    out_dir = out_dir or work_dir(spark, "price_drivers")
    roles = L.column_roles(read_table(spark, tables_dir, "listings").schema)
    names = [c for c, role, _ in roles if role in ("text", "binary", "categorical", "numeric")]
    columns = matrix_columns(spark, tables_dir)
    members = [f"amenity_{m}" for _, group in rules.AMENITY_GROUPS for m in group]
    used = dict.fromkeys([*columns.numbers, *columns.flags, *columns.categories, *columns.texts, *members])
    priced = split_listings(spark, tables_dir).where(valid_price(F.col("price_vnd")))
    rows = stored(matrix_inputs(priced).select("listing_id", "split", "price_vnd", *used), f"{out_dir}/inputs")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    if train.isEmpty() or test.isEmpty():
        return spark.createDataFrame([], "column_name string, mae double, mae_shuffled double, importance double")
    matrix = FM.fit(train, columns, "listing_id")
    matrix.categories = stored(matrix.categories, f"{out_dir}/categories")  # read for training and for test listings
    model = PD.fit_linear(stored(matrix.transform(train, "listing_id"), f"{out_dir}/train_features"), train.select("listing_id", "price_vnd"), "listing_id")
    parts = column_parts(matrix.transform(test, "listing_id"), test, model, matrix.spreads, names)
    return PD.shuffled_errors(stored(parts, f"{out_dir}/parts"), model, names, "listing_id", seed)


def market_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with their split, price band and the text keys of their markets."""
    return split_listings(spark, tables_dir).select(
        "listing_id", "split", price_class_id(nan_to_null("price_vnd")).alias("band"),
        *[L.category(c).alias(c) for c in ("city", "source_city", "region", "property_type")],
        E.stars_key("star_rating").alias("stars"))


def market_context_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band statistics of each listing's city, type and stars, with a global fallback."""
    rows = market_inputs(spark, tables_dir)
    fitted = MarketEncoder(bandCol="band").fit(rows.where("split = 'train'"))
    # Written once: every market reads its part, and Spark knows that it is small.
    fitted.statistics = stored(fitted.statistics, work_dir(spark, "market_statistics"))
    return fitted.transform(rows).select("listing_id", *[name for name, _, _ in STATISTICS])


def balanced_weights(spark: SparkSession, tables_dir: str,
                     multipliers: dict[int, float] | None = None) -> DataFrame:
    """Per-band training weights n / (k c), optionally raised for chosen bands."""
    df = split_listings(spark, tables_dir).filter(F.col("split") == "train").select(
        price_class_id(nan_to_null("price_vnd")).alias("price_class_id"))
    return E.balanced_weights(df, "price_class_id", multipliers)


def cap_target_p99(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training target capped at the training 99th percentile; test rows keep true prices."""
    df = split_listings(spark, tables_dir).select("listing_id", "split", nan_to_null("price_vnd").alias("price_vnd"))
    return E.cap_at_quantile(df, "price_vnd", 0.99).select("listing_id", "split", "price_vnd", "cap", "target")


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per price band for all, training and test rows, empty bands shown."""
    df = split_listings(spark, tables_dir).select(
        "split", price_class_id(nan_to_null("price_vnd")).alias("price_class_id"))
    scoped = df.withColumn("scope", F.explode(F.array(F.lit("all"), F.col("split"))))
    counts = scoped.groupBy("scope", "price_class_id").agg(F.count("*").alias("rows"))
    grid = spark.createDataFrame([(s, b, PRICE_CLASS_LABELS[b]) for s in ("all", "train", "test")
                                  for b in range(5)], "scope string, price_class_id int, price_class_label string")
    out = grid.join(counts, ["scope", "price_class_id"], "left").fillna(0, ["rows"])
    totals = out.groupBy("scope").agg(F.sum("rows").alias("_total"))
    out = out.join(totals, "scope")
    return out.select("scope", "price_class_id", "price_class_label", "rows",
                      F.round(F.when(F.col("_total") == 0, F.lit(0.0))
                              .otherwise(F.col("rows") / F.col("_total")), 6).alias("share"))


def majority_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent training band for every test listing, with training band shares."""
    df = split_listings(spark, tables_dir).select(
        "listing_id", "split", price_class_id(nan_to_null("price_vnd")).alias("band"))
    # At most five band counts reach the driver.
    counts = {r["band"]: r["n"] for r in df.filter((F.col("split") == "train") & F.col("band").isNotNull())
              .groupBy("band").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    majority = min(counts, key=lambda b: (-counts[b], b)) if counts else None
    shares = [counts.get(b, 0) / total if total else 0.0 for b in range(5)]
    return df.filter(F.col("split") == "test").select(
        "listing_id", F.lit(majority).cast("int").alias("pred_class"),
        F.array(*[F.lit(float(s)) for s in shares]).alias("class_proba"))
