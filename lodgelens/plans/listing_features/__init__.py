"""Row-level labels and rule features of listings, and small listing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions import rules
from lodgelens.functions.prices import (
    PRICE_CLASS_LABELS, price_class_id, price_class_label, price_from_log, valid_price,
)
from lodgelens.operators import listings as L
from lodgelens.sources.tables import read_delivered, read_table


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listings")


def _features(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Rule features of every distinct listing, narrowed to ``cols``."""
    df = L.with_rule_features(_listings(spark, tables_dir))
    return L.distinct_listings(df.select("listing_id", *cols))


def detect_binary_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amenity flag columns that hold only 0, 1 or null over all rows."""
    return L.detect_binary_columns(read_delivered(spark, tables_dir, "listings"))


def drop_leakage_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelling role of every listing column and whether training drops it."""
    roles = L.column_roles(read_delivered(spark, tables_dir, "listings").schema)
    return spark.createDataFrame(roles, "column_name string, role string, dropped boolean")


def price_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered price band (0-4), its label and the hierarchical stage of valid listings."""
    df = L.valid_listings(_listings(spark, tables_dir).select("listing_id", "price_vnd"))
    return L.with_price_labels(df).select(
        "listing_id", "price_vnd", "price_class_id", "price_class_label", "stage_class")


def price_band_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and their share per price band for every crawl month; empty bands are shown too."""
    df = L.valid_listings(_listings(spark, tables_dir).select("listing_id", "price_vnd", "crawled_at"))
    month = F.trunc(F.to_date("crawled_at"), "month").alias("crawl_month")
    counts = df.groupBy(month).agg(F.count("*").alias("all"), *[
        F.count_if(price_class_id(F.col("price_vnd")) == i).alias(f"band_{i}") for i in range(len(PRICE_CLASS_LABELS))])
    bands = F.explode(F.array(*[F.struct(F.lit(i).alias("id"), F.col(f"band_{i}").alias("n"))
                                for i in range(len(PRICE_CLASS_LABELS))])).alias("band")
    return counts.select("crawl_month", "all", bands).select(
        "crawl_month", F.col("band.id").alias("price_class_id"), price_class_label(F.col("band.id")).alias("price_class_label"),
        F.col("band.n").alias("listings"), (F.col("band.n") / F.col("all")).alias("share"))


def price_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting segment of every listing, Unknown for missing or negative prices."""
    df = L.distinct_listings(_listings(spark, tables_dir).select("listing_id", "price_vnd"))
    return L.with_price_labels(df).select("listing_id", "price_segment")


def routing_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing segment and the high (>=10M) and tail (>=30M) router targets."""
    df = L.distinct_listings(_listings(spark, tables_dir).select("listing_id", "price_vnd"))
    return L.with_price_labels(df).select("listing_id", "routing_segment", "is_high", "is_tail")


def room_quality_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest quality tier (0-10) named by a room-name keyword."""
    return _features(spark, tables_dir, "quality_tier")


def room_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room type from the first matching rule of an ordered list."""
    return _features(spark, tables_dir, "room_type")


def bed_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bed type from the first matching keyword of an ordered list."""
    return _features(spark, tables_dir, "bed_type")


def bedroom_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bedrooms read from the room name, with 2+ and 4+ flags."""
    return _features(spark, tables_dir, "bedroom_count", "has_multi_bedroom",
                     "has_four_bedroom_plus")


def room_keyword_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 room-name flags for views, outdoor space, pools, beach, packages and kinds."""
    return _features(spark, tables_dir, *[n for n, _ in rules.ROOM_KEYWORD_FLAGS])


def hotel_name_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 flags for property words in the hotel name."""
    return _features(spark, tables_dir, *[n for n, _ in rules.HOTEL_NAME_FLAGS])


def amenity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Luxury, wellness, parking and family sums of the amenity flags."""
    return _features(spark, tables_dir, *[n for n, _ in rules.AMENITY_GROUPS])


def luxury_route_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted luxury rule score used by the high-price router (0-19)."""
    return _features(spark, tables_dir, "luxury_route_score")


def luxury_composite_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten combined luxury flags from keywords, capacity, stars and amenities."""
    return _features(spark, tables_dir, *rules.luxury_composite_flags().keys())


def luxury_tail_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted rule score of a very expensive stay used by the tail router (0-28)."""
    return _features(spark, tables_dir, "luxury_tail_score")


def suspicious_price_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag and reason for prices of 100M+ with no luxury signal; every row kept."""
    return _features(spark, tables_dir, "is_suspicious_price", "suspicious_reason")


def mid_market_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags and a score separating the middle price bands."""
    return _features(spark, tables_dir, *rules.mid_market_features().keys())


def boundary_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest band cut of each valid price, its distance and a near flag."""
    df = L.valid_listings(_listings(spark, tables_dir).select("listing_id", "price_vnd"))
    return L.with_boundary(df).select("listing_id", "price_class_id", "nearest_boundary_vnd",
                                      "distance_to_boundary_vnd", "is_near_boundary")


def segment_weights(spark: SparkSession, tables_dir: str, low: float = 1.0, mid: float = 6.0,
                    tail: float = 12.0) -> DataFrame:
    """A fixed training weight per true routing segment of each valid listing."""
    df = L.valid_listings(_listings(spark, tables_dir).select("listing_id", "price_vnd"))
    seg = F.col("routing_segment")
    weight = (F.when(seg == "<10M", F.lit(low)).when(seg == "10M-30M", F.lit(mid))
              .otherwise(F.lit(tail)))
    return (L.with_price_labels(df).select("listing_id", "routing_segment")
            .withColumn("weight", weight.cast("double")))


def log_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln(1 + price) and the clamped inverse applied to model outputs."""
    df = L.valid_listings(_listings(spark, tables_dir).select("listing_id", "price_vnd"))
    lp = F.log1p(F.col("price_vnd"))
    return df.select("listing_id", lp.alias("log_price"), price_from_log(lp).alias("price_back"))


def city_price_quantiles_approx(spark: SparkSession, tables_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile prices per city.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches map-side, so a hot city costs no more memory than a cold one;
    with ``accuracy`` 10,000 the rank error is at most 0.01% of the rows.
    """
    df = L.valid_listings(_listings(spark, tables_dir).select("listing_id", "price_vnd", "city"))
    q = F.percentile_approx("price_vnd", [0.1, 0.5, 0.9], accuracy)
    return (df.groupBy(L.category("city").alias("city"))
            .agg(F.count("*").alias("rows"), q.alias("q"))
            .select("city", "rows", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def hotels_per_city_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact listing counts and HyperLogLog++ distinct-hotel estimates per city and type."""
    df = _listings(spark, tables_dir).filter(valid_price(F.col("price_vnd")))
    g = df.groupBy(L.category("city").alias("city"), L.category("property_type").alias("property_type"))
    out = g.agg(F.count_distinct("listing_id").alias("listings"),
                F.approx_count_distinct("hotel_id", rsd).alias("hotels_estimate"))
    return out.withColumn("hotels_estimate", F.least("hotels_estimate", "listings"))

