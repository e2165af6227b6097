"""Cleaning, labelling and rule features for the listing table.

Listings arrive with repeated deliveries: rows with an equal listing_id are
copies. Operators that promise one row per listing project first and then
drop duplicates on listing_id, so the shuffle carries only the output
columns and map-side partial aggregation removes most copies early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.functions import prices, rules
from lodgelens.functions.text import flag, lower_or_empty, nan_to_null

UNKNOWN = "Unknown"


def distinct_listings(df: DataFrame) -> DataFrame:
    """One row per listing_id (copies share every column)."""
    return df.dropDuplicates(["listing_id"])


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: nan_to_null(c) for c in doubles})


def valid_listings(df: DataFrame) -> DataFrame:
    """Distinct listings whose price is present, not NaN and above 0."""
    return distinct_listings(df.filter(prices.valid_price(F.col("price_vnd"))))


def category(col: str) -> Column:
    """A category column with null as 'Unknown'."""
    return F.coalesce(F.col(col), F.lit(UNKNOWN))


def district_clean(col: str = "district") -> Column:
    d = F.trim(F.col(col))
    return F.when(d.isNull() | d.isin("-1", "-1.0", ""), F.lit(UNKNOWN)).otherwise(d)


def star_unknown(col: str = "star_rating") -> Column:
    return flag(nan_to_null(col) == 0)


def with_rule_features(df: DataFrame) -> DataFrame:
    """Add every room-name, hotel-name, amenity and luxury rule column.

    Columns that a query does not select are pruned by Catalyst, so callers
    take the whole set and keep what they need.
    """
    room = rules.room_text("room_name")
    hotel = lower_or_empty("hotel_name")
    out = df.withColumns({"_room": room, "_hotel": hotel})
    room, hotel = F.col("_room"), F.col("_hotel")
    base = {
        "quality_tier": rules.quality_tier(room).cast("int"),
        "room_type": rules.room_type(room),
        "bed_type": rules.bed_type(room),
        "bedroom_count": rules.bedroom_count(room).cast("int"),
        "stars": rules.stars_zero_as_null("star_rating"),
    }
    base.update(rules.keyword_flags(room, rules.ROOM_KEYWORD_FLAGS))
    base.update(rules.keyword_flags(hotel, rules.HOTEL_NAME_FLAGS))
    base.update(rules.amenity_scores())
    out = out.withColumns(base)
    out = out.withColumns({
        "has_multi_bedroom": flag(F.col("bedroom_count") >= 2),
        "has_four_bedroom_plus": flag(F.col("bedroom_count") >= 4),
    })
    out = out.withColumns({
        "luxury_route_score": rules.luxury_route_score(),
        "luxury_tail_score": rules.luxury_tail_score(),
    })
    composite = rules.luxury_composite_flags()
    suspicious = rules.suspicious_price(nan_to_null("price_vnd"))
    out = out.withColumns({
        **composite,
        "is_suspicious_price": suspicious,
        "suspicious_reason": F.when(suspicious == 1, F.lit(rules.SUSPICIOUS_REASON))
        .otherwise(F.lit("")),
    })
    out = out.withColumns({
        "luxury_signal_count": (
            flag(F.col("luxury_tail_score") >= 5) + flag(F.col("luxury_route_score") >= 3)
            + F.col("strong_keyword") + F.col("five_star_luxury")
            + F.col("large_capacity_luxury")).cast("int"),
    })
    out = out.withColumns(rules.mid_market_features())
    return out.drop("_room", "_hotel")


def with_price_labels(df: DataFrame, price: str = "price_vnd") -> DataFrame:
    p = nan_to_null(price)
    cid = prices.price_class_id(p)
    return df.withColumns({
        "price_class_id": cid,
        "price_class_label": prices.price_class_label(cid),
        "stage_class": prices.stage_class(cid),
        "price_segment": prices.price_segment(F.col(price)),
        "routing_segment": prices.routing_segment(F.col(price)),
        "is_high": prices.is_high(F.col(price)),
        "is_tail": prices.is_tail(F.col(price)),
    })


def with_boundary(df: DataFrame, price: str = "price_vnd") -> DataFrame:
    p = F.col(price)
    cid = prices.price_class_id(p)
    out = df.withColumns({"price_class_id": cid, "nearest_boundary_vnd": prices.nearest_boundary(p)})
    out = out.withColumn("distance_to_boundary_vnd", F.abs(p - F.col("nearest_boundary_vnd")))
    return out.withColumn("is_near_boundary",
                          prices.is_near_boundary(F.col("distance_to_boundary_vnd"), cid))


def detect_binary_columns(df: DataFrame, prefix: str = "amenity_") -> DataFrame:
    """Which ``prefix`` columns hold only 0, 1 or null, in one aggregation pass."""
    names = [c for c in df.columns if c.startswith(prefix)]
    aggs = [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(0, 1)).alias(c) for c in names]
    counts = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("non_binary_rows"))
        for c in names]))
    return (counts.select(stacked.alias("s"))
            .select(F.col("s.column_name").alias("column_name"),
                    (F.col("s.non_binary_rows") == 0).alias("is_binary"),
                    F.col("s.non_binary_rows").alias("non_binary_rows")))


# Listing columns by modelling role; anything unlisted is classified by type.
LEAKAGE_COLUMNS = ["price_usd", "cheapest_room_usd", "most_expensive_usd", "cheapest_room_vnd",
                   "price_range_usd", "price_to_star", "value_index", "price_category"]
IDENTITY_COLUMNS = ["block_id", "source_url", "hotel_name", "street_address"]
CONSTANT_COLUMNS = ["checkin", "checkout", "country", "country_code", "best_rating", "is_genius",
                    "price_data_available", "no_smoking", "pets_allowed", "free_cancellation"]
MISSING_COLUMNS = ["score_staff", "score_facilities", "score_cleanliness", "score_comfort",
                   "score_location", "score_wifi", "score_value", "child_free_age"]
UNUSED_COLUMNS = ["property_type_label", "room_names_sample", "crawled_at", "ingested_at"]
TEXT_COLUMNS = ["room_name", "description"]
BINARY_COLUMNS = ["breakfast_included", "has_breakfast_option"]
DROPPED_ROLES = {"leakage", "identity", "constant", "missing", "unused"}


def column_role(name: str, data_type: T.DataType) -> str:
    if name == "price_vnd":
        return "target"
    if name == "hotel_id":
        return "group"
    if name == "listing_id":
        return "key"
    for role, cols in (("leakage", LEAKAGE_COLUMNS), ("identity", IDENTITY_COLUMNS),
                       ("constant", CONSTANT_COLUMNS), ("unused", UNUSED_COLUMNS),
                       ("text", TEXT_COLUMNS)):
        if name in cols:
            return role
    if name in MISSING_COLUMNS:
        return "missing"
    if name in BINARY_COLUMNS or name.startswith("amenity_"):
        return "binary"
    if isinstance(data_type, T.StringType):
        return "categorical"
    return "numeric"


def column_roles(schema: T.StructType) -> list[tuple[str, str, bool]]:
    """(column, role, dropped) for every column of a listing schema."""
    out = []
    for f in schema.fields:
        role = column_role(f.name, f.dataType)
        out.append((f.name, role, role in DROPPED_ROLES))
    return out
