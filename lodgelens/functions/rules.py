"""Keyword rules and scores derived from a listing's room name, hotel name,
amenity flags, stars and capacity.

Every function returns a Column, so a whole rule set compiles into one
projection that whole-stage code generation runs next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgelens.functions.text import WHITE_SPACE, flag, has_word, lower_or_empty, nan_to_null

# Quality tier named by a room-name keyword, lowest to highest.
QUALITY_TIERS = [
    ("basic", 1), ("economy", 1), ("budget", 1), ("standard", 2), ("superior", 3),
    ("deluxe", 4), ("premium", 5), ("executive", 6), ("luxury", 7), ("suite", 8),
    ("villa", 9), ("presidential", 10),
]

# Room type rules in priority order: label, then the phrases that select it.
ROOM_TYPE_RULES = [
    ("villa", ["villa"]),
    ("suite", ["suite"]),
    ("dormitory", ["dormitory", "bunk bed", "mixed dorm"]),
    ("apartment", ["apartment"]),
    ("studio", ["studio"]),
    ("bungalow", ["bungalow"]),
    ("chalet", ["chalet"]),
    ("family", ["family"]),
    ("double", ["double"]),
    ("twin", ["twin"]),
    ("single", ["single"]),
    ("bed", ["bed"]),
]
DEFAULT_ROOM_TYPE = "room"

# Bed type keywords in priority order.
BED_TYPES = ["king", "queen", "double", "twin", "single", "bunk", "sofa"]
DEFAULT_BED_TYPE = "unknown"

# Number words accepted before "bedroom", in the order they are tried.
NUMBER_WORDS = [("one", 1), ("two", 2), ("three", 3), ("four", 4), ("five", 5), ("six", 6)]

# Room-name flags: column name, then the phrases that set it.
ROOM_KEYWORD_FLAGS = [
    ("has_view", ["view"]),
    ("has_sea_view", ["sea view"]),
    ("has_ocean_view", ["ocean view"]),
    ("has_city_view", ["city view"]),
    ("has_mountain_view", ["mountain view"]),
    ("has_garden_view", ["garden view"]),
    ("has_bay_view", ["bay view", "bayfront"]),
    ("has_terrace", ["terrace"]),
    ("has_lagoon", ["lagoon"]),
    ("has_penthouse", ["penthouse"]),
    ("has_royal", ["royal"]),
    ("has_presidential", ["presidential"]),
    ("has_pool_access", ["pool access"]),
    ("has_private_beach", ["private beach"]),
    ("has_villa", ["villa"]),
    ("has_suite", ["suite"]),
    ("has_apartment", ["apartment"]),
    ("has_balcony_room", ["balcony"]),
    ("has_private_pool", ["private pool", "pool villa"]),
    ("is_family_room", ["family"]),
    ("is_shared_room", ["dormitory", "bunk bed", "mixed dorm"]),
    ("has_beachfront", ["beachfront", "beach front"]),
    ("has_ocean_front", ["oceanfront", "ocean front"]),
    ("has_residence", ["residence", "residences"]),
    ("has_spa_package", ["spa inclusive", "spa package"]),
    ("has_all_inclusive", ["all inclusive", "all-inclusive"]),
]

# Hotel-name flags: column name, then the words that set it.
HOTEL_NAME_FLAGS = [
    ("name_has_resort", ["resort"]),
    ("name_has_villa", ["villa"]),
    ("name_has_spa", ["spa"]),
    ("name_has_luxury", ["luxury"]),
    ("name_has_beach", ["beach"]),
    ("name_has_hotel", ["hotel"]),
    ("name_has_homestay", ["homestay"]),
    ("name_has_hostel", ["hostel"]),
    ("name_has_apartment", ["apartment", "apartments"]),
]

# Amenity groups summed into scores; each name is prefixed with "amenity_".
AMENITY_GROUPS = [
    ("luxury_amenity_score", [
        "outdoor_pool", "indoor_pool", "spa", "fitness_center", "restaurant", "bar",
        "room_service", "concierge", "hot_tub", "sauna", "minibar", "balcony", "garden",
        "airport_shuttle",
    ]),
    ("wellness_amenity_score", ["spa", "fitness_center", "hot_tub", "sauna"]),
    ("parking_amenity_score", ["free_parking", "paid_parking"]),
    ("family_amenity_score", ["family_rooms", "kids_club", "garden"]),
]

# Weighted signals of the high-price router's rule score (0 to 19).
ROUTE_SCORE_WEIGHTS = [
    ("has_presidential", 2), ("has_penthouse", 2), ("has_private_pool", 2),
    ("has_four_bedroom_plus", 2), ("has_villa", 1), ("has_suite", 1), ("has_residence", 1),
    ("has_private_beach", 1), ("has_beachfront", 1), ("has_ocean_front", 1),
    ("name_has_resort", 1), ("name_has_villa", 1), ("name_has_luxury", 1),
]

# Weighted signals of the tail router's rule score (0 to 28).
TAIL_SCORE_WEIGHTS = [
    ("has_presidential", 3), ("has_penthouse", 3), ("has_four_bedroom_plus", 3),
    ("has_private_pool", 2), ("has_private_beach", 2), ("has_beachfront", 2),
    ("has_villa", 2), ("has_residence", 2), ("has_suite", 1), ("has_pool_access", 1),
    ("has_ocean_front", 1), ("name_has_resort", 1), ("name_has_villa", 1),
    ("name_has_luxury", 1),
]

SUSPICIOUS_REASON = "price>=100M, star<4, bedroom<=1, luxury_route_score<3, max_persons<=2"


def room_text(col: str = "room_name") -> Column:
    return lower_or_empty(col)


def quality_tier(text: Column) -> Column:
    """The highest tier among the keywords found, 0 when none."""
    return F.greatest(F.lit(0), *[F.when(has_word(text, w), F.lit(t)).otherwise(F.lit(0))
                                  for w, t in QUALITY_TIERS])


def room_type(text: Column) -> Column:
    expr = None
    for label, phrases in ROOM_TYPE_RULES:
        expr = (F.when(has_word(text, *phrases), F.lit(label)) if expr is None
                else expr.when(has_word(text, *phrases), F.lit(label)))
    return expr.otherwise(F.lit(DEFAULT_ROOM_TYPE))


def bed_type(text: Column) -> Column:
    expr = None
    for word in BED_TYPES:
        expr = (F.when(has_word(text, word), F.lit(word)) if expr is None
                else expr.when(has_word(text, word), F.lit(word)))
    return expr.otherwise(F.lit(DEFAULT_BED_TYPE))


def _bedroom_pattern(number: str) -> str:
    return f"(^|[^\\p{{L}}\\p{{N}}_])({number})[-{WHITE_SPACE}]?bedrooms?([^\\p{{L}}\\p{{N}}_]|$)"


def bedroom_count(text: Column) -> Column:
    """Digits before "bedroom(s)", else the first number word one to six, else 0."""
    digits = F.regexp_extract(text, _bedroom_pattern("[0-9]+"), 2)
    from_digits = F.when(digits != "", digits.try_cast("int"))
    from_words = None
    for word, value in NUMBER_WORDS:
        cond = text.rlike(_bedroom_pattern(word))
        from_words = (F.when(cond, F.lit(value)) if from_words is None
                      else from_words.when(cond, F.lit(value)))
    return F.when(text.contains("bedroom"), F.coalesce(from_digits, from_words, F.lit(0))).otherwise(F.lit(0))


def keyword_flags(text: Column, rules) -> dict[str, Column]:
    return {name: flag(has_word(text, *phrases)) for name, phrases in rules}


def amenity(name: str) -> Column:
    """An amenity flag as stored, null counted as 0."""
    return F.coalesce(F.col(f"amenity_{name}"), F.lit(0))


def amenity_scores() -> dict[str, Column]:
    out = {}
    for score, names in AMENITY_GROUPS:
        total = amenity(names[0])
        for n in names[1:]:
            total = total + amenity(n)
        out[score] = total.cast("int")
    return out


def stars_zero_as_null(col: str = "star_rating") -> Column:
    """Star rating with 0 (unrated) and NaN as null."""
    s = nan_to_null(col)
    return F.when(s == 0, F.lit(None).cast("double")).otherwise(s)


def stars_zero_filled(col: str = "star_rating") -> Column:
    """Star rating with null and NaN as 0."""
    return F.coalesce(nan_to_null(col), F.lit(0.0))


def persons() -> Column:
    return F.coalesce(F.col("max_persons"), F.lit(0))


def weighted_sum(weights) -> Column:
    total = F.lit(0)
    for name, w in weights:
        total = total + F.col(name) * F.lit(w)
    return total


def luxury_route_score() -> Column:
    """Needs the keyword, bedroom, hotel-name flags, ``stars`` and the luxury score."""
    return (weighted_sum(ROUTE_SCORE_WEIGHTS)
            + flag(F.col("stars") >= 5)
            + flag(F.col("luxury_amenity_score") >= 6)).cast("int")


def luxury_tail_score() -> Column:
    return (weighted_sum(TAIL_SCORE_WEIGHTS)
            + flag(F.col("stars") >= 5)
            + flag(persons() >= 4)
            + flag(F.col("luxury_amenity_score") >= 7)).cast("int")


def luxury_composite_flags() -> dict[str, Column]:
    c = F.col

    def on(name: str) -> Column:
        return c(name) == 1

    lux = c("luxury_amenity_score")
    return {
        "villa_or_residence": flag(on("has_villa") | on("has_residence")),
        "suite_or_penthouse": flag(on("has_suite") | on("has_penthouse")),
        "presidential_or_royal": flag(on("has_presidential") | on("has_royal")),
        "private_pool_or_pool_access": flag(on("has_private_pool") | on("has_pool_access")),
        "beach_or_ocean_front": flag(on("has_beachfront") | on("has_ocean_front")
                                     | on("has_private_beach")),
        "multi_bedroom_luxury": flag((c("bedroom_count") >= 2)
                                     & (on("has_villa") | on("has_residence") | on("has_suite"))),
        "large_capacity_luxury": flag((persons() >= 4)
                                      & (on("has_villa") | on("has_suite") | on("has_private_pool"))),
        "five_star_luxury": flag((c("stars") >= 5) & (lux >= 6)),
        "resort_luxury": flag(on("name_has_resort") & (lux >= 5)),
        "strong_keyword": flag(on("has_presidential") | on("has_penthouse")
                               | on("has_four_bedroom_plus") | on("has_private_pool")
                               | on("has_private_beach")),
    }


def suspicious_price(price: Column) -> Column:
    """1 when a price of at least 100M has no luxury signal to back it."""
    return flag((price >= 100_000_000)
                & (stars_zero_filled() < 4)
                & (F.col("bedroom_count") <= 1)
                & (F.col("luxury_route_score") < 3)
                & (persons() <= 2))


def _clamp(col: Column, lo: int, hi: int) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))


def mid_market_features() -> dict[str, Column]:
    """Flags and a score separating the middle price bands; null numbers count 0."""
    c = F.col
    s = stars_zero_filled()
    t = c("luxury_tail_score")
    r = c("luxury_route_score")
    lux = c("luxury_amenity_score")
    a = F.coalesce(c("amenities_count"), F.lit(0))
    p = persons()
    b = c("bedroom_count")
    q = c("quality_tier")
    ptype = lower_or_empty("property_type")
    name = lower_or_empty("room_name")
    pool = _clamp(amenity("outdoor_pool") + amenity("indoor_pool"), 0, 1)
    score = (_clamp(lux, 0, 6) + pool + _clamp(amenity("restaurant"), 0, 1)
             + _clamp(amenity("fitness_center"), 0, 1) - 2 * _clamp(t, 0, 4)
             - _clamp(amenity("spa"), 0, 1))
    return {
        "is_standard_hotel_room": flag((ptype == "hotel") & q.between(1, 3)),
        "is_deluxe_without_luxury_tail": flag(
            (name.contains("deluxe") | name.contains("superior") | name.contains("view")) & (t <= 1)),
        "is_3_to_4_star_full_service": flag(s.between(3, 4) & a.between(12, 45) & lux.between(2, 6)),
        "is_midscale_property_type": flag(
            ptype.isin("hotel", "apartment", "resort", "homestay") & (t <= 2)),
        "has_midscale_amenity_profile": flag(lux.between(3, 5) & (t <= 2)),
        "midscale_amenity_score": score.cast("int"),
        "luxury_signal_without_premium_capacity": flag((r >= 2) & (p <= 2) & (b <= 1)),
        "budget_like_low_signal": flag((s <= 2.5) & (lux <= 1) & (t == 0) & (a <= 18)),
        "economy_mid_boundary_signal": flag(s.between(2.5, 3.5) & (lux <= 3) & (t <= 1) & (p <= 3)),
        "mid_upscale_boundary_signal": flag(s.between(3.5, 4.5) & lux.between(4, 7) & (t <= 2)),
    }
