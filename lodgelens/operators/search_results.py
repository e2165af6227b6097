"""Parsing of raw web-search payloads into the candidate schema.

Each payload is parsed once into a ``map<string,string>`` (nested values
stay JSON text), which keeps the parse on the JVM and tolerant of fields
that come under aliases, as text, or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.functions.text import one_json_object

UNKNOWN_NAME = "Unknown stay"
DEFAULT_QUALITY = 0.5
_NUMERIC = r"^\s*-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def _field(name: str) -> Column:
    return F.try_element_at(F.col("_m"), F.lit(name))


def _non_empty(name: str) -> Column:
    v = _field(name)
    return F.when(v != "", v)


def _number(name: str) -> Column:
    v = _field(name)
    return F.when(v.rlike(_NUMERIC), v.try_cast("double"))


def _string_list(name: str) -> Column:
    parsed = F.from_json(_field(name), "array<string>")
    return F.coalesce(parsed, F.array().cast("array<string>"))


def normalize(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(candidates, quarantine) from a search-result table with a JSON ``payload``."""
    rows = results.dropDuplicates(["result_id"]).withColumn(
        "_m", one_json_object(F.col("payload")))
    bad = rows.filter(F.col("_m").isNull()).select(
        "result_id", "request_id", "provider", "fetched_at", "payload",
        F.lit("payload is not one valid JSON object").alias("error"))
    good = rows.filter(F.col("_m").isNotNull())
    # Variants keep the JSON type, which tells the number 4 from the text "4".
    capacity = F.try_variant_get(F.try_parse_json("payload"), "$.guest_capacity", "variant")
    meta = F.transform_values(F.from_json(_field("metadata"), "map<string,variant>"), lambda _, v: F.to_json(v))
    parsed = good.select(
        "result_id", "request_id",
        F.coalesce(_non_empty("name"), _non_empty("title"), F.lit(UNKNOWN_NAME)).alias("name"),
        F.coalesce(_non_empty("source_url"), _non_empty("url")).alias("source_url"),
        _non_empty("destination").alias("destination"),
        _non_empty("property_type").alias("property_type"),
        _number("price_vnd").alias("price_vnd"),
        F.when(F.schema_of_variant(capacity) == "BIGINT", _field("guest_capacity").try_cast("int")).alias("guest_capacity"),
        _string_list("amenities").alias("amenities"),
        _string_list("location_tags").alias("location_tags"),
        F.coalesce(_number("source_quality"), F.lit(DEFAULT_QUALITY)).alias("source_quality"),
        F.coalesce(meta, F.create_map().cast("map<string,string>")).alias("metadata"),
    )
    return parsed, bad
