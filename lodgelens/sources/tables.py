"""Typed scans of the project's Parquet tables.

Each table is read with an explicit schema, so a file with drifting types
fails at the scan instead of deep inside a job, and Catalyst can push
filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AMENITIES = [
    "outdoor_pool", "indoor_pool", "spa", "fitness_center", "restaurant", "bar", "room_service",
    "concierge", "hot_tub", "sauna", "minibar", "balcony", "garden", "airport_shuttle",
    "free_parking", "paid_parking", "family_rooms", "kids_club", "free_wifi",
]

LISTINGS_DDL = ", ".join(
    ["listing_id BIGINT", "hotel_id BIGINT", "block_id STRING", "source_url STRING",
     "hotel_name STRING", "street_address STRING", "price_vnd DOUBLE", "room_name STRING",
     "description STRING", "room_names_sample STRING", "star_rating DOUBLE",
     "review_score DOUBLE", "latitude DOUBLE", "longitude DOUBLE", "amenity_density DOUBLE",
     "popularity_proxy DOUBLE", "review_to_star DOUBLE", "room_index INT", "max_persons INT",
     "num_rate_options INT", "review_count INT", "num_room_types INT", "desc_word_count INT",
     "amenities_count INT", "source_city STRING", "city STRING", "district STRING",
     "region STRING", "property_type STRING", "property_type_id STRING", "dest_ufi STRING",
     "local_currency STRING", "score_tier STRING", "breakfast_included INT",
     "has_breakfast_option INT"]
    + [f"amenity_{a} INT" for a in _AMENITIES]
    + ["price_usd DOUBLE", "cheapest_room_usd DOUBLE", "most_expensive_usd DOUBLE",
       "cheapest_room_vnd DOUBLE", "price_range_usd DOUBLE", "price_to_star DOUBLE",
       "value_index DOUBLE", "price_category STRING", "checkin STRING", "checkout STRING",
       "country STRING", "country_code STRING", "best_rating DOUBLE", "is_genius INT",
       "price_data_available INT", "no_smoking INT", "pets_allowed INT",
       "free_cancellation INT", "score_staff DOUBLE", "score_facilities DOUBLE",
       "score_cleanliness DOUBLE", "score_comfort DOUBLE", "score_location DOUBLE",
       "score_wifi DOUBLE", "score_value DOUBLE", "child_free_age DOUBLE",
       "property_type_label STRING", "crawled_at TIMESTAMP", "ingested_at TIMESTAMP"])

SCHEMAS = {
    "listings": LISTINGS_DDL,
    "regression_scores": (
        "listing_id BIGINT, split STRING, pred_low DOUBLE, pred_mid DOUBLE, pred_shared DOUBLE, "
        "pred_tail DOUBLE, p_high DOUBLE, p_tail DOUBLE, p_segment ARRAY<DOUBLE>, "
        "scored_at TIMESTAMP"),
    "class_scores": (
        "listing_id BIGINT, experiment_name STRING, model_family STRING, "
        "class_proba ARRAY<DOUBLE>, cumulative_proba ARRAY<DOUBLE>, stage_proba ARRAY<DOUBLE>, "
        "low_proba ARRAY<DOUBLE>, high_proba ARRAY<DOUBLE>"),
    "requests": ("request_id BIGINT, raw_query STRING, locale STRING, received_at TIMESTAMP, "
                 "logged_at TIMESTAMP"),
    "search_results": ("result_id BIGINT, request_id BIGINT, provider STRING, "
                       "fetched_at TIMESTAMP, payload STRING"),
    "candidates": (
        "candidate_id BIGINT, name STRING, source_url STRING, destination STRING, "
        "property_type STRING, price_vnd DOUBLE, guest_capacity INT, amenities ARRAY<STRING>, "
        "location_tags ARRAY<STRING>, source_quality DOUBLE, metadata MAP<STRING,STRING>, "
        "updated_at TIMESTAMP"),
    "run_reports": "report_id BIGINT, run_name STRING, written_at TIMESTAMP, body STRING",
}


def schema(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Table ``name`` at ``path`` as a stream of its files, whether it is one file or a folder of them."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 100)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place)
    if status.isFile():  # streams read folders only
        reader, path = reader.option("pathGlobFilter", place.getName()), place.getParent().toString()
    return reader.parquet(path)


def read_delivered(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``read_table`` with the columns that the files have besides the declared ones."""
    declared = schema(name)
    extra = [f for f in spark.read.parquet(table_path(tables_dir, name)).schema.fields if f.name not in declared.names]
    return spark.read.schema(T.StructType(declared.fields + extra)).parquet(table_path(tables_dir, name))


# Text that pandas' CSV reader turns into a missing value by default; listing
# exports written from data frames use these for empty cells.
CSV_NULL_MARKERS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

_CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
                "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "encoding": "UTF-8"}


def read_csv_table(spark: SparkSession, path: str, name: str = "listings") -> DataFrame:
    """A headed CSV export of table ``name``, typed like its Parquet form.

    Every cell is read as text, so quoted newlines, doubled quotes and a
    leading byte-order mark survive; in text columns the null markers above
    become null, and other columns are cast with ``try_cast``, so a marker or
    a malformed number gives null (``NaN`` stays NaN) instead of failing. A multi-line CSV file cannot be split,
    so large exports are best converted to Parquet once with this reader.
    """
    target = schema(name)
    # Without a schema every cell is text and columns are matched by header name,
    # so exports with another column order or missing columns still load.
    raw = spark.read.options(**_CSV_OPTIONS).option("inferSchema", "false").csv(path)
    present = set(raw.columns)
    cols = []
    for f in target.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        text = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            cols.append(F.when(~text.isin(CSV_NULL_MARKERS), text).alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType)):
            cols.append(F.from_json(text, f.dataType).alias(f.name))
        else:
            cols.append(text.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_table_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed UTF-8 CSV parts; nested columns are written as JSON text."""
    cols = [F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.options(**_CSV_OPTIONS) \
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def read_first_available(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Table ``name`` from the first of ``paths`` that exists (a later stage's output, then an earlier one)."""
    for p in paths:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(p)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(jvm_path):
            if p.endswith(".csv"):
                return read_csv_table(spark, p, name)
            return spark.read.schema(SCHEMAS[name]).parquet(p) if name in SCHEMAS else spark.read.parquet(p)
    raise FileNotFoundError(f"none of {paths} exists")
