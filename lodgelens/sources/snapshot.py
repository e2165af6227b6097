"""The current state of room offers, kept as the deliveries it came from.

A table is a folder with one Parquet folder per delivery, named by the
delivery's id, which holds each crawl of it once. The latest crawl and the
number of versions of an offer come from one aggregation over all deliveries.
Both are the same for any order of deliveries and for repeated rows, so a
delivery that was cut off, or may have been, is just added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.text import nan_to_null

CRAWLS = "block_id STRING, listing_id BIGINT, crawled_at TIMESTAMP, hotel_id BIGINT, price_vnd DOUBLE"


def add_delivery(listings: DataFrame, table: str, delivery_id: str) -> None:
    """Add the crawls of one delivery to the table in folder ``table``."""
    crawls = listings.select("block_id", F.col("listing_id").cast("bigint").alias("listing_id"), "crawled_at",
                             F.col("hotel_id").cast("bigint").alias("hotel_id"), nan_to_null("price_vnd").alias("price_vnd"))
    crawls.distinct().write.mode("append").parquet(f"{table}/delivery={delivery_id}")


def current_offers(spark: SparkSession, table: str) -> DataFrame:
    """The latest crawl of every offer, by time and then listing_id, with the number of its different listing_ids."""
    crawls = spark.read.schema(CRAWLS).parquet(table)
    # Per listing first: an offer with very many crawls is spread over tasks.
    latest = F.max(F.struct("crawled_at", "listing_id", "hotel_id", "price_vnd")).alias("crawl")
    listings = crawls.groupBy("block_id", "listing_id").agg(latest)
    return listings.groupBy("block_id").agg(F.max("crawl").alias("crawl"), F.count("*").alias("versions")).select(
        "block_id", "crawl.listing_id", "crawl.hotel_id", "crawl.price_vnd", "crawl.crawled_at", "versions")
