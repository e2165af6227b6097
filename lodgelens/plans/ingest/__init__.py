"""Loading listing deliveries: the clean typed table, its quarantine and the current snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.functions.prices import valid_price
from lodgelens.functions.rules import stars_zero_as_null
from lodgelens.operators import listings as L
from lodgelens.sources import snapshot as S
from lodgelens.sources.tables import read_table
from lodgelens.session import work_dir

INGEST_COLUMNS = ["listing_id", "hotel_id", "block_id", "price_vnd", "price_ok", "district_clean",
                  "star_rating_clean", "star_unknown", "room_name_norm", "crawled_at"]


def clean_listings(raw: DataFrame) -> DataFrame:
    """One row per listing_id, NaN as null, price flag and cleaned district, stars and room name."""
    df = L.nan_as_null(L.distinct_listings(raw))
    return df.withColumns({
        "price_ok": F.coalesce(valid_price(F.col("price_vnd")), F.lit(False)),
        "district_clean": L.district_clean("district"),
        "star_rating_clean": stars_zero_as_null("star_rating"),
        "star_unknown": L.star_unknown("star_rating"),
        "room_name_norm": F.lower(F.coalesce(F.col("room_name"), F.lit(""))),
    })


def quarantine(clean: DataFrame) -> DataFrame:
    """Rows without a usable price, with the reason."""
    p = F.col("price_vnd")
    reason = (F.when(p.isNull(), F.lit("price missing or NaN")).when(p == 0, F.lit("price is zero"))
              .otherwise(F.lit("price is negative")))
    return clean.filter(~F.col("price_ok")).withColumn("quarantine_reason", reason)


def listing_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records set aside for lack of a usable price, with the reason and the day of their delivery."""
    rejected = quarantine(clean_listings(read_table(spark, tables_dir, "listings")))
    return rejected.select(
        "listing_id", "hotel_id", "block_id", "price_vnd",
        F.when(F.col("price_vnd").isNull(), "missing").otherwise("not_positive").alias("reason"),
        F.to_date("ingested_at").alias("delivery_date"))


def rejected_shares(clean: DataFrame) -> DataFrame:
    """(delivery_date, listings, rejected, share): one delivery is everything ingested on one UTC day."""
    return (clean.groupBy(F.to_date("ingested_at").alias("delivery_date"))
            .agg(F.count("*").alias("listings"), F.count_if(~F.col("price_ok")).alias("rejected"))
            .withColumn("share", F.col("rejected") / F.col("listings")))


def ingest_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean typed listing table, one row per delivered record."""
    return clean_listings(read_table(spark, tables_dir, "listings")).select(*INGEST_COLUMNS)


def write_ingested(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the clean table, the quarantine and each delivery's rejected share as Parquet.

    A folder that holds them already is left as it is and the call fails, so no
    rerun repeats rows; give each run a folder of its own.
    """
    clean = clean_listings(read_table(spark, tables_dir, "listings"))
    clean.write.parquet(f"{out_dir}/listings_clean")
    quarantine(clean).write.parquet(f"{out_dir}/listings_quarantine")
    rejected_shares(clean).write.parquet(f"{out_dir}/rejected_shares")


def listing_current_snapshot(spark: SparkSession, tables_dir: str, table: str | None = None,
                             delivery_id: str = "listings") -> DataFrame:
    """Latest crawl per block_id with its number of versions, after adding the listings of ``tables_dir``.

    ``table`` is the folder of a table that earlier deliveries may have been added
    to; without it a new one is started.
    """
    table = table or work_dir(spark, "listing_snapshot")
    S.add_delivery(read_table(spark, tables_dir, "listings"), table, delivery_id)
    return S.current_offers(spark, table)


def price_periods(listings: DataFrame) -> DataFrame:
    """One row per room offer and period of an unchanged price, from all crawls with a usable price.

    Crawls are told apart by their time, so deliveries may come in any order and
    more than once. Of several crawls of an offer at one time the greatest
    listing_id counts.
    """
    crawls = (listings.where(valid_price(F.col("price_vnd"))).groupBy("block_id", "crawled_at")
              .agg(F.max(F.struct("listing_id", "hotel_id", "price_vnd")).alias("c")).select("block_id", "crawled_at", "c.*"))
    by_time = Window.partitionBy("block_id").orderBy("crawled_at")
    numbered = crawls.withColumns({"number": F.row_number().over(by_time), "before": F.lag("price_vnd").over(by_time),
                                   "all": F.count("*").over(Window.partitionBy("block_id"))})
    starts = numbered.where(F.col("before").isNull() | (F.col("before") != F.col("price_vnd")))
    return starts.select(
        "block_id", F.col("crawled_at").alias("valid_from"), F.lead("crawled_at").over(by_time).alias("valid_to"), "hotel_id", "price_vnd",
        (F.coalesce(F.lead("number").over(by_time), F.col("all") + 1) - F.col("number")).cast("bigint").alias("crawls"),
        (F.col("price_vnd") / F.col("before") - 1).alias("price_change"))


def offer_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price history of every room offer: how long each price held and how it changed from the one before."""
    return price_periods(read_table(spark, tables_dir, "listings"))
