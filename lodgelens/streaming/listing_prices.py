"""Per-city, per-crawl-day listing counts and prices from the listing stream.

Every micro-batch stores its records in a folder named by the batch id, the
ones that arrived more than two days after their crawl marked as late. A
batch replayed after a restart adds the same records again; copies of a record,
wherever they come from, are told apart when the totals are read. So nothing
counts twice, and no record is lost whatever order the files come in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.functions.prices import valid_price
from lodgelens.operators.listings import category
from lodgelens.session import work_dir
from lodgelens.sources.tables import schema, stream_table, table_path

LATE_AFTER_SECONDS = 172_800


def is_late(ingested: str = "ingested_at", crawled: str = "crawled_at"):
    return (F.unix_micros(F.col(ingested)) - F.unix_micros(F.col(crawled))) > LATE_AFTER_SECONDS * 1_000_000


def run(spark: SparkSession, source: str, out_dir: str, checkpoint: str) -> None:
    """Run the stream over the files of table ``source`` (a file or a folder) available now, then stop."""
    stream = stream_table(spark, source, "listings")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("late", is_late()).write.mode("append").partitionBy("late").parquet(
            f"{out_dir}/batch_id={batch_id}")

    (stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def records(spark: SparkSession, out_dir: str, late: bool) -> DataFrame:
    """Stored records on one side of the two-day limit, each listing_id once; none if no batch has stored any."""
    declared = schema("listings").add("late", "boolean").add("batch_id", "long")
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_dir)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], schema("listings"))
    stored = spark.read.schema(declared).option("basePath", out_dir).parquet(out_dir)
    return stored.where(F.col("late") == late).dropDuplicates(["listing_id"]).drop("late", "batch_id")


def totals(on_time: DataFrame) -> DataFrame:
    """Listings, median and highest price per city and crawl day of records with a usable price."""
    return (on_time.where(valid_price(F.col("price_vnd")))
            .groupBy(category("city").alias("city"), F.to_date("crawled_at").alias("crawl_date"))
            .agg(F.count("*").alias("listings"), F.percentile("price_vnd", 0.5).alias("median_price"),
                 F.max("price_vnd").alias("max_price")))


def listing_price_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-city, per-day counts, medians and maxima after the stream has been read."""
    root = work_dir(spark, "listing_price_stream")
    run(spark, table_path(tables_dir, "listings"), f"{root}/records", f"{root}/checkpoint")
    return totals(records(spark, f"{root}/records", late=False))
