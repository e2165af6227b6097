"""Streams over tables stored as folders, strict JSON and undeclared columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgelens.operators import search_results
from lodgelens.plans import listing_features, recommend
from lodgelens.session import work_dir
from lodgelens.sources.tables import read_table, schema
from lodgelens.streaming import listing_prices, request_answers


def test_price_stream_over_a_folder_in_any_order_and_after_a_restart(spark, small_tables_dir):
    root = work_dir(spark, "stream-test")
    listings = read_table(spark, small_tables_dir, "listings")
    newest_first = listings.repartitionByRange(4, F.desc("ingested_at"))
    half = F.pmod(F.xxhash64("listing_id"), F.lit(2))
    for part in (0, 1):
        newest_first.where(half == part).write.mode("append").parquet(f"{root}/listings.parquet")
        listing_prices.run(spark, f"{root}/listings.parquet", f"{root}/records", f"{root}/checkpoint")
    once = listings.dropDuplicates(["listing_id"])
    got = {tuple(r) for r in listing_prices.totals(listing_prices.records(spark, f"{root}/records", late=False)).collect()}
    assert got == {tuple(r) for r in listing_prices.totals(once.where(~listing_prices.is_late())).collect()}
    assert listing_prices.records(spark, f"{root}/records", late=True).count() == once.where(listing_prices.is_late()).count()


def test_requests_without_text_or_sent_twice_are_answered_once_from_two_columns(spark, small_tables_dir, monkeypatch):
    """The requests are made up for the test. Only their id and text are carried through the stream's state."""
    root = work_dir(spark, "request-columns-test")
    rows = [(1, "hotel in Da Nang under 2 million", "en"), (1, "hotel in Da Nang under 2 million", "en"), (2, None, None), (3, "", "vi")]
    spark.createDataFrame(rows, "request_id long, raw_query string, locale string").selectExpr(
        "*", "timestamp'2026-01-01' AS received_at", "timestamp'2026-01-01' AS logged_at").write.parquet(f"{root}/requests.parquet")
    read, ranked = [], request_answers.R.vectors_from_requests
    monkeypatch.setattr(request_answers.R, "vectors_from_requests", lambda requests: read.append(requests.columns) or ranked(requests))
    request_answers.run(spark, f"{root}/requests.parquet", read_table(spark, small_tables_dir, "candidates"), f"{root}/answers", f"{root}/checkpoint")
    got = spark.read.parquet(f"{root}/answers").select("request_id", "rank").collect()
    assert len(got) == len(set(got)) and {r.request_id for r in got if r.rank == 1} >= {2, 3}
    assert read == [["request_id", "raw_query"]]


def test_payload_values_keep_their_json_type(spark):
    texts = ['{"guest_capacity": 4, "metadata": {"a": "x", "b": 2, "c": [1, null]}}', '{"guest_capacity": "4"}',
             '{"guest_capacity": 4.5}', '{"guest_capacity": null, "metadata": null}']
    rows = spark.createDataFrame([(i, i, "made up", None, t) for i, t in enumerate(texts)],
                                 "result_id long, request_id long, provider string, fetched_at timestamp, payload string")
    got = {r.result_id: r for r in search_results.normalize(rows)[0].collect()}
    assert [got[i].guest_capacity for i in range(4)] == [4, None, None, None]
    assert got[0].metadata == {"a": '"x"', "b": "2", "c": "[1,null]"} and got[3].metadata == {}


def test_undeclared_listing_columns_are_seen(spark, small_tables_dir):
    root = work_dir(spark, "columns-test")
    read_table(spark, small_tables_dir, "listings").withColumn("amenity_casino", F.lit(3)).write.parquet(f"{root}/listings.parquet")
    flags = {r.column_name: r.is_binary for r in listing_features.detect_binary_columns(spark, root).collect()}
    assert flags["amenity_casino"] is False
    roles = {r.column_name: r.role for r in listing_features.drop_leakage_columns(spark, root).collect()}
    assert roles["amenity_casino"] == "binary"


def test_price_stream_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], schema("listings")).write.parquet(f"{tmp_path}/listings.parquet")
    assert listing_prices.listing_price_stream(spark, str(tmp_path)).isEmpty()
