"""Checks of jobs whose result has no single SQL statement.

Each test states a law of the job (exact counts, error bounds, round
trips) or compares it with a brute-force version written in plain Python.
"""

from __future__ import annotations

import json
import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lodgelens.operators.splits import group_split
from lodgelens.plans import ingest, listing_features, recommend, training
from lodgelens.session import work_dir
from lodgelens.sources import snapshot
from lodgelens.sources.tables import read_table


def _valid_hotels(duck):
    return {r[0] for r in duck.execute(
        "SELECT DISTINCT hotel_id FROM listings WHERE price_vnd > 0 AND NOT isnan(price_vnd)").fetchall()}


def test_group_split_holds_out_exactly_a_fifth_of_hotels(spark, tables_dir, duck):
    rows = training.group_split(spark, tables_dir).collect()
    hotels = _valid_hotels(duck)
    assert {r.hotel_id for r in rows} == hotels
    assert len(rows) == len(hotels)
    assert sum(r.split == "test" for r in rows) == math.ceil(0.2 * len(hotels))


def test_group_split_depends_only_on_seed_and_hotel(spark, tables_dir):
    listings = read_table(spark, tables_dir, "listings").select("hotel_id")
    a = {r.hotel_id: r.split for r in group_split(listings).collect()}
    shuffled = listings.repartition(7, F.rand(3)).orderBy(F.rand(5))
    b = {r.hotel_id: r.split for r in group_split(shuffled).collect()}
    assert a == b
    other = {r.hotel_id: r.split for r in group_split(listings, seed=53).collect()}
    assert other != a
    assert sum(v == "test" for v in other.values()) == sum(v == "test" for v in a.values())


def test_group_split_handles_tiny_and_empty_inputs(spark):
    one = spark.createDataFrame([(7,), (7,), (None,)], "hotel_id bigint")
    assert [tuple(r) for r in group_split(one).collect()] == [(7, "test")]
    none = spark.createDataFrame([], "hotel_id bigint")
    assert group_split(none).count() == 0


def test_city_quantiles_within_rank_error(spark, tables_dir, duck):
    got = {r.city: r for r in listing_features.city_price_quantiles_approx(spark, tables_dir).collect()}
    prices = {}
    for city, p in duck.execute(
            "SELECT coalesce(city, 'Unknown'), price_vnd FROM (SELECT DISTINCT ON (listing_id) * FROM listings) "
            "WHERE price_vnd > 0 AND NOT isnan(price_vnd)").fetchall():
        prices.setdefault(city, []).append(p)
    assert set(got) == set(prices)
    for city, values in prices.items():
        values.sort()
        n = len(values)
        row = got[city]
        assert row.rows == n
        slack = max(1.0, 0.01 * n)
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, f"{city}: {v} is not a price of the city"
            target = q * (n - 1)
            assert min(abs(i - target) for i in ranks) <= slack + 1e-9


def test_hotels_per_city_estimates_within_five_percent(spark, tables_dir, duck):
    exact = {(c, t): (n, h) for c, t, n, h in duck.execute(
        "SELECT coalesce(city, 'Unknown'), coalesce(property_type, 'Unknown'), count(DISTINCT listing_id), "
        "count(DISTINCT hotel_id) FROM listings WHERE price_vnd > 0 AND NOT isnan(price_vnd) GROUP BY 1, 2"
    ).fetchall()}
    got = listing_features.hotels_per_city_approx(spark, tables_dir).collect()
    assert {(r.city, r.property_type) for r in got} == set(exact)
    close = 0
    for r in got:
        n, h = exact[(r.city, r.property_type)]
        assert r.listings == n
        assert r.hotels_estimate <= r.listings
        close += abs(r.hotels_estimate - h) <= 0.05 * h
    assert close >= 0.95 * len(got)


def _expected_candidate(payload):
    """Plain-Python reading of one search payload into the candidate fields."""
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def text(key):
        v = obj.get(key)
        if v is None or v == "":
            return None
        return v if isinstance(v, str) else json.dumps(v)

    def number(key):
        v = obj.get(key)
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, (int, float)):
            return float(v)
        try:
            return float(v.strip())
        except (AttributeError, ValueError):
            return None

    cap = obj.get("guest_capacity")
    quality = number("source_quality")
    return {
        "name": text("name") or text("title") or "Unknown stay",
        "source_url": text("source_url") or text("url"),
        "destination": text("destination"),
        "property_type": text("property_type"),
        "price_vnd": number("price_vnd"),
        "guest_capacity": cap if isinstance(cap, int) and not isinstance(cap, bool) else None,
        "amenities": obj.get("amenities") or [],
        "location_tags": obj.get("location_tags") or [],
        "source_quality": 0.5 if quality is None else quality,
        "metadata": obj.get("metadata") or {},
    }


@pytest.mark.parametrize("which", ["small", "odd"])
def test_search_results_match_plain_python_parser(which, spark, small_tables_dir, odd_tables_dir, duck):
    folder = small_tables_dir if which == "small" else odd_tables_dir
    raw = read_table(spark, folder, "search_results").dropDuplicates(["result_id"]).collect()
    expected = {r.result_id: _expected_candidate(r.payload) for r in raw}
    got = {r.result_id: r for r in recommend.normalize_search_results(spark, folder).collect()}
    assert set(got) == {k for k, v in expected.items() if v is not None}
    for rid, row in got.items():
        want = expected[rid]
        for field in ("name", "source_url", "destination", "property_type", "price_vnd", "guest_capacity",
                      "amenities", "location_tags", "source_quality"):
            assert row[field] == want[field], (rid, field, row[field], want[field])
        assert {k: json.loads(v) for k, v in row.metadata.items()} == want["metadata"]


def test_ingest_writes_clean_table_and_quarantine(spark, small_tables_dir, duck):
    out = work_dir(spark, "ingest-test")
    ingest.write_ingested(spark, small_tables_dir, out)
    with pytest.raises(AnalysisException):
        ingest.write_ingested(spark, small_tables_dir, out)
    clean = spark.read.parquet(f"{out}/listings_clean")
    quarantined = spark.read.parquet(f"{out}/listings_quarantine")
    distinct = read_table(spark, small_tables_dir, "listings").select("listing_id").distinct().count()
    assert clean.count() == distinct
    assert quarantined.count() == clean.filter(~F.col("price_ok")).count()
    assert quarantined.filter(F.col("quarantine_reason").isNull()).count() == 0


def test_snapshot_takes_deliveries_in_any_order_and_again(spark, small_tables_dir):
    listings = read_table(spark, small_tables_dir, "listings")
    parts = [listings.where(F.pmod(F.xxhash64("listing_id"), F.lit(3)) == i) for i in range(3)]
    one = sorted(ingest.listing_current_snapshot(spark, small_tables_dir).collect())
    tables = [work_dir(spark, "snapshot") for _ in range(2)]
    for table, order in zip(tables, [(0, 1, 2), (2, 0, 1)]):
        for i in order:
            snapshot.add_delivery(parts[i], table, f"day-{i}")
        assert sorted(snapshot.current_offers(spark, table).collect()) == one
    # A delivery that stopped midway left some of its rows; it is added again as a whole.
    cut_off = work_dir(spark, "snapshot")
    snapshot.add_delivery(parts[0].limit(5), cut_off, "day-0")
    for i in range(3):
        snapshot.add_delivery(parts[i], cut_off, f"day-{i}")
    assert sorted(snapshot.current_offers(spark, cut_off).collect()) == one
    empty = work_dir(spark, "snapshot")
    snapshot.add_delivery(listings.limit(0), empty, "none")
    assert snapshot.current_offers(spark, empty).count() == 0


def test_segment_router_finds_the_most_expensive_listings(spark, tables_dir):
    prices = read_table(spark, tables_dir, "listings").dropDuplicates(["listing_id"]).select("listing_id", "price_vnd")
    rows = training.segment_router(spark, tables_dir).join(prices, "listing_id").collect()
    assert all(abs(sum(r.p_segment) - 1) < 1e-9 and min(r.p_segment) >= 0 for r in rows)
    tail = [r for r in rows if r.price_vnd > 30_000_000]
    assert tail and any(r.p_segment[2] >= 0.25 for r in tail)
