"""CSV exports of the listing table: an exact round trip through the writer and reader."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.session import work_dir
from lodgelens.sources.tables import CSV_NULL_MARKERS, read_csv_table, read_first_available, read_table, \
    write_table_csv


def _rows(df):
    return {r.listing_id: r for r in df.collect()}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_listing_csv_round_trip(spark, small_tables_dir):
    original = read_table(spark, small_tables_dir, "listings").dropDuplicates(["listing_id"])
    out = work_dir(spark, "csv-test") + "/listings.csv"
    write_table_csv(original, out)
    back = read_csv_table(spark, out, "listings")
    assert back.schema == original.schema
    # Like pandas, the reader treats an empty text cell or a null marker as missing.
    strings = [f.name for f in original.schema.fields if isinstance(f.dataType, T.StringType)]
    expected = original.withColumns({c: F.when(~F.col(c).isin(CSV_NULL_MARKERS), F.col(c)) for c in strings})
    want, got = _rows(expected), _rows(back)
    assert want.keys() == got.keys()
    for k, row in want.items():
        for c in original.columns:
            assert _same(row[c], got[k][c]), (k, c, row[c], got[k][c])


def test_csv_reader_types_and_markers(spark, tmp_path):
    path = tmp_path / "tiny.csv"
    # Made-up rows for the test: a quoted newline, a doubled quote, markers and a bad number.
    header = "listing_id,hotel_id,block_id,room_name,price_vnd,max_persons,crawled_at"
    path.write_text(header + "\n"
                    '1,10,b1,"Deluxe ""Sea"" View\nTwin",1500000,2,2025-03-01 10:00:00.123456\n'
                    "2,10,b2,NA,abc,NULL,2025-03-02 00:00:00.000000\n"
                    "3,11,b3,,NaN,,\n", encoding="utf-8")
    df = read_csv_table(spark, str(path), "listings").select(
        "listing_id", "room_name", "price_vnd", "max_persons", "crawled_at").orderBy("listing_id")
    rows = df.collect()
    assert rows[0].room_name == 'Deluxe "Sea" View\nTwin'
    assert rows[0].price_vnd == 1500000.0 and rows[0].max_persons == 2
    assert rows[0].crawled_at.microsecond == 123456
    assert rows[1].room_name is None and rows[1].price_vnd is None and rows[1].max_persons is None
    assert rows[2].room_name is None and math.isnan(rows[2].price_vnd) and rows[2].crawled_at is None


def test_first_available_falls_back(spark, small_tables_dir, tmp_path):
    missing = str(tmp_path / "not-here.parquet")
    df = read_first_available(spark, [missing, f"{small_tables_dir}/listings.parquet"], "listings")
    assert df.count() == read_table(spark, small_tables_dir, "listings").count()
