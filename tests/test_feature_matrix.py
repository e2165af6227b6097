"""The feature matrix meets its fitted values without shuffling the listings' features."""

from __future__ import annotations

from lodgelens.functions.text import lower_or_empty
from lodgelens.operators import encoders as E
from lodgelens.operators import feature_matrix as FM
from lodgelens.plans import encoding


def test_category_values_meet_the_fitted_ones_without_a_shuffle(spark, small_tables_dir, monkeypatch, capsys):
    transform, made = FM.FeatureMatrix.transform, []

    def kept(self, df, key):
        made.append(transform(self, df, key))
        return made[0]

    monkeypatch.setattr(FM.FeatureMatrix, "transform", kept)
    assert encoding.price_feature_matrix(spark, small_tables_dir).where("feature LIKE 'city=%'").count() > 0
    capsys.readouterr()
    made[0].explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_missing_and_unseen_values_and_counted_rows(spark):
    """The listings are made up for the test."""
    rows = spark.createDataFrame([(1, 2.0, 1, "Hue", "sea view"), (2, None, None, None, None), (3, float("nan"), 0, "Hue", ""), (4, 4.0, 1, "Hue", "sea view")],
                                 "listing_id long, stars double, pool int, city string, name string")
    columns = FM.MatrixColumns(["stars"], ["pool"], ["city"], {"name": (1, 10)})
    matrix = FM.fit(rows, columns, "listing_id")
    assert matrix.terms["name"] == E.fit_terms(rows, lower_or_empty("name"), 1, 10)
    other = spark.createDataFrame([(5, 3.0, None, "Sapa", "sea"), (6, None, 1, None, None)], rows.schema)
    got = {(r.listing_id, r.feature) for r in matrix.transform(other, "listing_id").collect()}
    assert got == {(5, "stars"), (5, "name:sea"), (6, "stars"), (6, "pool"), (6, "city=Unknown")}
    assert FM.fit(rows.limit(0), columns, "listing_id").spreads == {"stars": None}
