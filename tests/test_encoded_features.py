"""Models are fitted on feature vectors that are computed once."""

from __future__ import annotations

from lodgelens.operators import models as M
from lodgelens.plans import training


def test_fits_read_stored_vectors(spark, capsys):
    rows = spark.createDataFrame([(i, 1e6 + i, float(i % 5), "Hue" if i % 2 else None) for i in range(20)],
                                 "listing_id long, price_vnd double, stars double, city string")
    fitted = M.fit_features(rows, M.FeatureSpec(numeric=["stars"], categorical=["city"]))
    encoded = training._encoded(fitted, rows)
    vectors = lambda df: sorted((r.listing_id, str(r.features)) for r in df.collect())
    assert vectors(encoded) == vectors(fitted.transform(rows))
    # Trees take indicators as categories, which only the column's metadata tells.
    assert encoded.schema["features"].metadata == fitted.transform(rows).schema["features"].metadata != {}
    encoded.explain()
    assert "UDF" not in capsys.readouterr().out
