"""The corpus pipeline keeps one document of each group and encodes what it keeps."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_stages_follow_each_other(spark, small_tables_dir):
    docs = spark.read.parquet(f"{small_tables_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_tables_dir).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables_dir)
    assert encoded.count() == before
    assert encoded.where("n_tokens <> size(ids)").isEmpty()


def test_copies_are_dropped_by_text_and_not_by_id_alone(spark, small_tables_dir):
    """The texts are made up for the test."""
    words = lambda start: " ".join(f"word{i}" for i in range(start, start + 60))
    own, other, copied, near = words(0), words(100), words(200), words(300)
    rows = [(1, own), (1, own), (2, copied), (3, copied), (3, other), (4, near), (5, near + " end"), (5, words(400)),
            (6, words(500)), (6, words(500).replace(" ", "\n"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    exact = corpus_pipeline.without_exact_copies(spark, docs, small_tables_dir).cache()
    left = sorted((r.doc_id, "".join(r.text.split())) for r in exact.collect())
    joined = lambda *pairs: sorted((i, "".join(t.split())) for i, t in pairs)
    assert left == joined((1, own), (2, copied), (3, other), (4, near), (5, near + " end"), (5, words(400)), (6, words(500)))
    unlike = corpus_pipeline.without_near_copies(spark, exact, small_tables_dir)
    assert sorted((r.doc_id, "".join(r.text.split())) for r in unlike.collect()) == joined(
        (1, own), (2, copied), (3, other), (4, near), (5, words(400)), (6, words(500)))
