"""Terms of texts are counted and weighed in batches of rows, and words are found by plain search first."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lodgelens.functions.text import has_word, lower_or_empty
from lodgelens.operators import encoders as E

# Made-up room names.
NAMES = ["Sea view room", "sea  view, Phòng 2", "x", None, "", "room room room", "Sea-view villa_1 é é"]


def test_terms_are_those_of_the_array_form(spark):
    df = spark.createDataFrame(list(enumerate(NAMES * 5)), "key long, name string").repartition(3)
    text = lower_or_empty("name")
    found = df.select("key", F.explode(E.terms(text)).alias("term")).collect()
    tf, df_of = {}, {}
    for key, term in found:
        tf[key, term] = tf.get((key, term), 0) + 1
    for _, term in tf:
        df_of[term] = df_of.get(term, 0) + 1
    total = {t: sum(n for (_, x), n in tf.items() if x == t) for t in df_of}
    kept = sorted(df_of, key=lambda t: (-total[t], t))[:6]
    vocabulary = E.fit_terms(df, text, min_df=3, vocab_size=6)
    assert vocabulary == pytest.approx({t: math.log((1 + len(NAMES) * 5) / (1 + df_of[t])) + 1 for t in kept})
    raw = {k: n * vocabulary[k[1]] for k, n in tf.items() if k[1] in vocabulary}
    norm = {key: math.sqrt(sum(w * w for (k, _), w in raw.items() if k == key)) for key, _ in raw}
    weights = E.weigh_terms(df, "key", text, vocabulary)
    assert {(r.key, r.term): r.weight for r in weights.collect()} == pytest.approx({k: w / norm[k[0]] for k, w in raw.items()})


def test_terms_are_weighed_without_a_shuffle(spark, capsys):
    E.weigh_terms(spark.range(5).select("id", F.lit("sea view").alias("name")), "id", F.col("name"), {"sea": 1.0}).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_patterns_run_only_on_texts_that_hold_the_words(spark, capsys):
    df = spark.createDataFrame([("sea view",), ("seaview",), ("views",), ("the view",), ("",)], "name string")
    assert [r[0] for r in df.select(has_word(F.col("name"), "view", "sea view")).collect()] == [True, False, False, True, False]
    df.select(has_word(F.col("name"), "view")).explain()
    assert "Contains" in capsys.readouterr().out
