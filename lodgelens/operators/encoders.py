"""Encoders fitted on training rows and applied unchanged to every row.

Fitted statistics are small (one number per column, one row per category
or term) and are joined back to the rows; Spark's adaptive execution
turns those joins into broadcasts when the fitted table is small.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelens.functions.text import WORD_CHARS
from lodgelens.operators.metrics import overall_percentiles

TOKEN_PATTERN = f"([{WORD_CHARS}]{{2,}})"


def _is_train(split: str = "split") -> Column:
    return F.col(split) == "train"


def fit_medians(df: DataFrame, cols: list[str], split: str = "split") -> dict[str, float | None]:
    """Exact training median of each column (NaN ignored): one number per column."""
    row = df.filter(_is_train(split)).agg(*[
        F.percentile(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")), 0.5).alias(c)
        for c in cols]).first()
    return row.asDict()


def impute(df: DataFrame, medians: dict[str, float | None], flags: list[str],
           categories: list[str]) -> DataFrame:
    """Fill numerics with the fitted medians, flags with 0 and categories with 'Unknown'."""
    fills = {c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) for c, m in medians.items()}
    fills.update({c: F.coalesce(F.col(c), F.lit(0)) for c in flags})
    fills.update({c: F.coalesce(F.col(c), F.lit("Unknown")) for c in categories})
    return df.withColumns(fills)


def fit_spread(df: DataFrame, cols: list[str], split: str = "split") -> dict[str, float | None]:
    """Population standard deviation of each column on training rows."""
    return df.filter(_is_train(split)).agg(*[F.stddev_pop(c).alias(c) for c in cols]).first().asDict()


def scale(df: DataFrame, spread: dict[str, float | None]) -> DataFrame:
    """Divide by the fitted spread without centring; a zero spread leaves the value."""
    return df.withColumns({c: F.col(c) if not s else F.col(c) / F.lit(float(s))
                           for c, s in spread.items()})


def one_hot_long(df: DataFrame, key: str, cols: list[str], split: str = "split") -> DataFrame:
    """(key, feature, category, 1.0) for values seen on training rows; unseen give no row."""
    long = df.select(key, split, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category")) for c in cols]))
        .alias("_f")).select(key, split, "_f.feature", "_f.category")
    vocab = long.filter(_is_train(split)).select("feature", "category").distinct()
    return long.join(vocab, ["feature", "category"], "left_semi").select(
        key, "feature", "category", F.lit(1.0).alias("value"))


def tokens(text: Column) -> Column:
    """Tokens of 2+ word characters."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 1)


def terms(text: Column) -> Column:
    """Tokens of 2+ word characters and pairs of adjacent tokens."""
    found = tokens(text)
    pairs = F.transform(F.arrays_zip(found, F.slice(F.concat(found, F.array(F.lit(None).cast("string"))),
                                                    2, 1_000_000_000)),
                        lambda z: F.concat_ws(" ", z["0"], z["1"]))
    pairs = F.filter(F.slice(pairs, 1, F.greatest(F.size(found) - 1, F.lit(0))), lambda x: x.isNotNull())
    return F.concat(found, pairs)


def _terms_of(batch: pa.RecordBatch) -> Iterator[list[str]]:
    """The tokens and pairs of adjacent tokens, as in :func:`terms`, of every row of a batch; ``tokens`` has them with spaces between."""
    for text in batch.column("tokens").to_numpy(zero_copy_only=False):
        found = text.split()
        yield found + [f"{a} {b}" for a, b in pairwise(found)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, df, total) within each batch: the rows that hold a term and its occurrences."""
    for batch in batches:
        rows, total = Counter(), Counter()
        for found in _terms_of(batch):
            rows.update(set(found))
            total.update(found)
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array([rows[t] for t in total], pa.int64()),
                                          pa.array(total.values(), pa.int64())], ["term", "df", "total"])


def fit_terms(train: DataFrame, text: Column, min_df: int = 3, vocab_size: int = 200, rows: int | None = None) -> dict[str, float]:
    """The idf of the most frequent terms that at least ``min_df`` rows hold; at most ``vocab_size`` terms.

    ``rows`` is the number of ``train`` rows, which are counted if it isn't given.
    """
    # Terms are counted within each batch of rows first, so that few rows per term are left to add up.
    counted = train.select(F.concat_ws(" ", tokens(text)).alias("tokens")).mapInArrow(_count_terms, "term string, df long, total long")
    stats = counted.groupBy("term").agg(F.sum("df").alias("df"), F.sum("total").alias("total")).filter(F.col("df") >= min_df)
    idf = F.log((1 + F.lit(float(train.count() if rows is None else rows))) / (1 + F.col("df"))) + 1
    return {r["term"]: r["idf"] for r in stats.orderBy(F.desc("total"), F.asc("term")).limit(vocab_size).select("term", idf.alias("idf")).collect()}


def weigh_terms(df: DataFrame, key: str, text: Column, vocabulary: dict[str, float]) -> DataFrame:
    """L2-normalised weights per (key, term) of the terms of a fitted ``vocabulary``; ``df`` has one row per key."""
    names = list(vocabulary)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {term: i for i, term in enumerate(names)}
        for batch in batches:
            rows, terms, weights = [], [], []
            for row, found in enumerate(_terms_of(batch)):
                raw = {t: n * vocabulary[t] for t, n in Counter(filter(vocabulary.__contains__, found)).items()}
                norm = math.sqrt(sum(w * w for w in raw.values()))
                rows.extend([row] * len(raw))
                terms.extend([places[t] for t in raw])
                weights.extend([w / norm for w in raw.values()])
            yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(rows, pa.int64())), pa.array(names, pa.string()).take(
                pa.array(terms, pa.int64())), pa.array(weights, pa.float64())], [key, "term", "weight"])

    schema = T.StructType([df.schema[key], T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())])
    return df.select(key, F.concat_ws(" ", tokens(text)).alias("tokens")).mapInArrow(weigh, schema)


def tfidf(df: DataFrame, key: str, text: Column, min_df: int = 3, vocab_size: int = 200,
          split: str = "split") -> DataFrame:
    """L2-normalised TF-IDF weights per (key, term) with vocabulary fitted on training rows."""
    return weigh_terms(df, key, text, fit_terms(df.filter(_is_train(split)), text, min_df, vocab_size))


def balanced_weights(train_labels: DataFrame, label: str, multipliers: dict[int, float] | None = None
                     ) -> DataFrame:
    """n / (k c) per label present, times an optional per-label multiplier."""
    counts = train_labels.groupBy(label).agg(F.count("*").alias("rows"))
    w = Window.partitionBy()
    out = counts.withColumns({"_n": F.sum("rows").over(w), "_k": F.count("*").over(w)})
    mult = F.lit(1.0)
    for lab, m in (multipliers or {}).items():
        mult = F.when(F.col(label) == lab, F.lit(float(m))).otherwise(mult)
    return out.select(label, "rows", (F.col("_n") / (F.col("_k") * F.col("rows")) * mult).alias("weight"))


def stars_key(col: str = "star_rating") -> Column:
    s = F.when(F.isnan(F.col(col)) | (F.col(col) == 0), F.lit(None)).otherwise(F.col(col))
    return F.coalesce(F.round(s, 2).cast("string"), F.lit("Unknown"))


def cap_at_quantile(df: DataFrame, col: str, q: float = 0.99, split: str = "split") -> DataFrame:
    """Cap the training target at its q-th percentile; other rows keep their value."""
    cap = overall_percentiles(df.filter(_is_train(split)), [("cap", F.col(col), q)])["cap"]
    out = df.withColumn("cap", F.lit(cap).cast("double"))
    return out.withColumn("target", F.when(_is_train(split), F.least(F.col(col), F.col("cap")))
                          .otherwise(F.col(col)))
