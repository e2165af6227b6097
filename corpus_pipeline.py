"""The corpus pipeline: from raw documents to encoded training text.

Stages, each on what the one before it kept:

1. ``language``: documents without a recognisable language go.
2. ``exact_copies``: one document of each group of equal texts stays.
3. ``near_copies``: one document of each group of similar texts stays.
4. ``mixture``: documents are sampled to balanced source, language and topic weights.
5. ``encoding``: every document that is left is encoded for training.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import bpe, exact_dedup, language, mixing, ngram_join
from lodgelens.llm.queries import tokenizer_file
from lodgelens.session import work_dir

LEAST_LANGUAGE_SCORE = 0.4


def _row_id() -> Column:
    """A number for each doc_id and text, because one id may stand for several texts; null without a doc_id."""
    return F.when(F.col("doc_id").isNotNull(), F.xxhash64(F.col("doc_id").cast("bigint"), exact_dedup.text_print(F.col("text"))))


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with row ids in place of doc_ids."""
    return docs.withColumn("doc_id", _row_id())


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose row id isn't the doc_id of a row in ``dropped``.

    The ids are written first, so that Spark knows their size: few enough are
    broadcast, and the texts then stay where they are.
    """
    ids = _stored(dropped.select(F.col("doc_id").alias("_dropped_id")).distinct(), "dropped")
    return docs.join(ids, _row_id() == F.col("_dropped_id"), "left_anti")


def recognised_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language stays unclear."""
    found = language.identify(_by_row(docs), language.fit_sample(docs))
    return _without(docs, found.where((F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the longest original of each group of equal texts, and repeated rows once."""
    copies = exact_dedup.grouped_rows(docs).where("NOT kept").select(F.xxhash64(*exact_dedup.ROW).alias("doc_id"))
    kept = _without(docs, copies)
    repeated = _stored(docs.groupBy(_row_id().alias("_repeated_id")).count()
                       .where("count > 1 AND _repeated_id IS NOT NULL").select("_repeated_id"), "repeated")
    if repeated.isEmpty():
        return kept
    same = _row_id() == F.col("_repeated_id")
    return kept.join(repeated, same, "left_anti").unionByName(
        kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of linked texts."""
    found = ngram_join.near_duplicates(_by_row(docs)).withColumnRenamed("doc_id", "row_id")
    names = docs.select(_row_id().alias("row_id"), F.col("doc_id").cast("bigint").alias("doc_id"))
    members = _stored(found.join(names, "row_id").select("row_id", "doc_id", "component_id"), "near_copies")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_id")).alias("first")).select("first.row_id")
    return _without(docs, members.join(first, "row_id", "left_anti").select(F.col("row_id").alias("doc_id")))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents to the target weights."""
    return _without(docs, mixing.sampling_rates(_by_row(docs)).where("NOT sampled"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return bpe.encode(docs, bpe.read_spec(tokenizer_file()))


STAGES = [
    ("language", recognised_languages),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("mixture", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's output is a Parquet table that the next one reads."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
