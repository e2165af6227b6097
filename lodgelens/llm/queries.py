"""The corpus operators applied to the tables of a folder, with production parameters.

Every function takes ``(spark, tables_dir)`` and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm import (
    alignment, bpe, chat, collocations, exact_dedup, language, licenses, mixing, ngram_join, token_counts, toxicity,
    url_filters, vectors,
)
from lodgelens.session import stored, work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_file() -> str:
    """The sentencepiece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return bpe.encode(_table(spark, tables_dir, "documents"), bpe.read_spec(tokenizer_file()), with_ids=False)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone.

    A third of the documents, by a checksum of their id, is held out from
    training, so that accuracy can be measured on it.
    """
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_sample(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each group stays."""
    return exact_dedup.exact_groups(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more on five-word shingles."""
    return ngram_join.near_duplicates(_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability of every document for balanced source, language and topic weights."""
    return mixing.sampling_rates(_table(spark, tables_dir, "documents"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


# Hosts and paths that are allowed or blocked outright.
URL_RULES = [
    url_filters.Rule("allow", "org/"),
    url_filters.Rule("block", "example.org/es/"),
    url_filters.Rule("block", "example.org/en/1"),
    url_filters.Rule("allow", "com/fr/"),
    url_filters.Rule("block", "com/de/"),
]


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with the words that differ from the licence's own."""
    return licenses.find_notices(_table(spark, tables_dir, "documents"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as a training text for each of its participants."""
    return chat.perspectives(_table(spark, tables_dir, "conversations"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and documents by source and language after three batches of changes.

    Documents are booked on arrival with an estimate from their length,
    revised to the exact count once encoded, and taken out again when they are
    labelled toxic. A doc_id counts once, however often its row is repeated; rows
    that differ under one doc_id count as the largest of them.
    """
    folder = work_dir(spark, "token_totals")
    docs = _table(spark, tables_dir, "documents").where("doc_id IS NOT NULL")
    encoded = bpe.encode(docs, bpe.read_spec(tokenizer_file()), with_ids=False)
    exact = stored(encoded.groupBy("doc_id").agg(F.max("n_tokens").alias("n_tokens")), f"{folder}/exact")
    estimate = F.ceil(F.coalesce("n_chars", F.lit(0)) / 4).cast("bigint")
    facts = (docs.groupBy("doc_id").agg(F.max(F.struct(estimate.alias("estimate"), "source", "lang")).alias("largest"))
             .select("doc_id", "largest.*", F.lit("byte_bpe_50k").alias("tokenizer")))
    counted = facts.join(exact, "doc_id").withColumnRenamed("n_tokens", "tokens")
    toxic = _table(spark, tables_dir, "labels").where("toxic = 1").select("doc_id").distinct()
    totals = token_counts.TokenTotals(spark, f"{folder}/totals")
    totals.commit("arrival", facts.withColumn("change", F.lit("insert")).withColumn("tokens", F.col("estimate"))
                  .withColumn("old_tokens", F.lit(0)))
    totals.commit("encoding", counted.withColumn("change", F.lit("revise")).withColumn("old_tokens", F.col("estimate")))
    totals.commit("removal", counted.join(toxic, "doc_id", "left_semi").withColumn("change", F.lit("delete"))
                  .withColumn("old_tokens", F.lit(0)))
    return totals.read()


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels and judged from its text alone.

    A fifth of the documents, by a checksum of their id, is held out from training.
    """
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs.where(~held_out), labels.where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 most closely bound phrases of every language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of the byte-level and of the sentencepiece vocabulary line up in every document."""
    spec, model = bpe.read_spec(tokenizer_file()), alignment.read_model(piece_file())
    aligned = alignment.align(_table(spark, tables_dir, "documents"), spec, model, with_groups=False)
    return alignment.link_support(aligned, alignment.vocabulary_size(model)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
