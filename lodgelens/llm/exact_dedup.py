"""Exact deduplication by deterministic block naming.

Texts are compared without white space. Each is cut into blocks of fixed
size, and the distinct blocks of the whole corpus are sorted into integer
names: equal blocks get equal names, different blocks different ones. Then
adjacent names of a text are paired and the distinct pairs are sorted into
new integer names, until one name is left per text. Two texts end with the
same name after the same number of steps exactly when they are equal; no
step relies on a hash being free of collisions.

Only block texts are ever shuffled, once and after a map-side distinct;
all later steps move integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.session import stored, work_dir

BLOCK_CHARS = 4096
# A row is known by its doc_id and a fingerprint of its text, so that several texts under one id stay apart.
ROW = ["doc_id", "text_print"]
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """``text`` without spaces, tabs and line breaks; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, "")


def text_print(text: Column) -> Column:
    """The fingerprint that tells apart different texts under one doc_id; null counts as empty."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def _stored(df: DataFrame, folder: str, step: str) -> DataFrame:
    """``df`` written below ``folder`` and read again, so that names stay fixed if an executor is lost."""
    df.write.parquet(f"{folder}/{step}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{step}")


def _sorted_names(keys: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``keys`` with an integer ``name`` that grows in their sort order."""
    return (keys.repartitionByRange(*columns).sortWithinPartitions(*columns)
            .withColumn("name", F.monotonically_increasing_id()))


def block_names(docs: DataFrame, folder: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, text_print, pos, name, clash): the named blocks of every text; an empty text has one empty block.

    Blocks are sorted by a 64-bit fingerprint and, where different blocks
    share one, by their text. A fingerprint with one text stands for that text
    in the whole corpus, so its occurrences are named without moving the text
    again; the others are named by text.
    """
    blocks = F.regexp_extract_all("norm", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    placed = (docs.select(*ROW, without_white_space(F.col("text")).alias("norm"))
              .select(*ROW, F.posexplode(F.when(F.col("norm") == "", F.array(F.lit(""))).otherwise(blocks))
                      .alias("pos", "block"))
              .withColumn("print", F.xxhash64("block")))
    texts = placed.select("print", "block").distinct().groupBy("print").agg(F.count("*").alias("texts"))
    names = _stored(_sorted_names(texts, ["print"]), folder, "prints")
    shared = names.where("texts > 1").select("print")
    by_print = placed.select(*ROW, "pos", "print").join(names.where("texts = 1"), "print") \
        .select(*ROW, "pos", "name", F.lit(0).alias("clash"))
    if shared.isEmpty():
        return by_print
    clashing = placed.join(shared, "print", "left_semi")
    named = _stored(_sorted_names(clashing.select("print", "block").distinct(), ["print", "block"]), folder, "clashes")
    return by_print.unionByName(clashing.join(named, ["print", "block"])
                                .select(*ROW, "pos", "name", F.lit(1).alias("clash")))


def identities(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, text_print, steps, name, clash): equal texts, and only they, agree in the last three columns."""
    folder = work_dir(docs.sparkSession, "exact_dedup")
    level = _stored(block_names(docs, folder, block_chars), folder, "level-0")
    done, step = [], 0
    while True:
        longer = level.where("pos > 0").select(*ROW).distinct()
        if longer.isEmpty():
            return _union([*done, level.select(*ROW, F.lit(step).alias("steps"), "name", "clash")])
        done.append(level.join(longer, ROW, "left_anti")
                    .select(*ROW, F.lit(step).alias("steps"), "name", "clash"))
        side = lambda odd, c: F.max(F.when(F.col("pos") % 2 == odd, F.col(c)))
        pairs = (level.join(longer, ROW, "left_semi")
                 .groupBy(*ROW, F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                 .agg(side(0, "name").alias("a"), side(0, "clash").alias("a_clash"),
                      F.coalesce(side(1, "name"), F.lit(-1)).alias("b"),
                      F.coalesce(side(1, "clash"), F.lit(-1)).alias("b_clash")))
        step += 1
        pairs = _stored(pairs, folder, f"pairs-{step}")
        key = ["a", "a_clash", "b", "b_clash"]
        names = _stored(_sorted_names(pairs.select(*key).distinct(), key), folder, f"names-{step}")
        level = _stored(pairs.join(names, key).select(*ROW, "pos", "name", F.lit(0).alias("clash")),
                        folder, f"level-{step}")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for p in parts[1:]:
        whole = whole.unionByName(p)
    return whole


def grouped_rows(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, text_print, keep_id, group_size, kept, text_sha256) of every row of ``docs``.

    Texts that are equal without white space form a group; null counts as
    empty, and all empty texts are one group. The row with the most characters
    in its original text stays, then the one with the smallest doc_id; of several
    such texts under one doc_id only one stays. An exactly repeated row counts once, rows without a doc_id are left out, and
    other columns are not read.
    """
    rows = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .where("doc_id IS NOT NULL").withColumn("text_print", text_print(F.col("text"))))
    key = ["steps", "name", "clash"]
    facts = rows.select(*ROW, F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
                        F.sha2(without_white_space(F.col("text")), 256).alias("text_sha256")).distinct()
    members = identities(rows, block_chars).distinct().join(facts, ROW)
    best = members.groupBy(*key).agg(F.min(F.struct(-F.col("chars"), *ROW)).alias("best"),
                                     F.count("*").alias("group_size"))
    return members.join(best, key).select(
        *ROW, F.col("best.doc_id").alias("keep_id"), "group_size",
        ((F.col("doc_id") == F.col("best.doc_id")) & (F.col("text_print") == F.col("best.text_print"))).alias("kept"),
        "text_sha256")


def exact_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every row, as in ``grouped_rows``."""
    return grouped_rows(docs, block_chars).drop("text_print")
