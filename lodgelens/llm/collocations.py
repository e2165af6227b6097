"""Mining of word collocations from a weighted de Bruijn graph.

Every position of a piece of text gives one edge of the graph: the longest
gram that starts there, four words or what is left of the piece. An edge of
four words leads from the node of its first three to the node of its last
three; shorter edges are the corrections for the ends of pieces. The edges are
counted once. All shorter counts follow from them: a phrase occurs as often as
edges start with it. A phrase that nearly always goes on in one way lies on a
path without branches and is folded into the longer phrase.

Phrases under the least count can neither be collocations nor parts of one.
So words, pairs and then triples of words are counted first by their hash, and
edges end where a triple or pair is too rare. This keeps one-off edges out of
the shuffle and changes no wanted count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.session import stored, work_dir

LEAST_COUNT = 30
FOLD_SHARE = 80  # percent of a phrase's occurrences inside one longer phrase at which it is folded
TOP = 2000  # phrases reported per language
UNKNOWN_LANGUAGE = "und"

# Grams are counted by 40 bits of their hash. The frequent ones are marked in a table of 2 ** 26
# bits, 8 MB for every corpus. What shares a slot with a frequent gram is kept, which costs time
# but no correctness.
_COUNTED = np.uint64((1 << 40) - 1)
_TABLE_BITS = 26
_SLOTS_PER_ROW = 32_768  # of Spark's bitmap aggregate

_BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def pieces_of(text: str) -> list[list[bytes]]:
    """The words of every piece of ``text``, with A-Z in lower case."""
    return [words for piece in text.encode().lower().translate(_BREAKS).split(b"\n") if (words := piece.split())]


def _words(texts: list[str | None], langs: list[str]) -> tuple[list[bytes], list[str], np.ndarray, np.ndarray, np.ndarray]:
    """All words, their languages, the place of each piece's last word, and the hashes of words and of neighbouring pairs."""
    import xxhash

    words, spoken, lasts, seeds = [], [], [], []
    for text, lang in zip(texts, langs):
        start = len(words)
        for piece in pieces_of(text or ""):
            words += piece
            lasts.append(len(words) - 1)
        spoken += [lang] * (len(words) - start)
        seeds.append((xxhash.xxh3_64_intdigest(lang), len(words) - start))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    seed = np.repeat(np.array([s for s, _ in seeds], np.uint64), [n for _, n in seeds])
    mixed = lambda x: (x ^ (x >> np.uint64(31))) & _COUNTED
    return (words, spoken, np.array(lasts, np.int64), mixed(hashes * _MIX + seed),
            mixed((hashes[:-1] * _MIX + hashes[1:]) * _MIX + seed[:-1]))


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[tuple[list[str | None], list[str]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column(0).to_pylist(), part.column(1).to_pylist()


def _counts(hashes: np.ndarray) -> pa.RecordBatch:
    found, n = np.unique(hashes, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n, pa.int64())], ["hash", "n"])


def _words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts, langs in _slices(batches):
        words, _, lasts, single, pairs = _words(texts, langs)
        inside = np.ones(len(words), bool)
        inside[lasts] = False
        yield _counts(np.concatenate([single, pairs[inside[:-1]]]))


def _frequent(counted: DataFrame, least: int) -> np.ndarray:
    """One bit for every slot that holds a gram with at least ``least`` occurrences; ``counted`` has (hash, n)."""
    slot = F.col("hash") % (1 << _TABLE_BITS)
    rows = (counted.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .groupBy(F.floor(slot / _SLOTS_PER_ROW).cast("int").alias("at"))
            .agg(F.bitmap_construct_agg(slot % _SLOTS_PER_ROW).alias("bits")).collect())
    bits = np.zeros((1 << _TABLE_BITS) // 8, np.uint8)
    for row in rows:
        start = row["at"] * _SLOTS_PER_ROW // 8
        bits[start:start + _SLOTS_PER_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes & np.uint64((1 << _TABLE_BITS) - 1)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _frequent_from(bits: np.ndarray, lasts: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At which words a frequent pair starts, and the hashes of the triples that start there."""
    goes_on = np.append(_marked(bits, pairs), False)
    goes_on[lasts] = False
    triples = (pairs[:-1] * _MIX + pairs[1:]) * _MIX
    return goes_on, (triples ^ (triples >> np.uint64(31))) & _COUNTED


def edges(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, gram, n): how often each longest gram starts at a position, where rare grams end an edge.

    Counts of phrases with at least ``least`` occurrences can be derived from
    it exactly, and so can the number of words: rare words count as an empty gram.
    """
    spark = docs.sparkSession.sparkContext
    texts = docs.select(docs["text"].cast("string").alias("text"),
                        F.coalesce(docs["lang"].cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"))
    short = spark.broadcast(_frequent(texts.mapInArrow(_words_and_pairs, "hash BIGINT, n BIGINT"), least))

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, langs in _slices(batches):
            words, _, lasts, _, pairs = _words(texts, langs)
            if words:
                goes_on, found = _frequent_from(short.value, lasts, pairs)
                yield _counts(found[goes_on[:-2] & goes_on[1:-1]])

    held = spark.broadcast((short.value, _frequent(texts.mapInArrow(triples, "hash BIGINT, n BIGINT"), least)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, bits_of_triples = held.value
        for texts, langs in _slices(batches):
            words, spoken, lasts, single, pairs = _words(texts, langs)
            if not words:
                continue
            goes_on, found = _frequent_from(bits, lasts, pairs)
            third = np.zeros(len(words) + 1, bool)
            third[:len(found)] = _marked(bits_of_triples, found) & goes_on[:-2] & goes_on[1:-1]
            length = np.where(goes_on, 2 + third[:-1] + (third[:-1] & third[1:]), _marked(bits, single))
            counts = Counter((lang, b" ".join(words[i:i + k])) for i, (lang, k) in enumerate(zip(spoken, length.tolist())))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1].decode() for k in counts], pa.string()),
                 pa.array(counts.values(), pa.int64())], ["lang", "gram", "n"])

    return texts.mapInArrow(run, "lang STRING, gram STRING, n BIGINT").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _size(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def phrase_counts(graph: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(lang, phrase, size, n) of all phrases with at least ``least`` occurrences: the flow out of their node plus piece ends."""
    starts = graph.where("gram <> ''").select("lang", "n", "gram", F.explode(F.sequence(F.lit(1), _size("gram"))).alias("size"))
    return (starts.groupBy("lang", F.expr("substring_index(gram, ' ', size)").alias("phrase"), "size")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def unfolded(phrases: DataFrame, share: int = FOLD_SHARE) -> DataFrame:
    """Phrases of two words or more without those that one longer phrase covers to ``share`` percent.

    A longer phrase that covers another one does so through phrases of one word
    more, so comparing neighbouring sizes is enough.
    """
    inner = F.expr("explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)))")
    around = (phrases.where("size > 2").select("lang", "n", inner.alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    whole = F.col("n").cast("decimal(20,0)") * share
    return (phrases.where("size > 1").join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (F.col("around").cast("decimal(20,0)") * 100 < whole)).drop("around"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, share: int = FOLD_SHARE, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` collocations of every language.

    ``a`` counts a phrase of two to four words, ``l`` and ``r`` its two parts at
    the cut that binds them least, ``n`` all words of the language. The score
    is 2,000,000 a / (l + r), rounded down: 1,000,000 for parts that never occur
    apart. Ties go to the more frequent phrase, then to the first in byte
    order. Repeated rows count each for itself, null texts hold no words, and
    rows without a language count as ``und``. Other columns are not read.
    """
    folder = work_dir(docs.sparkSession, "collocations")
    graph = stored(edges(docs, least), f"{folder}/edges")
    phrases = stored(phrase_counts(graph, least), f"{folder}/phrases")
    words = graph.groupBy("lang").agg(F.sum("n").alias("words"))
    part = lambda name: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(name[0]))
    cuts = (unfolded(phrases, share).withColumnRenamed("n", "a")
            .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"),
                          "right": F.expr("substring_index(phrase, ' ', cut - size)")}))
    scored = cuts.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"]).withColumn(
        "score", F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (CAST(l AS DECIMAL(20, 0)) + r)").cast("bigint"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w")) \
        .select("lang", "phrase", "a", "w.l", "w.r", "w.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Each part of a language names its own best first, so that no task sorts a whole language.
    spread = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = (weakest.withColumn("rank", F.row_number().over(Window.partitionBy("lang", spread).orderBy(*order)))
            .where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
