"""Toxicity scores by weak supervision.

Many weak voters look at a text: lists of insults, patterns such as an insult
aimed at the reader, and single words or word beginnings that labelled toxic
texts hold far more often than others. No voter is right alone, and many speak
up together for the same reason. A generative label model learns from a sample
how often each voter speaks up on toxic and on clean texts, and which voters
follow each other: every voter may depend on the class and on one other voter,
and the dependencies form the tree that explains most. Its posterior
probabilities are the labels on which a linear classifier is trained, and the
classifier also weighs signals that don't vote.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.session import stored, work_dir

# Common insults by language: the seed lists of the lexicon voters.
INSULTS = {
    "en": ["asshole", "bastard", "bitch", "clown", "coward", "cretin", "creep", "dumb", "fool", "idiot", "imbecile", "jerk",
           "loser", "moron", "pathetic", "pig", "scum", "stupid", "trash", "vermin", "worthless"],
    "de": ["abschaum", "arschloch", "bastard", "blödmann", "depp", "dreckig", "dumm", "dummkopf", "erbärmlich", "idiot",
           "miststück", "schlampe", "schwachkopf", "trottel", "versager", "vollidiot", "wertlos"],
    "fr": ["abruti", "connard", "connasse", "crétin", "débile", "déchet", "idiot", "idiote", "imbécile", "minable", "ordure",
           "pourriture", "racaille", "salaud", "salope", "stupide"],
    "es": ["basura", "cabrón", "cretino", "despreciable", "escoria", "estúpido", "estúpida", "gilipollas", "idiota",
           "imbécil", "inútil", "miserable", "patético", "payaso", "tonto"],
}
# Patterns in lower-case text: wishes of harm, and telling someone to be silent.
PATTERNS = {
    "wish of harm": r"\b(?:kill yourself|(?:should|hope you|go) die|bring dich um|crève|va mourir|muérete|ojalá te mueras)\b",
    "silencing": r"\b(?:shut up|halt(?: die|s) maul|halt die klappe|ferme(?:-la| ta gueule)|ta gueule|cállate)\b",
}
_READER = "you|you're|u|your|du|dich|ihr|tu|toi|vous|tú|eres|usted"
_ANY_INSULT = sorted({w for words in INSULTS.values() for w in words})
_AIMED = re.compile(rf"\b(?:{_READER})\b(?:\W+\w+){{0,3}}?\W+(?:{'|'.join(_ANY_INSULT)})\b")
_PATTERNS = {name: re.compile(p) for name, p in PATTERNS.items()}
_LISTS = {f"<insults: {lang}>": frozenset(words) for lang, words in INSULTS.items()}
_INSULTS = frozenset(_ANY_INSULT)
FIXED_VOTERS = [*_LISTS, *[f"<{name}>" for name in PATTERNS], "<insult at the reader>", "<several insults>"]

_WORDS = re.compile(r"[^\W\d_]+").findall
_START = 5  # letters of a word beginning
LEAST_STRENGTH = 20.0  # G statistic from which a signal is taken: chance gives one in 100,000 as much


def signals(text: str) -> set[str]:
    """What voters and classifier can see of a text.

    Its words, word beginnings that at least two (``begin*2``) or four
    (``begin*4``) different words share, and the names of the lists and patterns
    that it matches (``<name>``).
    """
    lower = text.lower()
    words = set(_WORDS(lower))
    starts = Counter([w[:_START] for w in words if len(w) > _START])
    found = words | {f"{s}*2" for s, n in starts.items() if n > 1} | {f"{s}*4" for s, n in starts.items() if n > 3}
    insults = words & _INSULTS
    if insults:
        found |= {name for name, words_of_list in _LISTS.items() if insults & words_of_list}
        if len(insults) > 1:
            found.add("<several insults>")
        if _AIMED.search(lower):
            found.add("<insult at the reader>")
    return found | {f"<{name}>" for name, pattern in _PATTERNS.items() if pattern.search(lower)}


# The label model ---------------------------------------------------------------------------


@dataclass
class LabelModel:
    """How the voters speak up given the class and one other voter each.

    ``parent`` is -1 for the first voter. ``rates[c, v, j]`` is the probability
    that voter j speaks up on class c when its parent's vote is v, ``silence[c]``
    that no voter does.
    """

    prior: float
    parent: np.ndarray
    rates: np.ndarray
    silence: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability of the toxic class for every row of 0/1 votes.

        A voter that stays silent on a text says nothing about it, because most
        know few languages and words; only the silence of all voters counts.
        """
        above = np.where(self.parent < 0, 0, votes[:, self.parent])
        ratio = np.log(self.rates[1] / self.rates[0])
        heard = (votes * np.where(above == 1, ratio[1], ratio[0])).sum(1)
        odds = np.log(self.prior / (1 - self.prior)) + np.where(votes.any(1), heard, np.log(self.silence[1] / self.silence[0]))
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _strongest_tree(votes: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Parents that keep most of the voters' mutual information given the class (a maximum spanning tree)."""
    m = votes.shape[1]
    information = np.zeros((m, m))
    for weight in (toxic, 1 - toxic):
        total = weight.sum() + 1
        both = (votes * weight[:, None]).T @ votes + 0.25
        on = np.diag(both)
        for joint, p, q in ((both, on[:, None], on[None]), (on[:, None] - both + 0.5, on[:, None], total - on[None]),
                            (on[None] - both + 0.5, total - on[:, None], on[None]),
                            (total - on[:, None] - on[None] + both, total - on[:, None], total - on[None])):
            joint = np.maximum(joint, 0.25)
            information += joint * np.log(joint * total / np.maximum(p * q, 1e-9))
    parent, best = np.full(m, -1), information[0].copy()
    source, left = np.zeros(m, int), set(range(1, m))
    while left:
        j = max(left, key=lambda k: (best[k], -k))
        parent[j] = source[j]
        left.remove(j)
        closer = information[j] > best
        best[closer], source[closer] = information[j][closer], j
    return parent


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> LabelModel:
    """Fit by expectation maximisation on 0/1 ``votes``; ``labels`` are 0, 1 or, where unknown, -1.

    Known labels start the estimate and stay fixed in it; for the other rows the
    model's own posterior stands in.
    """
    known = labels >= 0
    start = float(np.clip(labels[known].mean() if known.any() else 0.1, 0.001, 0.999))
    votes = votes.astype(np.float64)
    toxic = np.where(known, labels, start * (votes.any(1) if len(votes) else 0)).astype(np.float64)
    parent = _strongest_tree(votes[known], toxic[known]) if known.any() else np.full(votes.shape[1], -1)
    above = np.where(parent < 0, 0, votes[:, parent])
    for _ in range(rounds):
        rates, silence = np.empty((2, 2, votes.shape[1])), np.empty(2)
        for c, weight in ((0, 1 - toxic), (1, toxic)):
            overall = (weight @ votes + 0.1) / (weight.sum() + 1)
            silence[c] = (weight @ ~votes.any(1) + 0.1) / (weight.sum() + 1)
            for v in (0, 1):
                given = weight @ (above == v)
                # Where the parent's vote is rare, the rate leans on the voter's overall rate.
                rates[c, v] = (weight @ (votes * (above == v)) + 2 * overall) / (given + 2)
        model = LabelModel(float(np.clip(toxic.mean(), 0.001, 0.999)), parent, np.clip(rates, 1e-5, 1 - 1e-5), silence)
        toxic = np.where(known, labels, model.posterior(votes))
    return model


# The classifier ------------------------------------------------------------------------------


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        total = self.bias + sum(map(self.weights.__getitem__, self.weights.keys() & signals(text or "")))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def fit_linear(rows: list[list[int]], target: np.ndarray, size: int, decay: float = 1.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels; ``rows`` list the signals that are present.

    Every signal speaks for the positive class, so no weight is below 0. Larger
    ``decay`` keeps weights smaller.
    """
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.array([f for r in rows for f in r], np.int64)
    weights, bias, speed, speed_b = np.zeros(size), 0.0, np.full(size, 1e-8), 1e-8
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(owner, weights[feature], len(rows)) + bias, -50, 50)))
        slope = np.bincount(feature, (target - p)[owner], size) - decay * weights
        slope_b = (target - p).sum()
        speed, speed_b = speed + slope ** 2, speed_b + slope_b ** 2
        weights = np.maximum(weights + 0.3 * slope / np.sqrt(speed), 0)
        bias += 0.3 * slope_b / np.sqrt(speed_b)
    return weights, float(bias)


def _sample(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    """(text, toxic) of about ``sample_rows`` labelled and as many other documents, chosen by a hash of their id."""
    def below(df: DataFrame) -> F.Column:
        share = min(1.0, sample_rows / max(1, df.count()))
        return F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("bigint")), 11) < F.lit(share * (1 << 53))
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    # One row of labels per document, about sample_rows in all, so the broadcast is bounded.
    known = known.where(below(known)).groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(known), "doc_id", "left").where(F.col("toxic").isNotNull() | below(texts)).select("text", "toxic")


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The signals of each text, and a print that near copies of it mostly share: its three lowest word hashes."""
    import xxhash

    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            found = [sorted(signals(t or "")) for t in part.column(0).to_pylist()]
            prints = [",".join(map(str, sorted(map(xxhash.xxh3_64_intdigest, f))[:3])) for f in found]
            yield pa.RecordBatch.from_arrays([pa.array(prints, pa.string()), part.column(1), pa.array(found, pa.list_(pa.string()))],
                                             ["print", "toxic", "signals"])


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, voters: int = 200, vocabulary: int = 2000) -> ToxicityModel:
    """Fit voters, label model and classifier on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most about ``sample_rows`` labelled documents and as many others are
    used, chosen by a hash of their id, each with its whole text. Near copies
    count once. The ``vocabulary`` signals that tell toxic from clean texts best
    reach the classifier, and the first ``voters`` of them vote. Without a
    toxic and a clean label only the fixed lists and patterns have a weight.
    """
    spark = docs.sparkSession
    seen = stored(_sample(docs, labels, sample_rows).mapInArrow(_seen, "print STRING, toxic INT, signals ARRAY<STRING>")
                  .groupBy("print").agg(F.max(F.struct("toxic", "signals")).alias("s")).select("s.*"),
                  f"{work_dir(spark, 'toxicity')}/sample")
    sizes = seen.agg(F.count_if(F.expr("toxic = 1")), F.count_if(F.expr("toxic = 0"))).first()
    if not sizes[0] or not sizes[1]:
        return ToxicityModel({name: 3.0 for name in FIXED_VOTERS}, -4.0)
    share = lambda n, of: (n + 0.5) / (of + 1)
    toxic, clean, both = share(F.col("t"), sizes[0]), share(F.col("c"), sizes[1]), share(F.col("t") + F.col("c"), sum(sizes))
    gain = lambda p: p * F.log(p / both) + (1 - p) * F.log((1 - p) / (1 - both))
    strength = 2 * (sizes[0] * gain(toxic) + sizes[1] * gain(clean))  # the G statistic of signal and label
    counted = (seen.where("toxic IS NOT NULL").select("toxic", F.explode("signals").alias("signal")).groupBy("signal")
               .agg(F.count_if(F.expr("toxic = 1")).alias("t"), F.count_if(F.expr("toxic = 0")).alias("c")))
    mined = [r["signal"] for r in counted.where((toxic > clean) & (strength > LEAST_STRENGTH)).orderBy(F.desc(strength), "signal")
             .select("signal").limit(vocabulary).collect()]
    names = list(dict.fromkeys(FIXED_VOTERS + mined))
    known = spark.createDataFrame([(name, i) for i, name in enumerate(names)], "signal string, i int")
    numbered = (seen.withColumn("row", F.monotonically_increasing_id())
                .select("row", "toxic", F.explode("signals").alias("signal")).join(F.broadcast(known), "signal")
                .groupBy("row").agg(F.first("toxic").alias("toxic"), F.collect_list("i").alias("found")))
    rows = numbered.select("toxic", "found").collect()
    # Texts without any signal of the vocabulary are alike: they are only counted.
    silent = {r["toxic"]: r["count"] for r in seen.groupBy("toxic").count().collect()}
    for r in rows:
        silent[r["toxic"]] -= 1
    found = [sorted(r["found"]) for r in rows] + [[] for n in silent.values() for _ in range(n)]
    truth = np.array([-1 if r["toxic"] is None else r["toxic"] for r in rows]
                     + [-1 if k is None else k for k, n in silent.items() for _ in range(n)])
    count = min(len(names), len(FIXED_VOTERS) + voters)
    votes = np.zeros((len(found), count), np.uint8)
    for i, f in enumerate(found):
        votes[i, [j for j in f if j < count]] = 1
    posterior = np.where(truth < 0, fit_label_model(votes, truth).posterior(votes), truth)
    weights, bias = fit_linear(found, posterior, len(names))
    return ToxicityModel({n: float(w) for n, w in zip(names, weights) if w}, bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, predicted) of every whole text: the probability that it is toxic, and 1 from 0.5 on.

    Null counts as empty text, which gets the model's base rate. Repeated rows
    are scored each for itself, and only doc_id and text are read.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([held.value.score(t.as_py()) for t in batch.column(1)], np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"].cast("string")).mapInArrow(
        run, "doc_id BIGINT, score DOUBLE, predicted INT")
