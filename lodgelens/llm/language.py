"""Language identification for code-switched text with a linear-chain CRF.

Every word of a text gets a language. A word's evidence comes from its
affixes, its character n-grams and a lexicon of frequent words; learned
transition weights say how likely the language changes from one word to the
next. Forward-backward turns both into a probability per word and language,
and the language with the largest share of a text is the text's language.

The model is small (hashed features times languages) and is fitted on a
bounded sample of labelled rows; prediction reads every word of every text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"

# Longer runs of letters, as in scripts without spaces, take several places in the chain.
_WORDS = re.compile(r"[^\W\d_]{1,16}").findall
_CHAIN = 64  # words per chain; every word of a text belongs to exactly one chain
_KNOWN_WORDS = 200_000  # distinct words kept while a partition is read


def words_of(text: str) -> list[str]:
    """Lower-cased runs of letters, in parts of at most 16."""
    return _WORDS(text.lower())


def word_features(word: str, lexicon: dict[str, int], dim: int) -> list[int]:
    """Feature numbers of a word: up to three prefixes and suffixes, n-grams of two and three bytes, lexicon entry."""
    w, crc = word.encode(), zlib.crc32
    found = [crc(w[:1], 1), crc(w[:2], 1), crc(w[:3], 1), crc(w[-1:], 2), crc(w[-2:], 2), crc(w[-3:], 2)]
    found += [crc(w[i:i + 3]) for i in range(len(w) - 2)] + [crc(w[i:i + 2]) for i in range(len(w) - 1)]
    return [f % dim for f in found] + [dim + lexicon.get(word, len(lexicon))]


@dataclass
class ChainModel:
    """Weights of the fitted chain: per feature and language, and per pair of languages."""

    labels: list[str]
    lexicon: dict[str, int]
    dim: int
    emission: np.ndarray
    transition: np.ndarray
    _ids: dict[str, int] = field(default_factory=dict)
    _scores: np.ndarray | None = None

    def forget(self) -> None:
        """Let go of the words seen so far: workers live on after a job and would keep them."""
        self._ids, self._scores = {}, None

    def scores(self, words: list[str]) -> np.ndarray:
        """Emission scores (words x languages); words without a letter are left out."""
        get = self._ids.get
        ids = [get(w) for w in words]
        if None in ids:
            if len(self._ids) > _KNOWN_WORDS:
                self._ids.clear()
            new = [w for w in dict.fromkeys(words) if w not in self._ids]
            features = [word_features(w, self.lexicon, self.dim) for w in new]
            starts = np.cumsum([0, *map(len, features[:-1])])
            rows = np.add.reduceat(self.emission[[f for x in features for f in x]], starts, axis=0)
            rows[[not w.isalpha() and not any(map(str.isalpha, w)) for w in new]] = np.nan
            start = len(self._ids)
            if self._scores is None or start + len(new) > len(self._scores):
                grown = np.zeros((2 * (start + len(new)) + 1024, len(self.labels)), np.float32)
                if start:
                    grown[:start] = self._scores[:start]
                self._scores = grown
            self._scores[start:start + len(new)] = rows
            self._ids.update(zip(new, range(start, start + len(new))))
            ids = [get(w) for w in words]
        found = self._scores[ids]
        return found[~np.isnan(found[:, 0])] if len(found) else found


def forward_backward(scores: np.ndarray, real: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marginals of many chains at once.

    ``scores`` is (length, chains, labels) and ``real`` (length, chains) marks
    the words; padding stands at a chain's end. Returns the label marginals,
    the expected transition counts and the log-likelihood normalisers.
    """
    length, chains, k = scores.shape
    e = np.exp(scores - scores.max(2, keepdims=True))
    t = np.exp(transition)
    forward, scale = np.empty_like(e), np.ones((length, chains), e.dtype)
    a = e[0]
    for i in range(length):
        if i:
            step = (a @ t) * e[i]
            a = np.where(real[i][:, None], step, a)
        scale[i] = a.sum(1)
        a = a / scale[i][:, None]
        forward[i] = a
    backward = np.ones_like(e)
    pairs = np.zeros((k, k))
    b = np.ones((chains, k), e.dtype)
    for i in range(length - 1, 0, -1):
        right = e[i] * b / scale[i][:, None]
        on = real[i][:, None]
        pairs += (forward[i - 1] * on).T @ (right * on) * t
        b = np.where(on, right @ t.T, b)
        backward[i - 1] = b
    marginal = forward * backward
    marginal /= marginal.sum(2, keepdims=True)
    marginal *= real[:, :, None]
    log_z = (np.log(scale) + scores.max(2)) * real
    return marginal, pairs, log_z.sum(0)


def _chains(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(length, chains, labels) of consecutive words, padded at the end, and the mask of words."""
    n, k = scores.shape
    chains = -(-n // _CHAIN)
    padded = np.zeros((chains * _CHAIN, k), scores.dtype)
    padded[:n] = scores
    real = np.arange(chains * _CHAIN) < n
    return padded.reshape(chains, _CHAIN, k).transpose(1, 0, 2), real.reshape(chains, _CHAIN).T


def fit(texts: list[str], langs: list[str], dim: int = 1 << 15, lexicon_size: int = 4000, max_words: int = 160_000,
        sweeps: int = 60, seed: int = 7) -> ChainModel:
    """Fit the chain on labelled texts.

    Training chains are stretches of the sample's texts laid end to end in
    random order, so that they change language as code-switched text does;
    each language gives about as many stretches as any other.
    """
    labels = sorted(set(langs))
    rng = np.random.default_rng(seed)
    stretches: dict[str, list[list[str]]] = {lang: [] for lang in labels}
    for text, lang in zip(texts, langs):
        words = [w for w in words_of(text) if any(c.isalpha() for c in w)]
        stretches[lang] += [words[i:i + 16] for i in range(0, len(words), 16)]
    share = max_words // (16 * max(1, len(labels)))
    picked = []
    for y, lang in enumerate(labels):
        own = stretches[lang]
        picked += [(y, own[i]) for i in (rng.permutation(len(own))[:share] if own else [])]
    order = rng.permutation(len(picked))
    words = [w for i in order for w in picked[i][1]]
    truth = np.array([picked[i][0] for i in order for _ in picked[i][1]], np.int64)
    counts = Counter(words)
    lexicon = {w: i for i, (w, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:lexicon_size]) if n > 2}
    k, total = len(labels), dim + len(lexicon) + 1
    if not words or k == 1:
        return ChainModel(labels, lexicon, dim, np.zeros((total, k)), np.zeros((k, k)))

    vocabulary = {w: i for i, w in enumerate(counts)}
    flat = [word_features(w, lexicon, dim) for w in vocabulary]
    owner = np.repeat(np.arange(len(flat)), [len(x) for x in flat])
    feature = np.concatenate([np.array(x) for x in flat])
    used, feature = np.unique(feature, return_inverse=True)
    ids = np.array([vocabulary[w] for w in words])
    gold = np.eye(k)[truth]
    gold_pairs = np.zeros((k, k))
    inside = np.arange(1, len(truth)) % _CHAIN != 0
    np.add.at(gold_pairs, (truth[:-1][inside], truth[1:][inside]), 1)

    weights, transition = np.zeros((len(used), k)), np.zeros((k, k))
    speed_w, speed_t = np.full_like(weights, 1e-8), np.full((k, k), 1e-8)
    for _ in range(sweeps):
        by_word = np.stack([np.bincount(owner, weights[feature, y], len(flat)) for y in range(k)], 1)
        scores, real = _chains(by_word[ids])
        marginal, pairs, _ = forward_backward(scores, real, transition)
        miss = gold - marginal.transpose(1, 0, 2).reshape(-1, k)[:len(ids)]
        by_word = np.stack([np.bincount(ids, miss[:, y], len(flat)) for y in range(k)], 1)
        slope = np.stack([np.bincount(feature, by_word[owner, y], len(used)) for y in range(k)], 1) - 0.5 * weights
        turn = gold_pairs - pairs - 0.5 * transition
        speed_w += slope ** 2
        speed_t += turn ** 2
        weights += 0.3 * slope / np.sqrt(speed_w)
        transition += 0.3 * turn / np.sqrt(speed_t)
    emission = np.zeros((total, k))
    emission[used] = weights
    return ChainModel(labels, lexicon, dim, emission.astype(np.float32), transition.astype(np.float32))


def fit_sample(labelled: DataFrame, sample_docs: int = 2000, sample_chars: int = 2000) -> ChainModel:
    """Fit on at most ``sample_docs`` different texts of ``labelled`` (text, lang), chosen by a hash of text and language.

    Rows without a language or text teach nothing, and copies of a text count
    once. The first ``sample_chars`` characters of a sampled text are used. Only
    rows in a share of the hash range that holds about twice the sample are
    gathered, so what reaches the driver doesn't grow with the table.
    """
    rows = (labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
            .where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").withColumn("h", F.xxhash64("text", "lang")))
    texts = rows.agg(F.approx_count_distinct("h")).first()[0]
    edge = min(1.0, 2 * sample_docs / max(1, texts))
    picked = (rows.where(F.shiftrightunsigned("h", 11) < F.lit(edge * (1 << 53)))
              .select("h", F.substring("text", 1, sample_chars).alias("text"), "lang").dropDuplicates(["h"])
              .orderBy("h").limit(sample_docs).collect())
    return fit([r["text"] for r in picked], [r["lang"] for r in picked])


def judge(model: ChainModel, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """(language, score) of every text: the language with most of its words' probability, and that share."""
    none = np.zeros((0, len(model.labels)), np.float32)
    scored = [model.scores(words_of(t)) if t and model.labels else none for t in texts]
    langs, shares = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    full = [i for i, s in enumerate(scored) if len(s)]
    if full:
        parts = [_chains(scored[i]) for i in full]
        marginal, _, _ = forward_backward(np.concatenate([p[0] for p in parts], 1),
                                          np.concatenate([p[1] for p in parts], 1), model.transition)
        starts = np.cumsum([0, *[p[1].shape[1] for p in parts[:-1]]])
        totals = np.add.reduceat(marginal.sum(0, dtype=np.float64), starts, axis=0)
        for i, total in zip(full, totals):
            best = int(total.argmax())
            langs[i], shares[i] = model.labels[best], float(min(1.0, total[best] / total.sum()))
    return langs, shares


def identify(docs: DataFrame, model: ChainModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text of ``docs``.

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text when the training rows held no language. Ties go to the
    language first in alphabetical order. Repeated rows are judged each for
    itself, and only doc_id and text are read.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = held.value
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                langs, scores = judge(chain, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    ["doc_id", "lang_pred", "score"])
        chain.forget()
        pa.default_memory_pool().release_unused()

    return docs.select(docs["doc_id"].cast("bigint"), docs["text"].cast("string")).mapInArrow(
        run, "doc_id BIGINT, lang_pred STRING, score DOUBLE")
