"""Alignment of two tokenizers over the same texts.

A byte-level BPE vocabulary (A) and a sentencepiece vocabulary (B) cut a text
at different places. Wherever both end a token at the same byte, a group ends:
the A tokens of a group stand for the same bytes as its B tokens. Most groups
hold one token of each, so the alignment runs along a diagonal: at the current
shift between the two lists of token ends, blocks of doubling length are
compared and skipped while they are equal. Where they stop being equal, the
irregular group is resolved token by token, and the shift is set anew.

``link_support`` then tells how well each link between an A and a B token is
borne out by the whole corpus, which is what a vocabulary transfer needs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelens.llm.bpe import SPLIT_PATTERN, byte_alphabet
from lodgelens.session import stored, work_dir

# The most frequent links are looked up in a broadcast table of at most this many rows (16 bytes each).
FREQUENT_LINKS = 2_000_000


class TokenizerPair:
    """Both tokenizers, with the bytes that each token stands for."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        model = json.loads(byte_spec)
        alphabet = byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in model["model"]["vocab"].items()
                 if token not in {t["content"] for t in model.get("added_tokens", [])}}
        merged = [ranks[bytes(map(alphabet.__getitem__, "".join(m) if isinstance(m, list) else m.replace(" ", "")))]
                  for m in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level vocabulary don't follow the order of its merges")
        self._bytes = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.size_b = self._pieces.get_piece_size()
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace("▁", " ").encode()
                         for i, p in enumerate(map(self._pieces.id_to_piece, range(self.size_b)))]
        self._length_a = np.zeros(max(ranks.values()) + 1, np.uint32)
        for token, i in ranks.items():
            self._length_a[i] = len(token)
        self._length_b = np.array([len(b) for b in self._bytes_b], np.uint32)
        self.name_a = [str(i) for i in range(len(self._length_a))]
        self.name_b = [str(i) for i in range(self.size_b)]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """The tokens of ``text`` after one space; none where B doesn't give back the same bytes, as A always does."""
        b = self._pieces.encode(text)
        if not text or b"".join(map(self._bytes_b.__getitem__, b)) != (" " + text).encode():
            return [], []
        return self._bytes.encode_ordinary(" " + text), b

    def ends(self, a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Byte offsets at which the tokens end."""
        return self._length_a[a].cumsum(dtype=np.uint32), self._length_b[b].cumsum(dtype=np.uint32)


def stretches(ends_a: np.ndarray, ends_b: np.ndarray) -> Iterator[tuple[int, int, int, int, list[tuple[int, int]] | None]]:
    """(a_from, a_to, b_from, b_to, links) of every stretch, in order.

    ``links`` is None for a stretch of one-to-one groups. For an irregular group
    it lists the index pairs of tokens that share bytes. Both arrays rise
    strictly and end at the same offset.
    """
    x, y, width = ends_a.tobytes(), ends_b.tobytes(), ends_a.itemsize
    xs, ys, i, j = ends_a.tolist(), ends_b.tolist(), 0, 0
    total = len(xs)
    while i < total:
        i0, j0, step = i, j, 1
        while i < total and x[width * i:width * (i + step)] == y[width * j:width * (j + step)]:
            i, j, step = i + step, j + step, 2 * step
        if i >= total:
            yield i0, total, j0, len(ys), None
            return
        while step > 1:
            step //= 2
            if x[width * i:width * (i + step)] == y[width * j:width * (j + step)]:
                i, j = i + step, j + step
        if i > i0:
            yield i0, i, j0, j, None
        i0, j0, links = i, j, [(i, j)]
        while xs[i] != ys[j]:
            if xs[i] < ys[j]:
                i += 1
            else:
                j += 1
            links.append((i, j))
        i, j = i + 1, j + 1
        yield i0, i, j0, j, links


def align_text(pair: TokenizerPair, text: str) -> tuple[int, int, int, str, np.ndarray]:
    """(A tokens, B tokens, groups, groups as text, link of every pair of tokens that share bytes) of one text."""
    a, b = pair.encode(text)
    names_a, names_b = list(map(pair.name_a.__getitem__, a)), list(map(pair.name_b.__getitem__, b))
    written, linked_a, linked_b = [], [], []
    for a0, a1, b0, b1, links in stretches(*pair.ends(a, b)):
        if links is None:
            written += map("|".join, zip(names_a[a0:a1], names_b[b0:b1]))
            linked_a += a[a0:a1]
            linked_b += b[b0:b1]
        else:
            written.append(",".join(names_a[a0:a1]) + "|" + ",".join(names_b[b0:b1]))
            linked_a += [a[i] for i, _ in links]
            linked_b += [b[j] for _, j in links]
    return len(a), len(b), len(written), ";".join(written), np.array(linked_a, np.int64) * pair.size_b + np.array(linked_b, np.int64)


def read_model(path: str) -> bytes:
    """The sentencepiece file (about 0.5 MB), read once where the job is declared."""
    with open(path, "rb") as f:
        return f.read()


def vocabulary_size(piece_model: bytes) -> int:
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()


_pairs: dict[str, TokenizerPair] = {}


def _pair_of(byte_spec: str, piece_model: bytes) -> TokenizerPair:
    """One pair of tokenizers per worker process."""
    key = hashlib.sha256(byte_spec.encode() + piece_model).hexdigest()
    if key not in _pairs:
        _pairs[key] = TokenizerPair(byte_spec, piece_model)
    return _pairs[key]


def align(docs: DataFrame, byte_spec: str, piece_model: bytes, with_groups: bool = True) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, groups_sha256, links) of every whole text.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of A and B tokens, group by
    group; ``with_groups=False`` leaves it out and keeps its digest. ``links``
    holds every different pair of tokens that share bytes, as
    ``a * size of B's vocabulary + b``, with its number of occurrences. Texts that are
    null or empty, or that a tokenizer doesn't reproduce byte by byte, have no
    tokens, no links and an empty digest. Repeated rows are aligned each for
    itself; other columns are not read.
    """
    held = docs.sparkSession.sparkContext.broadcast((byte_spec, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair_of(*held.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                rows = [align_text(pair, text.as_py() or "") for text in part.column(1)]
                n_a, n_b, n_groups, groups, links = zip(*rows)
                counted = [np.unique(x, return_counts=True) for x in links]
                inner = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([c[0] for c in counted]), pa.int64()),
                     pa.array(np.concatenate([c[1] for c in counted]), pa.int32())], ["link", "times"])
                offsets = np.cumsum([0, *[len(c[0]) for c in counted]])
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                columns = {"doc_id": part.column(0), "n_a": pa.array(n_a, pa.int64()), "n_b": pa.array(n_b, pa.int64()),
                           "n_groups": pa.array(n_groups, pa.int64()), "groups_sha256": pa.array(digests, pa.string()),
                           "links": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), inner)}
                if with_groups:
                    columns["groups"] = pa.array(groups, pa.string())
                yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    schema = "doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, groups_sha256 STRING, links ARRAY<STRUCT<link: BIGINT, times: INT>>"
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"].cast("string")).mapInArrow(
        run, schema + (", groups STRING" if with_groups else ""))


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """(link, documents, best): in how many documents each link stands, and whether no other link of its A token has more."""
    counts = aligned.select(F.explode("links.link").alias("link")).groupBy("link").agg(F.count("*").alias("documents"))
    # An A token has at most as many links as B has tokens.
    most = F.max("documents").over(Window.partitionBy(F.expr(f"link div {size_b}")))
    return counts.withColumn("best", F.col("documents") == most)


def link_support(aligned: DataFrame, size_b: int, frequent: int = FREQUENT_LINKS) -> DataFrame:
    """``aligned`` with n_links, n_best and count_sum in place of links.

    ``n_links`` counts the links of a text, ``n_best`` those that are the most
    widespread of their A token in the whole corpus, ties included, and
    ``count_sum`` adds up the numbers of documents that hold each link.

    The ``frequent`` most widespread links are broadcast; the others, which few
    documents hold, are joined by a shuffle.
    """
    folder = work_dir(aligned.sparkSession, "alignment")
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), f"{folder}/aligned")
    counts = stored(link_counts(rows, size_b), f"{folder}/links")
    top = stored(counts.orderBy(F.desc("documents"), "link").limit(frequent), f"{folder}/frequent")
    links = rows.select("row", F.explode("links").alias("l")).select("row", "l.link", "l.times")
    found = links.join(F.broadcast(top), "link")
    rest = links.join(F.broadcast(top.select("link")), "link", "left_anti").join(
        counts.join(F.broadcast(top.select("link")), "link", "left_anti"), "link")
    sums = found.unionByName(rest).groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return rows.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
