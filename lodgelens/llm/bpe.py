"""Byte-pair encoding and decoding by dynamic programming over prefixes.

A piece of text is encoded left to right. For every prefix there is exactly
one token that can end the encoding of that prefix, because the encoding of
a prefix never depends on what follows it. That token is found among the
vocabulary tokens that are suffixes of the prefix: it is the one that is
compatible with the last token of the prefix left of it. Following the
stored last tokens back from the end gives the ids. The work is linear in
the length of the piece, also for a piece of a million equal letters.

Two neighbouring tokens are compatible when byte-pair merging of their
joined bytes never crosses the boundary between them.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# How byte-level tokenizers cut text before merging: contractions, words, numbers,
# other symbols (each with one leading space) and runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same split in the faster standard engine, for texts without the few characters that its
# classes treat differently, such as numbers that aren't decimal digits.
_FAST_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""

# Encoded pieces kept per Python worker; longer pieces are rare and not kept. Where the ids
# themselves are returned, they need the memory: half as many are kept then, for one partition.
CACHE_PIECES = 300_000
CACHE_PIECE_CHARS = 40

_NEVER = float("inf")


# Anything outside these ranges (Latin, Greek's start, Cyrillic, common punctuation, without
# numbers such as superscripts) sends a text to the full engine.
_UNCOMMON = re.compile("[^\\x00-\\x1b\\x20-\\xb1\\xb4-\\xb8\\xba\\xbb\\xbf-\u0377\u0400-\u052f\u2010-\u2027]")


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in character of every byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from code point 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(rest)}}


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE vocabulary in ``tokenizers`` JSON form."""

    def __init__(self, spec: str):
        import ahocorasick
        import regex

        model = json.loads(spec)
        alphabet = byte_alphabet()
        vocab = {bytes(alphabet[c] for c in token): i for token, i in model["model"]["vocab"].items()}
        self.bytes_of = {i: token for token, i in vocab.items()}
        self._merge_rank: dict[tuple[int, int], int] = {}
        # Parts of a token at its right (left) edge, each with the rank of the merge that absorbs it.
        self._right = {i: [(i, _NEVER)] for i in self.bytes_of}
        self._left = {i: [(i, _NEVER)] for i in self.bytes_of}
        reachable = {i for token, i in vocab.items() if len(token) == 1}
        to_bytes = lambda text: bytes(alphabet[c] for c in text)
        for rank, merge in enumerate(model["model"]["merges"]):
            first, second = merge if isinstance(merge, list) else merge.split(" ")
            a, b = vocab[to_bytes(first)], vocab[to_bytes(second)]
            joined = vocab[to_bytes(first + second)]
            if (a, b) in self._merge_rank:
                continue
            if joined not in reachable and self._boundary_holds(a, b, rank):
                reachable.add(joined)
                self._right[joined] += [(p, min(end, rank)) for p, end in self._right[b]]
                self._left[joined] += [(p, min(end, rank)) for p, end in self._left[a]]
            self._merge_rank[(a, b)] = rank
        self._compatible: dict[int, bool] = {}  # by first id * 2**32 + second id
        self._suffixes = ahocorasick.Automaton()
        for token, i in vocab.items():
            if i in reachable:
                self._suffixes.add_word(token.decode("latin-1"), (len(token), i))
        self._suffixes.make_automaton()

        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.bytes_of.update({i: text.encode() for text, i in self.special.items()})
        self._special_split = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._fast_pieces = re.compile(_FAST_PATTERN).findall
        self._uncommon = _UNCOMMON.search
        self._cache: dict[str, tuple[str, bytes]] = {}
        self.most_pieces = CACHE_PIECES

    def _boundary_holds(self, a: int, b: int, before: float) -> bool:
        """No merge of a rank under ``before`` joins a right part of ``a`` with a left part of ``b``.

        At equal rank the leftmost pair merges first, so the part of ``a`` must
        outlive the merge, while the part of ``b`` may be due at the same rank.
        """
        ranks = self._merge_rank
        for x, x_end in self._right[a]:
            for y, y_end in self._left[b]:
                rank = ranks.get((x, y))
                if rank is not None and rank < before and rank < x_end and rank <= y_end:
                    return False
        return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece: the unique last token of every prefix, then back from the end."""
        last, size = [-1], [0]
        known = self._compatible
        for end, (length, token) in self._suffixes.iter(piece.decode("latin-1")):
            if end + 1 < len(last):  # this prefix has its token
                continue
            before = last[end + 1 - length]
            if before >= 0:
                pair = before << 32 | token
                fits = known.get(pair)
                if fits is None:
                    if len(known) > 3 * self.most_pieces:
                        known.clear()
                    fits = known[pair] = self._boundary_holds(before, token, _NEVER)
                if not fits:
                    continue
            last.append(token)
            size.append(length)
        ids, at = [], len(piece)
        while at:
            ids.append(last[at])
            at -= size[at]
        return ids[::-1]

    def _entry(self, piece: str) -> tuple[str, bytes]:
        """(ids as decimal text, bytes that they decode to) of one piece."""
        ids = self.encode_piece(piece.encode())
        entry = ",".join(map(str, ids)), b"".join(map(self.bytes_of.__getitem__, ids))
        if len(piece) <= CACHE_PIECE_CHARS:
            if len(self._cache) >= self.most_pieces:
                self._cache.clear()
            self._cache[piece] = entry
        return entry

    def entries(self, text: str) -> list[tuple[str, bytes]]:
        """The entries of all pieces of ``text``; the text of a special token is one piece."""
        parts = [text]
        if self._special_split is not None and any(s in text for s in self.special):
            parts = self._special_split.split(text)
        known, found = self._cache.get, []
        for part in parts:
            if part in self.special:
                i = self.special[part]
                found.append((str(i), self.bytes_of[i]))
                continue
            pieces = self._pieces(part) if self._uncommon(part) else self._fast_pieces(part)
            found += [known(p) or self._entry(p) for p in pieces]
        return found

    def forget(self) -> None:
        """Let go of the pieces seen so far: workers live on after a job and would keep them."""
        self._cache, self._compatible = {}, {}

    def encode(self, text: str) -> list[int]:
        return [int(i) for ids, _ in self.entries(text) for i in ids.split(",")]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_codecs: dict[str, BytePairCodec] = {}


def codec_of(spec: str) -> BytePairCodec:
    """One codec per worker process and vocabulary."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = BytePairCodec(spec)
    return _codecs[key]


def read_spec(path: str) -> str:
    """The tokenizer file (about 1.5 MB), read once where the job is declared."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, spec: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, ids array<int>, n_tokens, ids_sha256, decoded_sha256) of every whole text.

    Null counts as empty text, which has no ids. Repeated rows are encoded
    each for itself; other columns are not read. ``with_ids=False`` leaves
    out the ids themselves. The digests are of the ids as decimal numbers
    joined by commas and of the text that the ids decode to.
    """
    held = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(held.value)
        codec.most_pieces = CACHE_PIECES // 2 if with_ids else CACHE_PIECES
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = []
                for text in part.column(1):
                    entries = codec.entries(text.as_py() or "")
                    ids = ",".join([e[0] for e in entries])
                    decoded = b"".join([e[1] for e in entries]).decode("utf-8", "replace")
                    rows.append((ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                                 hashlib.sha256(decoded.encode()).hexdigest(),
                                 np.array(ids.split(","), np.int32) if with_ids and ids else np.zeros(0, np.int32)))
                n, ids_sha, text_sha, ids = zip(*rows)
                columns = [part.column(0), pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()),
                           pa.array(text_sha, pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if with_ids:
                    ends = pa.array(np.cumsum([0, *n]), pa.int32())
                    columns, names = [*columns, pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)
        if with_ids:
            codec.forget()
        pa.default_memory_pool().release_unused()

    schema = "doc_id BIGINT, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING"
    return docs.select(docs["doc_id"].cast("bigint"), docs["text"].cast("string")).mapInArrow(
        run, schema + (", ids ARRAY<INT>" if with_ids else ""))
