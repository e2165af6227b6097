"""Near-duplicate documents by an exact Jaccard join on word n-grams.

The join follows the prefix principle with adaptive multi-match prefixes.
All shingles stand in one global order, rare ones first. Two documents that
are similar enough share at least m shingles among the first ones of both,
where the prefix has to be longer the larger m is. A document with many
expected candidates gets a longer prefix and a larger m, so that only pairs
with m shared prefix shingles are compared.

Three things keep the work near-linear and the result whole:

- Shingles that occur in one document come first in the order and cannot be
  shared. A document with enough of them has no partner and leaves the join
  at once; most documents do.
- Documents with equal shingle sets are compared once.
- In a large group of near copies most documents are first linked to one
  central document. After that only pairs between different components can
  tell anything new, and only those are listed and compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.components import components
from lodgelens.session import stored, work_dir

WORDS = 5
PERCENT = 80  # least similarity

_CHUNK_SHINGLES = 500_000  # shingles that one map task gathers before it sends them on
_RANGE_CHARS = 8_000_000  # characters of text per range of shingle hashes
_SLICE_WORDS = 100_000  # words hashed at once
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        grown = np.full(2 * n, base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base][:n]


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text.

    A-Z is lower-cased and words are runs without white space. A text with
    fewer words gives one shingle, one without words none. Hashes are taken of
    all n-grams at once, as differences of a running polynomial sum.
    """
    parts = (text or "").encode().lower().split()
    found = []
    for start in range(0, max(1, len(parts) - words + 1) if parts else 0, _SLICE_WORDS):
        data = np.frombuffer(b" ".join(parts[start:start + _SLICE_WORDS + words - 1]), np.uint8)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
        gaps = np.flatnonzero(data == 32)
        first, last = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
        if len(first) >= words:
            first, last = first[:len(first) - words + 1], last[words - 1:]
        else:
            first, last = first[:1], last[-1:]
        h = (sums[last] - sums[first]) * _powers_of(pow(_BASE, -1, 1 << 64), len(data) + 1)[first]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        found.append(h ^ (h >> np.uint64(32)))
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


def _planes(hashes: np.ndarray) -> bytes:
    """Sorted hashes as four planes of 16 bits; the top plane of sorted numbers compresses to little."""
    return hashes.view(np.uint16).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint16).reshape(4, -1).T.copy().view(np.uint64).ravel()


_SENT = ("part INT, chunk BIGINT, doc_ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, set_keys ARRAY<BINARY>, "
         "hashes BINARY, owners BINARY, ranks BINARY")
_SENT_ARROW = pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                         ("sizes", pa.list_(pa.int64())), ("set_keys", pa.list_(pa.binary())),
                         ("hashes", pa.binary()), ("owners", pa.binary()), ("ranks", pa.binary())])


def _row(part: int, chunk: int, **values) -> dict:
    return dict.fromkeys(_SENT_ARROW.names) | {"part": part, "chunk": chunk} | values


def _send(ranges: int, words: int):
    """Map side: per chunk of documents one row of facts and, per hash range, its shingles with their owners."""
    edges = np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)

    def rows_of(chunk: int, ids: list, sets: list[np.ndarray]) -> list[dict]:
        sizes = [len(s) for s in sets]
        keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        hashes = np.concatenate(sets)
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)[order]
        cuts = [0, *np.searchsorted(hashes, edges), len(hashes)]
        rows = [_row(-1 - chunk % ranges, chunk, doc_ids=ids, sizes=sizes, set_keys=keys)]
        return rows + [_row(r, chunk, hashes=_planes(hashes[a:b]), owners=owners[a:b].tobytes())
                       for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        ids, sets, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                sets.append(shingles(text.as_py(), words))
                held += len(sets[-1]) + 1
                if held >= _CHUNK_SHINGLES:
                    yield pa.RecordBatch.from_pylist(rows_of(chunk, ids, sets), _SENT_ARROW)
                    chunk, ids, sets, held = chunk + 1, [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist(rows_of(chunk, ids, sets), _SENT_ARROW)

    return run


def _count(rows: pa.Table) -> pa.Table:
    """Per hash range: keep shingles of two documents or more, with a rank that grows with their frequency."""
    pa.default_memory_pool().release_unused()  # what the group before has left
    if rows["part"][0].as_py() < 0:
        return rows
    chunks = rows["chunk"].to_pylist()
    hashes = [_from_planes(x.as_py()) for x in rows["hashes"]]
    distinct, index, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    ranks = np.minimum(255, 4 * np.log2(counts)).astype(np.uint8)[index]
    shared, at, found = counts[index] > 1, 0, []
    for chunk, own, owners in zip(chunks, hashes, rows["owners"]):
        keep = shared[at:at + len(own)]
        if keep.any():
            found.append(_row(0, chunk, hashes=_planes(own[keep]), ranks=ranks[at:at + len(own)][keep].tobytes(),
                              owners=np.frombuffer(owners.as_py(), np.uint32)[keep].tobytes()))
        at += len(own)
    return pa.Table.from_pylist(found, _SENT_ARROW)


_SETS = "doc_id BIGINT, n_shingles BIGINT, set_key BINARY, shared ARRAY<BIGINT>, ranks ARRAY<INT>"
_SETS_ARROW = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                         ("shared", pa.list_(pa.int64())), ("ranks", pa.list_(pa.int32()))])


def _gather(percent: int):
    """Per chunk: each document's shared shingles in global order, if it has enough of them for any partner."""

    def run(rows: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # what the group before has left
        facts = next(r for r in rows.select(["doc_ids", "sizes", "set_keys"]).to_pylist() if r["doc_ids"] is not None)
        sent = rows.filter(rows["hashes"].is_valid())
        join = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts])
        hashes = join([_from_planes(x.as_py()) for x in sent["hashes"]], np.uint64)
        owners = join([np.frombuffer(x.as_py(), np.uint32) for x in sent["owners"]], np.uint32)
        ranks = join([np.frombuffer(x.as_py(), np.uint8) for x in sent["ranks"]], np.uint8)
        order = np.lexsort((hashes, ranks, owners))
        hashes, ranks, owners = hashes[order].view(np.int64), ranks[order], owners[order]
        cuts = np.searchsorted(owners, np.arange(len(facts["sizes"]) + 1))
        shared, shared_ranks = [], []
        for n, a, b in zip(facts["sizes"], cuts, cuts[1:]):
            enough = n and 100 * (b - a) >= percent * n
            shared.append(hashes[a:b] if enough else None)
            shared_ranks.append(ranks[a:b].astype(np.int32) if enough else None)
        return pa.table([facts["doc_ids"], facts["sizes"], facts["set_keys"], shared, shared_ranks], _SETS_ARROW)

    return run


def shingle_sets(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, set_key, shared, ranks) of every whole text.

    ``shared`` holds the shingles that other rows have too, in the global
    order by frequency and hash; it is null where they are too few for any
    similar partner. Texts are read once; hashes are moved once and the shared
    ones a second time.
    """
    docs = docs.select(docs["doc_id"].cast("bigint"), docs["text"].cast("string"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-chars // _RANGE_CHARS))
    return (docs.mapInArrow(_send(ranges, words), _SENT).groupBy("part").applyInArrow(_count, _SENT)
            .groupBy("chunk").applyInArrow(_gather(percent), _SETS))


def prefixes(sets: DataFrame, percent: int = PERCENT, most_matches: int = 3, candidates: int = 200) -> DataFrame:
    """(shingle, doc, pos, n, matches, own_share): the prefix shingles of every document.

    The expected number of candidates with m matches is at most the number of
    other documents met in the prefix, divided by m. A document takes the
    smallest m that brings this under ``candidates``, up to ``most_matches``.
    """
    schema = pa.schema([("shingle", pa.int64()), ("doc", pa.int64()), ("pos", pa.int64()), ("n", pa.int64()),
                        ("matches", pa.int32()), ("own_share", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, n, shared, ranks in zip(*(batch.column(i) for i in range(4))):
                n, shared = n.as_py(), shared.values.to_numpy()
                alone = n - len(shared)  # shingles of no other document stand first
                met = np.cumsum(2.0 ** (ranks.values.to_numpy() / 4))
                for matches in range(1, most_matches + 1):
                    end = min(len(shared), n + percent * n // -100 + matches - alone)
                    if end <= 0 or met[end - 1] / matches <= candidates:
                        break
                if end > 0:
                    columns = [shared[:end], np.full(end, doc.as_py()), alone + np.arange(end), np.full(end, n),
                               np.full(end, matches, np.int32), np.full(end, alone / n)]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], schema=schema)

    return sets.select("doc_id", "n_shingles", "shared", "ranks").mapInArrow(
        run, "shingle BIGINT, doc BIGINT, pos BIGINT, n BIGINT, matches INT, own_share DOUBLE")


def _possible(a: str, b: str, percent: int) -> Column:
    """Prefix entries ``a`` and ``b`` of one shingle can belong to a similar pair, by sizes and places."""
    c = lambda side, name: F.col(f"{side}.{name}")
    left = F.least(c(a, "n") - c(a, "pos"), c(b, "n") - c(b, "pos")) - 1
    return (((100 + percent) * (left + F.least(c(a, "matches"), c(b, "matches"))) >= percent * (c(a, "n") + c(b, "n")))
            & (100 * F.least(c(a, "n"), c(b, "n")) >= percent * F.greatest(c(a, "n"), c(b, "n"))))


def similar(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose shingle sets are similar enough."""
    side = lambda s: sets.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("shared").alias(f"set_{s}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where((100 + percent) * both >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"))


def central_links(entries: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """True links from documents to the central document that they share most prefix shingles with.

    The centre of a shingle is the document with the smallest share of
    shingles of its own, which in a group of near copies is the least edited.
    """
    centre = entries.groupBy("shingle").agg(
        F.min(F.struct("own_share", "doc", "pos", "n", "matches")).alias("c"), F.count("*").alias("docs")).where("docs > 1")
    votes = (entries.alias("x").join(centre.select("shingle", "c.*").alias("y"), F.col("x.shingle") == F.col("y.shingle"))
             .where((F.col("x.doc") != F.col("y.doc")) & _possible("x", "y", percent))
             .groupBy(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).agg(F.count("*").alias("votes")))
    pairs = votes.groupBy("a").agg(F.max_by("b", F.struct("votes", "b")).alias("b"))
    return similar(pairs, sets, percent)


def links_between(entries: DataFrame, labels: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """All links between documents of different components.

    ``labels`` (id, component) names components of several documents. Per
    shingle, the members of its largest component are only met by the others,
    never by each other.
    """
    marked = (entries.join(labels.withColumnRenamed("id", "doc"), "doc", "left")
              .withColumn("component", F.coalesce("component", "doc")))
    sizes = marked.groupBy("shingle", "component").agg(F.count("*").alias("docs"))
    main = (sizes.groupBy("shingle").agg(F.max(F.struct("docs", "component")).alias("m"), F.count("*").alias("parts"))
            .where("parts > 1").select("shingle", F.col("m.component").alias("main")))
    live = marked.join(main, "shingle")
    x, y = live.where("component <> main").alias("x"), live.alias("y")
    pairs = (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                    & ((F.col("y.component") == F.col("y.main")) | (F.col("x.doc") < F.col("y.doc")))
                    & _possible("x", "y", percent))
             .groupBy(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b"))
             .agg(F.count("*").alias("met"), F.min(F.least("x.matches", "y.matches")).alias("matches"))
             .where("met >= matches"))
    return similar(pairs.select("a", "b"), sets, percent)


def near_duplicates(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    Two documents are linked when their sets of word n-grams have a Jaccard
    similarity of at least ``percent`` per cent; component_id is the smallest
    doc_id that links lead to, the document's own included. Null, empty and
    blank texts have no shingles and are linked with nothing. Repeated rows
    give repeated results, rows without a doc_id are left out, and other
    columns are not read.
    """
    folder = work_dir(docs.sparkSession, "ngram_join")
    sets = stored(shingle_sets(docs.where("doc_id IS NOT NULL"), percent, words), f"{folder}/sets")
    # Stored, so that joins on it can split the rows of a large group of equal sets.
    first = stored(sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id")), f"{folder}/first")
    able = stored(sets.where("shared IS NOT NULL").join(first, "set_key").where("doc_id = first_id")
                  .dropDuplicates(["doc_id"]).drop("set_key", "first_id"), f"{folder}/able")
    entries = stored(prefixes(able, percent), f"{folder}/entries")
    near = stored(central_links(entries, able, percent), f"{folder}/central")
    rest = stored(links_between(entries, components(near), able, percent), f"{folder}/between")
    labels = components(near.unionByName(rest)).withColumnRenamed("id", "first_id")
    return (sets.select("doc_id", "n_shingles", "set_key").join(first, "set_key", "left").join(labels, "first_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id")).otherwise(F.col("doc_id")).alias("component_id")))
