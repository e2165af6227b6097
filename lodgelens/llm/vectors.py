"""Near-duplicate embeddings by p-stable hashing with exact cosine checks.

Vectors are normalised. Each of several tables projects them on random
normal directions and quantises the projections; vectors at a small Euclidean
distance fall into the same cell of a table with high probability. The members
of a cell are compared exactly, in blocks of bounded size, by matrix products.
A pair that meets in several tables counts in the first of them. Equal vectors
are compared once, with their number.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.components import components
from lodgelens.session import stored, work_dir

TABLES = 20
PROJECTIONS = 9
WIDTH = 2.0  # of a quantisation step, for vectors of length 1 and standard normal directions
BLOCK = 500  # members of a cell compared at once


def cells(unit: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH,
          seed: int = 11) -> np.ndarray:
    """(vectors x tables) 64-bit names of the cells that unit vectors fall into."""
    rng = np.random.default_rng([seed, unit.shape[1]])
    directions = rng.standard_normal((unit.shape[1], tables * projections))
    steps = np.floor((unit @ directions) / width + rng.random(tables * projections)).astype(np.int64).view(np.uint64)
    mix = rng.integers(1, 1 << 63, tables * projections, dtype=np.uint64) | np.uint64(1)
    named = (steps * mix).reshape(len(unit), tables, projections).sum(2, dtype=np.uint64)
    return (named ^ (named >> np.uint64(29))).view(np.int64)


_HASHED = pa.schema([("vec_id", pa.int64()), ("unit", pa.list_(pa.float64())), ("names", pa.list_(pa.int64())),
                     ("print", pa.string())])


def hashed(vectors: DataFrame) -> DataFrame:
    """(vec_id, unit, names, print) of every usable vector: not null or zero, all components finite."""

    def run(batches):
        for batch in batches:
            rows = [(i, np.array(v, np.float64)) for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    if v and None not in v]
            rows = [(i, v / np.abs(v).max()) for i, v in rows if np.isfinite(v).all() and v.any()]
            for size in {len(v) for _, v in rows}:
                ids, own = zip(*[(i, v) for i, v in rows if len(v) == size])
                unit = np.stack(own)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(list(unit), pa.list_(pa.float64())),
                     pa.array(list(cells(unit)), pa.list_(pa.int64())),
                     pa.array([hashlib.blake2b(v.tobytes(), digest_size=16).hexdigest() for v in unit])], schema=_HASHED)

    return vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).mapInArrow(
        run, "vec_id BIGINT, unit ARRAY<DOUBLE>, names ARRAY<BIGINT>, print STRING")


def _compare(least: float):
    """Compare one block of a cell with itself or with another block of the cell."""

    def run(rows: pa.Table) -> pa.Table:
        own = rows["own_block"].to_numpy()
        order = np.lexsort((rows["vec_id"].to_numpy(), own))
        rows, own = rows.take(pa.array(order)), own[order]
        ids = rows["vec_id"].to_numpy()
        table, first, second = (rows[c][0].as_py() for c in ("table", "block_a", "block_b"))
        a, b = own == first, own == second
        matrix = lambda c: rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        unit, names = matrix("unit"), matrix("names")
        near = unit[a] @ unit[b].T >= least
        if first == second:
            near = np.triu(near, 1)
        x, y = np.nonzero(near)
        x, y = np.flatnonzero(a)[x], np.flatnonzero(b)[y]
        new = np.ones(len(x), bool)
        for t in range(table):
            new &= names[x, t] != names[y, t]
        x, y = x[new], y[new]
        copies = rows["copies"].to_numpy()
        links = np.bincount(np.concatenate([x, y]), copies[np.concatenate([y, x])], len(ids)).astype(np.int64)
        # The smallest neighbour of each vector, repeated until it settles: links within the block pair as a few rows.
        low = np.arange(len(ids))
        while len(x):
            before = low.copy()
            np.minimum.at(low, x, low[y])
            np.minimum.at(low, y, low[x])
            low = low[low]
            if (low == before).all():
                break
        found = links > 0
        return pa.table({"vec_id": ids[found], "links": links[found], "near_id": ids[low[found]]})

    return run


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors``.

    Two vectors are linked when a table brings them together and their cosine
    in double precision is at least ``least_cosine``; vectors of different
    lengths never are. component_id is the smallest vec_id that links lead to
    and kept marks it. Null, zero and non-finite vectors have no links. Exactly
    repeated rows count once, and other columns are not read.

    The blocks of a large cell are compared pair by pair in separate tasks, so
    no task holds more than two blocks, however many vectors are alike.
    """
    folder = work_dir(vectors.sparkSession, "vectors")
    usable = stored(hashed(vectors.where("vec_id IS NOT NULL")).dropDuplicates(["vec_id"]), f"{folder}/usable")
    same = stored(usable.groupBy("print").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), f"{folder}/same")
    units = stored(usable.drop("print").join(same.select("vec_id", "copies"), "vec_id"), f"{folder}/units")
    places = units.select("vec_id", F.size("unit").alias("dim"), F.posexplode("names").alias("table", "cell"))
    full = (places.groupBy("table", "cell", "dim").agg(F.count("*").alias("members")).where("members > 1")
            .withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int")))
    spread = (places.join(full, ["table", "cell", "dim"])
              .withColumn("own_block", F.pmod(F.xxhash64("vec_id", "table"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("vec_id", "table", "cell", "dim", "own_block", F.least("own_block", "other").alias("block_a"),
                      F.greatest("own_block", "other").alias("block_b")))
    found = stored(spread.join(units, "vec_id").groupBy("table", "cell", "dim", "block_a", "block_b")
                   .applyInArrow(_compare(least_cosine), "vec_id BIGINT, links BIGINT, near_id BIGINT"), f"{folder}/links")
    labels = components(found.select(F.col("vec_id").alias("a"), F.col("near_id").alias("b"))).withColumnRenamed("id", "vec_id")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    facts = stored(same.join(counts, "vec_id", "left").join(labels, "vec_id", "left").select(
        "print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component")), f"{folder}/facts")
    # Unusable vectors get a key of their own, so that they don't meet in one task.
    rows = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id")).where("vec_id IS NOT NULL").distinct()
            .join(usable.select("vec_id", "print"), "vec_id", "left")
            .withColumn("print", F.coalesce("print", F.col("vec_id").cast("string"))))
    return (rows.join(facts, "print", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
