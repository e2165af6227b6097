"""Hotel-grouped train/test split with an exact test count and no global sort.

Each hotel gets a seeded 64-bit hash. Its top 10 bits pick one of 1,024
buckets; the bucket counts (1,024 numbers) locate the bucket where the
running count passes ceil(share x H), and only that bucket's hotels are
ranked. Every task handles about H / 1,024 hotels, and the choice depends
only on the seed and the hotel id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10


def split_side(groups: DataFrame, key: str = "hotel_id", seed: int = 42, test_share: float = 0.2,
               test_label: str = "test", train_label: str = "train") -> Column:
    """The side of a row, told by its key alone: exactly ceil(test_share x H) of the H distinct keys of ``groups`` are test keys.

    Rows get their side without a join, which would send all rows of a frequent key to one task.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    b = F.shiftrightunsigned(h, 64 - BUCKET_BITS)
    keyed = groups.select(key).filter(F.col(key).isNotNull()).distinct().withColumns({"_h": h, "_b": b})
    counts = {r["_b"]: r["n"] for r in keyed.groupBy("_b").agg(F.count("*").alias("n")).collect()}
    want = math.ceil(test_share * sum(counts.values()) - 1e-9)
    if want == 0:
        return F.lit(train_label)
    cut, before = None, 0
    for cut in sorted(counts):
        if before + counts[cut] >= want:
            break
        before += counts[cut]
    w = Window.partitionBy("_b").orderBy("_h", key)
    last = keyed.filter(F.col("_b") == cut).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == want - before).first()
    is_test = (b < cut) | ((b == cut) & ((h < last["_h"]) | ((h == last["_h"]) & (F.col(key) <= F.lit(last[key])))))
    return F.when(is_test, F.lit(test_label)).otherwise(F.lit(train_label))


def group_split(groups: DataFrame, key: str = "hotel_id", seed: int = 42, test_share: float = 0.2,
                test_label: str = "test", train_label: str = "train") -> DataFrame:
    """(key, split) for the distinct keys, with exactly ceil(test_share x H) test keys."""
    keys = groups.select(key).filter(F.col(key).isNotNull()).distinct()
    return keys.select(key, split_side(keys, key, seed, test_share, test_label, train_label).alias("split"))


def group_folds(groups: DataFrame, folds: int = 5, key: str = "hotel_id", seed: int = 42) -> DataFrame:
    """(key, fold) for the distinct keys; the folds, 1 to ``folds``, differ by at most one in their number of keys.

    Keys are numbered by bucket and within it, as in :func:`group_split`, and dealt out in turn.
    """
    keys = groups.select(key).filter(F.col(key).isNotNull()).distinct()
    h = F.xxhash64(F.lit(seed), F.col(key))
    keyed = keys.withColumns({"_h": h, "_b": F.shiftrightunsigned(h, 64 - BUCKET_BITS)})
    before = F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    # One row per bucket, at most 1,024.
    starts = keyed.groupBy("_b").agg(F.count("*").alias("_n")).select("_b", F.coalesce(before, F.lit(0)).alias("_start"))
    place = F.col("_start") + F.row_number().over(Window.partitionBy("_b").orderBy("_h", key)) - 1
    return keyed.join(F.broadcast(starts), "_b").select(key, (place % folds + 1).cast("int").alias("fold"))
