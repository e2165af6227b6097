"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Totals are sums, so a change only has to add its difference: an inserted
document its tokens, a deleted one minus its tokens, a revised count the new
minus the old number. Each batch of changes is summed and stored once under
its name; the totals are the sum over all stored batches. A batch that is
delivered again is recognised by its name and changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = ["source", "lang", "tokenizer"]
SCHEMA = "source STRING, lang STRING, tokenizer STRING, documents BIGINT, tokens BIGINT"


def signed(changes: DataFrame) -> DataFrame:
    """Summed differences per source, language and tokenizer.

    ``changes`` has the key columns, ``change`` (insert, delete or revise),
    ``tokens`` and, for revisions, ``old_tokens``. Missing counts are 0 and missing
    key values form groups of their own. Every row counts, repeated ones too; a
    row with another kind of change stops the job.
    """
    known = F.when(F.col("change").isin("insert", "delete", "revise"), F.col("change")).otherwise(
        F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))))
    sign = F.when(known == "insert", 1).when(known == "delete", -1).otherwise(0)
    tokens = F.coalesce("tokens", F.lit(0))
    delta = F.when(sign == 0, tokens - F.coalesce("old_tokens", F.lit(0))).otherwise(sign * tokens)
    return changes.groupBy(*[F.col(k).cast("string").alias(k) for k in KEY]).agg(
        F.sum(sign).cast("bigint").alias("documents"), F.sum(delta).cast("bigint").alias("tokens"))


class TokenTotals:
    """Stored batches of differences below ``root``, a shared folder with one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Store a batch; False if one of this name is stored already.

        The batch is written aside and then renamed, so a run that is cut off
        leaves nothing that counts and can be repeated.
        """
        place = self._path(f"{self.root}/batches/batch={batch.encode().hex()}")
        if self._fs.exists(place):
            return False
        aside = f"{self.root}/attempts/{uuid.uuid4().hex}"
        signed(changes).write.parquet(aside)
        self._fs.mkdirs(place.getParent())
        if not self._fs.rename(self._path(aside), place):
            raise OSError(f"batch {batch!r} could not be stored")
        return True

    def read(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) over all stored batches."""
        if not self._fs.exists(self._path(f"{self.root}/batches")):
            return self.spark.createDataFrame([], SCHEMA)
        return (self.spark.read.schema(SCHEMA).parquet(f"{self.root}/batches").groupBy(*KEY)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")))
