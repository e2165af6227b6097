"""Answering stay requests as they arrive.

The stream keeps the request ids it has seen as state, so each micro-batch holds
only requests that are new; no earlier answer is read again. A batch is ranked
against the fixed catalogue exactly as the batch job does it, and its answers go
to a folder named by the batch id. A batch replayed after a restart gives the
same answers again, which are told apart when they are read, so a restart
neither repeats nor skips a request. The state grows by one id per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelens.operators import recommend as R
from lodgelens.session import stored, work_dir
from lodgelens.sources.tables import read_table, stream_table, table_path


def run(spark: SparkSession, source: str, candidates: DataFrame, out_dir: str, checkpoint: str,
        k: int = 5) -> None:
    """Answer the requests of table ``source`` (a file or a folder) available now, then stop."""
    # Only what the ranking reads goes through the shuffle to the state.
    fresh = stream_table(spark, source, "requests").select("request_id", "raw_query").dropDuplicates(["request_id"])

    def answer(batch: DataFrame, batch_id: int) -> None:
        # Written once: the ranking reads its requests several times, the state should be read once.
        requests = stored(batch, work_dir(spark, "new_requests"))
        ranked = R.recommend(R.vectors_from_requests(requests), candidates, k)
        ranked.write.mode("append").parquet(f"{out_dir}/batch_id={batch_id}")

    q = (fresh.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored answers, each rank of a request once."""
    return spark.read.parquet(out_dir).dropDuplicates(["request_id", "rank"])


def recommend_request_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers of the request stream after it has been read: five stays per request."""
    root = work_dir(spark, "recommend_request_stream")
    run(spark, table_path(tables_dir, "requests"), read_table(spark, tables_dir, "candidates"), f"{root}/answers",
        f"{root}/checkpoint")
    return answers(spark, f"{root}/answers").select("request_id", "rank", "candidate_id", "score", "reasons", "tradeoffs")
