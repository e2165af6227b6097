"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.session import stored, work_dir


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from every id that occurs in ``links`` (a, b).

    Each round gives every id the smallest label among its neighbours and then
    the label of its label, so that labels travel twice as far each time. Rounds
    end when no label changes. An empty table of links gives an empty result.
    """
    folder = work_dir(links.sparkSession, "components")
    ends = links.where("a <> b").select("a", "b")
    ends = stored(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{folder}/links")
    labels = stored(ends.groupBy("a").agg(F.min("b").alias("b"))
                    .select(F.col("a").alias("id"), F.least("a", "b").alias("component")), f"{folder}/labels-0")
    step = 0
    while True:
        step += 1
        near = (ends.join(labels.withColumnRenamed("id", "b"), "b").groupBy("a")
                .agg(F.min("component").alias("near")).withColumnRenamed("a", "id"))
        lower = stored(labels.join(near, "id").select("id", F.col("component").alias("old"),
                                                      F.least("component", "near").alias("component")), f"{folder}/near-{step}")
        jump = lower.select(F.col("id").alias("component"), F.col("component").alias("next"))
        moved = stored(lower.join(jump, "component").select("id", "old", F.least("component", "next").alias("component")),
                       f"{folder}/labels-{step}")
        labels = moved.select("id", "component")
        if moved.where("component <> old").isEmpty():
            return labels
