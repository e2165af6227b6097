"""Chat training texts from every participant's perspective.

A dialogue of several people gives one training text per person: that
person speaks as the assistant, the others as named users, and the loss mask
covers what the person said. System turns set the scene in every text and
belong to nobody.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
TURNS_PER_TEXT = 256
TURNS_REPEATED = 16


def _header(role: Column, speaker: Column) -> Column:
    return (F.when(role == speaker, F.lit(f"{OPEN}assistant\n")).when(role == "system", F.lit(f"{OPEN}system\n"))
            .otherwise(F.concat(F.lit(f"{OPEN}user name="), role, F.lit("\n"))))


def _cut(rows: DataFrame, turns_per_text: int, repeated: int) -> DataFrame:
    """(conv_id, part, said) of every part; ``said`` has its turns in order, marked ``earlier`` if from a part before."""
    part = F.floor(F.greatest("turn", F.lit(0)) / turns_per_text).cast("bigint")
    rows = rows.withColumn("part", part)
    spoken_last = (F.col("role") != "system") & (F.col("turn") % turns_per_text >= turns_per_text - repeated)
    following = rows.where(spoken_last).withColumn("part", F.col("part") + 1)
    later = rows.where("part > 0").select("conv_id", "part").distinct()
    scenes = rows.where("role = 'system'").groupBy("conv_id", F.col("part").alias("set_in"), "role", "text").agg(F.max("turn").alias("turn"))
    in_force = (scenes.join(later, "conv_id").where("set_in < part")
                .groupBy("conv_id", "part", "role", "text").agg(F.max("turn").alias("turn")))
    earlier = following.unionByName(in_force).withColumn("earlier", F.lit(True))
    return (rows.withColumn("earlier", F.lit(False)).unionByName(earlier).groupBy("conv_id", "part")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "earlier"))).alias("said"))
            .where(F.exists("said", lambda t: ~t["earlier"])))


def perspectives(turns: DataFrame, turns_per_text: int = TURNS_PER_TEXT, repeated: int = TURNS_REPEATED) -> DataFrame:
    """(conv_id, part, speaker, rendered, masks) for every participant of every dialogue.

    ``turns`` has conv_id, turn, role and text. ``masks`` are the [start, end)
    character ranges of the speaker's words and their closing mark in
    ``rendered``. A dialogue longer than ``turns_per_text`` gives several parts, so
    that no row has the whole of a long dialogue. Every part starts with all system
    turns before it, each wording once where it last stood, and with what was
    said in the last ``repeated`` turns before it; neither is masked there. Turns
    are ordered by number, then role and
    text; exactly repeated turns count once, a missing number stands first, a
    missing role is the speaker ``unknown`` and a missing text is empty. Template
    marks inside a text are broken up. A part in which a participant is silent
    has no masks; a dialogue of system turns alone gives nothing.
    """
    clean = lambda c, gap: F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit(gap)), r"<\|", "< |")
    rows = turns.select("conv_id", F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"),
                        F.regexp_replace(clean("role", "unknown"), r"\s+", "_").alias("role"),
                        clean("text", "").alias("text")).distinct()
    speakers = rows.where("role <> 'system'").select("conv_id", F.col("role").alias("speaker")).distinct()
    parts = _cut(rows, turns_per_text, repeated)
    speaker = F.col("speaker")
    pieces = F.transform("said", lambda t: F.struct(
        _header(t["role"], speaker).alias("head"), F.concat(t["text"], F.lit(CLOSE)).alias("body"),
        ((t["role"] == speaker) & ~t["earlier"]).alias("own")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("masks"))

    def place(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(piece["own"], F.concat(done["masks"], span)).otherwise(done["masks"]).alias("masks"))

    return (parts.join(speakers, "conv_id").withColumn("pieces", pieces)
            .select("conv_id", "part", "speaker",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("rendered"),
                    F.aggregate("pieces", nothing, place, lambda done: done["masks"]).alias("masks")))
