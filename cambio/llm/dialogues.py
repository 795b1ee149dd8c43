"""Dialogues as training examples from every participant's point of view.

A dialogue between several speakers gives one example per speaker: that
speaker's turns are the assistant's, which a model learns to write, and all
others are named users.  Roles that only set the scene stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: New turns of one dialogue in one example; longer dialogues give several, told apart by ``part``.
TURNS = 256
#: Turns before a part that it repeats, so that its first turns have something to answer.
CONTEXT = 64


def _rendered(speaker: Column, name: Column, text: Column) -> Column:
    return F.concat(F.lit("<|"), speaker, F.lit("|>"), F.coalesce(F.concat(F.lit(" "), name), F.lit("")), F.lit("\n"), text, F.lit("\n"))


def perspectives(
    turns: DataFrame, scene: Sequence[str] = ("system",), per_part: int = TURNS, context: int = CONTEXT
) -> DataFrame:
    """One example per dialogue, participant and part.

    ``turns`` needs ``conv_id``, ``turn`` (from 0), ``role`` (who speaks) and
    ``text``; others are ignored.  Returns ``conv_id``, ``participant``,
    ``part`` (turn divided by ``per_part``), ``messages`` (``role``, ``name``,
    ``content`` and ``learn``, in order), ``text`` (the messages with their
    headers) and ``mask``: the character ranges of ``text`` that the
    participant is to learn, as ``start`` (from 0) and ``length``.

    A later part opens with the turns that first set the scene and the last
    ``context`` turns before it (at most ``per_part``).  Both are there to be
    read only, so every turn is learned in exactly one part.

    Turns with equal numbers go by speaker and text, and exact repeats of a
    numbered turn count once.  Turns without a number come first and all stay.
    A missing speaker is called ``unknown`` and a missing text is empty.  A
    dialogue in which only the scene is set gives no example; a part in which
    the participant is silent gives one with an empty mask.
    """
    told = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("content")
    )
    told = told.where("turn IS NOT NULL").distinct().unionAll(told.where("turn IS NULL"))
    speakers = told.where(~F.col("speaker").isin(*scene)).select("conv_id", F.col("speaker").alias("participant")).distinct()

    home = F.coalesce(F.floor(F.col("turn") / per_part), F.lit(0)).cast("long")
    near_end = F.pmod("turn", F.lit(per_part)) >= per_part - context
    placed_turns = told.withColumn("home", home).withColumn(
        "part", F.explode(F.when(near_end, F.array("home", F.col("home") + 1)).otherwise(F.array("home")))
    )
    turn = F.struct("turn", "speaker", "content", (F.col("part") > F.col("home")).alias("known"))
    parts = (
        placed_turns.groupBy("conv_id", "part")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .where(F.exists("turns", lambda t: ~t["known"]))
    )
    opening = F.transform(F.filter("turns", lambda t: t["speaker"].isin(*scene)), lambda t: t.withField("known", F.lit(True)))
    scenes = (
        parts.select(F.col("conv_id").alias("scene_of"), "part", opening.alias("opening"))
        .where(F.size("opening") > 0)
        .groupBy("scene_of")
        .agg(F.min("part").alias("set_in"), F.min_by("opening", "part").alias("opening"))
    )
    parts = parts.join(scenes, F.col("conv_id").eqNullSafe(F.col("scene_of")), "left").select(
        "conv_id", "part", F.when(F.col("part") > F.col("set_in"), F.array_union("opening", "turns")).otherwise(F.col("turns")).alias("turns")
    )

    def message(turn: Column) -> Column:
        own = turn["speaker"] == F.col("participant")
        setting = turn["speaker"].isin(*scene)
        return F.struct(
            F.when(own, "assistant").when(setting, turn["speaker"]).otherwise("user").alias("role"),
            F.when(~own & ~setting, turn["speaker"]).alias("name"),
            turn["content"].alias("content"),
            (own & ~turn["known"]).alias("learn"),
        )

    def placed(state: Column, m: Column) -> Column:
        """Moves past one message, noting where its content lies if it is to be learned."""
        start = state["end"] + F.length(_rendered(m["role"], m["name"], F.lit(""))) - 1
        length = F.length(m["content"])
        span = F.struct(start.cast("int").alias("start"), length.cast("int").alias("length"))
        none = F.array().cast("array<struct<start:int,length:int>>")
        return F.struct(
            (start + length + 1).cast("int").alias("end"),
            F.concat(state["spans"], F.when(m["learn"], F.array(span)).otherwise(none)).alias("spans"),
        )

    begin = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return (
        parts.join(speakers, parts["conv_id"].eqNullSafe(speakers["conv_id"]))
        .select(parts["conv_id"], "participant", "part", F.transform("turns", message).alias("messages"))
        .select(
            "*",
            F.array_join(F.transform("messages", lambda m: _rendered(m["role"], m["name"], m["content"])), "").alias("text"),
            F.aggregate("messages", begin, placed, lambda state: state["spans"]).alias("mask"),
        )
    )
