"""Dialogues rendered once from the perspective of each participant.

For every speaker, the whole conversation is written out with that speaker as
the assistant and all others as users with their names. Only the assistant's
turns are marked for training. System turns are instructions, not a
participant. A dialogue of many speakers so trains a model in each role.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import numbered

BEGIN, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
# Longer conversations go on in further parts, which bounds each row. Each part
# begins with the instructions that the conversation begins with.
PART_TURNS = 256

SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())])
RENDERED = T.StructType([T.StructField("text", T.StringType()), T.StructField("trained", T.ArrayType(SPAN))])


def render(turns: list[dict], speaker: str) -> tuple[str, list[dict]]:
    """The dialogue as ``speaker`` sees it, and the stretches to train on, in
    characters: each of the speaker's turns with its end marker."""
    written, trained, length = [], [], 0
    for turn in turns:
        name, own = turn["speaker"], turn["speaker"] == speaker
        if own or name == SYSTEM:
            role = "assistant" if own else SYSTEM
        else:
            role = "user" if name is None else "user name=" + re.sub(r"\s+", "_", name)
        head = f"{BEGIN}{role}\n"
        # Markers inside a text are broken up, so they cannot end its turn.
        body = (turn["text"] or "").replace("<|im_", "< |im_") + END
        if own:
            trained.append({"start": length + len(head), "stop": length + len(head) + len(body)})
        written += [head, body, "\n"]
        length += len(head) + len(body) + 1
    return "".join(written), trained


@F.arrow_udf(RENDERED)
def rendered(turns: pa.Array, speakers: pa.Array) -> pa.Array:
    rows = [render(t.as_py(), s.as_py()) for t, s in zip(turns, speakers)]
    span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    columns = [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(span))]
    return pa.StructArray.from_arrays(columns, ["text", "trained"])


def perspectives(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """``(conversation, perspective, part, turns, text, trained)``.

    One row for each participant and each part of at most ``PART_TURNS`` turns;
    the system turns that begin the conversation begin its later parts too, and
    count in ``turns`` once.
    Turns are ordered by number, ties by speaker and text, and turns without a
    number come last. A turn without a speaker is a nameless user's, and one
    without text is empty. Repeated rows are repeated turns. Rows without a
    conversation belong to none, and a conversation without participants has no
    perspective; both give no rows. Other columns are not read.
    """
    rows = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.col(turn_col).alias("turn"),
        F.col(speaker_col).cast("string").alias("speaker"),
        F.col(text_col).alias("text"),
    ).where("conversation IS NOT NULL")
    # Ordering by turn too spreads a conversation that fills much of the table.
    order = F.col("conversation"), F.asc_nulls_last("turn"), F.col("speaker"), F.col("text")
    placed = numbered(rows, *order).select("row.*", "index")
    begins = placed.groupBy("conversation").agg(F.min("index").alias("begin"))
    part = F.floor((F.col("index") - F.col("begin")) / PART_TURNS).cast("int")
    parts = (
        placed.join(begins, "conversation")
        .groupBy("conversation", part.alias("part"))
        .agg(F.array_sort(F.collect_list(F.struct("index", "speaker", "text"))).alias("turns"))
    )
    # The system turns before anybody speaks.
    talk = F.array_position(F.transform("turns", lambda t: t["speaker"].eqNullSafe(SYSTEM)), False)
    opening = F.when(talk > 0, F.slice("turns", 1, F.greatest(talk - 1, F.lit(0)))).otherwise(F.col("turns"))
    long = parts.where("part = 1").select("conversation")
    openings = parts.where("part = 0").join(long, "conversation", "left_semi").select("conversation", opening.alias("opening"))
    before = F.when(F.col("part") > 0, F.col("opening"))
    parts = parts.join(openings, "conversation", "left").select(
        "conversation", "part", F.size("turns").alias("size"), F.concat(F.coalesce(before, F.slice("turns", 1, 0)), "turns").alias("turns")
    )
    speakers = placed.where(F.col("speaker") != SYSTEM).select("conversation", F.col("speaker").alias("perspective")).distinct()
    views = parts.join(speakers, "conversation").withColumn("view", rendered("turns", "perspective"))
    return views.select("conversation", "perspective", "part", F.col("size").alias("turns"), "view.text", "view.trained")
