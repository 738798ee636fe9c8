"""Training dialogues from every participant's point of view.

A conversation is rendered once for each participant: that speaker's turns
become the assistant's, all others become named users, and the mask covers
only what the assistant says.  Marks of turns that stand in what was said are
escaped, so no speaker can put words into another's mouth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus

SYSTEM = "system"
UNNAMED = "unknown"

# Turn numbers in one rendered part; longer conversations come in several parts.
PART_TURNS = 256


def _markup(role: Column, perspective: Column) -> Column:
    """The header of a turn; a speaker's name is shown to others only."""
    # Names with characters of the markup are form-encoded, so different names stay different.
    name = F.when(role.rlike(r"[<>|%+\s]"), F.url_encode(role)).otherwise(F.coalesce(role, F.lit(UNNAMED)))
    return (
        F.when(role == SYSTEM, "<|system|>\n")
        .when(role == perspective, "<|assistant|>\n")
        .otherwise(F.concat(F.lit("<|user name="), name, F.lit("|>\n")))
    )


def escape_marks(text: Column) -> Column:
    """``text`` with a backslash more between ``<`` and ``|``; taking one away restores it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Dialogues by participant: conv_id, perspective, part, n_turns, text, mask.

    ``turns`` has conv_id, turn, role and text; every role but the system's
    is a participant.  ``mask`` lists the (start, end) characters of ``text``
    to learn from: what the participant says, with the mark that ends it.
    ``part`` numbers pieces of ``part_turns`` turn numbers each, so that a
    conversation of any length is rendered whole and no row grows with it.
    Texts are escaped by :func:`escape_marks`.

    Rows without a ``conv_id`` belong to no dialogue.  A null turn number
    follows all others, in a part of its own (-1).  A null role is a user
    without a name and no participant, a null text is empty, exact copies of
    a row count once, and rows with equal turn numbers follow each other by
    role and text.  A conversation in which only the system speaks gives no
    row.  Other columns are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")).where("conv_id is not null").distinct()
    speakers = turns.where(F.col("role") != SYSTEM).select("conv_id", F.col("role").alias("perspective")).distinct()
    spoken = turns.join(speakers, "conv_id").select(
        "conv_id",
        "perspective",
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).cast("long").alias("part"),
        F.struct(
            F.col("turn").isNull().alias("late"),
            "turn",
            "role",
            _markup(F.col("role"), F.col("perspective")).alias("header"),
            F.concat(escape_marks(F.col("text")), F.lit("<|end|>\n")).alias("said"),
            F.coalesce(F.col("role") == F.col("perspective"), F.lit(False)).alias("own"),
        ).alias("message"),
    )
    parts = spoken.groupBy("conv_id", "perspective", "part").agg(F.array_sort(F.collect_list("message")).alias("messages"))

    def place(done: Column, m: Column) -> Column:
        start = done["end"] + F.length(m["header"])
        end = start + F.length(m["said"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("end"), F.when(m["own"], F.array_append(done["mask"], span)).otherwise(done["mask"]).alias("mask"))

    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    return parts.select(
        "conv_id",
        "perspective",
        "part",
        F.size("messages").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["header"], m["said"])), "").alias("text"),
        F.aggregate("messages", nothing, place, lambda done: done["mask"]).alias("mask"),
    )


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, rendered once for each of its participants."""
    return rotate_perspectives(read_corpus(spark, tables_dir, "conversations"))
