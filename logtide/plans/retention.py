"""Retention of the landed log: expired transactions leave it whole, unless a case holds them."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import normalize_key
from ..operators.extract import extract_columns
from ..operators.records import dedup_lines, keep_line
from .jobs import lines_to_sections
from .sizing import broadcast_if_small
from .workspace import stored


def accounts_on_hold(cases: DataFrame) -> DataFrame:
    """Accounts with a case that is open (no disposition) or confirmed fraud."""
    held = cases.where(F.col("disposition").isNull() | (F.lower("disposition") == "fraud"))
    return held.select("account_number").where(F.col("account_number") != "").distinct()


def retained_lines(
    lines: DataFrame, cases: DataFrame, cutoff: dt.datetime, salts: int = 64, hot_lines: int = 100_000
) -> DataFrame:
    """The lines to keep at ``cutoff`` (with a time zone), each line id once.

    A transaction expires when all of its lines landed before the cutoff; it
    stays all the same while its account is on hold.  All of its lines stay
    or none, so the wide table of the result has its rows unchanged.  Lines
    that belong to no transaction expire by themselves.

    Lines since the cutoff stay without a look at their transaction.  Only
    older ones are joined, to the keys that stay.  A key of over ``hot_lines``
    lines is dealt over ``salts`` tasks, so that none has to sort all of them;
    such keys are few, and their number is checked before they are broadcast.
    """
    recent = F.col("landed_at") >= F.lit(cutoff)
    sections = lines_to_sections(
        lines, {"last_landed": F.max("landed_at"), "first_landed": F.min("landed_at"), "n": F.count(F.lit(1))}
    )
    old = sections.where(F.col("first_landed") < F.lit(cutoff))
    accounts = extract_columns(old, ["account_number"], keep=["last_landed", "n"])
    held = accounts_on_hold(cases).withColumn("held", F.lit(True))
    stays = (F.col("last_landed") >= F.lit(cutoff)) | F.coalesce("held", F.lit(False))
    is_hot = F.col("n") > hot_lines
    judged = accounts.join(held, "account_number", "left").where(stays | is_hot)
    keys = stored(judged.select(F.col("timestamp").alias("_key"), stays.alias("stays"), is_hot.alias("_hot")), "retained-keys")
    hot = broadcast_if_small(keys.where("_hot").select("_key", "_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    stay = keys.where("stays").select("_key", F.explode(copies).alias("_salt"))
    key = F.when(keep_line(F.col("line")), normalize_key(F.substring_index("line", "\t", 1)))
    salt = F.when(F.col("_hot"), F.pmod(F.xxhash64("line_id"), F.lit(salts)).cast("int")).otherwise(0)
    dealt = lines.where(~recent).withColumn("_key", key).join(hot, "_key", "left").withColumn("_salt", salt)
    older = dealt.join(stay, ["_key", "_salt"], "left_semi").select(*lines.columns)
    # Dealt by id first: copies are few, and looking for them before the shuffle would sort every line twice.
    return dedup_lines(lines.where(recent).unionByName(older).repartition("line_id"))


def write_retained_log(lines: DataFrame, cases: DataFrame, cutoff: dt.datetime, logs: str) -> str:
    """Write the retained lines as a new log in a folder of its own under ``logs``; returns that folder.

    Nothing that exists is replaced: should the run fail, the previous log is
    as it was, and the new folder lacks Spark's ``_SUCCESS`` marker.
    """
    target = f"{logs.rstrip('/')}/retained-{cutoff:%Y%m%dT%H%M}-{uuid.uuid4().hex}"
    retained_lines(lines, cases, cutoff).write.parquet(target)
    return target
