"""Record-level views of the landed log, and its per-section tables.

Each function takes DataFrames and returns a DataFrame; nothing is
collected.  Views "over the records" count a re-delivered copy of a line
once.  Where an aggregate makes copies harmless (last-wins picks the same
payload, copies are neighbours in a sorted list) no separate de-duplication
shuffle is planned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import extract
from ..operators.records import clean_records as _clean
from ..operators.tokens import payload_attributes as _attributes
from ..operators.tokens import payload_tokens as _tokens
from ..functions import decode_twice
from .jobs import lines_to_sections

RECORD_COLUMNS = ("line_id", "shard", "line_no", "timestamp", "field", "value")


def clean_records(lines: DataFrame) -> DataFrame:
    """Kept lines as ``line_id, shard, line_no, timestamp, field, value``.

    One row per line id: copies are dropped after the (narrow) cleaning
    step, so only kept lines are shuffled.
    """
    return _clean(lines).select(*RECORD_COLUMNS).dropDuplicates(["line_id"])


def sections(lines: DataFrame) -> DataFrame:
    """Last trimmed payload of each known tag per transaction key."""
    return lines_to_sections(lines)


def _in_log_order(lines: DataFrame, **lists: Callable[[Column], Column]) -> DataFrame:
    """Per key, a list for each name in ``lists`` with its value for every record, in log order.

    The records of each shard are sorted first and the shards' lists are then
    joined, so a key with a large part of the log is sorted in many tasks and
    its row is put together from lists that hold nothing but the result.
    A list is cheaper to gather than a set, which hashes every record in each
    step.  Once it is sorted, a copy follows its original.
    """
    entry = F.struct("line_no", "line_id", "field", "value")
    listed = _clean(lines).groupBy("timestamp", "shard").agg(F.sort_array(F.collect_list(entry)).alias("_all"))
    is_new = F.filter("_all", lambda r, i: (i == 0) | (r != F.get("_all", i - 1)))
    of_shard = listed.select("timestamp", "shard", is_new.alias("_recs")).select(
        "timestamp", F.struct("shard", *[F.transform("_recs", value).alias(name) for name, value in lists.items()]).alias("_part")
    )
    parts = of_shard.groupBy("timestamp").agg(F.sort_array(F.collect_list("_part")).alias("_parts"))
    return parts.select("timestamp", *[F.flatten(F.col("_parts").getField(name)).alias(name) for name in lists])


def group_transactions(lines: DataFrame) -> DataFrame:
    """Per key, the fields and payloads of its records in log order."""
    return _in_log_order(lines, fields=lambda r: r.getField("field"), payloads=lambda r: r.getField("value"))


def pair_fields(lines: DataFrame) -> DataFrame:
    """Per key, one ordered list of ``(field, value)`` pairs."""
    return _in_log_order(lines, pairs=_pair)


def _pair(r: Column) -> Column:
    return F.struct(r.getField("field").alias("field"), r.getField("value").alias("value"))


def payload_tokens(lines: DataFrame) -> DataFrame:
    """Every key and value inside every payload of the log."""
    return _tokens(clean_records(lines))


def payload_attributes(lines: DataFrame) -> DataFrame:
    """Attribute map of every record; the last repeated key wins."""
    return _attributes(clean_records(lines))


def decoded_tokens(lines: DataFrame) -> DataFrame:
    """Every token value beside its value decoded twice."""
    toks = payload_tokens(lines)
    return toks.select("line_id", "pos", "v", decode_twice(F.col("v")).alias("decoded"))


def section_table(lines: DataFrame, names, tcp_layout: str = "compat") -> DataFrame:
    """Chosen wide columns of every transaction, from its sections."""
    return extract.extract_columns(lines_to_sections(lines), names, tcp_layout)
