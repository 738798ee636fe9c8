"""From raw lines to cleaned ``(timestamp, field, value)`` records.

The steps are narrow transformations (no shuffle) so Spark pipelines them
into the scan stage; only :func:`dedup_lines` shuffles, on ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import first_pieces, has_pieces, is_trace_key, line_pieces, normalize_key


def log_order(df: DataFrame) -> Column:
    """Sort key of a landed line in its log: shard name, then line number."""
    return F.struct(df["shard"], df["line_no"])


def split_records(lines: DataFrame, line_col: str = "line", sep: str = "\t") -> DataFrame:
    """Add ``timestamp``, ``field``, ``value`` and ``pieces`` from each line.

    The line splits on every separator; trailing empty pieces are dropped
    and pieces after the third are ignored.  ``pieces`` is the number of
    pieces kept, so a short line has NULL ``field`` or ``value``.
    """
    parts = line_pieces(F.col(line_col), sep)
    return (
        lines.withColumn("_parts", parts)
        .withColumn("timestamp", F.get(F.col("_parts"), 0))
        .withColumn("field", F.get(F.col("_parts"), 1))
        .withColumn("value", F.get(F.col("_parts"), 2))
        .withColumn("pieces", F.size(F.col("_parts")))
        .drop("_parts")
    )


def drop_blank_keys(records: DataFrame, key_col: str = "timestamp") -> DataFrame:
    """Drop records whose key is empty (empty and tab-only lines included)."""
    return records.where(F.coalesce(F.col(key_col), F.lit("")) != "")


def drop_key_prefix(records: DataFrame, prefix: str = "T", key_col: str = "timestamp") -> DataFrame:
    """Drop trace records: keys that start with ``prefix`` in either case."""
    return records.where(~is_trace_key(F.col(key_col), prefix))


def drop_short_lines(records: DataFrame) -> DataFrame:
    """Drop records that lost their tag or payload to a short line."""
    return records.where(F.col("pieces") >= 3)


def normalize_keys(
    records: DataFrame, key_col: str = "timestamp", source: str = "JS", target: str = "DD"
) -> DataFrame:
    """Rewrite J and S to D in keys, so a transaction's lines share one key."""
    return records.withColumn(key_col, normalize_key(F.col(key_col), source, target))


def keep_line(line: Column, sep: str = "\t", trace_prefix: str = "T") -> Column:
    """True for lines the log job keeps, judged without splitting the line.

    The first piece is empty exactly when the line is empty or starts with
    the separator.
    """
    if len(sep) != 1:
        raise ValueError("the separator must be one character")
    first = F.substring(line, 1, 1)
    return (first != "") & (first != sep) & ~is_trace_key(line, trace_prefix) & has_pieces(line, 3, sep)


def clean_records(
    lines: DataFrame,
    sep: str = "\t",
    trace_prefix: str = "T",
    key_source: str = "JS",
    key_target: str = "DD",
) -> DataFrame:
    """Split, filter and normalise landed lines into records.

    Drops lines with an empty or trace key, then lines with fewer than
    three pieces; rewrites J and S to D in keys.  Keeps every input column
    (copies are not removed here) and adds ``timestamp``, ``field`` and
    ``value``.  Nothing is trimmed.  The filter runs on the raw line before
    it is split, so dropped lines are never split, and the others only as
    far as their third piece.
    """
    kept = lines.where(keep_line(F.col("line"), sep, trace_prefix))
    pieces = kept.withColumn("_parts", first_pieces(F.col("line"), 3, sep))
    records = pieces.withColumns(
        {name: F.get("_parts", F.lit(i)) for i, name in enumerate(["timestamp", "field", "value"])}
    ).drop("_parts")
    return normalize_keys(records, source=key_source, target=key_target)


def dedup_lines(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """One row per line id; copies are identical, so any may stay."""
    return lines.dropDuplicates([id_col])


def records_from_feed(records: DataFrame, clean_keys: bool) -> DataFrame:
    """Bring gateway records to the ``timestamp, field, value`` shape.

    With ``clean_keys`` the blank-key and trace filters and the J/S rewrite
    of the log job apply; without it, every key stays as given.
    """
    out = records.withColumnRenamed("txn_key", "timestamp").withColumnRenamed(
        "tag", "field"
    ).withColumn("value", F.coalesce(F.col("payload"), F.lit("")))
    if clean_keys:
        out = normalize_keys(drop_key_prefix(drop_blank_keys(out)))
    return out
