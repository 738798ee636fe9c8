"""The log jobs: raw lines or gateway records to the wide transaction table.

``log_to_table`` is the flagship: scan, split, filter and normalise the
lines, then one aggregation on the transaction key and one projection.  The
plan has a single exchange (hash partitioning on the key) and no Python.
Copies of a line need no de-duplication here: a copy has the same log
position and text as its original, so last-wins picks the same payload.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.extract import WIDE_NAMES, widen
from ..operators.quality import flag_lines, flag_records, with_reasons
from ..operators.records import clean_records, log_order, records_from_feed
from ..operators.sections import pivot_sections
from ..sources.tables import read_traffic_lines, read_traffic_records
from ..sources.text_log import read_log_files


class BadLineError(ValueError):
    """Raised by strict jobs when a line would make the log job throw."""


def lines_to_sections(
    lines: DataFrame, extra_aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Cleaned records of ``lines`` pivoted to one row of sections per key."""
    records = clean_records(lines)
    return pivot_sections(records, log_order(records), extra_aggs=extra_aggs)


def log_to_table(lines: DataFrame, tcp_layout: str = "compat", **key_rules: str) -> DataFrame:
    """One wide row of 17 strings per transaction of a landed log.

    Lines with an empty or trace key and short lines are dropped; malformed
    payloads yield ``''``.  The last line of a tag in log order (shard, then
    line number) supplies all of that tag's columns.

    ``key_rules`` are those of :func:`clean_records`, for logs of other
    senders: ``sep``, ``trace_prefix``, ``key_source`` and ``key_target``.
    """
    records = clean_records(lines, **key_rules)
    return widen(pivot_sections(records, log_order(records)), tcp_layout).select(*WIDE_NAMES)


def log_files_to_table(spark: SparkSession, path: str, tcp_layout: str = "compat", **key_rules: str) -> DataFrame:
    """:func:`log_to_table` for text logs: a folder, a file or a file pattern.

    Log order is file name, then place in the file.
    """
    records = clean_records(read_log_files(spark, path), **key_rules)
    return widen(pivot_sections(records, F.col("position")), tcp_layout).select(*WIDE_NAMES)


def check_lines(lines: DataFrame) -> None:
    """Raise :class:`BadLineError` naming a reason if any line is bad.

    The scan stops at the first flagged line; on a clean log it reads only
    the ``line`` column once, with no shuffle.
    """
    bad = (
        with_reasons(lines.select("shard", "line_no", "line"))
        .select("shard", "line_no", F.explode_outer("reasons").alias("reason"))
        .where(F.col("reason").isNotNull())
        .limit(1)
        .collect()
    )
    if bad:
        row = bad[0]
        raise BadLineError(
            f"line {row['line_no']} of shard {row['shard']} rejected ({row['reason']})"
        )


def log_to_table_strict(lines: DataFrame, tcp_layout: str = "compat") -> DataFrame:
    """:func:`log_to_table`, after failing on any bad line (F1 to F6).

    Validation runs eagerly, before any output is produced, and also
    covers bad values that later lines of the same tag would overwrite.
    """
    check_lines(lines)
    return log_to_table(lines, tcp_layout)


def records_to_table(records: DataFrame, clean_keys: bool = True, tcp_layout: str = "compat") -> DataFrame:
    """One wide row per transaction of the gateway feed, ordered by ``seq``.

    With ``clean_keys`` the keys are filtered and normalised as in the log
    job; without it every ``txn_key`` is kept as given.  A NULL tag matches
    no known tag but still yields its key's row; a NULL payload reads as
    ``''``.
    """
    recs = records_from_feed(records, clean_keys)
    sections = pivot_sections(recs, F.col("seq"))
    return widen(sections, tcp_layout).select(*WIDE_NAMES)


def widen_records(records: DataFrame, tcp_layout: str = "compat") -> DataFrame:
    """Wide rows from already split records, with no key cleaning."""
    return records_to_table(records, clean_keys=False, tcp_layout=tcp_layout)


def write_wide_table(wide: DataFrame, output_path: str, mode: str = "overwrite") -> None:
    """Write a wide table as Parquet, clustered by transaction key.

    The aggregate already hash-partitions rows by key; sorting within each
    partition gives tight min/max statistics for key lookups.
    """
    wide.sortWithinPartitions("timestamp").write.mode(mode).parquet(output_path)


def run_log_to_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    strict: bool = False,
    tcp_layout: str = "compat",
    quarantine_path: str | None = None,
    **key_rules: str,
) -> None:
    """Read landed lines at ``input_path`` and write the wide table.

    In strict mode the whole input is validated first, so a rejected line
    leaves any existing output untouched.  With ``quarantine_path`` (not in
    strict mode) the lines a strict run would reject are also written
    there, with their reasons, while the wide table is built from all lines.
    """
    lines = read_traffic_lines(spark, input_path)
    if strict:
        write_wide_table(log_to_table_strict(lines, tcp_layout), output_path)
        return
    if quarantine_path:
        flag_lines(lines).write.mode("overwrite").parquet(quarantine_path)
    write_wide_table(log_to_table(lines, tcp_layout, **key_rules), output_path)


def check_records(records: DataFrame) -> None:
    """Raise :class:`BadLineError` naming a reason if any gateway record is bad."""
    bad = flag_records(records).limit(1).collect()
    if bad:
        row = bad[0]
        raise BadLineError(f"record {row['rec_id']} of {row['collector']} rejected ({row['reason']})")


def run_records_to_table(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    tcp_layout: str = "compat",
    strict: bool = False,
    quarantine_path: str | None = None,
) -> None:
    """Read the gateway feed at ``input_path`` and write its wide table.

    ``strict`` and ``quarantine_path`` act as in :func:`run_log_to_table`.
    """
    records = read_traffic_records(spark, input_path)
    if strict:
        check_records(records)
    elif quarantine_path:
        flag_records(records).write.mode("overwrite").parquet(quarantine_path)
    write_wide_table(records_to_table(records, True, tcp_layout), output_path)
