"""The wide table as it stood at any time: every state of every transaction.

A transaction's row may change whenever a line of it lands.  The work on a
key is cut into hours of landing, with one small row for each hour carried to
the others, so a key that gathers a large part of the log is spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import KNOWN_TAGS
from ..operators.extract import WIDE_NAMES, widen
from ..operators.records import clean_records, log_order
from ..operators.sections import pivot_sections, section_column, strip_order


def _in_hours(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_hour", F.floor(F.unix_seconds("landed_at") / 3600)).checkpoint()


def _with_other_hours(rows: DataFrame, summary: Mapping[str, Column], carried: Mapping[str, Column]) -> DataFrame:
    """``rows`` with values taken from the other hours of their key.

    ``summary`` reduces each hour to one row; ``carried`` are window
    expressions over those rows.
    """
    hours = rows.groupBy("timestamp", "_hour").agg(*[c.alias(name) for name, c in summary.items()])
    return rows.join(hours.select("timestamp", "_hour", *[c.alias(name) for name, c in carried.items()]), ["timestamp", "_hour"])


def transaction_history(lines: DataFrame, tcp_layout: str = "compat") -> DataFrame:
    """``timestamp, valid_from, valid_to`` and the 16 wide columns, one row per state.

    A state holds from the landing that brought it until the next one that
    changes any column; ``valid_to`` of the current state is null.  The rows
    with ``valid_from <= t`` and ``valid_to`` null or after ``t`` are the wide
    table of the lines landed by ``t``.
    """
    within = Window.partitionBy("timestamp", "_hour").orderBy("landed_at")
    by_hour = Window.partitionBy("timestamp").orderBy("_hour")
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)

    # What each landing brings, then the last line in log order of all that has landed.
    records = clean_records(lines)
    landings = pivot_sections(records, log_order(records), ["timestamp", "landed_at"], with_order=True)
    landings = _in_hours(landings)
    names = [section_column(t) for t in KNOWN_TAGS]
    known = _with_other_hours(
        landings, {n: F.max(n) for n in names}, {f"_earlier_{n}": F.max(n).over(earlier) for n in names}
    )
    latest = known.select(
        "timestamp", "landed_at", *[F.greatest(F.max(n).over(so_far), f"_earlier_{n}").alias(n) for n in names]
    )
    states = widen(strip_order(latest), tcp_layout, keep=["landed_at"])

    columns = [c for c in WIDE_NAMES if c != "timestamp"]
    rows = _in_hours(states.select("timestamp", "landed_at", F.struct(*columns).alias("_row")))
    compared = _with_other_hours(rows, {"_last": F.max_by("_row", "landed_at")}, {"_before": F.lag("_last").over(by_hour)})
    before = F.coalesce(F.lag("_row").over(within), "_before")
    changes = compared.withColumn("_before", before).where(~F.col("_row").eqNullSafe(F.col("_before"))).drop("_before").checkpoint()

    ended = _with_other_hours(changes, {"_first": F.min("landed_at")}, {"_next": F.lead("_first").over(by_hour)})
    valid_to = F.coalesce(F.lead("landed_at").over(within), "_next")
    return ended.select("timestamp", F.col("landed_at").alias("valid_from"), valid_to.alias("valid_to"), "_row.*")
