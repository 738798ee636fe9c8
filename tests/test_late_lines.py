"""Lines that land days late still count in the streaming jobs."""

from __future__ import annotations

import datetime as dt

from logtide.sources.tables import TRAFFIC_LINES_SCHEMA
from logtide.streaming import jobs
from logtide.streaming.sinks import BatchLog

NOON = dt.datetime(2026, 3, 10, 12, 0)


def _line(line_id, hours):
    # A made-up cookie line, landed some hours from noon.
    return (line_id, "edge", "s1", line_id, f"D{line_id}\tBARS\tJSESSIONID=a", NOON + dt.timedelta(hours=hours))


# Line 3 arrives long after later lines and closes the gap between 1 and 2; line 1 is delivered twice.
ARRIVALS = [[_line(1, 0), _line(2, 2)], [_line(4, 200)], [_line(3, 1), _line(1, 0)]]


def _run(spark, scratch, start):
    for i, rows in enumerate(ARRIVALS):
        spark.createDataFrame(rows, TRAFFIC_LINES_SCHEMA).write.parquet(f"{scratch}/landing/{i}")
        start(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    return f"{scratch}/out"


def test_late_first_deliveries_are_kept_and_copies_dropped(spark, scratch):
    target = _run(spark, scratch, jobs.start_dedup_lines)
    got = BatchLog(target).read_all(spark, TRAFFIC_LINES_SCHEMA)
    assert sorted(row.line_id for row in got.collect()) == [1, 2, 3, 4]


def test_a_late_line_joins_two_sessions(spark, scratch):
    got = jobs.read_sessions(spark, _run(spark, scratch, jobs.start_session_windows))
    assert sorted(row.lines for row in got.collect()) == [1, 3]
