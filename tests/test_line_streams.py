"""Work that the line streams do only once."""

from __future__ import annotations

import datetime as dt

import pytest
from logtide.sources.tables import TRAFFIC_LINES_SCHEMA
from logtide.streaming import jobs
from logtide.streaming.sinks import BatchLog

# Made-up lines; the second one is short on purpose.
TEXTS = ["D1\tREQUEST\tmethod=GET", "D1\tREQUEST", "D2\tAGENT\tcurl"]


def _lines(spark):
    landed = dt.datetime(2026, 3, 2, 1)
    return spark.createDataFrame([(i, "s", "a", i, text, landed) for i, text in enumerate(TEXTS)], TRAFFIC_LINES_SCHEMA)


def test_lines_are_shuffled_once_to_find_new_ones(spark, scratch):
    seen = BatchLog(f"{scratch}/seen")
    lines = _lines(spark)
    seen.write(jobs.first_deliveries(lines.where("line_id = 0"), seen, 0).select("line_id", "landed_day"), 0, ["landed_day"])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = jobs.first_deliveries(lines, seen, 1)
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # the lines, and the ids taken so far
        assert sorted(r.line_id for r in fresh.collect()) == [1, 2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("start", [jobs.start_tag_counts_hourly, jobs.start_session_windows])
def test_windowed_monitors_do_not_shuffle_texts(spark, scratch, monkeypatch, start):
    shuffled = []
    find = jobs.first_deliveries

    def watched(lines, seen, batch_id):
        shuffled.append(set(lines.columns))
        return find(lines, seen, batch_id)

    monkeypatch.setattr(jobs, "first_deliveries", watched)
    _lines(spark).write.parquet(f"{scratch}/landing")
    start(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    assert shuffled and not any({"line", "value"} & columns for columns in shuffled)


def test_rows_stored_once_are_read_without_a_shuffle(spark, scratch):
    log = BatchLog(f"{scratch}/rows")
    # Made-up rows; the keys "b" and null are stored again.
    log.write(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int"), 0)
    log.write(spark.createDataFrame([("b", 4), (None, 5), ("c", 6)], "k string, v int"), 1)
    latest = log.read_latest(spark, "k string, v int", ["k"])
    assert {(r.k, r.v) for r in latest.collect()} == {("a", 1), ("b", 4), (None, 5), ("c", 6)}
    assert latest.count() == 4
    once = latest._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[0]
    assert "LeftAnti" in once
