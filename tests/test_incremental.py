"""Hourly incremental load: stop, resume, late lines and copies."""

from __future__ import annotations

import datetime as dt
import os

from logtide.plans.incremental import IncrementalLoad, incremental_log_load
from logtide.plans.jobs import log_to_table

T0 = dt.datetime(2026, 3, 2, 0, 10)


def _lines(spark):
    # Made-up lines over four hours; D1 gets a late REQUEST line that sorts
    # before its first one in log order, and one line is delivered twice.
    rows = [
        (1, "s/00/p0", 1, "D1\tREQUEST\tmethod=GET&page=/a", 0),
        (2, "s/00/p0", 2, "J1\tHEADERS\thost=h", 0),
        (3, "s/00/p0", 3, "D2\tTCP\tclientIp=1", 0),
        (4, "s/01/p0", 1, "D2\tTCP\tclientIp=2", 1),
        (5, "s/01/p0", 2, "D3\tPARAMS\taccountNumber=9", 1),
        (6, "r/00/p0", 1, "D1\tREQUEST\tmethod=POST", 2),
        (7, "s/03/p0", 1, "D1\tAGENT\tlate agent", 3),
        (5, "s/01/p0", 2, "D3\tPARAMS\taccountNumber=9", 1),
    ]
    data = [
        (i, "edge", shard, no, line, T0 + dt.timedelta(hours=h)) for i, shard, no, line, h in rows
    ]
    return spark.createDataFrame(
        data, "line_id long, sensor string, shard string, line_no long, line string, landed_at timestamp"
    )


def test_stop_and_resume_equals_full_job(spark, scratch):
    lines = _lines(spark)
    target, state = os.path.join(scratch, "t"), os.path.join(scratch, "s")
    first = IncrementalLoad(spark, target, state, compact_every=2)
    assert first.run(lines, max_batches=2) == 2
    middle = sorted(first.table().collect())
    assert {r.timestamp for r in middle} == {"D1", "D2", "D3"}
    resumed = IncrementalLoad(spark, target, state, compact_every=2)
    assert resumed.committed() == 2
    assert resumed.run(lines) == 3  # the last committed hour again, then the two new ones
    assert sorted(resumed.table().collect()) == sorted(log_to_table(lines).collect())
    assert IncrementalLoad(spark, target, state, compact_every=2).run(lines) == 1
    assert sorted(resumed.table().collect()) == sorted(log_to_table(lines).collect())


def test_lines_added_to_a_loaded_hour_are_taken_in(spark, scratch):
    lines = _lines(spark)
    load = IncrementalLoad(spark, os.path.join(scratch, "t"), os.path.join(scratch, "s"))
    load.run(lines.where("line_id != 7 and line_id != 5"))
    more = lines.unionByName(
        spark.createDataFrame([(9, "edge", "r/00/p0", 2, "D9\tXDATA\tadded", T0 + dt.timedelta(hours=2, minutes=5))], lines.schema)
    )
    load.run(more)
    assert {"D1", "D9"} <= {r.timestamp for r in load.table().collect()}


def test_a_batch_without_its_marker_is_redone(spark, scratch):
    lines = _lines(spark)
    load = IncrementalLoad(spark, os.path.join(scratch, "t"), os.path.join(scratch, "s"))
    load.run(lines)
    os.remove(os.path.join(load.target.batch_path(3), "_SUCCESS"))
    assert load.committed() == 3
    load.run(lines)
    assert sorted(load.table().collect()) == sorted(log_to_table(lines).collect())


def test_a_base_merges_only_its_own_batches(spark, scratch):
    lines = _lines(spark)
    load = IncrementalLoad(spark, os.path.join(scratch, "t"), os.path.join(scratch, "s"), compact_every=1)
    load.run(lines)
    # The third hour has a line of D1 only.
    assert [r.timestamp for r in spark.read.parquet(load.bases.batch_path(2)).collect()] == ["D1"]
    assert sorted(load.table().collect()) == sorted(log_to_table(lines).collect())


def test_one_run_equals_full_job(spark, scratch):
    lines = _lines(spark)
    got = incremental_log_load(spark, lines, os.path.join(scratch, "t"), os.path.join(scratch, "s"))
    assert sorted(got.collect()) == sorted(log_to_table(lines).collect())
