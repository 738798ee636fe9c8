"""Text-log sink and scan: an exact round trip, however files are split."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from logtide.cli import main
from logtide.sources.text_log import _in_line_order, scan_log, write_shards

# Made-up log lines with the awkward cases: empty lines, trailing carriage
# returns, a carriage return inside a line, tabs, non-ASCII text and emoji.
LINES = {
    "edge-a/2026-03-02T00/part-00.log": [
        "D1\tREQUEST\tmethod=GET&page=/a",
        "",
        "D1\tHEADERS\thost=h1\r",
        "D2\tXDATA\tcafé \U0001F600",
        "\t\t",
        "D3\tPARAMS\tnotes=a\rb",
    ]
    + [f"D{i}\tREQUEST\tmethod=POST&page=/p{i}" for i in range(4, 400)],
    "edge-b/2026-03-02T01/part-01.log": ["J9\tBARS\tJSESSIONID=x==", "T1\tREQUEST\tx"],
}


def _table(spark):
    when = dt.datetime(2026, 3, 2, 1, 0)
    rows, next_id = [], 1
    for shard, lines in LINES.items():
        for no, line in enumerate(lines, 1):
            rows.append((next_id, "edge", shard, no, line, when))
            next_id += 1
    df = spark.createDataFrame(
        rows, "line_id long, sensor string, shard string, line_no long, line string, landed_at timestamp"
    )
    return df.unionByName(df.limit(3))


@pytest.mark.parametrize(
    "split_bytes, compression", [("128MB", None), ("2KB", None), ("2KB", "gzip")]
)
def test_round_trip(spark, scratch, split_bytes, compression):
    folder = os.path.join(scratch, "landed")
    write_shards(_table(spark), folder, compression)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        scanned = scan_log(spark, folder)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    # Collected under other split settings than it was built with.
    got = sorted(tuple(r) for r in scanned.collect())
    expected = sorted(
        (shard, no, line[:-1] if line.endswith("\r") else line)
        for shard, lines in LINES.items()
        for no, line in enumerate(lines, 1)
    )
    assert got == expected


def test_shards_are_sorted_once(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _in_line_order(_table(spark))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count(" Sort [") == 1


def test_plain_folder_of_text_files(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.mkdir(folder)
    # Made-up lines: the second file is later in the log, so its method wins.
    for name, method in (("b.log", "POST"), ("a.log", "GET")):
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write(f"J1;REQUEST;method={method}\r\nT9;REQUEST;method=PUT\n")
    assert {(r.shard, r.line_no) for r in scan_log(spark, folder).collect()} == {
        ("a.log", 1), ("a.log", 2), ("b.log", 1), ("b.log", 2)
    }
    out = os.path.join(scratch, "wide")
    main(["log-to-table", "--text", "--delimiter", ";", "--drop-prefix", "#", "--input", folder, "--output", out])
    assert {(r.timestamp, r.method) for r in spark.read.parquet(out).collect()} == {("D1", "POST"), ("T9", "PUT")}
