"""Records of one transaction, in log order."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from logtide.operators.records import clean_records
from logtide.plans import views
from logtide.sources.tables import TRAFFIC_LINES_SCHEMA


def _lines(spark):
    # Made-up lines of one key, out of order and with one copy.
    places = [("b", 1), ("a", 10), ("a", 2), ("a", 10)]
    landed = dt.datetime(2026, 3, 2, 1)
    rows = [(n + ord(shard) * 100, "s", shard, n, f"D1\tAGENT\t{shard}{n}", landed) for shard, n in places]
    return spark.createDataFrame(rows, TRAFFIC_LINES_SCHEMA)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_are_sorted_without_a_comparison_function(spark):
    pairs = views.pair_fields(_lines(spark))
    assert [tuple(p) for p in pairs.first().pairs] == [("AGENT", "a2"), ("AGENT", "a10"), ("AGENT", "b1")]
    assert "array_sort" not in _plan(pairs)


def test_lists_are_sorted_without_a_comparison_function(spark):
    grouped = views.group_transactions(_lines(spark))
    row = grouped.first()
    assert (row.fields, row.payloads) == (["AGENT"] * 3, ["a2", "a10", "b1"])
    assert "array_sort" not in _plan(grouped)


def test_records_are_listed_without_hashing_them(spark):
    lines = _lines(spark)
    assert "collect_set" not in _plan(views.group_transactions(lines))
    assert "collect_set" not in _plan(views.pair_fields(lines))


def test_equal_records_at_two_places_both_stay(spark):
    # Made-up lines: two records alike in all but their place, each delivered twice.
    landed = dt.datetime(2026, 3, 2, 1)
    rows = [(n, "s", "a", n, "D1\tAGENT\tx", landed) for n in (2, 1, 2, 1)]
    row = views.group_transactions(spark.createDataFrame(rows, TRAFFIC_LINES_SCHEMA)).first()
    assert (row.fields, row.payloads) == (["AGENT", "AGENT"], ["x", "x"])


@pytest.mark.parametrize("sep", ["\t", "|", "^", "-", "]", "\\"])
def test_lines_are_cleaned_without_trimming_them(spark, sep):
    # Made-up lines, with "," for the separator; some are short on purpose.
    texts = ["", ",", "a", "a,", "a,b", "a,b,", "a,b,,", "a,b,c", "a,,c", "a,,,d", "a,b,c,", "a,b,c,d,e,,", "a,b,,d", ",b,c", "a,b\n,c"]
    lines = spark.createDataFrame([(text.replace(",", sep),) for text in texts], "line string")
    cleaned = clean_records(lines, sep=sep)
    expected = []
    for text in texts:
        pieces = text.rstrip(",").split(",")
        if len(pieces) >= 3 and pieces[0]:
            expected.append(tuple(pieces[:3]))
    assert [(r.timestamp, r.field, r.value) for r in cleaned.collect()] == expected
    assert "rtrim" not in _plan(cleaned).lower()


def test_a_key_is_sorted_shard_by_shard(spark):
    # A key with a large part of the log would not fit one list with all positions.
    plan = _plan(views.group_transactions(_lines(spark)))
    assert re.search(r"Aggregate \[timestamp#\d+, shard#\d+\]", plan)
