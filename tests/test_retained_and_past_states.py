"""Retention, past states and daily profiles against plain recomputation; similar strings against all pairs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest
from compare import data_dir, spark_rows
from pyspark.sql import functions as F

from logtide.plans import clients, history, jobs, profiles, runs
from logtide.plans.retention import retained_lines
from logtide.plans.similar import similar_families, similar_pairs
from logtide.sources.tables import TRAFFIC_LINES_SCHEMA, read_table

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def log(spark, *rows):
    """A landed log from (hours after the start, line); every line is delivered twice."""
    lines = [(i, "s", "a", i, line, START + dt.timedelta(hours=h)) for i, (h, line) in enumerate(rows)]
    return spark.createDataFrame(lines * 2, TRAFFIC_LINES_SCHEMA)


def test_transactions_stay_whole_or_go_whole(spark):
    lines = log(
        spark,
        (1, "D1\tPARAMS\taccountNumber=7&account_number=7"),
        (30, "J1\tTCP\tclientIp=1"),  # the same transaction, landed after the cutoff
        (1, "D2\tREQUEST\tmethod=GET"),
        (1, "T2\tREQUEST\ttrace"),
        (30, "short"),
        (1, ""),
    )
    cases = spark.createDataFrame([("7", "cleared")], "account_number string, disposition string")
    got = retained_lines(lines, cases, START + dt.timedelta(hours=24))
    assert sorted(r["line_id"] for r in got.collect()) == [0, 1, 4]
    assert retained_lines(lines.limit(0), cases, START).count() == 0


def test_a_key_of_many_lines_is_dealt_over_tasks(spark):
    # Made-up lines: D1 stays for its last line, D2 has as many lines and goes.
    rows = [(1, f"{key}\tAGENT\t{i}") for i in range(6) for key in ("D1", "D2")]
    lines = log(spark, *rows, (30, "D1\tAGENT\tlast"), (1, "D3\tPARAMS\taccountNumber=7"))
    cases = spark.createDataFrame([("7", "fraud")], "account_number string, disposition string")
    got = retained_lines(lines, cases, START + dt.timedelta(hours=24), salts=3, hot_lines=5)
    assert sorted(r["line_id"] for r in got.collect()) == [0, 2, 4, 6, 8, 10, 12, 13]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retained_log_gives_the_retained_rows_of_the_wide_table(spark, folder):
    tables = data_dir(folder)
    lines = read_table(spark, tables, "traffic_lines")
    seconds = [
        r["at"] for r in lines.select(F.unix_seconds("landed_at").alias("at")).orderBy("at").collect()
    ]
    cutoff = dt.datetime.fromtimestamp(seconds[len(seconds) // 2], dt.timezone.utc)
    cases = read_table(spark, tables, "case_labels")
    held = {r["account_number"] for r in cases.collect() if (r["disposition"] or "fraud").lower() == "fraud"} - {"", None}
    recent = {r[0] for r in jobs.log_to_table(lines.where(F.col("landed_at") >= F.lit(cutoff))).select("timestamp").collect()}
    every = jobs.log_to_table(lines)
    expected = every.where(F.col("timestamp").isin(recent) | F.col("account_number").isin(held))
    kept = retained_lines(lines, cases, cutoff)
    assert spark_rows(jobs.log_to_table(kept)) == spark_rows(expected)
    assert kept.count() == kept.select("line_id").distinct().count()


def test_states_follow_log_order_and_returns_to_old_values(spark):
    def page(name):
        return f"D1\tREQUEST\tpage={name}"

    lines = log(spark, (1, page("x")), (1.5, page("x")), (3, page("y")), (9, page("x")))
    late = lines.withColumn("line_no", F.lit(-1).cast("bigint")).withColumn("line_id", F.col("line_id") + 100)
    late = late.withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 2 DAYS")).withColumn("line", F.lit(page("old")))
    got = history.transaction_history(lines.unionByName(late)).orderBy("valid_from").collect()
    assert [(r["page"], (r["valid_from"].hour, r["valid_to"] and r["valid_to"].hour)) for r in got] == [
        ("x", (1, 3)),
        ("y", (3, 9)),
        ("x", (9, None)),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_gives_the_table_of_any_time(spark, folder):
    lines = read_table(spark, data_dir(folder), "traffic_lines")
    states = history.transaction_history(lines).persist()
    times = [r[0] for r in lines.select("landed_at").distinct().orderBy("landed_at").collect()]
    for at in (times[len(times) // 3], times[-1]):
        then = (F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at)))
        expected = jobs.log_to_table(lines.where(F.col("landed_at") <= F.lit(at)))
        assert spark_rows(states.where(then).drop("valid_from", "valid_to")) == spark_rows(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_profiles_equal_a_recount(spark, folder):
    tables = data_dir(folder)
    feeds = [profiles.line_transactions(read_table(spark, tables, "traffic_lines"))]
    feeds += [profiles.feed_transactions(read_table(spark, tables, t)) for t in ("traffic_records", "portal_records")]
    days = defaultdict(list)
    for feed in feeds:
        for r in feed.withColumn("day", F.floor(F.unix_seconds("at") / 86400)).collect():
            if r["account_number"]:
                days[r["account_number"], r["day"]].append((r["client_ip"], r["user_agent"]))
    expected = set()
    for (account, day), own in days.items():
        past = [(d, t) for (a, d), ts in days.items() if a == account and d <= day for t in ts]
        week = [t for d, t in past if d > day - 7]
        before = [t for d, t in past if d < day]
        new = [len({t[i] for t in own} - {t[i] for t in before} - {""}) for i in (0, 1)]
        expected.add((account, day, len(own), len(week), len({t[0] for t in week} - {""}), *new))
    got = runs.account_daily_profile(spark, tables).withColumn("day", F.unix_date("day").cast("bigint"))
    assert {tuple(r) for r in got.collect()} == expected


def test_similar_strings_equal_a_comparison_of_all_pairs(spark):
    words = ["", "a", "browser/0 (desktop)", "browser/0 (laptop)", "browser/0 (desk)", "fetcher", "fetchers", "letters", "é", "éé", "robot", "r0bot"]
    values = spark.createDataFrame([(w,) for w in [*words, "a", None]], "value string")

    def pieces(word):
        padded = f"  {word}  "
        return {padded[i : i + 3] for i in range(len(padded) - 2)}

    for percent in (30, 50, 80):
        expected = {
            (a, b)
            for a, b in combinations(sorted(words), 2)
            if 100 * len(pieces(a) & pieces(b)) >= percent * len(pieces(a) | pieces(b))
        }
        assert {tuple(r) for r in similar_pairs(values, percent).collect()} == expected
    assert {r["value"] for r in similar_families(values).collect()} == set(words)


def test_a_disguised_client_joins_the_family_of_its_like(spark):
    rows = [("HeadlessAgent/2.0", "desktop")] * 3 + [("HeadlesAgent/2.1 (x)", "desktop"), ("Browser/1 (Phone; OS 1)", "mobile")]
    wide = spark.createDataFrame([(*r, "1") for r in rows], "user_agent string, user_agent_changed string, account_number string")
    got = {r["agent_family"]: (r["transactions"], r["posing"]) for r in clients.agent_clusters(wide).collect()}
    assert got == {"headlesagent/0 (x)": (4, True), "browser/0 (phone; os 0)": (1, False)}
