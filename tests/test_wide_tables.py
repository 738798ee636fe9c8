"""Versions, pseudonyms, periods, rings and look-backs on small made-up tables, against brute force."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F

from logtide.operators.extract import WIDE_NAMES
from logtide.operators.ordered import with_latest_before
from logtide.plans import period_counts, portal, pseudonyms, rings, versions

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def wide(spark, rows):
    """A wide table with ``txn_time`` from dicts; columns that a row leaves out are empty."""
    names = [*WIDE_NAMES, "txn_time"]
    filled = [{n: "" for n in WIDE_NAMES} | {"timestamp": f"D{i}", "txn_time": START} | row for i, row in enumerate(rows)]
    schema = ", ".join(f"{n} {'timestamp' if n == 'txn_time' else 'string'}" for n in names)
    return spark.createDataFrame([tuple(row[n] for n in names) for row in filled], schema)


def test_latest_values_are_carried_over_hours(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice("kl"), START + dt.timedelta(minutes=10 * rng.randrange(60)), f"t{i}", rng.choice(["x", "y", None, None]))
        for i in range(200)
    ]
    table = spark.createDataFrame(rows, "k string, at timestamp, id string, v string")
    got = {r["id"]: r["before"] for r in with_latest_before(table, "k", ["at", "id"], {"before": F.col("v")}).collect()}
    for k, at, i, _ in rows:
        earlier = [r for r in rows if r[0] == k and (r[1], r[2]) < (at, i) and r[3] is not None]
        assert got[i] == (max(earlier, key=lambda r: (r[1], r[2]))[3] if earlier else None)


def test_takeovers_may_share_a_change_and_break_ties_by_key(spark):
    def at(minutes, key, page, account="1"):
        return {"txn_time": START + dt.timedelta(minutes=minutes), "timestamp": key, "page": page, "account_number": account}

    rows = [
        at(0, "D1", "/password/reset"),
        at(5, "D2", "/payee/add"),
        at(10, "D3", "/transfer/confirm"),
        at(60, "D4", "/transfer/confirm"),
        at(61, "D5", "/transfer/confirm"),
        # Equal times: the smaller key comes first, so this change counts for its payee.
        at(90, "D6", "/profile/email"),
        at(90, "D7", "/payee/add"),
        at(90, "D8", "/transfer/confirm"),
        at(91, "D9", "/transfer/confirm", "2"),
    ]
    got = {r["timestamp"]: r["payee_at"].minute for r in portal.takeover_sequences(wide(spark, rows)).collect()}
    assert got == {"D3": 5, "D4": 5, "D8": 30}


def test_versions_differ_by_exact_values(spark):
    schema = "timestamp string, b string, a string"
    old = spark.createDataFrame([("1", "x", None), ("2", "x", ""), ("3", "x", "y"), ("5", None, None)], schema)
    new = spark.createDataFrame([("1", "x", ""), ("2", "X", "z"), ("4", "x", "y"), ("5", None, None)], schema)

    def diff(before, after):
        return {r[0]: (r[1], r[2]) for r in versions.diff_versions(before, after).collect()}

    assert diff(old, new) == {"1": ("changed", ["a"]), "2": ("changed", ["a", "b"]), "3": ("removed", []), "4": ("added", [])}
    assert diff(new, old) == diff(old, new) | {"3": ("added", []), "4": ("removed", [])}
    with pytest.raises(Exception, match="held twice: 3"):
        diff(old.unionByName(old.where("timestamp = '3'")), new)


def test_tokens_are_keyed_hashes_and_join(spark):
    secret = b"made up for this test"
    rows = [
        {"account_number": "7", "customer_email_address": "A@x.example", "notes": "private", "page": "/p"},
        {"account_number": "7", "customer_email_address": "a@X.example"},
    ]
    table = wide(spark, rows).drop("txn_time")
    hidden = pseudonyms.pseudonymous_transactions(table, secret)
    first, second = hidden.orderBy("timestamp").collect()
    assert first["account_number"] == second["account_number"] == hmac.new(secret, b"7", hashlib.sha256).hexdigest()
    assert first["customer_email_address"] == second["customer_email_address"] != ""
    assert (first["notes"], first["page"], first["client_ip"]) == ("", "/p", "")
    assert hidden.alias("a").join(hidden.alias("b"), "account_number").count() == 4
    other = pseudonyms.pseudonymous_transactions(table, secret + b"!").first()
    assert other["account_number"] != first["account_number"]
    plan = hidden._jdf.queryExecution().toString()
    assert secret.decode() not in plan and pseudonyms._padded(secret)[0].hex().upper() not in plan.upper()
    with pytest.raises(ValueError):
        pseudonyms.pseudonymous_transactions(table, b"short")


def test_periods_are_answered_from_stored_hours(spark, scratch):
    rng = random.Random(6)
    rows = [
        {"txn_time": START + dt.timedelta(hours=rng.randrange(40)), "account_number": str(rng.randrange(900)), "client_ip": rng.choice(["", "ip"])}
        for _ in range(3000)
    ]
    period_counts.write_hourly_summaries(wide(spark, rows), f"{scratch}/summaries")
    spans = [(START + dt.timedelta(hours=a), START + dt.timedelta(hours=b)) for a, b in [(0, 40), (3, 4), (10, 30), (50, 60), (5, 5)]]
    periods = spark.createDataFrame(spans, "period_start timestamp, period_end timestamp")
    got = period_counts.distinct_counts(period_counts.read_hourly_summaries(spark, f"{scratch}/summaries"), periods).collect()
    assert len(got) == len(spans)
    for row in got:
        start, end = (row[c].replace(tzinfo=dt.timezone.utc) for c in ("period_start", "period_end"))
        exact = len({r["account_number"] for r in rows if start <= r["txn_time"] < end})
        assert abs(row["accounts"] - exact) <= 0.05 * exact
        assert row["client_ips"] == float(exact > 0) and row["sessions"] == 0


def test_rings_match_peeling(spark):
    rng = random.Random(8)
    links = {(f"{rng.randrange(30)}", f"10.0.0.{rng.randrange(12)}") for _ in range(90)}
    links |= {(f"z{a}", f"10.1.0.{i}") for a in range(5) for i in range(5)} | {("z0", "10.0.0.1"), ("alone", "10.2.0.1")}
    rows = [{"account_number": a, "client_ip": i} for a, i in sorted(links)] * 2
    got = {r[0]: tuple(r)[1:] for r in rings.fraud_rings(wide(spark, rows)).collect()}

    def core(m):
        kept = set(links)
        while True:
            a, i = [x for x, _ in kept], [y for _, y in kept]
            after = {(x, y) for x, y in kept if a.count(x) >= m and i.count(y) >= m}
            if after == kept:
                return kept
            kept = after

    expected, m = {}, 1
    while core(m):
        kept, ring = core(m), {}
        for x, y in kept:
            ring.setdefault(x, x), ring.setdefault(("ip", y), x)
        for _ in ring:
            for x, y in kept:
                ring[x] = ring["ip", y] = min(ring[x], ring["ip", y])
        expected |= {x: (m, ring[x], sum(a == x for a, _ in kept)) for x, _ in kept}
        m += 1
    assert got == expected and max(level for level, _, _ in got.values()) >= 4
