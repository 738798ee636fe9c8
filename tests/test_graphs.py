"""Graph jobs against brute-force versions on small made-up graphs."""

from __future__ import annotations

import datetime as dt
import time

import numpy as np
import pytest

from logtide.operators.extract import WIDE_NAMES
from logtide.plans.components import connected_components
from logtide.plans.graphs import risk_propagation
from logtide.plans.rings import fraud_rings


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_match_union_find(spark, seed):
    rng = np.random.default_rng(seed)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = {tuple(sorted(rng.choice(nodes, 2, replace=False))) for _ in range(90)}
    chain = [(nodes[i], nodes[i + 1]) for i in range(100, 119)]
    edges |= set(chain)
    edge_df = spark.createDataFrame(sorted(edges), "src string, dst string")
    got = {r.id: r.component for r in connected_components(edge_df).collect()}
    linked = {n for edge in edges for n in edge}
    assert got == _union_find(sorted(linked), edges)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def _wide(spark, pairs):
    rows = []
    for i, (acct, ip) in enumerate(pairs):
        values = {c: "" for c in WIDE_NAMES}
        values.update(timestamp=f"D{i}", account_number=acct, client_ip=ip)
        rows.append(tuple(values[c] for c in WIDE_NAMES))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in WIDE_NAMES))


def test_rounds_on_a_long_ring_take_no_longer_to_plan(spark):
    names = [f"A{i:03d}" for i in range(200)]
    pairs = [(name, str(i)) for i, name in enumerate(names)] + [(name, str((i + 1) % 200)) for i, name in enumerate(names)]
    start = time.monotonic()
    got = sorted(map(tuple, fraud_rings(_wide(spark, pairs)).collect()))
    assert got == [(name, 2, "A000", 2) for name in names]
    assert time.monotonic() - start < 120


def test_risk_matches_linear_solve(spark):
    pairs = [("A", "1"), ("A", "2"), ("B", "2"), ("C", "2"), ("C", "3"), ("D", "3"), ("E", "9")]
    t = dt.datetime(2026, 3, 1)
    cases = spark.createDataFrame(
        [(1, "A", t, t, "FRAUD", None), (2, "D", t, t, "legit", None), (3, "D", t, None, None, None)],
        "case_id long, account_number string, opened_at timestamp, closed_at timestamp, "
        "disposition string, analyst_note string",
    )
    got = {r.account_number: r.score for r in risk_propagation(_wide(spark, pairs), cases).collect()}
    names = sorted({f"a:{a}" for a, _ in pairs} | {f"i:{i}" for _, i in pairs})
    index = {n: k for k, n in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for a, i in set(pairs):
        w[index[f"a:{a}"], index[f"i:{i}"]] = w[index[f"i:{i}"], index[f"a:{a}"]] = 1
    w = w / w.sum(axis=0)
    p = np.zeros(len(names))
    p[index["a:A"]] = 1.0
    s = np.linalg.solve(np.eye(len(names)) - 0.85 * w, 0.15 * p)
    expected = {n[2:]: s[index[n]] for n in names if n.startswith("a:")}
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == pytest.approx(expected[k], abs=1e-9)
