"""Property test: random transactions rendered as a log and read back.

Attribute values are made up by Hypothesis; they avoid the characters that
the log format reserves ('&', '=', '%', '+', tabs and line ends) so that a
rendered value must come back unchanged.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logtide.operators.extract import WIDE_NAMES
from logtide.plans.jobs import log_to_table

SAFE = st.text(
    alphabet=st.characters(
        blacklist_categories=("Cs", "Cc", "Zs", "Zl", "Zp"), blacklist_characters="&=%+\t\r\n"
    ),
    min_size=1,
    max_size=12,
)

FIELDS = {
    "REQUEST": [("method", "method"), ("page", "page")],
    "HEADERS": [("host", "host"), ("user-agent", "user_agent")],
    "TCP": [
        ("clientIp", "client_ip"),
        ("serverIp", "client_port"),
        ("clientPort", "server_ip"),
        ("serverPort", "server_port"),
    ],
    "PARAMS": [("accountNumber", "account_number")],
}

transaction = st.fixed_dictionaries(
    {tag: st.lists(st.tuples(*[SAFE for _ in keys]), min_size=0, max_size=3) for tag, keys in FIELDS.items()}
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(transaction, min_size=1, max_size=6))
def test_rendered_log_reads_back(spark, txns):
    rows, expected = [], set()
    when = dt.datetime(2026, 3, 2, 3, 0)
    line_id = 0
    for n, txn in enumerate(txns):
        key = f"D{n}"
        values = {c: "" for c in WIDE_NAMES[1:]}
        for tag, versions in txn.items():
            for version in versions:
                payload = "&".join(f"{k}={v}" for (k, _), v in zip(FIELDS[tag], version))
                line_id += 1
                rows.append((line_id, "edge", "s/p0", line_id, f"{key}\t{tag}\t{payload}", when))
            if versions:
                for (_, column), v in zip(FIELDS[tag], versions[-1]):
                    values[column] = v
        rows.append((line_id + 1000, "edge", "s/p0", line_id + 1000, f"{key}\tOTHER\tx", when))
        expected.add(tuple([key] + [values[c] for c in WIDE_NAMES[1:]]))
    lines = spark.createDataFrame(
        rows, "line_id long, sensor string, shard string, line_no long, line string, landed_at timestamp"
    )
    assert {tuple(r) for r in log_to_table(lines).collect()} == expected
