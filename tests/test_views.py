"""Record views without SQL statements, against brute-force Python."""

from __future__ import annotations

from compare import data_dir

from logtide.plans import runs

JAVA_WS = "".join(chr(c) for c in range(0x21))


def _tokens(value):
    if value is None or "=" not in value:
        return []
    out = []
    for pos, piece in enumerate(value.split("&"), 1):
        piece = piece.strip(JAVA_WS)
        parts = piece.split("=")
        out.append((pos, parts[0], parts[1] if len(parts) > 1 else ""))
    return out


def test_attributes_keep_the_last_repeated_key(spark):
    tables = data_dir("odd")
    records = {r.line_id: r for r in runs.clean_records(spark, tables).collect()}
    got = {r.line_id: (r.field, dict(r.attributes)) for r in runs.payload_attributes(spark, tables).collect()}
    assert got.keys() == records.keys()
    for line_id, rec in records.items():
        expected = {}
        for _, k, v in _tokens(rec.value):
            expected[k] = v
        assert got[line_id] == (rec.field.strip(JAVA_WS), expected)


def test_pairs_follow_log_order(spark):
    tables = data_dir("odd")
    records = runs.clean_records(spark, tables).collect()
    by_key = {}
    for r in sorted(records, key=lambda r: (r.shard, r.line_no)):
        by_key.setdefault(r.timestamp, []).append((r.field, r.value))
    got = {r.timestamp: [tuple(p) for p in r.pairs] for r in runs.pair_fields(spark, tables).collect()}
    assert got == by_key
