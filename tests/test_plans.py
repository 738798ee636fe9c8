"""Plan shape of the flagship job: one exchange, no Python, pruned scan."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from compare import data_dir

from logtide.plans.jobs import log_to_table
from logtide.sources.tables import read_traffic_lines, table_path


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_flagship_plan(spark):
    lines = read_traffic_lines(spark, table_path(data_dir("sf0.001"), "traffic_lines"))
    plan = _plan(log_to_table(lines))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan
    assert "ReadSchema: struct<shard:string,line_no:bigint,line:string>" in plan
