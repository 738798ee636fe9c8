"""Every job with a DuckDB statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest
from compare import data_dir, duck_rows, first_difference, spark_rows

from logtide.plans import runs
from logtide.plans.oracles import ORACLE_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_statement(spark, name, folder):
    tables = data_dir(folder)
    df = getattr(runs, name)(spark, tables)
    columns, expected = duck_rows(ORACLE_SQL[name], tables)
    assert df.columns == columns
    got = spark_rows(df)
    assert len(got) == len(expected), first_difference(got, expected)
    assert got == expected, first_difference(got, expected)
