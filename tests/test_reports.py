"""Approximate and sampled reports against exact computations."""

from __future__ import annotations

import math

from compare import data_dir
from pyspark.sql import functions as F

from logtide.functions import jtrim, KNOWN_TAGS
from logtide.plans import reports, runs, views
from logtide.sources.tables import read_table


def test_heavy_keys_within_bounds(spark):
    tables = data_dir("sf0.01")
    recs = views.clean_records(read_table(spark, tables, "traffic_lines"))
    n = recs.count()
    exact = {r[0]: r[1] for r in recs.groupBy("timestamp").count().collect()}
    got = {r.timestamp: r.lines for r in runs.approx_heavy_keys(spark, tables).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.005 * n
        assert abs(est - exact[key]) <= 0.005 * n


def test_distinct_estimates_within_five_percent(spark):
    tables = data_dir("sf0.01")
    wide = reports.wide_table(read_table(spark, tables, "traffic_lines"))
    exact = {
        r.page: r.n
        for r in wide.groupBy("page")
        .agg(F.count_distinct(F.when(F.col("client_ip") != "", F.col("client_ip"))).alias("n"))
        .collect()
    }
    got = {r.page: r.clients for r in runs.approx_distinct_clients_per_page(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for page, n in exact.items():
        assert abs(got[page] - n) <= 0.05 * n


def test_length_quantiles_within_rank_error(spark):
    tables = data_dir("sf0.01")
    recs = views.clean_records(read_table(spark, tables, "traffic_lines"))
    lengths = (
        recs.where(jtrim(F.col("field")).isin(*KNOWN_TAGS))
        .select(jtrim(F.col("field")).alias("tag"), F.char_length(jtrim(F.col("value"))).alias("n"))
        .toPandas()
    )
    got = runs.approx_payload_length_quantiles(spark, tables).toPandas().set_index("tag")
    for tag, group in lengths.groupby("tag"):
        values = sorted(group["n"])
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[tag, col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_sample_is_a_keyed_subset(spark):
    tables = data_dir("sf0.01")
    full = {tuple(r) for r in runs.log_to_table(spark, tables).collect()}
    sample = [tuple(r) for r in runs.sample_transactions(spark, tables).collect()]
    assert len({r[0] for r in sample}) == len(sample)
    assert set(sample) <= full
    n = len(full)
    assert abs(len(sample) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2


def test_fraud_scores_rank_labelled_accounts(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    from logtide.plans.graphs import account_labels

    tables = data_dir("sf0.1")
    scores = runs.fraud_account_model(spark, tables)
    labels = account_labels(read_table(spark, tables, "case_labels")).where(
        F.col("label").isin("fraud", "legit")
    )
    joined = scores.join(labels, "account_number").withColumn(
        "y", (F.col("label") == "fraud").cast("double")
    )
    assert joined.where(~F.col("labelled")).count() == 0
    counts = {r.y: r["count"] for r in joined.groupBy("y").count().collect()}
    assert min(counts.values()) >= 20
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(joined)
    assert auc >= 0.8
