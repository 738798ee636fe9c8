"""Fraud scoring of accounts from their traffic, learned from case outcomes.

Features come from the wide table only (never from the cases): volume,
diversity of emails, sessions, addresses, hosts and pages, request mix,
scripted clients, activity span, and how widely the account's addresses,
emails and sessions are shared with other accounts.  Labels are the latest
closed disposition per account.

Scores are cross-fitted: labelled accounts are split into folds by a hash
of the account number, and each fold is scored by a model trained on the
other folds, so no labelled account is scored by a model that saw its
label.  Unlabelled accounts are scored by a model trained on all labels.
Training is Spark ML logistic regression on standardised features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .graphs import account_labels

# Score where the labels to learn from are all alike.
UNKNOWN = 0.5

SCRIPTED = r"(?i)(cli|bot|headless|curl|python|wget|scan)"


def _nonempty(c: str) -> Column:
    return F.when(F.col(c) != "", F.col(c))


def _sharing(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Per account, the most accounts sharing one of its values of ``column``."""
    pairs = rows.where(F.col(column) != "").select("account_number", column).distinct()
    per_value = pairs.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return (
        pairs.join(per_value, column)
        .groupBy("account_number")
        .agg(F.max("_n").alias(name))
    )


def account_features(wide_t: DataFrame) -> DataFrame:
    """One row of numeric traffic features per non-empty account number."""
    rows = wide_t.where(F.col("account_number") != "").withColumn(
        "_email", F.lower("customer_email_address")
    )
    span = (F.unix_seconds(F.max("txn_time")) - F.unix_seconds(F.min("txn_time"))) / 3600.0
    base = rows.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(_nonempty("_email")).alias("emails"),
        F.count_distinct(_nonempty("jsession_id")).alias("sessions"),
        F.count_distinct(_nonempty("client_ip")).alias("client_ips"),
        F.count_distinct(_nonempty("host")).alias("hosts"),
        F.count_distinct(_nonempty("page")).alias("pages"),
        F.count_distinct(_nonempty("user_agent")).alias("agents"),
        F.avg((F.col("method") == "POST").cast("double")).alias("post_share"),
        F.avg(F.col("user_agent").rlike(SCRIPTED).cast("double")).alias("scripted_share"),
        F.avg((F.col("user_agent_changed") != "").cast("double")).alias("agent_payload_share"),
        F.avg((F.col("eshr") != "").cast("double")).alias("staff_share"),
        F.avg(F.contains(F.lower("page"), F.lit("transfer")).cast("double")).alias("transfer_share"),
        F.avg(F.contains(F.lower("page"), F.lit("payee")).cast("double")).alias("payee_share"),
        span.alias("span_hours"),
    )
    shared = [
        _sharing(rows, "client_ip", "ip_sharing"),
        _sharing(rows, "_email", "email_sharing"),
        _sharing(rows, "jsession_id", "session_sharing"),
    ]
    out = base
    for s in shared:
        out = out.join(s, "account_number", "left")
    return out.fillna(0)


FEATURES = [
    "transactions", "emails", "sessions", "client_ips", "hosts", "pages", "agents",
    "post_share", "scripted_share", "agent_payload_share", "staff_share", "transfer_share",
    "payee_share", "span_hours", "ip_sharing", "email_sharing", "session_sharing",
]


def _pipeline(seed: int) -> Pipeline:
    logs = [f"log1p_{c}" for c in FEATURES]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=logs, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="_x", labelCol="_y", regParam=0.05, elasticNetParam=0.0, maxIter=200
            ),
        ]
    )


def _with_logs(df: DataFrame) -> DataFrame:
    return df.withColumns({f"log1p_{c}": F.log1p(F.col(c).cast("double")) for c in FEATURES})


def _scored(model, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        "account_number", vector_to_array("probability").getItem(1).alias("score")
    )


def fraud_account_model(wide_t: DataFrame, cases: DataFrame, folds: int = 5, seed: int = 7) -> DataFrame:
    """``account_number, score, labelled`` for every account in the traffic."""
    labels = account_labels(cases).where(F.col("label").isin("fraud", "legit")).select(
        "account_number", (F.col("label") == "fraud").cast("double").alias("_y")
    )
    features = _with_logs(account_features(wide_t)).join(labels, "account_number", "left")
    features = features.withColumn(
        "_fold", F.pmod(F.xxhash64(F.lit(seed), "account_number"), F.lit(folds))
    ).checkpoint()
    labelled = features.where(F.col("_y").isNotNull())
    classes = {r[0] for r in labelled.select("_y").distinct().collect()}
    if len(classes) < 2:
        return features.select(
            "account_number", F.lit(UNKNOWN).alias("score"), F.col("_y").isNotNull().alias("labelled")
        )
    parts = []
    for k in range(folds):
        train, held = labelled.where(F.col("_fold") != k), labelled.where(F.col("_fold") == k)
        if train.select("_y").distinct().count() < 2:
            parts.append(held.select("account_number", F.lit(UNKNOWN).alias("score")))
        else:
            parts.append(_scored(_pipeline(seed).fit(train), held))
    full = _pipeline(seed).fit(labelled)
    parts.append(_scored(full, features.where(F.col("_y").isNull())))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    return scores.join(features.select("account_number", "_y"), "account_number").select(
        "account_number", "score", F.col("_y").isNotNull().alias("labelled")
    )
