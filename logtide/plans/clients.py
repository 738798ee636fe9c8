"""Client families and transaction anomaly scores.

:func:`agent_clusters` groups header user agents, and the AGENT payloads that
clients send about themselves, into families of similar strings.  A family of
scripted clients (command-line tools, bots, headless agents, or agents that
name no platform) that claims a browser or app device is flagged as posing;
a spelling made to slip past a pattern falls into the family of its like.

:func:`transaction_anomaly_scores` scores each transaction by the average
self-information of its attribute values: ``-log2(share of transactions
with that value)``, over the attributes listed in :data:`ANOMALY_ATTRIBUTES`.
Rare combinations of common values are not modelled; rare values are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .model import SCRIPTED, _nonempty
from .similar import similar_families
from .sizing import broadcast_if_small

# Device classes an AGENT payload may declare for a browser or app client.
CLAIMED_DEVICES = ("desktop", "mobile", "tablet", "app", "kiosk")


def _shape(text: Column) -> Column:
    """A client string in lower case without its version numbers."""
    return F.regexp_replace(F.lower(F.trim(text)), r"[0-9]+([._][0-9]+)*", "0")


def agent_clusters(wide: DataFrame) -> DataFrame:
    """One row per pair of user-agent family and AGENT payload family seen together.

    ``scripted`` is true if at least half of the transactions of the
    user-agent family look scripted, ``posing`` if the payload family also
    claims a device.  Transactions without a user agent or payload are in the
    family ``''``.
    """
    shaped = wide.select(
        "account_number",
        "user_agent",
        _shape(F.col("user_agent")).alias("agent"),
        _shape(F.col("user_agent_changed")).alias("payload"),
    ).checkpoint()
    scripted = (F.col("user_agent") != "") & (F.col("user_agent").rlike(SCRIPTED) | ~F.contains("user_agent", F.lit("(")))
    claims = F.regexp_extract("payload", r"^([a-z]+)", 1).isin(*CLAIMED_DEVICES)

    def families(column: str, mark: Column) -> DataFrame:
        """Each shape's family, and whether at least half of the family's transactions bear the mark."""
        shapes = shaped.groupBy(column).agg(F.count(F.lit(1)).alias("_n"), F.count_if(mark).alias("_marked")).checkpoint()
        found = shapes.join(similar_families(shapes.select(F.col(column).alias("value"))).withColumnRenamed("value", column), column)
        marked = found.groupBy("family").agg((2 * F.sum("_marked") >= F.sum("_n")).alias(f"{column}_marked"))
        named = found.join(marked, "family").select(column, F.col("family").alias(f"{column}_family"), f"{column}_marked")
        return broadcast_if_small(named.checkpoint())

    joined = shaped.join(families("agent", scripted), "agent").join(families("payload", claims), "payload")
    grouped = joined.groupBy("agent_family", "payload_family", "agent_marked", "payload_marked").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(_nonempty("user_agent")).alias("user_agents"),
        F.count_distinct(_nonempty("account_number")).alias("accounts"),
        F.min(_nonempty("user_agent")).alias("example_user_agent"),
    )
    return grouped.select(
        "agent_family",
        "payload_family",
        F.col("agent_marked").alias("scripted"),
        (F.col("agent_marked") & F.col("payload_marked")).alias("posing"),
        "transactions",
        "user_agents",
        "accounts",
        "example_user_agent",
    )


# Attributes whose value frequencies make up a transaction's anomaly score.
ANOMALY_ATTRIBUTES = (
    "method",
    "page",
    "host",
    "user_agent",
    "user_agent_changed",
    "server_port",
    "client_port",
)


def transaction_anomaly_scores(wide: DataFrame, attributes=ANOMALY_ATTRIBUTES) -> DataFrame:
    """``timestamp, score, rarest_attribute, rarest_value`` per transaction.

    Values are counted per attribute with partial aggregation; the counts
    are joined back on (attribute, value), a join that adaptive execution
    splits when one value (such as ``''``) holds most rows.
    """
    stack = ", ".join(f"'{a}', {a}" for a in attributes)
    long = wide.select("timestamp", F.expr(f"stack({len(attributes)}, {stack}) AS (attribute, value)"))
    counts = long.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("_n"))
    total = wide.select(F.count(F.lit(1))).scalar()
    info = long.join(counts, ["attribute", "value"]).withColumn(
        "_bits", -F.log2(F.col("_n") / total)
    )
    per_txn = info.groupBy("timestamp").agg(
        F.avg("_bits").alias("score"),
        F.max_by(F.struct("attribute", "value"), F.struct("_bits", "attribute")).alias("_rarest"),
    )
    return per_txn.select(
        "timestamp",
        "score",
        F.col("_rarest.attribute").alias("rarest_attribute"),
        F.col("_rarest.value").alias("rarest_value"),
    )
