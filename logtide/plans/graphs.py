"""Graph jobs over the wide table: identity clusters and risk propagation.

Both iterate DataFrame joins and aggregations to a fixed point.  Lineage is
cut every few rounds with ``checkpoint()`` (written under the session's
``spark.checkpoint.dir``), so a lost executor recomputes at most a few
rounds and plans stay small.  Convergence checks are single-number actions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .sizing import broadcast_if_small


def _nonempty_node(prefix: str, value: Column) -> Column:
    return F.when(value != "", F.concat(F.lit(prefix), value))


# --- identity clusters ------------------------------------------------------------


def identity_edges(wide: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and undirected edges linking an account, email and session seen together.

    Returns ``(nodes, edges)``: nodes ``(node)``, edges ``(src, dst)`` with
    ``src < dst``, each pair once.
    """
    rows = wide.select(
        F.array_compact(
            F.array(
                _nonempty_node("a:", F.col("account_number")),
                _nonempty_node("e:", F.lower(F.col("customer_email_address"))),
                _nonempty_node("s:", F.col("jsession_id")),
            )
        ).alias("ns")
    ).where(F.size("ns") > 0)
    nodes = rows.select(F.explode("ns").alias("node")).distinct()
    ns = F.col("ns")
    candidates = F.array(
        *[
            F.struct(F.get(ns, i).alias("a"), F.get(ns, j).alias("b"))
            for i, j in ((0, 1), (0, 2), (1, 2))
        ]
    )
    present = F.filter(candidates, lambda p: p.getField("b").isNotNull())
    pairs = rows.where(F.size("ns") > 1).select(F.explode(present).alias("p"))
    edges = pairs.select(
        F.least("p.a", "p.b").alias("src"), F.greatest("p.a", "p.b").alias("dst")
    ).where(F.col("src") != F.col("dst")).distinct()
    return nodes, edges


def identity_components(wide: DataFrame) -> DataFrame:
    """Accounts, emails and sessions linked into identity clusters: node, component.

    A component is named by its smallest node; a node without links is its own.
    """
    nodes, edges = identity_edges(wide)
    linked = connected_components(edges)
    return nodes.join(linked, nodes["node"] == linked["id"], "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


# --- personalised PageRank ---------------------------------------------------------------


def account_labels(cases: DataFrame) -> DataFrame:
    """Per account, the lower-cased disposition of its latest closed case.

    Latest means greatest ``closed_at``, ties broken by greatest ``case_id``.
    """
    closed = cases.where(F.col("closed_at").isNotNull())
    return closed.groupBy("account_number").agg(
        F.max_by(F.lower("disposition"), F.struct("closed_at", "case_id")).alias("label")
    )


def risk_propagation(
    wide: DataFrame,
    cases: DataFrame,
    restart: float = 0.15,
    tolerance: float = 1e-10,
    check_every: int = 10,
    max_rounds: int = 1000,
) -> DataFrame:
    """Personalised PageRank from confirmed fraud accounts over shared IPs.

    The graph links ``a:<account>`` and ``i:<client ip>`` for every row with
    both; scores solve ``s = restart * p + (1 - restart) * W s`` where W
    spreads each node's score evenly over its neighbours and ``p`` is
    uniform over the fraud seeds.  Power iteration runs until the largest
    change over ``check_every`` rounds is under ``tolerance``.
    """
    pairs = wide.where((F.col("account_number") != "") & (F.col("client_ip") != "")).select(
        F.concat(F.lit("a:"), "account_number").alias("a"),
        F.concat(F.lit("i:"), "client_ip").alias("i"),
    ).distinct()
    edges = pairs.select(F.col("a").alias("src"), F.col("i").alias("dst")).unionByName(
        pairs.select(F.col("i").alias("src"), F.col("a").alias("dst"))
    )
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = edges.join(degree, "src").select(
        "src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")
    ).checkpoint()
    labels = account_labels(cases).where(F.col("label") == "fraud").select(
        F.concat(F.lit("a:"), "account_number").alias("node")
    )
    graph_nodes = degree.select(F.col("src").alias("node"))
    seeds = graph_nodes.join(broadcast_if_small(labels), "node", "left_semi")
    n_seeds = seeds.count()
    if n_seeds == 0:
        scores = graph_nodes.withColumn("score", F.lit(0.0))
    else:
        base = graph_nodes.join(
            seeds.withColumn("p", F.lit(1.0 / n_seeds)), "node", "left"
        ).select("node", (F.lit(restart) * F.coalesce("p", F.lit(0.0))).alias("base")).checkpoint()
        scores = base.select("node", F.col("base").alias("score"))
        settled = scores
        for done in range(1, max_rounds + 1):
            previous = scores
            incoming = weighted.join(previous.withColumnRenamed("node", "src"), "src").select(
                F.col("dst").alias("node"),
                (F.lit(1.0 - restart) * F.col("score") * F.col("w")).alias("_x"),
            )
            restarts = base.select("node", F.col("base").alias("_x"))
            scores = incoming.unionByName(restarts).groupBy("node").agg(F.sum("_x").alias("score"))
            if done % check_every == 0:
                scores = scores.checkpoint()
                change = scores.join(settled.withColumnRenamed("score", "_old"), "node").agg(
                    F.max(F.abs(F.col("score") - F.col("_old")))
                ).first()[0]
                settled = scores
                if change is not None and change < tolerance:
                    break
        else:
            raise RuntimeError(f"risk scores did not converge in {max_rounds} rounds")
    accounts = scores.where(F.col("node").startswith("a:"))
    return accounts.select(F.substring("node", 3, 1 << 30).alias("account_number"), "score")
