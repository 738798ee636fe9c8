"""Fraud rings: groups of accounts densely linked by shared client addresses.

An m-core is the largest set of accounts and addresses in which each is
linked to at least m others of the set.  Every node's greatest m is found by
repeated correction (Montresor, De Pellegrini and Miorandi, "Distributed k-Core
Decomposition", 2013): starting from its number of links, a node lowers its
level to the greatest h for which h neighbours have at least level h.  Only
counts of neighbours by level are gathered, so an address shared by very many
accounts is counted by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components


def account_links(wide: DataFrame) -> DataFrame:
    """Each account and client address seen together, once: account_number, client_ip."""
    return wide.where((F.col("account_number") != "") & (F.col("client_ip") != "")).select("account_number", "client_ip").distinct()


def core_levels(links: DataFrame) -> DataFrame:
    """``(node, level)`` for every end of ``links`` (src, dst): the greatest m whose m-core holds it.

    Every link stands in ``links`` once in each direction.
    """
    levels = links.groupBy("src").agg(F.count(F.lit(1)).alias("level")).withColumnRenamed("src", "node").checkpoint()
    total = levels.agg(F.sum("level")).first()[0]
    best_first = Window.partitionBy("src").orderBy(F.desc("near"))
    while True:
        known = levels.hint("merge")
        near = links.join(known.select(F.col("node").alias("dst"), F.col("level").alias("near")), "dst")
        # What exceeds a node's own level cannot raise it, so few levels are told apart.
        own = near.join(known.select(F.col("node").alias("src"), "level"), "src")
        counts = own.groupBy("src", F.least("near", "level").alias("near")).agg(F.count(F.lit(1)).alias("n"))
        reached = counts.withColumn("n", F.sum("n").over(best_first))
        levels = reached.groupBy(F.col("src").alias("node")).agg(F.max(F.least("near", "n")).alias("level")).checkpoint()
        # Levels only fall, so an equal sum means that none has changed.
        before, total = total, levels.agg(F.sum("level")).first()[0]
        if total == before:
            return levels


def fraud_rings(wide: DataFrame) -> DataFrame:
    """How densely each account's group is linked: account_number, level, ring, client_ips.

    ``level`` is the greatest m whose m-core of accounts and client addresses
    holds the account, ``ring`` the smallest account number reachable from it
    within that core, and ``client_ips`` its addresses there.  Accounts without
    a client address give no row.
    """
    pairs = account_links(wide).select(
        F.concat(F.lit("a:"), "account_number").alias("a"), F.concat(F.lit("i:"), "client_ip").alias("i")
    ).checkpoint()
    both = pairs.select(F.col("a").alias("src"), F.col("i").alias("dst")).unionByName(
        pairs.select(F.col("i").alias("src"), F.col("a").alias("dst"))
    )
    levels = core_levels(both)
    placed = (
        pairs.join(levels.select(F.col("node").alias("a"), F.col("level").alias("a_level")), "a")
        .join(levels.select(F.col("node").alias("i"), F.col("level").alias("i_level")), "i")
        .checkpoint()
    )
    # A link belongs to every core up to the lower level of its ends; it is
    # followed within those cores that are some account's own.
    own = placed.select(F.col("a_level").alias("m")).distinct()
    cores = placed.select("a", "i", F.explode(F.sequence(F.lit(1), F.least("a_level", "i_level"))).alias("m")).join(own, "m")

    def within(node: str) -> Column:
        return F.concat_ws("|", F.lpad(F.col("m").cast("string"), 19, "0"), node)

    components = connected_components(cores.select(within("a").alias("src"), within("i").alias("dst")))
    accounts = placed.groupBy("a").agg(
        F.max("a_level").alias("level"), F.count_if(F.col("i_level") >= F.col("a_level")).alias("client_ips")
    )
    keyed = accounts.withColumn("m", F.col("level")).withColumn("id", within("a"))
    # "a:" sorts before "i:", so a component's smallest node is an account.
    return keyed.join(components, "id").select(
        F.substring("a", 3, 1 << 30).alias("account_number"),
        F.col("level").cast("long").alias("level"),
        F.substring("component", 19 + 1 + 2 + 1, 1 << 30).alias("ring"),
        "client_ips",
    )
