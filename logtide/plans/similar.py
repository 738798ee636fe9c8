"""Families of similar strings: a set-similarity join with prefix filtering.

Two strings are linked if enough of their three-character pieces are common.
Sharing ``p`` percent of all pieces takes at least one common piece among the
rarest few of each string, so only strings that meet in such a piece are
compared, and no link is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components


def _pieces(text: Column) -> Column:
    """Distinct three-character pieces of a string, its two ends marked by blanks."""
    padded = F.concat(F.lit("  "), text, F.lit("  "))
    starts = F.sequence(F.lit(1), F.length(padded) - 2)
    return F.array_distinct(F.transform(starts, lambda i: F.substring(padded, i, F.lit(3))))


def similar_pairs(values: DataFrame, percent: int = 50) -> DataFrame:
    """Pairs (src < dst) of the distinct strings in ``value`` that share ``percent`` of their pieces.

    The share is of the pieces that either string has.  Nulls have no partners.
    """
    texts = values.select("value").where(F.col("value").isNotNull()).distinct()
    pieces = texts.select("value", F.explode(_pieces(F.col("value"))).alias("piece"))
    rarity = pieces.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    ranked = pieces.join(rarity, "piece").groupBy("value").agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("ranked"))
    sets = ranked.select("value", F.col("ranked.piece").alias("pieces"), F.size("ranked").alias("size"))
    first = F.expr(f"slice(pieces, 1, size - ({percent} * size + 99) div 100 + 1)")
    keyed = sets.select("value", "pieces", "size", F.explode(first).alias("piece")).checkpoint()
    a, b = keyed.alias("a"), keyed.alias("b")
    common = F.size(F.array_intersect("a.pieces", "b.pieces"))
    size_a, size_b = F.col("a.size"), F.col("b.size")
    near = a.join(
        b,
        (F.col("a.piece") == F.col("b.piece"))
        & (F.col("a.value") < F.col("b.value"))
        & (100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b))
        & (100 * common >= percent * (size_a + size_b - common)),
    )
    return near.select(F.col("a.value").alias("src"), F.col("b.value").alias("dst")).distinct()


def similar_families(values: DataFrame, percent: int = 50) -> DataFrame:
    """``(value, family)`` for every distinct string: strings linked by similar ones share a family.

    A family is named after its first member in string order.
    """
    members = connected_components(similar_pairs(values, percent)).select(F.col("id").alias("value"), "component")
    distinct = values.select("value").where(F.col("value").isNotNull()).distinct()
    return distinct.join(members, "value", "left").select("value", F.coalesce("component", "value").alias("family"))
