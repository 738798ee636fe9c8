"""Group records into transactions.

:func:`pivot_sections` is the heart of every wide-table job: one
``groupBy`` on the transaction key with one ``max_by`` per known tag.  Spark
plans it as a partial aggregate before the shuffle and a final one after, so
a hot key (a failed clock can gather a tenth of all lines) is reduced to one
row per map task before it crosses the network, and each output row holds at
most seven payloads however many lines the key has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import KNOWN_TAGS, jtrim


def section_column(tag: str) -> str:
    """Column name of a tag's section: the tag in lower case."""
    return tag.lower()


def pivot_sections(
    records: DataFrame,
    order: Column,
    key_col: str | list[str] = "timestamp",
    extra_aggs: Mapping[str, Column] | None = None,
    with_order: bool = False,
) -> DataFrame:
    """Last trimmed payload of each known tag per key, in ``order``.

    ``order`` is any orderable column giving the record's position in the
    log; the record with the greatest ``order`` among those whose trimmed
    field equals the tag (case-sensitive) supplies the section, trimmed.  A
    section is NULL when the key has no such record; other tags only make
    the key present.  A NULL payload reads as ``''``.

    ``extra_aggs`` maps names to aggregate expressions over the input
    columns, computed in the same pass.  With
    ``with_order`` each section is a ``struct<o, v>`` holding the winning
    record's order too, so partial results can be merged later.
    """
    tag = jtrim(F.col("field"))
    value = jtrim(F.coalesce(F.col("value"), F.lit("")))
    prepared = records.withColumns(
        {
            "_tag": tag,
            "_val": F.when(tag.isin(*KNOWN_TAGS), value),
            "_ord": order,
        }
    )
    aggs = []
    for t in KNOWN_TAGS:
        is_tag = F.col("_tag") == t
        if with_order:
            candidate = F.struct(F.col("_ord").alias("o"), F.col("_val").alias("v"))
            picked = F.max(F.when(is_tag, candidate))
        else:
            picked = F.max_by(F.col("_val"), F.when(is_tag, F.col("_ord")))
        aggs.append(picked.alias(section_column(t)))
    for name, agg in (extra_aggs or {}).items():
        aggs.append(agg.alias(name))
    return prepared.groupBy(key_col).agg(*aggs)


def first_landed(col: str = "landed_at") -> dict[str, Column]:
    """Extra aggregate for :func:`pivot_sections`: earliest landing time."""
    return {"first_landed_at": F.min(col)}


def merge_sections(partials: DataFrame, key_col: str = "timestamp") -> DataFrame:
    """Merge partial sections (from ``with_order=True``) key by key.

    Each section keeps the candidate with the greatest order, so merging is
    associative and late records can be folded in batch by batch.
    """
    aggs = [F.max(section_column(t)).alias(section_column(t)) for t in KNOWN_TAGS]
    return partials.groupBy(key_col).agg(*aggs)


def strip_order(sections: DataFrame) -> DataFrame:
    """Replace ``struct<o, v>`` sections by their values."""
    return sections.withColumns(
        {section_column(t): F.col(section_column(t)).getField("v") for t in KNOWN_TAGS}
    )
