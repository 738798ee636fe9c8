"""Long and map views of payload tokens, and URL-decoding of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import decode_twice, jtrim, tokens


def payload_tokens(records: DataFrame, keep: Sequence[str] = ("line_id", "timestamp")) -> DataFrame:
    """One row per token of every payload: ``keep``, field, pos, k, v.

    The field is trimmed; payloads without ``=`` give no rows.  Keys and
    values stay encoded.
    """
    exploded = records.select(
        *keep,
        jtrim(F.col("field")).alias("field"),
        F.explode(tokens(F.col("value"))).alias("t"),
    )
    return exploded.select(
        *keep,
        "field",
        F.col("t.pos").alias("pos"),
        F.col("t.k").alias("k"),
        F.col("t.v").alias("v"),
    )


def payload_attributes(records: DataFrame, keep: Sequence[str] = ("line_id", "timestamp")) -> DataFrame:
    """One attribute map per record; the last token of a repeated key wins.

    A token is kept only if no later token of the same payload has its key,
    so the map can be built without duplicate keys.  A payload without
    ``=`` gives an empty map; ``''`` can be a key.
    """
    toks = tokens(F.col("value"))
    last_only = F.filter(
        F.col("_toks"),
        lambda t, i: ~F.exists(
            F.slice(F.col("_toks"), i + 2, F.greatest(F.size(F.col("_toks")), F.lit(1))),
            lambda u: u.getField("k") == t.getField("k"),
        ),
    )
    entries = F.transform(last_only, lambda t: F.struct(t.getField("k"), t.getField("v")))
    return records.select(*keep, jtrim(F.col("field")).alias("field"), toks.alias("_toks")).select(
        *keep,
        "field",
        F.map_from_entries(entries).alias("attributes"),
    )


def decode_columns(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Form-decode ``columns`` twice, ``''`` where decoding fails.

    With a ``suffix`` the decoded values go to new columns ``name + suffix``
    and the originals stay.
    """
    return df.withColumns({f"{c}{suffix}": decode_twice(F.col(c)) for c in columns})
