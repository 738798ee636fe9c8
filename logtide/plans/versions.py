"""Comparison of two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def diff_versions(old: DataFrame, new: DataFrame, key: str = "timestamp") -> DataFrame:
    """Keys added, removed or changed between two versions: key, change, changed_columns.

    Both versions have the same columns.  Values compare exactly, and null
    equals null only.  ``changed_columns`` lists the unequal columns by name,
    and is empty for added and removed keys.  Equal rows are left out.  A key
    that a version holds twice, or a null key, raises an error when it is
    reached.  Each version is shuffled once, on the key.
    """
    names = sorted(c for c in old.columns if c != key)
    if set(new.columns) != {key, *names}:
        raise ValueError("the versions have different columns")

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col(key), F.lit(name).alias("_side"), F.struct(*names).alias("_row"))

    def of(name: str) -> Column:
        return F.col("_side") == name

    both = side(old, "old").unionByName(side(new, "new"))
    rows = both.groupBy(key).agg(
        *[F.count_if(of(name)).alias(f"_n_{name}") for name in ("old", "new")],
        *[F.max_by("_row", F.when(of(name), F.lit(1))).alias(f"_{name}") for name in ("old", "new")],
    )
    unequal = F.array_compact(
        F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in names])
    )
    repeated = F.raise_error(F.concat(F.lit(f"{key} is null or held twice: "), F.coalesce(F.col(key).cast("string"), F.lit("null"))))
    change = (
        F.when(F.col(key).isNull() | (F.col("_n_old") > 1) | (F.col("_n_new") > 1), repeated.cast("string"))
        .when(F.col("_n_old") == 0, "added")
        .when(F.col("_n_new") == 0, "removed")
        .when(F.size(unequal) > 0, "changed")
    )
    found = rows.select(key, change.alias("change"), unequal.alias("changed_columns")).where(F.col("change").isNotNull())
    return found.withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")).otherwise(F.array().cast("array<string>")))
