"""Looking back along the ordered rows of a key, also where one key is very large.

A window over all rows of a key runs in one task.  Here the rows of a key are
cut into hours: a window looks back within the hour, and the latest values of
earlier hours, one small row for each hour, are carried into it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_latest_before(rows: DataFrame, key: str, order: list[str], values: Mapping[str, Column]) -> DataFrame:
    """``rows`` with the latest non-null value before each row, for every name in ``values``.

    "Before" means a smaller ``order`` within the same ``key``; the first
    column of ``order`` is a timestamp and the columns together are unique.
    A value is null where no earlier row has one.  ``rows`` are written out
    once, because they are read twice.
    """
    at = F.struct(*order)
    cut = F.floor(F.unix_seconds(order[0]) / 3600)
    dealt = rows.withColumns({f"_{name}": value for name, value in values.items()}).withColumn("_hour", cut).checkpoint()

    within = Window.partitionBy(key, "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    hours = dealt.groupBy(key, "_hour").agg(
        *[F.max_by(f"_{name}", F.when(F.col(f"_{name}").isNotNull(), at)).alias(f"_{name}") for name in values]
    )
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(
        key, "_hour", *[F.last(f"_{name}", ignorenulls=True).over(earlier).alias(f"_earlier_{name}") for name in values]
    )
    looked = dealt.withColumns({f"_own_{name}": F.last(f"_{name}", ignorenulls=True).over(within) for name in values})
    found = {name: F.coalesce(f"_own_{name}", f"_earlier_{name}") for name in values}
    return looked.join(carried, [key, "_hour"]).select(*rows.columns, *[c.alias(name) for name, c in found.items()])
