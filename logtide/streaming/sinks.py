"""Exactly-once tables written from ``foreachBatch``.

A :class:`BatchLog` stores each micro-batch under ``batch=<id>``, written
with overwrite: when a batch is replayed after a failure it replaces its
own earlier attempt, so the log holds every batch exactly once.  Reading the
log back gives either all rows (an append table) or, per key, the row of
the latest batch (an upsert table).  Compaction rewrites the latest rows as
one table when the log grows long.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.sizing import broadcast_if_small

BATCH_COLUMN = "batch"

# Keys stored more than once that may be broadcast.
MAX_BROADCAST_KEYS = 3_000_000


class BatchLog:
    """A folder of per-batch Parquet outputs."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_id:012d}"

    def write(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        """Store ``df`` as batch ``batch_id``, replacing an earlier attempt."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.batch_path(batch_id))

    def writer(
        self, transform: Callable[[DataFrame], DataFrame] | None = None
    ) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function writing ``transform(batch)``."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            self.write(transform(batch) if transform else batch, batch_id)

        return write_batch

    def read_all(self, spark: SparkSession, schema: str) -> DataFrame:
        """Every stored row, without the batch column."""
        return self._read(spark, schema).drop(BATCH_COLUMN)

    def read_before(self, spark: SparkSession, schema: str, batch_id: int) -> DataFrame:
        """The rows of batches before ``batch_id``."""
        return self._read(spark, schema).where(F.col(BATCH_COLUMN) < batch_id).drop(BATCH_COLUMN)

    def read_latest(self, spark: SparkSession, schema: str, keys: Sequence[str]) -> DataFrame:
        """Per key, the row stored by the latest batch.

        Most keys are stored once, and their rows are read as they are: only
        keys, and the rows of those stored again, are shuffled.
        """
        rows = self._read(spark, schema)
        names = {f"_{k}": F.col(k) for k in keys}
        stored_again = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        again = broadcast_if_small(stored_again.select(*[c.alias(name) for name, c in names.items()]), MAX_BROADCAST_KEYS)
        same_key = [c.eqNullSafe(F.col(name)) for name, c in names.items()]
        once = rows.join(again, same_key, "left_anti").drop(BATCH_COLUMN)
        return once.unionByName(_latest(rows.join(again, same_key, "left_semi"), keys))

    def _read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(self.path)

    def compact(self, spark: SparkSession, schema: str, keys: Sequence[str], target: str) -> None:
        """Write the latest row per key as one table at ``target``."""
        self.read_latest(spark, schema, keys).write.mode("overwrite").parquet(target)


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(*keys, *[F.col("_row").getField(c).alias(c) for c in values])
