"""Hourly incremental load of landed lines into the wide table.

Lines are taken in batches by UTC hour of ``landed_at``, oldest first.  A
batch's lines are pivoted into *partial sections*: per key and tag, the
payload with the greatest log position, kept with that position.  Sections
merge by taking the greater position, so merging is associative and
idempotent, and copies of a line change nothing.  A backlog of hours is
pivoted in one pass over its lines, and each hour is then committed by itself.

The target is upserted on read: a batch only appends the partial sections of
its own keys, so its cost does not grow with the table, and reading the
target merges each key's sections into its one current row.  Every
``compact_every`` batches are merged into a base of their own, so a reader
opens one folder for them.  Earlier bases are not merged again: a load writes
each section once as a batch and once in a base, however long it has run.

The folder of a batch is written by one Spark job, whose commit protocol puts
a marker last: only a marked folder is a committed batch.  A run starts with
the last committed hour again, because lines may have landed in it since; an
interrupted batch is redone and overwrites its own folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import KNOWN_TAGS
from ..operators.extract import widen
from ..operators.records import clean_records, log_order
from ..operators.sections import merge_sections, pivot_sections, section_column, strip_order
from ..streaming.sinks import BATCH_COLUMN, BatchLog
from .workspace import finished_folders

HOUR = 3600

# Partial sections as stored: a payload with its position (shard, line number).
_STORED = "timestamp string, " + ", ".join(
    f"{section_column(t)} struct<o: struct<shard: string, line_no: bigint>, v: string>" for t in KNOWN_TAGS
)


class IncrementalLoad:
    """Folders of one incremental load: the target's batches and their bases."""

    def __init__(self, spark: SparkSession, target: str, state_dir: str, compact_every: int = 24):
        self.spark = spark
        self.target = BatchLog(target)
        self.state_dir = state_dir.rstrip("/")
        self.bases = BatchLog(f"{self.state_dir}/bases")
        self.compact_every = compact_every

    def committed(self) -> int:
        """Number of committed batches (0 on a fresh load)."""
        folders = finished_folders(self.spark, f"{self.target.path}/{BATCH_COLUMN}=*")
        return int(folders[-1].rpartition("=")[2]) + 1 if folders else 0

    def last_hour(self, batches: int) -> int | None:
        """Start (in epoch seconds) of the latest hour that gave rows to a committed batch."""
        if not batches:
            return None
        paths = [self.target.batch_path(b) for b in range(batches)]
        return self.spark.read.schema("loaded_hour long").parquet(*paths).agg(F.max("loaded_hour")).first()[0]

    def run(self, lines: DataFrame, max_batches: int | None = None) -> int:
        """Load the next batches; stop after ``max_batches``.  Returns batches done.

        The last committed hour is loaded once more: merging its lines again
        changes nothing, and lines that landed in it since are taken in.
        """
        batch = self.committed()
        since = self.last_hour(batch)
        if since is not None:
            lines = lines.where(F.col("landed_at") >= F.timestamp_seconds(F.lit(since)))
        hours = [r[0] for r in lines.select(_hour().alias("h")).distinct().orderBy("h").collect()][:max_batches]
        for first in range(0, len(hours), self.compact_every):
            backlog = hours[first : first + self.compact_every]
            pivoted = self._pivot(lines, backlog[0], backlog[-1] + HOUR)
            for number, hour in enumerate(backlog, batch + first):
                if number and number % self.compact_every == 0:
                    since_base = [self.target.batch_path(b) for b in range(number - self.compact_every, number)]
                    self.bases.write(self._merge(since_base), number - 1)
                self.target.write(pivoted.where(F.col("loaded_hour") == hour), number)
        return len(hours)

    def _pivot(self, lines: DataFrame, start: int, end: int) -> DataFrame:
        """Partial sections by hour and key of the lines landed from ``start`` to before ``end``, written out by hour."""
        landed = F.col("landed_at")
        inside = (landed >= F.timestamp_seconds(F.lit(start))) & (landed < F.timestamp_seconds(F.lit(end)))
        recs = clean_records(lines.where(inside)).withColumn("loaded_hour", _hour())
        sections = pivot_sections(recs, log_order(recs), ["timestamp", "loaded_hour"], with_order=True)
        folder = f"{self.state_dir}/pivoted-{uuid.uuid4().hex}"
        sections.write.partitionBy("loaded_hour").parquet(folder)
        return self.spark.read.schema(f"{_STORED}, loaded_hour long").parquet(folder)

    def _merged(self, batches: int) -> DataFrame:
        """Current sections of every key after the first ``batches`` batches.

        Reads the bases made before the last of them, and the batches since.
        """
        start = (batches - 1) // self.compact_every * self.compact_every
        bases = [self.bases.batch_path(b - 1) for b in range(self.compact_every, start + 1, self.compact_every)]
        return self._merge(bases + [self.target.batch_path(b) for b in range(start, batches)])

    def _merge(self, folders: list[str]) -> DataFrame:
        return merge_sections(self.spark.read.schema(_STORED).parquet(*folders))

    def table(self) -> DataFrame:
        """The target table: one current wide row for every key."""
        batches = self.committed()
        sections = self._merged(batches) if batches else self.spark.createDataFrame([], _STORED)
        return widen(strip_order(sections))


def _hour() -> Column:
    """Start of the hour of landing, in epoch seconds."""
    return F.floor(F.unix_seconds("landed_at") / HOUR) * HOUR


def incremental_log_load(
    spark: SparkSession,
    lines: DataFrame,
    target: str,
    state_dir: str,
    max_batches: int | None = None,
) -> DataFrame:
    """Run (or resume) the hourly load and return the target table."""
    load = IncrementalLoad(spark, target, state_dir)
    load.run(lines, max_batches)
    return load.table()
