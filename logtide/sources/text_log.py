"""Landed logs as plain text files.

:func:`write_shards` lays a table of lines out as text, one file per shard
in line order, under ``shard=<name>`` folders.  :func:`scan_log` reads text
files back and recovers every line's file and 1-based position.

Each row gets a ``monotonically_increasing_id``, which is consecutive within
a task, and the file and split it came from (``_metadata``).  The rows are
written once and positions are worked out from that copy, so they hold
however the files are split and whatever the cluster's size.  A small
aggregate per split gives the lines before it.

:func:`read_log_files` is for jobs that need the order of lines but not their
numbers: file, split and id already sort as the log does, with no copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.sizing import broadcast_if_small
from ..plans.workspace import new_work_dir

TEXT_SCHEMA = "value string, shard string"


def write_shards(lines: DataFrame, folder: str, compression: str | None = None) -> None:
    """Write each shard's distinct lines, in ``line_no`` order, as one text file.

    ``lines`` needs ``shard``, ``line_no``, ``line_id`` and ``line``.  Rows are
    hash-partitioned by shard once; copies (same ``line_id``) are dropped
    within that partitioning, and each task writes whole shards.  Copies share
    their ``line_no``, so one sort serves to drop them and to write in order.
    ``compression`` is any codec of Spark's text writer, such as ``gzip``.
    """
    (
        _in_line_order(lines)
        .write.partitionBy("shard")
        .option("lineSep", "\n")
        .option("compression", compression or "none")
        .text(folder)
    )


def _in_line_order(lines: DataFrame) -> DataFrame:
    """Whole shards in each partition, every line once and in order."""
    return (
        lines.select("shard", "line_no", "line_id", "line")
        .repartition("shard")
        .dropDuplicates(["shard", "line_no", "line_id"])
        .sortWithinPartitions("shard", "line_no")
        .select("shard", "line")
    )


# Splits (one row each, about a hundred bytes) that may be broadcast.
MAX_BROADCAST_SPLITS = 1_000_000


def _located(text: DataFrame) -> DataFrame:
    """The text rows with the file and split they came from, and an id in reading order."""
    return text.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text logs with their place in the log: ``line``, ``position``.

    ``path`` is a folder, a file or a file pattern.  A line ends at a line
    feed, a carriage return or both.  ``position`` sorts by file name, then by
    place in the file.
    """
    lines = _located(spark.read.schema("value string").text(path))
    return lines.select(F.col("value").alias("line"), F.struct("_file", "_block", "_id").alias("position"))


def _has_shard_folders(spark: SparkSession, path: str) -> bool:
    """Whether ``shard=<name>`` folders lie under ``path``; a reader would list every file to tell."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/shard=*")
    storage = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(storage.globStatus(pattern))


def scan_log(spark: SparkSession, path: str) -> DataFrame:
    """Read text logs: ``shard``, ``line_no``, ``line``.

    ``path`` is a folder written by :func:`write_shards`, or any folder, file
    or pattern of text files; there the file's name is the shard.

    Only ``\\n`` ends a line; one carriage return before it is removed as
    part of the line end.  Empty lines give ``''``.  Nothing is trimmed or
    dropped, and the result does not depend on how the files are split.
    """
    reader = spark.read.option("lineSep", "\n")
    if _has_shard_folders(spark, path):
        # Declared, so that shard names that look like numbers stay strings.
        text = reader.schema(TEXT_SCHEMA).text(path)
    else:
        text = reader.schema("value string").text(path).withColumn("shard", F.col("_metadata.file_name"))
    value = F.col("value")
    line = F.when(value.endswith("\r"), F.substring(value, F.lit(1), F.length(value) - 1)).otherwise(value).alias("line")
    copy = new_work_dir(spark, "scanned-log")
    _located(text).select("shard", line, "_file", "_block", "_id").write.parquet(copy)
    lines = spark.read.schema("shard string, line string, _file string, _block bigint, _id bigint").parquet(copy)

    splits = lines.groupBy("_file", "_block").agg(F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    splits = splits.select("_file", "_block", "_first_id", before.alias("_before"))
    positioned = lines.join(broadcast_if_small(splits, MAX_BROADCAST_SPLITS), ["_file", "_block"])
    line_no = F.col("_before") + (F.col("_id") - F.col("_first_id")) + 1
    return positioned.select("shard", line_no.cast("bigint").alias("line_no"), "line")
