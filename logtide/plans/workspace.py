"""Shared working folders for jobs that write intermediate tables.

Jobs that must cut lineage or keep state (graph iterations, incremental
loads, streaming checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``: a shared file system that survives the loss of an
executor.  Each run takes a fresh sub-folder, so nothing is ever cleared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; an error if none is configured."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it to a shared folder "
            "(for example on HDFS or object storage) before running this job"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own and read back.

    Unlike a checkpoint, the result does not inherit what Spark has inferred
    about the columns.  In a loop of joins those inferences multiply, until
    planning a round takes longer than running it.
    """
    folder = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern that a completed Spark write has left.

    A write puts its ``_SUCCESS`` marker last, so the folder of a job that
    died half way is not listed.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    storage = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getParent().toString() for f in storage.globStatus(path) or [])
