"""Token totals by source, language and tokenizer, kept up to date by deltas.

A change to the corpus is a signed row: +1 brings a text in, -1 takes one
out, and a revised text is its old version with -1 and its new one with +1.
A batch of changes is reduced to one small table of additive deltas, which is
committed under the batch's id.  Committing an id again changes nothing, so
a batch may be retried after any failure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.workspace import finished_folders
from .bpe import encoder

KEYS = ["source", "lang", "tokenizer"]
TOTALS = ["documents", "tokens"]
_STORED = "source string, lang string, tokenizer string, documents long, tokens long"


def _count(definition: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in batches:
            tokens = [len(encode(t.as_py() or b"")) for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("source", "lang", "sign")), pa.array(tokens, pa.int64())],
                ["source", "lang", "sign", "tokens"],
            )

    return run


def batch_deltas(changes: DataFrame, definition: str, tokenizer: str) -> DataFrame:
    """Additive deltas of a batch of changes (source, lang, text, sign).

    ``tokenizer`` names the tokenizer's version in the result.  A null text
    has no tokens but is a document; a null sign counts as an insert; null
    sources and languages are groups of their own.  Groups that sum to
    nothing are left out.  Other columns are ignored.
    """
    signed = changes.select("source", "lang", "text", F.coalesce("sign", F.lit(1)).cast("int").alias("sign"))
    counted = signed.mapInArrow(_count(definition), "source string, lang string, sign int, tokens long")
    sums = counted.groupBy("source", "lang").agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens")
    )
    return sums.where("documents != 0 or tokens != 0").select("source", "lang", F.lit(tokenizer).alias("tokenizer"), *TOTALS)


def committed_batches(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that counts for each committed batch id."""
    folders = finished_folders(spark, f"{store}/batch=*/attempt=*")
    return {re.search(r"/batch=([^/]*)/", f)[1]: f for f in reversed(folders)}


def commit_batch(store: str, batch: str, deltas: DataFrame) -> bool:
    """Adds a batch's deltas to the store; false if that batch was committed before.

    Each attempt writes a folder of its own.  Should two attempts at one
    batch both finish, only the first by name is ever read.
    """
    if not re.fullmatch(r"[\w.-]+", batch):
        raise ValueError("a batch id consists of letters, digits, '_', '.' and '-'")
    if batch in committed_batches(deltas.sparkSession, store):
        return False
    deltas.coalesce(1).write.parquet(f"{store}/batch={batch}/attempt={uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals: source, lang, tokenizer, documents, tokens."""
    folders = list(committed_batches(spark, store).values())
    stored = spark.read.schema(_STORED).parquet(*folders) if folders else spark.createDataFrame([], _STORED)
    return stored.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in TOTALS)).where("documents != 0 or tokens != 0")
