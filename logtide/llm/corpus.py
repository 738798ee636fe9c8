"""Reading corpus tables, and row identity shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Parts of ten by which documents are held out of learning: one in FOLDS.
FOLDS = 5


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning, decided by its id alone."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def draw_labelled(docs: DataFrame, labels: DataFrame, column: str, documents: int) -> DataFrame:
    """About ``documents`` rows of ``docs`` whose id has a label 0 or 1 in ``labels``, with that label as ``label``.

    They are drawn by a hash of their id, so the drawn ids stay few however
    many labels there are, and ``docs`` is joined to them where it is read.
    Of several labels of one id, the greatest counts.
    """
    known = labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull())
    share = documents / max(known.count(), 1)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    drawn = drawn.groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
    return docs.join(F.broadcast(drawn), "doc_id")


def keyed(docs: DataFrame) -> DataFrame:
    """Texts under keys that tell rows apart: doc_id, text.

    The key takes the place of ``doc_id`` and is never null.  It holds the id
    and a 128-bit hash of the text, so different texts that share an id, or
    have none, differ.  Keys sort by id, with null ids last.
    """
    return docs.select(_key().alias("doc_id"), "text")


def _key() -> Column:
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("a"),
        F.xxhash64(F.lit(1), "text").alias("b"),
    )


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key of :func:`keyed` is a ``doc_id`` of ``kept``.

    Rows with equal ids and equal texts are copies of one document; any one
    stays.  All columns of ``docs`` are returned.
    """
    key = "_key"
    while key in {c.lower() for c in docs.columns}:
        key += "_"
    keys = kept.select(F.col("doc_id").alias(key)).distinct()
    return docs.withColumn(key, _key()).join(keys, key, "left_semi").dropDuplicates([key]).select(docs.columns)
