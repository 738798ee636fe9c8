"""Exact duplicates found by comparing recipes of content-defined chunks.

A text is cut where its own content says so (after the end of a sentence,
which full-width punctuation marks without a space),
so equal passages give equal chunks wherever they stand.  Each distinct
chunk crosses the network once, to verify that no two chunks share an
identifier.  From then on a document is its recipe, the ordered list of its
chunk identifiers, and only recipes are grouped and joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import keep_documents, keyed, read_corpus

# A chunk ends at the first sentence end past MIN_CHUNK characters, and at
# MAX_CHUNK characters if there is none.
MIN_CHUNK = 1024
MAX_CHUNK = 8192

_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?(?<=[.!?;] |[。！？；])|.{{1,{MAX_CHUNK}}}"


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _WHITE_SPACE, " ")


def chunks(text: Column) -> Column:
    """The content-defined chunks of a text; joined, they are the text."""
    return F.regexp_extract_all(text, F.lit(_CHUNK), F.lit(0))


def chunk_id(chunk: Column, seed: int) -> Column:
    """A 128-bit identifier of a chunk."""
    return F.struct(F.xxhash64(F.lit(seed), chunk).alias("a"), F.xxhash64(chunk, F.lit(~seed)).alias("b"))


def verified_seed(texts: DataFrame) -> int:
    """The first seed under which all distinct chunks have distinct identifiers."""
    pieces = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    seed = 0
    while True:
        distinct = pieces.select(chunk_id(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if distinct.groupBy("id").count().where("count > 1").isEmpty():
            return seed
        seed += 1


def exact_groups(docs: DataFrame) -> DataFrame:
    """Groups of equal texts: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are the same after each run of white space
    (space, tab to carriage return) is replaced by one space.  The smallest
    ``doc_id`` of a group is its ``keep_id``.

    Every row of ``docs`` gives one row.  A null text counts as empty, and
    empty texts are equal.  A null ``doc_id`` stays null and is kept only if
    its whole group has null ids.  Rows that repeat a ``doc_id`` are counted
    each; other columns are ignored.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    seed = verified_seed(texts)
    recipes = texts.select(
        "doc_id",
        F.transform(chunks(F.col("text")), lambda c: chunk_id(c, seed)).alias("recipe"),
        F.sha2("text", 256).alias("text_sha256"),
    ).checkpoint()
    # Written out, so that the join below can split a recipe shared by very many rows.
    groups = (
        recipes.groupBy("recipe")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .checkpoint()
    )
    return recipes.join(groups, "recipe", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    return keep_documents(docs, exact_groups(keyed(docs)).where("kept"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_groups(read_corpus(spark, tables_dir, "documents"))
