"""The corpus pipeline: from raw documents to encoded training text.

Each stage is a function of (spark, docs, tables folder).  Its result is
written and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.llm.bpe import decode_documents, encode_documents, read_tokenizer
from logtide.llm.corpus import SCHEMAS, read_corpus
from logtide.llm.decontamination import drop_contaminated
from logtide.llm.exact_dedup import drop_exact_copies
from logtide.llm.language_id import drop_undetermined
from logtide.llm.near_dedup import drop_near_copies
from logtide.plans.workspace import new_work_dir


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in some language."""
    return drop_undetermined(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_copies(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_corpus(spark, tables_dir, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    definition = read_tokenizer()
    return decode_documents(encode_documents(docs, definition), definition)


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", remove_exact_copies),
    ("near deduplication", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("token encoding", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
