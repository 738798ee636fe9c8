"""Importance resampling of documents towards a target distribution.

Documents and target texts are bags of hashed word runs.  A bucket's gain is
the log ratio of its share in the target to its share in the documents; the
sum of a text's gains plus Gumbel noise ranks the documents, so taking the
highest ranks draws without replacement in proportion to importance.

The buckets are CRC-32 values, computed for all runs of a batch at once.
CRC-32 is linear: each byte contributes a value that depends only on the byte
and its distance from the end, and a run's checksum is the exclusive or of
its contributions and a constant of its length.  Runs longer than the table
of distances are cut into blocks, folded from the first to the last.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus

BUCKETS = 10_000
RUN_WORDS = 1
SEED = 2024
DRAWN_PER_CENT = 10
LEAST_WORDS = 20

# Bytes of text handled at a time; a longer text is handled alone.
BUFFER_BYTES = 1 << 19
# Distances from the end of a run that the table holds.
BLOCK = 64

_ONES = 0xFFFFFFFF
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[ord("0") : ord("9") + 1] = _WORD_BYTE[ord("a") : ord("z") + 1] = _WORD_BYTE[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _contributions() -> np.ndarray:
    """What byte b adds to a checksum when d bytes follow it, at [d, b]."""
    zeros = [zlib.crc32(bytes(d + 1)) for d in range(BLOCK)]
    rows = [[zlib.crc32(bytes([b]) + bytes(d)) ^ zeros[d] for b in range(256)] for d in range(BLOCK)]
    return np.array(rows, dtype=np.uint32)


_TABLE = _contributions()
# Checksums of zero bytes: the constant of each length up to BLOCK.
_LENGTH = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], dtype=np.uint32)


def _advance(state: np.ndarray) -> np.ndarray:
    """Checksum states after BLOCK more zero bytes."""
    # A state acts like its four bytes, lowest first, at the head of the block.
    out = np.zeros_like(state)
    for i in range(4):
        out ^= _TABLE[BLOCK - 1 - i][(state >> np.uint32(8 * i)) & np.uint32(0xFF)]
    return out


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each non-empty span ``data[start:end]``."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint32)
    lengths = ends - starts
    # Every block but a span's first has BLOCK bytes.
    blocks = (lengths + BLOCK - 1) // BLOCK
    first = np.cumsum(blocks) - blocks
    owner = np.repeat(np.arange(len(starts)), blocks)
    left = blocks[owner] - 1 - (np.arange(len(owner)) - first[owner])
    block_ends = ends[owner] - left * BLOCK
    block_starts = np.maximum(block_ends - BLOCK, starts[owner])
    sizes = block_ends - block_starts
    offsets = np.cumsum(sizes) - sizes
    within = np.arange(int(sizes.sum())) - np.repeat(offsets, sizes)
    added = _TABLE[np.repeat(sizes, sizes) - 1 - within, data[np.repeat(block_starts, sizes) + within]]
    folded = np.bitwise_xor.reduceat(added, offsets)
    sums = folded[first] ^ _LENGTH[sizes[first]]
    long, at = np.flatnonzero(blocks > 1), 1
    while len(long):
        state = _advance(sums[long] ^ np.uint32(_ONES))
        sums[long] = state ^ folded[first[long] + at] ^ np.uint32(_ONES)
        at += 1
        long = long[blocks[long] > at]
    return sums


def _buffers(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(index of the first text, lower-cased bytes, text edges)`` for groups of texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    raw = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BUFFER_BYTES, "right")) - 1)
        yield first, _LOWER[raw[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]
        first = last


def run_buckets(texts: pa.Array, run_words: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(index of the first text, words of each text, text of each run, bucket of each run)``."""
    for first, data, edges in _buffers(texts):
        n = len(edges) - 1
        inside = _WORD_BYTE[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        at = edges[1:-1]
        at = at[at < len(data)]
        begins[at] = inside[at]
        starts = np.flatnonzero(begins)
        # The words alone, each followed by one space.
        kept = np.cumsum(inside) - inside
        lengths = np.diff(np.append(kept[starts], int(inside.sum())))
        owner = np.searchsorted(edges, starts, "right") - 1
        starts = np.cumsum(lengths + 1) - lengths - 1
        joined = np.full(int(lengths.sum()) + len(lengths), ord(" "), dtype=np.uint8)
        joined[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)] = data[inside]
        ends = starts + lengths
        texts_of, values = [], []
        for size in range(1, run_words + 1):
            whole = np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :])
            texts_of.append(owner[whole])
            values.append(span_checksums(joined, starts[whole], ends[whole + size - 1]) % np.uint32(buckets))
        yield first, np.bincount(owner, minlength=n), np.concatenate(texts_of), np.concatenate(values)


def _count(run_words: int, buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, _, values in run_buckets(batch.column("text"), run_words, buckets):
                totals += np.bincount(values, minlength=buckets)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(totals[seen], pa.int64())], ["bucket", "n"])

    return run


def bucket_counts(texts: DataFrame, run_words: int = RUN_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all ``texts`` fall into each bucket.

    Each task returns one row a bucket at most, and so does the sum.
    """
    counted = texts.select("text").mapInArrow(_count(run_words, buckets), "bucket int, n long")
    totals = np.zeros(buckets, dtype=np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus."""
    buckets, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log(float(t + 1) * float(s_all + buckets) / (float(s + 1) * float(t_all + buckets))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        dtype=np.int64,
    )


def _weigh(gains: np.ndarray, run_words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, owner, values in run_buckets(batch.column("text"), run_words, len(gains)):
                weights = np.zeros(len(words), dtype=np.int64)
                np.add.at(weights, owner, gains[values])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(words)),
                        pa.array(words, pa.int64()),
                        pa.array(np.bincount(owner, minlength=len(words)), pa.int64()),
                        pa.array(weights, pa.int64()),
                    ],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    return run


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    digits = F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their place by falling score, then by id.

    The rows are sorted over many tasks and written out with the place that
    each has in its task; the sizes of the tasks before it make it a rank.
    """
    row_bits = 33  # of monotonically_increasing_id, below the task's number
    placed = rows.orderBy(F.desc("score"), F.asc_nulls_last("doc_id")).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_at", row_bits)
    before, starts = 0, [(-1, 0)]
    for row in sorted(placed.groupBy(task.alias("task")).count().collect()):  # one row a task
        starts.append((row["task"], before))
        before += row["count"]
    offsets = rows.sparkSession.createDataFrame(starts, "_task long, _before long")
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << row_bits) - 1) + 1
    return placed.join(F.broadcast(offsets), task == F.col("_task")).select(*rows.columns, rank.alias("rank"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    per_cent: int = DRAWN_PER_CENT,
    least_words: int = LEAST_WORDS,
    run_words: int = RUN_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Weighs every text of ``docs`` by its likeness to ``target`` and draws some.

    Returns doc_id, n_words, n_features, weight, score and rank.  Words are
    runs of digits, letters a-z after lower-casing, and characters outside
    ASCII; features are all runs of up to ``run_words`` words, repeats
    counted.  ``per_cent`` of the documents with at least ``least_words``
    words are drawn, those of the highest scores; ``rank`` counts them from 1,
    ties going to the smaller id, and is null for all others.

    Every row of ``docs`` gives one row.  A null or empty text has no features
    and the weight 0.  A null ``doc_id`` has noise of its own and comes last
    among ties; repeated rows are drawn each by itself.  With no target texts
    every bucket counts as equally likely there.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(target, run_words, buckets), bucket_counts(docs, run_words, buckets))
    weighed = docs.select("doc_id", "text").mapInArrow(
        _weigh(gains, run_words), "doc_id long, n_words long, n_features long, weight long"
    )
    scored = weighed.withColumn("score", F.col("weight") + _noise(seed)).checkpoint()
    large = F.col("n_words") >= least_words
    ranked = _ranked(scored.where(large))
    drawn = scored.where(large).count() * per_cent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~large).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents drawn towards the benchmark's words, among all documents with their weights."""
    found = resample(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
