"""Passages that repeat across documents, found by doubling window lengths.

Windows of a short length are looked up first.  Only where such a window is
repeated are windows of twice the length looked up, and so on up to the
length asked for; where nothing repeats, nothing more is sent.  Documents are
handled in blocks.  A block sends each distinct window hash once, however
often it occurs there, and gets back one bit for it, so a passage that very
many documents share costs one entry for each block.  Texts travel
compressed, because each lookup needs them in their blocks again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_corpus
from .words import split_words, window_hashes

SHORTEST = 10
DOUBLINGS = 1

# Text bytes in a block of documents, and blocks for each bucket of hashes.
BLOCK_BYTES = 6_000_000
BLOCKS_PER_BUCKET = 3

_ASKED = "level int, bucket long, block long, hashes binary, docs binary"
_ANSWERS = "level int, bucket long, block long, bits binary"
_NO_DOCUMENT = np.iinfo(np.int64).min


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (block, doc_id, text) with each text compressed; null becomes empty."""
    compress = zstandard.ZstdCompressor(level=3).compress
    for batch in batches:
        texts = [compress(t.as_py() or b"") for t in batch.column("text").cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("block"), batch.column("doc_id"), pa.array(texts, pa.binary())], ["block", "doc_id", "text"]
        )


class _Block:
    """The words of a block's documents and the windows still taken for repeated."""

    def __init__(self, rows: pa.Table, length: int):
        expand = zstandard.ZstdDecompressor().decompress
        texts = pa.array([expand(t.as_py()) for t in rows.column("text")], pa.binary()).cast(pa.string())
        rows = rows.set_column(rows.column_names.index("text"), "text", texts)
        # Answers are bits in the order of the text, so rows that share an id need an order of their own.
        keys = [("doc_id", "ascending"), ("text", "ascending")]
        self.rows = rows.take(pa.compute.sort_indices(rows, sort_keys=keys, null_placement="at_start")).combine_chunks()
        self.doc_ids = self.rows.column("doc_id").fill_null(_NO_DOCUMENT).to_numpy()
        hashes, sizes = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for _, words in split_words(self.rows.column("text")):
            hashes.append(words.hashes())
            sizes.append(np.diff(words.bounds))
        self.words, self.sizes = np.concatenate(hashes), np.concatenate(sizes)
        self.doc = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.length = length
        last = len(self.words) - length + 1
        self.starts = np.flatnonzero(self.doc[: max(last, 0)] == self.doc[length - 1 :])

    def look_up(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes to ask for; per start its hash and whether it comes again here; first starts.

        Of the windows of ``length`` words inside a full window, the one with
        the smallest hash stands for it: equal full windows choose alike.
        """
        hashes = window_hashes(self.words, length)
        at = self.starts
        if length < self.length and len(at):
            inner = np.lib.stride_tricks.sliding_window_view(hashes, self.length - length + 1)
            at = at + inner.argmin(axis=1)[at]
        places, place = np.unique(at, return_inverse=True)
        values, first, value, count = np.unique(hashes[places], return_index=True, return_inverse=True, return_counts=True)
        return values, value[place], (count > 1)[value][place], places[first]


def _dealt(values: np.ndarray, first: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's bucket, and the order in which hashes are sent.

    Within a bucket they go in the order of the text, so that the ids of the
    documents sent along ascend.
    """
    bucket = values % np.uint64(buckets)
    return bucket, np.lexsort((first, bucket))


def _sent(values: np.ndarray, full: bool) -> np.ndarray:
    """The hashes as they are sent: whole at the full length, before that their upper half.

    Before the full length a hash taken for another only brings a longer
    lookup.  A bucket's size is fixed, so such errors stay rare at any scale.
    """
    return values if full else (values >> np.uint64(32)).astype(np.uint32)


def _packed(docs: np.ndarray) -> bytes:
    """Ascending document ids as steps from one to the next, equal bytes of all steps together.

    Most steps are small, so most of those bytes are zero and compress to nothing.
    """
    return np.diff(docs, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    """The document ids of :func:`_packed`."""
    steps = np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.int64).ravel())


def _answered(block: _Block, answers: pa.Table, levels: list[int], buckets: int) -> np.ndarray | None:
    """Narrows the block's starts by the answers so far.

    Returns, once the full length has been answered, the starts of windows
    that also start earlier.
    """
    for level in levels:
        values, value, again, first = block.look_up(level)
        heard = np.zeros(len(values), dtype=bool)
        bucket, order = _dealt(values, first, buckets)
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1).astype(np.uint64))
        own = answers.filter(pa.compute.equal(answers.column("level"), level))
        for b, bits in zip(own.column("bucket").to_pylist(), own.column("bits").to_pylist()):
            part = order[edges[b] : edges[b + 1]]
            heard[part] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=len(part))
        if level == block.length:
            return block.starts[heard[value] | (block.starts != first[value])]
        block.starts = block.starts[heard[value] | again]
    return None


def _ask(length: int, levels: list[int], buckets: int) -> Callable:
    """Sends the distinct hashes of the next level, by bucket."""
    level, before = levels[-1], levels[:-1]

    def run(rows: pa.Table, answers: pa.Table | None) -> pa.Table:
        block = _Block(rows, length)
        _answered(block, answers, before, buckets)
        values, _, _, first = block.look_up(level)
        docs = block.doc_ids[block.doc[first]]
        bucket, order = _dealt(values, first, buckets)
        used, at = np.unique(bucket[order], return_index=True)
        parts = [order[a:b] for a, b in zip(at, [*at[1:], len(order)])]
        return pa.table(
            {
                "level": pa.array([level] * len(parts), pa.int32()),
                "bucket": pa.array(used.astype(np.int64)),
                "block": pa.array(rows.column("block").to_pylist()[:1] * len(parts), pa.int64()),
                "hashes": pa.array([_sent(values[p], level == length).tobytes() for p in parts], pa.binary()),
                "docs": pa.array([_packed(docs[p]) if level == length else b"" for p in parts], pa.binary()),
            }
        )

    return run


def _answer(length: int) -> Callable:
    """One bit for each hash: whether another block has it (at full length: in an earlier document)."""

    def run(rows: pa.Table) -> pa.Table:
        full = rows.column("level")[0].as_py() == length
        kind = np.uint64 if full else np.uint32
        parts = [np.frombuffer(x, dtype=kind) for x in rows.column("hashes").to_pylist()]
        hashes = np.concatenate(parts)
        if full:
            docs = np.concatenate([_unpacked(x) for x in rows.column("docs").to_pylist()])
            order = np.lexsort((docs, hashes))
            bit = np.zeros(len(hashes), dtype=bool)
            bit[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        else:
            _, value, count = np.unique(hashes, return_inverse=True, return_counts=True)
            bit = count[value] > 1
        ends = np.cumsum([0, *map(len, parts)])
        bits = [np.packbits(bit[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
        return rows.select(["level", "bucket", "block"]).append_column("bits", pa.array(bits, pa.binary()))

    return run


def _remove(length: int, levels: list[int], buckets: int) -> Callable:
    """The documents of a block without the words of windows that start earlier."""

    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(rows, length)
        repeated = _answered(block, answers, levels, buckets)
        change = np.zeros(len(block.words) + 1, dtype=np.int32)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + length, -1)
        keep = np.cumsum(change[:-1]) == 0
        ends = np.cumsum([0, *block.sizes])
        removed, texts = [], []
        for text, a, b in zip(block.rows.column("text").cast(pa.binary()), ends[:-1], ends[1:]):
            words, stays = (text.as_py() or b"").split(), keep[a:b]
            removed.append(int(b - a - stays.sum()))
            texts.append(b" ".join([w for w, k in zip(words, stays.tolist()) if k] if removed[-1] else words))
        return pa.table(
            {
                "doc_id": block.rows.column("doc_id"),
                "n_words": pa.array(block.sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(texts, pa.binary()).cast(pa.string()),
            }
        )

    return run


def remove_repeated_passages(docs: DataFrame, shortest: int = SHORTEST, doublings: int = DOUBLINGS) -> DataFrame:
    """Documents without passages that stand earlier: doc_id, n_words, n_removed, kept.

    A window is ``shortest * 2**doublings`` consecutive words of one document,
    separated by white space and compared as they are.  A word is removed if
    a window over it also starts earlier: in a document with a smaller id or
    before it in the same document.  ``kept`` joins the other words by spaces.

    Every row of ``docs`` gives one row.  A null or empty text has no words.
    A null ``doc_id`` comes before all others, and rows that repeat an id
    follow each other in the order of their texts.  Other columns are ignored.
    """
    length = shortest << doublings
    levels = [shortest << i for i in range(doublings + 1)]
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    buckets = blocks // BLOCKS_PER_BUCKET + 1
    doc_id = F.col("doc_id").cast("long")
    placed = docs.select(F.pmod(F.xxhash64(doc_id), F.lit(blocks)).alias("block"), doc_id.alias("doc_id"), "text")
    by_block = placed.mapInArrow(_compress, "block long, doc_id long, text binary").groupBy("block")
    answers = None
    for i in range(len(levels)):
        ask = _ask(length, levels[: i + 1], buckets)
        if answers is None:
            asked = by_block.applyInArrow(lambda rows: _ask(length, levels[:1], buckets)(rows, None), _ASKED)
        else:
            asked = by_block.cogroup(answers.groupBy("block")).applyInArrow(ask, _ASKED)
        found = asked.groupBy("bucket").applyInArrow(_answer(length), _ANSWERS)
        # Written out: the answers are small, and the next levels use them again.
        found = found.checkpoint()
        answers = found if answers is None else answers.unionByName(found)
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        _remove(length, levels, buckets), "doc_id long, n_words long, n_removed long, kept string"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated passages of 20 words, as counts and digests."""
    cleaned = remove_repeated_passages(read_corpus(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
