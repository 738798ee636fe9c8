"""Near duplicates by MinHash: banding, signatures, full sets, components.

A document is its set of word shingles.  Documents with equal sets count as
one.  Of each set, many universal hash functions keep their minimum; sets
that agree on a whole band of minima fall into one bucket, and all buckets
with the same smallest member, their hub, form one candidate group.  Within
such groups, signatures rule out most pairs and full sets confirm the rest,
so every link reported is exact, and components are built from those alone.

A group too large for one task is dealt into blocks, each with the hub.  What
is linked to the hub in its own block needs no further comparison with other
blocks' members of that kind; only the others, the strays, meet every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.components import connected_components
from .corpus import keep_documents, keyed, read_corpus
from .words import Words, mix, split_words, window_hashes

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent

# A pair at SIMILARITY misses all bands with probability (1 - 0.8**5)**36 < 1e-6.
BANDS = 36
ROWS = 5
# Share of equal minima below which a pair is not checked further: 6 standard
# deviations under SIMILARITY.
SIGNATURE_SLACK = 0.18

# Documents and shingles, about, that a block holds.
BLOCK_DOCS = 1000
BLOCK_SHINGLES = 1_000_000

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)
_STEP = 2048


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes = words.hashes()
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        yield np.unique(window_hashes(hashes[a:b], min(size, b - a)) if b > a else hashes[:0])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a non-empty set."""
    lowest = np.full(len(_FACTORS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(shingles), _STEP):
        hashed = np.multiply.outer(_FACTORS, shingles[at : at + _STEP])
        hashed += _TERMS[:, None]
        np.minimum(lowest, (hashed.min(axis=1) >> np.uint64(32)).astype(np.uint32), out=lowest)
    return lowest


def _describe(size: int):
    """Per document: size and hashes of its shingle set, and a hash of each band of minima."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in split_words(batch.column("text"), lower=True):
                rows = []
                for shingles in shingle_sets(words, size):
                    if not len(shingles):
                        rows.append((0, 0, 0, []))
                        continue
                    bands = signature(shingles).reshape(BANDS, ROWS).astype(np.uint64)
                    bands = mix((bands * _FACTORS[:ROWS]).sum(axis=1, dtype=np.uint64)).view(np.int64)
                    whole = (int(np.bitwise_xor.reduce(shingles * _FACTORS[0])), int((shingles ^ (shingles >> np.uint64(29))).sum()))
                    rows.append((len(shingles), *(x - (1 << 63) for x in whole), bands))
                n, a, b, bands = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(rows)),
                        pa.array(n, pa.int64()),
                        pa.array(a, pa.int64()),
                        pa.array(b, pa.int64()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def _links(size: int, similarity: int):
    """Links that join all documents of a group that are linked at all, and its strays.

    Rows are links (src, dst), and (src, null) for every document that these
    do not join to the group's hub.
    """

    def run(group: pa.Table) -> pa.Table:
        ids = group.column("node").to_pylist()
        hub = group.column("hub")[0].as_py()
        sets = [s for _, words in split_words(group.column("text"), lower=True) for s in shingle_sets(words, size)]
        signatures = np.stack([signature(s) for s in sets])
        sizes = np.array([len(s) for s in sets])
        root = np.arange(len(ids))
        links = []
        for i in range(len(ids) - 1):
            others = np.flatnonzero(root[i + 1 :] != root[i]) + i + 1
            agree = (signatures[others] == signatures[i]).mean(axis=1)
            alike = 100 * np.minimum(sizes[others], sizes[i]) >= similarity * np.maximum(sizes[others], sizes[i])
            for j in others[alike & (agree >= similarity / 100 - SIGNATURE_SLACK)]:
                if root[i] == root[j]:
                    continue
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= similarity * (sizes[i] + sizes[j] - both):
                    links.append((ids[i], ids[j]))
                    root[root == root[j]] = root[i]
        if hub in ids:
            links += [(ids[i], None) for i in np.flatnonzero(root != root[ids.index(hub)])]
        src, dst = zip(*links) if links else ((), ())
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    return run


def _compare(texts: DataFrame, placed: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """:func:`_links` of each (hub, part, block) of ``placed``, with the hub of each stray."""
    key = ["hub", "part", "block"]
    rows = texts.join(placed, texts["doc_id"] == placed["same"]).select("node", "text", *key)
    # Copies of a row share their id and text; one of them is compared.
    rows = rows.repartition(*key).dropDuplicates(["node", *key])
    kind = "hub long, src long, dst long"

    def run(found: tuple, group: pa.Table) -> pa.Table:
        links = _links(shingle_words, similarity)(group)
        return links.add_column(0, "hub", pa.array([found[0].as_py()] * len(links), pa.int64()))

    return rows.groupBy(*key).applyInArrow(run, kind)


def _blocks(n: Column, shingles: Column) -> Column:
    """How many tasks compare so many documents with so many shingles."""
    return F.greatest(F.ceil(n / BLOCK_DOCS), F.ceil(shingles / BLOCK_SHINGLES), F.lit(1)).cast("int")


def _numbers(n: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n - 1))


def _confirmed_links(texts: DataFrame, sets: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Links (src, dst) between nodes of ``sets`` that join all that are linked at all."""
    entries = sets.select("node", F.posexplode("bands").alias("band", "value"))
    buckets = entries.groupBy("band", "value").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n"))
    shared = entries.join(buckets.where("n > 1").drop("n"), ["band", "value"]).select("node", "hub").distinct()
    members = shared.join(sets.select("node", "same", "n_shingles"), "node").checkpoint()
    groups = members.groupBy("hub").agg(_blocks(F.count(F.lit(1)), F.sum("n_shingles")).alias("blocks")).checkpoint()
    columns = ["node", "same", "hub", "part", "block"]
    dealt = members.join(groups, "hub").withColumn("part", F.lit(0))
    own = dealt.where("node != hub").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    hubs = dealt.where("node = hub").withColumn("block", _numbers(F.col("blocks")))
    placed = own.select(columns).unionByName(hubs.select(columns))
    first = _compare(texts, placed, shingle_words, similarity).checkpoint()

    # Strays of groups with several blocks, in parts of their own, meet each block.
    strays = first.where("dst is null").select("hub", F.col("src").alias("node")).distinct()
    strays = members.join(strays, ["hub", "node"]).join(groups.where("blocks > 1"), "hub").checkpoint()
    if strays.isEmpty():
        return first.select("src", "dst")
    parts = strays.groupBy("hub").agg(_blocks(F.count(F.lit(1)), F.sum("n_shingles")).alias("parts")).checkpoint()
    wandering = strays.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64(F.lit(1), "node"), F.col("parts")).cast("int"))
    wandering = wandering.withColumn("block", _numbers(F.col("blocks")))
    visited = own.drop("part").join(parts, "hub").withColumn("part", _numbers(F.col("parts")))
    met = wandering.select(columns).unionByName(visited.select(columns)).distinct()
    second = _compare(texts, met, shingle_words, similarity)
    return first.unionByName(second).select("src", "dst")


def _group(texts: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """For each row of :func:`keyed` texts: doc_id, n_shingles, first (the smallest key of its group)."""
    kind = texts.schema["doc_id"].dataType.simpleString()
    described = texts.mapInArrow(
        _describe(shingle_words), f"doc_id {kind}, n_shingles long, set_a long, set_b long, bands array<long>"
    ).checkpoint()
    key = ["n_shingles", "set_a", "set_b"]
    # Distinct sets are the nodes; their numbers hold because they are written out.
    sets = (
        described.where("n_shingles > 0")
        .groupBy(*key)
        .agg(F.min("doc_id").alias("same"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )

    linked = connected_components(_confirmed_links(texts, sets, shingle_words, similarity)).checkpoint()
    firsts = (
        linked.join(sets.select("node", "same"), linked["id"] == F.col("node"))
        .groupBy("component")
        .agg(F.min("same").alias("first"))
        .checkpoint()
    )
    found = sets.join(linked.join(firsts, "component").select("id", "first"), F.col("node") == F.col("id"), "left").select(
        *key, F.coalesce("first", "same").alias("first")
    ).checkpoint()
    return described.join(found, key, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))


def near_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of linked documents: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of at least ``similarity`` per cent.  Words are
    separated by white space; A-Z are lower-cased.  A text of fewer words is
    one shingle.  ``component_id`` is the smallest ``doc_id`` reachable over
    links, and that document is kept.

    Every row of ``docs`` gives one row.  A null or empty text has no
    shingles and no links.  Different texts that share a ``doc_id`` are
    documents of their own.  A null ``doc_id`` comes after all others, so
    such a row is kept only if no linked document has an id, and
    ``component_id`` is null then.  Other columns are ignored.
    """
    return _group(keyed(docs), shingle_words, similarity).select(
        "doc_id.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id") == F.col("first")).alias("kept"),
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates."""
    return keep_documents(docs, _group(keyed(docs), SHINGLE_WORDS, SIMILARITY).where("doc_id = first"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by their two-word shingles."""
    return near_groups(read_corpus(spark, tables_dir, "documents"), shingle_words=2)
