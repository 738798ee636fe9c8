"""Quality of texts by a vote of their nearest labelled neighbours.

A text is a bag of hashed terms: its words, the shapes of its words (case,
digits and symbols), and the share of its words that repeat the one before.  Terms weigh less
the more documents hold them.  A singular value decomposition of a bounded
sample of labelled texts gives latent-semantic axes.  Every document is
compared with every labelled text of the sample on these axes, in blocks, and
its most similar neighbours vote, each with its cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import draw_labelled, held_out, read_corpus
from .words import Words, mix, split_words

# Labelled documents, about, that the axes are learned from and that vote.
SAMPLE_DOCUMENTS = 5_000
NEIGHBOURS = 15
TERMS = 4096
AXES = 48

# Documents compared with the labelled texts at a time.
BLOCK = 1024
_ROUNDS = 6

_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[ord("0") : ord("9") + 1] = ord("0")
_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_CLASS[ord("a") : ord("z") + 1] = _CLASS[128:] = ord("a")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SHAPE = np.uint64(0x5851F42D4C957F2D)
# Terms 0 to 8 stand for repeated words, by how many eighths of the text they make up.
_REPEAT_STEPS = 8


def _shapes(words: Words) -> np.ndarray:
    """A hash of each word's shape: its classes of characters, runs taken as one."""
    classes = _CLASS[words.data]
    kept = np.ones(len(classes), dtype=bool)
    kept[1:] = classes[1:] != classes[:-1]
    kept[words.starts] = True
    at = np.append(0, np.cumsum(kept))
    return Words(classes[kept], at[words.starts], at[words.ends], words.bounds).hashes()


def term_counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, term, count)`` for every term of every text, by text."""
    shapes = _shapes(words)
    hashes = Words(_LOWER[words.data], words.starts, words.ends, words.bounds).hashes()
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    again = owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])]
    level = _REPEAT_STEPS * np.bincount(again, minlength=len(words.bounds) - 1) // np.maximum(np.diff(words.bounds), 1)
    terms = np.concatenate([hashes % np.uint64(TERMS), mix(shapes ^ _SHAPE) % np.uint64(TERMS)]).astype(np.int64)
    keys = np.concatenate([np.tile(owner, 2) * TERMS + terms, again * TERMS + level[again]])
    keys, counts = np.unique(keys, return_counts=True)
    return keys // TERMS, keys % TERMS, counts


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(TERMS, dtype=np.int64)
    for batch in batches:
        for _, words in split_words(batch.column("text")):
            totals += np.bincount(term_counts(words)[1], minlength=TERMS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS), pa.int32()), pa.array(totals)], ["term", "n"])


def term_weights(docs: DataFrame) -> np.ndarray:
    """How much each term weighs, from the share of all ``docs`` that hold it."""
    counted = docs.select("text").mapInArrow(_document_counts, "term int, n long")
    held = np.zeros(TERMS)
    for row in counted.groupBy("term").agg(F.sum("n").alias("n")).collect():  # one row a term
        held[row["term"]] = row["n"]
    return np.log((docs.count() + 1) / (held + 1)).astype(np.float32)


def _sparse(weights: np.ndarray) -> Callable:
    """The weighted terms of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in split_words(batch.column("text")):
                owner, terms, counts = term_counts(words)
                ends = np.searchsorted(owner, np.arange(len(words.bounds)))
                values = (np.log1p(counts) * weights[terms]).astype(np.float32)
                ends = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("label").slice(first, len(words.bounds) - 1),
                        pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                        pa.ListArray.from_arrays(ends, pa.array(values)),
                    ],
                    ["label", "terms", "values"],
                )

    return run


def _unit(vectors: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(size > 0, size, 1)


@dataclass
class QualityModel:
    """Term weights, latent axes (a row a term), and the labelled texts on them."""

    weights: np.ndarray
    axes: np.ndarray
    neighbours: np.ndarray
    labels: np.ndarray

    def place(self, words: Words) -> np.ndarray:
        """Each text's unit vector on the latent axes; zeros if it has no weighty terms."""
        out = np.zeros((len(words.bounds) - 1, self.axes.shape[1]), dtype=np.float32)
        owner, terms, counts = term_counts(words)
        if len(owner):
            values = (np.log1p(counts) * self.weights[terms]).astype(np.float32)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            out[owner[starts]] = np.add.reduceat(values[:, None] * self.axes[terms], starts)
        return _unit(out)

    def vote(self, places: np.ndarray, neighbours: int) -> np.ndarray:
        """The share of label 1 among each text's nearest labelled texts, weighted by cosine."""
        usual = float(self.labels.mean()) if len(self.labels) else 0.5
        scores = np.full(len(places), usual)
        near = min(neighbours, len(self.labels))
        for at in range(0, len(places) if near else 0, BLOCK):
            cosines = places[at : at + BLOCK] @ self.neighbours.T
            nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64)
            total = votes.sum(axis=1)
            share = (votes * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1)
            scores[at : at + BLOCK] = np.where(total > 0, np.clip(share, 0, 1), usual)
        return scores


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """A model from the texts of ``docs`` that ``labels`` marks as good (quality 1) or not (0).

    Term weights come from all ``docs``; about ``documents`` labelled ones,
    drawn by a hash of their id, give the axes and the votes.  Without labels
    every text scores 0.5.
    """
    weights = term_weights(docs)
    drawn = draw_labelled(docs.select("doc_id", "text"), labels, "quality", documents)
    rows = drawn.select("label", "text").mapInArrow(_sparse(weights), "label int, terms array<int>, values array<float>")
    table = rows.toArrow()  # at most TERMS entries for each drawn document
    found, sizes = table.column("label").to_numpy().astype(np.float64), table.column("terms").combine_chunks()
    matrix = np.zeros((len(found), TERMS), dtype=np.float32)
    owner = np.repeat(np.arange(len(found)), sizes.value_lengths().to_numpy())
    matrix[owner, sizes.flatten().to_numpy()] = table.column("values").combine_chunks().flatten().to_numpy()
    matrix = _unit(matrix)
    # Subspace iteration: the axes turn towards the leading right singular vectors.
    axes = np.linalg.qr(np.random.default_rng(3).standard_normal((TERMS, AXES)).astype(np.float32))[0]
    for _ in range(_ROUNDS):
        axes = np.linalg.qr(matrix.T @ (matrix @ axes))[0]
    return QualityModel(weights, axes, _unit(matrix @ axes), found)


def score_quality(docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The quality of each whole text: doc_id, score (0 to 1, higher: better).

    Every row of ``docs`` gives one row; null ids and repeated rows pass
    through.  Null and empty texts have no neighbours and get the share of
    good texts among the labelled.  Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.concatenate([model.place(words) for _, words in split_words(batch.column("text"))] or [model.axes[:0]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.vote(places, neighbours), pa.float64())], ["doc_id", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from labels of those not held out."""
    docs = read_corpus(spark, tables_dir, "documents")
    labels = read_corpus(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(docs, learn_quality(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
