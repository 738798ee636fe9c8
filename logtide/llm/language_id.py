"""Language of texts and of spans within mixed-language texts.

Each word gets a score per language from the byte sequences in it; the
script of its letters narrows the languages that it may have.  A Viterbi
pass over the words of a text, with a penalty for each switch of language,
labels its spans.  The scores are learned from labelled documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import held_out, keep_documents, keyed, read_corpus
from .words import split_words

UNDETERMINED = "und"

# Labelled documents, about, from which scores are learned.
SAMPLE_DOCUMENTS = 20_000
# Score lost by a switch of language between two words.
SWITCH_PENALTY = 12.0
# Score of a word in a language that does not use its script.
WRONG_SCRIPT = -50.0

# Byte sequences of this length are scored, by a hash into this many slots.
SEQUENCE = 4
SLOTS = 1 << 17

# First code point of each range of scripts; a range ends where the next begins.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x1000, "other"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"),
]
_SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
_SCRIPT_OF_RANGE = np.array([_SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

# ASCII letters in lower case and all other bytes above ASCII; the rest counts as white space.
_LETTER = np.full(256, 0x20, dtype=np.uint8)
_LETTER[0x80:] = np.arange(0x80, 256)
_LETTER[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass
class LanguageScores:
    """Log-probabilities of byte sequences (slot, language), and each script's languages."""

    languages: list[str]
    sequences: np.ndarray
    scripts: np.ndarray


def _slots(data: np.ndarray) -> np.ndarray:
    """The slot of the byte sequence that starts at each byte."""
    padded = np.concatenate([_LETTER[data], np.full(SEQUENCE, 0x20, dtype=np.uint8)]).astype(np.uint32)
    code = np.zeros(len(data), dtype=np.uint32)
    for i in range(SEQUENCE):
        code = code * np.uint32(256) + padded[i : i + len(data)]
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - SLOTS.bit_length() + 1)).astype(np.int64)


def _scripts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The script of the first letter of each word."""
    tail = np.concatenate([data, np.zeros(4, dtype=np.uint8)]).astype(np.int64)
    first, second, third = tail[starts], tail[starts + 1] & 63, tail[starts + 2] & 63
    point = np.where(first < 0xE0, (first & 31) << 6 | second, (first & 15) << 12 | second << 6 | third)
    point = np.where(first < 0x80, first, np.where(first >= 0xF0, 0x1000, point))
    return _SCRIPT_OF_RANGE[np.searchsorted(_SCRIPT_STARTS, point, "right") - 1]


def _count(languages: list[str]) -> Callable:
    """Counts of (language, slot) and of (language, script) in labelled texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = SLOTS + len(_SCRIPT_NAMES)
        counts = np.zeros(len(languages) * width, dtype=np.int64)
        for batch in batches:
            known = np.array([languages.index(x) for x in batch.column("lang").to_pylist()])
            for first, words in split_words(batch.column("text")):
                sizes = np.diff(words.bounds)
                label = np.repeat(known[first : first + len(sizes)], sizes)
                scripts = _scripts(words.data, words.starts)
                counts += np.bincount(label * width + SLOTS + scripts, minlength=len(counts))
                lengths = words.ends - words.starts
                at = np.repeat(words.starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                counts += np.bincount(np.repeat(label, lengths) * width + _slots(words.data)[at], minlength=len(counts))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["slot", "n"])

    return run


def learn_languages(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> LanguageScores:
    """Scores from rows with ``text`` and ``lang``; rows with a null in either are passed over.

    About ``documents`` rows are used, drawn by a hash of their text, and
    each of them whole.  The counts that reach the driver are bounded by the
    number of slots and languages.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageScores([], np.zeros((SLOTS, 0), np.float32), np.zeros((len(_SCRIPT_NAMES), 0), bool))
    share = documents / sum(totals.values())
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    width = SLOTS + len(_SCRIPT_NAMES)
    counts = np.zeros(len(languages) * width)
    summed = drawn.mapInArrow(_count(languages), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    for batch in summed.toArrow().to_batches():
        counts[batch.column("slot").to_numpy()] = batch.column("n").to_numpy()
    counts = counts.reshape(len(languages), width)
    sequences = counts[:, :SLOTS].T + 0.5
    scores = np.log(sequences / sequences.sum(axis=0))
    scripts = counts[:, SLOTS:].T
    return LanguageScores(
        languages,
        (scores - scores.mean(axis=1, keepdims=True)).astype(np.float32),
        scripts > 0.001 * scripts.sum(axis=0),
    )


def word_scores(model: LanguageScores, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The score of each word in each language."""
    sums = np.zeros((len(data) + 1, len(model.languages)), dtype=np.float64)
    np.cumsum(model.sequences[_slots(data)], axis=0, out=sums[1:])
    allowed = model.scripts[_scripts(data, starts)]
    allowed |= ~allowed.any(axis=1, keepdims=True)
    return np.where(allowed, sums[ends] - sums[starts], WRONG_SCRIPT)


def viterbi(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Best labelling of the words of several texts: where spans start, and their labels.

    Between neighbouring words that rank all languages alike, a switch from
    the better to the worse of two can come later and the reverse earlier,
    without loss.  So such runs are handled as one step; the texts of a batch
    take their steps side by side.
    """
    ranks = np.argsort(-scores, axis=1, kind="stable")
    new = np.ones(len(ranks), dtype=bool)
    new[1:] = (ranks[1:] != ranks[:-1]).any(axis=1)
    new[bounds[:-1][bounds[:-1] < len(ranks)]] = True
    runs = np.flatnonzero(new)
    summed = np.add.reduceat(scores, runs, axis=0) if len(runs) else scores
    edges = np.searchsorted(runs, bounds)
    sizes = np.diff(edges)
    order = np.argsort(-sizes, kind="stable")
    begin, active = edges[:-1][order], len(order) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), "right")
    labels = np.zeros(len(runs), dtype=np.int64)
    came = np.zeros(summed.shape, dtype=np.int8 if summed.shape[1] < 128 else np.int32)
    value = np.zeros((len(order), summed.shape[1]))
    own = np.arange(summed.shape[1])
    for step, n in enumerate(active):
        now = value[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - penalty
        came[begin[:n] + step] = np.where(now >= switched, own, top[:, None])
        value[:n] = np.maximum(now, switched) + summed[begin[:n] + step]
    label = value.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        at = begin[: active[step]] + step
        labels[at] = label[: active[step]]
        label[: active[step]] = came[at, label[: active[step]]]
    starts = np.ones(len(runs), dtype=bool)
    starts[1:] = labels[1:] != labels[:-1]
    starts[edges[:-1][edges[:-1] < len(runs)]] = True
    return runs[starts], labels[starts]


def _label(model: LanguageScores, penalty: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages, dtype=object)
        for batch in batches:
            for first, words in split_words(batch.column("text")):
                scores = word_scores(model, words.data, words.starts, words.ends)
                starts, labels = viterbi(scores, words.bounds, penalty)
                n = len(words.bounds) - 1
                text = np.searchsorted(words.bounds, starts, "right") - 1
                ends = np.minimum(np.append(starts[1:], len(scores)), words.bounds[text + 1])
                letters = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
                weight = np.zeros((n, len(names)))
                np.add.at(weight, (text, labels), letters[ends] - letters[starts])
                total = weight.sum(axis=1)
                spans = pa.StructArray.from_arrays(
                    [
                        pa.array(starts - words.bounds[text], pa.int32()),
                        pa.array(ends - words.bounds[text], pa.int32()),
                        pa.array(names[labels], pa.string()),
                    ],
                    ["start", "end", "lang"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, n),
                        pa.array(np.where(total > 0, names[weight.argmax(axis=1)], None), pa.string()),
                        pa.array(weight.max(axis=1) / np.maximum(total, 1)),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32()), spans),
                        batch.column("lettered").slice(first, n),
                    ],
                    ["doc_id", "lang_pred", "score", "spans", "lettered"],
                )

    return run


def _lettered() -> Column:
    """Whether a row's text has a letter."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageScores, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Languages of each text: doc_id, lang_pred, score, spans.

    ``spans`` lists (start, end, lang) in words separated by white space;
    ``lang_pred`` is the language of most of the text and ``score`` its
    share.  Every row of ``docs`` gives one row; null ids and repeated rows
    pass through.  A null text, a text without letters, and every text under
    a model without languages, is ``und`` with score 0 and no spans.  Other
    columns are ignored.
    """
    if not model.languages:
        return docs.select(
            "doc_id",
            F.lit(UNDETERMINED).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            F.array().cast("array<struct<start:int,end:int,lang:string>>").alias("spans"),
        )
    found = docs.select("doc_id", "text", _lettered().alias("lettered")).mapInArrow(
        _label(model, penalty),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, "
        "spans array<struct<start:int,end:int,lang:string>>, lettered boolean",
    )
    return found.select(
        "doc_id",
        F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"),
        F.when(F.col("lettered"), F.col("spans")).otherwise(F.array()).alias("spans"),
    )


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """``docs`` without texts in no language; the rows' own labels teach the languages.

    Without any label no language can be told from another, and every text
    with a letter stays.
    """
    model = learn_languages(docs)
    texts = keyed(docs)
    found = identify(texts, model).where(F.col("lang_pred") != UNDETERMINED) if model.languages else texts.where(_lettered())
    return keep_documents(docs, found)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = read_corpus(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
