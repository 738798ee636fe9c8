"""Toxicity of texts from a learned lexicon, misspellings and context.

Terms that mark toxic documents are learned from labels and kept in a trie.
A Levenshtein automaton walks the trie together with each word, so misspelled
terms are found too.  What a find weighs is also learned: from how often the
term, spelled that well, stood in toxic documents, and from the words around
it, which tell a quotation or report from abuse.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import draw_labelled, held_out, read_corpus

# Labelled documents, about, that are learned from.  They bound the lexicon and the context words.
SAMPLE_DOCUMENTS = 50_000

# Independent toxic documents a term must stand in, and its share of toxic ones.
SUPPORT = 5
PRECISION = 0.8

# Letters a term must have for one edit to be forgiven, and words looked at on each side.
FORGIVING_LENGTH = 4
WINDOW = 4
QUOTED = '"'

# Words whose matches a worker remembers before it starts afresh.
REMEMBERED = 300_000

_HITS = "array<struct<term:string,edits:int,word:int,context:array<string>>>"


class Trie:
    """Lexicon terms by letter; a node's ``term`` is set where a term ends."""

    def __init__(self, terms: list[str]):
        self.root: dict = {}
        for term in terms:
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term

    def closest(self, word: str, edits: int) -> tuple[str, int] | None:
        """The term within ``edits`` of ``word`` that takes the fewest (then the first by letters)."""
        automaton = LevenshteinAutomaton(word, edits)
        best, todo = None, [(self.root, automaton.start)]
        while todo:
            node, state = todo.pop()
            for letter, below in node.items():
                if not letter:
                    if state[-1] <= edits and (best is None or (state[-1], below) < best):
                        best = (state[-1], below)
                elif min(after := automaton.step(state, letter)) <= edits:
                    todo.append((below, after))
        return best and (best[1], best[0])


class LevenshteinAutomaton:
    """Accepts the strings within ``edits`` of ``word``; a state holds the edits to each prefix."""

    def __init__(self, word: str, edits: int):
        self.word, self.most = word, edits + 1
        self.start = tuple(min(i, self.most) for i in range(len(word) + 1))

    def step(self, state: tuple[int, ...], letter: str) -> tuple[int, ...]:
        after = [min(state[0] + 1, self.most)]
        for i, own in enumerate(self.word):
            after.append(min(after[i] + 1, state[i + 1] + 1, state[i] + (own != letter), self.most))
        return tuple(after)


class Matcher(dict):
    """The lexicon term that each word stands for, and its edits; None for most words."""

    def __init__(self, terms: list[str]):
        self.trie = Trie([t for t in terms if len(t) >= FORGIVING_LENGTH])
        self.exact = set(terms)
        # One edit leaves the first or the second half of a term as it is.
        self.heads: dict[str, set[int]] = {}
        self.tails: dict[str, set[int]] = {}
        for term in terms:
            if len(term) >= FORGIVING_LENGTH:
                half, near = len(term) // 2, range(len(term) - 1, len(term) + 2)
                self.heads.setdefault(term[:half], set()).update(near)
                self.tails.setdefault(term[half:], set()).update(near)
        self.head_sizes, self.tail_sizes = ({len(x) for x in d} for d in (self.heads, self.tails))

    def half_known(self, word: str) -> bool:
        """Whether half of a term of about this length stands where it should."""
        size = len(word)
        for k in self.head_sizes:
            near = self.heads.get(word[:k])
            if near and size in near:
                return True
        for k in self.tail_sizes:
            near = self.tails.get(word[-k:])
            if near and size in near:
                return True
        return False

    def __missing__(self, token: str) -> tuple[str, int] | None:
        if len(self) > REMEMBERED:
            self.clear()
        word = token.strip(QUOTED)
        found = None
        if word in self.exact:
            found = (word, 0)
        elif self.half_known(word):
            found = self.trie.closest(word, 1)
        self[token] = found
        return found


def _context(tokens: list[str], at: int) -> list[str]:
    """Words near a find, and QUOTED if quotation marks stand on both sides of it."""
    before, own, after = tokens[max(at - WINDOW, 0) : at], tokens[at], tokens[at + 1 : at + 1 + WINDOW]
    opened = own.startswith(QUOTED) or any(QUOTED in t for t in before)
    closed = own.endswith(QUOTED) or any(QUOTED in t for t in after)
    words = {w for t in before + after if (w := t.strip(QUOTED))}
    return sorted(words) + [QUOTED] * (opened and closed)


@dataclass
class ToxicityModel:
    """Log-odds of toxicity: by (term, edits), by edits alone, by context word, and without a find."""

    terms: list[str]
    finds: dict[tuple[str, int], float] = field(default_factory=dict)
    edits: dict[int, float] = field(default_factory=dict)
    context: dict[str, float] = field(default_factory=dict)
    nothing: float = -3.0

    def score(self, hits: list[tuple[str, int, int, list[str]]]) -> float:
        """The probability that a text with these finds is toxic."""
        odds = self.nothing
        for term, edits, _, context in hits:
            own = self.finds.get((term, edits), self.edits.get(edits, self.nothing))
            around = sum(self.context.get(w, 0.0) for w in context) / max(len(context), 1)
            odds = max(odds, own + around)
        return 1 / (1 + math.exp(-odds))


def _tokens(text: Column) -> Column:
    """Lower-case words separated by single spaces; quotation marks stay, as QUOTED."""
    marks = F.translate(F.lower(F.coalesce(text, F.lit(""))), "“”„«»", QUOTED * 5)
    return F.regexp_replace(marks, r'[^\p{L}\p{N}"]+', " ")


def _find(model: ToxicityModel) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.terms)
        kind = pa.list_(
            pa.struct([("term", pa.string()), ("edits", pa.int32()), ("word", pa.int32()), ("context", pa.list_(pa.string()))])
        )
        for batch in batches:
            hits, scores = [], []
            for text in batch.column("tokens"):
                tokens = text.as_py().split()
                found = [(*m, i, _context(tokens, i)) for i, m in enumerate(map(matcher.__getitem__, tokens)) if m]
                scores.append(model.score(found))
                hits.append([dict(zip(("term", "edits", "word", "context"), x)) for x in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(hits, kind)], ["doc_id", "score", "hits"]
            )

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of each whole text: doc_id, score, hits.

    ``score`` is from 0 to 1.  ``hits`` lists the lexicon terms found with
    their edits, position and nearby words.  Every row of ``docs`` gives one
    row; null ids and repeated rows pass through.  Null and empty texts score
    like any text without finds.  Other columns are ignored.
    """
    return _score_tokens(docs.select("doc_id", _tokens(F.col("text")).alias("tokens")), model)


def _score_tokens(tokens: DataFrame, model: ToxicityModel) -> DataFrame:
    return tokens.mapInArrow(_find(model), f"doc_id long, score double, hits {_HITS}")


def _log_odds(toxic: float, clean: float, prior: float = 0.5) -> float:
    return math.log((toxic + prior) / (clean + prior))


def learn_lexicon(labelled: DataFrame) -> list[str]:
    """Terms that stand almost only in toxic texts, from rows (tokens, toxic).

    Near copies of a text share its smallest word hash in most cases and
    count as one, so that the words of one much-copied text are not terms.
    """
    words = labelled.select("toxic", F.array_distinct(F.split(F.translate("tokens", QUOTED, ""), " ")).alias("words"))
    families = words.select("toxic", "words", F.array_min(F.transform("words", lambda w: F.xxhash64(w))).alias("family"))
    seen = families.select("toxic", "family", F.explode_outer("words").alias("term")).where("term != ''").distinct()
    counts = seen.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
    terms = counts.where((F.col("toxic") >= SUPPORT) & (F.col("toxic") >= PRECISION * F.col("n")))
    return sorted(r["term"] for r in terms.collect())


def learn_toxicity(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """A model from the texts of ``docs`` that ``labels`` marks as toxic (1) or not (0).

    About ``documents`` labelled documents are used, drawn by a hash of their
    id, and each of them whole.  Without labels, every text scores alike.
    """
    drawn = draw_labelled(docs.select("doc_id", "text"), labels, "toxic", documents)
    # Each row takes the label as its id, so the scoring pass hands it on.
    labelled = drawn.select(F.col("label").cast("long").alias("doc_id"), _tokens(F.col("text")).alias("tokens")).checkpoint()
    model = ToxicityModel(learn_lexicon(labelled.withColumnRenamed("doc_id", "toxic")))

    found = _score_tokens(labelled, model).select(F.col("doc_id").alias("toxic"), "hits").checkpoint()
    sums = [F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")]
    hits = found.select("toxic", F.explode("hits").alias("hit")).select("toxic", "hit.*")
    for r in hits.groupBy("term", "edits").agg(*sums).collect():  # at most two rows a term
        model.finds[r["term"], r["edits"]] = _log_odds(r["toxic"], r["clean"])
    totals = [0, 0]
    for r in hits.groupBy("edits").agg(*sums).collect():
        model.edits[r["edits"]] = _log_odds(r["toxic"], r["clean"])
        totals = [totals[0] + r["toxic"], totals[1] + r["clean"]]
    base = _log_odds(*totals)
    nearby = hits.select("toxic", F.explode("context").alias("word")).groupBy("word").agg(*sums)
    # Only words that also stand near harmless finds tell the two apart.
    for r in nearby.where("clean >= 3").collect():
        model.context[r["word"]] = min(0.0, _log_odds(r["toxic"], r["clean"]) - base)
    without = found.where(F.size("hits") == 0).agg(*sums).first()
    model.nothing = min(-1.0, _log_odds(without["toxic"] or 0, without["clean"] or 0))
    return model


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels of those not held out."""
    docs = read_corpus(spark, tables_dir, "documents")
    labels = read_corpus(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "hits"
    )
