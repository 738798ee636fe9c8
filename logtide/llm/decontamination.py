"""Benchmark passages in training text, found by winnowed fingerprints.

Every window of SPAN words holds SPAN - GRAM + 1 runs of GRAM words.
Winnowing keeps the run with the smallest hash of each window.  Two texts
that share a window keep the same run of it, so joining kept runs finds every
shared window; the words around each joined run are then compared.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.sizing import broadcast_if_small
from .corpus import keep_documents, keyed, read_corpus

# Words that a shared passage must have, and words in a hashed run.
SPAN = 10
GRAM = 5

_LETTERS = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
_SEPARATORS = "".join(
    chr(c) for c in range(0x80) if not chr(c).isalnum()
)
# Low bits of a hash that hold the place of a run in its window.
_OFFSET = 15


def benchmark_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    plain = F.translate(text, _LETTERS + _SEPARATORS, _LETTERS.lower() + " " * len(_SEPARATORS))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def winnow(texts: DataFrame, span: int, gram: int) -> DataFrame:
    """The kept runs of each text: the columns of ``texts``, print, at.

    ``texts`` has an array column ``words``.  ``at`` is the 0-based position
    of the run's first word and ``print`` its hash.  A run kept by several
    neighbouring windows is given for each of them.
    """
    runs = span - gram + 1
    names = [c for c in texts.columns if c != "words"]
    def run_hashes(h: Column) -> Column:
        return F.transform(
            h, lambda first, i: F.xxhash64(first, *[F.get(h, i + j) for j in range(1, gram)]).bitwiseAND(~_OFFSET)
        )

    # Bound as a lambda's argument, the word hashes are computed once for a text, not once for a run.
    hashed = F.transform(F.array(F.transform("words", lambda w: F.xxhash64(w))), run_hashes)[0]
    # The outer form keeps the planner from adding a filter that computes the hashes twice.
    windows = texts.select(*names, hashed.alias("_g")).select(
        *names, "_g", F.posexplode_outer("_g").alias("_p", "_first")
    ).where(F.col("_p") <= F.size("_g") - span)
    # A run's place in its window fills the low bits, so ties break alike in every text.
    nearby = [F.get("_g", F.col("_p") + i) for i in range(1, runs)]
    smallest = F.least(F.col("_first"), *[g.bitwiseOR(F.lit(i).cast("long")) for i, g in enumerate(nearby, 1)], F.lit(2**63 - 1))
    kept = windows.select(*names, smallest.alias("_kept"), "_p")
    return kept.select(
        *names,
        F.col("_kept").bitwiseAND(~_OFFSET).alias("print"),
        (F.col("_p") + F.col("_kept").bitwiseAND(_OFFSET)).cast("int").alias("at"),
    )


def _item_runs(items: DataFrame, span: int, gram: int) -> DataFrame:
    """Kept runs of items with the words around them: print, item_id, span, gram, lead, context."""
    kept = winnow(items.select("item_id", "words", F.col("words").alias("_all")), span, gram)
    lead = F.least(F.col("at"), F.lit(span - gram))
    return kept.select(
        "print",
        "item_id",
        F.lit(span).alias("span"),
        F.lit(gram).alias("gram"),
        lead.alias("lead"),
        F.slice("_all", F.col("at") - lead + 1, lead + span).alias("context"),
    ).distinct()


def _shared_windows(words: Column, hits: Column) -> Column:
    """Windows of ``words`` that equal a window around one of the hits: (start, end, item_id)."""

    def around(hit: Column) -> Column:
        def shared(back: Column) -> Column:
            at = hit["at"] - back
            mine = F.slice(words, F.greatest(at, F.lit(0)) + 1, hit["span"])
            theirs = F.slice(hit["context"], hit["lead"] - back + 1, hit["span"])
            return (at >= 0) & (F.size(theirs) == hit["span"]) & (mine == theirs)

        found = F.filter(F.sequence(F.lit(0), F.least(hit["lead"], hit["span"] - hit["gram"])), shared)
        return F.transform(
            found,
            lambda back: F.struct(
                (hit["at"] - back).alias("start"),
                (hit["at"] - back + hit["span"]).alias("end"),
                hit["item_id"].alias("item_id"),
            ),
        )

    return F.flatten(F.transform(hits, around))


def _covered(windows: Column) -> Column:
    """Number of positions inside any of the windows."""
    return F.aggregate(
        F.array_sort(F.array_distinct(F.transform(windows, lambda w: F.struct(w["start"], w["end"])))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda done, w: F.struct(
            (done["n"] + F.greatest(w["end"] - F.greatest(w["start"], done["reach"]), F.lit(0))).alias("n"),
            F.greatest(done["reach"], w["end"]).alias("reach"),
        ),
        lambda done: done["n"],
    )


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Benchmark passages in each document: doc_id, n_words, n_hit, items.

    A document word is hit if it lies in a run of ``span`` words that also
    stands in a benchmark item; an item of fewer words counts as one such
    run.  ``items`` lists the ids of the items found, in the order of their
    text form.

    Every row of ``docs`` gives one row.  Null and empty texts have no words
    and no hits; items without words are never found, and items with a null
    id are found but not listed.  Rows that repeat an id are judged on their
    own text.  Other columns are ignored.
    """
    items = benchmark.select("item_id", benchmark_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    short = [
        r["n"] for r in items.where(F.size("words") < span).select(F.size("words").alias("n")).distinct().collect()
    ]  # fewer than span values
    texts = docs.select("doc_id", benchmark_words(F.col("text")).alias("words"))
    hits = None
    # An item shorter than a window is looked up whole, at every position.
    for length, run in [(span, gram), *((n, n) for n in sorted(short))]:
        exact = items if length == span else items.where(F.size("words") == length)
        runs = broadcast_if_small(_item_runs(exact, length, run))
        found = winnow(texts, length, run).join(runs, "print").drop("print")
        hits = found if hits is None else hits.unionByName(found)
    by_doc = hits.groupBy("doc_id").agg(
        F.collect_set(F.struct("at", "item_id", "span", "gram", "lead", "context")).alias("hits")
    )
    joined = docs.select("doc_id", "text").join(by_doc.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    windows = joined.select("doc_id", benchmark_words(F.col("text")).alias("words"), "hits").select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.when(F.col("hits").isNotNull(), _shared_windows(F.col("words"), F.col("hits"))).alias("windows"),
    )
    ids = F.array_distinct(F.transform("windows", lambda w: w["item_id"].cast("string")))
    return windows.select(
        "doc_id",
        "n_words",
        F.coalesce(_covered(F.col("windows")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_compact(ids)), F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return keep_documents(docs, contamination(keyed(docs), benchmark).where("n_hit = 0"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words and items of the benchmark found in it."""
    found = contamination(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
