"""Corpus jobs on small, odd documents, against brute-force versions.

All texts below are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtide.llm import bpe, near_dedup
from logtide.llm.decontamination import contamination, drop_contaminated
from logtide.llm.exact_dedup import chunks, drop_exact_copies, exact_groups
from logtide.llm.language_id import drop_undetermined, identify, learn_languages, viterbi
from logtide.llm.near_dedup import drop_near_copies, near_groups
from logtide.llm.substring_dedup import _Block, _compress, remove_repeated_passages

_random = random.Random(5)
VOCABULARY = ["".join(_random.choices("abcdefgh", k=5)) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


ODD = [(1, None), (2, ""), (3, " \t\n"), (None, "no id"), (4, "a" * 30_000), (5, prose(9000, 5)), (5, prose(9000, 5))]


def test_exact_groups(documents):
    long = prose(3000, 1)
    got = {r["doc_id"]: r for r in exact_groups(documents(*ODD, (8, long), (7, long.replace(" ", "\n\t")), (9, long + "."))).collect()}
    assert (got[1]["keep_id"], got[2]["keep_id"], got[2]["group_size"], got[3]["keep_id"]) == (1, 1, 2, 3)
    assert (got[8]["keep_id"], got[8]["kept"], got[7]["kept"], got[9]["keep_id"]) == (7, False, True, 9)
    assert got[5]["group_size"] == 2


def test_one_more_character_changes_only_nearby_chunks(spark):
    text = "".join(random.Random(3).choices("山水火木金土日月。", weights=[9] * 8 + [2], k=40_000))
    rows = spark.createDataFrame([(text,), ("天" + text,)], "text string").select(chunks(F.col("text")).alias("c"))
    before, after = (set(r["c"]) for r in rows.collect())
    assert len(before) > 20 and len(before - after) <= 2


@pytest.mark.parametrize("drop", [drop_exact_copies, drop_near_copies, drop_undetermined])
def test_filters_keep_columns_and_accept_empty_tables(documents, drop):
    docs = documents(*ODD).withColumn("_key", F.lit("own"))
    kept = drop(docs)
    assert {r["_key"] for r in kept.collect()} == {"own"}
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(5) == 1 and ids.count(None) == 1
    assert drop(docs.limit(0)).count() == 0


def test_filters_judge_each_text_under_a_shared_or_missing_id(spark, documents):
    item = prose(20, 70)
    clean = [(None, prose(50, 71)), (None, prose(50, 72)), (5, prose(50, 73)), (5, prose(50, 74))]
    docs = documents(*clean, (5, item), (None, item), (5, "12 !!"), (None, None))
    table = spark.createDataFrame([(1, item)], "item_id long, text string")

    def texts(kept):
        return sorted(r["text"] or "" for r in kept.collect())

    good = sorted(text for _, text in clean)
    assert texts(drop_undetermined(docs)) == sorted([*good, item, item])
    assert texts(drop_exact_copies(docs)) == texts(drop_near_copies(docs)) == sorted([*good, item, "12 !!", ""])
    assert texts(drop_contaminated(docs, table)) == sorted([*good, "12 !!", ""])


def test_near_groups_follow_links_and_equal_sets(documents):
    words = prose(200, 2).split()
    near = [*words[:190], *prose(10, 3).split()]
    far = [*near[:90], *prose(110, 4).split()]
    rows = [(30, " ".join(words)), (20, " ".join(near).upper()), (10, " ".join(far)), (40, "one"), (41, "ONE"), *ODD]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_groups(documents(*rows), 2).collect()}
    assert got[30][1:] == (20, False) and got[20][1:] == (20, True) and got[10][1:] == (10, True)
    assert got[41] == (1, 40, False) and got[1] == (0, 1, True) and got[2] == (0, 2, True)
    assert got[None][1:] == (None, True)


def test_near_groups_match_brute_force_also_in_blocks(documents, monkeypatch):
    rng = random.Random(9)
    rows = []
    for family in range(4):
        base = prose(120, 80 + family).split()
        for copy in range(12):
            # Single changed words; some copies are linked only through others.
            for at in rng.sample(range(120), rng.randrange(1, 9)):
                base[at] = rng.choice(VOCABULARY)
            rows.append((100 * family + copy, " ".join(base)))
    sets = {i: {tuple(t.split()[k : k + 2]) for k in range(len(t.split()) - 1)} for i, t in rows}
    expected = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if 100 * len(a & b) >= 80 * len(a | b):
                    expected[i] = min(expected[i], expected[j])
    assert 4 < len(set(expected.values())) < len(rows)
    for docs_of_a_block in (1000, 3):
        monkeypatch.setattr(near_dedup, "BLOCK_DOCS", docs_of_a_block)
        got = {r["doc_id"]: r["component_id"] for r in near_groups(documents(*rows), 2).collect()}
        assert got == expected


def test_near_groups_tell_texts_under_one_id_apart(documents):
    rows = []
    for i in range(6):
        words = prose(200, 50 + i).split()
        rows += [(60, " ".join(words)), (70 + i, " ".join([*words[:195], "other"]))]
    rows += [(None, prose(200, 60)), (None, prose(200, 60) + " more")]
    got = [(r["doc_id"], r["component_id"], r["kept"]) for r in near_groups(documents(*rows), 2).collect()]
    assert sorted(x for x in got if x[0]) == [(60, 60, True)] * 6 + [(70 + i, 60, False) for i in range(6)]
    assert sorted(x for x in got if not x[0]) == [(None, None, False), (None, None, True)]


def test_contamination_matches_brute_force(spark, documents):
    items = [(1, prose(40, 10)), (2, "Short, item!"), (3, None), (4, ""), (5, "the the the the the the the the the the the the"), (10, prose(12, 11))]
    passage = items[0][1].split()
    rows = [
        (10, " ".join([*prose(30, 12).split(), *passage[5:25], "short ITEM"])),
        (11, "the " * 300),
        (12, " ".join(passage[:9])),
        (13, items[5][1].upper()),
        *ODD,
    ]
    table = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(*rows)
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in contamination(docs, table).collect()}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            size = min(len(theirs), 10)
            windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        assert got[doc_id] == (len(own), len(hit), sorted(found)), doc_id
    assert 12 in {r["doc_id"] for r in drop_contaminated(docs, table).collect()}


def test_repeated_passages_match_brute_force(documents):
    shared = prose(45, 20).split()
    rows = [
        (13, " ".join([*prose(15, 21).split(), *shared, "end"])),
        (12, " ".join([*shared[:30], "gap", *shared[25:]])),
        (16, "go " * 50),
        (17, " ".join(shared[:19])),
        *[r for r in ODD[:-1] if r[0] is not None],
    ]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeated_passages(documents(*rows)).collect()}
    seen = set()
    for doc_id, text in sorted(rows):
        words, gone = (text or "").split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        assert got[doc_id] == (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))


def test_blocks_do_not_depend_on_the_order_of_arrival():
    rows = [(None, prose(30, 1)), (None, prose(30, 2)), (7, prose(30, 3)), (7, prose(30, 4)), (7, None)]

    def asked(rows):
        ids, texts = zip(*rows)
        batch = pa.record_batch({"block": pa.array([0] * len(ids)), "doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts)})
        values, _, _, first = _Block(pa.Table.from_batches(_compress([batch])), 20).look_up(20)
        return dict(zip(values.tolist(), first.tolist()))

    assert asked(rows) == asked(rows[::-1])


def test_tokens_equal_the_library_and_decode_to_the_text(documents):
    definition = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["it's  two\n\n lines \t", "x<|endoftext|> y", "café 中文 \U0001f600  　 z", "word " * 9000, " " * 50]
    rows = [*ODD[:5], *enumerate(texts, 50)]
    got = {r["doc_id"]: r for r in bpe.decode_documents(bpe.encode_documents(documents(*rows), definition), definition).collect()}
    library = Tokenizer.from_str(definition)
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[doc_id]["ids"], got[doc_id]["decoded"]) == (ids, text or "")


def test_viterbi_equals_an_exhaustive_search():
    rng = np.random.default_rng(2)
    for _ in range(60):
        scores = rng.integers(-6, 6, (6, 3)).astype(float)
        starts, labels = viterbi(scores, np.array([0, 6]), 4.0)
        found = np.repeat(labels, np.diff(np.append(starts, 6)))

        def worth(path):
            return sum(scores[i, x] for i, x in enumerate(path)) - 4 * sum(a != b for a, b in zip(path, path[1:]))

        assert worth(found) == max(map(worth, itertools.product(range(3), repeat=6)))


def test_languages_of_mixed_and_odd_texts(spark):
    german, english = "der kleine hund schläft unter dem großen tisch", "the small dog sleeps under the large table"
    greek = "ο μικρός σκύλος"
    labelled = spark.createDataFrame([(german, "de"), (english, "en"), (greek, "el"), (None, "en"), ("x", None)], "text string, lang string")
    rows = [(1, german), (2, f"{english} {german} {english}"), (3, "12 !!"), (4, None), (5, greek.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in identify(docs, learn_languages(labelled)).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 6)] == ["de", "en", "und", "und", "el"]
    assert [(s["start"], s["end"], s["lang"]) for s in got[2]["spans"]] == [(0, 8, "en"), (8, 16, "de"), (16, 24, "en")]
    assert {r["lang_pred"] for r in identify(docs, learn_languages(labelled.limit(0))).collect()} == {"und"}


def test_languages_are_learned_from_any_labels_or_none(spark):
    rows = [(6, "the small dog", "en"), (12, "der kleine hund", "de"), (13, "the dog", None), (14, "12 !!", None), (15, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for table in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        assert sorted(r["doc_id"] for r in drop_undetermined(table).collect()) == [6, 12, 13]
