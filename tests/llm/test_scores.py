"""Resampling, whitening and quality votes on small tables, against brute-force versions.

All texts and vectors below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from logtide.llm.importance import resample, span_checksums
from logtide.llm.quality import learn_quality, score_quality
from logtide.llm.spectral import leading_eigenvectors
from logtide.llm.whitening import whiten


def test_checksums_of_spans_of_any_length():
    data = np.random.default_rng(1).integers(0, 256, 3000).astype(np.uint8)
    spans = [(0, 1), (5, 68), (5, 69), (5, 70), (7, 135), (7, 136), (100, 2900), (2999, 3000)]
    starts, ends = np.array(spans).T
    assert span_checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]


@pytest.mark.parametrize("run_words", [1, 2])
def test_weights_and_draws_match_brute_force(spark, documents, run_words):
    rng = random.Random(3)
    texts = {i: " ".join(rng.choices(["sun", "Moon,", "étoile", "x" * 90, "7"], k=rng.randrange(1, 40))) for i in range(60)}
    texts |= {90: None, 91: "", 92: "?! --"}
    target = ["the sun and the moon", None, "sun " * 30]

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, run_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 50 for r in runs]

    own, wanted = Counter(b for t in texts.values() for b in features(t)[1]), Counter(b for t in target for b in features(t)[1])
    s_all, t_all = sum(own.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 50) / ((own[b] + 1) * (t_all + 50)))) for b in range(50)]
    scores, large = {}, []
    for i, text in texts.items():
        n, found = features(text)
        h = int(hashlib.sha256(f"5:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        scores[i] = (n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
        large += [i] * (n >= 10)
    order = sorted(large, key=lambda i: (-scores[i][3], i))[: 30 * len(large) // 100]
    ranks = {i: rank for rank, i in enumerate(order, 1)}
    table = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(documents(*texts.items()), table, 30, 10, run_words, 50, 5).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == {i: (*scores[i], ranks.get(i)) for i in texts}
    assert resample(documents(*texts.items()).limit(0), table).count() == 0


def test_eigenvectors_of_equal_missing_and_close_eigenvalues():
    rng = np.random.default_rng(4)
    for values in ([5, 5, 5, 1, 0, 0], [3, 3 - 1e-9, 2, 1e-12, 0, 0], [2] * 6, [0] * 6, [10.0**-i for i in range(6)]):
        q = np.linalg.qr(rng.standard_normal((6, 6)))[0]
        a = (q * np.array(values, float)) @ q.T
        found, vectors = leading_eigenvectors((a + a.T) / 2, 4)
        assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-13)
        assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-13) and np.allclose(a @ vectors, vectors * found, atol=1e-13)


def test_whitened_vectors_match_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(rng.standard_normal((80, 5)) * [5, 3, 2, 1, 0])]
    bad = [(90, None, "x"), (91, [], "x"), (92, [1.0, None, 0.0, 0.0, 0.0], "x"), (93, [float("nan")] * 5, "x"), (94, [1.0], "x")]
    schema = "vec_id long, embedding array<float>, whitened string"
    got = whiten(spark.createDataFrame([*rows, *bad], schema)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * np.array([v for _, v, _ in rows], dtype=np.float32).astype(float)).astype(int) + 100_000
    centred = x - x.sum(axis=0) / 80
    values, axes = np.linalg.eigh(centred.T @ centred / 80)
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :4] / np.sqrt(values[:4])
    found = got["whitened"].to_numpy().reshape(80, 5)
    assert np.allclose(np.abs(found[:, :4]), np.abs(expected), atol=1e-9) and not found[:, 4].any()
    assert got["deviation"].astype(int).tolist()[::5] == ((80 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(got["explained"].to_numpy()[:4], values[:4] / values.sum()) and got["identity_error"].max() < 1e-9
    assert whiten(spark.createDataFrame([*bad[:4]], schema)).count() == 0


def test_neighbours_tell_shouting_and_repetition_from_prose(spark, documents):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeilmnorst", k=6)) for _ in range(300)]

    def prose():
        return " ".join(rng.choices(words, k=rng.randrange(20, 80))).capitalize() + "."

    def junk(i):
        return re.sub(r"\b(?=\s)|$", "!!", prose().upper()) if i % 2 else " ".join(w for w in rng.choices(words, k=5) for _ in range(12))

    rows = [(i, prose() if i % 3 else junk(i)) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows if i < 180], "doc_id long, quality int")
    docs = documents(*rows, (None, None), (500, ""), (501, prose() * 300))
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(180, 240))
    assert abs(scores[500] - 2 / 3) < 0.01 and scores[501] > 0.5 and len(scores) == 243
    assert {r["score"] for r in score_quality(docs, learn_quality(docs, labels.limit(0))).collect()} == {0.5}
