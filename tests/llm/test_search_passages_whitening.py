"""Shared passages, word search and whitening against brute force.

All texts and vectors here are made up for the tests.
"""

import collections
import math
import random
import re

import numpy as np
import pytest

from streamtables.llm import lexical_search, shared_passages, whitening

DOCS = "doc_id bigint, text string, key string, n int, at string"


def prose(seed, n):
    rng = random.Random(seed)
    return [rng.choice(["Lorem", "ipsum", "dölor", "amet", "x-1", "quis", "ERAT"]) + str(int(rng.expovariate(0.1))) for _ in range(n)]


def documents(spark, rows):
    """Rows of (doc_id, text) with further columns named like the operators' own."""
    return spark.createDataFrame([(*r, "k", 1, "a") for r in rows], DOCS)


def test_every_difference_lies_in_the_cover():
    assert {(a - b) % shared_passages.PERIOD for a in shared_passages.COVER for b in shared_passages.COVER} == set(range(shared_passages.PERIOD))


def without_windows(texts, size):
    """The words left of each text once every window that occurs twice has gone."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = collections.Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if windows[tuple(w[i : i + size])] > 1 for k in range(size)}
        yield " ".join(x for i, x in enumerate(w) if i not in gone)


def test_shared_passages_match_brute_force(spark):
    shared = prose(1, 60)
    texts = [None, "", " \t\n ", "one", " ".join(prose(2, 34)), " ".join(prose(2, 34)), " ".join(prose(3, 35)), " ".join(prose(3, 35)), "again " * 36, "again " * 35]
    for i in range(24):  # the passage at every place within a period, cut to 34, 35 and more words
        texts.append(" ".join([*prose(100 + i, i), *shared[: 34 + i % 4], *prose(200 + i, 50)]))
        texts.append("\n".join([*prose(300 + i, 2 * i), *shared[20:], *prose(400 + i, 3)]))
    texts += [" ".join(prose(5, 9000)), " ".join([*prose(6, 50), *prose(5, 9000)[4000:4100]])]
    rows = [(None if i % 5 == 0 else i // 2, t) for i, t in enumerate(texts)]
    found = shared_passages.remove_shared_passages(documents(spark, rows)).collect()
    expected = [(r[0], len((r[1] or "").split()), kept) for r, kept in zip(rows, without_windows(texts, 35), strict=True)]
    assert sorted(((r["doc_id"], r["n_words"], r["kept"]) for r in found), key=str) == sorted(expected, key=str)
    assert all(r["n_removed"] == r["n_words"] - len(r["kept"].split()) for r in found)
    assert shared_passages.remove_shared_passages(documents(spark, rows).limit(0)).count() == 0


def best(rows, queries):
    """The ranking by its definition, for queries with unique ids."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    held = [(i, collections.Counter(terms(t))) for i, t in rows]
    n = sum(bool(c) for _, c in held)
    total = sum(c.total() for _, c in held)
    df = collections.Counter(w for _, c in held for w in c)
    for item, text in queries:
        scores = []
        for i, c in held:
            damp = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * damp)) for w in set(terms(text)) if w in c)
            scores += [(-score, i is None, i)] * (score > 0)
        yield from ((item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:10], 1))


@pytest.mark.parametrize("vocabulary", [8192, 60])
def test_search_matches_brute_force(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(lexical_search, "VOCABULARY", vocabulary)
    monkeypatch.setattr(lexical_search, "SLAB_CELLS", 100 * vocabulary)
    rows = [(i, " ".join(prose(i, 5 + i % 90))) for i in range(400)]
    rows += [(None, None), (None, "quis1 amet2"), (7, rows[7][1]), (500, rows[8][1]), (501, ""), (502, "..."), (503, " ".join(prose(9, 20_000)))]
    queries = [(i, " ".join(prose(1000 + i, 12))) for i in range(12)] + [(20, None), (21, "!?"), (22, "unheard"), (23, "quis1 QUIS1 amet2"), (24, rows[30][1])]
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id bigint, text string, score int")
    found = lexical_search.ranked_documents(documents(spark, rows), asked)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, best(rows, queries)))
    assert lexical_search.ranked_documents(documents(spark, rows).limit(0), asked).count() == 0
    assert lexical_search.ranked_documents(documents(spark, rows), asked.limit(0)).count() == 0


def test_whitened_vectors_are_uncorrelated_and_match_eigenvectors(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(300, 7)) @ rng.normal(size=(7, 9)) * 50, 3).astype(np.float32)  # two dimensions depend on the others
    nan, inf = float("nan"), float("inf")
    odd = [(None, vectors[0].tolist()), (1, vectors[1].tolist()), (400, None), (401, [None] * 9), (402, [nan] * 9), (403, [1.0] * 8 + [inf]), (404, [1.0] * 8), (405, [1e30] * 9), (406, [])]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "id bigint, vector array<float>")
    found = whitening.whiten(table.select("id", whitening.fixed_point(table.vector).alias("x")), most=5).collect()
    x = np.floor(64 * np.concatenate([vectors, vectors[:2]]).astype(float)).astype(int) + 1_000_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    white = centred @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = sorted(found, key=lambda r: (r["id"] is None, r["id"]))
    order = [*range(2), 301, *range(2, 300), 300]
    assert np.abs(np.array([r["whitened"] for r in got])).shape == (302, 5)
    assert np.allclose(np.abs([r["whitened"] for r in got]), np.abs(white[order]), atol=1e-8)
    assert [r["deviation"] for r in got] == [((302 * x[i] - x.sum(0)) ** 2).sum() for i in order]
    assert got[0]["explained"] == pytest.approx(values[::-1][:5] / values.sum()) and got[0]["identity_error"] < 1e-9 and got[0]["n"] == 302


def test_whitening_of_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5]), (3, None)], "id bigint, x array<bigint>")
    assert [(r["id"], r["n"], r["deviation"], r["whitened"]) for r in whitening.whiten(table).orderBy("id").collect()] == [(1, 2, 0, []), (2, 2, 0, [])]
    assert whitening.whiten(table.where("id > 2")).count() == 0
