"""Repeated passages, ranked search and whitening against brute force, on
texts and vectors made up for these tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from salesloom.llm import lexical_search, repeated_passages, whitening

DRAW = np.random.default_rng(11)


def prose(size, words=40):
    return " ".join(f"w{i}" for i in DRAW.integers(0, words, size))


SHARED = prose(60)
TEXTS = [None, "", " \n ", "a " * 40, "a " * 39 + "b", "ab ab " * 30, SHARED, f"{prose(30)}\n{SHARED}\t{prose(20)}", SHARED,
         " ".join(SHARED.split()[20:33]), " ".join(SHARED.split()[20:32]), prose(12), "é 日本 語 A a É 5x x5 !? don't " * 6,
         "Zz " + "é 日本 語 A a É 5x x5 !? don't " * 6, *[prose(50, 3) for _ in range(12)], "x y z " * 3000,
         SHARED + " end", "start " + SHARED, "x y z " * 20]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(100 - i if i % 2 else i, t, i) for i, t in enumerate(TEXTS)]
    # A row twice, a text without an id twice, and a column named as a helper.
    return spark.createDataFrame([*rows, rows[7], (None, SHARED, 0), (None, SHARED, 0), (None, prose(40), 0)],
                                 "doc_id long, text string, name int")


def test_repeated_passages_equal_brute_force(docs):
    def words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", text or "")

    rows, first = [(r.doc_id, r.text) for r in docs.collect()], {}
    for doc_id, text in rows:
        own = words(text)
        for k in range(len(own) - 12 if doc_id is not None else 0):
            window = tuple(own[k:k + 13])
            first[window] = min(first.get(window, doc_id), doc_id)
    want = []
    for doc_id, text in rows:
        own = words(text)
        gone = set()
        for k in range(len(own) - 12):
            if doc_id is not None and first[tuple(own[k:k + 13])] < doc_id:
                gone.update(range(k, k + 13))
        want.append((doc_id, len(own), len(gone), [w for k, w in enumerate(own) if k not in gone]))
    got = [(r.doc_id, r.n_words, r.n_removed, words(r.text)) for r in repeated_passages.remove_repeated(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert sum(r[2] > 0 for r in want) > 8


def test_repeated_passages_do_not_depend_on_the_chunks_they_lie_in(docs, monkeypatch):
    whole = repeated_passages.remove_repeated(docs).collect()
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", 3000)
    assert sorted(map(str, repeated_passages.remove_repeated(docs).collect())) == sorted(map(str, whole))


def test_repeated_passages_shuffle_little_more_than_the_texts(spark):
    texts = [prose(400, 5000) for _ in range(1000)]
    texts += [f"{prose(50, 5000)} {text}" for text in texts[:50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def shuffled():
        return spark.sparkContext._jsc.sc().statusStore().executorList(True).apply(0).totalShuffleWrite()

    before = shuffled()
    assert repeated_passages.remove_repeated(docs).where("n_removed >= 400").count() == 50
    assert shuffled() - before < 2 * sum(map(len, texts))


def test_equal_windows_share_symbols_and_names_and_others_do_not():
    inner = [prose(13, 4) for _ in range(300)]
    texts = [f"{prose(9, 4)} {text} {prose(7, 4)}".encode() for text in inner + inner]
    found = repeated_passages.Texts(texts, 13)
    starts, named = found.named(found.filed)
    names, symbols, contents = {}, {}, {}
    words = [w for text in texts for w in text.split()]
    for start, symbol, name in zip(starts.tolist(), found.filed.tolist(), named.tolist(), strict=True):
        content = tuple(words[start:start + 13])
        assert names.setdefault(content, name) == name
        assert symbols.setdefault(content, symbol) == symbol
        assert contents.setdefault(name, content) == content


def test_rankings_equal_brute_force(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, "w1 w2 W3 w3"), (2, "日本 É é a"), (3, None), (4, "?!"), (5, "unknown"), (6, "x y"),
                                   (None, "w7"), (1, "w1 w2 W3 w3"), (7, SHARED)], "item_id long, text string")

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(r.doc_id, Counter(terms(r.text))) for r in docs.collect()]
    total = sum(bool(c) for _, c in held)
    length = sum(sum(c.values()) for _, c in held)
    want = []
    for item_id, text in {(r.item_id, r.text) for r in items.collect()}:
        hits = []
        for doc_id, counts in held:
            m = 10 + 90 * sum(counts.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * sum(t in c for _, c in held) + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in set(terms(text)) if counts[t])
            if score:
                hits.append((-score, doc_id is None, doc_id or 0))
        want += [(item_id, n, None if none else doc, -s) for n, (s, none, doc) in enumerate(sorted(hits)[:10], 1)]
    for shard in (5, 1000):
        monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard)
        monkeypatch.setattr(lexical_search, "BLOCK_TERMS", shard)
        monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
        assert sorted(map(str, map(tuple, lexical_search.search(docs, items).collect()))) == sorted(map(str, want))
    assert {w[0] for w in want} == {1, 2, 6, 7, None}


def test_whitened_components_equal_an_eigendecomposition(spark):
    wide = DRAW.standard_normal((200, 6)) * [3, 2, 1, .5, .1, .01]
    rows = [(i, v.tolist()) for i, v in enumerate(wide)]
    short = [(1000 + i, v.tolist()) for i, v in enumerate(DRAW.standard_normal((30, 2)))]
    odd = [(500, None), (501, []), (502, [None] * 6), (503, [float("nan")] * 6), (504, [float("inf")] + [0.0] * 5)]
    vectors = spark.createDataFrame([*rows, rows[3], (300, rows[5][1]), (None, rows[6][1]), *short, *odd, (700, [1.0, 2.0, 3.0])],
                                    "vec_id long, embedding array<float>")
    got = {}
    for r in whitening.whiten(vectors).collect():
        got.setdefault((str(r.vec_id), r.component), []).append(r)
    assert not {"500", "501", "502", "503", "504", "700"} & {vec_id for vec_id, _ in got}
    for group, components in ((rows, 4), (short, 2)):
        x = np.floor(np.array([v for _, v in group], np.float32).astype(float) * 256)
        fit = np.unique(x, axis=0)
        values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
        for c in range(1, components + 1):
            found = [got[str(i), c][0] for i, _ in group]
            want = (x - fit.mean(axis=0)) @ directions[:, -c] / np.sqrt(values[-c])
            own = np.array([r.whitened for r in found])
            assert np.allclose(own * np.sign(own @ want), want, atol=1e-9)
            assert math.isclose(found[0].explained, values[-c] / values.sum(), rel_tol=1e-9)
            assert found[0].identity_error < 1e-9 and found[0].n == len(fit)
            deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
            assert [r.deviation for r in found] == deviation.astype(int).tolist()
    assert len(got["3", 1]) == 2 and got["300", 1][0].whitened == got["5", 1][0].whitened


def test_triangles_of_many_tasks_stack_to_one(spark):
    rows = DRAW.integers(-99, 99, (500, 5))
    fit = spark.createDataFrame([(r,) for r in rows.tolist()], "x array<long>").repartition(40)
    triangle = whitening._triangle(fit, rows.mean(axis=0), 40)
    centred = rows - rows.mean(axis=0)
    assert np.allclose(triangle.T @ triangle, centred.T @ centred)


def test_singular_values_and_vectors_keep_their_digits():
    for size, falls in ((1, 0), (2, 3), (40, 9), (64, 0)):
        rows = DRAW.standard_normal((3 * size, size)) * np.logspace(0, -falls, size)
        values, kept, directions = whitening.principal_directions(np.linalg.qr(rows, mode="r"), 4)
        assert np.allclose(np.sqrt(values), np.linalg.svd(rows)[1], rtol=1e-12, atol=1e-15)
        assert np.allclose(directions.T @ directions, np.eye(len(kept)), atol=1e-12)
    equal = whitening.principal_directions(np.eye(6) * 2, 4)
    assert np.allclose(equal[1], 4) and np.allclose(equal[2].T @ equal[2], np.eye(4))


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated(docs).count() == 0
    assert lexical_search.search(docs, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
    assert lexical_search.search(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
