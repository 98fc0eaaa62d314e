"""Vector links, whitening and spelling variants against brute force, over made-up vectors and words."""

import math
from collections import Counter

import numpy as np
import pytest

from hirelens.llm import caps, spelling, whitening

ODD = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [math.nan] * 16, [math.inf] + [1.0] * 15, [3.0] * 16, [6.0] * 16, [1e-30] * 16, [1.0]]


def embeddings(spark, vectors, label="clash"):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], label) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, ball string").repartition(3)


def unit(v):
    if v is None or any(x is None or not math.isfinite(x) for x in v) or not any(v):
        return None
    x = np.zeros(16)
    x[: len(v)] = np.float32(v)
    x /= np.abs(x).max()
    return x / np.linalg.norm(x)


def expected_links(vectors, cosine):
    units = {i: u for i, v in enumerate(vectors) if (u := unit(v)) is not None}
    ids, x = list(units), np.array(list(units.values()))
    linked = x @ x.T >= cosine
    degree = dict(zip(ids, (linked.sum(1) - 1).tolist()))
    root = dict(zip(ids, ids))
    while True:
        lower = {i: min(root[ids[j]] for j in np.flatnonzero(row)) for i, row in zip(ids, linked)}
        if lower == root:
            break
        root = lower
    return {i: (degree.get(i, 0), root.get(i, i)) for i in range(len(vectors))}


@pytest.mark.parametrize("crowd", [32, 4])
def test_vector_links_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(caps, "CROWD", crowd)
    rng = np.random.default_rng(1)
    centers = rng.standard_normal((12, 16))
    # Crowds of different sizes and widths, the widest with links across the limit, and copies.
    near = [c + s * rng.standard_normal(16) for c, s, n in zip(centers, np.linspace(0, 0.5, 12), [60, 80, 50] * 4) for _ in range(n)]
    vectors = ODD + near + near[:40] + list(rng.standard_normal((100, 16)))
    got = {r.vec_id: (r.n_links, r.component_id) for r in caps.link_vectors(embeddings(spark, vectors), 0.9, recall=0.9999).collect()}
    expected = expected_links(vectors, 0.9)
    assert got.keys() == expected.keys()
    true = sum(n for n, _ in expected.values())
    assert all(got[i][0] <= expected[i][0] for i in got)
    assert sum(n for n, _ in got.values()) >= 0.999 * true
    assert sum(got[i] == expected[i] for i in got) >= 0.98 * len(got)


def test_vectors_lie_in_few_caps_however_many_there_are():
    rng = np.random.default_rng(2)
    x = rng.standard_normal((500, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    for count in (10_000, 5_000_000):
        row = caps.CapCode.fit(64, count, cosine=0.9, recall=0.98).decode(x)[0]
        assert len(row) < 20 * len(x)


def test_vector_links_of_repeated_ids_and_empty_tables(spark):
    table = embeddings(spark, [[1.0, 0.0], [1.0, 0.1]])
    rows = caps.link_vectors(table.unionByName(table), 0.9).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 0), (1, 1, 0)]
    assert caps.link_vectors(table.where("false")).collect() == []
    assert [tuple(r) for r in caps.link_vectors(embeddings(spark, [None])).collect()] == [(0, 0, 0)]


@pytest.mark.parametrize("size", [1, 2, 5, 40, 150])
def test_leading_eigenpairs(size):
    rng = np.random.default_rng(size)
    for rank in {1, min(3, size), size}:
        base = rng.standard_normal((rank, size))
        covariance = base.T @ base
        values, vectors = whitening.leading_eigenpairs(covariance, 4)
        true = np.linalg.eigvalsh(covariance)[::-1]
        assert len(values) == min(4, rank)
        np.testing.assert_allclose(values, true[: len(values)], rtol=1e-10)
        np.testing.assert_allclose(covariance @ vectors, vectors * values, atol=1e-10 * true[0])
        assert whitening.count_above(covariance, true[0] / 2) == (true > true[0] / 2).sum()


def test_equal_eigenvalues_are_all_found():
    values, vectors = whitening.leading_eigenpairs(np.diag([3.0, 2, 2, 2, 2, 2, 1]), 4)
    np.testing.assert_allclose(values, [3, 2, 2, 2])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = ODD + [list(map(float, np.float32(v))) for v in rng.standard_normal((300, 16)) * np.arange(1, 17)]
    vectors = [None if v is None else v if len(v) > 1 else None for v in vectors] + vectors[-20:]
    rows = whitening.whiten(embeddings(spark, vectors)).collect()
    usable = {i: np.floor(np.float64(np.float32(v)) * 256).astype(int) for i, v in enumerate(vectors) if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    fit = np.unique(list(usable.values()), axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert Counter(r.vec_id for r in rows) == {i: 4 for i in usable}
    for r in rows:
        x, k = usable[r.vec_id], -r.component
        assert (r.n, r.deviation) == (n, int(((n * x - sums) ** 2).sum()))
        assert abs(r.whitened) == pytest.approx(abs((x - sums / n) @ axes[:, k]) / math.sqrt(values[k]), abs=1e-9)
        assert r.explained == pytest.approx(values[k] / values.sum()) and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    assert whitening.whiten(embeddings(spark, [])).collect() == []
    assert whitening.whiten(embeddings(spark, [None, [1.0, 2.0], [1.0, 2.0]])).collect() == []


def one_letter_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("rare", [64, 2])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, rare):
    monkeypatch.setattr(spelling, "RARE", rare)
    rng = np.random.default_rng(rare)
    words = Counter({"aaaaaaa": 2, "aaaaaaaa": 30, "aaaaaaaaa": 400, "x" * 5000: 2, "x" * 5001: 20, "short": 90, "onceonly": 1, "ÉÉÉÉÉÉÉ": 3, "ÉÉÉÉÉÉé": 3})
    for _ in range(300):
        word = "".join(rng.choice(list("abcé"), rng.integers(7, 10)))
        words[word] += int(rng.integers(2, 50))
        at = int(rng.integers(len(word)))
        words[word[:at] + str(rng.choice(["", "b", word[at] + "c"])) + word[at + 1 :]] += 2
    docs = spark.createDataFrame([(1, " ".join(w for w, n in words.items() for _ in range(n)), "clash"), (2, None, ""), (3, "", "")], "doc_id bigint, text string, word string")
    got = {r.word: tuple(r)[1:] for r in spelling.group_variants(spelling.document_words(docs.select("doc_id", "text"))).collect()}
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    near = {w: [o for o in words if one_letter_apart(w, o)] for w in words}
    best = {w: min(o, key=lambda x: (-words[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if words[b] >= 10 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "12 !")], "doc_id bigint, text string")
    assert spelling.group_variants(spelling.document_words(docs)).collect() == []
