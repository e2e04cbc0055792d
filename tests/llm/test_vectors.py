"""Vector codes and whitening against plain versions over all entries and all rows."""

import hashlib
import math

import numpy as np
import pytest

from menuscope.llm import vector_codes, whitening
from menuscope.llm.vectors import is_finite


def plain_codes(rows):
    """The same codebooks and codes, each part measured against every entry, in Python integers."""
    kept = sorted((i, [math.floor(4096 * c) for c in v]) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v))
    width = len(kept[0][1]) // 8
    parts = [[v[p * width : (p + 1) * width] for _, v in kept] for p in range(8)]
    books = [part[:16] for part in parts]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(6):
        for p, part in enumerate(parts):
            held = [[] for _ in books[p]]
            for x in part:
                held[nearest(x, books[p])[1]].append(x)
            books[p] = [[sum(c) // len(h) for c in zip(*h)] if h else e for h, e in zip(held, books[p])]
    found = [[nearest(parts[p][r], books[p]) for p in range(8)] for r in range(len(kept))]
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for (i, _), f in zip(kept, found)}, digest


def vectors(spark, n=300, width=16, seed=1):
    rng = np.random.default_rng(seed)
    made = (rng.normal(size=(n, width)) * np.linspace(3, 0.2, width)).round(2).astype(np.float32)
    rows = [(i, v.tolist(), i % 3 if i % 7 else None) for i, v in enumerate(made)]
    rows += [(n + 1, rows[0][1], 1), (n + 2, rows[0][1], 1)]  # repeated vectors
    rows += [(n + 3, None, 1), (n + 4, [], 1), (n + 5, [None, *rows[1][1][1:]], 1), (n + 6, [float("nan"), *rows[1][1][1:]], 1)]
    rows += [(n + 7, [float("inf"), *rows[1][1][1:]], 1), (n + 8, [1.0], 1)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), rows


def test_codes_equal_a_plain_search(spark, store_tables):
    df, rows = vectors(spark)
    got = {r.vec_id: r for r in vector_codes.vector_codes(spark, store_tables(embeddings=df)).collect()}
    want, digest = plain_codes([(i, v) for i, v, _ in rows if v is None or len(v) == 16])
    assert {i: (r.code, r.error) for i, r in got.items()} == want
    assert {r.codebooks_sha256 for r in got.values()} == {digest}
    by_label = {}
    for i, _, label in rows:
        if i in want:
            by_label[label] = by_label.get(label, 0) + want[i][1]
    assert all(got[i].label_error == by_label[label] for i, _, label in rows if i in want)


def test_masks_keep_every_entry_in_reach():
    rng = np.random.default_rng(0)
    entries = rng.integers(-50, 50, (16, 4))
    entries[3] = entries[9]
    points = rng.integers(-60, 60, (500, 4))
    number, away = vector_codes.Codebook(entries).nearest(points)
    all_away = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (number == all_away.argmin(axis=1)).all() and (away == all_away.min(axis=1)).all()


@pytest.mark.parametrize("case", ["empty", "all_null", "one"])
def test_codes_of_few_rows(spark, store_tables, case):
    df, _ = vectors(spark)
    few = {"empty": df.limit(0), "all_null": df.where("embedding is null"), "one": df.where("vec_id = 5")}[case]
    tables = store_tables(embeddings=few)
    codes = vector_codes.vector_codes(spark, tables).collect()
    assert [(r.code, r.error, r.label_error) for r in codes] == ([("00" * 8, 0, 0)] if case == "one" else [])
    assert whitening.whitened_embeddings(spark, tables).count() == 0


def test_finite_vectors(spark):
    df, rows = vectors(spark)
    assert df.where(is_finite(df["embedding"])).count() == len(rows) - 5


def test_whitening_against_a_full_decomposition(spark, store_tables):
    df, rows = vectors(spark)
    got = whitening.whitened_embeddings(spark, store_tables(embeddings=df)).collect()
    usable = {i: [math.floor(256 * c) for c in v] for i, v, _ in rows if v and len(v) == 16 and all(c is not None and math.isfinite(c) for c in v)}
    distinct = np.array(sorted(set(map(tuple, usable.values()))))
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(got) == 4 * len(usable)
    for r in got:
        x = np.array(usable[r.vec_id])
        value, axis = values[-r.component], axes[:, -r.component]
        want = (x - sums / n) @ axis / np.sqrt(value)
        assert abs(abs(r.whitened) - abs(want)) < 1e-8
        assert r.n == n and r.deviation == sum(int(n * a - s) ** 2 for a, s in zip(x, sums))
        assert r.explained == pytest.approx(value / values.sum()) and r.identity_error < 1e-9
    signs = {(r.component, np.sign(r.whitened * ((np.array(usable[r.vec_id]) - sums / n) @ axes[:, -r.component]))) for r in got if abs(r.whitened) > 1e-6}
    assert len(signs) == 4


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 1, 0], [9, 9 - 1e-9, 3, 2.9999, 1], [1, 0, 0, 0, 0], [0, 0, 0, 0, 0], [1e-9, 5e-10, 1e-10, 1e-11, 0]])
def test_components_of_near_and_equal_eigenvalues(spectrum):
    axes, _ = np.linalg.qr(np.random.default_rng(3).normal(size=(5, 5)))
    matrix = (axes * spectrum) @ axes.T
    values, vectors_ = whitening.leading_components((matrix + matrix.T) / 2)
    want = [v for v in spectrum[:4] if v > 0]
    assert np.allclose(values, want, rtol=1e-9, atol=0)
    assert np.allclose(vectors_ @ vectors_.T, np.eye(len(want)), atol=1e-9)
    assert np.allclose(matrix @ vectors_.T, vectors_.T * values, atol=1e-9 * max(spectrum))


def test_exact_deviation_beyond_a_long():
    learnt = whitening.Whitening(1 << 31, np.array([0, 0]), np.ones(1), np.eye(1, 2), 1.0)
    assert learnt.deviation(np.array([[1, 0], [8, 8]])) == [1 << 62, None]
