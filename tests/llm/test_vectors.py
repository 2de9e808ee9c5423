"""Whitening and codes of embeddings against plain NumPy on small rows."""

import math

import numpy as np

from carelake.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x int, codes string"


def made_up(n, width, seed):
    """Correlated vectors with frequent copies, and rows that have to be left out."""
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(n, width)) @ rng.normal(size=(width, width)) / 8
    values[rng.random(n) < 0.3] = values[0]
    rows = [(int(i), [float(c) for c in row], int(i) % 3 or None, 1, "") for i, row in zip(rng.permutation(n), values, strict=True)]
    odd = [None, [], [None] * width, [math.nan] * width, [math.inf] * width, [1.0]]
    return rows + [(n + i, vector, 1, 1, "") for i, vector in enumerate(odd)] + [rows[3]]


def scaled(rows, width):
    kept = [row for row in rows if row[1] and len(row[1]) == width and all(c is not None and math.isfinite(c) for c in row[1])]
    kept.sort(key=lambda row: row[0])
    x = np.floor(np.array([row[1] for row in kept], np.float32).astype(np.float64) * 1024).astype(np.int64)
    return [row[0] for row in kept], x, [row[2] for row in kept]


def test_whitening_equals_the_plain_calculation(spark):
    rows = made_up(300, 12, 1)
    ids, x, _ = scaled(rows, 12)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for weighted in (True, False):
        fit = x if weighted else np.unique(x, axis=0)
        n, sums = len(fit), fit.sum(axis=0)
        variances, axes = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
        rows_found = whitening.whiten(frame, components=5, weighted=weighted).collect()
        assert len(rows_found) == 5 * len(ids)
        found = {(r.vec_id, r.component): r for r in rows_found}
        white = np.array([[found[i, c].whitened for c in range(1, 6)] for i in ids])
        want = (x - sums / n) @ axes[:, :-6:-1] / np.sqrt(variances[:-6:-1])
        assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-9)
        assert [found[i, 1].deviation for i in ids] == np.square(n * x - sums).sum(axis=1).tolist()
        assert np.allclose([found[ids[0], c].explained for c in range(1, 6)], variances[:-6:-1] / variances.sum())
        assert {(r.n, r.identity_error < 1e-9) for r in rows_found} == {(n, True)}


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, 1, "") for i in range(4)], SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).columns == whitening.whiten(same).columns


def test_codes_equal_a_search_of_all_entries(spark):
    rows = made_up(900, 10, 2)
    ids, x, labels = scaled(rows, 10)
    cuts = [(0, 3), (3, 6), (6, 10)]  # parts of a width that three does not divide
    # The first ids make up the codebooks; equal vectors among them make equal entries.
    books = [x[:40, low:high].copy() for low, high in cuts]
    nearest = lambda: [np.square(x[:, None, low:high] - book).sum(axis=2) for (low, high), book in zip(cuts, books, strict=True)]
    for _ in range(6):
        for (low, high), book, away in zip(cuts, books, nearest(), strict=True):
            code = away.argmin(axis=1)
            for entry in set(code):
                book[entry] = x[code == entry, low:high].sum(axis=0) // (code == entry).sum()
    coded, codebooks = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 3, 40, 6)
    assert all((a == b).all() for a, b in zip(codebooks, books, strict=True))
    found = sorted((r.vec_id, r.label or 0, list(r.codes), list(r.distances)) for r in coded.collect())
    away = nearest()
    assert found == [(i, label or 0, [int(a[k].argmin()) for a in away], [int(a[k].min()) for a in away])
                     for k, (i, label) in enumerate(zip(ids, labels, strict=True))]


def test_codes_without_rows(spark):
    coded, codebooks = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1, 1, "")], SCHEMA))
    assert coded.count() == 0 and [len(book) for book in codebooks] == [0] * 4


def test_still_balls_keep_their_parts():
    entries = np.array([[0, 0], [10, 0], [500, 500]])
    balls = vector_codes.Balls.of(entries, np.array([False, False, True]), np.array([9, 9, 9]))
    assert balls.still.tolist() == [True, True, False]
    code, away = balls.assign(np.array([[1, 1], [499, 500]]), np.array([0, 2]))
    assert code.tolist() == [0, 2] and away.tolist() == [2, 1]
