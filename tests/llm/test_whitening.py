"""Whitened vectors against a dense eigendecomposition."""

import math

import numpy as np
import pytest

from moodlake.llm import whitening
from moodlake.sources.tables import read_table
from tests.conftest import data_root

ROWS = "vec_id long, embedding array<float>, x string, deviation string"


def check(got, rows, components=16):
    """``got`` against NumPy over the usable ``rows``: (vec_id, embedding)."""
    usable = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) + 1_000_000 for i, v in rows
              if v and all(c is not None and math.isfinite(c) for c in v)}
    fitted = np.array(sorted({tuple(x) for x in usable.values()}))
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    size = min(components, int((values > 1e-9 * values[0]).sum()))
    assert len(got) == size * len(usable)
    by_component = {}
    for r in got:
        x = usable[r.vec_id]
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        assert r.identity_error < 1e-8
        k = r.component - 1
        assert math.isclose(r.explained, values[k] / values.sum(), rel_tol=1e-8)
        own = (x - sums / n) @ vectors[:, k] / math.sqrt(values[k])
        by_component.setdefault(k, []).append((r.whitened, own))
    for pairs in by_component.values():
        mine, own = np.array(pairs).T
        assert min(np.abs(mine - own).max(), np.abs(mine + own).max()) < 1e-5
    return by_component


def test_odd_vectors_and_copies(spark):
    rng = np.random.default_rng(1)
    plain = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, .5, .25]).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf, 1.0, 1.0, 1.0, 1.0, 1.0]]
    rows = list(enumerate(plain + odd + [plain[0]] * 200))
    frame = spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], ROWS)
    assert len(check(whitening.whiten_embeddings(frame, "vec_id", "embedding").collect(), rows)) == 6


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 5, 0),
    ([[1.0, 1.0, 0.0], [2.0, 2.0, 0.0], [4.0, 4.0, 0.0]], 1)])
def test_too_few_directions(spark, vectors, components):
    frame = spark.createDataFrame([(i, v, "", "") for i, v in enumerate(vectors)], ROWS)
    got = whitening.whiten_embeddings(frame, "vec_id", "embedding").collect()
    assert len(got) == components * len(vectors)


def test_equal_deviations_are_all_found():
    """Repeated and missing deviations end the steps early; they go on in new directions."""
    rng = np.random.default_rng(2)
    left, right = (np.linalg.qr(rng.normal(size=(n, 12)))[0] for n in (40, 12))
    held = np.array([9, 9, 9, 5, 5, 1, 1, 1, 1, .01, 0, 0])
    x = left @ np.diag(held) @ right.T
    small, _ = whitening.bidiagonalise(lambda w: np.append(x.T @ (x @ w), (x @ w) @ (x @ w)), 12, 12)
    assert np.allclose(np.linalg.svd(small)[1], held, atol=1e-7)


def test_deviation_beyond_a_long_is_null(spark):
    vectors = [[0.0, 0.0], [1.0, 0.0], [2e15, 1.0]]
    frame = spark.createDataFrame([(i, v, "", "") for i, v in enumerate(vectors)], ROWS)
    got = whitening.whiten_embeddings(frame, "vec_id", "embedding").where("component = 1").collect()
    assert {r.vec_id for r in got if r.deviation is None} == {0, 1, 2}


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_given_tables(spark, name):
    root = data_root(name)
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, root, "embeddings").collect()]
    check(whitening.run_whitening(spark, root).collect(), rows)
