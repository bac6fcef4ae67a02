"""Whitening against numpy's eigendecomposition, on made-up vectors."""

import numpy as np
import pytest

from carepulse.llm.whitening import Spectrum, whiten

SCHEMA = "vec_id long, embedding array<float>, n int"


def expected(x: np.ndarray, count: int):
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    order = np.argsort(-values)[:count]
    return n, fit.sum(axis=0), (x - mean) @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_equals_numpy(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(400, 20)) @ draw.normal(size=(20, 20))).astype(np.float32)
    vectors[7] = vectors[8] = vectors[9]  # copies count once
    rows = [(k % 390, v.tolist(), 1) for k, v in enumerate(vectors)]  # ten ids occur twice
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 20, 1), (903, [float("inf")] * 20, 1)]
    x = np.floor(64 * vectors.astype(float)) + 1_000_000
    n, sums, whitened, explained = expected(x, 16)
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    assert len(got) == 400 * 16 and {r.n for r in got} == {n} == {398}
    assert max(r.identity_error for r in got) < 1e-9
    deviation = ((n * x - sums) ** 2).sum(axis=1).astype(int)
    assert sorted({(r.vec_id, r.deviation) for r in got}) == sorted({(k % 390, int(d)) for k, d in enumerate(deviation)})
    for component in range(16):
        own = sorted((r.deviation, r.whitened) for r in got if r.component == component + 1)
        want = sorted(zip(deviation.tolist(), whitened[:, component].tolist(), strict=True))
        a, b = np.array([v for _, v in own]), np.array([v for _, v in want])
        assert min(np.abs(a - b).max(), np.abs(a + b).max()) < 1e-8
    shares = {r.component: r.explained for r in got}
    assert np.allclose([shares[k + 1] for k in range(16)], explained, rtol=1e-9)


@pytest.mark.parametrize("kind", ["wide", "few values", "low rank", "copies"])
def test_rank_one_updates_keep_the_scatter(kind):
    draw = np.random.default_rng(2)
    x = {
        "wide": draw.normal(size=(300, 12)) * 10.0 ** np.arange(-3, 9), "few values": draw.integers(0, 2, (300, 12)).astype(float),
        "low rank": np.tile(draw.normal(size=(300, 3)), 4), "copies": np.repeat(draw.normal(size=(4, 12)), 75, axis=0),
    }[kind]
    halves = []
    for half in (x[:170], x[170:]):
        halves.append(Spectrum.empty(12))
        for vector in half:
            halves[-1].add(vector)
    halves[0].merge(halves[1])
    got, centred = halves[0], x - x.mean(axis=0)
    scatter = centred.T @ centred
    assert got.n == 300 and np.allclose(got.mean, x.mean(axis=0))
    assert np.abs(got.axes * got.spread @ got.axes.T - scatter).max() < 1e-12 * np.abs(scatter).max()
    assert np.abs(got.axes.T @ got.axes - np.eye(12)).max() < 1e-12


def test_odd_tables(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, 1), (2, [], 1)], SCHEMA)).count() == 0
    alone = whiten(spark.createDataFrame([(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1)], SCHEMA)).collect()
    assert len(alone) == 4 and all(r.whitened is None and r.explained == r.deviation == 0 for r in alone)
    short = whiten(spark.createDataFrame([(1, [1.0], 1), (2, [1.0, 0.0], 1), (3, [3e38, 5.0], 1), (None, [2.0, 1.0], 1)], SCHEMA)).collect()
    assert {r.n for r in short} == {3} and len(short) == 8
