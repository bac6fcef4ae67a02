"""Whitening of embeddings by an incremental eigendecomposition.

Vectors are first turned into whole numbers, so that sums are exact, and each
distinct vector counts once. Then

1. every task folds its vectors one by one into the eigenvalues and -vectors of
   their scatter: a vector's distance from the mean so far is a rank-one update,
   solved through the secular equation, with deflation of what it leaves alone;
2. the spectra of tasks are combined in groups, each eigenvector of one being a
   rank-one update of the other, until one is left;
3. its vectors are the basis of a Rayleigh-Ritz step: the exact covariance is
   projected on them in one more pass, and the small eigenproblem that remains
   gives the components to double precision.

Memory grows with the square of the vectors' width only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.storage import open_table, stored

SCALE = 64
SHIFT = 1_000_000
MAX_COMPONENTS = 16
SPECTRA_AT_ONCE = 16
_LARGEST = float(1 << 40)
_LEAST_SHARE = 1e-12
"""Eigenvalues below this share of the largest are rounding errors."""
_SPECTRUM = "part long, n long, mean array<double>, spread array<double>, axes array<double>"


def whole_vector(vector: Column) -> Column:
    """Components as floor(64 * c) + 1000000; null for a vector with a null or non-finite component.

    Components count as 2^34 at most, in either direction.
    """
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    scaled = lambda c: F.greatest(F.least(c.cast("double") * SCALE, F.lit(_LARGEST)), F.lit(-_LARGEST))
    return F.when(good, F.transform(vector, lambda c: F.floor(scaled(c)).cast("long") + SHIFT))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows."""
    return column.flatten().to_numpy().reshape(len(column), width)


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``, for ascending poles and positive weights.

    Returns the roots and the differences ``poles[j] - roots[i]`` in row i,
    which are exact to rounding as each root is sought from its nearest pole.
    """
    count = len(poles)
    right = np.append(poles[1:], poles[-1] + 2 * weights.sum())
    half = (right - poles) / 2
    at_half = 1 + (weights / (poles - (poles + half)[:, None])).sum(axis=1)
    near_right = at_half < 0
    near_right[-1] = False
    origin = np.where(near_right, right, poles)
    gaps = poles - origin[:, None]
    low = np.where(near_right, -half, 0.0)
    high = np.where(near_right, 0.0, np.append(half[:-1], 2 * half[-1]))
    x = (low + high) / 2
    left_pole, right_pole = poles - origin, right - origin
    below = np.tri(count)
    for _ in range(60):
        near = 1 / (gaps - x[:, None])
        value = 1 + near @ weights
        settled = np.abs(value) <= 1e-14 * (1 + np.abs(near) @ weights)
        if settled.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value >= 0, x, high)
        near *= near
        slope = near @ weights
        near *= below
        slope_left = near @ weights
        slope_right = slope - slope_left
        # the sums left and right of the root are each replaced by one pole with the same slope
        a, b = left_pole - x, right_pole - x
        c = value - a * slope_left - b * slope_right
        p = (a + b) * value - a * b * slope
        q = a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        there = x + step
        there = np.where((there > low) & (there < high), there, (low + high) / 2)
        x = np.where(settled, x, there)
    return origin + x, gaps - x[:, None]


@dataclass
class Spectrum:
    """Number, mean and scatter of vectors; the scatter as eigenvalues and orthonormal columns."""

    n: int
    mean: np.ndarray
    spread: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width), np.zeros(width), np.eye(width))

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        apart = vector - self.mean
        self.n += 1
        self.mean = self.mean + apart / self.n
        self.update(apart * np.sqrt((self.n - 1) / self.n))

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors behind another spectrum."""
        if not other.n:
            return
        apart, n = other.mean - self.mean, self.n + other.n
        self.update(apart * np.sqrt(self.n * other.n / n))
        for value, axis in zip(other.spread, other.axes.T, strict=True):
            if value > 0:
                self.update(axis * np.sqrt(value))
        self.mean, self.n = self.mean + apart * (other.n / n), n

    def update(self, vector: np.ndarray) -> None:
        """Add ``vector`` times itself to the scatter."""
        size = vector @ vector
        if size == 0:
            return
        order = np.argsort(self.spread, kind="stable")
        poles, axes = self.spread[order], self.axes[:, order]
        z = axes.T @ vector
        least = 1e-15 * (poles[-1] + size)
        for k in np.flatnonzero(np.diff(poles) <= least):
            # equal eigenvalues: turn their axes so that only the second one is touched
            length = np.hypot(z[k], z[k + 1])
            if length:
                cos, sin = z[k + 1] / length, z[k] / length
                axes[:, k], axes[:, k + 1] = cos * axes[:, k] - sin * axes[:, k + 1], sin * axes[:, k] + cos * axes[:, k + 1]
                z[k], z[k + 1] = 0, length
        touched = np.flatnonzero(np.abs(z) * np.sqrt(size) > least)
        if len(touched):
            own = poles[touched]
            roots, gaps = secular_roots(own, z[touched] ** 2)
            # weights for which these roots are exact keep the new axes orthogonal
            between = own - own[:, None]
            np.fill_diagonal(between, 1)
            exact = np.copysign(np.sqrt(np.abs(np.prod(gaps / between, axis=0))), z[touched])
            turned = exact / gaps
            turned /= np.linalg.norm(turned, axis=1)[:, None]
            axes[:, touched] = axes[:, touched] @ turned.T
            poles[touched] = roots
        self.spread, self.axes = poles, axes

    def row(self, part: int) -> pa.RecordBatch:
        lists = [pa.array([x.ravel().tolist()], pa.list_(pa.float64())) for x in (self.mean, self.spread, self.axes)]
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int64()), pa.array([self.n], pa.int64()), *lists], ["part", "n", "mean", "spread", "axes"]
        )

    @classmethod
    def read(cls, table: pa.Table, at: int) -> Spectrum:
        mean, spread, axes = (table[c][at].values.to_numpy().copy() for c in ("mean", "spread", "axes"))
        return cls(table["n"][at].as_py(), mean, spread, axes.reshape(len(mean), len(mean)))


def _sums(vectors: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sums over all rows of what ``of`` gives for a batch of them; tasks return one list each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = total + of(matrix(batch.column("x"), width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["sums"])

    parts = vectors.select("x").mapInArrow(add, f"sums array<{kind}>")
    rows = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    return np.array([r.s for r in rows])


def fitted_spectrum(vectors: DataFrame, width: int, at_once: int = SPECTRA_AT_ONCE) -> Spectrum:
    """The spectrum of all ``vectors`` (column ``x``): one for each task, then combined in groups."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(width)
        for batch in batches:
            for vector in matrix(batch.column("x"), width).astype(np.float64):
                own.add(vector - SHIFT)
        yield own.row(0)

    def combine(table: pa.Table) -> pa.Table:
        total = Spectrum.read(table, 0)
        for at in range(1, len(table)):
            total.merge(Spectrum.read(table, at))
        return pa.Table.from_batches([total.row(table["part"][0].as_py() // at_once)])

    part = F.spark_partition_id().cast("long")
    spectra = stored(vectors.select("x").mapInArrow(fold, _SPECTRUM).where("n > 0").withColumn("part", part), "spectra")
    while spectra.count() > 1:
        group = F.expr(f"part div {at_once}")
        spectra = stored(spectra.groupBy(group).applyInArrow(combine, _SPECTRUM), "spectra")
    return Spectrum.read(spectra.toArrow(), 0)


@dataclass
class Whitening:
    """Principal components of vectors and the scale that gives each of them variance one."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    """One column for each component."""
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x * self.n - self.sums) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates; NaN for a component without variance."""
        scale = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return self.centred(x) @ self.components / scale

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distance of ``n * x`` from the sums; null where it exceeds a long."""
        apart = x * self.n - self.sums
        if len(apart) and float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] >= 2**62:
            exact = (apart.astype(object) ** 2).sum(axis=1)
            return [int(v) if v < 2**63 else None for v in exact]
        return (apart**2).sum(axis=1).tolist()


def fit_whitening(vectors: DataFrame, components: int = MAX_COMPONENTS) -> Whitening | None:
    """Fit the whitening of ``vectors`` (column ``x``, whole numbers), each distinct one counting once.

    All vectors have the same length. ``None`` if there are none or they have no components.
    """
    # a set number of parts: a step for each vector is long work on little data
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = stored(vectors.select("x").repartition(parts, "x").distinct(), "distinct-vectors")
    n, width = distinct.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n or not width:
        return None
    sums = _sums(distinct, width, lambda x: x.sum(axis=0), "long")
    basis, _ = np.linalg.qr(fitted_spectrum(distinct, width).axes)
    fit = Whitening(n, sums, basis, np.ones(width), 0.0)

    def projected(x: np.ndarray) -> np.ndarray:
        y = fit.centred(x) @ basis
        return y.T @ y

    ritz = _sums(distinct, width, projected, "double").reshape(width, width) / n
    values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
    order = np.argsort(-values)[:components]
    kept = np.where(values[order] > _LEAST_SHARE * values.max(), values[order], 0)
    fit = Whitening(n, sums, basis @ turn[:, order], kept, float(np.trace(ritz)))

    def whitened(x: np.ndarray) -> np.ndarray:
        y = fit.project(x)[:, kept > 0]
        return y.T @ y

    if (kept > 0).any():
        covariance = _sums(distinct, width, whitened, "double").reshape(2 * [int((kept > 0).sum())]) / n
        fit.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return fit


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = MAX_COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector, one row for each component.

    Returns vec_id, component (from 1, by falling variance), n (distinct
    vectors), deviation (exact squared distance from the mean, times n squared;
    null beyond a long), whitened, explained (the component's share of all
    variance) and identity_error (how far the covariance of the whitened
    vectors is from the identity).

    Vectors that are null or hold null or non-finite components are left out.
    Repeated rows and ids keep all their rows. Shorter vectors count as if they
    ended in zeros. A component without variance has a null ``whitened``.
    """
    rows = stored(
        vectors.select(F.col(key).cast("long").alias("vec_id"), whole_vector(F.col(vector)).alias("x"))
        .where("x is not null"),
        "whole-vectors",
    )
    longest = rows.agg(F.max(F.size("x"))).first()[0] or 0
    end = F.array_repeat(F.lit(SHIFT).cast("long"), F.lit(longest) - F.size("x"))
    rows = rows.withColumn("x", F.concat("x", end))
    fit = fit_whitening(rows, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    count, width = len(fit.variances), len(fit.sums)
    explained = fit.variances / (fit.total or 1)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), width)
            row = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(row)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), fit.n)),
                pa.array(fit.deviations(x), pa.int64()).take(pa.array(row)),
                pa.array(fit.project(x).ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(row), fit.identity_error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(transform, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings."""
    return whiten(open_table(spark, tables_dir, "embeddings"))
