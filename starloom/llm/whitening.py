"""Whitening of embedding vectors by an eigendecomposition that is built up row by row.

Each task starts from an empty spectrum and adds its centred vectors one at a
time. Every addition is a rank-one update, whose new eigenvalues solve a secular
equation. The spectra of tasks are combined in the same way, by adding the scaled
eigenvectors of one to another. A last pass over all vectors measures their
covariance in the basis found (Rayleigh-Ritz) and removes the error left in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpointed

# Spectra that one task combines.
SPECTRA_PER_TASK = 16
# Components whose variance is below this share of the largest one are rounding errors.
LEAST_VARIANCE = 1e-12
# Steps towards a root at most; about six are needed.
ROOT_STEPS = 60
_EPS = np.finfo(float).eps


@np.errstate(divide="ignore", invalid="ignore")
def secular_roots(d: np.ndarray, z: np.ndarray) -> np.ndarray:
    """The roots x of 1 + sum(z**2 / (d - x)) = 0, one above each d, as the matrix ``d[j] - x[i]``.

    d must rise strictly and z hold no zero. Each root is found as a distance from
    the nearer of the two d around it, so all differences are exact to the last
    bits. A step replaces the terms below and above a root by one pole each.
    """
    n, z2 = len(d), z * z
    i = np.arange(n)
    below = np.tri(n)
    gap = np.append(np.diff(d), z2.sum() * (1 + 8 * _EPS))
    at_middle = 1 + (z2 / (d - (d + gap / 2)[:, None])).sum(axis=1)
    up = (at_middle < 0) & (i < n - 1)
    poles = d - d[i + up][:, None]
    low = np.where(up, -gap / 2, np.where(at_middle < 0, gap / 2, 0.0))
    high = np.where(up, 0.0, np.where(at_middle < 0, gap, gap / 2))
    x = (low + high) / 2
    left, right = poles[i, i], poles[i, np.minimum(i + 1, n - 1)]
    for _ in range(ROOT_STEPS):
        inverse = 1 / (poles - x[:, None])
        squares = inverse * inverse
        f, sum_below = 1 + inverse @ z2, (inverse * below) @ z2
        close = np.abs(f) <= 8 * _EPS * (f - 2 * sum_below)
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        slope_below = (squares * below) @ z2
        slope_above = squares @ z2 - slope_below
        a, b = left - x, right - x
        s, t = slope_below * a * a, slope_above * b * b
        c = f - slope_below * a - slope_above * b
        p, q = c * (a + b) + s + t, a * b * f
        root = np.sqrt(np.abs(p * p - 4 * q * c))
        step = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        step[-1] = a[-1] + s[-1] / c[-1]
        if np.all(close | (np.abs(step) <= 4 * _EPS * np.abs(x))):
            break
        new = x + step
        x = np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2)
    return poles - x[:, None]


@dataclass
class Spectrum:
    """Eigenvalues in rising order and, as columns, the eigenvectors of a sum of outer products."""

    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(np.zeros(size), np.eye(size))

    def add(self, x: np.ndarray) -> None:
        """Add the outer product of x with itself.

        Deflation: of eigenvectors with equal eigenvalues, one is turned towards x and
        takes all of it; those at right angles to x stay as they are.
        """
        d, z = self.values, x @ self.vectors
        small = 8 * _EPS * max(float(d[-1]), float(z @ z))
        ends = np.flatnonzero(np.append(np.diff(d) > small, True)) + 1
        for a, b in zip(np.append(0, ends[:-1])[ends - np.append(0, ends[:-1]) > 1], ends[ends - np.append(0, ends[:-1]) > 1]):
            length = np.sqrt(z[a:b] @ z[a:b])
            if length:
                mirror = z[a:b].copy()
                mirror[-1] += np.copysign(length, mirror[-1])
                part = self.vectors[:, a:b]
                part -= np.outer(part @ mirror, mirror * (2 / (mirror @ mirror)))
                z[b - 1] = -np.copysign(length, z[b - 1])
                z[a : b - 1] = 0
        active = np.flatnonzero(z * z > small * _EPS)
        if not len(active):
            return
        apart = secular_roots(d[active], z[active])
        # The z for which these roots are exact, so that the new eigenvectors are at right angles.
        ratio = d[active] - d[active][:, None]
        np.fill_diagonal(ratio, 1.0)
        exact = np.sqrt(np.abs(np.prod(-apart / ratio, axis=0)))
        turn = np.copysign(exact, z[active])[:, None] / apart.T
        turn /= np.sqrt((turn * turn).sum(axis=0))
        self.vectors[:, active] = self.vectors[:, active] @ turn
        d[active] -= np.diagonal(apart)
        order = np.argsort(d, kind="stable")
        self.values, self.vectors = d[order], self.vectors[:, order]

    def merge(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.add(np.sqrt(value) * vector)


@dataclass(frozen=True)
class Whitening:
    """Means as exact sums over n vectors, and unit eigenvectors (columns) with their variances, largest first."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total_variance: float


def whole_vectors(vectors: DataFrame, column: str = "embedding", scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """vec_id and ``vector``, each component x as floor(scale * x) + offset; without vectors that are null or hold a null or non-finite component."""
    whole = lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x.cast("double") * scale).cast("long") + offset)
    rows = vectors.select("vec_id", F.transform(column, whole).alias("vector"))
    return rows.filter(F.forall("vector", lambda x: x.isNotNull()))


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as a matrix of whole numbers."""
    column = batch.column("vector")
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(vectors: DataFrame, project: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all vectors of the outer product of each projected vector with itself."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = project(_rows(batch)) if len(batch) else np.zeros((0, size))
            total += y.T @ y
        i, j = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "value"])

    summed = np.zeros((size, size))
    for i, j, value in vectors.select("vector").mapInArrow(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        summed[i, j] = value
    return summed


def _spectra(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], size: int) -> Spectrum:
    """The spectrum of all vectors: one for each task, then combined in groups until one is left."""
    kind = "part long, values array<double>, vectors array<double>"

    def packed(part: int, s: Spectrum) -> list[pa.Array]:
        return [pa.array([part], pa.int64()), pa.array([s.values]), pa.array([s.vectors.ravel()])]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            if len(batch):
                distinct, times = np.unique(_rows(batch), axis=0, return_counts=True)
                for x in centred(distinct) * np.sqrt(times)[:, None]:
                    spectrum.add(x)
        yield pa.RecordBatch.from_arrays(packed(TaskContext.get().partitionId(), spectrum), ["part", "values", "vectors"])

    def combine(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        whole, *others = [Spectrum(np.array(r["values"]), np.array(r["vectors"]).reshape(size, size)) for r in rows]
        for other in others:
            whole.merge(other)
        return pa.table(packed(rows[0]["part"] // SPECTRA_PER_TASK, whole), ["part", "values", "vectors"])

    spectra = checkpointed(vectors.select("vector").mapInArrow(build, kind))
    parts = spectra.agg(F.max("part")).first()[0] + 1
    while parts > 1:
        spectra = spectra.groupBy(F.floor(F.col("part") / SPECTRA_PER_TASK).alias("group")).applyInArrow(combine, kind)
        parts = -(-parts // SPECTRA_PER_TASK)
    found = spectra.first()
    return Spectrum(np.array(found["values"]), np.array(found["vectors"]).reshape(size, size))


def usual_length(vectors: DataFrame) -> int:
    """The length that most vectors have, the greater of two equally common ones; 0 without vectors."""
    found = vectors.groupBy(F.size("vector").alias("size")).count().agg(F.max_by("size", F.struct("count", "size"))).first()
    return found[0] or 0


def fit_whitening(vectors: DataFrame, most: int = 32) -> Whitening | None:
    """Fit means and up to ``most`` components to whole-number vectors; None if there are none.

    Every vector is used, and equal ones count as often as they occur. Vectors of
    another than the usual length are left out. Directions in which the vectors
    don't vary give no component.
    """
    size = usual_length(vectors)
    if not size:
        return None
    rows = vectors.filter(F.size("vector") == size)
    sums = np.zeros(size, np.int64)
    for place, n, total in rows.select(F.posexplode("vector")).groupBy("pos").agg(F.count("*"), F.sum("col")).collect():
        sums[place] = total
    centred = lambda x: (n * x - sums) / n
    basis, _ = np.linalg.qr(_spectra(rows, centred, size).vectors)
    values, turn = np.linalg.eigh(_products(rows, lambda x: centred(x) @ basis, size) / n)
    values, vectors_ = values[::-1], (basis @ turn)[:, ::-1]
    kept = min(most, int((values > LEAST_VARIANCE * max(values[0], 0.0)).sum()))
    return Whitening(n, sums, values[:kept], vectors_[:, :kept], float(values.sum()))


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Adds ``whitened``, a vector's coordinates along the components with unit variance each, and ``deviation``.

    The deviation is the exact sum over dimensions of (n * x - sum of all x) squared.
    Vectors of another length than the model's are left out; equal vectors get equal
    results. Other columns stay, but those with these two names are replaced.
    """
    n, sums, scaled = model.n, model.sums, model.vectors / np.sqrt(model.values)

    def coordinates(column: pa.Array) -> pa.Array:
        from_mean = n * pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), len(sums)) - sums
        exact = from_mean if np.abs(from_mean.astype(float)).max(initial=0) ** 2 * len(sums) < 2**62 else from_mean.astype(object)
        y = (from_mean / n) @ scaled
        lists = pa.ListArray.from_arrays(np.arange(0, y.size + 1, y.shape[1]) if y.shape[1] else np.zeros(len(y) + 1, np.int32), pa.array(y.ravel()))
        deviation = pa.array([str(v) for v in (exact * exact).sum(axis=1)], pa.string())
        return pa.StructArray.from_arrays([lists, deviation], ["whitened", "deviation"])

    found = vectors.filter(F.size("vector") == len(sums)).withColumn("whitened", F.arrow_udf(coordinates, "struct<whitened: array<double>, deviation: string>")("vector"))
    return found.withColumn("deviation", F.col("whitened.deviation").cast("decimal(38,0)")).withColumn("whitened", F.col("whitened.whitened"))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity, measured over all of them."""
    scaled = model.vectors / np.sqrt(model.values)
    rows = vectors.filter(F.size("vector") == len(model.sums))
    covariance = _products(rows, lambda x: ((model.n * x - model.sums) / model.n) @ scaled, len(model.values)) / model.n
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
