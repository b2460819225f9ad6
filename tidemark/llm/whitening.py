"""Whitening of embeddings by an incremental eigendecomposition.

Every task keeps the eigenvalues and eigenvectors of the scatter of the points it has seen.
A further point changes the scatter by a rank-one matrix, so the new eigenvalues are the
roots of a secular equation, one between each two of the old ones.  The spectra of two
tasks are combined in the same way, one rank-one update for each eigenvector of the
second and one for the distance of the means, as a tree over all tasks.

Rounding adds up over so many updates.  So in the end the covariance is projected on the
eigenvectors found, in one distributed pass over all points, and the small matrix that results
is solved exactly (a Rayleigh-Ritz step).

Entries are whole numbers, which makes means and distances from them exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, stored

EPS = np.finfo(float).eps
SCALE = 64
SHIFT = 1_000_000
POINTS_PER_TASK = 4096
FAN_IN = 16
COMPONENTS = 16


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots x of ``1 + sum(weights / (poles - x)) = 0``, as the number of the nearest pole
    and the distance from it, which stays accurate where the two nearly meet.

    ``poles`` ascend and differ, ``weights`` are positive.  There is one root between each two
    poles and one above the last.  Each step fits the function by its two nearest poles
    and solves for the root; a step that leaves the interval known to hold it is halved instead.
    """
    n = len(poles)
    width = np.diff(poles, append=poles[-1] + weights.sum())
    k = np.arange(n)
    with np.errstate(all="ignore"):
        middle = 1 + (weights / ((poles - poles[:, None]) - width[:, None] / 2)).sum(1)
        near = np.where((middle < 0) & (k < n - 1), k + 1, k)
        away = poles - poles[near][:, None]  # poles seen from each root's own
        low = np.where(near == k, np.where(middle < 0, width / 2, 0), -width / 2)
        high = np.where(near == k, np.where(middle < 0, width, width / 2), 0)
        x = (low + high) / 2
        below, ones = np.tri(n), np.ones(n)  # poles up to a root's own; a product with ones is a fast sum
        left, right = away[k, k], away[k, k] + width
        for _ in range(80):
            distance = away - x[:, None]
            terms = weights / distance
            value = 1 + terms @ ones
            low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
            slopes = terms / distance
            slope_left, slope = np.einsum("ij,ij->i", slopes, below), slopes @ ones
            a, b = left - x, right - x
            c = value - a * slope_left - b * (slope - slope_left)
            p, q = (a + b) * value - a * b * slope, a * b * value
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            new = x + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
            done = (np.abs(new - x) <= 4 * EPS * np.abs(x)) | (np.abs(value) <= 4 * EPS * (1 + np.abs(terms) @ ones))
            if done.all():
                break
            x = np.where(done, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return near, x


def add_rank_one(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and eigenvectors (columns) of a matrix after ``z z'`` is added."""
    u = z @ vectors
    size = float(u @ u)
    small = 8 * EPS * max(values[-1], size)
    if size <= small:
        return values, vectors
    # deflation: among equal eigenvalues the vectors are turned until one alone has a share in z
    equal = np.diff(values) <= small
    if equal.any():
        vectors = vectors.copy()
        ends = np.flatnonzero(~np.r_[equal, False])
        for start, end in zip(np.r_[0, ends[:-1] + 1], ends):
            norm = np.linalg.norm(u[start:end + 1])
            if start == end or norm == 0:
                continue
            mirror = u[start:end + 1].copy()
            mirror[-1] += math.copysign(norm, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            own = vectors[:, start:end + 1]
            own -= 2 * np.outer(own @ mirror, mirror)
            u[start:end], u[end] = 0, -math.copysign(norm, u[end])
    # and eigenpairs without a share in z stay as they are
    active = np.flatnonzero(np.abs(u) * math.sqrt(size) > small)
    if not len(active):
        return values, vectors
    poles, u = values[active], u[active]
    near, x = secular_roots(poles, u * u)
    gaps = poles - poles[:, None]  # row i: all poles seen from pole i
    shifted = gaps[near] - x[:, None]  # all poles seen from each root
    # the z that has exactly these roots gives orthogonal vectors even where roots are rounded
    np.fill_diagonal(gaps, -1)
    exact = np.sqrt(np.abs(np.prod(shifted / gaps, axis=0)))
    turn = np.copysign(exact, u) / shifted
    turn /= np.linalg.norm(turn, axis=1)[:, None]
    values, vectors = values.copy(), vectors if equal.any() else vectors.copy()
    values[active] = poles[near] + x
    vectors[:, active] = vectors[:, active] @ turn.T
    if len(active) < len(values):
        order = np.argsort(values, kind="stable")
        values, vectors = values[order], vectors[:, order]
    return values, vectors


class Spectrum(NamedTuple):
    """Number and mean of some points, and the eigenpairs of their scatter."""
    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def add(self, point: np.ndarray) -> Spectrum:
        away = point - self.mean
        values, vectors = add_rank_one(self.values, self.vectors, away * math.sqrt(self.n / (self.n + 1)))
        return Spectrum(self.n + 1, self.mean + away / (self.n + 1), values, vectors)

    def combine(self, other: Spectrum) -> Spectrum:
        n, away = self.n + other.n, other.mean - self.mean
        values, vectors = add_rank_one(self.values, self.vectors, away * math.sqrt(self.n * other.n / n))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                values, vectors = add_rank_one(values, vectors, math.sqrt(value) * vector)
        return Spectrum(n, self.mean + away * (other.n / n), values, vectors)

    def pack(self) -> bytes:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()]).tobytes()

    @staticmethod
    def unpack(data: bytes, size: int) -> Spectrum:
        x = np.frombuffer(data)
        return Spectrum(int(x[0]), x[1:size + 1], x[size + 1:2 * size + 1], x[2 * size + 1:].reshape(size, size))


def whole_numbers(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``x``, the entries as whole numbers.

    Left out are vectors that are null or empty, and those with an entry that is null, not
    finite or too large for a whole number of 64 bits."""
    entries = F.col(vector_col).cast("array<double>")
    fits = F.forall(entries, lambda c: F.coalesce(F.abs(c) < 2.0**56, F.lit(False)))
    return (df.where((F.size(entries) > 0) & fits)
            .select(F.col(id_col).alias("vec_id"), F.transform(entries, lambda c: F.floor(SCALE * c).cast("long") + SHIFT).alias("x")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(points: DataFrame) -> tuple[int, list[int]]:
    """Number of points and the exact sum of each dimension."""
    parts = points.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(
        F.count("*").alias("n"), F.sum(F.col("v").cast("decimal(38,0)")).alias("s")).orderBy("at").collect()
    if len({r.n for r in parts}) > 1:
        raise ValueError("embeddings must all have the same number of entries")
    return (parts[0].n if parts else 0), [int(r.s) for r in parts]


def find_spectrum(points: DataFrame, count: int, size: int) -> Spectrum:
    """The spectrum of all points (vectors ``x`` of ``size`` entries)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))
        for batch in batches:
            spectrum = reduce(Spectrum.add, _matrix(batch.column(0)).astype(float), spectrum)
        if spectrum.n:
            yield pa.RecordBatch.from_arrays([pa.array([spectrum.pack()])], ["spectrum"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [Spectrum.unpack(data.as_py(), size) for batch in batches for data in batch.column(0)]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array([reduce(Spectrum.combine, parts).pack()])], ["spectrum"])

    tasks = math.ceil(count / POINTS_PER_TASK)
    spectra = points.select("x").repartition(tasks).mapInArrow(add, "spectrum binary")
    while tasks > FAN_IN:
        tasks = math.ceil(tasks / FAN_IN)
        spectra = spectra.repartition(tasks).mapInArrow(combine, "spectrum binary")
    return reduce(Spectrum.combine, [Spectrum.unpack(r[0], size) for r in spectra.collect()])


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """Rows minus the mean.  Whole parts are subtracted as whole numbers, which keeps all digits."""
    whole = np.array([s // n for s in sums])
    return (x - whole) - np.array([s % n / n for s in sums])


def covariance(points: DataFrame, n: int, sums: list[int], basis: np.ndarray) -> np.ndarray:
    """The covariance of all points, projected on the columns of ``basis``."""
    size = basis.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = centred(_matrix(batch.column(0)), n, sums) @ basis
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size)), pa.array(total.ravel())], ["at", "v"])

    parts = points.select("x").mapInArrow(run, "at long, v double").groupBy("at").agg(F.sum("v")).collect()
    found = np.zeros(size * size)
    for at, value in parts:
        found[at] = value
    return found.reshape(size, size) / n


class Whitening(NamedTuple):
    """What whitening needs: the exact mean as ``sums / n``, the eigenvectors (columns) over
    the roots of their eigenvalues, each one's share of the variance, and the largest error
    of the whitened covariance."""
    n: int
    sums: list[int]
    weights: np.ndarray
    explained: np.ndarray
    error: float


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fitted on each distinct vector ``x`` once.  Directions in which all points are equal,
    as in tables of few rows, are no components."""
    count = vectors.count()
    distinct = stored(vectors.select("x").distinct(), "embeddings")
    n, sums = _sums(distinct)
    if n < 2:
        return Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    found = find_spectrum(distinct, min(n, count), len(sums))
    values, turn = np.linalg.eigh(covariance(distinct, n, sums, found.vectors))
    values, vectors = values[::-1], (found.vectors @ turn)[:, ::-1]
    kept = np.flatnonzero(values > 1e-12 * values[0])[:components]
    weights = vectors[:, kept] / np.sqrt(values[kept])
    error = np.abs(covariance(distinct, n, sums, weights) - np.eye(len(kept))).max()
    return Whitening(n, sums, weights, values[kept] / values.sum(), float(error))


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """For each row the sum over dimensions of ``(n * x - sum)`` squared, exact; null beyond 64 bits."""
    away = centred(x, n, sums) * n
    if np.square(away).sum(1).max(initial=0) < 2.0**60 and np.abs(x).max(initial=0) < 2**62 // n:
        return np.square(n * x - np.array(sums)).sum(1).tolist()
    exact = [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x.tolist()]
    return [v if v < 1 << 63 else None for v in exact]


WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Each row of ``vectors`` along each component, the one that explains most first."""
    names = ["vec_id", *(f.split()[0] for f in WHITENED.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, weights, explained, error = model
        k = weights.shape[1]
        for batch in batches:
            x = _matrix(batch.column(1)) if len(batch) else np.zeros((0, len(sums)), np.int64)
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(rows), n)), pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(rows)),
                 pa.array((centred(x, n, sums) @ weights).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(rows), error))], names)

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, {WHITENED}")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 16 directions that explain most, scaled to unit variance."""
    vectors = whole_numbers(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return whiten(vectors, fit(vectors))
