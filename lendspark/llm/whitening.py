"""Whitening of embeddings along their leading principal components.

Eigenvalues of the covariance are found by slicing its spectrum: the signs of
the pivots in an LDLᵀ factorisation of the shifted matrix tell how many
eigenvalues lie above the shift. Bisection on that count isolates one
eigenvalue, Rayleigh quotient iteration then converges to it, and the counts at
the ends of the interval prove which one it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.arrow import list_array
from lendspark.llm.scratch import Scratch
from lendspark.llm.vectors import equally_long, rows_of
from lendspark.sources.tables import read_table

SCALE = 256
MERGES = 64  # tasks that add up the sums of all tasks
_DIGITS = 22  # sums of numbers of so many bits are exact in doubles for two billion rows
_EPS = np.finfo(float).eps


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: the positive pivots of an LDLᵀ factorisation.

    Pivots of one or two rows are chosen by size, which keeps the factors bounded
    however close the shift is to an eigenvalue.
    """
    left, above = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        size = np.abs(left)
        alone = int(size.diagonal().argmax())
        np.fill_diagonal(size, 0)
        pair = np.unravel_index(size.argmax(), size.shape)
        if size[pair] == 0:
            return above + int((left.diagonal() > 0).sum())
        pivot = [alone] if abs(left[alone, alone]) >= 0.64 * size[pair] else list(pair)
        above += int(left[alone, alone] > 0) if len(pivot) == 1 else 1  # a chosen pair has one positive and one negative
        rest = np.delete(np.arange(len(left)), pivot)
        rows = left[np.ix_(pivot, rest)]
        left = left[np.ix_(rest, rest)] - rows.T @ np.linalg.solve(left[np.ix_(pivot, pivot)], rows)
    return above


def _iterate(matrix: np.ndarray, start: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near `start` and its unit vector, orthogonal to the rows of `known`; `matrix` is scaled to 1."""
    vector = np.random.default_rng(len(known)).standard_normal(len(matrix))
    value, best = start, np.inf
    for step in range(60):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + _EPS) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector -= known.T @ (known @ vector)
            vector /= np.linalg.norm(vector)
        if step < 2:  # first turn towards the eigenvalue nearest to `start`
            continue
        value = float(vector @ matrix @ vector)
        miss = np.linalg.norm(matrix @ vector - value * vector)
        if miss >= best / 2 and best < 1e3 * len(matrix) * _EPS:
            break
        best = min(best, miss)
    return value, vector


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric positive matrix, falling, and their unit vectors as rows."""
    count = min(count, len(matrix))
    reach = np.abs(matrix).sum(axis=1).max()
    if not reach:
        return np.zeros(count), np.eye(len(matrix))[:count]
    matrix = matrix / reach
    counts = {-1.0: len(matrix), 1.01: 0}
    values, vectors = np.zeros(count), np.zeros((count, len(matrix)))
    for k in range(count):
        low = max(s for s, c in counts.items() if c > k)
        high = min(s for s, c in counts.items() if c <= k)
        while True:
            apart = counts[low] == k + 1 and counts[high] == k
            close = high - low <= 8 * _EPS  # equal eigenvalues are never apart
            if apart or close:
                value, vector = _iterate(matrix, (low + high) / 2, vectors[:k])
                if close or low <= value <= high:
                    break
            middle = (low + high) / 2
            counts[middle] = eigenvalues_above(matrix, middle)
            low, high = (middle, high) if counts[middle] > k else (low, middle)
        values[k], vectors[k] = value, vector
    return values * reach, vectors


@dataclass
class Whitening:
    """Principal components of the distinct vectors of one length."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Each vector's place along the components in standard deviations; NaN along those without any variance."""
        mean = np.array([s / self.n for s in self.sums])
        some = self.values > 1e-12 * self.trace
        spread = np.where(some, np.sqrt(np.where(some, self.values, 1)), np.nan)
        return (x - mean) @ self.vectors.T / spread

    def deviations(self, x: np.ndarray) -> np.ma.MaskedArray:
        """Sum of (n x - sums)² per vector, masked where it passes 64 bits."""
        gaps = x.view(np.uint64) * np.uint64(self.n) - np.array([s % 2 ** 64 for s in self.sums], np.uint64)
        rough = ((x * float(self.n) - np.array(self.sums, float)) ** 2).sum(axis=1)
        return np.ma.array((gaps * gaps).sum(axis=1, dtype=np.uint64).view(np.int64), mask=rough >= 2.0 ** 63)


def _scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in equally_long(whole)):
        x = np.clip(np.floor(rows_of(batch.column("vector")) * SCALE), -2.0 ** 63, 2.0 ** 63 - 1024).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), list_array(x.ravel(), np.full(len(x), x.shape[1]))], ["vec_id", "vector"])


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """`measure` of the vectors of each length, added up over all blocks of them."""
    def added(parts: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for length, total in parts:
            sums[length] = sums[length] + total if length in sums else total
        for length, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([length], pa.int32()), list_array(total, np.array([len(total)]))],
                                             ["length", "total"])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (rows_of(part.column("vector")) for whole in batches for part in equally_long(whole))
        return added((x.shape[1], measure(x)) for x in blocks)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added((length, total.values.to_numpy()) for b in batches
                     for length, total in zip(b.column("length").to_pylist(), b.column("total")))

    form = "length int, total array<double>"
    sums = vectors.mapInArrow(measured, form).repartition(MERGES).mapInArrow(merged, form)
    table = (sums.select("length", F.posexplode("total")).groupBy("length", "pos").agg(F.sum("col").alias("total"))
             .toPandas().sort_values(["length", "pos"]))
    return {int(length): rows["total"].to_numpy() for length, rows in table.groupby("length")}


def _parts(x: np.ndarray) -> np.ndarray:
    """The number of vectors and the sums of their components, these in three parts that stay exact in doubles."""
    low = (1 << _DIGITS) - 1
    parts = [x & low, x >> _DIGITS & low, x >> 2 * _DIGITS]
    return np.concatenate([[len(x)], *[p.sum(axis=0) for p in parts]]).astype(float)


def fit_whitening(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of each length among the distinct integer `vectors`, which are read three times.

    Only sums reach the driver, at most a square matrix per length.
    """
    models: dict[int, Whitening] = {}
    for length, total in _totals(vectors, _parts).items():
        parts = total[1:].reshape(3, length)
        sums = [sum(int(p) << i * _DIGITS for i, p in enumerate(column)) for column in parts.T]
        models[length] = Whitening(int(total[0]), sums, np.zeros(0), np.zeros((0, length)), 0.0)
    middles = {length: np.array([round(s / m.n) for s in m.sums], float) for length, m in models.items()}

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - middles[x.shape[1]]
        return (centred.T @ centred).ravel()

    for length, total in _totals(vectors, products).items():
        model = models[length]
        rest = np.array([s - int(c) * model.n for s, c in zip(model.sums, middles[length])], float) / model.n
        covariance = total.reshape(length, length) / model.n - np.outer(rest, rest)
        model.trace = float(np.trace(covariance))
        model.values, model.vectors = leading_eigenvectors((covariance + covariance.T) / 2, components)

    def spread(x: np.ndarray) -> np.ndarray:
        white = models[x.shape[1]].whiten(x)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    for length, total in _totals(vectors, spread).items():
        model, k = models[length], len(models[length].values)
        mean = total[:k] / model.n
        miss = np.abs(total[k:].reshape(k, k) / model.n - np.outer(mean, mean) - np.eye(k))
        model.identity_error = float(np.nanmax(miss)) if not np.isnan(miss).all() else 0.0
    return models


def whiten_vectors(rows: DataFrame, components: int = 4) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained and identity_error of every usable row of `rows`.

    `rows` has vec_id and embedding; other columns are ignored. Rows whose vector
    is NULL, empty or holds a NULL, NaN or infinite component are left out. Components are
    multiplied by 256 and rounded down. The covariance is taken over the n distinct
    vectors, so copies weigh nothing. `whitened` is the row's place along each of
    the first `components` principal components in standard deviations, NULL where
    the vectors do not vary; explained is that component's share of the variance,
    and identity_error how far the covariance of all whitened vectors is from
    the identity. deviation is the sum of (n x - sums)², NULL beyond 64 bits.
    Vectors of different lengths are whitened apart from each other.
    """
    scratch = Scratch(rows.sparkSession, "whitening")
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(finite & (F.size(vector) > 0))
    scaled = usable.mapInArrow(_scaled, "vec_id long, vector array<long>")
    models = fit_whitening(scratch.save(scaled.select("vector").distinct()), components)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in equally_long(whole)):
            x = rows_of(batch.column("vector"))
            model, count = models[x.shape[1]], len(models[x.shape[1]].values)
            every = np.repeat(np.arange(len(x)), count)
            deviation, white = model.deviations(x)[every], model.whiten(x).ravel()
            share = model.values / model.trace if model.trace else np.zeros(count)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(every)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(every), model.n)), pa.array(deviation.data, mask=np.ma.getmaskarray(deviation)),
                pa.array(white, mask=np.isnan(white)), pa.array(np.tile(share, len(x))),
                pa.array(np.full(len(every), model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return scaled.mapInArrow(whitened, "vec_id long, component int, n long, deviation long, whitened double, "
                                       "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along the four leading principal components."""
    return whiten_vectors(read_table(spark, tables_dir, "embeddings"))
