"""Whitening of embedding vectors.

The vectors' centred scatter is summed over the cluster and factored by a
pivoted Cholesky decomposition.  One-sided Jacobi rotations then make the
columns of the triangular factor orthogonal: their squared norms are the
eigenvalues of the covariance, and the normalised columns its components.

Entries are rounded down to multiples of 1 / ``scale`` and summed as whole
numbers, so the mean is exact and does not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.frames import sum_arrays

#: Rows that are worked on at once.
_ROWS = 4096
_LARGEST = float(1 << 40)


@dataclass
class Whitening:
    """The mean (``whole`` + ``part``), the unit ``components`` as columns with their ``eigenvalues``, and the covariance's trace."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less the mean; its whole part goes first, so large values lose no digits."""
        whole = self.sums // max(self.n, 1)
        return (x - whole) - (self.sums - self.n * whole) / max(self.n, 1)

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.eigenvalues))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` (dimensions x rank) with factor @ factor.T equal to the positive semidefinite ``matrix``.

    Each step takes the largest remaining diagonal entry; rows in the order
    of the pivots would make the factor triangular.
    """
    left, factor = np.diag(matrix).astype(float), np.zeros(matrix.shape)
    least = len(matrix) * np.finfo(float).eps * left.max(initial=0)
    for k in range(len(matrix)):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == 0] = 0  # rows that were pivots before
        factor[:, k] = column
        left = np.maximum(left - column ** 2, 0)
        left[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; a round of a tournament rotates disjoint pairs at once."""
    g = np.hstack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order, half = np.arange(g.shape[1]), g.shape[1] // 2
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(order) - 1):
            p, q = order[:half], order[half:][::-1]
            a, b = g[:, p], g[:, q]
            alpha, beta, gamma = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            size = np.sqrt(alpha * beta)
            turn = np.abs(gamma) > 1e-16 * size
            worst = max(worst, np.max(np.abs(gamma[turn]) / size[turn], initial=0))
            zeta = np.divide(beta - alpha, 2 * gamma, out=np.zeros(half), where=turn)
            t = np.where(turn, np.where(zeta < 0, -1, 1) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            cos = 1 / np.hypot(1, t)
            g[:, p], g[:, q] = cos * (a - t * b), cos * (b + t * a)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 1e-15:
            break
    return g


def eigen(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` components (as columns) with eigenvalues above zero, largest first; each one's largest entry is positive."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.sqrt((columns ** 2).sum(axis=0))
    chosen = np.argsort(-norms, kind="stable")[:min(most, int(np.sum(norms > 0)))]
    found = columns[:, chosen] / norms[chosen]
    signs = np.sign(found[np.argmax(np.abs(found), axis=0), np.arange(len(chosen))])
    return found * signs, norms[chosen] ** 2


def _summed(whole: DataFrame, work: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: str) -> np.ndarray:
    """The sum of ``work`` over all vectors, some rows at a time."""
    def of(batch: pa.RecordBatch) -> np.ndarray:
        parts = (batch.column("x").slice(at, _ROWS) for at in range(0, len(batch), _ROWS))
        return sum((work(part.flatten().to_numpy().reshape(len(part), -1)).ravel() for part in parts), np.zeros(int(np.prod(shape)), kind))

    return sum_arrays(whole, of, int(np.prod(shape)), kind).reshape(shape)


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``x``, the whole numbers floor(scale * entry), for every usable vector.

    Vectors that are null or hold a null or non-finite entry are left out, as
    are those with an entry beyond 2 ** 40 / scale and those whose length is
    not the most common one (of equally common lengths, the larger counts).
    """
    entries = F.col("embedding").cast("array<double>")
    usable = vectors.select("vec_id", entries.alias("entries")).where(
        F.forall("entries", lambda c: F.coalesce(F.abs(c * scale) < _LARGEST, F.lit(False))) & (F.size("entries") > 0))
    length = usable.groupBy(F.size("entries").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (usable.where(F.size("entries") == (length.length if length else 0))
            .select("vec_id", F.transform("entries", lambda c: F.floor(c * scale)).alias("x")))


def fit_whitening(whole: DataFrame, most: int = 32) -> Whitening:
    """Fit mean and components to the result of ``whole_vectors``; the driver gets one matrix of the vectors' width."""
    first = whole.first()
    if first is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    width = len(first.x)
    counted = _summed(whole, lambda x: np.append(x.sum(axis=0), len(x)), (width + 1,), "<i8")
    model = Whitening(int(counted[-1]), counted[:-1], np.zeros((width, 0)), np.zeros(0), 0.0)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = model.centred(x)
        return centred.T @ centred

    covariance = _summed(whole, scatter, (width, width), "<f8") / model.n
    components, eigenvalues = eigen(covariance, most)
    return Whitening(model.n, model.sums, components, eigenvalues, float(np.trace(covariance)))


def identity_error(whole: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of all whitened vectors and the identity matrix."""
    width = len(model.eigenvalues)
    if not width:
        return 0.0

    def scatter(x: np.ndarray) -> np.ndarray:
        white = model.whitened(x)
        return white.T @ white

    return float(np.max(np.abs(_summed(whole, scatter, (width, width), "<f8") / model.n - np.eye(width))))


def whiten(whole: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` for every row of the result of ``whole_vectors``.

    ``deviation`` is the exact sum over dimensions of (n * x - sum of x)
    squared, ``whitened`` the vector's coordinates along the components, each
    of variance 1.  Repeated rows give the same result each.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part.slice(at, _ROWS) for part in batches for at in range(0, len(part), _ROWS)):
            x = batch.column("x").flatten().to_numpy().reshape(len(batch), -1)
            # Squares that do not fit into 64 bits are added up as Python's whole numbers.
            fits = int(np.abs(x).max(initial=0)) * model.n * 2 * int(np.sqrt(x.shape[1]) + 1) < 1 << 31
            far = model.n * (x if fits else x.astype(object)) - model.sums
            white = model.whitened(x)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([str(d) for d in (far * far).sum(axis=1)]), pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))],
                names=["vec_id", "deviation", "whitened"])

    schema = whole.select("vec_id", F.lit("").alias("deviation"), F.array(F.lit(0.0)).alias("whitened")).schema
    return whole.mapInArrow(rows, schema).withColumn("deviation", F.col("deviation").cast("decimal(38,0)"))


def whitened_vectors(vectors: DataFrame, most: int = 32) -> tuple[DataFrame, Whitening, float]:
    """Whiten all usable vectors of ``vectors`` (``vec_id``, ``embedding``; other columns are ignored).

    Returns the result of ``whiten``, the fitted model and the identity
    error.  See ``whole_vectors`` for the rows that are left out.  Without
    usable vectors the result is empty; if all are equal there are no components.
    The vectors are read again for each step and never shuffled.
    """
    whole = whole_vectors(vectors)
    model = fit_whitening(whole, most)
    return whiten(whole, model), model, identity_error(whole, model)
