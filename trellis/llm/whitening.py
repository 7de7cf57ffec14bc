"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Vectors are first put on a grid of whole numbers, and each different one counts
once, so copies don't pull the components towards themselves.  The tasks add up
the scatter of the centred vectors.  Its pivoted Cholesky factor L is then
turned column against column until all columns are orthogonal (one-sided
Jacobi).  As the scatter is L times its transpose, the squared lengths of the
turned columns are the eigenvalues, and the columns at unit length are the
components.  Working on L instead of the scatter keeps small eigenvalues
accurate.

Only sums over the vectors reach the driver: as many numbers as a vector has
entries, squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.sources.stages import checkpoint

#: Steps of the grid in a unit, and what is added to keep its numbers positive.
STEPS, SHIFT = 64, 1_000_000


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """L with L @ L.T = ``matrix``, taking the largest remaining diagonal entry first; it has as many columns as the rank."""
    rest, columns = matrix.astype(np.float64).copy(), []
    least = len(matrix) * np.finfo(float).eps * max(np.diag(rest).max(initial=0.0), 0.0)
    while len(columns) < len(matrix):
        i = int(np.diag(rest).argmax())
        if rest[i, i] <= least:
            break
        column = rest[:, i] / np.sqrt(rest[i, i])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[i, :] = rest[:, i] = 0.0
    return np.stack(columns, axis=1) if columns else np.empty((len(matrix), 0))


def turn_apart(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated against each other until all are orthogonal, longest first."""
    width = factor.shape[1]
    a = np.hstack([factor, np.zeros((len(factor), width % 2))]).T.copy()
    order = np.arange(len(a))
    for _ in range(sweeps if width > 1 else 0):
        turned = False
        # As in a tournament, every round pairs all columns, and each two meet once in a sweep.
        for _ in range(len(a) - 1):
            p, q = order[: len(a) // 2], order[len(a) // 2 :][::-1]
            one, other = a[p], a[q]
            alpha, beta, gamma = (one * one).sum(axis=1), (other * other).sum(axis=1), (one * other).sum(axis=1)
            skew = np.abs(gamma) > 1e-15 * np.sqrt(alpha * beta)
            if skew.any():
                turned = True
                zeta = (beta - alpha)[skew] / (2 * gamma[skew])
                tangent = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1, zeta))
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                a[p[skew]] = cosine[:, None] * one[skew] - sine[:, None] * other[skew]
                a[q[skew]] = sine[:, None] * one[skew] + cosine[:, None] * other[skew]
            order = np.concatenate((order[:1], order[-1:], order[1:-1]))
        if not turned:
            break
    lengths = np.sqrt((a * a).sum(axis=1))
    return a[np.argsort(-lengths, kind="stable")[:width]].T


@dataclass
class Whitening:
    """n different vectors with their sums, and the components (one per column) with their eigenvalues."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened values of rows of grid numbers."""
        whole, part = np.divmod(self.sums, self.n)
        return ((x - whole) - part / self.n) @ self.components / np.sqrt(self.eigenvalues)


def on_grid(column: pa.ListArray) -> np.ndarray:
    """Rows of whole numbers from a column of vectors of one length."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(vectors: DataFrame, rows_of, size: int) -> np.ndarray:
    """Sum over all batches of the matrices (``size`` x ``size``) that ``rows_of`` gives for a batch of grid numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            total += rows_of(on_grid(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(size * size)
    for cell in cells:
        out[cell.cell] = cell.value
    return out.reshape(size, size)


def fit(vectors: DataFrame, most: int = 16) -> Whitening | None:
    """Fit on ``vectors`` (x, an array of grid numbers, all of one length), each a different one; None without any."""
    sums = vectors.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s"), F.count("*").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    n, s = sums[0].n, np.array([r.s for r in sums], np.int64)
    # Centred on whole numbers, the products are exact; what the means differ from them is taken off at the end.
    middle = (s + n // 2) // n
    rest = (s - n * middle) / n
    centred = lambda x: (x - middle).astype(np.float64)
    covariance = _summed(vectors, lambda x: centred(x).T @ centred(x), len(s)) / n - np.outer(rest, rest)
    turned = turn_apart(pivoted_cholesky(covariance))[:, :most]
    lengths = np.sqrt((turned * turned).sum(axis=0))
    model = Whitening(n, s, turned / lengths, lengths**2, float(np.trace(covariance)))
    if len(lengths):
        whitened = _summed(vectors, lambda x: model.project(x).T @ model.project(x), len(lengths)) / n
        model.identity_error = float(np.abs(whitened - np.eye(len(lengths))).max())
    return model


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Whitened components of every row of ``vectors`` (vec_id, embedding; other columns are ignored).

    Returns for each row and component: vec_id, component (from 1, by falling
    eigenvalue, at most ``most``), n (different vectors fitted on), deviation
    (exact sum over the entries of (n * x - their sum) squared, x being the
    entry on the grid), whitened, explained (share of the whole variance) and
    identity_error (largest entry by which the covariance of the whitened
    vectors differs from the identity).

    Vectors that are null or hold null or non-finite numbers are left out.
    Repeated rows are whitened each time but fitted once.  Vectors of different
    lengths are fitted apart.  There are no more components than directions in
    which the vectors vary, so equal vectors, empty ones and an empty table
    give no rows.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size("embedding") > 0)
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    rows = checkpoint(vectors.where(sound).select(F.col("vec_id").cast("long"), grid.alias("x")), "whitening-rows")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    result = vectors.sparkSession.createDataFrame([], schema)

    def of_length(length: int) -> DataFrame | None:
        own = rows.where(F.size("x") == length)
        model = fit(checkpoint(own.select("x").distinct(), "whitening-fit"), most)
        if model is None or not len(model.eigenvalues):
            return None
        size = len(model.eigenvalues)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = on_grid(batch.column("x"))
                deviation = ((model.n * x - model.sums) ** 2).sum(axis=1)
                columns = [
                    np.repeat(batch.column("vec_id").to_numpy(zero_copy_only=False), size),
                    np.tile(np.arange(1, size + 1, dtype=np.int32), len(x)),
                    np.full(len(x) * size, model.n),
                    np.repeat(deviation, size),
                    model.project(x).ravel(),
                    np.tile(model.eigenvalues / model.trace, len(x)),
                    np.full(len(x) * size, model.identity_error),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

        return own.where("vec_id is not null").mapInArrow(run, schema)

    names = result.columns
    for row in rows.groupBy(F.size("x").alias("length")).count().collect():
        part = of_length(row.length)
        result = result.unionByName(part) if part is not None else result
    return result
