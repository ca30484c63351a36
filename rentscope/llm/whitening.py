"""Whitening of embeddings: uncorrelated coordinates of unit variance along the directions of most variance.

The covariance is summed on Spark.  Its eigenvectors are first computed in
single precision and then corrected by iterations of matrix products in double
precision, after Ogita and Aishima, each of which about doubles the number of
right digits.  Eigenvalues too close to be told apart in this way are solved
again within the small space that their vectors span.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

MOST_ROUNDS = 12
# Eigenvalues nearer than this, relative to the largest, are always solved together.
CLOSE = 1e-6


def all_finite(vector: Column) -> Column:
    """Whether a vector is there and every entry is a number; an empty one counts as well."""
    infinite = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double"))
                               & (F.abs(c.cast("double")) != infinite)), F.lit(False))


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has finite entries only and the length that most such vectors have (ties: the greater)."""
    finite = rows.filter(all_finite(F.col(column)))
    lengths = finite.groupBy(F.size(column).alias("length")).count()
    return finite.filter(F.size(column) == F.lit(lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix of doubles."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def _total(rows: DataFrame, column: str, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of what ``measure`` gives for a matrix of them, an array of one length for all.

    Tasks add up their own vectors; only these sums are shuffled, and one array reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["parts"])

    parts = rows.select(column).mapInArrow(add, "parts array<double>").select(F.posexplode("parts"))
    return np.array([r.total for r in parts.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()])


def covariance(rows: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of vectors, the sum of each entry over them, and the entries' covariance (divisor: that number).

    Sums of whole numbers are exact below 2^53.  The vectors are centred before they are multiplied, so a mean far
    from zero costs no precision.  Without vectors, the sums and the covariance have no entries.
    """
    found = _total(rows, column, lambda x: np.append(x.sum(0), len(x)))
    if not len(found):
        return 0, np.zeros(0), np.zeros((0, 0))
    sums, n = found[:-1], int(found[-1])

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x * n - sums) / n
        return (centred.T @ centred).ravel()

    return n, sums, _total(rows, column, products).reshape(len(sums), -1) / n if len(sums) else np.zeros((0, 0))


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from the largest down, and their unit vectors as columns."""
    if not matrix.any():
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / np.abs(matrix).max()
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.float64)
    before = np.inf
    for _ in range(MOST_ROUNDS):
        vectors, change = _corrected(scaled, vectors)
        if before / 2 <= change < 1e-8:  # nothing is left but rounding
            break
        before = change
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """One round: better vectors, and the size of the correction."""
    vectors, group = _solve_clusters(matrix, vectors)
    values, products, lacking = _measured(matrix, vectors)
    together = group == group[:, None]
    gaps = values - values[:, None]
    correction = np.where(together, lacking / 2, (products + values * lacking) / np.where(together, 1, gaps))
    return vectors + vectors @ correction, float(np.abs(correction).max())


def _measured(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Eigenvalues by these vectors, the matrix in their coordinates, and what they lack to be orthonormal."""
    products, lengths = vectors.T @ matrix @ vectors, vectors.T @ vectors
    return np.diag(products) / np.diag(lengths), (products + products.T) / 2, np.eye(len(matrix)) - lengths


def _solve_clusters(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve vectors of close eigenvalues again within the space they span; also return each vector's cluster."""
    values, products, lacking = _measured(matrix, vectors)
    largest = np.abs(values).max()
    error = np.linalg.norm(products - np.diag(values)) + largest * np.linalg.norm(lacking)
    order = np.argsort(values)
    parted = np.diff(values[order]) > max(2 * error, CLOSE * largest)
    group = np.empty(len(values), np.int64)
    group[order] = np.concatenate([[0], np.cumsum(parted)])
    vectors = vectors.copy()
    for members in np.split(order, np.flatnonzero(parted) + 1):
        if len(members) > 1:
            space = np.linalg.qr(vectors[:, members])[0]
            middle = values[members].mean()  # taken out, so that the small differences keep their digits
            vectors[:, members] = space @ np.linalg.eigh(space.T @ (matrix @ space - middle * space))[1]
    return vectors, group


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: size and sums of the vectors it was fitted to, and a column per component."""
    count: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def whiten(self, vector: Column) -> Column:
        """The coordinates of a vector, an array with an entry per component."""
        count, sums, scaled = self.count, self.sums, self.components / np.sqrt(self.eigenvalues)

        @F.arrow_udf(ArrayType(DoubleType()))
        def coordinates(vectors: pa.Array) -> pa.Array:
            found = (_matrix(vectors) * count - sums) / count @ scaled
            ends = np.arange(len(found) + 1, dtype=np.int32) * scaled.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

        return coordinates(vector)


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Learn the whitening along at most so many components, by falling variance, from usable vectors.

    Directions in which the vectors don't differ have no variance to scale and are left out, so equal vectors, or
    none, give no component.  ``explained`` is each component's share of the whole variance.
    """
    count, sums, spread = covariance(vectors, column)
    values, directions = eigenvectors(spread)
    real = np.flatnonzero(values > len(values) * np.finfo(float).eps * max(values, default=0))[:components]
    return Whitening(count, sums, values[real], directions[:, real], values[real] / max(np.trace(spread), 5e-324))


def identity_error(rows: DataFrame, whitened: str) -> float:
    """How far the covariance of whitened vectors is from that of uncorrelated entries of unit variance."""
    _, _, spread = covariance(rows, whitened)
    return float(np.abs(spread - np.eye(len(spread))).max(initial=0))
