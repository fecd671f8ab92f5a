"""Whitening embeddings: uncorrelated components of variance one.

The components come from the triangular factor R of the centred rows, not from
their covariance, whose rounding errors would be squared.  R is found by
shifted CholeskyQR.  A pass over the rows sums up their Gram matrix, its
Cholesky factor turns them into nearly orthogonal rows through a triangular
solve, and the next pass starts from these, until they are orthogonal.  The
product of the factors is R, and its singular vectors are the components.

Every pass adds up one small matrix per task; the rows never move.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Passes that orthogonalise; three are enough unless the rows have less than full rank.
MAX_PASSES = 6
#: Components whose variance is a smaller share of the largest one are rounding errors.
MIN_SHARE = 1e-13

_EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """``(row - origin - mean) @ components / sqrt(variances)`` whitens a row."""

    n: int
    origin: np.ndarray  # whole numbers near the mean, so that the first subtraction is exact
    offset: np.ndarray  # sum over all rows of row - origin
    components: np.ndarray  # unit columns by falling variance
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.origin) * self.n - self.offset) / self.n

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ (self.components / np.sqrt(self.variances))


def usable(vector: Column) -> Column:
    """Whether the vector is there and all of its entries are finite numbers."""
    value = vector.cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(value) > 0) & finite, F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def total(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` (a matrix) over all blocks of rows of the only column."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if batch.num_rows:
                part = measure(matrix(batch.column(0)))
                sums = part if sums is None else sums + part
        if sums is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(sums)), pa.int32()),
                                              "sums": pa.array(sums.tolist(), pa.list_(pa.float64()))})

    parts = vectors.mapInArrow(blocks, "row int, sums array<double>")
    sums = (parts.select("row", F.posexplode("sums").alias("column", "value"))
            .groupBy("row", "column").agg(F.sum("value").alias("value")).toPandas())
    result = np.zeros((sums["row"].max() + 1, sums["column"].max() + 1) if len(sums) else (0, 0))
    result[sums["row"], sums["column"]] = sums["value"]
    return result


def solve_rows(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows @ inverse(factor)`` for an upper triangular factor, column by column."""
    solved = np.empty_like(rows)
    for j in range(rows.shape[1]):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def triangular_factor(gram: Callable[[list[np.ndarray]], np.ndarray], n: int, size: int) -> np.ndarray:
    """R of the rows whose Gram matrix, after solving with the given factors, is ``gram(factors)``."""
    factors: list[np.ndarray] = []
    for _ in range(MAX_PASSES):
        products = gram(factors)
        if factors and np.abs(products - np.eye(size)).max() <= 10 * size * _EPS:
            break
        # The first factor is shifted so that it exists for rows of any condition.
        shift = 11 * size * (n + size + 1) * _EPS * np.linalg.norm(products, 2) if not factors else 0.0
        while True:
            try:
                factor = np.linalg.cholesky(products + shift * np.eye(size)).T
                break
            except np.linalg.LinAlgError:  # not of full rank
                shift = max(100 * shift, size * _EPS * np.trace(products))
        factors.append(factor)
    result = np.eye(size)
    for factor in factors:
        result = factor @ result
    return result


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit the whitening of the only column, whose vectors are all usable and of one length.

    None if there are no rows or all are equal.
    """
    sums = total(vectors, lambda rows: np.vstack([rows.sum(axis=0), np.full(rows.shape[1], float(len(rows)))]))
    if not sums.size:
        return None
    n, size = int(sums[1, 0]), sums.shape[1]
    origin = np.rint(sums[0] / n)
    offset = total(vectors, lambda rows: (rows - origin).sum(axis=0, keepdims=True))[0]
    start = Whitening(n, origin, offset, np.eye(size), np.ones(size), 0.0)

    def gram(factors: list[np.ndarray]) -> np.ndarray:
        def products(rows: np.ndarray) -> np.ndarray:
            rows = start.centred(rows)
            for factor in factors:
                rows = solve_rows(rows, factor)
            return rows.T @ rows
        return total(vectors, products)

    if not np.any(first := gram([])):
        return None
    factor = triangular_factor(lambda factors: gram(factors) if factors else first, n, size)
    _, values, components = np.linalg.svd(factor)
    variances = values ** 2 / n
    kept = variances > MIN_SHARE * variances[0]
    return start._replace(components=components.T[:, kept], variances=variances[kept], total_variance=variances.sum())


def whitened(vectors: DataFrame, id_column: str, column: str, components: int = 32) -> DataFrame:
    """Whitened components of every usable vector: one row per vector and component.

    Vectors that are null, empty or hold null or non-finite entries get no
    rows, nor do those of another length than most (the longest of these on
    a tie).  All others are fitted and returned, repeated rows and ids too.
    Components without variance are left out, so vectors of lower rank, and
    one or no vector, give fewer rows or none.

    ``deviation`` is the squared distance from the mean times the square of
    ``n``, exact for whole numbers and null if it does not fit a bigint.
    ``explained`` is the component's share of the variance.
    ``identity_error`` is how far the covariance of what is returned is from
    the identity at most.
    """
    rows = vectors.select(F.col(id_column), F.col(column).alias("vector")).where(usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("vector") == (common["size"] if common else 0))
    values = rows.select(F.col("vector").cast("array<double>"))
    fit = fit_whitening(values)
    kind = (f"{id_column} {vectors.schema[id_column].dataType.simpleString()}, component int, n bigint, "
            "deviation bigint, whitened double, explained double, identity_error double")
    if fit is None:
        return vectors.sparkSession.createDataFrame([], kind)
    fit = fit._replace(components=fit.components[:, :components], variances=fit.variances[:components])
    covariance = total(values, lambda block: fit(block).T @ fit(block)) / fit.n
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    count = len(fit.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = matrix(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(np.arange(len(block)), count))),
                     pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(block))),
                     pa.array(np.full(len(block) * count, fit.n)),
                     pa.array([d for d in deviations(block, fit) for _ in range(count)], pa.int64()),
                     pa.array(fit(block).ravel()),
                     pa.array(np.tile(fit.variances / fit.total_variance, len(block))),
                     pa.array(np.full(len(block) * count, error))],
                    names=[f.split()[0] for f in kind.split(", ")])

    return rows.select(id_column, F.col("vector").cast("array<double>")).mapInArrow(project, kind)


def deviations(rows: np.ndarray, fit: Whitening) -> list[int | None]:
    """``n`` squared times the squared distance from the mean, in whole numbers."""
    shifted = np.rint((rows - fit.origin) * fit.n - fit.offset)
    if rows.shape[1] * np.abs(shifted).max() ** 2 < 2 ** 62:
        return (shifted.astype(np.int64) ** 2).sum(axis=1).tolist()
    exact = [sum(int(x) ** 2 for x in row) for row in shifted]
    return [d if d < 2 ** 63 else None for d in exact]
