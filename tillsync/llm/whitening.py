"""Whitening of embeddings by their leading principal components.

The leading eigenvectors of the covariance are found by filtered subspace iteration. The data are only
ever multiplied with a thin block of vectors: each task centres its rows, adds up XᵀXQ, and the sums of
all tasks are added in Spark, so the covariance itself is never formed. Between two orthogonalisations a
Chebyshev polynomial damps the unwanted part of the spectrum. A Rayleigh-Ritz step then gives the
eigenpairs, which are accepted once their residuals vanish to double precision.

Entries are first put on a grid of whole numbers, so that means and deviations are exact.

Defined results: vectors that are null or hold null or non-finite entries are dropped, as are vectors
whose length is not the most common one; components without variance are left out; an empty table gives
no rows; repeated rows count each; other columns are ignored whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.common import map_batches, stored, table

GRID, SHIFT = 1024, 100_000
#: Vectors that are iterated for each wanted component, and the degree of the polynomial.
BLOCK, DEGREE = 3, 10
#: Residuals relative to the largest eigenvalue, and the most multiplications with the data.
TOLERANCE, MAX_PASSES = 1e-12, 600


@dataclass
class Whitening:
    """What is needed to whiten a vector of the grid."""

    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) @ self.vectors / np.sqrt(self.values)


def on_grid(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """The id and ``x``, the whole-numbered vector, of every usable row."""
    good = vectors.select(F.col(id_column).alias("id"), F.col(column).alias("v")).where(
        F.forall("v", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))))
    rows = stored(good.select("id", F.transform("v", lambda c: F.floor(c.cast("double") * GRID)
                                                .cast("long") + SHIFT).alias("x")), "grid")
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("x") == (sizes["size"] if sizes else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of what ``part`` gives for a batch, flattened."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(b.column(0))) for b in batches if b.num_rows)
        flat = np.ravel(total) if np.ndim(total) else np.empty(0, float if kind == "double" else int)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)),
                                          pa.array(flat)], ["at", "value"])

    found = (rows.select("x").mapInArrow(run, f"at int, value {kind}")
             .groupBy("at").agg(F.sum("value").alias("value")).collect())
    out = np.zeros(len(found), float if kind == "double" else object)
    for row in found:
        out[row["at"]] = row["value"]
    return out


def ritz(basis: np.ndarray, image: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Approximate eigenvalues in a subspace, falling, with their vectors, images and residuals."""
    small = basis.T @ image
    values, turn = np.linalg.eigh((small + small.T) / 2)
    values, turn = values[::-1], turn[:, ::-1]
    vectors, images = basis @ turn, image @ turn
    return values, vectors, images, np.linalg.norm(images - vectors * values, axis=0)


def filtered(multiply: Callable[[np.ndarray], np.ndarray], vectors: np.ndarray, images: np.ndarray,
             low: float, high: float, top: float, degree: int) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, small on [low, high], applied to the vectors.

    ``images`` are the vectors' products with the covariance. The three-term recurrence is scaled by
    the polynomial's value at ``top``, so nothing overflows.
    """
    half, middle = max((high - low) / 2, 1e-6 * top), (high + low) / 2
    first = scale = half / (top - middle)
    before, now = vectors, (images - middle * vectors) * scale / half
    for _ in range(degree - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (2 * following / half * (multiply(now) - middle * now)
                            - scale * following * before)
        scale = following
    return now


def fit(rows: DataFrame, n_components: int = 8, seed: int = 0) -> Whitening | None:
    """The whitening of all rows of :func:`on_grid`; ``None`` without rows."""
    counted = summed(rows, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(counted) or not counted[-1]:
        return None
    sums, n = [int(s) for s in counted[:-1]], int(counted[-1])
    mean, width = np.array([s / n for s in sums]), len(sums)
    passes = 0

    def multiply(block: np.ndarray) -> np.ndarray:
        nonlocal passes
        passes += 1

        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return summed(rows, part).reshape(block.shape) / n

    trace = float(summed(rows, lambda x: np.array([((x - mean) ** 2).sum()]))[0]) / n
    columns = min(width, BLOCK * n_components)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, columns)))[0]
    image = multiply(basis)
    if columns < width:  # the block and its image together tell where the spectrum ends
        more = np.linalg.qr(np.hstack([basis, image]))[0][:, columns:2 * columns]
        basis, image = np.hstack([basis, more]), np.hstack([image, multiply(more)])
    values, vectors, images, errors = ritz(basis, image)
    low = max(0.0, values[-1] - errors[-1])
    kept = min(n_components, width)
    while errors[:kept].max() > TOLERANCE * max(values[0], 1e-300) and columns < width:
        if passes > MAX_PASSES:
            raise ArithmeticError(f"components not settled: residuals {errors[:kept]}")
        vectors, images = vectors[:, :columns], images[:, :columns]
        block = filtered(multiply, vectors, images, low, values[columns - 1], values[0], DEGREE)
        basis = np.linalg.qr(block)[0]
        values, vectors, images, errors = ritz(basis, multiply(basis))
        low = min(low, max(0.0, values[-1] - errors[-1]))
    kept = int((values[:kept] > 1e-12 * max(trace, 1e-300)).sum())
    return Whitening(n, sums, trace, values[:kept], vectors[:, :kept])


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """How far the whitened rows' covariance is from the identity, by its largest entry."""
    k = len(fitted.values)

    def part(x: np.ndarray) -> np.ndarray:
        white = fitted.apply(x)
        return np.vstack([white.T @ white, white.sum(axis=0)])
    found = summed(rows, part).reshape(k + 1, k) / fitted.n
    return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max()) if k else 0.0


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Per row the sum of (n*x - sum)**2, exact; null beyond 64 bits."""
    bound = max((abs(n * int(e) - s) for row in (x.min(axis=0), x.max(axis=0))
                 for e, s in zip(row, sums, strict=True)), default=0)
    wide = bound * bound * len(sums) >= 2 ** 63
    away = x.astype(object if wide else np.int64) * n - np.array(sums, object if wide else np.int64)
    return [int(v) if v < 2 ** 63 else None for v in (away * away).sum(axis=1)]


def whiten(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding",
           n_components: int = 8) -> DataFrame:
    """A row for every usable vector and component, with the component's share of the variance."""
    rows = on_grid(vectors, id_column, column)
    fitted = fit(rows, n_components)
    error = identity_error(rows, fitted) if fitted else None
    id_type = vectors.schema[id_column].dataType.simpleString()

    def project(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        k = len(fitted.values) if fitted else 0
        if not k or not batch.num_rows:
            return None
        x = matrix(batch.column("x"))
        row = np.repeat(np.arange(len(x)), k)
        return pa.RecordBatch.from_arrays([
            batch.column("id").take(pa.array(row)),
            pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
            pa.array(np.full(len(row), fitted.n)),
            pa.array(deviations(x, fitted.n, fitted.sums), pa.int64()).take(pa.array(row)),
            pa.array(fitted.apply(x).ravel()),
            pa.array(np.tile(fitted.values / fitted.trace, len(x))),
            pa.array(np.full(len(row), error))],
            [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_batches(rows, project, f"`{id_column}` {id_type}, component int, n long, "
                       "deviation long, whitened double, explained double, identity_error double")


def whitening_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings, whitened by their first eight components."""
    return whiten(table(spark, base_dir, "embeddings"))
