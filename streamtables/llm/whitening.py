"""Whitening vectors: uncorrelated components of variance one, largest variance first.

The centred scatter matrix is summed by Spark, a small square for each task. Its pivoted
Cholesky factor goes through one-sided Jacobi rotations until its columns are orthogonal; their
squared norms are then the eigenvalues and their directions the components. The scatter matrix
itself is never squared or diagonalised, which keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtables.llm.graph import saved

COMPONENTS = 32
#: Sizes up to this can be multiplied by any number of rows that a table may have.
LARGEST = float(1 << 40)


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """The entries as whole numbers, floor(scale * entry) + offset; null unless all are usable.

    A null, an entry that is null or not finite, or one beyond 2^40 makes the vector null.
    """
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST / scale, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def column_sums(vectors: DataFrame, dims: int) -> tuple[int, list]:
    """Number of rows and the exact sum of each entry of the column ``x``."""
    row = vectors.agg(F.count("*").alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(dims)]).alias("sums")).first()
    return row["n"], row["sums"]


def covariance(vectors: DataFrame, dims: int, n: int, sums: list) -> np.ndarray:
    """Covariance of the entries of ``x`` with divisor ``n``, centred before multiplying."""
    total = np.array(sums)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        square = np.zeros((dims, dims))
        for batch in batches:
            centred = (n * matrix(batch.column(0), dims) - total) / n
            square += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims * dims)), pa.array(square.ravel())], names=["cell", "part"])

    cells = vectors.select("x").mapInArrow(scatter, "cell bigint, part double").groupBy("cell").agg(F.sum("part").alias("v")).collect()
    out = np.zeros(dims * dims)
    for c in cells:
        out[c["cell"]] = c["v"]
    return out.reshape(dims, dims) / n


def pivoted_cholesky(v: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to ``v``, a column for each step until nothing is left."""
    left, columns = v.copy(), []
    least = np.trace(v) * len(v) * np.finfo(float).eps
    for _ in range(len(v)):
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= least:
            break
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        columns.append(column)
        left -= np.outer(column, column)
    return np.array(columns).T.reshape(len(v), len(columns))


def jacobi_columns(factor: np.ndarray) -> np.ndarray:
    """The factor rotated until its columns are orthogonal, longest first.

    Each turn rotates pairs that share no column, all at once; a sweep meets every pair.
    """
    a = np.column_stack([factor, np.zeros(len(factor))]) if factor.shape[1] % 2 else factor.copy()
    order, half = np.arange(a.shape[1]), a.shape[1] // 2
    for _ in range(60):
        worst = 0.0
        for _ in range(max(1, len(order) - 1)):
            p, q = order[:half], order[half:][::-1]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            turn = np.abs(xy) > 1e-15 * np.sqrt(xx * yy)
            worst = max(worst, float(np.max(np.abs(xy[turn]) / np.sqrt(xx * yy)[turn], initial=0.0)))
            zeta = (yy - xx) / np.where(turn, 2 * xy, 1.0)
            t = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.sqrt(1 + zeta * zeta)), 0.0)
            c = 1 / np.sqrt(1 + t * t)
            a[:, p], a[:, q] = c * x - c * t * y, c * t * x + c * y
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if worst < 1e-14:
            break
    norms = np.sqrt((a * a).sum(0))
    return a[:, np.argsort(-norms, kind="stable")[: factor.shape[1]]]


def projected(vectors: DataFrame, dims: int, n: int, sums: list, axes: np.ndarray) -> DataFrame:
    """``id``, ``deviation`` and ``x``, the centred vector times ``axes``, of each row.

    ``deviation`` is the squared distance of n times the vector from the sums, exact; null if
    it exceeds 64 bits.
    """
    total = np.array(sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * matrix(batch.column(1), dims) - total
            if float(np.abs(away).max(initial=0)) ** 2 * dims < 2**62:
                deviation = (away * away).sum(1).tolist()
            else:
                exact = [sum(int(d) ** 2 for d in row) for row in away]
                deviation = [d if d < 2**63 else None for d in exact]
            out = (away / n) @ axes
            cuts = np.arange(len(out) + 1, dtype=np.int32) * out.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts), pa.array(out.ravel()))], names=["id", "deviation", "x"]
            )

    return vectors.select("id", "x").mapInArrow(project, "id bigint, deviation bigint, x array<double>")


def whiten(vectors: DataFrame, most: int = COMPONENTS) -> DataFrame:
    """Coordinates of every vector on the ``most`` strongest components.

    ``vectors`` has the columns ``id`` and ``x``, an array of whole numbers. Rows with a null
    ``x`` are left out, and so are those whose length is not the commonest (of several, the
    longest). All others fit the components and come back, repeated rows and null ids
    included: ``id``, ``n`` (rows), ``deviation`` (see ``projected``), ``whitened`` and
    ``explained`` (share of the variance), both with an entry for each component, and
    ``identity_error``, how far the covariance of ``whitened`` is from the identity at most.
    Directions without variance are no components, so equal vectors get empty arrays.

    The driver handles one square of numbers, as wide as a vector.
    """
    known = vectors.select(F.col("id").cast("long").alias("id"), "x").where("x is not null")
    dims = known.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = dims["dims"] if dims else 0
    fitted = saved(known.where(F.size("x") == dims))
    n, sums = column_sums(fitted, dims) if dims else (fitted.count(), [])
    spread = covariance(fitted, dims, n, sums) if dims else np.zeros((0, 0))
    rotated = jacobi_columns(pivoted_cholesky(spread))[:, :most]
    values = (rotated * rotated).sum(0)
    found = saved(projected(fitted, dims, n, sums, rotated / values)) if dims else fitted.selectExpr("id", "0L as deviation", "array(0D) as x")

    error = 0.0
    if len(values):
        _, white_sums = column_sums(found, len(values))
        error = float(np.abs(covariance(found, len(values), n, white_sums) - np.eye(len(values))).max())
    explained = F.array(*[F.lit(float(v / np.trace(spread))) for v in values]).cast("array<double>")
    return found.select(
        "id", F.lit(n).cast("long").alias("n"), "deviation", F.col("x").alias("whitened"), explained.alias("explained"), F.lit(error).alias("identity_error")
    )
