"""Whiten embeddings: turn them onto their principal components, each with variance 1.

Vectors are whole numbers (``fixed_point`` makes them), so their sums are exact
and do not depend on how rows are dealt out.  The scatter matrix is added up
from centred vectors, where each task sends one small matrix.  It is factored by
Cholesky with pivoting, and one-sided Jacobi rotations make the factor's columns
orthogonal: their squared lengths are the eigenvalues and their directions the
components.  Neither step forms a product that would square the rounding errors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.session import cut_lineage

#: Larger entries could not be centred and squared exactly.
LARGEST = 2.0 ** 46
CELL = "i int, j int, value double"


class Components(NamedTuple):
    """``directions`` has a component per column, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def fixed_point(rows: DataFrame, vector: str = "embedding", steps: int = 64) -> DataFrame:
    """Replace ``vector`` by the whole numbers ``floor(steps * entry)``.

    Rows go whose vector is null or empty, has a null, infinite or NaN entry,
    or one beyond ``LARGEST``.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long"))
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * steps < LARGEST, F.lit(False)))
    return (rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(sound)
            .withColumn(vector, scaled))


def cholesky(a: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to the symmetric matrix ``a``.

    The largest remaining diagonal entry is taken next.  Rows stay in the order
    of ``a``; columns end where only rounding errors are left.
    """
    left, columns = a.astype(float).copy(), []
    floor = len(a) * np.finfo(float).eps * max(a.diagonal().max(initial=0.0), 0.0)
    for _ in range(len(a)):
        p = int(left.diagonal().argmax())
        if left[p, p] <= floor:
            break
        column = left[:, p] / np.sqrt(left[p, p])
        columns.append(column)
        left -= np.outer(column, column)
        left[p], left[:, p] = 0.0, 0.0
    return np.array(columns).reshape(-1, len(a)).T


def jacobi(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvectors (columns) and falling eigenvalues of ``factor @ factor.T``.

    Pairs of columns are rotated until all are orthogonal to rounding.
    """
    u = factor.copy()
    for _ in range(sweeps):
        turned = False
        for p in range(u.shape[1] - 1):
            for q in range(p + 1, u.shape[1]):
                a, b, c = u[:, p] @ u[:, p], u[:, q] @ u[:, q], u[:, p] @ u[:, q]
                if abs(c) <= 1e-15 * np.sqrt(a * b):
                    continue
                turned = True
                z = (b - a) / (2 * c)
                t = (1.0 if z >= 0 else -1.0) / (abs(z) + np.hypot(1.0, z))
                cos = 1 / np.hypot(1.0, t)
                u[:, [p, q]] = u[:, [p, q]] @ np.array([[cos, cos * t], [-cos * t, cos]])
        if not turned:
            break
    values = (u * u).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return u[:, order] / np.sqrt(values[order]), values[order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _cells(matrix: np.ndarray) -> pa.RecordBatch:
    i, j = np.triu_indices(len(matrix))
    return pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(matrix[i, j])], ["i", "j", "value"])


def _gather(cells: DataFrame, size: int) -> np.ndarray:
    """A symmetric matrix from its cells, summed over all tasks before they reach the driver."""
    out = np.zeros((size, size))
    for r in cells.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        out[r.i, r.j] = out[r.j, r.i] = r.value
    return out


def _scaled(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times each vector's exact distance from the mean."""
    if n * float(np.abs(x).max(initial=0)) >= 2.0 ** 63:
        raise OverflowError("vectors are too large or too many to be centred exactly")
    return n * x - sums


def _scatter(n: int, sums: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sums), len(sums)))
        for batch in batches:
            if batch.num_rows:
                centred = _scaled(_matrix(batch.column(0)), n, sums) / n
                total += centred.T @ centred
        yield _cells(total)

    return run


def fit(rows: DataFrame, vector: str = "embedding", components: int = 32) -> Components:
    """The components with the largest eigenvalues of the vectors' covariance (divisor: number of rows).

    All vectors have one length.  Fewer components come back where the vectors
    span fewer dimensions; none for an empty table or equal vectors.
    """
    entries = rows.select(F.posexplode(vector).alias("i", "x")).groupBy("i").agg(
        F.sum("x").alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("i").collect()
    if not entries:
        return Components(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums = entries[0].n, np.array([r["sum"] for r in entries], np.int64)
    if any(r.n != n for r in entries):
        raise ValueError("vectors differ in length")
    covariance = _gather(rows.select(vector).mapInArrow(_scatter(n, sums), CELL), len(sums)) / n
    directions, eigenvalues = jacobi(cholesky(covariance))
    return Components(n, sums, directions[:, :components], eigenvalues[:components], float(np.trace(covariance)))


def whiten(rows: DataFrame, model: Components, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: key, ``deviation`` and ``whitened``, the values on each component.

    ``deviation`` is the exact squared length of ``n`` times the centred vector.
    Rows that repeat a key or vector get a row each.
    """
    kind = rows.schema[key].dataType.simpleString()
    scale = model.directions / np.sqrt(model.eigenvalues)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            distance = _scaled(_matrix(batch.column(1)), model.n, model.sums)
            if (distance.astype(float) ** 2).sum(axis=1).max() >= 2.0 ** 63:
                raise OverflowError("a squared deviation does not fit a long")
            values = (distance / model.n) @ scale
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array((distance * distance).sum(axis=1)), pa.ListArray.from_arrays(ends, values.ravel())],
                [key, "deviation", "whitened"])

    return rows.select(key, vector).mapInArrow(run, f"`{key}` {kind}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """How far the covariance of whitened values is from the identity: the largest absolute difference of a cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((components, components))
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column(0))
                total += values.T @ values
        yield _cells(total)

    if not components:
        return 0.0
    covariance = _gather(whitened.select("whitened").mapInArrow(run, CELL), components) / n
    return float(np.abs(covariance - np.eye(components)).max())


def whitened_components(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32) -> DataFrame:
    """Fit and apply: a row per vector and component, numbered from 1.

    Columns: key, ``component``, ``n``, ``deviation``, ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error``.
    """
    model = fit(rows, vector, components)
    values = cut_lineage(whiten(rows, model, key, vector), "whitened")
    error = identity_error(values, model.n, len(model.eigenvalues))
    shares = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues]).cast("array<double>")
    return values.select(key, "deviation", F.posexplode("whitened").alias("_i", "whitened")).select(
        key, (F.col("_i") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("_i")).alias("explained"), F.lit(error).alias("identity_error"))
