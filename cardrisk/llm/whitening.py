"""Whitening of embeddings through shifted Cholesky QR.

The centred rows stay distributed.  Each pass sums their Gram matrix, factors it
and makes the rows more orthogonal by a triangular solve; a first small shift
keeps the factor defined for nearly dependent columns.  The product of the
factors is the triangular matrix R of the rows' QR decomposition, whose singular
value decomposition gives the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 6
ORTHOGONAL = 1e-12
#: Components with a smaller share of the largest deviation are taken for rounding errors.
NO_DEVIATION = 1e-10


class Whitening(NamedTuple):
    """What the fitted vectors have in common."""

    n: int
    sums: np.ndarray
    #: Unit vectors in columns, by falling variance.
    components: np.ndarray
    variances: np.ndarray
    #: Each component's share of all variance.
    explained: np.ndarray
    #: The largest difference between the whitened vectors' covariance and the identity.
    identity_error: float


def finite_vectors(rows: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """The rows whose vector is neither NULL nor empty and holds neither NULL nor non-finite numbers."""
    finite = F.forall(vector_column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.where(F.coalesce(finite, F.lit(False)) & (F.size(vector_column) > 0))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _orthogonal(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The rows times the inverse of each upper triangular factor in turn, solved column by column."""
    for factor in factors:
        solved = np.empty_like(rows)
        for j in range(len(factor)):
            solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
        rows = solved
    return rows


def _gram_rows(mean: np.ndarray, factors: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            rows = _orthogonal(_matrix(batch.column(0)) - mean, factors)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(len(mean)), pa.int32()), pa.array(list(total))], ["at", "values"])

    return gram_rows


def _add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, values in zip(batch.column("at").to_pylist(), _matrix(batch.column("values")) if batch.num_rows else ()):
            totals[at] = totals[at] + values if at in totals else values
    if totals:
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int32()), pa.array(list(totals.values()))], ["at", "values"])


def _gram(vectors: DataFrame, mean: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The Gram matrix of the centred, partly orthogonal rows; each of its rows is summed by one task."""
    kind = "at int, values array<double>"
    found = vectors.mapInArrow(_gram_rows(mean, factors), kind).repartition("at").mapInArrow(_add_rows, kind)
    total = np.zeros((len(mean), len(mean)))
    for row in found.collect():
        total[row["at"]] = row["values"]
    return (total + total.T) / 2


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0.0
    for batch in batches:
        n, total = n + batch.num_rows, total + _matrix(batch.column(0)).sum(0) if batch.num_rows else total
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total])], ["n", "sums"])


def fit_whitening(vectors: DataFrame, vector_column: str = "embedding") -> Whitening:
    """Fit the components of all rows; see :func:`finite_vectors` for the rows that can be used.

    Every row counts, repeated ones too.  All vectors must have one length.  The
    driver and every task hold matrices of that length squared; nothing else
    grows.  The rows are read about five times, so ``vectors`` should be stored.
    Directions in which the vectors don't differ are no components: one distinct
    vector has none, and so has an empty table, whose ``n`` is 0.
    """
    vectors = vectors.select(F.col(vector_column).cast("array<double>").alias(vector_column))
    lengths = vectors.agg(F.min(F.size(vector_column)), F.max(F.size(vector_column))).first()
    if lengths[0] is None:
        return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), np.empty(0), 0.0)
    if lengths[0] != lengths[1]:
        raise ValueError(f"the vectors have {lengths[0]} to {lengths[1]} numbers")
    parts = vectors.mapInArrow(_sums, "n long, sums array<double>")
    totals = parts.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total")).orderBy("pos").collect()
    n, sums = totals[0]["n"], np.array([row["total"] for row in totals])
    mean, width = sums / n, len(sums)
    factors, whole = [], np.eye(width)
    gram = _gram(vectors, mean, factors)
    trace = np.trace(gram)
    if trace == 0:
        return Whitening(n, sums, np.empty((width, 0)), np.empty(0), np.empty(0), 0.0)
    while len(factors) < MAX_PASSES and (not factors or np.abs(gram - np.eye(width)).max() > ORTHOGONAL):
        factors.append(_factor(gram, n, shifted=not factors))
        whole = factors[-1] @ whole
        gram = _gram(vectors, mean, factors)
    left, deviations, right = np.linalg.svd(whole)
    found = deviations > NO_DEVIATION * deviations[0]
    # The whitened rows are the orthogonal ones turned by the left singular vectors.
    covariance = left[:, found].T @ gram @ left[:, found]
    variances = deviations[found] ** 2 / n
    error = float(np.abs(covariance - np.eye(len(variances))).max())
    return Whitening(n, sums, right[found].T, variances, variances * n / trace, error)


def _factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """The upper triangular factor of the Gram matrix, shifted at first and where it has none."""
    width = len(gram)
    shift = 11 * (n * width + width * (width + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(gram + shift * np.eye(width)).T


def whitened(vector: Column, fitted: Whitening, components: int) -> Column:
    """The vector's place along the first ``components`` components, each in units of its deviation.

    NULL for a NULL vector.  Vectors need not be among the fitted ones.
    """
    scale = fitted.components[:, :components] / np.sqrt(fitted.variances[:components])
    mean = fitted.sums / max(fitted.n, 1)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        known = vectors.is_valid().to_numpy(zero_copy_only=False)
        places = (_matrix(vectors.drop_null()) - mean) @ scale if known.any() else np.empty(0)
        ends = np.concatenate(([0], np.cumsum(known) * scale.shape[1]))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places.ravel()), mask=pa.array(~known))

    return project(vector.cast("array<double>"))
