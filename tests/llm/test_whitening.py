"""Whitened vectors against the eigenvectors of their covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm.whitening import finite_vectors, fit_whitening, whitened


def table(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [None if x is None else float(x) for x in r]) for i, r in enumerate(rows)], "vec_id long, embedding array<float>")


def test_whitened_vectors_equal_the_plain_eigenvectors(spark):
    """Vectors made up for the test, far from zero and nearly dependent."""
    draw = np.random.default_rng(3)
    rows = draw.integers(-9, 9, (900, 7)) @ np.triu(draw.integers(1, 5, (7, 7))) + 70_000
    rows[:, 6] = rows[:, 0] + (np.arange(900) % 300 == 0)
    stored = table(spark, rows).repartition(5)
    fitted = fit_whitening(stored)
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    assert fitted.n == 900 and fitted.sums.tolist() == rows.sum(0).tolist() and fitted.identity_error < 1e-8
    assert fitted.variances == pytest.approx(values[::-1], rel=1e-7)
    assert fitted.explained.sum() == pytest.approx(1)
    found = np.array([r.w for r in stored.orderBy("vec_id").select(whitened(F.col("embedding"), fitted, 4).alias("w")).collect()])
    expected = (rows - rows.mean(0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.abs(found) == pytest.approx(np.abs(expected), abs=1e-6)


def test_directions_without_variance_are_no_components(spark):
    draw = np.random.default_rng(4)
    rows = draw.integers(-9, 9, (50, 2)) @ draw.integers(-3, 4, (2, 6)) + 5
    fitted = fit_whitening(table(spark, rows))
    assert len(fitted.variances) == 2 and fitted.identity_error < 1e-6
    alone = fit_whitening(table(spark, [[1, 2, 3]] * 4))
    assert alone.n == 4 and not len(alone.variances)
    assert table(spark, [[1, 2, 3]]).select(whitened(F.col("embedding"), alone, 4)).collect()[0][0] == []


def test_vectors_that_cannot_be_used(spark):
    rows = table(spark, [None, [1, None], [float("nan"), 1], [1, float("-inf")], [], [1, 2]])
    assert [r.vec_id for r in finite_vectors(rows).collect()] == [5]
    nothing = fit_whitening(rows.where("false"))
    assert nothing.n == 0
    assert rows.where("vec_id = 0").select(whitened(F.col("embedding"), nothing, 4)).collect()[0][0] is None
    with pytest.raises(ValueError):
        fit_whitening(table(spark, [[1, 2]]).union(table(spark, [[1, 2, 3]])))
