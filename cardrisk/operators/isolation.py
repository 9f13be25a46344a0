"""Anomaly scores without labels, from a forest of isolation trees.

Each tree cuts a small sample at random places until its rows stand alone.  Rows
that few cuts set apart are unusual.  The sample is bounded, whatever the size of
the table; every row is then scored by the same trees.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import clean_double
from cardrisk.schema import V_COLUMNS

FEATURES = [*V_COLUMNS, "amount_log"]
TREES = 200
TREE_ROWS = 256
SAMPLE_ROWS = 20_000
LEVELS = 8


class Forest(NamedTuple):
    """Complete binary trees: node ``i`` leads to ``2i + 1`` below its cut and to ``2i + 2`` otherwise."""

    features: np.ndarray
    cuts: np.ndarray
    #: The expected number of cuts of a row that ends in each node of the last level.
    depths: np.ndarray
    #: Stands for a missing value of each feature.
    usual: np.ndarray


def _expected_depth(rows: np.ndarray | int) -> np.ndarray:
    """The mean number of further cuts that set one of so many rows apart."""
    n = np.maximum(np.asarray(rows, float), 2)
    mean = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(np.asarray(rows) > 2, mean, np.where(np.asarray(rows) == 2, 1.0, 0.0))


def grow_forest(sample: np.ndarray, seed: int = 1) -> Forest:
    """Trees over random parts of the sample; NaN is a missing value."""
    draw = np.random.default_rng(seed)
    usual = np.array([np.median(c[~np.isnan(c)]) if (~np.isnan(c)).any() else 0.0 for c in sample.T])
    sample = np.where(np.isnan(sample), usual, sample)
    inner, last = (1 << LEVELS) - 1, 1 << LEVELS
    features, cuts = np.zeros((TREES, inner), np.int16), np.full((TREES, inner), np.inf)
    depths = np.zeros((TREES, last))
    for tree in range(TREES):
        rows = {0: sample[draw.choice(len(sample), min(TREE_ROWS, len(sample)), replace=False)]}
        alone: dict[int, float] = {}
        for node in range(inner):
            here = rows.pop(node)
            low, high = (here.min(0), here.max(0)) if len(here) else (usual, usual)
            varied = np.flatnonzero(high > low)
            depth = (node + 1).bit_length() - 1
            if node in alone or not len(varied):
                # Nothing to cut: all rows go on along the first branch, at the depth reached here.
                alone[2 * node + 1] = alone.get(node, depth + float(_expected_depth(len(here))))
                rows[2 * node + 1], rows[2 * node + 2] = here, here[:0]
                continue
            feature = draw.choice(varied)
            features[tree, node], cuts[tree, node] = feature, draw.uniform(low[feature], high[feature])
            below = here[:, feature] <= cuts[tree, node]
            rows[2 * node + 1], rows[2 * node + 2] = here[below], here[~below]
        for leaf in range(last):
            depths[tree, leaf] = alone.get(inner + leaf, LEVELS + float(_expected_depth(len(rows[inner + leaf]))))
    return Forest(features, cuts, depths / max(float(_expected_depth(min(TREE_ROWS, len(sample)))), 1.0), usual)


def _score(forest: Forest) -> Callable:
    @F.arrow_udf("double")
    def score(vectors: pa.Array) -> pa.Array:
        rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(FEATURES))
        rows, at_row = np.where(np.isnan(rows), forest.usual, rows), np.arange(len(vectors))
        total = np.zeros(len(rows))
        for features, cuts, depths in zip(forest.features, forest.cuts, forest.depths):
            node = np.zeros(len(rows), np.int64)
            for _ in range(LEVELS):
                node = 2 * node + 1 + (rows[at_row, features[node]] > cuts[node])
            total += depths[node - len(cuts)]
        return pa.array(np.exp2(-total / len(forest.depths)))

    return score


def anomaly_scores(rows: DataFrame, usual: DataFrame) -> DataFrame:
    """``rows`` with ``anomaly_score``, from 0 to 1: higher for those less like the rows of ``usual``.

    Both hold the fact's columns.  Missing values count as ordinary ones.  Without
    usual rows every score is 0.  The same rows give the same scores: the sample
    is chosen by the hash of the values.
    """
    values = F.array(*[F.coalesce(clean_double(c), F.lit(float("nan"))) for c in FEATURES])
    chosen = usual.select(values.alias("values")).orderBy(F.xxhash64("values"), "values").limit(SAMPLE_ROWS).toArrow()["values"]
    if not len(chosen):
        return rows.withColumn("anomaly_score", F.lit(0.0))
    sample = chosen.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(chosen), len(FEATURES))
    return rows.withColumn("anomaly_score", _score(grow_forest(sample))(values))
