"""Connected components of links that are too many for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardrisk.session import materialize


def local_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """The smallest index reachable from each of ``size`` points over the links between them."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        low = np.minimum(a, b)
        if np.array_equal(a, b):
            return root
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        while not np.array_equal(root, root[root]):
            root = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every linked id; the component is its smallest id.

    ``links`` has two columns of ids; NULLs and links to oneself are ignored.
    Every round first links all greater neighbours of an id to the smallest
    neighbour, then all smaller ones, until only stars around the smallest ids
    remain.  Each round is stored under the session's checkpoint folder.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))
    )
    edges, before = _stored(edges.distinct())
    while True:
        both = edges.union(edges.select("low", "high")).toDF("at", "to")
        least = both.groupBy("at").agg(F.least("at", F.min("to")).alias("root"))
        outward = both.join(least, "at").where(F.col("to") > F.col("at")).select(F.col("to").alias("high"), F.col("root").alias("low"))
        least = outward.groupBy("high").agg(F.min("low").alias("root"))
        inward = outward.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
        edges, after = _stored(inward.where(F.col("high") != F.col("low")).distinct())
        if after == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
        before = after


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The stored links with a digest that tells whether a round has changed them."""
    seen = Observation()
    digest = F.xxhash64("high", "low")
    edges = materialize(edges.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(digest).alias("x")), "links")
    return edges, (seen.get["n"], seen.get["x"])
