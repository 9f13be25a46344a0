"""Near-duplicate vectors by hashing to cells of the E8 lattice.

Every table projects the unit vectors to eight dimensions at random and decodes
them to the nearest point of the E8 lattice.  A vector is stored in the cell of
that point and in the neighbouring cells it is closest to.  Vectors that share a
cell in any table are compared by cosine, in double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.components import connected_components, local_roots
from cardrisk.llm.leaves import leaf_cells, pairs_to_compare, whole_cells
from cardrisk.llm.text import joined_hash
from cardrisk.session import materialize

SEED = 8
COMPARED = 20_000


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8, which lead from a lattice point to its neighbours."""
    pairs = np.zeros((112, 8))
    for row, ((i, j), signs) in enumerate(product(combinations(range(8), 2), product((-1, 1), repeat=2))):
        pairs[row, [i, j]] = signs
    halves = np.array([signs for signs in product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in signs) % 2 == 0])
    return np.concatenate((pairs, halves))


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum: an odd sum moves the coordinate that was rounded most."""
    near = np.rint(points)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    error = points[odd] - near[odd]
    worst = np.abs(error).argmax(axis=1)
    near[odd, worst] += np.where(error[np.arange(len(odd)), worst] < 0, -1, 1)
    return near


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """The nearest E8 points: even-sum integers, or the same moved by one half."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - half) ** 2).sum(axis=1) < ((points - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def lattice_cells(unit: np.ndarray, tables: int, probes: int, scale: float) -> np.ndarray:
    """Hashes of each vector's own cell and of its ``probes`` closest neighbouring cells, for every table."""
    draw, neighbours, out = np.random.default_rng(SEED), minimal_vectors(), []
    for table in range(tables):
        points = unit @ draw.standard_normal((unit.shape[1], 8)) * scale
        own = nearest_lattice_points(points)
        closest = np.argpartition(-(points - own) @ neighbours.T, probes, axis=1)[:, :probes]
        cells = np.concatenate((own[:, None], own[:, None] + neighbours[closest]), axis=1)
        code = np.full(cells.shape[:2], table, np.uint64)
        for axis in range(8):
            code = joined_hash(code, (2 * cells[:, :, axis]).astype(np.int64).view(np.uint64))
        out.append(code)
    return np.concatenate(out, axis=1)


def unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """(rows that can be compared, their vectors in double precision and of length one).

    NULL, empty and zero vectors and those with NULL or non-finite components can't.
    """
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    usable, rows = [], []
    for i in np.flatnonzero(sizes):
        row = np.asarray(vectors[int(i)].values.cast(pa.float64()).to_numpy(zero_copy_only=False), np.float64)
        top = np.abs(row).max()
        if np.isfinite(top) and top > 0:
            row = row / top
            usable.append(i)
            rows.append(row / np.linalg.norm(row))
    return np.array(usable, np.int64), rows


def _cells(tables: int, probes: int, scale: float) -> Callable:
    """Column function: the lattice cells of a vector; NULL if it can't be compared."""

    @F.arrow_udf("array<long>")
    def cells(vectors: pa.Array) -> pa.Array:
        usable, rows = unit_vectors(vectors)
        out, sizes = [None] * len(vectors), np.array([len(row) for row in rows])
        for size in np.unique(sizes):
            here = np.flatnonzero(sizes == size)
            codes = lattice_cells(np.array([rows[i] for i in here]), tables, probes, scale)
            for i, row in zip(usable[here], codes.view(np.int64)):
                out[i] = row
        return pa.array(out, pa.list_(pa.int64()))

    return cells


def _linked(min_cosine: float, tables: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            cell, code, chunk = (rows[name].to_numpy() for name in ("cell", "code", "chunk"))
            across, copies = rows["across"].to_numpy(zero_copy_only=False), rows["copies"].to_numpy()
            unit = np.array(unit_vectors(rows["vector"])[1])
            cells = rows["cells"].flatten().to_numpy().reshape(len(cell), tables, -1)
            links, left, right = np.zeros(len(cell), np.int64), [], []
            for a, b in pairs_to_compare(cell, chunk, across, np.zeros(len(cell)), 0):
                for start in range(0, len(a), COMPARED):
                    i, j = a[start : start + COMPARED], b[start : start + COMPARED]
                    near = np.einsum("ij,ij->i", unit[i], unit[j]) >= min_cosine
                    i, j = i[near], j[near]
                    # A pair may share several cells and counts only in the one with the smallest code.
                    common = cells[i][:, :, :, None] == cells[j][:, :, None, :]
                    smallest = np.where(common.any(axis=3), cells[i], np.iinfo(np.int64).max).min(axis=(1, 2))
                    i, j = i[smallest == code[i]], j[smallest == code[i]]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    left.append(i)
                    right.append(j)
            root = local_roots(np.concatenate(left), np.concatenate(right), len(cell)) if left else np.arange(len(cell))
            linked = np.flatnonzero(links)
            ids = rows["id"]
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(linked)), pa.array(links[linked]), ids.take(pa.array(root[linked]))], ["id", "links", "root"]
            )

    return search


def near_duplicate_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.98,
    tables: int = 8,
    probes: int = 2,
    scale: float = 1.5,
    cell_rows: int = 5_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors of the same label with a cosine of at least ``min_cosine``.

    Equal vectors are compared once, whatever their number.  Cells of over
    ``cell_rows`` vectors are cut into chunks, and every two chunks meet in a
    task of their own.  With the default tables and scale, the search finds 99.7 %
    of the random pairs right at a cosine of 0.98, and more above it.

    Returns one row per vector: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable) and ``kept`` (whether
    that is the vector itself).  Vectors that are NULL, empty or zero, that hold
    NULL or non-finite components, or that have no label, link with nothing, nor
    do vectors of different lengths.  Ids must be unique.  Other columns are
    ignored.
    """
    key = ["label", "key_a", "key_b"]
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label")
    ).withColumns({"key_a": F.xxhash64("vector"), "key_b": F.xxhash64(F.lit(1), F.col("vector"))})
    distinct = (
        rows.where(F.col("label").isNotNull())
        .groupBy(*key)
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
        .withColumn("cells", _cells(tables, probes, scale)(F.col("vector")))
    )
    distinct = materialize(distinct.where(F.col("cells").isNotNull()), "vectors")
    cells = distinct.select("id", "copies", "vector", "cells", "label", F.explode("cells").alias("code")).withColumn(
        "leaf", F.xxhash64("label", "code", F.size("vector"))
    )
    kind = rows.schema["id"].dataType.simpleString()
    found = materialize(
        leaf_cells(cells.drop("label"), "leaf", "id", cell_rows).mapInArrow(
            _linked(min_cosine, tables), f"id {kind}, links long, root {kind}"
        ),
        "vector-links",
    )
    groups = (
        distinct.select(*key, "id", "copies")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(connected_components(found.select("id", "root")), "id", "left")
        .select(
            *key,
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "id")
    return rows.join(groups, key, "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
