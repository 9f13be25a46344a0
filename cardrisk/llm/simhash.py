"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Fingerprints are split into a few segments, each with a vantage-point tree of its
own.  Two fingerprints within ``max_bits`` of each other differ by one bit at most
in some segment.  Every node of a tree has a vantage point and a radius: segments
closer to the point than the radius go left, the others right.  By the triangle
inequality, one bit changes the distance to the point by one at most, so that a
segment on the right can only have a close partner on the left if it lies exactly
on the radius.  Only those visit the left branch as well; every other branch is
pruned, and each close pair still meets in some leaf, where whole fingerprints are
compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.components import connected_components, local_roots
from cardrisk.llm.leaves import leaf_cells, whole_cells
from cardrisk.llm.text import arrow_lists, joined_hash, text_slices
from cardrisk.session import materialize

LEAF_POINTS = 500
SAMPLED_POINTS, FITTED_LEVELS, NODE_POINTS = 16_384, 9, 16
COMPARED_ROWS, HELD_LINKS = 64, 1_000_000
SLICE_BYTES = 512 << 10  # every byte of text takes dozens while its shingles are hashed
COUNTED_HASHES = 1 << 13  # NumPy holds 8 bytes for each of their bits
SEED = 42


def _fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """64-bit fingerprints: each bit is set if over half of the shingle hashes set it."""
    hashes, counts, digest = [], [], xxhash.xxh64_intdigest
    for text in texts:
        words = text.lower().split()
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        joined = b" ".join(words)
        if len(words) > shingle:
            begins = np.concatenate(([0], ends[:-shingle] + 1))
            spans = zip(begins.tolist(), ends[shingle - 1 :].tolist())
            hashes.extend([digest(joined[a:b], SEED) for a, b in spans])
            counts.append(len(begins))
        elif words:
            hashes.append(digest(joined, SEED))
            counts.append(1)
        else:
            counts.append(0)
    values, counts = np.array(hashes, np.uint64), np.array(counts)
    ones, owner = np.zeros((len(texts), 64), np.int64), np.repeat(np.arange(len(texts)), counts)
    for start in range(0, len(values), COUNTED_HASHES):
        part, owners = values[start : start + COUNTED_HASHES], owner[start : start + COUNTED_HASHES]
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        begins = np.flatnonzero(np.diff(owners, prepend=-1))
        ones[owners[begins]] += np.add.reduceat(bits, begins, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > counts[:, None], axis=1).view(">u8").astype(np.uint64).reshape(-1)


def fingerprint(shingle: int) -> Callable:
    """Column function: the SimHash fingerprint of a text's lower-case word shingles, as a long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [_fingerprints(part, shingle) for _, part in text_slices(texts, SLICE_BYTES)]
        return pa.array(np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64))

    return simhash


class Trees(NamedTuple):
    """One vantage-point tree for each segment; node ``i`` leads to ``2i`` within its radius and to ``2i + 1`` beyond."""

    masks: np.ndarray
    #: Bits by which close fingerprints may differ in the segment where they differ least.
    slack: int
    levels: int
    #: Radius of every node of the first levels; below them, a node's radius is half its segment.
    radii: np.ndarray

    def distances(self, tree: int, values: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Distance of each segment to the vantage point of its node, which the node's number draws."""
        points = joined_hash(joined_hash(nodes.astype(np.uint64), np.uint64(tree)), np.uint64(SEED))
        return np.bitwise_count((values ^ points) & self.masks[tree]).astype(np.int64)

    def radius(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        fitted = nodes < self.radii.shape[1]
        return np.where(fitted, self.radii[tree, np.where(fitted, nodes, 0)], self.radii[tree, 0])

    def leaves(self, tree: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that a fingerprint belongs to or visits."""
        rows, nodes = np.arange(len(values)), np.ones(len(values), np.int64)
        for _ in range(self.levels):
            beyond = self.distances(tree, values[rows], nodes) - self.radius(tree, nodes)
            visits = (beyond >= 0) & (beyond < self.slack)
            rows = np.concatenate((rows, rows[visits]))
            nodes = np.concatenate((2 * nodes + (beyond >= 0), 2 * nodes[visits]))
        return rows, nodes


def fit_trees(sample: np.ndarray, points: int, max_bits: int, leaf_points: int = LEAF_POINTS) -> Trees:
    """Trees for ``points`` fingerprints, as deep as leaves of about ``leaf_points`` need.

    A node's radius is the median distance of the sampled fingerprints that reach it.
    """
    segments = max_bits // 2 + 1
    edges = np.linspace(0, 64, segments + 1).astype(int)
    masks = np.array([(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])], np.uint64)
    levels = max(0, int(np.ceil(np.log2(max(points, 1) / leaf_points))))
    radii = np.repeat((np.bitwise_count(masks).astype(np.int64) + 1)[:, None] // 2, 1 << FITTED_LEVELS, axis=1)
    trees = Trees(masks, max_bits // segments, levels, radii)
    for tree in range(segments):
        nodes = np.ones(len(sample), np.int64)
        for _ in range(min(levels, FITTED_LEVELS)):
            distance = trees.distances(tree, sample, nodes)
            for node in np.unique(nodes):
                here = distance[nodes == node]
                if len(here) >= NODE_POINTS:
                    radii[tree, node] = np.median(here) + 0.5
            nodes = 2 * nodes + (distance >= radii[tree, nodes])
    return trees


def tree_leaves(trees: Trees) -> Callable:
    """Column function: the leaves of all trees that a fingerprint belongs to or visits."""

    @F.arrow_udf("array<long>")
    def leaves(fingerprints: pa.Array) -> pa.Array:
        values = fingerprints.to_numpy(zero_copy_only=False).view(np.uint64)
        found = [trees.leaves(tree, values) for tree in range(len(trees.masks))]
        rows = np.concatenate([rows for rows, _ in found])
        codes = np.concatenate([nodes * len(found) + tree for tree, (_, nodes) in enumerate(found)])
        order = np.argsort(rows, kind="stable")
        return arrow_lists(codes[order], np.bincount(rows, minlength=len(values)), pa.int64())

    return leaves


def _close_pairs(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that connect the same points as all close pairs of each cell."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            cell, across = rows["cell"].to_numpy(), rows["across"].to_numpy(zero_copy_only=False)
            values, chunk = rows["fingerprint"].to_numpy().view(np.uint64), rows["chunk"].to_numpy()
            ones = np.bitwise_count(values).astype(np.int64)
            order = np.lexsort((ones, cell))
            cell, ones, values, chunk, across = (x[order] for x in (cell, ones, values, chunk, across))
            root, left, right, held = np.arange(len(cell)), [], [], 0
            ends = np.append(np.flatnonzero(np.diff(cell)) + 1, len(cell))
            for begin, end in zip([0, *ends[:-1]], ends):
                for start in range(begin, end, COMPARED_ROWS):
                    stop = min(start + COMPARED_ROWS, end)
                    # Rows are in order of their one bits, and close fingerprints have about as many.
                    last = start + np.searchsorted(ones[start:end], ones[stop - 1] + max_bits, "right")
                    a, b = np.nonzero(np.bitwise_count(values[start:stop, None] ^ values[None, start:last]) <= max_bits)
                    a, b = a[a < b] + start, b[a < b] + start
                    meet = ~across[a] | (chunk[a] != chunk[b])
                    left.append(a[meet])
                    right.append(b[meet])
                    held += len(left[-1])
                    if held > HELD_LINKS:
                        root = _merged(root, left, right)
                        left, right, held = [], [], 0
            root = _merged(root, left, right)
            linked = np.flatnonzero(root != np.arange(len(root)))
            ids = rows["id"].take(pa.array(order))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(root[linked]))], ["a", "b"])

    return search


def _merged(root: np.ndarray, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The smallest row reachable from each row over its root so far and the new links."""
    at = np.arange(len(root))
    return local_roots(np.concatenate([at, *left]), np.concatenate([root, *right]), len(root))


def _fitted(points: DataFrame, max_bits: int, leaf_points: int) -> Trees:
    """Trees fitted on a sample by hash: a sixteenth of the points, or about ``SAMPLED_POINTS`` of more."""
    total = points.count()
    share = max(16, -(-total // SAMPLED_POINTS))
    sample = points.where(F.pmod(F.xxhash64("fingerprint"), F.lit(share)) == 0).select("fingerprint").toPandas()
    return fit_trees(np.sort(sample["fingerprint"].to_numpy(np.int64)).view(np.uint64), total, max_bits, leaf_points)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle: int = 4,
    max_bits: int = 4,
    leaf_points: int = LEAF_POINTS,
    leaf_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_bits`` differing bits.

    Equal fingerprints are one point in the search, whatever their number.  The
    trees grow with the points, for leaves of about ``leaf_points``; their radii are
    fitted on a sixteenth of the points, about 16,384 at most.  Leaves of over ``leaf_rows`` points are cut into chunks, and every two
    chunks meet in a task of their own.

    Returns one row per document: the id, the ``fingerprint`` as 16 hexadecimal
    digits and ``component_id``, the smallest id reachable over links.  Texts
    without words, NULL included, have the fingerprint zero and link like any
    other.  Rows that repeat an id are returned as often; ids must not be NULL.
    Other columns are ignored.
    """
    prints = materialize(
        docs.select(F.col(id_column).alias("id"), fingerprint(shingle)(F.col(text_column)).alias("fingerprint")),
        "fingerprints",
    )
    points = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "points")
    trees = _fitted(points, max_bits, leaf_points)
    leaves = points.select("id", "fingerprint", F.explode(tree_leaves(trees)(F.col("fingerprint"))).alias("leaf"))
    kind = prints.schema["id"].dataType.simpleString()
    links = leaf_cells(leaves, "leaf", "fingerprint", leaf_rows).mapInArrow(_close_pairs(max_bits), f"a {kind}, b {kind}")
    groups = points.join(connected_components(links), "id", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id")
    )
    groups = materialize(groups, "groups")  # a stored side lets Spark split a fingerprint that very many texts share
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )
