"""The rows of one table that are nearest to each row of another, by their numeric columns.

The known rows are divided into cells around centres that a bounded sample gives.
A row is compared with the cells whose centres are nearest to it; how many that
takes is measured on samples of both tables.  Crowded cells are cut into blocks
and their visitors into groups, so no task holds or receives more than a fixed
number of known rows at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import clean_double
from cardrisk.schema import V_COLUMNS
from cardrisk.session import materialize

CELL_ROWS = 5_000
MAX_CELLS = 4_096
VISITORS = 100_000
SAMPLE_ROWS = 50_000
MEASURED_ROWS = 400
#: The share of true neighbours that the visited cells hold in the samples.
RECALL = 0.97
COMPARED_AT_ONCE = 1_000


def component_vector() -> Column:
    """V1 to V28 as one array; a missing component is 0."""
    return F.array(*[F.coalesce(clean_double(c), F.lit(0.0)) for c in V_COLUMNS])


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1 if len(vectors) else 0)


def _sample(rows: DataFrame, size: int) -> np.ndarray:
    """About ``size`` vectors, or all if there are fewer, chosen by their hash."""
    share = min(1.0, size / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < int(share * (1 << 30)))
    return _matrix(chosen.select("vector").toArrow()["vector"].combine_chunks())


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all of ``b``."""
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def cell_centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Centres of the sample's clusters, by a few rounds of k-means."""
    centres = sample[np.random.default_rng(1).choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(8):
        owner = np.concatenate([_squares(part, centres).argmin(1) for part in np.array_split(sample, len(sample) // 5_000 + 1)])
        sums, counts = np.zeros_like(centres), np.bincount(owner, minlength=len(centres))
        np.add.at(sums, owner, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def cells_to_visit(queries: np.ndarray, sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many of the nearest cells hold the sample's true neighbours of the queries."""
    if not len(queries):
        return 1
    near = np.argpartition(_squares(queries, sample), min(k, len(sample) - 1), axis=1)[:, :k]
    owner = _squares(sample, centres).argmin(1)
    rank = np.argsort(np.argsort(_squares(queries, centres), axis=1), axis=1)
    return int(np.quantile(np.take_along_axis(rank, owner[near], axis=1), RECALL, method="higher")) + 1


def _nearest_cells(centres: np.ndarray, number: int) -> Callable:
    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        parts = [_matrix(vectors.slice(i, COMPARED_AT_ONCE)) for i in range(0, len(vectors), COMPARED_AT_ONCE)]
        found = [np.argsort(_squares(part, centres), axis=1)[:, :number] for part in parts]
        flat = np.concatenate([np.empty((0, number), np.int64), *found]).astype(np.int32).ravel()
        return pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * number, pa.int32()), pa.array(flat))

    return cells


def _compare(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, known row, distance) of the ``k`` nearest known rows of the same part, which come before its visitors."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, known, ids = None, [], []
        for batch in batches:
            parts, visits = batch.column("part").to_numpy(), batch.column("id").is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(parts) != 0) | (np.diff(visits) != 0)) + 1
            for rows in np.split(np.arange(len(parts)), edges):
                if not len(rows):
                    continue
                if parts[rows[0]] != part:
                    part, known, ids = parts[rows[0]], [], []
                run = batch.slice(rows[0], len(rows))
                if not visits[rows[0]]:
                    known.append(_matrix(run.column("vector")))
                    ids.append(run.column("known").to_numpy())
                    continue
                if not known:
                    continue
                known, ids = [np.concatenate(known)], [np.concatenate(ids)]
                for start in range(0, len(rows), COMPARED_AT_ONCE):
                    some = run.slice(start, COMPARED_AT_ONCE)
                    vectors, number = _matrix(some.column("vector")), min(k, len(known[0]))
                    near = np.argpartition(_squares(vectors, known[0]), number - 1, axis=1)[:, :number]
                    distance = np.sqrt(((vectors[:, None, :] - known[0][near]) ** 2).sum(2))
                    visitor = np.repeat(some.column("id").to_numpy(), number)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (visitor, ids[0][near].ravel(), distance.ravel())], ["id", "known", "distance"])

    return compare


def nearest_rows(queries: DataFrame, known: DataFrame, k: int, *, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(id, rank, known, distance): up to ``k`` rows of ``known`` for each row of ``queries``, nearest first.

    ``queries`` has a unique ``id`` and a ``vector``, ``known`` a unique number
    ``known`` and a ``vector`` of the same length, never NULL.  Up to ``cell_rows``
    known rows the result is exact; beyond, over 90 % of the rows are no farther
    than the true k-th nearest.  Distances are Euclidean, exact for the pair shown.
    """
    known, queries = materialize(known, "known_vectors"), materialize(queries, "query_vectors")
    total = known.count()
    if total <= cell_rows:
        owned, visiting = (rows.withColumn("cell", F.lit(0)) for rows in (known, queries))
    else:
        sample = _sample(known, SAMPLE_ROWS)
        centres = cell_centres(sample, min(MAX_CELLS, -(-total // cell_rows)))
        visits = cells_to_visit(_sample(queries, MEASURED_ROWS), sample, centres, k)
        owned = known.withColumn("cell", _nearest_cells(centres, 1)("vector")[0])
        visiting = queries.withColumn("cell", F.explode(_nearest_cells(centres, visits)("vector")))
    size = lambda rows, limit, name: rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / limit).alias(name))
    sizes = F.broadcast(size(owned, 2 * cell_rows, "blocks").join(size(visiting, VISITORS, "groups"), "cell"))
    spread = lambda c, n: F.pmod(F.xxhash64(c), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    residents = owned.join(sizes, "cell").withColumn("block", spread("known", "blocks")).withColumn("group", every("groups"))
    visitors = visiting.join(sizes, "cell").withColumn("group", spread("id", "groups")).withColumn("block", every("blocks"))
    part = F.xxhash64("cell", "block", "group").alias("part")
    none = F.lit(None).cast("long")
    rows = residents.select(part, none.alias("id"), "known", "vector").unionByName(visitors.select(part, "id", none.alias("known"), "vector"))
    found = rows.repartition("part").sortWithinPartitions("part", F.col("id").asc_nulls_first()).mapInArrow(_compare(k), "id long, known long, distance double")
    best = found.groupBy("id").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "known"))), 1, k).alias("best"))
    return best.select("id", F.posexplode("best").alias("at", "near")).select(
        "id", (F.col("at") + 1).cast("long").alias("rank"), "near.known", "near.distance"
    )
