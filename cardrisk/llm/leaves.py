"""Rows that share a key brought together in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def leaf_cells(rows: DataFrame, key: str, spread: str, limit: int) -> DataFrame:
    """Distribute ``rows`` so that every two rows with the same key meet in exactly one cell.

    Keys with over ``limit`` rows are cut into chunks by the hash of ``spread``,
    and every two chunks share a cell.  Adds ``cell``, ``chunk`` and ``across``:
    where ``across`` is true, only rows of different chunks are to be compared.
    The rows of a cell are consecutive within a partition.
    """
    crowded = rows.groupBy(key).count().where(F.col("count") > limit)
    chunks = F.coalesce(F.ceil(F.col("count") / limit), F.lit(1)).cast("int")
    return (
        rows.join(crowded, key, "left")
        .withColumn("chunks", chunks)
        .withColumn("chunk", F.pmod(F.xxhash64(spread), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumn("across", F.col("chunk") != F.col("other"))
        .withColumn("cell", F.xxhash64(key, F.least("chunk", "other"), F.greatest("chunk", "other")))
        .drop(key, "count", "chunks", "other")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches that each hold all rows of their cells, without cells of a single row."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        if not len(cell):
            continue
        if held and held[-1].column("cell")[-1].as_py() != cell[0]:
            yield from _shared(held)
            held = []
        last = int(np.searchsorted(cell, cell[-1]))
        if last:
            yield from _shared([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield from _shared(held)


def pairs_to_compare(cell: np.ndarray, chunk: np.ndarray, across: np.ndarray, order: np.ndarray, bound: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(earlier rows, later rows) of all pairs in the same cell whose ``order`` differs by at most ``bound``.

    Rows must be sorted by cell and then by ``order``: from the first pair beyond
    the bound on, a row has no more partners.
    """
    at, step = np.arange(len(cell)), 0
    while len(at):
        step += 1
        at = at[at + step < len(cell)]
        at = at[(cell[at] == cell[at + step]) & (order[at + step] - order[at] <= bound)]
        meet = at[~across[at] | (chunk[at] != chunk[at + step])]
        yield meet, meet + step


def _shared(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches)
    cell = rows["cell"].to_numpy()
    same = cell[1:] == cell[:-1]
    together = np.concatenate((same, [False])) | np.concatenate(([False], same))
    if together.any():
        yield from rows.filter(pa.array(together)).combine_chunks().to_batches()
