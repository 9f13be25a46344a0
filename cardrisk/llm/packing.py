"""Packing of tokenised documents into training sequences of a fixed length.

The fullest possible sequences are found by minimum bin slack: a sequence starts
with the longest piece left, and a subset-sum table, one bit for each reachable
length, finds the combination of other pieces that fills it best.  Pieces of the
same length are alike, so the search works on the number of pieces of each
length, which is as small for any corpus, and takes every combination as often
as its lengths last.  Pieces then find their place by length and rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.encoder import word_encoder
from cardrisk.llm.text import first_positions
from cardrisk.llm.token_files import encoded_slices
from cardrisk.session import materialize


def fullest_combination(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; ``counts`` tells how many there are."""
    reachable, steps = 1, []
    full, mask = 1 << room, (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reachable))
            reachable |= reachable << length * times & mask
            left -= times
            times *= 2
            if reachable & full:
                left = 0
        if reachable & full:
            break
    at, chosen = reachable.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> at & 1:
            at -= length * times
            chosen[length] = chosen.get(length, 0) + times
    return chosen


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as (length, first rank, ranks, first sequence, offset, pieces side by side).

    Every combination uses up at least one length, so the plan's size depends on
    ``size`` alone.
    """
    left, used, plan, sequence = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0), [], 0
    while left:
        longest = max(left)
        rest = {k: n - (k == longest) for k, n in left.items() if n > (k == longest)}
        chosen = fullest_combination(rest, size - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats, offset = min(left[k] // n for k, n in chosen.items()), 0
        for length, times in sorted(chosen.items(), reverse=True):
            plan.append((length, used[length], repeats * times, sequence, offset, times))
            used[length] += repeats * times
            offset += length * times
            left[length] -= repeats * times
            if not left[length]:
                del left[length]
        sequence += repeats
    return plan


def _pieces(tokenizer: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for first, ids in encoded_slices(batch.column(1), tokenizer):
                ends = ids.offsets.to_numpy().astype(np.int64)
                totals = np.diff(ends)
                pieces = -(-totals // size)
                owner = np.repeat(np.arange(len(totals)), pieces)
                piece = np.arange(len(owner)) - first_positions(pieces)[owner]
                start = piece * size
                length = np.minimum(size, totals[owner] - start)
                values = memoryview(ids.values.to_numpy().astype("<u4")).cast("B")
                spans = zip((4 * (ends[owner] + start)).tolist(), (4 * (ends[owner] + start + length)).tolist())
                order = np.argsort(length, kind="stable")
                begins = np.searchsorted(length[order], np.arange(size + 2))
                rank = np.empty(len(length), np.int64)
                rank[order] = np.arange(len(length)) - begins[length[order]] + seen[length[order]]
                seen += np.diff(begins)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + owner)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array([zlib.crc32(values[a:b]) for a, b in spans], pa.int64()),
                        pa.array(np.full(len(owner), task, np.int32)),
                        pa.array(rank),
                    ],
                    ["doc", "piece", "start", "length", "ids_crc32", "task", "task_rank"],
                )
        word_encoder(tokenizer).clear()  # later tasks of other jobs need the worker's memory

    return cut


def _place(plan: list[tuple[int, int, int, int, int, int]]) -> Callable:
    """Column function: the sequence and offset of a piece, from its length and its rank among equal lengths."""
    table = np.array(sorted(plan), np.int64).reshape(-1, 6)

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        row = np.empty(len(length), np.int64)
        for value in np.unique(length):
            low, high = np.searchsorted(table[:, 0], [value, value + 1])
            here = length == value
            row[here] = low + np.searchsorted(table[low:high, 1], rank[here], "right") - 1
        _, begin, _, sequence, offset, times = table[row].T
        turn = rank - begin
        return pa.StructArray.from_arrays(
            [pa.array(sequence + turn // times), pa.array(offset + turn % times * length)], ["sequence_id", "offset"]
        )

    return place


def pack_documents(
    docs: DataFrame, tokenizer: str, *, size: int = 2048, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as the search finds.

    ``tokenizer`` is the content of a tokenizer file.  A document is its token
    ids and an end id; a NULL or empty text is the end id alone.  Only documents
    of over ``size`` tokens are cut, into pieces of ``size`` tokens and a rest.

    Returns one row per piece: the id, ``piece`` from 0, ``start`` within the
    document, ``length``, ``ids_crc32`` of its ids as little-endian unsigned
    32-bit integers, ``sequence_id`` and ``offset``, its place there.  Rows that
    repeat an id are packed as often.  Other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    pieces = materialize(
        docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).mapInArrow(
            _pieces(tokenizer, size),
            f"doc {kind}, piece int, start long, length long, ids_crc32 long, task int, task_rank long",
        ),
        "pieces",
    )
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("first_rank"))
    counts = {row.length: row.n for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    rank = F.col("first_rank") + F.col("task_rank")
    return (
        pieces.join(firsts, ["length", "task"])
        .withColumn("place", _place(packing_plan(counts, size))(F.col("length"), rank))
        .select(F.col("doc").alias(id_column), "piece", "start", "length", "ids_crc32", "place.*")
    )
