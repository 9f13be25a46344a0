"""Removal of passages that already occur earlier in the corpus, word by word.

A passage counts as repeated when a window of consecutive words has the same
words as a window that starts earlier.  Counting every window exactly would
shuffle several times the corpus, so a count-min sketch goes first:

1. Every window is represented by its smallest short run of words.  Equal
   windows have the same smallest run at the same place, so the run occurs at
   least as often as the window.
2. Tasks count these runs in sketches, which are merged cell by cell.  A merged
   cell never counts too little.
3. Only windows whose run may repeat are grouped exactly, by 128-bit hashes:
   first within each task, then the first of each task among all tasks.

A sketch that is small for its corpus lets more windows through to the exact
grouping.  It never loses one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.llm.text import WordIds, first_positions, run_hashes, text_slices, word_ids

BLOCK = 1 << 16
MIN_WIDTH, MAX_WIDTH = 1 << 20, 1 << 29
BYTES_PER_CELL = 6
FLUSH_RUNS = 2_000_000
FLUSH_WINDOWS = 1_000_000


def _sliding(values: np.ndarray, length: int, pick: Callable) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``length`` consecutive values."""
    width = 1
    while 2 * width <= length:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = length - width
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def _half(window: int) -> int:
    """Words in a run: two runs, one from each end, cover the window."""
    return (window + 1) // 2


def _windows(texts: list[bytes], ids: WordIds, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes of runs of half a window, whether a window starts at each word, word counts)."""
    words, counts = word_ids(texts, ids)
    inside = np.zeros(max(len(words) - window + 1, 0), bool)
    for begin, count in zip(first_positions(counts).tolist(), counts.tolist()):
        if count >= window:
            inside[begin : begin + count - window + 1] = True
    return run_hashes(words, _half(window)), inside, counts


def _smallest_runs(runs: np.ndarray, inside: np.ndarray, window: int) -> np.ndarray:
    """For every window, the smallest hash of its runs of half a window; 0 where no window starts."""
    smallest = _sliding(runs, window - _half(window) + 1, np.minimum)
    return np.where(inside, smallest, np.uint64(0))


def _cells(runs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each run in either row of the sketch."""
    mask = np.uint64(width - 1)
    return runs & mask, (runs >> np.uint64(32)) & mask


def _partial_sketch(window: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, size = WordIds(), [], 0
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                runs, inside, _ = _windows(texts, ids, window)
                if not inside.any():
                    continue
                smallest = _smallest_runs(runs, inside, window)
                # A run stands for some window exactly if it equals the greatest minimum around it.
                reach = window - _half(window)
                around = _sliding(np.pad(smallest, reach), reach + 1, np.maximum)
                chosen = runs[runs == around]
                held.append(chosen)
                size += len(chosen)
                if size >= FLUSH_RUNS:
                    yield from _messages(np.concatenate(held), width)
                    held, size = [], 0
        if held:
            yield from _messages(np.concatenate(held), width)

    return count


def _messages(runs: np.ndarray, width: int) -> Iterator[pa.RecordBatch]:
    """The occupied cells, and those hit more than once, by block of the sketch."""
    for row, cells in enumerate(_cells(runs, width)):
        cells, hits = np.unique(cells.astype(np.uint32), return_counts=True)
        blocks, begins = np.unique(cells // BLOCK, return_index=True)
        low, ends = (cells % BLOCK).astype("<u2"), [*begins[1:], len(cells)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(blocks.astype(np.int32) + row * (width // BLOCK)),
                pa.array([low[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                pa.array([low[a:b][hits[a:b] > 1].tobytes() for a, b in zip(begins, ends)], pa.binary()),
            ],
            ["block", "hit", "hit_again"],
        )


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of the merged sketch, from rows in order of block: a bit for each cell counted over once."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    for block, messages in groupby(rows, key=itemgetter(0)):
        once, more = np.zeros(BLOCK, bool), np.zeros(BLOCK, bool)
        for _, hit, hit_again in messages:
            cells = np.frombuffer(hit, "<u2")
            more[cells] |= once[cells]
            once[cells] = True
            more[np.frombuffer(hit_again, "<u2")] = True
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "repeated": [np.packbits(more).tobytes()]})


def repeated_run_sketch(texts: DataFrame, window: int) -> tuple[Broadcast, int]:
    """(bit for each sketch cell counted more than once, cells in a row of the sketch).

    The width follows the size of the corpus up to ``MAX_WIDTH`` cells, so the
    broadcast holds 128 MB at most.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    width = min(MAX_WIDTH, max(MIN_WIDTH, 1 << int(size // BYTES_PER_CELL).bit_length()))
    merged = (
        texts.select("text")
        .mapInArrow(_partial_sketch(window, width), "block int, hit binary, hit_again binary")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_merge_sketches, "block int, repeated binary")
    )
    bits = np.zeros((2 * width // BLOCK, BLOCK // 8), np.uint8)
    for row in merged.collect():
        bits[row.block] = np.frombuffer(row.repeated, np.uint8)
    return spark.sparkContext.broadcast(bits.reshape(-1)), width


def _may_repeat(runs: np.ndarray, width: int, bits: np.ndarray) -> np.ndarray:
    """Whether both rows of the sketch count the run more than once."""
    out = np.ones(len(runs), bool)
    for row, cells in enumerate(_cells(runs, width)):
        cells = cells.astype(np.int64) + row * width
        out &= (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 > 0
    return out


def _candidates(window: int, width: int, sketch: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, docs, size, rows = WordIds(), [], [], 0, 0
        for batch in batches:
            for first, texts in text_slices(batch.column(0)):
                runs, inside, counts = _windows(texts, ids, window)
                starts = np.flatnonzero(inside)
                if len(starts):
                    starts = starts[_may_repeat(_smallest_runs(runs, inside, window)[starts], width, sketch.value)]
                    begins = first_positions(counts)
                    owner = np.searchsorted(begins, starts, "right") - 1
                    held.append((runs[starts], runs[starts + window - _half(window)], rows + owner, starts - begins[owner]))
                    size += len(starts)
                docs.append(batch.column(1).slice(first, len(texts)))
                rows += len(texts)
                if size >= FLUSH_WINDOWS:
                    yield _first_of_each(held, docs)
                    held, docs, size, rows = [], [], 0, 0
        if size:
            yield _first_of_each(held, docs)

    return search


def _first_of_each(held: list[tuple[np.ndarray, ...]], docs: list[pa.Array]) -> pa.RecordBatch:
    """Windows without an equal one that starts earlier among these rows, and runs of ``settled`` ones with it.

    Only the first have to meet the windows of other tasks, so that even the
    commonest passage sends a window or two from each task.
    """
    head, tail, row, start = (np.concatenate(parts) for parts in zip(*held))
    ids = pa.concat_arrays(docs)
    rank = pc.rank(ids, tiebreaker="dense").to_numpy()[row].astype(np.int64)
    order = np.lexsort((row, rank, tail, head))
    head, tail, row, start, rank = (values[order] for values in (head, tail, row, start, rank))
    new = np.concatenate(([True], (np.diff(head) != 0) | (np.diff(tail) != 0)))
    earliest = rank[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    again = (rank > earliest) | ~new & (np.diff(row, prepend=-1) == 0)
    settled = np.flatnonzero(again)
    settled = settled[np.lexsort((start[settled], row[settled]))]
    begins = np.flatnonzero((np.diff(start[settled], prepend=-2) != 1) | (np.diff(row[settled], prepend=-1) != 0))
    lengths, settled, others = np.diff(begins, append=len(settled)), settled[begins], np.flatnonzero(~again)
    # Settled runs need no partner: any even distribution will do.
    chosen = np.concatenate((settled, others))
    columns = [
        pa.array(np.concatenate((start[settled], head[others].view(np.int64)))),
        pa.array(np.concatenate((row[settled], tail[others].view(np.int64)))),
        ids.take(pa.array(row[chosen])),
        pa.array(start[chosen].astype(np.int32)),
        pa.array(np.concatenate((lengths, np.zeros(len(others)))).astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["head", "tail", "doc", "start", "settled"])


def _without_windows(window: int) -> Callable:
    @F.arrow_udf("n_words long, n_removed long, text string")
    def rest(texts: pa.Array, starts: pa.Array) -> pa.Array:
        totals, removed, kept = [], [], []
        for text, repeated in zip(texts.cast(pa.large_binary()), starts):
            words = (text.as_py() or b"").split()
            totals.append(len(words))
            if repeated.is_valid:
                begins, settled = (values.to_numpy() for values in repeated.values.flatten())
                change = np.zeros(len(words) + 1, np.int32)
                np.add.at(change, begins, 1)
                np.add.at(change, begins + np.maximum(settled, 1) + window - 1, -1)
                words = list(compress(words, np.cumsum(change[:-1]) == 0))
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "text"],
        )

    return rest


def drop_repeated_passages(
    docs: DataFrame, *, window: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop every word covered by a window of words that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document; windows are judged on the texts as given.  Words are separated by
    ASCII white space and compared as they are.

    Returns one row per document: the id, ``n_words``, ``n_removed`` and the
    remaining words joined by single spaces as ``text``.  NULL and empty texts
    have no words; texts shorter than a window stay whole.  Ids are expected to
    be unique: of rows that repeat an id, none is earlier than the other.  A
    document without an id stays whole.  Other columns are ignored.
    """
    source = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("doc"))
    sketch, width = repeated_run_sketch(source, window)
    kind = source.schema["doc"].dataType.simpleString()
    windows = source.where(F.col("doc").isNotNull()).mapInArrow(
        _candidates(window, width, sketch), f"head long, tail long, doc {kind}, start int, settled int"
    )
    first = F.min("doc").over(Window.partitionBy("head", "tail", F.col("settled") > 0))
    repeated = (
        windows.withColumn("first", first)
        .where((F.col("settled") > 0) | (F.col("doc") > F.col("first")))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "settled")).alias("starts"))
    )
    return (
        source.join(repeated, "doc", "left")
        .select("doc", _without_windows(window)(F.col("text"), F.col("starts")).alias("rest"))
        .select(F.col("doc").alias(id_column), "rest.*")
    )
