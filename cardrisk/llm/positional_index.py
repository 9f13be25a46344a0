"""Search for benchmark passages through a distributed positional inverted index.

The index is a stored table.  A row covers a shard of documents: their ids and
word counts, the shard's terms in order, and for each term the positions where
it occurs.  A search first sums the terms' postings over all shards.  Within
each shard it then starts every phrase from the postings of its rarest term and
keeps those that the next rarest term's postings, moved by its offset in the
phrase, contain too, until no position is left or all terms have agreed.  A large
benchmark is searched in parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.text import WordIds, first_positions, text_slices, word_ids
from cardrisk.session import materialize

SHARD_BYTES = 4 << 20
#: Benchmark text that is searched for at once; every task holds about four times as much.
PART_BYTES = 8 << 20
PROXIMITY_TERMS = 3
POSTINGS_AT_ONCE = 1 << 19

#: A shard is a row of several megabytes.  By default, Parquet looks at the size of pages and row groups only after 100
#: rows, and both are held in memory as a whole, so memory would follow the number of shards that a task writes or reads.
INDEX_OPTIONS = {
    "parquet.page.row.count.limit": "1",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.block.size.row.check.min": "1",
    "parquet.block.size.row.check.max": "1",
}

#: Everything but digits, letters and non-ASCII bytes separates words; A-Z become a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def normal_words(texts: list[bytes], ids: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all words in order, word count of each text)."""
    return word_ids([text.translate(WORD_BYTES) for text in texts], ids)


def _index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids = WordIds()
    for batch in batches:
        for first, texts in text_slices(batch.column(1), SHARD_BYTES):
            words, counts = normal_words(texts, ids)
            words = words.view(np.int64)
            order = np.argsort(words, kind="stable")
            terms, begins = np.unique(words[order], return_index=True)
            docs = batch.column(0).slice(first, len(texts))
            columns = [docs, pa.array(counts), *map(pa.array, (terms, np.diff(begins, append=len(words)), order))]
            columns[3:] = [column.cast(pa.int32()) for column in columns[3:]]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
            yield pa.RecordBatch.from_arrays(lists, ["docs", "n_words", "terms", "n_postings", "positions"])


def build_index(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The stored positional index of all documents; a NULL text has no words."""
    kind = docs.schema[id_column].dataType.simpleString()
    source = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    shards = source.mapInArrow(
        _index_shards,
        f"docs array<{kind}>, n_words array<long>, terms array<long>, n_postings array<int>, positions array<int>",
    )
    return materialize(shards.withColumn("shard", F.monotonically_increasing_id()), "positional-index", INDEX_OPTIONS)


class Phrases(NamedTuple):
    """Every window of some items' words."""

    items: list[str | None]
    item: np.ndarray
    #: The distinct words, in order, and each word's place among them.
    terms: np.ndarray
    words: np.ndarray
    #: Each window's first word, number of words, and offsets of its words, the rarest first.
    starts: np.ndarray
    sizes: np.ndarray
    rarest: np.ndarray


def _term_counts(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for known, postings in zip(*batch.columns):
                found, at, here = np.intersect1d(terms, known.values.to_numpy(), assume_unique=True, return_indices=True)
                total[at] += postings.values.to_numpy()[here]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(terms[seen]), pa.array(total[seen])], ["term", "n"])

    return count


def benchmark_phrases(index: DataFrame, items: list[tuple[str | None, str | None]], window: int) -> Phrases:
    """All windows of the items (id, text) with at most ``window`` words, rarest terms first."""
    words, counts = normal_words([(text or "").encode() for _, text in items], WordIds())
    terms, words = np.unique(words.view(np.int64), return_inverse=True)
    found = index.select("terms", "n_postings").mapInArrow(_term_counts(terms), "term long, n long")
    frequency = np.zeros(len(terms) + 1, np.int64)
    for row in found.groupBy("term").agg(F.sum("n").alias("n")).collect():
        frequency[np.searchsorted(terms, row.term)] = row.n
    frequency[-1] = np.iinfo(np.int64).max  # stands behind the last word of short windows
    windows = np.where(counts > 0, np.maximum(counts - window, 0) + 1, 0)
    item = np.repeat(np.arange(len(items)), windows)
    starts = first_positions(counts)[item] + np.arange(len(item)) - first_positions(windows)[item]
    sizes = np.minimum(counts[item], window)
    offsets = np.arange(window)
    rarest = np.empty((len(item), window), np.int16)
    for part in np.array_split(np.arange(len(item)), len(item) // 100_000 + 1):
        inside = offsets < sizes[part, None]
        at = np.where(inside, words[np.minimum(starts[part, None] + offsets, len(words) - 1)] if len(words) else 0, len(terms))
        rarest[part] = np.argsort(frequency[at], axis=1, kind="stable")
    return Phrases([name for name, _ in items], item, terms, words.astype(np.int32), starts, sizes, rarest)


class _Shard:
    """One shard's postings, also as the term and the document at each position."""

    def __init__(self, n_words: np.ndarray, terms: np.ndarray, n_postings: np.ndarray, positions: np.ndarray) -> None:
        self.terms, self.n_postings, self.positions = terms, n_postings, positions
        self.lists = first_positions(n_postings)
        self.term_at = np.empty(len(positions), np.int32)
        self.term_at[positions] = np.repeat(np.arange(len(terms)), n_postings)
        self.doc_at = np.repeat(np.arange(len(n_words)), n_words)

    def places(self, terms: np.ndarray) -> np.ndarray:
        """Where the terms stand among the shard's, -1 for those it lacks."""
        place = np.searchsorted(self.terms, terms)
        place[place == len(self.terms)] = 0
        return np.where(self.terms[place] == terms, place, -1) if len(self.terms) else np.full(len(terms), -1)

    def holds(self, place: np.ndarray, at: np.ndarray, same_doc_as: np.ndarray) -> np.ndarray:
        """Whether the terms' postings contain these positions, in the same documents as others."""
        inside = np.clip(at, 0, len(self.term_at) - 1)
        return (inside == at) & (self.term_at[inside] == place) & (self.doc_at[inside] == self.doc_at[same_doc_as])


def _find(shard: _Shard, phrases: Phrases, reach: int) -> tuple[np.ndarray, set[tuple[int, int]], set[tuple[int, int]]]:
    """(words inside exact matches, (document, item) of exact matches, the same of near ones)."""
    place = shard.places(phrases.terms)
    word = np.append(place[phrases.words], -1)
    first_words = phrases.starts[:, None] + phrases.rarest[:, :PROXIMITY_TERMS]
    short = np.arange(first_words.shape[1]) >= phrases.sizes[:, None]
    possible = np.flatnonzero(((word[np.where(short, -1, first_words)] >= 0) | short).all(1))
    lacking = first_positions(word[:-1] < 0)
    complete = lacking[phrases.starts + phrases.sizes] == lacking[phrases.starts]
    n = shard.n_postings[word[first_words[possible, 0]]].astype(np.int64)
    hit, exact, near = np.zeros(len(shard.positions) + 1, np.int64), set(), set()
    for part in np.split(np.arange(len(possible)), np.flatnonzero(np.diff(np.cumsum(n) // POSTINGS_AT_ONCE)) + 1):
        window = np.repeat(possible[part], n[part])
        begins = shard.lists[word[first_words[possible[part], 0]]]
        at = shard.positions[np.arange(len(window)) + np.repeat(begins - first_positions(n[part])[:-1], n[part])].astype(np.int64)

        left, from_ = window[complete[window]], at[complete[window]]
        from_ = from_ - phrases.rarest[left, 0]
        for k in range(phrases.rarest.shape[1]):
            offset, anchor = phrases.rarest[left, k], from_ + phrases.rarest[left, 0]
            agrees = (k >= phrases.sizes[left]) | shard.holds(word[np.minimum(phrases.starts[left] + offset, len(word) - 1)], from_ + offset, anchor)
            left, from_ = left[agrees], from_[agrees]
        np.add.at(hit, from_, 1)
        np.add.at(hit, from_ + phrases.sizes[left], -1)
        exact |= set(zip(shard.doc_at[from_].tolist(), phrases.item[left].tolist()))

        for k in range(1, first_words.shape[1]):
            close = k >= phrases.sizes[window]
            term = word[np.where(close, -1, first_words[window, k])]
            for distance in range(-reach, reach + 1):
                close |= shard.holds(term, at + distance, at)
            window, at = window[close], at[close]
        near |= set(zip(shard.doc_at[at].tolist(), phrases.item[window].tolist()))
    return np.cumsum(hit[:-1]) > 0, exact, near


def _search(phrases: Broadcast, reach: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = Phrases(*phrases.value)
        for batch in batches:
            for shard, docs, n_words, *postings in zip(*batch.columns):
                counts = n_words.values.to_numpy()
                hit, exact, near = _find(_Shard(counts, *(x.values.to_numpy() for x in postings)), wanted, reach)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard.as_py()] * len(counts), pa.int64()), pa.array(np.arange(len(counts))), docs.values, pa.array(counts),
                        _runs(hit, first_positions(counts)), _names(exact, wanted.items, len(counts)), _names(near, wanted.items, len(counts)),
                    ],
                    ["shard", "place", "doc", "n_words", "hits", "items", "near_items"],
                )

    return search


def _runs(hit: np.ndarray, places: np.ndarray) -> pa.Array:
    """For each document, (first, end) of its runs of hit words."""
    begins = np.append(False, hit[:-1])[: len(hit)]
    begins[places[:-1][places[:-1] < len(hit)]] = False
    begins = np.flatnonzero(hit & ~begins)
    ends = np.append(hit[1:], False)[: len(hit)]
    ends[places[1:][places[1:] > 0] - 1] = False
    ends = np.flatnonzero(hit & ~ends) + 1
    own = places[np.searchsorted(places, begins, "right") - 1]
    runs = pa.StructArray.from_arrays([pa.array(begins - own), pa.array(ends - own)], ["first", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, places), pa.int32()), runs)


def _names(found: set[tuple[int, int]], names: list[str | None], size: int) -> pa.Array:
    """The distinct names of the items found in each document, in order; nameless ones are left out."""
    out: list[set[str]] = [set() for _ in range(size)]
    for doc, item in found:
        if names[item] is not None:
            out[doc].add(names[item])
    return pa.array([sorted(x) for x in out], pa.list_(pa.string()))


def _covered(runs: Column) -> Column:
    """How many words lie in at least one of the runs."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    add = lambda seen, run: F.struct(
        F.greatest(seen["end"], run["end"]).alias("end"),
        (seen["n"] + F.greatest(run["end"] - F.greatest(run["first"], seen["end"]), F.lit(0))).alias("n"),
    )
    return F.aggregate(F.array_sort(runs), start, add, lambda seen: seen["n"])


def _parts(items: DataFrame, part_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The distinct (id, text) in parts of about ``part_bytes`` of text, at least one."""
    items = items.select(F.col(items.columns[0]).cast("string").alias("item"), F.col(items.columns[1]).alias("text")).distinct()
    parts = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1
    for part in range(parts):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()]


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    reach: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find benchmark passages in all documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower
    case for A-Z.  A phrase is ``window`` consecutive words of an item, or all
    words of a shorter item.

    Returns one row per document: the id, ``n_words``, ``n_hit`` (words inside a
    phrase that occurs exactly), ``items`` (ids, as sorted text, of the items
    with such phrases) and ``near_items`` (items for which the three rarest
    terms of a phrase lie within ``reach`` words of the rarest).  NULL and empty
    texts have no words and match nothing, on either side.  The words of an item
    without an id count, but the item isn't listed.  Rows that repeat an id are
    returned as often.  Other columns are ignored.

    The index is read once for every ``part_bytes`` of benchmark text.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    index = build_index(docs, id_column=id_column, text_column=text_column)
    postings = index.select("shard", "docs", "n_words", "terms", "n_postings", "positions")
    found = []
    for items in _parts(benchmark.select(item_column, item_text_column), part_bytes):
        phrases = docs.sparkSession.sparkContext.broadcast(tuple(benchmark_phrases(index, items, window)))
        ddl = f"doc {kind}, n_words long, hits array<struct<first: long, end: long>>, items array<string>, near_items array<string>"
        found.append(postings.mapInArrow(_search(phrases, reach), f"shard long, place long, {ddl}"))
    merged = found[0]
    if len(found) > 1:
        for more in found[1:]:
            merged = merged.unionByName(more.where((F.size("hits") > 0) | (F.size("near_items") > 0)))
        names = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
        one = [F.first(c).alias(c) for c in ("doc", "n_words")]
        merged = merged.groupBy("shard", "place").agg(*one, F.flatten(F.collect_list("hits")).alias("hits"), names("items"), names("near_items"))
    return merged.select(F.col("doc").alias(id_column), "n_words", _covered(F.col("hits")).alias("n_hit"), "items", "near_items")
