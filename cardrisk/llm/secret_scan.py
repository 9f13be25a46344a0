"""Secrets in texts, told from harmless identifiers by a random forest.

Candidates are all runs of 12 or more key characters, and whatever follows "=" or
":", however short and with whichever characters.  The forest judges their length, the transitions between kinds of characters, how much
of them dictionary words cover, the path or address around them, and the words
next to them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml import Transformer
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.folds import about_each
from cardrisk.llm.text import WordIds, joined_hash
from cardrisk.session import materialize, scratch_dir

RUN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
#: What follows "=" or ":", in quotes or up to white space.  A quote inside an unquoted value belongs to it unless it opens or closes another.
VALUE = re.compile(
    r"""[=:]\s*+(?:"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`|((?:[^\s"'`]|(?<![=:,{\[(])["'`](?=[^\s=:,;)\]}>]))+))"""
)
#: The same up to the next mark that may begin another value, as in addresses and lists of settings.
PART = re.compile(r"""[=:][\s"'`]*+([^\s"'`=:&,;]+)""")
CLOSING = ".,;)]}>"
NEIGHBOURHOOD = 48
BUCKETS = 48
WORD = re.compile(r"[^\W\d_]{2,}")
#: A dictionary word is in this share of a group's documents, and in so many at least.
MIN_SHARE = 1e-3
MIN_DOCUMENTS = 3
DICTIONARY_WORD = re.compile(r"[^\W\d_]{3,}")
COUNTED_WORDS = 1_000_000
FILTER_BITS = 1 << 26
PROBES = 5

_KINDS = np.full(256, 3)
for _kind, _range in enumerate((b"az", b"AZ", b"09")):
    _KINDS[_range[0] : _range[1] + 1] = _kind


def _bucket(word: str) -> int:
    return hashlib.blake2b(word.encode(), digest_size=4).digest()[0] % BUCKETS


def features(before: str, candidate: str, after: str, dictionary: Dictionary) -> list[float]:
    """Length, character transitions, dictionary coverage, path and neighbouring words of a candidate."""
    kinds = _KINDS[np.frombuffer(candidate.encode(), np.uint8)]
    transitions = np.bincount(4 * kinds[:-1] + kinds[1:], minlength=16) / max(len(kinds) - 1, 1)
    covered = 0
    for letters in DICTIONARY_WORD.findall(candidate.lower()):
        at = 0
        while at < len(letters) - 2:
            size = next((n for n in range(min(12, len(letters) - at), 2, -1) if letters[at : at + n] in dictionary), 0)
            covered += size
            at += size or 1
    joined = before[-1:].strip() + after[:1].strip()
    path = [float(mark in (before.rsplit(None, 1) or [""])[-1] + candidate) for mark in "/=:@"]
    near = np.zeros(2 * BUCKETS)
    for word in WORD.findall(before.lower())[-3:]:
        near[_bucket(word)] = 1
    for word in WORD.findall(after.lower())[:1]:
        near[BUCKETS + _bucket(word)] = 1
    return [float(len(candidate)), len(set(candidate)) / len(candidate), *transitions, covered / len(candidate), float("." in joined), *path, *near]


def _features_column(dictionary: Dictionary) -> Callable:
    @F.arrow_udf("array<double>")
    def of(before: pa.Array, candidate: pa.Array, after: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (before, candidate, after)))
        return pa.array([features(a or "", b, c or "", dictionary) if b else None for a, b, c in rows], pa.list_(pa.float64()))

    return of


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """(start, end) of every candidate, in order; a value and its parts overlap.

    The punctuation that closes a sentence or bracket isn't part of an unquoted value.
    """
    spans = {match.span() for match in RUN.finditer(text)}
    for match in VALUE.finditer(text):
        start, end = match.span(match.lastindex)
        spans.add((start, end if match.lastindex < 4 else start + len(match[4].rstrip(CLOSING))))
    for match in PART.finditer(text):
        spans.add((match.start(1), match.start(1) + len(match[1].rstrip(CLOSING))))
    return sorted((start, end) for start, end in spans if start < end)


def _candidates_column() -> Callable:
    @F.arrow_udf("array<struct<start: int, before: string, candidate: string, after: string>>")
    def candidates(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), *((name, pa.string()) for name in ("before", "candidate", "after"))]))
        found = []
        for text in texts:
            whole = text.as_py() or ""
            found.append(
                [
                    {"start": a, "before": whole[max(0, a - NEIGHBOURHOOD) : a], "candidate": whole[a:b], "after": whole[b : b + NEIGHBOURHOOD]}
                    for a, b in candidate_spans(whole)
                ]
            )
        return pa.array(found, kind)

    return candidates


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(group, word id, number of documents) from (groups, text), summed over many documents at a time."""
    ids, words, counts, groups, counted = WordIds(), [], [], [], 0

    def rows() -> pa.RecordBatch:
        flat, of = np.concatenate(words), np.repeat(np.array(groups, np.int64), counts, axis=0)
        columns = []
        for group in of.T:
            _, first, n = np.unique(joined_hash(flat, group.view(np.uint64)), return_index=True, return_counts=True)
            columns.append((group[first], flat[first].view(np.int64), n))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*columns)], ["group", "word", "count"])

    for batch in batches:
        for of, text in zip(zip(*(column.to_pylist() for column in batch.columns[:-1])), batch.columns[-1]):
            found = {ids[word.encode()] for word in DICTIONARY_WORD.findall((text.as_py() or "").lower())}
            words.append(np.fromiter(found, np.uint64, len(found)))
            counts.append(len(found))
            groups.append(of)
            counted += len(found)
            if counted > COUNTED_WORDS:
                yield rows()
                words, counts, groups, counted = [], [], [], 0
    if words:
        yield rows()


class Dictionary:
    """A Bloom filter of words: its size is fixed, and it takes under 1 % of other words for its own up to 7 million words."""

    def __init__(self, slots: np.ndarray, bits: np.ndarray) -> None:
        table = np.zeros(FILTER_BITS // 64, np.int64)
        table[slots] = bits
        self.table = table.astype("<i8").tobytes()

    def __contains__(self, word: str) -> bool:
        at, step = divmod(xxhash.xxh3_64_intdigest(word.encode()), 1 << 32)
        for _ in range(PROBES):
            at = (at + step) % FILTER_BITS
            if not self.table[at >> 3] >> (at & 7) & 1:
                return False
        return True


def _probes(word: Column) -> Column:
    """The filter's bits of a word id, as :class:`Dictionary` looks them up."""
    at, step = F.shiftrightunsigned(word, 32), word.bitwiseAND(F.lit((1 << 32) - 1))
    return F.explode(F.array(*[(at + step * F.lit(k)).bitwiseAND(F.lit(FILTER_BITS - 1)) for k in range(1, PROBES + 1)]))


def common_words(docs: DataFrame, text_column: str, group_columns: Sequence[str]) -> Dictionary:
    """The words of three or more letters that are common in any one group of documents.

    Every column of ``group_columns`` groups all documents by its values; a
    column that ``docs`` lacks is left out, and without any, all documents are
    one group.  So a small language or source has its own words, however large
    the others are.
    """
    columns = [F.col(c).cast("string") for c in group_columns if c in docs.columns] or [F.lit("")]
    names = [f"group_{i}" for i in range(len(columns))]
    groups = [F.xxhash64(F.lit(i), F.coalesce(F.concat(F.lit("="), c), F.lit(""))).alias(name) for i, (c, name) in enumerate(zip(columns, names))]
    grouped = docs.select(*groups, F.col(text_column).alias("text"))
    counted = grouped.mapInArrow(_document_frequency, "group long, word long, count long").groupBy("group", "word").agg(F.sum("count").alias("n"))
    sizes = grouped.select(F.explode(F.array(*names)).alias("group")).groupBy("group").agg(F.count(F.lit(1)).alias("documents"))
    common = F.col("n") >= F.greatest(F.lit(MIN_DOCUMENTS), MIN_SHARE * F.col("documents"))
    found = counted.where(F.col("n") >= MIN_DOCUMENTS).join(sizes, "group").where(common).select(_probes(F.col("word")).alias("at"))
    bit = F.expr("shiftleft(1L, cast(at & 63 as int))")
    slots = found.groupBy(F.shiftright("at", 6).alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    return Dictionary(slots["slot"].to_numpy(), slots["bits"].to_numpy())


def train_forest(findings: DataFrame, dictionary: Dictionary, *, rows: int = 20_000, trees: int = 40) -> Transformer | float:
    """A random forest from about ``rows`` findings of each kind: (before, candidate, after, is_secret).

    If they are all secrets or all harmless, or there are none, the one score they allow: 1 or 0.
    """
    known = findings.where(F.col("candidate").isNotNull() & F.col("is_secret").isNotNull())
    sample, kinds = about_each(known, rows, "candidate", "is_secret")
    if len(kinds) < 2:
        return float(True in kinds)
    rated = sample.select(
        F.col("is_secret").cast("double").alias("label"),
        array_to_vector(_features_column(dictionary)(F.col("before"), F.col("candidate"), F.col("after"))).alias("features"),
    )
    rated = materialize(rated, "rated-findings")  # training reads them several times
    path = scratch_dir(findings.sparkSession, "forest")
    RandomForestClassifier(numTrees=trees, maxDepth=8, seed=9, probabilityCol="chance").fit(rated).save(path)
    return RandomForestClassificationModel.load(path)  # the stored forest has no ties to the training session


def find_secrets(
    docs: DataFrame,
    findings: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: Sequence[str] = ("lang", "source"),
) -> DataFrame:
    """Rate every candidate in every text with a forest trained on labelled ``findings``.

    ``findings`` has the text ``before`` and ``after`` each ``candidate``, and
    whether it ``is_secret``; rows without a candidate or label are ignored.
    Dictionary words are those common in any one group of documents that agree
    in one of ``group_columns``, as far as ``docs`` has these columns.

    Returns one row per candidate, also where candidates overlap: the id, ``start`` and ``length`` in characters,
    ``candidate_sha256`` instead of the candidate itself, ``score`` from 0 to 1
    and ``is_secret`` (a score of one half or more).  NULL and empty texts have
    no candidates.  Rows that repeat an id are rated as often.  Other columns are
    ignored.  Without findings of both kinds, every score is 0, or 1 if all are secrets.
    """
    dictionary = common_words(docs, text_column, group_columns)
    forest = train_forest(findings, dictionary)
    found = docs.select(F.col(id_column).alias("id"), F.explode(_candidates_column()(F.col(text_column))).alias("found"))
    rated = found.select(
        "id",
        "found.start",
        F.char_length("found.candidate").alias("length"),
        F.sha2("found.candidate", 256).alias("candidate_sha256"),
        array_to_vector(_features_column(dictionary)("found.before", "found.candidate", "found.after")).alias("features"),
    )
    if isinstance(forest, float):
        scored, score = rated, F.lit(forest)
    else:
        scored, score = forest.transform(rated), vector_to_array("chance")[1]
    return scored.select(
        F.col("id").alias(id_column), "start", "length", "candidate_sha256", score.alias("score"), (score >= 0.5).alias("is_secret")
    )
