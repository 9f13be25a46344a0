"""Language identification with Bloom filters that answer for all languages at once.

The filter's slots are bitmasks with one bit for each language.  The masks at an
n-gram's slots, combined with AND, name every language that uses the n-gram.
Their bits are counted over the whole text, language by language, and the counts
are corrected for the share of n-grams that a filter of its fill level accepts by
chance.  The language that explains most of the text is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.folds import about_each
from cardrisk.llm.text import run_hashes, text_slices

UNDETERMINED = "und"
GRAM = 4
SLOTS = 1 << 21
MIN_SHARE = 2e-5
SLICE = 1 << 20

#: Characters below 128 that aren't letters count as spaces.
LETTERS = np.array([c if 97 <= c <= 122 else 32 for c in range(128)], np.uint32)


class LanguageFilter(NamedTuple):
    """Languages, the commonest first, and the slots with a bit for each; a row of slots holds 64 languages."""

    languages: list[str]
    slots: np.ndarray

    def accepted_by_chance(self) -> np.ndarray:
        return np.array([np.mean(_bit(self.slots, i)) ** 2 for i in range(len(self.languages))])


def _bit(masks: np.ndarray, language: int) -> np.ndarray:
    return masks[language // 64] >> np.uint64(language % 64) & np.uint64(1)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all character n-grams, number of n-grams of each text)."""
    texts = [f"  {text.decode().lower()}  " for text in texts]
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").copy()
    ascii_ = chars < 128
    chars[ascii_] = LETTERS[chars[ascii_]]
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    inside = np.ones(len(chars), bool)
    for back in range(1, GRAM):
        inside[ends - back] = False
    return run_hashes(chars.astype(np.uint64), GRAM)[inside[: len(chars) - GRAM + 1]], np.diff(ends, prepend=0) - GRAM + 1


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64(SLOTS - 1)
    return grams & mask, (grams >> np.uint64(32)) & mask


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), object)
        for first, texts in text_slices(batch.column(0), SLICE):
            grams, counts = _grams(texts)
            owner = np.repeat(languages[first : first + len(texts)], counts)
            for language in set(languages[first : first + len(texts)]):
                found, n = np.unique(grams[owner == language], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                )


def learn_languages(
    docs: DataFrame, *, rows: int = 20_000, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> LanguageFilter:
    """Fill a filter from about ``rows`` documents of every known language, or all if it has fewer.

    An n-gram belongs to a language if it is at least ``MIN_SHARE`` of the
    language's n-grams, so each language has 50,000 at most.
    """
    known = docs.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())
    known = known.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang"), F.col(id_column).alias("id"))
    sample, documents = about_each(known, rows, "id", "lang")
    grams = sample.select("text", "lang").mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = grams.groupBy("lang").agg(F.sum("n").alias("total"))
    common = grams.join(F.broadcast(totals), "lang").where(F.col("n") >= MIN_SHARE * F.col("total")).collect()
    languages = sorted({row.lang for row in common}, key=lambda x: (-documents[x], x))
    slots, number = np.zeros((len(languages) // 64 + 1, SLOTS), np.uint64), {language: i for i, language in enumerate(languages)}
    owner = np.array([number[row.lang] for row in common], np.int64)
    bits = np.uint64(1) << (owner % 64).astype(np.uint64)
    for places in _slots(np.array([row.gram for row in common], np.int64).view(np.uint64)):
        np.bitwise_or.at(slots, (owner // 64, places.astype(np.int64)), bits)
    return LanguageFilter(languages, slots)


def _predict(texts: list[bytes], known: LanguageFilter, chance: np.ndarray) -> tuple[list[str], list[float]]:
    grams, counts = _grams(texts)
    first, second = _slots(grams)
    masks = [row[first] & row[second] for row in known.slots]
    begins = np.cumsum(counts) - counts
    hits = np.array([np.add.reduceat(_bit(masks, i), begins) for i in range(len(chance))], float)
    explained = np.clip((hits - counts * chance[:, None]) / (1 - chance[:, None]), 0, None)
    best = explained.argmax(axis=0)
    share = explained.max(axis=0) / np.maximum(explained.sum(axis=0), 1e-9)
    letters = [any(map(str.isalpha, text.decode())) for text in texts]
    return (
        [known.languages[i] if some else UNDETERMINED for i, some in zip(best, letters)],
        [float(x) if some else 0.0 for x, some in zip(share, letters)],
    )


def predict_language(docs: DataFrame, known: LanguageFilter, *, text_column: str = "text") -> Column:
    """Column function: a text's language and the winner's share of what all languages explain, from 0 to 1.

    A text that is NULL or has no letter is ``und``, with score 0; so is every
    text if no language was learned.  Where languages explain equally much, the
    commoner one is chosen.
    """
    filter_ = docs.sparkSession.sparkContext.broadcast(tuple(known))

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        own = LanguageFilter(*filter_.value)
        names, scores, chance = [], [], own.accepted_by_chance()
        for _, part in text_slices(texts, SLICE):
            found = _predict(part, own, chance) if own.languages else ([UNDETERMINED] * len(part), [0.0] * len(part))
            names += found[0]
            scores += found[1]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict(F.col(text_column))
