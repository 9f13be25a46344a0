"""Quality rules as a cascade: a text that one rule rejects is spared the later ones.

All rules must pass, so their order changes only the work.  A sample shows what
each rule costs and which texts it rejects.  The rule that rejects most of the
remaining sample for its cost comes first, and so on.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.folds import about
from cardrisk.llm.text import WordIds, first_positions, joined_hash, run_hashes, text_slices, word_ids

REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_SHARE = 0.2
SYMBOLS = b"#*$%&|<>"
WORD_WITH_LETTER = re.compile(rb"[^ \t-\r]*?[A-Za-z\x80-\xff][^ \t-\r]*")

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _is(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))


_SYMBOL, _SHOUT = _is(SYMBOLS), _is(b"!?")
_UPPER, _LOWER = _is(bytes(range(65, 91))), _is(bytes(range(97, 123)))
_IN_WORD = ~_is(b" \t\n\v\f\r") & ((np.arange(256) & 0xC0) != 0x80)  # the first byte of every such character


class Texts:
    """Texts as UTF-8, with the numbers that several rules use; each is computed when first needed."""

    def __init__(self, texts: list[bytes], ids: WordIds) -> None:
        self.texts, self.ids = texts, ids

    def __len__(self) -> int:
        return len(self.texts)

    def only(self, chosen: np.ndarray) -> Texts:
        """Some of the texts, with the numbers known so far."""
        part = Texts([self.texts[i] for i in np.flatnonzero(chosen)], self.ids)
        for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines"):
            if name in self.__dict__:
                part.__dict__[name] = self.__dict__[name][chosen]
        return part

    def count(self, kind: np.ndarray) -> np.ndarray:
        """How many bytes of a kind each text has."""
        before = first_positions(kind[np.frombuffer(b"".join(self.texts), np.uint8)])
        return np.diff(before[first_positions([len(t) for t in self.texts])])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return word_ids(self.texts, self.ids)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words[1]

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.count(_IN_WORD)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(_SYMBOL)

    @cached_property
    def lines(self) -> list[list[bytes]]:
        return [[line for line in text.split(b"\n") if line.strip()] for text in self.texts]

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        return np.array([len(x) - len(set(x)) for x in self.lines], np.int64)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside runs of five that occur more than once in their text."""
        flat, counts = self.words
        places, owner = first_positions(counts), np.repeat(np.arange(len(counts)), counts)
        runs = run_hashes(flat, REPEAT_WORDS)
        start = np.flatnonzero(owner[: len(runs)] == owner[len(owner) - len(runs) :])
        keys = joined_hash(runs[start], owner[start].astype(np.uint64))
        _, same, n = np.unique(keys, return_inverse=True, return_counts=True)
        again = start[n[same] > 1]
        inside = np.zeros(len(flat) + 1, np.int64)
        np.add.at(inside, again, 1)
        np.add.at(inside, again + REPEAT_WORDS, -1)
        return np.diff(first_positions(np.cumsum(inside[:-1]) > 0)[places])

    @cached_property
    def n_stuttered(self) -> np.ndarray:
        """Words that equal the word before them."""
        flat, counts = self.words
        same = np.append(False, flat[1:] == flat[:-1])[: len(flat)]
        places = first_positions(counts)
        same[places[:-1][counts > 0]] = False
        return np.diff(first_positions(same)[places])

    @property
    def base_failed(self) -> np.ndarray:
        """Too short, or too much of it repeated."""
        return (self.n_words < MIN_WORDS) | (self.n_repeat_words > MAX_REPEAT_SHARE * self.n_words)


def _mostly_one_word(texts: Texts) -> np.ndarray:
    return np.array([max(Counter(t.split()).values(), default=0) for t in texts.texts]) > 0.3 * texts.n_words


def _mostly_without_letters(texts: Texts) -> np.ndarray:
    return np.array([len(WORD_WITH_LETTER.findall(t)) for t in texts.texts]) < 0.7 * texts.n_words


#: Which texts each rule rejects.
RULES: dict[str, Callable[[Texts], np.ndarray]] = {
    "symbols": lambda t: t.n_symbols > 0.1 * t.n_words,
    "capitals": lambda t: t.count(_UPPER) > t.count(_LOWER),
    "shouting": lambda t: t.count(_SHOUT) > 0.5 * t.n_words,
    "word length": lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words),
    "repeated lines": lambda t: t.n_dup_lines > 0.5 * np.array([len(x) for x in t.lines]),
    "one word": _mostly_one_word,
    "stuttering": lambda t: t.n_stuttered > 0.3 * t.n_words,
    "no letters": _mostly_without_letters,
}


class Step(NamedTuple):
    """A rule with its cost and effect on the sample, after the steps before it."""

    rule: str
    seconds_per_text: float
    rejected_share: float


def order_rules(costs: dict[str, float], rejected: dict[frozenset[str], int]) -> list[Step]:
    """The rules by how many of the remaining texts they reject for their cost.

    ``rejected`` counts the sample's texts by the rules that reject them.  Rules
    that reject no more texts come last, the cheapest of them first.
    """
    steps, left, remaining = [], dict(costs), dict(rejected)
    while left:
        total = max(sum(remaining.values()), 1)
        share = {rule: sum(n for by, n in remaining.items() if rule in by) / total for rule in left}
        best = max(left, key=lambda rule: (share[rule] / max(left[rule], 1e-12), -left[rule]))
        steps.append(Step(best, left.pop(best), share[best]))
        remaining = {by: n for by, n in remaining.items() if best not in by}
    return steps


def _try_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(rule, seconds) for each rule, and (rules that reject a text, joined; number of such texts)."""
    seconds, found, ids = Counter(), Counter(), WordIds()
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            base = Texts(texts, ids)
            base = base.only(~base.base_failed)
            by: list[list[str]] = [[] for _ in base.texts]
            for rule, rejects in RULES.items():
                begun = time.perf_counter()
                hit = rejects(base.only(np.ones(len(base), bool)))
                seconds[rule] += time.perf_counter() - begun
                for i in np.flatnonzero(hit):
                    by[i].append(rule)
            found.update("\n".join(x) for x in by)
    names = [*seconds, *found]
    yield pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array([*seconds.values(), *[None] * len(found)], pa.float64()), pa.array([*[0] * len(seconds), *found.values()], pa.int64())],
        ["name", "seconds", "texts"],
    )


def plan_cascade(docs: DataFrame, *, rows: int = 2_000, id_column: str = "doc_id", text_column: str = "text") -> list[Step]:
    """Order the rules by trying them all on about ``rows`` documents that aren't short or repetitive.

    Costs are measured, so the order can change from run to run; what is kept doesn't.
    """
    tried = about(docs, rows, id_column).select(text_column).mapInArrow(_try_rules, "name string, seconds double, texts long")
    found = tried.groupBy("name", F.col("seconds").isNotNull().alias("cost")).agg(F.sum("seconds").alias("seconds"), F.sum("texts").alias("texts")).collect()
    rejected = {frozenset(filter(None, r["name"].split("\n"))): r["texts"] for r in found if not r["cost"]}
    texts = max(sum(rejected.values()), 1)
    costs = dict.fromkeys(RULES, 0.0) | {r["name"]: r["seconds"] / texts for r in found if r["cost"]}
    return order_rules(costs, rejected)


def rate_quality(text: Column, cascade: list[Step]) -> Column:
    """The counts of a text, ``base_failed`` and whether it's ``kept``.

    Words end at ASCII white space.  ``word_chars`` counts their characters,
    ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that
    equal an earlier line, and ``n_repeat_words`` the words inside runs of five
    that occur twice or more.  A text fails at once with under 10 words, or over
    20 % of them repeated; all others go through the cascade.  A NULL text has no
    words and fails.
    """
    order = [step.rule for step in cascade]

    @F.arrow_udf("struct<" + ", ".join(f"{name}: long" for name in COUNTS) + ", base_failed: boolean, kept: boolean>")
    def rate(column: pa.Array) -> pa.Array:
        found, ids = [], WordIds()
        for _, part in text_slices(column):
            texts = Texts(part, ids)
            counts, failed = [getattr(texts, name) for name in COUNTS], texts.base_failed
            kept = np.flatnonzero(~failed)
            left = texts.only(~failed)
            for rule in order:
                passed = ~RULES[rule](left)
                kept, left = kept[passed], left.only(passed)
            found.append([*counts, failed, np.isin(np.arange(len(part)), kept)])
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, t) for t in [np.int64] * 5 + [bool] * 2]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], [*COUNTS, "base_failed", "kept"])

    return rate(text)
