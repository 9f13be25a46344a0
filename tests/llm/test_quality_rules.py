"""Counts behind the quality rules against plain loops, and the order of the rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm.quality_rules import COUNTS, RULES, Texts, order_rules, plan_cascade, rate_quality
from cardrisk.llm.text import WordIds
from tests.llm.texts import SCHEMA, documents, made_up_texts


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_verdicts(spark):
    draw = random.Random(6)
    rows = made_up_texts() + [(900 + i, " ".join(draw.choices(["a", "b|", "*", "漢字", "c\n", "\n"], k=60))) for i in range(40)]
    rows += [(990, "fine words of a text that says something new every time"), (991, "word | " * 3 + " | ".join("abcdefghijkl"))]
    docs = documents(spark, rows)
    cascade = plan_cascade(docs, rows=50)
    found = {r.doc_id: r.x for r in docs.select("doc_id", rate_quality(F.col("text"), cascade).alias("x")).collect()}
    for doc, text in rows:
        counts, r = plain_counts(text), found[doc]
        assert tuple(r[name] for name in COUNTS) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        alone = Texts([(text or "").encode()], WordIds())
        assert r.kept == (not r.base_failed and not any(rule(alone)[0] for rule in RULES.values()))
    assert found[990].kept and not found[991].kept


def test_quality_without_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    cascade = plan_cascade(empty)
    assert {step.rule for step in cascade} == set(RULES)
    assert empty.select(rate_quality(F.col("text"), cascade)).count() == 0


def test_quality_where_all_texts_are_too_short(spark):
    docs = documents(spark, [(1, "two words"), (2, ""), (3, None)]).coalesce(1)
    cascade = plan_cascade(docs)
    found = docs.select(rate_quality(F.col("text"), cascade).alias("x")).select("x.n_words", "x.base_failed", "x.kept").collect()
    assert sorted(map(tuple, found)) == [(0, True, False), (0, True, False), (2, True, False)]


@pytest.mark.parametrize(
    ("rule", "text"),
    [
        ("symbols", "some words with # and <b> signs"),
        ("capitals", "ALL of THIS IS LOUD"),
        ("shouting", "so! new! and! great"),
        ("word length", "w" * 60),
        ("repeated lines", "a line\na line\na line\na line\nanother"),
        ("one word", "buy this buy that buy"),
        ("stuttering", "a a b b c c d d"),
        ("no letters", "12 34 + 56 words"),
    ],
)
def test_each_rule(rule, text):
    texts = Texts([text.encode(), b"A plain text in which all the words make sense.", b""], WordIds())
    assert RULES[rule](texts).tolist() == [True, False, False]


def test_rules_are_ordered_by_what_they_still_reject_for_their_cost():
    rejected = {frozenset("ab"): 50, frozenset("b"): 10, frozenset("c"): 30, frozenset(): 10}
    order = order_rules({"a": 2.0, "b": 1.0, "c": 1.0, "d": 0.5}, rejected)
    assert [step.rule for step in order] == ["b", "c", "d", "a"]
    assert np.allclose([step.rejected_share for step in order], [0.6, 0.75, 0, 0])
