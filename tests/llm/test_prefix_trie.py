"""The conversation prefix trie against counts over every prefix, for shards of every size."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from cardrisk.llm.parentheses import Parentheses, least_between
from cardrisk.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, sizes long"


def plain_trie(rows: list[tuple], ids: list[int]) -> set[tuple]:
    """The nodes from the members of every prefix."""
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {c: [x[2:] for x in sorted(turns.get(c, []))] for c in {*turns, *ids}}
    members = defaultdict(list)
    for conv in sorted(conversations):
        said = conversations[conv]
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)

    def totals(prefix):
        below = [totals(c) for c in children[prefix]]
        saved = (len(members[prefix]) - 1) * (len(prefix[-1][1]) if prefix else 0)
        return sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)

    found = set()
    for prefix, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        numbers = (min(convs), len(prefix), parent, len(convs), len(children[prefix]), *totals(prefix))
        found.add((*numbers, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def made_up_turns(seed: int) -> list[tuple]:
    """Conversations made up for the test: few distinct turns, so that many begin alike."""
    draw = random.Random(seed)
    rows = []
    for conv in draw.sample(range(1000), 90):
        if conv % 3 == 0:
            said = [("user", "hello"), ("assistant", "hello, how can I help?"), (None, None)]
        else:
            said = [(draw.choice(["user", None, ""]), draw.choice(["a", "b", "漢字", None, ""])) for _ in range(draw.randint(1, 6))]
        rows += [(conv, turn if turn else None, *x, None, None) for turn, x in enumerate(said)]
    rows += [(5000, t, "user", f"turn {t}", None, None) for t in range(70)] + [(None, 1, "user", "nobody", None, None)]
    rows += [(5001, 2, "user", "b", None, None), (5001, 2, "user", "a", None, None), (5001, 2, "user", "a", None, None)]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("shard_turns", [1 << 15, 40, 1])
def test_trie_equals_counts_over_all_prefixes(spark, shard_turns):
    rows, ids = made_up_turns(shard_turns), [7, 5000, 6000, 6001]
    names = spark.createDataFrame([(i,) for i in [*ids, None]], "conv_id long")
    trie = conversation_trie(spark.createDataFrame(rows, SCHEMA), names, shard_turns=shard_turns).collect()
    assert len(trie) == len({(r.conv_id, r.depth) for r in trie})
    assert {tuple(r) for r in trie} == plain_trie(rows, ids)


def test_trie_without_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_closing_parentheses_and_least_values():
    draw = random.Random(2)
    for size in (1, 2, 50, 3000):
        depths = [0]
        for _ in range(size - 1):
            depths.append(draw.randint(max(1, depths[-1] - draw.choice([0, 0, 0, 300])), depths[-1] + 1))
        tree, ends, open_nodes, closes = Parentheses(np.array(depths)), [], [], {}
        close = tree.find_close()
        for place, step in enumerate(tree.steps):
            if step == 1:
                open_nodes.append(place)
            else:
                closes[open_nodes.pop()] = place
        assert [closes[o] for o in tree.opens] == close.tolist()
        values, begins = np.array([draw.random() for _ in depths]), np.arange(size)
        ends = np.array([draw.randint(b + 1, size) for b in begins])
        assert least_between(values, begins, ends).tolist() == [values[b:e].min() for b, e in zip(begins, ends)]
