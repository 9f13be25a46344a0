"""Nearest known frauds against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cardrisk.operators.neighbours import nearest_rows
from cardrisk.plans.queries import similar_transactions
from cardrisk.schema import V_COLUMNS


def distances(a, b):
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(2))


@pytest.mark.parametrize("cell_rows", [5_000, 60])
def test_recall_against_all_pairs(spark, cell_rows):
    """Clusters of different sizes made up for the test, one with half of all rows, and visitors between them."""
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 4, (9, 28))
    known = centres[np.minimum(draw.integers(0, 18, 2_000), 8)] + draw.normal(0, 1, (2_000, 28))
    queries = np.concatenate([centres[draw.integers(0, 9, 300)] * 0.8 + draw.normal(0, 1, (300, 28)), known[:5]])
    table = lambda name, rows: spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], f"{name} long, vector array<double>")
    found = nearest_rows(table("id", queries), table("known", known), 5, cell_rows=cell_rows).collect()
    exact = distances(queries, known)
    assert {(r.id, r["rank"]) for r in found} == {(i, n) for i in range(len(queries)) for n in range(1, 6)}
    assert len({(r.id, r.known) for r in found}) == len(found)
    assert all(math.isclose(r.distance, exact[r.id, r.known], abs_tol=1e-9) for r in found)
    good = np.mean([r.distance <= np.sort(exact[r.id])[4] + 1e-9 for r in found])
    assert good == 1 if cell_rows == 5_000 else good >= 0.9


def test_few_or_no_known_rows(spark):
    queries = spark.createDataFrame([(1, [0.0] * 28)], "id long, vector array<double>")
    known = spark.createDataFrame([(7, [3.0, 4.0] + [0.0] * 26)], "known long, vector array<double>")
    assert [tuple(r) for r in nearest_rows(queries, known, 5).collect()] == [(1, 1, 7, 5.0)]
    assert nearest_rows(queries, known.where("false"), 5).count() == 0
    assert nearest_rows(queries.where("false"), known, 5).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_frauds_of_new_transactions(spark, data_dir, scale):
    clean = lambda x: None if x is None or math.isnan(x) else x + 0.0
    body = lambda r: tuple(clean(r[c]) for c in ["Time", "Amount", *V_COLUMNS])
    raw, feed = (spark.read.parquet(f"{data_dir}/{scale}/{t}.parquet").collect() for t in ("card_txn_raw", "card_txn_feed"))
    loaded, frauds = {body(r) for r in raw}, {body(r) for r in raw if r["Class"] == 1}
    new = {}
    for r in feed:
        if r["Time"] is not None and clean(r["Amount"]) is not None and r["Class"] in (0, 1) and body(r) not in loaded:
            new[(*body(r), r["Class"])] = min(r["feed_seq"], new.get((*body(r), r["Class"]), r["feed_seq"]))
    vector = lambda b: [x or 0.0 for x in b[2:30]]
    found = similar_transactions(spark, f"{data_dir}/{scale}").collect()
    exact = dict(zip(new.values(), np.sort(distances(np.array([vector(b) for b in new]), np.array([vector(b) for b in frauds])), axis=1)))
    k = min(5, len(frauds))
    assert {(r.first_feed_seq, r["rank"]) for r in found} == {(s, n) for s in exact for n in range(1, k + 1)}
    assert all(math.isclose(r.distance, exact[r.first_feed_seq][r["rank"] - 1], abs_tol=1e-9) for r in found)
