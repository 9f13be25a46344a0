"""Calibrated probabilities and label-free scores on days that they haven't seen."""

from __future__ import annotations

import math

import pytest

from cardrisk.operators.calibration import NEVER, cheapest_threshold
from cardrisk.plans import queries as Q
from tests.fixtures import worked_raw


def store(raw, folder):
    raw.write.parquet(f"{folder}/card_txn_raw.parquet")
    return str(folder)


def test_probabilities_match_the_rates_of_unseen_days(spark, data_dir):
    rows = Q.calibrated_fraud_probability(spark, f"{data_dir}/sf0.1").collect()
    known = [r for r in rows if r.is_fraud in (0, 1)]
    frauds = sum(r.is_fraud for r in known)
    rate = frauds / len(known)
    assert len({r.transaction_date for r in rows}) == 4 and frauds >= 15
    assert abs(sum(r.fraud_probability for r in known) - frauds) <= 4 * math.sqrt(frauds)
    assert sum((r.fraud_probability - r.is_fraud) ** 2 for r in known) / len(known) <= rate * (1 - rate) / 2
    lost = sum(r.transaction_amount or 0 for r in known if r.is_fraud)
    missed = sum(r.transaction_amount or 0 for r in known if r.is_fraud and not r.needs_review)
    assert 5 * sum(r.needs_review for r in known) + missed < lost
    assert all(r.needs_review == (r.fraud_probability >= r.threshold) for r in rows)


@pytest.mark.parametrize(("labels", "expected"), [("Class = 0", {0.0}), ("Class = 1", {1.0}), ("false", set())])
def test_one_label_or_no_rows(spark, tmp_path, labels, expected):
    folder = store(worked_raw(spark).where(labels), tmp_path)
    rows = Q.calibrated_fraud_probability(spark, folder, holdout_days=1).collect()
    assert {r.fraud_probability for r in rows} <= expected | {0.0}
    scores = Q.label_free_anomaly_scores(spark, folder).collect()
    assert {r.anomaly_score for r in scores} == ({0.0} if expected else set())


def test_cheapest_threshold_against_all_costs(spark):
    rows = [(0.0, 0.0, 10.0), (0.0, 1.0, 2.0), (0.3, 0.0, 5.0), (0.3, 1.0, 7.0), (0.9, 1.0, 50.0), (0.9, 0.0, 1.0)]
    scored = spark.createDataFrame(rows, "probability double, label double, amount double")
    for review_cost in (0.1, 3.0, 5.0, 100.0):
        cost = {c: sum(review_cost if p >= c else a * y for p, y, a in rows) for c in (0.0, 0.3, 0.9, NEVER)}
        assert cost[cheapest_threshold(scored, [0.0, 0.3, 0.9], review_cost)] == min(cost.values())


def test_unusual_transactions_are_frauds_on_unseen_days(spark, data_dir):
    rows = Q.label_free_anomaly_scores(spark, f"{data_dir}/sf0.1")
    again = dict(Q.label_free_anomaly_scores(spark, f"{data_dir}/sf0.1").select("transaction_id", "anomaly_score").collect())
    found = rows.collect()
    assert {r.transaction_id: r.anomaly_score for r in found} == again and len(found) == len(again)
    last = sorted({r.transaction_date for r in found if r.transaction_date})[-4:]
    frauds, genuine = ([r.anomaly_score for r in found if r.transaction_date in last and r.is_fraud == label] for label in (1, 0))
    better = sum((f > g) + (f == g) / 2 for f in frauds for g in genuine)
    assert len(frauds) >= 10 and better / len(frauds) / len(genuine) > 0.9


def test_patterns_need_frauds_and_beat_their_parts(spark, tmp_path):
    assert Q.fraud_patterns(spark, store(worked_raw(spark).where("Class = 0"), tmp_path / "genuine")).count() == 0
    found = {r.pattern: r for r in Q.fraud_patterns(spark, store(worked_raw(spark), tmp_path / "all")).collect()}
    assert found["tier=Critical"].fraud_rate == 1.0 and found["tier=Critical"].lift == 7.5
    assert "tier=Critical & hours=evening" not in found
