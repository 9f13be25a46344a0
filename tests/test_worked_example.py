"""The sixteen-row worked example: gaps, z-scores, tiers, flags and the daily summary."""

from __future__ import annotations

import datetime
import math

from pyspark.sql import functions as F

from cardrisk.operators.features import transaction_features
from cardrisk.operators.staging import stage_transactions
from cardrisk.operators.summaries import daily_summary, hourly_summary
from cardrisk.plans.jobs import build_fact
from tests.fixtures import worked_raw


def _by_v1(rows):
    return {int(r["V1"]): r for r in rows}


def test_staging_keeps_every_row_and_rounds_time(spark):
    staged = stage_transactions(worked_raw(spark)).collect()
    assert len(staged) == 16
    by = _by_v1(staged)
    assert by[14]["transaction_timestamp"] == datetime.datetime(2013, 9, 2, 12, 0, 3)
    assert by[12]["transaction_timestamp"] == datetime.datetime(2013, 9, 2, 3, 46, 40)
    assert all(len(r["transaction_id"]) == 32 for r in staged)
    assert len({r["transaction_id"] for r in staged}) == 15


def test_gaps_z_and_log(spark):
    feats = _by_v1(transaction_features(stage_transactions(worked_raw(spark))).collect())
    assert len(feats) == 15
    gaps = {k: r["time_since_prev_tx"] for k, r in feats.items()}
    expected = {1: 0, 2: 1, 3: 2, 4: 21596, 5: 1, 8: 21599, 9: 1, 10: 21599, 11: 1, 12: 13600, 13: 29600, 14: 3, 15: 43196}
    for k, v in expected.items():
        assert gaps[k] == v, (k, gaps[k])
    tied = sorted([(feats[6]["transaction_id"], gaps[6]), (feats[7]["transaction_id"], gaps[7])])
    assert [g for _, g in tied] == [21600, 0]
    assert math.isclose(feats[9]["amount_z_score"], 3.75)
    assert all(math.isclose(r["amount_z_score"], -0.25) for k, r in feats.items() if k != 9)
    assert math.isclose(feats[1]["amount_log"], 2.397895, abs_tol=1e-6)
    assert math.isclose(feats[9]["amount_log"], 5.141664, abs_tol=1e-6)
    assert feats[1]["day_of_week"] == 1


def test_scored_flags(spark):
    fact = _by_v1(build_fact(worked_raw(spark)).collect())
    row9 = fact[9]
    assert row9["amount_risk_category"] == "Critical"
    assert row9["is_priority_high_value"] and row9["is_priority_off_peak"] and row9["is_priority_review"]
    assert fact[1]["velocity_flag"] and not fact[3]["velocity_flag"]
    assert all(r["amount_risk_category"] == "Normal" for k, r in fact.items() if k != 9)
    flags = ["velocity_flag", "is_amount_outlier_3sigma", "is_priority_high_value", "is_priority_off_peak",
             "is_priority_review", "is_evening_tx", "is_late_night_tx", "is_off_peak_tx"]
    assert all(r[f] is not None for r in fact.values() for f in flags)


def test_daily_and_hourly_summary(spark):
    fact = build_fact(worked_raw(spark))
    daily = {r["transaction_date"]: r for r in daily_summary(fact).collect()}
    d1 = daily[datetime.date(2013, 9, 1)]
    assert (d1["transactions_count"], d1["total_amount"], d1["avg_transaction_amount"]) == (10, 260.0, 26.0)
    assert (d1["fraud_transactions_count"], d1["fraud_amount"], d1["fraud_rate"]) == (2, 180.0, 0.2)
    assert (d1["outlier_transactions_count"], d1["critical_amount_transactions_count"]) == (1, 1)
    assert (
        d1["priority_high_value_transactions_count"],
        d1["priority_off_peak_transactions_count"],
        d1["priority_review_transactions_count"],
    ) == (1, 1, 1)
    assert (d1["priority_review_rate"], d1["off_peak_transactions_count"]) == (0.1, 6)
    d2 = daily[datetime.date(2013, 9, 2)]
    assert (d2["transactions_count"], d2["total_amount"], d2["avg_transaction_amount"]) == (5, 50.0, 10.0)
    assert (d2["fraud_transactions_count"], d2["fraud_amount"], d2["fraud_rate"]) == (0, 0.0, 0.0)
    assert d2["off_peak_transactions_count"] == 3
    assert hourly_summary(fact).count() == 11


def test_exact_money_rounding(spark):
    # Two made-up transactions, amounts 1.00 and 1.01 in one hour: the mean
    # 1.005 rounds half away from zero.
    raw = spark.createDataFrame(
        [(100.0, *[0.0] * 28, 1.0, 0), (200.0, *[0.0] * 28, 1.01, 0)],
        worked_raw(spark).schema,
    )
    day = daily_summary(build_fact(raw)).collect()[0]
    assert day["avg_transaction_amount"] == 1.01
    assert day["total_amount"] == 2.01


def test_one_row_and_equal_amounts_give_null_z(spark):
    raw = worked_raw(spark).where(F.col("V1") <= 5)
    fact = build_fact(raw).collect()
    assert all(r["amount_z_score"] is None for r in fact)
    assert all(r["amount_risk_category"] == "Normal" and not r["is_amount_outlier_3sigma"] for r in fact)
