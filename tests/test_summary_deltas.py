"""Summaries refreshed from changed rows: any split of the arrivals, replays, and a refresh that stopped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardrisk.operators.summary_deltas import refresh_summaries, start_summaries
from tests.compare import rows_equal


def summaries(spark, target):
    return [[tuple(r) for r in spark.read.parquet(f"{target}/{name}").collect()] for name in ("fraud_hourly", "fraud_daily")]


def assert_same(one, other):
    for a, b in zip(one, other):
        ok, msg = rows_equal(a, b, rel=1e-12, abs_tol=0.0)
        assert ok, msg


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return [spark.read.parquet(f"{data_dir}/odd/{name}.parquet") for name in ("fraud_fact", "fact_arrivals")]


def test_any_split_of_the_arrivals_gives_the_same_summaries(spark, stored, tmp_path):
    fact, feed = stored
    once, split = str(tmp_path / "once"), str(tmp_path / "split")
    start_summaries(fact, once)
    before = summaries(spark, once)
    refresh_summaries(fact, feed, once)
    start_summaries(fact, split)
    for part in (2, 0, 2, 1):  # the later part first, and one part twice
        refresh_summaries(fact, feed.where(F.col("feed_seq") % 3 == part), split)
    assert_same(summaries(spark, once), summaries(spark, split))
    refresh_summaries(fact, feed, split)
    assert_same(summaries(spark, once), summaries(spark, split))

    hourly, daily = summaries(spark, once)
    touched = {r[0] for r in feed.select(F.to_date(F.timestamp_add("SECOND", F.round("Time").cast("long"), F.lit("2013-09-01").cast("timestamp_ntz")))).distinct().collect()}
    assert {r for r in before[0] if r[0] not in touched | {None}} <= set(hourly)
    assert sum(r[1] for r in daily) == sum(r[2] for r in hourly)


def test_a_label_that_turns_back_is_taken_back(spark, stored, tmp_path):
    """Chargebacks made up for the test: stored transactions reported as fraud, then as genuine again."""
    fact, feed = stored
    target = str(tmp_path / "summaries")
    start_summaries(fact, target)
    before = summaries(spark, target)
    known = fact.where("is_fraud = 0 and transaction_date is not null and transaction_amount is not null").limit(20)
    seconds = F.timestamp_diff("SECOND", F.lit("2013-09-01").cast("timestamp_ntz"), F.col("transaction_timestamp")).cast("double")
    columns = {"Time": seconds, "Amount": F.col("transaction_amount"), "batch_id": F.lit(1).cast("long")}
    report = known.withColumns(columns | {"arrived_at": F.lit("2013-10-01").cast("timestamp_ntz")})
    number = lambda label, seq: report.withColumns({"Class": F.lit(label).cast("long"), "feed_seq": F.lit(seq).cast("long")}).select(*feed.columns)
    refresh_summaries(fact, number(1, 7), target)
    assert sum(r[4] for r in summaries(spark, target)[1]) >= sum(r[4] for r in before[1]) + 20
    refresh_summaries(fact, number(0, 8), target)
    assert_same(before, summaries(spark, target))
    refresh_summaries(fact, number(1, 7), target)  # an old report changes nothing
    assert_same(before, summaries(spark, target))


def test_a_stopped_refresh_can_be_repeated(spark, stored, tmp_path):
    fact, feed = stored
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    for target in (whole, stopped):
        start_summaries(fact, target)
        refresh_summaries(fact, feed, target)
    os.remove(f"{stopped}/totals/version=1/_SUCCESS")  # as if it had stopped while writing the totals
    refresh_summaries(fact, feed, stopped)
    assert_same(summaries(spark, whole), summaries(spark, stopped))
