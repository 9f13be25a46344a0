"""Quantiles of periods from stored sketches, and bursts found in the stream."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from cardrisk.operators.feed import first_arrivals
from cardrisk.operators.quantile_sketches import RANK_ERROR, daily_sketches, period_quantiles, trailing_quantiles
from cardrisk.streaming.feed_stream import read_feed_stream

FRACTIONS = {"low": 0.01, "median": 0.5, "p90": 0.9, "p99": 0.99}


def assert_ranks(amounts, row):
    assert row.amounts == len(amounts)
    for name, fraction in FRACTIONS.items():
        below, upto = sum(a < row[name] for a in amounts), sum(a <= row[name] for a in amounts)
        assert below / len(amounts) - RANK_ERROR <= fraction <= upto / len(amounts) + RANK_ERROR


def test_quantiles_of_any_period_keep_the_stated_rank_error(spark, data_dir):
    fact = spark.read.parquet(f"{data_dir}/sf0.1/fraud_fact.parquet")
    # Half the rows arrive later, as further sketches of the same dates.
    half = F.crc32("transaction_id") % 2 == 0
    sketches = daily_sketches(fact.where(half)).unionByName(daily_sketches(fact.where(~half))).cache()
    stored = [(r[0], r[1]) for r in fact.select("transaction_date", "transaction_amount").collect() if r[1] is not None]
    between = lambda a, b: [x for d, x in stored if d is not None and a <= d <= b]
    days = sorted({d for d, _ in stored if d is not None})
    assert_ranks(between(days[2], days[9]), period_quantiles(sketches, days[2], days[9], FRACTIONS).first())
    trailing = trailing_quantiles(sketches, 7, FRACTIONS).collect()
    assert {r.period_end for r in trailing} == set(days)
    for row in trailing:
        assert_ranks(between(row.period_end - datetime.timedelta(days=6), row.period_end), row)
    nothing = period_quantiles(sketches, datetime.date(1999, 1, 1), datetime.date(1999, 2, 1), FRACTIONS).first()
    assert (nothing.amounts, nothing.median) == (0, None)
