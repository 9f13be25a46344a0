"""Fraud rate per hour in which older hours count ever less."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.session import materialize

BLOCK = 32
COUNTS = ["transactions", "fraud_transactions"]


def _left(units: Column, half_life: float) -> Column:
    """The weight that is left after so many units."""
    return F.pow(F.lit(2.0), -units / F.lit(half_life))


def _before(counts: DataFrame, last: int, half_life: float) -> DataFrame:
    """Add the decayed sums of all earlier units, as of each unit's start, as ``before_`` columns.

    ``counts`` has one row for each unit ``at`` from 0 to ``last``.  Blocks of 32
    units are summed on their own.  What came before a block is the same problem
    with one row for each block, so no task ever holds more than a block.
    """
    block = F.floor(F.col("at") / BLOCK).cast("long")
    rows = counts.withColumn("block", block)
    earlier = Window.partitionBy("block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    listed = rows.withColumn("earlier", F.collect_list(F.struct("at", *COUNTS)).over(earlier))

    def local(name: str) -> Column:
        return F.aggregate("earlier", F.lit(0.0), lambda total, x: total + x[name] * _left(F.col("at") - x["at"] - 1, half_life))

    inside = listed.select("*", *[local(c).alias(f"before_{c}") for c in COUNTS]).drop("earlier")
    if last < BLOCK:
        return inside.drop("block")
    to_end = _left((F.col("block") + 1) * BLOCK - 1 - F.col("at"), half_life)
    blocks = rows.groupBy("block").agg(*[F.sum(F.col(c) * to_end).alias(c) for c in COUNTS]).withColumnRenamed("block", "at")
    carried = _before(blocks, last // BLOCK, half_life / BLOCK).select(
        F.col("at").alias("block"), *[F.col(f"before_{c}").alias(f"carried_{c}") for c in COUNTS]
    )
    since_start = _left(F.col("at") - F.col("block") * BLOCK, half_life)
    return inside.join(carried, "block").select(
        *counts.columns, *[(F.col(f"before_{c}") + F.col(f"carried_{c}") * since_start).alias(f"before_{c}") for c in COUNTS]
    )


def decayed_fraud_rates(scored: DataFrame, half_life: float = 24.0) -> DataFrame:
    """Per hour with transactions: its counts, and the fraud rate over all hours so far.

    An hour's weight halves every ``half_life`` hours, so the rate follows changes
    quickly without jumping in quiet hours.  Rows without a time, or with a label
    other than 0 and 1, are left out.
    """
    rows = scored.where(F.col("transaction_timestamp").isNotNull() & F.col("is_fraud").isin(0, 1))
    hour = F.floor(F.unix_seconds(F.col("transaction_timestamp").cast("timestamp")) / 3600).alias("hour")
    hours = rows.groupBy("transaction_date", "hour_of_day", hour).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("is_fraud").alias("fraud_transactions")
    )
    hours = materialize(hours, "hours")
    first, last = hours.agg(F.min("hour"), F.max("hour")).first()
    counts = hours.withColumn("at", F.col("hour") - F.lit(first or 0))
    found = _before(counts, (last or 0) - (first or 0), half_life)
    decayed = {c: F.col(c) + F.col(f"before_{c}") * 2.0 ** (-1 / half_life) for c in COUNTS}
    rate = decayed["fraud_transactions"] / decayed["transactions"]
    return found.select("transaction_date", "hour_of_day", *COUNTS, rate.alias("decayed_fraud_rate"))
