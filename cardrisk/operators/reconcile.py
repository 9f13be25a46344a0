"""Reconciliation of stored summaries with the fact they were built from.

The recount and the summary have one row per period, so both sides of each
join are small; the fact itself is only aggregated (partially, map-side).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import flag
from cardrisk.operators.summaries import count_metrics
from cardrisk.schema import COUNT_METRICS, DAILY_KEYS, HOURLY_KEYS


def reconcile_review_counts(fact: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Periods whose summary review count differs from a recount of the fact.

    Full outer match on equal keys (a NULL key never matches); a missing side
    counts as 0, so a missing summary row whose recount is 0 is not reported.
    Keys come from the fact side, so a summary-only row has NULL keys.
    """
    recount = fact.groupBy(*keys).agg(
        F.count_if(flag(F.col("is_priority_review"))).cast("long").alias("priority_count_from_fact")
    )
    s = summary.select(
        *[F.col(k).alias(f"_s_{k}") for k in keys],
        F.col("priority_review_transactions_count").cast("long").alias("priority_count_from_summary"),
    )
    cond = reduce(lambda a, b: a & b, [recount[k] == s[f"_s_{k}"] for k in keys])
    joined = recount.join(s, cond, "full_outer")
    differs = F.coalesce("priority_count_from_fact", F.lit(0)) != F.coalesce(
        "priority_count_from_summary", F.lit(0)
    )
    return joined.where(differs).select(*keys, "priority_count_from_fact", "priority_count_from_summary")


def reconcile_daily(fact: DataFrame, daily: DataFrame) -> DataFrame:
    """Dates whose stored daily review count differs from the fact."""
    return reconcile_review_counts(fact, daily, DAILY_KEYS)


def reconcile_hourly(fact: DataFrame, hourly: DataFrame) -> DataFrame:
    """Date-hours whose stored hourly review count differs from the fact."""
    return reconcile_review_counts(fact, hourly, HOURLY_KEYS)


def _metric_diffs(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """Per key present on either side and per count metric, the rows where they differ."""
    l = left.select(key, *[F.col(m).cast("long").alias(f"_l_{m}") for m in COUNT_METRICS])
    r = right.select(F.col(key).alias("_r_key"), *[F.col(m).cast("long").alias(f"_r_{m}") for m in COUNT_METRICS])
    joined = l.join(r, l[key] == r["_r_key"], "full_outer").select(
        F.coalesce(F.col(key), F.col("_r_key")).alias(key),
        *[F.col(f"_l_{m}") for m in COUNT_METRICS],
        *[F.col(f"_r_{m}") for m in COUNT_METRICS],
    )
    pairs = ", ".join(f"'{m}', `_l_{m}`, `_r_{m}`" for m in COUNT_METRICS)
    long = joined.selectExpr(key, f"stack({len(COUNT_METRICS)}, {pairs}) AS (metric, _lv, _rv)")
    lv = F.coalesce("_lv", F.lit(0)).cast("long")
    rv = F.coalesce("_rv", F.lit(0)).cast("long")
    return long.where(lv != rv).select(key, "metric", lv.alias(left_name), rv.alias(right_name))


def reconcile_all_daily_metrics(fact: DataFrame, daily: DataFrame) -> DataFrame:
    """Every count of the stored daily summary against a recount of the stored fact.

    Rows with a NULL date are left out on both sides.
    """
    recount = count_metrics(fact.where(F.col("transaction_date").isNotNull()), DAILY_KEYS)
    stored = daily.where(F.col("transaction_date").isNotNull())
    return _metric_diffs(stored, recount, "transaction_date", "stored_value", "recounted_value")


def rollup_consistency(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Dates and counts where the hourly rows do not add up to the daily row.

    A missing daily row or missing hourly rows count as 0.
    """
    sums = hourly.groupBy("transaction_date").agg(
        *[F.sum(F.col(m).cast("long")).alias(m) for m in COUNT_METRICS]
    )
    d = daily.where(F.col("transaction_date").isNotNull())
    sums = sums.where(F.col("transaction_date").isNotNull())
    return _metric_diffs(d, sums, "transaction_date", "daily_value", "hourly_sum")
