"""Scoring: velocity, outlier, risk tier, time-of-day and priority flags.

The "top 1% of the day" rule is a percent rank per transaction date.  A
window partitioned by date would put each day in one task, so the rank is
computed from per-(date, amount) row counts instead: the number of rows with a
smaller amount (NULL smallest) over the day's rows minus one.  For the fact,
only the least amount of each day whose rank reaches the threshold is needed;
that per-day cut-off table is tiny and broadcast, and ``amount >= cutoff`` is
exactly ``rank >= threshold`` because the rank never falls as the amount
grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.columns import (
    amount_outlier,
    off_peak_flags,
    priority_high_value,
    priority_off_peak,
    priority_review,
    risk_category,
    velocity_flag,
)
from cardrisk.operators.features import RANK_COLUMNS
from cardrisk.schema import FACT_COLUMNS
from cardrisk.session import bounded_lookup
from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings


def amount_rank_table(rows: DataFrame, date: str = "transaction_date", amount: str = "amount") -> DataFrame:
    """Per date and distinct amount: rows, rows below, the day's rows and the percent rank.

    ``rows`` holds one row per transaction.  The rows below an amount are those
    in smaller whole currency units, from a table of one row per day and unit,
    and the smaller amounts of its own unit.  A task orders the distinct
    amounts of one unit, or the distinct units of one day, never a whole day.
    """
    counts = rows.groupBy(date, amount).agg(F.count(F.lit(1)).alias("rows")).withColumn("_unit", F.floor(amount))
    day = Window.partitionBy("_u_date")
    smaller_units = day.orderBy(F.col("_u").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    units = (
        counts.groupBy(F.col(date).alias("_u_date"), F.col("_unit").alias("_u"))
        .agg(F.sum("rows").alias("_rows"))
        .select(
            "_u_date",
            "_u",
            F.coalesce(F.sum("_rows").over(smaller_units), F.lit(0)).alias("_before"),
            F.sum("_rows").over(day).alias("day_rows"),
        )
    )
    smaller = Window.partitionBy(date, "_unit").orderBy(amount).rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("_within", F.coalesce(F.sum("rows").over(smaller), F.lit(0)))
    same_unit = F.col(date).eqNullSafe(F.col("_u_date")) & F.col("_unit").eqNullSafe(F.col("_u"))
    below = F.col("_before") + F.col("_within")
    rank = F.when(F.col("day_rows") > 1, below / (F.col("day_rows") - 1)).otherwise(F.lit(0.0))
    return within.join(units, same_unit).select(
        date, amount, "rows", below.alias("rows_below"), "day_rows", rank.alias("day_rank")
    )


def high_value_cutoffs(
    features: DataFrame,
    settings: RiskSettings = DEFAULT_SETTINGS,
    date: str = "transaction_date",
    amount: str = "amount",
) -> DataFrame:
    """Per date: rows, the least non-NULL amount with rank at least the threshold, rows at or above it."""
    reached = F.col(amount).isNotNull() & (F.col("day_rank") >= settings.high_value_min_rank)
    return amount_rank_table(features, date, amount).groupBy(date).agg(
        F.max("day_rows").alias("day_rows"),
        F.min(F.when(reached, F.col(amount))).alias("cutoff_amount"),
        F.coalesce(F.sum(F.when(reached, F.col("rows"))), F.lit(0)).cast("long").alias("rows_at_cutoff"),
    )


def cutoff_lookup(
    features: DataFrame,
    settings: RiskSettings = DEFAULT_SETTINGS,
    max_days: int | None = None,
) -> DataFrame:
    """The per-day cut-off table; broadcast when the number of days is bounded below the limit.

    ``max_days`` is a proven bound on the distinct dates (from the event-time
    span); without it the dates are counted first.
    """
    table = high_value_cutoffs(features, settings).select("transaction_date", "cutoff_amount")
    if max_days is None:
        max_days = features.select("transaction_date").distinct().count()
    return F.broadcast(table) if max_days <= settings.broadcast_max_rows else table


def with_day_rank(features: DataFrame, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add ``day_rows`` and ``day_rank`` (percent rank of the amount within its date)."""
    table = amount_rank_table(features).select(
        F.col("transaction_date").alias("_r_date"),
        F.col("amount").alias("_r_amount"),
        "day_rows",
        "day_rank",
    )
    lookup, _ = bounded_lookup(table, "day_ranks", settings.broadcast_max_rows)
    cond = features["transaction_date"].eqNullSafe(lookup["_r_date"]) & features["amount"].eqNullSafe(
        lookup["_r_amount"]
    )
    return features.join(lookup, cond, "left").drop("_r_date", "_r_amount")


def score_transactions(
    features: DataFrame,
    settings: RiskSettings = DEFAULT_SETTINGS,
    max_days: int | None = None,
    columns: list[str] = FACT_COLUMNS,
) -> DataFrame:
    """The fact: one scored row per transaction, flags never NULL, in published column order.

    ``max_days`` is a proven bound on the dates of ``features`` (see
    :class:`cardrisk.operators.features.Bounds`).  With fewer ``columns``,
    ``features`` need only hold what these are computed from.
    """
    if RANK_COLUMNS & set(columns):
        cutoffs = cutoff_lookup(features, settings, max_days).select(
            F.col("transaction_date").alias("_c_date"), F.col("cutoff_amount").alias("_cutoff")
        )
        features = features.join(cutoffs, features["transaction_date"].eqNullSafe(cutoffs["_c_date"]), "left")
    outlier = amount_outlier("amount_z_score", settings.outlier_sigma)
    bands = off_peak_flags("hour_of_day", settings)
    high_value = priority_high_value(outlier, "amount", "_cutoff")
    off_peak = priority_off_peak(outlier, bands["is_off_peak_tx"])
    scores = {
        "velocity_flag": velocity_flag("time_since_prev_tx", settings.velocity_max_seconds),
        "transaction_amount": F.col("amount"),
        "is_amount_outlier_3sigma": outlier,
        "amount_risk_category": risk_category("amount_z_score", settings),
        "is_priority_high_value": high_value,
        "is_priority_off_peak": off_peak,
        "is_priority_review": priority_review(high_value, off_peak),
        **bands,
    }
    return features.select(*[scores[c].alias(c) if c in scores else F.col(c) for c in FACT_COLUMNS if c in columns])
