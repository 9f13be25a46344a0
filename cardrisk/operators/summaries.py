"""Daily and hourly summaries of the scored fact: volume, fraud, anomaly and review metrics.

One list of metrics serves both grains.  Money is summed exactly as decimals
and rounded once to cents; rates are exact count ratios rounded to four
places, halves away from zero.  Each grain is one grouped aggregation with a
partial (map-side) phase, so a hot day or hour is pre-aggregated before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import flag
from cardrisk.functions.rounding import exact_decimal, round_money, round_ratio
from cardrisk.schema import COUNT_METRICS, DAILY_KEYS, HOURLY_KEYS, SUMMARY_COLUMNS
from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings

# The fact columns a summary reads.
SUMMARY_INPUTS = [
    *HOURLY_KEYS,
    "transaction_amount",
    "is_fraud",
    "is_amount_outlier_3sigma",
    "amount_risk_category",
    "is_priority_high_value",
    "is_priority_off_peak",
    "is_priority_review",
    "is_off_peak_tx",
]


def _count_true(c: Column) -> Column:
    return F.count_if(flag(c))


def _money_parts(amount: Column, prefix: str) -> list[Column]:
    dec = exact_decimal(amount)
    return [
        F.try_sum(dec).alias(f"_{prefix}_dec"),
        F.count(dec).alias(f"_{prefix}_dec_n"),
        F.sum(amount).alias(f"_{prefix}_dbl"),
        F.count(amount).alias(f"_{prefix}_n"),
    ]


def _money_total(prefix: str, scale: int) -> Column:
    """The exact decimal sum when every amount fitted a decimal, else the double sum."""
    exact_ok = (F.col(f"_{prefix}_dec_n") == F.col(f"_{prefix}_n")) & F.col(f"_{prefix}_dec").isNotNull()
    return F.when(exact_ok, round_money(f"_{prefix}_dec", scale)).otherwise(
        F.round(F.col(f"_{prefix}_dbl"), scale)
    )


def _money_mean(prefix: str, scale: int) -> Column:
    exact_ok = (F.col(f"_{prefix}_dec_n") == F.col(f"_{prefix}_n")) & F.col(f"_{prefix}_dec").isNotNull()
    exact = F.try_divide(F.col(f"_{prefix}_dec"), F.col(f"_{prefix}_n").cast("decimal(20,0)"))
    return F.when(exact_ok, round_money(exact, scale)).otherwise(
        F.round(F.try_divide(F.col(f"_{prefix}_dbl"), F.col(f"_{prefix}_n").cast("double")), scale)
    )


def counted_flags() -> dict[str, Column]:
    """What each count metric but the number of transactions counts, by name."""
    return {
        "fraud_transactions_count": F.col("is_fraud") == 1,
        "outlier_transactions_count": F.col("is_amount_outlier_3sigma"),
        "critical_amount_transactions_count": F.col("amount_risk_category") == "Critical",
        "priority_high_value_transactions_count": F.col("is_priority_high_value"),
        "priority_off_peak_transactions_count": F.col("is_priority_off_peak"),
        "priority_review_transactions_count": F.col("is_priority_review"),
        "off_peak_transactions_count": F.col("is_off_peak_tx"),
    }


def count_aggregates() -> dict[str, Column]:
    """The eight count metrics of a summary row, by name."""
    return {"transactions_count": F.count(F.lit(1))} | {name: _count_true(c) for name, c in counted_flags().items()}


def summary_aggregates(amount: str = "transaction_amount") -> list[Column]:
    """The aggregate expressions of one summary row (before rounding)."""
    amt = F.col(amount)
    counts = [e.alias(name) for name, e in count_aggregates().items()]
    return [*counts, *_money_parts(amt, "total"), *_money_parts(F.when(F.col("is_fraud") == 1, amt), "fraud")]


def count_metrics(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Only the eight count metrics per group of ``keys`` (no money)."""
    counts = [e.alias(name) for name, e in count_aggregates().items()]
    return fact.groupBy(*keys).agg(*counts).select(*keys, *COUNT_METRICS)


def summarize(fact: DataFrame, keys: list[str], settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Volume, fraud, anomaly and review metrics per group of ``keys``; periods without rows have no row."""
    return finish_summary(fact.groupBy(*keys).agg(*summary_aggregates()), keys, settings)


def finish_summary(totals: DataFrame, keys: list[str], settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The published summary of unrounded totals (:func:`summary_aggregates`)."""
    m, r = settings.money_scale, settings.rate_scale
    fraud_amount = F.coalesce(_money_total("fraud", m), F.lit(0.0))
    return totals.select(
        *keys,
        "transactions_count",
        _money_total("total", m).alias("total_amount"),
        _money_mean("total", m).alias("avg_transaction_amount"),
        "fraud_transactions_count",
        fraud_amount.alias("fraud_amount"),
        round_ratio("fraud_transactions_count", "transactions_count", r).alias("fraud_rate"),
        "outlier_transactions_count",
        "critical_amount_transactions_count",
        "priority_high_value_transactions_count",
        "priority_off_peak_transactions_count",
        "priority_review_transactions_count",
        round_ratio("priority_review_transactions_count", "transactions_count", r).alias("priority_review_rate"),
        "off_peak_transactions_count",
    ).select(*keys, *SUMMARY_COLUMNS)


def daily_summary(fact: DataFrame, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per transaction date (NULL dates form one row)."""
    return summarize(fact, DAILY_KEYS, settings)


def hourly_summary(fact: DataFrame, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per transaction date and hour of day."""
    return summarize(fact, HOURLY_KEYS, settings)
