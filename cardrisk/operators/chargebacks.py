"""Daily fraud restated after chargebacks: each transaction once, under its latest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.rounding import exact_decimal, round_money
from cardrisk.functions.columns import clean_double
from cardrisk.operators.feed import body_key, event_time, is_valid
from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings


def current_labels(raw: DataFrame, feed: DataFrame, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per transaction with its loaded and its current label.

    Records equal in Time, Amount and V1 to V28 are one transaction, whatever
    their label.  The loaded label is the largest of its raw rows; the current
    one comes from its valid feed record that arrived last (ties: the greater
    feed_seq), or is the loaded one.  Both inputs meet in one grouping, so
    repeats and replays are merged before the shuffle.
    """
    common = [
        body_key().alias("record"),
        event_time(settings).alias("transaction_timestamp"),
        clean_double("Amount").alias("amount"),
    ]
    loaded = raw.select(*common, F.col("Class").alias("_loaded"))
    arrived = feed.where(is_valid()).select(
        *common, F.col("Class").alias("_sent"), F.struct("arrived_at", "feed_seq").alias("_order")
    )
    return (
        loaded.unionByName(arrived, allowMissingColumns=True)
        .groupBy("record")
        .agg(
            F.first("transaction_timestamp").alias("transaction_timestamp"),
            F.first("amount").alias("amount"),
            F.max("_loaded").alias("loaded_label"),
            F.max_by("_sent", "_order").alias("_latest"),
        )
        .withColumn("current_label", F.coalesce("_latest", "loaded_label"))
        .drop("_latest")
    )


def restated_fraud(labels: DataFrame) -> DataFrame:
    """Per event date: frauds as loaded, as they stand now, and what turned them."""
    loaded, current = F.col("loaded_label"), F.col("current_label")
    was_fraud, is_fraud = loaded.eqNullSafe(F.lit(1)), current.eqNullSafe(F.lit(1))
    was_genuine = loaded.eqNullSafe(F.lit(0))
    amount = F.sum(F.when(is_fraud, exact_decimal("amount")))
    return labels.groupBy(F.to_date("transaction_timestamp").alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(was_fraud).alias("loaded_fraud"),
        F.count_if(was_genuine & is_fraud).alias("turned_fraud"),
        F.count_if(was_fraud & ~is_fraud).alias("cleared_fraud"),
        F.count_if(~was_fraud & ~was_genuine & is_fraud).alias("new_fraud"),
        F.count_if(is_fraud).alias("current_fraud"),
        F.coalesce(round_money(amount, 2), F.lit(0.0)).alias("current_fraud_amount"),
    )
