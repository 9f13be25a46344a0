"""Combinations of risk tier, time of day and extreme components that raise the fraud rate."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import clean_double
from cardrisk.schema import V_COLUMNS
from cardrisk.session import materialize

PATTERN_INPUTS = ["is_fraud", "amount_risk_category", "is_evening_tx", "is_late_night_tx", *V_COLUMNS]
MAX_ITEMS = 3


def transaction_items(scored: DataFrame, deviations: float = 2.0) -> Column:
    """The items of a row in a fixed order: tier, hours, then each component far below or above its mean.

    The means and deviations are those of ``scored``, without NULL and NaN.  A
    component whose mean or deviation is not a finite number gives no items.
    """
    moments = scored.agg(*[f(clean_double(c)).alias(f"{f.__name__}_{c}") for c in V_COLUMNS for f in (F.avg, F.stddev_samp)]).first()
    hours = F.when(F.col("is_evening_tx"), "evening").when(F.col("is_late_night_tx"), "late_night").otherwise("daytime")
    items = [F.concat(F.lit("tier="), "amount_risk_category"), F.concat(F.lit("hours="), hours)]
    for c in V_COLUMNS:
        mean, deviation = moments[f"avg_{c}"], moments[f"stddev_samp_{c}"]
        if deviation is not None and math.isfinite(mean) and math.isfinite(deviation):
            low, high = mean - deviations * deviation, mean + deviations * deviation
            value = clean_double(c)
            items.append(F.when(value < low, f"{c}=low").when(value > high, f"{c}=high"))
    return F.array_compact(F.array(*items))


def _subsets(items: Column, size: int) -> Column:
    """All subsets of ``size`` items, each in the order of ``items``."""
    if size == 0:
        return F.array(F.array().cast("array<string>"))
    return F.flatten(
        F.transform(
            items,
            lambda item, at: F.transform(
                _subsets(F.slice(items, at + 2, F.size(items)), size - 1), lambda others: F.concat(F.array(item), others)
            ),
        )
    )


def fraud_patterns(scored: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Sets of up to three items that match at least ``min_share`` of all frauds and raise the fraud rate.

    A pattern is returned if its rate is above that of every pattern with one item
    less; without its only item, all rows remain.  ``scored`` holds rows labelled 0
    or 1.  An item rarer than ``min_share`` among frauds can't be part of a pattern,
    so rows are first summed by their other items, of which few sets exist, and
    only these sets are taken apart.  Without frauds the result is empty.
    """
    rows = scored.select("is_fraud", transaction_items(scored).alias("items"))
    frauds = rows.where(F.col("is_fraud") == 1)
    least = min_share * frauds.count()
    common = frauds.select(F.explode("items").alias("item")).groupBy("item").count().where(F.col("count") >= least)
    names = [r["item"] for r in common.collect()]  # at most one for each tier, time of day and end of a component
    usable = F.filter("items", lambda item: item.isin(names))
    sets = rows.groupBy(usable.alias("items")).agg(F.count(F.lit(1)).alias("n"), F.sum("is_fraud").alias("frauds"))

    every = F.concat(*[_subsets(F.col("items"), size) for size in range(MAX_ITEMS + 1)])
    matched = sets.select(F.explode(every).alias("items"), "n", "frauds").groupBy("items")
    matched = matched.agg(F.sum("n").alias("transactions"), F.sum("frauds").alias("fraud_transactions"))
    matched = matched.where((F.col("fraud_transactions") >= least) & (F.col("fraud_transactions") > 0))
    matched = materialize(matched.withColumn("fraud_rate", F.col("fraud_transactions") / F.col("transactions")), "patterns")

    fewer = F.explode(F.transform("items", lambda item: F.array_remove("items", item))).alias("fewer")
    simpler = matched.select(F.col("items").alias("fewer"), F.col("fraud_rate").alias("simpler_rate"))
    simpler = matched.select("items", fewer).join(simpler, "fewer").groupBy("items").agg(F.max("simpler_rate").alias("simpler_rate"))
    overall = matched.where(F.size("items") == 0).select(F.col("fraud_rate").alias("overall"))
    return (
        matched.join(simpler, "items")
        .where(F.col("fraud_rate") > F.col("simpler_rate"))
        .join(F.broadcast(overall))
        .select(
            F.array_join("items", " & ").alias("pattern"),
            "transactions",
            "fraud_transactions",
            "fraud_rate",
            (F.col("fraud_rate") / F.col("overall")).alias("lift"),
        )
    )
