"""Amount quantiles of any period from stored, mergeable sketches, without reading transactions again."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import clean_double

#: The size of a sketch, and the error of its ranks that follows: under 1 % with 99 % certainty.
SKETCH_SIZE = 400
RANK_ERROR = 0.01


def daily_sketches(rows: DataFrame, date: str = "transaction_date", amount: str = "transaction_amount") -> DataFrame:
    """Per date, the number of amounts and a KLL sketch of them; NULL and NaN amounts are left out.

    Sketches of later arrivals can be appended as further rows of their date.
    """
    value = clean_double(amount)
    return rows.where(value.isNotNull()).groupBy(F.col(date).alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("amounts"), F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias("sketch")
    )


def _quantiles(sketch: Column, fractions: dict[str, float]) -> list[Column]:
    return [F.kll_sketch_get_quantile_double(sketch, F.lit(f)).alias(name) for name, f in fractions.items()]


def period_quantiles(sketches: DataFrame, first: datetime.date, last: datetime.date, fractions: dict[str, float]) -> DataFrame:
    """One row: the number of amounts from ``first`` to ``last`` and their quantiles, by name; NULL without amounts."""
    merged = sketches.where(F.col("transaction_date").between(first, last)).agg(
        F.coalesce(F.sum("amounts"), F.lit(0)).alias("amounts"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    known = F.when(F.col("amounts") > 0, F.col("sketch"))
    return merged.select("amounts", *_quantiles(known, fractions))


def trailing_quantiles(sketches: DataFrame, days: int, fractions: dict[str, float]) -> DataFrame:
    """Per date with amounts: the quantiles of all amounts of the ``days`` days that end with it."""
    ends = sketches.select(F.col("transaction_date").alias("period_end")).where(F.col("period_end").isNotNull()).distinct()
    reaches = sketches.withColumn("period_end", F.explode(F.sequence("transaction_date", F.date_add("transaction_date", days - 1))))
    merged = reaches.join(ends, "period_end", "left_semi").groupBy("period_end").agg(
        F.sum("amounts").alias("amounts"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    return merged.select("period_end", "amounts", *_quantiles(F.col("sketch"), fractions))
