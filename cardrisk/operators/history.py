"""Point-in-time features: what was known about amounts and velocity before each transaction.

Transactions of one second don't see each other, so everything is computed per
busy second and joined back.  A second's whole past is the past of its hour's
first second, from a table of one row per hour, and the earlier seconds of the
hour.  For the last minute and hour, every second also enters the next hour's
group, so a group holds two hours at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.columns import z_score
from cardrisk.functions.rounding import exact_decimal, round_money
from cardrisk.session import materialize

HOUR = 3_600
# Running totals over all earlier transactions, and how two of them add up.
TOTALS = {"n": F.sum, "values": F.sum, "total": F.sum, "least": F.min, "most": F.max}
COMBINE = {F.sum: lambda a, b: F.coalesce(a + b, a, b), F.min: F.least, F.max: F.greatest}


def _past(seconds: DataFrame, columns: dict) -> DataFrame:
    """The seconds with ``past_`` totals of the columns over all earlier seconds, NULL where there are none."""
    hours = seconds.groupBy("hour").agg(*[add(c).alias(c) for c, add in columns.items()])
    earlier_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("hour", *[add(c).over(earlier_hours).alias(f"_{c}") for c, add in columns.items()])
    earlier = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    within = seconds.select("*", *[add(c).over(earlier).alias(f"past_{c}") for c, add in columns.items()])
    both = {f"past_{c}": COMBINE[add](F.col(f"past_{c}"), F.col(f"_{c}")) for c, add in columns.items()}
    return within.join(before, "hour").withColumns(both).drop(*[f"_{c}" for c in columns])


def _spread_growth() -> F.Column:
    """What a second adds to the sum of squared distances of all amounts so far from their mean.

    Nothing large is subtracted, so the deviation of large, close amounts stays exact.
    """
    n, before = F.col("values"), F.coalesce("past_values", F.lit(0))
    step = F.try_divide(F.col("total"), n) - F.try_divide(F.col("past_total"), before)
    return F.coalesce("squares", F.lit(0.0)) + F.coalesce(step * step * n * before / (n + before), F.lit(0.0))


def _recent(seconds: DataFrame) -> DataFrame:
    """Per busy second: transactions of the last minute and hour, and the last hour's amount."""
    groups = seconds.withColumn("group", F.explode(F.array(F.col("hour"), F.col("hour") + 1)))
    order = Window.partitionBy("group").orderBy("second")

    def last(column: str, length: int) -> F.Column:
        earlier = F.sum(column).over(order.rangeBetween(Window.unboundedPreceding, -1))
        too_old = F.sum(column).over(order.rangeBetween(Window.unboundedPreceding, -length - 1))
        return F.coalesce(earlier, F.lit(0)) - F.coalesce(too_old, F.lit(0))

    return groups.select(
        "group",
        "hour",
        "second",
        last("n", 60).alias("transactions_last_minute"),
        last("n", HOUR).alias("transactions_last_hour"),
        round_money(last("money", HOUR), 2).alias("amount_last_hour"),
    ).where(F.col("group") == F.col("hour")).drop("group", "hour")


def point_in_time_features(transactions: DataFrame) -> DataFrame:
    """Per transaction, statistics of the transactions of earlier seconds only.

    ``transactions`` holds one row per transaction_id.  A row without a
    timestamp is kept with all features NULL and counts for no other row.
    """
    rows = materialize(
        transactions.select("transaction_id", "transaction_timestamp", "amount"), "transaction_amounts"
    ).withColumn("second", F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "transaction_timestamp"))
    amount = F.col("amount")
    seconds = materialize(
        rows.where(F.col("second").isNotNull())
        .groupBy("second")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(amount).alias("values"),
            F.sum(amount).alias("total"),
            (F.var_pop(amount) * F.count(amount)).alias("squares"),
            F.min(amount).alias("least"),
            F.max(amount).alias("most"),
            F.sum(exact_decimal(amount)).alias("money"),
        )
        .withColumn("hour", F.floor(F.col("second") / HOUR)),
        "busy_seconds",
    )
    grown = _past(seconds, TOTALS).withColumn("spread", _spread_growth())
    past = _past(grown, {"spread": F.sum}).drop("n", "hour").join(_recent(seconds), "second")
    n = F.col("past_values")
    mean = F.try_divide(F.col("past_total"), n)
    deviation = F.sqrt(F.try_divide(F.col("past_spread"), n - 1))
    stddev = F.when(F.col("past_least") == F.col("past_most"), F.lit(0.0)).otherwise(deviation)
    known = F.col("second").isNotNull()
    return (
        rows.join(past, "second", "left")
        .withColumn("prior_amount_mean", mean)
        .withColumn("prior_amount_stddev", F.when(n > 1, stddev))
        .select(
            "transaction_id",
            "transaction_timestamp",
            "amount",
            F.when(known, F.coalesce("past_n", F.lit(0))).cast("long").alias("prior_transactions"),
            "prior_amount_mean",
            "prior_amount_stddev",
            z_score("amount", "prior_amount_mean", "prior_amount_stddev").alias("prior_z_score"),
            F.col("transactions_last_minute").cast("long").alias("transactions_last_minute"),
            F.col("transactions_last_hour").cast("long").alias("transactions_last_hour"),
            "amount_last_hour",
        )
    )
