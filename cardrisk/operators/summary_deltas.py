"""Daily and hourly summaries kept up to date from changed rows alone.

The state is a small table of unrounded totals per hour.  A refresh takes back
what each changed row counted before and adds what it counts now, so only dates
with arrivals are read from the fact.  It also keeps a log of the transactions
that arrived and the amounts from which on a day's rows count as high value.

Each refresh writes a new version of these tables, the totals last.  Readers take
the last version with totals, so a refresh that stops half way can be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.columns import amount_outlier, flag, off_peak_flags, priority_off_peak, risk_category
from cardrisk.functions.rounding import exact_decimal
from cardrisk.operators.feed import is_valid, staged_feed
from cardrisk.operators.scoring import high_value_cutoffs
from cardrisk.operators.summaries import SUMMARY_INPUTS, counted_flags, finish_summary, summary_aggregates
from cardrisk.operators.upsert import record_key, score_new_rows
from cardrisk.schema import DAILY_KEYS, HOURLY_KEYS
from cardrisk.session import materialize, temporary_tables
from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings
from cardrisk.sources import fs
from cardrisk.sources.tables import in_dates, table_sink

DATE = "transaction_date"
#: What new arrivals can change about a row that was counted before.
CHANGING = ["is_fraud", "is_priority_high_value", "is_priority_review"]
MONEY = ["total", "fraud"]
LOG_SCHEMA = (
    "record string, order struct<arrived_at: timestamp_ntz, feed_seq: long>, is_new boolean, transaction_date date, hour_of_day long,"
    " transaction_amount double, is_fraud long, is_amount_outlier_3sigma boolean, amount_risk_category string,"
    " is_priority_high_value boolean, is_priority_off_peak boolean, is_priority_review boolean, is_off_peak_tx boolean"
)


def start_summaries(fact: DataFrame, target: str, settings: RiskSettings = DEFAULT_SETTINGS) -> None:
    """Store the totals of the whole fact, both summaries, and the amount statistics that score later arrivals."""
    amounts = fact.agg(F.avg("transaction_amount").alias("mean"), F.stddev_samp("transaction_amount").alias("stddev"))
    amounts.write.parquet(f"{target}/statistics")
    fact.groupBy(*HOURLY_KEYS).agg(*summary_aggregates()).coalesce(1).write.parquet(f"{target}/totals/version=0")
    _publish(fact.sparkSession, target, settings)


def refresh_summaries(fact: DataFrame, feed: DataFrame, target: str, settings: RiskSettings = DEFAULT_SETTINGS) -> None:
    """Bring the summaries under ``target`` up to date with a delivery of ``feed`` records.

    ``fact`` is the table that :func:`start_summaries` summed, unchanged.  Its
    rows and valid records that are equal in time, amount and V1 to V28 are one
    transaction, with the label of the record that arrived last (ties: the greater
    feed_seq).  All others are new: they are scored against the stored statistics,
    and the high-value flags of their dates follow the new day ranks.  Deliveries
    may come in any number of parts, and again.
    """
    spark, version = fact.sparkSession, _last_version(fact.sparkSession, target)
    with temporary_tables():
        _refresh(spark, fact, feed, target, version, settings)
    _publish(spark, target, settings)


def _last_version(spark: SparkSession, target: str) -> int:
    versions = [int(name.partition("=")[2]) for name in fs.folder_names(spark, f"{target}/totals")]
    return max(v for v in versions if fs.exists(spark, f"{target}/totals/version={v}/_SUCCESS"))


def _publish(spark: SparkSession, target: str, settings: RiskSettings) -> None:
    hours = spark.read.parquet(f"{target}/totals/version={_last_version(spark, target)}")
    table_sink(finish_summary(hours, HOURLY_KEYS, settings), f"{target}/fraud_hourly")
    table_sink(finish_summary(_add_up(hours, DAILY_KEYS), DAILY_KEYS, settings), f"{target}/fraud_daily")


def _add_up(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Totals summed by other keys; money is NULL where no amount is left."""
    kind = dict(totals.dtypes)
    sums = {c: F.sum(c) for c in totals.columns if c not in HOURLY_KEYS}
    for name in MONEY:
        for part in (f"_{name}_dec", f"_{name}_dbl"):
            sums[part] = F.when(F.sum(f"_{name}_n") > 0, sums[part])
    return totals.groupBy(*keys).agg(*[total.cast(kind[c]).alias(c) for c, total in sums.items()])


def _weighted_totals(rows: DataFrame) -> DataFrame:
    """The totals per hour of rows that count ``weight`` times: 1, or -1 to take a row back."""
    weight = F.col("weight")

    def money(name: str, amount: Column) -> list[Column]:
        exact = exact_decimal(amount)
        return [
            F.sum(F.when(weight < 0, -exact).otherwise(exact)).alias(f"_{name}_dec"),
            F.sum(F.when(exact.isNotNull(), weight).otherwise(0)).alias(f"_{name}_dec_n"),
            F.sum(amount * weight).alias(f"_{name}_dbl"),
            F.sum(F.when(amount.isNotNull(), weight).otherwise(0)).alias(f"_{name}_n"),
        ]

    amount = F.col("transaction_amount")
    counts = [F.sum(F.when(flag(c), weight).otherwise(0)).alias(name) for name, c in counted_flags().items()]
    of_frauds = F.when(F.col("is_fraud") == 1, amount)
    return rows.groupBy(*HOURLY_KEYS).agg(
        F.sum(weight).alias("transactions_count"), *counts, *money("total", amount), *money("fraud", of_frauds)
    )


def _with_flags(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The priority flags of dates whose cut-off is known follow it; those of other dates stay as stored."""
    known = cutoffs.select(F.col(DATE).alias("_date"), "cutoff_amount", F.lit(True).alias("_known"))
    high = flag(F.col("is_amount_outlier_3sigma")) & flag(F.col("transaction_amount") >= F.col("cutoff_amount"))
    review = high | flag(F.col("is_priority_off_peak"))
    joined = rows.join(F.broadcast(known), F.col(DATE).eqNullSafe(F.col("_date")), "left")
    flags = {"is_priority_high_value": high, "is_priority_review": review}
    return joined.withColumns({c: F.when(F.col("_known"), new).otherwise(F.col(c)) for c, new in flags.items()}).select(*rows.columns)


def _latest_records(feed: DataFrame, settings: RiskSettings) -> DataFrame:
    """One row per transaction of the valid records, with the label and order of the last one to arrive."""
    staged = staged_feed(feed.where(is_valid()), settings).withColumn("record", record_key())
    order = F.struct("arrived_at", "feed_seq")
    return staged.groupBy("record").agg(
        F.first("transaction_timestamp").alias("transaction_timestamp"),
        F.first("amount").alias("amount"),
        F.max_by("is_fraud", order).alias("is_fraud"),
        F.max(order).alias("order"),
    )


def _scored(new: DataFrame, mean: float | None, stddev: float | None, settings: RiskSettings) -> DataFrame:
    """What the summaries count of new transactions, but for the flags that depend on their day."""
    outlier = amount_outlier("amount_z_score", settings.outlier_sigma)
    off_peak = off_peak_flags("hour_of_day", settings)["is_off_peak_tx"]
    return score_new_rows(new, mean, stddev).select(
        "record",
        *HOURLY_KEYS,
        F.col("amount").alias("transaction_amount"),
        "is_fraud",
        outlier.alias("is_amount_outlier_3sigma"),
        risk_category("amount_z_score", settings).alias("amount_risk_category"),
        F.lit(False).alias("is_priority_high_value"),
        priority_off_peak(outlier, off_peak).alias("is_priority_off_peak"),
        F.lit(False).alias("is_priority_review"),
        off_peak.alias("is_off_peak_tx"),
    )


def _refresh(spark: SparkSession, fact: DataFrame, feed: DataFrame, target: str, version: int, settings: RiskSettings) -> None:
    arrived = materialize(_latest_records(feed, settings).withColumn(DATE, F.to_date("transaction_timestamp")), "arrived")
    dates = [row[0] for row in arrived.select(DATE).distinct().collect()]  # bounded by the calendar
    log = None
    if version:
        earlier = [f"{target}/arrivals/version={v}" for v in range(1, version + 1)]
        rows = spark.read.schema(LOG_SCHEMA).option("basePath", f"{target}/arrivals").parquet(*earlier).where(in_dates(dates))
        log = materialize(rows.groupBy("record").agg(F.max_by(F.struct(*rows.columns), "order").alias("row")).select("row.*"), "arrivals_log")
        seen = log.select("record", F.col("order").alias("_seen"))
        arrived = arrived.join(seen, "record", "left").where(F.col("_seen").isNull() | (F.col("order") > F.col("_seen"))).drop("_seen")
        arrived = materialize(arrived, "arrived")

    # Every row that an arrival can touch, as it was counted last.
    stored = fact.where(in_dates([*dates, None])).withColumnRenamed("transaction_amount", "amount").withColumn("record", record_key())
    counted = stored.withColumnRenamed("amount", "transaction_amount").select("record", *SUMMARY_INPUTS)
    if log is not None:
        labels = log.where(~F.col("is_new")).select("record", F.col("is_fraud").alias("_label"))
        relabelled = counted.join(labels, "record", "left").withColumn("is_fraud", F.coalesce("_label", "is_fraud"))
        counted = relabelled.select(*counted.columns).unionByName(log.where("is_new").select(*counted.columns))
    counted = materialize(counted, "counted_rows")

    statistics = spark.read.parquet(f"{target}/statistics").first()
    new = materialize(_scored(arrived.join(counted, "record", "left_anti").drop(DATE), *statistics, settings), "new_rows")
    gaining = [row[0] for row in new.select(DATE).distinct().collect()]
    ranked = counted.where(in_dates(gaining)).unionByName(new)
    moved = high_value_cutoffs(ranked, settings, amount="transaction_amount").select(DATE, "cutoff_amount")
    before = spark.read.parquet(f"{target}/cutoffs/version={version}") if version else moved.where("false")
    cutoffs = materialize(before.where(~in_dates(gaining)).unionByName(moved), "cutoffs")

    latest = arrived.select("record", F.col("is_fraud").alias("_label"))
    after = _with_flags(counted, before).join(latest, "record", "left")
    old = F.struct(F.lit(-1).cast("long").alias("weight"), *SUMMARY_INPUTS)
    was = after.select("record", "_label", old.alias("old"), *SUMMARY_INPUTS)
    now = _with_flags(was, cutoffs).withColumn("is_fraud", F.coalesce("_label", "is_fraud"))
    differs = F.lit(False)
    for c in CHANGING:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old.{c}"))
    current = F.struct(F.lit(1).cast("long").alias("weight"), *SUMMARY_INPUTS)
    changed = now.where(differs).select(F.explode(F.array("old", current)).alias("row")).select("row.*")
    added = _with_flags(new, cutoffs).select(F.lit(1).cast("long").alias("weight"), *SUMMARY_INPUTS)
    deltas = _weighted_totals(changed.unionByName(added))

    # A record that arrives again for a transaction of an earlier delivery keeps what that one was scored as.
    known = new.withColumn("is_new", F.lit(True))
    if log is not None:
        known = known.unionByName(log.where("is_new").select(*new.columns, "is_new"))
    rows = arrived.select("record", "order", F.col("is_fraud").alias("_label"), F.col(DATE).alias("_date")).join(known, "record", "left")
    rows = rows.withColumns({"is_fraud": F.col("_label"), DATE: F.col("_date"), "is_new": flag(F.col("is_new"))}).drop("_label", "_date")
    following = version + 1
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(DATE).parquet(f"{target}/arrivals/version={following}")
    cutoffs.coalesce(1).write.mode("overwrite").parquet(f"{target}/cutoffs/version={following}")
    totals = spark.read.parquet(f"{target}/totals/version={version}")
    totals = _add_up(totals.unionByName(deltas), HOURLY_KEYS).where(F.col("transactions_count") > 0)
    totals.coalesce(1).write.mode("overwrite").parquet(f"{target}/totals/version={following}")
