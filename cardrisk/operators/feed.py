"""The at-least-once transaction feed: validation, replays, batches, relabels and resends.

A record is identified by ``feed_seq``; copies of a record (a replayed
delivery) carry equal values, so every per-record step first collapses
copies with a partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import anchor_timestamp, clean_double, clean_double_sql, record_key_sql
from cardrisk.operators.staging import transaction_key
from cardrisk.schema import FEED_META_COLUMNS, STAGED_COLUMNS, V_COLUMNS
from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings

# Validation rules and their reason codes, in reporting order.
REASONS = ["null_time", "null_amount", "nan_amount", "null_class", "bad_class"]


def reason_flags() -> dict[str, Column]:
    """One Boolean column per validation rule; NULL V values break no rule."""
    amount = F.col("Amount")
    cls = F.col("Class")
    return {
        "null_time": F.col("Time").isNull(),
        "null_amount": amount.isNull(),
        "nan_amount": F.coalesce(F.isnan(amount), F.lit(False)),
        "null_class": cls.isNull(),
        "bad_class": cls.isNotNull() & ~cls.isin(0, 1),
    }


def is_valid() -> Column:
    """True when the record breaks no validation rule."""
    return ~reduce(lambda a, b: a | b, reason_flags().values())


def distinct_records(feed: DataFrame) -> DataFrame:
    """Each feed_seq once (copies carry equal values)."""
    return feed.dropDuplicates(["feed_seq"])


def quarantine(feed: DataFrame) -> DataFrame:
    """One row per distinct record and broken rule: feed_seq, batch_id, reason."""
    flags = reason_flags()
    reasons = F.filter(
        F.array(*[F.when(flags[r], F.lit(r)) for r in REASONS]), lambda x: x.isNotNull()
    )
    return (
        distinct_records(feed)
        .select("feed_seq", "batch_id", F.explode(reasons).alias("reason"))
    )


def replays(feed: DataFrame) -> DataFrame:
    """Records delivered more than once, with their batch and delivery count."""
    return (
        feed.groupBy("feed_seq")
        .agg(F.first("batch_id").alias("batch_id"), F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def event_time(settings: RiskSettings = DEFAULT_SETTINGS) -> Column:
    """Event timestamp of a raw or feed record."""
    return anchor_timestamp(clean_double("Time"), settings.anchor)


def lateness_seconds(arrived: Column, event: Column) -> Column:
    """arrived - event in seconds, fractions kept."""
    return F.timestamp_diff("MICROSECOND", event, arrived) / F.lit(1_000_000.0)


def batch_profile(feed: DataFrame, lateness: int = 3600, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per delivery batch: deliveries, records, invalid, fraud and late records, arrival span."""
    per_record = feed.groupBy("batch_id", "feed_seq").agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.first("Time").alias("Time"),
        F.first("Amount").alias("Amount"),
        F.first("Class").alias("Class"),
        F.min("arrived_at").alias("_first_at"),
        F.max("arrived_at").alias("_last_at"),
    )
    late = lateness_seconds(F.col("_first_at"), event_time(settings))
    late_max = lateness_seconds(F.col("_last_at"), event_time(settings))
    valid = is_valid()
    return per_record.groupBy("batch_id").agg(
        F.sum("_deliveries").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(~valid).alias("invalid_records"),
        F.count_if(valid & (F.col("Class") == 1)).alias("fraud_records"),
        F.min("_first_at").alias("first_arrived_at"),
        F.max("_last_at").alias("last_arrived_at"),
        F.count_if(F.coalesce(late > lateness, F.lit(False))).alias("late_records"),
        F.max(late_max).alias("max_lateness_seconds"),
    )


def staged_feed(feed: DataFrame, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every feed record staged like a raw row, with its feed metadata kept."""
    return feed.select(
        *FEED_META_COLUMNS,
        transaction_key().alias("transaction_id"),
        event_time(settings).alias("transaction_timestamp"),
        F.col("Time").alias("time_seconds"),
        *V_COLUMNS,
        clean_double("Amount").alias("amount"),
        F.col("Class").cast("long").alias("is_fraud"),
    )


def first_arrivals(feed: DataFrame, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The feed's transactions: valid records, one row per key, from its least feed_seq.

    Columns: the staged columns plus first_feed_seq, arrived_at and batch_id.
    """
    staged = staged_feed(feed.where(is_valid()), settings)
    payload = F.struct(*[F.col(c) for c in [*STAGED_COLUMNS, "feed_seq", "arrived_at", "batch_id"]])
    best = staged.groupBy("transaction_id").agg(F.min_by(payload, F.col("feed_seq")).alias("r"))
    return best.select(
        *[F.col(f"r.{c}").alias(c) for c in STAGED_COLUMNS],
        F.col("r.feed_seq").alias("first_feed_seq"),
        F.col("r.arrived_at").alias("arrived_at"),
        F.col("r.batch_id").alias("batch_id"),
    )


def body_key(prefix: str = "") -> Column:
    """Key over Time, Amount and V1..V28 only: equal for a record and its relabel."""
    fields = {c: clean_double_sql(prefix + c) for c in ["Time", "Amount", *V_COLUMNS]}
    return F.expr(record_key_sql(fields))


def sharing_a_time(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """The raw rows whose Time occurs in the feed: the only ones a feed record can equal.

    It keeps the key over all fields from being computed for the whole table.
    """
    times = feed.select(clean_double("Time").alias("_time")).distinct()
    return raw.join(times, clean_double("Time").eqNullSafe(F.col("_time")), "left_semi")


def relabels(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Raw transactions the feed resent with a different, non-NULL label.

    Records are matched on a key over Time, Amount and V1..V28 (equal key
    text means equal fields, NULL matching NULL), an ordinary equi-join.
    One row per distinct raw transaction and feed label, with the earliest
    arrival among the matching feed records.
    """
    fields = ["Time", *V_COLUMNS, "Amount"]
    raw_d = (
        sharing_a_time(raw.where(F.col("Class").isNotNull()), feed)
        .select(*[clean_double(c).alias(c) for c in fields], F.col("Class").alias("raw_class"))
        .withColumn("_bk", body_key())
        .dropDuplicates(["_bk", "raw_class"])
    )
    feed_d = (
        distinct_records(feed)
        .where(F.col("Class").isNotNull())
        .select(body_key().alias("_bk"), F.col("Class").alias("feed_class"), "arrived_at")
    )
    joined = raw_d.join(feed_d, "_bk").where(F.col("raw_class") != F.col("feed_class"))
    return (
        joined.groupBy("_bk", "raw_class", "feed_class")
        .agg(*[F.first(c).alias(c) for c in fields], F.min("arrived_at").alias("first_arrived_at"))
        .select(*fields, "raw_class", "feed_class", "first_arrived_at")
    )


def resends(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed records equal in all 31 fields to at least one raw row, with the raw copy count."""
    raw_keys = sharing_a_time(raw, feed).select(transaction_key().alias("transaction_id")).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("raw_copies")
    )
    recs = distinct_records(feed).select(
        "feed_seq", "batch_id", "arrived_at", transaction_key().alias("transaction_id")
    )
    return recs.join(raw_keys, "transaction_id").select("feed_seq", "batch_id", "arrived_at", "raw_copies")


def touched_dates(
    raw: DataFrame, feed: DataFrame, settings: RiskSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per event date: the new feed transactions an upsert adds, how many are late or fraud."""
    arrivals = first_arrivals(feed, settings)
    known = sharing_a_time(raw, feed).select(transaction_key().alias("transaction_id"))
    new = arrivals.join(known, "transaction_id", "left_anti")
    late = lateness_seconds(F.col("arrived_at"), F.col("transaction_timestamp")) > settings.late_after_seconds
    return (
        new.withColumn("transaction_date", F.to_date("transaction_timestamp"))
        .groupBy("transaction_date")
        .agg(
            F.count(F.lit(1)).alias("new_transactions"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late_transactions"),
            F.count_if(F.col("is_fraud") == 1).alias("new_fraud_transactions"),
        )
    )
