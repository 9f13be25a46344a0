"""Features: calendar, gap since the previous transaction, log and global z-score.

Both global computations of the published model -- the table-wide mean and
deviation and the table-wide "previous transaction" -- are rewritten so that
no step sends all rows to one task:

* the mean and deviation are one aggregate row, broadcast to every task;
* the gap is computed on the table of busy seconds (one row per distinct
  timestamp, built with a partial aggregation that absorbs hot seconds).  The
  previous second is taken within hour buckets, and each bucket's first second
  is carried from the previous non-empty bucket, so idle hours and midnight
  are crossed without a global sort.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.columns import amount_log, calendar_columns, cyclical_hour, z_score
from cardrisk.schema import FEATURE_COLUMNS
from cardrisk.session import materialize
from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings


def amount_statistics(staged: DataFrame) -> DataFrame:
    """One row: count, mean and sample deviation of all non-NULL amounts, repeats included."""
    return staged.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("amount").alias("amount_count"),
        F.avg("amount").alias("amount_mean"),
        F.stddev_samp("amount").alias("amount_stddev"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
        F.count_if(F.col("amount") == 0).alias("zero_amount_count"),
        F.count_if(F.col("amount") < 0).alias("negative_amount_count"),
    )


def with_amount_z(rows: DataFrame, stats: DataFrame, amount: str = "amount") -> DataFrame:
    """Add ``amount_z_score`` against a one-row statistics frame (broadcast)."""
    s = stats.select(
        F.col("amount_mean").alias("_z_mean"), F.col("amount_stddev").alias("_z_std")
    )
    return (
        rows.crossJoin(F.broadcast(s))
        .withColumn("amount_z_score", z_score(amount, "_z_mean", "_z_std"))
        .drop("_z_mean", "_z_std")
    )


def deduplicate(staged: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per key.

    Copies of a key carry equal fields, so any copy may be kept; the
    aggregation is partial on the map side, so a key repeated very often is
    collapsed before the shuffle instead of landing whole in one task.
    """
    return staged.dropDuplicates([key])


def busy_seconds(staged: DataFrame, distinct_keys: bool = False) -> DataFrame:
    """One row per non-NULL event second: distinct transactions and the least key.

    With ``distinct_keys`` the input already holds one row per key and rows
    are simply counted.
    """
    n = F.count(F.lit(1)) if distinct_keys else F.count_distinct("transaction_id")
    return (
        staged.where(F.col("transaction_timestamp").isNotNull())
        .groupBy("transaction_timestamp")
        .agg(n.alias("transactions"), F.min("transaction_id").alias("first_id"))
    )


def second_gaps(seconds: DataFrame) -> DataFrame:
    """Add ``gap_seconds``: seconds since the latest earlier busy second (0 for the first).

    The lag runs within hour buckets; a bucket's first second takes the last
    second of the previous non-empty bucket from a per-hour table, whose size
    is bounded by the time span in hours, not by the data volume.
    """
    ts = F.col("transaction_timestamp")
    with_bucket = seconds.withColumn("_bucket", F.date_trunc("hour", ts))
    in_bucket = Window.partitionBy("_bucket").orderBy(ts)
    with_prev = with_bucket.withColumn("_prev", F.lag(ts).over(in_bucket))
    buckets = with_bucket.groupBy("_bucket").agg(F.max(ts).alias("_last"))
    # One row per non-empty hour: a small table, ordered once; adaptive
    # execution broadcasts it from its measured size.
    across = Window.orderBy("_bucket")
    carry = buckets.select("_bucket", F.lag("_last").over(across).alias("_carry"))
    gap = F.timestamp_diff("SECOND", F.coalesce("_prev", "_carry"), ts)
    return (
        with_prev.join(carry, "_bucket", "left")
        .withColumn("gap_seconds", F.coalesce(gap, F.lit(0)).cast("long"))
        .drop("_bucket", "_prev", "_carry")
    )


@dataclass(frozen=True)
class Bounds:
    """Amount statistics and the event-time span of the staged rows (one small row).

    The span proves an upper bound on the size of the per-second and per-day
    lookup tables, which decides whether they may be broadcast.
    """

    mean: float | None
    stddev: float | None
    first: int | None
    last: int | None

    def seconds(self) -> int:
        """At most this many distinct event seconds (0 when no timestamp)."""
        if self.first is None or self.last is None:
            return 0
        return self.last - self.first + 1

    def days(self) -> int:
        """At most this many distinct dates, the NULL date included."""
        if self.first is None or self.last is None:
            return 1
        return self.last // 86_400 - self.first // 86_400 + 2


def bounds_aggregates(amount: F.Column, ts: F.Column) -> list[F.Column]:
    """Aggregate columns of :class:`Bounds` over staged amounts and event times.

    The span is collected as whole seconds, which hold times beyond Python's last year.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return [
        F.avg(amount).alias("_b_mean"),
        F.stddev_samp(amount).alias("_b_std"),
        F.timestamp_diff("SECOND", epoch, F.min(ts)).alias("_b_first"),
        F.timestamp_diff("SECOND", epoch, F.max(ts)).alias("_b_last"),
    ]


def bounds_from_row(row) -> Bounds:
    """The :class:`Bounds` of an aggregate row holding :func:`bounds_aggregates`."""
    return Bounds(row["_b_mean"], row["_b_std"], row["_b_first"], row["_b_last"])


def collect_bounds(staged: DataFrame) -> Bounds:
    """Mean and sample deviation of all amounts (repeats included) and the event-time span."""
    row = staged.agg(*bounds_aggregates(F.col("amount"), F.col("transaction_timestamp"))).collect()[0]
    return bounds_from_row(row)


def gap_lookup(
    rows: DataFrame, bounds: Bounds, settings: RiskSettings = DEFAULT_SETTINGS, distinct_keys: bool = True
) -> DataFrame:
    """The per-second gap table; broadcast when the time span bounds it below the limit."""
    table = second_gaps(busy_seconds(rows, distinct_keys)).select("transaction_timestamp", "first_id", "gap_seconds")
    return F.broadcast(table) if bounds.seconds() <= settings.broadcast_max_rows else table


def with_gap(rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """Add ``time_since_prev_tx``.

    In a second shared by several transactions, the least key carries the gap
    and the others get 0; a NULL timestamp gets 0.
    """
    g = gaps.select(
        F.col("transaction_timestamp").alias("_g_ts"), "first_id", "gap_seconds"
    )
    joined = rows.join(g, rows["transaction_timestamp"] == g["_g_ts"], "left")
    gap = F.when(F.col("transaction_id") == F.col("first_id"), F.col("gap_seconds")).otherwise(
        F.lit(0).cast("long")
    )
    return joined.withColumn("time_since_prev_tx", F.coalesce(gap, F.lit(0).cast("long"))).drop(
        "_g_ts", "first_id", "gap_seconds"
    )


def with_calendar(rows: DataFrame, ts: str = "transaction_timestamp") -> DataFrame:
    """Add date, hour, weekday and the cyclical hour encoding."""
    cal = calendar_columns(ts)
    rows = rows.withColumns(cal)
    return rows.withColumns(cyclical_hour("hour_of_day"))


def with_frozen_z(rows: DataFrame, mean: float | None, stddev: float | None, amount: str = "amount") -> DataFrame:
    """Add ``amount_z_score`` against fixed statistics."""
    return rows.withColumn(
        "amount_z_score", z_score(amount, F.lit(mean).cast("double"), F.lit(stddev).cast("double"))
    )


# Columns that need the gap of a transaction, and those that need its rank within the day.
GAP_COLUMNS = {"time_since_prev_tx", "velocity_flag"}
RANK_COLUMNS = {"is_priority_high_value", "is_priority_review"}


def feature_rows(
    staged: DataFrame,
    settings: RiskSettings = DEFAULT_SETTINGS,
    bounds: Bounds | None = None,
    columns: list[str] = FEATURE_COLUMNS,
    store: bool = True,
) -> tuple[DataFrame, Bounds]:
    """The features behind ``columns`` (names of features or fact columns) and their bounds.

    The mean and deviation are taken over every staged row, repeats included,
    before the repeats are removed.  The deduplicated rows are read more than
    once when gaps or day ranks are wanted; then only the columns in use are
    written under the checkpoint folder, so the key over 31 fields is computed
    and shuffled once.  Without ``store`` the result depends on no stored copy.
    """
    wanted = set(columns)
    gap, rank = bool(wanted & GAP_COLUMNS), bool(wanted & RANK_COLUMNS)
    bounds = bounds or collect_bounds(staged)
    used = wanted | {"transaction_timestamp", "amount"} | ({"transaction_id"} if gap else set())
    rows = deduplicate(staged).select(*[c for c in staged.columns if c in used])
    if store and (gap or rank):
        rows = materialize(rows, "transactions")
    found = with_calendar(rows)
    if gap:
        found = with_gap(found, gap_lookup(rows, bounds, settings))
    found = found.withColumn("amount_log", amount_log("amount"))
    found = with_frozen_z(found, bounds.mean, bounds.stddev)
    return found.select(*[c for c in FEATURE_COLUMNS if c in found.columns]), bounds


def transaction_features(staged: DataFrame, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per transaction key with calendar, gap, log and global z features."""
    return feature_rows(staged, settings)[0]
