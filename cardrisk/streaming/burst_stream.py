"""Bursts of rapid-fire transactions, found in the feed as it arrives.

Session windows keep one entry per run of busy seconds, so their state follows
the time span and not the number of transactions.  A late transaction that fills
the gap between two runs merges them.  A run is kept within its hour; readers
join the parts of runs that cross the hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrisk.operators import feed as feed_ops
from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings
from cardrisk.sources import fs

RUNS = "burst_start timestamp_ntz, burst_end timestamp_ntz, transactions long, fraud_transactions long, total_amount double"


def hourly_runs(feed: DataFrame, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Runs of busy seconds of the feed's distinct valid transactions, cut at full hours."""
    staged = feed_ops.staged_feed(feed.where(feed_ops.is_valid()), settings).dropDuplicates(["transaction_id"])
    # Session windows need an instant; in a UTC session it reads the same as the zone-less time.
    at = F.col("transaction_timestamp").cast("timestamp")
    # Times are whole seconds: a gap of one second joins, one of two does not.
    session = F.session_window("at", f"{1000 * settings.velocity_max_seconds + 500} milliseconds")
    runs = staged.where(F.col("transaction_timestamp").isNotNull()).select(at.alias("at"), "amount", "is_fraud")
    return runs.withColumn("hour", F.date_trunc("hour", "at")).groupBy("hour", session).agg(
        F.min("at").cast("timestamp_ntz").alias("burst_start"),
        F.max("at").cast("timestamp_ntz").alias("burst_end"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_transactions"),
        F.sum("amount").alias("total_amount"),
    ).drop("hour", "session_window")


class RunsWriter:
    """``foreachBatch`` handler: stores the runs that are or may become part of a burst, in a new version."""

    def __init__(self, out_dir: str, min_transactions: int, reach: int) -> None:
        self.root, self.min_transactions, self.reach = out_dir.rstrip("/"), min_transactions, reach

    def __call__(self, runs: DataFrame, epoch_id: int) -> None:
        spark, epoch = runs.sparkSession, int(epoch_id)
        hour = lambda c: F.date_trunc("hour", c)
        begins = hour("burst_start") != hour(F.col("burst_start") - F.make_dt_interval(secs=F.lit(self.reach)))
        ends = hour("burst_end") != hour(F.col("burst_end") + F.make_dt_interval(secs=F.lit(self.reach)))
        wanted = runs.where((F.col("transactions") >= self.min_transactions) | begins | ends)
        wanted.write.mode("overwrite").parquet(f"{self.root}/version={epoch}")
        for name in fs.folder_names(spark, self.root):  # versions that this stream wrote and no restart needs
            if name.startswith("version=") and int(name.partition("=")[2]) < epoch - 1:
                fs.delete_folder(spark, f"{self.root}/{name}")


def start_burst_watch(
    stream: DataFrame, out_dir: str, checkpoint: str, min_transactions: int = 10, available_now: bool = True,
    settings: RiskSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start the stream over feed records (:func:`cardrisk.streaming.feed_stream.read_feed_stream`)."""
    writer = RunsWriter(out_dir, min_transactions, settings.velocity_max_seconds)
    w = hourly_runs(stream, settings).writeStream.outputMode("complete").foreachBatch(writer).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()


def read_bursts(spark: SparkSession, out_dir: str, min_transactions: int = 10, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The bursts so far: runs of at least ``min_transactions``, whole across hours."""
    root = out_dir.rstrip("/")
    versions = [int(n.partition("=")[2]) for n in fs.folder_names(spark, root) if fs.exists(spark, f"{root}/{n}/_SUCCESS")]
    if not versions:
        return spark.createDataFrame([], RUNS)
    runs = spark.read.parquet(f"{root}/version={max(versions)}")
    # One row per burst and hour at most: a small table, ordered once.
    order = Window.orderBy("burst_start")
    near = F.timestamp_diff("SECOND", F.lag("burst_end").over(order), F.col("burst_start")) <= settings.velocity_max_seconds
    numbered = runs.withColumn("first", (~F.coalesce(near, F.lit(False))).cast("int")).withColumn("run", F.sum("first").over(order))
    return numbered.groupBy("run").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        *[F.sum(c).alias(c) for c in ("transactions", "fraud_transactions", "total_amount")],
    ).where(F.col("transactions") >= min_transactions).drop("run")
