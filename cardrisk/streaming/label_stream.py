"""Transactions matched with fraud labels that are reported days later.

Transactions and reports are read as one stream.  A transaction waits until the
reports have moved on by more than the longest delay, then it is settled with the
last label reported in time, or without one.

A stream-stream join would drop rows that come later than its watermark.  Here
every row of either stream is kept as a partial result, and partial results of a
transaction merge in any order: rows that come after their transaction was
settled are settled at once, and readers merge them with it.  Each micro-batch
writes only to its own folders, from what earlier ones wrote, so it can be
repeated after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardrisk.functions.columns import clean_double
from cardrisk.operators.feed import body_key, event_time, is_valid, lateness_seconds
from cardrisk.schema import RAW_SCHEMA
from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings
from cardrisk.sources import fs
from cardrisk.streaming.feed_stream import read_feed_stream

DAY = 86_400
PARTIAL = (
    "record string, transaction_timestamp timestamp_ntz, amount double, is_transaction boolean, loaded_label long,"
    " report struct<arrived_at: timestamp_ntz, feed_seq: long, label: long>"
)


def partial_results(transactions: DataFrame, feed: DataFrame, max_delay_days: float, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw transactions and valid label reports in one shape; ``clock`` is a report's arrival."""
    common = [body_key().alias("record"), event_time(settings).alias("transaction_timestamp"), clean_double("Amount").alias("amount")]
    no_report = F.lit(None).cast("struct<arrived_at: timestamp_ntz, feed_seq: long, label: long>")
    loaded = transactions.select(
        *common, F.lit(True).alias("is_transaction"), F.col("Class").cast("long").alias("loaded_label"),
        no_report.alias("report"), F.lit(None).cast("timestamp_ntz").alias("clock"),
    )
    in_time = lateness_seconds(F.col("arrived_at"), event_time(settings)).between(0, max_delay_days * DAY)
    report = F.struct("arrived_at", "feed_seq", F.col("Class").cast("long").alias("label"))
    reported = feed.where(is_valid()).select(
        *common, F.lit(False).alias("is_transaction"), F.lit(None).cast("long").alias("loaded_label"),
        F.when(in_time, report).otherwise(no_report).alias("report"), F.col("arrived_at").alias("clock"),
    )
    return loaded.unionByName(reported)


def merged(rows: DataFrame) -> DataFrame:
    """One partial result per transaction: its largest loaded label and the last report in time."""
    first = [F.first(c).alias(c) for c in ("transaction_timestamp", "amount")]
    return rows.groupBy("record").agg(
        *first, F.bool_or("is_transaction").alias("is_transaction"), F.max("loaded_label").alias("loaded_label"), F.max("report").alias("report")
    )


class LabelMatchWriter:
    """``foreachBatch`` handler: keeps waiting rows by the hour they happened in, and settles those that are due."""

    def __init__(self, out_dir: str, max_delay_days: float) -> None:
        self.root, self.wait = out_dir.rstrip("/"), F.make_dt_interval(secs=F.lit(int(max_delay_days * DAY)))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, epoch = batch.sparkSession, int(epoch_id)
        before = _clock(spark, self.root, below=epoch)
        batch = batch.persist()
        try:
            latest = batch.agg(F.max("clock")).first()[0]
            clock = max((t for t in (before, latest) if t is not None), default=None)
            rows = merged(batch)
            due = self._due(clock)
            hour = F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("transaction_timestamp")) / 3600)
            waits = rows.where(~due).withColumns({"hour": hour, "epoch": F.lit(epoch).cast("long")})
            (
                waits.repartitionByRange("hour", "record").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("hour", "epoch").parquet(f"{self.root}/waiting")
            )
            settled = rows.where(due).unionByName(_waiting(spark, self.root, epoch).where(due & ~self._due(before)))
            merged(settled).write.mode("overwrite").parquet(f"{self.root}/settled/epoch={epoch}")
        finally:
            batch.unpersist()
        kind = "clock timestamp_ntz"
        spark.createDataFrame([(clock,)], kind).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/clock/epoch={epoch}")
        self._forget(spark, before)

    def _due(self, clock) -> Column:
        """True for rows that no later report can change; a row without a time never gets one."""
        late = F.col("transaction_timestamp") + self.wait < F.lit(clock).cast("timestamp_ntz")
        return F.coalesce(late, F.col("transaction_timestamp").isNull())

    def _forget(self, spark: SparkSession, clock) -> None:
        """Delete the hours that earlier micro-batches have settled whole; they were written by this stream."""
        if clock is None:
            return
        over = spark.range(1).select(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.lit(clock).cast("timestamp_ntz") - self.wait)).first()[0]
        for name in fs.folder_names(spark, f"{self.root}/waiting"):
            if name.startswith("hour=") and (int(name.partition("=")[2]) + 1) * 3600 <= over:
                fs.delete_folder(spark, f"{self.root}/waiting/{name}")


def _clock(spark: SparkSession, root: str, below: int | None = None):
    """The latest arrival that finished micro-batches have seen."""
    epochs = [int(name.partition("=")[2]) for name in fs.folder_names(spark, f"{root}/clock")]
    epochs = [e for e in epochs if below is None or e < below]
    return spark.read.parquet(f"{root}/clock/epoch={max(epochs)}").first()[0] if epochs else None


def _waiting(spark: SparkSession, root: str, below: int | None = None) -> DataFrame:
    if not fs.exists(spark, f"{root}/waiting"):
        return spark.createDataFrame([], PARTIAL)
    rows = spark.read.schema(f"{PARTIAL}, hour long, epoch long").parquet(f"{root}/waiting")
    return (rows if below is None else rows.where(F.col("epoch") < below)).drop("hour", "epoch")


def start_label_matching(
    spark: SparkSession,
    transactions: str,
    feed: str,
    out_dir: str,
    *,
    max_delay_days: float = 7,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    settings: RiskSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start the stream over a table of raw transactions and one of feed records.

    Every start must use the same ``max_delay_days``.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    loaded = reader.parquet(fs.stream_glob(spark, transactions))
    rows = partial_results(loaded, read_feed_stream(spark, feed, max_files_per_trigger), max_delay_days, settings)
    writer = rows.writeStream.foreachBatch(LabelMatchWriter(out_dir, max_delay_days)).option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_matched(spark: SparkSession, out_dir: str, max_delay_days: float = 7) -> DataFrame:
    """Every transaction once, settled or still waiting, with the last label reported in time."""
    root = out_dir.rstrip("/")
    if not fs.exists(spark, f"{root}/settled"):
        settled = spark.createDataFrame([], PARTIAL)
    else:
        settled = spark.read.schema(PARTIAL).parquet(f"{root}/settled").drop("epoch")
    waiting = _waiting(spark, root).where(~LabelMatchWriter(root, max_delay_days)._due(_clock(spark, root)))
    rows = merged(settled.unionByName(waiting)).where("is_transaction")
    return rows.select(
        "transaction_timestamp",
        "amount",
        "loaded_label",
        F.col("report.label").alias("reported_label"),
        F.col("report.feed_seq").alias("report_seq"),
        lateness_seconds(F.col("report.arrived_at"), F.col("transaction_timestamp")).alias("delay_seconds"),
    )
