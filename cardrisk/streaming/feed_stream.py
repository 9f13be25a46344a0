"""Streaming ingestion of the at-least-once transaction feed.

The feed is read with the file stream source.  Each micro-batch is handled by
a ``foreachBatch`` writer whose output for epoch E goes to its own folder
(``epoch=E``) and is computed only from epochs before E, so a micro-batch
replayed after a restart rewrites exactly what it wrote before: no row is
lost or repeated.  Replayed deliveries and keys seen in earlier epochs are
dropped by anti-joins against the table written so far, restricted to the
dates the micro-batch touches (partition pruning).

Hourly counts use Spark's own state store instead: a stateful
``dropDuplicates`` on the key followed by a streaming aggregation in update
mode, so a late record updates the hour it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardrisk.functions.columns import flag, off_peak_flags, risk_category, z_score
from cardrisk.functions.rounding import exact_decimal, round_money
from cardrisk.operators import feed as feed_ops
from cardrisk.operators.upsert import upsert_scored
from cardrisk.schema import FEED_SCHEMA, STAGED_COLUMNS
from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings
from cardrisk.sources import fs
from cardrisk.sources.tables import in_dates

INGEST_COLUMNS = [*STAGED_COLUMNS, "first_feed_seq", "arrived_at", "batch_id"]

INGEST_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transaction_timestamp", T.TimestampNTZType()),
        T.StructField("time_seconds", T.DoubleType()),
        *[T.StructField(f"V{i}", T.DoubleType()) for i in range(1, 29)],
        T.StructField("amount", T.DoubleType()),
        T.StructField("is_fraud", T.LongType()),
        T.StructField("first_feed_seq", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("epoch", T.LongType()),
    ]
)
ALERT_COLUMNS = [
    "first_feed_seq",
    "transaction_timestamp",
    "amount",
    "amount_z_score",
    "amount_risk_category",
    "is_fraud",
]
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("first_feed_seq", T.LongType()),
        T.StructField("transaction_timestamp", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("amount_z_score", T.DoubleType()),
        T.StructField("amount_risk_category", T.StringType()),
        T.StructField("is_fraud", T.LongType()),
        T.StructField("epoch", T.LongType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("hour_of_day", T.LongType()),
        T.StructField("transactions", T.LongType()),
        T.StructField("fraud_transactions", T.LongType()),
        T.StructField("_amount", T.DecimalType(38, 9)),
        T.StructField("version", T.LongType()),
    ]
)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed (a folder of Parquet files, or one file) as a stream of records."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(fs.stream_glob(spark, path))


def _read_epochs(spark: SparkSession, path: str, schema: T.StructType, below: int) -> DataFrame | None:
    if not fs.exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).where(F.col("epoch") < below)


def _least_seq(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per transaction, from its least feed_seq.

    A lower feed_seq that arrives in a later micro-batch is stored as a second row.
    """
    first = F.min_by(F.struct(*columns), "first_feed_seq").alias("row")
    return rows.groupBy("transaction_id").agg(first).select("row.*")


class FeedIngestWriter:
    """``foreachBatch`` handler: quarantine, first arrivals, alerts and scored-fact upserts."""

    def __init__(
        self,
        out_dir: str,
        mean: float | None = None,
        stddev: float | None = None,
        fact_path: str | None = None,
        settings: RiskSettings = DEFAULT_SETTINGS,
    ):
        root = out_dir.rstrip("/")
        self.tx_path = f"{root}/transactions"
        self.quarantine_path = f"{root}/quarantine"
        self.alert_path = f"{root}/alerts"
        self.mean = mean
        self.stddev = stddev
        self.alerts = mean is not None or stddev is not None
        self.fact_path = fact_path
        self.settings = settings

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        epoch = int(epoch_id)
        batch = batch.persist()
        try:
            self._quarantine(spark, batch, epoch)
            new = self._arrivals(spark, batch, epoch)
            if self.alerts:
                self._alerts(new, epoch)
            if self.fact_path:
                upsert_scored(self.fact_path, new, self.mean, self.stddev, self.settings)
        finally:
            batch.unpersist()

    def _quarantine(self, spark: SparkSession, batch: DataFrame, epoch: int) -> None:
        rows = feed_ops.quarantine(batch)
        prev = _read_epochs(spark, self.quarantine_path, QUARANTINE_SCHEMA, epoch)
        if prev is not None:
            rows = rows.join(prev.select("feed_seq", "reason"), ["feed_seq", "reason"], "left_anti")
        rows.write.mode("overwrite").parquet(f"{self.quarantine_path}/epoch={epoch}")

    def _arrivals(self, spark: SparkSession, batch: DataFrame, epoch: int) -> DataFrame:
        arrivals = feed_ops.first_arrivals(batch, self.settings).withColumn(
            "transaction_date", F.to_date("transaction_timestamp")
        )
        prev = _read_epochs(spark, self.tx_path, INGEST_SCHEMA, epoch)
        if prev is not None:
            # The touched days of one micro-batch: a short list.
            dates = [r[0] for r in arrivals.select("transaction_date").distinct().collect()]
            known = prev.where(in_dates(dates)).select("transaction_id", F.col("first_feed_seq").alias("_seq"))
            same = (arrivals["transaction_id"] == known["transaction_id"]) & (F.col("_seq") <= F.col("first_feed_seq"))
            arrivals = arrivals.join(known, same, "left_anti")
        out = f"{self.tx_path}/epoch={epoch}"
        (
            arrivals.write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("transaction_date")
            .parquet(out)
        )
        schema = T.StructType([f for f in INGEST_SCHEMA.fields if f.name != "epoch"])
        return spark.read.schema(schema).parquet(out)

    def _alerts(self, new: DataFrame, epoch: int) -> None:
        z = z_score("amount", F.lit(self.mean).cast("double"), F.lit(self.stddev).cast("double"))
        scored = new.withColumn("amount_z_score", z).withColumn("hour_of_day", F.hour("transaction_timestamp"))
        off_peak = off_peak_flags("hour_of_day", self.settings)["is_off_peak_tx"]
        alerts = scored.where(flag(F.abs(F.col("amount_z_score")) >= self.settings.outlier_sigma) & off_peak)
        alerts.select(
            "transaction_id",
            "first_feed_seq",
            "transaction_timestamp",
            "amount",
            "amount_z_score",
            risk_category("amount_z_score", self.settings).alias("amount_risk_category"),
            "is_fraud",
        ).write.mode("overwrite").parquet(f"{self.alert_path}/epoch={epoch}")


def start_feed_ingest(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    mean: float | None = None,
    stddev: float | None = None,
    fact_path: str | None = None,
    available_now: bool = True,
    settings: RiskSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops when the feed is drained."""
    writer = FeedIngestWriter(out_dir, mean, stddev, fact_path, settings)
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested transactions: one row per key, from its least feed_seq."""
    path = f"{out_dir.rstrip('/')}/transactions"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], INGEST_SCHEMA).select(*INGEST_COLUMNS)
    return _least_seq(spark.read.schema(INGEST_SCHEMA).parquet(path), INGEST_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir.rstrip('/')}/quarantine"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA).drop("epoch")
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).drop("epoch")


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir.rstrip('/')}/alerts"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], ALERT_SCHEMA).select(*ALERT_COLUMNS)
    return _least_seq(spark.read.schema(ALERT_SCHEMA).parquet(path), ALERT_COLUMNS)


class HourlyUpsertWriter:
    """``foreachBatch`` handler: merge updated hours into a versioned hourly table."""

    def __init__(self, out_dir: str):
        self.root = out_dir.rstrip("/")

    def __call__(self, updates: DataFrame, epoch_id: int) -> None:
        spark = updates.sparkSession
        epoch = int(epoch_id)
        current = latest_hourly(spark, self.root, below=epoch)
        keys = ["transaction_date", "hour_of_day"]
        upd = updates.select(*keys, "transactions", "fraud_transactions", "_amount")
        if current is not None:
            kept = current.join(upd.select(*keys), [current[k].eqNullSafe(upd[k]) for k in keys], "left_anti")
            upd = kept.select(*upd.columns).unionByName(upd)
        upd.write.mode("overwrite").parquet(f"{self.root}/version={epoch}")


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in fs.folder_names(spark, root) if n.startswith("version="))


def latest_hourly(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    versions = [v for v in _versions(spark, root) if below is None or v < below]
    if not versions:
        return None
    schema = T.StructType([f for f in HOURLY_SCHEMA.fields if f.name != "version"])
    return spark.read.schema(schema).parquet(f"{root}/version={versions[-1]}")


def start_hourly_counts(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    settings: RiskSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Hourly totals by event time over the distinct valid transactions of the feed."""
    staged = feed_ops.staged_feed(stream.where(feed_ops.is_valid()), settings)
    distinct = staged.dropDuplicates(["transaction_id"])
    ts = F.col("transaction_timestamp")
    agg = distinct.groupBy(F.to_date(ts).alias("transaction_date"), F.hour(ts).cast("long").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_transactions"),
        F.sum(exact_decimal("amount")).alias("_amount"),
    )
    w = (
        agg.writeStream.outputMode("update")
        .foreachBatch(HourlyUpsertWriter(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest hourly totals, money rounded to cents half away from zero."""
    current = latest_hourly(spark, out_dir.rstrip("/"))
    if current is None:
        schema = T.StructType([f for f in HOURLY_SCHEMA.fields if f.name != "version"])
        current = spark.createDataFrame([], schema)
    return current.select(
        "transaction_date",
        "hour_of_day",
        F.col("transactions").cast("long"),
        F.col("fraud_transactions").cast("long"),
        round_money("_amount", 2).alias("total_amount"),
    )
