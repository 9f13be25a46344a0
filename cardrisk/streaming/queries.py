"""Named streaming queries over a folder of stored tables.

Each runs its stream with an available-now trigger (it stops once the feed
is drained), writing under fresh folders inside the session's checkpoint
folder, and returns the final table it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators.features import amount_statistics
from cardrisk.plans import jobs
from cardrisk.plans.queries import _staged, table
from cardrisk.schema import FACT_COLUMNS
from cardrisk.session import scratch_dir
from cardrisk.sources.tables import partitioned_sink
from cardrisk.streaming import feed_stream as fst
from cardrisk.streaming.burst_stream import read_bursts, start_burst_watch
from cardrisk.streaming.label_stream import read_matched, start_label_matching


def _feed_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/card_txn_feed.parquet"


def frozen_statistics(spark: SparkSession, folder: str) -> tuple[float | None, float | None]:
    """Mean and sample deviation of the raw amounts, fixed before a stream starts (one row)."""
    row = amount_statistics(_staged(spark, folder)).select("amount_mean", "amount_stddev").collect()[0]
    return row["amount_mean"], row["amount_stddev"]


def streaming_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed: quarantine invalid records, append each new valid transaction once."""
    out = scratch_dir(spark, "feed_ingest")
    stream = fst.read_feed_stream(spark, _feed_path(folder))
    fst.start_feed_ingest(stream, out, f"{out}/_checkpoint").awaitTermination()
    return fst.read_ingested(spark, out)


def streaming_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into hourly totals by event time; late records update their own hour."""
    out = scratch_dir(spark, "hourly_counts")
    stream = fst.read_feed_stream(spark, _feed_path(folder))
    fst.start_hourly_counts(stream, f"{out}/table", f"{out}/_checkpoint").awaitTermination()
    return fst.read_hourly_counts(spark, f"{out}/table")


def streaming_outlier_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed, scoring against frozen raw statistics; alert on off-peak 3-sigma outliers."""
    mean, stddev = frozen_statistics(spark, folder)
    out = scratch_dir(spark, "outlier_alerts")
    stream = fst.read_feed_stream(spark, _feed_path(folder))
    fst.start_feed_ingest(stream, out, f"{out}/_checkpoint", mean, stddev).awaitTermination()
    return fst.read_alerts(spark, out)


def streaming_scored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of the raw rows, kept current by scoring the feed as it arrives."""
    mean, stddev = frozen_statistics(spark, folder)
    out = scratch_dir(spark, "scored_fact")
    fact_path = f"{out}/fact"
    partitioned_sink(jobs.build_fact(table(spark, folder, "card_txn_raw")), fact_path)
    stream = fst.read_feed_stream(spark, _feed_path(folder))
    fst.start_feed_ingest(stream, out, f"{out}/_checkpoint", mean, stddev, fact_path).awaitTermination()
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)


def late_label_match_stream(spark: SparkSession, folder: str, max_delay_days: float = 7) -> DataFrame:
    """Stream raw transactions and label reports; every transaction with the last label reported in time."""
    out, raw = scratch_dir(spark, "late_labels"), f"{folder.rstrip('/')}/card_txn_raw.parquet"
    start_label_matching(spark, raw, _feed_path(folder), out, max_delay_days=max_delay_days).awaitTermination()
    return read_matched(spark, out, max_delay_days)


def streaming_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into bursts of rapid-fire transactions; late ones can merge two bursts."""
    out = scratch_dir(spark, "bursts")
    start_burst_watch(fst.read_feed_stream(spark, _feed_path(folder)), f"{out}/runs", f"{out}/_checkpoint").awaitTermination()
    return read_bursts(spark, f"{out}/runs")
