"""Streaming feed jobs: results after a stop and restart equal the batch answer."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from cardrisk.operators.feed import first_arrivals, is_valid, quarantine
from cardrisk.plans import queries as Q
from cardrisk.streaming import feed_stream as fst


def _write_batches(feed, folder, batch_ids):
    for b in batch_ids:
        feed.where(F.col("batch_id") == b).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={b:06d}")


def _feed_folder(spark, data_dir):
    feed = Q._feed(spark, f"{data_dir}/sf0.001")
    batches = sorted(r[0] for r in feed.select("batch_id").distinct().collect())
    return feed, batches


def test_ingest_survives_restart(spark, data_dir):
    feed, batches = _feed_folder(spark, data_dir)
    src = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="ingest-")
    half = len(batches) // 2
    _write_batches(feed, src, batches[:half])
    stream = fst.read_feed_stream(spark, src, max_files_per_trigger=3)
    fst.start_feed_ingest(stream, out, f"{out}/_ck").awaitTermination()
    _write_batches(feed, src, batches[half:])
    stream = fst.read_feed_stream(spark, src, max_files_per_trigger=3)
    fst.start_feed_ingest(stream, out, f"{out}/_ck").awaitTermination()
    got = sorted((r["transaction_id"], r["first_feed_seq"]) for r in fst.read_ingested(spark, out).collect())
    want = sorted((r["transaction_id"], r["first_feed_seq"]) for r in first_arrivals(feed).collect())
    assert got == want
    q_got = sorted(tuple(r) for r in fst.read_quarantine(spark, out).collect())
    q_want = sorted(tuple(r) for r in quarantine(feed).collect())
    assert q_got == q_want


def test_hourly_counts_survive_restart(spark, data_dir):
    feed, batches = _feed_folder(spark, data_dir)
    src = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="hourly-")
    half = len(batches) // 2
    _write_batches(feed, src, batches[:half])
    fst.start_hourly_counts(fst.read_feed_stream(spark, src, 2), f"{out}/t", f"{out}/_ck").awaitTermination()
    _write_batches(feed, src, batches[half:])
    fst.start_hourly_counts(fst.read_feed_stream(spark, src, 2), f"{out}/t", f"{out}/_ck").awaitTermination()
    got = sorted(tuple(r)[:4] for r in fst.read_hourly_counts(spark, f"{out}/t").collect())
    arr = first_arrivals(feed)
    ts = F.col("transaction_timestamp")
    want = sorted(
        tuple(r)
        for r in arr.groupBy(F.to_date(ts), F.hour(ts).cast("long"))
        .agg(F.count(F.lit(1)), F.count_if(F.col("is_fraud") == 1))
        .collect()
    )
    assert got == want


def test_alerts_are_off_peak_three_sigma(spark, data_dir):
    from cardrisk.streaming.queries import streaming_outlier_alerts

    rows = streaming_outlier_alerts(spark, f"{data_dir}/sf0.01").collect()
    for r in rows:
        assert abs(r["amount_z_score"]) >= 3 and r["amount_risk_category"] == "Critical"
        assert r["transaction_timestamp"].hour >= 18 or r["transaction_timestamp"].hour <= 5
    assert len({r["first_feed_seq"] for r in rows}) == len(rows)


def test_streaming_scored_fact_holds_raw_and_new_transactions(spark, data_dir):
    from cardrisk.streaming.queries import streaming_scored_fact

    folder = f"{data_dir}/sf0.001"
    fact = streaming_scored_fact(spark, folder).collect()
    ids = [r["transaction_id"] for r in fact]
    assert len(ids) == len(set(ids))
    raw_ids = {r[0] for r in Q.scored_transactions(spark, folder).select("transaction_id").collect()}
    feed_ids = {r[0] for r in first_arrivals(Q._feed(spark, folder)).select("transaction_id").collect()}
    assert set(ids) == raw_ids | feed_ids
    flags = ["velocity_flag", "is_amount_outlier_3sigma", "is_priority_high_value", "is_priority_off_peak",
             "is_priority_review", "is_evening_tx", "is_late_night_tx", "is_off_peak_tx"]
    assert all(r[f] is not None for r in fact for f in flags)
    assert all(r["is_priority_review"] == (r["is_priority_high_value"] or r["is_priority_off_peak"]) for r in fact)


def test_a_lower_feed_seq_in_a_later_batch_wins(spark, data_dir, tmp_path):
    """Made-up deliveries: one transaction as record 900, then, after a restart, as record 100."""
    one = Q._feed(spark, f"{data_dir}/sf0.001").where(is_valid()).limit(1)
    source, out = str(tmp_path / "feed"), str(tmp_path / "out")
    for number, seq in enumerate([900, 100, 500]):
        one.withColumn("feed_seq", F.lit(seq).cast("long")).write.parquet(f"{source}/batch={number}")
        # Frozen statistics that make every amount an outlier.
        fst.start_feed_ingest(fst.read_feed_stream(spark, source), out, f"{out}/_ck", -1e6, 1.0).awaitTermination()
    assert [r["first_feed_seq"] for r in fst.read_ingested(spark, out).collect()] == [100]
    assert [r["first_feed_seq"] for r in fst.read_alerts(spark, out).collect()] in ([], [100])
