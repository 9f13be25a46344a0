"""Late labels: any order and any number of micro-batches give the plain answer, and what is settled waits no more."""

from __future__ import annotations

import datetime
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardrisk.schema import V_COLUMNS
from cardrisk.sources import fs
from cardrisk.streaming.label_stream import _clock, read_matched, start_label_matching
from cardrisk.streaming.queries import late_label_match_stream

ANCHOR, WEEK = datetime.datetime(2013, 9, 1), datetime.timedelta(days=7)


def plain_matches(raw, feed) -> Counter:
    clean = lambda x: None if x is None or math.isnan(x) else x + 0.0
    key = lambda r: tuple(clean(r[c]) for c in ["Time", "Amount", *V_COLUMNS])
    reports, loaded = defaultdict(list), {}
    for r in feed:
        if None not in (r["Time"], r["Amount"]) and not math.isnan(r["Amount"]) and r["Class"] in (0, 1):
            reports[key(r)].append((r["arrived_at"], r["feed_seq"], r["Class"]))
    for r in raw:
        loaded.setdefault(key(r), []).append(r["Class"])
    found = Counter()
    for k, labels in loaded.items():
        at = None if k[0] is None else ANCHOR + datetime.timedelta(seconds=math.floor(k[0] + 0.5))
        label = max((x for x in labels if x is not None), default=None)
        last = max((r for r in reports[k] if at and at <= r[0] <= at + WEEK), default=None)
        found[(at, k[1], label, *((last[2], last[1], (last[0] - at).total_seconds()) if last else (None,) * 3))] += 1
    return found


def matches(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_labels_match_the_plain_answer(spark, data_dir, scale):
    tables = [spark.read.parquet(f"{data_dir}/{scale}/{name}.parquet").collect() for name in ("card_txn_raw", "card_txn_feed")]
    assert matches(late_label_match_stream(spark, f"{data_dir}/{scale}")) == plain_matches(*tables)


def test_restarts_late_rows_and_settling(spark, data_dir, tmp_path):
    """Transactions and reports in parts, the oldest transactions last, with stops in between."""
    raw, feed = (spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet") for name in ("card_txn_raw", "card_txn_feed"))
    raw_path, feed_path, out = (str(tmp_path / name) for name in ("raw", "feed", "out"))
    early = F.coalesce(F.col("Time") < 3 * 86_400, F.lit(False))
    # Moving the last arrivals on by five days lets most transactions become due.
    later = feed.withColumn("arrived_at", F.col("arrived_at") + F.expr("INTERVAL 5 DAYS")).where("feed_seq % 7 = 0")
    parts = [(raw.where(~early), feed.where("feed_seq % 7 > 2")), (raw.where(~early).limit(40), feed.where("feed_seq % 7 in (1, 2)")), (raw.where(early), later)]
    waiting = []
    for number, (transactions, reports) in enumerate(parts):
        transactions.coalesce(1).write.parquet(f"{raw_path}/part={number}")
        reports.repartition(2).write.parquet(f"{feed_path}/part={number}")
        start_label_matching(spark, raw_path, feed_path, out, max_files_per_trigger=1).awaitTermination()
        waiting.append(len(fs.folder_names(spark, f"{out}/waiting")))
    whole = feed.where("feed_seq % 7 > 0").unionByName(later)
    assert matches(read_matched(spark, out)) == plain_matches(raw.collect(), whole.collect())
    assert waiting[-1] < waiting[0]
    settled = spark.read.parquet(f"{out}/settled").where("transaction_timestamp is not null")
    assert settled.agg(F.max("transaction_timestamp")).first()[0] + WEEK < _clock(spark, out)
