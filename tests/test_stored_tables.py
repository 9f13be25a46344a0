"""Jobs that write tables: appending in place, few files per day, late arrivals, unreadable fields."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cardrisk.functions.columns import anchor_timestamp
from cardrisk.operators.feed import distinct_records, is_valid
from cardrisk.operators.upsert import upsert_scored
from cardrisk.plans import jobs
from cardrisk.schema import RAW_COLUMNS
from cardrisk.sources import tables
from cardrisk.sources.csv import csv_scan
from cardrisk.sources.tables import partitioned_sink
from tests.compare import rows_equal


@pytest.fixture
def raw(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/card_txn_raw.parquet")


def test_every_time_that_fits_a_timestamp_gets_one(spark):
    rows = spark.createDataFrame([(1.5e11,), (-1e10,), (1e300,), (None,)], "t double")
    found = [r[0] for r in rows.select(anchor_timestamp("t").cast("string")).collect()]
    assert found[0].startswith("6766-") or found[0].startswith("+6766-")
    assert found[1] is not None and found[2:] == [None, None]


def test_appending_to_the_raw_table_in_place(spark, data_dir, raw, tmp_path):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/card_txn_feed.parquet")
    target = str(tmp_path / "tables")
    jobs.store_raw(raw, target)
    for half in (0, 1, 1):  # the second half arrives twice
        layers = jobs.append_feed_and_refresh(spark, feed.where(F.col("batch_id") % 2 == half), target)
    valid = distinct_records(feed).where(is_valid()).select(*RAW_COLUMNS)
    assert spark.read.parquet(jobs.table_paths(target)[jobs.RAW_TABLE]).count() == raw.count() + valid.count()
    whole = jobs.build_layers(raw.unionByName(valid), str(tmp_path / "whole"))
    for name in ("fact", "daily", "hourly"):
        rows = [[tuple(r) for r in getattr(found, name).collect()] for found in (layers, whole)]
        ok, message = rows_equal(*rows)
        assert ok, message


def test_a_day_is_few_files_in_order(spark, data_dir, tmp_path):
    fact = spark.read.parquet(f"{data_dir}/sf0.01/fraud_fact.parquet").repartition(16)
    stored = partitioned_sink(fact, str(tmp_path / "fact"))
    order = F.struct("is_fraud", "amount_risk_category")
    files = stored.groupBy("transaction_date", F.input_file_name().alias("file")).agg(F.min(order).alias("low"), F.max(order).alias("high"))
    days: dict = {}
    for r in files.collect():
        days.setdefault(r.transaction_date, []).append((tuple(r.low), tuple(r.high)))
    assert sum(map(len, days.values())) <= len(days) + 16
    for day, spans in days.items():
        if day is not None:
            spans.sort(key=str)
            assert all(str(a[1]) <= str(b[0]) for a, b in zip(spans, spans[1:]))


def test_gaps_after_arrivals_on_separate_days(spark, tmp_path):
    """Made-up transactions at noon of days 1 to 12; two more arrive on days 2 and 9."""
    fields = [c for c in RAW_COLUMNS if c not in ("Time", "Amount", "Class")]
    row = lambda day, hour, amount: (day * 86_400.0 + hour * 3_600, *[0.5] * len(fields), amount, 0)
    schema = ", ".join(["Time double", *(f"{c} double" for c in fields), "Amount double", "Class long"])
    build = lambda rows: spark.createDataFrame(rows, schema)
    target = str(tmp_path / "tables")
    jobs.build_layers(build([row(day, 12, 10.0 + day) for day in range(1, 13)]), target)
    path = jobs.table_paths(target)[jobs.FACT_TABLE]
    arrivals = jobs.stage_transactions(jobs.conform_raw(build([row(2, 18, 5.0), row(9, 18, 6.0)])))
    assert upsert_scored(path, arrivals, 15.0, 4.0) == 2
    rows = spark.read.parquet(path).orderBy("transaction_timestamp").select("transaction_timestamp", "time_since_prev_tx").collect()
    times = [r[0] for r in rows]
    assert [r[1] for r in rows][1:] == [int((b - a) / datetime.timedelta(seconds=1)) for a, b in zip(times, times[1:])]


@pytest.mark.parametrize(("column", "text"), [("V3", "abc"), ("Class", "0.5")])
def test_unreadable_fields_fail_the_load_and_keep_the_old_table(spark, tmp_path, column, text):
    """The damaged field is made up for the test."""
    path, target = tmp_path / "file.csv", str(tmp_path / "tables")
    values = {c: "1" for c in RAW_COLUMNS} | {"V1": "", "V2": "NaN"}
    write = lambda row: path.write_text(",".join(row) + "\n" + ",".join(row.values()) + "\n")
    write(values)
    jobs.load_raw_table(spark, str(path), target)
    write(values | {column: text})
    with pytest.raises(Exception, match="not a number"):
        jobs.load_raw_table(spark, str(path), target)
    stored = spark.read.parquet(jobs.table_paths(target)[jobs.RAW_TABLE]).collect()
    assert [(r.V1, r.V2, r[column]) for r in stored] == [(None, None, 1)]
    assert csv_scan(spark, str(path)).columns == list(RAW_COLUMNS)


def test_stored_transactions_are_known_whatever_their_ids(spark, data_dir, tmp_path):
    """Five stored rows arrive again; nothing is added, though the stored ids have another text."""
    raw = spark.read.parquet(f"{data_dir}/sf0.001/card_txn_raw.parquet").where("Time is not null")
    fact = jobs.build_fact(raw).withColumn("transaction_id", F.concat(F.lit("made-up-"), "transaction_id"))
    path = str(tmp_path / "fact")
    partitioned_sink(fact, path)
    again = jobs.stage_transactions(jobs.conform_raw(raw.limit(5)))
    assert upsert_scored(path, again, 50.0, 40.0) == 0


def test_a_stopped_replacement_is_finished_by_the_next_job(spark, data_dir, tmp_path):
    fact = spark.read.parquet(f"{data_dir}/sf0.001/fraud_fact.parquet").where("transaction_date is not null")
    path = str(tmp_path / "fact")
    partitioned_sink(fact, path)
    day = fact.agg(F.min("transaction_date")).collect()[0][0]
    changed = fact.where(F.col("transaction_date") == day).withColumn("is_fraud", F.lit(1).cast("long"))
    # As left behind by a job that stopped between storing the rows and replacing the date.
    changed.write.parquet(f"{path}/{tables.PENDING}/stopped/rows")
    for _ in range(2):
        tables.finish_replacements(spark, path, tables.FACT_CLUSTER)
        stored = spark.read.parquet(path)
        assert stored.count() == fact.count()
        assert stored.where((F.col("transaction_date") == day) & (F.col("is_fraud") != 1)).isEmpty()
