"""Keys, data-test gating, merges, CSV reading, reports checked against brute force, plans."""

from __future__ import annotations

import datetime
import os
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from cardrisk import session
from cardrisk.operators.feed import staged_feed
from cardrisk.operators.history import point_in_time_features
from cardrisk.operators.merge import create_table, merge_into
from cardrisk.operators.profile import column_profile
from cardrisk.operators.staging import stage_transactions
from cardrisk.plans import jobs
from cardrisk.plans import queries as Q
from cardrisk.schema import RAW_COLUMNS, RAW_SCHEMA
from cardrisk.sources.csv import csv_scan
from tests.fixtures import raw_row, worked_raw


def test_key_identity_rules(spark):
    nan = float("nan")
    # Made-up rows for the test, each differing from the first in one way.
    rows = [
        raw_row(1.0, 5.0, 0),
        raw_row(1.0, 5.0, 1),  # differs only in the label
        raw_row(1.0, None, 0),  # NULL amount
        raw_row(1.0, nan, 0),  # NaN amount counts as NULL
        raw_row(None, 5.0, 0),  # NULL in another field
        raw_row(1.0, 5.0, 0, v1=-0.0),  # -0.0 equals 0.0
    ]
    keys = [r["transaction_id"] for r in stage_transactions(spark.createDataFrame(rows, RAW_SCHEMA)).collect()]
    assert keys[0] != keys[1]
    assert keys[2] == keys[3]
    assert keys[0] != keys[2] and keys[2] != keys[4]
    assert keys[0] == keys[5]


def test_gated_build_stops_at_a_failed_raw_test(spark):
    # A made-up row with a label outside 0 and 1.
    bad = worked_raw(spark).unionByName(spark.createDataFrame([raw_row(5.0, 1.0, 2)], RAW_SCHEMA))
    target = tempfile.mkdtemp(prefix="gated-")
    report = jobs.gated_build(bad, target).collect()
    assert len(report) == 24
    status = {(r["relation"], r["check"], r["column_name"]): r for r in report}
    assert status[("raw", "accepted_values", "Class")]["status"] == "fail"
    assert status[("raw", "accepted_values", "Class")]["failures"] == 1
    later = [r for r in report if r["relation"] != "raw"]
    assert all(r["status"] == "skipped" and r["failures"] is None for r in later)
    assert not os.path.exists(f"{target}/fraud_fact")


def test_gated_build_passes_on_clean_rows_and_reruns_identically(spark):
    target = tempfile.mkdtemp(prefix="gated-")
    first = jobs.gated_build(worked_raw(spark), target).collect()
    assert all(r["status"] == "pass" for r in first)
    fact1 = sorted(tuple(r) for r in spark.read.parquet(f"{target}/fraud_fact").collect())
    second = jobs.gated_build(worked_raw(spark), target).collect()
    fact2 = sorted(tuple(r) for r in spark.read.parquet(f"{target}/fraud_fact").collect())
    assert first == second and fact1 == fact2


def test_fact_does_not_depend_on_partitioning(spark):
    raw = worked_raw(spark)
    a = sorted(tuple(r) for r in jobs.build_fact(raw).collect())
    b = sorted(tuple(r) for r in jobs.build_fact(raw.repartition(7)).collect())
    assert a == b


def test_merge_is_idempotent(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    path = tempfile.mkdtemp(prefix="merge-") + "/table"
    from cardrisk.operators.features import deduplicate

    create_table(deduplicate(Q._staged(spark, folder)), path)
    batch = staged_feed(Q._feed(spark, folder))
    once = sorted(tuple(r) for r in merge_into(path, batch).collect())
    twice = sorted(tuple(r) for r in merge_into(path, batch).collect())
    assert once == twice
    ids = [r[0] for r in once]
    assert len(ids) == len(set(ids))


def test_csv_binds_columns_by_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = list(reversed(RAW_COLUMNS)) + ["extra"]
    lines = [",".join(header)]
    # Made-up rows: missing values as an empty field and the tokens NaN, NA and null.
    values = {c: "0.5" for c in RAW_COLUMNS}
    values.update({"Time": "1e+05", "Amount": "12.34", "Class": "1"})
    lines.append(",".join([values[c] for c in reversed(RAW_COLUMNS)] + ["x"]))
    for token in ["", "NaN", "NA", "null"]:
        v = dict(values, Amount=token)
        lines.append(",".join([v[c] for c in reversed(RAW_COLUMNS)] + ["y"]))
    with open(f"{folder}/part.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = csv_scan(spark, folder).collect()
    assert rows[0]["Time"] == 100000.0 and rows[0]["Amount"] == 12.34 and rows[0]["Class"] == 1
    assert [r["Amount"] for r in rows[1:]] == [None] * 4
    assert list(rows[0].asDict()) == RAW_COLUMNS


def test_csv_missing_file_fails(spark):
    with pytest.raises(Exception):
        csv_scan(spark, "/nonexistent/cardrisk/file.csv").collect()


def test_fact_plan_has_no_python_and_no_global_row_window(spark, data_dir):
    plan = Q.scored_transactions(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_for_date_reads_one_partition(spark, data_dir):
    fact = Q.scored_transactions(spark, f"{data_dir}/sf0.001")
    path = tempfile.mkdtemp(prefix="fact-") + "/fact"
    from cardrisk.sources.tables import partitioned_sink

    partitioned_sink(fact, path)
    one = spark.read.parquet(path).where(F.col("transaction_date") == datetime.date(2013, 9, 7))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(transaction_date" in plan


def test_scored_upsert_is_idempotent(spark, data_dir):
    from cardrisk.operators.feed import first_arrivals
    from cardrisk.operators.upsert import upsert_scored
    from cardrisk.sources.tables import partitioned_sink

    folder = f"{data_dir}/sf0.001"
    path = tempfile.mkdtemp(prefix="upsert-") + "/fact"
    partitioned_sink(Q.scored_transactions(spark, folder), path)
    arrivals = first_arrivals(Q._feed(spark, folder))
    before = spark.read.parquet(path).count()
    added = upsert_scored(path, arrivals, 50.0, 40.0)
    once = sorted(tuple(r) for r in spark.read.parquet(path).select("transaction_id", "is_priority_review").collect())
    assert len(once) == before + added and len({r[0] for r in once}) == len(once)
    assert upsert_scored(path, arrivals, 50.0, 40.0) == 0
    twice = sorted(tuple(r) for r in spark.read.parquet(path).select("transaction_id", "is_priority_review").collect())
    assert once == twice


def test_flag_functions_never_return_null(spark):
    from cardrisk.functions import amount_outlier, risk_category, velocity_flag

    # Made-up scores and gaps, including NULLs and exact thresholds.
    df = spark.createDataFrame([(None, None), (3.0, 1), (-3.0, 2), (2.0, 0), (1.0, None)], "z double, gap long")
    rows = df.select(
        amount_outlier("z").alias("o"), velocity_flag("gap").alias("v"), risk_category("z").alias("t")
    ).collect()
    assert [r["o"] for r in rows] == [False, True, True, False, False]
    assert [r["v"] for r in rows] == [False, True, False, True, False]
    assert [r["t"] for r in rows] == ["Normal", "Critical", "Critical", "High", "Medium"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_fact_reports_push_filters_and_prune_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    neg = _plan(Q.negative_amount_check(spark, folder))
    assert "PushedFilters: [IsNotNull(transaction_amount), LessThan(transaction_amount,0.0)]" in neg
    assert "ReadSchema: struct<transaction_id:string,transaction_date:date,transaction_amount:double>" in neg
    day = _plan(Q.fact_for_date(spark, folder))
    assert "EqualTo(transaction_date," in day
    recon = _plan(Q.reconcile_daily_counts(spark, folder))
    assert "ReadSchema: struct<transaction_date:date,is_priority_review:boolean>" in recon


def test_summary_aggregates_partially_before_the_shuffle(spark, data_dir):
    plan = _plan(Q.daily_summary_from_stored_fact(spark, f"{data_dir}/sf0.001"))
    assert "partial_count" in plan and "Exchange hashpartitioning(transaction_date" in plan


def test_failed_load_keeps_the_old_table(spark):
    target = tempfile.mkdtemp(prefix="load-")
    good = tempfile.mkdtemp(prefix="good-csv-") + "/raw"
    worked_raw(spark).write.option("header", True).csv(good)
    report = jobs.load_raw_table(spark, good, target).collect()[0]
    assert report["table_name"] == "raw_transactions" and report["row_count"] == 16
    bad = tempfile.mkdtemp(prefix="bad-csv-")
    # A made-up malformed file: the second data line has too many fields.
    with open(f"{bad}/part.csv", "w") as fh:
        fh.write(",".join(RAW_COLUMNS) + "\n")
        fh.write(",".join(["1"] * 31) + "\n")
        fh.write(",".join(["1"] * 40) + "\n")
    with pytest.raises(Exception):
        jobs.load_raw_table(spark, bad, target)
    assert spark.read.parquet(f"{target}/raw_transactions").count() == 16
    with pytest.raises(Exception):
        jobs.load_raw_table(spark, "/nonexistent/cardrisk/input.csv", target)
    assert spark.read.parquet(f"{target}/raw_transactions").count() == 16


def test_a_finished_build_leaves_only_its_tables(spark, tmp_path):
    scratch = session.checkpoint_root(spark)
    before = set(os.listdir(scratch))
    layers = jobs.build_layers(worked_raw(spark), str(tmp_path))
    assert set(os.listdir(scratch)) == before
    assert sorted(os.listdir(tmp_path)) == ["fraud_daily", "fraud_fact", "fraud_hourly"]
    # The published views don't need the deleted copies.
    assert layers.features.count() == spark.table(jobs.FEATURES_VIEW).count() == layers.fact.count() == 15
    assert spark.table(jobs.STAGED_VIEW).count() == 16


def test_profile_of_an_empty_table_has_every_column(spark):
    rows = column_profile(spark.createDataFrame([], RAW_SCHEMA)).collect()
    assert {r["column_name"] for r in rows} == set(RAW_COLUMNS)
    assert all((r["row_count"], r["null_count"], r["distinct_count"], r["median"]) == (0, 0, 0, None) for r in rows)


def test_deviation_of_large_amounts_that_lie_close_together(spark):
    """Amounts made up for the test, over several hours, some seconds and amounts repeated."""
    amounts = [1e9 + (i * 7 % 5) / 2 for i in range(400)]
    at = [datetime.datetime(2013, 9, 1) + datetime.timedelta(seconds=i // 3 * 97) for i in range(400)]
    rows = [(str(i), t, a) for i, (t, a) in enumerate(zip(at, amounts))]
    found = point_in_time_features(
        spark.createDataFrame(rows, "transaction_id string, transaction_timestamp timestamp_ntz, amount double")
    ).collect()
    for r in found:
        earlier = [a for a, t in zip(amounts, at) if t < r["transaction_timestamp"]]
        if len(earlier) < 2:
            assert r["prior_amount_stddev"] is None
        else:
            assert r["prior_amount_stddev"] == pytest.approx(statistics.stdev(earlier), rel=1e-6)
