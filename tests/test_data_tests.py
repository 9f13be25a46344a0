"""Data tests, file checks and reports on rows damaged on purpose, with hand-counted failures.

All damaged rows are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import quality
from cardrisk.operators.staging import conform_raw, stage_transactions
from cardrisk.plans import jobs
from cardrisk.plans import queries as Q
from cardrisk.schema import RAW_COLUMNS, RAW_SCHEMA
from tests.fixtures import raw_row, worked_raw

NAN = float("nan")


def failures(report) -> dict[tuple[str, str], int]:
    """(check, column) -> failures, of the tests that failed."""
    rows = report.collect()
    assert all(r["passed"] == (r["failures"] == 0) for r in rows)
    return {(r["check"], r["column_name"]): r["failures"] for r in rows if r["failures"]}


@pytest.fixture
def damaged_raw(spark):
    bad = [
        raw_row(None, 1.0, 0),
        raw_row(NAN, 1.0, 0),
        raw_row(1.0, None, 0),
        raw_row(2.0, NAN, None),
        raw_row(3.0, 1.0, 2),
        raw_row(3.0, 1.0, -1),
        raw_row(3.0, 1.0, None),
    ]
    return worked_raw(spark).unionByName(spark.createDataFrame(bad, RAW_SCHEMA))


def test_source_and_staging_tests_count_planted_failures(damaged_raw):
    assert failures(quality.source_quality(damaged_raw)) == {
        ("not_null", "Time"): 2,
        ("not_null", "Amount"): 2,
        ("not_null", "Class"): 2,
        ("accepted_values", "Class"): 2,
    }
    staged = stage_transactions(conform_raw(damaged_raw))
    expected = {("not_null", "amount"): 2, ("not_null", "is_fraud"): 2, ("accepted_values", "is_fraud"): 2}
    assert failures(quality.staging_quality(staged)) == expected


def damage_fact(fact):
    """Two ids stored twice, three NULL dates, one NULL review flag, one unknown tier, two labels of 2."""
    rows = fact.orderBy("transaction_timestamp", "V1").collect()
    repeated = rows + rows[:2]
    table = fact.sparkSession.createDataFrame(
        [(i, *r) for i, r in enumerate(repeated)], "i int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fact.schema)
    )
    where = lambda column, ids, value: F.when(F.col("i").isin(ids), F.lit(value)).otherwise(F.col(column))
    return table.withColumns(
        {
            "transaction_date": where("transaction_date", [3, 4, 5], None),
            "is_priority_review": where("is_priority_review", [6], None),
            "amount_risk_category": where("amount_risk_category", [7], "Unknown"),
            "is_fraud": where("is_fraud", [8, 9], 2),
        }
    ).drop("i")


def test_fact_tests_count_planted_failures(spark):
    fact = damage_fact(jobs.build_fact(worked_raw(spark)))
    assert failures(quality.fact_quality(fact)) == {
        ("not_null", "transaction_date"): 3,
        ("not_null", "is_priority_review"): 1,
        ("accepted_values", "amount_risk_category"): 1,
        ("accepted_values", "is_fraud"): 2,
        ("unique", "transaction_id"): 4,
    }


def test_queries_read_the_tables_a_build_stored(spark, tmp_path):
    source, target = str(tmp_path / "csv"), str(tmp_path / "tables")
    worked_raw(spark).write.option("header", True).csv(source)
    report = jobs.full_refresh(spark, source, target).collect()
    assert len(report) == 24 and {r["status"] for r in report} == {"pass"}
    assert failures(Q.data_tests_report(spark, target)) == {}
    assert Q.daily_summary_from_stored_fact(spark, target).count() == spark.read.parquet(f"{target}/fraud_daily").count() == 2
    # A damaged fact fails the same tests as stored tables, and its repair passes them again.
    damaged = damage_fact(spark.read.parquet(f"{target}/fraud_fact"))
    repaired = jobs.repair_fact(damaged, str(tmp_path / "repaired"))
    assert failures(spark.read.parquet(f"{tmp_path}/repaired/repair_tests")) == {}
    gone = spark.read.parquet(f"{tmp_path}/repaired/quarantine").collect()
    assert repaired.count() == 13 and [r["reason"] for r in gone] == ["bad_label"] * 2


def test_a_failed_fact_test_stops_the_summaries(spark, tmp_path):
    # A NULL Time passes as staged row but leaves the fact without a timestamp; V columns carry no test.
    late = spark.createDataFrame([raw_row(1e300, 1.0, 0)], RAW_SCHEMA)
    report = jobs.gated_build(worked_raw(spark).unionByName(late), str(tmp_path)).collect()
    status = {(r["relation"], r["column_name"], r["check"]): (r["status"], r["failures"]) for r in report}
    assert status["fact", "transaction_timestamp", "not_null"] == ("fail", 1)
    assert {s for (relation, *_), s in status.items() if relation in ("daily", "hourly")} == {("skipped", None)}
    assert not (tmp_path / "fraud_daily").exists() and (tmp_path / "fraud_fact").exists()


def test_file_checks_and_profile_by_value(spark, tmp_path, damaged_raw):
    columns = {r["column_name"]: r["present"] for r in quality.required_columns(damaged_raw.drop("Amount")).collect()}
    assert columns == {"Time": True, "Amount": False, "Class": True}
    source = str(tmp_path / "csv")
    worked_raw(spark).coalesce(1).write.option("header", True).csv(source)
    checks = {r["check"]: (r["observed"], r["passed"]) for r in jobs.raw_file_checks(spark, source).collect()}
    # 2 of 16 rows are frauds: far above the 1% that the label check allows.
    assert checks["label_rate"] == (0.125, False) and checks["no_missing_values"] == (0.0, True)
    assert checks["file_exists"] == (1.0, True) and checks["required_columns"] == (0.0, True)
    profile = jobs.land_and_profile(spark, source, str(tmp_path / "landing")).collect()[0]
    size = sum(f.stat().st_size for f in (tmp_path / "csv").glob("part*"))
    assert (profile.row_count, profile.column_count, profile.fraud_pct) == (16, len(RAW_COLUMNS), 12.5)
    assert profile.size_mib == pytest.approx(size / 1024**2)


def test_model_ranks_held_out_frauds_above_genuine_rows(spark, data_dir):
    rows = Q.fraud_model(spark, f"{data_dir}/sf0.01").collect()
    assert len({r["transaction_date"] for r in rows}) == 4
    assert all(0.0 <= r["fraud_probability"] <= 1.0 for r in rows)
    fraud, genuine = ([r["fraud_probability"] for r in rows if r["is_fraud"] == k] for k in (1, 0))
    wins = sum((f > g) + 0.5 * (f == g) for f in fraud for g in genuine)
    assert wins / (len(fraud) * len(genuine)) >= 0.9


@pytest.mark.parametrize(("labels", "expected"), [((0, 0), 0.0), ((1, 1), 1.0), ((None, 2), 0.0)])
def test_model_with_one_label_or_none(spark, tmp_path, labels, expected):
    rows = [raw_row(day * 86_400.0, 1.0 + day, label) for day, label in enumerate([*labels, 0, 1, 0, 1])]
    fact = jobs.build_fact(spark.createDataFrame(rows, RAW_SCHEMA))
    scored = jobs.score_last_days(fact, str(tmp_path / "model")).collect()
    assert [r["fraud_probability"] for r in scored] == [expected] * 4
