"""End-to-end jobs: load, gated build, full refresh, append-and-refresh, landing.

Layers are lazy DataFrames; the fact and the two summaries are written as
tables (the fact partitioned by date) and read back, so every later step
reads stored files instead of recomputing the layers above it.  Only small
reports (one row per data test, per loaded table, per landed file) are
brought to the driver.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators.features import Bounds, bounds_aggregates, bounds_from_row, collect_bounds, feature_rows
from cardrisk.operators.feed import distinct_records, is_valid
from cardrisk.operators.quality import (
    FACT_CHECKS,
    RAW_CHECKS,
    fact_quality,
    failure_counts,
    raw_and_staging_quality,
    unique_failures,
    with_staged_columns,
)
from cardrisk.operators.fraud_model import first_held_out_date, fraud_probability, train_fraud_model
from cardrisk.operators.reconcile import reconcile_daily, reconcile_hourly
from cardrisk.operators.repair import merged_rows
from cardrisk.operators.scoring import score_transactions
from cardrisk.functions.columns import anchor_timestamp, clean_double
from cardrisk.operators.staging import conform_raw, stage_transactions
from cardrisk.operators.summaries import daily_summary, hourly_summary
from cardrisk.schema import FACT_COLUMNS, RAW_COLUMNS
from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings
from cardrisk.sources import fs
from cardrisk.sources.csv import csv_scan, header_columns, read_headed_csv, typed_field
from cardrisk.sources.landing import land_files
from cardrisk.session import materialize, temporary_tables
from cardrisk.sources.tables import load_overwrite, partitioned_sink, table_sink

RAW_TABLE = "raw_transactions"
FACT_TABLE = "fraud_fact"
DAILY_TABLE = "fraud_daily"
HOURLY_TABLE = "fraud_hourly"
STAGED_VIEW = "staged_transactions"
FEATURES_VIEW = "transaction_features"

BUILD_REPORT_DDL = "relation string, check string, column_name string, status string, failures bigint"


@dataclass
class Layers:
    """The layers of one build: lazy views and stored tables."""

    staged: DataFrame
    features: DataFrame
    fact: DataFrame | None = None
    daily: DataFrame | None = None
    hourly: DataFrame | None = None
    paths: dict[str, str] = field(default_factory=dict)


def table_paths(target: str) -> dict[str, str]:
    """Where a build stores its tables under ``target``."""
    t = target.rstrip("/")
    return {name: f"{t}/{name}" for name in [RAW_TABLE, FACT_TABLE, DAILY_TABLE, HOURLY_TABLE]}


def build_fact(
    raw: DataFrame, settings: RiskSettings = DEFAULT_SETTINGS, columns: list[str] = FACT_COLUMNS
) -> DataFrame:
    """Raw rows to the scored fact, or to some of its columns with only the work these need."""
    staged = stage_transactions(conform_raw(raw), settings)
    features, bounds = feature_rows(staged, settings, columns=columns)
    return score_transactions(features, settings, bounds.days(), columns)


def publish_views(staged: DataFrame, bounds: Bounds, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Publish the staged and the enriched rows as named views; neither depends on stored copies."""
    staged.createOrReplaceTempView(STAGED_VIEW)
    features, _ = feature_rows(staged, settings, bounds, store=False)
    features.createOrReplaceTempView(FEATURES_VIEW)
    return features


def build_layers(raw: DataFrame, target: str, settings: RiskSettings = DEFAULT_SETTINGS) -> Layers:
    """Build every layer without gating: views, fact and both summary tables."""
    staged = stage_transactions(conform_raw(raw), settings)
    bounds = collect_bounds(staged)
    view = publish_views(staged, bounds, settings)
    paths = table_paths(target)
    with temporary_tables():
        features, _ = feature_rows(staged, settings, bounds)
        fact = partitioned_sink(score_transactions(features, settings, bounds.days()), paths[FACT_TABLE])
    daily = table_sink(daily_summary(fact, settings), paths[DAILY_TABLE])
    hourly = table_sink(hourly_summary(fact, settings), paths[HOURLY_TABLE])
    return Layers(staged, view, fact, daily, hourly, paths)


def _first_pass_counts(raw: DataFrame, settings: RiskSettings) -> tuple[list[tuple], list[tuple], Bounds]:
    """Raw and staged not-null / accepted-values failures, and the feature bounds, in one scan."""
    frame, staged_checks = with_staged_columns(conform_raw(raw))
    checks = RAW_CHECKS + staged_checks
    row = frame.agg(
        *[e.alias(k) for k, e in failure_counts(frame, checks).items()],
        *bounds_aggregates(clean_double("Amount"), anchor_timestamp(clean_double("Time"), settings.anchor)),
    ).collect()[0]
    counts = [(c.relation, c.check, c.column, int(row[f"c{i}"])) for i, c in enumerate(checks)]
    return counts[: len(RAW_CHECKS)], counts[len(RAW_CHECKS) :], bounds_from_row(row)


def _status(rows: list[tuple]) -> list[tuple]:
    return [(r, c, col, "pass" if n == 0 else "fail", n) for r, c, col, n in rows]


def _skipped(checks: list[tuple[str, str, str]]) -> list[tuple]:
    return [(r, c, col, "skipped", None) for r, c, col in checks]


RECONCILE_CHECKS = [
    ("daily", "reconcile", "priority_review_transactions_count"),
    ("hourly", "reconcile", "priority_review_transactions_count"),
]


def gated_build(raw: DataFrame, target: str, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Build all layers from the raw rows, running the 24 data tests in order.

    A failed raw test skips every later layer and test; a failed staged test
    skips the fact onward; a failed fact test skips the summaries and the
    reconciliations.  Nothing downstream of a failed test is written.
    Returns one report row per test: relation, check, column_name, status
    (pass, fail, skipped) and failures (NULL when skipped).
    """
    spark = raw.sparkSession
    staged = stage_transactions(conform_raw(raw), settings)
    raw_rows, staged_rows, bounds = _first_pass_counts(raw, settings)
    report = _status(raw_rows)
    fact_meta = [(c.relation, c.check, c.column) for c in FACT_CHECKS]
    if any(r[4] for r in report):
        report += _skipped([r[:3] for r in staged_rows]) + _skipped(fact_meta) + _skipped(RECONCILE_CHECKS)
        return spark.createDataFrame(report, BUILD_REPORT_DDL)
    report += _status(staged_rows)
    if any(r[4] for r in report[len(raw_rows):]):
        report += _skipped(fact_meta) + _skipped(RECONCILE_CHECKS)
        return spark.createDataFrame(report, BUILD_REPORT_DDL)
    publish_views(staged, bounds, settings)
    paths = table_paths(target)
    # The row-level fact tests are counted while the fact is written; they
    # see exactly the rows that are stored.  Uniqueness needs a grouping and
    # runs on the stored table.
    row_checks = [c for c in FACT_CHECKS if c.check != "unique"]
    observation = Observation("fact_tests")
    with temporary_tables():
        features, _ = feature_rows(staged, settings, bounds)
        scored = score_transactions(features, settings, bounds.days())
        metrics = [e.alias(k) for k, e in failure_counts(scored, row_checks).items()]
        fact = partitioned_sink(scored, paths[FACT_TABLE], observation, metrics)
    counts = observation.get
    dup = unique_failures(fact, "transaction_id").collect()[0]["failures"]
    fact_rows = [(c.relation, c.check, c.column, int(counts[f"c{i}"])) for i, c in enumerate(row_checks)]
    fact_rows.append(("fact", "unique", "transaction_id", int(dup)))
    report += _status(fact_rows)
    if any(r[3] for r in fact_rows):
        report += _skipped(RECONCILE_CHECKS)
        return spark.createDataFrame(report, BUILD_REPORT_DDL)
    daily = table_sink(daily_summary(fact, settings), paths[DAILY_TABLE])
    hourly = table_sink(hourly_summary(fact, settings), paths[HOURLY_TABLE])
    counts = (
        reconcile_daily(fact, daily)
        .agg(F.count(F.lit(1)).alias("n"))
        .crossJoin(reconcile_hourly(fact, hourly).agg(F.count(F.lit(1)).alias("m")))
        .collect()[0]
    )
    report += _status([(*RECONCILE_CHECKS[0], int(counts["n"])), (*RECONCILE_CHECKS[1], int(counts["m"]))])
    return spark.createDataFrame(report, BUILD_REPORT_DDL)


def store_raw(rows: DataFrame, target: str) -> DataFrame:
    """Replace the raw table under ``target``; report table, rows and bytes.

    The table is partitioned by delivery batch.  These rows belong to none, so
    appending a feed never touches them.
    """
    loaded = conform_raw(rows).withColumn("batch_id", F.lit(None).cast("long"))
    return load_overwrite(loaded, table_paths(target)[RAW_TABLE], RAW_TABLE, ("batch_id",))


def load_raw_table(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Replace the raw table under ``target`` with the CSV's rows; report table, rows and bytes."""
    return store_raw(csv_scan(spark, csv_path), target)


def append_feed(feed: DataFrame, target: str) -> None:
    """Append the feed's valid records to the raw table under ``target``, each feed_seq once.

    A batch replaces its own folder of the table, so appending it again, also
    after a stop, changes nothing.  A batch must be whole in ``feed``.
    """
    batches = distinct_records(feed).where(is_valid())
    (
        batches.repartitionByRange("batch_id", "feed_seq")  # a large batch is split over tasks
        .select(*RAW_COLUMNS, "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table_paths(target)[RAW_TABLE])
    )


def full_refresh(spark: SparkSession, csv_path: str, target: str, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Load the CSV into the raw table, then run the gated build on it.

    A missing or unreadable file raises before anything is built.
    """
    load_raw_table(spark, csv_path, target)
    raw = spark.read.parquet(table_paths(target)[RAW_TABLE])
    return gated_build(raw, target, settings)


def append_feed_and_refresh(
    spark: SparkSession, feed: DataFrame, target: str, settings: RiskSettings = DEFAULT_SETTINGS
) -> Layers:
    """Append valid feed records to the raw table under ``target`` and rebuild every layer from it."""
    append_feed(feed, target)
    return build_layers(spark.read.parquet(table_paths(target)[RAW_TABLE]), target, settings)


def data_tests(raw: DataFrame, fact: DataFrame, daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """All 24 data tests over stored tables, none gating another."""
    return raw_and_staging_quality(conform_raw(raw)).unionByName(fact_and_summary_tests(fact, daily, hourly))


def fact_and_summary_tests(fact: DataFrame, daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """The 14 tests on a stored fact and the reconciliation of both summaries with it."""
    report = fact_quality(fact)
    for relation, differing in [("daily", reconcile_daily(fact, daily)), ("hourly", reconcile_hourly(fact, hourly))]:
        found = differing.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(relation).alias("relation"),
            F.lit("reconcile").alias("check"),
            F.lit("priority_review_transactions_count").alias("column_name"),
            "failures",
            (F.col("failures") == 0).alias("passed"),
        )
        report = report.unionByName(found)
    return report


def load_append_and_test(spark: SparkSession, csv_path: str, feed: DataFrame, target: str) -> DataFrame:
    """Land, check and load a file, append the feed, rebuild, and test what is stored.

    The report of the file's checks is stored as ``file_checks`` and stops
    nothing.  Returns one row per data test, with the rows of its relation.
    """
    landing = f"{target.rstrip('/')}/landing"
    land_files(spark, csv_path, landing)
    table_sink(raw_file_checks(spark, landing), f"{target.rstrip('/')}/file_checks")
    load_raw_table(spark, landing, target)
    append_feed_and_refresh(spark, feed, target)
    raw, fact, daily, hourly = (spark.read.parquet(path) for path in table_paths(target).values())
    relations = {"raw": raw, "staged": raw, "fact": fact, "daily": daily, "hourly": hourly}
    sizes = spark.createDataFrame([(name, t.count()) for name, t in relations.items()], "relation string, row_count long")
    return data_tests(raw, fact, daily, hourly).join(F.broadcast(sizes), "relation").select(
        "relation", "check", "column_name", "row_count", "failures", "passed"
    )


def repair_fact(fact: DataFrame, target: str, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rebuild a damaged fact and both summaries from its own rows; return the repaired fact.

    Rows of one transaction_id merge into one and are scored afresh.  Ids that
    can't be saved go to the ``quarantine`` table with each reason, and the
    data tests on the new tables to ``repair_tests``.
    """
    root, paths = target.rstrip("/"), table_paths(target)
    with temporary_tables():
        merged = materialize(merged_rows(fact), "merged_rows")
        table_sink(merged.select("transaction_id", F.explode("reasons").alias("reason")), f"{root}/quarantine")
        features, bounds = feature_rows(merged.where(F.size("reasons") == 0).drop("reasons"), settings)
        repaired = partitioned_sink(score_transactions(features, settings, bounds.days()), paths[FACT_TABLE])
    daily = table_sink(daily_summary(repaired, settings), paths[DAILY_TABLE])
    hourly = table_sink(hourly_summary(repaired, settings), paths[HOURLY_TABLE])
    table_sink(fact_and_summary_tests(repaired, daily, hourly), f"{root}/repair_tests")
    return repaired


def score_last_days(fact: DataFrame, model: str, holdout_days: int = 4) -> DataFrame:
    """Train the fraud classifier on earlier days, store it at ``model`` and score the last days with it.

    Rows without a date are left out.
    """
    first = first_held_out_date(fact, holdout_days)
    train_fraud_model(fact.where(F.col("transaction_date") < F.lit(first).cast("date")), model)
    return fraud_probability(fact.where(F.col("transaction_date") >= F.lit(first).cast("date")), model)


def dataset_profile(rows: DataFrame, column_count: int, size_bytes: int, label: str = "Class") -> DataFrame:
    """One row: data rows, columns, size in MiB and the label percentage over non-NULL labels.

    The percentage is NULL, with a warning, when there is no label column.
    """
    if label in rows.columns:
        pct = F.avg(F.col(label).cast("double")) * 100.0
    else:
        warnings.warn(f"no {label} column; fraud percentage is NULL", stacklevel=2)
        pct = F.lit(None).cast("double")
    return rows.agg(F.count(F.lit(1)).alias("row_count"), pct.alias("fraud_pct")).select(
        F.col("row_count").cast("long"),
        F.lit(column_count).cast("long").alias("column_count"),
        (F.lit(float(size_bytes)) / 1048576.0).alias("size_mib"),
        "fraud_pct",
    )


def land_and_profile(spark: SparkSession, source: str, landing: str, label: str = "Class") -> DataFrame:
    """Copy the source file(s) into ``landing``, read the copy back by header and profile it."""
    landed = land_files(spark, source, landing)
    size = landed.agg(F.sum("size_bytes")).collect()[0][0] or 0
    columns = header_columns(spark, landing)
    if all(c in columns for c in RAW_COLUMNS):
        rows = csv_scan(spark, landing)
    else:
        text = read_headed_csv(spark, landing)
        rows = text.select(typed_field(F.col(label), "long").alias(label)) if label in columns else text
    return dataset_profile(rows, len(columns), size, label)


def raw_file_checks(spark: SparkSession, path: str, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The four raw-file checks: exists, required columns, label rate, no missing values.

    One row per check with the observed value and whether it passed; these
    checks gate nothing.
    """
    ddl = "check string, observed double, passed boolean"
    if not fs.exists(spark, path) or not fs.list_data_files(spark, path):
        rows = [("file_exists", 0.0, False)] + [
            (c, None, False) for c in ["required_columns", "label_rate", "no_missing_values"]
        ]
        return spark.createDataFrame(rows, ddl)
    columns = header_columns(spark, path)
    lacking = [c for c in ["Time", "Amount", "Class"] if c not in columns]
    text = read_headed_csv(spark, path)
    aggs = []
    if "Class" in columns:
        cls = typed_field(F.col("Class"), "long")
        aggs.append(F.avg(cls.cast("double")).alias("rate"))
    else:
        aggs.append(F.lit(None).cast("double").alias("rate"))
    missing = F.lit(False)
    if "Amount" in columns:
        missing = missing | typed_field(F.col("Amount"), "double").isNull()
    if "Class" in columns:
        missing = missing | typed_field(F.col("Class"), "long").isNull()
    aggs.append(F.count_if(missing).alias("missing"))
    row = text.agg(*aggs).collect()[0]
    rate = row["rate"]
    rate_ok = rate is not None and settings.label_rate_low < rate < settings.label_rate_high
    rows = [
        ("file_exists", 1.0, True),
        ("required_columns", float(len(lacking)), not lacking),
        ("label_rate", rate, bool(rate_ok)),
        ("no_missing_values", float(row["missing"]), row["missing"] == 0),
    ]
    return spark.createDataFrame(rows, ddl)
