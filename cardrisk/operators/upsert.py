"""Upsert new transactions into a stored, date-partitioned scored fact.

New rows are scored against frozen amount statistics (the z-score of stored
rows is not recomputed; an exact rescoring is a full refresh).  Day ranks,
high-value flags and gaps depend on neighbours, so every date that receives a
new row is rescored in full, together with the next stored date (whose first
gap may now start from a new row).  Only those date partitions are rewritten.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import amount_log, clean_double_sql, record_key_sql, z_score
from cardrisk.operators.features import busy_seconds, deduplicate, second_gaps, with_calendar, with_gap
from cardrisk.operators.scoring import score_transactions
from cardrisk.schema import STAGED_COLUMNS, V_COLUMNS
from cardrisk.session import bounded_lookup, materialize, temporary_tables
from cardrisk.sources import fs
from cardrisk.sources.tables import FACT_CLUSTER, finish_replacements, in_dates, replace_dates
from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings

PARTITION = "transaction_date"


def record_key(*labels: str) -> F.Column:
    """Key over the fields that a stored fact keeps of a transaction, however its ids were made.

    ``labels`` names the label column if the label is part of the transaction.
    """
    numbers = {c: clean_double_sql(c) for c in ["amount", *V_COLUMNS]}
    others = {c: f"`{c}`" for c in ["transaction_timestamp", *labels]}
    return F.expr(record_key_sql(others | numbers))


def score_new_rows(staged: DataFrame, mean: float | None, stddev: float | None) -> DataFrame:
    """Feature rows of new staged transactions, z against frozen statistics."""
    rows = with_calendar(staged)
    return rows.withColumns(
        {
            "amount_log": amount_log("amount"),
            "amount_z_score": z_score("amount", F.lit(mean).cast("double"), F.lit(stddev).cast("double")),
        }
    )


def upsert_scored(
    fact_path: str,
    arrivals: DataFrame,
    mean: float | None,
    stddev: float | None,
    settings: RiskSettings = DEFAULT_SETTINGS,
) -> int:
    """Add the arrivals that are not stored yet; rescore the affected dates.

    A transaction is stored already if a row equals it in event second, amount,
    V1 to V28 and label.  Returns the number of new transactions.
    """
    spark = arrivals.sparkSession
    finish_replacements(spark, fact_path, FACT_CLUSTER)
    with temporary_tables():
        return _upsert(fact_path, arrivals, mean, stddev, settings)


def _upsert(
    fact_path: str, arrivals: DataFrame, mean: float | None, stddev: float | None, settings: RiskSettings
) -> int:
    spark = arrivals.sparkSession
    arr = deduplicate(arrivals.select(*STAGED_COLUMNS)).withColumn(PARTITION, F.to_date("transaction_timestamp"))
    arr = materialize(arr.withColumn("record", record_key("is_fraud")), "upsert_arrivals")
    stored = spark.read.parquet(fact_path).withColumnRenamed("transaction_amount", "amount")
    # Touched days: a short list, bounded by the calendar.  Damaged rows may lack their date.
    touched = [r[0] for r in arr.select(PARTITION).distinct().collect()]
    known = stored.where(in_dates([*touched, None])).select(record_key("is_fraud").alias("record"))
    new = materialize(arr.join(known, "record", "left_anti").drop("record"), "upsert_new")
    new_dates = {r[0]: r[1] for r in new.groupBy(PARTITION).count().collect()}
    if not new_dates:
        return 0
    # The table's dates are its folders' names.
    names = [name.partition("=")[2] for name in fs.folder_names(spark, fact_path) if name.startswith(PARTITION)]
    days = {datetime.date.fromisoformat(n) for n in names if n[:1].isdigit()} | {d for d in new_dates if d is not None}
    affected = set(new_dates)
    for day in new_dates.keys() - {None}:
        affected |= {min((d for d in days if d > day), default=day)}
    # Each affected date continues from the last second of the date before it.
    before = {max((d for d in days if d < day), default=None) for day in affected - {None}} - affected - {None}

    old_rows = with_calendar(
        stored.where(in_dates(list(affected))).select(
            "transaction_id",
            "transaction_timestamp",
            "amount",
            "amount_log",
            "amount_z_score",
            *V_COLUMNS,
            "is_fraud",
            F.col(PARTITION).alias("_stored_under"),
        )
    ).withColumn(PARTITION, F.col("_stored_under")).drop("_stored_under")
    fresh = score_new_rows(new.drop(PARTITION), mean, stddev).select(*old_rows.columns)
    rows = old_rows.unionByName(fresh)

    no_id = F.lit(None).cast("string").alias("transaction_id")
    neighbours = stored.where(in_dates([None])).select("transaction_timestamp", no_id)
    if before:
        last = stored.where(in_dates(list(before))).groupBy(PARTITION).agg(F.max("transaction_timestamp").alias("last"))
        neighbours = neighbours.unionByName(last.select(F.col("last").alias("transaction_timestamp"), no_id))
    spine = rows.select("transaction_timestamp", "transaction_id").unionByName(neighbours)
    gaps, _ = bounded_lookup(
        second_gaps(busy_seconds(spine)).select("transaction_timestamp", "first_id", "gap_seconds"),
        "upsert_gaps",
        settings.broadcast_max_rows,
    )
    scored = score_transactions(with_gap(rows, gaps), settings, max_days=len(affected) + 1)
    replace_dates(scored, fact_path, FACT_CLUSTER)
    return sum(new_dates.values())
