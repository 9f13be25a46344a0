"""Parquet tables: replace safely, publish, and write the date-partitioned fact."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardrisk.sources import fs
from cardrisk.session import materialize, temporary_tables

FACT_PARTITION = "transaction_date"
FACT_CLUSTER = ["is_fraud", "amount_risk_category"]
# Replacements under way; Spark's readers skip folders with a leading underscore.
PENDING = "_replacements"


def table_sink(df: DataFrame, path: str) -> DataFrame:
    """Rebuild a table in full at ``path`` and return the stored copy."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_overwrite(
    df: DataFrame, path: str, table_name: str = "raw_transactions", partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Replace the table at ``path`` with the rows of ``df``; report name, rows and bytes.

    The input is first read in full into a staging copy under the checkpoint
    folder, so a missing or malformed input fails before the old table is
    touched.  The row count is observed during that same read.
    """
    spark = df.sparkSession
    observation = Observation("load")
    with temporary_tables():
        staged = materialize(df.observe(observation, F.count(F.lit(1)).alias("rows")), "load")
        rows = int(observation.get["rows"])
        writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(path)
    size = fs.size_bytes(spark, path)
    return spark.createDataFrame(
        [(table_name, rows, size)], "table_name string, row_count bigint, size_bytes bigint"
    )


def partitioned_sink(fact: DataFrame, path: str, observation: Observation | None = None, metrics=None) -> DataFrame:
    """Write the fact partitioned by date, rows ordered by label then risk tier within each date.

    Rows are distributed by ranges of date, label, tier and key, so a usual day
    is one or two files, a very large day is split, and the files of a day don't
    overlap in that order.  Every partition is
    replaced, including dates that no longer occur.  ``observation`` and
    ``metrics`` (aggregate columns) are collected during the same write.
    """
    order = [FACT_PARTITION, *FACT_CLUSTER]
    ranged = fact.repartitionByRange(*order, "transaction_id")
    out = ranged.observe(observation, *metrics) if observation is not None else ranged
    (
        out.sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(FACT_PARTITION)
        .parquet(path)
    )
    return fact.sparkSession.read.parquet(path).select(*fact.columns)


def in_dates(dates: list) -> Column:
    """True for rows stored under one of the dates; None stands for the NULL date."""
    found = F.col(FACT_PARTITION).isin([d for d in dates if d is not None])
    return F.coalesce(found, F.lit(None in dates))


def replace_dates(rows: DataFrame, path: str, order: list[str]) -> None:
    """Replace the dates that ``rows`` holds in the date-partitioned table at ``path``.

    The rows are first stored beside the table's dates.  Replacing them is not
    atomic, so :func:`finish_replacements` can complete it after a stop.
    """
    pending = f"{path.rstrip('/')}/{PENDING}/{uuid.uuid4().hex}"
    rows.write.parquet(f"{pending}/rows")
    _put_dates(rows.sparkSession, pending, path, order)
    fs.delete_folder(rows.sparkSession, pending)


def finish_replacements(spark: SparkSession, path: str, order: list[str]) -> None:
    """Complete replacements of dates that were stopped after their rows were stored."""
    root = f"{path.rstrip('/')}/{PENDING}"
    for name in fs.folder_names(spark, root):
        pending = f"{root}/{name}"
        if fs.exists(spark, f"{pending}/rows/_SUCCESS") and not fs.exists(spark, f"{pending}/done"):
            _put_dates(spark, pending, path, order)
            fs.mark(spark, f"{pending}/done")


def _put_dates(spark: SparkSession, pending: str, path: str, order: list[str]) -> None:
    (
        spark.read.parquet(f"{pending}/rows")
        .repartitionByRange(FACT_PARTITION, *order, "transaction_id")
        .sortWithinPartitions(FACT_PARTITION, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(FACT_PARTITION)
        .parquet(path)
    )


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (ascending, NULLs first): a distributed top-n."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
