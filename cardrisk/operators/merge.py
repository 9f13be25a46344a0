"""Keyed upsert of staged transactions into a date-partitioned table.

The key covers every field, so a key present on both sides carries equal
values and the merge is idempotent: merging a batch again, or its repeated
records, changes nothing.  Only the date partitions the batch touches are
read and rewritten (dynamic partition overwrite); the merged rows of those
dates are staged first, so a table is never read and overwritten by the same
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators.features import deduplicate
from cardrisk.schema import STAGED_COLUMNS
from cardrisk.session import materialize, temporary_tables
from cardrisk.sources import fs
from cardrisk.sources.tables import finish_replacements, in_dates, replace_dates

PARTITION = "transaction_date"


def merge_rows(target: DataFrame, batch: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Target rows whose key is not in the batch, plus the batch (one row per key).

    ``from_batch`` is true for keys that occur in the batch.
    """
    b = deduplicate(batch.select(*STAGED_COLUMNS), key)
    kept = target.select(*STAGED_COLUMNS).join(b.select(key), key, "left_anti")
    return kept.withColumn("from_batch", F.lit(False)).unionByName(b.withColumn("from_batch", F.lit(True)))


def create_table(rows: DataFrame, path: str) -> None:
    """Write staged rows as a new date-partitioned merge table."""
    out = rows.select(*STAGED_COLUMNS)
    (
        out.withColumn(PARTITION, F.to_date("transaction_timestamp"))
        .repartitionByRange(PARTITION, "transaction_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(PARTITION)
        .parquet(path)
    )


def merge_into(path: str, batch: DataFrame) -> DataFrame:
    """Upsert a staged batch into the table at ``path``, rewriting only touched dates.

    Returns the whole merged table; ``from_batch`` is true for ids that occur in this batch.
    """
    spark = batch.sparkSession
    finish_replacements(spark, path, [])
    with temporary_tables():
        b = deduplicate(batch.select(*STAGED_COLUMNS)).withColumn(PARTITION, F.to_date("transaction_timestamp"))
        b = materialize(b, "merge_batch")
        # One value per touched day: a short list, bounded by the calendar.
        dates = [r[0] for r in b.select(PARTITION).distinct().collect()]
        current = spark.read.parquet(path).where(in_dates(dates)) if fs.exists(spark, path) else b.limit(0)
        merged = merge_rows(current, b).drop("from_batch")
        replace_dates(merged.withColumn(PARTITION, F.to_date("transaction_timestamp")), path, [])
    keys = deduplicate(batch.select("transaction_id")).withColumn("from_batch", F.lit(True))
    table = spark.read.parquet(path).select(*STAGED_COLUMNS).join(keys, "transaction_id", "left")
    return table.withColumn("from_batch", F.coalesce("from_batch", F.lit(False)))
