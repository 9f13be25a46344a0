"""Headed transaction CSV files to typed raw rows.

Columns are found by header name, not position, so a file with its columns in
another order gives the same rows.  Every field is read as text and cast by
name; empty fields and the tokens NaN, NA and null become NULL.  A missing
path fails at once; a malformed line fails the read (FAILFAST).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.schema import RAW_COLUMNS

MISSING_TOKENS = ["", "NaN", "NA", "null"]


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns of a headed CSV (file, folder or glob) as text."""
    return (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .csv(path)
    )


def typed_field(c: Column, kind: str) -> Column:
    """A text field as a double (or, for kind 'long', a whole number); missing tokens are NULL.

    Any other text that is not such a number fails the job that reads it.
    """
    text = F.trim(c)
    value = F.when(text.isin(MISSING_TOKENS), F.lit(None)).otherwise(text)
    unreadable = F.raise_error(F.concat(F.lit("not a number in the file: "), text)).cast("double")
    as_double = F.coalesce(value.try_cast("double"), F.when(value.isNotNull(), unreadable))
    as_double = F.nanvl(as_double, F.lit(None).cast("double"))
    if kind == "long":
        whole = F.when(as_double == F.floor(as_double), as_double.try_cast("long"))
        return F.coalesce(whole, F.when(as_double.isNotNull(), unreadable.cast("long")))
    return as_double


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Typed raw rows: Time, V1..V28, Amount as double and Class as bigint, by header name.

    Columns outside the 31 raw fields are dropped.
    """
    text = read_headed_csv(spark, path)
    missing = [c for c in RAW_COLUMNS if c not in text.columns]
    if missing:
        raise ValueError(f"CSV {path} lacks columns: {', '.join(missing)}")
    cols = [typed_field(F.col(c), "double").alias(c) for c in RAW_COLUMNS[:-1]]
    cols.append(typed_field(F.col("Class"), "long").alias("Class"))
    return text.select(*cols)


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names of the CSV header (schema only, no data scan)."""
    return read_headed_csv(spark, path).columns
