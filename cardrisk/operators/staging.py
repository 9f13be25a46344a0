"""Staging: typed raw rows to keyed, time-stamped transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import anchor_timestamp, clean_double, clean_double_sql, record_key_sql
from cardrisk.schema import KEY_FIELDS, RAW_COLUMNS, V_COLUMNS
from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings


def conform_raw(df: DataFrame) -> DataFrame:
    """The 31 raw columns by name, in header order, with the raw types.

    Extra columns are dropped; a missing one is an error raised by Spark.
    """
    cols = [F.col(c).cast("double").alias(c) for c in RAW_COLUMNS[:-1]]
    cols.append(F.col("Class").cast("long").alias("Class"))
    return df.select(*cols)


def transaction_key(prefix: str = "") -> F.Column:
    """The transaction key over the 31 raw fields (optionally prefixed names).

    NaN counts as NULL and -0.0 as 0.0, so equal transactions share a key.
    """
    fields = {
        name: f"`{prefix}{name}`" if name == "Class" else clean_double_sql(prefix + name) for name in KEY_FIELDS
    }
    return F.expr(record_key_sql(fields))


def stage_transactions(raw: DataFrame, settings: RiskSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One staged row per raw row: key, event timestamp, renamed amount and label.

    Nothing is dropped: repeated raw rows stay repeated and share a key.
    """
    return raw.select(
        transaction_key().alias("transaction_id"),
        anchor_timestamp(clean_double("Time"), settings.anchor).alias("transaction_timestamp"),
        F.col("Time").alias("time_seconds"),
        *[F.col(v) for v in V_COLUMNS],
        clean_double("Amount").alias("amount"),
        F.col("Class").cast("long").alias("is_fraud"),
    )
