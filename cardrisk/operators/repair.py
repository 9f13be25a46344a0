"""Repair of a damaged fact table from its own rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.columns import clean_double
from cardrisk.schema import FRAUD_LABELS, STAGED_COLUMNS, V_COLUMNS


def merged_rows(fact: DataFrame) -> DataFrame:
    """One staged row per transaction_id, and the ``reasons`` why it can't be kept (empty: none).

    Each source column takes its non-NULL value (NaN counts as NULL).  The
    reasons: ``conflict`` (a column holds two different values), ``null_amount``
    and ``bad_label`` (NULL, or neither 0 nor 1).
    """
    numbers = {"amount": "transaction_amount"} | {c: c for c in V_COLUMNS}
    source = fact.select(
        "transaction_id",
        "transaction_timestamp",
        "is_fraud",
        *[clean_double(stored).alias(name) for name, stored in numbers.items()],
    )
    columns = [c for c in source.columns if c != "transaction_id"]
    merged = source.groupBy("transaction_id").agg(
        *[F.min(c).alias(c) for c in columns], *[F.max(c).alias(f"_{c}") for c in columns]
    )
    conflict = F.lit(False)
    for c in columns:
        conflict = conflict | F.coalesce(F.col(c) != F.col(f"_{c}"), F.lit(False))
    reasons = {
        "conflict": conflict,
        "null_amount": F.col("amount").isNull(),
        "bad_label": ~F.coalesce(F.col("is_fraud").isin(FRAUD_LABELS), F.lit(False)),
    }
    found = F.array_compact(F.array(*[F.when(broken, F.lit(reason)) for reason, broken in reasons.items()]))
    return merged.withColumn("reasons", found).withColumn("time_seconds", F.lit(None).cast("double")).select(
        *STAGED_COLUMNS, "reasons"
    )
