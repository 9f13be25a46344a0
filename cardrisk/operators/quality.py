"""Data tests: not-null, accepted-values and unique checks, and the reports built from them.

A check returns the offending rows (empty means pass), as a data test does.
A report runs many checks in one scan: every not-null and accepted-values
check is a ``count_if`` inside a single aggregation, so a relation is read
once however many checks it has; uniqueness adds one grouped aggregation.
Reports have one row per check: relation, check, column_name, failures,
passed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardrisk.functions.columns import clean_double
from cardrisk.operators.staging import transaction_key
from cardrisk.schema import FRAUD_LABELS, RISK_TIERS


@dataclass(frozen=True)
class Check:
    """One declared data test on one column."""

    relation: str
    check: str  # not_null, accepted_values or unique
    column: str
    values: tuple = ()
    # The column of the checked frame holding the values, when it is not
    # ``column`` itself (the reported name).
    source: str | None = None

    @property
    def reads(self) -> str:
        return self.source or self.column


def is_missing(df: DataFrame, column: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def not_accepted(column: str, values: tuple) -> Column:
    """A non-NULL value outside the accepted list, compared exactly."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(list(values))


def check_accepted_values(df: DataFrame, column: str, values: tuple) -> DataFrame:
    """Per non-NULL value outside the list: the value and its row count."""
    return df.where(not_accepted(column, values)).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Per non-NULL value that occurs more than once: the value and its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a SQL predicate is false; NULL is not a violation.

    ``NOT predicate`` is NULL where the predicate is, and a filter drops NULL,
    so the plain negation has exactly that meaning and still lets Catalyst
    push the filter into the scan.
    """
    return df.where(~F.expr(predicate))


RAW_CHECKS = [
    Check("raw", "not_null", "Time"),
    Check("raw", "not_null", "Amount"),
    Check("raw", "not_null", "Class"),
    Check("raw", "accepted_values", "Class", tuple(FRAUD_LABELS)),
]

STAGED_CHECKS = [
    Check("staged", "not_null", "transaction_id"),
    Check("staged", "not_null", "amount"),
    Check("staged", "not_null", "is_fraud"),
    Check("staged", "accepted_values", "is_fraud", tuple(FRAUD_LABELS)),
]

FACT_CHECKS = [
    Check("fact", "not_null", c)
    for c in [
        "transaction_id",
        "transaction_timestamp",
        "transaction_date",
        "hour_of_day",
        "transaction_amount",
        "is_amount_outlier_3sigma",
        "amount_risk_category",
        "is_priority_high_value",
        "is_priority_off_peak",
        "is_priority_review",
        "is_fraud",
    ]
] + [
    Check("fact", "accepted_values", "amount_risk_category", tuple(RISK_TIERS)),
    Check("fact", "accepted_values", "is_fraud", tuple(FRAUD_LABELS)),
    Check("fact", "unique", "transaction_id"),
]


def failure_counts(df: DataFrame, checks: list[Check]) -> dict[str, Column]:
    """Aggregate expressions counting the failing rows of each row-level check."""
    exprs = {}
    for i, ck in enumerate(checks):
        if ck.check == "not_null":
            exprs[f"c{i}"] = F.count_if(is_missing(df, ck.reads))
        elif ck.check == "accepted_values":
            exprs[f"c{i}"] = F.count_if(not_accepted(ck.reads, ck.values))
    return exprs


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One row: rows whose non-NULL value occurs more than once."""
    dup = check_unique(df, column)
    return dup.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("failures"))


def quality_report(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Run the checks on ``df`` and return one report row per check, in order."""
    spark = df.sparkSession
    exprs = failure_counts(df, checks)
    parts = []
    if exprs:
        counts = df.agg(*[e.alias(k) for k, e in exprs.items()])
        stack = ", ".join(f"{i}, `c{i}`" for i in range(len(checks)) if f"c{i}" in exprs)
        parts.append(counts.selectExpr(f"stack({len(exprs)}, {stack}) AS (idx, failures)"))
    for i, ck in enumerate(checks):
        if ck.check == "unique":
            parts.append(unique_failures(df, ck.reads).select(F.lit(i).alias("idx"), "failures"))
    meta = spark.createDataFrame(
        [(i, ck.relation, ck.check, ck.column) for i, ck in enumerate(checks)],
        "idx int, relation string, check string, column_name string",
    )
    failures = parts[0]
    for p in parts[1:]:
        failures = failures.unionByName(p)
    return (
        meta.join(failures, "idx")
        .orderBy("idx")
        .select(
            "relation",
            "check",
            "column_name",
            F.col("failures").cast("long").alias("failures"),
            (F.col("failures") == 0).alias("passed"),
        )
    )


def source_quality(raw: DataFrame) -> DataFrame:
    """The four declared tests on the raw transactions."""
    return quality_report(raw, RAW_CHECKS)


def with_staged_columns(raw: DataFrame) -> tuple[DataFrame, list[Check]]:
    """The raw rows with their staged key, amount and label added, and the staged tests reading those."""
    staged = {
        "transaction_id": transaction_key(),
        "amount": clean_double("Amount"),
        "is_fraud": F.col("Class"),
    }
    frame = raw.select("*", *[e.alias(f"_staged_{name}") for name, e in staged.items()])
    return frame, [Check(c.relation, c.check, c.column, c.values, f"_staged_{c.column}") for c in STAGED_CHECKS]


def raw_and_staging_quality(raw: DataFrame) -> DataFrame:
    """The raw and the staged tests in one scan of the raw rows."""
    frame, staged = with_staged_columns(raw)
    return quality_report(frame, RAW_CHECKS + staged)


def staging_quality(staged: DataFrame) -> DataFrame:
    """The four declared tests on staged transactions (keys may repeat here)."""
    return quality_report(staged, STAGED_CHECKS)


def fact_quality(fact: DataFrame) -> DataFrame:
    """The fourteen declared tests on the fact."""
    return quality_report(fact, FACT_CHECKS)


def unaccepted_values(fact: DataFrame) -> DataFrame:
    """Values outside the accepted tier and label sets, as text, with row counts."""
    tiers = check_accepted_values(fact, "amount_risk_category", tuple(RISK_TIERS)).select(
        F.lit("amount_risk_category").alias("column_name"),
        F.col("amount_risk_category").cast("string").alias("value"),
        "n",
    )
    labels = check_accepted_values(fact, "is_fraud", tuple(FRAUD_LABELS)).select(
        F.lit("is_fraud").alias("column_name"), F.col("is_fraud").cast("string").alias("value"), "n"
    )
    return tiers.unionByName(labels)


def required_columns(df: DataFrame, required: tuple[str, ...] = ("Time", "Amount", "Class")) -> DataFrame:
    """Whether each required column exists (exact, case-sensitive name); reads no rows."""
    present = set(df.columns)
    return df.sparkSession.createDataFrame(
        [(c, c in present) for c in required], "column_name string, present boolean"
    )


def label_rate(df: DataFrame, label: str = "Class", low: float = 0.0, high: float = 0.01) -> DataFrame:
    """Mean label over non-NULL labels, and whether it lies strictly between the bounds."""
    rate = F.avg(F.col(label).cast("double"))
    return df.agg(rate.alias("label_rate")).select(
        "label_rate",
        F.coalesce((F.col("label_rate") > low) & (F.col("label_rate") < high), F.lit(False)).alias("passed"),
    )
