"""Column lists and schemas of every layer, in published column order."""

from __future__ import annotations

from pyspark.sql import types as T

V_COLUMNS = [f"V{i}" for i in range(1, 29)]

# The 31 fields of a raw transaction record, in source-file header order.
RAW_COLUMNS = ["Time", *V_COLUMNS, "Amount", "Class"]

# The order in which the fields enter the transaction key.
KEY_FIELDS = ["Time", "Amount", *V_COLUMNS, "Class"]

RAW_SCHEMA = T.StructType(
    [T.StructField("Time", T.DoubleType())]
    + [T.StructField(v, T.DoubleType()) for v in V_COLUMNS]
    + [T.StructField("Amount", T.DoubleType()), T.StructField("Class", T.LongType())]
)

FEED_META_COLUMNS = ["feed_seq", "batch_id", "arrived_at"]
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        *RAW_SCHEMA.fields,
    ]
)

STAGED_COLUMNS = [
    "transaction_id",
    "transaction_timestamp",
    "time_seconds",
    *V_COLUMNS,
    "amount",
    "is_fraud",
]

FEATURE_COLUMNS = [
    "transaction_id",
    "transaction_timestamp",
    "time_seconds",
    "transaction_date",
    "time_since_prev_tx",
    "hour_of_day",
    "day_of_week",
    "hour_sin",
    "hour_cos",
    "amount",
    "amount_log",
    "amount_z_score",
    *V_COLUMNS,
    "is_fraud",
]

FACT_COLUMNS = [
    "transaction_id",
    "transaction_timestamp",
    "transaction_date",
    "hour_of_day",
    "day_of_week",
    "hour_sin",
    "hour_cos",
    "time_since_prev_tx",
    "velocity_flag",
    "transaction_amount",
    "amount_log",
    "amount_z_score",
    "is_amount_outlier_3sigma",
    "amount_risk_category",
    "is_priority_high_value",
    "is_priority_off_peak",
    "is_priority_review",
    "is_evening_tx",
    "is_late_night_tx",
    "is_off_peak_tx",
    "is_fraud",
    *V_COLUMNS,
]

# The eight count metrics shared by the daily and hourly summaries.
COUNT_METRICS = [
    "transactions_count",
    "fraud_transactions_count",
    "outlier_transactions_count",
    "critical_amount_transactions_count",
    "priority_high_value_transactions_count",
    "priority_off_peak_transactions_count",
    "priority_review_transactions_count",
    "off_peak_transactions_count",
]

SUMMARY_COLUMNS = [
    "transactions_count",
    "total_amount",
    "avg_transaction_amount",
    "fraud_transactions_count",
    "fraud_amount",
    "fraud_rate",
    "outlier_transactions_count",
    "critical_amount_transactions_count",
    "priority_high_value_transactions_count",
    "priority_off_peak_transactions_count",
    "priority_review_transactions_count",
    "priority_review_rate",
    "off_peak_transactions_count",
]

DAILY_KEYS = ["transaction_date"]
HOURLY_KEYS = ["transaction_date", "hour_of_day"]

# Accepted values of the categorical fact columns.
RISK_TIERS = ["Normal", "Medium", "High", "Critical"]
FRAUD_LABELS = [0, 1]
