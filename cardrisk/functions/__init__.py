"""Column -> Column building blocks of the scoring rules."""

from cardrisk.functions.columns import (
    amount_log,
    amount_outlier,
    anchor_timestamp,
    between_flag,
    calendar_columns,
    clean_double,
    cyclical_hour,
    flag,
    off_peak_flags,
    priority_high_value,
    priority_off_peak,
    priority_review,
    record_key_sql,
    risk_category,
    velocity_flag,
    z_score,
)
from cardrisk.functions.rounding import exact_decimal, round_money, round_ratio

__all__ = [
    "amount_log",
    "amount_outlier",
    "anchor_timestamp",
    "between_flag",
    "calendar_columns",
    "clean_double",
    "cyclical_hour",
    "exact_decimal",
    "flag",
    "off_peak_flags",
    "priority_high_value",
    "priority_off_peak",
    "priority_review",
    "record_key_sql",
    "risk_category",
    "round_money",
    "round_ratio",
    "velocity_flag",
    "z_score",
]
