"""Scalar column expressions: key, event time, calendar, amount features, flags.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings

# Microseconds in 64 bits, Spark's timestamps, reach this many seconds (about 290,000 years).
_MAX_ABS_SECONDS = 9.2e12


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double_sql(name: str) -> str:
    """SQL text of :func:`clean_double` over a column name."""
    return f"(nanvl(`{name}`, CAST(NULL AS DOUBLE)) + 0.0D)"


def clean_double(c: Column | str) -> Column:
    """NaN becomes NULL and -0.0 becomes 0.0; other values are unchanged."""
    if isinstance(c, str):
        return F.expr(clean_double_sql(c))
    return F.nanvl(c, F.lit(None).cast("double")) + F.lit(0.0)


def flag(predicate: Column) -> Column:
    """A flag that is never NULL: an unknown predicate counts as false."""
    return F.coalesce(predicate, F.lit(False))


def record_key_sql(fields: dict[str, str]) -> str:
    """Hex MD5 of a JSON record of named fields (name -> SQL expression).

    A NULL field is left out of the record, so the record names which
    fields are NULL: equal values give equal keys, and rows that differ in a
    value or only in which field is NULL give different keys.  One JSON
    writer formats all fields, which is cheaper than one text cast per field.
    """
    members = ", ".join(f"{expr} AS `{name}`" for name, expr in fields.items())
    return f"md5(to_json(struct({members})))"


def anchor_timestamp(seconds: Column | str, anchor: str = DEFAULT_SETTINGS.anchor) -> Column:
    """Zone-less timestamp of ``anchor`` plus the seconds rounded half away from zero.

    NULL when the seconds are NULL, NaN or beyond what a timestamp can hold.
    """
    s = _col(seconds)
    whole = F.round(s).try_cast("long")
    anchored = F.timestamp_add("SECOND", whole, F.lit(anchor).cast("timestamp_ntz"))
    return F.when(F.abs(s) <= F.lit(_MAX_ABS_SECONDS), anchored)


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Date, hour (0-23) and weekday (1 Sunday ... 7 Saturday), no zone shift."""
    ts = _col(ts)
    return {
        "transaction_date": F.to_date(ts),
        "hour_of_day": F.hour(ts).cast("long"),
        "day_of_week": F.dayofweek(ts).cast("long"),
    }


def cyclical_hour(hour: Column | str, period: int = 24) -> dict[str, Column]:
    """Sine and cosine of 2 * pi * hour / period, on the whole hour."""
    angle = F.lit(2.0) * F.acos(F.lit(-1.0)) * _col(hour) / F.lit(period)
    return {"hour_sin": F.sin(angle), "hour_cos": F.cos(angle)}


def amount_log(amount: Column | str) -> Column:
    """ln(amount + 1); NULL when the amount is NULL or at most -1."""
    a = _col(amount)
    return F.when(a > F.lit(-1.0), F.ln(a + F.lit(1.0)))


def z_score(amount: Column | str, mean: Column | str, stddev: Column | str) -> Column:
    """(amount - mean) / stddev; NULL when the deviation is 0 or NULL."""
    return F.try_divide(_col(amount) - _col(mean), F.nullif(_col(stddev), F.lit(0.0)))


def risk_category(z: Column | str, settings: RiskSettings = DEFAULT_SETTINGS) -> Column:
    """Critical, High, Medium by |z| thresholds (inclusive); Normal otherwise or for NULL."""
    a = F.abs(_col(z))
    return (
        F.when(a >= settings.tier_critical, F.lit("Critical"))
        .when(a >= settings.tier_high, F.lit("High"))
        .when(a >= settings.tier_medium, F.lit("Medium"))
        .otherwise(F.lit("Normal"))
    )


def velocity_flag(gap: Column | str, max_seconds: int = DEFAULT_SETTINGS.velocity_max_seconds) -> Column:
    """True when the gap since the previous transaction is at most ``max_seconds``."""
    return flag(_col(gap) <= max_seconds)


def amount_outlier(z: Column | str, sigma: float = DEFAULT_SETTINGS.outlier_sigma) -> Column:
    """True when |z| is at least ``sigma``; false for a NULL z."""
    return flag(F.abs(_col(z)) >= sigma)


def priority_high_value(outlier: Column, amount: Column | str, day_cutoff: Column | str) -> Column:
    """An outlier whose amount reaches its day's top-1% cut-off (the least amount ranked that high)."""
    return outlier & flag(_col(amount) >= _col(day_cutoff))


def priority_off_peak(outlier: Column, off_peak: Column) -> Column:
    """An outlier in an off-peak hour."""
    return outlier & off_peak


def priority_review(high_value: Column, off_peak_priority: Column) -> Column:
    """Either priority reason: a union, so a row with both counts once."""
    return high_value | off_peak_priority


def between_flag(c: Column | str, bounds: tuple[int, int]) -> Column:
    """True when the value lies within the inclusive bounds; false for NULL."""
    return flag(_col(c).between(bounds[0], bounds[1]))


def off_peak_flags(hour: Column | str, settings: RiskSettings = DEFAULT_SETTINGS) -> dict[str, Column]:
    """Evening, late-night and off-peak (either) flags of an hour of day."""
    evening = between_flag(hour, settings.evening_hours)
    late = between_flag(hour, settings.late_night_hours)
    return {"is_evening_tx": evening, "is_late_night_tx": late, "is_off_peak_tx": evening | late}
