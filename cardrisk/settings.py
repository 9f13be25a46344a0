"""Thresholds and constants of the scoring rules, in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RiskSettings:
    """Parameters of staging, features, scoring and summaries.

    The defaults are the rules of the published pipeline: the event clock
    starts at 2013-09-01 00:00:00, a gap of at most one second is a velocity
    burst, |z| of 1, 2 and 3 open the Medium, High and Critical tiers, the
    top 1% of a day's amounts (by percent rank) counts as high value, and the
    evening and late-night bands are 18-23 and 0-5 (inclusive).
    """

    anchor: str = "2013-09-01 00:00:00"
    velocity_max_seconds: int = 1
    outlier_sigma: float = 3.0
    tier_medium: float = 1.0
    tier_high: float = 2.0
    tier_critical: float = 3.0
    high_value_min_rank: float = 0.99
    evening_hours: tuple[int, int] = (18, 23)
    late_night_hours: tuple[int, int] = (0, 5)
    label_rate_low: float = 0.0
    label_rate_high: float = 0.01
    money_scale: int = 2
    rate_scale: int = 4
    # Feed records whose arrival is more than this many seconds after the
    # event time count as late.
    late_after_seconds: int = 3600
    # Small lookup tables (one row per day, per second, ...) are broadcast only
    # when their row count is at most this, about 20 MB; otherwise adaptive
    # execution chooses the join by the table's size in bytes.
    broadcast_max_rows: int = 200_000


DEFAULT_SETTINGS = RiskSettings()
