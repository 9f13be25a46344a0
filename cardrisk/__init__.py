"""Card-transaction risk analytics on Spark.

Raw card transactions are staged (stable key, event timestamp), enriched with
calendar, gap, log and global z-score features, deduplicated, scored with
velocity, outlier, risk-tier, time-of-day and priority-review flags, and
summarised per day and per hour.  Data tests and reconciliations guard every
layer; feed, streaming and upsert jobs keep the tables current.

Every step is a DataFrame -> DataFrame (or Column -> Column) function, so the
same code runs on a laptop and on a cluster.
"""

from cardrisk.settings import DEFAULT_SETTINGS, RiskSettings

__all__ = ["DEFAULT_SETTINGS", "RiskSettings"]
