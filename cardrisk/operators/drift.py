"""How far the model inputs of each arrival day have moved from the loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.columns import clean_double
from cardrisk.operators.feed import distinct_records
from cardrisk.schema import V_COLUMNS
from cardrisk.session import materialize

INPUTS = ["Amount", *V_COLUMNS]


def _long(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, column_name, value); NaN is NULL."""
    return rows.select(*keys, *[clean_double(c).alias(c) for c in INPUTS]).unpivot(list(keys), INPUTS, "column_name", "value")


def _running(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``upto``, the rows of the same keys with at most this value, and ``total``.

    Values are sorted by ranges over all tasks; a table of one row per range carries the rows of earlier ranges.
    """
    ranges = materialize(counts.repartitionByRange(*keys, "value").withColumn("range", F.spark_partition_id()), "value_ranges")
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy(*keys, "range").agg(F.sum("n").alias("_n")).select(
        *keys, "range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(group).alias("total")
    )
    within = Window.partitionBy(*keys, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    joined = ranges.withColumn("_within", F.sum("n").over(within)).join(offsets, [*keys, "range"])
    return joined.withColumn("upto", F.col("_before") + F.col("_within")).drop("range", "_before", "_within")


def model_input_drift(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Per arrival date and model input: missing values, and the largest distance between the cumulative shares.

    Each feed record counts once, invalid ones too; raw rows count as often as they
    are stored.  The distance is exact: between two values of a day its share stays
    the same, so it is largest at one of them or just before it.  It is NULL if
    either side has no value.
    """
    loaded = _long(raw).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    loaded = materialize(loaded, "loaded_values")
    records = distinct_records(feed).withColumn("arrival_date", F.to_date("arrived_at"))
    keys = ["arrival_date", "column_name"]
    arrived = materialize(_long(records, "arrival_date").groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")), "arrived_values")

    known = F.col("value").isNotNull()
    days = arrived.groupBy(*keys).agg(F.sum("n").alias("records"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("missing"))
    rates = loaded.groupBy("column_name").agg((F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)) / F.sum("n")).alias("reference_missing_rate"))

    # Every value of a day gets its place among the loaded ones, where it may not occur.
    points = loaded.where(known).unionByName(arrived.where(known).select("column_name", "value", F.lit(0).cast("long").alias("n")))
    places = _running(points.groupBy("column_name", "value").agg(F.sum("n").alias("n")), ["column_name"])
    places = places.where(F.col("total") > 0).select("column_name", "value", (F.col("upto") / F.col("total")).alias("share"), ((F.col("upto") - F.col("n")) / F.col("total")).alias("share_below"))
    own = _running(arrived.where(known), keys).join(places, ["column_name", "value"])
    at, below = F.col("upto") / F.col("total"), (F.col("upto") - F.col("n")) / F.col("total")
    apart = F.greatest(F.abs(at - F.col("share")), F.abs(below - F.col("share_below")))
    distances = own.groupBy(*keys).agg(F.max(apart).alias("distance"))
    return days.join(rates, "column_name", "left").join(distances, keys, "left").select(
        *keys, "records", "missing", "reference_missing_rate", "distance"
    )
