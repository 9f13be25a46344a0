"""Statistical profile of numeric columns with exact distinct counts and quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.columns import clean_double
from cardrisk.session import materialize

QUARTILES = {"p25": 1, "median": 2, "p75": 3}


def column_profile(rows: DataFrame) -> DataFrame:
    """One row per column: missing and distinct values, mean, deviation, extremes and quartiles.

    NaN counts as NULL.  A quartile is the smallest value such that at least 25,
    50 or 75% of the non-NULL values are no greater.  A column without values
    has distinct_count 0 and NULL statistics, also in a table without rows.

    Values are counted per column, then sorted by ranges over all tasks and
    stored, so that a range keeps its rows; a small table of the rows in earlier
    ranges turns the running count within each range into one over the column.
    """
    long = rows.select(*[clean_double(F.col(c).cast("double")).alias(c) for c in rows.columns]).unpivot(
        [], rows.columns, "column_name", "value"
    )
    totals = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranges = materialize(
        counts.repartitionByRange("column_name", "value").withColumn("range", F.spark_partition_id()), "value_ranges"
    )
    column = Window.partitionBy("column_name")
    earlier = column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("column_name", "range").agg(F.sum("n").alias("_n")).select(
        "column_name",
        "range",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(column).alias("_values"),
    )
    within = Window.partitionBy("column_name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = ranges.withColumn("_within", F.sum("n").over(within)).join(offsets, ["column_name", "range"])
    no_greater = F.col("_before") + F.col("_within")
    values = reached.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_count"),
        F.min("value").alias("min_value"),
        *[F.min(F.when(no_greater * 4 >= F.col("_values") * k, F.col("value"))).alias(q) for q, k in QUARTILES.items()],
        F.max("value").alias("max_value"),
    )
    names = rows.sparkSession.createDataFrame([(c,) for c in rows.columns], "column_name string")
    return names.join(totals, "column_name", "left").join(values, "column_name", "left").select(
        "column_name",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        F.coalesce("null_count", F.lit(0)).alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "mean",
        "stddev",
        "min_value",
        *QUARTILES,
        "max_value",
    )
