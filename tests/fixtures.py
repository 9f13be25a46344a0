"""Small hand-built transaction tables for the unit tests (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.schema import RAW_SCHEMA

# (Time, Amount, Class) of the worked example; V1 is the row number and V2..V28
# are 0.  Row 3 is received twice.
WORKED = [
    (0.0, 10.0, 0),
    (1.0, 10.0, 0),
    (3.0, 10.0, 0),
    (21599.0, 10.0, 0),
    (21600.0, 10.0, 0),
    (43200.0, 10.0, 1),
    (43200.0, 10.0, 0),
    (64799.0, 10.0, 0),
    (64800.0, 170.0, 1),
    (86399.0, 10.0, 0),
    (86400.0, 10.0, 0),
    (1e5, 10.0, 0),
    (129600.0, 10.0, 0),
    (129602.5, 10.0, 0),
    (172799.0, 10.0, 0),
]


def raw_row(time, amount, cls, v1=0.0, vs=None):
    vs = vs if vs is not None else [0.0] * 27
    return (time, v1, *vs, amount, cls)


def worked_raw(spark: SparkSession) -> DataFrame:
    rows = [raw_row(t, a, c, float(i + 1)) for i, (t, a, c) in enumerate(WORKED)]
    rows.append(rows[2])
    return spark.createDataFrame(rows, RAW_SCHEMA)
