"""Bounded samples of labelled rows, and the part of them that models never see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
SHARES = 1 << 30


def held_out(id_column: str) -> Column:
    """True for the fifth of all ids that is kept from training."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % FOLDS == 0, F.lit(True))


def about(rows: DataFrame, number: int, id_column: str) -> DataFrame:
    """About ``number`` of the rows, or all if there are fewer, chosen by the hash of their id."""
    share = min(1.0, number / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_column)), F.lit(SHARES)) < int(share * SHARES))


def about_each(rows: DataFrame, number: int, id_column: str, group_column: str) -> tuple[DataFrame, dict]:
    """About ``number`` rows of every value in a column, or all if it has fewer, and how many rows each value has."""
    counts = {row[0]: row[1] for row in rows.groupBy(group_column).agg(F.count(F.lit(1))).collect()}
    large = [F.lit(x) for value, n in counts.items() if n > number for x in (value, int(number / n * SHARES))]
    if not large:
        return rows, counts
    share = F.coalesce(F.create_map(*large)[F.col(group_column)], F.lit(SHARES))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_column)), F.lit(SHARES)) < share), counts
