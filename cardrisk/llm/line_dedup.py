"""Removal of lines that many documents share, such as licence notes and menus."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardrisk.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_keys(text: Column) -> Column:
    """The text's lines, stripped of ASCII white space and with A-Z in lower case."""
    lines = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), "\n", -1)
    return F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


@F.arrow_udf(StringType())
def without_lines(texts: pa.Array, positions: pa.Array) -> pa.Array:
    """Each text without the lines at the given positions; NULL reads as empty."""
    out = []
    for text, dropped in zip(texts, positions):
        kept = text.as_py() or ""
        if dropped.is_valid:
            lines, gone = kept.split("\n"), set(dropped.values.to_pylist())
            kept = "\n".join(line for i, line in enumerate(lines) if i not in gone)
        out.append(kept)
    return pa.array(out, pa.string())


def drop_shared_lines(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    min_chars: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    carried_columns: Sequence[str] = (),
) -> DataFrame:
    """Drop lines that at least ``min_documents`` documents hold, except in the last of them.

    Normalised lines are exploded and hashed to 128 bits; only the hashes, ids
    and positions are shuffled, and partial counts absorb a line that a large
    part of the corpus shares.  Lines under ``min_chars`` characters always stay.

    Returns one row per document: the id, ``n_lines`` before dropping,
    ``n_dropped``, the remaining ``text`` and the row's ``carried_columns``.  A NULL or empty text is one empty
    line.  The document with the greatest id keeps all its copies of a line.
    Rows that repeat an id count as documents of their own, and each loses its own
    shared lines; a document without an id keeps all its lines.  Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"), F.struct(F.lit(0), *carried_columns).alias("carried"))
    source = source.withColumn("digest", F.xxhash64("text"))  # tells rows of one id apart
    long_enough = F.char_length("line") >= min_chars
    key = [F.xxhash64("line").alias("key_a"), F.xxhash64(F.lit(1), F.col("line")).alias("key_b")]

    shared = (
        source.select("doc", F.explode(F.array_distinct(line_keys(F.col("text")))).alias("line"))
        .where(long_enough)
        .select("doc", *key)
        .groupBy("key_a", "key_b")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("doc").alias("keeper"))
        .where(F.col("documents") >= min_documents)
    )
    shared = materialize(shared, "shared-lines")  # a stored side lets Spark broadcast it or split its commonest lines
    dropped = (
        source.select("doc", "digest", F.posexplode(line_keys(F.col("text"))).alias("position", "line"))
        .where(long_enough)
        .select("doc", "digest", "position", *key)
        .join(shared, ["key_a", "key_b"])
        .where(F.col("doc") < F.col("keeper"))
        .groupBy("doc", "digest")
        .agg(F.collect_set("position").alias("positions"))
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    return source.join(dropped, ["doc", "digest"], "left").select(
        F.col("doc").alias(id_column),
        (F.char_length(text) - F.char_length(F.translate(text, "\n", "")) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("positions"), F.lit(0)).cast("long").alias("n_dropped"),
        without_lines(F.col("text"), F.col("positions")).alias("text"),
        *[F.col("carried")[column].alias(column) for column in carried_columns],
    )
