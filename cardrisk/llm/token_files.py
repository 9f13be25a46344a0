"""Token ids of a corpus as Parquet files that can be read selectively.

``tokens`` has a row for each document in ascending order of id.  Its ids are a
list column in delta encoding, its metadata columns use dictionaries, and the
files carry page indexes, so a reader of some documents or some columns skips
the other pages.  ``shards`` tells how many ids each file range holds, which
gives every document its place in the whole sequence of ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cardrisk.llm.encoder import word_encoder
from cardrisk.llm.text import arrow_lists, text_slices

END_ID = 0
SLICE_BYTES = 512 << 10  # every byte of text takes dozens while it is encoded
PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#ids.list.element": "false",  # v2 pages then hold deltas
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}


def encoded_slices(texts: pa.Array, tokenizer: str, end_id: int = END_ID) -> Iterator[tuple[int, pa.ListArray]]:
    """(index of the first text, lists of ids that each end with ``end_id``) for slices of texts."""
    encoder = word_encoder(tokenizer)
    for first, part in text_slices(texts, SLICE_BYTES):
        flat, counts = encoder.encode([text.decode() for text in part])
        yield first, arrow_lists(np.insert(flat, np.cumsum(counts), end_id).astype(np.int32), counts + 1, pa.int32())


def _encode_shard(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, earlier = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, ids in encoded_slices(batch.column(1), tokenizer, end_id):
                counts = np.diff(ids.offsets.to_numpy()).astype(np.int64)
                ends = earlier + np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(ids)),
                        pa.array(np.full(len(ids), shard, np.int32)),
                        pa.array(ends - counts),
                        pa.array(counts),
                        ids,
                    ],
                    ["doc_id", "shard", "shard_offset", "n_tokens", "ids"],
                )
                earlier = int(ends[-1])

    return encode


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of each list of ids as little-endian unsigned 32-bit integers."""
    values = memoryview(ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
    ends = 4 * np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    begins = np.concatenate(([0], ends[:-1])).astype(np.int64)
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(begins.tolist(), ends.tolist())], pa.int64())


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, *, id_column: str = "doc_id", text_column: str = "text", end_id: int = END_ID
) -> None:
    """Encode every text and write the ids below ``path``, in ascending order of document id.

    ``tokenizer`` is the content of a tokenizer file.  Texts are distributed by
    ranges of ids before they are encoded, so no task orders more than its own
    range.  Each document ends with ``end_id``; an empty or NULL text is that id
    alone.  Rows that repeat an id are stored as often, next to each other; rows
    without an id come first.  Other columns are not stored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    (
        docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            _encode_shard(tokenizer, end_id),
            f"doc_id {kind}, shard int, shard_offset long, n_tokens long, ids array<int>",
        )
        .write.options(**PARQUET_OPTIONS)
        .parquet(f"{path}/tokens")
    )
    totals = docs.sparkSession.read.parquet(f"{path}/tokens").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task that wrote
    totals.withColumn("shard_start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the stored documents; ``start`` counts the ids of all earlier ones."""
    shards = spark.read.parquet(f"{path}/shards").select("shard", "shard_start")
    start = (F.col("shard_start") + F.col("shard_offset")).alias("start")
    return spark.read.parquet(f"{path}/tokens").join(shards, "shard").select("doc_id", start, "n_tokens", "ids")
