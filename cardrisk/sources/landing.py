"""Landing: copy source files unchanged into a landing folder, in parallel.

The driver only lists file names; each Spark task copies whole files, byte
for byte, through Arrow's file-system layer, so file contents never pass
through the driver.
"""

from __future__ import annotations

import posixpath

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cardrisk.sources import fs


def _copy_files(batches):
    from pyarrow import fs as pafs

    for pdf in batches:
        sizes = []
        for src, dst in zip(pdf["source"], pdf["landed"], strict=True):
            src_fs, src_path = pafs.FileSystem.from_uri(src)
            dst_fs, dst_path = pafs.FileSystem.from_uri(dst)
            dst_fs.create_dir(posixpath.dirname(dst_path), recursive=True)
            pafs.copy_files(src_path, dst_path, source_filesystem=src_fs, destination_filesystem=dst_fs)
            sizes.append(dst_fs.get_file_info(dst_path).size)
        yield pd.DataFrame({"source": pdf["source"], "landed": pdf["landed"], "size_bytes": sizes})


def land_files(spark: SparkSession, source: str, landing: str) -> DataFrame:
    """Copy every data file of ``source`` (a file or folder) into ``landing``.

    Returns one row per landed file: source URI, landed URI and its size.
    A missing source raises FileNotFoundError.
    """
    files = fs.list_data_files(spark, source)
    if not files:
        raise FileNotFoundError(f"no data files under {source}")
    root = fs.qualified(spark, source)
    dest_root = fs.qualified(spark, landing).rstrip("/")
    pairs = []
    for uri, _ in files:
        rel = posixpath.basename(uri) if uri == root else uri[len(root):].lstrip("/")
        pairs.append((uri, f"{dest_root}/{rel}"))
    listing = spark.createDataFrame(pairs, "source string, landed string")
    listing = listing.repartition(max(1, min(len(pairs), spark.sparkContext.defaultParallelism)))
    landed = listing.mapInPandas(_copy_files, "source string, landed string, size_bytes bigint")
    rows = landed.collect()  # one small row per file
    return spark.createDataFrame([tuple(r) for r in rows], "source string, landed string, size_bytes bigint")
