"""Session settings and the shared scratch folder for lineage cuts.

Intermediate tables are written under the folder the cluster names in
``spark.checkpoint.dir``, which must be storage every executor can reach.  A
folder of our own is set only when the session has none (local runs, tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardrisk.sources import fs

# Settings that matter for the jobs: adaptive execution re-plans joins and
# splits skewed partitions at run time, zone-less clocks, no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # Skip capturing the Python call site of every column expression; it
    # costs several JVM round trips per expression while building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "cardrisk",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if master and master.startswith("local"):
        # In local mode the driver is the only executor.
        conf["spark.driver.memory"] = "8g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set here only if unset."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cardrisk-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/cardrisk-{name}-{uuid.uuid4().hex[:12]}"


def write_and_reread(df: DataFrame, path: str, partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, with the writer's ``options``, and return the stored copy.

    This cuts the lineage: later stages read the stored files, so a lost
    executor costs a re-read, not a recomputation of everything upstream.
    """
    writer = df.write.mode("overwrite").options(**options or {})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# Folders written by materialize since the innermost temporary_tables began.
_temporary: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("temporary", default=None)


def materialize(df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint folder and reread it."""
    path = scratch_dir(df.sparkSession, name)
    if _temporary.get() is not None:
        _temporary.get().append((df.sparkSession, path))
    return write_and_reread(df, path, options=options)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables that :func:`materialize` writes inside this block when it ends.

    For jobs that store their result: a finished job leaves only its tables.
    """
    made: list[tuple[SparkSession, str]] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        for spark, path in made:
            fs.delete_folder(spark, path)


def bounded_lookup(df: DataFrame, name: str, max_rows: int) -> tuple[DataFrame, int]:
    """Materialize a lookup table and broadcast it only if its size is proven small.

    The row count is observed during the single write job.  At most
    ``max_rows`` rows the stored copy is returned with a broadcast hint; above
    that it is returned as is, so the join shuffles and adaptive execution
    handles skewed keys.
    """
    observation = Observation(f"rows_{name}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("n"))
    stored = materialize(observed, name)
    rows = int(observation.get["n"])
    if rows <= max_rows:
        return F.broadcast(stored), rows
    return stored, rows
