"""File-system metadata through the session's Hadoop configuration.

Only metadata (existence, listing, sizes, renames) goes through the driver;
file contents never do.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path`` (or of the file itself)."""
    fs, p = _fs_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path``."""
    fs, p = _fs_path(spark, path)
    return str(fs.makeQualified(p).toString())


def list_data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(URI, size) of every data file under ``path``, skipping hidden and marker files."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(path)
    status = fs.getFileStatus(p)
    if status.isFile():
        return [(str(fs.makeQualified(p).toString()), int(status.getLen()))]
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        out.append((str(st.getPath().toString()), int(st.getLen())))
    return sorted(out)


def stream_glob(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: a folder as is, a single file as a one-file glob."""
    if is_file(spark, path) and path:
        return path[:-1] + "[" + path[-1] + "]"
    return path


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly under ``path`` (none if it doesn't exist)."""
    fs, p = _fs_path(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()) if fs.exists(p) else []


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_path(spark, path)
    fs.create(p).close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; only for folders that the calling job has made itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
