"""Result tables on shared storage.

* ``write_table``: replace a whole table (an empty result is written with its
  schema, so a previous run's rows never linger).
* ``replace_partitions``: dynamic partition overwrite; a re-run replaces only
  the partitions it writes.
* ``VersionedTable``: each commit writes a new version folder and then
  appends its name to a small commit log, so readers see either the old or
  the new table and a failed run leaves the table as it was.
* ``write_value`` / ``read_value``: an append-only log of small values
  (progress marks), written by rename; nothing is deleted or overwritten.

Paths go through Hadoop's FileSystem API, so they work on any storage the
cluster is configured for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(*partition_by)
        .save(path)
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _read_line(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of the finished entries of a value log (temporary files excluded), oldest first."""
    fs, p, _ = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if n.isdigit())


def read_value(spark: SparkSession, folder: str) -> str | None:
    """The latest value written to the value log at ``folder`` (None when there is none)."""
    entries = _entries(spark, folder)
    if not entries:
        return None
    return _read_line(spark, f"{folder.rstrip('/')}/{entries[-1]}")


def write_value(spark: SparkSession, folder: str, text: str) -> None:
    """Append a value to the value log at ``folder``.

    The value is written to a temporary file and renamed to the next sequence
    number, so readers never see a half-written value and nothing is ever
    deleted or overwritten. One writer per log is assumed.
    """
    entries = _entries(spark, folder)
    seq = int(entries[-1]) + 1 if entries else 0
    fs, _, jvm = _fs(spark, folder)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{seq:012d}")
    if not fs.rename(tmp, target):
        raise RuntimeError(f"could not record a value at {folder}")


class VersionedTable:
    """A table whose commits are atomic: version folders plus a pointer file."""

    COMMITS = "_commits"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current_version(self) -> str | None:
        return read_value(self.spark, f"{self.path}/{self.COMMITS}")

    def read(self) -> DataFrame | None:
        v = self.current_version()
        if v is None:
            return None
        return self.spark.read.parquet(f"{self.path}/{v}")

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version and make it current; returns the version name."""
        version = f"v-{uuid.uuid4().hex}"
        write_table(df, f"{self.path}/{version}", partition_by)
        write_value(self.spark, f"{self.path}/{self.COMMITS}", version)
        return version
