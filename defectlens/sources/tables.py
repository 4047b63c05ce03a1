"""Readers for the production tables.

Each reader takes a path (a Parquet file or folder) and reads it with the
declared schema, so column pruning and filter pushdown reach the scan, and
missing columns are reported before any work starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens import schemas


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs."""


def require_columns(df: DataFrame, columns: list[str], what: str = "table") -> DataFrame:
    """Fail early, naming the columns, when ``df`` lacks any of ``columns``."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema, what: str) -> DataFrame:
    raw = spark.read.parquet(path)
    require_columns(raw, schema.fieldNames(), what)
    return spark.read.schema(schema).parquet(path)


def read_history(spark: SparkSession, path: str, delimiter: str | None = None) -> DataFrame:
    """Glass history: one row per glass, process pass, machine row and code.

    A column ``def_qty`` serves as ``defect_qty`` where that is absent. With a ``delimiter``, ``path`` holds delimited
    text files with header lines (see ``delimited``).
    """
    if delimiter is not None:
        from defectlens.sources.delimited import read_history_text

        return read_history_text(spark, path, delimiter)
    raw = spark.read.parquet(path)
    names = {c.lower() for c in raw.columns}
    if "defect_qty" in names or "def_qty" not in names:
        return _read(spark, path, schemas.HISTORY, "glass history")
    raw = require_columns(raw.withColumnRenamed("def_qty", "defect_qty"), schemas.HISTORY.fieldNames(), "glass history")
    return raw.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.HISTORY.fields))


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Defect map points, one row per point found by map inspection."""
    return _read(spark, path, schemas.POINTS, "defect points")


def read_upload(spark: SparkSession, path: str) -> DataFrame:
    """Uploaded history rows as received, all values text."""
    return _read(spark, path, schemas.UPLOAD, "history upload")


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """Defects-per-glass summary rows from the upstream reporting system."""
    return _read(spark, path, schemas.ROLLUP, "dpu rollup")


def read_equipment(spark: SparkSession, path: str) -> DataFrame:
    """Unit registry."""
    return _read(spark, path, schemas.EQUIPMENT, "equipment")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Engineers' drill-down requests, each shaped like a screening finding."""
    return _read(spark, path, schemas.REQUESTS, "drill requests")


class Tables:
    """The tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def history(self) -> DataFrame:
        return read_history(self.spark, self.path("glass_history"))

    def points(self) -> DataFrame:
        return read_points(self.spark, self.path("defect_points"))

    def upload(self) -> DataFrame:
        return read_upload(self.spark, self.path("history_upload"))

    def rollup(self) -> DataFrame:
        return read_rollup(self.spark, self.path("dpu_rollup"))

    def equipment(self) -> DataFrame:
        return read_equipment(self.spark, self.path("equipment"))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("drill_requests"))
