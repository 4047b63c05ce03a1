"""Delimited text files whose headers differ.

Spark reads all files of one call by the header of the first. So the header of each file is read beforehand, files with
the same header are read together, and the layouts are united by column name.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from defectlens import schemas
from defectlens.sources.tables import MissingColumnsError


def text_files(spark: SparkSession, path: str) -> list[str]:
    """Every file below ``path``, without reading its contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    return sorted(r.path for r in files.select("path").collect())


def header(spark: SparkSession, file: str, delimiter: str) -> tuple[str, ...]:
    """Column names in the first record of a file; a quoted name may hold line breaks."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = [reader.readLine()]
        while "".join(lines).count('"') % 2 and (line := reader.readLine()) is not None:
            lines.append(line)
    finally:
        stream.close()
    names = next(csv.reader(["\n".join(lines).removeprefix("﻿")], delimiter=delimiter), [])
    return tuple(n.strip().lower() for n in names)


def read_delimited(spark: SparkSession, path: str, delimiter: str, columns: StructType, needed: list[str], other_names: dict[str, str]) -> DataFrame:
    """``columns`` from all text files below ``path``, matched by header name, whatever the case and order.

    ``other_names`` gives the name that serves for a column where its own is absent. Other columns are ignored. A file
    that lacks one of ``needed`` is refused. Quotes are doubled inside quoted values, which may hold delimiters and line
    breaks; a file is therefore read by one task. Empty text becomes null, and so does a value that doesn't fit its column.
    """
    files, layouts = text_files(spark, path), defaultdict(list)
    with ThreadPoolExecutor(16) as pool:
        for file, names in zip(files, pool.map(lambda f: header(spark, f, delimiter), files)):
            layouts[names].append(file)
    parts = []
    for names, group in layouts.items():
        place = {c: names.index(n) for c in columns.fieldNames() for n in (other_names.get(c), c) if n in names}
        if missing := [c for c in needed if c not in place]:
            raise MissingColumnsError(f"{group[0]} lacks required columns: {', '.join(missing)}")
        raw = spark.read.schema(", ".join(f"_{i} string" for i in range(len(names)))).csv(
            group, sep=delimiter, header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8",
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        parts.append(raw.select(*(
            F.when(F.col(f"_{place[c.name]}") != "", F.col(f"_{place[c.name]}")).try_cast(c.dataType).alias(c.name) if c.name in place
            else F.lit(None).cast(c.dataType).alias(c.name) for c in columns)))
    out = spark.createDataFrame([], columns)
    for part in parts:
        out = out.unionByName(part)
    return out


def read_history_text(spark: SparkSession, path: str, delimiter: str) -> DataFrame:
    """Glass history from delimited text; ``def_qty`` may stand for ``defect_qty`` and ``timestamp`` for ``ts``."""
    return read_delimited(spark, path, delimiter, schemas.HISTORY, schemas.HISTORY_NEEDED, {"defect_qty": "def_qty", "ts": "timestamp"})
