"""Shared helpers: what a word is, cutting lineage, size-checked broadcasts, running totals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.session import checkpoint_dir

#: A word is a run of characters other than ASCII white space. In Python, ``bytes.split()`` cuts UTF-8 the same way.
WORD = r"[^\x20\x09-\x0D]+"

#: A table of at most this many narrow rows may be broadcast.
BROADCAST_ROWS = 200_000


def documents(spark, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps neither repeat nor lose its work."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small(df: DataFrame) -> DataFrame:
    """``df``, marked for a broadcast join if it has at most BROADCAST_ROWS rows; beyond that Spark shuffles both sides."""
    df = settled(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def word_count(text: str = "text"):
    """Words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def running_total(df: DataFrame, group: str, rows: str, value: str, order: str, out: str, per_chunk: int = 20_000) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the rows of the same group that come earlier.

    ``order`` is a hash (long), which both orders a group and cuts it into chunks of about ``per_chunk``
    rows, so a group of any size is summed by many tasks. ``rows`` holds the group's row count.
    Rows come in chunk order and by ``order`` within a chunk.
    """
    df = df.withColumn("_chunk", F.pmod(F.col(order), F.ceil(F.col(rows) / per_chunk)))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        df.groupBy(group, "_chunk").agg(F.sum(value).alias("_sum"))
        .select(group, "_chunk", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(group, "_chunk").orderBy(order, value).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn(out, F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(chunks, [group, "_chunk"])
        .withColumn(out, F.col(out) + F.col("_before"))
        .drop("_chunk", "_before")
    )


def stored(df: DataFrame, **options) -> DataFrame:
    """``df`` written as a compressed table in the shared checkpoint folder and read back; for wide or large data. Options are the writer's."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/documents-{uuid.uuid4().hex}"
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches, rows: int = 1000):
    """Arrow batches cut to at most ``rows`` rows, so that a worker only holds what it makes of a few texts."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)
