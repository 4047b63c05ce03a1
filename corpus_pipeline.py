"""The document pipeline: from raw documents to a sharded training mix.

Each stage is a function of (spark, docs, tables_dir). It works on all documents that the stage before kept, and
all but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.llm import decontamination, mixing, near_duplicates, quality, sharding
from defectlens.llm.common import documents, small, stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    forest = quality.quality_forest(docs, quality.labels_of(spark, tables_dir))
    return quality.measured(docs, *forest).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates (five-word shingles, 80% alike), and one row of each document.

    Rows without a doc_id stay.
    """
    found = near_duplicates.near_duplicates(docs).where("doc_id is not null").groupBy("doc_id")
    found = stored(found.agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("rows")).where("not kept or rows > 1"))
    listed = small(found.select("doc_id"))
    repeated = docs.join(small(found.where("kept").select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(listed, "doc_id", "left_anti").unionByName(repeated).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold half of a benchmark item or more. Rows without a doc_id are told apart by a hash of their text."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    leaks = decontamination.contaminated(docs.select(key.alias("doc_id"), "text"), decontamination.benchmark_of(spark, tables_dir))
    return docs.withColumn("_key", key).join(small(leaks.select(F.col("doc_id").alias("_key")).distinct()), "_key", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes words of each source to its target weight; a document that is taken again has a row for each time."""
    return mixing.mixed_texts(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds size, shard (0 to 39) and slot."""
    return sharding.assign_shards(sharding.with_size_and_hash(docs)).drop("text_hash")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the table of documents; each result is written to the shared folder and read back."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
