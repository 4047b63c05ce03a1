"""Sharding by longest-processing-time scheduling: equal texts stay together, shards get near-equal bytes."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.llm.common import documents, running_total, settled


def schedule(units: list[tuple], shards: int) -> list[tuple]:
    """(name, bytes, rows) of each unit -> (name, shard, rows of units placed in that shard before it).

    Largest first, each to the shard with the fewest bytes so far (the lowest number if equal).
    """
    heap, rows_in, placed = [(0, s) for s in range(shards)], [0] * shards, []
    for name, size, rows in sorted(units, key=lambda u: (-u[1], u[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed.append((*name, shard, rows_in[shard], rows))
        rows_in[shard] += rows
    return placed


def assign_shards(docs: DataFrame, shards: int = 40, units_per_shard: int = 250) -> DataFrame:
    """``docs`` (doc_id, size in bytes, text_hash and others) with shard and slot.

    Rows of equal text_hash are a group and stay together. Groups of at least 1 / ``units_per_shard``
    of a shard's bytes, of which there can only be shards x units_per_shard, are scheduled one by one;
    smaller groups are first bundled by hash into as many units, so the schedule has a fixed size
    whatever the number of documents. No shard then exceeds an equal share by more than one unit,
    unless a single group is larger than that share: it stays whole. ``slot`` numbers the rows of a
    shard from 0 without gaps. Columns of these names in ``docs`` are replaced.
    """
    docs, units = docs.drop("shard", "slot"), shards * units_per_shard
    groups = settled(docs.groupBy("text_hash").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    bundle = F.pmod(F.xxhash64("text_hash"), F.lit(units))
    large = F.col("bytes") * units >= total
    sums = groups.groupBy(large.alias("large"), F.when(large, F.col("text_hash")).otherwise(bundle).alias("unit")).agg(F.sum("bytes"), F.sum("rows"))
    placed = schedule([((r[0], r[1]), r[2], r[3]) for r in sums.collect()], shards)  # at most 2 x units rows
    table = docs.sparkSession.createDataFrame(
        [(*p, i) for i, p in enumerate(placed)], "large boolean, unit long, shard int, _first long, _rows long, _unit int"
    )
    alone = table.where("large").select(F.col("unit").alias("text_hash"), F.struct("shard", "_first", "_rows", "_unit").alias("_alone"))
    bundled = table.where("not large").select(F.col("unit").alias("_bundle"), F.struct("shard", "_first", "_rows", "_unit").alias("_bundled"))
    d = docs.join(F.broadcast(alone), "text_hash", "left").withColumn("_bundle", bundle).join(F.broadcast(bundled), "_bundle", "left")
    d = d.select(*docs.columns, F.coalesce("_alone", "_bundled").alias("_at")).select(*docs.columns, "_at.*")
    d = d.withColumn("_order", F.xxhash64("doc_id", "text_hash")).withColumn("_one", F.lit(1).cast("long"))
    d = running_total(d, "_unit", "_rows", "_one", "_order", "slot")
    return d.withColumn("slot", F.col("slot") + F.col("_first")).select(*docs.columns, "shard", "slot")


def with_size_and_hash(docs: DataFrame) -> DataFrame:
    """Adds size (UTF-8 bytes of the text plus 16) and text_hash. A null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("size", F.octet_length(text).cast("long") + 16).withColumn("text_hash", F.xxhash64(text))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard 0 to 39 and slot of every document, near-equal in bytes, equal texts together."""
    d = with_size_and_hash(documents(spark, tables_dir)).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    d = assign_shards(settled(d.select("doc_id", "size", "text_crc32", "text_hash")))
    return d.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
