"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source's words form a ring: its documents in seeded order, end to end. The mix is made of blocks
of equally many words. Blocks go to sources by highest quotients (a source's target divided by 1, 3,
5, ...), which gives every output shard an integer quota of blocks from each source; a source then
fills its quotas with consecutive blocks from a seeded start on its ring, going round again when its
target exceeds its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from defectlens.llm.common import documents, running_total, settled, small, word_count

EVERYTHING = (Window.unboundedPreceding, Window.unboundedFollowing)


def source_targets(sizes: DataFrame, weights=(5, 2, 1), copies: int = 3) -> DataFrame:
    """Per source: no, source, docs, source_size and target, the words that the mix should take of it.

    Sources in code point order (null last) get the weights in turn. Targets share the size of all
    sources by weight, but none exceeds ``copies`` times its source's size; what that leaves over is
    shared among the others by weight. ``sizes`` has the columns source and size.
    """
    last = Window.orderBy(F.col("source").asc_nulls_last())
    s = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"))
    s = s.withColumn("no", F.row_number().over(last))
    s = s.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("no") - 1) % len(weights) + 1))
    # Sources reach their limit in order of limit / weight. At each, the level is what is left per unit of weight.
    s = s.withColumn("limit", F.col("source_size") * float(copies)).withColumn("reach", F.col("limit") / F.col("weight"))
    order = Window.orderBy("reach", "no")
    left = F.sum("source_size").over(order.rowsBetween(*EVERYTHING)) - F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    s = s.withColumn("level", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    final = F.max(F.when(F.col("reach") > F.col("level"), F.col("level"))).over(Window.orderBy("reach", "no").rowsBetween(*EVERYTHING))
    return s.select("no", "source", "docs", "source_size", F.least("limit", F.coalesce(F.col("weight") * final, "limit")).alias("target"))


def shard_quotas(targets: DataFrame, copies: int = 3, shards: int = 8, block_words: int = 2048) -> DataFrame:
    """Adds block (words per block) and ends: per shard, the blocks that it and the shards before it take of the source.

    A block has ``block_words`` words, or fewer where the smallest target would hold under 200 of them.
    The first h blocks of the mix are a Sainte-Laguë apportionment for every shard boundary h, so the
    quotas of each shard are whole numbers and add up. A source's certain blocks are given without a
    contest; only quotients near its fair share are ranked, a few for each source.
    """
    everything = Window.orderBy("no").rowsBetween(*EVERYTHING)
    t = targets.withColumn("total", F.sum("target").over(everything)).withColumn("sources", F.count(F.lit(1)).over(everything))
    least = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    t = t.withColumn("block", F.greatest(F.lit(1), F.least(F.lit(block_words), F.coalesce(F.floor(least / 200), F.lit(1)))).cast("long"))
    t = t.withColumn("most", F.floor(F.col("source_size") * copies / F.col("block")))
    t = t.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards))))
    t = t.withColumn("house", F.floor(F.col("total") / F.col("block") * F.col("shard") / shards))
    share = F.coalesce(F.try_divide(F.col("target"), F.col("total")), F.lit(0.0))
    slack = F.ceil(share * F.col("sources") * 1.5) + 2
    t = t.withColumn("sure", F.greatest(F.lit(0), F.floor(share * F.col("house")) - slack))
    t = t.withColumn("quotient_no", F.explode(F.sequence(F.col("sure") + 1, F.col("sure") + 2 * slack + 2)))
    t = t.withColumn("open", F.col("quotient_no") <= F.col("most"))
    best = Window.partitionBy("shard").orderBy(F.col("open").desc(), (F.col("target") / (2 * F.col("quotient_no") - 1)).desc(), "no", "quotient_no")
    once = F.when(F.col("quotient_no") == F.col("sure") + 1, F.col("sure")).otherwise(0)
    t = t.withColumn("rank", F.row_number().over(best)).withColumn("given", F.sum(once).over(Window.partitionBy("shard")))
    won = F.col("open") & (F.col("rank") <= F.col("house") - F.col("given"))
    t = t.groupBy("no", "shard").agg((F.first("sure") + F.sum(won.cast("long"))).alias("end"), F.first("block").alias("block"))
    ends = t.groupBy("no").agg(F.first("block").alias("block"), F.array_sort(F.collect_list(F.struct("shard", "end"))).getField("end").alias("ends"))
    return targets.join(ends, "no")


def mix_sources(docs: DataFrame, weights=(5, 2, 1), copies: int = 3, shards: int = 8, block_words: int = 2048, seed: int = 7) -> DataFrame:
    """``docs`` (doc_id, source, size in words and any others) with source_size, target, taken and spans.

    ``spans`` lists what the mix takes of the document: shard, pass (round of the ring), first_word
    (from 0) and words. ``taken`` is their sum, at most ``copies`` times the size. Documents without
    words have no spans. Null is a source of its own. Columns of these names in ``docs`` are replaced.
    The same rows give the same mix in every run.
    """
    docs = docs.drop("source_size", "target", "taken", "spans")
    plan = small(shard_quotas(source_targets(docs.select("source", "size"), weights, copies), copies, shards, block_words))
    plan = plan.select("no", F.col("source").alias("_source"), "docs", "source_size", "target", "block", "ends")
    own = ["_no", "_docs", "_block", "_ends", "_order", "_at", "_start"]
    d = docs.join(plan.withColumnsRenamed({"no": "_no", "docs": "_docs", "block": "_block", "ends": "_ends"}), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    d = d.withColumn("_order", F.xxhash64(F.lit(seed), "doc_id"))
    d = running_total(d, "_no", "_docs", "size", "_order", "_at")
    d = d.withColumn("_start", F.pmod(F.xxhash64(F.lit(seed), "source"), F.greatest("source_size", F.lit(1))))

    def piece(turn, shard):
        """Of the document's stretch in one round of the ring, the part that lies in the shard's stretch."""
        begin = F.col("_at") + turn * F.col("source_size")
        low = F.col("_start") + F.col("_block") * F.when(shard > 0, F.get(F.col("_ends"), shard - 1)).otherwise(0)
        first = F.greatest(low, begin)
        end = F.least(F.col("_start") + F.col("_block") * F.get(F.col("_ends"), shard), begin + F.col("size"))
        return F.struct(shard.alias("shard"), turn.alias("pass"), (first - begin).alias("first_word"), (end - first).alias("words"))

    turns, numbers = F.sequence(F.lit(0), F.lit(copies)), F.sequence(F.lit(0), F.lit(shards - 1))
    pieces = F.flatten(F.transform(turns, lambda turn: F.transform(numbers, lambda shard: piece(turn, shard))))
    d = d.withColumn("spans", F.filter(pieces, lambda x: x["words"] > 0))
    return d.withColumn("taken", F.aggregate("spans", F.lit(0).cast("long"), lambda sum_, x: sum_ + x["words"])).drop(*own)


def mixed_texts(docs: DataFrame, **how) -> DataFrame:
    """The mix itself: a row of ``docs`` (doc_id, text, source and others) for each span that the mix takes.

    A whole document keeps its text; a part is its words joined by spaces.
    """
    from defectlens.llm.common import WORD

    names = docs.columns
    d = mix_sources(docs.withColumn("size", word_count()), **how)
    d = d.withColumn("_all", F.col("size")).withColumn("_span", F.explode("spans"))
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), 0), (F.col("_span.first_word") + 1).cast("int"), F.col("_span.words").cast("int"))
    return d.withColumn("text", F.when(F.col("_span.words") == F.col("_all"), F.col("text")).otherwise(F.array_join(words, " "))).select(*names)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into the mix of all sources at weights 5, 2, 1 in turn."""
    sizes = settled(documents(spark, tables_dir).select("doc_id", "source", word_count().alias("size")))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken", "source", "spans")
