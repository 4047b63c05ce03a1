"""Merkle manifest of a dataset: a digest for the whole, and for each document a short proof that it belongs to it.

Leaves are ordered within their group; every FAN consecutive nodes have one parent, up to the group's root. The
roots of the groups form a tree of their own, whose root stands for the dataset.

Proofs are made as an octopus multiproof. A block of FAN ** BLOCK_LEVELS consecutive leaves holds the nodes of all
levels below its own top. It works out the smallest set of nodes that its proofs need besides (``missing``), fetches
each once, derives the parents that its leaves share, and writes out the proof of each leaf on the spot.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.llm.common import settled, small

FAN = 8
BLOCK_LEVELS = 4

PROOF = "array<struct<place: int, others: array<string>>>"
PROOF_ARROW = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.list_(pa.string()))]))


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values as text, each with its length in UTF-8 bytes; null differs from every value."""

    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""

    def parent(node, step):
        run = F.concat(F.slice(step["others"], 1, step["place"]), F.array(node), F.slice(step["others"], step["place"] + 1, FAN))
        return F.sha2(F.array_join(run, ""), 256)

    return F.aggregate(proof, leaf, parent)


def level_sizes(leaves: int) -> list[int]:
    """Nodes of each level of a tree, from the leaves to the root."""
    sizes = [leaves]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // FAN))
    return sizes


def missing(first: int, end: int, leaves: int) -> list[tuple[int, int]]:
    """(level, place) of the fewest nodes that the leaves ``first`` to ``end`` - 1 need for all their proofs.

    They are the siblings of the path nodes at both edges; all others follow from the leaves and from these.
    """
    found = []
    for level, size in enumerate(level_sizes(leaves)[:-1]):
        low, high = first // FAN * FAN, min(-(-end // FAN) * FAN, size)
        found += [(level, at) for at in (*range(low, first), *range(end, high))]
        first, end = first // FAN, -(-end // FAN)
    return found


def proofs_of_block(first: int, digests: list[str], leaves: int, fetched: dict[tuple[int, int], str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """Root and the proof of each of some consecutive leaves: (place among its siblings, the other siblings) by level."""
    levels, own = [], digests
    for level, size in enumerate(level_sizes(leaves)[:-1]):
        end = first + len(own)
        low, high = first // FAN * FAN, min(-(-end // FAN) * FAN, size)
        row = [fetched[level, at] for at in range(low, first)] + own + [fetched[level, at] for at in range(end, high)]
        runs = [row[i : i + FAN] for i in range(0, len(row), FAN)]
        levels.append((range(first - low, end - low), runs))
        first, own = low // FAN, [sha256("".join(run).encode()).hexdigest() for run in runs]
    proofs: list[list[tuple[int, list[str]]]] = [[]]
    for places, runs in reversed(levels):  # a node's proof goes on with that of its parent
        proofs = [[(p % FAN, runs[p // FAN][: p % FAN] + runs[p // FAN][p % FAN + 1 :]), *proofs[p // FAN]] for p in places]
    return own[0], proofs


def placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` (group, ...) with ``at``, the place in the group by ``order`` (nulls first), and ``leaves``, the group's size.

    Rows are sorted in ranges, so a group of any size is numbered by many tasks. Rows equal in all of ``order`` are
    numbered in no fixed order.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("group", *order)]
    d = settled(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id()))
    d = d.withColumn("_part", F.shiftright("_row", 33))
    runs = d.groupBy("group", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("_rows").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("group", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(group).alias("leaves"))
    return d.join(small(runs), ["group", "_part"]).withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def upper_nodes(leaves: DataFrame) -> DataFrame:
    """group, leaves, level, at and digest of the nodes from BLOCK_LEVELS up, and of all roots.

    ``leaves`` has group, leaves, at and leaf. Each level has an eighth of the rows of the one below.
    """
    digest = F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda x: x["digest"]), ""), 256)
    level = leaves.select("group", "leaves", F.lit(0).alias("level"), "at", F.col("leaf").alias("digest"), F.col("leaves").alias("size"))
    kept = level.where("size = 1")
    for k in range(1, len(level_sizes(leaves.agg(F.max("leaves")).first()[0] or 1))):
        parent = [F.floor(F.col("at") / FAN).alias("at"), F.ceil(F.col("size") / FAN).alias("size")]
        level = level.where("size > 1").groupBy("group", "leaves", *parent).agg(digest.alias("digest"))
        level = settled(level.select("group", "leaves", F.lit(k).alias("level"), "at", "digest", "size"))
        kept = kept.unionByName(level.where(f"size = 1 or level >= {BLOCK_LEVELS}"))
    return kept


def proved(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``leaves`` (group, leaves, at, leaf and others) with the ``root`` of its group and its ``proof``."""
    tops = nodes.where((F.col("level") == BLOCK_LEVELS) & (F.col("leaves") > FAN**BLOCK_LEVELS)).select("group", F.col("at").alias("block"), "leaves")

    def wanted(batches):
        for batch in batches:
            rows = []
            for group, block, size in zip(*(c.to_pylist() for c in batch.columns)):
                first = block * FAN**BLOCK_LEVELS
                rows += [(group, block, *node) for node in missing(first, min(first + FAN**BLOCK_LEVELS, size), size)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int32(), pa.int64()))], ["group", "block", "level", "at"])

    fetched = tops.mapInArrow(wanted, "group string, block long, level int, at long").join(nodes.select("group", "level", "at", "digest"), ["group", "level", "at"])
    columns = leaves.columns

    def expand(block: pa.Table, others: pa.Table) -> pa.Table:
        block = block.select(columns).sort_by("at")
        known = {(level, at): digest for level, at, digest in zip(*(others[c].to_pylist() for c in ("level", "at", "digest")))}
        if not block.num_rows:
            return block.append_column("root", pa.array([], pa.string())).append_column("proof", pa.array([], PROOF_ARROW))
        root, proofs = proofs_of_block(block["at"][0].as_py(), block["leaf"].to_pylist(), block["leaves"][0].as_py(), known)
        rows = [[{"place": place, "others": rest} for place, rest in proof] for proof in proofs]
        return block.append_column("root", pa.array([root] * len(rows), pa.string())).append_column("proof", pa.array(rows, PROOF_ARROW))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in leaves.dtypes) + f", root string, proof {PROOF}"
    blocks = leaves.withColumn("block", F.floor(F.col("at") / FAN**BLOCK_LEVELS)).groupBy("group", "block")
    return blocks.cogroup(fetched.groupBy("group", "block")).applyInArrow(expand, schema)


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves`` (key, group, leaf and others) with ``subroot``, ``root`` and ``proof``, the way from the leaf to the root.

    Within a group leaves stand by ``key``, then by digest; groups (text) stand by their bytes; nulls come first in
    both. Rows that repeat a key, or all their values, are leaves of their own. Columns named like a result are
    replaced. An empty table has no root.
    """
    leaves = leaves.drop("at", "leaves", "subroot", "root", "proof", "block")
    # Null must match null in joins and sort first.
    named = leaves.withColumn("group", F.coalesce(F.concat(F.lit("+"), "group"), F.lit("")))
    rows = placed(named, "key", "leaf")
    nodes = upper_nodes(rows)
    subroots = nodes.where("size = 1").select(F.lit("").alias("group"), F.col("group").alias("key"), F.col("digest").alias("leaf"))
    tops = placed(subroots, "key")
    tops = small(proved(tops, upper_nodes(tops)).select(F.col("key").alias("group"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("_above")))
    out = proved(rows, nodes).drop("root").join(tops, "group")
    group = F.when(F.col("group") != "", F.substring("group", 2, 2**31 - 1)).alias("group")
    return out.select(*(group if c == "group" else c for c in leaves.columns), "subroot", "root", F.concat("proof", "_above").alias("proof"))


def document_leaves(docs: DataFrame, *carried: str) -> DataFrame:
    """``docs`` as leaves for ``manifest``, with the ``carried`` columns; languages are the groups."""
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    return docs.select(F.col("doc_id").alias("key"), F.col("lang").alias("group"), leaf_digest(*map(F.col, columns)).alias("leaf"), *carried)
