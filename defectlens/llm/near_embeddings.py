"""Near-duplicate embeddings by NN-descent: neighbours of neighbours are likely neighbours.

1. Equal vectors of a label become one node. A node's sketch holds the signs of random projections; the share of bits
   in which two sketches differ estimates their angle, so the search moves 64 bytes a node, not whole vectors.
2. Nodes with equal stretches of their sketches are first neighbours. In each round, the neighbours of every node, both
   ways, are compared with each other where one of them is new, and every node keeps the LIST nearest it has met.
   Rounds end when lists hardly improve.
3. Neighbours whose sketches are near enough are compared as vectors in double precision; links at the threshold stay.
4. A list that holds nothing but links is full and may be too short. It is enlarged to the whole family, all nodes that
   links connect with it: families with such a list are compared block by block, and only counts leave the tasks.
5. A sample of vectors is compared with all others. If too many of its links are missing, the search goes on from
   other projections.
"""

from __future__ import annotations

from math import acos, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from defectlens.llm.common import settled, slices, small
from defectlens.llm.components import connected_components

#: Signs in a sketch; neighbours that a node keeps; rounds at most.
BITS, LIST, ROUNDS = 512, 8, 12
#: Vectors of a family that are compared with as many others in one task.
BLOCK = 8192
#: Vectors of the audit, and the share of their links that must be found.
SAMPLE, RECALL, ATTEMPTS = 500, 0.97, 3


def usable(vectors: list) -> list[np.ndarray | None]:
    """Unit vectors in double precision; None for those that have no direction."""
    out = []
    for v in vectors:
        a = np.array(v if v is not None else [], float)  # null components become NaN
        top = np.abs(a).max(initial=0)
        a = a / top if 0 < top < np.inf else None
        out.append(None if a is None else a / np.sqrt(a @ a))
    return out


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label, vector (doubles as bytes) and same, a hash of label and vector, of all rows; vector and same are null where a row can't have links."""

    def unit(batches):
        for batch in slices(batches):
            found = [None if v is None else v.tobytes() for v in usable(batch["embedding"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(found, pa.binary())], ["vec_id", "label", "vector"])

    able = F.when(F.col("vec_id").isNotNull() & F.col("label").isNotNull(), F.col("embedding"))
    v = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), able.alias("embedding")).mapInArrow(unit, "vec_id long, label string, vector binary")
    return v.withColumn("same", F.md5(F.concat(F.col("vector"), F.col("label").cast("binary"))))


def sketched(nodes: DataFrame, seed: int, width: int) -> DataFrame:
    """``nodes`` (node, label, vector) -> node, sketch (longs) and keys, a hash of the label and each stretch of ``width`` bits."""

    def draw(batches):
        planes: dict[int, np.ndarray] = {}
        for batch in slices(batches, 4096):
            sketches, keys = [], []
            for vector in batch["vector"].to_pylist():
                v = np.frombuffer(vector)
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng([seed, len(v)]).standard_normal((len(v), BITS))
                signs = v @ planes[len(v)] > 0
                sketches.append(np.packbits(signs).view(np.int64))
                stretches = signs[: BITS // width * width].reshape(-1, width)
                keys.append(stretches @ (1 << np.arange(width, dtype=np.int64)))
            many = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["node"], batch["place"], pa.array(sketches, many), pa.array(keys, many)], ["node", "place", "sketch", "keys"])

    # Vectors of unequal length are never compared.
    place = F.xxhash64("label", F.octet_length("vector")).alias("place")
    return nodes.select("node", place, "vector").mapInArrow(draw, "node long, place long, sketch array<long>, keys array<long>")


def apart(a, b):
    """Bits in which two sketches differ."""
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(BITS // 64)), F.lit(0))


def nearest(edges: DataFrame) -> DataFrame:
    """The LIST nearest of each node among edges (node, other, far, new). An edge that was there before isn't new."""
    edges = edges.groupBy("node", "other").agg(F.min("far").alias("far"), F.min("new").alias("new"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy("far", "other"))
    return edges.withColumn("rank", rank).where(F.col("rank") <= LIST).drop("rank")


def neighbour_graph(sketches: DataFrame, near: float) -> DataFrame:
    """node, other and far (bits) for the nearest neighbours of each node that NN-descent finds.

    Rounds end when hardly any new neighbour is as ``near`` as a link may be.
    """
    buckets = sketches.select("node", "place", F.posexplode("keys").alias("stretch", "key"))
    first = buckets.groupBy("place", "stretch", "key").agg(F.min("node").alias("other"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = buckets.join(first, ["place", "stretch", "key"]).where("node != other").select("node", "other").distinct()
    sketch = sketches.select("node", "sketch")
    other = sketches.select(F.col("node").alias("other"), F.col("sketch").alias("other_sketch"))
    met = met.join(sketch, "node").join(other, "other").select("node", "other", apart(F.col("sketch"), F.col("other_sketch")).alias("far"))
    graph = settled(nearest(_both_ways(met)))
    nodes = sketches.count()
    for _ in range(ROUNDS):
        back = F.row_number().over(Window.partitionBy("other").orderBy(F.desc("new"), F.xxhash64("node", "other")))
        reverse = graph.withColumn("rank", back).where(F.col("rank") <= LIST).select(F.col("other").alias("hub"), "node", "new")
        members = graph.select(F.col("node").alias("hub"), F.col("other").alias("node"), "new").unionByName(reverse)
        members = members.groupBy("hub", "node").agg(F.max("new").alias("new"))
        # What a node's list would still take.
        worst = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) >= LIST, F.max("far")).otherwise(BITS).alias("worst"))
        members = members.join(sketch.join(worst, "node"), "node")
        met = members.groupBy("hub").agg(F.collect_list(F.struct("node", "new", "worst", "sketch")).alias("members"))
        met = met.select("members", F.explode("members").alias("a"))
        met = met.select("a", F.explode(F.filter("members", lambda b: (b["node"] > F.col("a.node")) & (b["new"] | F.col("a.new")))).alias("b"))
        met = met.select(F.col("a.node").alias("node"), F.col("b.node").alias("other"), apart(F.col("a.sketch"), F.col("b.sketch")).alias("far"), F.greatest("a.worst", "b.worst").alias("worst"))
        met = met.where("far < worst").drop("worst")
        graph = settled(nearest(graph.withColumn("new", F.lit(False)).unionByName(_both_ways(met))))
        # A list full of near neighbours is settled by its family.
        lists = graph.groupBy("node").agg(F.count_if(F.col("new") & (F.col("far") <= near)).alias("gained"), F.count_if(F.col("far") <= near).alias("listed"))
        if lists.where((F.col("gained") > 0) & (F.col("listed") < LIST)).count() <= 0.001 * nodes:
            break
    return graph


def _both_ways(met: DataFrame) -> DataFrame:
    return met.select(F.inline(F.array(F.struct("node", "other", "far"), F.struct(F.col("other").alias("node"), F.col("node").alias("other"), "far")))).withColumn("new", F.lit(True))


def most_apart(least: float) -> float:
    """Bits in which sketches of linked vectors can differ: five standard deviations more than expected at the threshold."""
    share = acos(least) / pi
    return BITS * share + 5 * sqrt(BITS * share * (1 - share))


def links_of(graph: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """a, b (a < b) of the neighbours whose vectors have a cosine of at least ``least``."""
    pairs = graph.where(F.col("far") <= most_apart(least)).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    pairs = pairs.join(nodes.select(F.col("node").alias("a"), F.col("vector").alias("va")), "a").join(nodes.select(F.col("node").alias("b"), F.col("vector").alias("vb")), "b")

    def check(batches):
        for batch in slices(batches):
            near = [np.frombuffer(x) @ np.frombuffer(y) >= least for x, y in zip(batch["va"].to_pylist(), batch["vb"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.select("a", "b", "va", "vb").mapInArrow(check, "a long, b long")


def counted_in_blocks(members: DataFrame, least: float) -> DataFrame:
    """node and links (copies of linked nodes) of ``members`` (node, family, copies, vector), each family compared in full."""
    blocks = members.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    m = members.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    m = m.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    m = m.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def count(table: pa.Table) -> pa.Table:
        own, copies, ids = (table[c].to_numpy() for c in ("own", "copies", "node"))
        vectors = np.stack([np.frombuffer(v) for v in table["vector"].to_pylist()])
        low = own == table["low"].to_numpy()
        rows, columns = np.flatnonzero(low), np.flatnonzero(~low) if not low.all() else np.flatnonzero(low)
        links = np.zeros(len(ids), np.int64)
        for i in range(0, len(rows), 1024):
            part = rows[i : i + 1024]
            near = vectors[part] @ vectors[columns].T >= least
            near[part[:, None] == columns] = False
            links[part] += near @ copies[columns]
            if not low.all():
                links[columns] += copies[part] @ near
        return pa.table({"node": ids, "links": links})

    m = m.select("family", "low", "high", "own", "node", "copies", "vector")
    return m.groupBy("family", "low", "high").applyInArrow(count, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def recall(found: DataFrame, nodes: DataFrame, least: float) -> float:
    """Mean share of their links that SAMPLE nodes, chosen by a hash, have in ``found`` (node, links); 1 if none has any."""
    sample = nodes.join(found, "node", "left").orderBy(F.xxhash64("node")).limit(SAMPLE).select("node", "label", "vector", F.coalesce("links", F.lit(0)).alias("links")).collect()
    groups: dict = {}
    for i, r in enumerate(sample):
        groups.setdefault((r.label, len(r.vector)), []).append(i)
    matrices = {k: np.stack([np.frombuffer(sample[i].vector) for i in rows]) for k, rows in groups.items()}

    def compare(batches):
        total = np.zeros(len(sample), np.int64)
        for batch in slices(batches, 4096):
            for label, vector, copies in zip(*(batch[c].to_pylist() for c in ("label", "vector", "copies"))):
                if (key := (label, len(vector))) in groups:
                    total[groups[key]] += copies * (matrices[key] @ np.frombuffer(vector) >= least)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sample))), pa.array(total)], ["i", "links"])

    true = {r.i: r.links for r in nodes.select("label", "vector", "copies").mapInArrow(compare, "i long, links long").groupBy("i").agg(F.sum("links").alias("links")).collect()}
    own = {r.node: r.copies for r in nodes.where(F.col("node").isin([r.node for r in sample])).select("node", "copies").collect()}
    shares = [min(1, r.links / n) for i, r in enumerate(sample) if (n := true[i] - own[r.node]) > 0]
    return float(np.mean(shares)) if shares else 1.0


def link_counts(links: DataFrame, families: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """node and links, the vectors that it is linked with, of all nodes in ``families``; full lists are enlarged to their family."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))))
    copies = nodes.select(F.col("node").alias("other"), "copies")
    degrees = settled(ends.join(copies, "other").groupBy("node").agg(F.sum("copies").alias("links"), F.count(F.lit(1)).alias("listed")))
    full = small(degrees.where(F.col("listed") >= LIST).join(families, "node").select("family").distinct())
    members = families.join(full, "family", "left_semi").join(nodes.select("node", "copies", "vector"), "node")
    rest = families.join(full, "family", "left_anti").join(degrees, "node").select("node", "links")
    return counted_in_blocks(members, least).unionByName(rest)


def near_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding, label).

    Vectors of a label are linked if their cosine is at least ``least``. n_links counts the other vectors that a vector
    is linked with, component_id is the smallest vec_id that links reach, kept marks that vector. Rows with a null in
    vec_id or label, and vectors that are null, zero or hold null or non-finite components, are linked with nothing.
    Rows that repeat a vec_id count as vectors of their own.
    """
    rows = settled(unit_vectors(vectors))
    nodes = settled(rows.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")))
    # Stretches grow with the number of nodes, so that few nodes share one by chance.
    width, links = min(32, max(8, nodes.count().bit_length())), None
    for seed in range(ATTEMPTS):
        found = links_of(neighbour_graph(settled(sketched(nodes, seed, width)), most_apart(least)), nodes, least)
        links = settled(found if links is None else links.unionByName(found).distinct())
        families = settled(connected_components(links).withColumnRenamed("component", "family"))
        counts = settled(link_counts(links, families, nodes, least))
        if recall(counts, nodes, least) >= RECALL:
            break
    classes = nodes.select("same", "node", "copies").join(families, "node", "left").join(counts, "node", "left")
    classes = classes.select("same", F.coalesce("family", "node").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("vec_id", "same").join(classes, "same", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of the same label whose cosine is at least 0.93."""
    return near_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
