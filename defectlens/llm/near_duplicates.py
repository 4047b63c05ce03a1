"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian verification, exact check.

1. Documents with equal shingle sets become one class, stood for by its smallest doc_id.
2. Classes that share a MinHash band are candidates. Each bucket links its members to its smallest
   one only; the components of these links are families. Two documents that share any band are in
   the same family, and a bucket of n documents gives n - 1 links, not all pairs.
3. Within a family, signatures are compared batch by batch. A pair is dropped once the posterior
   probability of the wanted similarity falls below ``miss``; survivors are checked on full sets.
   Pairs already connected need no check. Families above ``block`` documents are compared block by
   block in tasks of their own.
4. The components of the confirmed links are the groups of near duplicates.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from defectlens.llm.common import documents, settled, slices, small
from defectlens.llm.components import connected_components
from defectlens.llm.shingles import MIX, minhashes, mixed, shingle_set

#: 52 bands of 7 rows miss a pair of similarity 0.8 with probability (1 - 0.8 ** 7) ** 52 = 5e-6.
BANDS, ROWS = 52, 7
#: Signature values compared at a time, and in all, when candidates are verified.
BATCH, SIGNATURE = 32, 128


def band_keys(shingles: np.ndarray) -> np.ndarray:
    values = minhashes(shingles, BANDS * ROWS).reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        keys = mixed(keys * MIX + values[:, i])
    return keys.view(np.int64)


def least_matches(n: int, percent: int, miss: float) -> int:
    """Fewest equal values among ``n`` for which the similarity is still at least ``percent`` with a probability of ``miss``.

    With a uniform prior, the posterior probability given m matches is that of at most m successes in n + 1 trials.
    """
    t, below = percent / 100, 0.0
    for m in range(n + 1):
        below += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        if below >= miss:
            return m
    return n


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least this Jaccard similarity."""
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    at = np.searchsorted(b, a)
    both = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def link_family(ids: np.ndarray, sets: list[np.ndarray], percent: int, least: dict[int, int], side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all documents which chains of similar pairs connect.

    least: equal values needed after so many compared. side: compare only rows of unequal side.
    """
    n = np.array([len(s) for s in sets])
    signatures = np.stack([minhashes(s, SIGNATURE) for s in sets])
    group, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        near = (group[rest] != group[i]) & (100 * np.minimum(n[rest], n[i]) >= percent * np.maximum(n[rest], n[i]))
        rest = rest[near if side is None else near & (side[rest] != side[i])]
        equal = np.zeros(len(rest), int)
        for k in range(BATCH, SIGNATURE + 1, BATCH):
            if not len(rest):
                break
            equal = equal + (signatures[rest, k - BATCH : k] == signatures[i, k - BATCH : k]).sum(axis=1)
            left = equal >= least[k]
            rest, equal = rest[left], equal[left]
        for j in rest[np.argsort(-equal, kind="stable")]:
            if group[j] != group[i] and linked(sets[i], sets[j], percent):
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[j]] = group[i]
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-6, block: int = 4096) -> DataFrame:
    """doc_id (long), n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of distinct shingles have a Jaccard similarity of at least
    ``percent`` / 100; component_id is the smallest doc_id reachable over links, and kept marks that
    document. Texts without words are linked with nothing. Rows that repeat a doc_id are one document.
    A row without a doc_id links nothing; its component_id is that of equal texts, or null, and then it is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def keys(batches):
        for batch in slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                s = shingle_set(text, shingle_words)
                rows.append((len(s), xxh3_128_digest(s.tobytes()) if len(s) else None, band_keys(s) if len(s) else None))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set", "bands"],
            )

    d = settled(docs.mapInArrow(keys, "doc_id long, n_shingles long, set binary, bands array<long>"))
    classes = d.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("first"))
    firsts = d.join(classes.select("set", F.col("first").alias("doc_id")), ["set", "doc_id"], "left_semi")
    members = firsts.select("doc_id", F.explode("bands").alias("band")).distinct()
    shared = members.groupBy("band").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    families = settled(connected_components(members.join(shared, "band").select("a", F.col("doc_id").alias("b"))))

    # One text for each family member: rows that repeat it would be compared again.
    blocks = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    tasks = max(1, families.count() // 1000)
    members = small(families.join(blocks, "component").select(F.col("node").alias("doc_id"), "component", "blocks"))
    d2 = docs.join(members, "doc_id").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))

    def sets(batches):
        for batch in slices(batches):
            found = [shingle_set(t, shingle_words).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "component", "blocks", "own")), pa.array(found, pa.binary())], ["doc_id", "component", "blocks", "own", "shingles"])

    d2 = d2.select("doc_id", "text", "component", "blocks", "own").mapInArrow(sets, "doc_id long, component long, blocks long, own long, shingles binary")
    d2 = d2.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    d2 = d2.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    d2 = d2.withColumn("task", F.when(F.col("blocks") > 1, F.xxhash64("component", "low", "high")).otherwise(F.pmod(F.xxhash64("component"), F.lit(tasks))))

    least = {k: least_matches(k, percent, miss) for k in range(BATCH, SIGNATURE + 1, BATCH)}

    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("component", "low", "high", "doc_id")])
        ids, own = table["doc_id"].to_numpy(), table["own"].to_numpy()
        part = np.stack([table[c].to_numpy() for c in ("component", "low", "high")])
        cuts = [0, *(np.flatnonzero((part[:, 1:] != part[:, :-1]).any(axis=0)) + 1), len(ids)]
        found = []
        for a, b in zip(cuts, cuts[1:]):
            across = a < b and part[1, a] != part[2, a]
            if b - a > 1:
                shingles = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"][a:b]]
                found += link_family(ids[a:b], shingles, percent, least, own[a:b] if across else None)
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})

    groups = connected_components(d2.groupBy("task").applyInArrow(links, "a long, b long"))
    named = classes.join(groups.withColumnsRenamed({"node": "first"}), "first", "left").select("set", F.coalesce("component", "first").alias("component_id"))
    out = d.select("doc_id", "n_shingles", "set").join(named, "set", "left")
    component = F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are at least 80% alike."""
    return near_duplicates(documents(spark, tables_dir), shingle_words=2)
