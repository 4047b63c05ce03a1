"""Quality rules for documents: fixed rules, then an isolation forest over rule statistics.

Every statistic is a share between 0 and 1. A tree splits a random statistic at a random point of the
box that is left of that range, not of the training values, so regions that ordinary documents leave
empty are cut off after few splits and a document that falls there has a short path. The cut-off for
path lengths comes from all labelled documents.
"""

from __future__ import annotations

from collections import Counter
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from defectlens.llm.common import documents, slices, small

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares that the forest looks at, in the order of ``statistics``.
SHARES = ["symbols per word", "repeated words", "repeated lines", "capitals", "! and ? per word", "word length / 20"]
BINS = 1000


def repeat_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur at least twice, the first time included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    count, end, total = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if count[window] > 1:
            total += i + 3 - max(end, i)
            end = i + 3
    return total


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """COUNTS and SHARES of one text; null counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n, chars = len(words), len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols, doubled, repeated = len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeat_words(words)
    capitals, marks = len(raw) - len(raw.translate(None, CAPITALS)), raw.count(b"!") + raw.count(b"?")
    shares = [symbols / (n or 1), repeated / (n or 1), doubled / (len(lines) or 1), capitals / (chars or 1), marks / (n or 1), chars / (n or 1) / 20]
    return [n, chars, symbols, doubled, repeated], [min(1.0, x) for x in shares]


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Fewer than 50 words, or over half of the words in repeated three-word windows."""
    return (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])


def mean_path(n: int) -> float:
    """Mean path length of a binary search tree over ``n`` values: what a leaf of n rows adds to a path."""
    return 2 * (log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(rows: np.ndarray, trees: int = 100, sample: int = 256, depth: int = 12, seed: int = 5) -> list[np.ndarray]:
    """Trees as arrays with a row for each node: statistic (-1: leaf), split, left node, right node, path length."""
    rng, forest = np.random.default_rng(seed), []
    for _ in range(trees):
        nodes: list[list[float]] = []

        def grow(part: np.ndarray, low: np.ndarray, high: np.ndarray, level: int) -> int:
            at = len(nodes)
            nodes.append([-1, 0, 0, 0, level + mean_path(len(part))])
            if len(part) > 1 and level < depth:
                k = int(rng.integers(part.shape[1]))
                split = rng.uniform(low[k], high[k])
                below = part[:, k] < split
                left_high, right_low = high.copy(), low.copy()
                left_high[k] = right_low[k] = split
                left = grow(part[below], low, left_high, level + 1)
                nodes[at] = [k, split, left, grow(part[~below], right_low, high, level + 1), 0]
            return at

        part = rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)]
        grow(part, np.zeros(rows.shape[1]), np.ones(rows.shape[1]), 0)
        forest.append(np.array(nodes))
    return forest


def anomaly(forest: list[np.ndarray], rows: np.ndarray, sample: int = 256) -> np.ndarray:
    """2 ** (-mean path length / usual path length): near 1 for rows that are split off at once."""
    total = np.zeros(len(rows))
    for tree in forest:
        at = np.zeros(len(rows), int)
        while len(inner := np.flatnonzero(tree[at, 0] >= 0)):
            node = tree[at[inner]]
            left = rows[inner, node[:, 0].astype(int)] < node[:, 1]
            at[inner] = np.where(left, node[:, 2], node[:, 3]).astype(int)
        total += tree[at, 4]
    return 2 ** (-total / max(len(forest), 1) / mean_path(sample))


def measured(docs: DataFrame, forest: list[np.ndarray] | None = None, limit: float = 1.0) -> DataFrame:
    """``docs`` with COUNTS, shares, base_failed, anomaly (0 without a forest) and kept; one pass, no shuffle."""
    extra = [*COUNTS, "shares", "base_failed", "anomaly", "kept"]
    docs = docs.drop(*extra)
    names = docs.columns

    def measure(batches):
        for batch in slices(batches):
            if not batch.num_rows:
                continue
            found = [statistics(t) for t in batch.column(names.index("text")).to_pylist()]
            counts, shares = np.array([c for c, _ in found]), np.array([s for _, s in found])
            failed, score = base_failed(counts), anomaly(forest, shares) if forest else np.zeros(len(found))
            new = [*(pa.array(counts[:, i], pa.int64()) for i in range(5)), pa.array(list(shares), pa.list_(pa.float64())), pa.array(failed), pa.array(score), pa.array(~failed & (score <= limit))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*names, *extra])

    new_fields = ", ".join(f"{name} long" for name in COUNTS) + ", shares array<double>, base_failed boolean, anomaly double, kept boolean"
    return docs.mapInArrow(measure, StructType([*docs.schema, *StructType.fromDDL(new_fields)]))


def quality_forest(docs: DataFrame, labels: DataFrame, sample: int = 20_000, cost: float = 20.0) -> tuple[list[np.ndarray], float]:
    """A forest and its anomaly limit for ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 0 or 1).

    The forest is grown on at most ``sample`` labelled documents of good quality. The limit is chosen on
    all labelled documents that pass the fixed rules: a share of good ones lost weighs ``cost`` times as
    much as the same share of bad ones kept; among equals it is the middle. Without good documents
    there is no forest and nothing is rejected.
    """
    wanted = small(labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")))
    labelled = docs.select("doc_id", "text").join(wanted, "doc_id")
    good = measured(labelled).where("quality = 1 and not base_failed").select("doc_id", "shares")
    rows = [r.shares for r in good.orderBy(F.xxhash64("doc_id"), "doc_id", "shares").limit(sample).collect()]
    if not rows:
        return [], 1.0
    forest = grow_forest(np.array(rows))
    scores = measured(labelled, forest).where("not base_failed").groupBy(F.ceil(F.col("anomaly") * BINS).alias("bin")).agg(
        F.sum((F.col("quality") == 1).cast("long")).alias("good"), F.sum((F.col("quality") != 1).cast("long")).alias("bad")
    )
    good_at, bad_at = np.zeros(BINS + 1), np.zeros(BINS + 1)
    for r in scores.collect():
        good_at[r.bin], bad_at[r.bin] = r.good, r.bad
    harm = cost * (1 - np.cumsum(good_at) / good_at.sum()) + np.cumsum(bad_at) / max(bad_at.sum(), 1)
    best = np.flatnonzero(harm <= harm.min() + 1e-9)
    return forest, float(best[len(best) // 2]) / BINS


def labels_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    out = measured(docs, *quality_forest(docs, labels_of(spark, tables_dir)))
    return out.select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")
