"""Passages that repeat across documents, found with window minima and window hashes.

1. Of every window of ``min_words`` words, only the position of its smallest GRAM-word hash is retained.
   Equal windows retain equal positions.
2. Positions whose GRAM words occur in one document only are dropped.
3. The windows that retained the others are grouped by a hash of all their words, so each window that another
   document has is found, however many documents share a part of it.
4. Windows that touch are joined per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens.llm.common import documents, settled, slices, small, stored
from defectlens.llm.shingles import MIX, mixed, window_hashes, word_hashes

GRAM = 8


def hashes_of(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "surrogatepass").split())


def minima(grams: np.ndarray, min_words: int) -> np.ndarray:
    """Of each window of ``min_words`` words, the position of its smallest gram."""
    width = min_words - GRAM + 1
    starts = np.arange(len(grams) - width + 1)
    at = [starts[i : i + 4096] + np.lib.stride_tricks.sliding_window_view(grams[i : i + 4096 + width - 1], width)[:4096].argmin(axis=1) for i in range(0, len(starts), 4096)]
    return np.concatenate(at) if at else np.empty(0, int)


def retained(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the window minima and the hashes of the GRAM words there."""
    grams = window_hashes(words, GRAM)
    at = np.unique(minima(grams, min_words))
    return at, grams[at]


def whole_windows(words: np.ndarray, places: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows of ``min_words`` words that retained one of ``places``."""
    grams = window_hashes(words, GRAM)
    starts = np.flatnonzero(np.isin(minima(grams, min_words), places))
    out = np.zeros(len(starts), np.uint64)
    for i in [*range(0, min_words - GRAM, GRAM), min_words - GRAM]:  # these grams cover the window
        out = mixed(out * MIX + grams[starts + i])
    return starts, out


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """doc_id, first_word (from 0), words and also_in, a row for each passage of ``docs`` (doc_id, text).

    ``also_in`` is another document that has part of it. Repeats within one document don't count, and rows
    that repeat a doc_id are one document. Texts under ``min_words`` words, null texts and rows without a
    doc_id have no passages.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")

    def anchors(batches):
        for batch in slices(batches):
            found = [retained(hashes_of(t), min_words) for t in batch.column(1).to_pylist()]
            ids = np.repeat(batch.column(0).to_numpy(), [len(at) for at, _ in found])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(np.concatenate([f[i] for f in found] or [[]]).astype(t).view(np.int64), pa.int64()) for i, t in ((0, np.int64), (1, np.uint64)))], ["doc_id", "place", "gram"])

    places = settled(docs.mapInArrow(anchors, "doc_id long, place long, gram long"))
    shared = places.groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("gram")
    kept = small(places.join(shared, "gram").groupBy("doc_id").agg(F.collect_set("place").alias("places")))

    def windows(batches):
        for batch in slices(batches, 100):
            found = [whole_windows(hashes_of(t), np.array(at), min_words) for t, at in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            ids = np.repeat(batch.column(0).to_numpy(), [len(starts) for starts, _ in found])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(np.concatenate([f[i] for f in found] or [[]]).astype(t).view(np.int64), pa.int64()) for i, t in ((0, np.int64), (1, np.uint64)))], ["doc_id", "start", "window"])

    every = stored(docs.join(kept, "doc_id").select("doc_id", "text", "places").mapInArrow(windows, "doc_id long, start long, window long"))
    both = every.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    other = F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    matches = every.join(both, "window").groupBy("doc_id").agg(F.collect_list(F.struct("start", other.alias("other"))).alias("found"))

    def joined(batches):
        for batch in slices(batches):
            found = batch.column(1).flatten()
            ids = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())
            start, other = found.field(0).to_numpy(), found.field(1).to_numpy()
            order = np.lexsort((other, start, ids))
            ids, start, other = ids[order], start[order], other[order]
            new = np.ones(len(ids), bool)
            new[1:] = (np.diff(ids) != 0) | (np.diff(start) > min_words)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(ids)) - 1 if len(first) else first
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids[first], start[first], start[last] + min_words - start[first], other[first])], ["doc_id", "first_word", "words", "also_in"])

    return matches.mapInArrow(joined, "doc_id long, first_word long, words long, also_in long")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return repeated_passages(documents(spark, tables_dir))
