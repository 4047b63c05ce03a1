"""Benchmark decontamination by greedy string tiling.

A document and a benchmark item that share a run of ``tile`` words are compared: the longest run that
both still have is marked in both, again and again, until none of ``tile`` words is left. Marked runs
do not overlap, so their share of the item's words also shows passages whose parts were reordered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from defectlens.llm.common import documents, settled, slices
from defectlens.llm.shingles import window_hashes, word_hashes

PUNCTUATION = b".,;:!?\"'()[]"
BASE = 0x5851F42D4C957F2D
#: The filter of benchmark runs has 2 ** FILTER_BITS bits (8 MB), however large the benchmark is.
FILTER_BITS, PART_BITS = 26, 16


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, in lower case and without punctuation; null has none."""
    return word_hashes((text or "").lower().encode("utf-8", "surrogatepass").translate(None, PUNCTUATION).split())


def running_hashes(words: np.ndarray, powers: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and Karp-Rabin hashes of the runs of ``size`` words without a marked word."""
    n = len(words) - size + 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[: len(words)], dtype=np.uint64)])
    taken = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(taken[size:] == taken[:n])
    return starts, (sums[starts + size] - sums[starts]) * powers[len(powers) - 1 - starts]


def tiles(item: np.ndarray, doc: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs (start in item, start in doc, words), longest first, of ``least`` words or more."""
    powers = np.cumprod(np.concatenate([[1], np.full(max(len(item), len(doc)), BASE)]).astype(np.uint64), dtype=np.uint64)
    free_item, free_doc, found = np.ones(len(item), bool), np.ones(len(doc), bool), []

    def common(size: int):
        a, x = running_hashes(item, powers, free_item, size)
        b, y = running_hashes(doc, powers, free_doc, size)
        return a, x, b, y, np.isin(x, y)

    top = min(len(item), len(doc))
    while top >= least:
        low, high = least - 1, top  # the longest size with a common run
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle)[-1].any() else (low, middle - 1)
        if low < least:
            break
        (a, x, b, y, shared), before = common(low), len(found)
        for start, value in zip(a[shared], x[shared]):
            for other in b[y == value]:
                if free_item[start : start + low].all() and free_doc[other : other + low].all() and (item[start : start + low] == doc[other : other + low]).all():
                    free_item[start : start + low] = free_doc[other : other + low] = False
                    found.append((int(start), int(other), low))
                    break
        # Without a run of this size, equal hashes were a coincidence.
        top = low if len(found) > before else low - 1
    return found


def run_filter(seeds: DataFrame) -> np.ndarray:
    """A bit for the upper bits of each seed, packed; its size does not depend on the number of seeds."""
    bits = seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).alias("bit")).distinct().withColumn("part", F.shiftright("bit", PART_BITS))

    def pack(table: pa.Table) -> pa.Table:
        part = np.zeros(2**PART_BITS, bool)
        part[table["bit"].to_numpy() & (2**PART_BITS - 1)] = True
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(part).tobytes()], pa.binary())})

    out = np.zeros((2 ** (FILTER_BITS - PART_BITS), 2**PART_BITS // 8), np.uint8)
    for r in bits.groupBy("part").applyInArrow(pack, "part long, bits binary").collect():
        out[r.part] = np.frombuffer(r.bits, np.uint8)
    return out.reshape(-1)


def contaminated(docs: DataFrame, benchmark: DataFrame, tile: int = 5, coverage: float = 0.5) -> DataFrame:
    """doc_id, item_id, item_words, covered (words) and tiles, for documents that hold ``coverage`` of an item's words.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Null texts hold nothing; items of fewer
    than ``tile`` words are never found. Repeated rows give one result for each distinct doc_id and text.
    tiles: first word in the item, first word in the document, words.
    """

    def items(batches):
        for batch in slices(batches):
            words = [plain_words(t) for t in batch.column(1).to_pylist()]
            runs = [np.unique(window_hashes(w, tile), return_counts=True) for w in words]
            many = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([w.tobytes() for w in words], pa.binary()), pa.array([r.view(np.int64) for r, _ in runs], many), pa.array([n for _, n in runs], many)],
                ["item_id", "item", "seeds", "times"],
            )

    tests = settled(benchmark.select(F.col("item_id").cast("long"), "text").distinct().mapInArrow(items, "item_id long, item binary, seeds array<long>, times array<long>"))
    seeds = tests.select("item_id", "item", F.explode(F.arrays_zip("seeds", "times")).alias("s")).select("item_id", "item", F.col("s.seeds").alias("seed"), "s.times")
    # An item covered this far shares runs at one place per tile or more with the document, so its most common seeds
    # can go as long as they stand at fewer places of the item.
    seeds = seeds.withColumn("items", F.count(F.lit(1)).over(Window.partitionBy("seed")))
    places = F.sum("times").over(Window.partitionBy("item_id", "item").orderBy(F.desc("items"), F.desc("seed")).rowsBetween(Window.unboundedPreceding, 0))
    shared = F.greatest(F.lit(1), F.ceil(F.octet_length("item") / 8 * coverage / tile))
    seeds = settled(seeds.withColumn("places", places).where(F.col("places") >= shared).select("item_id", "item", "seed"))
    known = run_filter(tests.select(F.explode("seeds").alias("seed")))

    def runs(batches):
        """Of each document, the words that lie in runs which the benchmark may have."""
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = plain_words(text)
                found = window_hashes(words, tile)
                at = found >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero(known[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1)
                if len(hit):
                    place = np.unique(hit[:, None] + np.arange(tile))
                    rows.append((doc_id, place.astype(np.int32).tobytes(), words[place].tobytes(), np.unique(found[hit]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())))], ["doc_id", "places", "words", "seeds"])

    held = settled(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(runs, "doc_id long, places binary, words binary, seeds array<long>").withColumn("row", F.xxhash64("doc_id", "places", "words")))
    pairs = held.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed").select("row", "item_id", "item").distinct()
    pairs = pairs.join(held.select("row", "doc_id", "places", "words").dropDuplicates(["row"]), "row").select("doc_id", "item_id", "item", "places", "words")

    def compare(batches):
        for batch in slices(batches):
            rows = []
            for r in batch.to_pylist():
                item, words, places = np.frombuffer(r["item"], np.uint64), np.frombuffer(r["words"], np.uint64), np.frombuffer(r["places"], np.int32)
                gaps = np.flatnonzero(np.diff(places) > 1) + 1  # a run must not go on across a gap
                found = tiles(item, np.insert(words, gaps, 0), tile)
                places = np.insert(places, gaps, -1)
                if (covered := sum(n for *_, n in found)) >= coverage * len(item):
                    rows.append((r["doc_id"], r["item_id"], len(item), covered, [{"item_word": a, "doc_word": int(places[b]), "words": n} for a, b, n in found]))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("item_word", pa.int64()), ("doc_word", pa.int64()), ("words", pa.int64())])))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], ["doc_id", "item_id", "item_words", "covered", "tiles"])

    return pairs.mapInArrow(compare, "doc_id long, item_id long, item_words long, covered long, tiles array<struct<item_word: long, doc_word: long, words: long>>")


def benchmark_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, in any order."""
    return contaminated(documents(spark, tables_dir), benchmark_of(spark, tables_dir))
