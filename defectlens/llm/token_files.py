"""Token files: documents as token ids, compressed with a static range asymmetric numeral system (rANS).

A file is a Parquet table, so Spark commits, lists and splits it on any storage. Each row is a segment of
consecutive documents and holds

* part, segment: their order gives the order of documents;
* doc_ids, lengths (tokens with the end id), tokens (their sum);
* table: the frequency table that all blocks of the segment share, for each id that occurs its distance
  from the previous one and its frequency, which sum to 2 ** SCALE; uint32 pairs, deflated;
* states, offsets, checksums: for each block of BLOCK ids, where decoding starts (state, uint64; place in
  words, uint32) and the crc32 of its ids. A block needs nothing else, so blocks can be decoded alone or
  side by side;
* words: the blocks' output, uint32, each block's words in the order in which decoding reads them.

The last block of a segment is filled up with its last id. All numbers are little-endian.
"""

from __future__ import annotations

import os
import sys
import uuid
import zlib
from array import array
from string import punctuation
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from defectlens.llm.common import documents, slices
from defectlens.session import checkpoint_dir

SCALE, BLOCK = 20, 1024
#: A segment is closed once it has this many ids.
SEGMENT = 4_000_000
#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000
LOWEST = np.uint64(2**31)
#: The byte-level alphabet: a printable Latin-1 byte stands for itself, the others follow from U+0100 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
#: Words that tell whether a tokenizer reads letters and marks apart.
PROBES = ("Straße,", "ÉTÉ...", "don", "WORD!?", "łódź)")
SCHEMA = "part int, segment int, doc_ids array<long>, lengths array<long>, tokens long, table binary, states binary, offsets binary, checksums binary, words binary"


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids that occur and their frequencies, at least 1 each, scaled to a sum of 2 ** SCALE."""
    counts = np.bincount(ids)
    present = np.flatnonzero(counts)
    scaled = 1 + counts[present] * (2**SCALE - len(present)) // len(ids)
    scaled[counts[present].argmax()] += 2**SCALE - scaled.sum()
    return present.astype(np.uint32), scaled.astype(np.uint64)


def encode(ids: np.ndarray) -> dict[str, bytes]:
    """table, states, offsets, checksums and words of a segment's ids (uint32, at least one)."""
    present, freq = frequencies(ids)
    below = np.cumsum(freq) - freq
    blocks = np.pad(ids, (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    rank = np.zeros(int(present[-1]) + 1, np.uint32)
    rank[present] = np.arange(len(present))
    symbols = rank[blocks.T]  # a row for each step, a column for each block
    state, out, lanes = np.full(len(blocks), LOWEST), [], []
    for step in symbols[::-1]:
        f = freq[step]
        full = np.flatnonzero(state >= f << np.uint64(63 - SCALE))
        out.append(state[full].astype(np.uint32))
        lanes.append(full)
        state[full] >>= np.uint64(32)
        whole = state // f
        state = (whole << np.uint64(SCALE)) + (state - whole * f) + below[step]
    # Small integers are sorted by radix.
    lane, words = np.concatenate(lanes[::-1]).astype(np.min_scalar_type(len(blocks))), np.concatenate(out[::-1])
    return {
        "table": zlib.compress(np.column_stack([np.diff(present, prepend=np.uint32(0)), freq.astype(np.uint32)]).tobytes(), 1),
        "states": state.tobytes(),
        "offsets": np.searchsorted(lane[order := np.argsort(lane, kind="stable")], np.arange(len(blocks))).astype(np.uint32).tobytes(),
        "checksums": np.array([zlib.crc32(b) for b in blocks], np.uint32).tobytes(),
        "words": words[order].tobytes(),
    }


def decode(row: dict, blocks: slice = slice(None)) -> np.ndarray:
    """The ids of a segment, or of some of its blocks. Raises ValueError if a checksum doesn't hold."""
    table = np.frombuffer(zlib.decompress(row["table"]), np.uint32).reshape(-1, 2)
    present, freq = np.cumsum(table[:, 0], dtype=np.uint32), table[:, 1].astype(np.uint64)
    below, symbol = np.cumsum(freq) - freq, np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(int))
    state = np.frombuffer(row["states"], np.uint64)[blocks].copy()
    place, words = np.frombuffer(row["offsets"], np.uint32)[blocks].astype(np.int64), np.frombuffer(row["words"], np.uint32)
    out = np.empty((BLOCK, len(state)), np.uint32)
    for i in range(BLOCK):
        slot = state & np.uint64(2**SCALE - 1)
        s = symbol[slot]
        out[i] = s
        state = freq[s] * (state >> np.uint64(SCALE)) + slot - below[s]
        low = np.flatnonzero(state < LOWEST)
        state[low] = state[low] << np.uint64(32) | words[place[low]]
        place[low] += 1
    ids = present[np.ascontiguousarray(out.T)]
    if [zlib.crc32(b) for b in ids] != np.frombuffer(row["checksums"], np.uint32)[blocks].tolist():
        raise ValueError(f"damaged block in part {row.get('part')}, segment {row.get('segment')}")
    return ids.reshape(-1)[: row["tokens"] - BLOCK * (blocks.start or 0)]


class WordIds(dict):
    """Word (UTF-8) -> its ids as uint32 bytes; asks the tokenizer for words that it doesn't remember.

    Most new words are Latin letters with marks behind them. A tokenizer that reads text in lower case, splits
    letters from marks and has a byte-level alphabet gives such a word the ids of its letters, then those of its
    marks. Its model is asked for the letters directly, which takes a quarter of the time of a whole encoding.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.splits_marks = self.tokenizer.model, True
        self.splits_marks = all(self[w.encode()] == self.encoded(w) for w in PROBES)
        self.clear()

    def encoded(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = word.decode("utf-8", "replace")
        letters = text.lower().rstrip(punctuation)
        if not (self.splits_marks and letters.isalpha() and max(letters) < "\u0180"):
            ids = self.encoded(text)
        elif letters == text:
            ids = array("I", [t.id for t in self.model.tokenize(word.decode("latin-1").translate(BYTE_LETTERS))]).tobytes()
        else:
            marks = text[len(text.rstrip(punctuation)) :]
            ids = self[letters.encode()] + (self[marks.encode()] if marks else b"")
        self[word] = ids
        return ids


def word_ids(path: str) -> WordIds:
    """A worker process serves many tasks; it keeps its words from one to the next."""
    kept = sys.modules.setdefault("_kept_word_ids", ModuleType("_kept_word_ids"))
    if path not in vars(kept):
        vars(kept)[path] = WordIds(path)
    return vars(kept)[path]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes ``docs`` (doc_id, text) as a token file at ``path``, by ascending doc_id, null first.

    ``tokenizer`` is a file of the tokenizers library, present on all executors, whose tokens never span
    white space and drop it: texts are encoded word by word. ``end_id`` ends each document; a null text
    has only that.
    """

    def segments(batches):
        ids_of, end = word_ids(tokenizer), np.uint32(end_id).tobytes()
        part, number, doc_ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def segment():
            ids = np.frombuffer(b"".join(texts), np.uint32)
            row = {"part": part, "segment": number, "doc_ids": doc_ids, "lengths": [len(t) // 4 for t in texts], "tokens": len(ids)} | encode(ids)
            return pa.RecordBatch.from_pylist([row], kinds)

        for batch in slices(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                texts.append(b"".join([*map(ids_of.__getitem__, (text or "").encode().split()), end]))
                size += len(texts[-1]) // 4
                if size >= SEGMENT:
                    yield segment()
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if texts:
            yield segment()

    i, b, many = pa.int32(), pa.binary(), pa.list_(pa.int64())
    kinds = pa.schema({"part": i, "segment": i, "doc_ids": many, "lengths": many, "tokens": pa.int64(), "table": b, "states": b, "offsets": b, "checksums": b, "words": b})
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (uint32 bytes) of a token file."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    # One narrow row for each segment of millions of ids.
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.select("part", "segment", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def texts(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = decode(row), np.cumsum(row["lengths"])
                cuts = list(zip(ends - row["lengths"], ends))
                for i in range(0, len(cuts), 2000):
                    some = cuts[i : i + 2000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][i : i + 2000], pa.int64()), pa.array([row["start"] + int(a) for a, _ in some], pa.int64()), pa.array([int(b - a) for a, b in some], pa.int64()), pa.array([ids[a:b].tobytes() for a, b in some], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return rows.join(F.broadcast(starts), ["part", "segment"]).mapInArrow(texts, "doc_id long, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as a token file in the shared folder and returns each one's place and checksum, read back."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens-{uuid.uuid4().hex}"
    write_tokens(documents(spark, tables_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
