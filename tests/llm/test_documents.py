"""Document operators against brute force, round trips and hand-made cases. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import subprocess
import sys
import tempfile
import textwrap
import time
import zipfile
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from defectlens.llm import decontamination, licences, mixing, near_duplicates, personal_data, quality, repeated_passages, sharding, token_files
from defectlens.llm.common import word_count
from defectlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string, shard string"


def prose(seed: int, words: int = 120) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(["ka", "lo", "mi", "ren", "tu", "sol"]) for _ in range(rng.randint(2, 5))) for _ in range(words)]


def texts() -> dict[int, str | None]:
    a, b = prose(1), prose(2)
    near = [*a]
    near[60] = "changed"
    return {
        1: " ".join(a), 2: " ".join(a), 3: " ".join(near), 4: " ".join(b), 5: " ".join(prose(3, 40) + b[20:90] + prose(4, 40)),
        6: None, 7: "", 8: "  \n ", 9: "one", 10: "One", 11: "one two", 12: " ".join(prose(5, 30_000)), 13: "\x00 ퟿ é ü 漢字\x0b.",
    }


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and very long texts, repeated rows, columns named like results."""
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", None, "x", "y", "z") for i, t in texts().items()]
    return spark.createDataFrame([*rows, rows[0], rows[5], (None, "no id", None, None, None, None, None, None)], SCHEMA)


def test_mix_meets_targets(spark, docs):
    d = docs.withColumn("size", word_count())
    got = mixing.mix_sources(d).collect()
    assert len(got) == docs.count() and sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(d.repartition(5)).collect()))
    total = sum(r["size"] for r in got)
    for source in {r.source for r in got}:
        rows = [r for r in got if r.source == source]
        assert sum(r["size"] for r in rows) == rows[0].source_size
        assert sum(r.taken for r in rows) == pytest.approx(rows[0].target, rel=0.02, abs=3)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(total)
    assert all(r.taken <= 3 * r["size"] and r.taken == sum(s.words for s in r.spans) for r in got)


def test_apportionment_gives_blocks_by_highest_quotients(spark):
    targets = spark.createDataFrame([(1, "a", 5, 10_000, 5300.0), (2, "b", 5, 10_000, 2400.0), (3, "c", 5, 10_000, 2300.0)], "no int, source string, docs long, source_size long, target double")
    ends = {r.no: r.ends for r in mixing.shard_quotas(targets, shards=7, block_words=11).collect()}
    block, want = 11, Counter()
    quotients = sorted(((-t / (2 * k + 1), n) for n, t in ((1, 5300.0), (2, 2400.0), (3, 2300.0)) for k in range(1000)))
    for shard in range(7):
        want = Counter(n for _, n in quotients[: int(10_000 / block * (shard + 1) / 7)])
        assert {n: e[shard] for n, e in ends.items()} == dict(want)


def test_near_duplicates_equal_brute_force(docs):
    for size in (2, 5):
        got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, shingle_words=size, block=2).collect()}
        sets = {}
        for i, t in texts().items():
            w = (t or "").encode().lower().split()
            sets[i] = set(zip(*(w[k:] for k in range(size)))) or ({tuple(w)} if w else set())
        parent = {i: i for i in sets}
        for _ in sets:
            for a, b in combinations(sets, 2):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
        assert {i: got[i].component_id for i in sets} == parent
        assert {i: got[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}
        assert {i for i in sets if got[i].kept} == set(parent.values()) and got[None].kept


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}


def test_shared_passages_are_found_whole(docs):
    got = {(r.doc_id, r.first_word, r.words) for r in repeated_passages.repeated_passages(docs).collect()}
    assert got == {(1, 0, 120), (2, 0, 120), (3, 0, 60), (3, 61, 59), (4, 20, 70), (5, 40, 70)}


def test_passages_with_a_common_end_are_found(spark):
    end = prose(40, 31)
    rows = [(i, " ".join(prose(1000 + i, 40) + prose(5000 + i // 2, 20) + end + prose(9000 + i, 40))) for i in range(80)]
    rows += [(i, " ".join(prose(1000 + i, 40) + end + prose(9000 + i, 40))) for i in range(80, 1500)]
    got = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.also_in) for r in got} == {(i, i ^ 1) for i in range(80)} and all(r.first_word <= 40 and r.first_word + r.words >= 91 for r in got)


def test_shards_hold_whole_groups_and_near_equal_bytes(spark, docs):
    got = sharding.assign_shards(sharding.with_size_and_hash(docs), shards=3).collect()
    assert len(got) == docs.count() and len({(r.shard, r.slot) for r in got}) == len(got)
    for s in range(3):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    assert len({r.shard for r in got if r.doc_id in (1, 2)}) == 1 and len({r.shard for r in got if not r.text}) == 1
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), (F.col("id") % 97 + 1).cast("int")).alias("text")).withColumn("text", F.concat("text", "doc_id"))
    loads = [r[0] for r in sharding.assign_shards(sharding.with_size_and_hash(many), shards=7).groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert max(loads) - min(loads) < 0.01 * sum(loads) / 7 + 350


def test_schedule_takes_the_largest_first():
    assert [p[1:3] for p in sharding.schedule([(("a",), 3, 1), (("b",), 5, 1), (("c",), 4, 2), (("d",), 2, 1)], 2)] == [(0, 0), (1, 0), (1, 2), (0, 1)]


def test_reordered_benchmark_passages_are_found(spark):
    item, other = prose(11, 40), prose(12, 40)
    rows = [
        (1, " ".join(prose(13) + item + prose(14))), (2, " ".join(prose(15) + item[20:] + prose(16, 9) + item[:20])), (3, " ".join(prose(17) + item[:15])),
        (4, " ".join(item).upper().replace(" ", ",  ")), (5, None), (6, ""), (7, " ".join(prose(18, 20_000) + other)), (7, " ".join(prose(18, 20_000) + other)),
    ]
    tests = spark.createDataFrame([(21, " ".join(item)), (22, " ".join(other)), (23, None), (24, "too short"), (22, " ".join(other))], "item_id long, text string")
    got = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), tests).collect()
    assert sorted((r.doc_id, r.item_id, r.covered) for r in got) == [(1, 21, 40), (2, 21, 40), (4, 21, 40), (7, 22, 40)]
    assert sorted(tuple(t) for t in next(r for r in got if r.doc_id == 2).tiles) == [(0, 149, 20), (20, 120, 20)]


def test_copies_of_repetitive_benchmark_items_are_found(spark):
    items = [(1, "7 0 3 " * 130), (2, "a short line that comes again " * 20)]
    docs = [(i, " ".join(prose(20 + i)) + " " + text + " ".join(prose(30 + i))) for i, text in items]
    got = decontamination.contaminated(*(spark.createDataFrame(rows, f"{name} long, text string") for name, rows in (("doc_id", docs), ("item_id", items)))).collect()
    assert sorted((r.doc_id, r.item_id, r.covered) for r in got) == [(1, 1, 390), (2, 2, 120)]


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    file, path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", f"{tempfile.mkdtemp(dir='/tmp')}/tokens"
    token_files.write_tokens(docs, path, file, end_id=1)
    tokenizer, at = Tokenizer.from_file(file), 0
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    for r in got:
        want = np.array([*tokenizer.encode("no id" if r.doc_id is None else texts()[r.doc_id] or "", add_special_tokens=False).ids, 1], np.uint32)
        assert (r.start, r.n_tokens, r.ids) == (at, len(want), want.tobytes())
        at += len(want)


def test_blocks_decode_alone_and_damage_is_noticed():
    ids = np.minimum(np.random.default_rng(1).zipf(1.4, 5000), 49_000).astype(np.uint32)
    row = token_files.encode(ids) | {"tokens": len(ids)}
    assert (token_files.decode(row) == ids).all() and (token_files.decode(row, slice(2, 4)) == ids[2048:4096]).all()
    words = bytearray(row["words"])
    words[100] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode(row | {"words": bytes(words)})


def test_disguised_identifiers_map_back_to_the_source(spark):
    cases = {
        "mail jane.doe@mail.example.com now": [("email", "jane.doe@mail.example.com", False)],
        "write to jane dot doe at example dot com now": [("email", "jane dot doe at example dot com", True)],
        "jаne@exаmple.com": [("email", "jаne@exаmple.com", True)],
        "call plus one five five five two three four five six seven eight": [("phone", "plus one five five five two three four five six seven eight", True)],
        "card 4111 1111 1111 111 one": [("card", "4111 1111 1111 111 one", True)],
        "call plus one one one one one one one one one one": [("phone", "plus one one one one one one one one one one", True)],
        "host 10 dot 0 dot 0 dot 7": [("ip", "10 dot 0 dot 0 dot 7", True)], "card 4242 4242 4242 4242.": [("card", "4242 4242 4242 4242", False)],
        "we met at example.com, one of the two, at the dot": [], "300.1.1.1 and 4242 4242 4242 4243": [], "": [], None: [],
    }
    got = personal_data.personal_data(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    for r, (text, want) in zip(sorted(got), cases.items()):
        assert [(s.kind, text[s.start : s.end], s.disguised) for s in r.spans] == want


def test_places_of_personal_data(spark):
    folder = tempfile.mkdtemp(dir="/tmp")
    rows = [(1, "a@b.example +1 (555) 010-2030 or c at d dot example"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r for r in personal_data.document_personal_data(spark, folder).collect()}
    plain = "email:0:11,phone:12:29"
    assert tuple(got[1]) == (1, 1, 0, 0, 1, hashlib.sha256(plain.encode()).hexdigest(), plain + ",email:33:51")
    assert tuple(got[2]) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_licence_notices(spark):
    rows = [(1, "Some words. Released under the MIT License.\nMore."), (2, "This work is licensed under the GNU General Public License, version 3"), (3, "a license to move"), (4, None), (5, "")]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.sentence_no, r.licence, r.dice) for r in got) == [(1, 1, "MIT", 1.0), (2, 0, "GPL-3.0", 1.0)]


def test_wrapped_licence_texts_are_found(spark):
    folder = Path(licences.__file__).parent / "licence_texts"
    mit, bsd = ((folder / f"{n}.txt").read_text() for n in ("MIT", "BSD-3-Clause"))
    wrapped = "\n".join(f"# {line}" for part in mit.split("\n\n") for line in textwrap.wrap(part, 60))
    rows = [(1, wrapped), (2, textwrap.fill(bsd, 70)), (3, mit.split("\n\n")[2]), (4, "This tool is licensed under the MIT\nLicense and free"), (5, "one two\n" * 500)]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    names = {i: [r.licence for r in sorted(got, key=lambda r: r.sentence_no) if r.doc_id == i] for i in range(1, 6)}
    assert len(names[1]) == 3 and all("MIT" in n for n in names[1]) and names[3] == names[4] == ["MIT"] and not names[5]
    assert "BSD-3-Clause" in names[2] and all("BSD-3-Clause" in n for n in names[2]) and len(names[2]) == 5


def test_repeat_words_equal_plain_count():
    rng = random.Random(5)
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 14))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.repeat_words(words) == len(inside)


def test_forest_rejects_odd_documents(spark):
    good = [(i, " ".join(prose(i + 100))) for i in range(60)]
    bad = [(i + 100, " ".join(w.upper() + "$$$" for w in prose(i + 300))) for i in range(20)]
    docs = spark.createDataFrame([*good, *bad, (900, None), (901, "short")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100), 0) for i in [*range(0, 60, 2), *range(100, 110)]], "doc_id long, quality int, toxic int")
    got = quality.measured(docs, *quality.quality_forest(docs, labels)).where("kept").collect()
    assert {r.doc_id for r in got} == set(range(60))


def test_pipeline_stages_keep_the_columns_of_documents(spark, docs):
    folder = tempfile.mkdtemp(dir="/tmp")
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (4, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(prose(2)))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = stage(spark, docs, folder)
        ids.append(sorted({r.doc_id for r in docs.select("doc_id").collect()}))
    assert ids[1:3] == [[1, 4, 5, 12], [1, 12]]  # 3 is near 1; 4 and 5 hold most of the benchmark item
    assert ids[3] == ids[4] and {"shard", "slot"} < set(docs.columns)


def test_leaks_without_an_id_are_dropped(spark):
    folder, item, other = tempfile.mkdtemp(dir="/tmp"), " ".join(prose(50)), " ".join(prose(51))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, other), (None, None), (1, item), (2, other)], "doc_id long, text string")
    assert {tuple(r) for r in corpus_pipeline.drop_leaks(spark, docs, folder).collect()} == {(None, other), (None, None), (2, other)}


def test_long_repetitive_texts_end(spark):
    """A text of a megabyte takes seconds, whatever it repeats. The texts are made up."""
    texts = ["a dot " * 170_000, "a at " * 200_000, " " * 1_000_000 + "x", "jane (at) " * 100_000, "a dot b at " * 90_000, "plus one two " * 80_000]
    began = time.monotonic()
    for text in texts:
        personal_data.disguised(text, personal_data.identifiers(text))
    assert time.monotonic() - began < 60
    notice = "Released under the MIT License. Some other words follow it here. "
    rows = [(1, notice * 500), (2, "Released under the MIT License. " * 1000)]
    got = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).groupBy("doc_id", "licence").count().collect()
    assert sorted(map(tuple, got)) == [(1, "MIT", 500), (2, "MIT", 1000)]


def test_equal_hashes_without_a_common_run_end(monkeypatch):
    """Sums of words that come in another order are equal here, so that every search meets false matches."""
    monkeypatch.setattr(decontamination, "BASE", 1)
    item, doc = (np.array(words, np.uint64) for words in ([1, 2, 3, 4, 5, 6, 9, 9], [6, 5, 4, 3, 2, 1, 9, 9]))
    assert decontamination.tiles(item, doc, 2) == [(6, 6, 2)]


def test_disguises_are_found_whatever_else_the_text_holds():
    """Made-up addresses."""
    cases = {
        "jane { at } example.com": "jane@example.com", "jane at mail dot example dot com, or at home": "jane@mail.example.com", "a.b [at] c (dot) org": "a.b@c.org",
        "jane dot doe at example dot com": "jane.doe@example.com", "jаne@example.com": "jane@example.com", "ктм@example.com": "ktm@example.com",
        "meet at noon. dot": None, "look at example.com": None,
    }
    for text, want in cases.items():
        found = [value for *_, value in personal_data.disguised(text, personal_data.identifiers(text))]
        assert found == ([want] if want else []), text


def test_licence_texts_come_with_a_zipped_package(tmp_path):
    root = Path(licences.__file__).parents[2]
    with zipfile.ZipFile(tmp_path / "package.zip", "w") as z:
        for f in (root / "defectlens").rglob("*"):
            if f.suffix in (".py", ".txt"):
                z.write(f, f.relative_to(root))
    code = "from defectlens.llm import licences as l; print(l.__file__, len(l.licence_paragraphs()))"
    out = subprocess.run([sys.executable, "-c", code], env={**os.environ, "PYTHONPATH": str(tmp_path / "package.zip")}, cwd=tmp_path, capture_output=True, text=True, check=True).stdout.split()
    assert "package.zip" in out[0] and int(out[1]) == len(licences.licence_paragraphs()) > 400
