"""The manifest's digests against a tree built node by node."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from defectlens.llm import manifest as m


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root and, for each leaf, the siblings on its way up."""
    ways, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    ways[leaf].append((i - run[0], [nodes[j] for j in run if j != i]))
        nodes, below = [digest(*(nodes[i] for i in run)) for run in runs], [[leaf for i in run for leaf in below[i]] for run in runs]
    return nodes[0], ways


@pytest.mark.parametrize("leaves", [1, 2, 8, 9, 64, 65, 600])
def test_any_run_of_leaves_proves_itself(leaves):
    digests = [digest(str(i)) for i in range(leaves)]
    root, ways = tree(digests)
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 8]) for i in range(0, len(levels[-1]), 8)])
    for first, end in {(0, leaves), (0, 1), (leaves // 2, leaves), (leaves // 3, leaves // 2 + 1)}:
        needed = m.missing(first, end, leaves)
        assert len(set(needed)) == len(needed)
        assert m.proofs_of_block(first, digests[first:end], leaves, {(k, at): levels[k][at] for k, at in needed}) == (root, ways[first:end])


def test_manifest_equals_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(m, "BLOCK_LEVELS", 1)  # so that blocks need nodes of others
    texts = ["", "Ä", None, "long " * 50_000]
    rows = [(i, "s", lang, i, texts[i % 4], "mine") for lang, n in (("de", 130), (None, 9), ("", 1), ("é", 8)) for i in range(n)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, source string, lang string, n_chars int, text string, root string").repartition(5)
    found = m.manifest(m.document_leaves(docs)).withColumn("folded", m.folded(F.col("leaf"), F.col("proof"))).collect()

    def leaf(doc_id, source, lang, n_chars, text, _):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    groups = {lang: sorted((r[0], leaf(*r)) for r in rows + rows[:3] if r[2] == lang) for lang in (None, "", "de", "é")}
    trees = {lang: tree([d for _, d in g]) for lang, g in groups.items()}
    root, above = tree([t[0] for t in trees.values()])
    want = [(i, lang, d, trees[lang][0], root, way + top) for (lang, g), top in zip(groups.items(), above) for (i, d), way in zip(g, trees[lang][1])]
    got = [(r.key, r.group, r.leaf, r.subroot, r.root, [(s.place, s.others) for s in r.proof]) for r in found]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r.folded for r in found} == {root}
    assert m.manifest(m.document_leaves(docs.where("false"))).count() == 0
