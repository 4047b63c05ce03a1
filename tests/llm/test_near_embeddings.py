"""NN-descent against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np

from defectlens.llm import near_embeddings

SCHEMA = "vec_id long, embedding array<double>, label int, n_links string"


def turned(vector, cosine, rng):
    """A vector that has this cosine with another one."""
    side = rng.standard_normal(len(vector))
    unit = vector / np.linalg.norm(vector)
    side -= side @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


def all_pairs(rows, least):
    """vec_id -> (links, smallest vec_id reachable), by comparing everything."""
    usable = [(i, np.array(v, float) / np.linalg.norm(v), label) for i, v, label, _ in rows if v and None not in v and np.isfinite(v).all() and any(v) and label is not None]
    links = {i: set() for i, *_ in rows}
    for a, x, label in usable:
        links[a] |= {b for b, y, other in usable if a != b and label == other and len(x) == len(y) and x @ y >= least}
    reach = {i: i for i in links}
    for _ in links:
        reach = {i: min([reach[i], *(reach[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), reach[i]) for i in links}


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_embeddings, "BLOCK", 8)  # so that a family takes several blocks
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(16)
    vectors = [rng.standard_normal(16) for _ in range(60)]
    vectors += [turned(centre, 0.99, rng) for _ in range(30)] + [centre] * 5 + [3 * centre]  # more near copies than a list holds
    for cosine in (0.95, 0.94, 0.9, 0.5):
        vectors.append(turned(vectors[3], cosine, rng))
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 4, [1.0] * 4]
    rows = [(i, None if v is None else list(map(lambda x: x if x is None else float(x), v)), 1, "kept out") for i, v in enumerate([*vectors, *odd])]
    rows += [(1000, rows[0][1], 2, None), (1001, rows[0][1], None, None), (1002, rows[0][1], 1, None)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_embeddings.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == all_pairs(rows, 0.93)


def test_missing_ids_and_empty_table(spark):
    df = spark.createDataFrame([(None, [1.0, 0.0], 1, None), (4, [1.0, 0.0], 1, None)], SCHEMA)
    got = sorted(map(tuple, near_embeddings.near_vectors(df).collect()), key=str)
    assert got == [(4, 0, 4, True), (None, 0, None, True)]
    assert near_embeddings.near_vectors(df.where("false")).count() == 0
