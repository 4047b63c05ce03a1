"""Unit combinations and similar requests against plain comparisons of everything. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from itertools import combinations
from statistics import mean
from defectlens.operators.similar_requests import similar_past_requests


def test_blocks_of_requests_give_the_same_ranks(spark):
    rng = random.Random(4)
    zones = [[float(rng.choice([0, 0, 0, 1, 2])) for _ in range(36)] for _ in range(6)]
    rows = [(i, rng.randint(0, 9), f"remark {i}", zones[i % 6] if i % 5 else [1.0] + [0.0] * 35) for i in range(40)]
    df = spark.createDataFrame(rows, "request_id long, at long, remark string, zones array<double>")
    want = []
    for i, at, _, mine in rows:
        size = sum(x * x for x in mine)
        earlier = [(-round(sum(x * y for x, y in zip(mine, z)) / (size * sum(y * y for y in z)) ** 0.5, 9), j, r) for j, t, r, z in rows if (t, j) < (at, i)]
        want += [(i, k, j, -s, r) for k, (s, j, r) in enumerate(sorted(e for e in earlier if e[0] < 0)[:5], 1)]
    for block in (1000, 7):
        assert sorted(map(tuple, similar_past_requests(df, block=block).collect())) == want
