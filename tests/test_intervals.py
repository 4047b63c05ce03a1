"""Intervals of findings against plain resampling of made-up glasses, one draw at a time."""

from __future__ import annotations

import datetime as dt

import numpy as np

from defectlens import schemas
from defectlens.operators.intervals import finding_gap_intervals
from defectlens.operators.screening import line_zscore, unit_zscore

DAY = dt.datetime(2026, 10, 6, 8)


def _glasses():
    """(glass, line, quantity): a few glasses pass both lines, with different quantities."""
    rng = np.random.default_rng(5)
    rows = [(f"x{i}", "L1", float(rng.poisson(3))) for i in range(35)] + [(f"y{i}", "L2", float(rng.poisson(1))) for i in range(60)]
    return rows + [(f"x{i}", "L2", float(rng.poisson(2))) for i in range(10)]


def _history(spark, glasses):
    rows = [(g, "M", DAY, "P", line, "COT", "1" if int(g[1:]) % 2 else "2", f"{line}_COT", "A", q, None, DAY) for g, line, q in glasses]
    return spark.createDataFrame(rows, schemas.HISTORY)


def test_limits_lie_where_plain_resampling_puts_them(spark):
    glasses = _glasses()
    found = {(r.LOGIC, r.WINDOW): r for r in finding_gap_intervals(_history(spark, glasses)).collect()}
    row = found["L01", "01W"]
    assert (row.LINE, row.MACHINE_ID, row.GLASSES) == ("L1", "L1", 35) and len(found) == 5

    names = sorted({g for g, _, _ in glasses})
    per_glass = np.zeros((len(names), 4))
    for g, line, q in glasses:
        per_glass[names.index(g)] += [q * (line == "L1"), line == "L1", q, 1]
    rng = np.random.default_rng(6)
    sums = np.stack([per_glass[rng.integers(0, len(names), len(names))].sum(axis=0) for _ in range(20_000)])
    gaps = sums[:, 0] / sums[:, 1] - sums[:, 2] / sums[:, 3]
    assert 0.01 <= (gaps < row.LOW).mean() <= 0.04 and 0.96 <= (gaps < row.HIGH).mean() <= 0.99


def test_same_rows_in_any_order_give_the_same_intervals(spark):
    glasses = _glasses()
    once = finding_gap_intervals(_history(spark, glasses)).toPandas().sort_values("WINDOW").round(9)
    again = finding_gap_intervals(_history(spark, glasses[::-1] + glasses)).toPandas().sort_values("WINDOW").round(9)
    assert once.to_dict("records") == again.to_dict("records")


def test_one_interval_for_each_finding(spark):
    """Units 1 and 2 of a line differ, too: both kinds of findings get an interval."""
    glasses = [(f"u{i}", "L1", 4.0 * (i % 2) + i % 3) for i in range(80)] + [(f"v{i}", "L2", 0.0) for i in range(100, 160)]
    h = _history(spark, glasses)
    got = finding_gap_intervals(h).collect()
    want = line_zscore(h).unionByName(unit_zscore(h)).collect()
    assert {r.LOGIC for r in got} == {"L01", "L02"} and all(r.LOW < r.GAP < r.HIGH for r in got)
    assert sorted((r.LOGIC, r.WINDOW, r.MACHINE_ID, r.GLASSES) for r in got) == sorted((r.LOGIC, r.WINDOW, r.MACHINE_ID, r.DATACOUNT) for r in want)
    assert finding_gap_intervals(spark.createDataFrame([], schemas.HISTORY)).collect() == []
