"""Repeaters planted on made-up glasses, wherever grid cells and tiles end."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from defectlens import schemas
from defectlens.operators import repeaters
from defectlens.operators.repeaters import recurring, repeater_sources

DAY = dt.datetime(2026, 10, 6)


def test_recurring_points_equal_all_pairs(monkeypatch):
    monkeypatch.setattr(repeaters, "BLOCK", 50)
    rng = np.random.default_rng(3)
    xy = np.round(np.concatenate([rng.uniform(-40, 40, (200, 2)), rng.normal(0, 4, (100, 2))]), 1)
    glass = rng.integers(0, 30, len(xy))
    near = ((xy[:, None] - xy[None]) ** 2).sum(axis=2).round(6) <= 81
    want = np.array([len(set(glass[row])) for row in near])
    for least in (2, 6, 15):
        assert (recurring(xy, glass, least) == (want >= least)).all()


def _find(spark, places, passed, scattered=0):
    """places: (glass, x, y); passed: (glass, line)."""
    points = [(i, g, None, "A", float(x), float(y), DAY) for i, (g, x, y) in enumerate(places)]
    points += [(1000 + i, f"s{i}", None, "A", 300.0 + 20 * i, -300.0, DAY) for i in range(scattered)]
    points += points[:1] + [(5000, "none", None, "A", None, 1.0, DAY), (5001, "none", None, "A", 1.0, 1.0, None)]
    history = [(g, "M", DAY, "P", line, "COT", "1", f"{line}_U", "A", 1.0, None, DAY) for g, line in passed]
    history += [(g, "M", DAY, "P", "slots", "CST_SLOT", "1", "slot", "A", 1.0, None, DAY) for g, _ in passed]
    return repeater_sources(spark.createDataFrame(history, schemas.HISTORY), spark.createDataFrame(points, schemas.POINTS)).collect()


def test_a_repeater_on_a_corner_of_four_tiles_is_one(spark):
    """Four glasses have a point just beside the corner, each in another tile; eight more have none near it."""
    corner = [(f"g{i}", 180 + dx, 180 + dy) for i, (dx, dy) in enumerate([(1, 1), (-1, 1), (1, -1), (-1, -1)])]
    row, = _find(spark, corner, [(f"g{i}", "bad") for i in range(4)] + [(f"s{i}", "bad" if i < 2 else "good") for i in range(8)], scattered=8)
    assert (row.CODE, row.WEEK, row.FIRST_POINT_ID, row.GLASSES, row.TOTAL_GLASSES) == ("A", "2026-41", 0, 4, 12)
    assert (row.X, row.Y) == (180, 180) and (row.SOURCE, row.LIFT) == ("bad", pytest.approx(0.75))


def test_chains_carriers_and_gates(spark):
    """Two places 9 mm apart are one repeater, at 9.1 mm two; a glass near one that doesn't recur itself is a carrier."""
    chain = [(f"g{i}", 0, 0) for i in range(3)] + [(f"h{i}", 5.4, 7.2) for i in range(3)]
    row, = _find(spark, chain, [])
    assert (row.GLASSES, row.TOTAL_GLASSES, row.SOURCE, row.LIFT) == (6, 6, None, None)
    apart = [(f"g{i}", 0, 0) for i in range(3)] + [(f"h{i}", 9.1, 0) for i in range(3)]
    assert sorted((r.FIRST_POINT_ID, r.GLASSES) for r in _find(spark, apart, [])) == [(0, 3), (3, 3)]
    beside = [(f"g{i}", 0, 0) for i in range(4)] + [("edge", 9, 0), ("far", 18, 0)]
    everyone = [(f"g{i}", 0, 0) for i in range(3)] + [("edge", 9, 0)]
    row, = _find(spark, beside, [("edge", "L")])
    assert (row.GLASSES, row.SOURCE, row.LIFT) == (6, "L", pytest.approx(1 / 6))
    assert _find(spark, everyone, []) == []
    row, = _find(spark, everyone, [], scattered=9)
    assert (row.GLASSES, row.X) == (4, 9 / 4)
