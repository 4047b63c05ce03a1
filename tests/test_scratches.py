"""Scratches planted on made-up glasses, and single clauses of unit and summary reports."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from defectlens import schemas
from defectlens.operators.quality import equipment_status_dpu
from defectlens.operators.ranking import rollup_week_shifts
from defectlens.operators.scratches import glass_scratches, neighbour_groups


def test_groups_equal_chains_of_all_pairs():
    xy = np.round(np.random.default_rng(1).uniform(-60, 60, (250, 2)), 1)
    near = ((xy[:, None] - xy[None]) ** 2).sum(axis=2).round(6) <= 81
    reach = np.arange(len(xy))
    for _ in xy:
        reach = np.array([reach[row].min() for row in near])
    groups = neighbour_groups(xy)
    assert {tuple(np.flatnonzero(groups == g)) for g in groups} == {tuple(np.flatnonzero(reach == r)) for r in reach}


def test_planted_scratches(spark):
    rng, rows = np.random.default_rng(7), []

    def plant(glass, angle, points=40, step=5.0, width=0.0, code="A"):
        turn = np.radians(angle)
        along, across = step * np.arange(points), width * rng.uniform(-1, 1, points)
        for x, y in zip(along * np.cos(turn) - across * np.sin(turn), along * np.sin(turn) + across * np.cos(turn)):
            rows.append((len(rows), glass, None, code, float(x), float(y), None))

    for angle in (0, 45, -30, 90):
        plant(f"G{angle}", angle)
    plant("short", 45, points=29)
    plant("apart", 45, step=9.1)
    plant("one place", 0, step=0.0)
    plant("wide", 20, step=1.0, width=8.0)
    rows += [rows[0], (9999, "G0", None, "A", None, 1.0, None)]
    got = {r.GLASS_ID: (r.POINTS, r.LENGTH, r.WIDTH, r.ANGLE) for r in glass_scratches(spark.createDataFrame(rows, schemas.POINTS)).collect()}
    assert got == {f"G{angle}": (40, 195.0, 0.0, pytest.approx(angle, abs=0.001)) for angle in (0, 45, -30, 90)}


def test_a_glass_counts_by_its_first_time_at_the_unit(spark):
    early, since, late = (dt.datetime(2026, 10, day) for day in (5, 6, 7))
    rows = [("G", "M", ts, "P", "L", "COT", "1", "U", code, 1.0, None, None) for ts, code in ((early, "A"), (late, "B"))]
    unit = spark.createDataFrame([("U", "RUN", since)], "machine_id string, status string, status_since timestamp_ntz")
    got = equipment_status_dpu(spark.createDataFrame(rows, schemas.HISTORY), unit).collect()
    assert sorted((r.CODE, r.PERIOD) for r in got) == [("A", "BEFORE"), ("B", "BEFORE")]


def test_a_week_without_quantities_has_no_defects(spark):
    rows = [("F1", "PD", "1", "p", "A", "WEEK", week, q, 10, None) for week, q in (("26-01W", None), ("26-02W", 5.0))]
    got = rollup_week_shifts(spark.createDataFrame(rows, schemas.ROLLUP)).collect()
    assert [(r.PREV_DPU, r.DELTA_DPU) for r in got] == [(0.0, 0.5)]
