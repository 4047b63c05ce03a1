"""Approximate queries stay inside their error bounds; clusters match a brute-force search.

Exact values come from DuckDB over the same tables or from plain Python.
"""

from __future__ import annotations

import math

import pytest

from defectlens import catalog
from defectlens.reference_sql import oracle_statements
from tests.oracle import duck


def test_distinct_glasses_within_five_percent(spark, sf001):
    got = catalog.approx_distinct_glasses_weekly(spark, sf001).toPandas()
    exact = duck(sf001).execute(oracle_statements()["weekly_line_dpu"]).df()
    keys = ["MODEL", "CODE", "PROCESS", "LINE", "WEEK"]
    j = exact.merge(got, on=keys, how="outer", indicator=True)
    assert (j["_merge"] == "both").all()
    err = (j["APPROX_GLASSES"] - j["LINE_GLASS"]).abs() / j["LINE_GLASS"]
    assert (err <= 0.05).mean() >= 0.95
    assert (err <= 0.15).all()


def test_unit_quantiles_within_one_percent_of_rank(spark, sf001):
    got = catalog.approx_unit_dpu_quantiles(spark, sf001).toPandas()
    values = duck(sf001).execute("""
        WITH h AS (SELECT *, CASE WHEN isnan(defect_qty) THEN NULL ELSE defect_qty END AS qty FROM glass_history
                   WHERE machine IS DISTINCT FROM 'CST_SLOT' AND line IS NOT NULL)
        SELECT model, process, line, machine_id, code, list(q ORDER BY q) AS vals FROM (
          SELECT model, process, line, machine_id, code, glass_id, avg(qty) AS q FROM h GROUP BY ALL)
        WHERE q IS NOT NULL GROUP BY ALL""").df()
    j = values.merge(got, left_on=["model", "process", "line", "machine_id", "code"],
                     right_on=["MODEL", "PROCESS", "LINE", "MACHINE_ID", "CODE"], how="outer", indicator=True)
    assert (j["_merge"] == "both").all()
    for _, row in j.iterrows():
        vals = list(row["vals"])
        n = len(vals)
        assert row["GLASSES"] == n
        for p, col in ((0.5, "P50"), (0.9, "P90"), (0.99, "P99")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (row[col], p, n)


def test_top_cells_within_bounds(spark, sf001):
    got = catalog.approx_top_defect_cells(spark, sf001).toPandas()
    exact = duck(sf001).execute("""
        SELECT code, CAST(floor((def_pnt_x + 900) / 18) AS INTEGER) AS x, CAST(floor((def_pnt_y + 750) / 15) AS INTEGER) AS y,
               count(DISTINCT point_id) AS c
        FROM defect_points WHERE def_pnt_x IS NOT NULL AND def_pnt_y IS NOT NULL GROUP BY ALL""").df()
    for code, e in exact.groupby("code"):
        t = e["c"].sum()
        g = got[got["CODE"] == code]
        counts = dict(zip(zip(e["x"], e["y"]), e["c"]))
        ordered = sorted(e["c"], reverse=True)
        if len(ordered) < 20:
            assert len(g) == len(ordered)
            assert all(counts[(r.MICRO_GRID_X, r.MICRO_GRID_Y)] == r.APPROX_POINTS for r in g.itertuples())
            continue
        kth = ordered[19]
        assert len(g) == 20 and sorted(g["RANK"]) == list(range(1, 21))
        listed = {(r.MICRO_GRID_X, r.MICRO_GRID_Y) for r in g.itertuples()}
        for r in g.itertuples():
            assert abs(r.APPROX_POINTS - counts[(r.MICRO_GRID_X, r.MICRO_GRID_Y)]) <= 0.01 * t
            assert counts[(r.MICRO_GRID_X, r.MICRO_GRID_Y)] >= kth - 0.02 * t
        for cell, c in counts.items():
            if c > kth + 0.02 * t:
                assert cell in listed


def _components(cells: dict) -> list[list[tuple[int, int]]]:
    seen, out = set(), []
    for start in sorted(cells):
        if start in seen:
            continue
        stack, comp = [start], []
        seen.add(start)
        while stack:
            x, y = stack.pop()
            comp.append((x, y))
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    nb = (x + dx, y + dy)
                    if nb in cells and nb not in seen:
                        seen.add(nb)
                        stack.append(nb)
        out.append(comp)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cell_clusters_match_a_flood_fill(spark, scale):
    from tests.conftest import data_dir

    folder = data_dir(scale)
    got = catalog.cell_cluster_components(spark, folder).toPandas()
    cells = duck(folder).execute("""
        WITH p AS (SELECT DISTINCT point_id, code, def_pnt_x, def_pnt_y, ts FROM defect_points
                   WHERE def_pnt_x IS NOT NULL AND def_pnt_y IS NOT NULL AND ts IS NOT NULL)
        SELECT code, strftime(ts, '%G-%V') AS week, CAST(floor((def_pnt_x + 900) / 18) AS INTEGER) AS x,
               CAST(floor((def_pnt_y + 750) / 15) AS INTEGER) AS y, count(*) AS c
        FROM p GROUP BY ALL HAVING count(*) >= 3""").df()
    want = []
    for (code, week), g in cells.groupby(["code", "week"]):
        cmap = {(int(r.x), int(r.y)): int(r.c) for r in g.itertuples()}
        for comp in _components(cmap):
            ax, ay = min(comp)
            want.append((code, week, ax, ay, len(comp), sum(cmap[c] for c in comp), min(c[0] for c in comp),
                         max(c[0] for c in comp), min(c[1] for c in comp), max(c[1] for c in comp)))
    have = sorted(tuple(int(v) if not isinstance(v, str) else v for v in r) for r in got.itertuples(index=False))
    assert have == sorted(want)
    assert len(want) > 0
