"""Small made-up inputs whose expected rows were worked out by hand."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from defectlens import schemas
from defectlens.operators import change, flow, maps, periods, ranking, screening
from defectlens.sources.tables import read_history

DAY = dt.datetime(2026, 11, 30, 8)


def table(spark, schema, rows):
    """Rows given as dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def glasses(code, count, qty, line="L1", ts=DAY, machine="COT", no="1", process="ETCH", first=0):
    """One history row for each of ``count`` glasses; ``qty`` is a number or a function of the glass number."""
    return [
        {"glass_id": f"{line}{no}{i}", "model": "M", "ts": ts, "process": process, "line": line, "machine": machine, "machine_no": no,
         "machine_id": f"{line}_{machine}{no}", "code": code, "defect_qty": float(qty(i) if callable(qty) else qty)}
        for i in range(first, first + count)
    ]


def by_code(findings):
    """The one-week findings, which must be one for each code."""
    rows = findings.where("WINDOW = '01W'").collect()
    assert len({r.CODE for r in rows}) == len(rows)
    return {r.CODE: r for r in rows}


def test_line_detector_around_its_gates(spark):
    rows = glasses("ENOUGH", 30, 4) + glasses("ENOUGH", 170, 0, "L2")
    rows += glasses("FEW", 29, 4) + glasses("FEW", 171, 0, "L2")
    rows += glasses("GAP51", 30, 0.6) + glasses("GAP51", 170, 0, "L2")
    rows += glasses("GAP43", 30, 0.5) + glasses("GAP43", 170, 0, "L2")
    got = by_code(screening.line_zscore(table(spark, schemas.HISTORY, rows)))
    assert set(got) == {"ENOUGH", "GAP51"}
    # Mean 0.6, variance (30 * 3.4^2 + 170 * 0.6^2) / 199 = 2.0503, z = 3.4 / 1.4319.
    r = got["ENOUGH"]
    assert (r.MACHINE_ID, r.DATACOUNT, r.INDEX, r.LEVEL, r.NOTE) == ("L1", 30, 2.37, "High", "Line DPU 4.00 (Global 0.60)")


def test_unit_detector_around_its_gates(spark):
    rows = glasses("ENOUGH", 30, 4) + glasses("ENOUGH", 170, 0, no="2")
    rows += glasses("FEW", 29, 4) + glasses("FEW", 171, 0, no="2")
    rows += glasses("GAP", 30, 1.1) + glasses("GAP", 170, 0, no="2")  # 1.1 - 0.165 is under 1
    got = by_code(screening.unit_zscore(table(spark, schemas.HISTORY, rows)))
    assert set(got) == {"ENOUGH"}
    r = got["ENOUGH"]
    assert (r.MACHINE_ID, r.DATACOUNT, r.INDEX, r.LEVEL, r.NOTE) == ("L1_COT1", 30, 2.37, "High", "Unit DPU 4.00 (Local 0.60)")


def test_daily_detector_around_its_gates(spark):
    days = [DAY - dt.timedelta(days=d) for d in (2, 1, 0)]
    rows = [r for day, qty in zip(days, (1, 1, 4)) for r in glasses("THREE", 30, qty, ts=day)]
    rows += [r for day, n in zip(days, (30, 30, 29)) for r in glasses("SHORT", n, 1 if day != DAY else 4, ts=day)]
    got = by_code(screening.daily_spike(table(spark, schemas.HISTORY, rows)))
    assert set(got) == {"THREE"}
    # Mean 2, deviation sqrt(3), z = 2 / sqrt(3).
    r = got["THREE"]
    assert (r.DATACOUNT, r.INDEX, r.LEVEL, r.NOTE) == (3, 1.15, "Low", "Max Outlier: 2026-11-30 (Z 1.15, Daily 4.00)")


def test_pair_detector_around_its_gates(spark):
    def pair(code, count, qty, no, first):
        both = glasses(code, count, qty, machine="VCD", process="PHT", no=no, first=first), glasses(code, count, qty, machine="SHP", process="PHT", no=no, first=first)
        return both[0] + both[1]

    rows = pair("ENOUGH", 10, 4, "1", 0) + pair("ENOUGH", 30, 0, "2", 100) + pair("FEW", 9, 4, "1", 0) + pair("FEW", 31, 0, "2", 100)
    got = by_code(screening.pair_zscore(table(spark, schemas.HISTORY, rows)))
    assert set(got) == {"ENOUGH"}
    # Mean 1, variance (10 * 3^2 + 30 * 1^2) / 39 = 3.0769, z = 3 / 1.7541.
    r = got["ENOUGH"]
    assert (r.MACHINE_ID, r.DATACOUNT, r.INDEX, r.LEVEL, r.NOTE) == ("L1_VCD1+SHP1", 10, 1.71, "Low", "Inter. DPU 4.00 (Line 1.00)")


def test_slot_detector_around_its_gates(spark):
    def slots(code, count, qty):
        return [r | {"machine_no": str(i % 20 + 1)} for i, r in enumerate(glasses(code, count, qty, machine="CST_SLOT"))]

    rows = slots("RISING", 60, lambda i: i % 20) + slots("FEW", 59, lambda i: i % 20) + slots("FALLING", 60, lambda i: 20 - i % 20) + slots("FLAT", 60, 1)
    got = by_code(screening.slot_correlation(table(spark, schemas.HISTORY, rows)))
    assert set(got) == {"RISING"}
    r = got["RISING"]
    assert (r.MACHINE_ID, r.DATACOUNT, r.INDEX, r.LEVEL, r.NOTE) == ("L1_CST_SLOT_TREND", 60, 1.0, "High", "Slot Trend Detected (Corr 1.00)")


def test_quantities_skip_null_and_nan(spark):
    rows = [{"glass_id": "G", "model": "M", "code": "C", "ts": DAY, "defect_qty": q} for q in (1.0, float("nan"), None, 3.0)]
    r = screening.glass_quantities(table(spark, schemas.HISTORY, rows)).first().asDict()
    assert sorted(v for v in r.values() if isinstance(v, float)) == [2.0, 3.0, 4.0]


def test_weeks_at_the_turn_of_the_year(spark):
    rows = [{"glass_id": "a", "ts": dt.datetime(2027, 1, 3, 23, 59)}, {"glass_id": "b", "ts": dt.datetime(2027, 1, 4)},
            {"glass_id": "c", "ts": dt.datetime(2027, 1, 4), "week_label": "2026-40"}, {"glass_id": "d"}]
    got = {r.glass_id: r.WEEK for r in periods.with_week(table(spark, schemas.HISTORY, rows)).collect()}
    assert got == {"a": "2026-53", "b": "2027-01", "c": "2026-40", "d": None}


def test_window_bounds(spark):
    at = {"anchor": DAY, "first": dt.datetime(2026, 11, 24), "before": dt.datetime(2026, 11, 23, 23, 59), "week": dt.datetime(2026, 11, 23), "none": None}
    h = table(spark, schemas.HISTORY, [{"glass_id": k, "ts": v} for k, v in at.items()])
    inside = {r.glass_id for r in periods.trailing_windows(h).where("WINDOW = '01W'").collect()}
    assert inside == {"anchor", "first"}
    # A recency bucket reaches one day further back and ends at midnight of the last day.
    got = {r.glass_id: r.RECENCY for r in periods.recency_bucket(h).collect()}
    assert got == {"anchor": "OUT_OF_RANGE", "first": "01W", "before": "01W", "week": "01W", "none": "OUT_OF_RANGE"}


def test_change_of_a_week_and_its_lines(spark):
    week = dt.timedelta(days=7)
    rows = glasses("C", 2, 0, "A", DAY - week) + glasses("C", 2, 1, "B", DAY - week) + glasses("C", 2, 2, "A") + glasses("C", 2, 1, "B")
    found = change.ChangeAnalysis(table(spark, schemas.HISTORY, rows), min_glass=4)
    assert [(r.WINDOW, r.TOTAL_DEFECT, r.TOTAL_GLASS, r.DPU) for r in found.trend.orderBy("WINDOW").collect()] == [("2026-48", 2, 4, 0.5), ("2026-49", 6, 4, 1.5)]
    assert [r.ANALYSIS_NO for r in found.shifts.collect()] == ["M_C_2026-49_VS_2026-48"]
    got = [(r.RANK, r.EXPLAIN_LINE, r.TOTAL_DELTA_DPU, r.LINE_DELTA_CONTRI, r.NOTE) for r in found.explanation.orderBy("RANK").collect()]
    assert got == [(1, "A", 1.0, 1.0, "Line DPU: 0.00 -> 2.00"), (2, "B", 1.0, 0.0, "Line DPU: 1.00 -> 1.00")]
    assert change.ChangeAnalysis(table(spark, schemas.HISTORY, rows), min_glass=5).trend.count() == 0


def test_routes_from_photo_to_oven(spark):
    def row(glass, process, line, qty):
        return {"glass_id": glass, "model": "M", "code": "PLN1-SM", "ts": DAY, "process": process, "line": line, "defect_qty": float(qty)}

    h = table(spark, schemas.HISTORY, [row("G1", "PLN1PHT", "P1", 3), row("G1", "PLN1OVN", "O1", 0), row("G2", "PLN1PHT", "P1", 1)])
    stats = {(r.PHT, r.OVN): (r.TOTAL_DEFECT, r.GLASS_COUNT, r.DPU, r.DELTA) for r in flow.flow_route_stats(h).collect()}
    assert stats == {("P1", "O1"): (3, 1, 3, 0), ("P1", "Unknown"): (1, 1, 1, 0)}
    means = {(r.EQP_TYPE, r.EQP_ID): r.DPU for r in flow.route_flow_analysis(h).collect()}
    assert means == {("PHT", "P1"): 2, ("OVN", "O1"): 3, ("OVN", "Unknown"): 1}


def test_worst_codes_of_the_latest_periods(spark):
    base = {"window_frame": "DATE", "factory": "F", "product": "P", "process_desc": "D"}
    rows = [base | {"period": p, "code": c, "dpu": v} for p, c, v in
            (("2026-11-28", "B", 9.0), ("2026-11-29", "A", 0.5), ("2026-11-30", "A", 0.25), ("2026-11-30", "B", 0.25))]
    r = table(spark, schemas.ROLLUP, rows)
    assert [(x.CODE, x.MEAN_DPU, x.RANK_LABEL) for x in ranking.worst_codes(r).orderBy("CODE").collect()] == [("A", 0.375, "1st"), ("B", 0.25, "2nd")]
    tags = {(x.period, x.code): x.DPU_RANK for x in ranking.tag_worst_codes(r).collect()}
    assert tags == {("2026-11-28", "B"): "ignore", ("2026-11-29", "A"): "1st", ("2026-11-30", "A"): "1st", ("2026-11-30", "B"): "2nd"}


def test_grid_cells(spark):
    points = [(-900.0, -750.0), (0.0, 0.0), (899.9, 749.9), (900.0, 750.0), (None, 0.0)]
    got = maps.dual_grid(spark.createDataFrame(points, "def_pnt_x double, def_pnt_y double")).collect()
    assert [tuple(r)[2:] for r in got[:4]] == [(0, 0, 0, 0, 1), (50, 50, 3, 3, 22), (99, 99, 5, 5, 36), (100, 100, 5, 5, 36)]
    assert got[4].MICRO_GRID_X is None and got[4].MACRO_ID is None


PLAIN = {"N": 1, "POINTS": 40, "PEAK": 2, "PEAK_RANGE_X": 5.0, "PEAK_RANGE_Y": 5.0, "STD_X": 400.0, "STD_Y": 400.0, "RANGE_X": 1000.0, "RANGE_Y": 1000.0,
         "SHARE_LEFT": 0.1, "SHARE_RIGHT": 0.1, "SHARE_LR": 0.2, "SHARE_TOP": 0.1, "SHARE_BOTTOM": 0.1}


@pytest.mark.parametrize("label, change_of", [
    ("Normal", {"POINTS": 0}),
    ("Repeater", {"N": 10, "PEAK": 3}),
    ("Random", {"N": 5, "PEAK": 3}),  # too few glasses for a repeater
    ("Spot", {"STD_X": None}),
    ("Spot", {"PEAK": 30}),
    ("Random", {"PEAK": 29}),
    ("Scratch", {"PEAK": 30, "PEAK_RANGE_X": 15.1}),
    ("Line_Vertical", {"STD_X": 17.9, "RANGE_Y": 751.0}),
    ("Random", {"STD_X": 17.9, "RANGE_Y": 750.0}),
    ("Line_Horizontal", {"STD_Y": 14.9, "RANGE_X": 901.0}),
    ("LR_Side", {"SHARE_LEFT": 0.3, "SHARE_RIGHT": 0.3, "SHARE_LR": 0.6}),
    ("Left", {"SHARE_LEFT": 0.26, "SHARE_LR": 0.36}),
    ("Right", {"SHARE_RIGHT": 0.26, "SHARE_LR": 0.36}),
    ("Top", {"SHARE_TOP": 0.26}),
    ("Bottom", {"SHARE_BOTTOM": 0.26}),
    ("Random", {"SHARE_BOTTOM": 0.25}),
])
def test_pattern_labels(spark, label, change_of):
    row = PLAIN | change_of
    schema = ", ".join(f"{k} {'long' if k in ('N', 'POINTS', 'PEAK') else 'double'}" for k in PLAIN)
    assert spark.createDataFrame([tuple(row.values())], schema).select(maps.pattern_label()).first()[0] == label


@pytest.mark.parametrize("few", [True, False])
def test_points_behind_requests(spark, monkeypatch, few):
    monkeypatch.setattr(maps, "are_few", lambda requests: few)
    h = table(spark, schemas.HISTORY, glasses("C", 2, 1) + glasses("C", 1, 1, no="2", first=5) + glasses("C", 1, 1, "L2") + glasses("C", 1, 1, ts=DAY - dt.timedelta(days=7), first=9))
    points = table(spark, schemas.POINTS, [{"point_id": i, "glass_id": g, "code": "C", "def_pnt_x": 1.0, "def_pnt_y": 1.0} for i, g in enumerate(["L110", "L125", "L210", "L119"])])
    ask = {"model": "M", "process": "ETCH", "code": "C", "line": "L1", "window_label": "01W"}
    requests = table(spark, schemas.REQUESTS, [ask | {"request_id": 1, "machine_id": "L1_COT1"}, ask | {"request_id": 2, "machine_id": "gone"},
                                               ask | {"request_id": 3, "machine_id": "gone", "line": ""}, ask | {"request_id": 4, "machine_id": "L1_COT1", "window_label": "02W"}])
    got = maps.finding_glasses(requests, h).groupBy("REQUEST_ID").agg(F.sort_array(F.collect_list("GLASS_ID"))).collect()
    assert {int(k): v for k, v in got} == {1: ["L110", "L111"], 2: ["L110", "L111", "L125"], 3: ["L110", "L111", "L125", "L210"], 4: ["L110", "L111", "L119"]}
    tagged = maps.map_drilldown(requests, h, points).collect()
    assert sorted((int(r.REQUEST_ID), r.GLASS_ID) for r in tagged) == [(1, "L110"), (2, "L110"), (2, "L125"), (3, "L110"), (3, "L125"), (3, "L210"), (4, "L110"), (4, "L119")]


def test_history_from_delimited_text(spark):
    path = tempfile.mkdtemp(prefix="text-history-", dir="/tmp")
    with open(f"{path}/part.csv", "w") as f:
        f.write("GLASS_ID;MODEL;TIMESTAMP;PROCESS;LINE;MACHINE;MACHINE_NO;MACHINE_ID;CODE;DEF_QTY\n"
                "G1;M;2026-11-30 08:00:00;ETCH;L1;COT;1;L1_COT1;C;2.5\nG2;M;soon;ETCH;L1;COT;1;L1_COT1;C;many\n")
    got = read_history(spark, path, delimiter=";")
    assert got.columns == schemas.HISTORY_COLUMNS
    assert [(r.glass_id, r.ts, r.defect_qty, r.week_label) for r in got.orderBy("glass_id").collect()] == [("G1", DAY, 2.5, None), ("G2", None, None, None)]
