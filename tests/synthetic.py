"""Small, made-up production tables that reach every sample-size gate.

The real test tables are too small for the weekly gate of 300 glasses, the
30-samples-a-day gate and the 60-slot-samples gate. These tables are built
row by row from a seeded generator so that each detector and each weekly
shift has something to find, and they include odd rows on purpose: null
times, lines, machines and slot numbers, NaN quantities, supplied week
labels, the no-read placeholder glass id, exact repeats, text slot numbers,
a unit missing from the registry, points without coordinates and repeated
point rows. All values are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NOREAD = "GL000000000000"
START = dt.datetime(2026, 11, 2)  # a Monday; six weeks of production
WEEKS = 6


def _iso(ts: dt.datetime) -> str:
    y, w, _ = ts.isocalendar()
    return f"{y}-{w:02d}"


def _history(rng: random.Random, nrng: np.random.Generator) -> list[dict]:
    rows = []
    gid = 0

    def glass_rows(model, ts, codes, line_no, vcd, shp, slot, ovn_line, qty_of, week_label=None):
        nonlocal gid
        gid += 1
        glass = f"GL{gid:012d}"
        pht = f"PLN1PHT_L{line_no}"
        machines = [("COT", "1"), ("VCD", str(vcd)), ("SHP", str(shp)), ("DEV", "1"), ("CST_SLOT", str(slot))]
        for code in codes:
            q = float(qty_of(code))
            for i, (m, no) in enumerate(machines):
                t = ts + dt.timedelta(minutes=7 * i)
                mid = f"{pht}_{m}{no}"
                rows.append(dict(glass_id=glass, model=model, ts=t, process="PLN1PHT", line=pht, machine=m,
                                 machine_no=no, machine_id=mid, code=code, defect_qty=q, week_label=week_label,
                                 loaded_at=t + dt.timedelta(minutes=30)))
            if ovn_line is not None:
                t = ts + dt.timedelta(hours=2)
                rows.append(dict(glass_id=glass, model=model, ts=t, process="PLN1OVN", line=f"PLN1OVN_L{ovn_line}",
                                 machine="OVN", machine_no="1", machine_id=f"PLN1OVN_L{ovn_line}_OVN1", code=code,
                                 defect_qty=q, week_label=week_label, loaded_at=t + dt.timedelta(minutes=30)))
        return glass

    # Model MX55A: 330 glasses a week on three lines; line 2 gets worse from week 4,
    # unit VCD3 of line 2 and the pair VCD2+SHP2 carry extra defects, and on line 3
    # the defect count rises with the cassette slot.
    for w in range(WEEKS):
        for i in range(330):
            ts = START + dt.timedelta(days=7 * w, seconds=int(i * 7 * 86400 / 330))
            line = rng.choice([1, 2, 3])
            vcd, shp, slot = rng.choice([1, 2, 3]), rng.choice([1, 2]), rng.randint(1, 24)

            def qty(code, line=line, vcd=vcd, shp=shp, slot=slot, w=w):
                lam = 0.4 if code == "PK-01" else 0.8
                if line == 2 and w >= 3:
                    lam += 1.2
                if line == 2 and vcd == 3:
                    lam += 2.0
                if line == 1 and vcd == 2 and shp == 2:
                    lam += 1.5
                if line == 3:
                    lam += slot / 8.0
                return nrng.poisson(lam)

            label = _iso(ts) if i % 4 == 0 else None
            glass_rows("MX55A", ts, ["PK-01", "MR-03"], line, vcd, shp, slot, rng.choice([1, 2, None, 2]), qty, label)

    # Model MX65B: 40 glasses a day over the last three weeks, all through unit 1 of
    # line 1, with one spike day, so daily unit statistics qualify.
    spike = START + dt.timedelta(days=7 * WEEKS - 5)
    for d in range(21):
        day = START + dt.timedelta(days=7 * (WEEKS - 3) + d)
        for i in range(40):
            ts = day + dt.timedelta(minutes=20 * i)
            lam = 3.5 if day == spike else 0.6 + 0.02 * d
            glass_rows("MX65B", ts, ["PT-07"], 1, 1, 1, rng.randint(1, 24), 1, lambda c, lam=lam: nrng.poisson(lam))

    # Model MT32C: a thin stream of glasses, too few for most gates.
    for i in range(120):
        ts = START + dt.timedelta(hours=8 * i)
        glass_rows("MT32C", ts, ["PK-01"], rng.choice([1, 3]), 1, 2, rng.randint(1, 24), 2,
                   lambda c: nrng.poisson(1.0))

    # Odd rows.
    base = dict(model="MX55A", process="PLN1PHT", line="PLN1PHT_L1", machine="COT", machine_no="1",
                machine_id="PLN1PHT_L1_COT1", code="PK-01", defect_qty=1.0, week_label=None)
    late = START + dt.timedelta(days=7 * WEEKS - 1, hours=23)
    odd = [
        dict(base, glass_id=NOREAD, ts=START + dt.timedelta(days=3), defect_qty=4.0),
        dict(base, glass_id=NOREAD, ts=START + dt.timedelta(days=38), defect_qty=0.0),
        dict(base, glass_id=NOREAD, ts=START + dt.timedelta(days=39), defect_qty=7.0),
        dict(base, glass_id="GL999000000001", ts=None),
        dict(base, glass_id="GL999000000002", ts=late, line=None),
        dict(base, glass_id="GL999000000003", ts=late, machine=None),
        dict(base, glass_id="GL999000000004", ts=late, defect_qty=float("nan")),
        dict(base, glass_id="GL999000000005", ts=late, defect_qty=None),
        dict(base, glass_id="GL999000000006", ts=late, machine="CST_SLOT", machine_no="", machine_id="PLN1PHT_L1_CST_SLOT"),
        dict(base, glass_id="GL999000000007", ts=late, machine="CST_SLOT", machine_no="x7", machine_id="PLN1PHT_L1_CST_SLOTx7"),
        dict(base, glass_id="GL999000000008", ts=late, machine="CST_SLOT", machine_no=None, machine_id="PLN1PHT_L1_CST_SLOT"),
        dict(base, glass_id="GL999000000009", ts=late, machine_id="PLN1PHT_L9_COT1", line="PLN1PHT_L9"),
        dict(base, glass_id="GL999000000010", ts=late + dt.timedelta(minutes=50), week_label="2026-50"),
    ]
    for r in odd:
        r["loaded_at"] = (r["ts"] or late) + dt.timedelta(days=5)
    rows.extend(odd)
    # Exact repeats, stored later like a re-delivery.
    rows.extend(dict(r) for r in rng.sample(rows, len(rows) // 100))
    return rows


def _points(history: list[dict], rng: random.Random) -> list[dict]:
    pts = []
    pid = 0
    seen = set()
    for r in history:
        key = (r["glass_id"], r["code"])
        if key in seen or r["glass_id"] == NOREAD or not r["defect_qty"] or r["defect_qty"] != r["defect_qty"]:
            continue
        seen.add(key)
        n = min(int(r["defect_qty"]), 60)
        for k in range(n):
            pid += 1
            if r["code"] == "MR-03" and k == 0:
                x, y = 455.0 + rng.random() * 10, -120.0 + rng.random() * 10  # one repeating cell
            elif r["code"] == "PT-07":
                x, y = -890.0 + rng.random() * 200, rng.uniform(-740, 740)  # left edge
            else:
                x, y = rng.uniform(-900, 900), rng.uniform(-750, 750)
            t = (r["ts"] or START) + dt.timedelta(hours=3)
            panel = f"{r['glass_id']}-{rng.choice('ABC')}{rng.choice('12')}"
            pts.append(dict(point_id=pid, glass_id=r["glass_id"], panel_id=panel, code=r["code"], def_pnt_x=x,
                            def_pnt_y=y, ts=t))
    # Odd points: no coordinates, outside the nominal glass, no time, repeated rows.
    g = pts[0]["glass_id"]
    for x, y, t in [(None, 10.0, START), (950.0, 0.0, START), (-901.0, 0.0, START), (0.0, 0.0, None)]:
        pid += 1
        pts.append(dict(point_id=pid, glass_id=g, panel_id=None if x is None else f"{g}-A1", code="PK-01",
                        def_pnt_x=x, def_pnt_y=y, ts=t))
    pts.extend(dict(p) for p in pts[:25])
    return pts


def _equipment(history: list[dict]) -> list[dict]:
    units = sorted({(r["machine_id"], r["process"], r["line"], r["machine"], r["machine_no"]) for r in history
                    if r["machine_id"] and r["line"] and r["machine"] and r["machine_no"] is not None})
    out = []
    for i, (mid, proc, line, m, no) in enumerate(units):
        if "L9" in mid:
            continue  # a unit that the registry does not know
        out.append(dict(machine_id=mid, process=proc, line=line, machine=m, machine_no=no,
                        installed_on=dt.date(2025, 1, 1), status=["RUN", "PM", "DOWN"][i % 3],
                        status_since=START + dt.timedelta(days=10 + i)))
    return out


def _requests() -> list[dict]:
    base = dict(requested_at=START + dt.timedelta(days=43), requested_by="eng-a", model="MX55A",
                process="PLN1PHT", code="MR-03", remark=None)
    reqs = [
        dict(base, line="PLN1PHT_L2", machine_id="PLN1PHT_L2_VCD3", logic="L02", level="High", window_label="01W"),
        dict(base, line="PLN1PHT_L2", machine_id="PLN1PHT_L2", logic="L01", level="Med", window_label="02W"),
        dict(base, line="PLN1PHT_L1", machine_id="PLN1PHT_L1_VCD2+SHP2", logic="L04", level="High",
             window_label="03W", code="PK-01"),
        dict(base, line="PLN1PHT_L3", machine_id="PLN1PHT_L3_CST_SLOT_TREND", logic="L05", level="Med",
             window_label="05W"),
        dict(base, line=None, machine_id="PLN1PHT_L7", logic="L01", level="Low", window_label=None),
        dict(base, line="", machine_id="PLN1PHT_L7", logic="L01", level="Low", window_label="06W"),
        dict(base, model="MX65B", code="PT-07", line="PLN1PHT_L1", machine_id="PLN1PHT_L1_DEV1", logic="L03",
             level="High", window_label="04W", remark="x" * 3000),
        dict(base, line="PLN1PHT_L2", machine_id="PLN1PHT_L2_VCD3", logic="L02", level="High", window_label="01W"),
    ]
    return [dict(r, request_id=100 + i) for i, r in enumerate(reqs)]


SCHEMAS = {
    "glass_history": pa.schema([("glass_id", pa.string()), ("model", pa.string()), ("ts", pa.timestamp("us")),
                                ("process", pa.string()), ("line", pa.string()), ("machine", pa.string()),
                                ("machine_no", pa.string()), ("machine_id", pa.string()), ("code", pa.string()),
                                ("defect_qty", pa.float64()), ("week_label", pa.string()),
                                ("loaded_at", pa.timestamp("us"))]),
    "defect_points": pa.schema([("point_id", pa.int64()), ("glass_id", pa.string()), ("panel_id", pa.string()),
                                ("code", pa.string()), ("def_pnt_x", pa.float64()), ("def_pnt_y", pa.float64()),
                                ("ts", pa.timestamp("us"))]),
    "equipment": pa.schema([("machine_id", pa.string()), ("process", pa.string()), ("line", pa.string()),
                            ("machine", pa.string()), ("machine_no", pa.string()), ("installed_on", pa.date32()),
                            ("status", pa.string()), ("status_since", pa.timestamp("us"))]),
    "drill_requests": pa.schema([("request_id", pa.int64()), ("requested_at", pa.timestamp("us")),
                                 ("requested_by", pa.string()), ("model", pa.string()), ("process", pa.string()),
                                 ("code", pa.string()), ("line", pa.string()), ("machine_id", pa.string()),
                                 ("logic", pa.string()), ("level", pa.string()), ("window_label", pa.string()),
                                 ("remark", pa.string())]),
}


def write_tables(folder: str, seed: int = 7) -> str:
    """Write the made-up tables as Parquet files into ``folder``; returns it."""
    rng = random.Random(seed)
    nrng = np.random.default_rng(seed)
    history = _history(rng, nrng)
    tables = {
        "glass_history": history,
        "defect_points": _points(history, rng),
        "equipment": _equipment(history),
        "drill_requests": _requests(),
    }
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder
