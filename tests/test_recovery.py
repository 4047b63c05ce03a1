"""Glass ids taken from the rows of made-up glasses and found again."""

from __future__ import annotations

import datetime as dt

import numpy as np

from defectlens import schemas
from defectlens.operators.quality import NOREAD_GLASS
from defectlens.operators.recovery import recover_glasses

FIRST = dt.datetime(2026, 10, 5)
STEPS = [("P1", "COT", 0), ("P1", "VCD", 5), ("P2", "OVN", 60), ("P3", "COT", 300)]


def _glasses(count=200, minutes=20):
    """Rows of glasses that enter every ``minutes``, with up to a minute of jitter at each machine."""
    rng, rows = np.random.default_rng(4), []
    for g in range(count):
        for process, machine, after in STEPS:
            for code in "AB":
                ts = FIRST + dt.timedelta(minutes=minutes * g + after, seconds=int(rng.integers(0, 60)))
                rows.append((f"G{g:03}", f"M{g % 2}", ts, process, f"{process}_L", machine, "1", f"{process}_{machine}", code, float(g % 3), None, ts))
    return rows


def _recovered(spark, rows):
    return [tuple(r) for r in recover_glasses(spark.createDataFrame(rows, schemas.HISTORY)).collect()]


def test_hidden_ids_are_found_again(spark):
    """At least 80% of the hidden ids, 95% of them right; passes outside the usual deviation stay undecided."""
    rows = _glasses()
    hidden = {(f"G{g:03}", STEPS[g % 4][0]) for g in range(0, 200, 7)}
    unread = [(NOREAD_GLASS, *r[1:]) if (r[0], r[3]) in hidden else r for r in rows]
    truth = {r[1:9]: r[0] for r in rows}
    got = _recovered(spark, unread)
    found = [(r[-1], truth[r[1:9]]) for r in got if r[0] == NOREAD_GLASS]
    given = [pair for pair in found if pair[0]]
    assert len(got) == len(rows) and len(given) >= 0.8 * len(found) and sum(a == b for a, b in given) >= 0.95 * len(given)
    again = _recovered(spark, unread[::-1] + unread)
    assert len(again) == 2 * len(rows) and set(again) == set(got)


def test_rows_that_fit_no_glass_stay_undecided(spark):
    """Nobody lacks the step; another model; no time; no machine; no line."""
    rows, late = _glasses(60), FIRST + dt.timedelta(minutes=20 * 7 + 60)
    odd = [(NOREAD_GLASS, model, ts, "P2", line, machine, "1", "U", "A", 1.0, None, late) for model, ts, line, machine in
           [("M1", late, "P2_L", "OVN"), ("M9", late, "P2_L", "OVN"), ("M1", None, "P2_L", "OVN"), ("M1", late, "P2_L", None), ("M1", late, None, "OVN")]]
    got = _recovered(spark, rows + odd)
    assert len(got) == len(rows) + 5 and [r[-1] for r in got if r[0] == NOREAD_GLASS] == [None] * 5
    assert all(r[-1] == r[0] for r in got if r[0] != NOREAD_GLASS)
    assert [r[-1] for r in _recovered(spark, odd)] == [None] * 5 and _recovered(spark, []) == []
