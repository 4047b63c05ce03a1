"""Drifts planted on a made-up unit."""

from __future__ import annotations

import datetime as dt

from defectlens import schemas
from defectlens.operators.drift import unit_drift_episodes

FIRST = dt.datetime(2026, 10, 5, 8)


def _history(spark, unit_quantities):
    """One glass a day at the unit and one without defects at another; every row is delivered twice."""
    rows = []
    for day, q in enumerate(unit_quantities):
        ts = FIRST + dt.timedelta(days=day)
        rows += [(f"a{day}", "M", ts, "P", "L", "COT", "1", "U1", "A", q, None, ts), (f"b{day}", "M", ts, "P", "L", "COT", "2", "U2", "A", 0.0, None, ts)]
    return spark.createDataFrame(rows + rows, schemas.HISTORY)


def _found(spark, quantities):
    return [(r.MACHINE_ID, (r.START_DAY - FIRST.date()).days, (r.ALARM_DAY - FIRST.date()).days, (r.PEAK_DAY - FIRST.date()).days, r.PEAK)
            for r in unit_drift_episodes(_history(spark, quantities)).collect() if r.MACHINE_ID == "U1"]


def test_a_drift_without_an_odd_day_raises_an_alarm(spark):
    """Normal days swing by one spread; later days lie only about 1.5 spreads above the mean."""
    normal = [1.0, 3.0] * 14
    assert _found(spark, normal + [2.0] * 20) == []
    (unit, start, alarm, peak, height), = _found(spark, normal + [2.0] * 5 + [3.5] * 12 + [0.0] * 20)
    assert (unit, start, peak) == ("U1", 33, 44) and 33 < alarm < 44 and height > 8


def test_episodes_end_at_zero_and_one_may_still_be_open(spark):
    normal, high, low = [1.0, 3.0] * 14, [6.0] * 4, [0.0] * 10
    found = sorted(_found(spark, normal + high + low + high))
    assert [row[1] for row in found] == [28, 42] and found[0][4] == found[1][4]


def test_units_without_enough_normal_days_or_spread_give_nothing(spark):
    assert _found(spark, [1.0, 3.0] * 13 + [1.0]) == []
    assert _found(spark, [2.0] * 28 + [9.0] * 9) == []
    assert unit_drift_episodes(spark.createDataFrame([], schemas.HISTORY)).collect() == []
