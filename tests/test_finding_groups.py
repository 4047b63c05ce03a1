"""Groups of findings against plain sets of glasses, on made-up tables that hold findings of every detector."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

import pytest
from pyspark.sql import functions as F

from defectlens import schemas
from defectlens.operators.finding_groups import finding_groups
from defectlens.operators.maps import finding_glasses, place_glasses, target_glasses
from defectlens.operators.quality import NOREAD_GLASS
from defectlens.operators.screening import screen
from defectlens.sources import Tables
from tests.synthetic import write_tables

KEY = ["MODEL", "CODE", "PROCESS", "LINE", "MACHINE_ID", "LOGIC", "WINDOW"]


def _plain(keys, glasses):
    """Rows by comparing every two findings."""
    group = {k: k for k in keys}
    for _ in keys:
        for a, b in itertools.combinations(keys, 2):
            small = min(len(glasses[a]), len(glasses[b]))
            if a[:2] == b[:2] and small and 5 * len(glasses[a] & glasses[b]) >= 4 * small:
                group[a] = group[b] = min(group[a], group[b])
    firsts = sorted(set(group.values()))
    members = {f: [k for k in keys if group[k] == f] for f in firsts}
    return {k: (len(glasses[k]), firsts.index(group[k]) + 1, len(members[group[k]]), len(set().union(*(glasses[m] for m in members[group[k]])))) for k in keys}


def test_groups_equal_plain_sets(spark):
    folder = write_tables(tempfile.mkdtemp(prefix="made-up-tables-", dir="/tmp"))
    history = Tables(spark, folder).history()
    findings = spark.createDataFrame(screen(history).collect(), schemas.FINDINGS)
    rows = findings.collect()
    keys = [tuple(r[k] for k in KEY) for r in rows]
    requests = [(i, k[0], k[2], k[1], k[3], k[4], k[6]) for i, k in enumerate(keys)]
    requests = spark.createDataFrame(requests, "request_id long, model string, process string, code string, line string, machine_id string, window_label string")
    glasses = {k: set() for k in keys}
    for r in finding_glasses(requests, history).where(F.col("GLASS_ID") != NOREAD_GLASS).collect():
        glasses[keys[r.REQUEST_ID]].add(r.GLASS_ID)
    got = finding_groups(findings, history).collect()
    assert len(got) == len(rows) and len({r.GROUP_NO for r in got}) > 1
    want = _plain(keys, glasses)
    assert {tuple(r[k] for k in KEY): (r.GLASSES, r.GROUP_NO, r.GROUP_FINDINGS, r.GROUP_GLASSES) for r in got} == want


@pytest.mark.parametrize("placeholder", [False, True])
def test_findings_without_glasses_stay_alone(spark, placeholder):
    day = dt.datetime(2026, 10, 6)
    rows = [(NOREAD_GLASS, "M", day, "P", "L", "COT", "1", "U", "A", 1.0, None, day)] if placeholder else []
    findings = [("LINE", "M", "P", line, line, "A", "L01", "01W", 30, 1.0, "Med", "") for line in ("L", "K")]
    got = finding_groups(spark.createDataFrame(findings, schemas.FINDINGS), spark.createDataFrame(rows, schemas.HISTORY)).collect()
    assert sorted((r.LINE, r.GLASSES, r.GROUP_NO, r.GROUP_FINDINGS, r.GROUP_GLASSES) for r in got) == [("K", 0, 1, 1, 0), ("L", 0, 2, 1, 0)]


def test_windows_repeat_no_glasses_of_a_place(spark):
    day = dt.datetime(2026, 10, 6)
    history = spark.createDataFrame([(str(i), "M", day - dt.timedelta(days=i), "P", "L", "COT", "1", "U", "A", 1.0, None, day) for i in range(10)], schemas.HISTORY)
    targets = spark.createDataFrame([("M", "P", "A", "LINE", "L", days) for days in (7, 14)], "model string, process string, code string, KIND string, MATCH string, DAYS int")
    for few in (True, False):
        assert place_glasses(targets, history, day, few).count() == 10
        assert sorted(r["count"] for r in target_glasses(targets, history, day, few).groupBy("DAYS").count().collect()) == [7, 10]
