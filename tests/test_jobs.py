"""Jobs that write tables: as-of backfill, findings register, drill-down of findings, re-runs.

The backfill is held against a brute-force loop that screens the history cut
at each as-of date, one date at a time; the register and the recurrence are
held against plain pandas over the backfill rows; the one-job drill-down is
held against the reference drill-down statement fed with the reference
screening statement.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from defectlens import catalog
from defectlens.operators import screening
from defectlens.reference_sql import oracle_statements
from defectlens.sources import Tables
from tests.oracle import compare, duck
from tests.synthetic import write_tables

KEY = ["LOGIC", "WINDOW", "MODEL", "PROCESS", "LINE", "MACHINE_ID", "CODE"]


@pytest.fixture(scope="module")
def made_up():
    return write_tables(tempfile.mkdtemp(prefix="made-up-tables-", dir="/tmp"))


@pytest.fixture(scope="module")
def backfill(spark, made_up):
    return catalog.screening_backfill_weekly(spark, made_up).toPandas()


def test_backfill_equals_screening_of_each_cut(spark, made_up, backfill):
    h = Tables(spark, made_up).history()
    days = sorted(r["d"] for r in h.where(F.col("ts").isNotNull()).select(F.to_date("ts").alias("d")).distinct()
                  .collect())
    first, last = days[0], days[-1]
    sundays = [first + dt.timedelta(days=k) for k in range(34, (last - first).days + 1)
               if (first + dt.timedelta(days=k)).weekday() == 6]
    assert sundays
    parts = []
    for s in sundays:
        cut = h.where(F.col("ts") < F.lit(dt.datetime.combine(s + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz"))
        parts.append(screening.screen(cut).toPandas().assign(AS_OF=s))
    want = pd.concat(parts)[backfill.columns]
    assert len(backfill) > 0
    problems = compare(backfill, want)
    assert not problems, "\n".join(problems)


def test_recurrence_counts_runs_per_finding(spark, made_up, backfill):
    got = catalog.finding_recurrence(spark, made_up).toPandas()
    g = backfill.groupby(KEY, dropna=False)
    want = pd.DataFrame({
        "RUNS": g["AS_OF"].nunique(),
        "HIGH_RUNS": g.apply(lambda d: d.loc[d["LEVEL"] == "High", "AS_OF"].nunique()),
        "FIRST_AS_OF": g["AS_OF"].min(),
        "LAST_AS_OF": g["AS_OF"].max(),
        "MAX_INDEX": g["INDEX"].max(),
    }).reset_index()
    problems = compare(got, want[got.columns])
    assert not problems, "\n".join(problems)


def test_register_keeps_latest_values_and_marks_vanished_findings(spark, made_up, backfill):
    got = catalog.findings_upsert(spark, made_up).toPandas()
    last = backfill["AS_OF"].max()
    rows = []
    for key, d in backfill.groupby(KEY, dropna=False):
        latest = d.sort_values("AS_OF").iloc[-1]
        rows.append(dict(zip(KEY, key), TYPE=latest["TYPE"], DATACOUNT=latest["DATACOUNT"], INDEX=latest["INDEX"],
                         LEVEL=latest["LEVEL"], NOTE=latest["NOTE"], FIRST_SEEN=d["AS_OF"].min(),
                         LAST_SEEN=d["AS_OF"].max(), ACTIVE=bool(d["AS_OF"].max() == last)))
    want = pd.DataFrame(rows)[got.columns]
    problems = compare(got, want)
    assert not problems, "\n".join(problems)
    # Merging again changes nothing.
    again = catalog.findings_upsert(spark, made_up).toPandas()
    assert not compare(again, got)


def test_backfill_rerun_gives_the_same_rows(spark, made_up, backfill):
    again = catalog.screening_backfill_weekly(spark, made_up).toPandas()
    assert not compare(again, backfill)


def test_findings_drilldown_equals_drilldown_of_high_one_week_findings(spark, made_up):
    got = catalog.findings_to_map_drilldown(spark, made_up).toPandas()
    sql = oracle_statements()
    con = duck(made_up)
    con.execute(f"CREATE VIEW findings AS {sql['screening_findings']}")
    con.execute(
        "CREATE OR REPLACE VIEW drill_requests AS SELECT row_number() OVER () AS request_id, MODEL AS model, "
        "PROCESS AS process, CODE AS code, LINE AS line, MACHINE_ID AS machine_id, LOGIC AS logic, LEVEL AS level, "
        "\"WINDOW\" AS window_label FROM findings WHERE \"WINDOW\" = '01W' AND LEVEL = 'High'")
    want = con.execute(sql["map_drilldown"]).df().drop(columns=["REQUEST_ID"])
    assert len(want) > 0
    problems = compare(got, want)
    assert not problems, "\n".join(problems)


def test_history_merge_rerun_is_idempotent(spark, sf0001):
    first = catalog.history_merge(spark, sf0001).toPandas()
    again = catalog.history_merge(spark, sf0001).toPandas()
    assert not compare(again, first)


def test_backfill_in_chunks_of_one_date_gives_the_same_rows(spark, made_up, backfill):
    from defectlens.plans import backfill as backfill_job

    out = tempfile.mkdtemp(prefix="backfill-chunks-", dir="/tmp")
    got = backfill_job.run_backfill(spark, Tables(spark, made_up).history(), out, chunk=1).toPandas()
    problems = compare(got, backfill)
    assert not problems, "\n".join(problems)
