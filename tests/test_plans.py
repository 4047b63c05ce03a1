"""Physical plans of the lazy queries: no row-at-a-time Python, no Cartesian product, no global window.

Only the union-find of the cell clusters and the solve for unit effects run Python
in tasks (Arrow-batched, per group of bounded size). Every window must be partitioned, so no window
gathers a whole table into one task.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from defectlens import catalog
from defectlens.functions import tasks
from defectlens.operators import quality, screening
from defectlens.plans import backfill
from defectlens.sources import Tables

# Queries that write tables return what they wrote, read back; their plans are checked through
# the lazy queries they are built from.
WRITERS = {
    "screening_findings", "screening_backfill_weekly", "finding_recurrence", "findings_upsert",
    "weekly_change_explanation", "findings_to_map_drilldown", "history_load", "history_merge",
    "history_validation", "points_validation", "history_partitioned_write", "history_stream_ingest",
    "upload_stream_validation", "stream_daily_unit_dpu", "stream_screening_findings", "stream_point_zone_counts",
    "stream_shift_alerts", "noread_recovery",
}
PANDAS_GROUPS = {"cell_cluster_components", "point_density_clusters", "unit_effect_model", "defect_risk_prediction"}

LAZY = sorted(
    name for name in dir(catalog)
    if not name.startswith("_") and callable(getattr(catalog, name)) and getattr(catalog, name).__module__ == catalog.__name__
    and name not in WRITERS
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_stays_in_the_jvm_and_partitions_its_windows(spark, sf0001, name):
    plan = _plan(getattr(catalog, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PANDAS_GROUPS:
        assert "FlatMapGroupsInPandas" not in plan and "ArrowEvalPython" not in plan
    # A window spec lists its partition keys first; an unpartitioned one starts
    # with an ordering or with the frame.
    for spec in re.findall(r"windowspecdefinition\(([^,]*)", plan):
        first = spec.strip()
        assert not first.startswith("specifiedwindowframe"), f"unpartitioned window in {name}"
        assert not re.search(r" (ASC|DESC)( NULLS (FIRST|LAST))?$", first), f"unpartitioned window in {name}"


def test_windows_multiply_no_glasses_in_a_shuffle(spark, sf0001):
    history = Tables(spark, sf0001).history()
    screened = [screening.screen(history), backfill.backfill_findings(history, backfill.sunday_anchors(backfill.data_days(history)))]
    for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", "".join(map(_plan, screened))):
        assert not ("glass_id" in keys and "WINDOW" in keys)


def test_all_detectors_read_one_shuffle_of_the_history(spark):
    history = spark.range(2000).selectExpr(
        "concat('G', id) as glass_id", "'M' as model", "timestamp_ntz'2026-01-01' + make_dt_interval(id % 50, 1) as ts", "'APHT' as process",
        "concat('L', id % 2) as line", "element_at(array('VCD', 'SHP', 'CST_SLOT'), int(id % 3) + 1) as machine", "string(id % 4) as machine_no",
        "concat('U', id % 12) as machine_id", "'C' as code", "double(id % 5) as defect_qty")
    for screened in (screening.screen(history), backfill.backfill_findings(history, backfill.sunday_anchors(backfill.data_days(history)))):
        screened.collect()
        final = _plan(screened).split("== Initial Plan ==")[0]
        assert len(re.findall(r"\+- Exchange rangepartitioning", final)) == 1


def test_more_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_A_TASK", 10)
    rows = spark.range(1000)
    assert tasks.dealt(rows, "id").rdd.getNumPartitions() == 100
    assert tasks.dealt(rows, "id", copies=3).rdd.getNumPartitions() == 300


def test_values_of_full_columns_are_counted_in_more_tasks(spark, monkeypatch):
    rows = spark.range(1000).selectExpr(
        "cast(id as string) as name", "case when id < 3 then null when id < 5 then double('NaN') when id = 5 then -0D else double(id - 6) end as qty",
        "if(id % 2 = 0, '', 'x') as flag")
    monkeypatch.setattr(tasks, "ROWS_A_TASK", 10)
    monkeypatch.setattr(quality, "ROWS_A_TASK", 10)
    report = quality.history_quality_report(rows)
    assert re.findall(r"hashpartitioning\(value#\d+, (\d+)\), REPARTITION_BY_NUM", _plan(report)) == ["100", "100"]
    assert sorted(map(tuple, report.collect())) == [("flag", 1000, 0, 2, 500), ("name", 1000, 0, 1000, 0), ("qty", 1000, 5, 994, 0)]


def test_tasks_that_share_a_line_are_few(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_A_TASK", 10)
    rows = spark.range(1000).selectExpr("cast(id % 2 as string) as process", "cast(id % 10 as string) as line", "cast(id % 5 as string) as code", "cast(id div 2 as string) as glass_id")
    glasses = screening.by_glass(rows).groupBy("process", "line", "code", "glass_id").agg(F.count("*").alias("n"))
    assert _plan(glasses).count("Exchange") == 1 and glasses.agg(F.sum("n")).first()[0] == 1000
    held = glasses.select("line", F.spark_partition_id().alias("task")).distinct().groupBy("line").count().collect()
    assert len(held) == 10 and max(r["count"] for r in held) <= 30


def test_windows_repeat_only_glasses_of_several_days(spark):
    # Ten glasses are at the line on one day only, one comes back a week later.
    history = spark.range(12).selectExpr(
        "concat('G', id % 11) as glass_id", "'M' as model", "timestamp_ntz'2026-01-20' + make_dt_interval(if(id = 11, 7, id % 3), 1) as ts", "'APHT' as process",
        "'L' as line", "'VCD' as machine", "'1' as machine_no", "'U' as machine_id", "'C' as code", "double(id) as defect_qty")
    sundays = [(dt.date(2026, 1, 25), dt.date(2026, 1, 25)), (dt.date(2026, 2, 1), dt.date(2026, 1, 27))]
    slicer = screening.CalendarSlicer(backfill.backfill_calendar(spark, sundays), scope=["AS_OF"])
    glasses = screening._line_glasses(screening.glass_base(screening.screened_rows(history, slicer), slicer), slicer)
    assert glasses.where("glass_id != 'G0'").count() == 10
    placed = {(r["glass_id"], r["AS_OF"].day, r["WINDOW"]): r["q"] for r in screening.in_windows(glasses, slicer).collect()}
    assert len(placed) == 11 * 5 + 8 * 5 + 3 * 4
    assert [placed["G0", 25, "01W"], placed["G0", 1, "01W"], placed["G0", 1, "02W"]] == [0.0, 11.0, 5.5]
