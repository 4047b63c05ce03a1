"""Jobs over tables stored as folders of part files, and runs again after new rows arrived."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from defectlens import catalog, schemas
from defectlens.operators import change
from defectlens.plans import backfill
from defectlens.sources.tables import read_history
from defectlens.sources.upload import load_upload, parse_time
from tests.oracle import compare


@pytest.mark.parametrize("query", ["history_stream_ingest", "upload_stream_validation", "stream_point_zone_counts"])
def test_streams_read_tables_stored_as_folders(spark, sf0001, query):
    folder = tempfile.mkdtemp(prefix="folder-tables-", dir="/tmp")
    for name in ("glass_history", "history_upload", "defect_points"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    whole, parts = (getattr(catalog, query)(spark, d).toPandas() for d in (sf0001, folder))
    assert len(parts) > 0 and not compare(parts, whole)


def test_register_is_inactive_when_the_last_date_has_no_findings(spark):
    key = {"LOGIC": "L01", "WINDOW": "01W", "MODEL": "M", "PROCESS": "P", "LINE": "L", "MACHINE_ID": "U", "CODE": "C"}
    row = key | {"AS_OF": dt.date(2026, 11, 8), "TYPE": "LINE", "DATACOUNT": 1, "INDEX": 1.0, "LEVEL": "High", "NOTE": ""}
    found = spark.createDataFrame([tuple(row[f.name] for f in backfill.BACKFILL_SCHEMA)], backfill.BACKFILL_SCHEMA)
    out = tempfile.mkdtemp(prefix="register-", dir="/tmp")
    assert [r.ACTIVE for r in backfill.run_findings_register(spark, found, out, dt.date(2026, 11, 15)).collect()] == [False]
    assert [r.ACTIVE for r in backfill.run_findings_register(spark, found, out, dt.date(2026, 11, 8)).collect()] == [True]


def test_upload_times_have_no_zone_and_fields_no_white_space(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2027-03-14 02:30:00", "2027/03/14 02:30", "2027-03-14T02:30:00", "2027-02-30 00:00:00", "14.3.2027"]
        got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2027, 3, 14, 2, 30)] * 3 + [None, None]
    row = {f.name: "\tx \n" if f.dataType.simpleString() == "string" else None for f in schemas.UPLOAD}
    row |= {"ts_text": "2027-03-14 02:30:00", "def_qty_text": "3"}
    ok, _ = load_upload(spark.createDataFrame([tuple(row.values())], schemas.UPLOAD))
    assert ok.first().CODE == "X"


def test_equal_splits_break_at_the_earliest_week(spark):
    # Made up: a constant series, for which every split costs the same.
    rows = [(f"G{w}{g}", "M", dt.datetime(2026, 10, 5) + dt.timedelta(weeks=w), "P", "P_L1", "COT", "1", "U", "A", 0.1, None, None) for w in range(9) for g in range(3)]
    got = change.weekly_dpu_breakpoint(spark.createDataFrame(rows, schemas.HISTORY), min_glass=1).collect()
    weeks = sorted({r.WEEK for r in change.weekly_totals(change.weekly_glass_lines(spark.createDataFrame(rows, schemas.HISTORY))).collect()})
    assert len(got) == 1 and got[0].BREAK_WEEK == weeks[2] and got[0].MEAN_AFTER == pytest.approx(0.1)


def test_history_with_the_short_quantity_name(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="alias-", dir="/tmp"), "h.parquet")
    spark.read.parquet(f"{sf0001}/glass_history.parquet").withColumnRenamed("defect_qty", "DEF_QTY").write.parquet(path)
    want = read_history(spark, f"{sf0001}/glass_history.parquet").agg(F.count("defect_qty")).first()
    assert read_history(spark, path).agg(F.count("defect_qty")).first() == want
