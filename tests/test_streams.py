"""Streaming jobs: split input arriving in several files, a stop and a restart, same result as batch.

Each table is cut into part files in arrival order (history by load time,
uploads by upload time, points as stored). The stream runs one file per
micro-batch over the first parts, stops, then more parts arrive and the job
is started again from its checkpoint. The final table must equal the batch
result over the whole table: no row lost, none counted twice.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

from defectlens.reference_sql import oracle_statements
from defectlens.streaming import history as streams
from tests.oracle import compare, duck
from tests.synthetic import write_tables

ORDER = {"glass_history": "loaded_at", "history_upload": "uploaded_at", "defect_points": "NULL"}
PARTS = 4


@pytest.fixture(scope="module")
def sources(sf001):
    """Where each table comes from: history from the made-up tables, which reach every gate."""
    made_up = write_tables(tempfile.mkdtemp(prefix="made-up-tables-", dir="/tmp"))
    return {"glass_history": made_up, "history_upload": sf001, "defect_points": sf001}


@pytest.fixture(scope="module")
def parts(sources):
    """Folder with <table>/part-<i>.parquet files, the copy of each part made once."""
    root = tempfile.mkdtemp(prefix="stream-parts-", dir="/tmp")
    for table, order in ORDER.items():
        con = duck(sources[table])
        os.makedirs(os.path.join(root, table))
        n = con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
        size = n // PARTS + 1
        for i in range(PARTS):
            con.execute(
                f"COPY (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS _rn FROM {table}) "
                f"WHERE _rn > {i * size} AND _rn <= {(i + 1) * size}) "
                f"TO '{root}/{table}/part-{i}.parquet' (FORMAT PARQUET)")
    # Drop the helper column by rewriting each part without it.
    con = duck(sources["glass_history"])
    for table in ORDER:
        for i in range(PARTS):
            p = f"{root}/{table}/part-{i}.parquet"
            con.execute(f"COPY (SELECT * EXCLUDE (_rn) FROM read_parquet('{p}')) TO '{p}.tmp' (FORMAT PARQUET)")
            os.replace(f"{p}.tmp", p)
    return root


def _arriving(parts: str, table: str, first: int) -> str:
    """A fresh source folder holding the first ``first`` parts of ``table``."""
    src = tempfile.mkdtemp(prefix=f"arriving-{table}-", dir="/tmp")
    for i in range(first):
        shutil.copy(f"{parts}/{table}/part-{i}.parquet", src)
    return src


def _run_twice(spark, parts, table, job):
    src = _arriving(parts, table, 2)
    work = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    job(spark, src, f"{work}/out", f"{work}/progress", files_per_batch=1)
    for i in range(2, PARTS):
        shutil.copy(f"{parts}/{table}/part-{i}.parquet", src)
    return job(spark, src, f"{work}/out", f"{work}/progress", files_per_batch=1).toPandas()


CASES = [
    ("glass_history", lambda s, *a, **k: streams.ingest_history(s, *a, **k).history(), "history_stream_ingest"),
    ("glass_history", streams.stream_screening_findings, "screening_findings"),
    ("glass_history", streams.stream_daily_unit_dpu, "daily_unit_dpu"),
    ("glass_history", streams.stream_shift_alerts, "dpu_shifts"),
    ("defect_points", streams.stream_point_zone_counts, "macro_zone_counts"),
    ("history_upload", streams.upload_stream_validation, "history_load"),
]


@pytest.mark.parametrize("table,job,batch_query", CASES, ids=[c[2] for c in CASES])
def test_stream_after_restart_equals_batch(spark, sources, parts, table, job, batch_query):
    got = _run_twice(spark, parts, table, job)
    want = duck(sources[table]).execute(oracle_statements()[batch_query]).df()
    problems = compare(got, want)
    assert not problems, "\n".join(problems)
    assert len(got) > 0
