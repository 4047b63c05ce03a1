"""Properties that hold whatever the data: repeats, row order and partitioning change nothing.

Exact repeated history rows collapse per glass before any statistic, so
doubling every row leaves the screening, the weekly trend and the route
marginals without inflation unchanged; and results must not depend on how
Spark splits the work.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from defectlens import catalog
from tests.oracle import compare
from tests.synthetic import write_tables


@pytest.fixture(scope="module")
def made_up():
    return write_tables(tempfile.mkdtemp(prefix="made-up-tables-", dir="/tmp"))


@pytest.fixture(scope="module")
def doubled(made_up):
    """The made-up tables with every history row stored twice, the copies in reverse order."""
    folder = tempfile.mkdtemp(prefix="made-up-doubled-", dir="/tmp")
    for name in os.listdir(made_up):
        t = pq.read_table(os.path.join(made_up, name))
        if name == "glass_history.parquet":
            import pyarrow as pa

            t = pa.concat_tables([t, t.take(list(range(t.num_rows - 1, -1, -1)))])
        pq.write_table(t, os.path.join(folder, name))
    return folder


@pytest.mark.parametrize("name", ["screening_findings", "weekly_dpu_trend", "dpu_shifts", "weekly_line_dpu",
                                  "daily_unit_dpu", "unit_commonality"])
def test_repeated_rows_change_nothing(spark, made_up, doubled, name):
    a = getattr(catalog, name)(spark, made_up).toPandas()
    b = getattr(catalog, name)(spark, doubled).toPandas()
    assert len(a) > 0
    problems = compare(b, a)
    assert not problems, "\n".join(problems)


def test_tagging_keeps_every_summary_row(spark, sf001):
    from defectlens.sources import Tables

    assert catalog.worst_code_tagging(spark, sf001).count() == Tables(spark, sf001).rollup().count()


@pytest.mark.parametrize("name", ["screening_findings", "map_drilldown", "weekly_change_explanation"])
def test_partitioning_changes_nothing(spark, made_up, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out_before = spark.conf.get("defectlens.output.dir")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = getattr(catalog, name)(spark, made_up).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        spark.conf.set("defectlens.output.dir", tempfile.mkdtemp(prefix="other-partitions-", dir="/tmp"))
        b = getattr(catalog, name)(spark, made_up).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("defectlens.output.dir", out_before)
    assert len(a) > 0
    problems = compare(b, a)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ["screening_findings", "iso_week_labels", "late_arrivals", "finding_glasses"])
def test_session_time_zone_changes_nothing(spark, made_up, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = getattr(catalog, name)(spark, made_up).toPandas()
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        b = getattr(catalog, name)(spark, made_up).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert len(a) > 0
    problems = compare(b, a)
    assert not problems, "\n".join(problems)
