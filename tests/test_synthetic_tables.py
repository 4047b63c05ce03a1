"""Every query with a reference statement agrees with it on made-up tables that reach every gate.

The made-up tables (see ``synthetic``) hold enough glasses for the weekly,
daily and slot gates, shifts in both directions and odd rows. Queries that
read tables the made-up set does not have are skipped here; they are
compared on the real test tables.
"""

from __future__ import annotations

import re
import tempfile

import pytest

from defectlens import catalog
from defectlens.reference_sql import oracle_statements
from tests.oracle import compare, duck
from tests.synthetic import write_tables

STATEMENTS = oracle_statements()
MADE_UP = {"glass_history", "defect_points", "equipment", "drill_requests"}
ALL_TABLES = {"glass_history", "defect_points", "equipment", "drill_requests", "dpu_rollup", "history_upload"}

# Queries expected to find rows here although they find none on the small real tables.
MUST_FIND = {
    "weekly_dpu_trend", "dpu_shifts", "line_contributions", "weekly_change_explanation", "weekly_dpu_breakpoint",
    "unit_zscore", "daily_unit_dpu", "daily_spike", "daily_unit_zscores", "slot_correlation", "line_zscore",
    "pair_zscore", "screening_findings", "stream_daily_unit_dpu", "stream_shift_alerts", "unregistered_units",
}


def _reads(sql: str) -> set[str]:
    return {t for t in ALL_TABLES if re.search(rf"\b{t}\b", sql)}


@pytest.fixture(scope="module")
def made_up():
    return write_tables(tempfile.mkdtemp(prefix="made-up-tables-", dir="/tmp"))


NAMES = sorted(n for n, sql in STATEMENTS.items() if _reads(sql) <= MADE_UP)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_made_up_tables(spark, made_up, name):
    got = getattr(catalog, name)(spark, made_up).toPandas()
    want = duck(made_up).execute(STATEMENTS[name]).df()
    problems = compare(got, want)
    assert not problems, "\n".join(problems)
    if name in MUST_FIND:
        assert len(got) > 0
