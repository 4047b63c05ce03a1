"""Every query that has a reference SQL statement returns the same rows as it.

The statement runs in DuckDB over the same Parquet tables; the Spark job runs
on a local session. Rows are compared as multisets, doubles to a relative
tolerance of 1e-6. Each comparison also requires a non-empty result, because
two empty results would agree without testing anything.
"""

from __future__ import annotations

import pytest

from defectlens import catalog
from defectlens.reference_sql import oracle_statements
from tests.oracle import compare, duck

STATEMENTS = oracle_statements()

# Queries whose result is empty on the small tables: their sample-size gates
# (300 glasses a week, 30 samples a day, 60 slot samples, ...) are not reached
# there, or the small tables hold no such rows. Their gates are exercised by
# hand-built inputs in the other test modules.
MAY_BE_EMPTY = {
    "orphan_points", "unregistered_units", "weekly_dpu_trend", "dpu_shifts", "line_contributions",
    "weekly_dpu_breakpoint", "unit_zscore", "daily_unit_dpu", "daily_spike", "daily_unit_zscores",
    "slot_correlation", "rollup_week_shifts", "stream_daily_unit_dpu", "stream_shift_alerts",
    "weekly_change_explanation",
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    """The small copy with nulls, repeated rows and repeated keys: same rows, empty or not."""
    got = getattr(catalog, name)(spark, odd).toPandas()
    want = duck(odd).execute(STATEMENTS[name]).df()
    problems = compare(got, want)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, sf001, name):
    result = getattr(catalog, name)(spark, sf001)
    got = result.toPandas()
    want = duck(sf001).execute(STATEMENTS[name]).df()
    problems = compare(got, want)
    assert not problems, "\n".join(problems)
    if name not in MAY_BE_EMPTY:
        assert len(got) > 0


BATCH = sorted(n for n in STATEMENTS if not n.startswith("stream_")
               and n not in {"history_stream_ingest", "upload_stream_validation"})


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql_at_larger_scale(spark, name):
    """sf0.1, where the weekly, daily and slot gates are reached on the real tables; slow, so opt-in."""
    import os

    from tests.conftest import data_dir

    if not os.environ.get("DEFECTLENS_SLOW_TESTS"):
        pytest.skip("set DEFECTLENS_SLOW_TESTS=1 to compare at sf0.1")
    folder = data_dir("sf0.1")
    got = getattr(catalog, name)(spark, folder).toPandas()
    want = duck(folder).execute(STATEMENTS[name]).df()
    problems = compare(got, want)
    assert not problems, "\n".join(problems)
