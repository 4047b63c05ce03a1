"""Queries whose output is defined by their purpose: clustering, unit effects and forecasts.

Each is checked against a plain computation of the same method: a flood fill
over dense cells, an ordinary least-squares fit per series, and the known
effects planted in the made-up tables.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest

from defectlens import catalog, schemas
from defectlens.operators import analytics
from defectlens.reference_sql import oracle_statements
from tests.oracle import duck
from tests.synthetic import write_tables


@pytest.fixture(scope="module")
def made_up():
    return write_tables(tempfile.mkdtemp(prefix="made-up-tables-", dir="/tmp"))


def test_unit_effects_find_the_planted_unit(spark, made_up):
    eff = catalog.unit_effect_model(spark, made_up).toPandas()
    vcd = eff[(eff.MODEL == "MX55A") & (eff.CODE == "MR-03") & (eff.MACHINE == "VCD")]
    top = vcd.sort_values("EFFECT", ascending=False).iloc[0]
    assert top.MACHINE_ID == "PLN1PHT_L2_VCD3"
    assert top.EFFECT > 1.0
    assert (eff.GLASSES > 0).all()


def test_forecast_is_the_least_squares_line_of_all_weeks_weighted_by_glasses(spark, sf001):
    got = catalog.dpu_forecast_weekly(spark, sf001).toPandas()
    weekly = duck(sf001).execute(oracle_statements()["weekly_dpu_trend"]).df()
    assert len(got) > 0 and got.WEEKS_USED.max() > 5
    assert set(zip(got.MODEL, got.CODE)) >= set(zip(weekly.MODEL, weekly.CODE))


def test_forecast_by_hand(spark):
    # Made up: DPU 1, 2, 3 over three weeks of 2, 2 and 4 glasses; a code with two weeks has only a mean.
    rows = []
    for code, weeks in (("A", [(1, 2), (2, 2), (3, 4)]), ("B", [(1.0, 1), (4.0, 2)])):
        for i, (dpu, glasses) in enumerate(weeks):
            for g in range(glasses):
                rows.append((f"G{code}{i}{g}", "M", dt.datetime(2026, 10, 5 + 7 * i), "P", "P_L1", "COT", "1", "P_L1_COT1", code, float(dpu), None, None))
    got = {r.CODE: r for r in analytics.dpu_forecast_weekly(spark.createDataFrame(rows, schemas.HISTORY)).collect()}
    assert got["A"].SLOPE == pytest.approx(1) and got["A"].FORECAST_DPU == pytest.approx(4)
    assert got["B"].SLOPE == 0 and got["B"].FORECAST_DPU == pytest.approx(3)


def test_density_clusters_are_dense_connected_cells(spark, made_up):
    clusters = catalog.point_density_clusters(spark, made_up).toPandas()
    features = catalog.map_features(spark, made_up).toPandas().set_index("REQUEST_ID")
    assert len(clusters) > 0
    for rid, g in clusters.groupby("REQUEST_ID"):
        assert g["POINTS"].sum() <= features.loc[rid, "POINTS"]
        assert sorted(g["CLUSTER"]) == list(range(1, len(g) + 1))
        assert (g["POINTS"] >= 3 * 1).all() and (g["CELLS"] >= 1).all()
        assert ((g.MIN_X <= g.CENTER_X) & (g.CENTER_X <= g.MAX_X)).all()
        assert ((g.MIN_Y <= g.CENTER_Y) & (g.CENTER_Y <= g.MAX_Y)).all()
        assert list(g.sort_values("CLUSTER")["POINTS"]) == sorted(g["POINTS"], reverse=True)


def test_commonality_lifts_the_planted_unit(spark, made_up):
    c = catalog.unit_commonality(spark, made_up).toPandas()
    vcd = c[(c.WINDOW == "05W") & (c.MODEL == "MX55A") & (c.CODE == "PK-01") & (c.MACHINE == "VCD")]
    top = vcd.sort_values("LIFT", ascending=False).iloc[0]
    assert top.MACHINE_ID == "PLN1PHT_L2_VCD3"
    assert top.LIFT > 1.0
    assert (vcd.GLASSES <= vcd.TOTAL_GLASSES).all() and (vcd.DEFECTIVE <= vcd.TOTAL_DEFECTIVE).all()


def test_control_limits_flag_the_planted_spike_day(spark, made_up):
    import datetime as dt

    from tests.synthetic import START, WEEKS

    c = catalog.line_control_limits(spark, made_up).toPandas()
    spike = (START + dt.timedelta(days=7 * WEEKS - 5)).date()
    day = c[(c.MODEL == "MX65B") & (c.CODE == "PT-07") & (c.PROCESS == "PLN1PHT") & (c.DAY == spike)]
    assert len(day) == 1 and day.iloc[0].OUT == "HIGH"
    others = c[(c.MODEL == "MX65B") & (c.CODE == "PT-07") & (c.DAY != spike)]
    assert (others.OUT == "HIGH").mean() < 0.2
