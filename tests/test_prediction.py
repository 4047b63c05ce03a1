"""Defect risk: better than the mean on made-up glasses, and blind to a glass's own quantities."""

from __future__ import annotations

import numpy as np
import pandas as pd

from defectlens.operators.prediction import defect_risk


def made_up_glasses() -> pd.DataFrame:
    """Made up for the test: 2,000 glasses pass one of six units at each of three steps; unit B2 adds two defects."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(2000):
        units = [f"{step}{rng.integers(6)}" for step in "ABC"]
        q = float(rng.poisson(0.5 + 2 * ("B2" in units))) if i % 10 else None
        rows += [(f"G{i}", "X", u[0], u, q) for u in units]
    rows += [("GL000000000000", "X", "A", "A1", 900.0), ("G1", "ALONE", "A", "A1", 3.0), ("G2", "NONE", None, None, float("nan"))]
    return pd.DataFrame(rows, columns=["glass_id", "code", "machine", "machine_id", "defect_qty"])


def predicted(spark, rows: pd.DataFrame) -> pd.DataFrame:
    schema = "glass_id string, code string, machine string, machine_id string, defect_qty double"
    rows = rows.astype(object).where(rows.notna(), None)
    return defect_risk(spark.createDataFrame(list(rows.itertuples(index=False, name=None)), schema)).toPandas().set_index(["GLASS_ID", "CODE"])


def test_predictions_beat_the_mean_and_ignore_own_quantities(spark):
    rows = made_up_glasses()
    got = predicted(spark, rows)
    assert len(got) == 2002 and (got["PREDICTED"] >= 0).all()
    x = got.xs("X", level="CODE").dropna()
    assert len(x) == 1800
    error = ((x["PREDICTED"] - x["ACTUAL"]) ** 2).mean()
    assert error < 0.75 * x["ACTUAL"].var()
    assert got["PREDICTED"]["G1", "ALONE"] == 0 and got["PREDICTED"]["G2", "NONE"] == 0

    rows.loc[rows["glass_id"] == "G7", "defect_qty"] = 500.0
    again = predicted(spark, rows)
    assert np.isclose(again["PREDICTED"]["G7", "X"], got["PREDICTED"]["G7", "X"], atol=1e-9)
