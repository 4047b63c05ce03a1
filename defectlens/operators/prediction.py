"""Expected defects of a glass from the units it passed, learned from other glasses only.

Glasses are dealt into folds. Per code, a ridge regression of a glass's defects on its units is fitted once for
each fold, over the glasses of all other folds, and predicts the glasses of that fold. All that the fits need is
how many glasses each two units share and the defects of each unit's glasses, by fold: one aggregate over the
history, then a small solve per code whose size is bounded by the units of the factory.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions import nan_to_null
from defectlens.operators.quality import NOREAD_GLASS

FOLDS = 5


def fit_effects(sums: pd.DataFrame, ridge: float) -> pd.DataFrame:
    """code, fold, unit and effect, from the sums (fold, a, b, n, total) of one code.

    The empty unit stands for the mean, which isn't shrunk. A pair (a, b) has a <= b.
    """
    units = sorted({"", *sums["a"], *sums["b"]})
    place = {u: i for i, u in enumerate(units)}
    shared, total = np.zeros((FOLDS, len(units), len(units))), np.zeros((FOLDS, len(units)))
    fold, a, b = sums["fold"].to_numpy(), sums["a"].map(place).to_numpy(), sums["b"].map(place).to_numpy()
    shared[fold, a, b] = shared[fold, b, a] = sums["n"]
    total[fold[a == 0], b[a == 0]] = sums["total"].to_numpy()[a == 0]
    shrink = np.diag([1e-9, *[ridge] * (len(units) - 1)])
    fits = [np.linalg.solve(shared.sum(0) - shared[k] + shrink, total.sum(0) - total[k]) for k in range(FOLDS)]
    return pd.DataFrame({"code": sums["code"].iloc[0], "fold": np.repeat(np.arange(FOLDS), len(units)), "unit": units * FOLDS,
                         "effect": np.concatenate(fits)})


# The solve runs in the Python workers; shipping it by value lets executors run it without the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def defect_risk(history: DataFrame, ridge: float = 20.0) -> DataFrame:
    """One row per glass and code: the largest quantity found, null if not inspected, and the one to expect.

    No quantity of a glass, for any code, takes part in its own prediction. Units are shrunk towards no effect
    as if each had ``ridge`` more glasses without one. Predictions are floored at 0; a code that no other glass
    was inspected for is expected to have none. The no-read placeholder id mixes many glasses and is left out.
    """
    unit = F.when(~F.col("machine").eqNullSafe("CST_SLOT") & (F.col("machine_id") != ""), F.col("machine_id"))
    glasses = history.where(F.col("glass_id") != NOREAD_GLASS).groupBy("glass_id", "code").agg(
        F.max(nan_to_null("defect_qty")).alias("y"), F.sort_array(F.collect_set(unit)).alias("units"))
    glasses = glasses.select("glass_id", "code", "y", F.concat(F.array(F.lit("")), "units").alias("units"),
                             F.pmod(F.xxhash64("glass_id"), F.lit(FOLDS)).cast("int").alias("fold"))
    pairs = glasses.where("y is not null").select("code", "fold", "y", "units", F.posexplode("units").alias("at", "a"))
    pairs = pairs.select("code", "fold", "y", "a", F.explode(F.slice("units", F.col("at") + 1, F.size("units"))).alias("b"))
    sums = pairs.groupBy("code", "fold", "a", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("total"))
    effects = sums.groupBy("code").applyInPandas(lambda pdf: fit_effects(pdf, ridge), "code string, fold int, unit string, effect double")
    # One row per code and fold, a map of as many units as the factory has.
    effects = effects.groupBy("code", "fold").agg(F.map_from_entries(F.collect_list(F.struct("unit", "effect"))).alias("effects"))
    known = F.transform("units", lambda u: F.coalesce(F.try_element_at("effects", u), F.lit(0.0)))
    expected = F.aggregate(known, F.lit(0.0), lambda total, effect: total + effect)
    return glasses.join(effects, ["code", "fold"], "left").select(
        F.col("glass_id").alias("GLASS_ID"), F.col("code").alias("CODE"), F.col("y").alias("ACTUAL"),
        F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("PREDICTED"))
