"""Confidence intervals for the excess of line and unit findings, by resampling glasses.

Glasses with equal quantities at equal units can't be told apart by a resample, so they are counted first and drawn together:
the work grows with the different kinds of glasses, not with the glasses. How often each kind is drawn follows from a hash
of the kind, so reruns agree whatever the order of rows, and sums of parts can be added up.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.operators import screening
from defectlens.operators.periods import resolve_anchor
from defectlens.session import checkpoint_dir

SCHEMA = ("LOGIC string, WINDOW string, MODEL string, PROCESS string, LINE string, MACHINE_ID string, CODE string, "
          "GLASSES bigint, GAP double, LOW double, HIGH double")
BASELINE = ["logic", "WINDOW", "model", "process", "code", "within"]
RESAMPLES = 2000
PARTS = 8


def _described(rows: DataFrame, logic: str, *more) -> DataFrame:
    """Rows of either detector in one layout: ``within`` narrows the baseline, ``own`` names the group inside it."""
    line = logic == "L01"
    within, own = ([], ["line"]) if line else (["line", "machine"], ["machine_no", "machine_id"])
    return rows.select(F.lit(logic).alias("logic"), "WINDOW", "model", "process", "code", F.to_json(F.array(*within).cast("array<string>")).alias("within"),
                       F.to_json(F.array(*own)).alias("own"), "line", F.col("line" if line else "machine_id").alias("machine_id"), *more)


def _draw(resamples: int):
    def draw(t: pa.Table) -> pa.Table:
        """Sum and number of quantities in each resample, for each finding's own glasses and (null) for all of the baseline."""
        sums = {None: np.zeros((2, resamples))}
        for row in t.sort_by("seed").select(["seed", "glasses", "kind"]).to_pylist():
            times = np.random.default_rng(row["seed"] % 2**64).poisson(row["glasses"], resamples)
            for part in row["kind"]:
                drawn = np.stack([times * part["q"], times])
                sums[None] += drawn
                if part["own"] is not None:
                    sums[part["own"]] = sums.get(part["own"], 0) + drawn
        keys = [pa.array([t[k][0].as_py()] * len(sums), pa.string()) for k in BASELINE]
        return pa.table([*keys, pa.array([t["part"][0].as_py()] * len(sums), pa.int64()), pa.array(list(sums), pa.string()),
                         *(pa.array([s[i] for s in sums.values()], pa.list_(pa.float64())) for i in (0, 1))], [*BASELINE, "part", "own", "q", "n"])
    return draw


def _limits(t: pa.Table) -> pa.Table:
    """The middle 95% of the gaps of a baseline's findings; resamples without any of a finding's own glasses don't count."""
    sums = {}
    for row in t.sort_by("part").select(["own", "q", "n"]).to_pylist():
        sums[row["own"]] = sums.get(row["own"], 0) + np.array([row["q"], row["n"]])
    everything, rows = sums.pop(None), []
    for own, (q, n) in sums.items():
        seen = n > 0
        rows.append((own, *np.quantile(q[seen] / n[seen] - everything[0][seen] / everything[1][seen], [0.025, 0.975]).tolist()))
    keys = [pa.array([t[k][0].as_py()] * len(rows), pa.string()) for k in BASELINE]
    return pa.table([*keys, *(pa.array([r[i] for r in rows], pa.float64() if i else pa.string()) for i in range(3))], [*BASELINE, "own", "LOW", "HIGH"])


def finding_gap_intervals(history: DataFrame, anchor: dt.datetime | None = None, resamples: int = RESAMPLES) -> DataFrame:
    """Line and unit findings with their excess over the baseline and its 95% interval over resampled glasses.

    A glass is drawn with all its quantities in the baseline. Each is drawn a Poisson number of times with mean one, which
    for means of 30 or more glasses gives the spread of draws with replacement.
    """
    anchor = anchor if anchor is not None else resolve_anchor(history)
    if anchor is None:
        return history.sparkSession.createDataFrame([], SCHEMA)
    slicer = screening.AnchorSlicer(anchor)
    base = screening.glass_base(screening.screened_rows(history, slicer), slicer)
    lines, units = screening._line_glasses(base, slicer).where(F.col("q").isNotNull()), screening._unit_glasses(base, slicer)
    gap = (F.col("n").alias("GLASSES"), (F.col("m") - F.col("b")).alias("GAP"))
    checkpoint_dir(history.sparkSession)
    found = _described(screening._line_gaps(screening._line_counts(lines, slicer), slicer), "L01", *gap).unionByName(_described(screening._unit_gaps(units, slicer), "L02", *gap)).checkpoint()

    lines, units = screening.in_windows(lines, slicer), screening.in_windows(units, slicer)
    glasses = _described(lines, "L01", "glass_id", "q").unionByName(_described(units, "L02", "glass_id", "q"))
    glasses = glasses.join(found.select(*BASELINE).distinct(), BASELINE, "left_semi")
    glasses = glasses.join(found.select(*BASELINE, "own", F.col("own").alias("finding")), [*BASELINE, "own"], "left")
    quantity = F.struct(F.col("finding").alias("own"), F.round("q", 9).alias("q"))
    kinds = glasses.groupBy(*BASELINE, "glass_id").agg(F.array_sort(F.collect_list(quantity)).alias("kind"))
    kinds = kinds.groupBy(*BASELINE, "kind").agg(F.count(F.lit(1)).alias("glasses")).withColumn("seed", F.xxhash64(*BASELINE, "kind"))
    keys = ", ".join(f"{k} string" for k in BASELINE)
    sums = kinds.withColumn("part", F.pmod("seed", F.lit(PARTS))).groupBy(*BASELINE, "part").applyInArrow(
        _draw(resamples), f"{keys}, part long, own string, q array<double>, n array<double>")
    limits = sums.groupBy(*BASELINE).applyInArrow(_limits, f"{keys}, own string, LOW double, HIGH double")
    return found.join(limits, [*BASELINE, "own"]).select(
        F.col("logic").alias("LOGIC"), "WINDOW", F.col("model").alias("MODEL"), F.col("process").alias("PROCESS"), F.col("line").alias("LINE"),
        F.col("machine_id").alias("MACHINE_ID"), F.col("code").alias("CODE"), "GLASSES", "GAP", "LOW", "HIGH")
