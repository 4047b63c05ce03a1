"""Approximate dashboards, forecasting, unit effects and spatial clustering.

Approximate counts and quantiles use Spark's sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), which merge across partitions, so a hot
group costs one small sketch per map task.

Clustering works on micro cells, not points: a group's cells are bounded by
the grid (about 101 x 101 cells per glass side), whatever the number of
points, so each group's cells can be labelled inside one task with a
union-find in ``applyInPandas``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark import cloudpickle

from defectlens.functions import nan_to_null
from defectlens.operators import change, maps
from defectlens.operators.quality import NOREAD_GLASS


def approx_distinct_glasses_weekly(history: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct glasses per model, code, process, line and ISO week (HyperLogLog++)."""
    from defectlens.operators.periods import with_week

    h = with_week(history.select("glass_id", "model", "code", "process", "line", "ts", "week_label"))
    h = h.where(F.col("WEEK").isNotNull() & F.col("line").isNotNull())
    g = h.groupBy("model", "code", "process", "line", "WEEK").agg(
        F.approx_count_distinct("glass_id", rsd).cast("double").alias("APPROX_GLASSES")
    )
    return g.select(F.col("model").alias("MODEL"), F.col("code").alias("CODE"), F.col("process").alias("PROCESS"),
                    F.col("line").alias("LINE"), "WEEK", "APPROX_GLASSES")


def approx_unit_dpu_quantiles(history: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-glass quantities per unit and code."""
    h = history.where(~F.col("machine").eqNullSafe("CST_SLOT") & F.col("line").isNotNull())
    unit = ["model", "process", "line", "machine_id", "code"]
    per_glass = h.groupBy(*unit, "glass_id").agg(F.avg(nan_to_null("defect_qty")).alias("q"))
    per_glass = per_glass.where(F.col("q").isNotNull())
    g = per_glass.groupBy(*unit).agg(
        F.count(F.lit(1)).alias("GLASSES"),
        F.percentile_approx("q", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return g.select(
        F.col("model").alias("MODEL"), F.col("process").alias("PROCESS"), F.col("line").alias("LINE"),
        F.col("machine_id").alias("MACHINE_ID"), F.col("code").alias("CODE"), "GLASSES",
        F.col("p")[0].alias("P50"), F.col("p")[1].alias("P90"), F.col("p")[2].alias("P99"),
    )


# ---------------------------------------------------------------- forecasting


def _monday_of_iso_week(label: F.Column) -> F.Column:
    year = F.substring(label, 1, 4).cast("int")
    week = F.substring(label, 6, 2).cast("int")
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    iso_dow = (F.dayofweek(jan4) + 5) % 7  # Monday 0 .. Sunday 6
    return F.date_add(F.date_sub(jan4, iso_dow), (week - 1) * 7)


def dpu_forecast_weekly(history: DataFrame, min_weeks: int = 3) -> DataFrame:
    """Next week's DPU per model and code by a least-squares line over all its weeks.

    The weekly totals are a small table (models × codes × weeks). Each week
    weighs as much as the glasses it saw, so a week that has just begun counts
    little. A series of fewer than ``min_weeks`` weeks is forecast by its mean.
    ``FORECAST_DPU`` is floored at 0.
    """
    from defectlens.functions import iso_week

    t = change.weekly_totals(change.weekly_glass_lines(history))
    k = ["model", "code"]
    t = t.withColumn("x", F.row_number().over(Window.partitionBy(*k).orderBy("WEEK")).cast("double"))
    x, y, w = F.col("x"), F.col("DPU"), F.col("TOTAL_GLASS")
    g = t.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("sw"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
        F.sum(w * x * y).alias("sxy"), F.sum(w * x * x).alias("sxx"),
        F.max_by("WEEK", "x").alias("LAST_WEEK"), F.max_by("DPU", "x").alias("LAST_DPU"), F.max("x").alias("xl"),
    )
    den = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    line = F.try_divide(F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy"), den)
    slope = F.when(F.col("n") >= min_weeks, F.coalesce(line, F.lit(0.0))).otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("sw")
    forecast = F.greatest(intercept + slope * (F.col("xl") + 1), F.lit(0.0))
    nxt = iso_week(F.date_add(_monday_of_iso_week(F.col("LAST_WEEK")), 7))
    return g.select(
        F.col("model").alias("MODEL"), F.col("code").alias("CODE"), F.col("n").alias("WEEKS_USED"), "LAST_WEEK",
        "LAST_DPU", nxt.alias("NEXT_WEEK"), slope.alias("SLOPE"), forecast.alias("FORECAST_DPU"),
    )


# ---------------------------------------------------------------- unit effects


def _solve_effects(pairs: pd.DataFrame, sweeps: int) -> pd.DataFrame:
    """Effects of the units of one model and code from the glasses that pairs of units share.

    A pair with the empty unit holds the totals of the other unit, or of all glasses.
    """
    everything = pairs[pairs["unit_b"] == ""]
    glasses = int(everything["n"].iloc[0])
    mean = float(everything["total"].iloc[0]) / glasses
    own = pairs[(pairs["unit_a"] == "") & (pairs["unit_b"] != "")].sort_values(["type_b", "unit_b"])
    place = {u: i for i, u in enumerate(zip(own["type_b"], own["unit_b"]))}
    both = pairs[pairs["unit_a"] != ""]
    i = [place[u] for u in zip(both["type_a"], both["unit_a"])]
    j = [place[u] for u in zip(both["type_b"], both["unit_b"])]
    shared = np.zeros((len(own), len(own)))
    shared[i, j] = shared[j, i] = both["n"]
    n, kind = own["n"].to_numpy(), own["type_b"].to_numpy()
    above = own["total"].to_numpy() - n * mean
    effect = np.zeros(len(own))
    for _ in range(sweeps):
        for t in own["type_b"].unique():
            mine = kind == t
            effect[mine] = (above[mine] - shared[np.ix_(mine, ~mine)] @ effect[~mine]) / n[mine]
    return pd.DataFrame({
        "MODEL": pairs["model"].iloc[0], "CODE": pairs["code"].iloc[0], "MACHINE_ID": own["unit_b"],
        "MACHINE": own["type_b"].str.rsplit("/", n=1).str[-1], "GLASSES": n, "BASELINE_DPU": mean, "EFFECT": effect,
    })


def unit_effect_model(history: DataFrame, sweeps: int = 4, placeholder: str = NOREAD_GLASS) -> DataFrame:
    """Additive effect of each unit on per-glass defects, per model and code.

    Model: ``q_glass = mean + sum of the effects of the units the glass
    passed``. Fitted by backfitting over machine types: each sweep updates the
    units of one type at a time to the mean residual of their glasses, holding
    the other types fixed. All that a sweep needs is how many glasses each two
    units share and the glasses' total per unit, so one aggregate over the
    history is followed by a small solve per model and code, whose size is
    bounded by the registered units. A glass passes a handful of units, so its
    pairs are few. The no-read placeholder id mixes many glasses and is left out.
    """
    k = ["model", "code"]
    unit = F.struct(F.concat(F.coalesce("process", F.lit("")), F.lit("/"), "machine").alias("type"), F.col("machine_id").alias("unit"))
    h = history.where((F.col("glass_id") != placeholder) & (F.col("machine") != "CST_SLOT")
                      & F.col("model").isNotNull() & F.col("code").isNotNull())
    glasses = h.groupBy(*k, "glass_id").agg(
        F.avg(nan_to_null("defect_qty")).alias("y"),
        F.sort_array(F.collect_set(F.when(F.col("machine_id") != "", unit))).alias("units"),
    ).where(F.col("y").isNotNull())
    # The empty unit, which every glass has, comes first.
    glasses = glasses.withColumn("units", F.concat(F.array(F.struct(F.lit("").alias("type"), F.lit("").alias("unit"))), "units"))
    pairs = glasses.select(*k, "y", "units", F.posexplode("units").alias("at", "a"))
    pairs = pairs.select(*k, "y", "a", F.explode(F.slice("units", F.col("at") + 1, F.size("units"))).alias("b"))
    pairs = pairs.groupBy(*k, "a", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("total"))
    pairs = pairs.select(*k, F.col("a.type").alias("type_a"), F.col("a.unit").alias("unit_a"), F.col("b.type").alias("type_b"),
                         F.col("b.unit").alias("unit_b"), "n", "total")
    return pairs.groupBy(*k).applyInPandas(
        lambda pdf: _solve_effects(pdf, sweeps),
        "MODEL string, CODE string, MACHINE_ID string, MACHINE string, GLASSES long, BASELINE_DPU double, EFFECT double",
    )


# ---------------------------------------------------------------- clusters of cells


def _label_components(pdf: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Connected components of cells (8-neighbourhood) of one group, by union-find."""
    xs = pdf["x"].to_numpy()
    ys = pdf["y"].to_numpy()
    n = len(pdf)
    parent = np.arange(n)
    index = {(int(a), int(b)): i for i, (a, b) in enumerate(zip(xs, ys))}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(n):
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                j = index.get((int(xs[i]) + dx, int(ys[i]) + dy))
                if j is not None:
                    a, b = find(i), find(j)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    out = pdf.copy()
    out["comp"] = [find(i) for i in range(n)]
    return out


# The solve and the union-find run in the Python workers. Shipping this module's functions
# by value lets executors run it without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _components(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Cells (keys, x, y, c) with a component number within their group."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in cells.schema.fields) + ", comp long"
    return cells.groupBy(*keys).applyInPandas(lambda pdf: _label_components(pdf, keys), schema)


def _dense_cells(points: DataFrame, keys: list[str], min_points: int) -> DataFrame:
    cells = points.groupBy(*keys, F.col("MICRO_GRID_X").alias("x"), F.col("MICRO_GRID_Y").alias("y")).agg(
        F.count(F.lit(1)).alias("c")
    )
    return cells.where(F.col("c") >= min_points)


def _cluster_table(comps: DataFrame, keys: list[str]) -> DataFrame:
    anchor = F.min(F.struct("x", "y"))
    g = comps.groupBy(*keys, "comp").agg(
        anchor.alias("a"), F.count(F.lit(1)).alias("CELLS"), F.sum("c").alias("POINTS"),
        F.min("x").alias("MIN_X"), F.max("x").alias("MAX_X"), F.min("y").alias("MIN_Y"), F.max("y").alias("MAX_Y"),
    )
    return g.select(*keys, "comp", F.col("a.x").alias("ANCHOR_X"), F.col("a.y").alias("ANCHOR_Y"), "CELLS",
                    F.col("POINTS").cast("long").alias("POINTS"), "MIN_X", "MAX_X", "MIN_Y", "MAX_Y")


def cell_cluster_components(points: DataFrame, min_points: int = 3) -> DataFrame:
    """Connected clusters of dense micro cells per code and ISO week."""
    p = maps._weekly_points(points)
    keys = ["code", "WEEK"]
    comps = _components(_dense_cells(p, keys, min_points), keys)
    t = _cluster_table(comps, keys)
    return t.select(F.col("code").alias("CODE"), "WEEK", "ANCHOR_X", "ANCHOR_Y", F.col("CELLS").cast("long"),
                    "POINTS", "MIN_X", "MAX_X", "MIN_Y", "MAX_Y")


def point_density_clusters(drill: "maps.Drilldown", min_points: int = 3) -> DataFrame:
    """Density clusters of each request's stacked map, with sizes and centres.

    Grid-density clustering: micro cells holding at least ``min_points``
    points are dense, and 8-connected dense cells form a cluster. Points of a
    cluster's cells give its size and centre. Clusters are computed once per
    distinct target and joined back to the requests.
    """
    keys = maps.Drilldown.TKEYS
    p = drill.target_points.where(F.col("def_pnt_x").isNotNull() & F.col("def_pnt_y").isNotNull())
    p = p.dropDuplicates([*keys, "point_id"]).select(*keys, "def_pnt_x", "def_pnt_y", *maps.grid_columns()[:2])
    comps = _components(_dense_cells(p, keys, min_points), keys)
    cell_comp = comps.select(*keys, F.col("x").alias("MICRO_GRID_X"), F.col("y").alias("MICRO_GRID_Y"), "comp")
    pc = p.join(cell_comp, on=[*keys, "MICRO_GRID_X", "MICRO_GRID_Y"], how="inner")
    g = pc.groupBy(*keys, "comp").agg(
        F.count(F.lit(1)).alias("POINTS"), F.count_distinct("MICRO_GRID_X", "MICRO_GRID_Y").alias("CELLS"),
        F.avg("def_pnt_x").alias("CENTER_X"), F.avg("def_pnt_y").alias("CENTER_Y"),
        F.min("def_pnt_x").alias("MIN_X"), F.max("def_pnt_x").alias("MAX_X"),
        F.min("def_pnt_y").alias("MIN_Y"), F.max("def_pnt_y").alias("MAX_Y"),
    )
    w = Window.partitionBy(*keys).orderBy(F.col("POINTS").desc(), "CENTER_X", "CENTER_Y")
    g = g.withColumn("CLUSTER", F.row_number().over(w).cast("int"))
    r = drill.per_request(g)
    return r.select(F.col("request_id").alias("REQUEST_ID"), "CLUSTER", "POINTS", "CELLS", "CENTER_X", "CENTER_Y",
                    "MIN_X", "MAX_X", "MIN_Y", "MAX_Y")
