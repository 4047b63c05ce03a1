"""Route analysis: defects per glass by route from a photo line to an oven line.

Two planarization flows pair a photo (PHT) step with an oven (OVN) step. A
glass's route is its PHT line and the OVN line(s) it passed in the same flow.

Plan shape. The history is reduced to one quantity per model, code, process,
line, week and glass, then split into the PHT and OVN sides. Route statistics
never materialise every PHT × OVN row pair: the OVN side is reduced to one row
per flow, glass and OVN line carrying how many OVN rows it stands for, and the
PHT rows are weighted by that count. The placeholder glass id, which collects
rows of many glasses, therefore costs one row per distinct OVN line instead of
a quadratic number of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions import nan_to_null
from defectlens.operators.periods import latest_values, with_week

# Flows: name → (photo process, oven process).
FLOWS = {"PLN1": ("PLN1PHT", "PLN1OVN"), "PLN2": ("PLN2PHT", "PLN2OVN")}
FLOW_CODES = ("PLN1-SM", "PLN2-SM")
UNKNOWN = "Unknown"


def _flow_of(process: F.Column) -> F.Column:
    expr = None
    for name, (pht, ovn) in FLOWS.items():
        cond = process.isin(pht, ovn)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _side(process: F.Column) -> F.Column:
    phts = [p for p, _ in FLOWS.values()]
    return F.when(process.isin(*phts), F.lit("PHT")).otherwise(F.lit("OVN"))


def flow_groups(history: DataFrame, n_weeks: int = 4, dedupe: bool = False, codes=FLOW_CODES) -> DataFrame:
    """One quantity per flow side, model, code, line, week and glass.

    Rows of the flow codes and processes in the ``n_weeks`` latest weeks; the
    quantity is the sum of the glass's rows (``dedupe=False``, repeated rows
    add again) or their maximum (``dedupe=True``).
    """
    procs = [p for pair in FLOWS.values() for p in pair]
    h = history.where(F.col("code").isin(*codes) & F.col("process").isin(*procs))
    h = with_week(h.select("glass_id", "model", "code", "process", "line", "defect_qty", "ts", "week_label"))
    h = h.where(F.col("WEEK").isNotNull())
    if n_weeks:
        h = h.join(F.broadcast(latest_values(h, "WEEK", n_weeks)), on="WEEK", how="left_semi")
    h = h.where(F.col("line").isNotNull())
    q = nan_to_null("defect_qty")
    agg = F.max(q) if dedupe else F.sum(q)
    g = h.groupBy("model", "code", "process", "line", "WEEK", "glass_id").agg(F.coalesce(agg, F.lit(0.0)).alias("Q"))
    return g.select(
        _flow_of(F.col("process")).alias("FLOW_GROUP"), _side(F.col("process")).alias("SIDE"),
        "model", "code", "line", "WEEK", "glass_id", "Q",
    )


def _ovn_lines(groups: DataFrame, by_model_code: bool) -> DataFrame:
    """OVN side per flow, glass (and model, code) and line, with how many OVN rows it stands for."""
    keys = ["FLOW_GROUP", "glass_id"] + (["model", "code"] if by_model_code else [])
    return groups.where(F.col("SIDE") == "OVN").groupBy(*keys, F.col("line").alias("OVN")).agg(
        F.count(F.lit(1)).alias("W")
    )


def _weighted_routes(groups: DataFrame, dedupe: bool) -> DataFrame:
    """PHT rows with their OVN line and weight (OVN rows per line; 1 when deduplicated or unknown)."""
    pht = groups.where(F.col("SIDE") == "PHT")
    keys = ["FLOW_GROUP", "glass_id"] + (["model", "code"] if dedupe else [])
    ovn = _ovn_lines(groups, dedupe)
    j = pht.join(ovn, on=keys, how="left")
    weight = F.lit(1) if dedupe else F.coalesce(F.col("W"), F.lit(1))
    return j.select(
        "FLOW_GROUP", F.col("model").alias("MODEL"), F.col("code").alias("CODE"), F.col("WEEK").alias("WINDOW"),
        F.col("glass_id").alias("GLASS_ID"), F.col("line").alias("PHT"),
        F.coalesce(F.col("OVN"), F.lit(UNKNOWN)).alias("OVN"), F.col("Q").alias("QTY"), weight.alias("W"),
    )


def flow_routes(history: DataFrame, n_weeks: int = 4) -> DataFrame:
    """Each PHT row of the flows paired with every OVN row of the same flow and glass.

    One output row per pair, as a route listing; a PHT row without OVN rows
    gives one row with OVN 'Unknown'. The pair expansion is per distinct OVN
    line (weighted), re-expanded here only because the listing is the result.
    """
    r = _weighted_routes(flow_groups(history, n_weeks), dedupe=False)
    r = r.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("W").cast("int"))))
    return r.select("FLOW_GROUP", "MODEL", "CODE", "WINDOW", "GLASS_ID", "PHT", "OVN", "QTY")


def route_stats_from(routes: DataFrame) -> DataFrame:
    """DPU per route and week, and its change from the route's previous observed week."""
    g = routes.groupBy("FLOW_GROUP", "MODEL", "CODE", "PHT", "OVN", "WINDOW").agg(
        F.sum(F.col("QTY") * F.col("W")).alias("TOTAL_DEFECT"),
        F.count_distinct("GLASS_ID").alias("GLASS_COUNT"),
    )
    g = g.withColumn("DPU", F.col("TOTAL_DEFECT") / F.col("GLASS_COUNT"))
    w = Window.partitionBy("FLOW_GROUP", "MODEL", "CODE", "PHT", "OVN").orderBy("WINDOW")
    g = g.withColumn("DELTA", F.coalesce(F.col("DPU") - F.lag("DPU").over(w), F.lit(0.0)))
    return g.select("FLOW_GROUP", "MODEL", "CODE", "PHT", "OVN", "WINDOW", "TOTAL_DEFECT", "GLASS_COUNT", "DPU", "DELTA")


def flow_route_stats(history: DataFrame, n_weeks: int = 4) -> DataFrame:
    """DPU and weekly change of every photo-to-oven route over the latest weeks."""
    return route_stats_from(_weighted_routes(flow_groups(history, n_weeks), dedupe=False))


def marginals_from(stats: DataFrame) -> DataFrame:
    """Unweighted mean route DPU and DELTA per PHT line and per OVN line.

    Both margins come from one aggregate over a two-row ``stack`` of each route
    (PHT line, OVN line), i.e. a grouping set without a second scan.
    """
    s = stats.select(
        "FLOW_GROUP", "MODEL", "CODE", "WINDOW", "DPU", "DELTA",
        F.explode(F.array(
            F.struct(F.lit("PHT").alias("EQP_TYPE"), F.col("PHT").alias("EQP_ID")),
            F.struct(F.lit("OVN").alias("EQP_TYPE"), F.col("OVN").alias("EQP_ID")),
        )).alias("e"),
    )
    g = s.groupBy("FLOW_GROUP", "MODEL", "CODE", "WINDOW", "e.EQP_TYPE", "e.EQP_ID").agg(
        F.avg("DPU").alias("DPU"), F.avg("DELTA").alias("DELTA")
    )
    return g.select("FLOW_GROUP", "MODEL", "CODE", "WINDOW", "EQP_TYPE", "EQP_ID", "DPU", "DELTA")


def route_flow_analysis(history: DataFrame, n_weeks: int = 4, dedupe: bool = False) -> DataFrame:
    """Mean route DPU and weekly change per PHT line and per OVN line over the latest weeks.

    ``dedupe=True`` removes the repetition inflation: the maximum per glass
    instead of the sum, and pairing only within model and code, once per
    distinct OVN line.
    """
    routes = _weighted_routes(flow_groups(history, n_weeks, dedupe=dedupe), dedupe=dedupe)
    return marginals_from(route_stats_from(routes))


def route_flow_deduped(history: DataFrame, n_weeks: int = 4) -> DataFrame:
    """Route marginals without the repetition inflation."""
    return route_flow_analysis(history, n_weeks, dedupe=True)


def route_volume_matrix(history: DataFrame) -> DataFrame:
    """Distinct glasses per flow, week, PHT line and OVN line (or 'Unknown')."""
    procs = [p for pair in FLOWS.values() for p in pair]
    h = history.where(F.col("process").isin(*procs) & F.col("line").isNotNull())
    h = with_week(h.select("glass_id", "process", "line", "ts", "week_label")).where(F.col("WEEK").isNotNull())
    h = h.select(_flow_of(F.col("process")).alias("FLOW_GROUP"), _side(F.col("process")).alias("SIDE"),
                 "glass_id", "line", "WEEK")
    pht = h.where(F.col("SIDE") == "PHT").select("FLOW_GROUP", "glass_id", F.col("line").alias("PHT"), "WEEK").distinct()
    ovn = h.where(F.col("SIDE") == "OVN").select("FLOW_GROUP", "glass_id", F.col("line").alias("OVN")).distinct()
    j = pht.join(ovn, on=["FLOW_GROUP", "glass_id"], how="left").withColumn(
        "OVN", F.coalesce(F.col("OVN"), F.lit(UNKNOWN))
    )
    return j.groupBy("FLOW_GROUP", "WEEK", "PHT", "OVN").agg(F.count_distinct("glass_id").alias("GLASSES"))
