"""Week-to-week change of defects per glass, and the lines that explain it.

Plan shape. The history is reduced once to the per-glass maximum quantity per
model, code, ISO week, process and line (``weekly_glass_lines``). Everything
else derives from that aggregate: the weekly trend rolls it up per glass and
week, the line table per line and week. After these two small aggregates all
work (lags, contributions, ranking) runs on tables whose size is
models × codes × weeks × lines, independent of the number of glasses. Each
shift becomes a key column instead of a rescan of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions import fmt2, nan_to_null, round_half_even
from defectlens.operators.periods import with_week


def weekly_glass_lines(history: DataFrame) -> DataFrame:
    """Max non-null quantity per model, code, WEEK, process, line (null kept) and glass."""
    h = with_week(history.select("glass_id", "model", "code", "process", "line", "defect_qty", "ts", "week_label"))
    h = h.where(F.col("WEEK").isNotNull())
    return h.groupBy("model", "code", "WEEK", "process", "line", "glass_id").agg(
        F.max(nan_to_null("defect_qty")).alias("g")
    )


def weekly_totals(glass_lines: DataFrame) -> DataFrame:
    """Per model, code and WEEK: summed per-glass max, distinct glasses and DPU; no gate."""
    per_glass = glass_lines.groupBy("model", "code", "WEEK", "glass_id").agg(F.max("g").alias("q"))
    t = per_glass.groupBy("model", "code", "WEEK").agg(
        F.coalesce(F.sum("q"), F.lit(0.0)).alias("TOTAL_DEFECT"),
        F.count(F.lit(1)).alias("TOTAL_GLASS"),
    )
    return t.withColumn("DPU", F.col("TOTAL_DEFECT") / F.col("TOTAL_GLASS"))


def weekly_line_totals(glass_lines: DataFrame) -> DataFrame:
    """Per model, code, process, line (non-null) and WEEK: defects, glasses and DPU."""
    t = glass_lines.where(F.col("line").isNotNull()).groupBy("model", "code", "process", "line", "WEEK").agg(
        F.coalesce(F.sum("g"), F.lit(0.0)).alias("LINE_DEFECT"),
        F.count(F.lit(1)).alias("LINE_GLASS"),
    )
    return t.withColumn("DPU", F.col("LINE_DEFECT") / F.col("LINE_GLASS"))


def weekly_line_dpu(history: DataFrame) -> DataFrame:
    """Defects per glass for every line, model, code and ISO week, without gates."""
    t = weekly_line_totals(weekly_glass_lines(history))
    return t.select(
        F.col("model").alias("MODEL"), F.col("code").alias("CODE"), F.col("process").alias("PROCESS"),
        F.col("line").alias("LINE"), "WEEK", "LINE_DEFECT", "LINE_GLASS", "DPU",
    )


def trend_from_totals(totals: DataFrame, min_glass: int = 300, last_weeks: int = 5) -> DataFrame:
    kept = totals.where(F.col("TOTAL_GLASS") >= min_glass)
    w = Window.partitionBy("model", "code").orderBy(F.col("WEEK").desc())
    kept = kept.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= last_weeks)
    return kept.select(
        F.col("model").alias("MODEL"), F.col("code").alias("CODE"), F.col("WEEK").alias("WINDOW"),
        "TOTAL_DEFECT", "TOTAL_GLASS", "DPU",
    )


def weekly_dpu_trend(history: DataFrame, min_glass: int = 300, last_weeks: int = 5) -> DataFrame:
    """The latest weeks (five by default) with enough glasses, per model and code.

    Weeks with fewer than ``min_glass`` glasses are dropped first, then the
    latest ``last_weeks`` of the rest are kept (string order of the label).
    """
    return trend_from_totals(weekly_totals(weekly_glass_lines(history)), min_glass, last_weeks)


def dpu_shifts(trend: DataFrame, pk_threshold: float = 0.05, threshold: float = 0.10, pk_marker: str = "PK") -> DataFrame:
    """Moves between consecutive kept weeks above a per-code threshold.

    Each kept week is compared with the previous kept week, which need not be
    adjacent in the calendar. Codes containing ``pk_marker`` use the lower
    threshold.
    """
    w = Window.partitionBy("MODEL", "CODE").orderBy("WINDOW")
    t = trend.select(
        "MODEL", "CODE", F.col("WINDOW").alias("CURR_WINDOW"), F.col("DPU").alias("CURR_DPU"),
        F.lag("WINDOW").over(w).alias("PREV_WINDOW"), F.lag("DPU").over(w).alias("PREV_DPU"),
    ).where(F.col("PREV_WINDOW").isNotNull())
    t = t.withColumn("DELTA_DPU", F.col("CURR_DPU") - F.col("PREV_DPU")).withColumn("ABS_DELTA", F.abs("DELTA_DPU"))
    limit = F.when(F.col("CODE").contains(pk_marker), F.lit(pk_threshold)).otherwise(F.lit(threshold))
    t = t.where(F.col("ABS_DELTA") >= limit)
    return t.select(
        F.concat_ws("_", "MODEL", "CODE", "CURR_WINDOW", F.lit("VS"), "PREV_WINDOW").alias("ANALYSIS_NO"),
        "MODEL", "CODE", "CURR_WINDOW", "PREV_WINDOW", "CURR_DPU", "PREV_DPU", "DELTA_DPU", "ABS_DELTA",
    )


def contributions_from(shifts: DataFrame, line_totals: DataFrame, totals: DataFrame) -> DataFrame:
    """Per shift and line: both weeks' defects, glasses, DPU and weighted contribution.

    Each shift is exploded into its two weeks and joined to the small line and
    week tables on (model, code, week); the two weeks are then folded into one
    row per shift and line by conditional aggregation.
    """
    roles = shifts.select(
        "ANALYSIS_NO", "MODEL", "CODE",
        F.explode(F.array(
            F.struct(F.lit("PREV").alias("ROLE"), F.col("PREV_WINDOW").alias("WEEK")),
            F.struct(F.lit("CURR").alias("ROLE"), F.col("CURR_WINDOW").alias("WEEK")),
        )).alias("r"),
    ).select("ANALYSIS_NO", "MODEL", "CODE", "r.ROLE", "r.WEEK")
    lt = line_totals.select(
        F.col("model").alias("MODEL"), F.col("code").alias("CODE"), "WEEK", F.col("process").alias("PROCESS"),
        F.col("line").alias("LINE"), "LINE_DEFECT", "LINE_GLASS",
    )
    tot = totals.select(F.col("model").alias("MODEL"), F.col("code").alias("CODE"), "WEEK",
                        F.col("TOTAL_GLASS").alias("TOTAL"))
    j = roles.join(lt, on=["MODEL", "CODE", "WEEK"], how="inner").join(tot, on=["MODEL", "CODE", "WEEK"], how="left")

    def pick(role: str, c: str):
        return F.max(F.when(F.col("ROLE") == role, F.col(c)))

    g = j.groupBy("ANALYSIS_NO", "MODEL", "CODE", "PROCESS", "LINE").agg(
        F.coalesce(pick("PREV", "LINE_DEFECT"), F.lit(0.0)).alias("LINE_DEFECT_PREV"),
        F.coalesce(pick("PREV", "LINE_GLASS"), F.lit(0)).cast("long").alias("LINE_GLASS_PREV"),
        F.coalesce(pick("CURR", "LINE_DEFECT"), F.lit(0.0)).alias("LINE_DEFECT_CURR"),
        F.coalesce(pick("CURR", "LINE_GLASS"), F.lit(0)).cast("long").alias("LINE_GLASS_CURR"),
        pick("PREV", "TOTAL").alias("_tp"),
        pick("CURR", "TOTAL").alias("_tc"),
    )
    # Week totals come from the shift's weeks, which are always present.
    tw = roles.join(tot, on=["MODEL", "CODE", "WEEK"], how="left").groupBy("ANALYSIS_NO").agg(
        F.max(F.when(F.col("ROLE") == "PREV", F.col("TOTAL"))).alias("TOTAL_PREV"),
        F.max(F.when(F.col("ROLE") == "CURR", F.col("TOTAL"))).alias("TOTAL_CURR"),
    )
    g = g.drop("_tp", "_tc").join(tw, on="ANALYSIS_NO", how="left")

    def dpu(d, n):
        return F.when(F.col(n) > 0, F.col(d) / F.col(n)).otherwise(F.lit(0.0))

    g = g.withColumn("DPU_PREV", dpu("LINE_DEFECT_PREV", "LINE_GLASS_PREV"))
    g = g.withColumn("DPU_CURR", dpu("LINE_DEFECT_CURR", "LINE_GLASS_CURR"))
    g = g.withColumn("CONTRI_PREV", F.col("DPU_PREV") * (F.col("LINE_GLASS_PREV") / F.col("TOTAL_PREV")))
    g = g.withColumn("CONTRI_CURR", F.col("DPU_CURR") * (F.col("LINE_GLASS_CURR") / F.col("TOTAL_CURR")))
    g = g.withColumn("DELTA_CONTRI", F.col("CONTRI_CURR") - F.col("CONTRI_PREV"))
    return g.select(
        "ANALYSIS_NO", "MODEL", "CODE", "PROCESS", "LINE", "LINE_DEFECT_PREV", "LINE_GLASS_PREV",
        "LINE_DEFECT_CURR", "LINE_GLASS_CURR", "DPU_PREV", "DPU_CURR", "CONTRI_PREV", "CONTRI_CURR", "DELTA_CONTRI",
    )


def explain_from(shifts: DataFrame, contributions: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` lines per shift whose contribution moved most in the shift's direction."""
    j = contributions.join(shifts.select("ANALYSIS_NO", "PREV_WINDOW", "CURR_WINDOW", "DELTA_DPU"),
                           on="ANALYSIS_NO", how="inner")
    signed = F.when(F.col("DELTA_DPU") > 0, F.col("DELTA_CONTRI")).otherwise(-F.col("DELTA_CONTRI"))
    w = Window.partitionBy("ANALYSIS_NO").orderBy(signed.desc(), F.col("PROCESS").asc(), F.col("LINE").asc())
    r = j.withColumn("RANK", F.row_number().over(w)).where(F.col("RANK") <= top)
    return r.select(
        "ANALYSIS_NO", "MODEL", "CODE",
        F.concat(F.col("PREV_WINDOW"), F.lit(" -> "), F.col("CURR_WINDOW")).alias("WINDOW_CHANGE"),
        round_half_even("DELTA_DPU", 3).alias("TOTAL_DELTA_DPU"),
        F.col("PROCESS").alias("EXPLAIN_PROCESS"),
        F.col("LINE").alias("EXPLAIN_LINE"),
        round_half_even("DELTA_CONTRI", 3).alias("LINE_DELTA_CONTRI"),
        F.concat(F.lit("Line DPU: "), fmt2("DPU_PREV"), F.lit(" -> "), fmt2("DPU_CURR")).alias("NOTE"),
        F.col("RANK").cast("int").alias("RANK"),
    )


class ChangeAnalysis:
    """The change analysis as one set of lazily built, shared intermediate tables."""

    def __init__(self, history: DataFrame | None, min_glass: int = 300, last_weeks: int = 5,
                 glass_lines: DataFrame | None = None):
        """Build from the history, or from an already materialised ``weekly_glass_lines`` table."""
        self.glass_lines = glass_lines if glass_lines is not None else weekly_glass_lines(history)
        self.totals = weekly_totals(self.glass_lines)
        self.line_totals = weekly_line_totals(self.glass_lines)
        self.trend = trend_from_totals(self.totals, min_glass, last_weeks)
        self.shifts = dpu_shifts(self.trend)
        self.contributions = contributions_from(self.shifts, self.line_totals, self.totals)
        self.explanation = explain_from(self.shifts, self.contributions)


def line_contributions(history: DataFrame) -> DataFrame:
    """Each line's weighted contribution to each weekly shift, before and after."""
    return ChangeAnalysis(history).contributions


def weekly_change_explanation(history: DataFrame) -> DataFrame:
    """The five lines that best explain each week-to-week shift."""
    return ChangeAnalysis(history).explanation


def code_pareto_weekly(history: DataFrame) -> DataFrame:
    """Pareto of codes per model and week: DPU, rank and cumulative share of DPU."""
    t = weekly_totals(weekly_glass_lines(history))
    order = Window.partitionBy("model", "WEEK").orderBy(F.col("DPU").desc(), F.col("code").asc())
    whole = Window.partitionBy("model", "WEEK")
    cum = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = t.select(
        "*",
        F.row_number().over(order).alias("RANK"),
        F.sum("DPU").over(cum).alias("_cum"),
        F.sum("DPU").over(whole).alias("_all"),
    )
    return r.select(
        F.col("model").alias("MODEL"), "WEEK", F.col("code").alias("CODE"), "TOTAL_DEFECT", "TOTAL_GLASS", "DPU",
        F.col("RANK").cast("int").alias("RANK"),
        F.when(F.col("_all") != 0, F.col("_cum") / F.col("_all")).alias("CUM_SHARE"),
    )


def weekly_dpu_breakpoint(history: DataFrame, min_glass: int = 300, min_segment: int = 2) -> DataFrame:
    """The week where each model and code's weekly DPU changed level most clearly.

    For each split of the well-sampled weeks into two segments of at least
    ``min_segment`` weeks, the summed squared deviation from the segment means
    is computed from running sums (a window over the small weekly table); the
    split with the smallest cost wins, ties to the earliest.
    """
    t = weekly_totals(weekly_glass_lines(history)).where(F.col("TOTAL_GLASS") >= min_glass)
    k = ["model", "code"]
    o = Window.partitionBy(*k).orderBy("WEEK")
    before = o.rowsBetween(Window.unboundedPreceding, -1)
    allw = Window.partitionBy(*k)
    # Around its mean a series has small sums, so rounding noise can't decide between equal splits.
    t = t.withColumn("_mean", F.avg("DPU").over(allw)).withColumn("DPU", F.col("DPU") - F.col("_mean"))
    s = t.select(
        *k, "WEEK", "DPU", "_mean",
        F.row_number().over(o).alias("i"),
        F.count(F.lit(1)).over(allw).alias("W"),
        F.coalesce(F.sum("DPU").over(before), F.lit(0.0)).alias("s1"),
        F.coalesce(F.sum(F.col("DPU") * F.col("DPU")).over(before), F.lit(0.0)).alias("q1"),
        F.sum("DPU").over(allw).alias("S"),
        F.sum(F.col("DPU") * F.col("DPU")).over(allw).alias("Q"),
    )
    # Split before week i: segment one has i - 1 weeks.
    n1 = F.col("i") - 1
    n2 = F.col("W") - n1
    s = s.where((F.col("W") >= 2 * min_segment) & (n1 >= min_segment) & (n2 >= min_segment))
    m1 = F.col("s1") / n1
    m2 = (F.col("S") - F.col("s1")) / n2
    cost = (F.col("q1") - n1 * m1 * m1) + ((F.col("Q") - F.col("q1")) - n2 * m2 * m2)
    s = s.select(*k, "WEEK", "W", (m1 + F.col("_mean")).alias("MEAN_BEFORE"), (m2 + F.col("_mean")).alias("MEAN_AFTER"),
                 F.round(cost, 12).alias("cost"), "i")
    best = Window.partitionBy(*k).orderBy(F.col("cost").asc(), F.col("i").asc())
    r = s.withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1)
    return r.select(
        F.col("model").alias("MODEL"), F.col("code").alias("CODE"), F.col("W").alias("WEEKS"),
        F.col("WEEK").alias("BREAK_WEEK"), "MEAN_BEFORE", "MEAN_AFTER",
    )


def line_control_limits(history: DataFrame, baseline_days: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Daily DPU of every line and code against u-chart limits from its previous days.

    A line's daily DPU is the mean over its glasses of the day of each glass's
    mean non-null quantity (cassette-slot rows left out). The centre line is
    the pooled DPU (defects over glasses) of the same line and code over the
    ``baseline_days`` days before, and the limits are ``centre ± sigmas ×
    sqrt(centre / glasses of the day)``, the lower one floored at 0. ``OUT`` is
    ``HIGH`` or ``LOW`` for a day outside its limits. The daily table holds one
    row per line, code and day, so the trailing window runs over a small table
    partitioned by line and code.
    """
    h = history.where(~F.col("machine").eqNullSafe("CST_SLOT") & F.col("line").isNotNull() & F.col("ts").isNotNull())
    k = ["model", "process", "line", "code"]
    per_glass = h.groupBy(*k, F.to_date("ts").alias("DAY"), "glass_id").agg(
        F.avg(nan_to_null("defect_qty")).alias("q")
    ).where(F.col("q").isNotNull())
    daily = per_glass.groupBy(*k, "DAY").agg(F.sum("q").alias("DEFECTS"), F.count(F.lit(1)).alias("GLASSES"))
    day_no = F.datediff(F.col("DAY"), F.lit("1970-01-01").cast("date"))
    prior = Window.partitionBy(*k).orderBy(day_no).rangeBetween(-baseline_days, -1)
    d = daily.select(
        "*", F.sum("DEFECTS").over(prior).alias("_bd"), F.sum("GLASSES").over(prior).alias("_bg"),
    )
    centre = F.try_divide(F.col("_bd"), F.col("_bg"))
    half = F.lit(sigmas) * F.sqrt(centre / F.col("GLASSES"))
    d = d.select(
        *k, "DAY", "GLASSES", (F.col("DEFECTS") / F.col("GLASSES")).alias("DPU"), centre.alias("CENTER"),
        (centre + half).alias("UCL"), F.greatest(centre - half, F.lit(0.0)).alias("LCL"),
    )
    out = F.when(F.col("DPU") > F.col("UCL"), F.lit("HIGH")).when(F.col("DPU") < F.col("LCL"), F.lit("LOW"))
    return d.select(
        F.col("model").alias("MODEL"), F.col("process").alias("PROCESS"), F.col("line").alias("LINE"),
        F.col("code").alias("CODE"), "DAY", "GLASSES", "DPU", "CENTER", "UCL", "LCL", out.alias("OUT"),
    )
