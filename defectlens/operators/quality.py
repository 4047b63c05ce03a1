"""Data-quality checks, validation with quarantine, and per-glass profiles.

Validators return two DataFrames: the accepted rows, unchanged, and the
rejected rows with an array of reasons. Both come from one pass that computes
the reasons column once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens import schemas
from defectlens.functions import nan_to_null
from defectlens.functions.tasks import ROWS_A_TASK, dealt

NOREAD_GLASS = "GL000000000000"


def _reasons(*checks: tuple[F.Column, str]) -> F.Column:
    """Array of the names of failed checks (empty when all pass)."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull())


def split_valid(df: DataFrame, reasons: F.Column) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with their columns, rejected rows plus REASONS)."""
    tagged = df.withColumn("REASONS", reasons)
    ok = tagged.where(F.size("REASONS") == 0).drop("REASONS")
    bad = tagged.where(F.size("REASONS") > 0)
    return ok, bad


# ---------------------------------------------------------------- history


def validate_history(history: DataFrame, equipment: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split typed history rows into accepted rows and a quarantine with reasons.

    A row is rejected for a null time, a NaN quantity, a null line or machine,
    a unit missing from the registry, or a cassette slot whose number is not
    digits. The registry lookup is a left join to its distinct unit ids.
    """
    units = equipment.select(F.col("machine_id").alias("_reg")).distinct()
    h = history.join(units, history["machine_id"] == units["_reg"], "left")
    reasons = _reasons(
        (F.col("ts").isNull(), "NULL_TS"),
        (F.isnan("defect_qty"), "NAN_QTY"),
        (F.col("line").isNull(), "NULL_LINE"),
        (F.col("machine").isNull(), "NULL_MACHINE"),
        (F.col("_reg").isNull(), "UNKNOWN_UNIT"),
        ((F.col("machine") == "CST_SLOT") & ~F.coalesce(F.col("machine_no").rlike("^[0-9]+$"), F.lit(False)),
         "BAD_SLOT"),
    )
    ok, bad = split_valid(h, reasons)
    return ok.select(*schemas.HISTORY_COLUMNS), bad.select(*schemas.HISTORY_COLUMNS, "REASONS")


def validate_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop repeated point deliveries, then split into accepted and quarantined points."""
    p = points.dropDuplicates(["point_id"])
    x, y = F.col("def_pnt_x"), F.col("def_pnt_y")
    reasons = _reasons(
        (x.isNull(), "NULL_X"),
        (y.isNull(), "NULL_Y"),
        (F.abs(x) > 900, "X_OUT_OF_RANGE"),
        (F.abs(y) > 750, "Y_OUT_OF_RANGE"),
        (F.col("ts").isNull(), "NULL_TS"),
    )
    ok, bad = split_valid(p, reasons)
    return ok.select(*schemas.POINT_COLUMNS), bad.select(*schemas.POINT_COLUMNS, "REASONS")


def history_quality_report(history: DataFrame) -> DataFrame:
    """Rows, missing values, distinct values and empty strings of every column.

    A first scan counts rows and estimates how many values each column has.
    Columns with few values are then counted exactly in one aggregate. The
    values of other columns are dealt into more tasks the more rows there are,
    so a task's memory doesn't grow with the table.
    """
    fields = history.schema.fields
    double = {f.name for f in fields if f.dataType.typeName() == "double"}
    text = {f.name for f in fields if f.dataType.typeName() == "string"}

    def missing(name: str):
        return F.col(name).isNull() | F.isnan(name) if name in double else F.col(name).isNull()

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        aggs += [F.count_if(missing(f.name)).alias(f"{f.name}__m"), F.approx_count_distinct(f.name).alias(f"{f.name}__d"),
                 (F.count_if(F.col(f.name) == "") if f.name in text else F.lit(0)).alias(f"{f.name}__e")]
    seen = history.agg(*aggs).first()

    def line(name: str, distinct):
        return F.struct(F.lit(name.lower()).alias("COLUMN_NAME"), F.lit(seen["_rows"]).cast("long").alias("ROWS"),
                        F.lit(seen[f"{name}__m"]).cast("long").alias("MISSING"), distinct.alias("DISTINCT_VALUES"),
                        F.lit(seen[f"{name}__e"]).cast("long").alias("EMPTY_TEXT"))

    few = [f.name for f in fields if seen[f"{f.name}__d"] <= ROWS_A_TASK]
    wide = history.agg(*(F.count_distinct(F.when(~missing(c), F.col(c))).alias(c) for c in few))
    out = wide.select(F.inline(F.array(*(line(c, F.col(c)) for c in few)))) if few else None
    for name in (f.name for f in fields if f.name not in few):
        # As text, numbers need no further shuffle to be compared; adding zero makes both zeros one.
        value = (F.col(name) + 0.0).cast("string") if name in double else F.col(name)
        values = dealt(history.where(~missing(name)).select(value.alias("value")), "value").distinct()
        counted = values.agg(F.count("value").alias("n")).select(F.inline(F.array(line(name, F.col("n")))))
        out = counted if out is None else out.unionByName(counted)
    return out


def duplicate_history_rows(history: DataFrame) -> DataFrame:
    """Groups of identical history rows (null equal to null, NaN to NaN) with their size."""
    cols = history.columns
    g = dealt(history, "glass_id", "machine_id", "code", "ts").groupBy(*cols).agg(F.count(F.lit(1)).alias("COPIES"))
    return g.where(F.col("COPIES") > 1).select(*cols, "COPIES")


def unregistered_units(history: DataFrame, equipment: DataFrame) -> DataFrame:
    """Units in the history but not in the registry, with their rows, glasses and time span.

    The history is aggregated per unit first, so the anti-join runs on one row
    per unit.
    """
    g = history.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_distinct("glass_id").alias("GLASSES"),
        F.min("ts").alias("FIRST_TS"),
        F.max("ts").alias("LAST_TS"),
    )
    reg = equipment.select("machine_id").distinct()
    return g.join(reg, on="machine_id", how="left_anti").select(
        F.col("machine_id").alias("MACHINE_ID"), "ROWS", "GLASSES", "FIRST_TS", "LAST_TS"
    )


def late_arrivals(history: DataFrame, late_seconds: int = 2 * 86400) -> DataFrame:
    """Rows per day and process that arrived more than two days after they happened."""
    h = history.where(F.col("ts").isNotNull())
    delay_us = F.expr("timestampdiff(MICROSECOND, ts, loaded_at)")
    g = h.groupBy(F.to_date("ts").alias("DAY"), F.col("process").alias("PROCESS")).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(delay_us > F.lit(late_seconds * 1_000_000)).alias("LATE_ROWS"),
        (F.max(delay_us) / F.lit(3_600_000_000.0)).alias("MAX_DELAY_HOURS"),
    )
    return g.select("DAY", "PROCESS", "ROWS", "LATE_ROWS", (F.col("LATE_ROWS") / F.col("ROWS")).alias("LATE_SHARE"),
                    "MAX_DELAY_HOURS")


def noread_share(history: DataFrame, placeholder: str = NOREAD_GLASS) -> DataFrame:
    """Share of rows carrying the scanner's no-read glass id per process, line and day."""
    h = history.where(F.col("ts").isNotNull())
    g = h.groupBy(F.col("process").alias("PROCESS"), F.col("line").alias("LINE"), F.to_date("ts").alias("DAY")).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_if(F.col("glass_id") == placeholder).alias("NOREAD_ROWS"),
    )
    return g.withColumn("SHARE", F.col("NOREAD_ROWS") / F.col("ROWS"))


def map_history_reconciliation(history: DataFrame, points: DataFrame) -> DataFrame:
    """Glass and code pairs whose history quantity disagrees with their mapped points.

    Both sides are aggregated to one row per glass and code before a full
    outer join on that key.
    """
    hq = history.groupBy("glass_id", "code").agg(F.max(nan_to_null("defect_qty")).alias("HIST_QTY")).withColumn(
        "_h", F.lit(True)
    )
    mp = points.groupBy("glass_id", "code").agg(F.count_distinct("point_id").alias("_pts"))
    j = hq.join(mp, on=["glass_id", "code"], how="full_outer")
    pts = F.coalesce(F.col("_pts"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("_h").isNull(), F.lit("MAP_ONLY"))
        .when((F.col("HIST_QTY") > 0) & (pts == 0), F.lit("HISTORY_ONLY"))
        .when(pts.cast("double") != F.coalesce(F.col("HIST_QTY"), F.lit(0.0)), F.lit("MISMATCH"))
    )
    r = j.select(
        F.col("glass_id").alias("GLASS_ID"), F.col("code").alias("CODE"), "HIST_QTY", pts.alias("MAP_POINTS"),
        status.alias("STATUS"),
    )
    return r.where(F.col("STATUS").isNotNull())


def orphan_points(points: DataFrame, history: DataFrame) -> DataFrame:
    """Points whose glass never appears in the history (anti-join on distinct glass ids)."""
    glasses = history.select("glass_id").distinct()
    p = points.dropDuplicates(["point_id"]).join(glasses, on="glass_id", how="left_anti")
    return p.select(F.col("point_id").alias("POINT_ID"), F.col("glass_id").alias("GLASS_ID"),
                    F.col("code").alias("CODE"), F.col("ts").alias("TS"))


def rollup_consistency(rollup: DataFrame) -> DataFrame:
    """Summary rows that are repeated, malformed or arithmetically inconsistent, one row per issue."""
    cols = schemas.ROLLUP_COLUMNS
    g = rollup.groupBy(*cols).agg(F.count(F.lit(1)).alias("COPIES"))
    p, f = F.col("period"), F.col("window_frame")
    good_form = (
        F.when(f == "DATE", p.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
               & F.try_to_timestamp(p, F.lit("yyyy-MM-dd")).isNotNull())
        .when(f == "WEEK", p.rlike(r"^[0-9]{2}-[0-9]{2}W$"))
        .when(f == "MONTH", p.rlike(r"^[0-9]{4}-[0-9]{2}$"))
        .otherwise(F.lit(True))
    )
    gc, dq, dpu = F.col("glass_count"), F.col("defect_qty"), F.col("dpu")
    issues = _reasons(
        (F.col("COPIES") > 1, "DUPLICATE"),
        (p.isNull(), "NULL_PERIOD"),
        (p.isNotNull() & ~good_form, "BAD_PERIOD"),
        ((gc == 0) & dpu.isNotNull(), "ZERO_GLASS"),
        ((gc > 0) & dq.isNotNull() & dpu.isNotNull() & (F.abs(dpu - F.try_divide(dq, gc)) > 1e-9), "DPU_MISMATCH"),
        ((gc > 0) & dq.isNotNull() & dpu.isNull(), "MISSING_DPU"),
    )
    return g.select(*cols, "COPIES", F.explode(issues).alias("ISSUE"))


def glass_defect_profile(history: DataFrame) -> DataFrame:
    """One row per glass: codes inspected and defective, total defects, worst code and time span."""
    per_code = history.groupBy("glass_id", "code").agg(
        F.max(nan_to_null("defect_qty")).alias("q"),
        F.min("model").alias("m"),
        F.min("ts").alias("t0"),
        F.max("ts").alias("t1"),
    )
    worst = F.min(F.when(F.col("q") > 0, F.struct((-F.col("q")).alias("nq"), F.col("code").alias("code"))))
    g = per_code.groupBy("glass_id").agg(
        F.min("m").alias("MODEL"),
        F.count(F.lit(1)).alias("CODES_INSPECTED"),
        F.count_if(F.col("q") > 0).alias("CODES_DEFECTIVE"),
        F.coalesce(F.sum("q"), F.lit(0.0)).alias("TOTAL_DEFECTS"),
        worst.getField("code").alias("WORST_CODE"),
        F.min("t0").alias("FIRST_TS"),
        F.max("t1").alias("LAST_TS"),
    )
    return g.select(F.col("glass_id").alias("GLASS_ID"), "MODEL", "CODES_INSPECTED", "CODES_DEFECTIVE",
                    "TOTAL_DEFECTS", "WORST_CODE", "FIRST_TS", "LAST_TS")


def glass_routes(history: DataFrame) -> DataFrame:
    """Each glass's units in order of first visit, with its first and last time.

    Rows are reduced to one per glass and unit before the per-glass list is
    built, so a list holds at most one entry per unit of the registry.
    """
    h = history.where(F.col("ts").isNotNull())
    per_unit = h.groupBy("glass_id", "machine_id").agg(F.min("ts").alias("t0"), F.max("ts").alias("t1"))
    g = per_unit.groupBy("glass_id").agg(
        F.sort_array(F.collect_list(F.struct("t0", "machine_id"))).alias("_v"),
        F.min("t0").alias("FIRST_TS"),
        F.max("t1").alias("LAST_TS"),
    )
    route = F.transform("_v", lambda s: s["machine_id"])
    return g.select(F.col("glass_id").alias("GLASS_ID"), route.alias("ROUTE"), F.size(route).cast("long").alias("UNITS"),
                    "FIRST_TS", "LAST_TS")


def equipment_status_dpu(history: DataFrame, equipment: DataFrame) -> DataFrame:
    """Defects per glass of each registered unit before and since its current status began."""
    h = history.where(F.col("ts").isNotNull())
    per_glass = h.groupBy("machine_id", "code", "glass_id").agg(
        F.avg(nan_to_null("defect_qty")).alias("q"), F.min("ts").alias("t0")
    )
    # A glass counts by its first time at the unit, whatever was inspected then.
    per_glass = per_glass.withColumn("t0", F.min("t0").over(Window.partitionBy("machine_id", "glass_id")))
    eq = equipment.select("machine_id", "status", "status_since")
    j = per_glass.join(eq, on="machine_id", how="inner")
    period = F.when(F.col("t0") < F.col("status_since"), F.lit("BEFORE")).otherwise(F.lit("SINCE"))
    g = j.groupBy("machine_id", "status", "code", period.alias("PERIOD")).agg(
        F.count("q").alias("GLASSES"), F.avg("q").alias("DPU")
    )
    return g.select(F.col("machine_id").alias("MACHINE_ID"), F.col("status").alias("STATUS"),
                    F.col("code").alias("CODE"), "PERIOD", "GLASSES", "DPU")


def request_validation(requests: DataFrame, history: DataFrame, glasses: DataFrame) -> DataFrame:
    """Per request: known unit, known window, its day count, glasses found and earlier duplicate.

    ``glasses`` is the request-to-glass table of the drill-down.
    """
    from defectlens.operators.maps import window_days
    from defectlens.operators.periods import WINDOWS

    units = history.select(F.col("machine_id").alias("_mid")).distinct().withColumn("_known", F.lit(True))
    counts = glasses.groupBy(F.col("REQUEST_ID").alias("_rid")).agg(F.count(F.lit(1)).alias("_g"))
    r = requests.join(units, requests["machine_id"] == units["_mid"], "left")
    r = r.join(counts, r["request_id"] == counts["_rid"], "left")
    same = Window.partitionBy("model", "process", "line", "machine_id", "code", "logic", "window_label")
    first = F.min("request_id").over(same)
    return r.select(
        F.col("request_id").alias("REQUEST_ID"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("KNOWN_UNIT"),
        F.coalesce(F.col("window_label").isin(*WINDOWS.keys()), F.lit(False)).alias("KNOWN_WINDOW"),
        window_days(F.col("window_label")).cast("int").alias("DAYS"),
        F.coalesce(F.col("_g"), F.lit(0)).cast("long").alias("GLASSES"),
        F.when(first < F.col("request_id"), first).alias("DUPLICATE_OF"),
    )
