"""Abnormality screening of lines, units, unit days, unit pairs and slot trends.

Five detectors score groups of glasses inside each trailing window:

* L01 ``line_zscore``: a line against its whole process.
* L02 ``unit_zscore``: a unit against the units of the same type in its line.
* L03 ``daily_spike``: a unit's most abnormal day against its own days.
* L04 ``pair_zscore``: a VCD and SHP unit pair against its line.
* L05 ``slot_correlation``: correlation of cassette slot number with defects.

Plan shape. Defect quantities repeat on every machine row of a glass, so every
statistic first collapses to one value per glass. Rows are shuffled once, by
line, code and glass, into more tasks the more rows there are. Everything per
glass then stays inside its task, whose memory doesn't grow with the history. A
glass that was at a place within one *step* (a day, or the days between two
window starts) has the same quantity in every window that holds the step, so it
is counted by step, and windows repeat only these counts. Only glasses of several
steps are repeated for each window, inside their task. The scanner's
no-read glass id, which can hold a large share of all rows, is spread over
lines and codes. All detectors except L03 start from one aggregate, the *glass
base*: sum and count of the non-null quantity (plus the earliest time) per
bucket or day, unit and glass. It keeps each detector's row selection as an
aggregated flag and its statistics in one struct column, so neither pushed-down
filters nor column pruning make the detectors' copies differ, and Spark reuses
the one shuffle. L03 needs single times and aggregates the same shuffled rows by
them, in the same manner. Only the small statistics of groups (line, unit, pair) leave
the tasks; those of the baseline are added up from them.

Window assignment is pluggable: a *slicer* names the step of a row and the
places (scope columns and window) that hold a step. The plain screening uses one
anchor and literal bounds (pushed to the scan); the weekly backfill uses a
calendar table that adds an ``AS_OF`` scope.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens import schemas
from defectlens.functions import fmt2, is_plain_number, nan_to_null, round_half_even, zero_to_epsilon
from defectlens.functions.tasks import dealt_in_order
from defectlens.operators.periods import WINDOWS, _ts_lit, resolve_anchor, window_bucket, window_labels, window_start

CST = "CST_SLOT"
UNIT_KEYS = ["model", "process", "line", "machine", "machine_no", "machine_id", "code"]


# ---------------------------------------------------------------- slicers


@dataclass
class AnchorSlicer:
    """Windows that end at one anchor day; bounds are literals pushed to the scan."""

    anchor: dt.datetime
    windows: dict[str, int] = field(default_factory=lambda: dict(WINDOWS))
    scope: list[str] = field(default_factory=list)
    step: str = "_bucket"

    def prefilter(self, df: DataFrame, ts: str = "ts") -> DataFrame:
        return df.where(F.col(ts) >= _ts_lit(window_start(self.anchor, max(self.windows.values()))))

    def with_step(self, df: DataFrame, ts: str = "ts") -> DataFrame:
        return df.withColumn("_bucket", window_bucket(F.col(ts).cast("timestamp_ntz"), self.anchor, self.windows))

    def with_places(self, df: DataFrame) -> DataFrame:
        """Adds ``_places``, the windows that hold a row's step: windows are nested, so all from the bucket on."""
        labels = window_labels(self.windows)
        windows = F.array(*(F.struct(F.lit(x).alias("WINDOW")) for x in labels))
        return df.withColumn("_places", F.slice(windows, F.col("_bucket"), F.lit(len(labels) + 1) - F.col("_bucket")))


@dataclass
class CalendarSlicer:
    """Windows given by a calendar table of (DAY, _places): the scope columns and ``WINDOW`` of all windows that hold the day.

    Its size is bounded by the calendar (days × scopes), not by the data; it is
    broadcast and joined on the day.
    """

    calendar: DataFrame
    scope: list[str]
    first_day: dt.date | None = None
    last_day: dt.date | None = None
    step: str = "_day"

    def prefilter(self, df: DataFrame, ts: str = "ts") -> DataFrame:
        """Rows with a time; inside the calendar's days when they are given (literal bounds, pushed to the scan)."""
        cond = F.col(ts).isNotNull()
        if self.first_day is not None:
            cond = cond & (F.col(ts) >= _ts_lit(dt.datetime.combine(self.first_day, dt.time())))
        if self.last_day is not None:
            end = dt.datetime.combine(self.last_day + dt.timedelta(days=1), dt.time())
            cond = cond & (F.col(ts) < _ts_lit(end))
        return df.where(cond)

    def with_step(self, df: DataFrame, ts: str = "ts") -> DataFrame:
        return df.withColumn("_day", F.to_date(ts))

    def with_places(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.calendar.withColumnRenamed("DAY", "_day")), on="_day", how="left")


# ---------------------------------------------------------------- shared pieces


def by_glass(rows: DataFrame) -> DataFrame:
    """``rows`` dealt in the order of line, code and glass: aggregates of glasses need no further shuffle, and few tasks hold the same line."""
    return dealt_in_order(rows, "process", "line", "code", "glass_id")


def _level(score, high: float, med: float):
    return F.when(score > high, "High").when(score > med, "Med").otherwise("Low")


def _finding(df: DataFrame, scope: list[str], type_: str, logic: str, machine_id, datacount,
             index, level, note) -> DataFrame:
    return df.select(
        *[F.col(c) for c in scope],
        F.lit(type_).alias("TYPE"),
        F.col("model").alias("MODEL"),
        F.col("process").alias("PROCESS"),
        F.col("line").alias("LINE"),
        machine_id.alias("MACHINE_ID"),
        F.col("code").alias("CODE"),
        F.lit(logic).alias("LOGIC"),
        F.col("WINDOW"),
        datacount.cast("long").alias("DATACOUNT"),
        round_half_even(index, 2).alias("INDEX"),
        level.alias("LEVEL"),
        note.alias("NOTE"),
    )


def screened_rows(history: DataFrame, slicer) -> DataFrame:
    """Rows inside the windows, dealt by glass: the one shuffle that all detectors read.

    Rows with a null line take part in no detector and are dropped here.
    """
    h = slicer.prefilter(history.select("glass_id", "ts", "defect_qty", *UNIT_KEYS))
    return by_glass(h.where(F.col("line").isNotNull()).withColumn("q", nan_to_null("defect_qty")))


def glass_base(rows: DataFrame, slicer) -> DataFrame:
    """Sum and count of non-null quantities per unit, glass and step, from ``screened_rows``.

    ``tmin`` is the earliest time of the group, used to pick a glass's VCD and
    SHP unit.
    """
    h = slicer.with_step(rows)
    keys = [slicer.step, *UNIT_KEYS, "glass_id"]
    machine, number = F.col("machine"), F.col("machine_no")

    def rows_of(cond):
        return F.max(F.coalesce(cond, F.lit(False)))

    stats = h.groupBy(*keys).agg(
        F.struct(
            F.sum("q").alias("qsum"),
            F.count("q").alias("qcnt"),
            F.min("ts").alias("tmin"),
            # Which detectors see the group, as aggregates of its keys. A filter on an
            # aggregate's output is not pushed into the scan, so every detector reads
            # this same aggregate and Spark computes it from a single scan.
            rows_of(~machine.eqNullSafe(CST)).alias("_line_rows"),
            rows_of(~machine.eqNullSafe(CST) & machine.isNotNull() & number.isNotNull()).alias("_unit_rows"),
            rows_of((machine == CST) & is_plain_number(number)).alias("_slot_rows"),
        ).alias("_s")
    )
    return stats.select(*keys, "_s.*")


def in_windows(rows: DataFrame, slicer) -> DataFrame:
    """Rows that have a step are repeated for each scope and window that holds it; the others are in their window already."""
    step, place = F.col(slicer.step), [*slicer.scope, "WINDOW"]
    rows = slicer.with_places(rows)
    if "WINDOW" not in rows.columns:
        # An outer one: for an inner one Spark would filter the scanned rows, and no longer share their shuffle.
        return rows.select("*", F.inline_outer("_places")).where(F.col("WINDOW").isNotNull()).drop("_places", slicer.step)
    own = F.array(F.struct(*place))
    others = [c for c in rows.columns if c not in (*place, slicer.step, "_places")]
    return rows.select(*others, F.inline(F.when(step.isNotNull(), F.col("_places")).otherwise(own)))


def _per_glass(rows: DataFrame, keys: list[str], extra: list | None = None) -> DataFrame:
    aggs = [F.sum("qsum").alias("_s"), F.sum("qcnt").alias("_c"), *(extra or [])]
    g = rows.groupBy(*keys).agg(*aggs)
    return g.withColumn("q", F.when(F.col("_c") > 0, F.col("_s") / F.col("_c"))).drop("_s", "_c")


def _glasses(steps: DataFrame, slicer, keys: list[str], extra: list | None = None) -> DataFrame:
    """Mean quantity of each glass, given by ``keys``, from its sums in each step.

    Rows are sorted by ``keys``, so the glass should come first: few rows are equal in it.

    Glasses of one step keep it and get no window. Those of several steps get a row for each scope and window, without a step.
    """
    w = Window.partitionBy(*keys)
    several = F.min(slicer.step).over(w) < F.max(slicer.step).over(w)
    rows = slicer.with_places(steps.withColumn("_several", several))
    place = [*slicer.scope, "WINDOW"]
    one = F.array(F.struct(*(F.lit(None).alias(c) for c in place)))
    rows = rows.withColumn(slicer.step, F.when(~F.col("_several"), F.col(slicer.step))).select(
        *steps.columns, F.inline(F.when(F.col("_several"), F.col("_places")).otherwise(one)))
    return _per_glass(rows, [*keys, slicer.step, *place], extra)


def _line_glasses(base: DataFrame, slicer) -> DataFrame:
    """Per line and glass: mean quantity and the glass's VCD / SHP unit.

    The unit is the machine_no of the earliest row of that machine
    type, ties to the lowest number.
    """
    def earliest(machine: str):
        return F.min(F.when(
            F.col("machine") == machine,
            F.struct(F.col("tmin").isNull().alias("a"), F.col("tmin").alias("b"),
                     F.col("machine_no").isNull().alias("c"), F.col("machine_no").alias("no")),
        ))

    keys = ["glass_id", *LINE_KEYS]
    together = base.where(F.col("_line_rows")).groupBy(*keys, slicer.step).agg(
        F.sum("qsum").alias("qsum"), F.sum("qcnt").alias("qcnt"), earliest("VCD").alias("_vcd"), earliest("SHP").alias("_shp"))
    return _glasses(
        together, slicer, keys,
        [F.min("_vcd").getField("no").alias("VCD_NO"), F.min("_shp").getField("no").alias("SHP_NO")],
    )


def _counted(glasses: DataFrame, slicer, keys: list[str]) -> DataFrame:
    """Number and moments of the quantities of glasses with the same ``keys``, for each step (or window, where glasses have one)."""
    return glasses.groupBy(*slicer.scope, "WINDOW", slicer.step, *keys).agg(
        F.count(F.lit(1)).alias("glasses"), F.count("q").alias("n"), F.sum("q").alias("_sum"), F.var_pop("q").alias("_var"),
        F.min("q").alias("_lo"), F.max("q").alias("_hi"))


def _compared(counts: DataFrame, slicer, baseline: list[str], group: list[str]) -> DataFrame:
    """Groups of glasses in each scope and window, with the mean ``m`` and number ``n`` of their quantities, and the mean ``b`` and spread ``s`` of their baseline.

    The counts of a baseline share a task, where they are added up for each window. Squares are taken about the mean of all
    steps, so that little is lost in differences of sums.
    """
    g = counts.repartition(*baseline)
    steps = Window.partitionBy(*baseline)
    g = g.withColumn("_mid", F.try_divide(F.sum("_sum").over(steps), F.sum("n").over(steps)))
    off = F.try_divide(F.col("_sum"), F.col("n")) - F.col("_mid")
    g = in_windows(g.withColumn("_squares", F.col("n") * (F.col("_var") + off * off)), slicer)
    place = [*slicer.scope, "WINDOW", *baseline]
    g = g.groupBy(*place, *group).agg(
        *(F.sum(c).alias(c) for c in ("glasses", "n", "_sum", "_squares")), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"), F.max("_mid").alias("_mid"))
    w = Window.partitionBy(*place)
    g = g.withColumn("m", F.try_divide("_sum", "n")).withColumn("_n", F.sum("n").over(w)).withColumn("b", F.try_divide(F.sum("_sum").over(w), F.col("_n")))
    off = F.col("b") - F.col("_mid")
    squares = F.greatest(F.sum("_squares").over(w) - F.col("_n") * off * off, F.lit(0.0))
    even = F.min("_lo").over(w) == F.max("_hi").over(w)  # exactly no spread, whatever sums round to
    spread = F.when(F.col("_n") > 1, F.when(even, 0.0).otherwise(F.sqrt(squares / (F.col("_n") - 1))))
    g = g.withColumn("s", spread).drop("_sum", "_squares", "_lo", "_hi", "_mid", "_n")
    return g.withColumn("z", (F.col("m") - F.col("b")) / zero_to_epsilon(F.col("s")))


def _gaps(counts: DataFrame, slicer, baseline: list[str], group: list[str], min_count: int, min_gap: float) -> DataFrame:
    """Groups of glasses whose mean quantity ``m`` exceeds the mean ``b`` of their baseline by ``min_gap`` or more."""
    return _compared(counts, slicer, baseline, group).where((F.col("n") >= min_count) & ((F.col("m") - F.col("b")) >= min_gap))


# ---------------------------------------------------------------- L01

LINE_KEYS = ["model", "process", "line", "code"]
LINE_BASELINE, LINE_GROUP = ["model", "process", "code"], ["line"]


def _line_counts(glasses: DataFrame, slicer) -> DataFrame:
    """Counts by line and pair of VCD and SHP unit. Shared by L01 and L04, so that glasses are gone through once for both."""
    return _counted(glasses, slicer, [*LINE_KEYS, "VCD_NO", "SHP_NO"])


def _line_gaps(counts: DataFrame, slicer, min_count=30, min_gap=0.5) -> DataFrame:
    return _gaps(counts, slicer, LINE_BASELINE, LINE_GROUP, min_count, min_gap)


def _line_zscore(counts: DataFrame, slicer) -> DataFrame:
    return _finding(
        _line_gaps(counts, slicer), slicer.scope, "LINE", "L01", F.col("line"), F.col("n"), F.col("z"), _level(F.col("z"), 2, 1),
        F.concat(F.lit("Line DPU "), fmt2("m"), F.lit(" (Global "), fmt2("b"), F.lit(")")),
    )


# ---------------------------------------------------------------- L02

UNIT_BASELINE, UNIT_GROUP = ["model", "process", "line", "machine", "code"], ["machine_no", "machine_id"]


def _unit_glasses(base: DataFrame, slicer) -> DataFrame:
    """Mean quantity per unit and glass, where there is one."""
    return _glasses(base.where(F.col("_unit_rows")), slicer, ["glass_id", *UNIT_KEYS]).where(F.col("q").isNotNull())


def _unit_gaps(glasses: DataFrame, slicer, min_count=30, min_gap=1.0) -> DataFrame:
    return _gaps(_counted(glasses, slicer, UNIT_BASELINE + UNIT_GROUP), slicer, UNIT_BASELINE, UNIT_GROUP, min_count, min_gap)


def _unit_zscore(glasses: DataFrame, slicer) -> DataFrame:
    return _finding(
        _unit_gaps(glasses, slicer), slicer.scope, "MACHINE", "L02", F.col("machine_id"), F.col("n"), F.col("z"),
        _level(F.col("z"), 2, 1), F.concat(F.lit("Unit DPU "), fmt2("m"), F.lit(" (Local "), fmt2("b"), F.lit(")")),
    )


# ---------------------------------------------------------------- L03


DAY_UNIT = ["model", "process", "line", "machine_id", "code"]


def daily_unit_dpu(history: DataFrame, min_samples: int = 30, prefilter=None) -> DataFrame:
    """Daily mean defects per glass per unit and code, on days with enough samples.

    A sample is one (unit, code, glass, timestamp) with the mean of its non-null
    quantities, so exact repeated rows count once. Two aggregations: samples,
    which stay with their glass, then days. Rows of cassette slots, and rows without line, unit or time, are
    left out.
    """
    h = history.select("glass_id", "ts", "defect_qty", "machine", *DAY_UNIT)
    if prefilter is not None:
        h = prefilter(h)
    h = h.where(_day_rows() & F.col("line").isNotNull() & F.col("ts").isNotNull())
    return _daily(by_glass(h).groupBy(*DAY_UNIT, "glass_id", "ts").agg(F.avg(nan_to_null("defect_qty")).alias("v")), min_samples)


def _day_rows():
    return ~F.col("machine").eqNullSafe(CST) & F.col("machine_id").isNotNull()


def _daily_of_screened(rows: DataFrame, min_samples: int = 30) -> DataFrame:
    """``daily_unit_dpu`` of ``screened_rows``, without a shuffle of its own.

    Rows are selected by aggregates, and unit numbers are counted though not needed: a filter or a missing
    column would reach the scan, and Spark would shuffle the rows once more.
    """
    samples = rows.groupBy(*DAY_UNIT, "glass_id", "ts").agg(
        F.avg(F.when(_day_rows(), F.col("q"))).alias("v"), F.max(_day_rows()).alias("_seen"), F.count("machine_no").alias("_numbers"))
    return _daily(samples.where(F.col("_seen") & (F.col("_numbers") >= 0)), min_samples)


def _daily(samples: DataFrame, min_samples: int) -> DataFrame:
    daily = samples.groupBy(*DAY_UNIT, F.to_date("ts").alias("DAY")).agg(
        F.count("v").alias("SAMPLES"), F.avg("v").alias("DAILY_DPU")
    )
    return daily.where(F.col("SAMPLES") >= min_samples).select(
        F.col("model").alias("MODEL"),
        F.col("process").alias("PROCESS"),
        F.col("line").alias("LINE"),
        F.col("machine_id").alias("MACHINE_ID"),
        F.col("code").alias("CODE"),
        "DAY",
        "SAMPLES",
        "DAILY_DPU",
    )


def _score_days(daily: DataFrame, group: list[str], min_days: int = 3) -> DataFrame:
    """Z of each day against its unit's days; units with too few or all-equal days drop out.

    A window over the daily table, which holds one row per unit and day.
    """
    w = Window.partitionBy(*group)
    d = daily.select(
        "*",
        F.count("DAILY_DPU").over(w).alias("_n"),
        F.avg("DAILY_DPU").over(w).alias("UNIT_MEAN"),
        F.stddev_samp("DAILY_DPU").over(w).alias("UNIT_STD"),
        F.min("DAILY_DPU").over(w).alias("_lo"),
        F.max("DAILY_DPU").over(w).alias("_hi"),
    )
    d = d.where((F.col("_n") >= min_days) & (F.col("_hi") > F.col("_lo")))
    return d.withColumn("Z", (F.col("DAILY_DPU") - F.col("UNIT_MEAN")) / F.col("UNIT_STD"))


def daily_unit_zscores(daily: DataFrame, min_days: int = 3) -> DataFrame:
    """Score every qualifying day of a unit against the unit's own daily history."""
    unit = ["MODEL", "PROCESS", "LINE", "MACHINE_ID", "CODE"]
    return _score_days(daily, unit, min_days).select(
        *unit, "DAY", "SAMPLES", "DAILY_DPU", "UNIT_MEAN", "UNIT_STD", "Z"
    )


def _daily_spike(daily: DataFrame, slicer, min_days: int = 3, min_z: float = 1.0) -> DataFrame:
    scope = slicer.scope
    d = in_windows(slicer.with_step(daily, "DAY"), slicer)
    group = [*scope, "WINDOW", "MODEL", "PROCESS", "LINE", "MACHINE_ID", "CODE"]
    scored = _score_days(d, group, min_days)
    best = scored.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*group).orderBy(F.col("Z").desc(), F.col("DAY").asc()))
    ).where((F.col("_rn") == 1) & (F.col("Z") > min_z))
    best = best.select(
        *scope, "WINDOW", F.col("MODEL").alias("model"), F.col("PROCESS").alias("process"),
        F.col("LINE").alias("line"), F.col("MACHINE_ID").alias("machine_id"), F.col("CODE").alias("code"),
        "DAY", "DAILY_DPU", "Z", F.col("_n").alias("n"),
    )
    return _finding(
        best, scope, "MACHINE", "L03", F.col("machine_id"), F.col("n"), F.col("Z"), _level(F.col("Z"), 3, 2),
        F.concat(
            F.lit("Max Outlier: "), F.date_format("DAY", "yyyy-MM-dd"), F.lit(" (Z "), fmt2("Z"),
            F.lit(", Daily "), fmt2("DAILY_DPU"), F.lit(")"),
        ),
    )


# ---------------------------------------------------------------- L04


def _pair_stats(counts: DataFrame, slicer) -> DataFrame:
    """Pair groups with their line baseline; no gates."""
    # The condition names a count, so that it isn't moved before the counting, which would then be done for each detector.
    photo = F.when(F.col("n") >= 0, F.col("process").contains("PHT"))
    pairs = _compared(counts.where(photo), slicer, LINE_KEYS, ["VCD_NO", "SHP_NO"])
    return pairs.where(F.col("VCD_NO").isNotNull() & F.col("SHP_NO").isNotNull())


def _pair_zscore(counts: DataFrame, slicer, min_count=10, min_gap=0.5, min_z=0.1) -> DataFrame:
    j = _pair_stats(counts, slicer).where(
        (F.col("n") >= min_count) & ((F.col("m") - F.col("b")) >= min_gap) & (F.col("z") > min_z)
    )
    mid = F.concat(F.col("line"), F.lit("_VCD"), F.col("VCD_NO"), F.lit("+SHP"), F.col("SHP_NO"))
    return _finding(
        j, slicer.scope, "INTERACTION", "L04", mid, F.col("n"), F.col("z"), _level(F.col("z"), 3, 2),
        F.concat(F.lit("Inter. DPU "), fmt2("m"), F.lit(" (Line "), fmt2("b"), F.lit(")")),
    )


# ---------------------------------------------------------------- L05


SLOT_KEYS = ["model", "process", "line", "code"]


def _slot_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("_slot_rows")).withColumn("SLOT", F.col("machine_no").cast("double"))


def _slot_correlation(base: DataFrame, slicer, min_rows=60, min_r=0.2, high_r=0.5) -> DataFrame:
    """Correlation of slot number and quantity, from the mean and number of quantities of each slot."""
    scope = slicer.scope
    k = [*scope, "WINDOW", *SLOT_KEYS]
    glasses = _glasses(_slot_rows(base), slicer, ["glass_id", *SLOT_KEYS, "SLOT"])
    s = _compared(_counted(glasses, slicer, [*SLOT_KEYS, "SLOT"]), slicer, SLOT_KEYS, ["SLOT"])
    w, n = Window.partitionBy(*k), F.col("n")
    off = F.col("SLOT") - F.try_divide(F.sum(n * F.col("SLOT")).over(w), F.sum("n").over(w))
    used = F.when(n > 0, F.col("SLOT"))
    g = s.withColumn("_off", off).groupBy(*k).agg(
        F.sum("glasses").alias("n"),
        F.min(used).alias("_s_lo"),
        F.max(used).alias("_s_hi"),
        (F.sum("n") - 1).alias("_free"),
        F.sum(n * F.col("_off") * (F.col("m") - F.col("b"))).alias("_xy"),
        F.sum(n * F.col("_off") * F.col("_off")).alias("_xx"),
        F.max("s").alias("_sy"),
    )
    g = g.withColumn("r", F.try_divide("_xy", F.sqrt(F.col("_xx") * F.col("_free")) * F.col("_sy")))
    g = g.where((F.col("n") >= min_rows) & (F.col("_s_hi") > F.col("_s_lo")) & (F.col("r") > min_r))
    return _finding(
        g, scope, "MACHINE", "L05", F.concat(F.col("line"), F.lit("_CST_SLOT_TREND")), F.col("n"), F.col("r"),
        F.when(F.col("r") > high_r, "High").otherwise("Med"),
        F.concat(F.lit("Slot Trend Detected (Corr "), fmt2("r"), F.lit(")")),
    )


# ---------------------------------------------------------------- public operators

DETECTORS = ("L01", "L02", "L03", "L04", "L05")


def _empty_findings(history: DataFrame, scope_types: list[tuple[str, str]] = ()) -> DataFrame:
    cols = [F.lit(None).cast(t).alias(n) for n, t in scope_types]
    cols += [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.FINDINGS.fields]
    return history.sparkSession.range(0).select(*cols)


def screen_sliced(history: DataFrame, slicer, detectors=DETECTORS) -> DataFrame:
    """Run the chosen detectors over the windows a slicer defines, as one plan."""
    if set(detectors) == {"L03"}:
        return _daily_spike(daily_unit_dpu(history, prefilter=slicer.prefilter), slicer)
    rows = screened_rows(history, slicer)
    base = glass_base(rows, slicer)
    parts = []
    lines = _line_counts(_line_glasses(base, slicer), slicer) if {"L01", "L04"} & set(detectors) else None
    if "L01" in detectors:
        parts.append(_line_zscore(lines, slicer))
    if "L02" in detectors:
        parts.append(_unit_zscore(_unit_glasses(base, slicer), slicer))
    if "L03" in detectors:
        parts.append(_daily_spike(_daily_of_screened(rows), slicer))
    if "L04" in detectors:
        parts.append(_pair_zscore(lines, slicer))
    if "L05" in detectors:
        parts.append(_slot_correlation(base, slicer))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def screen(
    history: DataFrame,
    anchor: dt.datetime | None = None,
    windows: dict[str, int] = WINDOWS,
    detectors=DETECTORS,
) -> DataFrame:
    """Findings of the chosen detectors over the trailing windows ending at the anchor.

    The anchor defaults to midnight of the latest day in ``history``. Returns
    zero rows with the findings schema when the history has no time at all.
    """
    anchor = anchor if anchor is not None else resolve_anchor(history)
    if anchor is None:
        return _empty_findings(history)
    return screen_sliced(history, AnchorSlicer(anchor, dict(windows)), detectors).select(*schemas.FINDING_COLUMNS)


def line_zscore(history: DataFrame, anchor: dt.datetime | None = None) -> DataFrame:
    """L01 findings: lines whose mean defects per glass exceed their process."""
    return screen(history, anchor, detectors=("L01",))


def unit_zscore(history: DataFrame, anchor: dt.datetime | None = None) -> DataFrame:
    """L02 findings: units above the other units of their type and line."""
    return screen(history, anchor, detectors=("L02",))


def daily_spike(history: DataFrame, anchor: dt.datetime | None = None) -> DataFrame:
    """L03 findings: each unit's most abnormal qualifying day per window."""
    return screen(history, anchor, detectors=("L03",))


def pair_zscore(history: DataFrame, anchor: dt.datetime | None = None) -> DataFrame:
    """L04 findings: VCD and SHP unit pairs above their line."""
    return screen(history, anchor, detectors=("L04",))


def slot_correlation(history: DataFrame, anchor: dt.datetime | None = None) -> DataFrame:
    """L05 findings: lines whose slot number correlates with defects."""
    return screen(history, anchor, detectors=("L05",))


def pair_dpu_matrix(history: DataFrame, anchor: dt.datetime | None = None) -> DataFrame:
    """Every VCD / SHP unit pair against its line per window, without detector gates."""
    anchor = anchor if anchor is not None else resolve_anchor(history)
    cols = ["WINDOW", "MODEL", "PROCESS", "LINE", "CODE", "VCD_NO", "SHP_NO", "GLASSES", "PAIR_DPU",
            "LINE_DPU", "LINE_STD", "Z"]
    if anchor is None:
        return history.sparkSession.createDataFrame([], "WINDOW string, MODEL string, PROCESS string, "
            "LINE string, CODE string, VCD_NO string, SHP_NO string, GLASSES bigint, PAIR_DPU double, "
            "LINE_DPU double, LINE_STD double, Z double")
    slicer = AnchorSlicer(anchor)
    glasses = _line_glasses(glass_base(screened_rows(history, slicer), slicer), slicer)
    j = _pair_stats(_line_counts(glasses, slicer), slicer)
    return j.select(
        "WINDOW", F.col("model").alias("MODEL"), F.col("process").alias("PROCESS"), F.col("line").alias("LINE"),
        F.col("code").alias("CODE"), "VCD_NO", "SHP_NO", F.col("n").alias("GLASSES"), F.col("m").alias("PAIR_DPU"),
        F.col("b").alias("LINE_DPU"), F.col("s").alias("LINE_STD"),
        F.when(F.col("s").isNotNull(), F.col("z")).alias("Z"),
    ).select(*cols)


def unit_pairs(history: DataFrame) -> DataFrame:
    """The VCD and SHP unit each glass used in a photo line, with its mean quantity.

    Over the whole history: one aggregate per glass, line and code with
    conditional ``min`` of (time, number) structs, no self-join.
    """
    h = history.where(
        F.col("process").contains("PHT") & ~F.col("machine").eqNullSafe(CST) & F.col("line").isNotNull()
    )

    def earliest(machine: str):
        pick = F.when(
            F.col("machine") == machine,
            F.struct(F.col("ts").isNull().alias("a"), F.col("ts").alias("b"),
                     F.col("machine_no").isNull().alias("c"), F.col("machine_no").alias("no")),
        )
        return F.min(pick).getField("no")

    g = h.groupBy("glass_id", "model", "process", "line", "code").agg(
        earliest("VCD").alias("VCD_NO"),
        earliest("SHP").alias("SHP_NO"),
        F.avg(nan_to_null("defect_qty")).alias("Q"),
    )
    return g.where(F.col("VCD_NO").isNotNull() & F.col("SHP_NO").isNotNull()).select(
        F.col("glass_id").alias("GLASS_ID"), F.col("model").alias("MODEL"), F.col("process").alias("PROCESS"),
        F.col("line").alias("LINE"), F.col("code").alias("CODE"), "VCD_NO", "SHP_NO", "Q",
    )


def slot_dpu_profile(history: DataFrame) -> DataFrame:
    """Defects per glass by cassette slot number per line, model and code, whole history."""
    h = history.where(F.col("line").isNotNull()).select(
        "glass_id", "model", "process", "line", "machine", "machine_no", "code",
        nan_to_null("defect_qty").alias("q"),
    )
    h = h.withColumn("qsum", F.col("q")).withColumn("qcnt", F.when(F.col("q").isNotNull(), F.lit(1)).otherwise(0))
    h = h.withColumn("_slot_rows", (F.col("machine") == CST) & is_plain_number("machine_no"))
    s = _per_glass(_slot_rows(h), [*SLOT_KEYS, "glass_id", "SLOT"])
    g = s.groupBy(*SLOT_KEYS, "SLOT").agg(F.count("q").alias("GLASSES"), F.avg("q").alias("DPU"))
    return g.select(
        F.col("model").alias("MODEL"), F.col("process").alias("PROCESS"), F.col("line").alias("LINE"),
        F.col("code").alias("CODE"), "SLOT", "GLASSES", "DPU",
    )


def glass_quantities(history: DataFrame) -> DataFrame:
    """One row per model, code and glass: rows and the mean, max and sum of quantities."""
    q = nan_to_null("defect_qty")
    g = history.groupBy("model", "code", "glass_id").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.avg(q).alias("Q_MEAN"),
        F.max(q).alias("Q_MAX"),
        F.coalesce(F.sum(q), F.lit(0.0)).alias("Q_SUM"),
    )
    return g.select(
        F.col("model").alias("MODEL"), F.col("code").alias("CODE"), F.col("glass_id").alias("GLASS_ID"),
        "ROWS", "Q_MEAN", "Q_MAX", "Q_SUM",
    )
