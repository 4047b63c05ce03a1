"""When glasses were made and how long they waited, against their defects: work shifts, queue times, unbroken runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions import nan_to_null
from defectlens.operators.periods import with_week
from defectlens.operators.quality import NOREAD_GLASS


def shift_dpu(history: DataFrame) -> DataFrame:
    """Defects per glass of each line, code, ISO week and eight-hour work shift.

    A glass counts once per shift, with its largest quantity; glasses without a quantity count as free of
    defects. The week is that of each row, so a night shift that runs into Monday is split.
    """
    h = with_week(history.where(F.col("ts").isNotNull() & F.col("line").isNotNull()))
    hour = F.hour("ts")
    shift = F.when((hour >= 6) & (hour < 14), "06-14").when((hour >= 14) & (hour < 22), "14-22").otherwise("22-06")
    keys = ["process", "line", "code", "WEEK", "SHIFT"]
    glasses = h.withColumn("SHIFT", shift).groupBy(*keys, "glass_id").agg(F.max(nan_to_null("defect_qty")).alias("g"))
    t = glasses.groupBy(*keys).agg(F.coalesce(F.sum("g"), F.lit(0.0)).alias("DEFECTS"), F.count("glass_id").alias("GLASSES"))
    return t.select(F.col("process").alias("PROCESS"), F.col("line").alias("LINE"), F.col("code").alias("CODE"), "WEEK", "SHIFT",
                    "DEFECTS", "GLASSES", F.try_divide("DEFECTS", "GLASSES").alias("DPU"))


def queue_time_dpu(history: DataFrame, step: int = 5) -> DataFrame:
    """Defects per glass by the minutes between the photo step and the oven step, in bins of ``step`` minutes.

    Each time at which a glass enters the oven is a visit; its wait starts at the latest photo time before it.
    The rows of a glass are few, so one grouping by glass finds its visits and its quantity together.
    """
    flow, stage = F.substring("process", 1, 4), F.substring("process", 5, 3)
    in_flow = F.col("process").isin("PLN1PHT", "PLN1OVN", "PLN2PHT", "PLN2OVN")
    times = F.when(in_flow, F.struct(flow.alias("flow"), stage.alias("stage"), "ts"))
    h = history.where(F.col("ts").isNotNull() & (F.col("glass_id") != NOREAD_GLASS))
    glasses = h.groupBy("model", "code", "glass_id").agg(F.max(nan_to_null("defect_qty")).alias("q"), F.collect_set(times).alias("times"))

    def bin_of(visit):
        photos = F.filter("times", lambda p: (p["flow"] == visit["flow"]) & (p["stage"] == "PHT") & (p["ts"] <= visit["ts"]))
        wait = visit["ts"] - F.array_max(F.transform(photos, lambda p: p["ts"]))
        minutes = F.extract(F.lit("DAY"), wait) * 1440 + F.extract(F.lit("HOUR"), wait) * 60 + F.extract(F.lit("MINUTE"), wait)
        return F.struct(visit["flow"].alias("FLOW_GROUP"), (F.floor(minutes / step) * step).cast("long").alias("WAIT_FROM"))

    visits = F.array_distinct(F.transform(F.filter("times", lambda v: v["stage"] == "OVN"), bin_of))
    waits = glasses.select("model", "code", "q", F.inline(visits)).where(F.col("WAIT_FROM").isNotNull())
    t = waits.groupBy("FLOW_GROUP", "model", "code", "WAIT_FROM").agg(F.count("q").alias("GLASSES"), F.avg("q").alias("DPU"))
    return t.select("FLOW_GROUP", F.col("model").alias("MODEL"), F.col("code").alias("CODE"), "WAIT_FROM", "GLASSES", "DPU")


def defect_runs(history: DataFrame, least: int = 8) -> DataFrame:
    """Unbroken runs of at least ``least`` defective glasses on a unit, with their first and last glass.

    A run is named by the number of good glasses before it. They are counted within each day, then over the
    days, so the samples of a busy unit are sorted by many tasks and runs still cross midnight.
    """
    unit, day = ["machine_id", "code"], ["machine_id", "code", "day"]
    h = history.where(F.col("ts").isNotNull() & ~F.col("machine").eqNullSafe("CST_SLOT")).withColumn("day", F.to_date("ts"))
    samples = h.groupBy(*day, "ts", "glass_id").agg(F.max(nan_to_null("defect_qty")).alias("q")).where("q is not null")
    in_order = Window.partitionBy(*day).orderBy("ts", "glass_id").rowsBetween(Window.unboundedPreceding, 0)
    samples = samples.withColumn("good", F.count_if(F.col("q") <= 0).over(in_order))
    bad, at = F.col("q") > 0, F.struct("ts", "glass_id")
    parts = samples.groupBy(*day, "good").agg(
        F.min(F.when(bad, at)).alias("first"), F.max(F.when(bad, at)).alias("last"), F.count_if(bad).alias("n"),
        F.sum(F.when(bad, F.col("q"))).alias("defects"),
    )
    part = F.when(F.col("n") > 0, F.struct("good", "first", "last", "n", "defects"))
    days = parts.groupBy(*day).agg(F.max("good").alias("day_good"), F.collect_list(part).alias("parts"))
    earlier = Window.partitionBy(*unit).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*unit, "parts", F.coalesce(F.sum("day_good").over(earlier), F.lit(0)).alias("before"),
                       F.sum("day_good").over(Window.partitionBy(*unit)).alias("all_good"))
    runs = days.select(*unit, "before", "all_good", F.inline("parts")).groupBy(*unit, "all_good", (F.col("before") + F.col("good")).alias("run")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("SAMPLES"), F.sum("defects").alias("DEFECTS"))
    return runs.where(F.col("SAMPLES") >= least).select(
        F.col("machine_id").alias("MACHINE_ID"), F.col("code").alias("CODE"), F.col("first.ts").alias("START_TS"),
        F.col("first.glass_id").alias("START_GLASS"), F.col("last.ts").alias("END_TS"), F.col("last.glass_id").alias("END_GLASS"),
        "SAMPLES", "DEFECTS", (F.col("run") == F.col("all_good")).alias("ONGOING"))
