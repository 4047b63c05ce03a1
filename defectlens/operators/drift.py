"""Slow drifts: units whose defects move away from the rest of their process over weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions import nan_to_null

UNIT = ["process", "machine_id", "code"]
EPISODE = "struct<start: date, alarm: date, peak_day: date, peak: double>"


def daily_unit_excess(history: DataFrame) -> DataFrame:
    """Per unit, code and day: mean defects of its glasses less those of the whole process.

    A sample is the largest quantity of a glass at one time, so repeated rows change nothing. The process is
    summed from the units' days, which are few, not from the samples again.
    """
    h = history.where(F.col("ts").isNotNull() & ~F.col("machine").eqNullSafe("CST_SLOT"))
    samples = h.groupBy(*UNIT, "ts", "glass_id").agg(F.max(nan_to_null("defect_qty")).alias("q")).where("q is not null")
    days = samples.groupBy(*UNIT, F.to_date("ts").alias("day")).agg(F.sum("q").alias("q"), F.count("q").alias("n"))
    rest = days.groupBy("process", "code", "day").agg((F.sum("q") / F.sum("n")).alias("process_mean"))
    return days.join(rest, ["process", "code", "day"]).select(*UNIT, "day", F.round(F.col("q") / F.col("n") - F.col("process_mean"), 9).alias("x"))


def _cumulate(days: Column, mean: Column, spread: Column, slack: float, limit: float) -> Column:
    """Episodes of a cumulative sum over ``days`` in order that pass ``limit``; the sum restarts whenever it reaches zero."""
    nothing = F.lit(None).cast(EPISODE)
    start = F.struct(F.lit(0.0).alias("sum"), nothing.alias("open"), F.array().cast(f"array<{EPISODE}>").alias("closed"))

    def alarmed(state: Column) -> Column:
        found = state["open"]["alarm"].isNotNull()
        return F.when(found, F.concat(state["closed"], F.array(state["open"]))).otherwise(state["closed"])

    def step(state: Column, d: Column) -> Column:
        total = F.greatest(F.round(state["sum"] + (d["x"] - mean) / spread - slack, 9), F.lit(0.0))
        was, higher = state["open"], state["open"].isNull() | (total > state["open"]["peak"])
        grown = F.struct(
            F.coalesce(was["start"], d["day"]).alias("start"), F.coalesce(was["alarm"], F.when(total > limit, d["day"])).alias("alarm"),
            F.when(higher, d["day"]).otherwise(was["peak_day"]).alias("peak_day"), F.when(higher, total).otherwise(was["peak"]).alias("peak"))
        return F.struct(total.alias("sum"), F.when(total > 0, grown).otherwise(nothing).alias("open"),
                        F.when(total > 0, state["closed"]).otherwise(alarmed(state)).alias("closed"))

    return F.aggregate(days, start, step, alarmed)


def unit_drift_episodes(history: DataFrame, normal_days: int = 28, slack: float = 0.5, limit: float = 8.0) -> DataFrame:
    """Stretches of days in which a unit's excess defects pile up beyond ``limit`` of its own spreads.

    The first ``normal_days`` days of a unit and code show what is normal there. Units with fewer days, or without any
    spread in them, are left out. What is gathered for a unit is one number a day, however many glasses it sees.
    """
    number = F.row_number().over(Window.partitionBy(*UNIT).orderBy("day"))
    days = daily_unit_excess(history).withColumn("normal", number <= normal_days)
    normal = F.when(F.col("normal"), F.col("x"))
    units = days.groupBy(*UNIT).agg(
        F.avg(normal).alias("mean"), F.stddev_samp(normal).alias("spread"), F.min(normal).alias("low"), F.max(normal).alias("high"),
        F.array_sort(F.collect_list(F.when(~F.col("normal"), F.struct("day", "x")))).alias("days"))
    found = units.where("high > low and size(days) > 0").select(
        *UNIT, F.inline(_cumulate(F.col("days"), F.col("mean"), F.col("spread"), slack, limit)))
    return found.select(F.col("process").alias("PROCESS"), F.col("machine_id").alias("MACHINE_ID"), F.col("code").alias("CODE"),
                        F.col("start").alias("START_DAY"), F.col("alarm").alias("ALARM_DAY"), F.col("peak_day").alias("PEAK_DAY"), F.col("peak").alias("PEAK"))
