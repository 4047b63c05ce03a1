"""Glass ids for history rows that the scanner couldn't read.

Glasses pass their steps at steady intervals. So the time of any row tells when its glass entered production, and the rows of
an unread glass in one process belong to the glass of that model which entered then and has no rows of that process yet.
Intervals and tolerances are learned from the glasses that were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from defectlens.operators.quality import NOREAD_GLASS
from defectlens.session import checkpoint_dir

GLASS, STEP = ["model", "glass_id"], ["process", "machine"]
PASS = ["model", "process", "line", "day", "pass"]


def _seconds(ts: str = "ts") -> Column:
    return F.unix_micros(F.col(ts).cast("timestamp")) / 1e6


def _quantile(values: DataFrame, keys: list[str], value: Column, share: float, name: str) -> DataFrame:
    """An exact quantile in whole seconds, from counts of equal values, so no task needs all values of a key."""
    counts = values.groupBy(*keys, F.round(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*keys).agg(F.percentile("v", share, F.col("n")).alias(name))


def recover_glasses(history: DataFrame, placeholder: str = NOREAD_GLASS, pause: float = 45.0) -> DataFrame:
    """All history rows with ``RECOVERED_ID``: their glass, or null for unread rows whose glass is undecided.

    An unread pass and a glass are put together only if each is the other's best match within the usual deviation: the one with
    the fewest defect quantities not seen on the other, then the nearest in time.
    Unread rows of a line belong to one pass until none follows for ``pause`` seconds.
    Unread rows without a time, machine or line stay undecided. Only they are sorted and joined; the others pass through.
    """
    checkpoint_dir(history.sparkSession)
    read, unread = history.where(F.col("glass_id") != placeholder), history.where(F.col("glass_id") == placeholder)
    defects = F.collect_set(F.when(~F.isnan("defect_qty"), F.struct("code", "defect_qty"))).alias("defects")
    steps = read.where("ts is not null and machine is not null").groupBy(*GLASS, *STEP).agg(F.avg(F.round(_seconds(), 3)).alias("t"), defects)
    steps = steps.groupBy(*GLASS).agg(F.min("t").alias("first"), F.collect_list(F.struct(*STEP, "t", "defects")).alias("steps"))
    steps = steps.select(*GLASS, "first", F.inline("steps"))
    steps = steps.checkpoint()
    offsets = _quantile(steps, STEP, F.col("t") - F.col("first"), 0.5, "offset").checkpoint()

    entered = steps.join(offsets, STEP).withColumn("start", F.round(F.col("t") - F.col("offset"), 3))
    glasses = entered.groupBy(*GLASS).agg(
        F.median("start").alias("start"), F.collect_set("process").alias("seen"),
        F.array_distinct(F.flatten(F.collect_list("defects"))).alias("known")).checkpoint()
    by_process = entered.groupBy(*GLASS, "process").agg(F.avg("start").alias("own")).join(glasses, GLASS)
    usual = _quantile(by_process, ["process"], F.abs(F.col("own") - F.col("start")), 0.95, "usual")
    usual = usual.select("process", F.greatest(F.col("usual") * 1.5, F.lit(5.0)).alias("usual")).checkpoint()

    rows = unread.join(offsets, STEP, "left").withColumn("start", F.round(_seconds() - F.col("offset"), 3))
    rows = rows.withColumn("day", F.floor(F.col("start") / 86400)).drop("offset")
    in_order = Window.partitionBy("model", "process", "line", "day").orderBy("start")
    rows = rows.withColumn("new", (F.col("start") - F.lag("start").over(in_order) > pause).cast("int"))
    rows = rows.withColumn("pass", F.coalesce(F.sum("new").over(in_order), F.lit(0))).drop("new").checkpoint()
    passes = rows.where("start is not null and line is not null").groupBy(*PASS).agg(F.round(F.avg("start"), 3).alias("at"), defects)

    def slot(start: str) -> Column:
        return F.floor(F.col(start) / F.col("usual"))

    passes = passes.join(usual, "process").withColumn("slot", slot("at"))
    processes = [r.process for r in usual.select("process").collect()]  # a handful of production steps
    missing = glasses.select(*GLASS, "start", "known", F.explode(F.array_except(F.array(*map(F.lit, processes)).cast("array<string>"), "seen")).alias("process"))
    missing = missing.join(usual, "process").withColumn("slot", F.explode(F.array(*[slot("start") + i for i in (-1, 0, 1)]))).drop("usual")
    pairs = passes.join(missing, ["model", "process", "slot"]).withColumn("gap", F.abs(F.col("at") - F.col("start"))).where("gap <= usual")
    pairs = pairs.withColumn("other", F.size(F.array_except("defects", "known")))
    pairs = pairs.withColumn("claim", F.struct("other", "gap", *PASS))
    nearest = pairs.groupBy(*PASS).agg(F.min(F.struct("other", "gap", "glass_id")).alias("best")).select(*PASS, F.col("best.glass_id").alias("RECOVERED_ID"))
    claims = pairs.groupBy("model", "process", "glass_id").agg(F.min("claim").alias("claim"))
    claims = claims.select(F.col("glass_id").alias("RECOVERED_ID"), *[F.col(f"claim.{k}").alias(k) for k in PASS])
    found = nearest.join(claims, [*PASS, "RECOVERED_ID"])
    recovered = rows.join(found, PASS, "left").select(*history.columns, "RECOVERED_ID")
    return read.withColumn("RECOVERED_ID", F.col("glass_id")).unionByName(recovered)
