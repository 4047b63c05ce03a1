"""Ranking of the worst defect codes in the upstream defects-per-glass summary.

The summary (``dpu_rollup``) is already aggregated upstream, so every step is
a small aggregate or window over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions import ordinal_label, round_half_even
from defectlens.operators.periods import latest_periods_grouped

GROUP = ["factory", "product"]
RANK_GROUP = ["factory", "product", "process_desc"]


def _kept_rows(rollup: DataFrame, time_frame: str, time_range: int) -> DataFrame:
    framed = rollup.where(F.col("window_frame") == time_frame)
    return latest_periods_grouped(framed, GROUP, "period", time_range)


def code_ranks(rollup: DataFrame, time_frame: str = "DATE", time_range: int = 2, top: int = 5) -> DataFrame:
    """The ``top`` codes by mean DPU per factory, product and process over the latest periods."""
    kept = _kept_rows(rollup, time_frame, time_range)
    m = kept.groupBy(*RANK_GROUP, "code").agg(F.avg("dpu").alias("MEAN_DPU"))
    w = Window.partitionBy(*RANK_GROUP).orderBy(
        round_half_even("MEAN_DPU", 9).desc_nulls_last(), F.col("code").asc()
    )
    r = m.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= top)
    return r.withColumn("RANK_LABEL", ordinal_label(F.col("_pos"))).drop("_pos")


def worst_codes(rollup: DataFrame, time_frame: str = "DATE", time_range: int = 2) -> DataFrame:
    """Top five defect codes by mean DPU over the latest periods of one kind."""
    r = code_ranks(rollup, time_frame, time_range)
    return r.select(
        F.col("factory").alias("FACTORY"), F.col("product").alias("PRODUCT"),
        F.col("process_desc").alias("PROCESS_DESC"), F.col("code").alias("CODE"), "MEAN_DPU", "RANK_LABEL",
    )


def worst_codes_all_frames(rollup: DataFrame, frames=("DATE", "WEEK", "MONTH"), time_range: int = 2) -> DataFrame:
    """Top five worst codes for several period kinds at once, tagged with the kind."""
    out = None
    for f in frames:
        part = worst_codes(rollup, f, time_range).select(F.lit(f).alias("WINDOW_FRAME"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def tag_worst_codes(rollup: DataFrame, time_frame: str = "DATE", time_range: int = 2, ignore: str = "ignore") -> DataFrame:
    """Every summary row with its code's worst-code label, or ``ignore``.

    A row carries the label only when it is in the period kind, in a kept
    period and its code is among the top five of its group. Both lookups are
    left joins on keys that are unique on the right, so every input row
    survives exactly once.
    """
    framed = rollup.where(F.col("window_frame") == time_frame)
    periods = framed.select(*GROUP, "period").where(F.col("period").isNotNull()).distinct()
    w = Window.partitionBy(*GROUP).orderBy(F.col("period").desc())
    kept = periods.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= time_range).select(
        *GROUP, "period", F.lit(True).alias("_kept")
    )
    ranks = code_ranks(rollup, time_frame, time_range).select(*RANK_GROUP, "code", "RANK_LABEL")
    j = rollup.join(kept, on=GROUP + ["period"], how="left").join(ranks, on=RANK_GROUP + ["code"], how="left")
    tagged = F.when(
        (F.col("window_frame") == time_frame) & F.col("_kept") & F.col("RANK_LABEL").isNotNull(), F.col("RANK_LABEL")
    ).otherwise(F.lit(ignore))
    return j.select(*rollup.columns, tagged.alias("DPU_RANK"))


def rollup_week_shifts(rollup: DataFrame, pk_threshold: float = 0.05, threshold: float = 0.10) -> DataFrame:
    """Week-to-week DPU shifts in the upstream weekly summary, identical copies counted once."""
    r = rollup.where((F.col("window_frame") == "WEEK") & F.col("period").isNotNull()).distinct()
    k = ["factory", "product", "process_desc", "code"]
    g = r.groupBy(*k, "period").agg(F.coalesce(F.sum("defect_qty"), F.lit(0.0)).alias("DEFECTS"), F.sum("glass_count").alias("GLASSES"))
    g = g.where(F.col("GLASSES") != 0).withColumn("DPU", F.col("DEFECTS") / F.col("GLASSES"))
    w = Window.partitionBy(*k).orderBy("period")
    s = g.select(
        *k, F.col("period").alias("CURR_PERIOD"), F.lag("period").over(w).alias("PREV_PERIOD"),
        F.col("DPU").alias("CURR_DPU"), F.lag("DPU").over(w).alias("PREV_DPU"),
    ).where(F.col("PREV_PERIOD").isNotNull())
    s = s.withColumn("DELTA_DPU", F.col("CURR_DPU") - F.col("PREV_DPU"))
    limit = F.when(F.col("code").contains("PK"), F.lit(pk_threshold)).otherwise(F.lit(threshold))
    s = s.where(F.abs("DELTA_DPU") >= limit)
    return s.select(
        F.col("factory").alias("FACTORY"), F.col("product").alias("PRODUCT"),
        F.col("process_desc").alias("PROCESS_DESC"), F.col("code").alias("CODE"),
        "CURR_PERIOD", "PREV_PERIOD", "CURR_DPU", "PREV_DPU", "DELTA_DPU",
    )
