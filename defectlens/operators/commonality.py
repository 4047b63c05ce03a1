"""Unit commonality: which units the defective glasses have in common.

When a defect rate rises without one line to blame, engineers look for the
units that defective glasses passed more often than glasses in general. For
every trailing window, model, code and machine type this compares each unit's
share of the defective glasses with its share of all inspected glasses; a
``LIFT`` well above 1 marks a unit the defective glasses have in common.

Plan shape. One aggregate reduces the 35-day slice to one row per window
bucket, unit and glass (map-side partial aggregation collapses repeated
rows). Windows are exploded after that aggregate; a glass's status (any
defect on it in the window, whatever the unit) is a second aggregate joined
back on the glass key, and the unit and machine-type counts are two small
aggregates. The no-read placeholder id stands for many glasses and is left
out, so it cannot become one hot glass key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions import nan_to_null
from defectlens.operators.periods import WINDOWS, _ts_lit, explode_windows, resolve_anchor, window_bucket, window_start
from defectlens.operators.quality import NOREAD_GLASS

CST = "CST_SLOT"


def unit_commonality(history: DataFrame, anchor: dt.datetime | None = None, windows: dict[str, int] = WINDOWS,
                     placeholder: str = NOREAD_GLASS) -> DataFrame:
    """Per window, model, code, process, machine type and unit: shares of defective and of all glasses.

    A glass is inspected in a window when it has a non-null quantity for the
    code there, and defective when its largest quantity is above 0. Cassette
    slot rows and rows without a machine type or unit are left out.
    """
    anchor = anchor if anchor is not None else resolve_anchor(history)
    cols = ["WINDOW", "MODEL", "CODE", "PROCESS", "MACHINE", "MACHINE_ID", "GLASSES", "DEFECTIVE", "TOTAL_GLASSES",
            "TOTAL_DEFECTIVE", "GLASS_SHARE", "DEFECT_SHARE", "LIFT"]
    if anchor is None:
        return history.sparkSession.createDataFrame(
            [], "WINDOW string, MODEL string, CODE string, PROCESS string, MACHINE string, MACHINE_ID string, "
                "GLASSES bigint, DEFECTIVE bigint, TOTAL_GLASSES bigint, TOTAL_DEFECTIVE bigint, "
                "GLASS_SHARE double, DEFECT_SHARE double, LIFT double")
    h = history.where(
        (F.col("ts") >= _ts_lit(window_start(anchor, max(windows.values()))))
        & (F.col("machine") != CST) & F.col("machine_id").isNotNull() & (F.col("glass_id") != placeholder)
    )
    h = h.select("glass_id", "model", "code", "process", "machine", "machine_id",
                 window_bucket(F.col("ts"), anchor, windows).alias("_bucket"), nan_to_null("defect_qty").alias("q"))
    unit = ["model", "code", "process", "machine", "machine_id"]
    base = h.groupBy("_bucket", *unit, "glass_id").agg(F.max("q").alias("q"))
    per_window = explode_windows(base, "_bucket", windows).groupBy("WINDOW", *unit, "glass_id").agg(
        F.max("q").alias("q")
    )
    status = per_window.groupBy("WINDOW", "model", "code", "glass_id").agg(F.max("q").alias("gq")).where(
        F.col("gq").isNotNull()
    )
    seen = per_window.select("WINDOW", *unit, "glass_id").join(status, on=["WINDOW", "model", "code", "glass_id"])
    defective = (F.col("gq") > 0).cast("long")
    units = seen.groupBy("WINDOW", *unit).agg(F.count(F.lit(1)).alias("GLASSES"), F.sum(defective).alias("DEFECTIVE"))
    types = seen.select("WINDOW", "model", "code", "process", "machine", "glass_id", "gq").distinct().groupBy(
        "WINDOW", "model", "code", "process", "machine"
    ).agg(F.count(F.lit(1)).alias("TOTAL_GLASSES"), F.sum(defective).alias("TOTAL_DEFECTIVE"))
    j = units.join(types, on=["WINDOW", "model", "code", "process", "machine"])
    glass_share = F.col("GLASSES") / F.col("TOTAL_GLASSES")
    defect_share = F.try_divide(F.col("DEFECTIVE").cast("double"), F.col("TOTAL_DEFECTIVE"))
    return j.select(
        "WINDOW", F.col("model").alias("MODEL"), F.col("code").alias("CODE"), F.col("process").alias("PROCESS"),
        F.col("machine").alias("MACHINE"), F.col("machine_id").alias("MACHINE_ID"), "GLASSES", "DEFECTIVE",
        "TOTAL_GLASSES", "TOTAL_DEFECTIVE", glass_share.alias("GLASS_SHARE"), defect_share.alias("DEFECT_SHARE"),
        F.try_divide(defect_share, glass_share).alias("LIFT"),
    ).select(*cols)
