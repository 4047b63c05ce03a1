"""Upsert of validated uploads into the glass history by machine-row key.

Both inputs are brought to one layout with a ranking key and unioned; one
window per row key keeps the winning version. A key's versions are the copies
of one machine row, so each window partition is small. The rule is a pure
function of the rows, so merging the same uploads again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.functions import nan_to_null
from defectlens.functions.tasks import dealt

ROW_KEY = ["GLASS_ID", "PROCESS", "MACHINE_ID", "CODE", "TIMESTAMP"]
MERGED_COLUMNS = ["GLASS_ID", "MODEL", "TIMESTAMP", "PROCESS", "LINE", "MACHINE", "MACHINE_NO", "MACHINE_ID", "CODE",
                  "DEFECT_QTY", "WEEK_LABEL", "LOADED_AT"]


def history_as_merged(history: DataFrame) -> DataFrame:
    """History rows in the merged layout (rows without a time are not carried)."""
    h = history.where(F.col("ts").isNotNull())
    return h.select(
        F.col("glass_id").alias("GLASS_ID"), F.col("model").alias("MODEL"), F.col("ts").alias("TIMESTAMP"),
        F.col("process").alias("PROCESS"), F.col("line").alias("LINE"), F.col("machine").alias("MACHINE"),
        F.col("machine_no").alias("MACHINE_NO"), F.col("machine_id").alias("MACHINE_ID"), F.col("code").alias("CODE"),
        nan_to_null("defect_qty").alias("DEFECT_QTY"), F.col("week_label").alias("WEEK_LABEL"),
        F.col("loaded_at").alias("LOADED_AT"),
    )


def merge_history(current: DataFrame, uploads: DataFrame) -> DataFrame:
    """One row per row key over the current merged history and accepted uploads.

    ``current`` is in the merged layout (see ``history_as_merged``). An upload
    holding the key wins: the latest ``UPLOADED_AT``, then the highest
    ``UPLOAD_ROW_ID``; its week label is null and its load time is its upload
    time. Otherwise the current row with the latest load time, then the highest
    quantity, then the smallest line, machine, number, week label and model
    wins (nulls lowest), so the choice never depends on row order.
    """
    cur = current.select(*MERGED_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("long").alias("_uid"))
    up = uploads.select(
        "GLASS_ID", "MODEL", "TIMESTAMP", "PROCESS", "LINE", "MACHINE", "MACHINE_NO", "MACHINE_ID", "CODE",
        "DEFECT_QTY", F.lit(None).cast("string").alias("WEEK_LABEL"), F.col("UPLOADED_AT").alias("LOADED_AT"),
        F.lit(1).alias("_src"), F.col("UPLOAD_ROW_ID").alias("_uid"),
    )
    both = dealt(cur.unionByName(up), *ROW_KEY)
    w = Window.partitionBy(*ROW_KEY).orderBy(
        F.col("_src").desc(), F.col("LOADED_AT").desc_nulls_last(), F.col("_uid").desc_nulls_last(),
        F.col("DEFECT_QTY").desc_nulls_last(), F.col("LINE").asc_nulls_first(), F.col("MACHINE").asc_nulls_first(),
        F.col("MACHINE_NO").asc_nulls_first(), F.col("WEEK_LABEL").asc_nulls_first(), F.col("MODEL").asc_nulls_first(),
    )
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(*MERGED_COLUMNS)


def with_uploads(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """History in its own layout with accepted uploads in place of the rows whose keys they hold.

    Of several uploads of a key the one that ``merge_history`` picks counts; history rows that no upload
    replaces stay as they are, repeats and rows without a time included.
    """
    columns = {"TIMESTAMP": "ts"} | {c: c.lower() for c in MERGED_COLUMNS if c != "TIMESTAMP"}
    none = history_as_merged(history.limit(0))
    new = merge_history(none, uploads).withColumnsRenamed(columns)
    keys = [columns[c] for c in ROW_KEY]
    return history.select(*new.columns).join(new.select(*keys), keys, "left_anti").unionByName(new)
