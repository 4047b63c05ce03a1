"""Groups of findings that describe the same trouble, because largely the same glasses are behind them.

Glasses that were at the same places (lines or units) at about the same time are counted together before findings are
compared. Windows are nested, so pairs are formed of places, with the shortest windows that hold a glass at either; findings,
which are places with a window, are only compared by the sums. Findings, and links between them, are bounded by the registered
units, codes and windows; only the glasses grow with the history.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.operators.chains import smallest_reachable
from defectlens.operators.maps import PLACE, are_few, place_glasses, request_targets
from defectlens.operators.periods import WINDOWS, resolve_anchor, window_bucket
from defectlens.operators.quality import NOREAD_GLASS
from defectlens.session import checkpoint_dir

ORDER = ["PROCESS", "LINE", "MACHINE_ID", "LOGIC", "WINDOW"]
PART = ["MODEL", "CODE"]


def _joined(t: pa.Table) -> pa.Table:
    """A group number for each target of a model and code; linked targets share it."""
    ends = np.array([t["a"].to_pylist(), t["b"].to_pylist()]).T
    names, at = np.unique(ends, return_inverse=True)
    group = smallest_reachable(at.reshape(-1, 2), len(names))
    keys = [pa.array([t[k][0].as_py()] * len(names), pa.string()) for k in PART]
    return pa.table([*keys, pa.array(names.tolist(), pa.string()), pa.array(names[group].tolist(), pa.string())], [*PART, "target", "group"])


def finding_groups(findings: DataFrame, history: DataFrame, anchor: dt.datetime | None = None, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """Each finding with its number of glasses and its group.

    Two findings of a model and code are linked if ``share`` (as a fraction) of the smaller one's glasses are behind both.
    Findings behind which there are no glasses but the no-read placeholder stay alone.
    """
    anchor = anchor if anchor is not None else resolve_anchor(history)
    asked = findings.select("LOGIC", "WINDOW", *PART, "PROCESS", "LINE", "MACHINE_ID", "LEVEL").select(
        "*", F.col("WINDOW").alias("window_label"), F.struct(*ORDER).alias("finding"))
    targets = request_targets(asked, history.where("machine_id is not null"))
    targets = targets.withColumn("target", F.to_json(F.array("PROCESS", "KIND", "MATCH", F.col("DAYS").cast("string"))))
    targets = targets.withColumn("place", F.dense_rank().over(Window.partitionBy(*PART).orderBy("PROCESS", "KIND", "MATCH")))
    checkpoint_dir(history.sparkSession)
    targets = targets.checkpoint()
    if anchor is None:
        behind = targets.select(*PART, "place", F.lit(0).alias("age"), F.lit("").alias("glass_id")).limit(0)
    else:
        few = are_few(targets)
        places = targets.select(*PLACE, "place").distinct()
        # The length of the shortest window that holds the glass at the place.
        age = F.element_at(F.array(*map(F.lit, sorted(WINDOWS.values()))), window_bucket(F.col("ts"), anchor))
        behind = place_glasses(targets, history.where(F.col("glass_id") != NOREAD_GLASS), anchor, few)
        behind = behind.join(F.broadcast(places) if few else places, PLACE).select(*PART, "place", age.alias("age"), "glass_id")

    kinds = behind.groupBy(*PART, "glass_id").agg(F.array_sort(F.collect_list(F.struct("place", "age"))).alias("places"))
    kinds = kinds.groupBy(*PART, "places").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.monotonically_increasing_id()).checkpoint()
    pairs = kinds.select(*PART, "places", "n", F.inline("places").alias("place_a", "age_a"))
    pairs = pairs.select(*PART, "place_a", "age_a", "n", F.inline("places").alias("place_b", "age_b")).where("place_a <= place_b")
    both = pairs.groupBy(*PART, "place_a", "age_a", "place_b", "age_b").agg(F.sum("n").alias("n"))
    windows = targets.select(*PART, "place", "DAYS", "target").distinct()
    for end in "ab":
        both = both.join(windows.select(*PART, F.col("place").alias(f"place_{end}"), F.col("DAYS").alias(f"days_{end}"), F.col("target").alias(end)),
                         [*PART, f"place_{end}"]).where(F.col(f"days_{end}") >= F.col(f"age_{end}"))
    both = both.where("place_a < place_b or days_a <= days_b").groupBy(*PART, "a", "b").agg(F.sum("n").alias("both")).checkpoint()
    sizes = both.where("a = b").select(*PART, F.col("a").alias("target"), F.col("both").alias("GLASSES"))
    for end in "ab":
        both = both.join(sizes.select(*PART, F.col("target").alias(end), F.col("GLASSES").alias(f"n{end}")), [*PART, end])
    links = both.where(F.col("both") * share[1] >= F.least("na", "nb") * share[0])
    groups = links.groupBy(*PART).applyInArrow(_joined, "MODEL string, CODE string, target string, group string").checkpoint()

    reach = windows.join(groups, [*PART, "target"]).groupBy(*PART, "place", "group").agg(F.max("DAYS").alias("days"))
    together = kinds.select(*PART, "kind", "n", F.inline("places")).join(reach, [*PART, "place"]).where("days >= age")
    together = together.select(*PART, "kind", "n", "group").distinct().groupBy(*PART, "group").agg(F.sum("n").alias("GROUP_GLASSES"))
    out = targets.join(sizes, [*PART, "target"], "left").join(groups, [*PART, "target"], "left").join(together, [*PART, "group"], "left")
    out = out.fillna(0, ["GLASSES", "GROUP_GLASSES"]).withColumn("group", F.coalesce("group", F.to_json("finding")))

    # Numbers run on from one model and code to the next. Only their counts are gathered in one place.
    cases = out.groupBy(*PART, "group").agg(F.min("finding").alias("first"), F.count(F.lit(1)).alias("GROUP_FINDINGS"))
    number = F.row_number().over(Window.partitionBy(*PART).orderBy("first"))
    counts = cases.groupBy(*PART).agg(F.count(F.lit(1)).alias("cases")).agg(F.array_sort(F.collect_list(F.struct(*PART, "cases"))).alias("all"))
    before = counts.select(F.inline(F.transform("all", lambda c, i: F.struct(
        c["MODEL"].alias("MODEL"), c["CODE"].alias("CODE"),
        F.aggregate(F.slice("all", 1, i), F.lit(0).cast("long"), lambda total, other: total + other["cases"]).alias("before")))))
    cases = cases.withColumn("number", number).join(before, PART).withColumn("GROUP_NO", F.col("number") + F.col("before"))
    return out.join(cases.select(*PART, "group", "GROUP_NO", "GROUP_FINDINGS"), [*PART, "group"]).select(
        "LOGIC", "WINDOW", "MODEL", "PROCESS", "LINE", "MACHINE_ID", "CODE", "LEVEL", "GLASSES", "GROUP_NO", "GROUP_FINDINGS", "GROUP_GLASSES")
