"""Combinations of units whose shared glasses have more defects than any part of the combination explains.

The search goes level by level: pairs are counted first, and three units are only looked at where each two of them
share enough glasses. Glasses that passed the same units are added up beforehand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions import nan_to_null
from defectlens.operators.maps import are_few
from defectlens.operators.quality import NOREAD_GLASS

GROUP = ["MODEL", "CODE"]


def unit_routes(history: DataFrame) -> DataFrame:
    """MODEL, CODE, UNITS (sorted), GLASSES and DEFECTS of the glasses that passed the same units, in any order."""
    unit = F.when(~F.col("machine").eqNullSafe("CST_SLOT"), F.col("machine_id"))
    glasses = history.where(F.col("glass_id") != NOREAD_GLASS).groupBy("model", "code", "glass_id").agg(
        F.avg(nan_to_null("defect_qty")).alias("q"), F.array_sort(F.collect_set(unit)).alias("UNITS"))
    return glasses.where("q is not null").groupBy(F.col("model").alias("MODEL"), F.col("code").alias("CODE"), "UNITS").agg(
        F.count(F.lit(1)).alias("GLASSES"), F.sum("q").alias("DEFECTS"))


def _after(units, unit):
    """The units that follow ``unit`` in a sorted list without repeats."""
    return F.slice(units, F.array_position(units, unit).cast("int") + 1, F.size(units))


def _dpu(rows: DataFrame, *units: str) -> DataFrame:
    g = rows.groupBy(*GROUP, *units).agg(F.sum("GLASSES").alias("GLASSES"), F.sum("DEFECTS").alias("DEFECTS"))
    return g.select(*GROUP, *units, "GLASSES", (F.col("DEFECTS") / F.col("GLASSES")).alias("DPU"))


def unit_pairs_of(routes: DataFrame) -> DataFrame:
    """MODEL, CODE, UNIT_1, UNIT_2, GLASSES, DPU and PART_DPU (the worse of both units alone) of every pair that shares a glass."""
    one = routes.withColumn("UNIT_1", F.explode("UNITS"))
    single = _dpu(one, "UNIT_1").drop("GLASSES")
    pairs = _dpu(one.withColumn("UNIT_2", F.explode(_after("UNITS", F.col("UNIT_1")))), "UNIT_1", "UNIT_2")
    for name in ("UNIT_1", "UNIT_2"):
        pairs = pairs.join(single.select(*GROUP, F.col("UNIT_1").alias(name), F.col("DPU").alias(f"_{name}")), [*GROUP, name])
    return pairs.withColumn("PART_DPU", F.greatest("_UNIT_1", "_UNIT_2")).drop("_UNIT_1", "_UNIT_2")


def worse_than_parts(routes: DataFrame, pairs: DataFrame, min_glasses: int = 10, min_excess: float = 0.5) -> DataFrame:
    """Pairs and triples that ``min_glasses`` or more passed and whose DPU exceeds that of each part by ``min_excess``."""
    frequent = pairs.where(F.col("GLASSES") >= min_glasses)
    worst = frequent.select(*GROUP, "UNIT_1", "UNIT_2", F.greatest("DPU", "PART_DPU").alias("part"))
    few = are_few(worst)

    def part(first: str, second: str) -> DataFrame:
        p = worst.select(*GROUP, F.col("UNIT_1").alias(first), F.col("UNIT_2").alias(second), F.col("part").alias(f"{first}+{second}"))
        return F.broadcast(p) if few else p

    rows = routes.withColumn("UNIT_1", F.explode("UNITS")).withColumn("UNIT_2", F.explode(_after("UNITS", F.col("UNIT_1"))))
    rows = rows.join(part("UNIT_1", "UNIT_2").drop("UNIT_1+UNIT_2"), [*GROUP, "UNIT_1", "UNIT_2"], "left_semi")
    triples = _dpu(rows.withColumn("UNIT_3", F.explode(_after("UNITS", F.col("UNIT_2")))), "UNIT_1", "UNIT_2", "UNIT_3")
    triples = triples.where(F.col("GLASSES") >= min_glasses)
    for first, second in (("UNIT_1", "UNIT_2"), ("UNIT_1", "UNIT_3"), ("UNIT_2", "UNIT_3")):
        triples = triples.join(part(first, second), [*GROUP, first, second])
    triples = triples.withColumn("PART_DPU", F.greatest("`UNIT_1+UNIT_2`", "`UNIT_1+UNIT_3`", "`UNIT_2+UNIT_3`"))
    columns = [*GROUP, "UNIT_1", "UNIT_2", "UNIT_3", "GLASSES", "DPU", "PART_DPU"]
    both = frequent.withColumn("UNIT_3", F.lit(None).cast("string")).select(*columns).unionByName(triples.select(*columns))
    return both.withColumn("EXCESS", F.col("DPU") - F.col("PART_DPU")).where(F.round("EXCESS", 9) >= min_excess)
