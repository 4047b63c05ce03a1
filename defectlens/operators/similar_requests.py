"""Earlier drill requests with similar defect maps.

A request's profile is the number of its points in each macro zone; its likeness to another one is the cosine of both.
Requests are compared block with block as matrices, and only the best of each block leave a task.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.operators.maps import MACRO_CELLS, Drilldown, grid_columns
from defectlens.operators.periods import _ts_lit

#: Requests of a block, which are compared with as many others in one task.
BLOCK = 10_000


def zone_profiles(requests: DataFrame, history: DataFrame, points: DataFrame) -> DataFrame:
    """REQUEST_ID, at (the order of filing), REMARK and zones: points in each macro zone, for requests with any point."""
    drill = Drilldown(requests, history, points)
    used = drill.target_points.where("def_pnt_x is not null and def_pnt_y is not null")
    zones = used.select(*drill.TKEYS, grid_columns()[4]).groupBy(*drill.TKEYS).agg(
        F.array(*(F.count_if(F.col("MACRO_ID") == zone).cast("double") for zone in range(1, MACRO_CELLS**2 + 1))).alias("zones"))
    at = F.timestamp_diff("MICROSECOND", _ts_lit(dt.datetime(1970, 1, 1)), F.col("requested_at"))
    targets = drill.targets.select("request_id", "requested_at", "remark", *drill.TKEYS)
    return targets.join(zones, drill.TKEYS).select("request_id", at.alias("at"), "remark", "zones")


def similar_past_requests(profiles: DataFrame, best: int = 5, block: int = BLOCK) -> DataFrame:
    """The ``best`` most similar of all requests filed before each one. Equal ones rank by id."""
    profiles = profiles.withColumn("blocks", F.lit(-(-profiles.count() // block)))
    p = profiles.withColumn("own", F.pmod(F.xxhash64("request_id"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Every block is asked once for each block of earlier requests.
    asked = p.select("request_id", "at", "zones", F.col("own").cast("int").alias("asking"), F.col("other").alias("past"))
    earlier = [F.col(c).alias(f"past_{c}") for c in ("request_id", "at", "zones")]
    past = p.select(*earlier, F.col("other").alias("asking"), F.col("own").cast("int").alias("past"))

    def compare(asked: pa.Table, past: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if asked.num_rows and past.num_rows:
            past = past.sort_by("past_request_id")
            ids, at = past["past_request_id"].to_numpy(), past["past_at"].to_numpy()
            counts = np.array(past["past_zones"].to_pylist())
            sizes = (counts**2).sum(axis=1)
            for request, when, zones in zip(*(asked[c].to_pylist() for c in ("request_id", "at", "zones"))):
                mine = np.array(zones)
                alike = np.round(counts @ mine / np.sqrt(sizes * (mine @ mine)), 9)
                alike[(at > when) | (at == when) & (ids >= request)] = 0
                first = np.argsort(-alike, kind="stable")[:best]
                out += [(request, int(ids[i]), float(alike[i])) for i in first if alike[i] > 0]
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["REQUEST_ID", "PAST_REQUEST_ID", "SIMILARITY"])

    pairs = ["asking", "past"]
    found = asked.groupBy(*pairs).cogroup(past.groupBy(*pairs)).applyInArrow(compare, "REQUEST_ID long, PAST_REQUEST_ID long, SIMILARITY double")
    rank = F.row_number().over(Window.partitionBy("REQUEST_ID").orderBy(F.desc("SIMILARITY"), "PAST_REQUEST_ID"))
    found = found.withColumn("RANK", rank).where(F.col("RANK") <= best)
    remarks = profiles.select(F.col("request_id").alias("PAST_REQUEST_ID"), F.col("remark").alias("PAST_REMARK"))
    return found.join(remarks, "PAST_REQUEST_ID").select("REQUEST_ID", "RANK", "PAST_REQUEST_ID", "SIMILARITY", "PAST_REMARK")
