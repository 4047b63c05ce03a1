"""Positions where defects recur from glass to glass, and the line or unit those glasses have in common.

Unlike counts by grid cell, this measures distances, so a repeater on a cell border isn't split. Each code and week is
cut into tiles that overlap by the reach, so tasks work on one tile at a time; distances are taken inside a task, in blocks,
and no pair of points leaves it. What a whole code and week needs together is a table of small squares, which is bounded by
the size of the glass, not by the number of points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.functions import iso_week
from defectlens.operators.chains import smallest_reachable
from defectlens.operators.maps import distinct_points
from defectlens.session import checkpoint_dir

REACH = 9.0
TILE = 180.0
BLOCK = 4_000_000
KEY = ["code", "week"]


def _tiles(points: DataFrame) -> DataFrame:
    """Points with every tile that they lie in or within reach of."""
    def near(axis: str):
        return F.explode(F.array_distinct(F.array(*[F.floor((F.col(axis) + side * (REACH + 0.01)) / TILE) for side in (-1, 1)])))

    return points.withColumn("tx", near("x")).withColumn("ty", near("y"))


class Squares:
    """Points of a tile by small squares, whose points are all within reach of each other."""

    def __init__(self, xy: np.ndarray):
        self.xy = xy
        self.cells, of = np.unique(np.floor(xy / (REACH / 1.4143)).astype(np.int64), axis=0, return_inverse=True)
        order = np.argsort(of.reshape(-1), kind="stable")
        self.members = np.split(order, np.flatnonzero(np.diff(of.reshape(-1)[order])) + 1) if len(xy) else []
        self.place = {tuple(c): i for i, c in enumerate(self.cells.tolist())}

    def around(self, i: int) -> list[int]:
        """Squares that can hold points within reach of square ``i``, itself included."""
        x, y = self.cells[i].tolist()
        return [j for dx in range(-2, 3) for dy in range(-2, 3) if (j := self.place.get((x + dx, y + dy))) is not None]

    def near(self, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Which points of ``b`` are within reach of those of ``a``, a block of ``a`` at a time."""
        step = max(1, BLOCK // max(1, len(b)))
        for start in range(0, len(a), step):
            part = slice(start, start + step)
            gaps = ((self.xy[a[part], None] - self.xy[None, b]) ** 2).sum(axis=2)
            yield part, gaps.round(6) <= REACH**2


def recurring(xy: np.ndarray, glass: np.ndarray, least: float) -> np.ndarray:
    """Whether points of at least ``least`` different glasses lie within reach of each point."""
    squares, found = Squares(xy), np.zeros(len(xy), bool)
    for i, own in enumerate(squares.members):
        if len(np.unique(glass[own])) >= least:
            found[own] = True
            continue
        others = np.concatenate([squares.members[j] for j in squares.around(i)])
        others = others[np.argsort(glass[others], kind="stable")]
        firsts = np.flatnonzero(np.diff(glass[others], prepend=-1))
        if len(firsts) >= least:
            for part, near in squares.near(own, others):
                found[own[part]] = np.logical_or.reduceat(near, firsts, axis=1).sum(axis=1) >= least
    return found


def _mark(t: pa.Table) -> pa.Table:
    """The recurring points of a tile, without those that only lie in its margin."""
    xy = np.column_stack([t["x"].to_numpy(), t["y"].to_numpy()])
    glass = t["glass_id"].combine_chunks().dictionary_encode().indices.to_numpy()
    home = (np.floor(xy / TILE) == np.column_stack([t["tx"].to_numpy(), t["ty"].to_numpy()])).all(axis=1)
    found = recurring(xy, glass, t["total"][0].as_py() * 0.3 - 1e-9) & home
    return t.select([*KEY, "point_id"]).filter(pa.array(found))


def _surroundings(t: pa.Table) -> pa.Table:
    """For each square with recurring points: the squares linked to it and the glasses within reach of it."""
    xy, recurs = np.column_stack([t["x"].to_numpy(), t["y"].to_numpy()]), t["recurs"].to_numpy()
    tile = np.array([t["tx"][0].as_py(), t["ty"][0].as_py()])
    glass = t["glass_id"].combine_chunks().dictionary_encode()
    names, glass = glass.dictionary, glass.indices.to_numpy()
    squares, rows = Squares(xy), []
    for i, members in enumerate(squares.members):
        own = members[recurs[members] & (np.floor(xy[members] / TILE) == tile).all(axis=1)]
        if not len(own):
            continue
        carriers = set()
        for j in squares.around(i):
            others = squares.members[j]
            hit = np.zeros(len(others), bool)
            for _, near in squares.near(own, others):
                hit |= near.any(axis=0)
            carriers.update(np.unique(glass[others[hit]]).tolist())
            if (hit & recurs[others]).any():
                rows.append((*squares.cells[i].tolist(), *squares.cells[j].tolist(), None))
        rows += [(*squares.cells[i].tolist(), None, None, names[g].as_py()) for g in carriers]
    columns = [pa.array([r[i] for r in rows], pa.string() if i == 4 else pa.int64()) for i in range(5)]
    keys = [pa.array([t[k][0].as_py()] * len(rows), pa.string()) for k in KEY]
    return pa.table([*keys, *columns], [*KEY, "cx", "cy", "nx", "ny", "glass_id"])


def _chains(t: pa.Table) -> pa.Table:
    """A number for each square; squares that are linked by any chain share it."""
    links = np.column_stack([t[c].to_numpy() for c in ("cx", "cy", "nx", "ny")])
    cells, at = np.unique(links.reshape(-1, 2), axis=0, return_inverse=True)
    number = smallest_reachable(at.reshape(-1, 2), len(cells))
    keys = [pa.array([t[k][0].as_py()] * len(cells), pa.string()) for k in KEY]
    return pa.table([*keys, pa.array(cells[:, 0]), pa.array(cells[:, 1]), pa.array(number)], [*KEY, "cx", "cy", "repeater"])


def _kept(table: DataFrame) -> DataFrame:
    """The table in the shared checkpoint folder, as several later steps read it."""
    checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def _passed(history: DataFrame) -> DataFrame:
    """Every line and unit that each glass passed, once."""
    h = history.where(~F.col("machine").eqNullSafe("CST_SLOT"))
    return h.select("glass_id", F.explode(F.array("line", "machine_id")).alias("source")).where("source is not null").distinct()


def repeater_sources(history: DataFrame, points: DataFrame) -> DataFrame:
    """One row for each place where at least 30% of a week's glasses with a code have a point, with its likeliest source.

    The source is the line or unit that the glasses with the repeater passed more often than the other glasses.
    """
    p = distinct_points(points).where("def_pnt_x is not null and def_pnt_y is not null and ts is not null").select(
        "code", iso_week("ts").alias("week"), "point_id", "glass_id", F.col("def_pnt_x").alias("x"), F.col("def_pnt_y").alias("y"))
    glasses = p.select(*KEY, "glass_id").distinct()
    totals = glasses.groupBy(*KEY).agg(F.count(F.lit(1)).alias("total")).where("total > 5")
    tiled = _tiles(p.join(totals, KEY))
    tile = [*KEY, "tx", "ty"]
    marked = _kept(tiled.groupBy(*tile).applyInArrow(_mark, "code string, week string, point_id long").withColumn("recurs", F.lit(True)))
    near = tiled.join(marked, [*KEY, "point_id"], "left").fillna(False, ["recurs"])
    near = near.join(near.where("recurs").select(*tile).distinct(), tile, "left_semi")
    around = _kept(near.groupBy(*tile).applyInArrow(_surroundings, "code string, week string, cx long, cy long, nx long, ny long, glass_id string"))
    squares = _kept(around.where("nx is not null").groupBy(*KEY).applyInArrow(_chains, "code string, week string, cx long, cy long, repeater long"))

    side = REACH / 1.4143
    own = p.join(marked, [*KEY, "point_id"]).withColumn("cx", F.floor(F.col("x") / side)).withColumn("cy", F.floor(F.col("y") / side))
    places = own.join(squares, [*KEY, "cx", "cy"]).groupBy(*KEY, "repeater").agg(
        F.min("point_id").alias("FIRST_POINT_ID"), F.avg("x").alias("X"), F.avg("y").alias("Y"))
    carriers = around.where("glass_id is not null").join(squares, [*KEY, "cx", "cy"]).select(*KEY, "repeater", "glass_id").distinct()
    places = _kept(places.join(carriers.groupBy(*KEY, "repeater").agg(F.count(F.lit(1)).alias("GLASSES")), [*KEY, "repeater"]).join(totals, KEY))

    passed = _passed(history)
    by_all = glasses.join(places.select(*KEY).distinct(), KEY, "left_semi").join(passed, "glass_id").groupBy(*KEY, "source").agg(F.count(F.lit(1)).alias("all"))
    by_own = carriers.join(passed, "glass_id").groupBy(*KEY, "repeater", "source").agg(F.count(F.lit(1)).alias("own"))
    others = F.coalesce(F.try_divide(F.col("all") - F.col("own"), F.col("total") - F.col("GLASSES")), F.lit(0.0))
    lifts = by_own.join(by_all, [*KEY, "source"]).join(places, [*KEY, "repeater"]).withColumn("lift", F.round(F.col("own") / F.col("GLASSES") - others, 9))
    best = lifts.groupBy(*KEY, "repeater").agg(F.min(F.struct((-F.col("lift")).alias("down"), "source", "lift")).alias("best"))
    return places.join(best, [*KEY, "repeater"], "left").select(
        F.col("code").alias("CODE"), F.col("week").alias("WEEK"), "FIRST_POINT_ID", "X", "Y", "GLASSES",
        F.col("total").alias("TOTAL_GLASSES"), F.col("best.source").alias("SOURCE"), F.col("best.lift").alias("LIFT"))
