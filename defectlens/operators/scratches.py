"""Scratches on single glasses: long, narrow groups of neighbouring defect points, at any angle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.operators.maps import distinct_points

REACH = 9.0
MIN_POINTS = 30
SLENDER = 3.0


def neighbour_groups(xy: np.ndarray, reach: float = REACH) -> np.ndarray:
    """A group number for each point; chains of points at most ``reach`` apart share one.

    Points of a cell are always near each other, so only cells are linked.
    """
    cells, cell_of = np.unique(np.floor(xy / (reach / np.sqrt(2))).astype(np.int64), axis=0, return_inverse=True)
    cell_of = cell_of.reshape(-1)
    order = np.argsort(cell_of, kind="stable")
    members = np.split(order, np.flatnonzero(np.diff(cell_of[order])) + 1)
    place = {tuple(c): i for i, c in enumerate(cells.tolist())}
    group = list(range(len(cells)))

    def first(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for (cx, cy), i in place.items():
        for dx, dy in ((dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)):
            j = place.get((cx + dx, cy + dy))
            if j is not None and first(i) != first(j):
                gaps = ((xy[members[i], None] - xy[None, members[j]]) ** 2).sum(axis=2)
                if round(float(gaps.min()), 6) <= reach**2:
                    group[first(i)] = first(j)
    return np.array([first(i) for i in range(len(cells))])[cell_of]


def scratch(xy: np.ndarray) -> tuple[float, float, float] | None:
    """Length, width and angle of a group of points, or None if it isn't slender."""
    centred = xy - xy.mean(axis=0)
    (across, along), axes = np.linalg.eigh(centred.T @ centred / len(xy))
    if along < 1e-12 or np.sqrt(along) <= SLENDER * np.sqrt(max(across, 0)):
        return None
    extent = np.ptp(centred @ axes, axis=0)
    angle = round(float(np.degrees(np.arctan2(axes[1, 1], axes[0, 1]))), 3)
    angle = angle - 180 if angle > 90 else angle + 180 if angle <= -90 else angle
    return round(float(extent[1]), 3), round(float(extent[0]), 3), round(angle, 3) + 0.0


def glass_scratches(points: DataFrame) -> DataFrame:
    """One row for each scratch; glasses with too few points of a code are left out before any is moved."""
    key = ["glass_id", "code"]
    p = distinct_points(points).where("def_pnt_x is not null and def_pnt_y is not null").select(*key, "point_id", "def_pnt_x", "def_pnt_y")
    p = p.join(p.groupBy(*key).count().where(F.col("count") >= MIN_POINTS).drop("count"), key, "left_semi")

    def find(table: pa.Table) -> pa.Table:
        xy = np.column_stack([table["def_pnt_x"].to_numpy(), table["def_pnt_y"].to_numpy()])
        ids, groups, rows = table["point_id"].to_numpy(), neighbour_groups(xy), []
        for g in np.unique(groups):
            own = groups == g
            if own.sum() >= MIN_POINTS and (shape := scratch(xy[own])):
                rows.append((table["glass_id"][0].as_py(), table["code"][0].as_py(), int(ids[own].min()), int(own.sum()), *shape))
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
        return pa.table([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["GLASS_ID", "CODE", "FIRST_POINT_ID", "POINTS", "LENGTH", "WIDTH", "ANGLE"])

    return p.groupBy(*key).applyInArrow(find, "GLASS_ID string, CODE string, FIRST_POINT_ID long, POINTS long, LENGTH double, WIDTH double, ANGLE double")
