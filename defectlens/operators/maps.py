"""Defect maps: grid cells, stacked-map features and spatial pattern labels.

A *target* is a set of glasses (the glasses behind a finding, a unit, a week or
one glass) together with a defect code. Its stacked map is every defect point
of those glasses with that code. Features are plain aggregates per target:
one aggregate per micro cell (for the peak cell) and one per target (spread,
extent, edge shares), joined on the target key. Nothing collects a target's
points into one task; the map of a huge target is reduced by partial
aggregation like any other group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from defectlens.operators.periods import WINDOWS, _ts_lit, resolve_anchor, window_start, with_week

# Glass extent in mm (origin at the centre) and grid sizes.
GLASS_WIDTH = 1800
GLASS_HEIGHT = 1500
MICRO_W = 18
MICRO_H = 15
MACRO_CELLS = 6

# Pattern thresholds.
TH_SPOT_DENSITY = 30
TH_REPEATER_RATIO = 0.3
TH_CONCENTRATION = 0.25

PATTERNS = (
    "Normal", "Repeater", "Spot", "Line_Vertical", "Line_Horizontal", "Scratch",
    "LR_Side", "Left", "Right", "Top", "Bottom", "Random",
)


# ---------------------------------------------------------------- grid


def grid_columns(x: str = "def_pnt_x", y: str = "def_pnt_y") -> list:
    """Micro cell (18 x 15 mm, unclamped) and macro zone (6 x 6, clamped) of a point."""
    half_w, half_h = GLASS_WIDTH / 2, GLASS_HEIGHT / 2
    mx = F.floor((F.col(x) + half_w) / MICRO_W).cast("int")
    my = F.floor((F.col(y) + half_h) / MICRO_H).cast("int")

    def clamp(c):
        return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0)), F.lit(MACRO_CELLS - 1)))

    ax = clamp(F.floor((F.col(x) + half_w) / (GLASS_WIDTH / MACRO_CELLS)).cast("int"))
    ay = clamp(F.floor((F.col(y) + half_h) / (GLASS_HEIGHT / MACRO_CELLS)).cast("int"))
    return [
        mx.alias("MICRO_GRID_X"),
        my.alias("MICRO_GRID_Y"),
        ax.alias("MACRO_GRID_X"),
        ay.alias("MACRO_GRID_Y"),
        (ay * MACRO_CELLS + ax + 1).alias("MACRO_ID"),
    ]


def dual_grid(points: DataFrame, x: str = "def_pnt_x", y: str = "def_pnt_y") -> DataFrame:
    """Every point with its micro cell and macro zone; a null coordinate gives null cells."""
    return points.select("*", *grid_columns(x, y))


# ---------------------------------------------------------------- features and labels


def cell_sums(points: DataFrame, keys: list[str]) -> DataFrame:
    """Counts, ranges, means and variances of the points of each micro cell, per target.

    A target holds no more of these rows than the glass has cells, whatever the number of its points. Points
    that lack a coordinate only keep their target in the result.
    """
    p = points.select(*keys, F.col("def_pnt_x").alias("x"), F.col("def_pnt_y").alias("y"), *grid_columns())
    used = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(used, F.col("x")), F.when(used, F.col("y"))
    return p.groupBy(*keys, "MICRO_GRID_X", "MICRO_GRID_Y").agg(
        F.count_if(used).alias("c"),
        F.min(x).alias("x0"), F.max(x).alias("x1"), F.avg(x).alias("mean_x"), F.var_pop(x).alias("var_x"),
        F.min(y).alias("y0"), F.max(y).alias("y1"), F.avg(y).alias("mean_y"), F.var_pop(y).alias("var_y"),
        F.count_if(used & (F.col("MACRO_GRID_X") == 0)).alias("left"),
        F.count_if(used & (F.col("MACRO_GRID_X") == MACRO_CELLS - 1)).alias("right"),
        F.count_if(used & (F.col("MACRO_GRID_Y") == MACRO_CELLS - 1)).alias("top"),
        F.count_if(used & (F.col("MACRO_GRID_Y") == 0)).alias("bottom"),
    )


def features_of_cells(cells: DataFrame, keys: list[str], n: DataFrame | None = None) -> DataFrame:
    """Stacked-map features per target from ``cell_sums``; a cell may come in several rows.

    Everything after the exchange by target stays in its partition.
    """
    target = Window.partitionBy(*keys)

    def squares(axis: str):
        """Squared distances of a cell's points from the mean of the target."""
        mean = F.try_divide(F.sum(F.col("c") * F.col(f"mean_{axis}")).over(target), F.sum("c").over(target))
        return (F.col("c") * (F.col(f"var_{axis}") + F.pow(F.col(f"mean_{axis}") - mean, F.lit(2)))).alias(f"sq_{axis}")

    sums, lows, highs = ["c", "sq_x", "sq_y", "left", "right", "top", "bottom"], ["x0", "y0"], ["x1", "y1"]
    whole = cells.select("*", squares("x"), squares("y")).groupBy(*keys, "MICRO_GRID_X", "MICRO_GRID_Y").agg(
        *(F.sum(c).alias(c) for c in sums), *(F.min(c).alias(c) for c in lows), *(F.max(c).alias(c) for c in highs))
    cell = F.struct("c", "MICRO_GRID_X", "MICRO_GRID_Y", (F.col("x1") - F.col("x0")).alias("rx"), (F.col("y1") - F.col("y0")).alias("ry"))
    busiest = F.when(F.col("c") > 0, F.struct(F.col("c"), -F.col("MICRO_GRID_X"), -F.col("MICRO_GRID_Y")))
    f = whole.groupBy(*keys).agg(
        F.max_by(cell, busiest).alias("pk"),
        *(F.sum(c).alias(c) for c in sums), *(F.min(c).alias(c) for c in lows), *(F.max(c).alias(c) for c in highs))
    f = f.join(n.select(*keys, "N"), on=keys, how="left") if n is not None else f.withColumn("N", F.lit(1))

    def share(count):
        return F.coalesce(F.try_divide(count, F.col("c")), F.lit(0.0))

    return f.select(
        *keys, F.col("N").cast("long").alias("N"), F.col("c").alias("POINTS"), F.col("pk.c").alias("PEAK"),
        F.col("pk.MICRO_GRID_X").alias("PEAK_X"), F.col("pk.MICRO_GRID_Y").alias("PEAK_Y"),
        F.sqrt(F.try_divide("sq_x", F.col("c") - 1)).alias("STD_X"), F.sqrt(F.try_divide("sq_y", F.col("c") - 1)).alias("STD_Y"),
        (F.col("x1") - F.col("x0")).alias("RANGE_X"), (F.col("y1") - F.col("y0")).alias("RANGE_Y"),
        F.col("pk.rx").alias("PEAK_RANGE_X"), F.col("pk.ry").alias("PEAK_RANGE_Y"),
        share(F.col("left")).alias("SHARE_LEFT"), share(F.col("right")).alias("SHARE_RIGHT"),
        share(F.col("left") + F.col("right")).alias("SHARE_LR"), share(F.col("top")).alias("SHARE_TOP"),
        share(F.col("bottom")).alias("SHARE_BOTTOM"),
    )


def map_features(points: DataFrame, keys: list[str], n: DataFrame | None = None) -> DataFrame:
    """Stacked-map features per target.

    ``points`` holds the target keys and ``def_pnt_x``/``def_pnt_y``; ``n``
    holds the keys and ``N`` (the target's glass count). Points with a null
    coordinate count in no feature; a target whose points all lack one has
    ``POINTS = 0``, null features and zero shares.
    """
    return features_of_cells(cell_sums(points, keys), keys, n)


def pattern_label(
    spot_density: int = TH_SPOT_DENSITY,
    repeater_ratio: float = TH_REPEATER_RATIO,
    concentration: float = TH_CONCENTRATION,
):
    """The spatial pattern of a feature row, by an ordered rule list (first match wins)."""
    c = F.col
    lo = F.least(c("PEAK_RANGE_X"), c("PEAK_RANGE_Y"))
    hi = F.greatest(c("PEAK_RANGE_X"), c("PEAK_RANGE_Y"))
    scratch = (lo > 0) & (F.try_divide(hi, lo) > 3)
    return (
        F.when(c("POINTS") == 0, "Normal")
        .when((c("N") > 5) & (F.try_divide(c("PEAK"), c("N")) >= repeater_ratio), "Repeater")
        .when(c("STD_X").isNull() | c("STD_Y").isNull(), "Spot")
        .when((c("STD_X") < MICRO_W) & (c("RANGE_Y") > GLASS_HEIGHT / 2), "Line_Vertical")
        .when((c("STD_Y") < MICRO_H) & (c("RANGE_X") > GLASS_WIDTH / 2), "Line_Horizontal")
        .when((c("PEAK") >= spot_density) & scratch, "Scratch")
        .when(c("PEAK") >= spot_density, "Spot")
        .when(c("SHARE_LR") > 2 * concentration, "LR_Side")
        .when(c("SHARE_LEFT") > concentration, "Left")
        .when(c("SHARE_RIGHT") > concentration, "Right")
        .when(c("SHARE_TOP") > concentration, "Top")
        .when(c("SHARE_BOTTOM") > concentration, "Bottom")
        .otherwise("Random")
    )


def classify(features: DataFrame) -> DataFrame:
    return features.withColumn("PATTERN", pattern_label())


# ---------------------------------------------------------------- requests → glasses


def window_days(label) -> F.Column:
    """Length in days of a window label; unknown labels and null mean 7 days."""
    m = F.create_map(*[x for k, v in WINDOWS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, label), F.lit(7))


def request_targets(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Normalise requests to targets: how their glasses are matched.

    A request whose unit appears anywhere in the history matches on that unit
    (``KIND = 'UNIT'``); else on its line when the line is not empty
    (``'LINE'``); else on model, process and code alone (``'ALL'``). The set of
    known units is the distinct unit ids of the history, a small table.
    """
    units = history.select(F.col("machine_id").alias("_mid")).distinct().withColumn("_known", F.lit(True))
    r = requests.join(units, requests["machine_id"] == units["_mid"], "left")
    kind = (
        F.when(F.col("_known"), F.lit("UNIT"))
        .when(F.col("line").isNotNull() & (F.col("line") != ""), F.lit("LINE"))
        .otherwise(F.lit("ALL"))
    )
    value = F.when(kind == "UNIT", F.col("machine_id")).when(kind == "LINE", F.col("line")).otherwise(F.lit(""))
    return r.select(
        "*", kind.alias("KIND"), value.alias("MATCH"), window_days(F.col("window_label")).alias("DAYS")
    ).drop("_mid", "_known")


PLACE = ["model", "process", "code", "KIND", "MATCH"]


def place_glasses(targets: DataFrame, history: DataFrame, anchor: dt.datetime, few: bool = False) -> DataFrame:
    """Latest time of each glass at the places (model, process, code, KIND, MATCH) of the targets, inside the longest window.

    One scan, cut to the longest window with a literal bound. Each row can match
    a target three ways (by its unit, by its line, or by model, process and code
    alone), so it is repeated once per way with ``(KIND, MATCH)``, and a single
    equi-join serves every target. With ``few`` targets (see ``are_few``) they are
    broadcast, so only the rows behind a target are shuffled to find its glasses.
    """
    places = targets.select(*PLACE).distinct()
    ways = F.array(
        F.struct(F.lit("UNIT").alias("KIND"), F.col("machine_id").alias("MATCH")),
        F.struct(F.lit("LINE").alias("KIND"), F.col("line").alias("MATCH")),
        F.struct(F.lit("ALL").alias("KIND"), F.lit("").alias("MATCH")),
    )
    h = history.where(F.col("ts") >= _ts_lit(window_start(anchor, max(WINDOWS.values()))))
    m = h.select("model", "process", "code", "glass_id", "ts", F.inline(ways))
    if few:
        m = m.join(F.broadcast(places), on=PLACE, how="inner")
    m = m.groupBy(*PLACE, "glass_id").agg(F.max("ts").alias("ts"))
    return m if few else m.join(places, on=PLACE, how="inner")


def target_glasses(targets: DataFrame, history: DataFrame, anchor: dt.datetime, few: bool = False) -> DataFrame:
    """Distinct glasses per target (model, process, code, KIND, MATCH, DAYS).

    Windows are nested, so a glass's latest time at a place tells which of the place's targets it is behind.
    """
    tk = targets.select(*Drilldown.TKEYS).distinct()
    start = _ts_lit(anchor) - F.make_dt_interval(F.col("DAYS") - 1)
    j = place_glasses(targets, history, anchor, few).join(F.broadcast(tk) if few else tk, on=PLACE, how="inner")
    return j.where(F.col("ts") >= start).select(*Drilldown.TKEYS, "glass_id")


def are_few(requests: DataFrame, most: int = 100_000) -> bool:
    """Whether the requests, of a few hundred bytes each, are few enough to broadcast."""
    return requests.limit(most + 1).count() <= most


def finding_glasses(requests: DataFrame, history: DataFrame, anchor: dt.datetime | None = None) -> DataFrame:
    """The distinct glasses behind each request (one row per request and glass)."""
    anchor = anchor if anchor is not None else resolve_anchor(history)
    targets = request_targets(requests, history)
    if anchor is None:
        return targets.select(F.col("request_id").alias("REQUEST_ID"), F.lit(None).cast("string").alias("GLASS_ID")).limit(0)
    tg = target_glasses(targets, history, anchor, are_few(requests))
    tkeys = Drilldown.TKEYS
    j = targets.select("request_id", *tkeys).join(tg, on=tkeys, how="inner")
    return j.select(F.col("request_id").alias("REQUEST_ID"), F.col("glass_id").alias("GLASS_ID"))


class Drilldown:
    """Requests resolved to targets, their glasses, points, features and patterns.

    Targets are distinct match specifications; requests filed twice share one
    target and are joined back at the end, so each stacked map is classified
    once.
    """

    TKEYS = ["model", "process", "code", "KIND", "MATCH", "DAYS"]

    def __init__(self, requests: DataFrame, history: DataFrame, points: DataFrame, anchor: dt.datetime | None = None):
        self.anchor = anchor if anchor is not None else resolve_anchor(history)
        self.targets = request_targets(requests, history)
        tk = self.TKEYS
        if self.anchor is None:
            self.glasses = self.targets.select(*tk, F.lit(None).cast("string").alias("glass_id")).limit(0)
        else:
            self.glasses = target_glasses(self.targets, history, self.anchor, are_few(requests))
        n = self.glasses.groupBy(*tk).agg(F.count(F.lit(1)).alias("N"))
        pts = points.select(
            "point_id", "glass_id", "panel_id", "code", "def_pnt_x", "def_pnt_y", "ts"
        )
        self.target_points = self.glasses.join(pts, on=["glass_id", "code"], how="inner")
        feats = map_features(self.target_points, tk, n)
        self.features = classify(feats)

    def per_request(self, df: DataFrame) -> DataFrame:
        t = self.targets.select("request_id", *self.TKEYS)
        return t.join(df, on=self.TKEYS, how="inner")

    def request_features(self) -> DataFrame:
        f = self.per_request(self.features)
        return f.select(
            F.col("request_id").alias("REQUEST_ID"), "N", "POINTS", "PEAK", "PEAK_X", "PEAK_Y", "STD_X", "STD_Y",
            "RANGE_X", "RANGE_Y", "PEAK_RANGE_X", "PEAK_RANGE_Y", "SHARE_LEFT", "SHARE_RIGHT", "SHARE_LR",
            "SHARE_TOP", "SHARE_BOTTOM",
        )

    def request_patterns(self) -> DataFrame:
        f = self.per_request(self.features)
        return f.select(F.col("request_id").alias("REQUEST_ID"), "N", "POINTS", "PATTERN")

    def tagged_points(self) -> DataFrame:
        """One row per request and point row, with grid cells and the target's pattern."""
        tp = self.target_points.join(self.features.select(*self.TKEYS, "PATTERN"), on=self.TKEYS, how="inner")
        req = self.targets.select(
            *self.TKEYS, "request_id", F.col("line").alias("_r_line"), F.col("machine_id").alias("_r_mid"),
            F.col("logic").alias("_r_logic"), F.col("window_label").alias("_r_window"),
        )
        j = req.join(tp, on=self.TKEYS, how="inner")
        return j.select(
            F.col("request_id").alias("REQUEST_ID"),
            F.col("glass_id").alias("GLASS_ID"),
            F.col("panel_id").alias("PANEL_ID"),
            F.col("ts").alias("TIMESTAMP"),
            F.col("def_pnt_x").alias("DEF_PNT_X"),
            F.col("def_pnt_y").alias("DEF_PNT_Y"),
            F.col("code").alias("CODE"),
            *grid_columns(),
            "PATTERN",
            F.col("model").alias("MODEL"),
            F.col("process").alias("PROCESS"),
            F.col("_r_line").alias("LINE"),
            F.col("_r_mid").alias("MACHINE_ID"),
            F.col("_r_logic").alias("LOGIC"),
            F.col("_r_window").alias("WINDOW"),
        )


def map_drilldown(requests: DataFrame, history: DataFrame, points: DataFrame) -> DataFrame:
    """Defect points behind each request, with grid cells and the stacked map's pattern."""
    return Drilldown(requests, history, points).tagged_points()


def findings_as_requests(findings: DataFrame) -> DataFrame:
    """Shape screening findings like drill requests, with an id hashed from the finding key.

    The id is a function of the finding's key columns, so it is the same
    whenever the findings are recomputed or read again.
    """
    key = ["LOGIC", "WINDOW", "MODEL", "PROCESS", "LINE", "MACHINE_ID", "CODE"]
    return findings.select(
        F.xxhash64(*[F.col(c) for c in key]).alias("request_id"),
        F.col("MODEL").alias("model"), F.col("PROCESS").alias("process"), F.col("LINE").alias("line"),
        F.col("MACHINE_ID").alias("machine_id"), F.col("CODE").alias("code"), F.col("LOGIC").alias("logic"),
        F.col("WINDOW").alias("window_label"), F.col("LEVEL").alias("level"),
    )


# ---------------------------------------------------------------- other stacked maps


def distinct_points(points: DataFrame) -> DataFrame:
    """One row per point id (repeated deliveries of a point are copies)."""
    return points.dropDuplicates(["point_id"])


def per_glass_patterns(points: DataFrame) -> DataFrame:
    """Pattern of each single glass's map per code, with N = 1 (never 'Repeater')."""
    p = distinct_points(points).where(F.col("def_pnt_x").isNotNull() & F.col("def_pnt_y").isNotNull())
    f = classify(map_features(p, ["glass_id", "code"]))
    return f.select(F.col("glass_id").alias("GLASS_ID"), F.col("code").alias("CODE"), "POINTS", "PATTERN")


def unit_map_patterns(history: DataFrame, points: DataFrame, anchor: dt.datetime | None = None) -> DataFrame:
    """Pattern of the stacked map behind every unit, code and trailing window.

    Each glass is assigned the smallest window holding any of its rows at the
    unit. Glasses and points are counted per smallest window first, and only
    those sums are repeated for the wider windows around it.
    """
    from defectlens.operators.periods import explode_windows, window_bucket

    anchor = anchor if anchor is not None else resolve_anchor(history)
    keys = ["WINDOW", "model", "process", "machine_id", "code"]
    if anchor is None:
        return history.sparkSession.createDataFrame(
            [], "MODEL string, PROCESS string, MACHINE_ID string, CODE string, WINDOW string, N bigint, "
                "POINTS bigint, PATTERN string")
    h = history.where(F.col("ts") >= _ts_lit(window_start(anchor, max(WINDOWS.values()))))
    g = h.groupBy("model", "process", "machine_id", "code", "glass_id").agg(F.max("ts").alias("_t"))
    g = g.withColumn("_bucket", window_bucket(F.col("_t"), anchor))
    unit = [*keys[1:], "_bucket"]
    n = explode_windows(g.groupBy(*unit).agg(F.count(F.lit(1)).alias("n")), "_bucket").groupBy(*keys).agg(F.sum("n").alias("N"))
    tp = g.join(points.select("glass_id", "code", "def_pnt_x", "def_pnt_y"), on=["glass_id", "code"], how="inner")
    f = classify(features_of_cells(explode_windows(cell_sums(tp, unit), "_bucket"), keys, n))
    return f.select(
        F.col("model").alias("MODEL"), F.col("process").alias("PROCESS"), F.col("machine_id").alias("MACHINE_ID"),
        F.col("code").alias("CODE"), "WINDOW", "N", "POINTS", "PATTERN",
    )


def weekly_pattern_labels(history: DataFrame, points: DataFrame) -> DataFrame:
    """Pattern of the stacked map of each model, code and ISO week of the history."""
    from defectlens.operators.periods import with_week

    h = with_week(history.select("glass_id", "model", "code", "ts", "week_label")).where(F.col("WEEK").isNotNull())
    g = h.select("model", "code", "WEEK", "glass_id").distinct()
    keys = ["model", "code", "WEEK"]
    n = g.groupBy(*keys).agg(F.count(F.lit(1)).alias("N"))
    tp = g.join(points.select("glass_id", "code", "def_pnt_x", "def_pnt_y"), on=["glass_id", "code"], how="inner")
    f = classify(map_features(tp, keys, n))
    return f.select(F.col("model").alias("MODEL"), F.col("code").alias("CODE"), "WEEK", "N", "POINTS", "PATTERN")


def _weekly_points(points: DataFrame) -> DataFrame:
    from defectlens.functions import iso_week

    p = distinct_points(points).where(
        F.col("def_pnt_x").isNotNull() & F.col("def_pnt_y").isNotNull() & F.col("ts").isNotNull()
    )
    return p.select("point_id", "glass_id", "code", iso_week("ts").alias("WEEK"), *grid_columns())


def macro_zone_counts(points: DataFrame) -> DataFrame:
    """Points and glasses per code, ISO week and macro zone, with the zone's share of points."""
    p = _weekly_points(points)
    g = p.groupBy("code", "WEEK", "MACRO_ID").agg(
        F.count(F.lit(1)).alias("POINTS"), F.count_distinct("glass_id").alias("GLASSES")
    )
    tot = F.sum("POINTS").over(Window.partitionBy("code", "WEEK"))
    return g.select(
        F.col("code").alias("CODE"), "WEEK", "MACRO_ID", "POINTS", "GLASSES", (F.col("POINTS") / tot).alias("SHARE")
    )


def panel_defect_counts(points: DataFrame) -> DataFrame:
    """Points and glasses per code, ISO week and panel position, with the position's share of points.

    The panel position is the part of ``panel_id`` after its last ``-`` (``A1``
    to ``C2``), so a defect pattern that follows the cutting layout of the glass
    shows as one position standing out. One row per point id; points without a
    panel or a time are left out.
    """
    from defectlens.functions import iso_week

    p = distinct_points(points).where(F.col("panel_id").isNotNull() & F.col("ts").isNotNull())
    p = p.select("glass_id", "code", iso_week("ts").alias("WEEK"), F.substring_index("panel_id", "-", -1).alias("PANEL"))
    g = p.groupBy("code", "WEEK", "PANEL").agg(
        F.count(F.lit(1)).alias("POINTS"), F.count_distinct("glass_id").alias("GLASSES")
    )
    tot = F.sum("POINTS").over(Window.partitionBy("code", "WEEK"))
    return g.select(
        F.col("code").alias("CODE"), "WEEK", "PANEL", "POINTS", "GLASSES", (F.col("POINTS") / tot).alias("SHARE")
    )


def micro_cell_repeaters_by_glass(points: DataFrame, min_glasses: int = 5, min_share: float = 0.3) -> DataFrame:
    """Micro cells holding defects on at least ``min_share`` of a week's mapped glasses for a code."""
    p = _weekly_points(points)
    cells = p.select("code", "WEEK", "MICRO_GRID_X", "MICRO_GRID_Y", "glass_id").distinct()
    per_cell = cells.groupBy("code", "WEEK", "MICRO_GRID_X", "MICRO_GRID_Y").agg(F.count(F.lit(1)).alias("GLASSES"))
    total = p.groupBy("code", "WEEK").agg(F.count_distinct("glass_id").alias("TOTAL_GLASSES"))
    j = per_cell.join(total, on=["code", "WEEK"], how="inner")
    j = j.withColumn("SHARE", F.col("GLASSES") / F.col("TOTAL_GLASSES"))
    j = j.where((F.col("TOTAL_GLASSES") > min_glasses) & (F.col("SHARE") >= min_share))
    return j.select(
        F.col("code").alias("CODE"), "WEEK", "MICRO_GRID_X", "MICRO_GRID_Y", "GLASSES", "TOTAL_GLASSES", "SHARE"
    )


def approx_top_defect_cells(points: DataFrame, top: int = 20) -> DataFrame:
    """The busiest micro cells per code.

    Cell counts are exact here: one aggregate per (code, cell), whose size is
    bounded by the grid, followed by a per-code top-``top``. Exact counts meet
    any approximation bound.
    """
    p = distinct_points(points).where(F.col("def_pnt_x").isNotNull() & F.col("def_pnt_y").isNotNull())
    p = p.select("code", *grid_columns()[:2])
    c = p.groupBy("code", "MICRO_GRID_X", "MICRO_GRID_Y").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("code").orderBy(F.col("c").desc(), "MICRO_GRID_X", "MICRO_GRID_Y")
    r = c.withColumn("RANK", F.row_number().over(w)).where(F.col("RANK") <= top)
    return r.select(
        F.col("code").alias("CODE"), "MICRO_GRID_X", "MICRO_GRID_Y", F.col("c").cast("double").alias("APPROX_POINTS"),
        F.col("RANK").cast("int").alias("RANK"),
    )


def shift_map_comparison(explanation: DataFrame, history: DataFrame, points: DataFrame) -> DataFrame:
    """Defect maps of each line that explains a weekly shift, in the week before and in the week of the shift.

    ``explanation`` names the lines and weeks (see ``change.weekly_change_explanation``). A map stacks the points of
    all glasses of the line in that week. ZONE is the macro zone whose points per glass changed most.
    """
    key = ["ANALYSIS_NO", "RANK"]
    named = explanation.select(*key, "MODEL", "CODE", "EXPLAIN_PROCESS", "EXPLAIN_LINE")
    sides = explanation.select(
        *key, F.col("MODEL").alias("model"), F.col("CODE").alias("code"), F.col("EXPLAIN_PROCESS").alias("process"),
        F.col("EXPLAIN_LINE").alias("line"), F.posexplode(F.split("WINDOW_CHANGE", " -> ")).alias("side", "WEEK"))
    h = with_week(history.select("glass_id", "model", "code", "process", "line", "ts", "week_label"))
    glasses = h.join(sides, ["model", "code", "process", "line", "WEEK"]).select(*key, "side", "code", "glass_id").distinct()
    n = glasses.groupBy(*key, "side").agg(F.count("glass_id").alias("N"))
    stacked = glasses.join(points.select("glass_id", "code", "def_pnt_x", "def_pnt_y"), ["glass_id", "code"])
    features = classify(map_features(stacked, [*key, "side"], n)).select(*key, "side", "POINTS", "PATTERN")
    maps = n.join(features, [*key, "side"], "left").groupBy(*key).agg(*(
        F.max(F.when(F.col("side") == side, F.col(c))).alias(f"{c}_{name}")
        for side, name in enumerate(("PREV", "CURR")) for c in ("N", "POINTS", "PATTERN")))

    ok = stacked.where(F.col("def_pnt_x").isNotNull() & F.col("def_pnt_y").isNotNull())
    zones = ok.select(*key, "side", grid_columns()[4]).groupBy(*key, "MACRO_ID").agg(
        F.count_if(F.col("side") == 0).alias("prev"), F.count_if(F.col("side") == 1).alias("curr"))

    def rate(points_in_zone: str, glasses_of_week: str):
        return F.coalesce(F.try_divide(points_in_zone, glasses_of_week), F.lit(0.0))

    change = F.round(F.abs(rate("curr", "N_CURR") - rate("prev", "N_PREV")), 9)
    all_zones = named.select(*key, F.explode(F.sequence(F.lit(1), F.lit(MACRO_CELLS**2))).alias("MACRO_ID"))
    zones = all_zones.join(zones.select(*key).distinct(), key, "left_semi").join(zones, [*key, "MACRO_ID"], "left").join(maps, key)
    most = zones.groupBy(*key).agg(F.max_by("MACRO_ID", F.struct(F.coalesce(change, F.lit(0.0)), -F.col("MACRO_ID"))).alias("ZONE"))
    out = named.join(maps, key, "left").join(most, key, "left")
    counts = [F.coalesce(f"{c}_{s}", F.lit(0)).cast("long").alias(f"{c}_{s}") for c in ("N", "POINTS") for s in ("PREV", "CURR")]
    patterns = [F.coalesce(f"PATTERN_{s}", F.lit("Normal")).alias(f"PATTERN_{s}") for s in ("PREV", "CURR")]
    return out.select(*named.columns, *counts, *patterns, F.col("ZONE").cast("int").alias("ZONE"))
