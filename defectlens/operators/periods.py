"""Time operators: anchors, trailing windows, recency buckets, weeks, periods.

A trailing window is a lower time bound relative to an anchor, the midnight of
the latest day in the data. The anchor is resolved once as a scalar, so the
window bounds become literals that Spark pushes down to the Parquet scan (and
to partition pruning on a date-partitioned table).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions import iso_week, week_of

# Trailing windows of the screening: label and length in days.
WINDOWS = {"01W": 7, "02W": 14, "03W": 21, "04W": 28, "05W": 35}


def resolve_anchor(df: DataFrame, ts: str = "ts") -> dt.datetime | None:
    """Midnight of the date of the latest non-null ``ts`` in ``df``.

    One global ``max`` over a single column; the result is a scalar, so the
    window bounds derived from it can be pushed down as literals.
    """
    latest = df.agg(F.max(ts).alias("m")).first()["m"]
    if latest is None:
        return None
    return dt.datetime(latest.year, latest.month, latest.day)


def window_start(anchor: dt.datetime, days: int) -> dt.datetime:
    """First moment of a trailing window of ``days`` days ending at the anchor's day."""
    return anchor - dt.timedelta(days=days - 1)


def _ts_lit(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def window_bucket(ts: Column, anchor: dt.datetime, windows: dict[str, int] = WINDOWS) -> Column:
    """Index (1-based, in window order) of the smallest trailing window holding ``ts``.

    Null when the row is older than the largest window or ``ts`` is null.
    """
    expr = None
    for i, days in enumerate(sorted(windows.values()), start=1):
        cond = ts >= _ts_lit(window_start(anchor, days))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def window_labels(windows: dict[str, int] = WINDOWS) -> list[str]:
    return [label for label, _ in sorted(windows.items(), key=lambda kv: kv[1])]


def explode_windows(
    df: DataFrame, bucket: str, windows: dict[str, int] = WINDOWS, out: str = "WINDOW"
) -> DataFrame:
    """Repeat each row once for every trailing window containing its bucket.

    Windows are nested, so a row of bucket ``b`` belongs to windows ``b..n``.
    """
    labels = F.array(*[F.lit(x) for x in window_labels(windows)])
    n = len(windows)
    return df.withColumn(
        out, F.explode(F.slice(labels, F.col(bucket), F.lit(n + 1) - F.col(bucket)))
    )


def trailing_windows(
    history: DataFrame,
    anchor: dt.datetime | None = None,
    windows: dict[str, int] = WINDOWS,
    ts: str = "ts",
) -> DataFrame:
    """Rows of each overlapping trailing window, with a ``WINDOW`` label in front.

    A row appears once per window holding it (up to five times); rows with a
    null time or older than the longest window are in none.
    """
    anchor = anchor if anchor is not None else resolve_anchor(history, ts)
    if anchor is None:
        return history.select(F.lit(None).cast("string").alias("WINDOW"), *history.columns).limit(0)
    longest = max(windows.values())
    cut = history.filter(F.col(ts) >= _ts_lit(window_start(anchor, longest)))
    bucketed = cut.withColumn("_bucket", window_bucket(F.col(ts), anchor, windows))
    return explode_windows(bucketed, "_bucket", windows).select("WINDOW", *history.columns)


def recency_bucket(
    history: DataFrame,
    anchor: dt.datetime | None = None,
    windows: dict[str, int] = WINDOWS,
    aligned: bool = False,
    ts: str = "ts",
    out: str = "RECENCY",
) -> DataFrame:
    """Label each row with the first recency bucket that holds it.

    By default a bucket of ``d`` days holds ``anchor - d days <= ts <= anchor``,
    so rows later than midnight on the last day are ``OUT_OF_RANGE``. With
    ``aligned=True`` a bucket uses the bounds of the trailing windows instead:
    ``ts >= anchor - (d - 1) days`` with no upper bound.
    """
    anchor = anchor if anchor is not None else resolve_anchor(history, ts)
    t = F.col(ts)
    label = None
    if anchor is not None:
        for name, days in sorted(windows.items(), key=lambda kv: kv[1]):
            if aligned:
                cond = t >= _ts_lit(window_start(anchor, days))
            else:
                cond = (t >= _ts_lit(anchor - dt.timedelta(days=days))) & (t <= _ts_lit(anchor))
            label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    label = F.lit("OUT_OF_RANGE") if label is None else label.otherwise(F.lit("OUT_OF_RANGE"))
    return history.withColumn(out, label)


def with_week(
    history: DataFrame, ts: str = "ts", supplied: str | None = "week_label", out: str = "WEEK"
) -> DataFrame:
    """Add the ISO year-week ``YYYY-WW``, preferring a supplied label when present."""
    if supplied is not None and supplied in history.columns:
        return history.withColumn(out, week_of(ts, supplied))
    return history.withColumn(out, iso_week(ts))


def latest_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` greatest distinct non-null values of ``column`` in string order.

    A top-n over distinct values: partial distinct per task, then a small
    ``TakeOrderedAndProject``; the result has at most ``n`` rows.
    """
    return (
        df.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .orderBy(F.col(column).desc())
        .limit(n)
    )


def latest_weeks_global(history: DataFrame, n: int = 4, week: str = "WEEK") -> DataFrame:
    """Rows of the ``n`` latest distinct weeks of the whole table; ``n = 0`` keeps every week.

    Rows with a null week are dropped in all cases. The kept weeks are at most
    ``n`` values, so the semi-join to them is broadcast.
    """
    labelled = history if week in history.columns else with_week(history, out=week)
    labelled = labelled.where(F.col(week).isNotNull())
    if n == 0:
        return labelled
    kept = latest_values(labelled, week, n)
    return labelled.join(F.broadcast(kept), on=week, how="left_semi").select(*labelled.columns)


def latest_periods_grouped(
    df: DataFrame,
    group: list[str],
    period: str,
    n: int,
    rank_col: str = "PERIOD_RANK",
) -> DataFrame:
    """Rows whose period is among the ``n`` latest distinct periods of their group.

    Periods are ranked densely by descending string order within each group.
    Null periods are never kept and ``n = 0`` keeps nothing. The ranking runs
    over the distinct periods of each group (a small table), then joins back.
    """
    from pyspark.sql import Window

    periods = df.select(*group, period).where(F.col(period).isNotNull()).distinct()
    w = Window.partitionBy(*group).orderBy(F.col(period).desc())
    ranked = periods.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= n)
    cond = [df[g].eqNullSafe(ranked[g]) for g in group] + [df[period] == ranked[period]]
    return df.join(ranked, on=cond, how="inner").select(df["*"], ranked[rank_col])
