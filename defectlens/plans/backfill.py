"""Weekly as-of re-screening, the findings register and recurrence.

The backfill re-runs the screening as of every Sunday, each with its own
anchor. Rather than one job per Sunday, the as-of date becomes a key: a small
calendar table (one row per day, with the as-of dates and windows that hold it;
sized by the calendar, not the data) is broadcast and joined on the day, and
the detectors run once with ``AS_OF`` as an extra grouping key.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens import schemas
from defectlens.operators.periods import WINDOWS
from defectlens.operators.screening import CalendarSlicer, screen_sliced
from defectlens.plans import storage

BACKFILL_COLUMNS = ["AS_OF", *schemas.FINDING_COLUMNS]
BACKFILL_SCHEMA = schemas.struct(("AS_OF", schemas.DT), *[(f.name, f.dataType) for f in schemas.FINDINGS.fields])


def data_days(history: DataFrame) -> list[dt.date]:
    """Distinct days with at least one timed row (bounded by the calendar)."""
    rows = history.where(F.col("ts").isNotNull()).select(F.to_date("ts").alias("d")).distinct().collect()
    return sorted(r["d"] for r in rows)


def sunday_anchors(days: list[dt.date], lead_days: int = 34) -> list[tuple[dt.date, dt.date]]:
    """(as-of Sunday, its anchor day) for every Sunday from the first day + ``lead_days`` to the last day."""
    if not days:
        return []
    first, last = days[0], days[-1]
    s = first + dt.timedelta(days=lead_days)
    s += dt.timedelta(days=(6 - s.weekday()) % 7)
    out = []
    i = 0
    while s <= last:
        while i + 1 < len(days) and days[i + 1] <= s:
            i += 1
        out.append((s, days[i]))
        s += dt.timedelta(days=7)
    return out


def backfill_calendar(spark: SparkSession, anchors: list[tuple[dt.date, dt.date]],
                      windows: dict[str, int] = WINDOWS) -> DataFrame:
    """Rows (DAY, _places): each day with the as-of dates and windows that hold it."""
    places = defaultdict(list)
    for as_of, anchor in anchors:
        for window, length in windows.items():
            for back in range(length):
                places[anchor - dt.timedelta(days=back)].append((as_of, window))
    return spark.createDataFrame([*places.items()], "DAY date, _places array<struct<AS_OF: date, WINDOW: string>>")


def backfill_findings(history: DataFrame, anchors: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Findings of every as-of screening in ``anchors``, with ``AS_OF``, as one plan."""
    spark = history.sparkSession
    if not anchors:
        return spark.createDataFrame([], BACKFILL_SCHEMA)
    longest = max(WINDOWS.values())
    first_day = min(a for _, a in anchors) - dt.timedelta(days=longest - 1)
    last_day = max(a for _, a in anchors)
    slicer = CalendarSlicer(backfill_calendar(spark, anchors), scope=["AS_OF"], first_day=first_day,
                            last_day=last_day)
    return screen_sliced(history, slicer).select(*BACKFILL_COLUMNS)


def run_backfill(spark: SparkSession, history: DataFrame, out: str, chunk: int = 12) -> DataFrame:
    """Write the weekly as-of findings partitioned by ``AS_OF``.

    A run that stopped is resumed; after a finished run, the next one starts
    anew in a folder of its own, so late rows correct all dates and dates
    without findings keep none from before. Readers see the last finished run.

    Dates are processed in chunks of consecutive Sundays (about a quarter by
    default); each chunk reads only the days its windows cover (literal
    bounds, pushed to the scan), replaces its own partitions and then records
    its dates as done. A history row is read by at most two chunks.
    """
    anchors = sunday_anchors(data_days(history))
    run = int(storage.read_value(spark, f"{out}/_finished") or 0) + 1
    marks = f"{out}/_done/{run}"
    done = {d for d in storage.list_dirs(spark, marks) if storage.read_value(spark, f"{marks}/{d}")}
    todo = [a for a in anchors if f"AS_OF={a[0].isoformat()}" not in done]
    for i in range(0, len(todo), chunk):
        part = todo[i:i + chunk]
        storage.replace_partitions(backfill_findings(history, part), f"{out}/findings/{run}", ["AS_OF"])
        for as_of, _ in part:
            storage.write_value(spark, f"{marks}/AS_OF={as_of.isoformat()}", "done")
    storage.write_value(spark, f"{out}/_finished", str(run))
    return read_backfill(spark, out)


def read_backfill(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out}/findings/{storage.read_value(spark, f'{out}/_finished')}"
    if not storage.exists(spark, path):
        return spark.createDataFrame([], BACKFILL_SCHEMA)
    return spark.read.schema(BACKFILL_SCHEMA).parquet(path).select(*BACKFILL_COLUMNS)


def finding_recurrence(backfill: DataFrame) -> DataFrame:
    """How often and when each finding key was flagged across the as-of screenings."""
    g = backfill.groupBy(*schemas.FINDING_KEY).agg(
        F.count_distinct("AS_OF").alias("RUNS"),
        F.count_distinct(F.when(F.col("LEVEL") == "High", F.col("AS_OF"))).alias("HIGH_RUNS"),
        F.min("AS_OF").alias("FIRST_AS_OF"),
        F.max("AS_OF").alias("LAST_AS_OF"),
        F.max("INDEX").alias("MAX_INDEX"),
    )
    return g.select(*schemas.FINDING_KEY, "RUNS", "HIGH_RUNS", "FIRST_AS_OF", "LAST_AS_OF", "MAX_INDEX")


VALUES = ["TYPE", "DATACOUNT", "INDEX", "LEVEL", "NOTE"]
REGISTER_COLUMNS = [*schemas.FINDING_KEY, *VALUES, "FIRST_SEEN", "LAST_SEEN", "ACTIVE"]


def merge_register(register: DataFrame | None, runs: DataFrame, last_as_of: dt.date) -> DataFrame:
    """Merge as-of findings into the register by finding key.

    Values come from the latest date a key appeared; first and last dates are
    kept; a key is active when it appeared at ``last_as_of``. Merging dates
    already merged changes nothing.
    """
    vals = F.struct(*[F.col(c) for c in VALUES])
    new = runs.groupBy(*schemas.FINDING_KEY).agg(
        F.max_by(vals, F.col("AS_OF")).alias("v"), F.min("AS_OF").alias("FIRST_SEEN"), F.max("AS_OF").alias("LAST_SEEN")
    )
    if register is not None:
        old = register.select(*schemas.FINDING_KEY, F.struct(*[F.col(c) for c in VALUES]).alias("v"),
                              "FIRST_SEEN", "LAST_SEEN")
        new = old.unionByName(new)
    g = new.groupBy(*schemas.FINDING_KEY).agg(
        F.max_by("v", "LAST_SEEN").alias("v"), F.min("FIRST_SEEN").alias("FIRST_SEEN"),
        F.max("LAST_SEEN").alias("LAST_SEEN"),
    )
    return g.select(
        *schemas.FINDING_KEY, *[F.col("v").getField(c).alias(c) for c in VALUES], "FIRST_SEEN", "LAST_SEEN",
        (F.col("LAST_SEEN") == F.lit(last_as_of)).alias("ACTIVE"),
    )


def run_findings_register(spark: SparkSession, backfill: DataFrame, out: str, last_as_of: dt.date | None) -> DataFrame:
    """Build the register from all as-of findings and commit it atomically.

    ``last_as_of`` is the last date that was screened, whether or not it has findings.
    """
    table = storage.VersionedTable(spark, f"{out}/register")
    table.commit(merge_register(None, backfill, last_as_of or dt.date.min))
    return table.read().select(*REGISTER_COLUMNS)
