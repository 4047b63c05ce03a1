"""Streaming ingestion of history and of uploads, and tables kept current from them.

History rows arrive in load order but can be days or months late relative to
their own time, so no watermark can bound their deduplication. Each
micro-batch is therefore deduplicated against the *received store*, a Parquet
table partitioned by ``DAY`` (of ``ts``) and ``BATCH`` (the micro-batch id):
the anti-join reads only the day partitions the batch touches and only earlier
batches, so the work per batch follows the batch, not the whole history.

Exactly once. A batch writes its rows into its own ``BATCH`` partitions with
dynamic partition overwrite; if a batch is retried after a failure, the retry
replaces exactly what the failed attempt wrote. The stream's checkpoint (in
the shared checkpoint folder) records which batches are done. Derived tables
are recomputed from the store for what a batch touched and overwritten, which
is idempotent too.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from defectlens import schemas
from defectlens.functions import iso_week
from defectlens.functions.tasks import dealt
from defectlens.operators import change, maps, screening
from defectlens.operators.periods import WINDOWS, resolve_anchor, window_start
from defectlens.plans import storage
from defectlens.sources.upload import parse_upload

STORE_SCHEMA = schemas.struct(
    *[(f.name, f.dataType) for f in schemas.HISTORY.fields], ("DAY", schemas.DT), ("BATCH", schemas.L)
)


BYTES_PER_BATCH = 2**40


def file_stream(spark: SparkSession, schema, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving under ``source`` as a stream with a declared schema.

    ``source`` is a folder (every file in it), a glob, or one file; in the last
    case its folder is watched for that file name only. Without
    ``files_per_batch`` a micro-batch holds about ``BYTES_PER_BATCH``.
    """
    r = spark.readStream.schema(schema)
    r = r.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else r.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    folder, name = os.path.split(source.rstrip("/"))
    if not any(ch in source for ch in "*?[") and not storage.is_folder(spark, source):
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(source)


def history_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """History files under ``source`` as a stream with the declared schema."""
    return file_stream(spark, schemas.HISTORY, source, files_per_batch)


class ReceivedStore:
    """Deduplicated history received so far, partitioned by day and batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self, days: list | None = None, before_batch: int | None = None,
             since: dt.date | None = None) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return self.spark.createDataFrame([], STORE_SCHEMA)
        df = self.spark.read.schema(STORE_SCHEMA).parquet(self.path)
        if days is not None:
            known = [d for d in days if d is not None]
            cond = F.col("DAY").isin(known) if known else F.lit(False)
            if len(known) < len(days):
                cond = cond | F.col("DAY").isNull()
            df = df.where(cond)
        if since is not None:
            df = df.where(F.col("DAY") >= F.lit(since))
        if before_batch is not None:
            df = df.where(F.col("BATCH") < before_batch)
        return df

    def history(self, **kw) -> DataFrame:
        return self.read(**kw).select(*schemas.HISTORY_COLUMNS)

    def add(self, batch: DataFrame, batch_id: int, dedupe: bool = True) -> list:
        """Append the batch's rows (only those not received before, when ``dedupe``).

        Returns the days the batch touched. The day list has at most one entry
        per calendar day present in the batch, so it is collected as literals
        that prune the store's partitions.
        """
        rows = batch.select(*schemas.HISTORY_COLUMNS)
        if dedupe:
            rows = dealt(rows, "glass_id", "machine_id", "code", "ts").dropDuplicates()
        rows = rows.withColumn("DAY", F.to_date("ts"))
        days = [r["DAY"] for r in rows.select("DAY").distinct().collect()]
        if dedupe:
            seen = self.read(days=days, before_batch=batch_id).select(*schemas.HISTORY_COLUMNS, "DAY")
            cond = [rows[c].eqNullSafe(seen[c]) for c in [*schemas.HISTORY_COLUMNS, "DAY"]]
            rows = rows.join(seen, on=cond, how="left_anti")
        new = rows.withColumn("BATCH", F.lit(batch_id).cast("long"))
        # Spark sizes the tasks, and so the files, by volume: a busy day is split, small days share a task.
        new = new.hint("rebalance", "DAY")
        storage.replace_partitions(new.select(*STORE_SCHEMA.fieldNames()), self.path, ["DAY", "BATCH"])
        return days


def _run(stream_writer, checkpoint: str):
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_history(spark: SparkSession, source: str, out: str, checkpoint: str,
                   files_per_batch: int | None = None, on_batch=None, dedupe: bool = True) -> ReceivedStore:
    """Ingest history files into the received store at ``out``.

    ``on_batch(store, days, batch_id)`` runs after each batch. With
    ``dedupe=False`` every received row is kept, repeats included (each batch
    still lands exactly once, in its own ``BATCH`` partitions).
    """
    store = ReceivedStore(spark, out)

    def each(batch: DataFrame, batch_id: int):
        days = store.add(batch, batch_id, dedupe)
        if on_batch is not None:
            on_batch(store, days, batch_id)

    _run(history_stream(spark, source, files_per_batch).writeStream.foreachBatch(each), checkpoint)
    return store


# ---------------------------------------------------------------- derived tables


DAILY_SCHEMA = ("MODEL string, PROCESS string, LINE string, MACHINE_ID string, CODE string, DAY date, "
                "SAMPLES bigint, DAILY_DPU double")


def stream_daily_unit_dpu(spark: SparkSession, source: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep daily unit DPU current: after each batch, recompute the days it touched and replace them."""
    table = f"{out}/daily_unit_dpu"

    def update(store: ReceivedStore, days, batch_id):
        daily = screening.daily_unit_dpu(store.history(days=days))
        storage.replace_partitions(daily, table, ["DAY"])

    ingest_history(spark, source, f"{out}/received", checkpoint, files_per_batch, update)
    if not storage.exists(spark, table):
        return spark.createDataFrame([], DAILY_SCHEMA)
    return spark.read.schema(DAILY_SCHEMA).parquet(table).select(*[c.split()[0] for c in DAILY_SCHEMA.split(", ")])


def stream_screening_findings(spark: SparkSession, source: str, out: str, checkpoint: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Re-screen after each batch over everything received; the findings table is replaced atomically.

    The anchor moves with the latest time received; only the store's day
    partitions inside the longest window are read.
    """
    table = storage.VersionedTable(spark, f"{out}/findings")

    anchor_log = f"{out}/_anchor"

    def update(store: ReceivedStore, days, batch_id):
        # The store only grows, so the anchor only moves forward: look at days since the last one.
        prev = storage.read_value(spark, anchor_log)
        since = dt.date.fromisoformat(prev) if prev else None
        anchor = resolve_anchor(store.history(since=since))
        if anchor is not None:
            storage.write_value(spark, anchor_log, anchor.date().isoformat())
        if anchor is None:
            table.commit(screening._empty_findings(store.read()))
            return
        since = window_start(anchor, max(WINDOWS.values())).date()
        table.commit(screening.screen(store.history(since=since), anchor))

    # The screening counts repeated rows as the batch screening does, so the
    # store keeps every received row.
    ingest_history(spark, source, f"{out}/received", checkpoint, files_per_batch, update, dedupe=False)
    result = table.read()
    return result if result is not None else screening._empty_findings(spark.range(0))


SHIFTS_SCHEMA = ("ANALYSIS_NO string, MODEL string, CODE string, CURR_WINDOW string, PREV_WINDOW string, "
                 "CURR_DPU double, PREV_DPU double, DELTA_DPU double, ABS_DELTA double")
GLASS_WEEK_SCHEMA = "model string, code string, glass_id string, q double, WEEK string"


def stream_shift_alerts(spark: SparkSession, source: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep the weekly shift alerts equal to the shifts over everything received.

    Incremental state: the per-glass maximum per model, code and week,
    partitioned by week. A batch merges its own per-glass maxima into the weeks
    it touches (a maximum merges by taking the maximum again, so a retried batch
    gives the same state); the weekly totals and shifts are then recomputed from
    that table, and the alert table is replaced atomically, which removes
    withdrawn alerts and updates changed ones.
    """
    gw_path = f"{out}/glass_week"
    alerts = storage.VersionedTable(spark, f"{out}/alerts")

    def each(batch: DataFrame, batch_id: int):
        b = batch.select(*schemas.HISTORY_COLUMNS)
        gl = change.weekly_glass_lines(b).groupBy("model", "code", "WEEK", "glass_id").agg(F.max("g").alias("q"))
        weeks = [r["WEEK"] for r in gl.select("WEEK").distinct().collect()]
        if storage.exists(spark, gw_path) and weeks:
            old = spark.read.schema(GLASS_WEEK_SCHEMA).parquet(gw_path).where(F.col("WEEK").isin(weeks))
            gl = gl.select("model", "code", "glass_id", "q", "WEEK").unionByName(old)
            gl = gl.groupBy("model", "code", "WEEK", "glass_id").agg(F.max("q").alias("q"))
        if weeks:
            # Materialise the merged weeks before overwriting the partitions they were read from.
            merged = _stage(spark, gl.select("model", "code", "glass_id", "q", "WEEK"), f"{out}/_stage/{batch_id}")
            storage.replace_partitions(merged, gw_path, ["WEEK"])
        if not storage.exists(spark, gw_path):
            return  # no row with a week so far
        all_gw = spark.read.schema(GLASS_WEEK_SCHEMA).parquet(gw_path)
        totals = all_gw.groupBy("model", "code", "WEEK").agg(
            F.coalesce(F.sum("q"), F.lit(0.0)).alias("TOTAL_DEFECT"), F.count(F.lit(1)).alias("TOTAL_GLASS")
        ).withColumn("DPU", F.col("TOTAL_DEFECT") / F.col("TOTAL_GLASS"))
        alerts.commit(change.dpu_shifts(change.trend_from_totals(totals)))

    _run(history_stream(spark, source, files_per_batch).writeStream.foreachBatch(each), checkpoint)
    result = alerts.read()
    return result if result is not None else spark.createDataFrame([], SHIFTS_SCHEMA)


def _stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a staging folder of this batch and read it back (cuts lineage to the target)."""
    storage.write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- uploads


def upload_stream_validation(spark: SparkSession, source: str, out: str, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Validate uploads as they arrive: accepted rows and a quarantine, each batch written once.

    Stateless: each batch parses its rows and replaces its own ``BATCH``
    partitions of the two tables.
    """
    def each(batch: DataFrame, batch_id: int):
        parsed = parse_upload(batch).withColumn("BATCH", F.lit(batch_id).cast("long"))
        ok = parsed.where(F.size("REASONS") == 0).select(*schemas.TYPED_UPLOAD.fieldNames(), "BATCH")
        bad = parsed.where(F.size("REASONS") > 0).select(
            "UPLOAD_ROW_ID", "FILE_NAME", "ROW_NO", F.array_join("REASONS", ",").alias("REASON"), "BATCH"
        )
        storage.replace_partitions(ok, f"{out}/typed", ["BATCH"])
        storage.replace_partitions(bad, f"{out}/quarantine", ["BATCH"])

    _run(file_stream(spark, schemas.UPLOAD, source, files_per_batch).writeStream.foreachBatch(each), checkpoint)
    if not storage.exists(spark, f"{out}/typed"):
        return spark.createDataFrame([], schemas.TYPED_UPLOAD)
    return spark.read.schema(schemas.TYPED_UPLOAD).parquet(f"{out}/typed").select(*schemas.TYPED_UPLOAD.fieldNames())


# ---------------------------------------------------------------- points

ZONE_SCHEMA = "CODE string, WEEK string, MACRO_ID int, POINTS bigint, GLASSES bigint, SHARE double"


def stream_point_zone_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Keep the stacked-map zone counts per code and week current while points stream in.

    Repeated point ids are dropped against the point store itself, not with
    in-memory streaming state: copies of a point carry the same time and so
    the same ISO week, so a batch is anti-joined with the store's partitions
    of the weeks it touches (and of earlier batches only, so a retried batch
    replaces its own attempt). New points are appended to the store,
    partitioned by week and batch, and the counts of the touched weeks are
    recomputed from the store and replaced.
    """
    store = f"{out}/points"
    table = f"{out}/zone_counts"
    store_schema = schemas.struct(*[(f.name, f.dataType) for f in schemas.POINTS.fields], ("WEEK", schemas.S),
                                  ("BATCH", schemas.L))

    def each(batch: DataFrame, batch_id: int):
        b = batch.dropDuplicates(["point_id"]).withColumn("WEEK", iso_week("ts"))
        weeks = [r["WEEK"] for r in b.select("WEEK").distinct().collect()]
        if storage.exists(spark, store):
            known = [w for w in weeks if w is not None]
            cond = F.col("WEEK").isin(known) if known else F.lit(False)
            if len(known) < len(weeks):
                cond = cond | F.col("WEEK").isNull()
            seen = spark.read.schema(store_schema).parquet(store).where(cond & (F.col("BATCH") < batch_id))
            b = b.join(seen.select("point_id"), on="point_id", how="left_anti")
        b = b.withColumn("BATCH", F.lit(batch_id).cast("long"))
        storage.replace_partitions(b.select(*store_schema.fieldNames()), store, ["WEEK", "BATCH"])
        known = [w for w in weeks if w is not None]
        if not known:
            return
        pts = spark.read.schema(store_schema).parquet(store).where(F.col("WEEK").isin(known))
        counts = maps.macro_zone_counts(pts.select(*schemas.POINT_COLUMNS))
        storage.replace_partitions(counts.select("CODE", "MACRO_ID", "POINTS", "GLASSES", "SHARE", "WEEK"), table,
                                   ["WEEK"])

    _run(file_stream(spark, schemas.POINTS, source, files_per_batch).writeStream.foreachBatch(each), checkpoint)
    if not storage.exists(spark, table):
        return spark.createDataFrame([], ZONE_SCHEMA)
    return spark.read.schema(ZONE_SCHEMA).parquet(table).select("CODE", "WEEK", "MACRO_ID", "POINTS", "GLASSES", "SHARE")
