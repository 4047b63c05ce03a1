"""Parse uploaded history text into typed history rows, with a quarantine.

Uploaded spreadsheet rows arrive as text, with stray spaces, lower-case
models, several time layouts and free-form quantities. Parsing is a single
projection of native expressions; rows that fail a check are routed to a
quarantine with their reasons instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens import schemas

# Accepted time layouts.
TIME_SHAPES = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$",
)
WHITE_SPACE = " \t\n\r\f\v\u00a0"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MAX_GLASS_ID = 32

TEXT = ["file_name", "glass_id", "model", "process", "line", "machine", "machine_no", "machine_id", "code"]


def parse_time(text: F.Column) -> F.Column:
    """Timestamp of text in exactly one of the accepted layouts; null otherwise."""
    plain = F.translate(text, "/T", "- ")
    plain = F.when(F.length(text) == 16, F.concat(plain, F.lit(":00"))).otherwise(plain)
    # Read without a time zone: factory time has no gaps where a zone changes its clocks.
    return F.when(text.rlike("|".join(TIME_SHAPES)), plain.try_cast("timestamp_ntz"))


def parse_upload(upload: DataFrame) -> DataFrame:
    """Typed columns plus ``REASONS`` (empty when the row is accepted)."""
    t = {c: F.trim(F.col(c), F.lit(WHITE_SPACE)) for c in TEXT}
    ts_text = F.trim(F.col("ts_text"), F.lit(WHITE_SPACE))
    qty_text = F.trim(F.col("def_qty_text"), F.lit(WHITE_SPACE))

    def nullify(c: F.Column) -> F.Column:
        return F.when(c != "", c)

    qty = F.when(qty_text.rlike(NUMBER), qty_text.cast("double"))
    ts = parse_time(ts_text)
    glass = t["glass_id"]
    reasons = F.filter(
        F.array(
            F.when((glass == "") | (F.length(glass) > MAX_GLASS_ID), F.lit("BAD_GLASS_ID")),
            F.when(ts.isNull(), F.lit("BAD_TIME")),
            F.when((qty_text != "") & ~F.coalesce(qty >= 0, F.lit(False)), F.lit("BAD_QUANTITY")),
            F.when(t["process"] == "", F.lit("EMPTY_PROCESS")),
            F.when(t["machine_id"] == "", F.lit("EMPTY_MACHINE_ID")),
            F.when(t["code"] == "", F.lit("EMPTY_CODE")),
        ),
        lambda x: x.isNotNull(),
    )
    return upload.select(
        F.col("upload_row_id").alias("UPLOAD_ROW_ID"),
        nullify(t["file_name"]).alias("FILE_NAME"),
        F.col("row_no").alias("ROW_NO"),
        F.col("uploaded_at").alias("UPLOADED_AT"),
        nullify(glass).alias("GLASS_ID"),
        nullify(F.upper(t["model"])).alias("MODEL"),
        ts.alias("TIMESTAMP"),
        nullify(t["process"]).alias("PROCESS"),
        nullify(t["line"]).alias("LINE"),
        nullify(t["machine"]).alias("MACHINE"),
        nullify(t["machine_no"]).alias("MACHINE_NO"),
        nullify(t["machine_id"]).alias("MACHINE_ID"),
        nullify(F.upper(t["code"])).alias("CODE"),
        F.when(qty_text != "", qty).alias("DEFECT_QTY"),
        reasons.alias("REASONS"),
    )


def load_upload(upload: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, quarantine of rejected rows with a reason)."""
    parsed = parse_upload(upload)
    ok = parsed.where(F.size("REASONS") == 0).select(*schemas.TYPED_UPLOAD.fieldNames())
    bad = parsed.where(F.size("REASONS") > 0).select(
        "UPLOAD_ROW_ID", "FILE_NAME", "ROW_NO", F.array_join("REASONS", ",").alias("REASON")
    )
    return ok, bad


def accepted_uploads(upload: DataFrame) -> DataFrame:
    return load_upload(upload)[0]
