"""Declared schemas of the input tables and of the result tables.

Inputs are read with these schemas instead of inferring them, so a missing or
retyped column fails at the start of a job rather than deep inside it.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS, DT, B = (
    T.StringType(),
    T.DoubleType(),
    T.LongType(),
    T.IntegerType(),
    T.TimestampNTZType(),
    T.DateType(),
    T.BooleanType(),
)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


HISTORY = struct(
    ("glass_id", S),
    ("model", S),
    ("ts", TS),
    ("process", S),
    ("line", S),
    ("machine", S),
    ("machine_no", S),
    ("machine_id", S),
    ("code", S),
    ("defect_qty", D),
    ("week_label", S),
    ("loaded_at", TS),
)
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]
# A text file may leave out the week label and the load time.
HISTORY_NEEDED = [c for c in HISTORY_COLUMNS if c not in ("week_label", "loaded_at")]

POINTS = struct(
    ("point_id", L),
    ("glass_id", S),
    ("panel_id", S),
    ("code", S),
    ("def_pnt_x", D),
    ("def_pnt_y", D),
    ("ts", TS),
)
POINT_COLUMNS = [f.name for f in POINTS.fields]

# Uploaded history arrives as text; only the bookkeeping columns are typed.
UPLOAD = struct(
    ("upload_row_id", L),
    ("file_name", S),
    ("row_no", I),
    ("uploaded_at", TS),
    ("glass_id", S),
    ("model", S),
    ("ts_text", S),
    ("process", S),
    ("line", S),
    ("machine", S),
    ("machine_no", S),
    ("machine_id", S),
    ("code", S),
    ("def_qty_text", S),
)

ROLLUP = struct(
    ("factory", S),
    ("product", S),
    ("process_code", S),
    ("process_desc", S),
    ("code", S),
    ("window_frame", S),
    ("period", S),
    ("defect_qty", D),
    ("glass_count", L),
    ("dpu", D),
)
ROLLUP_COLUMNS = [f.name for f in ROLLUP.fields]

EQUIPMENT = struct(
    ("machine_id", S),
    ("process", S),
    ("line", S),
    ("machine", S),
    ("machine_no", S),
    ("installed_on", DT),
    ("status", S),
    ("status_since", TS),
)

REQUESTS = struct(
    ("request_id", L),
    ("requested_at", TS),
    ("requested_by", S),
    ("model", S),
    ("process", S),
    ("line", S),
    ("machine_id", S),
    ("code", S),
    ("logic", S),
    ("window_label", S),
    ("level", S),
    ("remark", S),
)

# Result of a screening run: one row per flagged target.
FINDINGS = struct(
    ("TYPE", S),
    ("MODEL", S),
    ("PROCESS", S),
    ("LINE", S),
    ("MACHINE_ID", S),
    ("CODE", S),
    ("LOGIC", S),
    ("WINDOW", S),
    ("DATACOUNT", L),
    ("INDEX", D),
    ("LEVEL", S),
    ("NOTE", S),
)
FINDING_COLUMNS = [f.name for f in FINDINGS.fields]
FINDING_KEY = ["LOGIC", "WINDOW", "MODEL", "PROCESS", "LINE", "MACHINE_ID", "CODE"]

TYPED_UPLOAD = struct(
    ("UPLOAD_ROW_ID", L),
    ("FILE_NAME", S),
    ("ROW_NO", I),
    ("UPLOADED_AT", TS),
    ("GLASS_ID", S),
    ("MODEL", S),
    ("TIMESTAMP", TS),
    ("PROCESS", S),
    ("LINE", S),
    ("MACHINE", S),
    ("MACHINE_NO", S),
    ("MACHINE_ID", S),
    ("CODE", S),
    ("DEFECT_QTY", D),
)
