"""Reference SQL statements that state what some queries return.

Each ``.sql`` file beside an operator module is a DuckDB statement over the
input tables registered as views under their names (``glass_history``,
``defect_points``, ...). The file is named after the query it describes. The
statements are kept plain and literal on purpose: they recompute a result the
slow, obvious way so that tests can hold the Spark jobs against them.
"""

from __future__ import annotations

import glob
import os

_HERE = os.path.dirname(os.path.abspath(__file__))

# Streaming jobs whose final table, after the whole stream, is by design the
# result of a batch query over the whole input: stream job -> batch query.
STREAM_EQUIVALENTS = {
    "stream_daily_unit_dpu": "daily_unit_dpu",
    "stream_screening_findings": "screening_findings",
    "stream_point_zone_counts": "macro_zone_counts",
    "stream_shift_alerts": "dpu_shifts",
    "upload_stream_validation": "history_load",
}


def oracle_statements() -> dict[str, str]:
    """Query name -> DuckDB statement, for every reference statement in the package."""
    out = {}
    for path in sorted(glob.glob(os.path.join(_HERE, "**", "*.sql"), recursive=True)):
        name = os.path.splitext(os.path.basename(path))[0]
        with open(path) as f:
            out[name] = f.read()
    for stream, batch in STREAM_EQUIVALENTS.items():
        if batch in out:
            out[stream] = out[batch]
    return out
