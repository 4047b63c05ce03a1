"""Readers of the production tables and of uploaded history text."""

from defectlens.sources.tables import (
    MissingColumnsError,
    Tables,
    read_equipment,
    read_history,
    read_points,
    read_requests,
    read_rollup,
    read_upload,
    require_columns,
    table_path,
)

__all__ = [
    "MissingColumnsError",
    "Tables",
    "read_equipment",
    "read_history",
    "read_points",
    "read_requests",
    "read_rollup",
    "read_upload",
    "require_columns",
    "table_path",
]
