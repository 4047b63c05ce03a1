"""Reusable column expressions."""

from defectlens.functions.expressions import (
    fmt2,
    iso_week,
    is_plain_number,
    nan_to_null,
    ordinal_label,
    round_half_even,
    safe_div,
    week_of,
    zero_to_epsilon,
)

__all__ = [
    "fmt2",
    "iso_week",
    "is_plain_number",
    "nan_to_null",
    "ordinal_label",
    "round_half_even",
    "safe_div",
    "week_of",
    "zero_to_epsilon",
]
