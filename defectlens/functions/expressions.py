"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from native Spark functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Read NaN as a missing value, as the source data model does."""
    c = col_or_name(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals.

    ``rint(x * 10^d) / 10^d`` rounds the binary value, so 2.675 (stored just
    below) gives 2.67 like Python's ``round``. Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10 ** digits)
    return F.rint(col_or_name(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def fmt2(c: Column | str) -> Column:
    """Two-decimal text of a value after half-even rounding."""
    return F.format_string("%.2f", round_half_even(c, 2))


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null instead of failing on a zero divisor."""
    return F.try_divide(num, den)


def iso_week(ts: Column | str) -> Column:
    """ISO-8601 week label ``YYYY-WW`` of a timestamp or date, null for null."""
    ts = col_or_name(ts)
    year = F.extract(F.lit("YEAROFWEEK"), ts)
    week = F.weekofyear(ts)
    return F.concat(year.cast("string"), F.lit("-"), F.lpad(week.cast("string"), 2, "0"))


def week_of(ts: Column | str, supplied: Column | str | None = None) -> Column:
    """A supplied week label where present, else the ISO week of ``ts``."""
    computed = iso_week(ts)
    if supplied is None:
        return computed
    return F.coalesce(col_or_name(supplied), computed)


def is_plain_number(c: Column | str) -> Column:
    """True when text is a plain decimal number: digits with an optional fraction."""
    return col_or_name(c).rlike(r"^[0-9]+(\.[0-9]+)?$")


def zero_to_epsilon(s: Column, eps: float = 1e-9) -> Column:
    """Replace a zero spread by a tiny one so that a z-score stays defined."""
    return F.when(s == 0, F.lit(eps)).otherwise(s)


def ordinal_label(position: Column) -> Column:
    """'1st'..'5th' for positions 1 to 5."""
    labels = F.array(*[F.lit(x) for x in ("1st", "2nd", "3rd", "4th", "5th")])
    return F.try_element_at(labels, position.cast("int"))
