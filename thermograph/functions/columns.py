"""Scalar column expressions.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days between the run date and the first requested date (365 × 250).
LOOKBACK_DAYS = 91_250

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INT_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    Scaling first and rounding to an integer rounds the stored double, so
    1.005 (stored just below the half) gives 1.0 while 0.125 gives 0.13.
    ``round(c, 2)`` would round the shortest decimal text instead. Adding 0.0
    turns a negative zero into zero.
    """
    scale = 10.0 ** places
    return F.round(_col(c) * scale, 0) / scale + F.lit(0.0)


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves to even (0.125 gives 0.12)."""
    scale = 10.0 ** places
    return F.rint(_col(c) * scale) / scale + F.lit(0.0)


def date_prefix(c: Column | str) -> Column:
    """The date written in the first ten characters of a timestamp text.

    The text is taken as written, so no time zone can move the date. Text that
    does not start with a valid ``yyyy-MM-dd`` date gives null.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(_DATE_TEXT), head.try_cast("date"))


def int_from_text(c: Column | str) -> Column:
    """The integer a text denotes: optionally signed decimal digits within INT range, else null."""
    text = _col(c)
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def year_of(c: Column | str) -> Column:
    """Calendar year of a date as a 64-bit integer."""
    return F.year(_col(c)).cast("long")


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that it neither poisons means nor sorts above every number."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def utc_date(c: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))


def lookback_start(as_of: Column | str, days: int = LOOKBACK_DAYS) -> Column:
    """First requested date of a load run: ``days`` before the run date."""
    return F.date_sub(_col(as_of), days)


def warming_band(delta: Column | str, threshold: float = 1.0) -> Column:
    """``low`` below the threshold, otherwise ``high``; a missing delta is high."""
    return F.when(_col(delta) < F.lit(threshold), F.lit("low")).otherwise(F.lit("high"))


def warming_direction(delta: Column | str) -> Column:
    """``warming`` above zero, otherwise ``not_warming``; zero and missing are not warming."""
    return F.when(_col(delta) > F.lit(0.0), F.lit("warming")).otherwise(F.lit("not_warming"))


def degree_label(value: Column | str) -> Column:
    """``<v>°C`` with the shortest decimal text of the double (2.0, 1.01, -0.13)."""
    return F.concat(_col(value).cast("string"), F.lit("°C"))


def delta_label(value: Column | str) -> Column:
    """``Δ = <v>°C``, the chart annotation of a warming value."""
    return F.concat(F.lit("Δ = "), _col(value).cast("string"), F.lit("°C"))
