"""Column expressions used across the jobs."""

from thermograph.functions.columns import (
    LOOKBACK_DAYS,
    date_prefix,
    degree_label,
    delta_label,
    int_from_text,
    lookback_start,
    nan_to_null,
    round_half_away,
    round_half_even,
    utc_date,
    warming_band,
    warming_direction,
    year_of,
)

__all__ = [
    "LOOKBACK_DAYS",
    "date_prefix",
    "degree_label",
    "delta_label",
    "int_from_text",
    "lookback_start",
    "nan_to_null",
    "round_half_away",
    "round_half_even",
    "utc_date",
    "warming_band",
    "warming_direction",
    "year_of",
]
