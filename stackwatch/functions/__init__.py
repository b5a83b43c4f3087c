"""Column-level helpers: time buckets, number parsing, rounding and name tests."""

from stackwatch.functions.columns import (
    add_seconds,
    epoch_seconds,
    hour_start,
    inlet_name,
    metric_of_category,
    parse_number,
    round_half_even,
    row_key_time_ok,
    seconds_between,
    utc_date,
    utc_month,
)

__all__ = [
    "add_seconds",
    "epoch_seconds",
    "hour_start",
    "inlet_name",
    "metric_of_category",
    "parse_number",
    "round_half_even",
    "row_key_time_ok",
    "seconds_between",
    "utc_date",
    "utc_month",
]
