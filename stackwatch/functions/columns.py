"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Time bucketing works on epoch seconds, which makes hours, days
and months UTC no matter what time zone the Spark session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with an optional point (or a point and
# digits), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# White space removed from both ends of reading text before it is parsed.
EDGE_SPACE_PATTERN = r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$"
MAX_DOUBLE = 1.7976931348623157e308


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a timestamp (zone-free)."""
    return F.unix_seconds(col(ts))


def floor_seconds(ts: str | Column, unit: int) -> Column:
    """Start of the UTC bucket of ``unit`` seconds that holds ``ts``, as a timestamp."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(unit)))


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return floor_seconds(ts, 3600)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of ``ts``."""
    s = epoch_seconds(ts)
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(86400))) / F.lit(86400)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of ``ts``."""
    return F.trunc(utc_date(ts), "month")


def add_seconds(ts: str | Column, seconds: int | Column) -> Column:
    """``ts`` shifted by a whole number of seconds."""
    return F.timestamp_seconds(epoch_seconds(ts) + seconds)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in whole seconds, rounded down (microseconds kept until the floor)."""
    micros = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def parse_number(text: str | Column) -> Column:
    """Reading text to a finite double, or NULL.

    The text is stripped of surrounding white space and must be a plain decimal
    literal; anything else (empty, ``nan``, ``inf``, ``-``, words) and any
    non-finite result becomes NULL.
    """
    stripped = F.regexp_replace(col(text), EDGE_SPACE_PATTERN, "")
    parsed = stripped.try_cast("double")
    return F.when(
        stripped.rlike(NUMBER_PATTERN) & (F.abs(parsed) <= F.lit(MAX_DOUBLE)),
        parsed,
    )


def round_half_even(x: str | Column, decimals: int) -> Column:
    """Round to ``decimals`` places, halves to even, by scaling to an integer grid.

    Scaling, rounding to the nearest integer and unscaling gives the same result
    as the array rounding of numeric Python libraries; ``bround`` works on the
    exact binary value instead and disagrees on many apparent ties.
    """
    scale = float(10**decimals)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)


def inlet_name(name: str | Column, markers: tuple[str, ...]) -> Column:
    """True when the name contains any marker; a NULL name is not an inlet."""
    cond = F.lit(False)
    for m in markers:
        cond = cond | F.coalesce(col(name).contains(m), F.lit(False))
    return cond


def metric_of_category(category: str | Column, metric_by_category) -> Column:
    """Metric name of a catalog category code, NULL for other codes."""
    expr = None
    for code, metric in metric_by_category:
        expr = (F.when if expr is None else expr.when)(col(category) == F.lit(code), F.lit(metric))
    return expr


def row_key_time_ok(row_key: str | Column, digits: int = 10) -> Column:
    """True when the key is long enough and ends in ``digits`` ASCII digits."""
    tail = F.substring(col(row_key), -digits, digits)
    return (F.length(col(row_key)) >= digits + 1) & (F.translate(tail, "0123456789", "") == F.lit(""))
