"""Reading operators: from raw wide-column rows to clean, tagged readings.

A raw row is keyed by ``signal_no`` followed by ten digits of epoch seconds and
holds text cells. Rows may repeat, be corrected later (a newer ``write_ts``
with another value) or be malformed. The operators here decode them, set the
malformed ones aside, keep the newest version of each signal-second and attach
the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.config import DEFAULT, FLAG_CELL, ROW_KEY_TIME_DIGITS, VALUE_CELL, EmissionConfig
from stackwatch.functions import add_seconds, hour_start, parse_number, row_key_time_ok, seconds_between, utc_date

DIGITS = ROW_KEY_TIME_DIGITS


def _cell(name: str) -> F.Column:
    return F.try_element_at(F.col("cells"), F.lit(name))


def decode_cells(raw: DataFrame) -> DataFrame:
    """Split row keys into ``signal_no`` and ``ts`` and pull out value and flag text.

    Only rows whose key ends in ten ASCII digits after at least one id
    character decode; the rest are in :func:`reading_quarantine`. Repeated rows
    stay. The id keeps every character of the key before the time digits.
    """
    key = F.col("row_key")
    return raw.where(row_key_time_ok(key, DIGITS)).select(
        F.expr(f"substring(row_key, 1, length(row_key) - {DIGITS})").alias("signal_no"),
        F.timestamp_seconds(F.substring(key, -DIGITS, DIGITS).cast("long")).alias("ts"),
        _cell(VALUE_CELL).alias("val_text"),
        _cell(FLAG_CELL).alias("flag"),
        F.col("write_ts"),
    )


def hour_or_malformed(raw: DataFrame, start, stop) -> DataFrame:
    """Raw rows of readings with ``start <= ts < stop``, and those whose key cannot be decoded."""
    key = F.col("row_key")
    second = F.when(row_key_time_ok(key, DIGITS), F.substring(key, -DIGITS, DIGITS).cast("long"))
    inside = (second >= F.unix_seconds(F.lit(start))) & (second < F.unix_seconds(F.lit(stop)))
    return raw.where(second.isNull() | inside)


def late_data_cutoff(decoded: DataFrame, lateness_seconds: int = DEFAULT.lateness_seconds) -> DataFrame:
    """Decoded rows that an hourly job still counts, with their hour and delay; ``decoded`` may be a stream.

    A row counts if it was stored before its hour's end plus the allowance. That
    depends on the row alone, not on those seen before, so a stream keeps no
    state for it and gives the same rows in whatever batches they come.
    """
    hs = hour_start("ts")
    return decoded.where(F.col("write_ts") < add_seconds(hs, 3600 + lateness_seconds)).select(
        "signal_no", "ts", hs.alias("hour_start"), "write_ts", seconds_between("write_ts", "ts").alias("delay_s")
    )


def reading_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows whose key cannot be decoded, with the reason ('short' or 'bad_time')."""
    key = F.col("row_key")
    reason = F.when(F.length(key) < DIGITS + 1, F.lit("short")).otherwise(F.lit("bad_time"))
    return raw.where(~row_key_time_ok(key, DIGITS)).select(
        "row_key", reason.alias("reason"), _cell(VALUE_CELL).alias("val_text"), "write_ts"
    )


def parse_readings(decoded: DataFrame) -> DataFrame:
    """Reading text as a number; unparsable or non-finite text gives NULL, the row stays."""
    return decoded.select("signal_no", "ts", "val_text", parse_number("val_text").alias("value"))


def newest_versions(decoded: DataFrame, *dealt_by: str) -> DataFrame:
    """One row per (signal_no, ts): the newest stored version.

    The winner has the latest ``write_ts``; equal times go to the greater value
    text (NULL lowest), then the greater flag. ``max`` over a struct compares
    field by field with NULL lowest, and combines map-side, so repeats are
    collapsed before the shuffle. Columns that follow from the signal and time,
    and by which the rows are already dealt out, can be named in ``dealt_by``;
    the rows then aren't shuffled again.
    """
    newest = F.max(F.struct("write_ts", "val_text", "flag")).alias("v")
    return (
        decoded.groupBy(*dealt_by, "signal_no", "ts")
        .agg(newest, F.count(F.lit(1)).alias("n_versions"))
        .select(
            "signal_no",
            "ts",
            F.col("v.val_text").alias("val_text"),
            F.col("v.flag").alias("flag"),
            F.col("v.write_ts").alias("write_ts"),
            "n_versions",
            *dealt_by,
        )
    )


def raw_reading_ingest(decoded: DataFrame) -> DataFrame:
    """Clean current readings: newest version per signal-second, value parsed."""
    return newest_versions(decoded).select(
        "signal_no", "ts", parse_number("val_text").alias("value"), "val_text", "flag", "write_ts"
    )


def scan_stored_signals(table: DataFrame, signals: list[str], start, stop) -> DataFrame:
    """Readings of a few signals with ``start <= ts < stop`` from the stored readings table.

    Plain filters on the day, the signal and the time reach the file scan. The
    table is partitioned by day and sorted by signal and time, so all other days
    are left out, and in a day's files all but the parts with these signals.
    """
    first, last = utc_date(F.lit(start)), utc_date(add_seconds(F.lit(stop), -1))
    return table.where(
        F.col("day").between(first, last) & F.col("signal_no").isin(signals) & (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(stop))
    ).select("signal_no", "ts", "value")


def scan_signal_range(readings: DataFrame, signals: DataFrame, start, stop) -> DataFrame:
    """Readings of catalog signals with ``start <= ts < stop``.

    Ids match exactly, so a longer id that merely shares a prefix with a catalog
    id (which a key-range scan would also return) is not taken for it.
    """
    known = signals.select("signal_no").distinct()
    return (
        readings.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(stop)))
        .join(known, "signal_no", "left_semi")
        .select("signal_no", "ts", "value")
    )


def tag_readings(readings: DataFrame, usable: DataFrame, cfg: EmissionConfig = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stamp readings of usable signals with device, customer, metric and hour.

    ``usable`` holds (signal_no, device_no, metric, customer_id) pairs; a signal
    on two devices gives each reading twice. ``in_window`` is false only for
    readings in the part of the hour the reports leave out (its last second).
    Columns of ``readings`` named in ``keep`` are carried along.
    """
    hs = hour_start("ts")
    return (
        readings.select("signal_no", "ts", "value", *keep)
        .join(usable, "signal_no")
        .select(
            "signal_no",
            "ts",
            hs.alias("hour_start"),
            (F.col("ts") < add_seconds(hs, cfg.window_seconds)).alias("in_window"),
            "device_no",
            "customer_id",
            "metric",
            "value",
            *keep,
        )
    )


# Value column of each metric in the appended per-metric reading sets.
VALUE_COLUMN_BY_METRIC = (("so2", "so_2"), ("nox", "no_x"), ("tdc", "tdc"), ("gasflow", "gasflow"))


def union_readings(*frames: DataFrame) -> DataFrame:
    """Append frames by column name, keeping duplicates and padding absent columns with NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def split_by_metric(tagged: DataFrame) -> list[DataFrame]:
    """The per-metric reading sets, each holding its value in the metric's own column."""
    base = ["signal_no", "ts", "device_no", "customer_id"]
    return [
        tagged.where(F.col("metric") == metric).select(*base, F.col("value").alias(column))
        for metric, column in VALUE_COLUMN_BY_METRIC
    ]
