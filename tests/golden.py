"""A hand-computed golden hour and helpers to write it as input tables.

All rows are made up for the tests. ``T0`` is 2024-01-01 00:00:00 UTC; the run
at ``T0 + 1 h`` reports the hour starting at ``T0``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from stackwatch import schemas

T0 = 1704067200
FLOW_TYPE = 1539730750575002

DEVICES = [
    ("D1", "Stack 1", "Sinter", 1, FLOW_TYPE),
    ("D2", "Stack 2", "Sinter", 1, FLOW_TYPE),
    ("D3", "Stack 3", "Coke", 1, 7),
    ("D4", "Stack 4", None, 1, FLOW_TYPE),
    ("D5", "Stack 5", "Power", 2, FLOW_TYPE),
    ("D6", "Stack 6", "Power", 2, FLOW_TYPE),
]

# signal_no, signal_name, customer_id, category_id, device_no (None: no link row)
SIGNALS = [
    ("101", "SO2 outlet A", 1, 17, "D1"),
    ("102", "SO2 outlet B", 1, 17, "D1"),
    ("103", "SO2进口", 1, 17, "D1"),
    ("104", "NOx", 1, 18, "D1"),
    ("105", "dust", 1, 19, "D1"),
    ("106", "flow", 1, 113, "D1"),
    ("107", "入口flow", 1, 113, "D1"),
    ("108", "SO2 no customer", None, 17, "D1"),
    ("201", "SO2", 1, 17, "D2"),
    ("206", "flow", 1, 113, "D2"),
    ("301", "NOx", 1, 18, "D3"),
    ("306", "flow", 1, 113, "D3"),
    ("401", "SO2", 1, 17, "D4"),
    ("406", "flow", 1, 113, "D4"),
    ("501", "dust", 2, 19, "D5"),
    ("506", "flow", 2, 113, "D5"),
    ("606", "flow", 2, 113, "D6"),
    ("901", "SO2 unmapped", 2, 17, None),
]

# signal_no, offset from T0 in seconds, value text
READINGS = [
    ("101", -1, "999"),
    ("101", 0, "10"),
    ("101", 60, "20"),
    ("101", 3599, "999"),
    ("101", 3600, "999"),
    ("102", 0, "60"),
    ("103", 0, "500"),
    ("104", 0, "50"),
    ("104", 60, "nan"),
    ("105", 3598, "5"),
    ("106", 0, "1000"),
    ("106", 60, "3000"),
    ("107", 0, "9000"),
    ("108", 0, "777"),
    ("201", 0, "1.23456"),
    ("206", 0, "100"),
    ("301", 0, "40"),
    ("306", 0, "500"),
    ("401", 0, "8"),
    ("406", 0, "500"),
    ("501", 0, "2.5"),
    ("506", 0, "400"),
    ("606", 0, "700"),
    ("901", 0, "7"),
]

EXPECTED_DEVICE = {
    ("D1", 60.0, 100.0, 10.0, 1),
    ("D2", 0.1235, None, None, 1),
    ("D3", None, 0.0, None, 1),
    ("D4", 4.0, None, None, 1),
    ("D5", None, None, 1.0, 2),
    (None, 0.0, None, None, None),
}
EXPECTED_BRANCH = {
    ("Sinter", 60.1235, 100.0, 10.0, 1),
    ("Coke", None, 0.0, None, 1),
    ("Power", None, None, 1.0, 2),
}
EXPECTED_FACTORY = {
    (1, 64.1235, 100.0, 10.0),
    (2, 0.0, None, 1.0),
}


def utc(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def raw_row(signal_no: str, offset: int, text: str | None, stored_after: int = 10, cells: dict | None = None):
    ts = T0 + offset
    payload = {"f1:val": text, "f1:flag": "N"} if cells is None else cells
    if text is None and cells is None:
        payload = {"f1:flag": "N"}
    return (f"{signal_no}{ts:010d}", payload, utc(ts + stored_after))


def write_tables(
    spark: SparkSession,
    folder: str,
    devices=DEVICES,
    signals=SIGNALS,
    readings=READINGS,
    extra_links=(),
    extra_raw=(),
) -> str:
    """Write the four input tables of a case to ``folder`` and return it."""
    sig_rows = [(s, n, c, 1, cat) for s, n, c, cat, _ in signals]
    links = [(s, d) for s, _, _, _, d in signals if d is not None] + list(extra_links)
    raw = [raw_row(s, off, txt) for s, off, txt in readings] + list(extra_raw)
    spark.createDataFrame(devices, schemas.MONITOR_DEVICES).write.parquet(f"{folder}/monitor_devices.parquet")
    spark.createDataFrame(sig_rows, schemas.SENSOR_SIGNALS).write.parquet(f"{folder}/sensor_signals.parquet")
    spark.createDataFrame(links, schemas.DEVICE_SIGNAL_LINKS).write.parquet(f"{folder}/device_signal_links.parquet")
    spark.createDataFrame(raw, schemas.EXCEED_CELLS).write.parquet(f"{folder}/exceed_cells.parquet")
    return folder


def rounded(rows, n_float: int = 4) -> set:
    out = set()
    for r in rows:
        out.add(tuple(round(v, n_float) if isinstance(v, float) else v for v in r))
    return out


def hour(offset_hours: int = 0) -> datetime:
    return utc(T0) + timedelta(hours=offset_hours)
