"""Compare a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
from collections import Counter
import os
from datetime import date, datetime, timezone

import duckdb

INPUT_TABLES = (
    "sensor_signals",
    "device_signal_links",
    "monitor_devices",
    "exceed_cells",
    "api_requests",
    "scheduler_ticks",
    "emission_quotas",
    "emission_limits",
)


def data_dir(name: str) -> str:
    """Folder of one data size (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", v.astimezone(timezone.utc).replace(tzinfo=None).isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Collect a Spark frame with instants rendered in UTC."""
    spark = df.sparkSession
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        rows = df.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    return df.columns, [tuple(r) for r in rows]


def compare(df, sql: str, base_dir: str, key_order: bool = False) -> list[str]:
    """Differences between the Spark frame and the SQL result, as bags of rows (empty when equal)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, base_dir)
    problems = []
    if s_cols != d_cols:
        # Compare by name when the SQL lists columns in another order.
        if sorted(s_cols) != sorted(d_cols):
            return [f"columns differ: spark={s_cols} sql={d_cols}"]
        idx = [d_cols.index(c) for c in s_cols]
        d_rows = [tuple(r[i] for i in idx) for r in d_rows]
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    n_a, n_b = sum(a.values()), sum(b.values())
    if n_a != n_b:
        problems.append(f"row count spark={n_a} sql={n_b}")
    missing = sorted((b - a).elements(), key=repr)[:5]
    extra = sorted((a - b).elements(), key=repr)[:5]
    if missing:
        problems.append(f"only in sql: {missing}")
    if extra:
        problems.append(f"only in spark: {extra}")
    return problems
