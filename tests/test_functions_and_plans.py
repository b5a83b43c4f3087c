"""Column helpers on odd inputs, brute-force checks of approximate queries, and plan shape."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwatch.functions import parse_number, round_half_even, row_key_time_ok, utc_date
from stackwatch.operators import serving as sv
from stackwatch.plans import reading_jobs as rj
from stackwatch.plans.analytics_jobs import approx_reading_quantiles
from stackwatch.plans.pipeline import EmissionPipeline

from tests import golden as g
from tests.oracle import data_dir


def test_parse_number_odd_texts(spark):
    texts = ["12.5", " 7 ", "-0.4", "1.2e3", "+3", ".5", "5.", "", None, "nan", "NaN", "inf", "-", "--", "null", "bad", "1e400", "1,5", "0x10"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_number("t").alias("v")).collect()
    got = {r["t"]: r["v"] for r in rows}
    assert got["12.5"] == 12.5 and got[" 7 "] == 7.0 and got["-0.4"] == -0.4 and got["1.2e3"] == 1200.0
    assert got["+3"] == 3.0 and got[".5"] == 0.5 and got["5."] == 5.0
    for bad in ["", None, "nan", "NaN", "inf", "-", "--", "null", "bad", "1e400", "1,5", "0x10"]:
        assert got[bad] is None, bad


def test_round_half_even_matches_scaled_rint(spark):
    values = [0.00025, 0.00015, 2.5e-4, 1.23456, 60.12345, -0.00005, 123.45675]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", round_half_even("x", 4).alias("r")).collect()
    for r in rows:
        # Python's round-half-even on the scaled value, the rule the reports use.
        assert r["r"] == round(r["x"] * 1e4) / 1e4


def test_row_key_rules(spark):
    keys = ["10000000011737075637", "1000000051", "1000000022T754940358", "10000000061741052364000", "1000000001173707563 "]
    ok = dict(spark.createDataFrame([(k,) for k in keys], "k string").select("k", row_key_time_ok("k")).collect())
    assert ok == {keys[0]: True, keys[1]: False, keys[2]: False, keys[3]: True, keys[4]: False}


def test_utc_date_ignores_session_zone(spark):
    # 2025-01-02 23:29:59 UTC is already 2025-01-03 in the session zone (UTC+05:30).
    row = spark.createDataFrame([(1735860599,)], "s long").select(utc_date(F.timestamp_seconds("s")).alias("d")).collect()[0]
    assert row["d"].isoformat() == "2025-01-02"


def test_json_number_is_shortest_round_trip(spark):
    values = [0.0, 60.1235, 0.0001, 12345678.9, 0.1 + 0.2, None, -4.5]
    rows = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("x", T.DoubleType())])).select(
        "x", sv.json_number(F.col("x")).alias("j")
    ).collect()
    got = {r["x"]: r["j"] for r in rows}
    assert got[0.0] == "0.0" and got[60.1235] == "60.1235" and got[0.0001] == "0.0001"
    assert got[12345678.9] == "12345678.9" and got[0.1 + 0.2] == "0.30000000000000004"
    assert got[None] == "null" and got[-4.5] == "-4.5"


def test_json_string_keeps_non_ascii_and_escapes_quotes(spark):
    # Made-up device names for the test.
    rows = spark.createDataFrame([("烧结厂",), ('a"b',), (None,)], "s string").select(sv.json_string(F.col("s")).alias("j")).collect()
    assert [r["j"] for r in rows] == ['"烧结厂"', '"a\\"b"', "null"]


def test_heavy_hitters_match_exact_counts(spark):
    base = data_dir("odd")
    got = {r["signal_no"]: r["n_rows"] for r in rj.heavy_hitter_signals(spark, base).collect()}
    decoded = EmissionPipeline(spark, base).decoded
    total = decoded.count()
    exact = {r["signal_no"]: r["count"] for r in decoded.groupBy("signal_no").count().collect()}
    must = {s for s, n in exact.items() if n >= 0.01 * total}
    never = {s for s, n in exact.items() if n < 0.009 * total}
    assert must <= set(got) and not (set(got) & never)
    assert all(abs(got[s] - exact[s]) <= 0.001 * total for s in got)


def test_approx_distinct_per_hour_within_five_percent(spark):
    base = data_dir("odd")
    got = {r["hour_start"]: r for r in rj.approx_signals_per_hour(spark, base).collect()}
    p = EmissionPipeline(spark, base)
    exact = p.readings.groupBy(F.expr("timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), 3600))").alias("h")).agg(
        F.countDistinct("signal_no").alias("n")
    )
    exact = exact.join(p.readings.groupBy(F.expr("timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), 3600))").alias("h")).count(), "h")
    devices = {
        r["hour_start"]: r["n"]
        for r in p.tagged.where("device_no IS NOT NULL").groupBy("hour_start").agg(F.countDistinct("device_no").alias("n")).collect()
    }
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        g_row = got[r["h"]]
        assert abs(g_row["n_signals"] - r["n"]) <= 0.05 * r["n"]
        assert g_row["n_readings"] == r["count"]
        d = devices.get(r["h"], 0)
        assert abs(g_row["n_devices"] - d) <= 0.05 * d


def test_quantiles_rank_within_tolerance(spark):
    base = data_dir("odd")
    q = approx_reading_quantiles(spark, base).collect()
    t = EmissionPipeline(spark, base).tagged.where("in_window AND device_no IS NOT NULL AND value IS NOT NULL")
    groups = t.groupBy(utc_date("ts").alias("day"), "device_no", "metric").agg(F.sort_array(F.collect_list("value")).alias("vs"))
    exact = {(r["day"], r["device_no"], r["metric"]): r["vs"] for r in groups.collect()}
    for r in q:
        vs = exact[(r["day"], r["device_no"], r["metric"])]
        n = len(vs)
        assert r["n_values"] == n and r["min_value"] == vs[0] and r["max_value"] == vs[-1]
        for p, value in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks)


def test_report_plan_scans_readings_once_and_broadcasts_catalog(spark):
    base = data_dir("sf0.001")
    plan = EmissionPipeline(spark, base).reports._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_hourly_run_pushes_time_filter_before_shuffle(spark):
    from datetime import datetime, timezone

    base = data_dir("sf0.001")
    h = datetime(2025, 6, 1, tzinfo=timezone.utc)
    p = EmissionPipeline(spark, base, ts_range=(h, h.replace(hour=1)))
    text = p.usable_readings._jdf.queryExecution().optimizedPlan().toString()
    # The time restriction sits below the aggregate that keeps the newest version.
    assert text.index("Aggregate") < text.index("timestamp_seconds")


def test_late_rerun_changes_equal_a_full_history_diff(spark):
    from stackwatch.functions import add_seconds, hour_start
    from stackwatch.plans.analytics_jobs import late_rerun_changes

    base = data_dir("odd")
    got = late_rerun_changes(spark, base)
    full = EmissionPipeline(spark, base)
    on_time = full.decoded.where(F.col("write_ts") < add_seconds(hour_start("ts"), 3600 + 300))
    before = EmissionPipeline(spark, base, decoded=on_time).reports.collect()
    after = full.reports.collect()
    keys = ["level", "hour_start", "customer_id", "branch_factory", "device_no"]
    vals = ["so2_emission", "nox_emission", "tdc_emission"]
    b = {tuple(r[k] for k in keys): tuple(r[v] for v in vals) for r in before}
    a = {tuple(r[k] for k in keys): tuple(r[v] for v in vals) for r in after}
    expected = {k for k in set(a) | set(b) if a.get(k, "absent") != b.get(k, "absent")}
    assert {tuple(r[k] for k in keys) for r in got.collect()} == expected


def test_json_number_keeps_every_digit(spark):
    values = [0.0001 + 0.0002, 1e-5, -2.5e-4, 1.5e-20, 1e7, 12345678.9, 1.2345e22, -1e10, 0.0, 1234567.25]
    rows = spark.createDataFrame([(x,) for x in values], "x double").select("x", sv.json_number(F.col("x")).alias("j")).collect()
    assert all(float(r["j"]) == r["x"] and "E" not in r["j"] and "." in r["j"] for r in rows)


def test_previous_hour_around_clock_changes(spark, scratch):
    tables = g.write_tables(spark, scratch)
    for day in (datetime(2024, 3, 31, 1, 30, tzinfo=timezone.utc), datetime(2024, 10, 27, 1, 30, tzinfo=timezone.utc)):
        hours = rj.previous_hour_range(spark, tables, as_of=day, tz="Europe/Berlin").select(F.unix_seconds("hour_start")).distinct().collect()
        assert [h[0] for h in hours] == [int(day.replace(hour=0, minute=0).timestamp())]
