"""The hourly reports on a hand-computed hour, and one small case per rule."""

from __future__ import annotations

import dataclasses
from datetime import timedelta

from pyspark.sql import functions as F

from stackwatch.config import DEFAULT
from stackwatch.operators import emissions as em
from stackwatch.plans import report_jobs as pj
from stackwatch.plans.pipeline import EmissionPipeline

from tests import golden as g


def _reports(spark, folder, cfg=DEFAULT):
    """The three reports of the hour starting at T0 (readings outside it form other hours)."""
    p = EmissionPipeline(spark, folder, cfg)
    at_t0 = F.unix_seconds("hour_start") == F.lit(g.T0)
    device = {tuple(r) for r in p.device_report.where(at_t0).drop("hour_start").collect()}
    branch = {tuple(r) for r in p.branch_report.where(at_t0).drop("hour_start").collect()}
    factory = {tuple(r) for r in p.factory_report.where(at_t0).drop("hour_start").collect()}
    return g.rounded(device), g.rounded(branch), g.rounded(factory)


def test_golden_hour_reports(spark, scratch):
    folder = g.write_tables(spark, scratch)
    device, branch, factory = _reports(spark, folder)
    assert device == g.EXPECTED_DEVICE
    assert branch == g.EXPECTED_BRANCH
    assert factory == g.EXPECTED_FACTORY


def test_hourly_run_stores_and_returns_the_hour(spark, scratch):
    folder = g.write_tables(spark, f"{scratch}/in")
    out = pj.hourly_emission_run(spark, folder, as_of=g.hour(1) + timedelta(minutes=7), output=f"{scratch}/out")
    rows = out.collect()
    assert {r["hour_start"].timestamp() for r in rows} == {float(g.T0)}
    assert {r["level"] for r in rows} == {"device", "branch", "factory"}
    factory = g.rounded(
        (r["customer_id"], r["so2_emission"], r["nox_emission"], r["tdc_emission"]) for r in rows if r["level"] == "factory"
    )
    assert factory == g.EXPECTED_FACTORY
    # Running twice gives the same rows; the snapshot partition is replaced, not appended.
    again = pj.hourly_emission_run(spark, folder, as_of=g.hour(1), output=f"{scratch}/out")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, rows), key=repr)
    messages = spark.read.parquet(f"{scratch}/out/messages").collect()
    assert {m["topic"] for m in messages} == {"cems_cal_by_device", "cems_cal_by_subfactory", "cems_cal_by_factory"}


def test_whole_hour_when_last_second_kept(spark, scratch):
    folder = g.write_tables(spark, scratch)
    cfg = dataclasses.replace(DEFAULT, window_seconds=3600)
    device, _, _ = _reports(spark, folder, cfg)
    d1 = [r for r in device if r[0] == "D1"][0]
    assert d1[1] == 544.5


def test_tie_rounds_to_even(spark, scratch):
    readings = [r for r in g.READINGS if r[0] not in ("201", "206")] + [("201", 0, "2.5"), ("206", 0, "0.1")]
    folder = g.write_tables(spark, scratch, readings=readings)
    device, _, _ = _reports(spark, folder)
    assert [r for r in device if r[0] == "D2"][0][1] == 0.0002


def test_unusable_value_gives_zero_not_null(spark, scratch):
    readings = [r for r in g.READINGS if r[0] != "201"] + [("201", 0, "nan")]
    folder = g.write_tables(spark, scratch, readings=readings)
    device, _, _ = _reports(spark, folder)
    assert [r for r in device if r[0] == "D2"][0][1] == 0.0


def test_device_owner_from_device_table(spark, scratch):
    devices = [d if d[0] != "D5" else ("D5", "Stack 5", "Power", 3, g.FLOW_TYPE) for d in g.DEVICES]
    folder = g.write_tables(spark, scratch, devices=devices)
    device, branch, factory = _reports(spark, folder)
    assert [r for r in device if r[0] == "D5"][0][4] == 3
    assert ("Power", None, None, 1.0, 2) in branch
    assert (2, 0.0, None, 1.0) in factory


def test_same_branch_name_under_two_customers(spark, scratch):
    devices = [(d[0], d[1], "Sinter" if d[2] == "Power" else d[2], d[3], d[4]) for d in g.DEVICES]
    folder = g.write_tables(spark, scratch, devices=devices)
    _, branch, _ = _reports(spark, folder)
    assert ("Sinter", 60.1235, 100.0, 10.0, 1) in branch
    assert ("Sinter", None, None, 1.0, 2) in branch


def test_metric_without_readings_is_null_everywhere(spark, scratch):
    readings = [r for r in g.READINGS if r[0] not in ("105", "501")]
    folder = g.write_tables(spark, scratch, readings=readings)
    device, branch, factory = _reports(spark, folder)
    assert all(r[3] is None for r in device) and all(r[3] is None for r in branch)
    assert all(r[3] is None for r in factory)
    assert not [r for r in device if r[0] == "D5"]
    assert not [r for r in branch if r[0] == "Power"]


def test_flow_of_two_customers_is_pooled(spark, scratch):
    signals = g.SIGNALS + [("407", "flow", 2, 113, "D4")]
    readings = g.READINGS + [("407", 0, "1500")]
    folder = g.write_tables(spark, scratch, signals=signals, readings=readings)
    device, _, _ = _reports(spark, folder)
    d4 = [r for r in device if r[0] == "D4"]
    assert d4 == [("D4", 8.0, None, None, 1)]


def test_repeated_catalog_rows_change_nothing(spark, scratch):
    devices = g.DEVICES + [g.DEVICES[0]]
    folder = g.write_tables(spark, scratch, devices=devices, extra_links=[("102", "D1")])
    assert _reports(spark, folder) == (g.EXPECTED_DEVICE, g.EXPECTED_BRANCH, g.EXPECTED_FACTORY)


def test_bad_value_and_null_name_change_nothing(spark, scratch):
    signals = [s if s[0] != "102" else ("102", None, 1, 17, "D1") for s in g.SIGNALS]
    extra = [g.raw_row("101", 30, "bad")]
    folder = g.write_tables(spark, scratch, signals=signals, extra_raw=extra)
    device, branch, factory = _reports(spark, folder)
    # The 'bad' reading is a row without a value: the mean of 10, 20 and 60 is unchanged.
    assert (device, branch, factory) == (g.EXPECTED_DEVICE, g.EXPECTED_BRANCH, g.EXPECTED_FACTORY)


def test_longer_id_sharing_a_prefix_is_not_the_signal(spark, scratch):
    extra = [("101170406721" + f"{g.T0:010d}", {"f1:val": "5000"}, g.utc(g.T0 + 5))]
    folder = g.write_tables(spark, scratch, extra_raw=extra)
    assert _reports(spark, folder) == (g.EXPECTED_DEVICE, g.EXPECTED_BRANCH, g.EXPECTED_FACTORY)


def test_newest_stored_version_wins(spark, scratch):
    # A correction of signal 102 stored later replaces 60 by 30: so2 mean of 10, 20, 30 is 20.
    extra = [g.raw_row("102", 0, "30", stored_after=600)]
    folder = g.write_tables(spark, scratch, extra_raw=extra)
    device, _, _ = _reports(spark, folder)
    assert [r for r in device if r[0] == "D1"][0][1] == 40.0


def test_factory_equals_branches_plus_unbranched(spark, scratch):
    folder = g.write_tables(spark, scratch)
    p = EmissionPipeline(spark, folder)
    keys = ["hour_start", "customer_id", "metric"]
    ft = {tuple(r[k] for k in keys): r["total"] for r in em.factory_totals(p.emissions).collect()}
    branched = {tuple(r[k] for k in keys): r["total"] for r in em.branch_totals(p.enriched).groupBy(*keys).agg(F.sum("total").alias("total")).collect()}
    unbranched = {
        tuple(r[k] for k in keys): r["t"]
        for r in p.enriched.where("branch_factory IS NULL").groupBy(*keys).agg(F.sum("emission").alias("t")).collect()
    }
    for key, total in ft.items():
        assert abs(total - branched.get(key, 0.0) - unbranched.get(key, 0.0)) <= 1e-6


def test_rewriting_an_hour_replaces_it(spark, scratch):
    first = g.write_tables(spark, f"{scratch}/first")
    # The same catalog with the dust readings of D1 removed: the rewritten hour must lose D1's dust.
    second = g.write_tables(spark, f"{scratch}/second", readings=[r for r in g.READINGS if r[0] != "105"])
    root = f"{scratch}/snapshots"
    pj.store_reports(spark, EmissionPipeline(spark, first).reports, root)
    rerun = EmissionPipeline(spark, second, ts_range=(g.hour(0), g.hour(1)))
    stored = pj.store_reports(spark, rerun.reports, root)
    at_t0 = stored.where(F.unix_seconds("hour_start") == F.lit(g.T0))
    d1 = at_t0.where("level = 'device' AND device_no = 'D1'").collect()
    assert len(d1) == 1 and d1[0]["tdc_emission"] is None
    # Other hours written by the first run are untouched, and no hour appears twice.
    keys = stored.groupBy("level", "hour_start", "customer_id", "branch_factory", "device_no").count()
    assert keys.where("count > 1").count() == 0
    assert stored.where(F.unix_seconds("hour_start") == F.lit(g.T0 + 3600)).count() > 0


def test_row_order_and_file_split_change_nothing(spark, scratch):
    folder = g.write_tables(spark, f"{scratch}/a")
    expected = _reports(spark, folder)
    # The same raw rows, reversed and spread over several files.
    shuffled = f"{scratch}/b"
    for t in ("sensor_signals", "device_signal_links", "monitor_devices"):
        spark.read.parquet(f"{folder}/{t}.parquet").write.parquet(f"{shuffled}/{t}.parquet")
    raw = spark.read.parquet(f"{folder}/exceed_cells.parquet")
    raw.orderBy(F.col("row_key").desc()).repartition(5).write.parquet(f"{shuffled}/exceed_cells.parquet")
    assert _reports(spark, shuffled) == expected


def test_inlet_readings_change_nothing(spark, scratch):
    # Made-up wild readings on the two inlet signals of D1.
    readings = g.READINGS + [("103", 120, "123456"), ("107", 120, "-999"), ("103", 240, "1e6")]
    folder = g.write_tables(spark, scratch, readings=readings)
    assert _reports(spark, folder) == (g.EXPECTED_DEVICE, g.EXPECTED_BRANCH, g.EXPECTED_FACTORY)


def test_hourly_run_from_readings_table_reads_one_day(spark, scratch):
    from stackwatch.plans import reading_jobs as rj

    folder = g.write_tables(spark, f"{scratch}/in")
    readings = f"{scratch}/readings"
    rj.raw_reading_ingest(spark, folder, output=readings)
    rows = pj.hourly_emission_run(
        spark, folder, as_of=g.hour(1), output=f"{scratch}/out", readings_path=f"{readings}/readings"
    ).collect()
    factory = g.rounded(
        (r["customer_id"], r["so2_emission"], r["nox_emission"], r["tdc_emission"]) for r in rows if r["level"] == "factory"
    )
    assert factory == g.EXPECTED_FACTORY
    plan = pj.read_readings_hour(spark, f"{readings}/readings", g.hour(0))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_late_rerun_changes_only_the_late_hour(spark, scratch):
    from stackwatch.plans.analytics_jobs import late_rerun_changes

    # Made-up late correction: signal 201 of D2 rewritten 1.5 h after the hour with a new value.
    extra = [g.raw_row("201", 0, "2.5", stored_after=5400)]
    folder = g.write_tables(spark, scratch, extra_raw=extra)
    rows = late_rerun_changes(spark, folder).collect()
    assert {r["hour_start"].timestamp() for r in rows} == {float(g.T0)}
    changed = {(r["level"], r["device_no"], r["branch_factory"], r["customer_id"]): r for r in rows}
    d2 = changed[("device", "D2", None, 1)]
    assert (d2["so2_before"], d2["so2_after"], d2["change"]) == (0.1235, 0.25, "changed")
    assert ("branch", None, "Sinter", 1) in changed and ("factory", None, None, 1) in changed
    assert len(rows) == 3


def test_as_of_late_in_the_hour_reports_the_same_hour(spark, scratch):
    folder = g.write_tables(spark, f"{scratch}/in")
    early = pj.hourly_emission_run(spark, folder, as_of=g.hour(1), output=f"{scratch}/a").collect()
    late = pj.hourly_emission_run(spark, folder, as_of=g.hour(1) + timedelta(seconds=3599), output=f"{scratch}/b").collect()
    assert sorted(map(tuple, early), key=repr) == sorted(map(tuple, late), key=repr)


def test_no_snapshot_yet_reads_as_no_rows(spark, scratch):
    stored = pj.read_stored_reports(spark, f"{scratch}/never-written")
    assert stored.count() == 0


def test_json_writes_missing_values_as_null(spark, scratch):
    folder = g.write_tables(spark, scratch)
    jsons = pj.report_json(spark, folder).where(F.unix_seconds("hour_start") == F.lit(g.T0))
    device_1 = jsons.where("level = 'device' AND customer_id = 1").collect()[0]["json"]
    assert '{"device_no":"D2","so2_emission":0.1235,"nox_emission":null,"tdc_emission":null,"customer_id":1}' in device_1
    assert "NaN" not in device_1 and " " not in device_1.replace("Stack ", "")


def test_unknown_customer_gets_an_empty_success(spark, scratch):
    from stackwatch.operators import serving as sv

    folder = g.write_tables(spark, scratch)
    reports = EmissionPipeline(spark, folder).reports
    customers = spark.createDataFrame([(99,)], "customer_id bigint")
    bodies = {r["level"]: r["body"] for r in sv.customer_envelope(reports, sv.report_json(reports), customers).collect()}
    assert bodies == {lv: '{"code":0,"msg":"成功","data":[]}' for lv in ("device", "branch", "factory")}
