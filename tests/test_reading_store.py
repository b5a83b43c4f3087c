"""The stored readings table, the lateness cutoff on a stream, the caller's message sink and absurd emissions, on small made-up readings."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest

from stackwatch import schemas
from stackwatch.operators import readings as rd
from stackwatch.operators import serving as sv
from stackwatch.plans import permit_jobs, reading_jobs, report_jobs
from stackwatch.sources.sinks import READINGS_TABLE, SENT_SCHEMA

from tests import golden as g


def scanned(df):
    """Rows and files that the file scan of a finished query gave."""
    plan = df._jdf.queryExecution().executedPlan()
    scans, todo = [], [plan]
    while todo:
        node = todo.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        children = node.children()
        todo += [children.apply(i) for i in range(children.size())]
        if node.nodeName().startswith("Scan parquet"):
            scans.append(node)
    [scan] = scans
    return scan.metrics().apply("numOutputRows").value(), scan.metrics().apply("numFiles").value()


def test_one_signal_is_read_without_the_others(spark, scratch):
    """Days are left out by their folders, and a day's other signals by the sorted files."""
    rows = [g.raw_row(f"{s:03d}", day * 86400 + k * 60, str(k)) for day in range(3) for s in range(40) for k in range(600)]
    spark.createDataFrame(rows, schemas.EXCEED_CELLS).repartition(5).write.parquet(f"{scratch}/exceed_cells.parquet")
    # Small pages stand for the size of real files.
    settings = {"parquet.page.row.count.limit": "200", "parquet.block.size": "100000"}
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for k, v in settings.items():
        conf.set(k, v)
    reading_jobs.raw_reading_ingest(spark, scratch, f"{scratch}/out")
    for k in settings:
        conf.unset(k)
    table = spark.read.schema(READINGS_TABLE).parquet(f"{scratch}/out/readings")
    assert table.count() == len(rows)
    start = g.utc(g.T0 + 86400 + 7200)
    found = rd.scan_stored_signals(table, ["017"], start, start + timedelta(hours=1))
    assert sorted(r.value for r in found.collect()) == [float(k) for k in range(120, 180)]
    read, files = scanned(found)
    assert read < 0.05 * len(rows) and files == 1
    newest = reading_jobs.newest_hour_by_signal(spark, scratch, ["003", "nothing"], f"{scratch}/out/readings").collect()
    assert sorted(r.value for r in newest) == [float(k) for k in range(540, 600)]
    assert reading_jobs.newest_hour_by_signal(spark, scratch, ["nothing"], f"{scratch}/out/readings").count() == 0
    assert {r.signal_no for r in reading_jobs.newest_hour_by_signal(spark, scratch).collect()} == {"000"}


def test_the_ingest_shuffles_the_readings_once(spark):
    rows = spark.createDataFrame([g.raw_row("1", 0, "1")], schemas.EXCEED_CELLS)
    dealt = rd.decode_cells(rows).selectExpr("*", "date(ts) day", "pmod(hash(signal_no), 1) share").repartition(4, "day", "share")
    plan = rd.newest_versions(dealt, "day", "share")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_lateness_cutoff_takes_a_stream(spark, scratch):
    rows = [g.raw_row("1", k, "1", stored_after=after) for k, after in ((0, 10), (3599, 300), (3599, 301), (60, 3839), (60, 3840), (7200, 9000))]
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schemas.EXCEED_CELLS).write.parquet(f"{scratch}/in/part={i}")
    raw = spark.readStream.schema(schemas.EXCEED_CELLS).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    query = rd.late_data_cutoff(rd.decode_cells(raw)).writeStream.format("parquet").option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True).start(f"{scratch}/out")
    query.awaitTermination()
    batch = rd.late_data_cutoff(rd.decode_cells(spark.createDataFrame(rows, schemas.EXCEED_CELLS)))
    got = sorted(map(tuple, spark.read.schema(batch.schema).parquet(f"{scratch}/out").collect()))
    assert got == sorted(map(tuple, batch.collect())) and sorted(r[4] for r in got) == [10, 300, 3839]


def test_hourly_messages_go_to_the_named_sink(spark, scratch):
    tables = g.write_tables(spark, f"{scratch}/tables", extra_raw=[("no time", {"f1:val": "1"}, g.utc(g.T0))])
    sent = report_jobs.publish_reports(spark, tables, g.hour(1), f"{scratch}/run", "json", {"path": f"{scratch}/sink"}).collect()
    arrived = spark.read.schema(SENT_SCHEMA).json(f"{scratch}/sink").collect()
    assert {(r.topic, r.key, r.value) for r in arrived} == {(r.topic, r.key, r.value) for r in sent} and len(arrived) == len(sent) > 3
    assert [r.row_key for r in spark.read.parquet(f"{scratch}/run/quarantine").collect()] == ["no time"]


def test_absurd_emissions_have_a_result(spark, scratch):
    readings = [("101", 0, "1e300"), ("106", 0, "1e20"), ("101", 3600, "1e20"), ("106", 3600, "1e20"), ("101", 7200, "2"), ("106", 7200, "1000")]
    tables = g.write_tables(spark, f"{scratch}/tables", readings=readings)
    spark.createDataFrame([(1, "so2", g.hour().year, 5.0)], schemas.EMISSION_QUOTAS).write.parquet(f"{tables}/emission_quotas.parquet")
    [row] = permit_jobs.customer_emission_quota(spark, tables).collect()
    assert row.emission == float("inf") and row.crossed_at is not None
    values = spark.createDataFrame([(float("inf"),), (float("nan"),), (None,), (1e300,), (0.5,)], "x double")
    texts = [r[0] for r in values.select(sv.json_number(values["x"])).collect()]
    assert [json.loads(t) for t in texts] == [None, None, None, pytest.approx(1e300), 0.5]


def test_newest_hour_takes_few_jobs_past_scattered_days(spark, scratch):
    # Made-up rows: another signal has single readings on 60 later days.
    rows = [g.raw_row("1", k * 60, str(k)) for k in range(90)] + [g.raw_row("2", day * 86400, "5") for day in range(2, 62)]
    spark.createDataFrame(rows, schemas.EXCEED_CELLS).coalesce(1).write.parquet(f"{scratch}/exceed_cells.parquet")
    reading_jobs.raw_reading_ingest(spark, scratch, f"{scratch}/out")
    spark.sparkContext.setJobGroup("newest hour", "")
    newest = reading_jobs.newest_hour_by_signal(spark, scratch, ["1"], f"{scratch}/out/readings")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("newest hour")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(r.value for r in newest.collect()) == [float(k) for k in range(60, 90)] and len(jobs) < 30
