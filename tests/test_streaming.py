"""The hourly stream over the golden hour: same reports as the batch plan, late rows set aside, restart safe."""

from __future__ import annotations

from pyspark.sql import functions as F

from stackwatch import schemas
from stackwatch.operators import readings as rd
from stackwatch.operators import serving as sv
from stackwatch.plans import report_jobs as pj
from stackwatch.plans.pipeline import EmissionPipeline
from stackwatch.sources import sinks
from stackwatch.streaming import hourly

from tests import golden as g


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_equals_batch_and_survives_restart(spark, scratch):
    # Made-up readings: the golden hour, one correction stored in time, one reading stored too late,
    # and a reading two hours later whose arrival closes the golden hour.
    tables = g.write_tables(spark, f"{scratch}/tables")
    raw = spark.read.schema(schemas.EXCEED_CELLS).parquet(f"{tables}/exceed_cells.parquet")
    correction = g.raw_row("102", 0, "30", stored_after=120)
    too_late = g.raw_row("201", 5, "99", stored_after=3600 + 400)
    closer = g.raw_row("606", 2 * 3600 + 10, "700", stored_after=10)
    later = spark.createDataFrame([correction, too_late, closer], schemas.EXCEED_CELLS)
    src = f"{scratch}/source"
    raw.orderBy("write_ts").coalesce(1).write.parquet(f"{src}/chunk-001")
    job = hourly.HourlyStream(spark, tables, f"{scratch}/job")
    job.start(hourly.raw_file_stream(spark, src)).awaitTermination()
    # Stop here and restart from the checkpoint with the later rows.
    later.orderBy("write_ts").coalesce(1).write.parquet(f"{src}/chunk-002")
    hourly.HourlyStream(spark, tables, f"{scratch}/job").start(hourly.raw_file_stream(spark, src)).awaitTermination()

    at_t0 = F.unix_seconds("hour_start") == F.lit(g.T0)
    streamed = hourly.stream_reports(spark, f"{scratch}/job").where(at_t0)
    # The batch plan over the same rows minus the one stored too late.
    counted = raw.unionByName(spark.createDataFrame([correction, closer], schemas.EXCEED_CELLS))
    batch_dir = f"{scratch}/batch"
    counted.write.parquet(f"{batch_dir}/exceed_cells.parquet")
    for t in ("sensor_signals", "device_signal_links", "monitor_devices"):
        spark.read.parquet(f"{tables}/{t}.parquet").write.parquet(f"{batch_dir}/{t}.parquet")
    expected = EmissionPipeline(spark, batch_dir).reports.where(at_t0)
    assert _rows(streamed) == _rows(expected)

    late = hourly.stream_late(spark, f"{scratch}/job").collect()
    assert [(r["signal_no"], r["delay_s"]) for r in late] == [("201", 405)]
    messages = hourly.stream_messages(spark, f"{scratch}/job").where(at_t0)
    assert messages.count() == messages.select("topic", "key").distinct().count() > 0


def test_files_out_of_order_lose_no_reading(spark, scratch):
    # Made-up readings of three hours, stored in several files that arrive in no particular order.
    tables = g.write_tables(spark, f"{scratch}/tables")
    raw = spark.read.schema(schemas.EXCEED_CELLS).parquet(f"{tables}/exceed_cells.parquet")
    more = spark.createDataFrame(
        [g.raw_row("606", 3600 + 10, "700", stored_after=10), g.raw_row("606", 2 * 3600 + 10, "700", stored_after=10), g.raw_row("201", 5, "99", stored_after=3600 + 400)],
        schemas.EXCEED_CELLS,
    )
    every = raw.unionByName(more)
    src, root = f"{scratch}/source", f"{scratch}/job"
    for k, part in enumerate(every.orderBy(F.desc("write_ts")).randomSplit([1.0] * 3, seed=3)):
        part.coalesce(1).write.parquet(f"{src}/{k}")
        job = hourly.HourlyStream(spark, tables, root, message_format="json", message_options={"path": f"{scratch}/sink"})
        job.start(hourly.raw_file_stream(spark, src)).awaitTermination()
        if k == 1:
            hourly.close_open_hours(job)  # and yet more rows follow
    hourly.close_open_hours(job)

    decoded = EmissionPipeline(spark, tables, decoded=rd.decode_cells(every)).decoded
    counted = decoded.where(F.col("write_ts") < F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600 + 3900))
    plan = EmissionPipeline(spark, tables, decoded=counted)
    assert _rows(hourly.stream_means(spark, root)) == _rows(plan.means)
    assert _rows(hourly.stream_reports(spark, root)) == _rows(plan.reports)
    sent = spark.read.schema(sinks.SENT_SCHEMA).json(f"{scratch}/sink")
    assert sent.count() > sent.select("topic", "key").distinct().count()  # reopened hours are sent again
    assert _rows(sv.reports_of_messages(sent.union(sent))) == _rows(plan.reports)
    usable = decoded.join(plan.usable_signal_ids, "signal_no", "left_semi").count()
    assert hourly.stream_late(spark, root).count() + counted.join(plan.usable_signal_ids, "signal_no", "left_semi").count() == usable
    assert _rows(hourly.stream_quarantine(spark, root)) == _rows(rd.reading_quarantine(every))


def test_rerun_without_branches_clears_their_rows(spark, scratch):
    tables = g.write_tables(spark, f"{scratch}/tables")
    first = pj.hourly_emission_run(spark, tables, output=f"{scratch}/run")
    assert first.where("level = 'branch'").count() > 0
    for level in ("device", "branch", "factory"):  # served from the stored hour: there is no folder of tables to compute it from
        served = getattr(pj, f"lookup_{level}_report")(spark, f"{scratch}/none", 1, stored=f"{scratch}/run/snapshots")
        assert _rows(served) == _rows(first.where((F.col("level") == level) & (F.col("customer_id") == 1)).select(*served.columns)) != []
    devices = spark.read.parquet(f"{tables}/monitor_devices.parquet").withColumn("branch_factory", F.lit(None).cast("string"))
    other = f"{scratch}/other"
    devices.write.parquet(f"{other}/monitor_devices.parquet")
    for t in ("sensor_signals", "device_signal_links", "exceed_cells"):
        spark.read.parquet(f"{tables}/{t}.parquet").write.parquet(f"{other}/{t}.parquet")
    again = pj.hourly_emission_run(spark, other, output=f"{scratch}/run")
    assert again.where("level = 'branch'").count() == 0 < again.count()
    messages = sinks.read_snapshot(spark, f"{scratch}/run/messages", sinks.MESSAGE_SCHEMA)
    assert 0 < messages.count() == messages.where("topic not like '%sub%' and topic not like '%branch%'").count()


def test_hours_that_close_together_share_files(spark, scratch):
    # Made-up readings of 60 hours; one more of the first hour arrives after it has closed.
    tables = g.write_tables(spark, f"{scratch}/tables")
    rows = [g.raw_row(signal, k * 3600, "20") for k in range(60) for signal in ("101", "106")]
    source, root = f"{scratch}/source", f"{scratch}/job"
    for part in (rows, [g.raw_row("101", 60, "40")]):
        spark.createDataFrame(part, schemas.EXCEED_CELLS).coalesce(1).write.mode("append").parquet(source)
        hourly.HourlyStream(spark, tables, root, outputs=("reports",)).start(hourly.raw_file_stream(spark, source)).awaitTermination()
    hourly.close_open_hours(hourly.HourlyStream(spark, tables, root, outputs=("reports",)))
    device = f"{root}/snapshots/device"
    assert len(spark.read.parquet(device).inputFiles()) < 60 == len(sinks.stored_hours(spark, device))
    every = spark.createDataFrame([*rows, g.raw_row("101", 60, "40")], schemas.EXCEED_CELLS)
    plan = EmissionPipeline(spark, tables, decoded=rd.decode_cells(every))
    assert _rows(hourly.stream_reports(spark, root)) == _rows(plan.reports) != []
    first = sinks.hour_label(F.timestamp_seconds(F.lit(g.T0)))
    label = spark.range(1).select(first).first()[0]
    assert _rows(pj.read_stored_reports(spark, f"{root}/snapshots", [label])) == _rows(plan.reports.where(F.unix_seconds("hour_start") == g.T0))


def test_scattered_days_are_dealt_over_the_tasks(spark):
    # Made-up days: four large ones and 400 single rows in the future.
    rows = spark.range(4400).selectExpr("cast(id % 40 as string) signal_no", "date_add(date'2025-01-01', cast(if(id < 4000, id % 4, id) as int)) day")
    days = sinks.deal_out_days(rows).groupBy(F.spark_partition_id()).agg(F.countDistinct("day").alias("n")).collect()
    assert len(days) > 4 and max(r.n for r in days) < 200
