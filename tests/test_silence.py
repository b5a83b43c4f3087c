"""Silence alerts of the stream: raised while the device is still silent, once, and closed later."""

from __future__ import annotations

from stackwatch import schemas
from stackwatch.streaming import silence

from tests import golden as g
from tests.oracle import compare, data_dir


def test_an_alert_comes_before_the_device_reports_again(spark, scratch):
    tables = g.write_tables(spark, f"{scratch}/tables")
    minutes = lambda t: None if t is None else (t.timestamp() - g.T0) / 60
    batches = [
        [("101", 0), ("101", 29)],  # D1 reports
        [("nobody", 70)],  # time goes on: D1 is silent since minute 29
        [("101", 75), ("101", 80), ("101", 200)],  # it is back, and silent again for two hours
        [("nobody", 230)],  # exactly 30 minutes are no silence yet
    ]
    found = []
    for i, rows in enumerate(batches):
        raw = [g.raw_row(signal, minute * 60, "1", stored_after=0) for signal, minute in rows]
        raw.append(g.raw_row("101", -7200, "1", stored_after=7200 + 60 * rows[-1][1]))  # stored too late to be a sign of life
        spark.createDataFrame(raw, schemas.EXCEED_CELLS).coalesce(1).write.parquet(f"{scratch}/in/part={i}")
        job = silence.SilenceAlerts(spark, tables, f"{scratch}/job")
        job.start(silence.raw_file_stream(spark, f"{scratch}/in")).awaitTermination()
        found.append(sorted((minutes(r.silent_since), minutes(r.raised_at), minutes(r.ended_at)) for r in job.alerts().where("device_no = 'D1'").collect()))
    assert found[0] == [] and found[1] == [(29, 59, None)]
    assert found[2] == found[3] == [(29, 59, 75), (80, 110, 200)]
    stored = spark.read.parquet(f"{scratch}/job/alerts").where("device_no = 'D1' and ended_at is null")
    assert stored.count() == 1


def test_alerts_match_sql(spark):
    base = data_dir("odd")
    assert compare(silence.stream_silence_alerts(spark, base), silence.STREAM_SILENCE_ALERTS_SQL, base) == []
