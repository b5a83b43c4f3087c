"""Messages arrive whole and once: repeated batches, tasks that fail once, batches that fail for good. All messages are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stackwatch.operators import serving as sv
from stackwatch.plans import report_jobs as pj
from stackwatch.sources import sinks
from stackwatch.sources.message_sink import BatchWriter, CommittedMessages, WrittenFile

from tests import golden as g


@pytest.fixture()
def sink(spark, scratch):
    spark.dataSource.register(CommittedMessages)
    return f"{scratch}/sink"


def messages(spark, first, last):
    return spark.range(first, last, numPartitions=3).select(
        F.lit("reports").alias("topic"), F.col("id").cast("string").alias("key"), F.concat(F.lit("text "), "id").alias("value")
    )


def read(spark, path):
    return spark.read.format("committed_messages").option("path", path).load()


def keys(spark, path):
    return sorted(int(r.key) for r in read(spark, path).collect())


def test_a_repeated_batch_adds_nothing(spark, sink):
    assert keys(spark, sink) == []
    for first, number in ((0, 1), (10, 2), (0, 1)):
        sinks.send_messages(messages(spark, first, first + 10), "committed_messages", {"path": sink}, number)
    assert keys(spark, sink) == list(range(20))
    assert len(os.listdir(f"{sink}/messages")) == 6  # the repeated batch left no files
    sinks.send_messages(messages(spark, 0, 0), "committed_messages", {"path": sink}, 3)
    assert keys(spark, sink) == list(range(20))


def test_a_failed_batch_is_not_seen(spark, sink):
    sinks.send_messages(messages(spark, 0, 5), "committed_messages", {"path": sink}, 1)
    broken = messages(spark, 5, 50).withColumn("value", F.when(F.col("key") == "49", F.raise_error(F.lit("made to fail"))).otherwise(F.col("value")))
    with pytest.raises(PySparkException):
        sinks.send_messages(broken, "committed_messages", {"path": sink}, 2)
    assert keys(spark, sink) == list(range(5))
    sinks.send_messages(messages(spark, 5, 50), "committed_messages", {"path": sink}, 2)
    assert keys(spark, sink) == list(range(50))


def test_files_of_a_task_that_was_repeated_are_not_read(spark, sink):
    rows = [messages(spark, 0, 3).withColumn("headers", F.lit(None).cast("array<struct<key:string,value:binary>>")).toArrow().to_batches()]
    writer = BatchWriter(sink, "7")
    lost, kept = writer.write(iter(rows[0])), writer.write(iter(rows[0]))
    assert lost.name != kept.name and keys(spark, sink) == []
    writer.commit([kept, WrittenFile(None, 0)])
    assert keys(spark, sink) == [0, 1, 2]


def test_the_hourly_run_sends_there(spark, scratch, sink):
    tables = g.write_tables(spark, f"{scratch}/tables")
    for _ in range(2):  # the job is run again for the same hour
        sent = pj.publish_reports(spark, tables, g.hour(1), f"{scratch}/run", "committed_messages", {"path": sink, "batch": "first hour"})
    arrived = read(spark, sink)
    assert arrived.count() == sent.count() > 0
    assert sv.reports_of_messages(arrived).count() == pj.read_stored_reports(spark, f"{scratch}/run/snapshots").count()
