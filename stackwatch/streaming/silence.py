"""Alerts from the live stream for devices that stop reporting.

A device is alive as long as rows of its signals are stored soon after they were
measured. It is silent once the store clock, the newest storing time of any row,
has gone on for longer than the allowed pause since its last sign of life. The
alert is raised then, and closed when the device reports again.

Each micro-batch reads the state that the batch before it left, one row for each
device, and writes its own alerts and state as partitions named by the batch. A
batch repeated after a failure replaces them, so each alert is raised once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stackwatch.operators import readings as rd
from stackwatch.plans.pipeline import CATALOG_CTES, READING_CTES, EmissionPipeline, with_ctes
from stackwatch.session import run_folder
from stackwatch.sources.sinks import _exists
from stackwatch.streaming.hourly import raw_file_stream, stored_in_order

STATE = "device_no string, last_sign timestamp, raised boolean, clock timestamp, batch_id long"
ALERTS = "device_no string, silent_since timestamp, raised_at timestamp, ended_at timestamp, batch_id long"


class SilenceAlerts:
    """The job's state and logic; its tables and progress are kept under ``root``."""

    def __init__(self, spark: SparkSession, catalog_dir: str, root: str, pause: int = 1800):
        self.spark, self.root, self.pause = spark, root, pause
        self.catalog = EmissionPipeline(spark, catalog_dir)

    def _later(self, moment: Column) -> Column:
        return F.timestamp_micros(F.unix_micros(moment) + self.pause * 1_000_000)

    def signs_of_life(self, batch: DataFrame) -> DataFrame:
        """``(device_no, first, last)``: when rows of a device were stored, with all within half a pause in one row.

        No silence fits in between, so a device with very many readings is a few rows.
        """
        devices = self.catalog.usable.where("device_no is not null").select("signal_no", "device_no").distinct()
        rows = rd.decode_cells(batch).where(F.col("write_ts") <= self._later(F.col("ts"))).join(devices, "signal_no")
        stretch = F.floor(F.unix_seconds("write_ts") / F.lit(max(1, self.pause // 2)))
        return rows.groupBy("device_no", stretch.alias("stretch")).agg(F.min("write_ts").alias("first"), F.max("write_ts").alias("last")).drop("stretch")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        before, empty = f"{self.root}/state/batch_id={batch_id - 1}", self.spark.createDataFrame([], STATE)
        state = self.spark.read.schema(STATE).parquet(before) if _exists(self.spark, before) else empty
        clocks = batch.select(F.col("write_ts").alias("clock")).unionByName(state.select("clock"))
        clock = F.timestamp_micros(F.lit(clocks.agg(F.max(F.unix_micros("clock"))).first()[0]).cast("long"))

        known = state.where("device_no is not null").select("device_no", F.col("last_sign").alias("first"), F.col("last_sign").alias("last"), "raised")
        signs = known.unionByName(self.signs_of_life(batch), allowMissingColumns=True)
        in_order = Window.partitionBy("device_no").orderBy("first", "last")
        # The next sign of life; null for the last one so far.
        signs = signs.withColumns({
            "next": F.lead("first").over(in_order), "last": F.max("last").over(in_order), "raised": F.coalesce("raised", F.lit(False)), "clock": clock
        }).checkpoint()
        silent = F.coalesce(F.col("next"), F.col("clock")) > self._later(F.col("last"))
        # Of an alert raised before, only the end is news.
        alerts = signs.where(silent & (~F.col("raised") | F.col("next").isNotNull())).select(
            "device_no", F.col("last").alias("silent_since"), self._later(F.col("last")).alias("raised_at"), F.col("next").alias("ended_at")
        )
        alerts.write.mode("overwrite").parquet(f"{self.root}/alerts/batch_id={batch_id}")
        state = signs.where("next is null").select("device_no", F.col("last").alias("last_sign"), silent.alias("raised"), "clock")
        # The clock is kept even if no device has reported yet.
        state = state.unionByName(self.spark.range(1).select(clock.alias("clock")), allowMissingColumns=True)
        state.write.mode("overwrite").parquet(f"{self.root}/state/batch_id={batch_id}")

    def start(self, raw_stream: DataFrame) -> StreamingQuery:
        """Take what is there and stop; the next start goes on from the saved progress."""
        writer = raw_stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.root}/checkpoint")
        return writer.trigger(availableNow=True).start()

    def alerts(self) -> DataFrame:
        """All alerts so far, each with its end if it has one."""
        path = f"{self.root}/alerts"
        rows = self.spark.read.schema(ALERTS).parquet(path) if _exists(self.spark, path) else self.spark.createDataFrame([], ALERTS)
        return rows.groupBy("device_no", "silent_since", "raised_at").agg(F.max("ended_at").alias("ended_at"))


def stream_silence_alerts(spark: SparkSession, base_dir: str, pause: int = 1800) -> DataFrame:
    """Silences of more than ``pause`` seconds, found by the stream over the stored readings, with a restart half-way."""
    root = run_folder(spark, "silence")
    for source in stored_in_order(spark, base_dir, f"{root}/source"):
        job = SilenceAlerts(spark, base_dir, f"{root}/job", pause)
        job.start(raw_file_stream(spark, source, None)).awaitTermination()
    return job.alerts()


STREAM_SILENCE_ALERTS_SQL = with_ctes(
    CATALOG_CTES, READING_CTES,
    select="""SELECT device_no, write_ts AS silent_since, write_ts + INTERVAL 30 MINUTE AS raised_at, next AS ended_at
FROM (SELECT device_no, write_ts, lead(write_ts) OVER (PARTITION BY device_no ORDER BY write_ts) AS next
  FROM (SELECT DISTINCT device_no, write_ts FROM decoded JOIN usable USING (signal_no) WHERE device_no IS NOT NULL AND write_ts <= ts + INTERVAL 30 MINUTE))
WHERE coalesce(next, (SELECT max(write_ts) FROM exceed_cells)) > write_ts + INTERVAL 30 MINUTE""",
)
