"""Hourly means from a stream whose open hours are Spark's own keyed state.

An hour of a share of the signals is one key. Its counted rows wait in the state
store until the watermark on the storing time passes the hour's end plus the
allowance; a timer then turns them into one row of sums for each signal and drops them. The sums go to a Parquet
table that Spark commits batch by batch, and :func:`stored_means` pools them by
device.

Compared with `hourly.HourlyStream` there are no tables of versions or state to
look after, and a batch never reads old rows again. In return an hour that has
closed stays closed: rows stored more than ``disorder`` seconds before the newest
one seen by an earlier batch are dropped.
"""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from stackwatch.config import DEFAULT, FLOW_METRIC, ROW_KEY_TIME_DIGITS, VALUE_CELL, EmissionConfig
from stackwatch.functions import parse_number, row_key_time_ok
from stackwatch.plans.pipeline import EmissionPipeline
from stackwatch.session import run_folder
from stackwatch.sources.sinks import _exists
from stackwatch.streaming.hourly import raw_file_stream, stored_in_order

#: A signal's versions of one batch are one row of the state, as each row is passed to the store by itself.
VERSIONS = "signal_no string, second array<long>, stored array<long>, val_text array<string>, value array<double>"
Version = namedtuple("Version", "signal_no second stored val_text value")
#: Keys of an hour, over which its signals are dealt. Each call for a key costs far more than a row. Saved progress holds only for the number it began with.
SHARES = 16
SUMS = "signal_no string, hour long, n_readings long, n_values long, total double"
#: 2287-01-01, later than any time that ten digits of a row key can hold.
END_OF_TIME = 10_003_564_800
STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def newest_by_second(rows: Iterable, key: Callable = attrgetter("second")) -> dict:
    """``(stored, val_text, value)`` of the newest version for each second, or other ``key``; equal times go to the greater text, a missing one being lowest."""
    newest: dict = {}
    rank = lambda version: (version[0], version[1] is not None, (version[1] or "").encode())
    for row in rows:
        version, at = (row.stored, row.val_text, row.value), key(row)
        if at not in newest or rank(version) > rank(newest[at]):
            newest[at] = version
    return newest


class HourSums(StatefulProcessor):
    """Keeps the versions of some signals' hour and sums up the newest of each signal's seconds when the hour closes."""

    by_signal = attrgetter("signal_no", "second")

    def __init__(self, lateness_seconds: int):
        self.closes_after = 3600 + lateness_seconds

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.versions = handle.getListState("versions", VERSIONS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if not self.versions.exists():
            self.handle.registerTimer((key[0] + self.closes_after) * 1000)
        # A batch adds at most one version for each signal and second of the hour, however often rows repeat.
        newest, packed = newest_by_second(rows, self.by_signal), []
        for signal, seconds in groupby(sorted(newest), key=lambda at: at[0]):
            packed.append((signal, *map(list, zip(*((at[1], *newest[at]) for at in seconds)))))
        self.versions.appendList(packed)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        newest = newest_by_second((Version(signal, *version) for signal, *columns in self.versions.get() for version in zip(*columns)), self.by_signal)
        self.versions.clear()
        for signal, seconds in groupby(sorted(newest), key=lambda at: at[0]):
            found = [newest[at][2] for at in seconds]
            values = [value for value in found if value is not None]
            yield Row(signal_no=signal, hour=key[0], n_readings=len(found), n_values=len(values), total=float(sum(values)) if values else None)

    def close(self) -> None:
        pass


@contextmanager
def _keyed_state(spark: SparkSession):
    """Timers need the RocksDB state store; a query keeps the store that was set when it started."""
    before = spark.conf.get(STORE_SETTING, None)
    spark.conf.set(STORE_SETTING, STORE)
    try:
        yield
    finally:
        spark.conf.unset(STORE_SETTING) if before is None else spark.conf.set(STORE_SETTING, before)


def counted_rows(raw_stream: DataFrame, cfg: EmissionConfig = DEFAULT, disorder: int = 0) -> DataFrame:
    """Decoded rows that count for their hour, below a watermark on ``write_ts`` that follows all rows, malformed ones too.

    A condition that doesn't involve ``write_ts`` would be moved in front of the
    watermark, which then wouldn't see the rows left out. So malformed rows get
    a closing time of 0, and one comparison with ``write_ts`` drops them along
    with the late ones.
    """
    ok = F.coalesce(row_key_time_ok("row_key", ROW_KEY_TIME_DIGITS), F.lit(False))
    second = F.coalesce(F.when(ok, F.substring("row_key", -ROW_KEY_TIME_DIGITS, ROW_KEY_TIME_DIGITS).cast("long")), F.lit(0))
    text = F.try_element_at("cells", F.lit(VALUE_CELL))
    rows = raw_stream.select(
        F.coalesce(F.expr(f"left(row_key, length(row_key) - {ROW_KEY_TIME_DIGITS})"), F.lit("")).alias("signal_no"),
        second.alias("second"), (second - F.pmod(second, F.lit(3600))).alias("hour"), ok.alias("ok"), text.alias("val_text"), parse_number(text).alias("value"), "write_ts",
    )
    averaged = F.col("ok") & (F.col("second") < F.col("hour") + cfg.window_seconds)
    closes = F.timestamp_seconds(F.when(averaged, F.col("hour") + 3600 + cfg.lateness_seconds).otherwise(F.lit(0)))
    return rows.withColumn("closes", closes).withWatermark("write_ts", f"{disorder} seconds").where(F.col("write_ts") < F.col("closes")).drop("ok", "closes")


def start(
    spark: SparkSession, catalog_dir: str, raw_stream: DataFrame, root: str, cfg: EmissionConfig = DEFAULT, disorder: int = 0, trigger: dict | None = None
) -> StreamingQuery:
    """Start the query on a stream of raw rows, or go on from the progress saved under ``root``."""
    usable = EmissionPipeline(spark, catalog_dir, cfg).usable_signal_ids
    rows = counted_rows(raw_stream, cfg, disorder).join(usable, "signal_no", "left_semi")
    rows = rows.select("signal_no", "hour", "second", F.unix_micros("write_ts").alias("stored"), "val_text", "value", "write_ts")
    sums = rows.withColumn("share", F.pmod(F.hash("signal_no"), F.lit(SHARES))).groupBy("hour", "share").transformWithState(HourSums(cfg.lateness_seconds), SUMS, "Append", "EventTime")
    writer = sums.writeStream.format("parquet").outputMode("append").option("path", f"{root}/sums").option("checkpointLocation", f"{root}/checkpoint")
    with _keyed_state(spark):
        return writer.trigger(**(trigger or {"availableNow": True})).start()


def write_end_marker(spark: SparkSession, path: str) -> None:
    """Add a row without a reading, stored after all others, to the files of a source that is complete.

    It closes every open hour. The stream takes no further rows afterwards.
    """
    row = spark.range(1).select(F.lit("").alias("row_key"), F.create_map().cast("map<string,string>").alias("cells"), F.timestamp_seconds(F.lit(END_OF_TIME)).alias("write_ts"))
    row.write.mode("append").parquet(path)


def stored_means(spark: SparkSession, catalog_dir: str, root: str, cfg: EmissionConfig = DEFAULT) -> DataFrame:
    """Hourly means per device and metric of the hours closed so far, as `emissions.hourly_mean` gives them."""
    path = f"{root}/sums"
    sums = spark.read.schema(SUMS).parquet(path) if _exists(spark, path) else spark.createDataFrame([], SUMS)
    owner = F.when(F.col("metric") != FLOW_METRIC, F.col("customer_id")).alias("customer_id")
    pooled = sums.join(EmissionPipeline(spark, catalog_dir, cfg).usable, "signal_no").groupBy(
        F.timestamp_seconds("hour").alias("hour_start"), "device_no", owner, "metric"
    )
    n_values = F.sum("n_values")
    return pooled.agg((F.sum("total") / F.nullif(n_values, F.lit(0))).alias("mean_value"), F.sum("n_readings").alias("n_readings"), n_values.alias("n_values"))


def stateful_hour_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly means from keyed state over the stored readings, read as a stream in two runs, the second from saved progress."""
    root = run_folder(spark, "keyed-hours")
    first, every = stored_in_order(spark, base_dir, f"{root}/source")
    start(spark, base_dir, raw_file_stream(spark, first, None), f"{root}/job").awaitTermination()
    write_end_marker(spark, f"{root}/source/part=9")
    start(spark, base_dir, raw_file_stream(spark, every, None), f"{root}/job").awaitTermination()
    return stored_means(spark, base_dir, f"{root}/job")
