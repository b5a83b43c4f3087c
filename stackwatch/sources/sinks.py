"""Writers: hourly report snapshots, report messages and the readings table.

Every writer is idempotent at partition grain: a rerun of an hour (or a day of
readings) replaces exactly that partition through dynamic partition overwrite,
so retried tasks, rerun jobs and replayed stream batches never duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwatch.functions import epoch_seconds, parse_number, utc_date
from stackwatch.operators.readings import newest_versions
from stackwatch.session import work_root

HOUR_PARTITION = "hour"
DAY_PARTITION = "day"
CLOSING_PARTITION = "closing"
#: Column that is true in the rows that only mark an hour as written.
MARKER = "marker"


def hour_label(ts) -> F.Column:
    """UTC hour of a timestamp as text 'YYYY-MM-DDTHH', independent of the session zone."""
    s = epoch_seconds(ts)
    hh = F.lpad((F.pmod(s, F.lit(86400)) / F.lit(3600)).cast("int").cast("string"), 2, "0")
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), hh)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column, as text and in order, from the names of the folders directly under ``path``."""
    if not _exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(jpath)
    names = [status.getPath().getName() for status in found]
    return sorted(name.split("=", 1)[1] for name in names if name.startswith(f"{column}="))


def writer_tasks(df: DataFrame) -> int:
    """Tasks for a partitioned write: the session's shuffle partition count.

    An explicit count keeps adaptive execution from coalescing a small
    shuffle into one task, which would then write every partition's file in
    sequence.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deal_out_days(rows: DataFrame) -> DataFrame:
    """Rows with a ``day``, dealt out for a write partitioned by it: a large day to several tasks by signal, small days together.

    Malformed times scatter single rows over thousands of days, most of them in
    the future. In plain order one task would write all their files, so the days
    are taken in the order of their hashes.
    """
    return rows.repartitionByRange(writer_tasks(rows), F.hash(DAY_PARTITION), DAY_PARTITION, "signal_no")


def write_snapshot(report: DataFrame, path: str, hours: list[str] | None = None) -> None:
    """Write report rows partitioned by UTC hour, replacing whole hours.

    The hours present in ``report`` are replaced, and so are the hours labelled
    in ``hours``, whether or not they have rows. One of the latter without rows
    gets a single marker row, which replaces what was stored before and which
    `read_snapshot` leaves out. Rows are hash-partitioned by hour first, so each
    hour is one file written by one task.
    """
    rows = report.withColumns({HOUR_PARTITION: hour_label("hour_start"), MARKER: F.lit(False)})
    if hours:
        markers = report.sparkSession.createDataFrame([(h, True) for h in hours], f"{HOUR_PARTITION} string, {MARKER} boolean")
        markers = markers.join(rows.select(HOUR_PARTITION).distinct(), HOUR_PARTITION, "left_anti")
        rows = rows.unionByName(markers, allowMissingColumns=True)
    (
        rows.repartition(writer_tasks(report), HOUR_PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(HOUR_PARTITION)
        .parquet(path)
    )


def write_closing(rows: DataFrame, path: str, hours: list[str], closing: int) -> None:
    """Write the rows of all ``hours`` that close together into one partition, with a marker row for each hour.

    The newest closing of an hour counts, so a later one replaces the hour's rows,
    also by none. Unlike `write_snapshot` this doesn't make a file for each hour.
    """
    rows = rows.withColumns({HOUR_PARTITION: hour_label("hour_start"), MARKER: F.lit(False)})
    markers = rows.sparkSession.createDataFrame([(h, True) for h in hours], f"{HOUR_PARTITION} string, {MARKER} boolean")
    rows = rows.unionByName(markers, allowMissingColumns=True).withColumn(CLOSING_PARTITION, F.lit(closing).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(CLOSING_PARTITION).parquet(path)


def read_closings(spark: SparkSession, path: str, schema: T.StructType, hours: list[str] | None = None, closing: int | None = None) -> DataFrame:
    """Rows of each hour's newest closing, or those of one ``closing``, read without the others."""
    full = T.StructType([*schema.fields, T.StructField(HOUR_PARTITION, T.StringType()), T.StructField(MARKER, T.BooleanType())])
    if closing is not None:
        return spark.read.schema(full).parquet(f"{path}/{CLOSING_PARTITION}={closing}").where(~F.col(MARKER)).select(*schema.names)
    rows = spark.read.schema(full.add(CLOSING_PARTITION, T.LongType())).parquet(path)
    if hours is not None:
        rows = rows.where(F.col(HOUR_PARTITION).isin(hours))
    newest = rows.where(MARKER).groupBy(HOUR_PARTITION).agg(F.max(CLOSING_PARTITION).alias(CLOSING_PARTITION))
    return rows.where(~F.col(MARKER)).join(newest, [HOUR_PARTITION, CLOSING_PARTITION], "left_semi").select(*schema.names)


def among_hours(df: DataFrame, column: str, hours: list[str]) -> DataFrame:
    """Rows whose hour label is one of many; the labels are broadcast, and they prune a scan partitioned by them."""
    return df.join(F.broadcast(df.sparkSession.createDataFrame([(h,) for h in hours], f"{column} string")), column, "left_semi")


def stored_hours(spark: SparkSession, path: str) -> list[str]:
    """Labels of the hours that a snapshot table has; from its folders alone if it is partitioned by hour."""
    if not _exists(spark, path):
        return []
    return [r[0] for r in spark.read.schema(f"{HOUR_PARTITION} string").parquet(path).select(HOUR_PARTITION).distinct().collect()]


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType, hours: list[str] | None = None) -> DataFrame | None:
    """Read a snapshot table back with its schema; None when nothing was ever written.

    With ``hours`` (labels 'YYYY-MM-DDTHH') only those partitions are listed and
    read, so the cost doesn't grow with the hours stored before. A table that
    `write_closing` wrote is read by `read_closings`.
    """
    if not _exists(spark, path):
        return None
    if partition_values(spark, path, CLOSING_PARTITION):
        return read_closings(spark, path, schema, hours)
    full = T.StructType(list(schema.fields) + [T.StructField(MARKER, T.BooleanType()), T.StructField(HOUR_PARTITION, T.StringType())])
    paths = [path] if hours is None else [p for h in hours if _exists(spark, p := f"{path}/{HOUR_PARTITION}={h}")]
    if not paths:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(full).option("basePath", path).parquet(*paths)
    return df.where(~F.coalesce(MARKER, F.lit(False))).drop(HOUR_PARTITION, MARKER)


MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def write_messages(messages: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None, hours: list[str] | None = None) -> None:
    """Write (topic, key, value, ...) messages to the caller's sink.

    Files are partitioned by hour and replaced like a snapshot's, those of
    ``hours`` too if they have no message any more (see `write_snapshot`); read
    them with `read_snapshot` and ``MESSAGE_SCHEMA``. For any other format see
    `send_messages`.
    """
    if fmt == "parquet":
        write_snapshot(messages, path, hours)
    else:
        send_messages(messages, fmt, {"path": path, **(options or {})})


#: Header of a sent message that holds the number of its sending.
SENDING = "sending"
SENT_SCHEMA = "topic string, key string, value string, headers array<struct<key: string, value: binary>>"


def send_messages(messages: DataFrame, fmt: str, options: dict | None = None, sending: int | None = None) -> None:
    """Append messages to any sink that Spark can write to, such as ``kafka`` with its connector on the class path.

    A header numbers the sendings, so a consumer can tell which of several
    messages with the same topic and key is the newest, in whatever order they
    arrive; a message sent again after a failure has its old number. The number
    is also passed on as the option ``batch``, by which `message_sink` knows a
    sending that it already has.
    """
    if sending is not None:
        options = {"batch": str(sending), **(options or {})}
    header = F.struct(F.lit(SENDING).alias("key"), F.lit(str(sending or 0)).cast("binary").alias("value"))
    messages.select("topic", "key", "value", F.array(header).alias("headers")).write.format(fmt).mode("append").options(**(options or {})).save()


#: Columns of the day-partitioned readings table.
READINGS_TABLE = T.StructType(
    [
        T.StructField("signal_no", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("val_text", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("write_ts", T.TimestampType()),
        T.StructField("n_versions", T.LongType()),
        T.StructField(DAY_PARTITION, T.DateType()),
    ]
)


def upsert_readings(spark: SparkSession, decoded: DataFrame, path: str) -> None:
    """Merge decoded reading rows into the readings table at ``path`` by (signal_no, ts).

    The table is partitioned by UTC day. Only the days the new rows touch are
    read, merged with the newest-wins rule and rewritten; other days are not
    touched. The merged days are checkpointed before the overwrite so the write
    never reads the files it replaces. ``n_versions`` accumulates the number of
    stored versions of each signal-second; merging the same rows twice (a
    replayed stream batch) leaves the readings unchanged but counts them again.
    """
    work_root(spark)
    incoming = newest_versions(decoded).withColumn(DAY_PARTITION, utc_date("ts"))
    cols = ["signal_no", "ts", "val_text", "flag", "write_ts", "n_versions", DAY_PARTITION]
    if _exists(spark, path):
        # The distinct days of one batch are bounded by its calendar span, so they
        # are broadcast; the join on the partition column then prunes the scan.
        days = incoming.select(DAY_PARTITION).distinct()
        current = spark.read.schema(READINGS_TABLE).parquet(path).join(F.broadcast(days), DAY_PARTITION, "left_semi")
        both = current.select(*cols).unionByName(incoming.select(*cols))
        newest = F.max(F.struct("write_ts", "val_text", "flag")).alias("v")
        merged = both.groupBy("signal_no", "ts", DAY_PARTITION).agg(newest, F.sum("n_versions").alias("n_versions")).select(
            "signal_no",
            "ts",
            F.col("v.val_text").alias("val_text"),
            F.col("v.flag").alias("flag"),
            F.col("v.write_ts").alias("write_ts"),
            F.col("n_versions").cast("long").alias("n_versions"),
            DAY_PARTITION,
        )
        merged = merged.checkpoint(eager=True)
    else:
        merged = incoming.select(*cols)
    rows = merged.select(
        "signal_no",
        "ts",
        parse_number("val_text").alias("value"),
        "val_text",
        "flag",
        "write_ts",
        "n_versions",
        DAY_PARTITION,
    )
    (
        deal_out_days(rows)
        .sortWithinPartitions(DAY_PARTITION, "signal_no", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY_PARTITION)
        .parquet(path)
    )
