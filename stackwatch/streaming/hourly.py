"""The hourly job as one Structured Streaming query.

Raw reading rows arrive roughly in store-time (``write_ts``) order, from files
or a message bus. A reading counts for its hour H only if it was stored before
H + 1 h + lateness; once a row stored at or after that moment arrives, the hour
closes. Because the closing rule is on the store clock, not on reading time, a
reading key with a corrupt, far-future time cannot close hours early or make
later rows look late.

Each micro-batch, in ``foreachBatch``:

1. decodes the rows, writes malformed ones to the quarantine table, appends all
   others to the versions table, partitioned by (UTC day, batch), and merges them
   into the readings table by signal and second;
2. writes rows of usable signals that were stored too late to the late table;
3. takes over the open hours and the store clock of the batch before, adds the
   hours that it has counted rows for, and closes every hour whose allowance has
   passed: its means, alerts and three reports are computed with the batch
   operators, the report snapshots are written, and only then its messages.

Rows that counted but arrive after their hour has closed, as happens when files
come out of order, open the hour again: it is computed anew from all its counted
rows and its outputs are replaced. With input in store order every hour is
closed once. No reading is lost either way.

Every write replaces whole partitions named by the batch, closing or day, so a
batch replayed after a failure rewrites the same rows: with the checkpointed
source progress the outputs are exactly-once. A batch reads the days of the
hours that it closes and one small state partition, so its work does not grow
with the number of batches before it. :func:`close_open_hours` closes what is
still open once the input is known to be complete (end of a replay).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stackwatch import schemas
from stackwatch.config import DEFAULT, EmissionConfig
from stackwatch.functions import add_seconds, hour_start, seconds_between, utc_date
from stackwatch.operators import readings as rd
from stackwatch.operators import serving as sv
from stackwatch.plans.analytics_jobs import exceedances
from stackwatch.plans.pipeline import CATALOG_CTES, EMISSION_CTES, READING_CTES, EmissionPipeline, with_ctes
from stackwatch.plans.report_jobs import JSON_CTES, MESSAGE_SELECT, read_stored_reports, write_reports
from stackwatch.session import run_folder
from stackwatch.sources import sinks
from stackwatch.sources.sinks import hour_label
from stackwatch.sources.tables import table_path


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one streaming deployment under a shared root."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.root}/{name}"


DECODED_COLUMNS = ["signal_no", "ts", "val_text", "flag", "write_ts"]
MEAN_COLUMNS = "hour_start timestamp, device_no string, customer_id bigint, metric string, mean_value double"

# Schemas of the job's own tables, partition columns included, so nothing is type-inferred.
TABLE_SCHEMAS = {
    "quarantine": "row_key string, reason string, val_text string, write_ts timestamp, batch_id bigint",
    "late": "signal_no string, ts timestamp, hour_start timestamp, write_ts timestamp, val_text string, delay_s bigint, batch_id bigint",
    "versions": "signal_no string, ts timestamp, val_text string, flag string, write_ts timestamp, day date, batch_id bigint",
    "state": "hour string, clock bigint, batch_id bigint",
}
HOUR_SCHEMAS = {
    "means": f"{MEAN_COLUMNS}, n_readings bigint, n_values bigint",
    "alerts": f"{MEAN_COLUMNS}, limit_value double, ratio double",
}


#: What the job writes: the readings table with each batch, the others for each closed hour.
OUTPUTS = ("readings", "means", "alerts", "reports", "messages")


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path)


def _read(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """One of the job's tables, or of its day partitions only; empty if never written."""
    schema = TABLE_SCHEMAS[path.rstrip("/").rsplit("/", 1)[-1]]
    paths = [path] if days is None else [f"{path}/day={d}" for d in days]
    paths = [p for p in paths if sinks._exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*paths)


class HourlyStream:
    """State and per-batch logic of the hourly streaming job.

    ``outputs`` names what is written, see `OUTPUTS`; messages are made from the
    stored reports, so they need no mention of those.
    Messages are kept under ``root`` and, if ``message_format`` names a sink,
    also sent there with ``message_options`` (see `sinks.send_messages`), after
    the hour's reports are stored. A batch that failed on the way is repeated,
    so every message arrives at least once.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog_dir: str,
        root: str,
        cfg: EmissionConfig = DEFAULT,
        message_format: str | None = None,
        message_options: dict | None = None,
        outputs: tuple[str, ...] = OUTPUTS,
    ):
        self.spark = spark
        self.catalog_dir = catalog_dir
        self.layout = StreamLayout(root)
        self.cfg = cfg
        self.catalog = EmissionPipeline(spark, catalog_dir, cfg)
        self.message_format = message_format
        self.message_options = message_options
        self.outputs = outputs

    # --- per batch ---------------------------------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        lay = self.layout
        tag = F.lit(int(batch_id)).cast("long").alias("batch_id")
        batch = batch.persist()
        decoded = rd.decode_cells(batch).select(*DECODED_COLUMNS).persist()
        try:
            _overwrite_partitions(rd.reading_quarantine(batch).select("*", tag), lay.quarantine, "batch_id")
            versions = decoded.select("*", utc_date("ts").alias("day"), tag)
            _overwrite_partitions(sinks.deal_out_days(versions), lay.versions, "day", "batch_id")
            if "readings" in self.outputs:
                sinks.upsert_readings(self.spark, decoded, lay.readings)
            usable = decoded.join(self.catalog.usable_signal_ids, "signal_no", "left_semi").withColumn("hour_start", hour_start("ts"))
            on_time = F.col("write_ts") < self._close_at()
            delay = seconds_between("write_ts", add_seconds("hour_start", 3600)).alias("delay_s")
            late = usable.where(~on_time).select("signal_no", "ts", "hour_start", "write_ts", "val_text", delay, tag)
            _overwrite_partitions(late, lay.late, "batch_id")
            # The hours of a batch and the open ones are few: they span hours, not readings.
            touched = {r[0] for r in usable.where(on_time).select(hour_label("hour_start")).distinct().collect()}
            newest = batch.agg(F.max(F.unix_micros("write_ts"))).first()[0]
        finally:
            decoded.unpersist()
            batch.unpersist()
        open_hours, clock = self._state(batch_id - 1)
        open_hours |= touched
        clock = max((t for t in (clock, newest) if t is not None), default=None)
        closing = {h for h in open_hours if clock is not None and self._closes(h) <= clock}
        self.write_hours(sorted(closing), 2 * int(batch_id))
        rows = [(h, clock, int(batch_id)) for h in [None, *sorted(open_hours - closing)]]
        _overwrite_partitions(self.spark.createDataFrame(rows, TABLE_SCHEMAS["state"]), lay.state, "batch_id")

    def _close_at(self):
        return add_seconds("hour_start", 3600 + self.cfg.lateness_seconds)

    def _closes(self, label: str) -> int:
        """Store time in microseconds at which the hour of a label closes."""
        start = datetime.strptime(label, "%Y-%m-%dT%H").replace(tzinfo=timezone.utc)
        return int((start + timedelta(seconds=3600 + self.cfg.lateness_seconds)).timestamp()) * 1_000_000

    def _state(self, batch_id: int) -> tuple[set[str], int | None]:
        """Open hours and store clock after a batch."""
        path = f"{self.layout.state}/batch_id={batch_id}"
        if not sinks._exists(self.spark, path):
            return set(), None
        rows = self.spark.read.schema("hour string, clock bigint").parquet(path).collect()
        return {r.hour for r in rows if r.hour is not None}, max((r.clock for r in rows if r.clock is not None), default=None)

    def write_hours(self, labels: list[str], closing: int) -> None:
        """Compute the hours from all their counted rows and replace their means, alerts, reports and messages.

        ``closing`` numbers the closings in order; a replayed one has its old number.
        """
        if not labels or not self.outputs:
            return
        spark, lay = self.spark, self.layout
        rows = _read(spark, lay.versions, sorted({label[:10] for label in labels})).withColumn("hour_start", hour_start("ts"))
        rows = rows.where(F.col("write_ts") < self._close_at()).withColumn("hour", hour_label("hour_start"))
        rows = sinks.among_hours(rows, "hour", labels).select(*DECODED_COLUMNS)
        p = EmissionPipeline(spark, self.catalog_dir, self.cfg, decoded=rows, catalog_sizes=self.catalog.catalog_sizes)
        if "means" in self.outputs:
            sinks.write_closing(p.shared_means, lay.means, labels, closing)
        if "alerts" in self.outputs:
            sinks.write_closing(exceedances(p.shared_means, dict(self.cfg.limits)), lay.alerts, labels, closing)
        if {"reports", "messages"} & set(self.outputs):
            write_reports(spark, p.reports, lay.snapshots, labels, closing=closing)
        if "messages" in self.outputs:
            messages = sv.report_messages(sv.report_json(read_stored_reports(spark, lay.snapshots, closing=closing)))
            sinks.write_closing(messages, lay.messages, labels, closing)
            if self.message_format:
                sinks.send_messages(messages, self.message_format, self.message_options, closing)

    # --- running -----------------------------------------------------------------------------------
    def start(self, raw_stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Start the query on a streaming frame of raw rows (row_key, cells, write_ts)."""
        writer = raw_stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.layout.checkpoint
        )
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()


def raw_file_stream(spark: SparkSession, path: str, files_per_batch: int | None = 1) -> DataFrame:
    """Raw reading rows read as a stream from Parquet files, oldest file first; without ``files_per_batch`` a batch takes all new files."""
    stream = spark.readStream.schema(schemas.EXCEED_CELLS).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(path)


def close_open_hours(job: HourlyStream) -> None:
    """Close every still-open hour; call once the input is known to be complete.

    The stream may go on afterwards: the hours stay open in its state, and more
    rows for them replace what is written here.
    """
    last = _read(job.spark, job.layout.state).agg(F.max("batch_id")).first()[0]
    if last is not None:
        job.write_hours(sorted(job._state(last)[0]), 2 * last + 1)


def stored_in_order(spark: SparkSession, base_dir: str, path: str, n_files: int = 4) -> list[str]:
    """Lay the raw readings of ``base_dir`` out under ``path`` by ranges of store time, as a stream would get them.

    Returns what two runs of a query can read: the first half, then everything.
    The files of a half are written side by side and each spans much of its time,
    so a run should take them in one batch: several would not be in store order.
    """
    raw = spark.read.schema(schemas.EXCEED_CELLS).parquet(table_path(base_dir, "exceed_cells"))
    cuts = raw.agg(F.percentile_approx(F.unix_micros("write_ts"), [k / n_files for k in range(1, n_files)])).first()[0] or []
    part = F.lit(0)
    for cut in cuts:
        part = part + F.coalesce((F.unix_micros("write_ts") > cut).cast("int"), F.lit(0))
    raw.withColumn("part", part).write.partitionBy("part").parquet(path)
    return [f"{path}/part=[0-{n_files // 2 - 1}]", f"{path}/part=*"]


def replay(spark: SparkSession, base_dir: str, outputs: tuple[str, ...] = OUTPUTS, n_files: int = 4, **sink) -> str:
    """Run the stream over the stored raw readings of ``base_dir`` and return the folder of its outputs.

    The rows are laid out in files by ranges of store time, half of which one
    run of the query takes; a second run goes on from the saved progress.
    ``sink`` names where messages go, see `HourlyStream`.
    """
    root = run_folder(spark, "stream")
    for source in stored_in_order(spark, base_dir, f"{root}/source", n_files):
        job = HourlyStream(spark, base_dir, f"{root}/job", outputs=outputs, **sink)
        job.start(raw_file_stream(spark, source, None)).awaitTermination()
    close_open_hours(job)
    return f"{root}/job"


# --- the job's outputs, read back ----------------------------------------------------------------------


def _read_hours(spark: SparkSession, root: str, table: str, schema: str | T.StructType) -> DataFrame:
    """Rows of each hour's newest closing."""
    empty = spark.createDataFrame([], schema)
    path = f"{root}/{table}"
    return sinks.read_closings(spark, path, empty.schema) if sinks._exists(spark, path) else empty


def stream_means(spark: SparkSession, root: str) -> DataFrame:
    return _read_hours(spark, root, "means", HOUR_SCHEMAS["means"])


def stream_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_stored_reports(spark, StreamLayout(root).snapshots)


def stream_messages(spark: SparkSession, root: str) -> DataFrame:
    return _read_hours(spark, root, "messages", sinks.MESSAGE_SCHEMA)


def stream_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _read_hours(spark, root, "alerts", HOUR_SCHEMAS["alerts"])


def stream_late(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, StreamLayout(root).late).drop("batch_id")


def stream_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings table that the stream keeps: the newest version of each signal-second among all rows so far."""
    path, columns = StreamLayout(root).readings, [f.name for f in schemas.READINGS.fields]
    if not sinks._exists(spark, path):
        return spark.createDataFrame([], schemas.READINGS)
    return spark.read.schema(sinks.READINGS_TABLE).parquet(path).select(*columns)


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, StreamLayout(root).quarantine).drop("batch_id")


# --- the stream over the stored readings, as queries ---------------------------------------------------


def hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly means per device and metric from the stream's counted rows, one output per closed hour."""
    return stream_means(spark, replay(spark, base_dir, ("means",)))


def hourly_stream_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three hourly reports written by the stream as each hour closes, before the hour's messages."""
    return stream_reports(spark, replay(spark, base_dir, ("reports", "messages")))


def stream_factory_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report messages the stream publishes after storing each closed hour."""
    return stream_messages(spark, replay(spark, base_dir, ("messages",)))


def report_message_feed(spark: SparkSession, base_dir: str, sink_path: str | None = None, sink_format: str = "json") -> DataFrame:
    """The three reports, rebuilt by a consumer of the stream's messages from what arrived in the sink."""
    path = sink_path or run_folder(spark, "message-sink")
    replay(spark, base_dir, ("messages",), message_format=sink_format, message_options={"path": path})
    if not sinks._exists(spark, path):
        return sv.reports_of_messages(spark.createDataFrame([], sinks.SENT_SCHEMA))
    return sv.reports_of_messages(spark.read.schema(sinks.SENT_SCHEMA).format(sink_format).load(path))


def stream_customer_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Concentration-limit alerts raised as each hour closes."""
    return stream_alerts(spark, replay(spark, base_dir, ("alerts",)))


def stream_late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows that arrived after their hour closed, set aside for a batch rerun."""
    return stream_late(spark, replay(spark, base_dir, ()))


def stream_decoded_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings table the stream keeps upserted by signal and second."""
    return stream_readings(spark, replay(spark, base_dir, ("readings",)))


# Reference SQL: the batch plan over the rows the stream counts (stored before their hour's end
# plus the five-minute allowance).
_KEY_OK = "length(row_key) >= 11 AND regexp_full_match(right(row_key, 10), '[0-9]{10}')"
COUNTED_READING_CTES = READING_CTES.replace(
    f"WHERE {_KEY_OK}",
    f"WHERE {_KEY_OK} AND write_ts < to_timestamp((TRY_CAST(right(row_key, 10) AS BIGINT) // 3600) * 3600 + 3900)",
)
assert COUNTED_READING_CTES != READING_CTES
_COUNTED = (CATALOG_CTES, COUNTED_READING_CTES, EMISSION_CTES)

HOURLY_STREAM_SQL = with_ctes(*_COUNTED, select="SELECT * FROM means")
HOURLY_STREAM_REPORTS_SQL = with_ctes(*_COUNTED, select="SELECT * FROM reports")
REPORT_MESSAGE_FEED_SQL = HOURLY_STREAM_REPORTS_SQL
STREAM_FACTORY_MESSAGES_SQL = with_ctes(*_COUNTED, JSON_CTES, select=MESSAGE_SELECT)
STREAM_CUSTOMER_ALERTS_SQL = with_ctes(
    *_COUNTED,
    select="""SELECT hour_start, device_no, customer_id, metric, mean_value, limit_value, mean_value / limit_value AS ratio
FROM (SELECT *, CASE metric WHEN 'so2' THEN 35.0::DOUBLE WHEN 'nox' THEN 50.0::DOUBLE WHEN 'tdc' THEN 10.0::DOUBLE END AS limit_value
      FROM means WHERE device_no IS NOT NULL)
WHERE mean_value > limit_value""",
)
STREAM_LATE_READINGS_SQL = with_ctes(
    CATALOG_CTES,
    READING_CTES,
    select="""SELECT signal_no, ts, h AS hour_start, write_ts, val_text,
  CAST(floor((epoch_us(write_ts) - epoch_us(h) - 3600000000) / 1000000) AS BIGINT) AS delay_s
FROM (SELECT *, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS h FROM decoded)
WHERE signal_no IN (SELECT signal_no FROM usable) AND write_ts >= h + INTERVAL 3900 SECOND""",
)
STREAM_DECODED_READINGS_SQL = with_ctes(
    READING_CTES, select="SELECT signal_no, ts, value, val_text, flag, write_ts FROM ingest"
)
