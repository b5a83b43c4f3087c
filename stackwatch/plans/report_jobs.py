"""Emission report jobs over a folder of input tables: each takes ``(spark, base_dir)``.

The hourly run, the backfill over all hours, idempotent snapshots, messages and
the lookups served from the snapshots.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwatch import schemas
from stackwatch.functions import add_seconds, hour_start
from stackwatch.config import DEFAULT, EmissionConfig
from stackwatch.operators import emissions as em
from stackwatch.operators import readings as rd
from stackwatch.operators import serving as sv
from stackwatch.plans.pipeline import CATALOG_CTES, EMISSION_CTES, READING_CTES, EmissionPipeline, with_ctes
from stackwatch.session import run_folder, work_root
from stackwatch.sources import sinks
from stackwatch.sources.message_sink import CommittedMessages

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("level", T.StringType()),
        T.StructField("hour_start", T.TimestampType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("branch_factory", T.StringType()),
        T.StructField("device_no", T.StringType()),
        T.StructField("so2_emission", T.DoubleType()),
        T.StructField("nox_emission", T.DoubleType()),
        T.StructField("tdc_emission", T.DoubleType()),
    ]
)
_LEVEL_SCHEMAS = {
    "device": schemas.DEVICE_REPORT_COLUMNS,
    "branch": schemas.BRANCH_REPORT_COLUMNS,
    "factory": schemas.FACTORY_REPORT_COLUMNS,
}


def _schema_of(columns: list[str]) -> T.StructType:
    by_name = {f.name: f for f in REPORT_SCHEMA.fields}
    return T.StructType([by_name[c] for c in columns])


# --- the plan's stages as queries -----------------------------------------------------------------


def hourly_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean reading per hour, device, customer and metric."""
    return EmissionPipeline(spark, base_dir).means


def attach_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pollutant means with the device-hour's gas-flow mean."""
    return EmissionPipeline(spark, base_dir).with_flow


def emission_mass(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emission per device, hour, customer and pollutant."""
    return EmissionPipeline(spark, base_dir).emissions


def enrich_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Emission rows with device name, branch and owner."""
    return EmissionPipeline(spark, base_dir).enriched


def device_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly emission per device."""
    return EmissionPipeline(spark, base_dir).device_report


def branch_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly emission per customer, branch and pollutant."""
    return em.branch_totals(EmissionPipeline(spark, base_dir).enriched)


def factory_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly emission per customer and pollutant."""
    return em.factory_totals(EmissionPipeline(spark, base_dir).emissions)


def branch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly emission per customer and branch."""
    return EmissionPipeline(spark, base_dir).branch_report


def factory_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly emission per customer."""
    return EmissionPipeline(spark, base_dir).factory_report


# --- runs that store and publish ------------------------------------------------------------------


def run_hour(as_of: datetime) -> datetime:
    """The hour a run at ``as_of`` reports: the UTC hour before the one holding ``as_of``."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    top = as_of.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)
    return top - timedelta(hours=1)


def hour_labels(first: datetime, n: int) -> list[str]:
    """Partition labels of ``n`` UTC hours from ``first`` on."""
    return [(first.astimezone(timezone.utc) + timedelta(hours=k)).strftime("%Y-%m-%dT%H") for k in range(n)]


def write_reports(
    spark: SparkSession, reports: DataFrame, root: str, hours: list[str] | None = None, whole_history: bool = False, closing: int | None = None
) -> None:
    """Write the three levels to their snapshot tables.

    The combined report frame is persisted for the three writes, so the readings
    are read and shuffled once. ``hours`` are the labels of the hours that
    ``reports`` was computed for: they are replaced at every level, also where no
    row is left. Without it the hours present in
    ``reports`` are replaced, or with ``whole_history`` every hour stored before.
    ``closing`` stores ``hours`` together under that number, see `sinks.write_closing`.
    """
    reports = reports.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        device, branch, factory = em.split_reports(reports)
        for level, frame in (("device", device), ("branch", branch), ("factory", factory)):
            path = f"{root}/{level}"
            if closing is None:
                sinks.write_snapshot(frame, path, sinks.stored_hours(spark, path) if whole_history else hours)
            else:
                sinks.write_closing(frame, path, hours, closing)
    finally:
        reports.unpersist()


def store_reports(spark: SparkSession, reports: DataFrame, root: str, hours: list[str] | None = None, whole_history: bool = False) -> DataFrame:
    """`write_reports`, and return what was stored: of ``hours``, or of all hours without them."""
    write_reports(spark, reports, root, hours, whole_history)
    return read_stored_reports(spark, root, hours)


def read_stored_reports(spark: SparkSession, root: str, hours: list[str] | None = None, closing: int | None = None) -> DataFrame:
    """The three snapshot tables under ``root`` as one combined report table, or only what one ``closing`` wrote there."""
    frames = {}
    for level, cols in _LEVEL_SCHEMAS.items():
        if closing is None:
            df = sinks.read_snapshot(spark, f"{root}/{level}", _schema_of(cols), hours)
        else:
            df = sinks.read_closings(spark, f"{root}/{level}", _schema_of(cols), closing=closing)
        if df is None:
            df = spark.createDataFrame([], _schema_of(cols))
        frames[level] = df
    return em.combine_reports(frames["device"], frames["branch"], frames["factory"])


def publish_stored(
    spark: SparkSession, stored: DataFrame, messages_path: str, fmt: str = "parquet", options=None, hours: list[str] | None = None
) -> DataFrame:
    """Build the messages from stored report rows and send them to the sink.

    ``hours`` as in `store_reports`; without it all messages stored before are replaced.
    """
    messages = sv.report_messages(sv.report_json(stored))
    if hours is None and fmt == "parquet":
        hours = sinks.stored_hours(spark, messages_path)
    sinks.write_messages(messages, messages_path, fmt, options, hours)
    return messages


def hourly_emission_run(
    spark: SparkSession,
    base_dir: str,
    as_of: datetime | None = None,
    output: str | None = None,
    cfg: EmissionConfig = DEFAULT,
    readings_path: str | None = None,
    message_format: str = "parquet",
    message_options: dict | None = None,
) -> DataFrame:
    """The hourly job: reports of the hour before ``as_of``, stored, then published.

    Raw rows are decoded and validated (malformed keys are quarantined to their
    own table), restricted to the hour before the newest-version shuffle, turned
    into the three reports, written to the hour's snapshot partitions and only
    then published. By default ``as_of`` falls in the hour after the newest hour
    with usable readings. Returns the stored rows of the hour.

    With ``readings_path`` the job reads the day-partitioned readings table
    (written by the ingest or the stream, already validated) instead of the raw
    export: the filter on the day partition prunes the scan to one day. The raw
    export is scanned once for the hour's rows and the malformed ones together.

    Messages go to files beside the reports, or with ``message_format`` and
    ``message_options`` to any sink that Spark can write to (see
    `sinks.write_messages`).
    """
    root = output or run_folder(spark, "hourly-run")
    full = EmissionPipeline(spark, base_dir, cfg)
    full_sizes = full.catalog_sizes
    if as_of is None:
        latest = full.latest_hour()
        if latest is None:
            return spark.createDataFrame([], REPORT_SCHEMA)
        as_of = latest + timedelta(hours=1)
    hour = run_hour(as_of)
    span = (hour, hour + timedelta(hours=1))
    if readings_path is None:
        work_root(spark)
        found = rd.hour_or_malformed(full.raw, *span).checkpoint()
        malformed = rd.reading_quarantine(found).withColumn("run_hour", F.lit(hour_labels(hour, 1)[0]))
        malformed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_hour").parquet(f"{root}/quarantine")
        rows = rd.decode_cells(found)
    else:
        rows = read_readings_hour(spark, readings_path, hour)
    p = EmissionPipeline(spark, base_dir, cfg, ts_range=span, decoded=rows, catalog_sizes=full_sizes)
    labels = hour_labels(hour, 1)
    stored = store_reports(spark, p.reports, f"{root}/snapshots", labels)
    publish_stored(spark, stored, f"{root}/messages", message_format, message_options, labels)
    return stored


def read_readings_hour(spark: SparkSession, path: str, hour: datetime) -> DataFrame:
    """Rows of one hour from the day-partitioned readings table, in decoded form.

    The day literal is a partition filter, so only that day's files are listed
    and read; the time filter then keeps the hour.
    """
    day = hour.astimezone(timezone.utc).date()
    schema = T.StructType(list(schemas.READINGS.fields) + [T.StructField("day", T.DateType())])
    return (
        spark.read.schema(schema)
        .parquet(path)
        .where(F.col("day") == F.lit(day))
        .where((F.col("ts") >= F.lit(hour)) & (F.col("ts") < F.lit(hour + timedelta(hours=1))))
        .select("signal_no", "ts", "val_text", "flag", "write_ts")
    )


def emission_backfill(spark: SparkSession, base_dir: str, output: str | None = None, cfg: EmissionConfig = DEFAULT) -> DataFrame:
    """Reports of every hour with readings, written to the snapshot tables and read back.

    One plan over the whole readings table: one newest-version shuffle, one
    shuffle of partial hourly sums, then device-hour rows only. Only the hours
    recomputed are overwritten in the snapshot tables.
    """
    root = output or run_folder(spark, "backfill")
    p = EmissionPipeline(spark, base_dir, cfg)
    return store_reports(spark, p.reports, f"{root}/snapshots", whole_history=True)


def write_snapshot(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The device report written by hour, one hour written again, read back."""
    root = output or run_folder(spark, "device-snapshot")
    report = EmissionPipeline(spark, base_dir).device_report.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.write_snapshot(report, root)
        newest = report.agg(F.max("hour_start").alias("h"))
        sinks.write_snapshot(report.join(F.broadcast(newest), F.col("hour_start") == F.col("h")).drop("h"), root)
    finally:
        report.unpersist()
    return sinks.read_snapshot(spark, root, _schema_of(schemas.DEVICE_REPORT_COLUMNS))


def snapshot_rewrite(spark: SparkSession, base_dir: str, output: str | None = None, rerun_hours: int = 3) -> DataFrame:
    """All hours written to the snapshot tables, the newest ``rerun_hours`` hours rerun, read back.

    The rerun recomputes those hours from the inputs restricted to them and
    overwrites only their partitions; the result equals a single backfill.
    """
    root = output or run_folder(spark, "snapshots")
    p = EmissionPipeline(spark, base_dir)
    store_reports(spark, p.reports, root, whole_history=True)
    latest = p.latest_hour()
    if latest is not None:
        first = latest - timedelta(hours=rerun_hours - 1)
        rerun = EmissionPipeline(spark, base_dir, ts_range=(first, latest + timedelta(hours=1)))
        store_reports(spark, rerun.reports, root, hour_labels(first, rerun_hours))
    return read_stored_reports(spark, root)


# --- serving --------------------------------------------------------------------------------------


def _default_customer(report: DataFrame):
    """Smallest customer with rows in the report's newest hour (None when empty)."""
    newest = report.agg(F.max("hour_start").alias("h"))
    row = (
        report.join(F.broadcast(newest), F.col("hour_start") == F.col("h"))
        .agg(F.min("customer_id").alias("c"))
        .collect()[0]
    )
    return row["c"]


def newest_reports(spark: SparkSession, base_dir: str, levels=("device", "branch", "factory"), cfg: EmissionConfig = DEFAULT) -> dict[str, DataFrame]:
    """The rows of each report level whose hour is that level's newest.

    An hour's report depends only on the readings of that hour, so the plan
    is restricted to the newest hour with a pollutant reading (a map-side
    maximum) instead of recomputing the whole history, and its emissions are
    computed once for all levels. Device and factory
    reports always have rows in that hour; only a level without a row there
    (a branch report when that hour has no branch device) falls back to the
    full history.
    """
    full = EmissionPipeline(spark, base_dir, cfg)
    latest = full.latest_hour(pollutants_only=True)
    hour_plan = None
    if latest is not None:
        hour_plan = EmissionPipeline(
            spark, base_dir, cfg, ts_range=(latest, latest + timedelta(hours=1)), catalog_sizes=full.catalog_sizes
        )
    out, hour_reports = {}, {}
    if hour_plan is not None:
        hour_reports = dict(zip(("device", "branch", "factory"), em.split_reports(hour_plan.reports)))
    for level in levels:
        if level in hour_reports and (level != "branch" or not hour_reports[level].isEmpty()):
            out[level] = hour_reports[level]
            continue
        report = getattr(full, f"{level}_report")
        newest = report.agg(F.max("hour_start").alias("newest_hour"))
        out[level] = report.join(F.broadcast(newest), F.col("hour_start") == F.col("newest_hour")).drop("newest_hour")
    return out


def newest_stored_report(spark: SparkSession, stored: str, level: str) -> DataFrame:
    """Rows of the newest stored hour of a level that has any, from the snapshot tables under ``stored``."""
    path, schema = f"{stored}/{level}", _schema_of(_LEVEL_SCHEMAS[level])
    for label in sorted(sinks.stored_hours(spark, path), reverse=True):
        rows = sinks.read_snapshot(spark, path, schema, [label])
        if not rows.isEmpty():
            return rows
    return spark.createDataFrame([], schema)


def _lookup(spark: SparkSession, base_dir: str, level: str, customer_id: int | None, stored: str | None) -> DataFrame:
    report = newest_stored_report(spark, stored, level) if stored else newest_reports(spark, base_dir, levels=(level,))[level]
    if customer_id is None:
        customer_id = _default_customer(report)
    if customer_id is None:
        return report.limit(0)
    return report.where(F.col("customer_id") == F.lit(int(customer_id)))


def lookup_device_report(spark: SparkSession, base_dir: str, customer_id: int | None = None, stored: str | None = None) -> DataFrame:
    """One customer's device rows of the newest hour (default: the smallest customer then).

    With ``stored``, the folder of the hourly run's snapshot tables, one hour's
    partition is read and nothing is computed; without it the newest hour is
    computed from the readings. So do the other two lookups.
    """
    return _lookup(spark, base_dir, "device", customer_id, stored)


def lookup_branch_report(spark: SparkSession, base_dir: str, customer_id: int | None = None, stored: str | None = None) -> DataFrame:
    """One customer's branch rows of the newest hour."""
    return _lookup(spark, base_dir, "branch", customer_id, stored)


def lookup_factory_report(spark: SparkSession, base_dir: str, customer_id: int | None = None, stored: str | None = None) -> DataFrame:
    """One customer's factory row of the newest hour."""
    return _lookup(spark, base_dir, "factory", customer_id, stored)


def report_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON array of each report level, hour and customer."""
    return sv.report_json(EmissionPipeline(spark, base_dir).reports).select("level", "hour_start", "customer_id", "json")


def customer_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lookup response of every known customer at every level for the level's newest hour.

    Only the newest hour of each level is computed and rendered.
    """
    p = EmissionPipeline(spark, base_dir)
    customers = (
        p.signals.select("customer_id")
        .unionByName(p.devices.select("customer_id"))
        .where(F.col("customer_id").isNotNull())
    )
    newest = newest_reports(spark, base_dir)
    reports = em.combine_reports(newest["device"], newest["branch"], newest["factory"])
    return sv.customer_envelope(reports, sv.report_json(reports), customers)


def report_message_publish(spark: SparkSession, base_dir: str, output: str | None = None, fmt: str = "parquet", options=None) -> DataFrame:
    """Messages of every report hour: snapshots stored first, messages built from what was stored."""
    root = output or run_folder(spark, "publish")
    stored = store_reports(spark, EmissionPipeline(spark, base_dir).reports, f"{root}/snapshots", whole_history=True)
    return publish_stored(spark, stored, f"{root}/messages", fmt, options)


def publish_reports(
    spark: SparkSession, base_dir: str, as_of: datetime | None = None, output: str | None = None, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """The messages of one hourly run, as sent to the sink that ``fmt`` and ``options`` name, after its reports were stored."""
    root = output or run_folder(spark, "hourly-publish")
    rows = hourly_emission_run(spark, base_dir, as_of, output=root, message_format=fmt, message_options=options)
    return sv.report_messages(sv.report_json(rows))


def committed_report_messages(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The messages of every report hour, read back from a sink that shows a batch whole or not at all."""
    spark.dataSource.register(CommittedMessages)
    root = output or run_folder(spark, "committed-publish")
    report_message_publish(spark, base_dir, root, CommittedMessages.name(), {"path": f"{root}/sink", "batch": "history"})
    return spark.read.format(CommittedMessages.name()).option("path", f"{root}/sink").load().select("topic", "key", "value")


def checked_reference(ref: str) -> F.Column:
    """The customer that a request names, if its reference is 1-18 ASCII digits."""
    return F.when(F.length(ref).between(1, 18) & (F.translate(F.col(ref), "0123456789", "") == F.lit("")), F.col(ref).cast("long"))


def checked_requests(requests: DataFrame) -> DataFrame:
    """Lookup requests with their report ``level``, ``customer_id`` and whether they are ``valid``.

    A valid request has a known route and a customer reference of 1-18 ASCII digits.
    """
    level = sv.level_of_route(F.col("route"))
    customer = checked_reference("customer_ref")
    valid = level.isNotNull() & customer.isNotNull()
    return requests.select(
        "request_id", "requested_at", "route", valid.alias("valid"), F.when(valid, level).alias("level"), F.when(valid, customer).alias("customer_id")
    )


def answer_requests(requests: DataFrame, stored: DataFrame, published: DataFrame) -> DataFrame:
    """Answer each request of `checked_requests` from the newest report hour published for its level before it.

    ``stored`` holds the report rows and ``published`` one row per ``hour_start``
    with ``published_at``, a moment of the hour that follows. So a request can
    be answered from what its own hour published, if that was early enough, or
    else from the newest hour before. Both are found for each level and hour of
    day, in rows that grow with the time span and not with traffic; the
    requests and the responses are then joined on keys.
    """
    return join_responses(requests, _responses(stored), stored.select("level", "hour_start").distinct().join(published, "hour_start"))


def _responses(stored: DataFrame) -> DataFrame:
    return sv.report_json(stored).select("level", F.col("hour_start").alias("served_hour"), "customer_id", "json")


def join_responses(requests: DataFrame, jsons: DataFrame, hours: DataFrame) -> DataFrame:
    """`answer_requests` from rendered reports; ``hours`` has each level's report hours with their ``published_at``."""
    requests = requests.withColumn("slot", hour_start("requested_at"))
    asked = requests.where("valid").select("level", "slot").distinct()
    slots = (
        hours.select("level", hour_start("published_at").alias("slot"), "hour_start", "published_at")
        .unionByName(asked, allowMissingColumns=True)
        .groupBy("level", "slot")
        .agg(F.max("hour_start").alias("own_hour"), F.max("published_at").alias("published_at"))
    )
    earlier = Window.partitionBy("level").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("earlier_hour", F.last("own_hour", ignorenulls=True).over(earlier))
    served = F.when(F.col("published_at") <= F.col("requested_at"), F.col("own_hour")).otherwise(F.col("earlier_hour"))
    return (
        requests.join(slots, ["level", "slot"], "left")
        .withColumn("served_hour", served)
        .join(jsons, ["level", "served_hour", "customer_id"], "left")
        .select(
            "request_id", F.when(F.col("valid"), "ok").otherwise("invalid").alias("status"), "customer_id", "served_hour",
            F.when(F.col("valid"), sv.envelope(F.col("json"))).alias("body"),
        )
    )


def report_lookup_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every lookup request from the newest hour published before it; an hour is published at its end."""
    p = EmissionPipeline(spark, base_dir)
    reports = p.reports
    published = reports.select("hour_start").distinct().withColumn("published_at", add_seconds("hour_start", 3600))
    return answer_requests(checked_requests(p.table("api_requests")), reports, published)


RESPONSE_KEY = ["level", "served_hour", "customer_id"]


def save_responses(reports: DataFrame, published: DataFrame, table: str, path: str) -> None:
    """Save the responses to all possible lookups as the new table ``table``, bucketed by what a lookup asks for, with its files under ``path``.

    The hours of each level and when they were published go to a small table
    ``<table>_hours``. Each bucket is one file. There are as many buckets as
    shuffle partitions, so that lookups are dealt out to the buckets and not the
    other way round.
    """
    buckets = sinks.writer_tasks(reports)
    rows = _responses(reports).repartition(buckets, *RESPONSE_KEY)
    rows.write.bucketBy(buckets, *RESPONSE_KEY).sortBy(*RESPONSE_KEY).option("path", f"{path}/responses").saveAsTable(table)
    hours = reports.select("level", "hour_start").distinct().join(published, "hour_start")
    hours.write.option("path", f"{path}/hours").saveAsTable(f"{table}_hours")


def answer_from_table(requests: DataFrame, table: str) -> DataFrame:
    """Answer requests of `checked_requests` from a table of `save_responses`; only the requests are shuffled."""
    spark = requests.sparkSession
    return join_responses(requests, spark.table(table), spark.table(f"{table}_hours"))


def bucketed_lookup_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """`report_lookup_service` with all responses rendered and stored first, in buckets that lookups are joined to without moving them."""
    path = run_folder(spark, "responses")
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    p = EmissionPipeline(spark, base_dir)
    published = p.reports.select("hour_start").distinct().withColumn("published_at", add_seconds("hour_start", 3600))
    save_responses(p.reports, published, table, path)
    return answer_from_table(checked_requests(p.table("api_requests")), table)


# --- reference SQL --------------------------------------------------------------------------------

_CORE = (CATALOG_CTES, READING_CTES, EMISSION_CTES)

HOURLY_MEAN_SQL = with_ctes(*_CORE, select="SELECT * FROM means")
ATTACH_FLOW_SQL = with_ctes(*_CORE, select="SELECT * FROM with_flow")
EMISSION_MASS_SQL = with_ctes(*_CORE, select="SELECT * FROM emis")
ENRICH_DEVICE_SQL = with_ctes(*_CORE, select="SELECT * FROM enriched")
DEVICE_REPORT_SQL = with_ctes(*_CORE, select="SELECT * FROM device_rep")
BRANCH_REPORT_SQL = with_ctes(*_CORE, select="SELECT * FROM branch_rep")
FACTORY_REPORT_SQL = with_ctes(*_CORE, select="SELECT * FROM factory_rep")
BRANCH_TOTALS_SQL = with_ctes(
    *_CORE,
    select="""SELECT hour_start, customer_id, branch_factory, metric, sum(emission) AS total
FROM enriched WHERE branch_factory IS NOT NULL GROUP BY ALL""",
)
FACTORY_TOTALS_SQL = with_ctes(
    *_CORE, select="SELECT hour_start, customer_id, metric, sum(emission) AS total FROM emis GROUP BY ALL"
)
EMISSION_BACKFILL_SQL = with_ctes(*_CORE, select="SELECT * FROM reports")
SNAPSHOT_REWRITE_SQL = EMISSION_BACKFILL_SQL
WRITE_SNAPSHOT_SQL = DEVICE_REPORT_SQL
HOURLY_EMISSION_RUN_SQL = with_ctes(
    *_CORE, select="SELECT * FROM reports WHERE hour_start = (SELECT max(hour_start) FROM means)"
)


def _lookup_sql(rep: str) -> str:
    return with_ctes(
        *_CORE,
        select=f"""SELECT * FROM {rep} WHERE hour_start = (SELECT max(hour_start) FROM {rep})
  AND customer_id = (SELECT min(customer_id) FROM {rep} WHERE hour_start = (SELECT max(hour_start) FROM {rep}))""",
    )


LOOKUP_DEVICE_REPORT_SQL = _lookup_sql("device_rep")
LOOKUP_BRANCH_REPORT_SQL = _lookup_sql("branch_rep")
LOOKUP_FACTORY_REPORT_SQL = _lookup_sql("factory_rep")

# Report rows rendered as JSON records and arrays (shortest round-trip number text).
JSON_CTES = r"""
records AS (
  SELECT level, hour_start, customer_id,
    CASE level WHEN 'device' THEN device_no WHEN 'branch' THEN branch_factory END AS k,
    CASE level
      WHEN 'device' THEN '{"device_no":' || coalesce(CAST(to_json(device_no) AS VARCHAR), 'null')
      WHEN 'branch' THEN '{"branch_factory":' || coalesce(CAST(to_json(branch_factory) AS VARCHAR), 'null')
      ELSE '{"customer_id":' || coalesce(CAST(customer_id AS VARCHAR), 'null') END
    || ',"so2_emission":' || coalesce(CAST(so2_emission AS VARCHAR), 'null')
    || ',"nox_emission":' || coalesce(CAST(nox_emission AS VARCHAR), 'null')
    || ',"tdc_emission":' || coalesce(CAST(tdc_emission AS VARCHAR), 'null')
    || CASE WHEN level = 'factory' THEN '' ELSE ',"customer_id":' || coalesce(CAST(customer_id AS VARCHAR), 'null') END
    || '}' AS obj
  FROM reports
),
jsons AS (
  SELECT level, hour_start, customer_id, '[' || string_agg(obj, ',' ORDER BY k NULLS FIRST) || ']' AS json,
    count(*) AS n_rows
  FROM records GROUP BY level, hour_start, customer_id
)
"""
REPORT_JSON_SQL = with_ctes(*_CORE, JSON_CTES, select="SELECT level, hour_start, customer_id, json FROM jsons")
CUSTOMER_ENVELOPE_SQL = with_ctes(
    *_CORE,
    JSON_CTES,
    select="""SELECT l.level, c.customer_id, l.h AS hour_start,
  '{"code":0,"msg":"成功","data":' || coalesce(j.json, '[]') || '}' AS body
FROM (SELECT customer_id FROM sensor_signals UNION SELECT customer_id FROM monitor_devices) c
CROSS JOIN (SELECT level, max(hour_start) AS h FROM reports GROUP BY level) l
LEFT JOIN jsons j ON j.level = l.level AND j.hour_start = l.h AND j.customer_id = c.customer_id
WHERE c.customer_id IS NOT NULL""",
)
MESSAGE_SELECT = """SELECT CASE level WHEN 'device' THEN 'cems_cal_by_device' WHEN 'branch' THEN 'cems_cal_by_subfactory'
    ELSE 'cems_cal_by_factory' END AS topic,
  strftime(hour_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') || '/' || coalesce(CAST(customer_id AS VARCHAR), 'null') AS key,
  hour_start, customer_id, n_rows, json AS value
FROM jsons"""
REPORT_MESSAGE_PUBLISH_SQL = with_ctes(*_CORE, JSON_CTES, select=MESSAGE_SELECT)
COMMITTED_MESSAGES_SQL = with_ctes(*_CORE, JSON_CTES, select=f"SELECT topic, key, value FROM ({MESSAGE_SELECT})")
PUBLISH_REPORTS_SQL = with_ctes(
    *_CORE, JSON_CTES, select=f"SELECT * FROM ({MESSAGE_SELECT}) WHERE hour_start = (SELECT max(hour_start) FROM means)"
)
LOOKUP_SERVICE_SELECT = """SELECT r.request_id, CASE WHEN r.valid THEN 'ok' ELSE 'invalid' END AS status,
  r.customer_id, CASE WHEN r.valid THEN r.served_hour END AS served_hour,
  CASE WHEN r.valid THEN '{"code":0,"msg":"成功","data":' || coalesce(j.json, '[]') || '}' END AS body
FROM (
  SELECT q.*, (SELECT max(hour_start) FROM reports p WHERE p.level = q.level
      AND p.hour_start + INTERVAL 1 HOUR <= q.requested_at) AS served_hour
  FROM (
    SELECT request_id, requested_at, lvl AS level, valid,
      CASE WHEN valid THEN CAST(customer_ref AS BIGINT) END AS customer_id
    FROM (SELECT *, CASE route WHEN 'bydevice' THEN 'device' WHEN 'bysubfactory' THEN 'branch'
                 WHEN 'byfactory' THEN 'factory' END AS lvl,
            (route IN ('bydevice', 'bysubfactory', 'byfactory')
             AND regexp_full_match(customer_ref, '[0-9]{1,18}')) AS valid
          FROM api_requests)) q) r
LEFT JOIN jsons j ON r.valid AND j.level = r.level AND j.hour_start = r.served_hour AND j.customer_id = r.customer_id"""
REPORT_LOOKUP_SERVICE_SQL = with_ctes(*_CORE, JSON_CTES, select=LOOKUP_SERVICE_SELECT)
