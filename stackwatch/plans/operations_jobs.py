"""Operational jobs: scheduler ticks, missed runs and lookup traffic; each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackwatch.config import DEFAULT, EmissionConfig
from stackwatch.functions import hour_start, utc_date
from stackwatch.plans.pipeline import CATALOG_CTES, EMISSION_CTES, READING_CTES, EmissionPipeline, with_ctes
from stackwatch.plans.report_jobs import JSON_CTES, LOOKUP_SERVICE_SELECT, answer_requests, checked_requests, store_reports
from stackwatch.session import run_folder


def scheduled_hour_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly runs the ticks ask for: one row per hour between the first and last, however many ticks.

    A tick fired at f runs the hour before the one holding f. Hours with no tick
    are listed as 'missed', hours ticked by several workers as 'duplicate'. The
    hour list is a distributed range over the span, never a driver-side list.
    """
    ticks = EmissionPipeline(spark, base_dir).table("scheduler_ticks").withColumn(
        "h", F.unix_seconds(hour_start("fired_at")) - 3600
    )
    per_hour = ticks.groupBy("h").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.countDistinct("worker").alias("n_workers"),
        F.min("fired_at").alias("first_fired"),
    )
    span = ticks.agg(F.min("h").alias("lo"), F.max("h").alias("hi")).collect()[0]
    if span["lo"] is None:
        return per_hour.select(
            F.timestamp_seconds("h").alias("hour_start"), "n_ticks", "n_workers", "first_fired", F.lit("single").alias("status")
        ).limit(0)
    hours = spark.range(span["lo"], span["hi"] + 1, 3600).withColumnRenamed("id", "h")
    out = hours.join(per_hour, "h", "left")
    n = F.coalesce("n_ticks", F.lit(0)).cast("long")
    status = F.when(n == 0, "missed").when(n > 1, "duplicate").otherwise("single")
    return out.select(
        F.timestamp_seconds("h").alias("hour_start"),
        n.alias("n_ticks"),
        F.coalesce("n_workers", F.lit(0)).cast("long").alias("n_workers"),
        "first_fired",
        status.alias("status"),
    )


def missed_run_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours with usable readings whose run was never triggered (no tick, or outside the ticked span)."""
    p = EmissionPipeline(spark, base_dir)
    runs = scheduled_hour_runs(spark, base_dir).select("hour_start", "status")
    hours = p.means.groupBy("hour_start").agg(
        F.sum("n_readings").cast("long").alias("n_readings"), F.countDistinct("device_no").alias("n_devices")
    )
    return (
        hours.join(runs, "hour_start", "left")
        .where(F.col("status").isNull() | (F.col("status") == "missed"))
        .select("hour_start", "n_readings", "n_devices")
    )


def request_retry_detection(spark: SparkSession, base_dir: str, window_seconds: float = 5.0) -> DataFrame:
    """Mark requests repeating an identical earlier request within ``window_seconds``.

    Requests are ordered per (route, customer_ref) by time, then id. A request
    is a retry when the previous identical request is at most the window
    before it; a chain of retries points to its first request.

    The ordered scan runs per (route, customer_ref, UTC hour), so one busy
    key is spread over its hours instead of one task. Hours are stitched with
    a small per-hour summary: an hour's first request looks back to the last
    request of the key's previous hour, and requests before an hour's first
    chain start inherit the last chain start of an earlier hour.
    """
    req = EmissionPipeline(spark, base_dir).table("api_requests").withColumn(
        "bucket", F.unix_seconds(hour_start("requested_at"))
    )
    key = ["route", "customer_ref"]
    limit = F.lit(int(window_seconds * 1_000_000))
    in_bucket = Window.partitionBy(*key, "bucket").orderBy("requested_at", "request_id")
    by_bucket = Window.partitionBy(*key).orderBy("bucket")
    buckets = req.groupBy(*key, "bucket").agg(
        F.min(F.struct("requested_at", "request_id")).alias("first"), F.max("requested_at").alias("last_at")
    )
    buckets = buckets.withColumn("prev_bucket_last", F.lag("last_at").over(by_bucket))
    rows = req.join(buckets.select(*key, "bucket", "first", "prev_bucket_last"), [*key, "bucket"])
    is_first = (F.col("requested_at") == F.col("first.requested_at")) & (F.col("request_id") == F.col("first.request_id"))
    prev = F.when(is_first, F.col("prev_bucket_last")).otherwise(F.lag("requested_at").over(in_bucket))
    gap = F.unix_micros("requested_at") - F.unix_micros(prev)
    rows = rows.withColumn("is_retry", F.coalesce(gap <= limit, F.lit(False)))
    start_in_bucket = F.last(F.when(~F.col("is_retry"), F.col("request_id")), ignorenulls=True).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    )
    rows = rows.withColumn("start_in_bucket", start_in_bucket)
    starts = rows.groupBy(*key, "bucket").agg(
        F.max_by(F.when(~F.col("is_retry"), F.col("request_id")), F.when(~F.col("is_retry"), F.struct("requested_at", "request_id"))).alias("last_start")
    )
    carried = starts.withColumn(
        "carried", F.last("last_start", ignorenulls=True).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    ).select(*key, "bucket", "carried")
    return rows.join(carried, [*key, "bucket"]).select(
        "request_id", "is_retry", F.coalesce("start_in_bucket", "carried").alias("original_id")
    )


def request_volume_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily lookup requests per stored route and outcome, with retries and distinct customers."""
    requests = checked_requests(EmissionPipeline(spark, base_dir).table("api_requests"))
    rows = requests.join(request_retry_detection(spark, base_dir).select("request_id", "is_retry"), "request_id")
    status = F.when(F.col("valid"), "ok").otherwise("invalid").alias("status")
    return rows.groupBy(utc_date("requested_at").alias("day"), "route", status).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum(F.col("is_retry").cast("long")).alias("n_retries"),
        F.countDistinct("customer_id").alias("n_customers"),
    )


def stored_report_service(spark: SparkSession, base_dir: str, output: str | None = None, cfg: EmissionConfig = DEFAULT) -> DataFrame:
    """The hourly service over its whole history: every scheduled run stores its reports, every lookup is answered from them.

    A run sees only the rows stored before it fired, so later corrections don't
    change what was served. All runs are computed in one plan, with the rows
    that no run has seen dropped before the first shuffle. Lookups read the
    stored reports and never the readings.
    """
    root = output or run_folder(spark, "service")
    full = EmissionPipeline(spark, base_dir, cfg)
    runs = scheduled_hour_runs(spark, base_dir).where("status <> 'missed'").select("hour_start", F.col("first_fired").alias("published_at"))
    # One row an hour: bounded by the time span.
    seen = full.decoded.withColumn("hour_start", hour_start("ts")).join(F.broadcast(runs), "hour_start").where("write_ts < published_at")
    reports = EmissionPipeline(spark, base_dir, cfg, decoded=seen.drop("hour_start", "published_at"), catalog_sizes=full.catalog_sizes).reports
    stored = store_reports(spark, reports, f"{root}/snapshots", whole_history=True)
    return answer_requests(checked_requests(full.table("api_requests")), stored, runs).drop("customer_id")


# --- reference SQL --------------------------------------------------------------------------------

_TICK_HOURS = """
ticks AS (SELECT *, to_timestamp((epoch_us(fired_at) // 3600000000) * 3600 - 3600) AS h FROM scheduler_ticks),
runs AS (
  SELECT g.hour_start, count(t.tick_id) AS n_ticks, count(DISTINCT t.worker) AS n_workers, min(t.fired_at) AS first_fired,
    CASE WHEN count(t.tick_id) = 0 THEN 'missed' WHEN count(t.tick_id) > 1 THEN 'duplicate' ELSE 'single' END AS status
  FROM (SELECT unnest(generate_series((SELECT min(h) FROM ticks), (SELECT max(h) FROM ticks), INTERVAL 1 HOUR)) AS hour_start) g
  LEFT JOIN ticks t ON t.h = g.hour_start
  GROUP BY g.hour_start
)
"""
SCHEDULED_HOUR_RUNS_SQL = with_ctes(_TICK_HOURS, select="SELECT * FROM runs")
MISSED_RUN_HOURS_SQL = with_ctes(
    CATALOG_CTES,
    READING_CTES,
    EMISSION_CTES,
    _TICK_HOURS,
    select="""SELECT m.hour_start, sum(m.n_readings) AS n_readings, count(DISTINCT m.device_no) AS n_devices
FROM means m LEFT JOIN runs r ON r.hour_start = m.hour_start
WHERE r.status IS NULL OR r.status = 'missed'
GROUP BY m.hour_start""",
)
_RETRIES = """
retries AS (
  SELECT request_id, is_retry,
    last(CASE WHEN NOT is_retry THEN request_id END IGNORE NULLS) OVER (PARTITION BY route, customer_ref
      ORDER BY requested_at, request_id ROWS UNBOUNDED PRECEDING) AS original_id
  FROM (SELECT *, coalesce(epoch_us(requested_at) - epoch_us(lag(requested_at) OVER (PARTITION BY route, customer_ref
      ORDER BY requested_at, request_id)) <= 5000000, false) AS is_retry FROM api_requests)
)
"""
# The rows that the hour's first run saw.
_SEEN_READING_CTES = READING_CTES.replace(
    "FROM exceed_cells\n  WHERE",
    """FROM exceed_cells JOIN runs ON write_ts < first_fired
    AND hour_start = to_timestamp((TRY_CAST(right(row_key, 10) AS BIGINT) // 3600) * 3600)
  WHERE""",
)
assert _SEEN_READING_CTES != READING_CTES
STORED_REPORT_SERVICE_SQL = with_ctes(
    _TICK_HOURS,
    CATALOG_CTES,
    _SEEN_READING_CTES,
    EMISSION_CTES,
    JSON_CTES,
    select="SELECT request_id, status, served_hour, body FROM ("
    + LOOKUP_SERVICE_SELECT.replace("FROM reports p WHERE", "FROM reports p JOIN runs USING (hour_start) WHERE").replace("p.hour_start + INTERVAL 1 HOUR <=", "first_fired <=")
    + ")",
)
REQUEST_RETRY_DETECTION_SQL = with_ctes(_RETRIES, select="SELECT * FROM retries")
REQUEST_VOLUME_BY_ROUTE_SQL = with_ctes(
    CATALOG_CTES,
    READING_CTES,
    EMISSION_CTES,
    JSON_CTES,
    _RETRIES,
    f"service AS ({LOOKUP_SERVICE_SELECT})",
    select="""SELECT DATE '1970-01-01' + CAST(epoch_us(q.requested_at) // 86400000000 AS INTEGER) AS day, q.route,
  s.status, count(*) AS n_requests, sum(CAST(r.is_retry AS BIGINT)) AS n_retries, count(DISTINCT s.customer_id) AS n_customers
FROM api_requests q JOIN service s USING (request_id) JOIN retries r USING (request_id)
GROUP BY ALL""",
)
