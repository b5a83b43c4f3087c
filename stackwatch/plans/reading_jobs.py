"""Reading jobs over a folder of input tables: each takes ``(spark, base_dir)``.

Decoding, validation, the clean readings table and reading-level audits
(lateness, versions, gaps, flags, unparsable values).
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackwatch.config import DEFAULT, EmissionConfig
from stackwatch.functions import add_seconds, hour_start, parse_number, seconds_between, utc_date
from stackwatch.operators import catalog as cat
from stackwatch.operators import readings as rd
from stackwatch.plans.pipeline import CATALOG_CTES, EMISSION_CTES, READING_CTES, EmissionPipeline, with_ctes
from stackwatch.session import run_folder, work_root
from stackwatch.sources.sinks import READINGS_TABLE, partition_values, upsert_readings, writer_tasks


#: Raw rows for which a day's signals stay in one file; a year of them makes files of some five million readings.
ROWS_PER_SHARE = 2_000_000_000


def decode_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows split into signal, time, value text and flag."""
    return EmissionPipeline(spark, base_dir).decoded


def reading_quarantine(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Raw rows whose key cannot be decoded, written to their own table and read back."""
    out = output or run_folder(spark, "quarantine")
    rows = EmissionPipeline(spark, base_dir).quarantine
    rows.write.parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def parse_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded rows with the value text read as a number."""
    return rd.parse_readings(EmissionPipeline(spark, base_dir).decoded)


def raw_reading_ingest(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The clean readings table: newest version per signal-second, stored by UTC day.

    Malformed rows go to a quarantine table beside it. The readings table is
    partitioned by ``day`` so time-bounded jobs read only the days they need, and
    its files are sorted by signal and time (see `scan_stored_signals`).
    ``output`` is a new folder; tables that are already there are left alone.

    The rows are dealt out once, by day and a share of the signals. All versions
    of a reading then meet in the task that also writes its day's file.
    """
    p = EmissionPipeline(spark, base_dir)
    out = output or run_folder(spark, "readings")
    p.quarantine.write.parquet(f"{out}/quarantine")
    # The number of rows comes from the file footers.
    shares = p.raw.count() // ROWS_PER_SHARE + 1
    dealt = p.decoded.withColumn("day", utc_date("ts")).withColumn("share", F.pmod(F.hash("signal_no"), F.lit(shares)))
    newest = rd.newest_versions(dealt.repartition(writer_tasks(dealt), "day", "share"), "day", "share")
    (
        newest.select("signal_no", "ts", parse_number("val_text").alias("value"), "val_text", "flag", "write_ts", "n_versions", "day")
        .sortWithinPartitions("day", "signal_no", "ts")
        .write.partitionBy("day")
        .parquet(f"{out}/readings")
    )
    return spark.read.schema(READINGS_TABLE).parquet(f"{out}/readings").select(*p.readings.columns)


def newest_hour_by_signal(spark: SparkSession, base_dir: str, signals: list[str] | None = None, readings_path: str | None = None) -> DataFrame:
    """The newest stored hour of one or a few signals, fetched without reading the others.

    By default it is the signal with the most readings. ``readings_path`` is a
    table that `raw_reading_ingest` wrote; without it the table is written first.
    """
    if readings_path is None:
        out = run_folder(spark, "readings")
        raw_reading_ingest(spark, base_dir, out)
        readings_path = f"{out}/readings"
    table = spark.read.schema(READINGS_TABLE).parquet(readings_path)
    if signals is None:
        signals = [r[0] for r in table.groupBy("signal_no").count().orderBy(F.desc("count"), "signal_no").limit(1).collect()]
    # Malformed times leave other signals thousands of days in the future, so each step back takes twice as many days as the one before.
    days, taken = partition_values(spark, readings_path, "day"), 1
    while days:
        days, some = days[:-taken], days[-taken:]
        taken *= 2
        inside = F.col("day").between(F.lit(some[0]).cast("date"), F.lit(some[-1]).cast("date"))
        newest = table.where(inside & F.col("signal_no").isin(signals)).agg(F.max(F.unix_seconds(hour_start("ts")))).first()[0]
        if newest is not None:
            start = datetime.fromtimestamp(newest, tz=timezone.utc)
            return rd.scan_stored_signals(table, signals, start, start + timedelta(hours=1))
    return table.select("signal_no", "ts", "value").limit(0)


def scan_signal_range(spark: SparkSession, base_dir: str, start: datetime | None = None, stop: datetime | None = None) -> DataFrame:
    """Readings of catalog signals in ``[start, stop)``; by default the newest hour with usable readings, last second excluded."""
    p = EmissionPipeline(spark, base_dir)
    if start is None:
        start = p.latest_hour()
        if start is None:
            return p.readings.select("signal_no", "ts", "value").limit(0)
    if stop is None:
        stop = start + timedelta(seconds=DEFAULT.window_seconds)
    return rd.scan_signal_range(p.readings, p.signals, start, stop)


def tag_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of usable signals stamped with device, customer, metric and hour."""
    return EmissionPipeline(spark, base_dir).tagged


def union_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four per-metric reading sets appended by column name."""
    return rd.union_readings(*rd.split_by_metric(EmissionPipeline(spark, base_dir).tagged))


def previous_hour_range(
    spark: SparkSession, base_dir: str, as_of: datetime | None = None, tz: str = "UTC"
) -> DataFrame:
    """Scan keys of the hour before ``as_of`` for every usable signal.

    ``as_of`` is read once; by default it lies in the hour after the newest hour
    with usable readings. The hour is found in ``tz`` (whole-hour zones give the
    same hour everywhere; others shift it).
    """
    p = EmissionPipeline(spark, base_dir)
    if as_of is None:
        latest = p.latest_hour()
        as_of = (latest + timedelta(hours=1)) if latest is not None else datetime.now(timezone.utc)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    local = as_of.astimezone(ZoneInfo(tz)).replace(minute=0, second=0, microsecond=0)
    # Clock changes don't shorten or lengthen the hour before, so it is counted back in UTC.
    start_s = int(local.timestamp()) - 3600
    ids = cat.usable_catalog(p.catalog).select("signal_no").distinct()
    return ids.select(
        "signal_no",
        F.timestamp_seconds(F.lit(start_s)).alias("hour_start"),
        F.concat("signal_no", F.lpad(F.lit(str(start_s)), 10, "0")).alias("start_key"),
        F.concat("signal_no", F.lpad(F.lit(str(start_s + DEFAULT.window_seconds)), 10, "0")).alias("stop_key"),
    )


def late_data_cutoff(spark: SparkSession, base_dir: str, lateness_seconds: int = DEFAULT.lateness_seconds) -> DataFrame:
    """Decoded rows a stream still counts under the lateness allowance, with their delay."""
    return rd.late_data_cutoff(EmissionPipeline(spark, base_dir).decoded, lateness_seconds)


def late_reading_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and delay class, how many rows were stored on time, late or very late."""
    d = EmissionPipeline(spark, base_dir).decoded
    end = add_seconds(hour_start("ts"), 3600)
    cls = (
        F.when(F.col("write_ts") < add_seconds(end, 300), "on_time")
        .when(F.col("write_ts") < add_seconds(end, 86400), "late")
        .otherwise("very_late")
    )
    return (
        d.select(utc_date("ts").alias("day"), cls.alias("delay_class"), seconds_between("write_ts", "ts").alias("delay"))
        .groupBy("day", "delay_class")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("delay").alias("max_delay_s"))
    )


def reading_version_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signal-seconds stored more than once; corrections changed the value text.

    The few texts of a signal-second are gathered as a set in the same
    aggregation as the rest, so the readings are shuffled once.
    """
    d = EmissionPipeline(spark, base_dir).decoded
    newest = F.max(F.struct("write_ts", "val_text", "flag"))
    return (
        d.groupBy("signal_no", "ts")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.size(F.collect_set("val_text")) + F.max(F.col("val_text").isNull().cast("int"))).alias("n_distinct_text"),
            F.min("write_ts").alias("first_write"),
            F.max("write_ts").alias("last_write"),
            newest.getField("val_text").alias("kept_val_text"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "signal_no", "ts", "n_rows", F.col("n_distinct_text").cast("long").alias("n_distinct_text"),
            "first_write", "last_write", "kept_val_text", (F.col("n_distinct_text") > 1).alias("corrected"),
        )
    )


def reading_corrections_merge(spark: SparkSession, base_dir: str, cut: datetime | None = None) -> DataFrame:
    """Build the readings table from rows stored before ``cut``, then upsert the later rows.

    The readings table is stored by UTC day. The upsert rewrites only the days
    that later rows touch (dynamic partition overwrite), merging old and new
    versions with the same newest-wins rule as the ingest. ``n_versions`` counts
    all decoded rows of each signal-second. By default ``cut`` is the midpoint
    of the stored times.
    """
    p = EmissionPipeline(spark, base_dir)
    d = p.decoded
    if cut is None:
        row = d.agg(F.min("write_ts").alias("a"), F.max("write_ts").alias("b")).collect()[0]
        cut = row["a"] + (row["b"] - row["a"]) / 2 if row["a"] is not None else datetime.now(timezone.utc)
    out = run_folder(spark, "readings-merge")
    before = d.where(F.col("write_ts") < F.lit(cut))
    after = d.where(F.col("write_ts") >= F.lit(cut))
    upsert_readings(spark, before, out)
    upsert_readings(spark, after, out)
    return spark.read.schema(READINGS_TABLE).parquet(out).drop("day")


def hourly_signal_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per signal and UTC hour: readings, values, min, max and mean."""
    r = EmissionPipeline(spark, base_dir).readings
    return r.groupBy("signal_no", hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


def signal_flag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per signal, UTC day and data flag: readings and values."""
    r = EmissionPipeline(spark, base_dir).readings
    return r.groupBy("signal_no", utc_date("ts").alias("day"), "flag").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count("value").alias("n_values")
    )


def unparsable_value_counts(spark: SparkSession, base_dir: str, n_examples: int = 5, buckets: int = 64) -> DataFrame:
    """Per signal with bad readings: missing and unparsable counts, with up to five examples.

    The readings are counted once per signal and different bad text. The examples
    are the smallest of those texts: they are split into hash buckets, the
    smallest few of each bucket are kept, and only those (at most buckets x
    examples per signal) are collected and sorted, so a signal full of junk never
    puts all its texts in one list.
    """
    missing = F.col("val_text").isNull()
    bad = F.when(~missing & F.col("value").isNull(), F.col("val_text"))
    texts = EmissionPipeline(spark, base_dir).readings.groupBy("signal_no", missing.alias("missing"), bad.alias("bad")).agg(F.count(F.lit(1)).alias("n"))
    in_bucket = Window.partitionBy("signal_no", F.pmod(F.hash("bad"), F.lit(buckets))).orderBy(F.asc_nulls_last("bad"))
    count_of = lambda kind: F.sum(F.when(kind, F.col("n")).otherwise(0))
    return (
        texts.withColumn("rank", F.row_number().over(in_bucket))
        .groupBy("signal_no")
        .agg(
            F.sum("n").alias("n_readings"),
            count_of(F.col("missing")).alias("n_missing"),
            count_of(F.col("bad").isNotNull()).alias("n_unparsable"),
            F.slice(F.array_sort(F.collect_list(F.when(F.col("rank") <= n_examples, F.col("bad")))), 1, n_examples).alias("examples"),
        )
        .where("n_missing > 0 or n_unparsable > 0")
    )


def orphan_reading_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signal ids with readings that are in no signal catalog."""
    p = EmissionPipeline(spark, base_dir)
    known = p.signals.select("signal_no").distinct()
    return (
        p.readings.join(known, "signal_no", "left_anti")
        .groupBy("signal_no")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.count("value").alias("n_values"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .select("signal_no", "n_readings", "n_values", "first_ts", "last_ts")
    )


def signal_reporting_gaps(spark: SparkSession, base_dir: str, gap_seconds: int = 900) -> DataFrame:
    """Pauses longer than ``gap_seconds`` between consecutive readings of each signal.

    A single hot signal must not become one huge window partition, so the work
    is split by (signal, UTC day): at most 86,400 readings each, since readings
    are unique per signal-second. Within a day ``lag`` finds the previous
    reading; the first reading of a day looks back to the last reading of the
    signal's previous day with readings, taken from a small per-day summary.
    """
    # Gaps depend only on which signal-seconds exist: a distinct (a hash
    # aggregate), checkpointed once so the two branches below share it.
    work_root(spark)
    r = (
        EmissionPipeline(spark, base_dir)
        .decoded.select("signal_no", "ts")
        .distinct()
        .withColumn("day", utc_date("ts"))
        .checkpoint(eager=True)
    )
    in_day = Window.partitionBy("signal_no", "day").orderBy("ts")
    within = r.withColumn("prev_ts", F.lag("ts").over(in_day))
    days = r.groupBy("signal_no", "day").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    by_day = Window.partitionBy("signal_no").orderBy("day")
    across = days.select(
        "signal_no", F.col("first_ts").alias("ts"), F.lag("last_ts").over(by_day).alias("prev_ts")
    ).where(F.col("prev_ts").isNotNull())
    pairs = within.where(F.col("prev_ts").isNotNull()).select("signal_no", "ts", "prev_ts").unionByName(across)
    gap = F.unix_seconds("ts") - F.unix_seconds("prev_ts")
    return pairs.where(gap > gap_seconds).select(
        "signal_no", "prev_ts", F.col("ts").alias("next_ts"), gap.cast("long").alias("gap_s")
    )


def last_second_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable readings in an hour's last second, which that hour leaves out."""
    t = EmissionPipeline(spark, base_dir).tagged
    return (
        t.where(~F.col("in_window"))
        .groupBy("hour_start", "metric")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.countDistinct("signal_no").alias("n_signals"))
    )


def inlet_signal_audit(spark: SparkSession, base_dir: str, cfg: EmissionConfig = DEFAULT) -> DataFrame:
    """Readings of inlet signals the reports leave out, per hour, customer and metric.

    Only inlet readings are shuffled; they are counted once for each second,
    however often they were stored.
    """
    p = EmissionPipeline(spark, base_dir, cfg)
    inlets = p.catalog.where(~F.col("outlet")).select("signal_no", "customer_id", "metric").distinct()
    hs = hour_start("ts")
    return (
        p.decoded.select("signal_no", "ts")
        .join(p._bounded(inlets.select("signal_no").distinct(), p.pair_bound), "signal_no", "left_semi")
        .distinct()
        .join(p._bounded(inlets, p.pair_bound), "signal_no")
        .where(F.col("ts") < add_seconds(hs, cfg.window_seconds))
        .groupBy(hs.alias("hour_start"), "customer_id", "metric")
        .agg(F.countDistinct("signal_no").alias("n_signals"), F.count(F.lit(1)).alias("n_readings"))
    )


def hours_to_recompute(spark: SparkSession, base_dir: str, lateness_seconds: int = DEFAULT.lateness_seconds) -> DataFrame:
    """Hours that received usable rows after their run, so their reports must be recomputed."""
    p = EmissionPipeline(spark, base_dir)
    hs = hour_start("ts")
    rows = p.decoded.join(p.usable_signal_ids, "signal_no", "left_semi").withColumn("hour_start", hs)
    late = rows.where(
        (F.col("ts") < add_seconds("hour_start", DEFAULT.window_seconds))
        & (F.col("write_ts") >= add_seconds("hour_start", 3600 + lateness_seconds))
    )
    return late.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("n_late_rows"),
        F.countDistinct("signal_no").alias("n_signals"),
        F.max("write_ts").alias("last_write_ts"),
    )


def heavy_hitter_signals(spark: SparkSession, base_dir: str, min_share: float = 0.01) -> DataFrame:
    """Signals holding at least ``min_share`` of all decoded rows.

    Counts per signal combine map-side into one row per signal and partition,
    so even a signal with a third of all rows costs no more than any other. The
    total is one scalar aggregate; the threshold is then a plain filter.
    """
    d = EmissionPipeline(spark, base_dir).decoded
    counts = d.groupBy("signal_no").agg(F.count(F.lit(1)).alias("n_rows"))
    total = d.count()
    if total == 0:
        return counts.select("signal_no", "n_rows", F.lit(0.0).alias("share")).limit(0)
    return counts.where(F.col("n_rows") >= F.lit(total * min_share)).select(
        "signal_no", "n_rows", (F.col("n_rows") / F.lit(float(total))).alias("share")
    )


def approx_signals_per_hour(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour: exact readings, approximate distinct signals and devices (HyperLogLog++).

    Counting needs only which signal-seconds exist, not their newest version,
    so one distinct over (signal, second) (a hash aggregate) feeds a small
    per-(signal, hour) table, checkpointed once; the reading counts and the
    distinct-signal sketch come from it, and the device sketch from the same
    table tagged with the usable catalog.
    """
    p = EmissionPipeline(spark, base_dir)
    work_root(spark)
    per_signal = (
        p.decoded.select("signal_no", "ts")
        .distinct()
        .groupBy("signal_no", hour_start("ts").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
    )
    counts = per_signal.groupBy("hour_start").agg(
        F.sum("n").cast("long").alias("n_readings"), F.approx_count_distinct("signal_no", rsd).alias("n_signals")
    )
    devices = (
        per_signal.join(p.usable.select("signal_no", "device_no"), "signal_no")
        .where(F.col("device_no").isNotNull())
        .groupBy("hour_start")
        .agg(F.approx_count_distinct("device_no", rsd).alias("n_devices"))
    )
    return counts.join(devices, "hour_start", "left").select(
        "hour_start", "n_readings", "n_signals", F.coalesce("n_devices", F.lit(0)).cast("long").alias("n_devices")
    )


# --- reference SQL --------------------------------------------------------------------------------

DECODE_CELLS_SQL = with_ctes(READING_CTES, select="SELECT * FROM decoded")
READING_QUARANTINE_SQL = """
SELECT row_key, CASE WHEN length(row_key) < 11 THEN 'short' ELSE 'bad_time' END AS reason,
  cells['f1:val'] AS val_text, write_ts
FROM exceed_cells
WHERE NOT (length(row_key) >= 11 AND regexp_full_match(right(row_key, 10), '[0-9]{10}'))
"""
PARSE_READINGS_SQL = with_ctes(
    READING_CTES,
    select=r"""SELECT signal_no, ts, val_text,
  CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END AS value
FROM (SELECT *, regexp_replace(val_text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t FROM decoded)""",
)
RAW_READING_INGEST_SQL = with_ctes(
    READING_CTES, select="SELECT signal_no, ts, value, val_text, flag, write_ts FROM ingest"
)
SCAN_SIGNAL_RANGE_SQL = with_ctes(
    CATALOG_CTES,
    READING_CTES,
    EMISSION_CTES,
    select="""SELECT signal_no, ts, value FROM ingest
WHERE ts >= (SELECT max(hour_start) FROM means) AND ts < (SELECT max(hour_start) FROM means) + INTERVAL 3599 SECOND
  AND signal_no IN (SELECT signal_no FROM sensor_signals)""",
)
TAG_READINGS_SQL = with_ctes(CATALOG_CTES, READING_CTES, EMISSION_CTES, select="SELECT * FROM tagged")
UNION_READINGS_SQL = with_ctes(
    CATALOG_CTES,
    READING_CTES,
    EMISSION_CTES,
    select="""SELECT signal_no, ts, device_no, customer_id,
  CASE WHEN metric = 'so2' THEN value END AS so_2, CASE WHEN metric = 'nox' THEN value END AS no_x,
  CASE WHEN metric = 'tdc' THEN value END AS tdc, CASE WHEN metric = 'gasflow' THEN value END AS gasflow
FROM tagged""",
)
PREVIOUS_HOUR_RANGE_SQL = with_ctes(
    CATALOG_CTES,
    READING_CTES,
    EMISSION_CTES,
    select="""SELECT DISTINCT signal_no, (SELECT max(hour_start) FROM means) AS hour_start,
  signal_no || lpad(CAST(epoch((SELECT max(hour_start) FROM means))::BIGINT AS VARCHAR), 10, '0') AS start_key,
  signal_no || lpad(CAST(epoch((SELECT max(hour_start) FROM means))::BIGINT + 3599 AS VARCHAR), 10, '0') AS stop_key
FROM usable""",
)
LATE_DATA_CUTOFF_SQL = with_ctes(
    READING_CTES,
    select="""SELECT signal_no, ts, h AS hour_start, write_ts,
  CAST(floor((epoch_us(write_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_s
FROM (SELECT *, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS h FROM decoded)
WHERE write_ts < h + INTERVAL 3900 SECOND""",
)
LATE_READING_REPORT_SQL = with_ctes(
    READING_CTES,
    select="""SELECT day, delay_class, count(*) AS n_rows, max(delay) AS max_delay_s FROM (
  SELECT DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day,
    CASE WHEN write_ts < e + INTERVAL 300 SECOND THEN 'on_time'
         WHEN write_ts < e + INTERVAL 86400 SECOND THEN 'late' ELSE 'very_late' END AS delay_class,
    CAST(floor((epoch_us(write_ts) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay
  FROM (SELECT *, to_timestamp((epoch_us(ts) // 3600000000) * 3600 + 3600) AS e FROM decoded))
GROUP BY ALL""",
)
READING_VERSION_CONFLICTS_SQL = with_ctes(
    READING_CTES,
    select="""SELECT d.signal_no, d.ts, count(*) AS n_rows,
  count(DISTINCT d.val_text) + max(CASE WHEN d.val_text IS NULL THEN 1 ELSE 0 END) AS n_distinct_text,
  min(d.write_ts) AS first_write, max(d.write_ts) AS last_write, any_value(n.val_text) AS kept_val_text,
  count(DISTINCT d.val_text) + max(CASE WHEN d.val_text IS NULL THEN 1 ELSE 0 END) > 1 AS corrected
FROM decoded d JOIN newest n ON d.signal_no = n.signal_no AND d.ts = n.ts
GROUP BY d.signal_no, d.ts HAVING count(*) >= 2""",
)
READING_CORRECTIONS_MERGE_SQL = with_ctes(
    READING_CTES, select="SELECT signal_no, ts, value, val_text, flag, write_ts, n_versions FROM ingest"
)
HOURLY_SIGNAL_STATS_SQL = with_ctes(
    READING_CTES,
    select="""SELECT signal_no, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour_start,
  count(*) AS n_readings, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
  avg(value) AS mean_value
FROM ingest GROUP BY ALL""",
)
SIGNAL_FLAG_SUMMARY_SQL = with_ctes(
    READING_CTES,
    select="""SELECT signal_no, DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, flag,
  count(*) AS n_readings, count(value) AS n_values
FROM ingest GROUP BY ALL""",
)
UNPARSABLE_VALUE_COUNTS_SQL = with_ctes(
    READING_CTES,
    select="""SELECT signal_no, count(*) AS n_readings,
  count(*) FILTER (WHERE val_text IS NULL) AS n_missing,
  count(*) FILTER (WHERE val_text IS NOT NULL AND value IS NULL) AS n_unparsable,
  coalesce(list_slice(list_sort(list(DISTINCT val_text) FILTER (WHERE val_text IS NOT NULL AND value IS NULL)), 1, 5), []) AS examples
FROM ingest GROUP BY signal_no
HAVING count(*) FILTER (WHERE val_text IS NULL OR value IS NULL) > 0""",
)
ORPHAN_READING_SIGNALS_SQL = with_ctes(
    READING_CTES,
    select="""SELECT signal_no, count(*) AS n_readings, count(value) AS n_values, min(ts) AS first_ts, max(ts) AS last_ts
FROM ingest WHERE signal_no NOT IN (SELECT signal_no FROM sensor_signals) GROUP BY signal_no""",
)
SIGNAL_REPORTING_GAPS_SQL = with_ctes(
    READING_CTES,
    select="""SELECT signal_no, prev_ts, ts AS next_ts, CAST(epoch(ts) - epoch(prev_ts) AS BIGINT) AS gap_s FROM (
  SELECT signal_no, ts, lag(ts) OVER (PARTITION BY signal_no ORDER BY ts) AS prev_ts FROM ingest)
WHERE epoch(ts) - epoch(prev_ts) > 900""",
)
LAST_SECOND_READINGS_SQL = with_ctes(
    CATALOG_CTES,
    READING_CTES,
    EMISSION_CTES,
    select="""SELECT hour_start, metric, count(*) AS n_readings, count(DISTINCT signal_no) AS n_signals
FROM tagged WHERE NOT in_window GROUP BY ALL""",
)
INLET_SIGNAL_AUDIT_SQL = with_ctes(
    CATALOG_CTES,
    READING_CTES,
    select="""SELECT h AS hour_start, c.customer_id, c.metric, count(DISTINCT i.signal_no) AS n_signals, count(*) AS n_readings
FROM (SELECT *, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS h FROM ingest) i
JOIN (SELECT DISTINCT signal_no, customer_id, metric FROM catalog WHERE NOT outlet) c ON i.signal_no = c.signal_no
WHERE i.ts < h + INTERVAL 3599 SECOND
GROUP BY ALL""",
)
HOURS_TO_RECOMPUTE_SQL = with_ctes(
    CATALOG_CTES,
    READING_CTES,
    select="""SELECT h AS hour_start, count(*) AS n_late_rows, count(DISTINCT signal_no) AS n_signals,
  max(write_ts) AS last_write_ts
FROM (SELECT *, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS h FROM decoded)
WHERE signal_no IN (SELECT signal_no FROM usable) AND ts < h + INTERVAL 3599 SECOND
  AND write_ts >= h + INTERVAL 3900 SECOND
GROUP BY h""",
)
