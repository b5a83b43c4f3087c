"""Analytics over the hourly reports and the tagged readings: each job takes ``(spark, base_dir)``.

Roll-ups (daily, monthly), running and rolling totals, rankings, shares,
reconciliation, coverage, online sessions, limit exceedances and the reasons
behind zero emissions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackwatch.config import DEFAULT, FLOW_METRIC, POLLUTANTS, EmissionConfig
from stackwatch.functions import add_seconds, hour_start, utc_date, utc_month
from stackwatch.operators import catalog as cat
from stackwatch.operators import emissions as em
from stackwatch.plans.pipeline import CATALOG_CTES, EMISSION_CTES, READING_CTES, EmissionPipeline, with_ctes
from stackwatch.plans.reading_jobs import hours_to_recompute
from stackwatch.session import work_root

EMISSION_COLUMNS = ["so2_emission", "nox_emission", "tdc_emission"]


def _sum_kept_null(c: str) -> F.Column:
    """Sum of non-NULL values; NULL when all are NULL (Spark's ``sum`` already behaves so)."""
    return F.sum(c).alias(c)


def daily_customer_emissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily emission per customer from the hourly factory report."""
    fr = EmissionPipeline(spark, base_dir).factory_report
    return fr.groupBy(utc_date("hour_start").alias("day"), "customer_id").agg(
        *[_sum_kept_null(c) for c in EMISSION_COLUMNS], F.count(F.lit(1)).alias("n_hours")
    )


def monthly_branch_emissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly emission per customer and branch from the hourly branch report."""
    br = EmissionPipeline(spark, base_dir).branch_report
    return br.groupBy(utc_month("hour_start").alias("month"), "customer_id", "branch_factory").agg(
        *[_sum_kept_null(c) for c in EMISSION_COLUMNS], F.count(F.lit(1)).alias("n_hours")
    )


def cumulative_customer_emissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals of each customer's emission, hour by hour.

    The window holds one customer's factory rows: one per hour, so its size
    grows with the time span covered, not with the readings.
    """
    fr = EmissionPipeline(spark, base_dir).factory_report
    w = Window.partitionBy("customer_id").orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return fr.select(
        "hour_start",
        "customer_id",
        *[F.sum(f"{p}_emission").over(w).alias(f"{p}_cum") for p in POLLUTANTS],
    )


def emission_change_vs_previous_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's hourly so2 and nox next to exactly one hour before, with the change.

    A customer's previous row only counts if it is of the hour just before.
    """
    in_order = Window.partitionBy("customer_id").orderBy("hour_start")
    hour = F.unix_seconds("hour_start")
    follows = hour - F.lag(hour).over(in_order) == 3600
    rows = EmissionPipeline(spark, base_dir).factory_report.withColumns(
        {f"prev_{p}": F.when(follows, F.lag(f"{p}_emission").over(in_order)) for p in ("so2", "nox")}
    )
    changes = [[f"{p}_emission", f"prev_{p}", (F.col(f"{p}_emission") - F.col(f"prev_{p}")).alias(f"{p}_delta")] for p in ("so2", "nox")]
    return rows.select("hour_start", "customer_id", *changes[0], *changes[1])


def rolling_24h_device_emissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's emission over the 24 hours ending with each of its report hours.

    A range frame over epoch seconds: absent hours are simply not in the frame.
    One device's rows are one per hour, so a partition is bounded by the span.
    """
    dr = EmissionPipeline(spark, base_dir).device_report.where(F.col("device_no").isNotNull())
    w = Window.partitionBy("device_no").orderBy(F.unix_seconds("hour_start")).rangeBetween(-23 * 3600, 0)
    return dr.select(
        "hour_start",
        "device_no",
        *[F.sum(f"{p}_emission").over(w).alias(f"{p}_24h") for p in POLLUTANTS],
        F.count(F.lit(1)).over(w).alias("n_hours"),
    )


def top_emitting_devices(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` devices of each customer with the largest daily so2 emission."""
    dr = EmissionPipeline(spark, base_dir).device_report.where(
        F.col("customer_id").isNotNull() & F.col("device_no").isNotNull()
    )
    daily = (
        dr.groupBy(utc_date("hour_start").alias("day"), "customer_id", "device_no")
        .agg(F.sum("so2_emission").alias("daily_so2"))
        .where(F.col("daily_so2").isNotNull())
    )
    w = Window.partitionBy("day", "customer_id").orderBy(F.col("daily_so2").desc(), F.col("device_no").asc())
    return (
        daily.withColumn("rank_no", F.row_number().over(w))
        .where(F.col("rank_no") <= k)
        .select("day", "customer_id", "rank_no", "device_no", "daily_so2")
    )


def branch_share_of_factory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each branch's share of its customer's daily emission per pollutant."""
    p = EmissionPipeline(spark, base_dir)
    emissions = p.shared_emissions
    enriched = em.enrich_device(emissions, p.dimension_b)
    bt = em.branch_totals(enriched).groupBy(utc_date("hour_start").alias("day"), "customer_id", "branch_factory", "metric").agg(
        F.sum("total").alias("branch_total")
    )
    ft = em.factory_totals(emissions).groupBy(utc_date("hour_start").alias("day"), "customer_id", "metric").agg(
        F.sum("total").alias("factory_total")
    )
    return bt.join(ft, ["day", "customer_id", "metric"], "left").select(
        "day",
        "customer_id",
        "branch_factory",
        "metric",
        "branch_total",
        "factory_total",
        F.when(F.col("factory_total") != 0, F.col("branch_total") / F.col("factory_total")).alias("share"),
    )


def factory_branch_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check that each factory total equals its branch totals plus its devices without branch."""
    p = EmissionPipeline(spark, base_dir)
    keys = ["hour_start", "customer_id", "metric"]
    emissions = p.shared_emissions
    enriched = em.enrich_device(emissions, p.dimension_b)
    ft = em.factory_totals(emissions)
    branch = em.branch_totals(enriched).groupBy(*keys).agg(F.sum("total").alias("branch_total"))
    unbranched = (
        enriched.where(F.col("branch_factory").isNull()).groupBy(*keys).agg(F.sum("emission").alias("unbranched_total"))
    )
    out = ft.join(branch, keys, "left").join(unbranched, keys, "left")
    bt = F.coalesce("branch_total", F.lit(0.0))
    ut = F.coalesce("unbranched_total", F.lit(0.0))
    return out.select(
        *keys,
        "total",
        bt.alias("branch_total"),
        ut.alias("unbranched_total"),
        (F.abs(F.col("total") - bt - ut) <= F.lit(1e-6)).alias("balanced"),
    )


def customer_hour_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer and hour: devices expected from the catalog versus devices that reported."""
    p = EmissionPipeline(spark, base_dir)
    expected = (
        cat.usable_catalog(p.catalog)
        .where(cat.is_pollutant() & F.col("device_no").isNotNull())
        .groupBy("customer_id")
        .agg(F.countDistinct("device_no").alias("n_expected"))
    )
    # Every pollutant mean row gives an emission row, so the factory report's
    # (hour, customer) rows are those of the pollutant means: one pass serves both.
    pollutant_means = p.means.where(cat.is_pollutant())
    reporting = pollutant_means.groupBy("hour_start", "customer_id").agg(
        F.countDistinct("device_no").alias("n_reporting")
    )
    out = reporting.join(expected, "customer_id", "left")
    n_exp = F.coalesce("n_expected", F.lit(0)).cast("long")
    n_rep = F.coalesce("n_reporting", F.lit(0)).cast("long")
    return out.select(
        "hour_start",
        "customer_id",
        n_exp.alias("n_expected"),
        n_rep.alias("n_reporting"),
        F.when(n_exp > 0, n_rep / n_exp).alias("share"),
    )


def device_hour_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How completely each device reported each metric in each hour.

    A device-hour has few signals and at most 3,600 seconds, so their sets are
    built while the readings are combined before the shuffle; distinct counts
    would copy every reading for each of them.
    """
    t = EmissionPipeline(spark, base_dir).tagged.where(F.col("in_window") & F.col("device_no").isNotNull())
    return t.groupBy("hour_start", "device_no", "metric").agg(
        F.size(F.collect_set("signal_no")).cast("long").alias("n_signals"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count("value").alias("n_values"),
        F.size(F.collect_set("ts")).cast("long").alias("n_seconds"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def device_hour_means_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per device-hour with the pooled mean of each metric side by side."""
    t = EmissionPipeline(spark, base_dir).tagged.where(F.col("in_window") & F.col("device_no").isNotNull())
    return t.groupBy("hour_start", "device_no").agg(
        *[F.avg(F.when(F.col("metric") == m, F.col("value"))).alias(f"{m}_mean") for m in POLLUTANTS],
        F.avg(F.when(F.col("metric") == FLOW_METRIC, F.col("value"))).alias("flow_mean"),
    )


def concentration_limit_exceedances(
    spark: SparkSession, base_dir: str, limits: dict | None = None, cfg: EmissionConfig = DEFAULT
) -> DataFrame:
    """Device-hours whose mean pollutant concentration is above its limit."""
    return exceedances(EmissionPipeline(spark, base_dir, cfg).means, limits or dict(cfg.limits))


def exceedances(means: DataFrame, limits: dict) -> DataFrame:
    """Pollutant mean rows with a device whose mean is strictly above the metric's limit."""
    limit = None
    for metric, value in limits.items():
        limit = (F.when if limit is None else limit.when)(F.col("metric") == metric, F.lit(float(value)))
    return (
        means.where(F.col("device_no").isNotNull())
        .withColumn("limit_value", limit)
        .where(F.col("mean_value") > F.col("limit_value"))
        .select(
            "hour_start",
            "device_no",
            "customer_id",
            "metric",
            "mean_value",
            "limit_value",
            (F.col("mean_value") / F.col("limit_value")).alias("ratio"),
        )
    )


def missing_flow_device_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pollutant device-hours forced to zero emission, with the reason."""
    p = EmissionPipeline(spark, base_dir)
    flow_devices = (
        cat.usable_catalog(p.catalog)
        .where(F.col("metric") == FLOW_METRIC)
        .select("device_no")
        .distinct()
        .withColumn("has_flow_signal", F.lit(True))
    )
    rows = p.with_flow.where(F.col("flow_mean").isNull() | F.col("mean_value").isNull())
    reason = (
        F.when(F.col("device_no").isNull(), "no_device")
        .when(F.col("has_flow_signal").isNull(), "no_flow_signal")
        .when(F.col("flow_mean").isNull(), "no_flow_reading")
        .otherwise("no_value")
    )
    return rows.join(p._bounded(flow_devices, p.pair_bound), "device_no", "left").select(
        "hour_start", "device_no", "customer_id", "metric", reason.alias("reason")
    )


def device_flow_gaps(spark: SparkSession, base_dir: str, min_minutes: int = 30) -> DataFrame:
    """Device-hours with pollutant readings whose gas flow was reported in fewer than ``min_minutes`` minutes.

    The minutes of an hour are the bits of one number, so readings are combined
    before the only shuffle, in one pass over them.
    """
    p = EmissionPipeline(spark, base_dir)
    is_flow = F.col("metric") == FLOW_METRIC
    minute = F.pmod(F.floor(F.unix_seconds("ts") / 60), F.lit(60)).cast("int")
    hours = (
        p.tagged.where(F.col("in_window") & F.col("device_no").isNotNull())
        .groupBy("hour_start", "device_no")
        .agg(F.coalesce(F.bit_or(F.when(is_flow, F.call_function("shiftleft", F.lit(1).cast("long"), minute))), F.lit(0)).alias("minutes"), F.bool_or(~is_flow).alias("measured"))
        .where("measured")
    )
    gaps = F.split(F.lpad(F.bin("minutes"), 60, "0"), "1")
    flow_signals = cat.usable_catalog(p.catalog).where(is_flow).groupBy("device_no").agg(F.count_distinct("signal_no").alias("n_flow_signals"))
    return (
        hours.withColumn("flow_minutes", F.bit_count("minutes").cast("long"))
        .where(F.col("flow_minutes") < min_minutes)
        .join(p._bounded(flow_signals, p.pair_bound), "device_no", "left")
        .select(
            "hour_start", "device_no", F.coalesce("n_flow_signals", F.lit(0)).alias("n_flow_signals"), "flow_minutes",
            F.array_max(F.transform(gaps, F.length)).cast("long").alias("longest_gap_min"),
        )
    )


def unmapped_signal_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of usable pollutant signals with no device, booked under a placeholder device.

    The placeholder device's hourly mean rows are exactly these groups of
    tagged readings, so one aggregation gives the mean, the counts and the
    distinct signals.
    """
    t = EmissionPipeline(spark, base_dir).tagged.where(
        F.col("in_window") & F.col("device_no").isNull() & cat.is_pollutant()
    )
    return t.groupBy("hour_start", "customer_id", "metric").agg(
        F.countDistinct("signal_no").alias("n_signals"),
        F.count(F.lit(1)).alias("n_readings"),
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
    )


def approx_reading_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of each device's daily readings per metric.

    ``percentile_approx`` keeps a mergeable sketch per group, so no group is
    ever sorted or collected whole; its rank error is at most n / accuracy.
    """
    t = EmissionPipeline(spark, base_dir).tagged.where(
        F.col("in_window") & F.col("device_no").isNotNull() & F.col("value").isNotNull()
    )
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (
        t.groupBy(utc_date("ts").alias("day"), "device_no", "metric")
        .agg(
            F.count(F.lit(1)).alias("n_values"),
            q.alias("q"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .select(
            "day",
            "device_no",
            "metric",
            "n_values",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            "min_value",
            "max_value",
        )
    )


def device_online_sessions(spark: SparkSession, base_dir: str, pause_seconds: int = 1800) -> DataFrame:
    """Periods in which a device kept reporting, split where readings pause for longer than ``pause_seconds``.

    The base is one row per (device, second, signal), checkpointed once so the
    readings are read a single time. The ordered scan runs per (device, UTC
    day), at most 86,400 seconds times the device's signals, so no task holds
    a device's whole history. Days are stitched with small per-day summaries:
    a day's first second looks back to the previous reporting day's last
    second, and seconds before a day's first session start inherit the last
    start of an earlier day.
    """
    work_root(spark)
    t = EmissionPipeline(spark, base_dir).tagged.where(F.col("device_no").isNotNull())
    base = (
        t.groupBy("device_no", "ts", "signal_no")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("day", utc_date("ts"))
        .checkpoint(eager=True)
    )
    # Ties on a second come after its first row and see a gap of zero.
    in_day = Window.partitionBy("device_no", "day").orderBy("ts", "signal_no")
    by_day = Window.partitionBy("device_no").orderBy("day")
    days = base.groupBy("device_no", "day").agg(F.min("ts").alias("day_first"), F.max("ts").alias("day_last"))
    days = days.withColumn("prev_day_last", F.lag("day_last").over(by_day))
    rows = base.withColumn("prev_ts", F.lag("ts").over(in_day)).join(
        days.select("device_no", "day", "prev_day_last"), ["device_no", "day"]
    )
    prev = F.coalesce(F.col("prev_ts"), F.col("prev_day_last"))
    gap = F.unix_seconds("ts") - F.unix_seconds(prev)
    rows = rows.withColumn("is_start", prev.isNull() | (gap > pause_seconds))
    rows = rows.withColumn(
        "start_in_day",
        F.last(F.when(F.col("is_start"), F.col("ts")), ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0)),
    )
    day_starts = rows.groupBy("device_no", "day").agg(F.max(F.when(F.col("is_start"), F.col("ts"))).alias("day_last_start"))
    carried = day_starts.withColumn(
        "carried_start",
        F.last("day_last_start", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
    ).select("device_no", "day", "carried_start")
    sessions = rows.join(carried, ["device_no", "day"]).withColumn(
        "session_start", F.coalesce("start_in_day", "carried_start")
    )
    return sessions.groupBy("device_no", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.sum("n").cast("long").alias("n_readings"),
        F.countDistinct("signal_no").alias("n_signals"),
    )


# --- reference SQL --------------------------------------------------------------------------------

_CORE = (CATALOG_CTES, READING_CTES, EMISSION_CTES)
_DAY = "DATE '1970-01-01' + CAST(epoch_us({c}) // 86400000000 AS INTEGER)"

DAILY_CUSTOMER_EMISSIONS_SQL = with_ctes(
    *_CORE,
    select=f"""SELECT {_DAY.format(c='hour_start')} AS day, customer_id, sum(so2_emission) AS so2_emission,
  sum(nox_emission) AS nox_emission, sum(tdc_emission) AS tdc_emission, count(*) AS n_hours
FROM factory_rep GROUP BY ALL""",
)
MONTHLY_BRANCH_EMISSIONS_SQL = with_ctes(
    *_CORE,
    select=f"""SELECT CAST(date_trunc('month', {_DAY.format(c='hour_start')}) AS DATE) AS month, customer_id, branch_factory,
  sum(so2_emission) AS so2_emission, sum(nox_emission) AS nox_emission, sum(tdc_emission) AS tdc_emission,
  count(*) AS n_hours
FROM branch_rep GROUP BY ALL""",
)
CUMULATIVE_CUSTOMER_EMISSIONS_SQL = with_ctes(
    *_CORE,
    select="""SELECT hour_start, customer_id,
  sum(so2_emission) OVER w AS so2_cum, sum(nox_emission) OVER w AS nox_cum, sum(tdc_emission) OVER w AS tdc_cum
FROM factory_rep WINDOW w AS (PARTITION BY customer_id ORDER BY hour_start ROWS UNBOUNDED PRECEDING)""",
)
EMISSION_CHANGE_VS_PREVIOUS_HOUR_SQL = with_ctes(
    *_CORE,
    select="""SELECT c.hour_start, c.customer_id, c.so2_emission, p.so2_emission AS prev_so2,
  c.so2_emission - p.so2_emission AS so2_delta, c.nox_emission, p.nox_emission AS prev_nox,
  c.nox_emission - p.nox_emission AS nox_delta
FROM factory_rep c LEFT JOIN factory_rep p
  ON p.customer_id = c.customer_id AND p.hour_start = c.hour_start - INTERVAL 1 HOUR""",
)
ROLLING_24H_DEVICE_EMISSIONS_SQL = with_ctes(
    *_CORE,
    select="""SELECT hour_start, device_no, sum(so2_emission) OVER w AS so2_24h, sum(nox_emission) OVER w AS nox_24h,
  sum(tdc_emission) OVER w AS tdc_24h, count(*) OVER w AS n_hours
FROM device_rep WHERE device_no IS NOT NULL
WINDOW w AS (PARTITION BY device_no ORDER BY hour_start RANGE BETWEEN INTERVAL 23 HOUR PRECEDING AND CURRENT ROW)""",
)
TOP_EMITTING_DEVICES_SQL = with_ctes(
    *_CORE,
    select=f"""SELECT * FROM (
  SELECT day, customer_id, CAST(row_number() OVER (PARTITION BY day, customer_id ORDER BY daily_so2 DESC, device_no) AS INTEGER) AS rank_no,
    device_no, daily_so2
  FROM (SELECT {_DAY.format(c='hour_start')} AS day, customer_id, device_no, sum(so2_emission) AS daily_so2
        FROM device_rep WHERE customer_id IS NOT NULL AND device_no IS NOT NULL GROUP BY ALL)
  WHERE daily_so2 IS NOT NULL) WHERE rank_no <= 3""",
)
BRANCH_SHARE_OF_FACTORY_SQL = with_ctes(
    *_CORE,
    select=f"""SELECT b.day, b.customer_id, b.branch_factory, b.metric, b.branch_total, f.factory_total,
  CASE WHEN f.factory_total <> 0 THEN b.branch_total / f.factory_total END AS share
FROM (SELECT {_DAY.format(c='hour_start')} AS day, customer_id, branch_factory, metric, sum(emission) AS branch_total
      FROM enriched WHERE branch_factory IS NOT NULL GROUP BY ALL) b
LEFT JOIN (SELECT {_DAY.format(c='hour_start')} AS day, customer_id, metric, sum(emission) AS factory_total
      FROM emis GROUP BY ALL) f ON b.day = f.day AND b.customer_id = f.customer_id AND b.metric = f.metric""",
)
FACTORY_BRANCH_RECONCILIATION_SQL = with_ctes(
    *_CORE,
    select="""SELECT f.hour_start, f.customer_id, f.metric, f.total, coalesce(b.t, 0.0) AS branch_total,
  coalesce(u.t, 0.0) AS unbranched_total,
  abs(f.total - coalesce(b.t, 0.0) - coalesce(u.t, 0.0)) <= 1e-6 AS balanced
FROM (SELECT hour_start, customer_id, metric, sum(emission) AS total FROM emis GROUP BY ALL) f
LEFT JOIN (SELECT hour_start, customer_id, metric, sum(emission) AS t FROM enriched WHERE branch_factory IS NOT NULL GROUP BY ALL) b
  USING (hour_start, customer_id, metric)
LEFT JOIN (SELECT hour_start, customer_id, metric, sum(emission) AS t FROM enriched WHERE branch_factory IS NULL GROUP BY ALL) u
  USING (hour_start, customer_id, metric)""",
)
CUSTOMER_HOUR_COMPLETENESS_SQL = with_ctes(
    *_CORE,
    select="""SELECT f.hour_start, f.customer_id, coalesce(e.n, 0) AS n_expected, coalesce(r.n, 0) AS n_reporting,
  CASE WHEN coalesce(e.n, 0) > 0 THEN coalesce(r.n, 0) / e.n END AS share
FROM factory_rep f
LEFT JOIN (SELECT customer_id, count(DISTINCT device_no) AS n FROM usable
           WHERE metric <> 'gasflow' AND device_no IS NOT NULL GROUP BY ALL) e ON e.customer_id = f.customer_id
LEFT JOIN (SELECT hour_start, customer_id, count(DISTINCT device_no) AS n FROM means
           WHERE metric <> 'gasflow' AND device_no IS NOT NULL GROUP BY ALL) r
  ON r.customer_id = f.customer_id AND r.hour_start = f.hour_start""",
)
DEVICE_HOUR_COVERAGE_SQL = with_ctes(
    *_CORE,
    select="""SELECT hour_start, device_no, metric, count(DISTINCT signal_no) AS n_signals, count(*) AS n_readings,
  count(value) AS n_values, count(DISTINCT ts) AS n_seconds, min(ts) AS first_ts, max(ts) AS last_ts
FROM tagged WHERE in_window AND device_no IS NOT NULL GROUP BY ALL""",
)
DEVICE_HOUR_MEANS_WIDE_SQL = with_ctes(
    *_CORE,
    select="""SELECT hour_start, device_no, avg(value) FILTER (WHERE metric = 'so2') AS so2_mean,
  avg(value) FILTER (WHERE metric = 'nox') AS nox_mean, avg(value) FILTER (WHERE metric = 'tdc') AS tdc_mean,
  avg(value) FILTER (WHERE metric = 'gasflow') AS flow_mean
FROM tagged WHERE in_window AND device_no IS NOT NULL GROUP BY ALL""",
)
CONCENTRATION_LIMIT_EXCEEDANCES_SQL = with_ctes(
    *_CORE,
    select="""SELECT hour_start, device_no, customer_id, metric, mean_value, limit_value, mean_value / limit_value AS ratio
FROM (SELECT *, CASE metric WHEN 'so2' THEN 35.0::DOUBLE WHEN 'nox' THEN 50.0::DOUBLE WHEN 'tdc' THEN 10.0::DOUBLE END AS limit_value
      FROM means WHERE device_no IS NOT NULL)
WHERE mean_value > limit_value""",
)
MISSING_FLOW_DEVICE_HOURS_SQL = with_ctes(
    *_CORE,
    select="""SELECT hour_start, device_no, customer_id, metric,
  CASE WHEN device_no IS NULL THEN 'no_device'
       WHEN device_no NOT IN (SELECT device_no FROM usable WHERE metric = 'gasflow') THEN 'no_flow_signal'
       WHEN flow_mean IS NULL THEN 'no_flow_reading' ELSE 'no_value' END AS reason
FROM with_flow WHERE flow_mean IS NULL OR mean_value IS NULL""",
)
UNMAPPED_SIGNAL_READINGS_SQL = with_ctes(
    *_CORE,
    select="""SELECT m.hour_start, m.customer_id, m.metric,
  (SELECT count(DISTINCT signal_no) FROM tagged t WHERE t.in_window AND t.device_no IS NULL
     AND t.hour_start = m.hour_start AND t.customer_id = m.customer_id AND t.metric = m.metric) AS n_signals,
  m.n_readings, m.n_values, m.mean_value
FROM means m WHERE m.device_no IS NULL AND m.metric <> 'gasflow'""",
)
DEVICE_ONLINE_SESSIONS_SQL = with_ctes(
    *_CORE,
    select="""SELECT device_no, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_readings,
  count(DISTINCT signal_no) AS n_signals
FROM (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch(ts) - epoch(prev_ts) > 1800 THEN 1 ELSE 0 END)
      OVER (PARTITION BY device_no ORDER BY ts, signal_no ROWS UNBOUNDED PRECEDING) AS session_no
  FROM (SELECT device_no, ts, signal_no, lag(ts) OVER (PARTITION BY device_no ORDER BY ts, signal_no) AS prev_ts
        FROM tagged WHERE device_no IS NOT NULL))
GROUP BY device_no, session_no""",
)


def late_rerun_changes(spark: SparkSession, base_dir: str, cfg: EmissionConfig = DEFAULT) -> DataFrame:
    """Report rows that a rerun of the late hours changes, before and after.

    An hour's first run only saw rows stored before its end plus the lateness
    allowance; the rerun sees every stored row. Both are computed for the hours
    that received usable rows later than that (and only for them), and the
    report rows are compared on their full key, NULL keys included. ``change``
    is 'added', 'removed' or 'changed'.
    """
    full = EmissionPipeline(spark, base_dir, cfg)
    late_hours = hours_to_recompute(spark, base_dir, cfg.lateness_seconds).select("hour_start")
    # Late hours are bounded by the time span, never by the readings: broadcast.
    hours_b = F.broadcast(late_hours.select(F.unix_seconds("hour_start").alias("h")))
    # Only the late hours' rows, written once: both the first-run and the rerun plan read them.
    work_root(spark)
    rows = (
        full.decoded.withColumn("h", F.unix_seconds(hour_start("ts")))
        .join(hours_b, "h", "left_semi")
        .drop("h")
        .checkpoint(eager=True)
    )
    on_time = rows.where(F.col("write_ts") < add_seconds(hour_start("ts"), 3600 + cfg.lateness_seconds))
    before = EmissionPipeline(spark, base_dir, cfg, decoded=on_time, catalog_sizes=full.catalog_sizes).reports
    after = EmissionPipeline(spark, base_dir, cfg, decoded=rows, catalog_sizes=full.catalog_sizes).reports
    keys = ["level", "hour_start", "customer_id", "branch_factory", "device_no"]
    b = before.select(*keys, *[F.col(c).alias(f"{c[:3]}_before") for c in EMISSION_COLUMNS], F.lit(True).alias("in_before"))
    a = after.select(*[F.col(k).alias(f"a_{k}") for k in keys], *[F.col(c).alias(f"{c[:3]}_after") for c in EMISSION_COLUMNS], F.lit(True).alias("in_after"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"a_{k}"))
        cond = c if cond is None else cond & c
    joined = b.join(a, cond, "full_outer")
    differs = None
    for p in ("so2", "nox", "tdc"):
        d = ~F.col(f"{p}_before").eqNullSafe(F.col(f"{p}_after"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("in_before").isNull(), "added").when(F.col("in_after").isNull(), "removed").otherwise("changed")
    )
    return joined.where(F.col("in_before").isNull() | F.col("in_after").isNull() | differs).select(
        *[F.coalesce(F.col(k), F.col(f"a_{k}")).alias(k) for k in keys],
        "so2_before", "so2_after", "nox_before", "nox_after", "tdc_before", "tdc_after",
        change.alias("change"),
    )

DEVICE_FLOW_GAPS_SQL = with_ctes(
    CATALOG_CTES,
    READING_CTES,
    EMISSION_CTES,
    select="""SELECT h.hour_start, h.device_no,
  (SELECT count(DISTINCT signal_no) FROM usable u WHERE u.device_no = h.device_no AND metric = 'gasflow') AS n_flow_signals,
  count(m.minute) FILTER (WHERE m.minute BETWEEN 0 AND 59) AS flow_minutes, max(m.gap) AS longest_gap_min
FROM (SELECT DISTINCT hour_start, device_no FROM tagged WHERE in_window AND device_no IS NOT NULL AND metric <> 'gasflow') h
JOIN (
  SELECT *, minute - lag(minute) OVER (PARTITION BY hour_start, device_no ORDER BY minute) - 1 AS gap FROM (
    SELECT DISTINCT hour_start, device_no, (epoch_us(ts) // 60000000) % 60 AS minute FROM tagged
    WHERE in_window AND device_no IS NOT NULL AND metric = 'gasflow'
    UNION ALL SELECT DISTINCT hour_start, device_no, unnest([-1, 60]) FROM tagged WHERE in_window AND device_no IS NOT NULL)
) m ON m.hour_start = h.hour_start AND m.device_no = h.device_no
GROUP BY h.hour_start, h.device_no HAVING count(m.minute) FILTER (WHERE m.minute BETWEEN 0 AND 59) < 30""",
)
