"""Emissions against what customers are permitted, and emissions that are doubtful: each job takes ``(spark, base_dir)``.

Yearly quotas, hourly concentration limits, emissions that are zero only for
lack of gas flow, and emissions inflated by absurd readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackwatch.config import DEFAULT, FLOW_METRIC, POLLUTANTS, EmissionConfig
from stackwatch.functions import utc_date, utc_month
from stackwatch.operators import catalog as cat
from stackwatch.operators import emissions as em
from stackwatch.operators import readings as rd
from stackwatch.plans.pipeline import CATALOG_CTES, EMISSION_CTES, READING_CTES, EmissionPipeline, with_ctes

_FINITE = "isnotnull({0}) and not isnan({0}) and abs({0}) < double('infinity')"


def customer_emission_quota(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's yearly emission per pollutant against its quota, with the hour in which the quota was crossed.

    Of several quotas for one year the smallest counts. Emissions have four
    decimal places, so they are summed as decimals: a total that just reaches
    its quota is not taken for a crossing. Absurd ones of 10^24 and more, which
    have no such places, are added as they are. The running total of a year is a
    window over at most 8,784 hourly rows.
    """
    p = EmissionPipeline(spark, base_dir)
    keys = ["customer_id", "pollutant", "year"]
    quotas = (
        p.table("emission_quotas")
        .where(F.col("pollutant").isin(*POLLUTANTS) & F.expr(_FINITE.format("quota")))
        .groupBy(*keys)
        .agg(F.min("quota").alias("quota"))
    )
    hours = p.factory_report.select(
        "hour_start", "customer_id", F.year(utc_date("hour_start")).alias("year"),
        F.explode(F.array(*[F.struct(F.lit(x).alias("pollutant"), F.col(f"{x}_emission").alias("emission")) for x in POLLUTANTS])).alias("e"),
    ).select("hour_start", "customer_id", "e.pollutant", "year", "e.emission", F.col("e.emission").try_cast("decimal(28,4)").alias("exact"))
    absurd = F.when(F.col("exact").isNull(), F.col("emission"))

    def total(over=lambda amount: amount):
        return F.coalesce(over(F.sum("exact")).cast("double"), F.lit(0.0)) + F.coalesce(over(F.sum(absurd)), F.lit(0.0))

    so_far = Window.partitionBy(*keys).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    running = hours.where("emission is not null").withColumn("total", total(lambda amount: amount.over(so_far)))
    rows = quotas.join(running, keys, "left").groupBy(*keys, "quota").agg(
        total().alias("emission"),
        F.min(F.when(F.col("total") > F.col("quota"), F.col("hour_start"))).alias("crossed_at"),
    )
    share = F.when(F.col("quota") != 0, F.col("emission") / F.col("quota"))
    return rows.select(*keys, "quota", "emission", share.alias("used_share"), "crossed_at")


def applying_limits(devices: DataFrame, limits: DataFrame) -> DataFrame:
    """The limit of each distinct ``(device_no, customer_id, metric, type_id)`` of ``devices``, NULL where none applies.

    A limit for the customer comes before one for all, then one for the device
    type before one for all types, then the smallest. Each device asks for the
    four keys that could apply to it, so this is a plain join on keys.
    """
    asked = [("customer_id", "type_id"), ("customer_id", None), (None, "type_id"), (None, None)]
    key = lambda c: (F.col(c) if c else F.lit(None)).cast("long")
    wanted = F.array(*[F.struct(F.lit(k).alias("place"), key(c).alias("for_customer"), key(t).alias("for_type")) for k, (c, t) in enumerate(asked)])
    smallest = (
        limits.where(F.expr(_FINITE.format("limit_value")))
        .groupBy("pollutant", F.col("customer_id").alias("limit_customer"), F.col("type_id").alias("limit_type"))
        .agg(F.min("limit_value").alias("limit_value"))
    )
    same = (
        (F.col("metric") == F.col("pollutant"))
        & F.col("wanted.for_customer").eqNullSafe(F.col("limit_customer"))
        & F.col("wanted.for_type").eqNullSafe(F.col("limit_type"))
    )
    return (
        devices.withColumn("wanted", F.explode(wanted))
        .join(smallest, same, "left")
        .groupBy("device_no", "customer_id", "metric")
        .agg(F.min_by("limit_value", F.when(F.col("limit_value").isNotNull(), F.col("wanted.place"))).alias("limit_value"))
    )


def limit_compliance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, device, customer and pollutant: hours measured, hours over the permitted concentration and the longest run of them.

    Limits are found once for each device of the catalog, not for each hour. One
    shuffle by month and device serves the runs and the sums: with the hours
    over the limit in order, hour number less row number is the same throughout
    a run.
    """
    p = EmissionPipeline(spark, base_dir)
    measured = cat.usable_catalog(p.catalog).where(cat.is_pollutant() & F.col("device_no").isNotNull())
    devices = measured.select("device_no", "customer_id", "metric").distinct().join(p.dimension_b.select("device_no", "type_id"), "device_no", "left")
    limits = p._bounded(applying_limits(devices, p.table("emission_limits")), p.pair_bound)

    keys = ["month", "device_no", "customer_id", "metric"]
    hours = (
        p.means.where(cat.is_pollutant() & F.col("device_no").isNotNull() & F.col("mean_value").isNotNull())
        .join(limits, ["device_no", "customer_id", "metric"], "left")
        .select(
            utc_month("hour_start").alias("month"), "device_no", "customer_id", "metric", "limit_value", "mean_value",
            F.floor(F.unix_seconds("hour_start") / 3600).alias("hour"),
            F.coalesce(F.col("mean_value") > F.col("limit_value"), F.lit(False)).alias("over"),
        )
    )
    in_order = Window.partitionBy(*keys).orderBy("over", "hour")
    runs = (
        hours.withColumn("run", F.when(F.col("over"), F.col("hour") - F.row_number().over(in_order)))
        .groupBy(*keys, "limit_value", "run")
        .agg(F.count(F.lit(1)).alias("n"), F.max("mean_value").alias("max_mean"))
    )
    n_over = F.when(F.col("run").isNotNull(), F.col("n")).otherwise(0)
    limited = F.col("limit_value").isNotNull()
    return (
        runs.groupBy(*keys, "limit_value")
        .agg(F.sum("n").alias("n_hours"), F.sum(n_over).alias("n_over"), F.max(n_over).alias("longest_over"), F.max("max_mean").alias("max_mean"))
        .select(*keys, "limit_value", "n_hours", F.when(limited, F.col("n_over")).alias("n_over"), F.when(limited, F.col("longest_over")).alias("longest_over"), "max_mean")
    )


def missing_flow_estimate(spark: SparkSession, base_dir: str, cfg: EmissionConfig = DEFAULT) -> DataFrame:
    """What the emissions reported as zero for lack of gas flow would be with the device's last known flow.

    The flow comes from the latest earlier hour that has one, however long ago;
    without any the estimate is NULL. The window runs over a device's hourly
    means, which grow with the time span and not with its readings.
    """
    p = EmissionPipeline(spark, base_dir, cfg)
    until_now = Window.partitionBy("device_no").orderBy(F.unix_seconds("hour_start")).rangeBetween(Window.unboundedPreceding, 0)
    known = F.when((F.col("metric") == FLOW_METRIC) & F.col("mean_value").isNotNull(), F.struct("hour_start", "mean_value"))
    rows = p.means.where(F.col("device_no").isNotNull()).withColumn("flow", F.max(known).over(until_now))
    missing = rows.where(cat.is_pollutant() & F.col("mean_value").isNotNull() & ~F.col("flow.hour_start").eqNullSafe(F.col("hour_start")))
    return missing.select(
        "hour_start", "device_no", "customer_id", "metric", "mean_value", F.col("flow.hour_start").alias("flow_hour"), F.col("flow.mean_value").alias("flow_used")
    ).withColumn("emission_estimate", em.emission_of("mean_value", "flow_used", cfg))


def spike_free_emissions(spark: SparkSession, base_dir: str, factor: float = 100.0, cfg: EmissionConfig = DEFAULT) -> DataFrame:
    """Emissions that single absurd readings have a part in, as reported and without those readings.

    A reading is absurd if it is more than ``factor`` times its signal's median
    of the day. A signal's day has at most 86,400 readings, one a second, so the
    exact median fits a task however busy the signal is. The means with and
    without the absurd readings come from one aggregation.
    """
    p = EmissionPipeline(spark, base_dir, cfg)
    day = Window.partitionBy("signal_no", utc_date("ts"))
    readings = p.usable_readings.withColumn("median", F.median("value").over(day))
    spike = F.coalesce((F.col("median") > 0) & (F.col("value") > F.col("median") * F.lit(float(factor))), F.lit(False))
    tagged = rd.tag_readings(readings.withColumn("spike", spike), p.usable, cfg, keep=("spike",)).where("in_window")

    is_flow = F.col("metric") == FLOW_METRIC
    means = tagged.groupBy("hour_start", "device_no", F.when(~is_flow, F.col("customer_id")).alias("customer_id"), "metric").agg(
        F.avg("value").alias("mean_value"), F.avg(F.when(~F.col("spike"), F.col("value"))).alias("clean_mean"), F.count_if("spike").alias("spikes")
    )
    device_hour = Window.partitionBy("hour_start", "device_no")
    flow = lambda c: F.max(F.when(is_flow & F.col("device_no").isNotNull(), F.col(c))).over(device_hour)
    rows = means.withColumns({"flow_mean": flow("mean_value"), "clean_flow": flow("clean_mean"), "flow_spikes": flow("spikes")})
    emission = lambda mean, flow_mean: F.coalesce(em.emission_of(mean, flow_mean, cfg), F.lit(0.0))
    return (
        rows.where(cat.is_pollutant())
        .withColumn("n_spikes", F.col("spikes") + F.coalesce("flow_spikes", F.lit(0)))
        .where("n_spikes > 0")
        .select(
            "hour_start", "device_no", "customer_id", "metric", "n_spikes",
            emission("mean_value", "flow_mean").alias("emission_reported"), emission("clean_mean", "clean_flow").alias("emission_cleaned"),
        )
    )


# --- reference SQL --------------------------------------------------------------------------------

_CORE = (CATALOG_CTES, READING_CTES, EMISSION_CTES)

CUSTOMER_EMISSION_QUOTA_SQL = with_ctes(
    *_CORE,
    """quotas AS (SELECT customer_id, pollutant, year, min(quota) AS quota FROM emission_quotas
  WHERE pollutant IN ('so2', 'nox', 'tdc') AND isfinite(quota) GROUP BY ALL),
hours AS (
  SELECT *, CAST(sum(e) OVER (PARTITION BY customer_id, pollutant, year ORDER BY hour_start) AS DOUBLE) AS total FROM (
    SELECT hour_start, customer_id, CAST(year(hour_start AT TIME ZONE 'UTC') AS INTEGER) AS year, left(pollutant, 3) AS pollutant, CAST(e AS DECIMAL(28, 4)) AS e
    FROM (UNPIVOT factory_rep ON so2_emission, nox_emission, tdc_emission INTO NAME pollutant VALUE e)))""",
    select="""SELECT customer_id, pollutant, year, quota, coalesce(CAST(sum(h.e) AS DOUBLE), 0) AS emission,
  CASE WHEN quota <> 0 THEN coalesce(CAST(sum(h.e) AS DOUBLE), 0) / quota END AS used_share,
  min(h.hour_start) FILTER (WHERE h.total > q.quota) AS crossed_at
FROM quotas q LEFT JOIN hours h USING (customer_id, pollutant, year) GROUP BY customer_id, pollutant, year, quota""",
)
LIMIT_COMPLIANCE_REPORT_SQL = with_ctes(
    *_CORE,
    """limited AS (
  SELECT m.*, CAST(date_trunc('month', m.hour_start AT TIME ZONE 'UTC') AS DATE) AS month,
    (SELECT min({'a': l.customer_id IS NULL, 'b': l.type_id IS NULL, 'v': l.limit_value}) FROM emission_limits l
     WHERE l.pollutant = m.metric AND isfinite(l.limit_value) AND (l.customer_id IS NULL OR l.customer_id = m.customer_id)
       AND (l.type_id IS NULL OR l.type_id = d.type_id)).v AS limit_value
  FROM means m LEFT JOIN dim d USING (device_no)
  WHERE m.metric <> 'gasflow' AND m.device_no IS NOT NULL AND m.mean_value IS NOT NULL),
runs AS (
  SELECT month, device_no, customer_id, metric, max(n) AS longest FROM (
    SELECT month, device_no, customer_id, metric, count(*) AS n FROM (
      SELECT *, epoch_us(hour_start) // 3600000000 - row_number() OVER (PARTITION BY month, device_no, customer_id, metric ORDER BY hour_start) AS run
      FROM limited WHERE mean_value > limit_value) GROUP BY month, device_no, customer_id, metric, run) GROUP BY ALL)""",
    select="""SELECT month, device_no, customer_id, metric, limit_value, count(*) AS n_hours,
  CASE WHEN limit_value IS NOT NULL THEN count(*) FILTER (WHERE mean_value > limit_value) END AS n_over,
  CASE WHEN limit_value IS NOT NULL THEN coalesce(any_value(longest), 0) END AS longest_over, max(mean_value) AS max_mean
FROM limited LEFT JOIN runs USING (month, device_no, customer_id, metric) GROUP BY month, device_no, customer_id, metric, limit_value""",
)
MISSING_FLOW_ESTIMATE_SQL = with_ctes(
    *_CORE,
    select="""SELECT w.hour_start, w.device_no, w.customer_id, w.metric, w.mean_value, f.hour_start AS flow_hour, f.mean_value AS flow_used,
  round_even(w.mean_value * f.mean_value / 1000.0 * 10000.0, 0) / 10000.0 AS emission_estimate
FROM with_flow w ASOF LEFT JOIN (SELECT * FROM means WHERE metric = 'gasflow' AND mean_value IS NOT NULL) f
  ON w.device_no = f.device_no AND w.hour_start > f.hour_start
WHERE w.device_no IS NOT NULL AND w.mean_value IS NOT NULL AND w.flow_mean IS NULL""",
)
SPIKE_FREE_EMISSIONS_SQL = with_ctes(
    *_CORE,
    """medians AS (SELECT signal_no, epoch_us(ts) // 86400000000 AS day, median(value) AS m FROM ingest GROUP BY ALL),
marked AS (
  SELECT t.* EXCLUDE (customer_id), CASE WHEN metric <> 'gasflow' THEN customer_id END AS customer_id, coalesce(m.m > 0 AND t.value > 100 * m.m, false) AS spike
  FROM tagged t JOIN medians m ON m.signal_no = t.signal_no AND m.day = epoch_us(t.ts) // 86400000000 WHERE in_window),
clean AS (
  SELECT hour_start, device_no, customer_id, metric, avg(value) FILTER (WHERE NOT spike) AS mean, count(*) FILTER (WHERE spike) AS n
  FROM marked GROUP BY ALL)""",
    select="""SELECT e.hour_start, e.device_no, e.customer_id, e.metric, c.n + coalesce(f.n, 0) AS n_spikes, e.emission AS emission_reported,
  coalesce(round_even(c.mean * f.mean / 1000.0 * 10000.0, 0) / 10000.0, 0.0) AS emission_cleaned
FROM emis e JOIN clean c ON c.hour_start = e.hour_start AND c.metric = e.metric AND c.customer_id = e.customer_id AND c.device_no IS NOT DISTINCT FROM e.device_no
LEFT JOIN clean f ON f.metric = 'gasflow' AND f.hour_start = e.hour_start AND f.device_no = e.device_no
WHERE c.n + coalesce(f.n, 0) > 0""",
)
