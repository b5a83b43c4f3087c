"""The emission plan over one folder of input tables.

:class:`EmissionPipeline` declares the whole computation lazily; each property
is a DataFrame built from the ones before it, and Spark runs only what an
action needs. The catalog side is broadcast behind a row-count check, so the
readings are shuffled once (to keep the newest version of each signal-second)
and after that only device-hour aggregates move.

    catalog --(checked broadcast)--+
    raw rows -> decode -> keep usable signals -> newest version -> tag
             -> hourly sums/counts -> flow beside pollutants -> emission
             -> device | branch | factory reports
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.config import DEFAULT, EmissionConfig
from stackwatch.operators import catalog as cat
from stackwatch.operators import emissions as em
from stackwatch.operators import readings as rd
from stackwatch.functions import add_seconds, hour_start
from stackwatch.session import work_root
from stackwatch.sources.tables import read_table


class EmissionPipeline:
    """Lazily built frames of the emission computation over ``base_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        cfg: EmissionConfig = DEFAULT,
        ts_range=None,
        decoded: DataFrame | None = None,
        catalog_sizes: dict[str, int] | None = None,
    ):
        """``ts_range`` = (start, stop) restricts the readings to ``start <= ts < stop``.

        The restriction applies right after decoding, before any shuffle, so an
        hourly run or a partial rerun only moves the rows of its hours.
        ``decoded`` replaces the decoded raw table, for example with the rows a
        stream has collected for the hours it closes. ``catalog_sizes`` reuses
        the catalog row counts of another plan over the same catalog.
        """
        self.spark = spark
        self.base_dir = base_dir
        self.cfg = cfg
        self.ts_range = ts_range
        self._decoded = decoded
        if catalog_sizes is not None:
            self.__dict__["catalog_sizes"] = catalog_sizes

    # --- inputs -------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def signals(self) -> DataFrame:
        return self.table("sensor_signals")

    @cached_property
    def links(self) -> DataFrame:
        return self.table("device_signal_links")

    @cached_property
    def devices(self) -> DataFrame:
        return self.table("monitor_devices")

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("exceed_cells")

    # --- catalog ------------------------------------------------------------
    @cached_property
    def dimension(self) -> DataFrame:
        return cat.device_dimension(self.devices)

    @cached_property
    def catalog_sizes(self) -> dict[str, int]:
        """Row counts of the three catalog tables, in one small job.

        They bound every derived catalog frame: the device dimension has at most
        one row per device row, and the signal-device pairs at most one row per
        signal plus one per link row.
        """
        counts = (
            self.signals.select(F.lit("signals").alias("t"))
            .unionByName(self.links.select(F.lit("links").alias("t")))
            .unionByName(self.devices.select(F.lit("devices").alias("t")))
            .groupBy("t")
            .count()
            .collect()
        )
        sizes = {"signals": 0, "links": 0, "devices": 0}
        sizes.update({r["t"]: r["count"] for r in counts})
        return sizes

    def _bounded(self, df: DataFrame, bound: int) -> DataFrame:
        return F.broadcast(df) if bound <= self.cfg.broadcast_max_rows else df

    @cached_property
    def dimension_b(self) -> DataFrame:
        """The device dimension, broadcast when the device table is within the bound."""
        return self._bounded(self.dimension, self.catalog_sizes["devices"])

    @cached_property
    def catalog(self) -> DataFrame:
        return cat.catalog_load(self.signals, self.links, self.devices, self.cfg)

    @cached_property
    def pair_bound(self) -> int:
        return self.catalog_sizes["signals"] + self.catalog_sizes["links"]

    @cached_property
    def usable(self) -> DataFrame:
        """Usable (signal, device, metric, customer) pairs, broadcast when small enough."""
        return self._bounded(cat.usable_catalog(self.catalog), self.pair_bound)

    @cached_property
    def usable_signal_ids(self) -> DataFrame:
        ids = cat.usable_catalog(self.catalog).select("signal_no").distinct()
        return self._bounded(ids, self.catalog_sizes["signals"])

    # --- readings -----------------------------------------------------------
    @cached_property
    def decoded(self) -> DataFrame:
        decoded = rd.decode_cells(self.raw) if self._decoded is None else self._decoded
        if self.ts_range is not None:
            start, stop = self.ts_range
            decoded = decoded.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(stop)))
        return decoded

    @cached_property
    def quarantine(self) -> DataFrame:
        return rd.reading_quarantine(self.raw)

    @cached_property
    def readings(self) -> DataFrame:
        """All clean current readings, catalog signals or not."""
        return rd.raw_reading_ingest(self.decoded)

    @cached_property
    def usable_readings(self) -> DataFrame:
        """Clean current readings of usable signals only.

        The semi join runs before the newest-version shuffle, so rows of inlet,
        auxiliary and unknown signals never cross the network.
        """
        rows = self.decoded.join(self.usable_signal_ids, "signal_no", "left_semi")
        return rd.raw_reading_ingest(rows)

    @cached_property
    def tagged(self) -> DataFrame:
        return rd.tag_readings(self.usable_readings, self.usable, self.cfg)

    # --- emissions ----------------------------------------------------------
    @cached_property
    def means(self) -> DataFrame:
        return em.hourly_mean(self.tagged)

    @cached_property
    def with_flow(self) -> DataFrame:
        return em.attach_flow(self.means)

    @cached_property
    def emissions(self) -> DataFrame:
        return em.emission_mass(self.with_flow, self.cfg)

    @cached_property
    def enriched(self) -> DataFrame:
        return em.enrich_device(self.emissions, self.dimension_b)

    @cached_property
    def device_report(self) -> DataFrame:
        return em.device_report(self.emissions, self.dimension_b)

    @cached_property
    def branch_report(self) -> DataFrame:
        return em.branch_report(self.enriched)

    @cached_property
    def factory_report(self) -> DataFrame:
        return em.factory_report(self.emissions)

    @cached_property
    def shared_emissions(self) -> DataFrame:
        """Emission rows written once to the checkpoint folder, for plans that need them several times.

        The three report levels branch after the emission step; without this
        each branch would scan and shuffle the readings again. The rows are
        device-hours, far fewer than the readings, and the checkpoint is
        reliable storage, so a lost executor does not recompute the readings.
        """
        work_root(self.spark)
        return em.emission_mass(em.attach_flow(self.shared_means), self.cfg).checkpoint(eager=True)

    @cached_property
    def shared_means(self) -> DataFrame:
        """Hourly means written once to the checkpoint folder, for plans that branch after them."""
        work_root(self.spark)
        return self.means.checkpoint(eager=True)

    @cached_property
    def reports(self) -> DataFrame:
        """All three report levels of every hour with readings, in one table."""
        e = self.shared_emissions
        enriched = em.enrich_device(e, self.dimension_b)
        return em.combine_reports(
            em.device_report(e, self.dimension_b), em.branch_report(enriched), em.factory_report(e)
        )

    def latest_hour(self, pollutants_only: bool = False):
        """Start of the newest hour with a usable reading in its averaged window, or None.

        Keeping the newest version of a signal-second never changes which
        signal-seconds exist, so this needs no shuffle of the readings: one
        map-side maximum over decoded rows of usable signals. With
        ``pollutants_only`` it is the newest hour of the device and factory
        reports, since every pollutant mean gives a report row.
        """
        ids = self.usable_signal_ids
        if pollutants_only:
            ids = self._bounded(
                cat.usable_catalog(self.catalog).where(cat.is_pollutant()).select("signal_no").distinct(),
                self.catalog_sizes["signals"],
            )
        rows = self.decoded.join(ids, "signal_no", "left_semi")
        hs = hour_start("ts")
        row = (
            rows.where(F.col("ts") < add_seconds(hs, self.cfg.window_seconds))
            .agg(F.max(F.unix_seconds(hs)).alias("h"))
            .collect()[0]
        )
        return None if row["h"] is None else datetime.fromtimestamp(row["h"], tz=timezone.utc)


# ---------------------------------------------------------------------------
# Reference SQL of the same plan, for tests against an independent engine
# (DuckDB, tables registered as views under their own names). Each constant is
# a list of common table expressions; queries append their final SELECT.
# ---------------------------------------------------------------------------

# Catalog: device dimension, distinct links, signal-device join, metric pairs.
CATALOG_CTES = r"""
dim AS (
  SELECT device_no, device_name, branch_factory, customer_id, type_id FROM (
    SELECT *, row_number() OVER (PARTITION BY device_no ORDER BY device_name ASC NULLS FIRST,
      branch_factory ASC NULLS FIRST, customer_id ASC NULLS FIRST, type_id ASC NULLS FIRST) AS rn
    FROM monitor_devices WHERE device_no IS NOT NULL) WHERE rn = 1
),
links AS (SELECT DISTINCT signal_no, device_no FROM device_signal_links),
sdj AS (
  SELECT s.signal_no, s.signal_name, s.customer_id, s.signal_type, s.category_id, l.device_no
  FROM sensor_signals s LEFT JOIN links l ON s.signal_no = l.signal_no
),
catalog AS (
  SELECT signal_no, device_no, metric, customer_id, outlet,
    outlet AND customer_id IS NOT NULL AND (metric <> 'gasflow' OR (device_no IS NOT NULL
      AND coalesce(device_type = 1539730750575002, false))) AS usable
  FROM (
    SELECT j.signal_no, j.device_no, j.customer_id, d.type_id AS device_type,
      CASE j.category_id WHEN 17 THEN 'so2' WHEN 18 THEN 'nox' WHEN 19 THEN 'tdc' ELSE 'gasflow' END AS metric,
      NOT (coalesce(contains(j.signal_name, '进口'), false) OR coalesce(contains(j.signal_name, '入口'), false)) AS outlet
    FROM sdj j LEFT JOIN dim d ON j.device_no = d.device_no
    WHERE j.category_id IN (17, 18, 19, 113))
),
usable AS (SELECT signal_no, device_no, metric, customer_id FROM catalog WHERE usable)
"""

# Readings: decode keys, newest version per signal-second, parse values.
READING_CTES = r"""
decoded AS (
  SELECT left(row_key, length(row_key) - 10) AS signal_no,
    to_timestamp(CAST(right(row_key, 10) AS BIGINT)) AS ts,
    cells['f1:val'] AS val_text, cells['f1:flag'] AS flag, write_ts
  FROM exceed_cells
  WHERE length(row_key) >= 11 AND regexp_full_match(right(row_key, 10), '[0-9]{10}')
),
newest AS (
  SELECT signal_no, ts, val_text, flag, write_ts, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY signal_no, ts
        ORDER BY write_ts DESC, val_text DESC NULLS LAST, flag DESC NULLS LAST) AS rn,
      count(*) OVER (PARTITION BY signal_no, ts) AS n_versions
    FROM decoded) WHERE rn = 1
),
ingest AS (
  SELECT signal_no, ts,
    CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END AS value,
    val_text, flag, write_ts, n_versions
  FROM (SELECT *, regexp_replace(val_text, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS t FROM newest)
)
"""

# Emissions: tag, hourly means, flow, emission mass, enrichment.
EMISSION_CTES = r"""
tagged AS (
  SELECT i.signal_no, i.ts, to_timestamp((epoch_us(i.ts) // 3600000000) * 3600) AS hour_start,
    i.ts < to_timestamp((epoch_us(i.ts) // 3600000000) * 3600 + 3599) AS in_window,
    u.device_no, u.customer_id, u.metric, i.value
  FROM ingest i JOIN usable u ON i.signal_no = u.signal_no
),
means AS (
  SELECT hour_start, device_no, CASE WHEN metric = 'gasflow' THEN NULL ELSE customer_id END AS customer_id,
    metric, avg(value) AS mean_value, count(*) AS n_readings, count(value) AS n_values
  FROM tagged WHERE in_window
  GROUP BY hour_start, device_no, CASE WHEN metric = 'gasflow' THEN NULL ELSE customer_id END, metric
),
with_flow AS (
  SELECT m.hour_start, m.device_no, m.customer_id, m.metric, m.mean_value, f.mean_value AS flow_mean
  FROM means m LEFT JOIN (SELECT hour_start, device_no, mean_value FROM means WHERE metric = 'gasflow') f
    ON m.hour_start = f.hour_start AND m.device_no = f.device_no
  WHERE m.metric <> 'gasflow'
),
emis AS (
  SELECT hour_start, device_no, customer_id, metric,
    coalesce(round_even(mean_value * flow_mean / 1000.0 * 10000.0, 0) / 10000.0, 0.0) AS emission
  FROM with_flow
),
enriched AS (
  SELECT e.*, d.device_name, d.branch_factory, d.customer_id AS device_customer_id
  FROM emis e LEFT JOIN dim d ON e.device_no = d.device_no
),
device_rep AS (
  SELECT r.hour_start, r.device_no, r.so2_emission, r.nox_emission, r.tdc_emission, d.customer_id
  FROM (SELECT hour_start, device_no,
      sum(emission) FILTER (WHERE metric = 'so2') AS so2_emission,
      sum(emission) FILTER (WHERE metric = 'nox') AS nox_emission,
      sum(emission) FILTER (WHERE metric = 'tdc') AS tdc_emission
    FROM emis GROUP BY hour_start, device_no) r LEFT JOIN dim d ON r.device_no = d.device_no
),
branch_rep AS (
  SELECT hour_start, branch_factory,
    sum(emission) FILTER (WHERE metric = 'so2') AS so2_emission,
    sum(emission) FILTER (WHERE metric = 'nox') AS nox_emission,
    sum(emission) FILTER (WHERE metric = 'tdc') AS tdc_emission, customer_id
  FROM enriched WHERE branch_factory IS NOT NULL GROUP BY hour_start, customer_id, branch_factory
),
factory_rep AS (
  SELECT hour_start, customer_id,
    sum(emission) FILTER (WHERE metric = 'so2') AS so2_emission,
    sum(emission) FILTER (WHERE metric = 'nox') AS nox_emission,
    sum(emission) FILTER (WHERE metric = 'tdc') AS tdc_emission
  FROM emis GROUP BY hour_start, customer_id
),
reports AS (
  SELECT 'device' AS level, hour_start, customer_id, CAST(NULL AS VARCHAR) AS branch_factory, device_no,
    so2_emission, nox_emission, tdc_emission FROM device_rep
  UNION ALL
  SELECT 'branch', hour_start, customer_id, branch_factory, NULL, so2_emission, nox_emission, tdc_emission FROM branch_rep
  UNION ALL
  SELECT 'factory', hour_start, customer_id, NULL, NULL, so2_emission, nox_emission, tdc_emission FROM factory_rep
)
"""


def with_ctes(*parts: str, select: str) -> str:
    """Join CTE lists and a final SELECT into one statement."""
    return "WITH " + ",".join(p.strip() for p in parts) + "\n" + select
