"""Catalog operators: which signal feeds which metric of which device and customer.

The catalog (signals, the signal-device link table and devices) is small next
to the readings, but it is dirty: repeated and conflicting rows, NULL keys and
names. These operators clean it once so every report sees one consistent view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.config import DEFAULT, FLOW_METRIC, POLLUTANTS, EmissionConfig
from stackwatch.functions import inlet_name, metric_of_category

SIGNAL_COLUMNS = ["signal_no", "signal_name", "customer_id", "signal_type", "category_id"]
DEVICE_COLUMNS = ["device_no", "device_name", "branch_factory", "customer_id", "type_id"]


def signals_by_category(signals: DataFrame, cfg: EmissionConfig = DEFAULT) -> DataFrame:
    """Signals of the four measured metrics, with the metric name."""
    return signals.where(F.col("category_id").isin(cfg.categories)).withColumn(
        "metric", metric_of_category("category_id", cfg.metric_by_category)
    )


def exclude_inlet_signals(metric_signals: DataFrame, cfg: EmissionConfig = DEFAULT) -> DataFrame:
    """Drop inlet signals (name contains an inlet marker); NULL names stay."""
    return metric_signals.where(~inlet_name("signal_name", cfg.inlet_markers))


def device_dimension(devices: DataFrame) -> DataFrame:
    """One row per ``device_no``: the smallest of its rows.

    Rows are ordered by (device_name, branch_factory, customer_id, type_id) with
    NULL first and strings in binary order, so a repeated or conflicting device
    always resolves to the same row. ``min`` over a struct is a map-side
    combinable aggregate, so a device repeated many times costs one partial row
    per input partition.
    """
    chosen = F.min(F.struct(*[F.col(c) for c in DEVICE_COLUMNS[1:]])).alias("row")
    return (
        devices.where(F.col("device_no").isNotNull())
        .groupBy("device_no")
        .agg(chosen)
        .select("device_no", *[F.col(f"row.{c}").alias(c) for c in DEVICE_COLUMNS[1:]])
    )


def distinct_links(links: DataFrame) -> DataFrame:
    """Link rows made unique; a repeated link must not double a signal's weight."""
    return links.select("signal_no", "device_no").distinct()


def signal_device_join(signals: DataFrame, links: DataFrame) -> DataFrame:
    """Signals with the devices they are linked to; unlinked signals keep one row with NULL device."""
    return signals.select(*SIGNAL_COLUMNS).join(distinct_links(links), "signal_no", "left")


def flow_signal_semi_join(joined: DataFrame, dimension: DataFrame, cfg: EmissionConfig = DEFAULT) -> DataFrame:
    """Gas-flow links kept only on devices of the flow-carrying type."""
    flow_devices = dimension.where(F.col("type_id") == F.lit(cfg.flow_device_type)).select("device_no")
    flow_category = [c for c, m in cfg.metric_by_category if m == FLOW_METRIC]
    return (
        joined.where(F.col("category_id").isin(flow_category) & F.col("device_no").isNotNull())
        .join(flow_devices, "device_no", "left_semi")
        .select("signal_no", "signal_name", "customer_id", "device_no")
    )


def catalog_load(
    signals: DataFrame, links: DataFrame, devices: DataFrame, cfg: EmissionConfig = DEFAULT
) -> DataFrame:
    """Resolve every metric signal-device pair and whether the reports use it.

    ``outlet`` is false for inlet signals. ``usable`` needs an outlet signal with
    a customer; gas flow additionally needs a known device of the flow type.
    Pollutant signals on other device types, unknown devices or no device stay
    usable (they report zero emission).
    """
    dimension = device_dimension(devices).select("device_no", F.col("type_id").alias("device_type"))
    joined = signal_device_join(signals_by_category(signals, cfg).drop("metric"), links)
    tagged = joined.withColumn("metric", metric_of_category("category_id", cfg.metric_by_category)).join(
        dimension, "device_no", "left"
    )
    outlet = ~inlet_name("signal_name", cfg.inlet_markers)
    flow_ok = F.col("device_no").isNotNull() & F.coalesce(
        F.col("device_type") == F.lit(cfg.flow_device_type), F.lit(False)
    )
    usable = outlet & F.col("customer_id").isNotNull() & ((F.col("metric") != F.lit(FLOW_METRIC)) | flow_ok)
    return tagged.select(
        "signal_no",
        "device_no",
        "metric",
        "customer_id",
        outlet.alias("outlet"),
        usable.alias("usable"),
    )


def usable_catalog(catalog: DataFrame) -> DataFrame:
    """The signal-device pairs the reports read."""
    return catalog.where("usable").select("signal_no", "device_no", "metric", "customer_id")


def distinct_customers(catalog: DataFrame) -> DataFrame:
    """Customers with usable signals of each metric, and how many signals."""
    return (
        usable_catalog(catalog)
        .groupBy("metric", "customer_id")
        .agg(F.countDistinct("signal_no").alias("n_signals"))
    )


def is_pollutant(metric: str = "metric") -> F.Column:
    return F.col(metric).isin(list(POLLUTANTS))
