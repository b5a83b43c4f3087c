"""Emission operators: hourly means, emission mass and the three report levels.

The computation per hour:

    mean[m, device]     average of all usable readings of metric m on the device
    emission[p, device] round(mean[p, device] * mean[gasflow, device] / 1000, 4)
    branch[p]           sum of emission[p] per customer and branch
    factory[p]          sum of emission[p] per customer

Aggregation happens before any join with flow, so only device-hour rows travel
after the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwatch.config import DEFAULT, FLOW_METRIC, POLLUTANTS, EmissionConfig
from stackwatch.functions import round_half_even

MEAN_COLUMNS = ["hour_start", "device_no", "customer_id", "metric", "mean_value", "n_readings", "n_values"]


def pooled_customer() -> Column:
    """Customer of a reading's hourly mean: the signal's, but none for gas flow, which is pooled over customers."""
    return F.when(F.col("metric") == F.lit(FLOW_METRIC), F.lit(None).cast("long")).otherwise(F.col("customer_id"))


def hourly_mean(tagged: DataFrame) -> DataFrame:
    """Mean reading per hour, device, customer and metric over the averaged window.

    Every non-NULL value of every signal in the group counts once (zeros and
    negatives too); it is neither a mean of signal means nor time-weighted. Gas
    flow is pooled over customers (customer_id NULL); pollutants keep the
    signal's customer. Sum and count combine map-side before the shuffle.
    """
    return (
        tagged.where("in_window")
        .withColumn("customer_id", pooled_customer())
        .groupBy("hour_start", "device_no", "customer_id", "metric")
        .agg(
            F.sum("value").alias("value_sum"),
            F.count("value").alias("n_values"),
            F.count(F.lit(1)).alias("n_readings"),
        )
        .select(
            "hour_start",
            "device_no",
            "customer_id",
            "metric",
            F.try_divide(F.col("value_sum"), F.col("n_values")).alias("mean_value"),
            "n_readings",
            "n_values",
        )
    )


def attach_flow(means: DataFrame) -> DataFrame:
    """Pollutant means next to the device-hour's gas-flow mean.

    A window over (hour_start, device_no) reads the flow row of the same
    device-hour; it runs on aggregated rows only. There is one flow row per
    device-hour, so no pollutant row is ever multiplied. NULL devices get no flow.
    """
    w = Window.partitionBy("hour_start", "device_no")
    flow = F.max(F.when(F.col("metric") == F.lit(FLOW_METRIC), F.col("mean_value"))).over(w)
    return (
        means.withColumn("flow_mean", F.when(F.col("device_no").isNotNull(), flow))
        .where(F.col("metric").isin(list(POLLUTANTS)))
        .select("hour_start", "device_no", "customer_id", "metric", "mean_value", "flow_mean")
    )


def emission_of(mean: str, flow: str, cfg: EmissionConfig = DEFAULT) -> Column:
    """Rounded emission of a concentration mean and a flow mean; NULL if either is."""
    return round_half_even(F.col(mean) * F.col(flow) / F.lit(cfg.flow_divisor), cfg.decimals)


def emission_mass(with_flow: DataFrame, cfg: EmissionConfig = DEFAULT) -> DataFrame:
    """Concentration mean times flow mean over the divisor, rounded half-to-even.

    It is the product of the two means, rounded per device before any sum; 0
    when either mean is missing.
    """
    return with_flow.select(
        "hour_start",
        "device_no",
        "customer_id",
        "metric",
        F.coalesce(emission_of("mean_value", "flow_mean", cfg), F.lit(0.0)).alias("emission"),
    )


def enrich_device(emissions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Device name, branch and owner added to per-device emission rows.

    ``dimension`` has one row per device, so the row count never changes.
    """
    dims = dimension.select(
        "device_no", "device_name", "branch_factory", F.col("customer_id").alias("device_customer_id")
    )
    return emissions.join(dims, "device_no", "left").select(
        "hour_start",
        "device_no",
        "customer_id",
        "metric",
        "emission",
        "device_name",
        "branch_factory",
        "device_customer_id",
    )


def _pollutant_sums(value: str = "emission") -> list:
    return [F.sum(F.when(F.col("metric") == p, F.col(value))).alias(f"{p}_emission") for p in POLLUTANTS]


def device_report(emissions: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per device-hour with any pollutant row; the owner comes from the device table.

    Conditional sums play the part of a full outer join of the three pollutants
    and keep the NULL device (signals without device) as its own row.
    """
    owners = dimension.select("device_no", "customer_id")
    return (
        emissions.groupBy("hour_start", "device_no")
        .agg(*_pollutant_sums())
        .join(owners, "device_no", "left")
        .select("hour_start", "device_no", "so2_emission", "nox_emission", "tdc_emission", "customer_id")
    )


def branch_totals(enriched: DataFrame) -> DataFrame:
    """Sum of device emission per hour, customer (the signal's), branch and pollutant."""
    return (
        enriched.where(F.col("branch_factory").isNotNull())
        .groupBy("hour_start", "customer_id", "branch_factory", "metric")
        .agg(F.sum("emission").alias("total"))
    )


def factory_totals(emissions: DataFrame) -> DataFrame:
    """Sum of device emission per hour, customer and pollutant, over all devices."""
    return emissions.groupBy("hour_start", "customer_id", "metric").agg(F.sum("emission").alias("total"))


def branch_report(enriched: DataFrame) -> DataFrame:
    """Per hour, customer and branch: so2, nox and dust emission side by side."""
    return (
        enriched.where(F.col("branch_factory").isNotNull())
        .groupBy("hour_start", "customer_id", "branch_factory")
        .agg(*_pollutant_sums())
        .select("hour_start", "branch_factory", "so2_emission", "nox_emission", "tdc_emission", "customer_id")
    )


def factory_report(emissions: DataFrame) -> DataFrame:
    """Per hour and customer: so2, nox and dust emission side by side."""
    return (
        emissions.groupBy("hour_start", "customer_id")
        .agg(*_pollutant_sums())
        .select("hour_start", "customer_id", "so2_emission", "nox_emission", "tdc_emission")
    )


def combine_reports(device: DataFrame, branch: DataFrame, factory: DataFrame) -> DataFrame:
    """The three levels in one table; columns a level lacks are NULL."""
    null_s = F.lit(None).cast("string")
    cols = ["so2_emission", "nox_emission", "tdc_emission"]
    d = device.select(F.lit("device").alias("level"), "hour_start", "customer_id", null_s.alias("branch_factory"), "device_no", *cols)
    b = branch.select(F.lit("branch").alias("level"), "hour_start", "customer_id", "branch_factory", null_s.alias("device_no"), *cols)
    f = factory.select(F.lit("factory").alias("level"), "hour_start", "customer_id", null_s.alias("branch_factory"), null_s.alias("device_no"), *cols)
    return d.unionByName(b).unionByName(f)


def split_reports(combined: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Inverse of :func:`combine_reports`."""
    cols = ["so2_emission", "nox_emission", "tdc_emission"]
    lv = F.col("level")
    return (
        combined.where(lv == "device").select("hour_start", "device_no", *cols, "customer_id"),
        combined.where(lv == "branch").select("hour_start", "branch_factory", *cols, "customer_id"),
        combined.where(lv == "factory").select("hour_start", "customer_id", *cols),
    )
