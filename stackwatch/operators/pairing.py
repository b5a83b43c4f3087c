"""Pair readings of different metrics that were measured at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackwatch.config import DEFAULT, FLOW_METRIC, POLLUTANTS, EmissionConfig

#: Seconds of readings that one window holds.
STRETCH = 3600


def with_latest_flow(tagged: DataFrame, max_age: int = 60) -> DataFrame:
    """Pollutant readings with ``flow``, the device's latest gas flow, if it is at most ``max_age`` seconds old.

    Takes rows of `readings.tag_readings`. Readings and flows without a device
    or value are left out; several flow values of one second are averaged. A
    pollutant reading is never repeated.

    Both kinds are put in one order of time, so no pair of rows is ever
    compared. A device's time is cut into stretches of an hour, and a flow also
    goes to the stretches that it reaches into, so a device with very many
    readings is spread over many tasks.
    """
    rows = tagged.where("device_no is not null and value is not null").withColumn("second", F.unix_seconds("ts"))
    stretch = lambda second: F.floor(second / F.lit(STRETCH))
    flows = rows.where(F.col("metric") == FLOW_METRIC).groupBy("device_no", "second").agg(F.avg("value").alias("flow"))
    flows = flows.select("device_no", "second", "flow", F.explode(F.sequence(stretch(F.col("second")), stretch(F.col("second") + max_age))).alias("stretch"))
    readings = rows.where(F.col("metric").isin(*POLLUTANTS) & F.col("in_window")).withColumn("stretch", stretch(F.col("second")))
    latest = F.last(F.when(F.col("flow").isNotNull(), F.struct("second", "flow")), ignorenulls=True).over(
        Window.partitionBy("device_no", "stretch").orderBy("second").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = readings.unionByName(flows, allowMissingColumns=True).withColumn("latest", latest).where("metric is not null")
    return both.select(*tagged.columns, F.when(F.col("second") - F.col("latest.second") <= max_age, F.col("latest.flow")).alias("flow"))


def simultaneous_emission(tagged: DataFrame, max_age: int = 60, cfg: EmissionConfig = DEFAULT) -> DataFrame:
    """Per hour, device, customer and pollutant: readings, those with a flow, and the mean of concentration times flow over the divisor."""
    product = F.col("value") * F.col("flow") / F.lit(cfg.flow_divisor)
    return with_latest_flow(tagged, max_age).groupBy("hour_start", "device_no", "customer_id", "metric").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count("flow").alias("n_paired"), F.avg(product).alias("emission")
    )
