"""Declared schemas of the input tables and of the published reports.

Inputs are always read with these schemas, never with inferred ones, so a
change in the upstream export fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

SENSOR_SIGNALS = T.StructType(
    [
        T.StructField("signal_no", T.StringType()),
        T.StructField("signal_name", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("signal_type", T.IntegerType()),
        T.StructField("category_id", T.IntegerType()),
    ]
)

DEVICE_SIGNAL_LINKS = T.StructType(
    [
        T.StructField("signal_no", T.StringType()),
        T.StructField("device_no", T.StringType()),
    ]
)

MONITOR_DEVICES = T.StructType(
    [
        T.StructField("device_no", T.StringType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("branch_factory", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("type_id", T.LongType()),
    ]
)

EXCEED_CELLS = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
        T.StructField("write_ts", T.TimestampType()),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("customer_ref", T.StringType()),
    ]
)

SCHEDULER_TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("worker", T.StringType()),
        T.StructField("fired_at", T.TimestampType()),
    ]
)

EMISSION_QUOTAS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("pollutant", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quota", T.DoubleType()),
    ]
)

EMISSION_LIMITS = T.StructType(
    [
        T.StructField("pollutant", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("type_id", T.LongType()),
        T.StructField("limit_value", T.DoubleType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "sensor_signals": SENSOR_SIGNALS,
    "device_signal_links": DEVICE_SIGNAL_LINKS,
    "monitor_devices": MONITOR_DEVICES,
    "exceed_cells": EXCEED_CELLS,
    "api_requests": API_REQUESTS,
    "scheduler_ticks": SCHEDULER_TICKS,
    "emission_quotas": EMISSION_QUOTAS,
    "emission_limits": EMISSION_LIMITS,
}

READINGS = T.StructType(
    [
        T.StructField("signal_no", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("val_text", T.StringType()),
        T.StructField("flag", T.StringType()),
        T.StructField("write_ts", T.TimestampType()),
    ]
)

# Columns of the combined report table: one row per report row of any level.
REPORT_COLUMNS = [
    "level",
    "hour_start",
    "customer_id",
    "branch_factory",
    "device_no",
    "so2_emission",
    "nox_emission",
    "tdc_emission",
]
DEVICE_REPORT_COLUMNS = ["hour_start", "device_no", "so2_emission", "nox_emission", "tdc_emission", "customer_id"]
BRANCH_REPORT_COLUMNS = ["hour_start", "branch_factory", "so2_emission", "nox_emission", "tdc_emission", "customer_id"]
FACTORY_REPORT_COLUMNS = ["hour_start", "customer_id", "so2_emission", "nox_emission", "tdc_emission"]
