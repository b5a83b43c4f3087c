"""Jobs that hand data over or check where it belongs: one customer's data apart from the others', and what a signal measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwatch import schemas
from stackwatch.config import ROW_KEY_TIME_DIGITS
from stackwatch.functions import row_key_time_ok
from stackwatch.operators import identification
from stackwatch.plans.pipeline import READING_CTES, EmissionPipeline, with_ctes
from stackwatch.plans.report_jobs import checked_reference
from stackwatch.session import run_folder, work_root

#: Partition column of the exported tables; null for rows that belong to no customer.
OWNER = "owner"
#: Exported tables with the column that their rows are spread and sorted by.
EXPORTED = {
    "sensor_signals": "signal_no",
    "device_signal_links": "signal_no",
    "monitor_devices": "device_no",
    "exceed_cells": "row_key",
    "api_requests": "request_id",
    "emission_quotas": "year",
    "emission_limits": "pollutant",
}


def with_owner(p: EmissionPipeline) -> dict[str, DataFrame]:
    """Every row of the exported tables, unchanged, with the customer it belongs to.

    Catalog, quota and limit rows name their customer. Links and readings belong
    to the customer of their signal, if the id matches exactly; malformed
    readings to none. A request belongs to the customer it asks for, if a table
    knows that one.
    """
    named = {name: p.table(name) for name in ("sensor_signals", "monitor_devices", "emission_quotas", "emission_limits")}
    known = None
    for table in named.values():
        ids = table.select(F.col("customer_id").alias(OWNER)).where("owner is not null")
        known = ids if known is None else known.unionByName(ids)
    owners = p._bounded(p.signals.groupBy("signal_no").agg(F.min("customer_id").alias(OWNER)), p.catalog_sizes["signals"])
    signal = F.when(row_key_time_ok("row_key", ROW_KEY_TIME_DIGITS), F.expr(f"left(row_key, length(row_key) - {ROW_KEY_TIME_DIGITS})"))
    readings = p.raw.withColumn("signal_no", signal).join(owners, "signal_no", "left").drop("signal_no")
    requests = p.table("api_requests").withColumn("asked", checked_reference("customer_ref"))
    requests = requests.join(known.distinct(), F.col("asked") == F.col(OWNER), "left").drop("asked")
    return {name: table.withColumn(OWNER, F.col("customer_id")) for name, table in named.items()} | {
        "device_signal_links": p.links.join(owners, "signal_no", "left"), "exceed_cells": readings, "api_requests": requests
    }


def export_by_customer(spark: SparkSession, base_dir: str, output: str) -> None:
    """Write all tables under ``output``, one folder for each table and customer; a table that is already there is an error.

    Rows are dealt out by ranges of customer and key, so one with very many rows is written by several tasks.
    """
    for name, table in with_owner(EmissionPipeline(spark, base_dir)).items():
        table.repartitionByRange(OWNER, EXPORTED[name]).sortWithinPartitions(OWNER, EXPORTED[name]).write.partitionBy(OWNER).parquet(f"{output}/{name}")


def read_exported(spark: SparkSession, output: str, table: str, customer_id: int | None = None) -> DataFrame:
    """A customer's rows of an exported table, or those without customer; only their files are read."""
    owner = F.lit(customer_id).cast("long")
    return _exported(spark, output, table).where(F.col(OWNER).isNull() if customer_id is None else F.col(OWNER) == owner).drop(OWNER)


def _exported(spark: SparkSession, output: str, table: str) -> DataFrame:
    schema = T.StructType([*schemas.TABLES[table].fields, T.StructField(OWNER, T.LongType())])
    return spark.read.schema(schema).parquet(f"{output}/{table}")


def customer_data_export(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write every table split by customer, and count what each customer got.

    ``output`` is a new folder; by default one is made for the run.
    """
    root = output or run_folder(spark, "customer-export")
    export_by_customer(spark, base_dir, root)
    counts = None
    for name in EXPORTED:
        rows = _exported(spark, root, name).groupBy(F.lit(name).alias("table_name"), F.col(OWNER).alias("customer_id")).agg(F.count(F.lit(1)).alias("n_rows"))
        counts = rows if counts is None else counts.unionByName(rows)
    return counts


def signal_category_check(spark: SparkSession, base_dir: str, min_values: int = 50) -> DataFrame:
    """What each signal measures by its readings, beside its category in the catalog."""
    work_root(spark)
    p = EmissionPipeline(spark, base_dir)
    return identification.guess_categories(p.readings, p.signals, min_values)


CUSTOMER_DATA_EXPORT_SQL = with_ctes(
    READING_CTES,
    select=r""", owners AS (SELECT signal_no, min(customer_id) AS c FROM sensor_signals GROUP BY signal_no
), known AS (
  SELECT customer_id AS c FROM sensor_signals UNION SELECT customer_id FROM monitor_devices
  UNION SELECT customer_id FROM emission_quotas UNION SELECT customer_id FROM emission_limits
), every AS (
  SELECT 'sensor_signals' AS t, customer_id AS c FROM sensor_signals
  UNION ALL SELECT 'monitor_devices', customer_id FROM monitor_devices
  UNION ALL SELECT 'emission_quotas', customer_id FROM emission_quotas
  UNION ALL SELECT 'emission_limits', customer_id FROM emission_limits
  UNION ALL SELECT 'device_signal_links', c FROM device_signal_links LEFT JOIN owners USING (signal_no)
  UNION ALL SELECT 'exceed_cells', c FROM decoded LEFT JOIN owners USING (signal_no)
  UNION ALL SELECT 'exceed_cells', NULL FROM exceed_cells WHERE NOT (length(row_key) >= 11 AND regexp_full_match(right(row_key, 10), '[0-9]{10}'))
  UNION ALL SELECT 'api_requests', c FROM api_requests LEFT JOIN known
    ON c = CASE WHEN regexp_full_match(customer_ref, '[0-9]{1,18}') THEN TRY_CAST(customer_ref AS BIGINT) END
)
SELECT t AS table_name, c AS customer_id, count(*) AS n_rows FROM every GROUP BY t, c""",
).replace("\n, owners AS", ", owners AS")
