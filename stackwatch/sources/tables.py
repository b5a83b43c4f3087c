"""Readers of the input tables, always with the declared schema.

The catalog tables come from a relational database in production and the raw
readings from an export of a wide-column store. Both arrive here as Parquet
folders (``<base>/<table>.parquet``), or through JDBC for the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackwatch import schemas

CATALOG_TABLES = ("sensor_signals", "device_signal_links", "monitor_devices")


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one input table from ``base_dir`` with its declared schema."""
    schema = schemas.TABLES[table]
    return spark.read.schema(schema).parquet(table_path(base_dir, table))


def read_catalog(
    spark: SparkSession,
    table: str = "sensor_signals",
    options: dict | None = None,
    base_dir: str | None = None,
) -> DataFrame:
    """Read one catalog table as stored: every row, repeats and NULLs included.

    With ``options`` holding a JDBC ``url`` the table is read from the database
    (partitioned reads can be requested with the usual JDBC options); otherwise
    it is read from ``base_dir``. The declared schema is applied either way.
    """
    if table not in CATALOG_TABLES:
        raise ValueError(f"not a catalog table: {table}")
    schema = schemas.TABLES[table]
    if options and "url" in options:
        opts = {"dbtable": table, **options}
        df = spark.read.format("jdbc").options(**opts).load()
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    if base_dir is None:
        raise ValueError("either JDBC options or base_dir is required")
    return read_table(spark, base_dir, table)


def read_raw_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw reading rows ``(row_key, cells, write_ts)``."""
    return read_table(spark, base_dir, "exceed_cells")
