"""Reading the corpus tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stackwatch.session import run_folder
from stackwatch.sources.tables import table_path


def read_corpus(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A corpus table as stored (``documents``, ``pages``, ``embeddings``, ``benchmark``, ``labels``)."""
    return spark.read.parquet(table_path(base_dir, table))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once to the shared work folder and read back from there."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
