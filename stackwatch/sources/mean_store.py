"""Hourly means that stay right while new, late and corrected readings arrive.

Readings come in slices, for example one for each delivery or month. The store
keeps two tables under its root:

- ``versions``: all decoded rows of usable signals, by UTC day of the reading and
  by slice;
- ``means``: for each slice, the new means of the keys that it touched, by slice.

Nothing is rewritten when a slice arrives. Of a signal's versions for a second
the newest counts, and of a key's means the one of the newest slice. Work on a
slice that failed half-way is simply repeated: it replaces the slice's own
partitions and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.functions import parse_number, utc_date
from stackwatch.operators import emissions as em
from stackwatch.operators import readings as rd
from stackwatch.plans.pipeline import EmissionPipeline
from stackwatch.sources.sinks import _exists, partition_values, writer_tasks

KEY = ["hour_start", "device_no", "customer_id", "metric"]
VERSIONS = "signal_no string, ts timestamp, val_text string, flag string, write_ts timestamp, day date, slice date"
CHANGES = (
    "hour_start timestamp, device_no string, customer_id long, metric string, prev_mean double, mean_value double, n_readings long, n_values long, slice date"
)


class HourMeanStore:
    """The stored means of one catalog under ``root``; slices are named by dates and brought up to date in that order."""

    def __init__(self, catalog: EmissionPipeline, root: str):
        self.catalog, self.spark = catalog, catalog.spark
        self.versions_path, self.means_path = f"{root}/versions", f"{root}/means"

    def add_readings(self, decoded: DataFrame) -> None:
        """Store decoded rows with a ``slice``; of signals that no mean uses, none are kept. A slice stored before is replaced on the days it has now."""
        rows = decoded.join(self.catalog.usable_signal_ids, "signal_no", "left_semi").withColumn("day", utc_date("ts"))
        rows = rows.select("signal_no", "ts", "val_text", "flag", "write_ts", "day", "slice")
        (
            rows.repartitionByRange(writer_tasks(rows), "slice", "day", "signal_no")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slice", "day").parquet(self.versions_path)
        )

    def slices(self) -> list[str]:
        """All slices with readings, in order."""
        return partition_values(self.spark, self.versions_path, "slice")

    def _readings_of(self, label: str) -> DataFrame:
        """Versions stored up to a slice, on the days that it has readings for. Other days' folders aren't even listed."""
        days = set(partition_values(self.spark, f"{self.versions_path}/slice={label}", "day"))
        paths = [
            f"{self.versions_path}/slice={s}/day={d}"
            for s in self.slices() if s <= label for d in partition_values(self.spark, f"{self.versions_path}/slice={s}", "day") if d in days
        ]
        return self.spark.read.schema(VERSIONS).option("basePath", self.versions_path).parquet(*paths)

    def touched_means(self, label: str) -> DataFrame:
        """Means, before and after slice ``label``, of the keys that it touches.

        A key is touched by a new reading, or by one whose value is no longer
        the one kept before. Only the days that the slice has readings for are
        read, from this slice and those before it. Sums are taken anew from the
        readings of such an hour: taking an absurd old value out of a stored sum
        would leave its rounding error behind.
        """
        version, arrived = F.struct("write_ts", "val_text", "flag"), F.col("slice") == F.lit(label).cast("date")
        readings = (
            self._readings_of(label)
            .groupBy("signal_no", "ts")
            .agg(F.max(version).alias("kept"), F.max(F.when(~arrived, version)).alias("kept_before"))
            .select(
                "signal_no", "ts", parse_number("kept.val_text").alias("value"), parse_number("kept_before.val_text").alias("old_value"),
                F.col("kept_before").isNotNull().alias("known"),
            )
        )
        tagged = rd.tag_readings(readings, self.catalog.usable, self.catalog.cfg, keep=("old_value", "known")).where("in_window")
        mean = lambda value: F.try_divide(F.sum(value), F.count(value))
        return (
            tagged.withColumn("customer_id", em.pooled_customer())
            .groupBy(*KEY)
            .agg(
                F.max(~F.col("known") | ~F.col("value").eqNullSafe(F.col("old_value"))).alias("touched"),
                mean("old_value").alias("prev_mean"), mean("value").alias("mean_value"), F.count(F.lit(1)).alias("n_readings"), F.count("value").alias("n_values"),
            )
            .where("touched")
            .select(*KEY, "prev_mean", "mean_value", "n_readings", "n_values", F.lit(label).cast("date").alias("slice"))
        )

    def bring_up_to_date(self, label: str) -> None:
        """Store the means that slice ``label`` changes; the hours that it doesn't touch stay as they are."""
        changes = self.touched_means(label)
        changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slice").parquet(self.means_path)

    def changes(self) -> DataFrame:
        """Every change of a mean, by slice."""
        if not _exists(self.spark, self.means_path):
            return self.spark.createDataFrame([], CHANGES)
        return self.spark.read.schema(CHANGES).parquet(self.means_path)

    def means(self) -> DataFrame:
        """The present means of all hours, as `emissions.hourly_mean` gives them for all readings so far."""
        columns = ["mean_value", "n_readings", "n_values"]
        newest = self.changes().groupBy(*KEY).agg(F.max(F.struct("slice", *columns)).alias("newest"))
        return newest.select(*KEY, *[F.col(f"newest.{c}") for c in columns])
