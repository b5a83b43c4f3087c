"""Daily summaries of readings from which the percentiles of longer periods are answered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.functions import utc_date

#: Size of a summary; the rank of an answer is off by about 1.7 / size, whatever the number of readings.
SKETCH_SIZE = 1000
SUMMARY = "day date, customer_id long, metric string, n_values long, min_value double, max_value double, sketch binary"


def daily_summaries(tagged: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """One summary for each UTC day, customer and metric; a reading counts once, however many devices its signal feeds."""
    rows = tagged.where("in_window and value is not null")
    once = rows.groupBy("signal_no", "ts", "customer_id", "metric").agg(F.first("value").alias("value"))
    return once.groupBy(utc_date("ts").alias("day"), "customer_id", "metric").agg(
        F.count(F.lit(1)).alias("n_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.kll_sketch_agg_double("value", size).alias("sketch")
    )


def monthly_percentiles(summaries: DataFrame, shares: tuple[float, ...] = (0.5, 0.95, 0.99), size: int = SKETCH_SIZE) -> DataFrame:
    """Count, extremes and approximate percentiles of each month, customer and metric, merged from daily summaries alone."""
    months = summaries.groupBy(F.trunc("day", "month").alias("month"), "customer_id", "metric").agg(
        F.sum("n_values").alias("n_values"), F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"), F.kll_merge_agg_double("sketch", size).alias("sketch")
    )
    percentile = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(float(share))).alias(f"p{share * 100:g}")
    return months.select("month", "customer_id", "metric", "n_values", "min_value", *map(percentile, shares), "max_value")
