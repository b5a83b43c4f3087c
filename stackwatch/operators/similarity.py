"""Find names and signals that probably stand for the same thing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes by which signals meet. Two that share four fifths of their readings miss each other in one of 10^14 cases.
HASHES = 20


def _plain(name: str) -> Column:
    """A name without outer white space, in lower case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def similar_branch_names(dimension: DataFrame) -> DataFrame:
    """Pairs of branch names of one customer that are equal but for case and outer white space, or one edit apart.

    An edit adds, removes or replaces one character. One by which a digit comes
    or goes doesn't count: numbers tell branches apart. Each name is looked up
    under itself and under itself without each of its characters, where all
    names one edit apart meet, so names aren't compared with all others.
    """
    names = dimension.where("customer_id is not null and branch_factory is not null")
    names = names.groupBy("customer_id", F.col("branch_factory").alias("name")).agg(F.count(F.lit(1)).alias("devices")).withColumn("plain", _plain("name"))
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("plain")), lambda i: F.concat(F.substring("plain", F.lit(1), i - 1), F.substring(F.col("plain"), i + 1, F.length("plain")))
    )
    keys = F.array_distinct(F.concat(F.array("plain"), F.when(F.length("plain") > 0, shorter).otherwise(F.array().cast("array<string>"))))
    meeting = names.select("*", F.explode(F.transform(keys, lambda k: F.xxhash64(k))).alias("key"))
    a, b = (meeting.select("customer_id", "key", *[F.col(c).alias(f"{c}_{x}") for c in ("name", "plain", "devices")]) for x in "ab")
    digits = lambda name: F.regexp_replace(name, "[^0-9]", "")
    pairs = a.join(b, ["customer_id", "key"]).where("name_a < name_b").drop("key").distinct().withColumn("edits", F.levenshtein("plain_a", "plain_b"))
    return pairs.where((F.col("edits") <= 1) & (digits("plain_a") == digits("plain_b"))).select("customer_id", "name_a", "name_b", "edits", "devices_a", "devices_b")


def mirrored_signals(readings: DataFrame, min_common: int = 20, min_share: float = 0.8) -> DataFrame:
    """Pairs of signals of whose readings at least ``min_share`` have the same second and value in both.

    ``readings`` has one row for each signal and second; null values don't
    count. Of each signal only the smallest of several hashes of its readings
    are compared, for each hash on its own. Signals that agree in one are then
    compared reading by reading. ``min_share`` should not be far below four
    fifths, or pairs could be missed (see `HASHES`).
    """
    # Adding 0 makes the two zeros equal.
    rows = readings.where("value is not null").select("signal_no", "ts", (F.col("value") + 0.0).alias("value"))
    smallest = [F.min(F.xxhash64(F.lit(k), "ts", "value")).alias(f"h{k}") for k in range(HASHES)]
    signals = rows.groupBy("signal_no").agg(F.count(F.lit(1)).alias("n"), *smallest).where(F.col("n") >= min_common)
    signals = signals.select("signal_no", "n", F.posexplode(F.array(*[f"h{k}" for k in range(HASHES)])).alias("k", "smallest")).checkpoint()
    a, b = (signals.select("k", "smallest", F.col("signal_no").alias(f"signal_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
    close = F.least("n_a", "n_b") >= F.lit(min_share) * F.greatest("n_a", "n_b")
    pairs = a.join(b, ["k", "smallest"]).where((F.col("signal_a") < F.col("signal_b")) & close).select("signal_a", "signal_b", "n_a", "n_b").distinct()
    both = pairs.join(rows.withColumnRenamed("signal_no", "signal_a"), "signal_a").join(rows.withColumnRenamed("signal_no", "signal_b"), ["signal_b", "ts", "value"])
    shared = both.groupBy("signal_a", "signal_b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n_common"))
    return shared.withColumn("share", F.col("n_common") / (F.col("n_a") + F.col("n_b") - F.col("n_common"))).where(
        (F.col("n_common") >= min_common) & (F.col("share") >= min_share)
    )
