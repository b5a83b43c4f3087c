"""Tell from its readings what a signal measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Steps of size per power of ten by which readings are counted.
STEPS = 8
#: Readings that each size gets in advance in each category, so that none is impossible.
PRIOR = 0.01


def _size(value: str) -> F.Column:
    """Class of a reading: its sign, its size in steps of a logarithm, and whether it is written with more than two decimals."""
    magnitude = F.least(F.greatest(F.floor(F.log10(F.abs(value)) * STEPS), F.lit(-100)), F.lit(1000))
    fine = F.col(value) != F.round(value, 2)
    # Zeros come from pauses of the device, whatever it measures.
    return F.when(F.col(value) != 0, F.struct((F.col(value) > 0).alias("positive"), magnitude.cast("int").alias("step"), fine.alias("fine")))


def guess_categories(readings: DataFrame, signals: DataFrame, min_values: int = 50) -> DataFrame:
    """The likeliest category of every signal with at least ``min_values`` values, by the readings of the other signals.

    Returns ``signal_no``, ``n_values``, ``category_id`` (as in the catalog, or
    null) and ``guessed_category``, which is null only if the catalog has no
    category at all. ``readings`` has one row for each signal and second.

    Readings are counted by size. Each category's shares are the mean of its
    signals' shares, so one with very many readings doesn't outweigh the others,
    and a signal's own part is taken out before it is judged: a wrong category
    in the catalog doesn't confirm itself. The guess is the category under which
    its readings are likeliest; equal ones go to the smaller number. A signal
    that no category can be compared with gets the one that most others have.

    Apart from one pass over the readings, the work is on a few dozen counts for
    each signal, joined with a profile of each category that is as small.
    """
    values = readings.where("value is not null").select("signal_no", _size("value").alias("size"))
    counts = values.groupBy("signal_no", "size").agg(F.count(F.lit(1)).alias("n")).withColumn("n_values", F.sum("n").over(Window.partitionBy("signal_no")))
    known = signals.groupBy("signal_no").agg(F.min("category_id").alias("category_id"))
    counts = counts.where(F.col("n_values") >= min_values).join(known, "signal_no", "left").checkpoint()

    sized = counts.where("size is not null").withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("signal_no")))
    labelled = sized.where("category_id is not null")
    profile = labelled.groupBy(F.col("category_id").alias("candidate"), "size").agg(F.sum("share").alias("mass"))
    # Each size carries its masses in all categories, which are a short list of codes.
    masses = profile.groupBy("size").agg(F.map_from_entries(F.collect_list(F.struct("candidate", "mass"))).alias("masses"))
    judged = sized.join(masses, "size", "left").select(
        "signal_no", "n", "share", "category_id", "masses", F.explode(_without_own(labelled.select("signal_no", "category_id").distinct())).alias("c")
    )
    own = F.when(F.col("category_id") == F.col("c.category"), F.col("share")).otherwise(F.lit(0.0))
    mass = F.greatest(F.coalesce(F.try_element_at("masses", F.col("c.category")), F.lit(0.0)) - own, F.lit(0.0))
    fit = F.sum(F.col("n") * F.ln((mass + PRIOR) / (F.col("c.others") + 1)))
    scores = judged.where("c.others > 0").groupBy("signal_no", F.col("c.category").alias("category")).agg(F.round(fit, 6).alias("fit"))
    best = scores.groupBy("signal_no").agg(F.max_by("category", F.struct("fit", -F.col("category"))).alias("best"))

    commonest = F.array_max(F.transform(_without_own(known), lambda c: F.struct(c["others"], -c["category"], c["category"].alias("code"))))["code"]
    rows = counts.select("signal_no", "n_values", "category_id").distinct().join(best, "signal_no", "left")
    return rows.select("signal_no", "n_values", "category_id", F.coalesce("best", commonest).alias("guessed_category"))


def _without_own(signals: DataFrame) -> F.Column:
    """All categories of ``signals``, each with how many signals other than the row's own have it."""
    counts = signals.where("category_id is not null").groupBy("category_id").count().orderBy("category_id").collect()
    own = lambda category: F.coalesce(F.col("category_id") == category, F.lit(False)).cast("long")
    rows = [F.struct(F.lit(c).cast("int").alias("category"), (F.lit(n).cast("long") - own(c)).alias("others")) for c, n in counts]
    return F.array(*rows).cast("array<struct<category: int, others: bigint>>")
