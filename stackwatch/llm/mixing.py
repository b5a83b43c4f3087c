"""Mix documents of several sources to target weights by systematic sampling."""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwatch.session import work_root

#: Weights given to the sources in order of name; they repeat.
WEIGHTS = (1, 2, 3)
#: No source may be used more often than this.
MAX_REPEATS = 3
#: Random offsets tried for each source.
OFFSETS = 32
#: Characters of a word: anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def numbered(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``place``: 0, 1, 2, ... in the order of ``column``, nulls last.

    The rows are sorted in ranges, each in a task of its own, and a range's
    places start after the rows of the ranges before it.
    """
    row = F.monotonically_increasing_id()
    ranges = (
        df.repartitionByRange(F.col(column).asc_nulls_last())
        .sortWithinPartitions(F.col(column).asc_nulls_last())
        .withColumn("_range", F.shiftright(row, 33))
        .withColumn("_row", row.bitwiseAND(F.lit((1 << 33) - 1)))
        .checkpoint()
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return ranges.join(starts, "_range").withColumn("place", F.col("_start") + F.col("_row")).drop("_range", "_row", "_start", "_n")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Share the total size among the sources ``(source, source_size)`` by weight.

    No source gets more than ``max_repeats`` times its size; what it can't take
    goes to the others, again by weight. Adds ``target``. All open sources then
    get the same amount for each unit of weight; that amount is found by raising
    it until no further source reaches its limit, with one small sum a step.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    work_root(sources.sparkSession)
    table = numbered(sources, "source").select(
        "source", "source_size", weight.alias("_weight"), (F.col("source_size") * float(max_repeats)).alias("_most")
    ).checkpoint()
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, last = 0.0, -1.0
    while level != last:
        full = F.col("_most") <= F.col("_weight") * F.lit(level)
        taken, open_weight = table.agg(F.sum(F.when(full, F.col("_most"))), F.sum(F.when(~full, F.col("_weight")))).first()
        last = level
        if open_weight:
            level = max(level, (total - (taken or 0.0)) / open_weight)
    return table.select("source", "source_size", F.least(F.col("_most"), F.col("_weight") * F.lit(level)).alias("target"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """How often the mix uses each document.

    Adds ``mix_size`` (the value of ``size``), ``mix_source_size``,
    ``mix_target`` (both of the document's source, see `source_targets`) and
    ``mix_copies``. Columns of these names are replaced, all others stay.

    Every document of a source has the same expected number of copies, target
    over size. Within a source the expected copies are summed up document by
    document, shifted by one random offset of the source, and a document is used
    once for each whole number that its stretch of the sum passes. Of several
    offsets the one counts with which the source's taken size is nearest to its
    target; that matters for sources of few documents. Documents stand in order
    of size, so what is taken is close to the target whatever the sizes are. All documents are dealt to buckets, each summed by one task, so
    one source may hold most of the documents; the number of buckets grows with
    the square root of the number of documents. Sizes rise in one bucket and fall
    in the next, so there is no jump where a source's sum goes on.

    The same rows give the same mix again. A document of size 0 is used like any
    other, unless its whole source has size 0 and so nothing to give. Null is a source of
    its own and comes last. Repeated rows count as separate documents.
    """
    docs = docs.drop("mix_size", "mix_source_size", "mix_target", "mix_copies")
    n_buckets = max(1, ceil(sqrt(docs.count()) / 8))
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if not kind.startswith("map")])
    # The caller's columns stay together, so that none is mistaken for one of those below.
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    rows = docs.select(columns, F.col(f"`{source}`").alias("source"), size.alias("size"), row_hash.alias("hash"), F.pmod(row_hash, F.lit(n_buckets)).alias("bucket"))

    buckets = rows.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")).checkpoint()
    targets = source_targets(buckets.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = buckets.select("source", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    plan = _with_source(plan, targets.withColumn("expected", expected)).checkpoint()

    tries = [F.pmod(F.xxhash64("source", F.lit(seed), F.lit(k)), F.lit(1 << 20)) / F.lit(float(1 << 20)) for k in range(OFFSETS)]
    taken = _placed(rows.drop("document"), plan).groupBy("source").agg(
        F.first("target").alias("wanted"), *[F.sum(_copies(offset) * F.col("size")).alias(f"taken_{k}") for k, offset in enumerate(tries)]
    )
    distances = F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("wanted")), offset.alias("offset")) for k, offset in enumerate(tries)])
    plan = _with_source(plan, taken.select("source", F.array_min(distances)["offset"].alias("offset")))
    return _placed(rows, plan).select(
        "document.*", F.col("size").alias("mix_size"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"),
        _copies(F.col("offset")).cast("int").alias("mix_copies"),
    )


def _with_source(plan: DataFrame, sources: DataFrame) -> DataFrame:
    """The columns of each row's source added to ``plan``; null is a source like any other."""
    sources = sources.withColumnRenamed("source", "of_source")
    return plan.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")


def _placed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents with what ``plan`` says for their source and bucket, and their ``place`` in the source, from 1."""
    rising = F.when(F.col("bucket") % 2 == 0, F.col("size")).otherwise(-F.col("size"))
    in_bucket = F.row_number().over(Window.partitionBy("bucket", "source").orderBy(rising, "hash"))
    plan = plan.withColumnsRenamed({"source": "of_source", "bucket": "of_bucket"})
    found = rows.repartition("bucket").withColumn("row", in_bucket).join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bucket") == F.col("of_bucket")))
    return found.withColumn("place", F.col("row") + F.col("before"))


def _copies(offset: Column) -> Column:
    """Copies of a document, given its source's offset. Whole copies are the same for all; only the rest of the expectation is summed up."""
    whole = F.floor("expected")
    rest = F.col("expected") - whole
    return whole + F.floor(F.col("place") * rest + offset) - F.floor((F.col("place") - 1) * rest + offset)


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Each document of `mix_sources` as often as the mix uses it, with ``mix_copy`` from 1."""
    return mixed.where("mix_copies > 0").withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies"))))
