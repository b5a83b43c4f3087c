"""Draw the documents that resemble a target text collection.

Documents and targets are described by hashed words and pairs of words. A
feature weighs more the more common it is among the targets than among the
documents. Random noise on the documents' mean weights makes the highest scores
a draw without replacement in proportion to those weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.tables import written

#: Numbers that features are hashed to; those with the same number are one to the model.
BUCKETS = 10_000
#: Documents of fewer words are never drawn.
MIN_WORDS = 20
#: Bytes of a text whose words are listed at once.
SPAN_BYTES = 1 << 20
#: Random rows per pass of the selection.
PIVOTS = 31
#: Drawn documents ranked in one task.
RANKED_TOGETHER = 500_000

# Turns A-Z into a-z and all that is no ASCII letter or digit, nor outside ASCII, into blanks.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """Buckets of all words and of all pairs of consecutive words of a text, a part of the text at a time."""
    text, at, before = text.translate(_WORD_BYTES), 0, None
    while at < len(text):
        cut = text.find(b" ", at + SPAN_BYTES)
        end = cut if cut >= 0 else len(text)
        words = text[at:end].split()
        at = end
        if not words:
            continue
        single = list(map(crc32, words))
        # A pair's checksum goes on from that of its first word.
        first = single[:-1] if before is None else [before, *single[:-1]]
        second = words[1:] if before is None else words
        pairs = map(crc32, [b" " + w for w in second], first)
        before = single[-1]
        yield np.fromiter(single, np.int64, len(single)) % buckets
        yield np.fromiter(pairs, np.int64, len(second)) % buckets


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. A task adds up its own texts, so one row for each bucket leaves it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for features in feature_buckets(value.as_py(), buckets):
                    found += np.bincount(features, minlength=buckets)
        filled = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(found[filled])], names=["bucket", "n"])

    out, binary = np.zeros(buckets, np.int64), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")
    for r in texts.select(binary).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(documents: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Thousandths by which each bucket speaks for the targets: the logarithm of its share there over its share in the documents, each count raised by one."""
    shares = (targets + 1.0) * (documents.sum() + len(documents)) / ((documents + 1.0) * (targets.sum() + len(targets)))
    return np.floor(1000 * np.log(shares)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_features, weight)`` of every document: its number of features and the mean of their gains, rounded down (0 without features)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    schema = rows.select("doc_id", F.lit(0).cast("long").alias("n_features"), F.lit(0).cast("long").alias("weight")).schema

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            counts, weights = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, value in enumerate(batch.column(1)):
                for features in feature_buckets(value.as_py(), len(gain)):
                    counts[row] += len(features)
                    weights[row] += gain[features].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts), pa.array(weights // np.maximum(counts, 1))], names=schema.names)

    return rows.mapInArrow(weigh, schema)


def noise(doc_id: str = "doc_id", seed: int = 7) -> Column:
    """Random noise in thousandths with the distribution of the largest of many draws, from a hash of the seed and the id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(uniform))).cast("long")


def _order() -> Column:
    """Place in the draw: high scores first, then small ids, null ids last."""
    return F.struct((-F.col("score")).alias("low"), F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"))


def kth_place(rows: DataFrame, k: int, seed: int = 0) -> tuple | None:
    """The ``k``-th smallest `_order` of rows with a ``score`` and ``doc_id``, by quickselect on all tasks at once; None if there are fewer rows.

    Each pass draws some random rows as pivots and counts exactly how many rows
    lie before, at and after each of them. Only the stretch with the wanted row
    goes on to the next pass, and it ends at a pivot. A pass narrows the stretch
    about as many times as it has pivots.
    """
    kind = rows.schema["doc_id"].dataType
    place = lambda p: F.struct(F.lit(p[0]).cast("long").alias("low"), F.lit(p[1]).alias("unnamed"), F.lit(p[2]).cast(kind).alias("doc_id"))
    left = rows.select(_order().alias("place"))
    while k > 0:
        seed += 1
        drawn = left.orderBy(F.xxhash64(F.lit(seed), "place"), "place").limit(PIVOTS).select("place").distinct().orderBy("place").collect()
        if not drawn:
            break
        pivots = [tuple(r.place) for r in drawn]
        array = F.array(*map(place, pivots))
        before = F.size(F.filter(array, lambda p: p < F.col("place"))).alias("before")
        counts = {(r.before, r.at): r["count"] for r in left.groupBy(before, F.array_contains(array, F.col("place")).alias("at")).count().collect()}
        for i in range(len(pivots) + 1):
            between = counts.get((i, False), 0)
            if k <= between:
                low, high = pivots[i - 1] if i else None, pivots[i] if i < len(pivots) else None
                left = left.where((F.lit(True) if low is None else F.col("place") > place(low)) & (F.lit(True) if high is None else F.col("place") < place(high)))
                break
            k -= between
            if k <= counts.get((i, True), 0):
                return pivots[i]
            k -= counts.get((i, True), 0)
        else:
            break
    return None


def draw_best(scored: DataFrame, k: int) -> DataFrame:
    """Add ``rank`` (1, 2, 3...) to the ``k`` rows of ``scored`` that come first in `_order` among those that are ``eligible``; others get null.

    Only those rows are sorted, in stretches that follow each other. Of equal
    rows at the border, as many are drawn as fit.
    """
    scored = scored.withColumn("place", _order())
    last = kth_place(scored.where("eligible"), k)
    columns = [c for c in scored.columns if c not in ("place", "eligible")]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    kind = scored.schema["doc_id"].dataType
    drawn = F.col("eligible") & (F.col("place") <= F.struct(F.lit(last[0]).cast("long"), F.lit(last[1]), F.lit(last[2]).cast(kind)))
    parts = max(int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-k // RANKED_TOGETHER))
    # The number that Spark gives a row says which stretch it is in and where.
    ordered = scored.where(drawn).repartitionByRange(parts, "place").sortWithinPartitions("place").select(*columns, F.monotonically_increasing_id().alias("at"))
    ordered = written(ordered, "drawn-documents")
    part = F.shiftright("at", 33).alias("part")
    sizes = ordered.groupBy(part).count()
    offsets = [0]
    found = {r.part: r["count"] for r in sizes.collect()}
    for p in range(max(found) + 1):
        offsets.append(offsets[-1] + found.get(p, 0))
    starts = F.broadcast(scored.sparkSession.createDataFrame([(p, offsets[p]) for p in found], "part long, start long"))
    rank = F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = ordered.withColumn("part", part).join(starts, "part").select(*columns, F.when(rank <= k, rank).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def resample_documents(
    docs: DataFrame, targets: DataFrame, percent: int = 25, min_words: int = MIN_WORDS, seed: int = 7, doc_id: str = "doc_id", text: str = "text", target_text: str = "text"
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, preferring those that resemble ``targets``.

    Returns ``(doc_id, n_features, weight, score, rank)`` of every document;
    ``rank`` is null for those not drawn. Words are runs of ASCII letters and
    digits and of characters outside ASCII, A-Z as a-z. Null and empty texts have
    no features and weight 0. Repeated rows are drawn each by itself. Without
    targets every feature speaks only for rare words.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(targets, target_text))
    weighed = weigh_documents(docs, gains, doc_id, text)
    scored = weighed.withColumn("score", F.col("weight") + noise(seed=seed)).withColumn("eligible", (F.col("n_features") + 1) / 2 >= min_words)
    scored = written(scored, "document-scores")
    return draw_best(scored, scored.where("eligible").count() * percent // 100)
