"""Find passages of test sets in a training corpus with a positional inverted index.

The corpus is cut into segments of a few megabytes. A segment's index lists, for
each different word, every position at which it occurs. The index is stored once
and can be searched for any number of test sets and phrases.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwatch.llm.tables import written
from stackwatch.llm.textbytes import ALPHANUMERIC, LOWER, Piece, find_words, hash_words, pieces

#: Consecutive words of a test item that count as a leaked passage.
WINDOW_WORDS = 10
#: Phrases searched for in one pass over the index; their words take 8 bytes each on every executor.
PHRASES_PER_PASS = 500_000
#: Phrases that a task looks up together.
PHRASES_AT_ONCE = 20_000
#: Bytes of text in a segment of the index; a longer text is a segment of its own.
SEGMENT_BYTES = 4 << 20


def _lowered(piece: Piece) -> Piece:
    return Piece(piece.first, LOWER[piece.data], piece.offsets)


def positional_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index of all words of ``docs``, one row per segment.

    Words are runs of ASCII letters and digits and of any characters outside
    ASCII; A-Z count as a-z. A row has

    - ``segment``: a number that no other segment has,
    - ``doc_ids`` and ``first_words``: the segment's documents and the number of
      the first word of each, with the total as the last entry,
    - ``terms``: the 64-bit hashes of the segment's different words, sorted,
    - ``ends``: where the positions of each word end in ``positions``,
    - ``positions``: numbers of the words at which it occurs, word after word.

    Each document stands in one segment with its whole text. Null and empty
    texts have no words. Repeated rows are indexed as separate documents.
    """
    id_type = docs.schema[doc_id].dataType
    lists = [T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("first_words", T.ArrayType(T.LongType()))]
    schema = T.StructType([T.StructField("segment", T.LongType()), *lists, *[T.StructField(c, T.BinaryType()) for c in ("terms", "ends", "positions")]])

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for piece in map(_lowered, pieces(texts, SEGMENT_BYTES)):
                words = find_words(piece, ALPHANUMERIC)
                hashes = hash_words(piece.data, words)
                order = np.argsort(hashes, kind="stable")
                hashes = hashes[order]
                last = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], True)) if len(hashes) else np.zeros(0, np.int64)
                segment += 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([segment]),
                        pa.array([ids.slice(piece.first, piece.n_rows).to_pylist()], pa.list_(ids.type)),
                        pa.array([words.rows], pa.list_(pa.int64())),
                        pa.array([hashes[last].tobytes()], pa.binary()),
                        pa.array([(last + 1).astype(np.uint32).tobytes()], pa.binary()),
                        pa.array([order.astype(np.uint32).tobytes()], pa.binary()),
                    ],
                    names=schema.names,
                )

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(segments, schema)


def windows(items: DataFrame, length: int = WINDOW_WORDS, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """All different runs of ``length`` words of each item, as ``(item_id, phrase)`` with the words' hashes in ``phrase``.

    An item of fewer words is one phrase; one without words, or with a null
    text, has none.
    """
    id_type = items.schema[item_id].dataType
    schema = T.StructType([T.StructField("item_id", id_type), T.StructField("phrase", T.BinaryType())])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for piece in map(_lowered, pieces(batch.column(1))):
                words = find_words(piece, ALPHANUMERIC)
                hashes = hash_words(piece.data, words)
                for row, (a, b) in enumerate(zip(words.rows[:-1], words.rows[1:])):
                    if a == b:
                        continue
                    phrases = list(dict.fromkeys(hashes[i : min(i + length, b)].tobytes() for i in range(a, max(a, b - length) + 1)))
                    one = ids.slice(piece.first + row, 1)
                    yield pa.RecordBatch.from_arrays([pa.concat_arrays([one] * len(phrases)), pa.array(phrases, pa.binary())], names=schema.names)

    return items.select(F.col(item_id), F.col(text)).mapInArrow(cut, schema)


class PhraseSet:
    """Phrases to search for: a matrix of word hashes, each row filled up from the right with unused places."""

    def __init__(self, phrases: list[bytes], items: list):
        self.items = items
        self.lengths = np.array([len(p) // 8 for p in phrases], np.int64)
        width = int(self.lengths.max(initial=1))
        self.used = np.arange(width) < self.lengths[:, None]
        terms = np.zeros((len(phrases), width), np.uint64)
        terms[self.used] = np.frombuffer(b"".join(phrases), np.uint64)
        self.vocabulary, places = np.unique(terms, return_inverse=True)
        self.terms = places.reshape(terms.shape)


def search_segment(terms, ends, positions, first_words, phrases: PhraseSet, slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases that occur in one segment: arrays of the phrase, its first word and the end of its last.

    For each phrase the list of its rarest word gives the places to look at. The
    lists of the other words, rarest first, are moved by their distance in the
    phrase, and only places that are in all of them stay. With ``slop``, a word
    may stand up to that many words away from its place (a proximity match).
    """
    nothing = np.zeros(0, np.int64)
    if not len(terms) or not len(phrases.lengths):
        return nothing, nothing, nothing
    at = np.minimum(np.searchsorted(terms, phrases.vocabulary), len(terms) - 1)
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    count = np.where(terms[at] == phrases.vocabulary, ends[at].astype(np.int64) - begins[at], 0)
    frequency = np.where(phrases.used, count[phrases.terms], np.iinfo(np.int64).max)
    alive = np.flatnonzero(frequency.min(axis=1) > 0)
    if not len(alive):
        return nothing, nothing, nothing
    order = np.argsort(frequency[alive], axis=1, kind="stable")
    postings = (np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(np.concatenate([[0], ends]).astype(np.int64))) << 32) | positions

    rarest = phrases.terms[alive, order[:, 0]]
    n = count[rarest]
    row = np.repeat(np.arange(len(alive)), n)
    within = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
    low = high = positions[begins[at[rarest]][row] + within].astype(np.int64)
    start = low - order[row, 0]
    # A phrase may not run from one document into the next.
    doc = np.searchsorted(first_words, low, side="right")
    first, last = first_words[doc - 1], first_words[np.minimum(doc, len(first_words) - 1)] - 1
    for k in range(1, order.shape[1]):
        offset = order[row, k]
        needed = offset < phrases.lengths[alive[row]]
        term = at[phrases.terms[alive[row], offset]].astype(np.int64) << 32
        nearest, farthest = np.maximum(start + offset - slop, first), np.minimum(start + offset + slop, last)
        found = np.searchsorted(postings, term | nearest)
        hit = postings[np.minimum(found, len(postings) - 1)]
        ok = ~needed | ((found < len(postings)) & (nearest <= farthest) & (hit <= (term | np.maximum(farthest, 0))))
        word = np.where(needed, hit & 0xFFFFFFFF, low)
        low, high = np.minimum(low, word), np.maximum(high, word)
        row, start, low, high, first, last = (x[ok] for x in (row, start, low, high, first, last))
    return alive[row], low, high + 1


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching stretches joined, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)]


def search_index(index: DataFrame, phrases: DataFrame, slop: int = 0, per_pass: int = PHRASES_PER_PASS) -> DataFrame:
    """Look up ``phrases`` (see `windows`) in all documents of ``index``.

    Returns one row per document: ``doc_id``, ``n_words``, ``items`` (the
    different ids of matching items; a null id is left out) and ``hits`` (the
    word ranges inside a match, as disjoint ``(start, end)`` in order, end
    exclusive). Documents without a match have empty lists.

    The phrases are sent to the tasks in blocks of at most about ``per_pass``,
    each searched in one pass over the index; results of several blocks are
    joined per document.
    """
    spark = index.sparkSession
    id_type, item_type = index.schema["doc_ids"].dataType.elementType, phrases.schema["item_id"].dataType
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([
        T.StructField("segment", T.LongType()), T.StructField("row", T.LongType()), T.StructField("doc_id", id_type), T.StructField("n_words", T.LongType()),
        T.StructField("items", T.ArrayType(item_type)), T.StructField("hits", T.ArrayType(span)),
    ])

    def searcher(block):
        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = block.value
            items_of = [item for part in parts for item in part.items]
            for batch in batches:
                for i in range(batch.num_rows):
                    segment, ids, first, terms, ends, positions = (batch.column(k).slice(i, 1) for k in range(6))
                    first = first.flatten().to_numpy(zero_copy_only=False)
                    read = lambda column, kind: np.frombuffer(column[0].as_py(), kind)
                    lists = read(terms, np.uint64), read(ends, np.uint32), read(positions, np.uint32), first
                    found = [search_segment(*lists, part, slop) for part in parts]
                    phrase = np.concatenate([k * PHRASES_AT_ONCE + f[0] for k, f in enumerate(found)])
                    low, high = (np.concatenate([f[k] for f in found]) for k in (1, 2))
                    n = len(first) - 1
                    doc = np.searchsorted(first, low, side="right") - 1
                    items, hits = [[] for _ in range(n)], [[] for _ in range(n)]
                    order = np.argsort(doc, kind="stable")
                    for part in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1) if len(order) else ():
                        d = int(doc[part[0]])
                        items[d] = list({items_of[p] for p in np.unique(phrase[part])} - {None})
                        a, b = _merged(low[part] - first[d], high[part] - first[d])
                        hits[d] = [{"start": int(x), "end": int(y)} for x, y in zip(a, b)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(segment.to_numpy(), n)), pa.array(np.arange(n)), ids.flatten(), pa.array(np.diff(first)),
                            pa.array(items, pa.list_(types["items"])), pa.array(hits, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ],
                        names=schema.names,
                    )

        return search

    from pyspark.sql.pandas.types import to_arrow_type

    types = {"items": to_arrow_type(item_type)}
    phrases = written(phrases, "phrases")
    n_blocks = max(1, -(-phrases.count() // per_pass))
    found = []
    for k in range(n_blocks):
        rows = phrases.where(F.pmod(F.xxhash64("item_id", "phrase"), F.lit(n_blocks)) == k).collect()
        slices = [rows[i : i + PHRASES_AT_ONCE] for i in range(0, max(1, len(rows)), PHRASES_AT_ONCE)]
        block = spark.sparkContext.broadcast([PhraseSet([bytes(r.phrase) for r in part], [r.item_id for r in part]) for part in slices])
        found.append(index.mapInArrow(searcher(block), schema))
    if n_blocks == 1:
        return found[0].drop("segment", "row")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    merged = every.groupBy("segment", "row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
    )
    return merged.select("doc_id", "n_words", "items", _join_spans("hits").alias("hits"))


def _join_spans(column: str) -> Column:
    """Sorted word ranges with overlapping and touching ones joined."""
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        longer = F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
        return F.when(last.isNotNull() & (span["start"] <= last["end"]), longer).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(column, empty, add)


def words_hit(hits: str = "hits") -> Column:
    """Number of words in the ranges of `search_index`."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
