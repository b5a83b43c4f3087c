"""Near-duplicate texts by SimHash fingerprints, found by meeting in the middle.

Two fingerprints that differ in at most ``2 * r`` bits have a value within ``r``
bits of both. So each fingerprint stands for all values in a ball of radius
``r`` around it, and fingerprints that share a value are close.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwatch.functions.graph import connected_components
from stackwatch.llm.links import spanning_links
from stackwatch.llm.tables import written
from stackwatch.llm.textbytes import LOWER, NOT_BLANK, Piece, find_words, pieces

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Ball values that a task compares at once.
VALUES_AT_ONCE = 1_000_000
#: Ball values meant for one task; sets into how many prefixes the values are cut.
VALUES_PER_PREFIX = 8_000_000


def piece_fingerprints(piece: Piece, shingle: int) -> np.ndarray:
    """The 64-bit fingerprint of each text of a piece."""
    data = LOWER[piece.data]
    words = find_words(piece, NOT_BLANK)
    n_words = words.counts
    # Words with one space after each; what else stood between them is dropped.
    sizes = words.ends - words.starts
    to = np.cumsum(sizes + 1)
    begins, ends = to - sizes - 1, to - 1
    line = np.full(int(to[-1]) if len(to) else 0, 0x20, np.uint8)
    keep = np.ones(len(line), bool)
    keep[ends] = False
    line[keep] = data[NOT_BLANK[data]]

    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    first_shingle = np.concatenate([[0], np.cumsum(n_shingles)])
    start = np.arange(first_shingle[-1]) - np.repeat(first_shingle[:-1] - words.rows[:-1], n_shingles)
    stop = np.minimum(start + shingle, np.repeat(words.rows[1:], n_shingles)) - 1
    runs = map(line.tobytes().__getitem__, map(slice, begins[start].tolist(), ends[stop].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(HASH_SEED)), np.uint64, len(start))
    return majority_bits(hashes, first_shingle)


def majority_bits(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row, the bits set in more than half of its hashes; 0 for a row without any.

    Eight bits are counted in the eight bytes of one number, over at most 255
    hashes at a time so that no byte runs over.
    """
    n_rows, counts = len(rows) - 1, np.diff(rows)
    n_blocks = -(-counts // 255)
    first_block = np.concatenate([[0], np.cumsum(n_blocks)])
    block_row = np.repeat(np.arange(n_rows), n_blocks)
    block_start = rows[block_row] + 255 * (np.arange(len(block_row)) - first_block[block_row])
    out = np.zeros(n_rows, np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    ones = np.uint64(0x0101010101010101)
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & ones, block_start)
        bits = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first_block[filled], axis=0)
        for byte in range(8):
            out[filled] |= (2 * bits[:, byte] > counts[filled]).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with its ``fingerprint`` as a signed 64-bit number.

    A-Z count as a-z; words stand between ASCII white space. All runs of
    ``shingle`` words, repeats included, are joined by single spaces and hashed
    with XXH64 (seed 42). A bit of the fingerprint is set if it is set in more
    than half of the hashes. A text with fewer words is one run; one without
    words, and a null, have fingerprint 0.
    """
    kept = [docs.schema[c] for c in keep]
    schema = T.StructType([*kept, T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [piece_fingerprints(piece, shingle) for piece in pieces(batch.column(len(kept)))]
            values = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(values)], names=schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in keep], F.col(text)).mapInArrow(run, schema)


def _flips(bits: int, radius: int) -> np.ndarray:
    """All masks of at most ``radius`` of the lowest ``bits`` bits."""
    return np.array([sum(1 << b for b in chosen) for r in range(min(radius, bits) + 1) for chosen in combinations(range(bits), r)], np.uint64)


def _ball_size(bits: int, radius: int) -> int:
    size = term = 1
    for r in range(1, min(radius, bits) + 1):
        term = term * (bits - r + 1) // r
        size += term
    return size


def ball_collisions(values: np.ndarray, left: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose balls share a value; ``left`` is the radius each row still has in the lowest ``bits`` bits.

    A value held by several rows links each of them to the first. If there are
    too many ball values to hold at once, they are cut by their next bit.
    """
    if len(values) < 2:
        return
    sizes = {int(r): _ball_size(bits, int(r)) for r in np.unique(left)}
    if bits and sum(sizes[int(r)] * int(n) for r, n in zip(*np.unique(left, return_counts=True))) > VALUES_AT_ONCE:
        top = np.uint64(1 << (bits - 1))
        for wanted in (np.uint64(0), top):
            differs = (values & top) != wanted
            rows = np.flatnonzero(~differs | (left > 0))
            inner = np.where(differs[rows], values[rows] ^ top, values[rows])
            for a, b in ball_collisions(inner, left[rows] - differs[rows], bits - 1):
                yield rows[a], rows[b]
        return
    groups = [(np.flatnonzero(left == r), _flips(bits, int(r))) for r in np.unique(left)]
    balls = np.concatenate([(values[rows][:, None] ^ masks).ravel() for rows, masks in groups])
    ordered = np.sort(balls)
    shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(shared):
        return
    # Most values are held once; a table of their lowest bits rules them out cheaply.
    maybe = np.zeros(1 << 20, bool)
    maybe[shared & np.uint64((1 << 20) - 1)] = True
    places = np.flatnonzero(maybe[balls & np.uint64((1 << 20) - 1)])
    at = np.minimum(np.searchsorted(shared, balls[places]), len(shared) - 1)
    places, at = places[shared[at] == balls[places]], at[shared[at] == balls[places]]
    owner = np.concatenate([np.repeat(rows, len(masks)) for rows, masks in groups])[places]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    new = np.append(True, at[1:] != at[:-1])
    yield owner[np.flatnonzero(new)][np.cumsum(new) - 1], owner


def close_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, column: str = "fingerprint") -> DataFrame:
    """Links ``(a, b)`` that connect all different fingerprints within ``max_distance`` bits of each other.

    The ball of radius ``ceil(max_distance / 2)`` around each fingerprint is
    shuffled by the first bits of its values: a fingerprint is sent once to each
    prefix that its ball reaches, and the task there makes the values. How many
    bits count as prefix follows from the number of fingerprints. Colliding
    pairs are checked bit by bit. Of the links found in a task, only those are
    returned that are needed to keep its fingerprints connected, so a large
    group gives no more links than it has members in the task.
    """
    distinct = prints.select(F.col(column).alias("value")).where(F.col(column).isNotNull()).distinct()
    radius = (max_distance + 1) // 2
    total = max(1, distinct.count()) * _ball_size(64, radius)
    bits = min(24, max(4, ceil(log2(total / VALUES_PER_PREFIX + 1))))
    low = 64 - bits
    flips = [(sum(1 << (low + b) for b in chosen), r) for r in range(min(radius, bits) + 1) for chosen in combinations(range(bits), r)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    masks = F.array(*[F.struct(F.lit(signed(m)).cast("long").alias("mask"), F.lit(radius - r).alias("left")) for m, r in flips])
    sent = distinct.select("value", F.explode(masks).alias("flip")).select(
        "value", "flip.left", F.shiftrightunsigned(F.col("value").bitwiseXOR(F.col("flip.mask")), low).alias("prefix")
    )

    def compare(table: pa.Table) -> pa.Table:
        values, left = table["value"].to_numpy().view(np.uint64), table["left"].to_numpy().astype(np.int64)
        inner = values & np.uint64((1 << low) - 1)
        found = [np.zeros((2, 0), np.int64)]
        for a, b in ball_collisions(inner, left, low):
            close = (a != b) & (np.bitwise_count(values[a] ^ values[b]) <= max_distance)
            found.append(np.stack(spanning_links(a[close], b[close], len(values))))
        a, b = spanning_links(*np.concatenate(found, axis=1), len(values))
        signed_values = values.view(np.int64)
        return pa.table({"a": signed_values[a], "b": signed_values[b]})

    return sent.groupBy("prefix").applyInArrow(compare, "a long, b long")


def simhash_groups(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Every document with its ``fingerprint``, its group's ``component`` and ``component_id``, the smallest id it is linked to, over any number of links.

    Two documents are linked if their fingerprints differ in at most
    ``max_distance`` bits. Columns named in ``keep`` are carried along. Equal
    texts always share a group, and so do all texts without words. A null id
    never names a group that has another one. ``component`` is a fingerprint of
    the group and tells groups apart where ids are null or repeated.
    """
    prints = written(fingerprints(docs, text, shingle, (doc_id, *keep)), "fingerprints")
    groups = connected_components(close_fingerprints(prints, max_distance))
    smallest = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("smallest"))
    named = smallest.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    print_ids = named.join(ids, "component").select(F.col("fingerprint").alias("_print"), "component", "component_id")
    return prints.join(print_ids, F.col("fingerprint") == F.col("_print")).drop("_print")
