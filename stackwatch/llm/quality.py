"""Quality scores from logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwatch.llm.textbytes import NOT_BLANK, Piece, find_words, hash_words, mix, pieces, text_batches
from stackwatch.llm.training import bounded_sample, train

#: Bits of a feature's number; features with the same number share a weight.
FEATURE_BITS = 18
#: Labelled texts of each quality that the model learns from.
TEXTS_PER_LABEL = 3_000
EPOCHS = 4
#: Learning rate, its smoothing, and the penalties on the sum of weights and of their squares.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.0005, 0.01
#: Sum of the values of a text's features.
SCALE = 20.0

# Letters, capitals, digits and each other mark are kinds of characters; all else outside ASCII is a letter.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_TURN = mix(np.arange(1, 256 * 256 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def ngram_features(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all features of a piece's texts, and where each text's features begin.

    A text has its words, pairs of words, and runs of one, two and three word
    shapes. A shape says in which kinds of characters a word begins and ends
    and how they follow each other; a word that repeats the one before has a
    shape of its own.
    """
    words = find_words(piece, NOT_BLANK)
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(piece.n_rows + 1, np.int64)
    hashes = hash_words(piece.data, words)
    kind = _KIND[piece.data]
    turns = np.zeros(len(kind), np.uint64)
    changed = np.flatnonzero(kind[1:] != kind[:-1]) + 1
    turns[changed] = _TURN[kind[changed - 1].astype(np.int64) * 256 + kind[changed]]
    turns[words.starts] = _TURN[kind[words.starts]]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(turns)])
    shape = sums[words.ends] - sums[words.starts]
    new_row = np.zeros(n, bool)
    new_row[words.rows[:-1][words.counts > 0]] = True
    before = np.roll(hashes, 1)
    before[new_row] = 0
    shape = np.where(hashes == before, np.uint64(77), shape)
    shape_1, shape_2 = np.roll(shape, 1), np.roll(shape, 2)
    shape_1[new_row] = 0
    second = np.roll(new_row, 1) | new_row
    shape_2[second] = 0
    k = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]
    found = np.stack([
        hashes * k[0],
        mix(hashes + before * k[1]),
        mix(shape * k[2]),
        mix(shape * k[2] + shape_1 * k[3] + k[0]),
        mix((shape * k[2] + shape_1 * k[3]) * k[1] + shape_2),
    ], axis=1)
    return (found >> np.uint64(64 - FEATURE_BITS)).astype(np.int64).ravel(), words.rows * found.shape[1]


def fit_weights(table: pa.Table, seed: int = 3) -> bytes:
    """Weights learned from columns ``text`` and ``quality`` (0 or 1), one text at a time, by following the regularised leader.

    A text's features weigh by their share of all its features. The last weight is the constant.
    """
    texts, rng = [], np.random.default_rng(seed)
    for piece in pieces(table["text"].combine_chunks()):
        features, rows = ngram_features(piece)
        for a, b in zip(rows[:-1], rows[1:]):
            ids, counts = np.unique(features[a:b], return_counts=True)
            texts.append((np.append(ids, 1 << FEATURE_BITS), np.append(SCALE * counts / max(1, b - a), 1.0)))
    y = table["quality"].to_numpy().astype(np.float64)
    z, n = np.zeros((1 << FEATURE_BITS) + 1), np.zeros((1 << FEATURE_BITS) + 1)

    def weights(ids):
        lead, squares = z[ids], n[ids]
        return np.where(np.abs(lead) <= L1, 0.0, (np.sign(lead) * L1 - lead) / ((BETA + np.sqrt(squares)) / ALPHA + L2))

    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)):
            ids, values = texts[i]
            w = weights(ids)
            gradient = (_sigmoid(w @ values) - y[i]) * values
            sigma = (np.sqrt(n[ids] + gradient * gradient) - np.sqrt(n[ids])) / ALPHA
            z[ids] += gradient - sigma * w
            n[ids] += gradient * gradient
    return weights(slice(None)).astype(np.float32).tobytes()


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_quality_model(labelled: DataFrame, per_label: int = TEXTS_PER_LABEL) -> bytes:
    """Learn from at most about ``per_label`` rows of each quality of ``labelled (text, quality)``; empty if there is none."""
    rows = labelled.where("quality in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("quality").cast("int").alias("quality"))
    return train(bounded_sample(rows, "quality", per_label), fit_weights)


def score_quality(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every document; a column of that name is replaced.

    The score comes from all n-grams of the whole text. A text without words,
    or a null, gets what the constant alone gives. Without a model every score is 0.5.
    """
    docs = docs.drop("score")
    schema = T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = np.frombuffer(shared.value, np.float32) if shared.value else np.zeros((1 << FEATURE_BITS) + 1, np.float32)
        for batch in text_batches(batches, place):
            scores = [np.zeros(0)]
            for piece in pieces(batch.column(place)):
                features, rows = ngram_features(piece)
                total, filled = np.zeros(piece.n_rows), np.flatnonzero(np.diff(rows))
                if len(filled):
                    total[filled] = np.add.reduceat(w[features].astype(np.float64), rows[filled])
                scores.append(_sigmoid(SCALE * total / np.maximum(np.diff(rows), 1) + w[-1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], names=schema.names)

    return docs.mapInArrow(run, schema)
