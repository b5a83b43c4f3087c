"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwatch.llm.textbytes import Piece, pieces
from stackwatch.llm.training import bounded_sample, train

#: Bytes that the network sees at once; a text is cut into such windows.
WINDOW_BYTES = 256
#: Widths of the filters, in bytes, and the number of filters of each width.
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Texts of each language that the network learns from.
TEXTS_PER_LANGUAGE = 1_500
EPOCHS = 8
#: Language of a text without letters.
UNDETERMINED = "und"

# Letters of either case are one symbol each, bytes outside ASCII share 37 symbols, everything else is symbol 0.
SYMBOLS = 64
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % 37


def symbols(data: np.ndarray) -> np.ndarray:
    """The network's symbol of each byte; capitals of Latin-1 letters count as small ones."""
    out = _SYMBOL[data]
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[:-1] == 0xC3)) + 1
    out[capital] = _SYMBOL[data[capital] + 0x20]
    return out


def cut_windows(piece: Piece, length: int = WINDOW_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a piece's texts, the last of each text filled up with blanks, and the text of each window."""
    codes, sizes = symbols(piece.data), np.diff(piece.offsets)
    n = -(-sizes // length)
    first = np.cumsum(n) - n
    out = np.zeros(int(n.sum()) * length, np.uint8)
    for a, b, to in zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist(), (first * length).tolist()):
        out[to : to + b - a] = codes[a:b]
    return out.reshape(-1, length), np.repeat(np.arange(piece.n_rows), n)


class ByteNetwork:
    """Filters of several widths over symbols, each followed by its maximum over the window, then softmax."""

    def __init__(self, languages: list[str], seed: int = 5):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {w: rng.normal(0, 0.3, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.weights = np.zeros((len(WIDTHS) * FILTERS, len(languages)), np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def learn(self, x: np.ndarray, y: np.ndarray, rate: float, step: dict) -> None:
        """One gradient step (Adagrad) on a batch of windows."""
        peaks, places = [], []
        for w, table in self.filters.items():
            answer = sum(table[j][x[:, j : x.shape[1] - w + 1 + j]] for j in range(w))
            at = answer.argmax(axis=1)
            places.append(at)
            peaks.append(np.take_along_axis(answer, at[:, None, :], 1)[:, 0])
        hidden = np.maximum(np.concatenate(peaks, axis=1), 0)
        error = _softmax(hidden @ self.weights + self.bias)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        back = (error @ self.weights.T) * (hidden > 0)

        def move(name, values, gradient):
            step[name] = step.get(name, 1e-6) + gradient * gradient
            values -= (rate * gradient / np.sqrt(step[name])).astype(np.float32)

        for k, (w, table) in enumerate(self.filters.items()):
            gradient = np.zeros_like(table)
            part, at = back[:, k * FILTERS : (k + 1) * FILTERS], places[k]
            for j in range(w):
                np.add.at(gradient[j], (np.take_along_axis(x, at + j, 1), np.arange(FILTERS)), part)
            move(w, table, gradient)
        move("weights", self.weights, hidden.T @ error)
        move("bias", self.bias, error.sum(axis=0))

    def prepare(self) -> None:
        """Add up the filters over pairs of neighbouring symbols, so that a window needs one look-up a pair."""
        pair = lambda a, b: (a[:, None, :] + b[None, :, :]).reshape(SYMBOLS * SYMBOLS, -1)
        two, three, four = (self.filters[w] for w in WIDTHS)
        self.pairs = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], axis=1)
        self.late = np.concatenate([pair(three[2], np.zeros_like(three[2])), pair(four[2], four[3])], axis=1)

    def logits(self, x: np.ndarray) -> np.ndarray:
        """Scores of the languages for each window."""
        x = np.pad(x, ((0, 0), (0, 3)))
        both = x[:, :-1].astype(np.intp) * SYMBOLS + x[:, 1:]
        length = x.shape[1] - 3
        answer = self.pairs.take(both[:, :length], axis=0)
        answer[:, :, FILTERS:] += self.late.take(both[:, 2 : length + 2], axis=0)
        return np.maximum(answer.max(axis=1), 0) @ self.weights + self.bias


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_network(table: pa.Table, seed: int = 5) -> bytes:
    """Train on columns ``text`` and ``lang``: from each text windows of random place and length, short ones included."""
    languages = sorted(set(table["lang"].to_pylist()))
    number = {name: i for i, name in enumerate(languages)}
    rng, x, y = np.random.default_rng(seed), [], []
    for text, lang in zip(table["text"].to_pylist(), table["lang"].to_pylist()):
        data = np.frombuffer(text.encode(), np.uint8)
        if not len(data):
            continue
        codes = symbols(data)
        for length in (WINDOW_BYTES // 2, int(rng.integers(4, 48))):
            start = int(rng.integers(0, max(1, len(codes) - length)))
            window = codes[start : start + length]
            x.append(np.pad(window, (0, WINDOW_BYTES // 2 - len(window))))
            y.append(number[lang])
    network, step = ByteNetwork(languages, seed), {}
    x, y = np.array(x, np.uint8).reshape(len(x), -1).astype(np.int64), np.array(y, np.int64)
    for epoch in range(EPOCHS):
        order = rng.permutation(len(x))
        for i in range(0, len(order), 64):
            network.learn(x[order[i : i + 64]], y[order[i : i + 64]], 0.1 / (1 + epoch), step)
    return pickle.dumps(network)


def train_language_model(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> bytes:
    """Learn from at most about ``per_language`` texts of each non-null ``lang`` of ``labelled (text, lang)``; empty if there is none."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    return train(bounded_sample(rows, "lang", per_language), fit_network)


def identify_languages(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document; columns of these names are replaced.

    The whole text is cut into windows of fixed length. The windows' scores are
    averaged by the number of letters they hold, and softmax makes
    probabilities of them. A text that is null or has no letter is ``und`` with
    score 0, and so is every text if the model has learned no language.
    """
    docs = docs.drop("lang_pred", "score")
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = pickle.loads(shared.value) if shared.value else None
        if network:
            network.prepare()
        for batch in batches:
            texts = batch.column(place)
            names, scores = [], []
            for piece in pieces(texts) if network else ():
                windows, owner = cut_windows(piece)
                total = np.zeros((piece.n_rows, len(network.languages)))
                letters = np.zeros(piece.n_rows)
                for i in range(0, len(windows), 32):
                    part = windows[i : i + 32]
                    weight = (part > 0).sum(axis=1)
                    np.add.at(total, owner[i : i + 32], network.logits(part) * weight[:, None])
                    np.add.at(letters, owner[i : i + 32], weight)
                chance = _softmax(total / np.maximum(letters, 1)[:, None])
                best = chance.argmax(axis=1)
                names += [network.languages[k] for k in best]
                scores.append(chance[np.arange(len(best)), best])
            has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
            if not network:
                names, scores, has_letter = [UNDETERMINED] * len(texts), [np.zeros(len(texts))], pa.array([False] * len(texts))
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pc.if_else(has_letter, pa.array(names, pa.string()), UNDETERMINED),
                    pc.if_else(has_letter, pa.array(np.concatenate([np.zeros(0), *scores])), 0.0),
                ],
                names=schema.names,
            )

    return docs.mapInArrow(run, schema)


def held_out(doc_id: Column, parts: int = 3) -> Column:
    """Whether a document is kept from learning: one in ``parts``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 1, F.lit(False))
