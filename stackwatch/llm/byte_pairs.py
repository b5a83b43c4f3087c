"""Byte-pair encoding of texts with a given vocabulary, and decoding.

A tokenizer file in the JSON format of the ``tokenizers`` library says which
pairs of symbols are merged, and in which order. Token ids are kept packed, as
little-endian unsigned 32-bit integers, the form in which training jobs map
them into memory.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwatch.llm.textbytes import pieces

#: Characters of a text that are split into words at once.
SPAN_CHARS = 1 << 19
#: Different words whose tokens a Python worker remembers, and the longest of them.
KNOWN_WORDS, KNOWN_CHARS = 800_000, 40

# The split into words that belongs to byte-level vocabularies.
_CONTRACTION = r"'s|'t|'re|'ve|'m|'ll|'d"
_WORD = regex.compile(_CONTRACTION + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts in ASCII, much faster.
_ASCII_WORD = re.compile(_CONTRACTION + r"| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.A)
# Letters and digits that Unicode got after version 16. The vocabulary's own split takes them for marks.
_RECENT = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    r"\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1"
    r"\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    r"\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    r"\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5"
    r"\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
_HAS_RECENT = regex.compile(f"[{_RECENT}]")
_FIRST_RECENT = "\u0558"
_OLDER = rf"(?![{_RECENT}])"
_WORD_WITH_RECENT = regex.compile(
    rf"{_CONTRACTION}| ?(?:{_OLDER}\p{{L}})+| ?(?:{_OLDER}\p{{N}})+| ?(?:[^\s\p{{L}}\p{{N}}]|[{_RECENT}])+|\s+(?!\S)|\s+"
)
# A blank after another character always begins a new word.
_BREAK = regex.compile(r"(?<=\S) ")


def byte_letters() -> dict[str, int]:
    """The character by which byte-level vocabularies write each byte: printable ones stand for themselves, the others for characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Known(dict):
    """Packed tokens of the words met so far."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, word: str) -> bytes:
        tokens = self.make(word)
        if len(word) <= KNOWN_CHARS:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = tokens
        return tokens


class _Strings(dict):
    """Bytes of each token; an id without a token stands for nothing."""

    def __missing__(self, token: int) -> bytes:
        return b""


class BytePairs:
    """Encoder and decoder of one byte-level vocabulary."""

    def __init__(self, definition: str):
        given = json.loads(definition)
        model, split, added = given["model"], given["pre_tokenizer"] or {}, given["added_tokens"]
        plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        plain = plain and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not given.get("normalizer")
        if not plain or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("only byte-level vocabularies without further text changes can be used")
        vocabulary, letters = model["vocab"], byte_letters()
        self.first = [vocabulary[letter] for letter in sorted(letters, key=letters.get)]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        #: How early two neighbouring tokens are merged, and what they become at each rank.
        self.ranks, self.merged = {}, []
        for a, b in pairs:
            self.ranks[vocabulary[a], vocabulary[b]] = len(self.merged)
            self.merged.append(vocabulary[a + b])
        self.strings = _Strings({i: bytes(map(letters.__getitem__, s)) for s, i in vocabulary.items()})
        self.added = {t["content"]: pack("<I", t["id"]) for t in added}
        self.strings |= {t["id"]: t["content"].encode() for t in added}
        names = sorted(map(regex.escape, self.added), key=len, reverse=True)
        self._added = regex.compile(f"({'|'.join(names)})") if names else None
        self._known = _Known(self.merge)

    def merge(self, word: str) -> bytes:
        """Packed tokens of one word.

        The symbols form a list linked both ways. A queue holds the possible
        merges by rank, then by place. A merge puts the two new neighbours into
        the queue; entries whose symbols have changed since are skipped.
        """
        symbols = [self.first[b] for b in word.encode()]
        rank_of, n = self.ranks.get, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # An entry is a single number, the rank in front of the place.
        queue = [rank << 32 | i for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, left = entry >> 32, entry & 0xFFFFFFFF
            right = after[left]
            if right == n or rank_of((symbols[left], symbols[right])) != rank:
                continue
            new = symbols[left] = self.merged[rank]
            symbols[right] = -1
            after[left] = right = after[right]
            if right < n:
                before[right] = left
                if (rank := rank_of((new, symbols[right]))) is not None:
                    heappush(queue, rank << 32 | left)
            if left and (rank := rank_of((symbols[before[left]], new))) is not None:
                heappush(queue, rank << 32 | before[left])
        left = [s for s in symbols if s >= 0]
        return pack(f"<{len(left)}I", *left)

    def encode(self, text: str) -> bytes:
        """Packed tokens of a text; strings of added tokens, such as an end mark, become those tokens."""
        found = []
        for part in self._added.split(text) if self._added else [text]:
            if part in self.added:
                found.append(self.added[part])
                continue
            word = _ASCII_WORD if part.isascii() else _WORD if max(part) < _FIRST_RECENT or not _HAS_RECENT.search(part) else _WORD_WITH_RECENT
            at = 0
            while at < len(part):
                cut = _BREAK.search(part, at + SPAN_CHARS)
                end = cut.start() if cut else len(part)
                found += map(self._known.__getitem__, word.findall(part, at, end) if cut or at else word.findall(part))
                at = end
        return b"".join(found)

    def decode(self, tokens: bytes) -> str:
        """The text of packed tokens; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, np.frombuffer(tokens, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(definition: str) -> BytePairs:
    """The codec of a definition; the tasks of a Python worker share it with the words that it knows."""
    return BytePairs(definition)


def _map_column(df: DataFrame, source: str, target: str, kind: T.DataType, definition: str, convert) -> DataFrame:
    """Add ``target``, made from ``source`` by ``convert(codec, value)``."""
    df = df.drop(target)
    place, schema = df.columns.index(source), T.StructType([*df.schema.fields, T.StructField(target, kind)])
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for piece in pieces(batch.column(place)):
                part = batch.slice(piece.first, piece.n_rows)
                made = pa.array([None if v.as_py() is None else convert(codec, v.as_py()) for v in part.column(place)], pa.binary() if kind == T.BinaryType() else pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=schema.names)

    return df.mapInArrow(run, schema)


def encode_texts(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """Add ``tokens``, the packed token ids of the whole text, to every document; a column of that name is replaced.

    ``definition`` is the content of a tokenizer file. Null and empty texts have
    no tokens (an empty value). Repeated rows are encoded each.
    """
    docs = docs.withColumn(text, F.coalesce(text, F.lit("")))
    return _map_column(docs, text, "tokens", T.BinaryType(), definition, BytePairs.encode)


def decode_tokens(rows: DataFrame, definition: str, tokens: str = "tokens") -> DataFrame:
    """Add ``text``, what the packed ids of ``tokens`` say, to every row; a column of that name is replaced. Null stays null."""
    return _map_column(rows, tokens, "text", T.StringType(), definition, BytePairs.decode)
