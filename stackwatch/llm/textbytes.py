"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

Python tasks get their texts in Arrow batches. The functions here find and hash
the words of a whole piece of such a batch with a few array operations instead
of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
PIECE_BYTES = 1 << 20
#: Bytes hashed at once.
HASHED_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Digits, letters and everything outside ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Piece:
    """Some consecutive rows of a text column: their bytes, and where each row's bytes end."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string or binary column into pieces of about ``size`` bytes; a null has no bytes."""
    column = column.fill_null("").cast(pa.large_binary())
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(buffers[2], dtype=np.uint8) if len(column) and buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield Piece(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def text_batches(batches: Iterable[pa.RecordBatch], place: int, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches`` in batches of about ``size`` bytes in the text column at ``place``; a longer text is a batch of its own.

    Tasks that return whole rows hand them back in such small batches, so that
    neither side holds a second copy of a large one.
    """
    for batch in batches:
        for piece in pieces(batch.column(place), size):
            yield batch.slice(piece.first, piece.n_rows)


@dataclass
class Words:
    """Start and end byte of each word, and for each row the number of words before it (one more entry at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)


def find_words(piece: Piece, table: np.ndarray) -> Words:
    """The longest runs of bytes for which ``table`` is true; a run ends with its row."""
    inside = table[piece.data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(piece.offsets))
    first, last = piece.offsets[filled], piece.offsets[filled + 1] - 1
    starts[first] = inside[first]
    ends[last] = inside[last]
    at = np.flatnonzero(starts)
    return Words(at, np.flatnonzero(ends) + 1, np.searchsorted(at, piece.offsets))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(HASHED_BYTES, _MULTIPLIER, np.uint64), np.full(HASHED_BYTES, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial of its bytes, taken from running sums.

    The bytes are taken `HASHED_BYTES` at a time, cut between words; a longer
    word is put together from its parts. So memory doesn't grow with the data,
    and a word has the same hash wherever it stands.
    """
    up, down = _powers()
    found, at = np.zeros(len(words.starts), np.uint64), 0
    while at < len(found):
        base = words.starts[at]
        end = int(np.searchsorted(words.ends, base + HASHED_BYTES, side="right"))
        if end == at:
            found[at] = _hash_long_word(data[base : words.ends[at]])
            at += 1
            continue
        part, starts, ends = data[base : words.ends[end - 1]], words.starts[at:end] - base, words.ends[at:end] - base
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_byte_values()[part] * up[: len(part)], out=sums[1:])
        found[at:end] = (sums[ends] - sums[starts]) * down[starts]
        at = end
    return mix(found)


def _hash_long_word(data: np.ndarray) -> int:
    up, total = _powers()[0], 0
    for at in range(0, len(data), HASHED_BYTES):
        part = data[at : at + HASHED_BYTES]
        total += int((_byte_values()[part] * up[: len(part)]).sum(dtype=np.uint64)) * pow(_MULTIPLIER, at, 1 << 64)
    return total % (1 << 64)
