"""Vectorised 64-bit hashes of words and other byte ranges.

A range's hash is the sum of random byte values times powers of an odd base,
modulo 2**64, brought to position zero. One running sum over a block of text
therefore gives the hash of every range in it, and equal bytes have equal
hashes in every block, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronolake.llm.worker_store import hand_back_memory

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Random values of the 256 bytes; LOWER gives A-Z the values of a-z.
BYTES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=U64) * U64(2) + U64(1)
LOWER = BYTES.copy()
LOWER[65:91] = BYTES[97:123]

# Space and the control characters 9 to 13 stand between words.
BLANK = np.zeros(256, bool)
BLANK[[32, *range(9, 14)]] = True

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, U64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads a hash over all 64 bits (a bijection)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The distinct values in order."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def within(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of consecutive ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class RangeHasher:
    """Hashes of ranges of one block of bytes."""

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTES):
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(values[data] * _powers_of(_BASE, len(data)), out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each range [start, end)."""
        back = _powers_of(_INVERSE, len(self._sums))
        return mix((self._sums[ends] - self._sums[starts]) * back[starts] + (ends - starts).astype(U64))


def text_blocks(texts: pa.Array, most: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of texts as (bytes, offsets), each of about ``most`` bytes or one longer text; null is empty.

    Text i of a block is ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary()) if texts.null_count else texts.cast(pa.large_binary())
    if not len(texts):
        return
    hand_back_memory()
    _, at, data = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def words_of(
    data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of each text, and where each text's words begin among them."""
    solid = ~blank[data]
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]  # texts meet here, with no blank between
    opens[inner] = solid[inner]
    closes[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


class HashIndex:
    """An open-addressing table from 64-bit hashes to the order in which they were added."""

    def __init__(self, slots_log2: int):
        self._shift = U64(64 - slots_log2)
        self._mask = (1 << slots_log2) - 1
        self._keys = np.zeros(1 << slots_log2, U64)
        self._values = np.zeros(1 << slots_log2, np.int32)
        self.size = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        slots = (keys >> self._shift).astype(np.int64)
        held = self._keys[slots]
        out = np.where(held == keys, self._values[slots], -1)
        rest = np.flatnonzero((held != keys) & (held != 0))
        while len(rest):
            slots[rest] = (slots[rest] + 1) & self._mask
            held = self._keys[slots[rest]]
            same = held == keys[rest]
            out[rest[same]] = self._values[slots[rest[same]]]
            rest = rest[~same & (held != 0)]
        return out

    def add(self, keys: np.ndarray) -> None:
        """Adds distinct keys that it lacks; they get the next numbers."""
        slots = (keys >> self._shift).astype(np.int64)
        numbers = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        rest = np.arange(len(keys))
        while len(rest):
            free = rest[self._keys[slots[rest]] == 0]
            self._keys[slots[free]] = keys[free]
            won = free[self._keys[slots[free]] == keys[free]]
            self._values[slots[won]] = numbers[won]
            rest = rest[self._keys[slots[rest]] != keys[rest]]
            slots[rest] = (slots[rest] + 1) & self._mask
