"""Token ids for vocabularies that drop white space and case, through a cache of already encoded words.

Such a vocabulary never merges across white space, nor from a letter to a comma or
full stop after it. Texts are cut there, and each different part is encoded once;
parts that differ only in the case of A-Z are the same.
Parts are looked up by a 64-bit hash, so memory per part stays small.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from chronolake.llm.hashing import BLANK, LOWER, HashIndex, RangeHasher, text_blocks, within

TOKENIZER_FILE = "word_bpe_49k.json"

# A worker's table has room for half of 2**21 parts; when full, it starts anew.
SLOTS_LOG2 = 21
# Stands between words that are encoded as one text, which takes half the time.
MARK = "~"
# Longer texts are encoded in stretches that end at white space.
STRETCH_BYTES = 2_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[[44, 46]] = True


def parts_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the parts of each text, and where each text's parts begin among them."""
    solid = ~BLANK[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1] | (_STOP[data[1:]] & _LETTER[data[:-1]])
    inner = offsets[:-1][offsets[:-1] < len(data)]
    opens[inner] = solid[inner]
    starts = np.flatnonzero(opens)
    bounds = np.flatnonzero(np.append(opens | ~solid, True))
    return starts, bounds[np.searchsorted(bounds, starts, "right")], np.searchsorted(starts, offsets)


class WordEncoder:
    """Turns texts into token ids; ``encode_words`` gives the ids of each of many texts without white space."""

    def __init__(self, encode_words: Callable[[list[str]], list[np.ndarray]], slots_log2: int = SLOTS_LOG2):
        self._encode_words = encode_words
        self._slots_log2 = slots_log2
        self._forget()

    def _forget(self) -> None:
        self._index = HashIndex(self._slots_log2)
        self._ids = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 14, np.int64)  # part i has ids [ends[i], ends[i + 1])

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        found = self._encode_words(parts)
        n, used = self._index.size, int(self._ends[self._index.size])
        ends = used + np.cumsum([len(ids) for ids in found])
        while len(self._ends) <= n + len(parts):
            self._ends = np.resize(self._ends, 2 * len(self._ends))
        while len(self._ids) < ends[-1]:
            self._ids = np.resize(self._ids, 2 * len(self._ids))
        self._ends[n + 1 : n + 1 + len(parts)] = ends
        self._ids[used : ends[-1]] = np.concatenate(found)
        self._index.add(hashes)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Runs of texts as (ids, offsets): text i has ``ids[offsets[i]:offsets[i + 1]]``. Null is empty."""
        for data, offsets in text_blocks(texts):
            if len(offsets) > 2 or len(data) <= STRETCH_BYTES:
                yield self._encode_block(data, offsets)
                continue
            ids, at = [], 0
            while at < len(data):
                blank = np.flatnonzero(BLANK[data[at + STRETCH_BYTES : at + 2 * STRETCH_BYTES]])
                end = at + STRETCH_BYTES + int(blank[0]) if len(blank) else len(data)
                ids.append(self._encode_block(data[at:end], np.array([0, end - at]))[0])
                at = end
            yield np.concatenate(ids), np.array([0, sum(map(len, ids))])

    def _encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, first = parts_of(data, offsets)
        hashes = RangeHasher(data, LOWER).of(starts, ends)
        numbers = self._index.find(hashes)
        if (numbers < 0).any():
            new, at = np.unique(hashes[numbers < 0], return_index=True)
            at = np.flatnonzero(numbers < 0)[at]
            if self._index.size + len(new) > 1 << (self._slots_log2 - 1):
                self._forget()
                new, at = np.unique(hashes, return_index=True)
                while len(new) > 1 << (self._slots_log2 - 1):  # a stretch with more parts than the table holds
                    self._slots_log2 += 1
                    self._forget()
            raw = data.tobytes()
            self._learn(new, [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            numbers = self._index.find(hashes)
        sizes = self._ends[numbers + 1] - self._ends[numbers]
        return self._ids[within(self._ends[numbers], sizes)], np.append(0, np.cumsum(sizes))[first]


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def from_tokenizer_file(path: str) -> WordEncoder:
    """An encoder for a file of the tokenizers library that drops white space and case; no special tokens are added or read."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    def ids_of(texts: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    ((mark,),) = ids_of([MARK])

    def encode_words(words: list[str]) -> list[np.ndarray]:
        plain = [i for i, word in enumerate(words) if MARK not in word]
        others = [i for i, word in enumerate(words) if MARK in word]
        found: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(words)
        for first in range(0, len(plain), 20_000):
            some = plain[first : first + 20_000]
            (ids,) = ids_of([f" {MARK} ".join(words[i] for i in some)])
            ids = np.array(ids, np.uint32)
            marks = np.flatnonzero(ids == mark)
            if len(marks) != len(some) - 1:
                raise ValueError("this tokenizer does not keep words apart")
            for i, a, b in zip(some, [0, *(marks + 1).tolist()], [*marks.tolist(), len(ids)]):
                found[i] = ids[a:b]
        for i, ids in zip(others, ids_of([words[i] for i in others])):
            found[i] = np.array(ids, np.uint32)
        return found

    return WordEncoder(encode_words)
