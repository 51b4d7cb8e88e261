"""Byte-level BPE of whole texts through a cache of already encoded parts.

Byte-level BPE first splits a text with a pattern and never merges across the
split. A single space or newline that stands between two visible characters
always starts a new piece of that split, whatever surrounds it, and so does a
comma or full stop right after a letter. A text can be cut there and each part
encoded once. Texts with any other white space (runs of spaces, tabs, leading or
trailing blanks) are encoded whole instead.

Parts are looked up by a 64-bit hash, so memory per part stays small.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from chronolake.llm.hashing import HashIndex, RangeHasher, text_blocks, within

TOKENIZER_FILE = "byte_bpe_50k.json"

# A worker's table has room for half of 2**21 parts; when full, it starts anew.
SLOTS_LOG2 = 21


_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _regular(part: str) -> bool:
    """Whether a part is a comma, full stop, space or newline and then only visible characters."""
    visible = part if part[0] in ",." else part[1:]
    return visible.split() == [visible]


class PartEncoder:
    """Turns texts into token ids.

    ``encode_text`` gives the ids of any text. ``encode_parts`` gives the ids of
    many parts as one array and the number of ids of each.
    """

    def __init__(
        self,
        encode_text: Callable[[str], list[int]],
        encode_parts: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ):
        self._encode_text = encode_text
        self._encode_parts = encode_parts
        self._forget()

    def _forget(self) -> None:
        self._index = HashIndex(SLOTS_LOG2)
        self._ids = np.zeros(1 << 16, np.uint32)
        self._starts = np.zeros(1 << 14, np.int64)  # part i has ids [starts[i], starts[i + 1])
        self._regular = np.zeros(1 << 14, bool)

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        """Encodes parts that the table lacks and remembers them."""
        regular = np.fromiter(map(_regular, parts), bool, len(parts))
        ids, counts = self._encode_parts([p for p, ok in zip(parts, regular) if ok])
        sizes = np.zeros(len(parts), np.int64)
        sizes[regular] = counts
        n, used = self._index.size, self._starts[self._index.size]
        while len(self._starts) <= n + len(parts):
            self._starts, self._regular = np.resize(self._starts, 2 * len(self._starts)), np.resize(self._regular, 2 * len(self._regular))
        while len(self._ids) < used + len(ids):
            self._ids = np.resize(self._ids, 2 * len(self._ids))
        self._ids[used : used + len(ids)] = ids
        self._starts[n + 1 : n + 1 + len(parts)] = used + np.cumsum(sizes)
        self._regular[n : n + len(parts)] = regular
        self._index.add(hashes)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Runs of texts as (ids, offsets): text i has ``ids[offsets[i]:offsets[i + 1]]``. Null is empty."""
        for data, offsets in text_blocks(texts):
            yield self._encode_block(data, offsets)

    def _encode_block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(offsets) - 1
        # A newline put in front of each text makes its first part like all others; its id is dropped again.
        text_starts = offsets[:-1] + np.arange(n)
        block = np.full(len(data) + n, 10, np.uint8)
        inside = np.ones(len(block), bool)
        inside[text_starts] = False
        block[inside] = data
        opens = (block == 32) | (block == 10)
        opens[1:] |= ((block[1:] == 44) | (block[1:] == 46)) & _LETTER[block[:-1]]
        cuts = np.append(np.flatnonzero(opens), len(block))
        hashes = RangeHasher(block).of(cuts[:-1], cuts[1:])
        numbers = self._index.find(hashes)
        missed = np.flatnonzero(numbers < 0)
        if len(missed):
            new, first = np.unique(hashes[missed], return_index=True)
            if self._index.size + len(new) > 1 << (SLOTS_LOG2 - 1):
                self._forget()
                missed = slice(None)
                new, first = np.unique(hashes, return_index=True)
                at = first
            else:
                at = missed[first]
            raw = block.tobytes()
            self._learn(new, [raw[a:b].decode() for a, b in zip(cuts[at].tolist(), cuts[at + 1].tolist())])
            numbers[missed] = self._index.find(hashes[missed])

        starts = self._starts[numbers]
        sizes = self._starts[numbers + 1] - starts
        ends = np.cumsum(sizes)
        ids = self._ids[within(starts, sizes)]
        first_part = np.searchsorted(cuts[:-1], text_starts)
        edges = np.append((ends - sizes)[first_part], ends[-1])
        odd = np.add.reduceat(~self._regular[numbers], first_part) > 0
        pieces, counts = [], np.diff(edges) - 1
        keep = np.ones(len(ids), bool)
        keep[edges[:-1][~odd]] = False
        if not odd.any():
            return ids[keep], np.append(0, np.cumsum(counts))
        for i in range(n):
            if odd[i]:
                text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
                pieces.append(np.asarray(self._encode_text(text), np.uint32))
            else:
                pieces.append(ids[edges[i] + 1 : edges[i + 1]])
        return np.concatenate(pieces), np.append(0, np.cumsum([len(p) for p in pieces]))


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def from_tokenizer_file(path: str) -> PartEncoder:
    """An encoder for a byte-level BPE file of the tokenizers library; no special tokens are added or read."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    opens = np.zeros(tokenizer.get_vocab_size(with_added_tokens=True), bool)
    for piece, i in tokenizer.get_vocab(with_added_tokens=False).items():
        opens[i] = piece[0] in "ĠĊ"  # how the file spells a space and a newline

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode_parts(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encodes parts that open with a blank as one text, in which their first ids show where they begin."""
        blank = np.fromiter((p[0] in " \n" for p in parts), bool, len(parts))
        words = [p for p, ok in zip(parts, blank) if ok]
        ids = [np.asarray(encode_text("".join(words[i : i + 20_000])), np.uint32) for i in range(0, len(words), 20_000)]
        ids = np.concatenate([np.zeros(0, np.uint32), *ids])
        cuts = np.flatnonzero(opens[ids])
        if len(cuts) != len(words):
            raise ValueError("this tokenizer does not split texts before single spaces and newlines")
        rest = [np.asarray(encode_text(p), np.uint32) for p, ok in zip(parts, blank) if not ok]
        sizes = np.empty(len(parts), np.int64)
        sizes[blank], sizes[~blank] = np.diff(np.append(cuts, len(ids))), [len(r) for r in rest]
        starts = np.empty(len(parts), np.int64)
        starts[blank], starts[~blank] = cuts, len(ids) + np.cumsum([0, *map(len, rest)])[:-1]
        return np.concatenate([ids, *rest])[within(starts, sizes)], sizes

    return PartEncoder(encode_text, encode_parts)
