"""Byte-level BPE with sentencepiece, from a vocabulary of ranked byte strings.

A sentencepiece BPE model is a small protocol buffer: its pieces with scores,
and how to normalise text. Merging the best-scored neighbours first is the same
as merging the lowest rank first, so a rank file becomes a model by writing each
byte string as one character per byte, scored by its negative rank, with a
normalisation that changes nothing. Texts are split with the vocabulary's
pattern, and each match is encoded on its own.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.llm.hashing import within
from chronolake.llm.part_encoder import PartEncoder
from chronolake.llm.worker_store import kept

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The published pattern that splits texts for this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Numbers that the sentencepiece model format gives its kinds of pieces and models.
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def rank_path(folder: str | None = None) -> str:
    """The rank file in a folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, in order of rank; ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(piece)) for piece, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [piece for _, piece in ranked]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, n: int) -> bytes:
    return _varint(field << 3) + _varint(n)


def _block(field: int, data: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(data)) + data


def _characters(data: bytes) -> str:
    """One character for each byte: that of its own number, and one beyond them for 0, which pieces must not hold."""
    return data.decode("latin-1").replace("\0", "\u0100")


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the pieces' ranks; one more id stands for unknown."""

    def piece(text: str, score: float, kind: int) -> bytes:
        return _block(1, _block(1, text.encode()) + b"\x15" + struct.pack("<f", score) + _number(3, kind))

    own = b"".join(piece(_characters(p), -rank, _NORMAL) for rank, p in enumerate(pieces))
    unknown = piece("<unk>", 0, _UNKNOWN)
    trainer = _number(3, _BPE) + _number(4, len(pieces) + 1) + _number(40, len(pieces))
    # No added prefix, no removed or rewritten white space.
    normalizer = _block(1, b"identity") + _number(3, 0) + _number(4, 0) + _number(5, 0)
    return own + unknown + _block(2, trainer) + _block(3, normalizer)


def from_ranks(pieces: list[bytes]) -> PartEncoder:
    """An encoder of whole texts with the vocabulary's own ids."""
    import regex
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(pieces))
    split = regex.compile(SPLIT_PATTERN).findall

    def encode_matches(matches: list[str]) -> list[list[int]]:
        return processor.encode([_characters(m.encode()) for m in matches], out_type=int, num_threads=1)

    def encode_text(text: str) -> list[int]:
        return list(chain.from_iterable(encode_matches(split(text))))

    def encode_parts(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        matches = [split(p) for p in parts]
        ids = encode_matches(list(chain.from_iterable(matches))) if parts else []
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum([len(m) for m in matches], dtype=np.int64))]
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), np.diff(ends)

    return PartEncoder(encode_text, encode_parts)


class PieceTable:
    """Turns ids back into the bytes that they stand for."""

    def __init__(self, pieces: list[bytes]):
        self._data = np.frombuffer(b"".join(pieces), np.uint8)
        self._starts = np.append(0, np.cumsum([len(p) for p in pieces]))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts, and where each text starts among them."""
        starts = self._starts[ids]
        sizes = self._starts[ids + 1] - starts
        return self._data[within(starts, sizes)], np.append(0, np.cumsum(sizes))[offsets]


def encode_and_decode(
    documents: DataFrame, ranks_file: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each text's ``ids`` (little-endian unsigned 32-bit) and the bytes ``decoded`` from them.

    Returns one row for each input row: the id column, ``n_tokens``, ``ids`` and
    ``decoded``. A null text is an empty one. Special tokens are ordinary text.
    """
    schema = T.StructType(
        [
            T.StructField(id_col, documents.schema[id_col].dataType),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("decoded", T.BinaryType()),
        ]
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept(("ranks", ranks_file), lambda: from_ranks(read_ranks(ranks_file))).encode
        decode = PieceTable(read_ranks(ranks_file)).decode
        for batch in batches:
            row = 0
            for ids, offsets in encode(batch["text"]):
                data, at = decode(ids.astype(np.int64), offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"][row : row + len(offsets) - 1],
                        pa.array(np.diff(offsets)),
                        binary_array(ids, 4 * offsets),
                        binary_array(data, at),
                    ],
                    names=schema.names,
                )
                row += len(offsets) - 1

    return documents.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).mapInArrow(rows, schema)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Consecutive byte ranges of one array as binary values."""
    at = pa.py_buffer(offsets.astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, at, pa.py_buffer(np.ascontiguousarray(data))])
