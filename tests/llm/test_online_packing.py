"""Online packing against the tokenizer itself and the rules of a packing. All texts are made up for these tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from chronolake.llm import word_encoder
from chronolake.llm.open_windows import OpenWindows, pack_online, tail_starts

ODD = [None, "", " ", "\n\n", "It's 10,000.5 m.", "a,b.c ,d", "É é tab\there", "no break space", "東京 tokyo", "<|endoftext|>", "a~b ~ ~~ c"]
SCHEMA = "doc_id long, text string, key string, ids int, part string, offset int"


def encoder():
    path = word_encoder.tokenizer_path()
    return lambda: word_encoder.from_tokenizer_file(path)


@pytest.fixture(scope="module")
def ids_of():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_encoder.tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(4)
    made = [" ".join("".join(pick.choices("abcdefg", k=pick.randint(1, 7))) for _ in range(pick.randint(1, 300))) for _ in range(150)]
    return [*ODD, *made, "long text. " * 9000, "x" * 5000]


@pytest.mark.parametrize("windows, capacity", [(1, 16), (5, 256), (64, 4096)])
def test_every_id_lies_in_one_place_and_nothing_is_padded(spark, texts, ids_of, windows, capacity):
    rows = [(i, text, "k", 1, "p", 2) for i, text in enumerate(texts)]
    rows += [(None, "no id", None, None, None, None), rows[-1]]
    out = pack_online(spark.createDataFrame(rows, SCHEMA).repartition(3), encoder(), windows=windows, capacity=capacity).collect()

    documents, sequences = {}, {}
    for r in out:
        assert len(r["ids"]) == 4 * r["length"] > 0
        documents.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    for key, text in [(i, text) for i, text, *_ in rows[:-2]] + [(None, "no id")]:
        want, pieces = ids_of(text), sorted(documents[key], key=lambda r: r["start"])
        assert {r["doc_tokens"] for r in pieces} == {len(want)}
        if key == len(texts) - 1:  # this row is there twice
            assert sum(r["length"] for r in pieces) == 2 * len(want)
            continue
        assert [r["start"] for r in pieces] == [0, *np.cumsum([r["length"] for r in pieces])[:-1]]
        assert b"".join(r["ids"] for r in pieces) == want.tobytes()
    lengths = []
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r["offset"])
        lengths.append(sum(r["length"] for r in pieces))
        assert [r["offset"] for r in pieces] == [0, *np.cumsum([r["length"] for r in pieces])[:-1]]
    short = [n for n in lengths if n != capacity]
    assert len(set(short)) == len(short) and all(n < capacity and n & (n - 1) == 0 for n in short)


def test_no_documents_give_no_pieces(spark):
    assert pack_online(spark.createDataFrame([], SCHEMA), encoder()).collect() == []


def test_a_document_goes_where_it_leaves_the_smallest_gap():
    space = OpenWindows(10, 2)
    assert list(space.add("a", np.zeros(6, "<u4"))) == list(space.add("b", np.zeros(7, "<u4"))) == []
    assert [[p[0] for p in w] for w in space.add("c", np.zeros(3, "<u4"))] == [["b", "c"]]
    assert list(space.add("d", np.zeros(9, "<u4"))) == []
    (full,) = space.add("e", np.zeros(6, "<u4"))  # fits nowhere, so its head fills up the fullest
    assert [(p[0], p[2], len(p[3]) // 4, p[4]) for p in full] == [("d", 0, 9, 0), ("e", 0, 1, 9)]
    assert sorted(w[0][0] for w in space.left()) == ["a", "e"]


def test_the_tail_has_falling_powers_of_two():
    assert [tail_starts(n) for n in (0, 1, 13)] == [[0], [0, 1], [0, 8, 12, 13]]


def test_parts_are_encoded_like_whole_texts(texts, ids_of):
    import pyarrow as pa

    own = word_encoder.WordEncoder(word_encoder.from_tokenizer_file(word_encoder.tokenizer_path())._encode_words, slots_log2=6)
    for ids, offsets in own.encode(pa.array(texts)):
        assert zlib.crc32(ids.tobytes()) and len(offsets) > 1
    found = [ids[a:b] for ids, offsets in own.encode(pa.array(texts)) for a, b in zip(offsets, offsets[1:])]
    assert all(np.array_equal(a, ids_of(text)[:-1]) for a, text in zip(found, texts, strict=True))
