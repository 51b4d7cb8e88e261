"""Texts whose word sequences overlap: an exact Jaccard join with Bayesian pruning.

A text is the set of its runs of five words. MinHash values of these sets find
candidates: texts meet where all values of one band agree. The values of a
candidate pair are then compared a few at a time, and the pair is dropped as soon
as what has agreed so far makes it improbable that the sets are similar enough.
All that remain are verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm.hashing import BYTES, U64, RangeHasher, distinct, mix, text_blocks, within, words_of
from chronolake.llm.linking import Pairs, similar_items
from chronolake.llm.worker_store import drop_kept
from chronolake.sources.workspace import new_job_dir

WORDS = 5
LEAST_SIMILARITY = 0.8
# With 30 bands of 5 values, a pair at the least similarity meets nowhere once in 150,000 times.
BANDS, BAND_VALUES = 30, 5
# MinHash values compared between two looks at a pair, and the probability below which it is dropped.
LOOK_VALUES = 30
TOLERANCE = 1e-6


def runs_of_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of each text as 32-bit hashes in order, and where each text's begin.

    A text of fewer words is one run; a text without words has none.
    """
    starts, ends, first = words_of(data, offsets)
    words, n = RangeHasher(data, BYTES).of(starts, ends), np.diff(first)
    own = np.where(n >= WORDS, n - WORDS + 1, np.minimum(n, 1))
    at = within(first[:-1], own)
    text = np.repeat(np.arange(len(n)), own)
    end = first[1:][text]
    padded = np.append(words, np.zeros(WORDS, U64))
    runs = np.zeros(len(at), U64)
    for k in range(WORDS):  # a short text's run ends with the text
        runs = runs * U64(0x2545F4914F6CDD1D) + np.where(at + k < end, padded[at + k], U64(k))
    both = distinct((text.astype(U64) << U64(32)) | (mix(runs) >> U64(32)))
    return both.astype(np.uint32), np.searchsorted(both, np.arange(len(n) + 1, dtype=U64) << U64(32))


def minhashes(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of MinHash values for each text that has runs."""
    random = np.random.Generator(np.random.PCG64(11))
    flips = random.integers(0, 1 << 32, BANDS * BAND_VALUES, dtype=np.uint32)
    factors = random.integers(0, 1 << 31, BANDS * BAND_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    starts = first[:-1][np.diff(first) > 0]
    out = np.empty((len(flips), len(starts)), np.uint32)
    if len(starts):
        for k, (flip, factor) in enumerate(zip(flips, factors)):
            out[k] = np.minimum.reduceat((runs ^ flip) * factor, starts)
    return out.T


def least_agreeing(values: int) -> np.ndarray:
    """How many of 1, 2, ... compared values must agree for a pair to stay a candidate.

    With fewer, the probability that the similarity reaches the least one is below
    the tolerance, when all similarities are equally likely beforehand. Values are
    compared by one byte, so one in 256 of the different ones agrees by chance.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    agree = grid + (1 - grid) / 256
    reaches = grid >= LEAST_SIMILARITY
    out = np.zeros(values + 1, np.int64)
    for n in range(1, values + 1):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(agree) + (n - m) * np.log1p(-agree)
        weight = np.exp(log - log.max(1, keepdims=True))
        out[n] = np.argmax(weight[:, reaches].sum(1) / weight.sum(1) >= TOLERANCE)
    return out


def _likely(a: pa.Array, b: pa.Array | None) -> Pairs:
    """Pairs that are still candidates after all looks."""
    x = np.frombuffer(b"".join(a.to_pylist()), np.uint8).reshape(len(a), -1)
    y = x if b is None else np.frombuffer(b"".join(b.to_pylist()), np.uint8).reshape(len(b), -1)
    least = _LEAST_AGREEING
    found = []
    for i in range(0, len(x), 64):
        some = x[i : i + 64]
        agree = np.zeros((len(some), len(y)), np.int16)
        for k in range(LOOK_VALUES):
            agree += some[:, k, None] == y[:, k]
        left, right = np.nonzero(agree >= least[LOOK_VALUES])
        if b is None:
            left, right = left[right > left + i], right[right > left + i]
        agree = agree[left, right].astype(np.int64)
        for k in range(LOOK_VALUES, x.shape[1], LOOK_VALUES):
            agree += (some[left, k : k + LOOK_VALUES] == y[right, k : k + LOOK_VALUES]).sum(1)
            stay = agree >= least[min(k + LOOK_VALUES, x.shape[1])]
            left, right, agree = left[stay], right[stay], agree[stay]
        found.append((left + i, right))
    return tuple(map(np.concatenate, zip(*found)))


_LEAST_AGREEING = least_agreeing(BANDS * BAND_VALUES)


def _sets(values: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All runs of some texts, where each text's begin, and the texts' MinHash bytes."""
    sketch = BANDS * BAND_VALUES
    raw = values.to_pylist()
    runs = np.frombuffer(b"".join(r[sketch:] for r in raw), np.uint32)
    return runs, np.append(0, np.cumsum([(len(r) - sketch) // 4 for r in raw])), pa.array([r[:sketch] for r in raw])


def _alike(a: pa.Array, b: pa.Array | None) -> Pairs:
    """Pairs of candidates whose full sets are similar enough."""
    runs, first, sketches = _sets(a)
    other, other_first, other_sketches = (runs, first, None) if b is None else _sets(b)
    left, right = _likely(sketches, other_sketches)
    if not len(left):
        return left, right
    known, numbers = np.unique(np.concatenate([runs, other]), return_inverse=True)
    runs, other = numbers[: len(runs)], numbers[len(numbers) - len(other) :]
    marked = np.zeros(len(known), bool)
    sizes, other_sizes = np.diff(first), np.diff(other_first)
    order = np.argsort(left, kind="stable")
    left, right = left[order], right[order]
    edges = np.append(np.flatnonzero(np.append(True, left[1:] != left[:-1])), len(left))
    stay = np.zeros(len(left), bool)
    for s, e in zip(edges, edges[1:]):
        own = runs[first[left[s]] : first[left[s] + 1]]
        marked[own] = True
        for k in range(s, e, 256):
            with_ = right[k : min(k + 256, e)]
            size = other_sizes[with_]
            shared = np.add.reduceat(marked[other[within(other_first[with_], size)]].astype(np.int64), np.cumsum(size) - size)
            # In whole numbers, so that a similarity of just the least one counts.
            union = sizes[left[s]] + size - shared
            stay[k : k + len(with_)] = shared * 1000 >= union * round(LEAST_SIMILARITY * 1000)
        marked[own] = False
    return left[stay], right[stay]


def near_texts(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Links texts that share at least ``LEAST_SIMILARITY`` of their runs of five words.

    Returns one row for each input row: the id, ``class_id`` (the smallest id with this
    very text), ``n_links`` (other texts linked to this one), ``group_id`` (the smallest id
    that links reach) and ``kept`` (true for one row of each group). Words are told
    apart by case and punctuation. A null text is an empty one; texts without
    words link with nothing. Null ids count as larger than all others; rows that share an id are
    documents of their own.
    """
    rows = sketched(documents, id_col, text_col)
    return linked(rows).select(F.col("id").alias(id_col), "class_id", "n_links", "group_id", "kept")


def sketched(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Numbered rows with their ids, a digest of the text, its bands, and its MinHash bytes and runs."""
    spark = documents.sparkSession
    folder = new_job_dir(spark, "runs-of-words")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        for batch in batches:
            row = 0
            for data, offsets in text_blocks(batch["text"]):
                runs, first = runs_of_words(data, offsets)
                values, full = minhashes(runs, first), np.flatnonzero(np.diff(first) > 0)
                keys = np.zeros((len(values), BANDS), U64)
                for k in range(BAND_VALUES):
                    keys = mix(keys + values[:, k::BAND_VALUES] + np.arange(BANDS, dtype=U64) * U64(1 << 33))
                bands, data_of = [None] * (len(offsets) - 1), [None] * (len(offsets) - 1)
                # Smallest values of long texts all begin with zeros, so the byte comes from a hash of the value.
                small = (mix(values.astype(U64)) >> U64(56)).astype(np.uint8)
                for i, k, s in zip(full.tolist(), keys.view(np.int64), small):
                    bands[i], data_of[i] = k, s.tobytes() + runs[first[i] : first[i + 1]].tobytes()
                own = batch.slice(row, len(bands))
                yield pa.RecordBatch.from_arrays(
                    [own["id"], own["digest"], pa.array(bands, pa.list_(pa.int64())), pa.array(data_of, pa.binary())],
                    names=["id", "digest", "bands", "data"],
                )
                row += len(bands)

    kind = documents.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    rows = rows.mapInArrow(sketch, f"id {kind}, digest binary, bands array<bigint>, data binary")
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def linked(rows: DataFrame) -> DataFrame:
    """The links of numbered, sketched rows."""
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))
    classes = rows.groupBy("digest").agg(first.alias("first")).select("digest", "first.id", F.col("first.row").alias("item"))
    texts = rows.select(F.col("row").alias("item"), "bands").join(classes.select("item"), "item", "left_semi")
    data = rows.select(F.col("row").alias("item"), "data")
    links = similar_items(
        texts.select(F.explode("bands").alias("key"), "item"),
        data.select("item", F.substring("data", 1, BANDS * BAND_VALUES).alias("data")),
        _likely,
        data,
        _alike,
    )
    groups = classes.join(links, "item", "left").withColumn("group", F.coalesce("group", "item"))
    smallest = groups.groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "item")).alias("least"))
    groups = groups.join(smallest, "group").select(
        "digest",
        F.col("id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.col("least.id").alias("group_id"),
        F.col("least.item").alias("least"),
    )
    return rows.select("id", "digest", "row").join(groups, "digest").withColumn("kept", F.col("row") == F.col("least"))
