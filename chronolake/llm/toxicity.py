"""Toxicity by logistic regression over hashed words, word pairs and skip pairs.

The weights are learned by FTRL-proximal: each coordinate has a learning rate of
its own, which falls as its gradients add up, and the L1 penalty keeps all
coordinates at zero that do not earn their place. What is left is a short list of
weights, small enough to travel with every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.llm.hashing import LOWER, U64, RangeHasher, distinct, mix, text_blocks, words_of
from chronolake.llm.worker_store import drop_kept

# Labelled texts to learn from, at most; a hash of the text picks them.
LABELLED_TEXTS = 12_000
PASSES = 4
# Features are hashed to 2**FEATURE_BITS coordinates.
FEATURE_BITS = 22
ALPHA, BETA, L1, L2 = 1.0, 1.0, 10.0, 1.0

# Words here are runs of letters, digits and bytes beyond ASCII.
_APART = np.ones(256, bool)
_APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def features_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The coordinates of all texts' words, neighbours and next-but-one neighbours, and the text of each."""
    starts, ends, first = words_of(data, offsets, _APART)
    words = RangeHasher(data, LOWER).of(starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes, texts = [words], [text]
    for gap in (1, 2):
        same = np.flatnonzero(text[gap:] == text[:-gap])
        hashes.append(mix(words[same] * U64(2 * gap + 1) + words[same + gap]))
        texts.append(text[same])
    return (np.concatenate(hashes) >> U64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(texts)


class FtrlProximal:
    """Logistic regression on sets of coordinates; the last coordinate is always on."""

    def __init__(self) -> None:
        self._z = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
        self._n = np.zeros((1 << FEATURE_BITS) + 1, np.float32)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self._z[at], self._n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self._n[at]
        self._z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / ALPHA * w
        self._n[at] = n + gradient**2


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> dict[int, float]:
    """Learns from at most ``LABELLED_TEXTS`` rows and returns the weights that are not zero.

    Rows without a label are left out, a null text is an empty one. The rows are
    learned from in an order given by their hashes, in one task, as each step
    builds on the one before it.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = rows.dropna(subset=["label"]).withColumn("order", F.xxhash64("text", "label"))
    rows = rows.orderBy("order").limit(LABELLED_TEXTS).select("text", "label")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        sets: list[np.ndarray] = []
        labels: list[int] = []
        for batch in batches:
            labels += batch["label"].to_pylist()
            for data, offsets in text_blocks(batch["text"]):
                at, text = features_of(data, offsets)
                both = distinct((text << (FEATURE_BITS + 1)) | at)
                edges = np.searchsorted(both >> (FEATURE_BITS + 1), np.arange(len(offsets)))
                at = (both & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
                sets += [np.append(at[a:b], np.int32(1 << FEATURE_BITS)) for a, b in zip(edges, edges[1:])]
        model = FtrlProximal()
        for _ in range(PASSES):
            for at, label in zip(sets, labels):
                model.learn(at, label)
        weights = model.weights(slice(None)).astype(np.float64)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used], pa.float64())], names=["at", "weight"])

    return dict(rows.coalesce(1).mapInArrow(learn, "at bigint, weight double").collect())


def scorer(weights: dict[int, float]) -> Callable[[str], Column]:
    """A function of a text column: how likely the text is toxic, from 0 to 1. A null text is an empty one."""
    at = np.fromiter(weights, np.int64, len(weights))
    values = np.fromiter(weights.values(), np.float64, len(weights))

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        drop_kept()
        table = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
        table[at] = values
        for texts in batches:
            out = [np.zeros(0)]
            for data, offsets in text_blocks(texts):
                own, text = features_of(data, offsets)
                told = np.flatnonzero(table[own])
                both = distinct((text[told] << FEATURE_BITS) | own[told])  # each feature counts once in a text
                weight = table[both & ((1 << FEATURE_BITS) - 1)]
                total = np.bincount(both >> FEATURE_BITS, weight, len(offsets) - 1) + table[-1]
                out.append(1 / (1 + np.exp(-np.clip(total, -700, 700))))
            yield pa.array(np.concatenate(out))

    return scores
