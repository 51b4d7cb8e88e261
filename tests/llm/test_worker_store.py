"""What Python workers keep from one task to the next."""

from __future__ import annotations

import tracemalloc

import numpy as np

from chronolake.llm import ngram_model, worker_store


def test_a_worker_keeps_one_object_at_a_time():
    made = []

    def get(key):
        return worker_store.kept(key, lambda: made.append(key) or [key])

    worker_store.drop_kept()
    assert get("a") is get("a")
    assert get("b") == ["b"] and get("a") == ["a"]
    assert made == ["a", "b", "a"]
    worker_store.drop_kept()


def test_sums_of_words_take_little_more_memory_than_their_pairs():
    words = np.random.default_rng(5).integers(0, 1000, 1_000_000).astype(np.uint64)
    counts = words.astype(np.int64) % 3 + 1
    tracemalloc.start()
    distinct, rows = ngram_model._per_word(words, follows=counts, once=counts == 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * words.nbytes  # a row of all fields for each pair takes six times as much
    n = np.bincount(words.astype(np.int64))
    assert distinct.tolist() == list(range(1000))
    assert rows[:, 2].tolist() == (n * (np.arange(1000) % 3 + 1)).tolist()
    assert rows[:, 3].tolist() == np.where(np.arange(1000) % 3 == 0, n, 0).tolist()
    assert not rows[:, [0, 1, 4, 5]].any()
