"""An interpolated modified Kneser-Ney model of word pairs, kept as sorted hash arrays.

Counting runs as one Spark job. Tasks reduce their texts to distinct words and
word pairs with counts and send them on in packed blocks, sharded by hash, so
that neither a frequent word nor a frequent pair meets in one task. Each shard is
then merged and written as one file of sorted arrays in a shared folder, which
scoring tasks map into memory and search with sorted queries.

A word is any run of characters without blanks, A-Z read as a-z. Each text ends
with one end token. Words are told apart by 64-bit hashes, pairs by the upper
halves of their words' hashes. The unigram level uses continuation counts and
shares what it discounts evenly among all known words and one unknown word.
"""

from __future__ import annotations

import os
import uuid
from collections import OrderedDict
from collections.abc import Callable, Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.llm.hashing import LOWER, U64, RangeHasher, mix, text_blocks, words_of
from chronolake.llm.worker_store import drop_kept, hand_back_memory, kept
from chronolake.sources.workspace import new_job_dir

# Text that one shard stands for. Sets how many shards there are, not what is counted.
SHARD_BYTES = 8_000_000
# Files of a model that a worker keeps mapped at once; each mapping holds a file handle.
MAPPED_FILES = 400
# Tokens after which a counting task sends on what it has.
TOKENS_AT_ONCE = 3_000_000

START, END = mix(np.array([1, 2], U64))
HIGH = U64(0xFFFFFFFF00000000)
LOW = U64(32)

_PACKED = T.StructType(
    [
        T.StructField("pairs", T.BooleanType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("keys", T.BinaryType()),
        T.StructField("counts", T.BinaryType()),
    ]
)
# What is known of each word: its tokens, the distinct words before it, and as the first
# word of pairs all its tokens and its pairs seen once, twice and more often.
WORD_FIELDS = ("tokens", "before", "follows", "once", "twice", "more")


def shared_path(folder: str) -> str:
    """The path at which tasks reach a shared folder, which must be mounted on every machine."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"{folder} cannot be mapped into memory; the shared folder must be mounted as files")
    return url.path


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens, each text closed by the end token, and where each text begins."""
    starts, ends, first = words_of(data, offsets)
    at = first[1:] + np.arange(len(first) - 1)
    tokens = np.full(len(starts) + len(at), END, U64)
    inside = np.ones(len(tokens), bool)
    inside[at] = False
    tokens[inside] = RangeHasher(data, LOWER).of(starts, ends)
    return tokens, np.append(0, at + 1)


def pairs_of(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One key for each token and the one before it: the upper halves of both hashes."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = START
    return (before & HIGH) | (tokens >> LOW)


def _planes(keys: np.ndarray) -> bytes:
    """Sorted keys byte by byte, so that their equal upper bytes compress."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(U64).reshape(-1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their rows of counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts[order], first)


def _per_word(words: np.ndarray, **fields: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words in order, with the sums of the given ``WORD_FIELDS`` in their rows and zeros in the others.

    Only what is summed up has all fields, as there are far more pairs than words.
    """
    order = np.argsort(words)
    words = words[order]
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
    rows = np.zeros((len(first), len(WORD_FIELDS)), np.int64)
    for name, values in fields.items():
        rows[:, WORD_FIELDS.index(name)] = np.add.reduceat(values[order], first, dtype=np.int64)
    return words[first], rows


def _packed(pairs: bool, keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """Sorted keys with their counts, one row for each shard."""
    shard = ((keys >> LOW) * U64(shards) >> LOW).astype(np.int64)
    edges = np.searchsorted(shard, np.arange(shards + 1))
    full = np.flatnonzero(np.diff(edges))
    spans = [slice(edges[i], edges[i + 1]) for i in full]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([pairs] * len(full), pa.bool_()),
            pa.array(full, pa.int32()),
            pa.array([_planes(keys[s]) for s in spans], pa.binary()),
            pa.array([counts[s].tobytes() for s in spans], pa.binary()),
        ],
        names=_PACKED.names,
    )


def _save(path: str, *arrays: np.ndarray) -> None:
    """Writes arrays one after the other; a task that runs twice leaves one whole file."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    with open(draft, "wb") as file:
        for a in arrays:
            file.write(np.ascontiguousarray(a).tobytes())
    os.replace(draft, path)


def _unmixed(keys: np.ndarray) -> np.ndarray:
    """What ``mix`` made these keys from."""
    keys = keys ^ (keys >> U64(31)) ^ (keys >> U64(62))
    keys = keys * U64(pow(0x94D049BB133111EB, -1, 1 << 64))
    keys = keys ^ (keys >> U64(27)) ^ (keys >> U64(54))
    keys = keys * U64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return keys ^ (keys >> U64(30)) ^ (keys >> U64(60))


def _shards_in(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, int, list[np.ndarray], list[bytes]]]:
    """The rows of each shard in turn, from rows sorted by shard."""
    now, keys, counts = None, [], []
    for batch in batches:
        for pairs, shard, k, c in zip(*(batch[name] for name in _PACKED.names)):
            if (own := (pairs.as_py(), shard.as_py())) != now:
                if keys:
                    yield *now, keys, counts
                now, keys, counts = own, [], []
            keys.append(_from_planes(k.as_buffer()))
            counts.append(c.as_buffer())
    if keys:
        yield *now, keys, counts


def train(texts: DataFrame, text_col: str = "text") -> dict:
    """Counts all texts and stores the model; returns what ``score`` needs to use it.

    A null text is an empty one, which still has its end token. No rows at all
    give a model that knows no word.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    folder = shared_path(new_job_dir(spark, "word-pairs"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        words: list[np.ndarray] = []
        pairs: list[np.ndarray] = []

        def sums() -> Iterator[pa.RecordBatch]:
            yield _packed(False, *np.unique(np.concatenate(words), return_counts=True), shards)
            keys, counts = np.unique(mix(np.concatenate(pairs)), return_counts=True)
            yield _packed(True, keys, np.minimum(counts, 2**32 - 1).astype(np.uint32), shards)

        for batch in batches:
            for data, offsets in text_blocks(batch["text"]):
                tokens, first = tokens_of(data, offsets)
                words.append(tokens)
                pairs.append(pairs_of(tokens, first))
                if sum(map(len, words)) >= TOKENS_AT_ONCE:
                    yield from sums()
                    words, pairs = [], []
        if words:
            yield from sums()

    def merge_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Writes the pairs of each shard; what they say of single words goes on with the words' own counts."""
        drop_kept()
        for is_pairs, shard, keys, counts in _shards_in(batches):
            hand_back_memory()
            each = np.concatenate([np.frombuffer(c, np.uint32 if is_pairs else np.int64) for c in counts])
            keys, each = _summed(np.concatenate(keys), each.astype(np.int64))
            if not is_pairs:
                rows = np.zeros((len(keys), len(WORD_FIELDS)), np.int64)
                rows[:, 0] = each
                yield _packed(False, keys, rows, shards)
                continue
            _save(f"{folder}/pairs-{shard:06}", _within_shard(keys, shards), each.astype(np.float32))
            plain = _unmixed(keys)
            first = _per_word(plain & HIGH, follows=each, once=each == 1, twice=each == 2, more=each > 2)
            yield _packed(True, *first, shards)
            yield _packed(True, *_per_word(plain << LOW, before=np.ones(len(keys), bool)), shards)
            for n in range(1, 5):  # counts of counts, told apart by a shard of their own
                total = np.array([n, int((each == n).sum())], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([True]), pa.array([-1], pa.int32()), pa.array([b""]), pa.array([total.tobytes()])],
                    names=_PACKED.names,
                )

    def merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Joins what the pairs say of a word to the word itself and writes each shard of words."""
        drop_kept()
        whole: dict[int, tuple] = {}
        for batch in batches:
            for pairs, shard, k, c in zip(*(batch[name] for name in _PACKED.names)):
                if shard.as_py() < 0:
                    n, total = np.frombuffer(c.as_buffer(), np.int64)
                    yield pa.RecordBatch.from_pydict({"name": [f"pairs{n}"], "n": [int(total)]})
                    continue
                rows = np.frombuffer(c.as_buffer(), np.int64).reshape(-1, len(WORD_FIELDS))
                whole.setdefault(shard.as_py(), ([], []))[0 if pairs.as_py() else 1].append((_from_planes(k.as_buffer()), rows))
        for shard, (halves, words) in whole.items():
            halves, halves_rows = _summed(*map(np.concatenate, zip(*halves)))
            words, rows = _summed(*map(np.concatenate, zip(*words))) if words else (np.zeros(0, U64), halves_rows[:0])
            if len(words):  # words whose upper halves are the same share what is known of their pairs
                at = np.minimum(np.searchsorted(halves, words & HIGH), len(halves) - 1)
                rows[:, 1:] = np.where((halves[at] == words & HIGH)[:, None], halves_rows[at, 1:], 0)
            start = halves == START & HIGH
            keys = np.append(words, START) if start.any() else words
            rows = np.concatenate([rows, halves_rows[start]]) if start.any() else rows
            order = np.argsort(keys)
            _save(f"{folder}/words-{shard:06}", keys[order], *rows[order].T.astype(np.float64))
            before = rows[rows[:, 0] > 0, 1]
            sums = {"tokens": int(rows[:, 0].sum()), "words": len(words), "before": int(before.sum())}
            sums |= {f"before{n}": int((before == n).sum()) for n in range(1, 5)} | {"before5": int((before > 4).sum())}
            yield pa.RecordBatch.from_pydict({"name": list(sums), "n": list(sums.values())})

    def by_shard(df: DataFrame) -> DataFrame:
        return df.repartition(shards, "pairs", "shard").sortWithinPartitions("pairs", "shard")

    counted = by_shard(texts.mapInArrow(count, _PACKED)).mapInArrow(merge_pairs, _PACKED)
    sums = counted.repartition(shards, "shard").mapInArrow(merge_words, "name string, n bigint")
    totals = dict(sums.groupBy("name").agg(F.sum("n")).collect())  # a dozen numbers
    return {"folder": folder, "shards": shards, "totals": totals}


def _within_shard(keys: np.ndarray, shards: int) -> np.ndarray:
    """The 32 bits of each key that follow what its shard already tells."""
    most = U64(0xFFFFFFFF)
    upper, lower = (keys >> LOW) * U64(shards) & most, (keys & most) * U64(shards) >> LOW
    return np.minimum(upper + lower, most).astype(np.uint32)


def discounts(counts: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(n, 1) for n in counts)
    y = n1 / (n1 + 2 * n2)
    off = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.clip(off, [0, 0.05, 0.05, 0.05], [0, 1, 2, 3])


class Model:
    """A stored model, mapped into memory; its pages are shared by all tasks of a machine."""

    def __init__(self, folder: str, shards: int, totals: dict[str, int]):
        self.shards, self.totals = shards, totals
        self._folder, self._mapped = folder, OrderedDict()
        self._pair_off = discounts([totals.get(f"pairs{n}", 0) for n in range(1, 5)])
        self._word_off = discounts([totals.get(f"before{n}", 0) for n in range(1, 5)])
        known = [totals.get(f"before{n}", 0) for n in range(1, 6)]
        taken = float(self._word_off @ [0, known[0], known[1], sum(known[2:])])
        distinct = max(totals.get("before", 0), 1)
        self._unknown = (taken / distinct if taken else 1.0) / (totals.get("words", 0) + 1)

    def _shard(self, name: str, shard: int, kind: type) -> np.ndarray | None:
        """A shard's arrays, or None if it has none. The one not used for longest makes room for a new one."""
        path = f"{self._folder}/{name}-{shard:06}"
        if path not in self._mapped:
            if len(self._mapped) >= MAPPED_FILES:
                self._mapped.popitem(last=False)
            filled = os.path.exists(path) and os.path.getsize(path)
            self._mapped[path] = np.memmap(path, kind, "r") if filled else None
        self._mapped.move_to_end(path)
        return self._mapped[path]

    def _shard_edges(self, keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
        shard = ((keys >> LOW) * U64(self.shards) >> LOW).astype(np.int64)
        edges = np.searchsorted(shard, np.arange(self.shards + 1)).tolist()
        return ((k, a, b) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a)

    def words(self, keys: np.ndarray) -> np.ndarray:
        """The fields of each word, for distinct keys in order; zeros for unknown words."""
        out = np.zeros((len(WORD_FIELDS), len(keys)))
        for k, a, b in self._shard_edges(keys):
            if (data := self._shard("words", k, U64)) is None:
                continue
            n = len(data) // (1 + len(WORD_FIELDS))
            at = np.minimum(np.searchsorted(data[:n], keys[a:b]), n - 1)
            rows = data[n:].view(np.float64).reshape(-1, n)
            out[:, a:b] = np.where(data[at] == keys[a:b], rows[:, at], 0)
        return out

    def pairs(self, keys: np.ndarray) -> np.ndarray:
        """How often each pair was seen, for mixed keys in order."""
        out = np.zeros(len(keys))
        for k, a, b in self._shard_edges(keys):
            if (data := self._shard("pairs", k, np.uint32)) is None:
                continue
            n = len(data) // 2
            wanted = _within_shard(keys[a:b], self.shards)
            at = np.minimum(np.searchsorted(data[:n], wanted), n - 1)
            out[a:b] = np.where(data[at] == wanted, data[n + at].view(np.float32), 0)
        return out

    def log10(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of each token after the one before it, and how often each was seen."""
        distinct, which = np.unique(np.append(tokens, START), return_inverse=True)
        seen, before, follows, once, twice, more = self.words(distinct)
        off = self._word_off[np.minimum(before, 3).astype(np.int64)]
        alone = (before - off) / max(self.totals.get("before", 0), 1) + self._unknown
        held = self._pair_off @ [np.zeros(len(once)), once, twice, more]
        left = np.divide(held, follows, out=np.ones(len(held)), where=follows > 0)

        keys, back = np.unique(mix(pairs_of(tokens, first)), return_inverse=True)
        count = self.pairs(keys)[back]
        last = np.append(which[-1], which[:-2])
        last[first[:-1]] = which[-1]
        own = count - self._pair_off[np.minimum(count, 3).astype(np.int64)]
        own = np.divide(own, follows[last], out=np.zeros(len(own)), where=follows[last] > 0)
        return np.log10(np.minimum(own + left[last] * alone[which[:-1]], 1)), seen[which[:-1]]


def scorer(model: dict) -> Callable[[str], Column]:
    """A function of a text column that scores whole texts; a null text is an empty one.

    Its value has ``n_tokens`` (with the end token), ``n_known`` (tokens seen in
    training), ``score`` (log10 probability of the text), ``base_score`` (the same by
    single words, with one added to each count) and ``perplexity``.
    """
    all_tokens, all_words = (model["totals"].get(k, 0) for k in ("tokens", "words"))
    fields = ("n_tokens", "n_known", "base_score", "score", "perplexity")

    @F.arrow_udf("n_tokens bigint, n_known bigint, base_score double, score double, perplexity double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = kept(("word pairs", model["folder"]), lambda: Model(**model))
        for texts in batches:
            blocks = []
            for data, offsets in text_blocks(texts):
                tokens, first = tokens_of(data, offsets)
                logs, seen = own.log10(tokens, first)
                n, starts = np.diff(first), first[:-1]
                total = np.add.reduceat(logs, starts)
                base = np.add.reduceat(np.log10((seen + 1) / (all_tokens + all_words + 1)), starts)
                blocks.append((n, np.add.reduceat((seen > 0).astype(np.int64), starts), base, total, 10 ** (-total / n)))
            columns = map(np.concatenate, zip(*blocks)) if blocks else [[]] * len(fields)
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
            yield pa.StructArray.from_arrays(list(map(pa.array, columns, kinds)), fields)

    return scores
