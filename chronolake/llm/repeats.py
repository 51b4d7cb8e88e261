"""Removal of long passages that appear more than once, by suffix arrays.

Two equal passages of ``LENGTH`` bytes also agree on which of their shorter
substrings has the smallest hash. That anchor splits all starting positions into
short runs, and equal passages always lie in runs with the same anchor. Runs
whose anchor is unique need no further look, and neither do runs that are equal as a
whole. For all others, a task builds a suffix array of the runs that share an
anchor and scans its tree of common prefixes for maximal repeats.
All occurrences of a repeat are marked, not only neighbours.

Passages can also be measured in words. Each word then stands as a code of
``CODE`` bytes, and the same search runs over the codes.

Each distinct text is stored once, in buckets by its digest, so that later steps
join to it without moving text again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronolake.llm.hashing import U64, RangeHasher, text_blocks, words_of
from chronolake.llm.linking import dealt_in_blocks, tasks_in
from chronolake.llm.worker_store import hand_back_memory
from chronolake.sources.workspace import new_job_dir

LENGTH = 400
# Bytes that stand for a word where passages are measured in words.
CODE = 4


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each run of ``width`` values."""
    rows = np.append(values, np.full(-len(values) % width, values.max())).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts as codes, and where each text's begin."""
    starts, ends, first = words_of(data, offsets)
    return (RangeHasher(data).of(starts, ends) >> U64(32)).astype(np.uint32).view(np.uint8), first * CODE


def runs_of_starts(data: np.ndarray, offsets: np.ndarray, passage: int) -> dict[str, np.ndarray]:
    """Runs of starting positions with one anchor: text, first start, number of starts, hashes of anchor and bytes."""
    anchor = passage * 2 // 5
    if len(data) < passage:
        return dict.fromkeys(("text", "start", "starts", "anchor", "bytes"), np.zeros(0, np.int64))
    hasher, at = RangeHasher(data), np.arange(len(data) - anchor + 1)
    hashes = hasher.of(at, at + anchor)
    # The upper half of a hash decides, then the position.
    chosen = smallest_in_windows((hashes & U64(0xFFFFFFFF00000000)) | at.astype(U64), passage - anchor + 1)
    chosen = (chosen & U64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(chosen)]
    inside = np.arange(len(chosen)) + passage <= offsets[text + 1]
    new = np.append(True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(chosen))
    first, end = first[inside[first]], end[inside[first]]
    return {
        "text": text[first],
        "start": first - offsets[text[first]],
        "starts": end - first,
        "anchor": hashes[chosen[first]].view(np.int64),
        "bytes": hasher.of(first, end - 1 + passage).view(np.int64),
    }


def common_prefix(a: bytes, b: bytes, passage: int) -> int:
    """How many bytes two suffixes share at the front, or 0 if fewer than ``passage``."""
    if not b.startswith(a[:passage]):
        return 0
    size = min(len(a), len(b))
    differing = int.from_bytes(a[passage:size]) ^ int.from_bytes(b[passage:size])
    return size - (differing.bit_length() + 7) // 8


def maximal_repeats(
    suffixes: list[bytes], before: list[int], passage: int | None = None
) -> tuple[list[int], list[tuple[int, int, int]]]:
    """The suffix array, and the groups of equal passages of ``passage`` bytes (or ``LENGTH``) or more that cannot be made longer.

    ``before`` has the byte in front of each suffix, or -1 if there is none. A group is a
    length and a range of the suffix array, which holds all its occurrences. The stack holds the open
    intervals of the common-prefix tree, each with the byte before all its suffixes,
    or -1 if they differ. If they do not, a longer group has the same occurrences.
    """
    passage = passage or LENGTH
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    groups, intervals = [], []
    for end, at in enumerate(order, 1):
        shared = common_prefix(suffixes[at], suffixes[order[end]], passage) if end < len(order) else 0
        begin, byte = end - 1, before[at]
        while intervals and intervals[-1][0] > shared:
            length, begin, own = intervals.pop()
            byte = byte if byte == own else -1
            if byte == -1:
                groups.append((length, begin, end))
        if intervals and intervals[-1][0] == shared:
            if intervals[-1][2] != byte:
                intervals[-1][2] = -1
        elif shared:
            intervals.append([shared, begin, byte])
    return order, groups


def repeated_starts(runs: list[bytes], passage: int | None = None) -> list[np.ndarray]:
    """For each run of bytes, which of its starts have a passage that starts anywhere else in the runs."""
    passage = passage or LENGTH
    starts = [(run, i) for run in runs for i in range(len(run) - passage + 1)]
    order, groups = maximal_repeats([run[i:] for run, i in starts], [run[i - 1] if i else -1 for run, i in starts], passage)
    longest = np.zeros(len(order), np.int64)
    for length, begin, end in groups:
        np.maximum(longest[begin:end], length, out=longest[begin:end])
    at = np.array(order)[longest > 0]
    past = at + longest[longest > 0] - passage + 1  # a longer passage holds several of passage bytes
    opened, closed = (np.bincount(edge, minlength=len(order) + 1) for edge in (at, past))
    marked = np.cumsum(opened - closed)[:-1] > 0
    return np.split(marked, np.cumsum([len(run) - passage + 1 for run in runs])[:-1])


def _distinct_texts(documents: DataFrame, text_col: str) -> DataFrame:
    """Each distinct text once: ``key`` (its digest), ``text`` and ``copies``; null is an empty text."""
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(text_key(text_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.groupBy("key").agg(F.any_value("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    name = f"distinct_texts_{uuid.uuid4().hex}"
    writer = texts.write.bucketBy(buckets, "key").option("path", new_job_dir(spark, "texts"))
    writer.option("compression", "zstd").saveAsTable(name)
    return spark.table(name)


def _staged(df: DataFrame, name: str) -> DataFrame:
    folder = new_job_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _all_runs(texts: DataFrame, passage: int, in_words: bool) -> DataFrame:
    """``runs_of_starts`` of every text, with its key."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for data, offsets in text_blocks(batch["text"]):
                found = runs_of_starts(*(word_codes(data, offsets) if in_words else (data, offsets)), passage)
                keys = batch["key"].take(pa.array(row + found.pop("text")))
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, found.values())], ["key", *found])
                row += len(offsets) - 1

    return texts.select("key", "text").mapInArrow(
        runs, "key binary, start bigint, starts bigint, anchor bigint, bytes bigint"
    )


def _repeated_in_runs(texts: DataFrame, runs: DataFrame, passage: int, in_words: bool) -> DataFrame:
    """For each distinct run that shares its anchor with others: ``bytes`` and its repeated starts as ``marks``."""
    one = runs.groupBy("bytes").agg(F.min(F.struct("anchor", "key", "start", "starts")).alias("one"))
    wanted = one.select("one.*", "bytes").groupBy("key").agg(
        F.collect_list(F.struct("anchor", "bytes", "start", "starts")).alias("runs")  # of one text
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, own in zip(batch["text"], batch["runs"]):
                data = text.as_buffer().to_pybytes()
                if in_words:
                    data = word_codes(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0].tobytes()
                anchor, name, start, starts = own.values.flatten()
                pieces = [data[a : a + n + passage - 1] for a, n in zip(start.to_pylist(), starts.to_pylist())]
                yield pa.RecordBatch.from_arrays([anchor, name, pa.array(pieces)], ["key", "item", "data"])

    pieces = texts.join(wanted, "key").select("text", "runs").mapInArrow(cut, "key bigint, item bigint, data binary")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in tasks_in(batches):
            hand_back_memory()
            data, marks = table["data"].to_pylist(), []
            for a, b in zip(edges, edges[1:]):
                marks += [np.packbits(m).tobytes() if m.any() else None for m in repeated_starts(data[a:b], passage)]
            marks = pa.array(marks, pa.binary())
            yield pa.RecordBatch.from_arrays([table["item"].chunk(0), marks], ["bytes", "marks"]).filter(marks.is_valid())

    marked = dealt_in_blocks(pieces).mapInArrow(mark, "bytes bigint, marks binary")
    return marked.groupBy("bytes").agg(F.collect_set("marks").alias("marks"))


def _repeated_runs(texts: DataFrame, passage: int, in_words: bool) -> DataFrame:
    """Runs with repeated starts: ``key``, ``start``, ``starts``, and ``whole`` or ``marks`` for which of them are."""
    runs = _staged(_all_runs(texts, passage, in_words), "runs")
    shared = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("bytes") == F.max("bytes")).alias("equal"))
    runs = _staged(runs.join(shared.where("n > 1").drop("n"), "anchor"), "shared-runs")

    counted = runs.groupBy("bytes").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bytes", F.lit(True).alias("whole"))
    marked = _repeated_in_runs(texts, runs.where("not equal"), passage, in_words)
    found = runs.join(counted, "bytes", "left").join(marked, "bytes", "left").where("whole or marks is not null")
    return found.select("key", "start", "starts", "whole", "marks", F.lit(in_words).alias("in_words"))


def _covered(size: int, passage: int, copies: int, found: list[dict]) -> np.ndarray:
    """Which of a text's bytes, or bytes of codes, lie in a repeated passage."""
    starts = np.zeros(size + 1, np.int64)
    if copies > 1 and size >= passage:
        starts[: size - passage + 1] = 1
    for run in found if copies == 1 else []:
        at, n = run["start"], run["starts"]
        if run["whole"]:
            starts[at : at + n] = 1
        else:
            for marks in run["marks"]:
                starts[at : at + n] |= np.unpackbits(np.frombuffer(marks, np.uint8), count=n)
    total = np.cumsum(starts)
    return total[:size] - np.append(np.zeros(passage, np.int64), total)[:size] > 0


def _ranges(marked: np.ndarray) -> np.ndarray:
    """Start and end of each stretch of marked positions."""
    return np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))).reshape(-1, 2)


def without_repeats(documents: DataFrame, text_col: str = "text", *, least_words: int | None = None) -> DataFrame:
    """Distinct texts without each byte that a repeated passage of ``LENGTH`` bytes covers.

    With ``least_words``, repeated passages of so many words go as well, however few
    bytes they have; blanks between words may differ. A passage is repeated if it also
    starts anywhere else, in the same text or another row; passages may overlap, and all
    are judged before any is removed. Returns ``key`` (the md5 digest of the text, null
    being an empty text), ``n_bytes``, ``spans`` (removed ranges of bytes as structs of
    ``start`` and ``end``) and ``kept`` (the other bytes). Join it to rows by ``text_key``.
    """
    texts = _distinct_texts(documents, text_col)
    runs = _repeated_runs(texts, LENGTH, False)
    if least_words:
        runs = runs.unionAll(_repeated_runs(texts, least_words * CODE, True))
    spans = runs.groupBy("key").agg(F.collect_list(F.struct("start", "starts", "whole", "marks", "in_words")).alias("found"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hand_back_memory()
            rows = []
            for key, text, copies, found in zip(*(batch[c] for c in ("key", "text", "copies", "found"))):
                data, copies, found = np.frombuffer(text.as_buffer(), np.uint8), copies.as_py(), found.as_py() or []
                gone = _covered(len(data), LENGTH, copies, [run for run in found if not run["in_words"]])
                if least_words and (copies > 1 or any(run["in_words"] for run in found)):
                    starts, ends, _ = words_of(data, np.array([0, len(data)]))
                    codes = _covered(len(starts) * CODE, least_words * CODE, copies, [run for run in found if run["in_words"]])
                    for a, b in _ranges(codes.reshape(-1, CODE).all(1)):
                        gone[starts[a] : ends[b - 1]] = True
                ranges = [{"start": a, "end": b} for a, b in _ranges(gone).tolist()]
                rows.append((key.as_py(), len(data), ranges, data[~gone].tobytes()))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = (pa.binary(), pa.int64(), span, pa.binary())
            yield pa.RecordBatch.from_arrays(list(map(pa.array, map(list, columns), kinds)), ["key", "n_bytes", "spans", "kept"])

    return texts.join(spans, "key", "left").select("key", "text", "copies", "found").mapInArrow(
        remove, "key binary, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )


def text_key(text_col: str = "text") -> Column:
    """The key under which ``without_repeats`` returns a text."""
    return F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit(""))))
