"""Importance resampling: draws the documents that look most like a target collection.

Word runs are hashed into a fixed number of buckets.  A bucket's gain says how
much commoner it is among the target texts than among the documents, and a
document's weight is the sum of the gains of its word runs.  Seeded Gumbel
noise on top of the weights makes the highest scores a weighted draw without
replacement.

The word runs of a batch are interned in an open-addressed NumPy table, so that
each distinct one is put in its bucket once however often it occurs.  Nothing
but bucket counts leaves a task while counting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rentflow.llm.texts import map_batches
from rentflow.operators.ranking import rank_within
from rentflow.session import materialize

#: Texts are read in parts of about this many bytes (a longer text is a part of its own).
PART_BYTES = 4 << 20
#: So many occurrences are interned at once.
RUNS = 1 << 16
#: Word runs up to this length are compared eight bytes at a time.
SHORT = 64

IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


class RunTable:
    """The distinct byte strings among ``data[start:end]``, each in a slot of its own.

    ``slots`` holds the slot of every occurrence, ``buckets`` and ``counts`` a
    value per slot.  A slot is taken by the first string that finds it free;
    another string with the same key or place moves on to the next slot.
    """

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray, buckets: int):
        n = len(starts)
        spans = list(zip(starts.tolist(), ends.tolist()))
        keys = np.fromiter((xxh64_intdigest(data[a:b]) for a, b in spans), np.uint64, n)
        size = 1 << max(1, 2 * n - 1).bit_length()
        owner = np.full(size, -1)
        self.slots = np.empty(n, np.int64)
        place = (keys & np.uint64(size - 1)).astype(np.int64)
        rest = np.arange(n)
        eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) if len(data) > 7 else np.zeros(0, "<u8")
        while len(rest):
            at = place[rest]
            free = owner[at] < 0
            owner[at[free][::-1]] = rest[free][::-1]
            holder = owner[at]
            same = keys[holder] == keys[rest]
            check = np.flatnonzero(same & (holder != rest))
            same[check] = self._equal(data, eight, starts, ends, holder[check], rest[check])
            self.slots[rest[same]] = at[same]
            rest = rest[~same]
            place[rest] = (place[rest] + 1) & (size - 1)
        used = np.flatnonzero(owner >= 0)
        self.buckets = np.zeros(size, np.int64)
        self.buckets[used] = [crc32(data[slice(*spans[k])]) % buckets for k in owner[used].tolist()]
        self.counts = np.bincount(self.slots, minlength=size)

    @staticmethod
    def _equal(data, eight, starts, ends, a, b) -> np.ndarray:
        """Whether the strings ``a`` and ``b`` hold the same bytes, pair by pair."""
        size = ends[a] - starts[a]
        same = size == ends[b] - starts[b]
        for k in np.flatnonzero(same & ((size > SHORT) | (np.maximum(starts[a], starts[b]) + size + 7 > len(data)))).tolist():
            same[k] = data[starts[a[k]]:ends[a[k]]] == data[starts[b[k]]:ends[b[k]]]
            size[k] = 0
        for done in range(0, SHORT, 8):
            left = np.flatnonzero(same & (size > done))
            if not len(left):
                break
            differ = eight[starts[a[left]] + done] ^ eight[starts[b[left]] + done]
            beyond = 8 * np.maximum(0, 8 - (size[left] - done))
            same[left] = differ << beyond.astype(np.uint64) == 0
        return same


def _parts(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts in runs of bounded size, each with the number of its first text."""
    first, part, size = 0, [], 0
    for k, text in enumerate(texts):
        if part and size + len(text or b"") > PART_BYTES:
            yield first, part
            first, part, size = k, [], 0
        part.append(text or b"")
        size += len(part[-1])
    if part:
        yield first, part


def _runs(texts: list[bytes], longest: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of 1 to ``longest`` words: the bytes they lie in, their starts and ends, and the text of each."""
    raw = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    inside = IN_WORD[raw]
    last = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1  # the byte behind each word becomes its one space
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), last, "right")
    inside[last] = True
    data = raw[inside]
    ends = np.cumsum(inside)[last] - 1
    data[ends] = 32
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    data = data.tobytes()
    for n in range(1, longest + 1):
        whole = np.flatnonzero(doc[n - 1:] == doc[:len(doc) - n + 1])
        for k in range(0, len(whole), RUNS):
            some = whole[k:k + RUNS]
            low, high = starts[some[0]], ends[some[-1] + n - 1]
            yield data[low:high], starts[some] - low, ends[some + n - 1] - low, doc[some]


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many word runs of all texts (column ``text``) fall into each bucket."""
    def start():
        def work(values):
            total = np.zeros(buckets, np.int64)
            for _, part in _parts(values):
                for data, starts, ends, _ in _runs(part, longest):
                    table = RunTable(data, starts, ends, buckets)
                    np.add.at(total, table.buckets, table.counts)
            used = np.flatnonzero(total)
            return used, total[used]
        return work

    found = map_batches(texts.select(F.col("text").cast("binary")), start, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # one row for each bucket at most
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much commoner each bucket is in the target, with one run added to each."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` for every document."""
    def start():
        def work(ids, texts):
            words, features, weight = np.zeros((3, len(ids)), np.int64)
            for first, part in _parts(texts):
                for data, starts, ends, doc in _runs(part, longest):
                    table = RunTable(data, starts, ends, len(gains))
                    np.add.at(weight, first + doc, gains[table.buckets][table.slots])
                    features += np.bincount(first + doc, minlength=len(ids))
                words[first:first + len(part)] = [int((np.diff(IN_WORD[np.frombuffer(b" " + t.lower(), np.uint8)].view(np.int8)) == 1).sum())
                                                  for t in part] if longest > 1 else features[first:first + len(part)]
            return ids, words, features, weight
        return work

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_batches(rows, start, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
             longest: int = 1, seed: int = 2024) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every document; ``rank`` is null for those not drawn.

    ``docs`` has the columns ``doc_id`` and ``text``, ``target`` the column
    ``text``.  ``percent`` of the documents with at least ``least_words`` words
    are drawn, the highest scores first, ties by the smaller doc_id.  Null and
    empty texts have no words and weight 0.  Repeated rows are drawn each on
    their own.  A document without an id has no score and is never drawn.
    Empty tables give an empty result or, for the target, gains of plain rarity.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(even)))
    fits = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    scored = materialize(weigh_documents(docs, gains, longest).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), fits.alias("_fits")))
    drawn = scored.where("_fits").count() * percent // 100
    ranked = rank_within(scored, [], [F.desc("_fits"), F.desc("score"), "doc_id"], "_place")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("_fits") & (F.col("_place") <= drawn), F.col("_place")).alias("rank"))
