"""Benchmark decontamination: finds test items that leaked into training texts, also edited or paraphrased.

Each test item gives seeds: its word trigrams, and those of its word pairs that
are rare by the corpus frequency of their words.  That measure does not depend
on how often the item itself leaked.  Words that no document has can match
nothing and give no seed.  Where a text shares a seed with an item, the
passage around it is aligned with the item word by word (Smith-Waterman), so
replaced, dropped and inserted words only lower the score.
"""

from __future__ import annotations

from math import ceil, prod

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.licenses import document_frequency, words_of
from rentflow.llm.texts import map_batches

NGRAM = 3
LEAST_WORDS = 8
#: A word pair is rare if two words with these shares of documents meet by chance in fewer than one in a million.
RARE_PAIR = 1e-6
MATCH, MISMATCH, GAP = 2, -1, -1
#: Characters of test items that one pass over the corpus looks for; a larger benchmark takes several passes.
PASS_CHARS = 30_000_000


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The best local alignment score of two lists of word numbers, and where it ends in the passage."""
    slope = -GAP * np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = above[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row = np.maximum(np.maximum(row, above + GAP), 0)
        row = np.maximum.accumulate(row + slope) - slope  # gaps in the item
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
        above = row
    return best, end


def seeds_of(items: dict[int, list[bytes]], frequency: dict[bytes, int], documents: int) -> dict[tuple, list[tuple[int, int]]]:
    """For each seed n-gram, the items that have it and where."""
    seeds: dict[tuple, list[tuple[int, int]]] = {}
    for item, words in items.items():
        share = [frequency.get(w, 0) / max(documents, 1) for w in words]
        for size in (2, NGRAM):
            for k in range(len(words) - size + 1):
                chance = prod(share[k:k + size])
                if chance and (size == NGRAM or chance < RARE_PAIR):
                    seeds.setdefault(tuple(words[k:k + size]), []).append((item, k))
    return seeds


def _leaks(words: list[bytes], seeds: dict, items: dict[int, list[bytes]], threshold: float):
    """``(item, score, first word, last word)`` of the best-aligned passage for each item that reaches the threshold."""
    starts: dict[int, set[int]] = {}
    for size in (2, NGRAM):
        for at, gram in enumerate(zip(*[words[k:] for k in range(size)])):
            for item, k in seeds.get(gram, ()):
                starts.setdefault(item, set()).add(at - k)
    for item, places in starts.items():
        wanted = items[item]
        slack = len(wanted) // 2
        number = {w: k for k, w in enumerate(dict.fromkeys(wanted))}
        coded = np.array([number[w] for w in wanted])
        counts = np.bincount(coded)
        least = threshold if len(wanted) >= LEAST_WORDS else 1
        best, covered = (0.0, 0, 0), -1
        for place in sorted(places):
            if place <= covered:
                continue
            low = max(0, place - slack)
            passage = np.array([number.get(w, -1) for w in words[low:place + 2 * len(wanted) + slack]])
            covered = place + slack
            shared = np.minimum(counts, np.bincount(passage[passage >= 0], minlength=len(counts))).sum()
            if shared < least * len(wanted):  # too few common words for any alignment to reach the threshold
                continue
            score, end = align(coded, passage)
            best = max(best, (score / (MATCH * len(wanted)), max(0, low + end - len(wanted)), low + end - 1))
        if best[0] >= least:
            yield item, *best


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, item_id, score, first_word, last_word)`` for each document and test item that leaked into it.

    ``score`` is the alignment score over that of a whole copy, from
    ``threshold`` to 1.  Items with fewer than ``LEAST_WORDS`` words match only
    as whole phrases, and those with fewer than ``NGRAM``, null ones among
    them, match nothing; equal items match alike.  Null and empty texts match nothing.  Items are read in
    slices of bounded size, so that a benchmark of any size fits in memory.
    """
    kept = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    slices = ceil(((kept.agg(F.sum(F.length("text"))).first()[0] or 0) + 1) / PASS_CHARS)
    found = None
    for k in range(slices):
        part = kept.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k)
        leaks = _find(docs, {(r[0], n): r[1] for n, r in enumerate(part.select("item_id", "text").collect())}, threshold)
        found = leaks if found is None else found.unionByName(leaks)
    return found.groupBy("doc_id", "item_id").agg(
        F.max_by(F.struct("score", "first_word", "last_word"), F.struct("score", "first_word")).alias("best")).select(
        "doc_id", "item_id", "best.*")


def _find(docs: DataFrame, texts: dict[tuple[int, int], str], threshold: float) -> DataFrame:
    items = {key: words for key, text in texts.items() if len(words := words_of(text)) >= NGRAM}
    seeds = seeds_of(items, document_frequency(docs, {w for words in items.values() for w in words}), docs.count())

    def start():
        def work(ids, texts):
            rows = []
            for doc, text in zip(ids, texts):
                words = words_of(text or "")
                if not (seeds.keys().isdisjoint(zip(words, words[1:], words[2:])) and seeds.keys().isdisjoint(zip(words, words[1:]))):
                    rows += [(doc, item[0], *rest) for item, *rest in _leaks(words, seeds, items, threshold)]
            return list(zip(*rows)) if rows else [[] for _ in range(5)]
        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start,
                       "doc_id long, item_id long, score double, first_word long, last_word long")


def drop_leaking(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that no test item leaked into; rows with a null doc_id stay."""
    return docs.join(find_leaks(docs, benchmark, threshold).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
