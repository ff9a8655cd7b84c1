"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy keys.

Every document gets a 64-bit fingerprint in which each bit is the majority
over the hashes of its word shingles.  Fingerprints that differ in at most
three bits are linked without comparing all pairs:

* The fingerprint is cut into three segments.  Three differing bits leave two
  segments with at most one differing bit each, whatever their places.
* A segment is read as a word of the binary Golay code (23 bits, 12 of them
  free).  Every word is within three bits of exactly one codeword.  Of two
  words that differ in one bit, the nearest codeword of the one is always the
  nearest codeword of the other, or one of the five codewords four bits away.
* So one side of the join carries the nearest codewords of two segments, the
  other side every nearby pair, and each joined pair is verified bit by bit.

Only distinct fingerprints take part, so a group of copies counts as one row.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.operators.components import connected_components
from rentflow.llm.texts import map_batches
from rentflow.session import materialize

HASH_SEED = 42
SEGMENTS = (22, 21, 21)
SEGMENT_PAIRS = ((0, 1), (0, 2), (1, 2))
MOST_BITS = 3
#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and a text with fewer
    words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    digest = xxhash.xxh64_digest
    hashes = [digest(b" ".join(s), HASH_SEED) for s in zip(*[words[i:] for i in range(size)])]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        block = np.frombuffer(b"".join(hashes[at:at + 65_536]), np.uint8)
        ones += np.unpackbits(block).reshape(-1, 64).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)``, the fingerprint as a signed long with the same bits."""
    def start():
        def work(ids, texts):
            values = np.array([fingerprint(t, shingle) for t in texts], np.uint64)
            return ids, values.view(np.int64)
        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start, "doc_id long, fingerprint long")


def _parity(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the code's generator; 0 for codewords."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """By remainder: the one error of at most three bits, and the five errors of four bits.

    Remainders whose error has fewer than three bits need no four-bit errors;
    theirs repeat the short one.
    """
    patterns = {k: np.array([sum(1 << b for b in c) for c in combinations(range(23), k)]) for k in range(5)}
    short = np.zeros(2048, np.int64)
    for k in range(4):
        short[_parity(patterns[k])] = patterns[k]
    long = np.repeat(short[:, None], 5, axis=1)
    by_rest = _parity(patterns[4])
    order = np.argsort(by_rest, kind="stable")
    rests, starts = np.unique(by_rest[order], return_index=True)
    long[rests] = patterns[4][order][starts[:, None] + np.arange(5)]
    return short, long


def codeword_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint and segment: the nearest codeword's index, and all six nearby ones (some repeated)."""
    short, long = _error_patterns()
    nearest, nearby, shift = [], [], 64
    for bits in SEGMENTS:
        shift -= bits
        word = (values >> np.uint64(shift) & np.uint64((1 << bits) - 1)).astype(np.int64)
        rest = _parity(word)
        near = (word ^ short[rest]) >> 11
        nearest.append(near)
        nearby.append(np.column_stack([near, (word[:, None] ^ long[rest]) >> 11]))
    return np.stack(nearest, 1), np.stack(nearby, 1)


def _join_keys(reps: DataFrame, every: bool) -> DataFrame:
    """Rows ``(key, fingerprint, doc_id)``: one for each segment pair, or one for each nearby codeword pair."""
    def start():
        def work(prints, ids):
            values = np.array(prints, np.int64).view(np.uint64)
            near, nearby = codeword_keys(values)
            keys, rows = [], []
            for k, (i, j) in enumerate(SEGMENT_PAIRS):
                if every:
                    grid = (k << 24) + (nearby[:, i, :, None] << 12) + nearby[:, j, None, :]
                    grid = np.sort(grid.reshape(len(values), -1), axis=1)
                    fresh = np.ones(grid.shape, bool)
                    fresh[:, 1:] = grid[:, 1:] != grid[:, :-1]
                    row, _ = np.nonzero(fresh)
                    keys.append(grid[fresh])
                else:
                    row = np.arange(len(values))
                    keys.append((k << 24) + (near[:, i] << 12) + near[:, j])
                rows.append(row)
            row = np.concatenate(rows)
            return np.concatenate(keys).astype(np.int32), values.view(np.int64)[row], np.array(ids, np.int64)[row]
        return work

    return map_batches(reps.select("fingerprint", "doc_id"), start, "key int, fingerprint long, doc_id long")


def fingerprint_links(reps: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(a, b)``: doc ids of distinct fingerprints that differ in at most ``max_bits`` bits, complete up to three."""
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MOST_BITS}: the keys find no wider differences")
    stored = _join_keys(reps, every=False).select("key", F.col("fingerprint").alias("f"), F.col("doc_id").alias("a"))
    probes = _join_keys(reps, every=True).select("key", F.col("fingerprint").alias("g"), F.col("doc_id").alias("b"))
    near = (F.col("f") < F.col("g")) & (F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= max_bits)
    return stored.join(probes, "key").where(near).select("a", "b")


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most ``max_bits`` bits, the document itself included.  Null
    and empty texts have fingerprint 0 and are linked like any other; rows
    with a null doc_id are left out; repeated rows stay repeated.
    """
    prints = materialize(fingerprints(docs.where(F.col("doc_id").isNotNull()), shingle))
    reps = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    reps = materialize(reps)
    groups = connected_components(fingerprint_links(reps, max_bits))
    found = reps.join(groups, reps["doc_id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are the smallest doc_id of their group.

    Rows with a null doc_id stay; of rows that repeat a doc_id one stays.
    """
    groups = simhash_groups(docs, shingle, max_bits)
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    later = groups.where("component_id < doc_id").select("doc_id").distinct()
    return known.join(later, "doc_id", "left_anti").select(docs.columns).union(docs.where("doc_id is null"))
