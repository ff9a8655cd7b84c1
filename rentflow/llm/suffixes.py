"""Exact removal of byte strings that an earlier document has, by sorting suffixes.

All windows of ``WINDOW`` bytes are ordered like the suffixes that start there,
and equal windows come to lie side by side.  Two steps make that possible on a
cluster:

* **Dealing out.** Every window belongs to its anchor, the 6-byte string inside
  it with the smallest hash.  Equal windows have equal anchors, so windows are
  shuffled by anchor.  Neighbouring windows mostly share one, and travel
  together as one block of text.  Equal blocks of one partition are settled
  where they are read, and only those of the smallest document so far travel.
  Where an anchor is so common that its blocks would crowd one task, they are
  dealt by the anchor with the text before or after it, and if that is common,
  too, each window by all its bytes.
* **Deep-shallow sorting.** Within a task, multikey quicksort parts the suffixes
  by their first ``SHALLOW`` bytes.  Groups that remain have long common
  prefixes, and a blind trie orders each: its nodes hold only the place where
  their members first differ, and branch on the byte there.  All groups of a
  task take each step together, as arrays.

Digests only propose equal blocks; their bytes are compared before one is settled.
"""

from __future__ import annotations

from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.texts import map_batches

WINDOW = 50
#: Bytes of an anchor, and of the numbers that texts are compared by.
GRAM, WORD = 6, 8
REACH = WINDOW - GRAM + 1
BATCH_BYTES = 1_000_000
#: Bytes of blocks that are packed together; larger packs compress better.
PACKED_BYTES = 16_000_000
BUCKET_BYTES = 3_000_000
SORTED_AT_ONCE = 500_000
#: Blocks of one key that may meet in a task, in bytes; a larger key is told by ``STRETCH`` of every ``STEP`` bytes.
CROWD_BYTES = 16_000_000
STEP, STRETCH = 262_144, 1024
#: Every window has so many bytes before its anchor or after it.
AROUND = (WINDOW - GRAM) // 2
#: Bytes that multikey quicksort looks at, a word at a time; blind tries take over behind them.
SHALLOW = 2 * WORD
#: Bytes of text that a partition remembers at most; then it begins anew and settles less by itself.
REMEMBERED = 16_000_000
ODD = 0x9E3779B97F4A7C15
#: The smallest numbers with two, three, ... eight bytes.
BYTE_STEPS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)


def grams(code: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number; zeros follow the end."""
    out = np.zeros(len(code) + WORD, np.uint64)
    out[:len(code)] = code
    for width in (1, 2, 4):
        out[:-width] = out[:-width] << np.uint64(8 * width) | out[width:]
    return out[:len(code)]


def anchor_of(words: np.ndarray) -> np.ndarray:
    """The leading bytes of each number that make an anchor."""
    return words >> np.uint64(8 * (WORD - GRAM))


def anchors(words: np.ndarray) -> np.ndarray:
    """For each place, the anchor of the window that starts there: the leftmost gram with the smallest hash."""
    mixed = anchor_of(words)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(ODD)
    least = (mixed ^ mixed >> np.uint64(32)) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(words), dtype=np.uint64)
    for width in (1, 2, 4, 8, 16):
        least[:-width] = np.minimum(least[:-width], least[width:])
    rest = REACH - 32
    least[:-rest] = np.minimum(least[:-rest], least[rest:])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def blocks_of(code: np.ndarray, ends: np.ndarray):
    """Blocks of neighbouring windows with one anchor, for texts laid end to end.

    Returns each block's text number, first window, number of windows and anchor.
    """
    begins = np.concatenate([[0], ends[:-1]])
    counts = np.maximum(ends - begins - WINDOW + 1, 0)
    at = anchors(grams(code))
    new = np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    new[begins[counts > 0]] = True
    # The last places of each text begin no window.
    stops = begins + counts
    within = np.zeros(len(at) + 1, np.int8)
    np.add.at(within, begins[counts > 0], 1)
    np.add.at(within, stops[counts > 0], -1)
    first = np.flatnonzero(new & np.cumsum(within[:-1], dtype=np.int8).astype(bool))
    owner = np.searchsorted(ends, first, "right")
    return owner, first, np.minimum(np.append(first[1:], len(at)), stops[owner]) - first, at[first]


def _digests(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each block's text, from the grams of the whole text."""
    last = starts + lengths - WORD
    return _joined(*(words[np.minimum(starts + at, last)] for at in range(0, WINDOW + REACH - 1, WORD)))


def _same_text(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each stretch of ``text`` has the same bytes as the other one."""
    same = lengths == sizes
    check = np.flatnonzero(same & (starts != others))
    for some in np.array_split(check, len(check) // 4_000 + 1):
        if len(some):
            equal = stretches(text, starts[some], lengths[some]) == stretches(text, others[some], lengths[some])
            same[some] = np.logical_and.reduceat(equal, np.cumsum(lengths[some]) - lengths[some])
    return same


def pack(parts: list[tuple[np.ndarray, ...]]) -> bytes:
    """Blocks (documents, offsets, numbers of windows, places of the anchor, texts) as one compressed string."""
    docs, offsets, windows, rel, text = (np.concatenate(p) for p in zip(*parts))
    bytes_apart = np.ascontiguousarray(offsets.astype(np.int64).view(np.uint8).reshape(-1, 8).T)
    columns = (np.array([len(docs)], np.int64), np.diff(docs.astype(np.int64), prepend=0), bytes_apart,
               windows.astype(np.uint8), rel.astype(np.uint8), text)
    return zstandard.ZstdCompressor(5).compress(b"".join(c.tobytes() for c in columns))


def unpack(data: bytes) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(data)
    n = int(np.frombuffer(raw, np.int64, 1)[0])
    parts, at = [], 8
    for kind in (np.int64, np.int64, np.uint8, np.uint8):
        parts.append(np.frombuffer(raw, kind, n, at))
        at += parts[-1].nbytes
    offsets = np.ascontiguousarray(parts[1].view(np.uint8).reshape(8, -1).T).view(np.int64).ravel()
    return [np.cumsum(parts[0]), offsets, *parts[2:], np.frombuffer(raw, np.uint8, -1, at)]


def stretches(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def shallow_groups(words: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort: parts groups of windows until each shares its first ``SHALLOW`` bytes.

    ``places`` are the windows' starts, group after group, and ``sizes`` the
    groups' sizes.  Returns the numbers of the windows that are not alone in
    their group, and the sizes of these groups.
    """
    items, depth = np.arange(len(places)), np.zeros(len(sizes), np.int64)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        deep = depth == SHALLOW
        going = (sizes > 1) & ~deep
        done.append((items[np.repeat(deep & (sizes > 1), sizes)], sizes[deep & (sizes > 1)]))
        items, sizes, depth = items[np.repeat(going, sizes)], sizes[going], depth[going]
        if not len(items):
            return tuple(np.concatenate(part) for part in zip(*done))
        ends = np.cumsum(sizes)
        word = words[places[items] + np.repeat(depth, sizes)]
        low, middle, high = word[ends - sizes], word[ends - sizes // 2 - 1], word[ends - 1]
        pivot = np.repeat(np.maximum(np.minimum(low, high), np.minimum(np.maximum(low, high), middle)), sizes)
        sides = word < pivot, word == pivot, word > pivot
        sizes = np.concatenate([np.add.reduceat(side, ends - sizes, dtype=np.int64) for side in sides])
        items = np.concatenate([items[side] for side in sides])
        depth = np.concatenate([depth, depth + WORD, depth])


def blind_tries(words: np.ndarray, places: np.ndarray, items: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Builds a blind trie over each group and returns its leaves with several windows, in the form of the groups."""
    leaves: list[tuple[np.ndarray, np.ndarray]] = [(items[:0], sizes[:0])]
    while len(items):
        begins = np.cumsum(sizes) - sizes
        at, first = places[items], np.repeat(places[items[begins]], sizes)
        parting = np.full(len(items), WINDOW)
        for depth in (WINDOW - WORD, *reversed(range(SHALLOW, WINDOW - WORD, WORD))):
            differs = words[at + depth] ^ words[first + depth]
            other = np.flatnonzero(differs)
            parting[other] = depth + WORD - 1 - np.searchsorted(BYTE_STEPS, differs[other], "right")
        node = np.minimum.reduceat(parting, begins)
        leaf = node == WINDOW
        leaves.append((items[np.repeat(leaf, sizes)], sizes[leaf]))
        inner = np.repeat(~leaf, sizes)
        items, node, sizes = items[inner], np.repeat(node, sizes)[inner], sizes[~leaf]
        branch = np.repeat(np.arange(len(sizes)) << 8, sizes) | (words[places[items] + node] >> np.uint64(56)).astype(np.int64)
        items, sizes = _grouped(items, branch)
    return tuple(np.concatenate(part) for part in zip(*leaves))


def _grouped(items: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The items whose key others have, too, group after group, and the groups' sizes."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    sizes = np.diff(np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1], [True]]))) if len(key) else np.zeros(0, np.int64)
    return items[order[np.repeat(sizes > 1, sizes)]], sizes[sizes > 1]


def _runs(docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows as byte ranges ``(doc, start, end)``, those of neighbouring windows merged."""
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    new = np.concatenate([[True], (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + 1)])[:len(docs)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(docs)) - 1
    return docs[first], places[first], places[last] + WINDOW


def _halves(code: np.ndarray, first: np.ndarray, windows: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each block's windows with more than ``AROUND`` bytes before the anchor, and the others, as blocks of their own.

    Returns the number of the whole block, first window, number of windows and
    key: a hash of the anchor and the ``AROUND`` bytes on the longer side.
    """
    early = np.clip(anchor - AROUND - first, 0, windows)
    begin, count, at = (np.stack(pair, 1).ravel() for pair in (
        (first, first + early), (early, windows - early), (anchor - AROUND, anchor)))
    keep = np.flatnonzero(count)
    key = _joined(*(_words_at(code, at[keep] + k) for k in (0, WORD, 2 * WORD, AROUND + GRAM - WORD)))
    return keep // 2, begin[keep], count[keep], key


def crowded_keys(docs: DataFrame) -> np.ndarray:
    """Anchors, and keys of half blocks, that more than about ``CROWD_BYTES`` of blocks have."""
    def start():
        passed = None

        def work(texts, sizes):
            nonlocal passed
            parts = []
            for text, size in zip(texts, sizes):
                if passed is None:
                    passed = crc32(text[:1000].encode("utf-8", "surrogatepass")) % STEP
                data = None
                for at in range((passed - STRETCH) // STEP * STEP + STEP, passed + size, STEP):
                    data = data or text.encode("utf-8", "surrogatepass")
                    parts.append(data[max(0, at - passed):at - passed + STRETCH + WINDOW - 1])
                passed += size
            code = np.frombuffer(b"".join(parts), np.uint8)
            if len(code) < WINDOW:
                return [], []
            _, first, windows, anchor = blocks_of(code, np.cumsum([len(p) for p in parts]))
            _, _, count, longer = _halves(code, first, windows, anchor)
            keys, place = np.unique(np.concatenate([anchor_of(grams(code)[anchor]), longer]), return_inverse=True)
            sums = np.bincount(place, np.concatenate([windows, count]) + WINDOW - 1, len(keys))
            return keys.view(np.int64), sums.astype(np.int64)
        return work

    sums = map_batches(docs.select("text", F.octet_length("text")), start, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return np.array([r["key"] for r in sums.where(F.col("n") > CROWD_BYTES * STRETCH / STEP).collect()], np.int64).view(np.uint64)


def keyed_blocks(code: np.ndarray, ends: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """What :func:`blocks_of` returns, and the key that each block is dealt by; equal windows have equal keys."""
    blocks = blocks_of(code, ends)
    blocks = *blocks, anchor_of(_words_at(code, blocks[3]))
    common = np.isin(blocks[4], crowded)
    if not common.any():
        return blocks
    owner, first, windows, anchor, _ = (b[common] for b in blocks)
    whole, first, windows, key = _halves(code, first, windows, anchor)
    single = np.isin(key, crowded)
    times = np.where(single, windows, 1)
    inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    whole, first, windows, key, single = (np.repeat(x, times) for x in (whole, first, np.where(single, 1, windows), key, single))
    first = first + inner
    key[single] = _joined(*(_words_at(code, first[single] + k) for k in (*range(0, WINDOW - WORD, WORD), WINDOW - WORD)))
    return tuple(np.concatenate([old[~common], new]) for old, new in zip(blocks, (owner[whole], first, windows, anchor[whole], key)))


def _deal(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows ``(bucket, blocks, ranges)``: packed blocks to compare, and ranges that were settled where they were read."""
    crowded = crowded_keys(docs)

    most = np.iinfo(np.int64).max

    def nothing_seen() -> list[np.ndarray]:
        return [np.zeros(1, np.uint64), np.full(1, most), np.zeros(1, np.int32), np.zeros(1, np.uint8)]

    def batch(pieces: list[tuple[int, int, bytes]], seen: list[np.ndarray], memory: np.ndarray, used: int):
        """``seen`` holds the sorted digests of this partition's earlier blocks, and for each the smallest document and
        the place and length of its text in ``memory``, where this batch's text comes after ``used`` bytes."""
        sizes = np.array([len(data) for _, _, data in pieces])
        code = np.frombuffer(b"".join(data for _, _, data in pieces), np.uint8)
        owner, first, windows, anchor, key = keyed_blocks(code, np.cumsum(sizes), crowded)
        if not len(owner):
            return
        memory[used:used + len(code)] = code
        lengths = windows + WINDOW - 1
        doc = np.array([p[0] for p in pieces], np.int64)[owner]
        offset = first + (np.array([p[1] for p in pieces]) - np.cumsum(sizes) + sizes)[owner]
        digest = _digests(grams(code), first, lengths) ^ (anchor - first).astype(np.uint64)
        order = np.lexsort((doc, digest))
        begins = np.flatnonzero(np.concatenate([[True], digest[order][1:] != digest[order][:-1]]))
        times = np.diff(np.append(begins, len(order)))
        fresh = digest[order][begins]
        place = np.minimum(np.searchsorted(seen[0], fresh), len(seen[0]) - 1)
        known = (seen[0][place] == fresh) & (seen[3][place] > 0)
        where = np.where(known, seen[2][place], first[order][begins] + used).astype(np.int32)
        size = np.where(known, seen[3][place], lengths[order][begins]).astype(np.uint8)
        same = _same_text(memory, first[order] + used, lengths[order], np.repeat(where, times), np.repeat(size, times))
        least = np.minimum.reduceat(np.where(same, doc[order], most), begins)
        least = np.where(known, np.minimum(least, seen[1][place]), least)
        settled = np.zeros(len(order), bool)
        settled[order] = same & (doc[order] > np.repeat(least, times))
        seen[1][place[known]] = least[known]
        merged = np.argsort(np.concatenate([seen[0], fresh[~known]]), kind="stable")
        seen[:] = [np.concatenate([old, new[~known]])[merged] for old, new in zip(seen, (fresh, least, where, size))]
        keep = np.flatnonzero(~settled)
        bucket = ((key[keep] * np.uint64(ODD) >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
        if settled.any():
            ends = offset[settled] + lengths[settled]
            yield int(doc[0] % buckets), None, np.stack([doc[settled], offset[settled], ends]).tobytes()
        keep, bucket = keep[np.argsort(bucket, kind="stable")], np.sort(bucket)
        cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
        for low, high in zip(cuts[:-1], cuts[1:]):
            k = keep[low:high]
            text = stretches(code, first[k], lengths[k])
            yield int(bucket[low]), (doc[k], offset[k], windows[k], anchor[k] - first[k], text), None

    def start():
        seen, memory, used = nothing_seen(), np.empty(REMEMBERED, np.uint8), 0

        def work(ids, texts):
            rows, pieces, size = [], [], 0
            waiting: dict[int, list] = {}
            held = 0

            def settle(pieces):
                nonlocal held, used
                size = sum(len(data) for _, _, data in pieces)
                if used + size > REMEMBERED:
                    seen[:], used = nothing_seen(), 0
                before, used = used, used + size
                for bucket, blocks, ranges in batch(pieces, seen, memory, before):
                    if blocks is None:
                        rows.append((bucket, None, ranges))
                    else:
                        waiting.setdefault(bucket, []).append(blocks)
                        held += len(blocks[-1])
                if held > PACKED_BYTES:
                    send()

            def send():
                nonlocal held
                rows.extend((bucket, pack(parts), None) for bucket, parts in waiting.items())
                waiting.clear()
                held = 0

            for doc, text in zip(ids, texts):
                data = text.encode("utf-8", "surrogatepass")
                for at in range(0, max(1, len(data) - WINDOW + 1), BATCH_BYTES):
                    # Pieces of a long text overlap, so that each window lies in exactly one.
                    pieces.append((doc, at, data[at:at + BATCH_BYTES + WINDOW - 1]))
                    size += len(pieces[-1][2])
                    if size >= BATCH_BYTES:
                        settle(pieces)
                        pieces, size = [], 0
            if pieces:
                settle(pieces)
            send()
            return list(zip(*rows)) if rows else [[] for _ in range(3)]
        return work

    return map_batches(docs, start, "bucket long, blocks binary, ranges binary")


def _settle(table: pa.Table) -> pa.Table:
    """The ranges of one bucket's windows that a smaller document also has."""
    ready = [np.frombuffer(r, np.int64).reshape(3, -1) for r in table["ranges"].to_pylist() if r]
    found: list[tuple[np.ndarray, ...]] = [tuple(r) for r in ready]
    parts = [unpack(b) for b in table["blocks"].to_pylist() if b]
    if parts:
        found += _compare(parts)
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("doc_id", "start", "end"), columns)))


def _words_at(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    out = np.zeros(len(places), np.uint64)
    for k in range(WORD):
        out = out << np.uint64(8) | text[np.clip(places + k, 0, len(text) - 1)]
    return out


def _joined(*words: np.ndarray) -> np.ndarray:
    out = np.zeros(len(words[0]), np.uint64)
    for word in words:
        out = (out ^ word) * np.uint64(ODD)
        out ^= out >> np.uint64(32)
    return out


def _in_several(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether another document has the same key."""
    order = np.argsort(keys)
    keys, docs = keys[order], docs[order]
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    several = np.minimum.reduceat(docs, begins) != np.maximum.reduceat(docs, begins)
    out = np.zeros(len(order), bool)
    out[order] = np.repeat(several, np.diff(np.append(begins, len(order))))
    return out


def _compare(parts: list[list[np.ndarray]]):
    """Yields the ranges found among the packed blocks of one bucket."""
    docs, offsets, windows, rel, text = (np.concatenate(p) for p in zip(*parts))
    windows = windows.astype(np.int64)
    lengths = windows + WINDOW - 1
    ends = np.cumsum(lengths)
    # Equal blocks are looked at once, as the smallest document's.
    raw, numbers = text.tobytes(), {}
    block = np.array([numbers.setdefault((raw[end - size:end], at), len(numbers))
                      for end, size, at in zip(ends.tolist(), lengths.tolist(), rel.tolist())])
    least = np.full(len(numbers), np.iinfo(np.int64).max)
    np.minimum.at(least, block, docs)
    one = np.zeros(len(numbers), np.int64)
    one[block] = np.arange(len(block))
    gone = _in_smaller(text, (ends - lengths)[one], windows[one], rel[one], least)
    begins = np.cumsum(windows[one]) - windows[one]
    for some in np.array_split(np.arange(len(block)), windows.sum() // SORTED_AT_ONCE + 1):
        count = windows[some]
        removed = stretches(gone, begins[block[some]], count) | np.repeat(docs[some] > least[block[some]], count)
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        if removed.any():
            yield _runs(np.repeat(docs[some], count)[removed], (np.repeat(offsets[some], count) + inner)[removed])


def _in_smaller(text: np.ndarray, starts: np.ndarray, windows: np.ndarray, rel: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window of these different blocks, whether a block of a smaller document has it, too."""
    gone = np.zeros(windows.sum(), bool)
    begins = np.cumsum(windows) - windows
    at = starts + rel
    anchor = anchor_of(_words_at(text, at))
    # A window has at least 22 bytes before or after its anchor, so it can only equal a window of another
    # document if 16 of them do.
    after = _in_several(_joined(anchor, _words_at(text, at + GRAM), _words_at(text, at + GRAM + WORD)), docs)
    before = _in_several(_joined(anchor, _words_at(text, at - WORD), _words_at(text, at - 2 * WORD)), docs)
    order = np.flatnonzero(after | before)
    order = order[np.argsort(anchor[order], kind="stable")]
    group = anchor[order]
    total = np.cumsum(windows[order])
    low = 0
    while low < len(order):
        # As many whole anchor groups as are sorted at once.
        last = int(np.searchsorted(total, (total[low - 1] if low else 0) + SORTED_AT_ONCE))
        high = int(np.searchsorted(group, group[min(last, len(order) - 1)], "right"))
        chosen = order[low:high]
        count, lengths = windows[chosen], windows[chosen] + WINDOW - 1
        words = grams(stretches(text, starts[chosen], lengths))
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        # Equal windows have the same anchor at the same place.
        number = np.cumsum(np.concatenate([[0], group[low + 1:high] != group[low:high - 1]]))
        items, sizes = _grouped(np.arange(len(inner)), np.repeat(number * 256 + rel[chosen], count) - inner)
        places = (np.repeat(np.cumsum(lengths) - lengths, count) + inner)[items]
        same, sizes = blind_tries(words, places, *shallow_groups(words, places, sizes))
        if len(same):
            doc = np.repeat(docs[chosen], count)[items[same]]
            later = doc > np.repeat(np.minimum.reduceat(doc, np.cumsum(sizes) - sizes), sizes)
            gone[(np.repeat(begins[chosen], count) + inner)[items[same[later]]]] = True
        low = high
    return gone


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, end)``: byte ranges whose 50-byte windows all start in a document with a smaller id, too.

    Ranges may touch or overlap.  Rows that repeat a doc_id count as one document.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = _deal(docs, ceil((size + 1) / BUCKET_BYTES))
    return dealt.groupBy("bucket").applyInArrow(_settle, "doc_id long, start long, end long")


def _merged(ranges) -> list[dict]:
    out: list[dict] = []
    for r in ranges or ():
        if out and r["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], r["end"])
        else:
            out.append({"start": r["start"], "end": r["end"]})
    return out


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, spans, kept)`` for every row of ``docs``.

    ``spans`` are the maximal byte ranges covered by strings of ``WINDOW`` bytes
    that also start in a document with a smaller id, ``kept`` the UTF-8 bytes
    outside them.  Null texts count as empty.  Rows with a null doc_id keep
    all their bytes, and nothing is compared with them.
    """
    ranges = repeated_ranges(docs).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def start():
        def work(ids, texts, ranges):
            spans, kept, sizes = [_merged(r) for r in ranges], [], []
            for text, own in zip(texts, spans):
                data, last, parts = text.encode("utf-8", "surrogatepass"), 0, []
                for r in own:
                    parts.append(data[last:r["start"]])
                    last = r["end"]
                kept.append(b"".join(parts) + data[last:])
                sizes.append(len(data))
            return ids, sizes, spans, kept
        return work

    joined = texts.join(ranges, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "ranges")
    return map_batches(joined, start, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
