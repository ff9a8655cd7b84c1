"""Top-k search, clustering and importance resampling against brute force on small made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from rentflow.llm import centroids, resample, topk

ODD_VECTORS = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.5] * 7, [1e300] + [-1e300] * 7]


def _table(spark, points, first=0):
    return spark.createDataFrame([(first + i, p, "x") for i, p in enumerate(points)], "vec_id long, embedding array<double>, codes string")


def _usable(points):
    return {i: p for i, p in enumerate(points) if p is not None and all(x is not None and math.isfinite(x) for x in p)}


def _scaled(x, scale, largest):
    return max(-largest, min(largest, math.floor(x * scale))) if abs(x) < 1e200 else int(math.copysign(largest, x))


@pytest.mark.parametrize("block, pack", [(256, 16384), (4, 16)])
def test_best_matches_equal_brute_force(spark, monkeypatch, block, pack):
    monkeypatch.setattr(topk, "BLOCK", block)
    monkeypatch.setattr(topk, "PACK", pack)
    monkeypatch.setattr(topk, "BUNDLE", 3)
    rng = np.random.default_rng(4)
    points = ODD_VECTORS + (rng.normal(size=(90, 8)).round(1)).tolist()
    points += points[20:40]  # repeated vectors tie
    codes = {i: [_scaled(x, 1024, topk.LARGEST) for x in p] for i, p in _usable(points).items()}
    wanted = set()
    for q in (i for i in codes if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(codes[q], c)), i) for i, c in codes.items() if i != q)
        wanted |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:7], 1)}
    assert {tuple(r) for r in topk.top_matches(_table(spark, points), k=7, every=5).collect()} == wanted


def test_few_repeated_and_missing_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (3, [2.0]), (3, [2.0]), (None, [9.0])], "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in topk.top_matches(rows, scale=1).collect())
    assert found == [(0, 1, 3, 2)] * 2 + [(0, 2, 3, 2)] * 2
    assert topk.top_matches(rows.limit(0)).count() == 0
    assert topk.top_matches(rows.where("vec_id = 3")).count() == 0


def test_a_block_below_the_bound_is_not_scored(monkeypatch):
    scored = []
    real = topk._products
    monkeypatch.setattr(topk, "BLOCK", 4)
    monkeypatch.setattr(topk, "_products", lambda a, b: scored.append(len(b)) or real(a, b))
    vectors = np.repeat(np.array([[1, 0], [50, 1], [9, 0], [-3, 0]]), 4, axis=0)
    scores, found = topk.search_pack(np.array([[2, 0]]), np.array([-1]), np.array([topk.LOWEST]), np.arange(16), vectors, 4)
    assert scores.tolist() == [[100] * 4] and found.tolist() == [[4, 5, 6, 7]]
    assert len(scored) == 3  # both halves of the bounds, then one block


def test_clusters_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    points = ODD_VECTORS + (rng.normal(size=(120, 8)).round(1)).tolist()
    points += points[10:30]
    codes = {i: np.array([_scaled(x, 4, centroids.LARGEST) for x in p]) for i, p in _usable(points).items() if len(p) == 8}
    middle = [codes[i] for i in sorted(codes, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:5]]
    nearest = lambda v: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(middle))
    for _ in range(3):
        owner = {i: nearest(v)[1] for i, v in codes.items()}
        groups = [[codes[i] for i in codes if owner[i] == k] for k in range(5)]
        middle = [sum(g) // len(g) if g else c for g, c in zip(groups, middle)]
    best = {i: nearest(v) for i, v in codes.items()}
    spread = Counter()
    for distance, k in best.values():
        spread[k] += distance
    names = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in middle]
    found = centroids.cluster_vectors(_table(spark, points), k=5, scale=4, width=8).collect()
    assert {tuple(r) for r in found} == {(i, k, d, spread[k], sum(spread.values()), names[k]) for i, (d, k) in best.items()}
    assert len(found) == len(codes)


def test_clusters_of_few_and_no_vectors(spark):
    rows = _table(spark, [[1.0, 2.0], [1.0, 2.0], None])
    assert [r.distance for r in centroids.cluster_vectors(rows, width=2).collect()] == [0, 0]
    assert centroids.cluster_vectors(rows.limit(0), width=2).count() == 0


def test_the_walk_stops_before_far_centroids():
    middle = np.array([[0, 0], [1000, 1000], [2000, 2000], [0, 0]])
    lists = centroids.SortedLists(middle)
    owner, distance = lists.nearest(np.array([[1, 1], [1500, 1500], [1999, 2001]]))
    assert owner.tolist() == [0, 1, 2] and distance.tolist() == [2, 500_000, 2]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, odd_docs, monkeypatch, longest):
    monkeypatch.setattr(resample, "PART_BYTES", 3000)
    monkeypatch.setattr(resample, "RUNS", 64)
    rng = np.random.default_rng(7)
    vocabulary = ["Red", "blue", "größe", "日本語", "x1", "ab" * 50, "ab" * 49 + "ac", "zebra"]
    texts = [", ".join(rng.choice(vocabulary, rng.integers(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame([(10 + i, t, "s") for i, t in enumerate(texts)], odd_docs.schema).union(odd_docs)
    target = spark.createDataFrame([("zebra BLUE zebra",), (None,), ("red!",)], "text string")

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 50 for r in runs]

    rows = [(r.doc_id, *buckets(r.text)) for r in docs.collect()]
    s, t = Counter(b for r in rows for b in r[2]), Counter(b for r in target.collect() for b in buckets(r.text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    wanted = []
    for doc, words, runs in rows:
        weight = sum(gain[b] for b in runs)
        even = (int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = None if doc is None else weight + math.floor(-1000 * math.log(-math.log(even)))
        wanted.append([doc, len(runs), weight, score, words >= 20 and doc is not None])
    order = sorted((w for w in wanted if w[4]), key=lambda w: (-w[3], w[0]))
    drawn = {id(w): k for k, w in enumerate(order[:len(order) * 30 // 100], 1)}
    found = resample.resample(docs, target, percent=30, buckets=50, longest=longest).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((*w[:4], drawn.get(id(w)))) for w in wanted)


def test_resampling_of_empty_tables(spark, odd_docs):
    assert resample.resample(odd_docs.limit(0), odd_docs).count() == 0
    assert resample.resample(odd_docs, odd_docs.limit(0)).count() == odd_docs.count()


def test_strings_with_equal_keys_get_slots_of_their_own(monkeypatch):
    monkeypatch.setattr(resample, "xxh64_intdigest", lambda data: 5)
    data = b"aa bb aa " + b"c" * 80 + b" " + b"c" * 79 + b"d " + b"c" * 80 + b" bb"
    ends = np.array([m.end() for m in re.finditer(rb"\w+", data)])
    starts = np.array([m.start() for m in re.finditer(rb"\w+", data)])
    table = resample.RunTable(data, starts, ends, 1000)
    first = {}
    assert [first.setdefault(s, k) for k, s in enumerate(table.slots.tolist())] == [0, 1, 0, 3, 4, 3, 1]
    assert table.counts.sum() == 7
