"""Near-duplicates, repeated strings and repeated passages against brute force on small made-up rows."""

import random

import numpy as np

from rentflow.llm import chunks, simhash, suffixes, vectors
from rentflow.operators import components


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def _smallest_reachable(ids, linked):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


def test_every_fingerprint_within_three_bits_is_linked(spark):
    rng = np.random.default_rng(3)
    prints = [int(x) for x in rng.integers(-2**62, 2**62, 40)]
    for base in prints[:30]:
        bits = rng.choice(64, rng.integers(1, 6), replace=False)
        changed = (base % 2**64) ^ sum(1 << int(b) for b in bits)
        prints.append(changed - 2**64 if changed >= 2**63 else changed)
    reps = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    found = {tuple(sorted(r)) for r in simhash.fingerprint_links(reps).collect()}
    near = lambda a, b: ((prints[a] ^ prints[b]) % 2**64).bit_count() <= 3
    assert found == {(a, b) for b in range(len(prints)) for a in range(b) if near(a, b)}


def test_simhash_on_odd_rows(odd_docs, spark):
    found = simhash.simhash_groups(odd_docs).collect()
    assert len(found) == 8
    groups = {r.doc_id: r.component_id for r in found}
    assert groups[0] == groups[1] == groups[2] == 0
    assert simhash.simhash_groups(odd_docs.limit(0)).count() == 0
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 0, 3, 4, 5, 6}


def test_repeated_strings_equal_brute_force(spark, odd_docs):
    rng = random.Random(5)
    shared = [_words(rng, 14) for _ in range(6)]
    rows = [(i, " ".join([_words(rng, 9), rng.choice(shared), _words(rng, 5), rng.choice(shared)[:60]])) for i in range(40)]
    rows += [(50, "a" * 120), (51, "a" * 90), (52, None), (53, rows[3][1])]
    first = {}
    for doc, text in rows:
        for at in range(len(text or "") - 49):
            first.setdefault(text[at:at + 50], doc)
    wanted = {}
    for doc, text in rows:
        gone = {k for at in range(len(text or "") - 49) if first[text[at:at + 50]] < doc for k in range(at, at + 50)}
        wanted[doc] = "".join(c for k, c in enumerate(text or "") if k not in gone)
    found = suffixes.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == wanted
    assert suffixes.remove_repeated_strings(odd_docs).count() == odd_docs.count()
    assert suffixes.remove_repeated_strings(odd_docs.limit(0)).count() == 0


def test_a_common_phrase_between_changing_fields_is_dealt_to_many_tasks(spark, monkeypatch):
    for name, value in (("CROWD_BYTES", 4000), ("STEP", 1024)):
        monkeypatch.setattr(suffixes, name, value)
    rng = random.Random(9)
    field = lambda: "".join(rng.choice("0123456789") for _ in range(24))
    phrases = ["was sent to", "was received in good order by", "was not accepted and has been returned to the sender by"]
    rows = [(i, " ".join(f"{field()} {p}" for p in phrases) + " " + field()) for i in range(1500)]
    rows += [(2000 + i, rows[i][1][20:150]) for i in range(0, 1500, 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    sizes = {}
    for r in suffixes._deal(docs, 50).where("blocks is not null").collect():
        sizes[r.bucket] = sizes.get(r.bucket, 0) + len(suffixes.unpack(r.blocks)[-1])
    assert max(sizes.values()) < 3 * sum(sizes.values()) / 50
    first = {}
    for doc, text in rows:
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], doc)
    wanted = {doc: "".join(c for k, c in enumerate(text) if not any(
        first[text[at:at + 50]] < doc for at in range(max(0, k - 49), min(k, len(text) - 50) + 1))) for doc, text in rows}
    assert {r.doc_id: bytes(r.kept).decode() for r in suffixes.remove_repeated_strings(docs).collect()} == wanted


def test_a_shifted_passage_is_cut_from_later_documents(spark, odd_docs):
    rng = random.Random(8)
    passage = _words(rng, 90)
    texts = [_words(rng, 40) + " " + passage + " " + _words(rng, 30), _words(rng, 13) + " " + passage, _words(rng, 80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in chunks.remove_repeats(docs).collect()}
    assert kept[0] == texts[0] and kept[2] == texts[2]
    assert len(kept[1]) < len(texts[1]) - 0.6 * len(passage)
    out = chunks.remove_repeats(odd_docs)
    assert out.drop("removed_bytes").columns == odd_docs.columns and out.count() == odd_docs.count()
    assert chunks.remove_repeats(odd_docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    points = [(c + rng.normal(size=8) * 0.12).tolist() for c in centres for _ in range(12)]
    points += [points[0], [2 * x for x in points[1]], None, [], [0.0] * 8, [float("nan")] * 8, [1.0] * 7, [None] * 8]
    found = {r.vec_id: r for r in vectors.link_vectors(
        spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<double>"), recall=1.0).collect()}
    units = {i: np.array(p) / np.linalg.norm(p) for i, p in enumerate(points[:-6])}
    linked = lambda a, b: a != b and a in units and b in units and units[a] @ units[b] >= 0.9
    counts = {a: sum(linked(a, b) for b in found) for a in found}
    right = sum(found[a].n_links for a in found) / sum(counts.values())
    assert 0.9 <= right <= 1 and all(found[a].n_links <= counts[a] for a in found)
    groups = _smallest_reachable(list(found), linked)
    assert all(found[a].component_id >= groups[a] for a in found)
    assert all(found[a].n_links == 0 and found[a].kept for a in sorted(found)[-6:])


def test_vectors_of_every_length_are_linked_among_themselves(spark, monkeypatch):
    monkeypatch.setattr(vectors, "COMPARED_WHOLE", 30)
    rng = np.random.default_rng(2)
    points = []
    for size, n in ((8, 60), (5, 40), (3, 12), (1, 3)):
        some = rng.normal(size=(n // 2 + 1, size))
        points += [p.tolist() for p in np.concatenate([some, some[:n // 2] * 2 + 1e-3])]
    rows = spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<double>")
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    wanted = {i: sum(i != j and len(a) == len(b) and cosine(a, b) >= 0.9 for j, b in enumerate(points)) for i, a in enumerate(points)}
    assert {r.vec_id: r.n_links for r in vectors.link_vectors(rows, recall=1.0).collect()} == wanted
    assert vectors.link_vectors(rows.limit(0)).count() == 0


def test_links_are_found_when_no_partner_is_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SAMPLE", 150)
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1)[:, None]
    some = unit(rng.normal(size=(2500, 16)))
    points = np.concatenate([some, unit(some + 0.45 * unit(rng.normal(size=some.shape)))])
    near = points @ points.T >= 0.9
    rows = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<double>")
    found = sum(r.n_links for r in vectors.link_vectors(rows).collect())
    assert 0.98 * (near.sum() - len(points)) <= found <= near.sum() - len(points)


def _removed_share(spark, passages, first, second):
    """The share of passages found in the second text, and the share of their text that goes."""
    rows = [(k, a + p + b) for k, (p, a, b) in enumerate(zip(passages, first, first[::-1]))]
    rows += [(1000 + k, a + p + b) for k, (p, a, b) in enumerate(zip(passages, second, second[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    gone = [r.removed_bytes / len(passages[r.doc_id - 1000].encode()) for r in chunks.remove_repeats(docs).where("doc_id >= 1000").collect()]
    return sum(g > 0 for g in gone) / len(gone), sum(gone) / len(gone)


def test_short_passages_are_found_and_mostly_removed(spark):
    rng = random.Random(12)
    text = lambda n: [_words(rng, rng.randint(5, n)) + " " for _ in range(300)]
    found, share = _removed_share(spark, [" ".join(_words(rng, 52).split()) + " " for _ in range(300)], text(40), text(90))
    assert found >= 0.98 and share >= 0.75


def test_passages_without_spaces_are_found_at_any_offset(spark):
    rng = random.Random(13)
    text = lambda low, high: ["".join(chr(rng.randint(0x4E00, 0x5E00)) for _ in range(rng.randint(low, high))) for _ in range(100)]
    found, share = _removed_share(spark, text(600, 600), text(5, 300), text(5, 300))
    assert found == 1 and share >= 0.75


def test_columns_with_names_of_the_join_are_kept(spark):
    docs = spark.createDataFrame([(1, "a b", 5, 6), (2, None, 7, 8)], "doc_id long, text string, _doc int, spans int")
    assert sorted(map(tuple, chunks.remove_repeats(docs).collect())) == [(1, "a b", 5, 6, 0), (2, None, 7, 8, 0)]


def test_quicksort_and_blind_tries_find_exactly_the_equal_windows():
    rng = random.Random(4)
    parts = ["".join(rng.choice("ab") for _ in range(rng.choice((7, 19, 33, 61)))) for _ in range(12)]
    text = "".join(rng.choice(parts) for _ in range(400)) + "a" * 200
    places = np.arange(len(text) - 49)
    words = suffixes.grams(np.frombuffer(text.encode(), np.uint8))
    items, sizes = suffixes.blind_tries(words, places, *suffixes.shallow_groups(words, places, np.array([len(places)])))
    wanted = {}
    for at in places.tolist():
        wanted.setdefault(text[at:at + 50], set()).add(at)
    found = {frozenset(group.tolist()) for group in np.split(items, np.cumsum(sizes)[:-1])}
    assert found == {frozenset(group) for group in wanted.values() if len(group) > 1}


def test_blocks_with_one_digest_but_other_bytes_are_not_settled(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "_digests", lambda code, starts, lengths: np.zeros(len(starts), np.uint64))
    rng = random.Random(14)
    rows = [(i, _words(rng, 40)) for i in range(30)]
    rows += [(40 + i, rows[i][1]) for i in range(5)]
    found = suffixes.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == {i: text if i < 40 else "" for i, text in rows}


def test_forgetting_earlier_text_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "BATCH_BYTES", 2000)
    monkeypatch.setattr(suffixes, "REMEMBERED", 9000)
    rng = random.Random(15)
    texts = [_words(rng, 60) for _ in range(120)]
    rows = [(i, text) for i, text in enumerate(texts)] + [(200 + i, text) for i, text in enumerate(texts[::3])]
    found = suffixes.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == {i: text if i < 200 else "" for i, text in rows}
