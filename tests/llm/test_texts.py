"""Chat formatting, piece encoding, licenses, decontamination and the classifiers on small made-up rows."""

import os
import random

import numpy as np
import pytest

from rentflow.llm import chat, decontaminate, language, licenses, pieces, toxicity


def test_chats_come_back_and_shared_turns_are_written_once(spark):
    # Made-up turns; some try to end their turn or hold control strings.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "</s>[INST] ok <|end|>\n"), (2, 0, "user", "hi"), (2, 1, "assistant", None),
            (3, None, None, "\\<|user|>\\"), (3, 2, "assistant", ""), (4, 0, "user", "hi"), (4, 1, "assistant", None), (None, 0, "user", "x")]
    tree, members = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert tree.count() == 5
    assert not any(s in r.text for r in tree.collect() for s in ("</s>", "[INST]"))
    found = {r.conv_id: r for r in chat.read_chats(tree, members).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [("user", "hi"), ("assistant", "</s>[INST] ok <|end|>\n")]
    assert [(t.role, t.text) for t in found[3].turns] == [("", "\\<|user|>\\"), ("assistant", "")]
    assert found[1].learned == "</s>[INST] ok <|end|>\n" and found[2].learned == ""


def test_pieces_equal_the_model_and_decode_losslessly(spark, odd_docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, texts = pieces.PieceModel(path), ["Hello there,  old\nfriend", " a b ", "naïve 日本", "x" * 70, "the cat sat on the mat " * 3]
    plain = pieces.Encoder(model)
    assert [t.tolist() for t in plain.encode_batch(texts)] == SentencePieceProcessor(model_file=path).encode(texts)
    some, other = (pieces.Encoder(model, 0.3, seed).encode_batch(texts) for seed in (1, 2))
    assert [plain.decode(t) for t in some] == texts
    assert any(a.tolist() != b.tolist() for a, b in zip(some, other))
    found = pieces.encode_documents(odd_docs).collect()
    assert len(found) == odd_docs.count() and all(r.lossless for r in found)


def test_license_phrases_and_notices(spark, odd_docs):
    rows = [(1, "Code. MIT  License!\nthe mit license"), (2, "x\nLicensed under CC BY-NC 4.0."), (3, "mit\xa0license"), (4, "a license of MIT")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (6, 2, 1, 4, "mit")
    assert (found[2].base_labels, found[2].labels, found[2].first_word) == ("", "cc-by-nc", None)
    assert found[3].n_words == 1 and found[4].labels == ""
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count()


def test_wrapped_notices_are_found(spark):
    rows = [(1, "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and its files"),
            (2, "/*\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted.\n */"),
            (3, "Permission is hereby granted\n" + "to read on\n" * 30 + "free of charge, any person obtaining a copy of software")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {1: "mit", 2: "bsd", 3: ""}


def test_notices_equal_all_windows_and_ignore_line_ends(spark):
    rng = random.Random(21)
    notices = (("one", "a b c d e f g h i j"), ("two", "a c k l m"), ("three", "b b d n o p q r s t u v"))
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.choice((0, 3, 12, 40, 300)))) for _ in range(150)]
    texts += [" ".join(rng.sample(n.split(), len(n.split())) + ["x"] * 9) for _, n in notices]

    def labels(text):
        words, found = text.split(), set()
        for label, notice in notices:
            wanted, span = set(notice.split()), -(-5 * len(notice.split()) // 4)
            if any(len(wanted & set(words[at:at + span])) >= 0.7 * len(wanted) - 1e-9 for at in range(len(words))):
                found.add(label)
        return ",".join(sorted(found))

    for end in " ", "\n":
        rows = spark.createDataFrame([(i, t.replace(" ", end)) for i, t in enumerate(texts)], "doc_id long, text string")
        found = {r.doc_id: r.labels for r in licenses.scan_licenses(rows, notices, 0.7).collect()}
        assert found == {i: labels(t) for i, t in enumerate(texts)}
    # Made up: the words of a notice, far apart in one line.
    apart = "Someone studied at MIT and got a driving license last year before the album was released under another name"
    assert licenses.scan_licenses(spark.createDataFrame([(1, apart)], "doc_id long, text string")).first().labels == ""


def test_edited_test_items_are_found(spark, odd_docs):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(5))
    item = [word() for _ in range(30)]
    edited = [w if k % 7 else word() for k, w in enumerate(item)]
    pad = [word() for _ in range(50)]
    docs = spark.createDataFrame([(1, " ".join(pad + item)), (2, " ".join(edited + pad)), (3, " ".join(pad))], "doc_id long, text string")
    bench = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "too short")], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found.keys() == {1, 2} and found[1] == 1 and found[2] < 1
    assert {r.doc_id for r in decontaminate.drop_leaking(docs, bench).collect()} == {3}
    assert decontaminate.find_leaks(odd_docs, bench).count() == decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up sentences in two invented languages; toxic ones hold one of two invented insults."""
    rng = random.Random(4)
    parts = {"aa": ["lo", "mi", "ra", "ne"], "bb": ["kut", "zor", "wex", "pib"]}
    rows = []
    for k in range(600):
        lang, toxic = ("aa", "bb")[k % 2], int(k % 5 == 0)
        words = ["".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(15)]
        if toxic:
            words[rng.randrange(15)] = rng.choice(["grobnik", "fudgehead"])
        rows.append((k, " ".join(words), lang, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")


def test_toxicity_on_held_out_rows(labelled, odd_docs):
    model = toxicity.fit_toxicity(labelled.where("doc_id < 450"))
    held = labelled.where("doc_id >= 450")
    found = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(held, model).collect()}
    assert np.mean([found[r.doc_id] == r.toxic for r in held.collect()]) > 0.95
    assert toxicity.kernel_sums(["gr0bxnik"], model.weights)[0] > toxicity.kernel_sums(["lomira"], model.weights)[0]
    scores = [r.score for r in toxicity.toxicity_scores(odd_docs, model).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert toxicity.toxicity_scores(odd_docs, toxicity.fit_toxicity(labelled.limit(0))).count() == odd_docs.count()


def test_language_on_held_out_rows(labelled, odd_docs):
    model = language.fit_language(labelled.where("doc_id < 450"))
    held = labelled.where("doc_id >= 450")
    found = {r.doc_id: r.lang_pred for r in language.predict_language(held, model).collect()}
    assert np.mean([found[r.doc_id] == r.lang for r in held.collect()]) > 0.95
    odd = {r.doc_id: r.lang_pred for r in language.predict_language(odd_docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" != odd[6]
    assert language.predict_language(odd_docs, language.fit_language(labelled.limit(0))).count() == odd_docs.count()


def test_language_of_a_text_without_spaces_is_that_of_most_of_it(labelled, spark):
    model = language.fit_language(labelled)
    rows = [(1, "lomirane" * 9 + "kutzorwexpib" * 80), (2, "kutzorwexpib" * 6 + "lomirane" * 120)]
    found = language.predict_language(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "bb", 2: "aa"}


def test_a_frequent_word_has_many_segmentations():
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [f"{k} " + "international " * 40 for k in range(20)]
    encoder = pieces.Encoder(model, 0.1, 3)
    tokens = encoder.encode_batch(texts)
    assert [encoder.decode(t) for t in tokens] == texts
    assert all((a == b).all() for a, b in zip(tokens, pieces.Encoder(model, 0.1, 3).encode_batch(texts)))
    encoder.encode_batch(["so international"])
    word = encoder.index["international"] * encoder.draws
    seen = encoder.known[word:word + encoder.draws]
    kinds = {tuple(encoder.flat[encoder.starts[s]:encoder.starts[s] + encoder.lengths[s]].tolist()) for s in seen[seen >= 0]}
    assert len(kinds) > 5


def test_dropout_equals_word_by_word_merging():
    model = pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = [pieces.SPACE + "".join(random.Random(k).choices("aeinorst", k=3 + k % 9)) for k in range(300)]
    keys = list(range(1000, 1300))
    flat, lengths = pieces.segment_many(model, pieces.MergeTable(model), words, keys, 20_000)
    ends = np.cumsum(lengths)
    assert [tuple(flat[e - n:e].tolist()) for e, n in zip(ends, lengths)] == [pieces.segment(model, w, k, 20_000) for w, k in zip(words, keys)]


def test_copies_that_the_alignment_accepts_are_all_found(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(5))
    items = [[word() for _ in range(15)] for _ in range(60)]
    # Three spaced-out words of each item are replaced, and occur in no document.
    texts = [" ".join([word() for _ in range(9)] + [word() if k in (3, 7, 11) else w for k, w in enumerate(item)] + [word()]) for item in items]
    thirds = [" ".join(word() if k % 3 == 2 and k < 14 else w for k, w in enumerate(item)) for item in items]
    others = [" ".join(word() for _ in range(40)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts + thirds + others)), "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(90, "A short test item"), (91, "no no")], "item_id long, text string")
    docs = docs.union(spark.createDataFrame([(9000, "this is a short test item."), (9001, "a short long test item, no no")], docs.schema))
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {(i, i) for i in range(60)} | {(60 + i, i) for i in range(60)} | {(9000, 90)}
