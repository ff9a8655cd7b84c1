"""License notices in texts: fixed phrases, and an exact set-similarity join with notice templates.

A block matches a template when it holds at least ``threshold`` of the
template's distinct words.  Blocks are all runs of words a quarter longer than
the template, wherever lines end.  The join is exact and checks few blocks.
Words are ordered by how many documents have them, rarest first:

* prefix filter: a matching block has one of the template's first
  ``size - needed + 1`` words, so other blocks are never looked at;
* length filter: the text has at least ``needed`` distinct words;
* positional filter: if a template's first shared word stands at place ``i``,
  the rest can add at most ``size - i`` words.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.texts import map_batches

#: Phrases that name a license by themselves, with their label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices of public licenses, with the label of a matching block.
NOTICES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)
#: Bytes to word bytes: digits, lower-case letters and everything outside ASCII stay, A-Z become lower case.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    """Words as UTF-8: runs of ASCII letters and digits and of characters outside ASCII, A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """``(first word, label)`` for every place where a phrase's words stand one after the other."""
    places = []
    joined = b" " + b" ".join(words) + b" "
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase.encode() + b" "
        at, word, before = joined.find(wanted), 0, 0
        while at >= 0:
            word += joined.count(b" ", before, at)
            places.append((word, label))
            before, at = at, joined.find(wanted, at + 1)
    return places


class NoticeIndex:
    """Templates by the words of their prefixes, for words ordered by document frequency."""

    def __init__(self, notices, frequency: dict[bytes, int], threshold: float):
        self.templates, self.by_word, self.vocabulary = [], {}, set()
        for label, notice in notices:
            words = words_of(notice)
            order = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            needed = ceil(threshold * len(order) - 1e-9)
            for place, word in enumerate(order[:len(order) - needed + 1]):
                self.by_word.setdefault(word, []).append((len(self.templates), place))
            self.templates.append((label, order, needed, ceil(1.25 * len(words))))
            self.vocabulary.update(words)

    def matches(self, words: list[bytes], distinct: set[bytes]) -> dict[str, float]:
        """The labels of all templates that some block of a text contains well enough, with the best containment."""
        found: dict[str, float] = {}
        first: dict[int, int] = {}
        for word in distinct & self.by_word.keys():
            for template, place in self.by_word[word]:
                first[template] = min(place, first.get(template, place))
        known = None
        for template, place in first.items():
            label, order, needed, span = self.templates[template]
            if len(distinct) >= needed and len(order) - place >= needed and sum(w in distinct for w in order[place:]) >= needed:
                known = known or [(at, w) for at, w in enumerate(words) if w in self.vocabulary]
                shared = most_shared(known, set(order), span)
                if shared >= needed:
                    found[label] = max(found.get(label, 0.0), shared / len(order))
        return found


def most_shared(places: list[tuple[int, bytes]], wanted: set[bytes], span: int) -> int:
    """The most distinct wanted words within ``span`` consecutive words, given the places of words in a text."""
    latest: dict[bytes, int] = {}
    most = 0
    for at, word in places:
        if word in wanted:
            latest.pop(word, None)
            latest[word] = at  # the word seen longest ago stands first
            while latest[oldest := next(iter(latest))] <= at - span:
                del latest[oldest]
            most = max(most, len(latest))
    return most


def document_frequency(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How many documents have each word of a small vocabulary; the result is as small as the vocabulary."""
    def start():
        def work(texts):
            seen: dict[bytes, int] = {}
            for text in texts:
                for word in vocabulary.intersection(words_of(text or "")):
                    seen[word] = seen.get(word, 0) + 1
            return list(seen), list(seen.values())
        return work

    counts = map_batches(docs.select("text"), start, "word binary, n long").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in counts.collect()}


def scan_licenses(docs: DataFrame, notices=NOTICES, threshold: float = 0.9) -> DataFrame:
    """One row for each row of ``docs`` with its license phrases and notices.

    Columns: ``doc_id, n_words, n_base`` (phrase places), ``first_word`` and
    ``last_word`` (smallest and largest place of a phrase, from 0, else null),
    ``base_labels`` and ``labels`` (phrases alone; with notices), ``score`` (the
    best containment found, 1 for a phrase, 0 for nothing).  Null and empty
    texts have no words.
    """
    vocabulary = {w for _, notice in notices for w in words_of(notice)}
    index = NoticeIndex(notices, document_frequency(docs, vocabulary), threshold)
    phrase_ends = {p.split()[-1].encode() for p in PHRASES}

    def scan(text: str | None) -> tuple:
        words = words_of(text or "")
        distinct = set(words)
        places = phrase_places(words) if distinct & phrase_ends else []
        found = {label: 1.0 for _, label in places}
        base = ",".join(sorted(found))
        if not distinct.isdisjoint(index.by_word):
            for label, share in index.matches(words, distinct).items():
                found[label] = max(found.get(label, 0.0), share)
        starts = [p for p, _ in places]
        return (len(words), len(places), min(starts, default=None), max(starts, default=None), base,
                ",".join(sorted(found)), max(found.values(), default=0.0))

    def start():
        return lambda ids, texts: [ids, *zip(*map(scan, texts))] if ids else [[] for _ in range(8)]

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start,
                       "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                       "base_labels string, labels string, score double")
