"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its character n-grams, hashed into
a fixed number of buckets, followed by a linear softmax.  Embeddings and
softmax are trained together by stochastic gradient descent in numpy on a
bounded sample.  Afterwards they fold into one score per bucket and language,
so that a text's scores are the mean over its words, and each distinct word is
looked up once.

Scores are calibrated on held-back texts: a temperature makes them
probabilities, and texts below the rejection threshold are not ``accepted``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.texts import balanced_sample, map_batches

BUCKETS = 1 << 14
LONGEST_NGRAM = 4
CACHED_WORDS = 300_000
LONGEST_WORD = 64
LEARNED_AT_ONCE = 20_000
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    rejection: float


def split_words(text: str) -> list[str]:
    """Lower-case words; longer runs, as in scripts without spaces, as pieces that overlap so that no n-gram is lost."""
    words = text.lower().replace("\1", " ").split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    shared = LONGEST_NGRAM - 1
    return [w[k:k + LONGEST_WORD] for w in words for k in range(0, max(1, len(w) - shared), LONGEST_WORD - shared)]


def ngram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams of the words, edges included, and where each word's begin."""
    joined = "\1" + "\1\1".join(words) + "\1"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    ends = np.flatnonzero(codes == 1)
    starts, ends = ends[0::2], ends[1::2] + 1
    left = np.repeat(ends, ends - starts) - np.arange(len(codes))
    hashes = np.full((len(codes), LONGEST_NGRAM), -1, np.int64)
    rolling = np.zeros(len(codes), np.uint64)
    for n in range(1, LONGEST_NGRAM + 1):
        fits = np.flatnonzero(left >= n)
        rolling[fits] = (rolling[fits] + codes[fits + n - 1] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        hashes[fits, n - 1] = (rolling[fits] >> np.uint64(40)).astype(np.int64) % BUCKETS
    flat = hashes.ravel()
    counts = np.add.reduceat((hashes >= 0).sum(1), starts)
    return flat[flat >= 0], np.concatenate([[0], np.cumsum(counts)[:-1]])


def _examples(texts: list[str], languages: np.ndarray, size: int = 40, most: int = 4) -> tuple[list[np.ndarray], np.ndarray]:
    """Bucket lists of passages of ``size`` words spread over each text, with their languages."""
    found, labels = [], []
    for text, language in zip(texts, languages):
        words = split_words(text)
        for at in range(0, len(words), max(size, -(-len(words) // most))):
            found.append(ngram_buckets(words[at:at + size])[0])
            labels.append(language)
    return found, np.array(labels)


def _averages(examples: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.bincount(e, minlength=BUCKETS) / max(1, len(e)) for e in examples]).astype(np.float32)


def fit_language(labelled: DataFrame, label: str = "lang", per_language: int = 1200, width: int = 16,
                 epochs: int = 4, batch: int = 64, rate: float = 0.2, precision: float = 0.99) -> LanguageModel:
    """Fits the model on texts with a language (columns ``doc_id``, ``text`` and ``label``).

    About ``per_language`` texts of each language are drawn; one in six is held
    back for calibration.  Rows with a null text or label, and texts without a
    letter, are left out.
    """
    sample = balanced_sample(labelled.where("text is not null"), label, "doc_id", per_language)
    rows = sorted((r[0], r[1], r[2]) for r in sample.select("doc_id", "text", label).toLocalIterator() if LETTER.search(r[1]))
    languages = sorted({r[2] for r in rows})
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32), 1.0, 1.0)
    target = np.array([languages.index(r[2]) for r in rows])
    held = np.arange(len(rows)) % 6 == 5
    examples, labels = _examples([r[1] for r, h in zip(rows, held) if not h], target[~held])
    rng = np.random.default_rng(11)
    embed = rng.normal(0, 0.1, (BUCKETS, width))
    soft = rng.normal(0, 0.1, (width, len(languages)))
    bias = np.zeros(len(languages))
    steps = [np.full_like(w, 1e-8) for w in (embed, soft, bias)]
    for _ in range(epochs):
        order = rng.permutation(len(examples))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            mean = _averages([examples[i] for i in chosen])
            hidden = mean @ embed
            error = _softmax(hidden @ soft + bias)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error /= len(chosen)
            slopes = mean.T @ (error @ soft.T), hidden.T @ error, error.sum(0)
            for weights, slope, seen in zip((embed, soft, bias), slopes, steps):
                seen += slope * slope  # each weight's steps shrink with the slopes it has seen
                weights -= rate * slope / np.sqrt(seen)
    model = LanguageModel(languages, (embed @ soft).astype(np.float32), bias, 1.0, 0.0)
    return _calibrated(model, [r[1] for r, h in zip(rows, held) if h], target[held], precision)


def _softmax(logits: np.ndarray) -> np.ndarray:
    p = np.exp(logits - logits.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def _calibrated(model: LanguageModel, texts: list[str], target: np.ndarray, precision: float) -> LanguageModel:
    """Sets the temperature with the least log loss, and the lowest threshold that reaches ``precision``."""
    if not texts:
        return model
    logits = TextScorer(model).logits(texts)
    rows = np.arange(len(texts))
    loss = lambda t: -np.log(np.maximum(_softmax(logits / t)[rows, target], 1e-6)).mean()
    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    p = _softmax(logits / model.temperature)
    order = np.argsort(-p.max(1), kind="stable")
    right = np.cumsum(p.argmax(1)[order] == target[order]) / (rows + 1)
    good = np.flatnonzero(right >= precision)
    model.rejection = float(p.max(1)[order[good[-1]]]) if len(good) else 1.0
    return model


class TextScorer:
    """Scores texts by language; remembers the summed bucket scores of the words it has seen."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.index: dict[str, int] = {}
        self.table = np.zeros((1024, len(model.languages) + 1), np.float32)

    def _learn(self, words: list[str]) -> None:
        buckets, starts = ngram_buckets(words)
        counts = np.diff(np.append(starts, len(buckets)))
        sums = np.add.reduceat(self.model.scores[buckets], starts)
        known = len(self.index)
        while len(self.table) < known + len(words):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[known:known + len(words)] = np.column_stack([sums, counts])
        self.index.update(zip(words, range(known, known + len(words))))

    def logits(self, texts: list[str | None]) -> np.ndarray:
        out = np.zeros((len(texts), len(self.model.languages)))
        for at in range(0, len(texts), 200):
            split = [split_words(t or "") for t in texts[at:at + 200]]
            if len(self.index) > CACHED_WORDS:
                self.index.clear()
            fresh = [w for w in set().union(*split) if w not in self.index]
            for k in range(0, len(fresh), LEARNED_AT_ONCE):
                self._learn(fresh[k:k + LEARNED_AT_ONCE])
            for k, words in enumerate(split):
                if words:
                    rows = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
                    total = self.table[rows].sum(0, dtype=np.float64)
                    out[at + k] = total[:-1] / total[-1]
        return out + self.model.bias


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score, accepted)`` for every row of ``docs``.

    The whole text counts.  A null text or one without a letter is ``und`` with
    score 0; ``accepted`` is false where the score lies below the calibrated
    threshold.  Repeated rows get equal results; a null doc_id stays null.
    """
    def start():
        scorer = TextScorer(model)

        def work(ids, texts):
            p = _softmax(scorer.logits(texts) / model.temperature)
            letters = [bool(t and LETTER.search(t)) for t in texts]
            names = [model.languages[k] if ok else UNKNOWN for k, ok in zip(p.argmax(1), letters)]
            score = np.where(letters, p.max(1), 0.0)
            return ids, names, score, (score >= model.rejection) & letters
        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start,
                       "doc_id long, lang_pred string, score double, accepted boolean")
