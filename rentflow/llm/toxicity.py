"""Toxicity scores from a subsequence string kernel.

Insults are often disguised: letters are repeated, swapped for digits, spaced
out or mixed with others.  A subsequence kernel still sees them, because two
words are alike when they share letters in the same order, with gaps that cost
a little.  Here the kernel counts common triples of letters that lie within
``SPAN`` positions, each weighted by ``DECAY`` to the power of its length.

The classifier is a support vector machine on Nyström features, the kernel
values to a few hundred landmark words.  Its decision is a weighted sum of
kernel values, and the kernel is a product of triple counts, so the landmarks
fold into one table with a weight for each triple.  Scoring a word means adding
up table entries; the result equals the kernel sum.

Only whole sentences or documents carry labels.  A toxic one has at least one
toxic word and a clean one none, so its margin is that of its worst word, and
training alternates between choosing the worst words and fitting the machine.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rentflow.llm.texts import balanced_sample

SPAN = 6
DECAY = 0.6
LONGEST_WORD = 40
CACHED_WORDS = 400_000
EDGE, OTHER = 31, 30
#: Digits and signs that stand for letters in disguised words.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
SPACED = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")


def _symbols() -> np.ndarray:
    """Kernel symbol by code point: 1 to 26 for a to z, 27 to 29 for accented letters, ``OTHER`` for the rest, 0 to skip."""
    table = np.zeros(65_537, np.int32)
    for code in range(65_536):
        char = chr(code)
        letter = LOOKALIKES.get(char, char).lower()[:1]
        base = unicodedata.normalize("NFKD", letter)[0]
        if "a" <= letter <= "z":
            table[code] = ord(letter) - 96
        elif "a" <= base <= "z":
            table[code] = 27 if base in "ae" else 28 if base in "iou" else 29
        elif char.isalnum():
            table[code] = OTHER
    table[65_536] = OTHER
    return table


SYMBOLS = _symbols()


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def words_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a text, with runs of single characters also joined to words."""
    lower = (text or "").lower().replace("\0", " ")
    words = set(lower.split())
    for run in SPACED.finditer(lower):
        words.add("".join(run[0].split()))
    return words


def _pieces(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Long words cut into overlapping pieces, with the index of each piece's word."""
    pieces, owner = [], []
    for k, word in enumerate(words):
        if len(word) <= LONGEST_WORD:
            pieces.append(word)
            owner.append(k)
        else:
            for at in range(0, len(word) - LONGEST_WORD // 2, LONGEST_WORD // 2):
                pieces.append(word[at:at + LONGEST_WORD])
                owner.append(k)
    return pieces, np.array(owner, np.int64)


def _triples(pieces: list[str]):
    """Symbols with an edge around each piece; then, for each gap pattern, triple ids and whether they fit."""
    joined = ("\0" + "\0\0".join(pieces) + "\0").encode("utf-32-le", "surrogatepass")
    codes = np.minimum(np.frombuffer(joined, np.uint32), 65_536)
    symbols = SYMBOLS[codes]
    symbols[codes == 0] = EDGE
    symbols = np.append(symbols[symbols > 0], np.zeros(SPAN, np.int32))
    ends = np.flatnonzero(symbols == EDGE)
    starts, ends = ends[0::2], ends[1::2] + 1
    lengths = ends - starts
    left = np.zeros(len(symbols), np.int64)
    left[:-SPAN] = np.repeat(ends, lengths) - np.arange(len(symbols) - SPAN)
    patterns = []
    for span in range(2, SPAN + 1):
        fits = left[:len(symbols) - span] > span
        for gap in range(1, span):
            n = len(symbols) - span
            ids = symbols[:n] * 1024 + symbols[gap:gap + n] * 32 + symbols[span:span + n]
            patterns.append((span, ids, fits))
    spans = np.arange(2, SPAN + 1)
    fitting = np.maximum(lengths[:, None] - spans, 0) * (spans - 1)
    norms = np.sqrt((fitting * DECAY ** (2.0 * spans)).sum(1))
    return starts, len(symbols), patterns, np.maximum(norms, 1e-9)


def kernel_sums(words: list[str], table: np.ndarray) -> np.ndarray:
    """For each word, the sum of the table's weights over its letter triples, divided by the word's norm.

    A table with several columns gives as many sums for each word.
    """
    pieces, owner = _pieces(words)
    if not pieces:
        return np.zeros((0, *table.shape[1:]))
    starts, total, patterns, norms = _triples(pieces)
    wide = (slice(None), *[None] * (table.ndim - 1))
    sums = np.zeros((total, *table.shape[1:]), table.dtype)
    for span, ids, fits in patterns:
        at = np.flatnonzero(fits)
        sums[at] += DECAY ** span * table[ids[at]]
    values = np.add.reduceat(sums, starts) / norms[wide]
    if len(pieces) == len(words):
        return values
    best = np.full((len(words), *table.shape[1:]), -np.inf)
    np.maximum.at(best, owner, values)
    return best


def _landmark_table(word: str) -> np.ndarray:
    starts, _, patterns, norms = _triples([word[:LONGEST_WORD]])
    table = np.zeros(32_768)
    for span, ids, fits in patterns:
        np.add.at(table, ids[fits], DECAY ** span)
    return table / norms[0]


def _fit_machine(bad: dict[str, float], good: dict[str, float], landmarks: int) -> tuple[np.ndarray, float]:
    """Weights by triple and the bias of a squared-hinge machine that tells ``bad`` words from ``good`` ones.

    Both map words to their weight; the heaviest words of either side serve as landmarks.
    """
    heaviest = lambda words: sorted(words, key=lambda w: (-words[w], w))[:landmarks // 2]
    tables = np.stack([_landmark_table(w) for w in heaviest(bad) + heaviest(good)])
    values, vectors = np.linalg.eigh(tables @ tables.T)
    keep = values > 1e-6 * values[-1]
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    words, columns = [*bad, *good], np.ascontiguousarray(tables.T, np.float32)
    features = np.concatenate([kernel_sums(words[k:k + 500], columns) for k in range(0, len(words), 500)]) @ whiten
    features = np.column_stack([features, np.ones(len(features))])
    sign = np.repeat([1.0, -1.0], [len(bad), len(good)])
    parts = [np.array(list(words.values())) for words in (bad, good)]
    cost = np.concatenate([p / p.sum() / 2 for p in parts])
    ridge = 1e-4 * np.eye(features.shape[1])
    ridge[-1, -1] = 1e-9
    w = np.zeros(features.shape[1])
    for _ in range(30):
        active = sign * (features @ w) < 1
        near = features[active] * cost[active, None]
        new = np.linalg.solve(ridge + near.T @ features[active], near.T @ sign[active])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return (whiten @ w[:-1]) @ tables, float(w[-1])


def _disguised(words: dict[str, float]) -> dict[str, float]:
    """The words, and each once more at a lower weight with one letter inserted, so that the machine looks past it."""
    out = dict(words)
    for k, (word, weight) in enumerate(sorted(words.items())):
        at = 1 + k % max(1, len(word) - 1)
        out.setdefault(word[:at] + "xqzjkvw"[k % 7] + word[at:], weight / 4)
    return out


def _weights(groups: list[set[str]]) -> dict[str, float]:
    """The square root of how many texts have each word."""
    seen: dict[str, int] = {}
    for group in groups:
        for word in group:
            seen[word] = seen.get(word, 0) + 1
    return {word: n ** 0.5 for word, n in seen.items()}


def _witnesses(texts: list[str], clean: dict[str, float], share: float) -> dict[str, float]:
    """Words that mark toxic texts: in no clean text, and between more different neighbours than chance explains.

    Copies of a text repeat a word between the same neighbours, so they count
    once.  ``share`` is the share of toxic texts: a word that means nothing lies
    in ``n`` of them and in no clean text with a probability of ``share ** n``.
    """
    places: dict[str, set[int]] = {}
    for text in texts:
        words = ["", *text.lower().replace("\0", " ").split(), ""]
        for before, word, after in zip(words, words[1:], words[2:]):
            if word not in clean:
                places.setdefault(word, set()).add(crc32(f"{before} {after}".encode("utf-8", "replace")))
    least = np.log(10 * max(len(places), 1)) / -np.log(share)
    return {w: len(p) ** 0.5 for w, p in places.items() if len(p) >= least}


def fit_toxicity(labelled: DataFrame, label: str = "toxic", per_class: int = 2500, landmarks: int = 240,
                 rounds: int = 5, most_words: int = 3_000) -> ToxicityModel:
    """Fits the model on labelled texts (columns ``doc_id``, ``text`` and ``label``, 1 for toxic).

    About ``per_class`` texts of each label are drawn for the fit, four fifths
    for the machine and one fifth for calibration.  Rows with a null text or
    label are left out.  Without both labels the model scores every text 0.
    """
    sample = balanced_sample(labelled.where("text is not null"), label, "doc_id", per_class)
    rows = sorted((r[0], r[1], r[2]) for r in sample.select("doc_id", "text", F.col(label).cast("int")).toLocalIterator())
    toxic = np.array([t == 1 for _, _, t in rows], bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(32_768), -1.0, 1.0, -20.0)
    groups = [words_of(text) for _, text, _ in rows]
    held = np.arange(len(rows)) % 5 == 4
    train = [(g, t) for g, t, h in zip(groups, toxic, held) if not h]
    known = _weights([g for g, t in train if not t])
    clean = sorted(known, key=lambda w: (-known[w], w))
    bad = _witnesses([r[1] for r, t, h in zip(rows, toxic, held) if t and not h], known, float(np.mean([t for _, t in train])))
    good = {w: known[w] for w in clean[:most_words // 2]}
    weights, bias = np.zeros(32_768), -1.0
    for _ in range(rounds if bad else 0):
        weights, bias = _fit_machine(_disguised(bad), good, landmarks)
        margin = kernel_sums(clean, weights) + bias
        hardest = np.argsort(-margin, kind="stable")[:most_words // 2]
        for i in hardest[margin[hardest] > -1]:
            # Mistakes weigh more in the next round, and become landmarks.
            good[clean[i]] = good.get(clean[i], known[clean[i]]) * (4 if margin[i] > -0.3 else 1)
        for group, t in train:
            if t and not any(w in bad for w in group) and (own := sorted(w for w in group if w not in known)):
                likeness = kernel_sums(own, weights) + bias
                if likeness.max() > 0:
                    bad[own[int(np.argmax(likeness))]] = 1.0
    margins = np.array([_worst(g, weights, bias) for g in groups])
    slope, offset = _calibrate(margins[held], toxic[held])
    return ToxicityModel(weights, bias, slope, offset)


def _worst(words: set[str], weights: np.ndarray, bias: float) -> float:
    return float(kernel_sums(sorted(words), weights).max()) + bias if words else bias - 1


def _calibrate(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities, with smoothed targets."""
    n, m = toxic.sum(), (~toxic).sum()
    target = np.where(toxic, (n + 1) / (n + 2), 1 / (m + 2))
    x = np.column_stack([margins, np.ones(len(margins))])

    def loss(w):
        z = x @ w
        return (np.logaddexp(0, z) - target * z).sum() + 5e-4 * w @ w

    w = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return float(max(w[0], 1e-3)), float(w[1])


def toxicity_of(model: ToxicityModel):
    """A column function from whole texts to scores between 0 and 1; every word of a text counts."""
    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        cache: dict[str, float] = {}
        for texts in batches:
            margins = []
            for at in range(0, len(texts), 200):
                groups = [words_of(t) for t in texts.iloc[at:at + 200]]
                if len(cache) > CACHED_WORDS:
                    cache.clear()
                fresh = [w for w in set().union(*groups) if w not in cache]
                cache.update(zip(fresh, kernel_sums(fresh, model.weights).tolist()))
                margins += [max(map(cache.__getitem__, g)) if g else -1.0 for g in groups]
            curve = model.slope * (np.array(margins, np.float64) + model.bias) + model.offset
            yield pd.Series(1 / (1 + np.exp(-np.clip(curve, -30, 30))), dtype=np.float64)

    return score


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs``; ``predicted`` is 1 from ``threshold`` on.

    A null or empty text gets the score of a text without toxic words; repeated
    rows get equal scores; a null doc_id stays null.
    """
    scored = docs.select("doc_id", toxicity_of(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    return docs.where(toxicity_of(model)("text") < threshold)
