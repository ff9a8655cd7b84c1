"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A merge-type model joins neighbouring pieces, best score first, until nothing
fits.  With dropout each candidate merge is skipped with a small chance, so
that one word appears in several segmentations and a language model learns
from all of them.  Here the chance is a hash keyed by the seed, the word, the
place of the merge and a draw that each occurrence gets from its text and its
place there: a rerun, or another executor after a loss, gives the same tokens,
and another seed gives others.

Pieces never reach over a space or a line end, so words are segmented one by
one.  A word has as many segmentations as there are draws, and a task works out
each of them once.
"""

from __future__ import annotations

import os
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.llm.texts import map_batches

SPACE = "▁"
CACHED_WORDS = 400_000
LONGEST_CACHED = 48
UNIT = re.compile(" *[^ ]+| +")


class PieceModel:
    """The pieces of a merge-type SentencePiece model with byte fallback and without text normalisation."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model lacks byte pieces, so it can't keep every character")
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", pieces[i]) for i in plain):
            raise ValueError("the model has pieces that reach over a space or a line end")
        self.ids = {pieces[i]: i for i in plain}
        order = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.ranks = {pieces[i]: rank for rank, i in enumerate(order)}
        self.raw = [b""] * size
        for piece, i in self.ids.items():
            self.raw[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])


def segment(model: PieceModel, word: str, key: int, limit: int) -> tuple[int, ...]:
    """Piece ids of one word.  A merge is skipped if its hash under ``key`` is below ``limit`` (of 2**16)."""
    parts = list(word)
    ranks = model.ranks
    agenda = [(rank, at, at + 1) for at, (a, b) in enumerate(pairwise(word)) if (rank := ranks.get(a + b)) is not None]
    heapify(agenda)
    count = len(parts)
    following, previous = list(range(1, count + 1)), list(range(-1, count - 1))
    while agenda:
        rank, at, right = heappop(agenda)
        if not parts[at] or following[at] != right or not parts[right]:
            continue
        joined = parts[at] + parts[right]
        if ranks.get(joined) != rank:
            continue
        if limit and ((key ^ rank * 0x9E3779B1 ^ at * 0x85EBCA6B) * 0xC2B2AE35 >> 13) & 0xFFFF < limit:
            continue
        parts[at], parts[right] = joined, ""
        after = following[at] = following[right]
        if after < count:
            previous[after] = at
            if (rank := ranks.get(joined + parts[after])) is not None:
                heappush(agenda, (rank, at, after))
        before = previous[at]
        if before >= 0 and (rank := ranks.get(parts[before] + joined)) is not None:
            heappush(agenda, (rank, before, at))
    out = []
    for part in parts:
        if part:
            found = model.ids.get(part)
            out += [found] if found is not None else [model.bytes[b] for b in part.encode("utf-8", "surrogatepass")]
    return tuple(out)


class MergeTable:
    """Merge ranks by pairs of piece ids, for many pairs at once: a hash table in two arrays."""

    SLOTS = 1 << 19
    NONE = np.iinfo(np.int32).max

    def __init__(self, model: PieceModel):
        pairs = {}
        for piece, rank in model.ranks.items():
            for k in range(1, len(piece)):
                left, right = model.ids.get(piece[:k]), model.ids.get(piece[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        if 2 * len(pairs) > self.SLOTS:
            self.SLOTS = 1 << (2 * len(pairs)).bit_length()
        self.keys = np.full(self.SLOTS, -1, np.int64)
        self.found = np.full(self.SLOTS, self.NONE, np.int32)
        for pair, slot in zip(pairs, self._slots(np.array(list(pairs), np.int64)).tolist()):
            while self.keys[slot] >= 0:
                slot = (slot + 1) % self.SLOTS
            self.keys[slot], self.found[slot] = pair, pairs[pair]
        self.pieces = np.array([model.ids[p] for p in sorted(model.ranks, key=model.ranks.get)], np.int64)
        self.letters = np.full(65_537, -1, np.int64)
        for piece, i in model.ids.items():
            if len(piece) == 1 and ord(piece) < 65_536:
                self.letters[ord(piece)] = i

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % self.SLOTS

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << 32 | right).ravel()
        slots = self._slots(pairs)
        out = np.where(self.keys[slots] == pairs, self.found[slots], self.NONE)
        open_ = np.flatnonzero((self.keys[slots] != pairs) & (self.keys[slots] >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % self.SLOTS
            seen = self.keys[slots[open_]]
            hit = seen == pairs[open_]
            out[open_[hit]] = self.found[slots[open_[hit]]]
            open_ = open_[~hit & (seen >= 0)]
        return out.reshape(left.shape)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``flat`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


def segment_many(model: PieceModel, table: MergeTable, words: list[str], keys: list[int],
                 limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The same as :func:`segment` for many words: all their ids in order, and how many each word has.

    Words of one length are merged in step, one merge at a time.
    """
    finished: list[tuple[np.ndarray, np.ndarray]] = []

    def alone(k: int) -> None:
        finished.append((np.array([k]), np.array([segment(model, words[k], keys[k], limit)], np.int64).reshape(1, -1)))

    by_length: dict[int, list[int]] = {}
    for k, word in enumerate(words):
        by_length.setdefault(len(word), []).append(k)
    for length, members in by_length.items():
        if length > LONGEST_CACHED or len(members) < 8:
            for k in members:
                alone(k)
            continue
        text = "".join(words[k] for k in members).encode("utf-32-le", "surrogatepass")
        parts = table.letters[np.minimum(np.frombuffer(text, np.uint32), 65_536)].reshape(-1, length)
        known = (parts >= 0).all(1)
        for k in np.flatnonzero(~known).tolist():
            alone(members[k])
        row, parts = np.array(members)[known], parts[known]
        key = np.array(keys, np.uint64)[row]
        places = np.broadcast_to(np.arange(length), parts.shape)

        def ranks(left, right, place, key):
            found = table.ranks(left, right)
            if limit:
                mixed = key ^ found.astype(np.uint64) * np.uint64(0x9E3779B1) ^ place.astype(np.uint64) * np.uint64(0x85EBCA6B)
                found[(mixed * np.uint64(0xC2B2AE35) >> np.uint64(13) & np.uint64(0xFFFF)) < limit] = table.NONE
            return found

        merges = ranks(parts[:, :-1], parts[:, 1:], places[:, :-1], key[:, None])
        while len(row):
            at = merges.argmin(1) if merges.shape[1] else np.zeros(len(row), np.int64)
            best = merges[np.arange(len(row)), at] if merges.shape[1] else np.full(len(row), table.NONE)
            done = best == table.NONE
            if done.any():
                finished.append((row[done], parts[done]))
                row, parts, key, places, merges, at, best = (x[~done] for x in (row, parts, key, places, merges, at, best))
                if not len(row):
                    break
            line = np.arange(len(row))
            parts[line, at] = table.pieces[best]
            column = np.arange(parts.shape[1] - 1)
            parts = np.where(column <= at[:, None], parts[:, :-1], parts[:, 1:])
            places = np.where(column <= at[:, None], places[:, :-1], places[:, 1:])
            merges = np.where(column[:-1] < at[:, None], merges[:, :-1], merges[:, 1:])
            for side in (at - 1, at):
                fits = np.flatnonzero((side >= 0) & (side < merges.shape[1]))
                to = side[fits]
                merges[fits, to] = ranks(parts[fits, to], parts[fits, to + 1], places[fits, to], key[fits])
    lengths = np.zeros(len(words), np.int64)
    for row, parts in finished:
        lengths[row] = parts.shape[1]
    starts = np.cumsum(lengths) - lengths
    flat = np.zeros(int(lengths.sum()), np.int32)
    for row, parts in finished:
        flat[starts[row][:, None] + np.arange(parts.shape[1])] = parts
    return flat, lengths


def units(text: str) -> list[str]:
    """The parts of a text that are segmented by themselves.

    A word stands for itself with a space before it, or has a line end in front
    if it follows none; two line ends stand for one, and the sign that marks
    spaces in pieces for itself.
    """
    out: list[str] = []
    for k, stretch in enumerate(text.split(SPACE)):
        if k:
            out.append(SPACE)
        for n, line in enumerate(stretch.split("\n")):
            if n:
                out.append("\n\n")
            if not k and not n:
                line = " " + line
            if "  " in line or line[-1:] == " ":
                out += [u[1:] if u[0] == " " else "\n" + u for u in UNIT.findall(line)]
            else:
                first, *words = line.split(" ")
                if first:
                    out.append("\n" + first)
                out += words
    return out


class Encoder:
    """Encodes and decodes whole texts; remembers the segmentations of each word."""

    def __init__(self, model: PieceModel, dropout: float = 0.0, seed: int = 0, table: MergeTable | None = None, draws: int = 32):
        self.model, self.table = model, table or MergeTable(model)
        self.limit, self.seed = round(dropout * 65_536), seed
        self.draws = draws if self.limit else 1
        self.raw_lengths = np.array([len(r) for r in model.raw])
        self.raw_starts = np.cumsum(self.raw_lengths) - self.raw_lengths
        self.raw = np.frombuffer(b"".join(model.raw), np.uint8)
        self._forget()

    def _forget(self) -> None:
        fixed = [[self.model.bytes[10]], [self.model.bytes[b] for b in SPACE.encode()]]
        self.flat, self.used = np.array(sum(fixed, []) + [0] * 4096, np.int32), 4
        self.starts, self.lengths = np.array([0, 1]), np.array([1, 3])
        self.index = {"\n\n": 0, SPACE: 1}
        self.words, self.keys = ["\n\n", SPACE], np.zeros(2, np.int64)
        self.known = np.repeat(np.array([0, 1], np.int32), self.draws)  # a segmentation for each word and draw, or -1

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; a space is put before its first word, as the model expects."""
        if len(self.starts) > CACHED_WORDS:
            self._forget()
        split = [units(t) if t else [] for t in texts]
        self._number([w for w in set().union(*split) if w not in self.index])
        wanted = []
        for text, parts in zip(texts, split):
            word = np.fromiter(map(self.index.__getitem__, parts), np.int64, len(parts))
            place = np.arange(len(parts), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(crc32((text or "").encode("utf-8", "surrogatepass")))
            wanted.append(word * self.draws + (place * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(40)).astype(np.int64) % self.draws)
        together = np.concatenate(wanted) if wanted else np.zeros(0, np.int64)
        self._learn(np.unique(together[self.known[together] < 0]))
        out = []
        for slots in wanted:
            at = self.known[slots]
            out.append(gather(self.flat, self.starts[at], self.lengths[at]))
        return out

    def _number(self, fresh: list[str]) -> None:
        self.index.update(zip(fresh, range(len(self.words), len(self.words) + len(fresh))))
        plain = [w[1:] if w[:1] == "\n" else SPACE + w.replace(" ", SPACE) for w in fresh]
        self.words += plain
        self.keys = np.concatenate([self.keys, np.array([crc32(w.encode("utf-8", "surrogatepass")) for w in plain], np.int64)])
        self.known = np.concatenate([self.known, np.full(len(fresh) * self.draws, -1, np.int32)])

    def _learn(self, slots: np.ndarray) -> None:
        word, draw = np.divmod(slots, self.draws)
        keys = self.keys[word] ^ (self.seed * 0x27D4EB2F + draw * 0x165667B1 & 0xFFFFFFFF)
        flat, lengths = segment_many(self.model, self.table, [self.words[w] for w in word.tolist()], keys.tolist(), self.limit)
        if self.used + len(flat) > len(self.flat):
            self.flat = np.concatenate([self.flat[:self.used], np.zeros(self.used + 2 * len(flat), np.int32)])
        self.flat[self.used:self.used + len(flat)] = flat
        self.known[slots] = np.arange(len(self.starts), len(self.starts) + len(slots))
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.used += len(flat)

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded."""
        data = gather(self.raw, self.raw_starts[ids], self.raw_lengths[ids]) if len(ids) else b""
        return bytes(data)[1:].decode("utf-8", "surrogatepass")


def encode_documents(docs: DataFrame, model_path: str | None = None, dropout: float = 0.1, seed: int = 1,
                     draws: int = 32) -> DataFrame:
    """``(doc_id, n_tokens, lossless, ids)`` for every row of ``docs``.

    ``lossless`` tells that decoding gave the text back.  Null and empty texts
    have no tokens.  Each occurrence of a word gets one of ``draws`` draws by its
    text and its place there, so equal texts have equal tokens.  ``model_path`` defaults to ``piece_bpe_32k.model`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    model = PieceModel(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    table = MergeTable(model)

    def start():
        encoder = Encoder(model, dropout, seed, table, draws)

        def work(ids, texts):
            tokens, lossless = [], []
            for at in range(0, len(texts), 500):
                part = [t or "" for t in texts[at:at + 500]]
                tokens += encoder.encode_batch(part)
                lossless += [encoder.decode(found) == text for found, text in zip(tokens[at:], part)]
            lengths = np.array([len(t) for t in tokens], np.int64)
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            values = np.concatenate(tokens) if tokens else np.zeros(0, np.int32)
            return ids, lengths, lossless, pa.ListArray.from_arrays(offsets, values)
        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start,
                       "doc_id long, n_tokens long, lossless boolean, ids array<int>")
