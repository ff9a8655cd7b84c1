"""Substring deduplication with content-defined chunks.

Texts are cut where a gear rolling hash over the last sixteen bytes says so, at
white space if there is any, else between two characters.  Cuts depend on nearby text alone, so an insertion
moves no cut but those beside it, and a passage that two documents share is cut
alike in both.  Chunks are compared by a 96-bit digest; the document with the
smallest id keeps the passage, and later ones lose it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rentflow.llm.texts import map_batches

#: A fixed pseudo-random 16-bit number for each byte.
GEAR = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(37)).astype(np.uint16)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LEAST, MOST = 20, 160
CUT_BITS = 2


def cuts(data: bytes) -> list[int]:
    """Where the chunks of UTF-8 text end; the last end is the text's length."""
    code = np.frombuffer(data, np.uint8)
    rolling = GEAR[code]
    for width in (1, 2, 4, 8):
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint16(width))
    wanted = np.flatnonzero(SPACES[code] & (rolling >> np.uint16(16 - CUT_BITS) == 0)) + 1
    between = np.flatnonzero(code & 0xC0 != 0x80)  # where characters begin
    ends, last = [], 0
    for at in [*wanted.tolist(), len(data)]:
        while at - last > MOST:  # no cut in sight: white space is rare, or the text repeats itself
            near = between[slice(*np.searchsorted(between, (last + LEAST, last + MOST + 1)))]
            last = int(near[len(near) - 1 - rolling[near - 1][::-1].argmin()])
            ends.append(last)
        if at - last >= LEAST or at == len(data):
            ends.append(at)
            last = at
    return ends


def chunk_digests(docs: DataFrame) -> DataFrame:
    """``(high, low, doc_id, start, length)`` for every chunk of every text."""
    def start():
        def work(ids, texts):
            digests, owners, starts, lengths = [], [], [], []
            for doc, text in zip(ids, texts):
                data = (text or "").encode("utf-8", "surrogatepass")
                if not data:
                    continue
                ends = cuts(data)
                begins = [0, *ends[:-1]]
                digests += [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(begins, ends)]
                owners += [doc] * len(ends)
                starts += begins
                lengths += ends
            both = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            begins = np.array(starts, np.int32)
            return both[:, 0], both[:, 1].astype(np.int32), np.array(owners, np.int64), begins, np.array(lengths, np.int32) - begins
        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null"), start,
                       "high long, low int, doc_id long, start int, length int")


def repeated_spans(docs: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``(doc_id, spans)``: byte ranges of passages that a document with a smaller id also has.

    Neighbouring repeated chunks make one span; spans under ``least_bytes`` are
    left alone, so that short common phrases stay.
    """
    chunks = chunk_digests(docs)
    owners = chunks.groupBy("high", "low").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
    repeated = chunks.join(owners.where("last > owner"), ["high", "low"]).where("doc_id > owner")
    ranges = repeated.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("ranges"))

    def start():
        def work(ids, ranges):
            return ids, [_runs(r, least_bytes) for r in ranges]
        return work

    merged = map_batches(ranges, start, "doc_id long, spans array<struct<start:int,end:int>>")
    return merged.where(F.size("spans") > 0)


def _runs(ranges: list[dict], least: int) -> list[dict]:
    runs: list[dict] = []
    for r in ranges:
        end = r["start"] + r["length"]
        if runs and runs[-1]["end"] >= r["start"]:
            runs[-1]["end"] = max(runs[-1]["end"], end)
        else:
            runs.append({"start": r["start"], "end": end})
    return [r for r in runs if r["end"] - r["start"] >= least]


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the given byte ranges."""
    def cut(text, ranges):
        if text is None or ranges is None:
            return text
        data, last, kept = text.encode("utf-8", "surrogatepass"), 0, []
        for r in ranges:
            kept.append(data[last:r["start"]])
            last = r["end"]
        return (b"".join(kept) + data[last:]).decode("utf-8", "surrogatepass")
    return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)


def remove_repeats(docs: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``docs`` with all its columns, ``text`` without repeated passages, and ``removed_bytes``.

    Null texts stay null and empty ones empty.  Rows that repeat a doc_id are
    treated as one document; rows with a null doc_id keep their text.  An
    existing column ``removed_bytes`` is replaced.
    """
    rows = docs.drop("removed_bytes")
    both = rows.alias("d").join(repeated_spans(docs, least_bytes).alias("s"), F.col("d.doc_id") == F.col("s.doc_id"), "left")
    spans, text = F.col("s.spans"), F.col("d.text")
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    cut = F.when(spans.isNull(), text).otherwise(without_spans(text, spans)).alias("text")
    return both.select(*[cut if c == "text" else F.col(f"d.`{c}`") for c in rows.columns], F.coalesce(removed, F.lit(0)).alias("removed_bytes"))
