"""Exact top-k search by inner product, pruned a block at a time.

The vectors are put in an order in which similar ones are neighbours, and the
order is cut into ranges: blocks of a few hundred vectors, many blocks to a
pack.  A block knows the largest and the smallest value of each component (its
term maxima).  The sum of a query's best products with them bounds every score
in the block.  A query visits the blocks of a pack from the highest bound down,
scores each through the block's own vectors, and stops when the next bound is
below its k-th best score.

Each query first searches the pack it lies in, which gives a k-th score to
start with in all others.  Queries travel in bundles, and each pair of a bundle
and a pack is a task's row, so neither the queries nor the vectors are ever
gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentflow.llm.texts import map_batches
from rentflow.session import materialize

BLOCK = 256
PACK = 16_384
BUNDLE = 1024
#: Scaled components beyond this count as this, so that scores fit a long.
LARGEST = 1 << 24
#: The score of a free place: no score is as low, and its negative is a long, too.
LOWEST = -np.iinfo(np.int64).max


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; in doubles, which are faster, where no sum can round."""
    if a.size and b.size and a.shape[1] * int(np.abs(a).max()) * int(np.abs(b).max()) < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def search_pack(queries: np.ndarray, own: np.ndarray, floor: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best vectors of a pack, ties to the smaller id.

    Vectors with the query's own id don't count.  Scores below ``floor`` may be
    missing.  Places that stay free hold ``LOWEST``.
    """
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    starts = np.arange(0, len(vectors), BLOCK)
    highs, lows = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = _products(np.maximum(queries, 0), highs) + _products(np.minimum(queries, 0), lows)
    order = np.argsort(-bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), LOWEST)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    live = np.arange(len(queries))
    for turn in range(len(starts)):
        ahead = order[live, turn]
        reached = bounds[live, ahead] >= np.maximum(scores[live, -1], floor[live])
        live, ahead = live[reached], ahead[reached]
        if not len(live):
            break
        for block in np.unique(ahead):
            rows, some = live[ahead == block], slice(starts[block], starts[block] + BLOCK)
            here = _products(queries[rows], vectors[some])
            here[own[rows][:, None] == ids[some]] = LOWEST
            gain = (here >= np.maximum(scores[rows, -1], floor[rows])[:, None]).any(1)
            rows, here = rows[gain], here[gain]
            here = np.concatenate([scores[rows], here], 1)
            names = np.concatenate([found[rows], np.broadcast_to(ids[some], (len(rows), len(ids[some])))], 1)
            best = np.lexsort((names, -here), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(here, best, 1), np.take_along_axis(names, best, 1)
    return scores, found


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, width, place, codes)``: usable vectors as ``floor(scale * x)``; similar ones have near places."""
    def start():
        planes = {}

        def place(code: np.ndarray) -> int:
            if len(code) not in planes:
                planes[len(code)] = np.random.default_rng(11).normal(size=(24, len(code)))
            return int(np.packbits(planes[len(code)] @ code > 0).tobytes().hex() or "0", 16)

        def work(ids, values):
            out = []
            for i, v in zip(ids, values):
                if v is None or None in v or not np.isfinite(v).all():
                    continue
                with np.errstate(over="ignore"):
                    code = np.clip(np.floor(np.array(v, np.float64) * scale), -LARGEST, LARGEST)
                out.append((i, len(v), place(code), code.astype(np.int32).tobytes()))
            return list(zip(*out)) if out else [[] for _ in range(4)]
        return work

    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")
    return map_batches(rows, start, "vec_id long, width int, place int, codes binary")


def _packs(coded: DataFrame, ranges: int) -> DataFrame:
    """``(range, width, ids, codes)``: the vectors by place, up to ``PACK`` of one width in each row."""
    names = ["range", "width", "ids", "codes"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack():
            return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([width], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()]),
                                               pa.array([b"".join(codes)])], names)
        at = width = None
        ids, codes = [], []
        for batch in batches:
            for new_at, i, new_width, code in zip(*[c.to_pylist() for c in batch.columns]):
                if ids and (new_width != width or len(ids) == PACK):
                    yield pack()
                    ids, codes = [], []
                at, width = new_at, new_width
                ids.append(i)
                codes.append(code)
        if ids:
            yield pack()

    dealt = coded.repartitionByRange(ranges, "width", "place", "vec_id").sortWithinPartitions("width", "place", "vec_id")
    rows = dealt.select(F.spark_partition_id().alias("range"), "vec_id", "width", "codes")
    return rows.mapInArrow(cut, "range int, width int, ids binary, codes binary")


def _matrix(codes: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(codes, np.int32).astype(np.int64).reshape(rows, -1)


def top_matches(vectors: DataFrame, k: int = 10, scale: int = 1024, every: int = 100) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the highest inner product for each query.

    ``vectors`` has the columns ``vec_id`` and ``embedding``; others are
    ignored.  Queries are the rows whose vec_id is divisible by ``every``; they
    are compared with all rows that have another vec_id.  Components are
    scaled and floored, scores are integers, and ties go to the smaller vec_id.
    Vectors that are null or hold null or non-finite components take no part,
    nor do rows without a vec_id.  In vectors of unequal length, missing
    components count as 0.  A repeated row is found as often as it occurs, and
    a repeated query gets a ranking for each of its rows.  An empty table gives
    an empty result.
    """
    coded = materialize(scaled_vectors(vectors, scale))
    ranges = max(1, -(-coded.count() // PACK))
    packs = materialize(_packs(coded, ranges).withColumn("pack", F.monotonically_increasing_id()))

    def at_home():
        """The queries of a pack with their best matches in it."""
        def work(numbers, ids, codes):
            out = []
            for number, i, c in zip(numbers, ids, codes):
                i = np.frombuffer(i, np.int64)
                c = _matrix(c, len(i))
                asked = np.flatnonzero(i % every == 0)
                for part in np.split(asked, range(BUNDLE, len(asked), BUNDLE)) if len(asked) else []:
                    scores, found = search_pack(c[part], i[part], np.full(len(part), LOWEST), i, c, k)
                    out += [(number, int(p), int(i[p]), c[p].astype(np.int32).tobytes(), s, f) for p, s, f in zip(part, scores.tolist(), found.tolist())]
            return list(zip(*out)) if out else [[] for _ in range(6)]
        return work

    queries = materialize(map_batches(packs.select("pack", "ids", "codes"), at_home,
                                      "pack long, row int, query_id long, codes binary, scores array<long>, found array<long>"))
    bundles = max(1, -(-queries.count() // BUNDLE))
    asked = queries.select("pack", "row", "query_id", "codes", F.element_at("scores", -1).alias("floor"))
    asked = asked.groupBy(F.length("codes").alias("size"), F.pmod(F.xxhash64("pack", "row"), F.lit(bundles)).alias("bundle")).agg(
        F.collect_list(F.struct("pack", "row", "query_id", "codes", "floor")).alias("queries"))
    last = packs.agg(F.max("range")).first()[0] or 0  # ranges are numbered from 0
    met = asked.withColumn("range", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(packs.withColumnRenamed("pack", "other"), "range")

    def elsewhere():
        """The matches of a bundle's queries in a pack that isn't theirs."""
        def work(bundles, others, ids, codes):
            out = []
            for bundle, other, i, c in zip(bundles, others, ids, codes):
                bundle = [q for q in bundle if q["pack"] != other]
                if not bundle:
                    continue
                i = np.frombuffer(i, np.int64)
                floor = np.array([q["floor"] for q in bundle])
                scores, found = search_pack(_matrix(b"".join(q["codes"] for q in bundle), len(bundle)), np.array([q["query_id"] for q in bundle]),
                                            floor, i, _matrix(c, len(i)), k)
                for r, p in zip(*np.nonzero((scores >= floor[:, None]) & (scores > LOWEST))):
                    out.append((bundle[r]["pack"], bundle[r]["row"], bundle[r]["query_id"], int(found[r, p]), int(scores[r, p])))
            return list(zip(*out)) if out else [[] for _ in range(5)]
        return work

    columns = "pack long, row int, query_id long, vec_id long, score long"
    there = map_batches(met.select("queries", "other", "ids", "codes"), elsewhere, columns)
    here = queries.select("pack", "row", "query_id", F.explode(F.arrays_zip("found", "scores")).alias("hit"))
    here = here.select("pack", "row", "query_id", F.col("hit.found").alias("vec_id"), F.col("hit.scores").alias("score")).where(F.col("score") > int(LOWEST))
    best = Window.partitionBy("pack", "row").orderBy(F.desc("score"), "vec_id")
    ranked = here.union(there).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
