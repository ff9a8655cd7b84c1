"""Near-duplicate embeddings by an inverted multi-index.

Vectors are normalised and cut in halves.  Each half has its own codebook, and
a pair of codewords names a cell of the product grid.  A vector visits cells in
multi-sequence order, the nearest pair of codewords first, for as many cells as
it takes to reach the target recall on some hundred vectors that are compared
with the whole table.
Every pair met in a visited cell is verified by its cosine in double precision.

Cells travel as blocks of bounded size, and blocks are compared as matrices, so
a crowded cell becomes many tasks.  A block pair gives link counts and local
groups, one row for each vector and never one for each pair.

Vectors are compared with those of their own length.  The most common length
and all with many vectors have an index each; the vectors of another length
share one cell, so all of them are compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.operators.components import connected_components
from rentflow.llm.texts import draw, map_batches
from rentflow.session import materialize

BLOCK = 512
SAMPLE = 12_000
TUNED_QUERIES = 800
#: With fewer known links than this, made-up ones at the least cosine join them, so that no few links set the visits.
FEWEST_LINKS = 400
#: Up to so many vectors of a less common length are all compared with each other.
COMPARED_WHOLE = 20_000
#: A cell's number stands below its vectors' length in one key.
CELL_BITS = 20


@dataclass
class MultiIndex:
    books: tuple[np.ndarray, np.ndarray]
    visits: int

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of both halves to their codewords."""
        half = self.books[0].shape[1]
        return [(book ** 2).sum(1) - 2 * part @ book.T + (part ** 2).sum(1)[:, None]
                for book, part in zip(self.books, (vectors[:, :half], vectors[:, half:]))]

    def home(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return first.argmin(1) * len(self.books[1]) + second.argmin(1)

    def route(self, vectors: np.ndarray) -> np.ndarray:
        """The first ``visits`` cells of each vector, nearest first.

        The cell of the i-th and j-th nearest codewords comes after at least
        ``(i + 1) * (j + 1) - 1`` others, so only few pairs can be among them.
        """
        ranked = [np.argsort(d, axis=1, kind="stable") for d in self.distances(vectors)]
        near = [np.take_along_axis(d, r, 1) for d, r in zip(self.distances(vectors), ranked)]
        pairs = np.array([(i, j) for i in range(min(self.visits, len(self.books[0])))
                          for j in range(min(self.visits // (i + 1), len(self.books[1])))])
        sums = near[0][:, pairs[:, 0]] + near[1][:, pairs[:, 1]]
        chosen = np.argsort(sums, axis=1, kind="stable")[:, :self.visits]
        line = np.arange(len(vectors))[:, None]
        return ranked[0][line, pairs[chosen, 0]] * len(self.books[1]) + ranked[1][line, pairs[chosen, 1]]


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Codewords by k-means."""
    book = points[rng.choice(len(points), size, replace=False)]
    for _ in range(12):
        owner = ((book ** 2).sum(1) - 2 * points @ book.T).argmin(1)
        counts = np.bincount(owner, minlength=size)
        sums = np.zeros_like(book)
        np.add.at(sums, owner, points)
        book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
    return book


def fit_index(sample: np.ndarray, total: int) -> MultiIndex:
    """Codebooks for ``total`` vectors."""
    rng = np.random.default_rng(5)
    half = sample.shape[1] // 2
    size = int(min(max(4, (total / 8) ** 0.5), 256, len(sample)))
    return MultiIndex((_codebook(sample[:, :half], size, rng), _codebook(sample[:, half:], size, rng)), 1)


def _place(index: MultiIndex, first: np.ndarray, second: np.ndarray, cell: int) -> int:
    """How many cells a vector with these distances visits until it comes to ``cell``."""
    i, j = divmod(cell, len(index.books[1]))
    return int((first[:, None] + second < first[i] + second[j]).sum()) + 1


def _made_up_places(index: MultiIndex, queries: np.ndarray, cosine: float) -> list[int]:
    """Visits that find a partner at the least cosine, moved from each query towards another one."""
    others = np.roll(queries, 1, 0)
    across = others - (others * queries).sum(1)[:, None] * queries
    length = np.sqrt((across ** 2).sum(1))
    fits = length > 1e-6
    queries, across = queries[fits], across[fits] / length[fits, None]
    partners = cosine * queries + max(0.0, 1 - cosine ** 2) ** 0.5 * across
    return [_place(index, *rest) for rest in zip(*index.distances(queries), index.home(partners).tolist())] if len(queries) else []


def tune_visits(index: MultiIndex, reps: DataFrame, ids: np.ndarray, queries: np.ndarray, cosine: float, recall: float) -> int:
    """The number of visits that finds ``recall`` of all links between the queries and the whole table."""
    def partners():
        def work(reps, units):
            if not reps:
                return [[] for _ in range(3)]
            vectors = np.array([np.frombuffer(u) for u in units])
            row, other = np.nonzero((queries @ vectors.T >= cosine) & (ids[:, None] != np.array(reps)))
            found, counts = np.unique(np.stack([row, index.home(vectors)[other]]), axis=1, return_counts=True)
            return found[0], found[1], counts
        return work

    def places():
        first, second = index.distances(queries)
        return lambda rows, cells, counts: ([_place(index, first[q], second[q], c) for q, c in zip(rows, cells)], counts)

    met = map_batches(reps.select("rep", "unit"), partners, "query int, cell int, n long")
    met = met.groupBy("query", "cell").agg(F.sum("n").alias("n"))
    counts = map_batches(met, places, "place int, n long").groupBy("place").agg(F.sum("n"))
    known = dict(counts.collect())  # at most one row for each cell
    if sum(known.values()) < FEWEST_LINKS:
        for place in _made_up_places(index, queries, cosine):
            known[place] = known.get(place, 0) + 1
    if not known:
        return 1
    order = sorted(known)
    reached = np.cumsum([known[p] for p in order])
    return order[int(np.searchsorted(reached, recall * reached[-1] - 1e-9))]


def _index_for(reps: DataFrame, total: int, cosine: float, recall: float) -> MultiIndex:
    """An index fitted on a sample of ``total`` vectors of one length, with its visits set by all of them."""
    drawn = reps.where(draw(F.col("rep")) < SAMPLE / total).orderBy("rep").select("rep", "unit").collect()
    if len(drawn) < 2:
        drawn = reps.select("rep", "unit").limit(SAMPLE).collect()
    sample = np.array([np.frombuffer(r["unit"]) for r in drawn])
    index = fit_index(sample, total)
    asked = np.unique(np.linspace(0, len(drawn) - 1, TUNED_QUERIES).astype(int))
    index.visits = tune_visits(index, reps, np.array([drawn[k]["rep"] for k in asked]), sample[asked], cosine, recall)
    return index


def _unit(values) -> np.ndarray | None:
    """The vector at length one, or null if it can't be compared with others."""
    if not values or None in values:
        return None
    vector = np.array(values, np.float64)
    if not np.isfinite(vector).all() or not vector.any():
        return None
    vector /= np.abs(vector).max()
    return vector / np.sqrt(vector @ vector)


def _labels(hits: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a link matrix, the smallest id of their group within the matrix."""
    most = np.iinfo(np.int64).max
    while True:
        new_columns = np.minimum(columns, np.where(hits, rows[:, None], most).min(0))
        new_rows = np.minimum(rows, np.where(hits, new_columns[None, :], most).min(1))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _blocks(rows: DataFrame, cells: DataFrame, name: str) -> DataFrame:
    """The rows of each cell in blocks of about ``BLOCK`` vectors."""
    dealt = rows.join(F.broadcast(cells), "cell").withColumn("part", F.pmod(F.xxhash64("rep"), F.ceil(F.col("n") / BLOCK)))
    packed = F.collect_list(F.struct("rep", "copies", "home", "route", "unit"))
    return dealt.groupBy("cell", "part").agg(packed.alias(name)).drop("part")


def link_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.995) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors`` (columns ``vec_id`` and ``embedding``).

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest vec_id reachable and ``kept`` marks that vector.  Vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing, and so do vectors of different lengths.  Repeated rows link with
    each other; rows with a null vec_id are left out.  The codebooks are fitted on about ``SAMPLE`` vectors; all are indexed.  The
    visits are set by all links of about ``TUNED_QUERIES`` vectors.
    """
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding")

    def units():
        def work(ids, values):
            found = [_unit(v) for v in values]
            return (ids, [None if u is None else blake2b((np.round(u, 15) + 0.0).tobytes(), digest_size=16).digest() for u in found],
                    [None if u is None else u.tobytes() for u in found])
        return work

    known = materialize(map_batches(rows, units, "vec_id long, key binary, unit binary"))
    reps = known.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.min_by("unit", "vec_id").alias("unit"))
    reps = materialize(reps.withColumn("size", (F.octet_length("unit") / 8).cast("int")))
    sizes = reps.groupBy("size").agg(F.count("*").alias("n"))
    usual = sizes.orderBy(F.desc("n"), "size").first()
    if usual is None:
        return known.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    large = {r["size"]: r["n"] for r in [usual, *sizes.where(F.col("n") > COMPARED_WHOLE).collect()]}
    indexes = {size: _index_for(reps.where(F.col("size") == size), n, cosine, recall) for size, n in large.items()}
    links, groups = _find_links(reps, indexes, cosine)
    whole = reps.select("key", "rep", "copies").join(links, "rep", "left").join(groups, F.col("rep") == F.col("node"), "left")
    whole = whole.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "rep").alias("component_id"))
    out = known.join(whole, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _find_links(reps: DataFrame, indexes: dict[int, MultiIndex], cosine: float) -> tuple[DataFrame, DataFrame]:
    """Links of each distinct vector, counted with copies, and the linked groups."""
    def routes():
        def work(ids, copies, units):
            sizes = np.array([len(u) // 8 for u in units], np.int64)
            homes, ways = np.zeros(len(ids), np.int64), [None] * len(ids)
            for size in np.unique(sizes).tolist():
                chosen, index = np.flatnonzero(sizes == size), indexes.get(size)
                home, route = np.zeros(len(chosen), np.int64), np.zeros((len(chosen), 1), np.int64)
                if index:
                    vectors = np.array([np.frombuffer(units[k]) for k in chosen])
                    home, route = index.home(vectors), index.route(vectors)
                homes[chosen] = home + (size << CELL_BITS)
                for k, way in zip(chosen, (route + (size << CELL_BITS)).tolist()):
                    ways[k] = way
            return ids, copies, homes, ways, units
        return work

    routed = materialize(map_batches(reps.select("rep", "copies", "unit"), routes,
                                     "rep long, copies long, home long, route array<long>, unit binary"))
    stored = routed.withColumn("cell", F.col("home"))
    probes = routed.withColumn("cell", F.explode("route"))
    count = lambda rows: rows.groupBy("cell").agg(F.count("*").alias("n"))  # as small as the codebooks
    met = _blocks(stored, count(stored), "stored").join(_blocks(probes, count(probes), "probes"), "cell").select("stored", "probes")

    def compare():
        def read(block):
            numbers = np.array([(v["rep"], v["copies"], v["home"]) for v in block], np.int64)
            return *numbers.T, np.array([v["route"] for v in block]), np.array([np.frombuffer(v["unit"]) for v in block])

        def work(stored, probes):
            out = []
            for left, right in zip(stored, probes):
                ids, copies, _, routes, vectors = read(left)
                asking, theirs, homes, _, others = read(right)
                hits = (others @ vectors.T >= cosine) & (asking[:, None] != ids[None, :])
                # A pair that both vectors find counts only where the smaller id is stored.
                i, j = np.nonzero(hits & (asking[:, None] < ids[None, :]))
                twice = (routes[j] == homes[i][:, None]).any(1)
                hits[i[twice], j[twice]] = False
                row, column = hits.any(1), hits.any(0)
                if row.any():
                    few = hits[row][:, column]
                    a, b = _labels(few, asking[row], ids[column])
                    out += zip(asking[row].tolist(), (few @ copies[column]).tolist(), a.tolist())
                    out += zip(ids[column].tolist(), (theirs[row] @ few).tolist(), b.tolist())
            return list(zip(*out)) if out else [[] for _ in range(3)]
        return work

    found = materialize(map_batches(met, compare, "rep long, links long, label long"))
    return found.groupBy("rep").agg(F.sum("links").alias("links")), connected_components(found, "rep", "label")
