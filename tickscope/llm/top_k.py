"""Exact top-k search by inner product, with cover trees over queries and data.

Rows are grouped by nearness: each belongs to the cell of the nearest of a few
pivots, and a crowded cell is split into blocks of bounded size. A query first
searches a block of the cell it points to most. Its k-th score there rules out
every cell whose pivot and radius show that no row can reach it, so the query is
sent only to the blocks that are left. Where nothing is near anything, as with
random vectors, that is all of them.

Within a block, queries and data are indexed as cover trees. Pairs of nodes are
visited best bound first, and a pair is skipped when no product between its
points can reach the worst k-th score in the query node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm.components import Workspace

# Most rows of a data block, and most queries that meet it in one task, roughly.
DATA_BLOCK = 20_000
QUERY_SHARE = 50_000
# Most pivots, which bounds what is known of all cells at once.
PIVOTS = 1024
# Points of a leaf, and most children of a node.
LEAF = 256
CHILDREN = 64
# Products computed at once.
PRODUCTS = 4_000_000


@dataclass
class Node:
    """Points, by position, around one of them, with the radius that covers them."""

    points: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray) -> Node:
    """Cover tree over the rows of x.

    A node's children have half its reach, a power of two: every point lies
    within it of its child's centre, the centres are further apart than it, and
    the node's own centre is one of them. Levels at which a node would be its
    only child are left out. A node whose points are too scattered for that many
    children stays a leaf.
    """

    def grow(points: np.ndarray, centre: int, distance: np.ndarray) -> Node:
        node = Node(points, x[centre], float(distance.max()))
        if len(points) <= LEAF or node.radius == 0:
            return node
        reach = 2.0 ** (np.ceil(np.log2(node.radius)) - 1)
        centres, nearest, owner = [centre], distance.copy(), np.zeros(len(points), int)
        while nearest.max() > reach:
            if len(centres) == CHILDREN:
                return node
            centres.append(points[nearest.argmax()])
            apart = np.linalg.norm(x[points] - x[centres[-1]], axis=1)
            closer = apart < nearest
            nearest[closer], owner[closer] = apart[closer], len(centres) - 1
        node.children = [grow(points[owner == c], centre, nearest[owner == c]) for c, centre in enumerate(centres)]
        return node

    middle = int(np.linalg.norm(x - x.mean(0), axis=1).argmin())
    return grow(np.arange(len(x)), middle, np.linalg.norm(x - x[middle], axis=1))


def _highest(bound: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A bound on products, raised by more than rounding can have lowered it."""
    return bound + 1e-9 * size


class Search:
    """The best k rows found so far for each query; missing places have score -inf.

    ``floor`` holds scores below which a query needs no row.
    """

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, k: int) -> None:
        self.queries, self.query_ids, self.floor, self.k = queries, query_ids, floor, k
        self.length = np.linalg.norm(queries, axis=1)
        self.best, self.found = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)

    def worst(self, points: np.ndarray) -> np.ndarray:
        return np.maximum(self.best[points, -1], self.floor[points])

    def run(self, data: np.ndarray, ids: np.ndarray) -> None:
        """Search all rows of data; a row with a query's own id isn't one of its results."""
        stack = [(np.inf, cover_tree(self.queries), cover_tree(data))]
        while stack:
            bound, q, d = stack.pop()
            if bound < self.worst(q.points).min():
                continue
            if not q.children and not d.children:
                self._compare(q, d, data, ids)
                continue
            pairs = []
            for a in q.children or [q]:
                for b in d.children or [d]:
                    length, other = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
                    reach = a.centre @ b.centre + length * b.radius + a.radius * (other + b.radius)
                    pairs.append((_highest(reach, (length + a.radius) * (other + b.radius)), a, b))
            stack += sorted(pairs, key=lambda p: p[0])

    def _compare(self, q: Node, d: Node, data: np.ndarray, ids: np.ndarray) -> None:
        size = self.length[q.points]
        bound = self.queries[q.points] @ d.centre + size * d.radius
        open_ = q.points[_highest(bound, size * (np.linalg.norm(d.centre) + d.radius)) >= self.worst(q.points)]
        step = max(1, PRODUCTS // len(d.points))
        for k in range(0, len(open_), step):
            at = open_[k : k + step]
            scores = self.queries[at] @ data[d.points].T
            scores[self.query_ids[at][:, None] == ids[d.points]] = -np.inf
            least = self.worst(at)
            if scores.shape[1] > self.k:
                least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
            row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            self._merge(at, row, scores[row, column], ids[d.points[column]])

    def _merge(self, at: np.ndarray, row: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        row = np.concatenate([np.repeat(np.arange(len(at)), self.k), row])
        score, vec_id = np.concatenate([self.best[at].ravel(), score]), np.concatenate([self.found[at].ravel(), vec_id])
        order = np.lexsort((vec_id, -score, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        first = place < self.k
        self.best[at[row[first]], place[first]] = score[order][first]
        self.found[at[row[first]], place[first]] = vec_id[order][first]


def _matrix(vectors: pd.Series, width: int = 1) -> np.ndarray:
    """Vectors as rows, filled up with zeros to the longest, or to ``width``."""
    out = np.zeros((len(vectors), max(width, vectors.map(len).max() if len(vectors) else 0)))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _beside(vectors: pd.Series, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors and pivots as matrices of one width."""
    x = _matrix(vectors, pivots.shape[1])
    return x, np.pad(pivots, ((0, 0), (0, x.shape[1] - pivots.shape[1])))


def nearest_pivot(vector: Column, pivots: np.ndarray) -> Column:
    """A column of struct(cell, distance): the nearest pivot's place and how far it is."""

    @F.pandas_udf("cell int, distance double")
    def run(vectors: pd.Series) -> pd.DataFrame:
        x, p = _beside(vectors, pivots)
        cell = ((p**2).sum(1) - 2 * x @ p.T).argmin(1)
        return pd.DataFrame({"cell": cell.astype("int32"), "distance": np.linalg.norm(x - p[cell], axis=1)})

    return run(vector)


def cells_in_reach(vector: Column, floor: Column, pivots: np.ndarray, radius: np.ndarray) -> Column:
    """Cells, most promising pivot first, that may hold a product of at least ``floor``; null admits all."""

    @F.pandas_udf("array<int>")
    def run(vectors: pd.Series, floors: pd.Series) -> pd.Series:
        x, p = _beside(vectors, pivots)
        length, along = np.linalg.norm(x, axis=1)[:, None], x @ p.T
        bound = _highest(along + length * radius, length * (np.linalg.norm(p, axis=1) + radius))
        order = np.argsort(-along, axis=1, kind="stable")
        least = floors.fillna(-np.inf).to_numpy(float)
        return pd.Series([o[b[o] >= f].astype("int32") for o, b, f in zip(order, bound, least, strict=True)])

    return run(vector, floor)


def _meet(queries: DataFrame, data: DataFrame, shares: int, k: int) -> DataFrame:
    """The best k rows of each block for every query sent there: query_id, vec_id, score."""

    def search(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(d):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        x, y = _beside(q["vector"], _matrix(d["vector"]))
        ids = q["query_id"].to_numpy()
        found = Search(x, ids, q["floor"].fillna(-np.inf).to_numpy(float), k)
        found.run(y, d["vec_id"].to_numpy())
        there = np.isfinite(found.best)
        return pd.DataFrame({"query_id": np.repeat(ids, there.sum(1)), "vec_id": found.found[there], "score": found.best[there].astype("int64")})

    share = F.pmod(F.xxhash64("query_id", F.lit(5)), F.lit(shares)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
    key = ["cell", "part", "share"]
    sent = queries.select("query_id", "vector", "floor", "cell", "part", share.alias("share")).groupBy(*key)
    return sent.cogroup(data.select("vec_id", "vector", "cell", "part", every.alias("share")).groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, is_query: Column, folder: str, k: int = 5) -> DataFrame:
    """Each query's k best other rows: query_id, rank, vec_id, score.

    ``vectors`` holds vec_id and vector, an array of whole numbers small enough
    for their products to be exact in double precision. Rows with a null id or
    vector, or a null component, take no part. Shorter vectors count as if
    filled up with zeros. A query with fewer than k candidates gets all of them.
    Where several queries have one id, the first of their vectors in array order
    is searched for. Steps are written below the new folder ``folder``.
    """
    work = Workspace(folder)
    sound = vectors.where(F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    queries = sound.where(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))
    # Of equal vectors only the first k + 1 can be among anyone's best k.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    data = sound.select("vec_id", "vector").withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")

    n_pivots = min(PIVOTS, -(-sound.count() // DATA_BLOCK)) or 1
    drawn = sound.select("vector").orderBy(F.xxhash64("vec_id", F.lit(3)), "vec_id", "vector").limit(n_pivots).toPandas()
    pivots = _matrix(drawn["vector"]) if len(drawn) else np.zeros((1, 1))
    placed = work.keep(data.withColumn("at", nearest_pivot(F.col("vector"), pivots)).select("vec_id", "vector", "at.*"), "cells")
    radius, parts = np.full(len(pivots), -np.inf), [0] * len(pivots)
    for cell, rows, reach in placed.groupBy("cell").agg(F.count("*"), F.max("distance")).collect():
        radius[cell], parts[cell] = reach, -(-rows // DATA_BLOCK)
    used = np.flatnonzero(np.isfinite(radius))
    if not len(used):
        return placed.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))

    def parts_of(cell: Column) -> Column:
        return F.get(F.array(*map(F.lit, parts)), cell)

    def cells(floor: Column) -> Column:
        """Cells with rows, by their place among all pivots."""
        near = cells_in_reach(F.col("vector"), floor, pivots[used], radius[used])
        return F.transform(near, lambda c: F.get(F.array(*(F.lit(int(u)) for u in used)), c))

    def part(key: str, cell: str = "cell") -> Column:
        return F.pmod(F.xxhash64(key, F.lit(2)), parts_of(F.col(cell))).cast("int")

    data = placed.withColumn("part", part("vec_id"))
    nothing = F.lit(None).cast("long")
    asked = work.keep(queries.withColumn("cell", F.get(cells(nothing), F.lit(0))).withColumns({"part": part("query_id"), "floor": nothing}), "queries")
    shares = -(-asked.count() // QUERY_SHARE) or 1
    near = work.keep(_meet(asked, data, shares, k), "near")

    floors = near.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    left = asked.drop("floor").withColumnsRenamed({"cell": "home", "part": "home_part"}).join(floors, "query_id", "left")
    left = left.withColumn("cell", F.explode(cells(F.col("floor")))).withColumn("part", F.explode(F.sequence(F.lit(0), parts_of(F.col("cell")) - 1)))
    far = _meet(left.where("cell <> home OR part <> home_part"), data, shares, k)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.union(far).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null where a component isn't finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
