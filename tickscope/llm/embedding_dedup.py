"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by three rounds of random signs and a fast Hadamard
transform, then hashed to the nearest signed axis. Several such hashes make a
table's bucket. Each vector enters its own bucket and the next likeliest ones,
and vectors that meet in any bucket of any table are compared exactly, unless a
sketch of 64 signs already shows them to be far apart.

Copies of one vector are collapsed before hashing and counted, so a large group
of copies costs no more than one vector. Crowded buckets are compared block by
block: a task counts the links of each vector and reports one edge per vector
to hold the group together, never a row per pair. Both ways find the same links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickscope.llm.components import Workspace, connected_components

# Tables at two hashes each, and the axes per hash from which a table's buckets are
# combined. At a cosine of 0.93 a pair of 64 dimensions meets in none of the tables
# about once in 80,000 times.
TABLES = 6
AXES = 4
# Vectors from which a bucket is compared in blocks, and most vectors of a block, roughly.
CROWD = 50
BLOCK = 2000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of every row, scaled to keep lengths."""
    rows, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        half *= 2
    return x / math.sqrt(size)


def buckets(vectors: np.ndarray, hashes: int, seed: int = 5) -> np.ndarray:
    """Buckets of unit vectors in every table, the likeliest first: (rows, tables, 2 * hashes).

    More hashes make a table miss more pairs, so their number sets that of the
    tables: half as many again for each further hash, roughly, miss no more.
    """
    tables = math.ceil(TABLES * 2 ** (hashes / 2 - 1))
    rows, size = vectors.shape
    padded = np.zeros((rows, 1 << max(2, size - 1).bit_length()))
    padded[:, :size] = vectors
    width = padded.shape[1]
    random = np.random.default_rng([seed, width])
    choices = np.array(list(product(range(AXES), repeat=hashes)))
    out = np.empty((rows, tables, 2 * hashes), np.int64)
    for t in range(tables):
        loss, code = 0.0, 0
        for h in range(hashes):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width))
            best = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :AXES]
            along = np.take_along_axis(turned, best, 1)
            gap = (np.abs(along[:, :1]) - np.abs(along)) ** 2
            loss = loss + gap[:, choices[:, h]]
            code = code * 2 * width + (2 * best + (along > 0))[:, choices[:, h]]
        nearest = np.argsort(loss, axis=1, kind="stable")[:, : 2 * hashes]
        out[:, t] = np.take_along_axis(code, nearest, 1)
    return out


def _stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def sketches(vectors: np.ndarray) -> np.ndarray:
    """Sides of 64 random planes that each vector lies on, as the bits of an integer."""
    planes = np.random.default_rng([7, vectors.shape[1]]).normal(size=(vectors.shape[1], 64))
    return np.packbits(vectors @ planes > 0, axis=1).view("<i8").ravel()


def sketch_limit(threshold: float) -> int:
    """Bits in which the sketches of two linked vectors differ at most, but for once in a million times."""
    share = math.acos(threshold) / math.pi
    return math.ceil(64 * share + 5 * math.sqrt(64 * share * (1 - share)))


def _met_before(a: pd.Series, b: pd.Series, crowd: int) -> np.ndarray:
    """Which rows of a and b also share a crowd of a smaller number."""
    sides = [(np.repeat(np.arange(len(s)), s.map(len)), np.concatenate(s.to_list())) for s in (a, b)]
    shared = np.intersect1d(*(crowds[crowds < crowd] for _, crowds in sides))
    met = np.zeros((len(a), len(b)), bool)
    for k in range(0, len(shared), 4096):
        some, inside = shared[k : k + 4096], []
        for (row, crowds), size in zip(sides, met.shape, strict=True):
            among = np.isin(crowds, some)
            inside.append(np.zeros((size, len(some)), np.float32))
            inside[-1][row[among], np.searchsorted(some, crowds[among])] = 1
        met |= inside[0] @ inside[1].T > 0
    return met


def _tied(close: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of rows and columns that links hold together: a first row, all rows, all columns."""
    free_rows, free_columns = close.any(1), close.any(0)
    for first in np.flatnonzero(free_rows):
        if not free_rows[first]:
            continue
        rows, columns, fresh = [], [], np.array([first])
        while len(fresh):
            free_rows[fresh] = False
            rows.append(fresh)
            reached = np.flatnonzero(close[fresh].any(0) & free_columns)
            free_columns[reached] = False
            columns.append(reached)
            fresh = np.flatnonzero(close[:, reached].any(1) & free_rows)
        yield first, np.concatenate(rows), np.concatenate(columns)


def compare_blocks(a: pd.DataFrame, b: pd.DataFrame, crowd: int, threshold: float) -> pd.DataFrame:
    """Links between two blocks of a crowd, or within one: node, others, peer.

    ``others`` counts the vectors that a node is linked with and did not meet in
    an earlier crowd; ``peer`` is a node of the same group.
    """
    x, y = _stacked(a["embedding"]), _stacked(b["embedding"])
    close = x @ y.T / np.sqrt(np.outer((x * x).sum(1), (y * y).sum(1))) >= threshold
    close &= a["node"].to_numpy()[:, None] != b["node"].to_numpy()
    new = close & ~_met_before(a["crowds"], b["crowds"], crowd)
    of_a, of_b = new @ b["copies"].to_numpy(), new.T @ a["copies"].to_numpy()
    nodes = np.concatenate([a["node"], b["node"]])
    peer = nodes.copy()
    for first, rows, columns in _tied(close):
        peer[rows] = peer[len(a) + columns] = nodes[first]
    out = pd.DataFrame({"node": nodes, "others": np.concatenate([of_a, of_b]), "peer": peer})
    if a is b:  # every link was seen from both ends
        out.loc[len(a) :, "others"] = 0
    return out[(out["others"] > 0) | (out["peer"] != out["node"])]


def near_duplicate_vectors(vectors: DataFrame, folder: str, threshold: float = 0.93) -> DataFrame:
    """Links and groups among vectors of the same label: vec_id, n_links, component_id, kept.

    Vectors are linked where their cosine reaches ``threshold``; component_id is
    the smallest vec_id reachable and kept marks that vector. Vectors that are
    null, zero, or hold null or non-finite components, and those without a
    label, are linked with nothing; vectors of different lengths never are.
    ``folder`` is a new folder that all executors reach.
    """
    work = Workspace(folder)
    rows = vectors.select("vec_id", "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = rows.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = work.keep(distinct, "distinct")
    largest = distinct.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("embedding")).alias("size")).agg(F.max("n"), F.max("size")).head()
    # Buckets are made finer as labels grow, so that strangers seldom meet.
    hashes = max(2, math.ceil(math.log(largest[0] or 1) / math.log(2 * (largest[1] or 1) + 2)))

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, part in batch.groupby(batch["embedding"].map(len)):
                for k in range(0, len(part), 2000):
                    some = part.iloc[k : k + 2000]
                    x = _stacked(some["embedding"])
                    found = buckets(x / np.linalg.norm(x, axis=1, keepdims=True), hashes)
                    each = found.shape[1] * found.shape[2]
                    table = np.tile(np.repeat(np.arange(found.shape[1]), found.shape[2]), len(some))
                    yield pd.DataFrame({"node": some["node"].repeat(each).to_numpy(), "label": some["label"].repeat(each).to_numpy(), "size": size, "place": table, "bucket": found.ravel(), "sketch": sketches(x).repeat(each)})

    label_type = distinct.schema["label"].dataType.simpleString()
    entries = distinct.select("node", "label", "embedding").mapInPandas(enter, f"node long, label {label_type}, size int, place int, bucket long, sketch long")
    entries = work.keep(entries, "entries")
    key = ["label", "size", "place", "bucket"]
    crowded = work.keep(entries.groupBy(*key).agg(F.count("*").alias("members")).where(F.col("members") > CROWD), "crowded")
    crowd = F.xxhash64(*key).alias("crowd")
    inside = work.keep(entries.join(crowded, key).select("node", "size", crowd, "members"), "inside")
    members = distinct.join(inside.groupBy("node").agg(F.collect_set("crowd").alias("crowds")), "node", "left")
    members = work.keep(members.select("node", "embedding", "copies", "crowds"), "members")

    def one_side(name: str) -> DataFrame:
        return entries.join(crowded, key, "left_anti").select(*key, F.col("node").alias(name), F.col("sketch").alias(f"{name}_sketch"))

    apart = F.bit_count(F.col("a_sketch").bitwiseXOR(F.col("b_sketch")))
    pairs = one_side("a").join(one_side("b"), key).where((F.col("a") < F.col("b")) & (apart <= sketch_limit(threshold))).select("a", "b").distinct()

    @F.pandas_udf("double")
    def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
        out = np.empty(len(a))
        for size, part in a.groupby(a.map(len).to_numpy()):
            x, y = _stacked(part), _stacked(b[part.index])
            out[a.index.get_indexer(part.index)] = (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1))
        return pd.Series(out)

    def with_vector(name: str) -> DataFrame:
        return members.select(F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("embedding", "copies", "crowds")))

    # Pairs that share a crowd are counted there.
    elsewhere = F.coalesce(F.arrays_overlap("a_crowds", "b_crowds"), F.lit(False))
    compared = pairs.join(with_vector("a"), "a").join(with_vector("b"), "b").where(~elsewhere).withColumn("cosine", cosine("a_embedding", "b_embedding"))
    links = work.keep(compared.where(F.col("cosine") >= threshold).select("a", "b", "a_copies", "b_copies"), "links")

    def compare(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, number, low, high = group
        first = rows[rows["own"] == low]
        second = first if low == high else rows[rows["own"] == high]
        if first.empty or second.empty:
            return pd.DataFrame({"node": [], "others": [], "peer": []}, dtype="int64")
        return compare_blocks(first, second, number, threshold)

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    dealt = inside.withColumn("own", F.pmod(F.xxhash64("node", F.lit(3)), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("members", "other")
    counted = dealt.join(members, "node").groupBy("size", "crowd", "low", "high").applyInPandas(compare, "node long, others long, peer long")
    counted = work.keep(counted, "counted")

    others = (
        links.select(F.col("a").alias("node"), F.col("b_copies").alias("others")).union(links.select("b", "a_copies")).union(counted.select("node", "others"))
        .groupBy("node").agg(F.sum("others").alias("others"))
    )
    edges = links.select("a", "b").union(counted.select("node", "peer"))
    groups = distinct.join(others, "node", "left").join(connected_components(edges, work), "node", "left")
    groups = work.keep(
        groups.select("label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("root", "node").alias("root")), "groups"
    )
    linked = rows.where(sound).join(groups, ["label", "embedding"]).select("vec_id", F.col("n").alias("n_links"), F.col("root").alias("component_id"))
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
