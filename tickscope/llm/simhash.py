"""SimHash fingerprints, and groups of documents whose fingerprints nearly agree.

A fingerprint bit is set where more than half of the document's word shingles
hash to a set bit. Fingerprints within the radius are found by covering
locality-sensitive hashing: every bit position carries a small binary vector,
and each table compares only the positions whose vector has odd overlap with
the table's own. However few bits differ, up to the radius, some table looks at
none of them, so no pair is missed.

Fingerprints that share a table entry are then linked exactly and without
comparing all pairs: two fingerprints differ in at most 2k bits if, and only
if, one value lies within k bits of both. Grouping by such values yields groups
of bounded size, however many near copies there are.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickscope.llm.components import Workspace, connected_components

HASH_SEED = 42
BITS = 64
# Shingles hashed at a time, so that memory does not follow a text's length.
SHINGLE_STEP = 1 << 18
_LANES = np.uint64(0x0101010101010101)


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set."""
    counts = np.zeros((8, 8), np.int64)  # by byte, then by bit within it
    starts = np.arange(0, len(hashes), 255)  # a byte counts up to 255
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
    return counts.ravel()


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The text's fingerprint as a signed 64-bit integer; 0 where it has no word."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    size = min(shingle_words, len(words))
    hash_of = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    total, counts = len(words) - size + 1, np.zeros(BITS, np.int64)
    for k in range(0, total, SHINGLE_STEP):
        part = words[k : k + SHINGLE_STEP + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        counts += _set_bits(np.fromiter(map(hash_of, shingles), np.uint64))
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return run(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which at least one avoids any ``radius`` bit positions."""
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if (i % vectors + 1 & own).bit_count() % 2) for own in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(prints: DataFrame, max_distance: int, work: Workspace) -> DataFrame:
    """Edges (a, b) that connect exactly the fingerprints within the distance of each other.

    ``prints`` holds distinct fingerprints (print) with a node number each.
    """
    if max_distance % 2:
        raise ValueError("the distance must be even")
    masks = covering_masks(max_distance)
    tables = F.explode(F.array(*(F.struct(F.lit(t).alias("t"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key")) for t, m in enumerate(masks))))
    entries = prints.select("node", "print", tables.alias("e")).select("node", "print", "e.t", "e.key")
    shared = work.keep(entries.groupBy("t", "key").count().where("count > 1").select("t", "key"), "shared")
    company = entries.join(shared, ["t", "key"])

    # The differing bits are among those that the table does not compare.
    between = []
    for mask in masks:
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        flips = [reduce(int.__or__, some, 0) for n in range(max_distance // 2 + 1) for some in combinations(free, n)]
        between.append(F.array(*(F.lit(_signed(f)) for f in flips)))
    near = company.select("node", F.explode(F.element_at(F.array(*between), F.col("t") + 1)).alias("flip"), "print")
    met = near.groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("middle")).agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    return met.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a <> b").distinct()


def near_duplicate_groups(documents: DataFrame, folder: str, shingle_words: int = 3, max_distance: int = 2, carried: tuple[str, ...] = ()) -> DataFrame:
    """Every document's fingerprint and group: doc_id, fingerprint, component_id.

    Documents are linked where their fingerprints differ in at most
    ``max_distance`` bits (an even number); component_id is the smallest doc_id
    reachable over links. Null, empty and blank texts have fingerprint zero and
    are linked like others. Repeated rows give repeated results. A row without
    doc_id joins its group but can't name it. ``folder`` is a new folder that
    all executors reach. Columns named in ``carried`` are passed on.
    """
    work = Workspace(folder)
    prints = work.keep(documents.select("doc_id", *carried, fingerprint_column(F.col("text"), shingle_words).alias("print")), "prints")
    firsts = work.keep(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "firsts")
    edges = fingerprint_links(firsts.where("node IS NOT NULL"), max_distance, work)
    roots = connected_components(edges, work)
    groups = firsts.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    groups = work.keep(groups, "groups")
    return prints.join(groups, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", *carried)


def without_near_duplicates(documents: DataFrame, folder: str, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest doc_id stays.

    Of repeated rows with that doc_id one stays; rows without doc_id stay. Rows
    are told apart by a number of their own, so different texts under one doc_id
    are judged each for itself.
    """
    work = Workspace(folder)
    rows = work.keep(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")
    numbered = rows.select(F.col("row").alias("doc_id"), "document.text", F.col("document.doc_id").alias("name"))
    groups = near_duplicate_groups(numbered, folder, shingle_words, max_distance, carried=("name",))
    named = work.keep(groups.where("name IS NOT NULL").select(F.col("doc_id").alias("row"), "name", "component_id"), "named")
    first = named.groupBy("component_id").agg(F.min(F.struct("name", "row"))["row"].alias("first"), F.count("*").alias("n")).where("n > 1")
    others = work.keep(named.join(work.keep(first, "first"), "component_id").where("row <> first").select("row"), "others")
    return rows.join(others, "row", "left_anti").select("document.*")
