"""How the vocabularies of a corpus's sources diverge, in exact whole numbers.

Every source of a language, and the language as a whole, has a segment tree over
the numbers of the language's terms, with term counts as leaves. Trees are
hash-consed: equal subtrees are one node, also between sources, so the long runs
of rare terms that a source lacks are shared. Two sources are compared by walking
both trees at once. A pair of nodes that is met again, anywhere in the two trees,
is not walked again but counted, so each distinct pair of leaves is priced once.

Terms are dealt to blocks of a bounded size, each block's trees are built and
compared in one task, and prices are added up over blocks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm.components import Workspace

# Terms of a block, a power of two.
BLOCK_TERMS = 4096
# Trees that are compared with another one in one walk.
COMPARED_AT_ONCE = 256
# Shares are whole numbers of this many parts.
PARTS = 1_000_000_000
# Distinct terms that a task counts before it passes its counts on.
COUNTED_TERMS = 300_000
# Counts up to this size can be turned into shares in 64 bits.
SAFE_COUNT = 9_000_000_000

# Turns A-Z to lower case and every other ASCII sign that is no letter to a space.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences and documents of every term: lang, source, term, n, documents.

    Terms are runs of letters and of signs beyond ASCII, with A to Z in lower
    case. Every source also has a row with an empty term, which never occurs.
    Nulls in text, lang and source count as empty. All rows of a language's term
    lie in one partition.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Both counters of a group meet new terms in the same order.
        occurrences, held, size = {}, {}, 0

        def counted() -> pa.RecordBatch:
            sizes = [len(terms) for terms in occurrences.values()]
            group = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            lang, source = (pa.array(names, pa.string()).take(group) for names in zip(*occurrences, strict=True))
            term = pa.array(list(chain.from_iterable(occurrences.values())), pa.string())
            n, holding = (
                pa.array(np.fromiter(chain.from_iterable(terms.values() for terms in counts.values()), np.int64, len(term)))
                for counts in (occurrences, held))
            return pa.RecordBatch.from_arrays([lang, source, term, n, holding], ["lang", "source", "term", "n", "documents"])

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
                terms = text.translate(TERM_BYTES).split()
                group = occurrences.get((lang, source))
                if group is None:
                    group = occurrences[lang, source] = Counter({b"": 0})
                    held[lang, source] = Counter({b"": 0})
                    size += 1
                size -= len(group)
                group.update(terms)
                size += len(group)
                holding = held[lang, source]
                holding.update(dict.fromkeys(terms).keys())
                holding[b""] += 1
                if size > COUNTED_TERMS:
                    yield counted()
                    occurrences, held, size = {}, {}, 0
        if occurrences:
            yield counted()

    texts = documents.select(
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = texts.mapInArrow(count, "lang string, source string, term string, n long, documents long")
    return found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(PARTS * (count + 1) / total), exactly."""
    if counts.max(initial=0) < SAFE_COUNT:
        return 1 + PARTS * (counts + 1) // total
    return np.array([1 + PARTS * (int(c) + 1) // int(t) for c, t in zip(counts, total, strict=True)], np.int64)


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference of two shares over the second, rounded down.

    Shares add up to little over PARTS, so squares and their sums stay below 2^63.
    """
    return (p - q) * (p - q) // q


class SharedTrees:
    """Hash-consed segment trees over the same positions.

    Trees are given by their nonzero leaves. ``roots`` holds each tree's root;
    ``levels`` tells, from the root down, which two nodes each node is made of.
    Node 0 is the empty subtree on every level, and leaves are numbered by
    their value in ``values``.
    """

    def __init__(self, tree: np.ndarray, position: np.ndarray, value: np.ndarray, n_trees: int, size: int) -> None:
        self.values, node = np.unique(np.append(0, value), return_inverse=True)
        node, self.levels = node[1:], []
        order = np.lexsort((position, tree))
        tree, position, node = tree[order], position[order], node[order]
        while size > 1:
            size //= 2
            place = tree * size + position // 2
            opens = np.append(True, place[1:] != place[:-1])[: len(place)]
            children = np.zeros((int(opens.sum()), 2), np.int64)
            children[np.cumsum(opens) - 1, position % 2] = node
            width = int(node.max(initial=0)) + 1
            made, node = np.unique(np.append(0, children[:, 0] * width + children[:, 1]), return_inverse=True)
            self.levels.insert(0, np.stack([made // width, made % width], axis=1))
            node, tree, position = node[1:], tree[opens], position[opens] // 2
        self.roots = np.zeros(n_trees, np.int64)
        self.roots[tree] = node

    def walk(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Walks pairs of trees at once, down to their distinct pairs of leaves.

        Gives, for each, the number of the pair of trees, both leaf values and how
        often the two meet.
        """
        pair, a, b = np.arange(len(first)), self.roots[first], self.roots[second]
        times = np.ones(len(pair), np.int64)
        for made in self.levels:
            pair, times = np.tile(pair, 2), np.tile(times, 2)
            a, b = made[a].T.reshape(-1), made[b].T.reshape(-1)
            width = max(int(a.max(initial=0)), int(b.max(initial=0))) + 1
            met, where = np.unique((pair * width + a) * width + b, return_inverse=True)
            # Sums of whole numbers below 2^53 are exact.
            times = np.bincount(where, weights=times, minlength=len(met)).astype(np.int64)
            pair, a, b = met // width // width, met // width % width, met % width
        return pair, self.values[a], self.values[b], times


def _compare_block(rows: pd.DataFrame, top: int) -> pd.DataFrame:
    """Prices of one block of a language's terms, between its sources and against the language.

    ``rows`` holds a row for every source (term null, n its total) and one for
    every term that a source has.
    """
    lang = rows["lang"].iloc[0]
    groups, leaves = rows[rows["term"].isna()].sort_values("source"), rows[rows["term"].notna()]
    sources, n_terms = groups["source"].to_numpy(), int(groups["n_terms"].iloc[0])
    totals = np.append(groups["n"], groups["n"].sum()) + n_terms  # the language comes last
    position, terms = pd.factorize(leaves["term"].to_numpy(object), sort=True)
    tree, n = pd.Index(sources).get_indexer(leaves["source"]), leaves["n"].to_numpy()
    overall = np.zeros(len(terms), np.int64)
    np.add.at(overall, position, n)

    size = max(1 << max(len(terms) - 1, 0).bit_length(), 2)
    whole = len(sources)
    trees = SharedTrees(np.append(tree, np.full(len(terms), whole)), np.append(position, np.arange(len(terms))), np.append(n, overall), whole + 1, size)
    parts = []
    for g, start in ((g, start) for g in range(whole) for start in range(g + 1, whole, COMPARED_AT_ONCE)):
        others = np.arange(start, min(start + COMPARED_AT_ONCE, whole))
        pair, a, b, times = trees.walk(np.full(len(others), g), others)
        p, q = shares(a, np.full(len(a), totals[g])), shares(b, totals[others[pair]])
        # Positions behind the last term are empty in all trees and no terms.
        times = times - np.where((a == 0) & (b == 0), size - len(terms), 0)
        for one, other, value in ((np.full(len(others), g), others, price(p, q)), (others, np.full(len(others), g), price(q, p))):
            sums = np.zeros(len(others), np.int64)
            np.add.at(sums, pair, value * times)
            parts.append(pd.DataFrame({"source": sources[one], "part": "pair", "item": sources[other], "value": sums}))

    # Against the language, terms keep their names.
    met, where = np.unique(np.stack([tree, n, overall[position]], axis=1), axis=0, return_inverse=True)
    p, q = shares(met[:, 1], totals[met[:, 0]]), shares(met[:, 2], np.full(len(met), totals[whole]))
    above, value = (p > q)[where.reshape(-1)], price(p, q)[where.reshape(-1)]
    found = pd.DataFrame({"source": sources[tree], "part": "term", "item": terms[position], "value": value})[above & (n > 0)]
    found = found.sort_values(["source", "value", "item"], ascending=[True, False, True]).groupby("source").head(top)
    out = pd.concat([*parts, found], ignore_index=True)
    out.insert(0, "lang", lang)
    return out


def source_divergence(documents: DataFrame, folder: str, min_documents: int = 3, top: int = 200, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """How far each source's use of terms lies from the language's other sources, and its most typical terms.

    ``documents`` needs lang, source and text; nulls there count as empty, other
    columns are not read, and repeated rows count each time. A language's terms
    are those in at least ``min_documents`` of its documents. A share is one plus
    a billion times (count + 1) over all counts and terms, rounded down, and two
    shares p and q differ by (p - q)^2 / q, rounded down. Columns: lang, source,
    part, item, value, rank.

    * part ``pair``: ``item`` is another source of the language, ``value`` the sum over all terms
    * part ``term``: ``item`` is a term that the source uses more than the language as a whole; the ``top`` first ones

    Ranks go from the highest value down, then by ``item``. ``folder`` is a new
    folder that all executors reach.
    """
    work = Workspace(folder)
    # A term's sources lie side by side: the first one stands for the term where terms are counted.
    sources = Window.partitionBy("lang", "term")
    counts = term_counts(documents).withColumn("place", F.row_number().over(sources.orderBy("source")))
    spread = counts.withColumn("spread", F.sum("documents").over(sources)).where((F.col("spread") >= min_documents) | (F.col("term") == ""))
    opens = ((F.col("place") == 1) & (F.col("term") != "")).cast("int")
    kept = work.keep(spread.select("lang", "source", "term", "n", opens.alias("opens")), "used")

    groups = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.sum("opens").alias("opens"))
    groups = work.keep(groups.select("lang", "source", "n", F.sum("opens").over(Window.partitionBy("lang")).alias("n_terms")), "groups")
    used = kept.where("term != ''")
    # Twice as many blocks as full ones would need, so that hashing overfills none.
    blocks = groups.select("lang", F.ceil((F.col("n_terms") + 1) * 2 / block_terms).alias("blocks")).distinct()
    leaves = used.join(blocks, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "source", "term", "n", F.lit(0).alias("n_terms"))
    everywhere = groups.join(blocks, "lang").select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), "n", "n_terms")

    schema = "lang string, source string, part string, item string, value long"
    # Dealt anew by block: a join on the language alone would leave all its blocks in one task.
    compared = leaves.union(everywhere).repartition("lang", "block").groupBy("lang", "block").applyInPandas(lambda rows: _compare_block(rows, top), schema)
    compared = work.keep(compared, "compared")
    pairs = compared.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    typical = compared.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).union(typical)
