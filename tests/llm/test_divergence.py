import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickscope.llm import divergence, queries
from tickscope.llm.divergence import SharedTrees, shares, source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows, top=200):
    """The same report term by term and pair by pair, in Python's whole numbers."""
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang, documents in held.items():
        kept = sorted(t for t, n in documents.items() if n >= 3)
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        whole = sum(groups.values(), Counter())

        def share(c, kept=kept):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 1) // total for t in kept}

        p_of, q = {s: share(c) for s, c in groups.items()}, share(whole)
        for source, p in p_of.items():
            pairs = [(-sum((p[t] - o[t]) ** 2 // o[t] for t in kept), other) for other, o in p_of.items() if other != source]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in kept if groups[source][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("block_terms", [8, 4096])
def test_report_equals_pricing_every_term(spark, scratch, monkeypatch, block_terms):
    monkeypatch.setattr(divergence, "COUNTED_TERMS", 50)
    monkeypatch.setattr(divergence, "COMPARED_AT_ONCE", 2)
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("tea", "ÄTee", "ZZ", "漢") for b in ("", "x", "Y", "é", "q_q", "\x7f")] + ["😀", "a1b", "--"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "", None]), " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(200)]
    rows += [("fr", "a", "only one"), ("fr", "b", None), ("it", "a", ""), ("en", "quiet", "...")]  # too rare, or no terms at all
    documents = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "'x' AS term", "1 AS n").repartition(4)
    found = source_divergence(documents, f"{scratch}/w", top=7, block_terms=block_terms).collect()
    assert {tuple(r) for r in found} == plain_divergence(rows, top=7) and len(set(found)) == len(found)
    assert source_divergence(documents.limit(0), f"{scratch}/e").count() == 0


def test_terms_are_dealt_out_once_for_all_counts(spark):
    documents = spark.createDataFrame([("en", "a", "tea Tea cake"), ("en", "b", "tea"), ("en", "b", None)], "lang string, source string, text string")
    counts = divergence.term_counts(documents)
    assert {tuple(r) for r in counts.collect()} == {
        ("en", "a", "", 0, 1), ("en", "a", "tea", 2, 1), ("en", "a", "cake", 1, 1), ("en", "b", "", 0, 2), ("en", "b", "tea", 1, 1)}
    spread = counts.withColumn("spread", F.sum("documents").over(Window.partitionBy("lang", "term")))
    assert spread._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_equal_subtrees_are_one_node():
    position = np.tile(np.arange(64), 3)
    value = np.concatenate([np.arange(64) % 4, np.arange(64) % 4, np.arange(64) % 8]) + 1
    trees = SharedTrees(np.repeat(np.arange(3), 64), position, value, 4, 64)
    assert trees.roots[0] == trees.roots[1] != trees.roots[2] and trees.roots[3] == 0
    assert max(map(len, trees.levels)) <= 7  # 192 leaves in three trees, but few different ones
    pair, a, b, times = trees.walk(np.array([0, 0]), np.array([2, 3]))
    assert times.sum() == 128 and (b[pair == 1] == 0).all()
    assert sorted(zip(a[pair == 0], b[pair == 0], times[pair == 0], strict=True)) == [(k % 4 + 1, k + 1, 8) for k in (0, 4, 1, 5, 2, 6, 3, 7)]


def test_shares_of_huge_counts_are_exact():
    counts = np.array([0, 10**13, 3 * 10**15])
    total = np.full(3, 4 * 10**15 + 1)
    assert shares(counts, total).tolist() == [1 + 10**9 * (c + 1) // (4 * 10**15 + 1) for c in counts.tolist()]


def test_corpus_query(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [(r.lang, r.source, r.text) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()]
    assert {tuple(r) for r in queries.source_vocabulary_audit(spark, folder).collect()} == plain_divergence(rows)
