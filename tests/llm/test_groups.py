import random

import numpy as np
import pytest
import xxhash

from tickscope.llm import embedding_dedup
from tickscope.llm.components import Workspace, connected_components
from tickscope.llm.embedding_dedup import near_duplicate_vectors
from tickscope.llm.simhash import covering_masks, fingerprint, fingerprint_links, near_duplicate_groups, without_near_duplicates


def roots(nodes, edges):
    """Smallest node reachable from each, by repeated relabelling."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_rings(spark, scratch):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(60, 61), (61, 62), (62, 60), (5, 5)]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    rng.shuffle(edges)
    df = spark.createDataFrame([*edges, (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(df, Workspace(f"{scratch}/c")).collect()}
    proper = [(a, b) for a, b in edges if a != b]
    assert got == roots({n for e in proper for n in e}, proper)


def test_fingerprint_against_bit_by_bit_count():
    text = "The cat sat\ton the mat and THE cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 3) % (1 << 64) == expected
    assert fingerprint("Two Words", 3) % (1 << 64) == xxhash.xxh64_intdigest("two words", seed=42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_masks_cover_every_pair_of_bits():
    masks = covering_masks(2)
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i in range(64) for j in range(i, 64))


def test_links_connect_exactly_the_near_fingerprints(spark, scratch):
    rng = random.Random(5)
    prints = set()
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(12):
            prints.add(base)
            base ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3])))
    prints = sorted(prints)
    signed = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    edges = fingerprint_links(spark.createDataFrame(signed, "node long, print long"), 2, Workspace(f"{scratch}/l")).collect()
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    assert all((prints[a] ^ prints[b]).bit_count() <= 2 for a, b in edges)
    assert roots(range(len(prints)), edges) == roots(range(len(prints)), near)
    with pytest.raises(ValueError):
        fingerprint_links(spark.createDataFrame(signed, "node long, print long"), 3, Workspace(f"{scratch}/x"))


def test_document_groups_with_odd_rows(spark, scratch):
    text = "one two three four five six seven eight"
    rows = [(4, text, "x"), (9, text.upper(), "x"), (9, text.upper(), "x"), (5, None, "x"), (6, " ", "x"), (7, "something else entirely here", "x"), (None, text, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = near_duplicate_groups(df, f"{scratch}/g").collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 4), (4, 4), (5, 5), (6, 5), (7, 7), (9, 4), (9, 4)]
    kept = without_near_duplicates(df, f"{scratch}/k")
    assert kept.columns == df.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 5, 7]
    assert near_duplicate_groups(df.limit(0), f"{scratch}/e").count() == 0


def test_one_row_of_each_group_stays_whatever_ids_repeat(spark, scratch):
    # Made-up texts, of which two are near copies but not equal.
    texts = [" ".join(f"w{i}" for i in range(n)) for n in range(300, 400)]
    text, near = next((a, b) for a, b in zip(texts, texts[1:]) if 0 < ((fingerprint(a, 3) ^ fingerprint(b, 3)) % (1 << 64)).bit_count() <= 2)
    rows = [(4, text), (4, text), (9, near), (9, "something else entirely here"), (None, text)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/r").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, text), (4, text), (9, "something else entirely here")]


@pytest.mark.parametrize("hashes", [2, 3, 4, 5])
def test_finer_buckets_miss_no_more_pairs(hashes):
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 1500, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    x, y = embedding_dedup.buckets(a, hashes), embedding_dedup.buckets(b, hashes)
    met = (x[:, :, :, None] == y[:, :, None, :]).any((2, 3))
    assert (1 - met.mean()) ** met.shape[1] < 2e-5  # what one table misses, over all tables


@pytest.mark.parametrize("crowd", [50, 3])
def test_vector_links_against_all_pairs(spark, scratch, monkeypatch, crowd):
    monkeypatch.setattr(embedding_dedup, "CROWD", crowd)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 2 * crowd)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 24))
    near = base[:30] + rng.normal(size=(30, 24)) * 0.25
    dense = base[5] + rng.normal(size=(70, 24)) * 0.2
    x = np.vstack([base, near, np.repeat(base[:1], 20, 0), base[1:4] * 3, dense]).astype(np.float32).astype(float)
    labels = [0 if i % 7 else 1 for i in range(len(x))]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(x, labels, strict=True))]
    odd = [(500, None, 0), (501, [0.0] * 24, 0), (502, [float("nan")] * 24, 0), (503, x[0].tolist(), None), (504, [None, 1.0], 0), (505, [1.0, 2.0], 0), (506, [], 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(df, f"{scratch}/v").collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = [(i, j) for i in range(len(x)) for j in range(i) if labels[i] == labels[j] and unit[i] @ unit[j] >= 0.93]
    root = roots(range(len(x)), links)
    for i in range(len(x)):
        assert got[i] == (sum(i in pair for pair in links), root[i], root[i] == i)
    assert all(got[i] == (0, i, True) for i, *_ in odd)
    assert near_duplicate_vectors(df.limit(0), f"{scratch}/e").count() == 0
