import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickscope.llm import token_counts
from tickscope.llm import top_k as nearest
from tickscope.llm.main_text import fitted_model, main_text
from tickscope.llm.mixing import choose_mixture, mix_sources
from tickscope.llm.top_k import top_k, whole_numbers


def test_mixture_meets_entropy_and_repetition_targets(spark):
    totals = spark.createDataFrame([("a", 8000), ("b", 1000), (None, 500), ("d", 500), ("empty", 0)], "source string, tokens long")
    even = choose_mixture(totals, target_entropy=0.9)
    weights = [r.weight for r in even.sources.collect()]
    assert sum(weights) == pytest.approx(1)
    assert -sum(w * np.log(w) for w in weights) == pytest.approx(0.9 * np.log(4), abs=1e-6)
    limited = choose_mixture(totals, max_passes=3.0)
    passes = {r.source: r.passes for r in limited.sources.collect()}
    assert max(passes.values()) == pytest.approx(3, abs=1e-6) and passes["a"] == pytest.approx(1)
    fixed = choose_mixture(totals, max_passes=2.0, budget=5000).sources.collect()
    assert sum(r.passes * r.tokens for r in fixed) == pytest.approx(5000)


def test_mixed_documents_follow_the_weights(spark, scratch):
    rows = [(i, "w " * 10, "big" if i % 10 else "small") for i in range(3000)] + [(9001, None, None), (9002, "", "big"), (5, "w " * 10, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copies", F.lit(1))
    mixed = mix_sources(docs, f"{scratch}/m", max_passes=2.5)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == 2702 and counts[None] == 1
    assert counts["small"] == pytest.approx(750, abs=5)
    assert mixed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert mix_sources(docs.limit(0), f"{scratch}/e", max_passes=2.0).count() == 0


def test_mixed_documents_come_in_training_order(spark, scratch):
    rows = [(i, "w " * 10, "big" if i % 10 else "small") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    ids = [r.doc_id for r in corpus_pipeline.mix(spark, docs, scratch).collect()]
    assert len(ids) > 2000 and sorted(ids[:2000]) == list(range(2000))  # every document before any repetition
    assert ids[:2000] != list(range(2000))


def test_flat_files_are_counted_across_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_counts, "RUN_BLOCKS", 3)
    rng, files, expected = np.random.default_rng(1), [], []
    for f in range(20):
        ids = rng.choice([7, 1, 2], rng.integers(0, 90), p=[0.06, 0.5, 0.44]).astype("<u2")
        path = f"{scratch}/{f}.bin"
        ids.tofile(path)
        files.append((path, 2 * len(ids)))
        ends = [-1, *np.flatnonzero(ids == 7).tolist()]
        documents = [(a + 1, b - a - 1) for a, b in zip(ends, ends[1:], strict=False)]
        if ends[-1] + 1 < len(ids):
            documents.append((ends[-1] + 1, len(ids) - ends[-1] - 1))
        expected += [(path, i, *d) for i, d in enumerate(documents)]
    found = token_counts.count_tokens(spark.createDataFrame(files, "path string, length long"), 7, f"{scratch}/w", block_tokens=5)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("block", [20_000, 60])
def test_top_k_against_brute_force(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(nearest, "DATA_BLOCK", block)
    monkeypatch.setattr(nearest, "QUERY_SHARE", block // 10)
    rng = np.random.default_rng(6)
    x = rng.integers(-3, 4, (700, 6))  # small numbers give many ties
    x[100:400] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1, None, 2, 3, 4, 5])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in top_k(df, F.col("vec_id") % 50 == 0, f"{scratch}/k").collect())
    expected = []
    for q in range(0, 700, 50):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(700) if i != q)[:5]
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert got == expected
    assert len(top_k(df.where("vec_id in (0, 3)"), F.col("vec_id") == 0, f"{scratch}/two").collect()) == 1
    assert top_k(df.limit(0), F.lit(True), f"{scratch}/none").count() == 0


def clustered(rng, centres=40, each=100, width=12):
    return np.rint((rng.normal(size=(centres, 1, width)) * 900 + rng.normal(size=(centres, each, width)) * 9).reshape(-1, width))


def test_cover_tree_levels_and_search(monkeypatch):
    monkeypatch.setattr(nearest, "LEAF", 4)
    rng = np.random.default_rng(3)
    x = clustered(rng)
    split, stack = 0, [nearest.cover_tree(x)]
    assert len(stack[0].points) == len(x)
    while stack:
        node = stack.pop()
        assert np.linalg.norm(x[node.points] - node.centre, axis=1).max() <= node.radius + 1e-9
        if node.children:
            split += 1
            reach = 2.0 ** (np.ceil(np.log2(node.radius)) - 1)
            centres = np.array([c.centre for c in node.children])
            apart = np.linalg.norm(centres[:, None] - centres, axis=2) + np.diag([np.inf] * len(centres))
            assert apart.min() > reach >= max(c.radius for c in node.children)
            assert (centres == node.centre).all(1).any()
            assert sorted(np.concatenate([c.points for c in node.children])) == sorted(node.points)
        stack += node.children
    assert split > 10
    compared, compare = [], nearest.Search._compare
    monkeypatch.setattr(nearest.Search, "_compare", lambda self, q, d, *rest: (compared.append(len(q.points) * len(d.points)), compare(self, q, d, *rest)))
    ids, at = np.arange(len(x)), np.arange(0, len(x), 50)
    found = nearest.Search(x[at], at, np.full(len(at), -np.inf), 5)
    found.run(x, ids)
    scores = x[at] @ x.T
    scores[np.arange(len(at)), at] = -np.inf
    assert (found.found == np.argsort(-scores, axis=1, kind="stable")[:, :5]).all()
    assert sum(compared) < scores.size / 2


def test_queries_go_only_to_blocks_in_reach(spark):
    x = clustered(np.random.default_rng(4))
    pivots = x[::100]
    radius = np.array([np.linalg.norm(x[i : i + 100] - x[i], axis=1).max() for i in range(0, len(x), 100)])
    rows = [(i, x[i].tolist(), float(np.sort(x @ x[i])[-6])) for i in range(0, len(x), 50)]
    df = spark.createDataFrame(rows, "i int, vector array<double>, floor double")
    sent = dict(df.select("i", nearest.cells_in_reach(F.col("vector"), F.col("floor"), pivots, radius)).collect())
    assert all({j // 100 for j in np.argsort(-(x @ x[i]))[:5]} <= set(cells) for i, cells in sent.items())
    assert np.mean([len(cells) for cells in sent.values()]) < 4


def test_whole_numbers(spark):
    df = spark.createDataFrame([([0.5, -0.001],), ([float("inf")],), ([None],), (None,)], "v array<float>")
    assert [r[0] for r in df.select(whole_numbers(F.col("v"), 256)).collect()] == [[128, -1], None, None, None]


def test_main_text_of_unseen_layouts(spark):
    # Made-up pages.
    page = """<html><head><title>T</title><script>if (a < b) x = "</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <article><h1>Tea &amp; cake</h1><div class="ad">Buy one now</div><p>First&nbsp;line<br>goes   on.<p>Second <b>one.</article>
    <section id="comments"><div class="comment"><p>I like this a lot.</p></div></section><footer>&copy; us</footer>"""
    assert fitted_model().main_text(page) == "Tea & cake\n\nFirst line goes on.\n\nSecond one."
    rows = spark.createDataFrame([(None,), ("",), ("<p>a</p>",), ("<<a b='",)], "html string")
    assert [r[0] for r in rows.select(main_text(F.col("html"))).collect()][:3] == ["", "", "a"]


def test_text_after_a_self_closed_drawing():
    # A made-up page.
    page = '<article><p>Before it.</p><svg class="icon" viewBox="0 0 1 1"/><p>After it.</p><svg><text>Hidden</text></svg><p>The end.</p></article>'
    assert fitted_model().main_text(page) == "Before it.\n\nAfter it.\n\nThe end."


@pytest.mark.parametrize("name", ["has-sidebar", "with-ad", "comments-open", "no-sidebar", "page--with-comments", "sidebar-right"])
def test_main_text_inside_wrappers_named_after_other_parts(name):
    # Made-up pages.
    article = "<article><h1>Tea</h1><p>Pour the water while it is still hot.</p></article>"
    aside = '<div class="sidebar"><article><p>Read about cake too.</p></article></div>'
    text = "Tea\n\nPour the water while it is still hot."
    model = fitted_model()
    assert model.main_text(f'<body><div class="{name}">{article}<aside>Most read</aside></div><footer>us</footer>') == text
    assert model.main_text(f'<body class="{name}">{article}{aside}') == text
    assert model.main_text(f'<div class="{name}"><main>{article}</main></div>{aside}') == text
    plain = article.replace("article", "div")
    assert model.main_text(f"<body>{plain}{aside}") == text


def test_pipeline_decodes_what_it_encodes(spark, scratch):
    texts = {1: "Tea, and  cake.\n", 2: "Où est l'été? 漢字 😀", 3: "", 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = corpus_pipeline.tokenize(spark, docs, scratch).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: text or "" for i, text in texts.items()}
    assert all(len(r.ids) == 4 * r.n_tokens and bool(r.ids) == bool(texts[r.doc_id]) for r in rows)


def test_pipeline_keeps_columns_and_filters(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        after = spark.read.parquet(f"{tmp_path}/{name}")
        assert after.columns == docs.columns
        assert after.count() < before or name == "mixing"
        docs, before = after, after.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.agg(F.sum((F.length("ids") == 4 * F.col("n_tokens")).cast("int"))).head()[0] == before
