"""The corpus queries as they are registered: columns, rows, folds and cut-offs."""

import os
import zlib

import pytest

from tickscope.llm import queries


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    ("query", "folds", "fold", "cut"),
    [(queries.toxicity_scores, 3, 1, 0.7), (queries.quality_scores, 5, 0, 0.3), (queries.languages, 3, 1, None)],
)
def test_every_document_is_scored_once(spark, tables, query, folds, fold, cut):
    found = query(spark, tables).toPandas()
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id").toPandas()
    assert sorted(found.doc_id) == sorted(documents.doc_id)
    assert found.held_out.tolist() == [zlib.crc32(str(i).encode()) % folds == fold for i in found.doc_id]
    assert found.score.between(0, 1).all()
    if cut is None:
        assert list(found.columns) == ["doc_id", "held_out", "lang_pred", "score"]
    else:
        assert list(found.columns) == ["doc_id", "held_out", "score", "predicted"]
        assert ((found.score >= cut) == (found.predicted == 1)).all()


def test_simhash_groups_and_page_texts_keep_every_row(spark, tables):
    groups = queries.simhash_groups(spark, tables).toPandas()
    assert len(groups) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert groups.fingerprint.str.fullmatch("[0-9a-f]{16}").all() and (groups.component_id <= groups.doc_id).all()
    pages = queries.page_texts(spark, tables).toPandas()
    assert len(pages) == spark.read.parquet(f"{tables}/pages.parquet").count()
    assert (pages.text.map(len) == pages.n_chars).all()


def test_nearest_vectors_against_all_products(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()
    whole = {r.vec_id: [int(256 * x // 1) for x in r.embedding] for r in rows}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, queries.nearest_vectors(spark, tables).collect())) == sorted(expected)
