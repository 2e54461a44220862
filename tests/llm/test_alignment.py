import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickscope.llm import alignment, queries
from tickscope.llm.alignment import Rows, align_documents, count_links, from_varints, row_product, to_varints, transposed
from tickscope.llm.library_encoder import SentencePieceEncoder

# Made-up parts that texts are put together from.
PARTS = [" ", "  ", "\n", "\t", "\xa0", "the", " The", " unbelievable", "é", "漢字", "😀", "1234", "...", "<|endoftext|>", "</s>", "▁", "x" * 30, "\ufdd0", "\0", " a b c"]


@pytest.fixture(scope="module")
def model_path(tokenizer_path):
    return os.path.join(os.path.dirname(tokenizer_path), "piece_bpe_32k.model")


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([0, *map(len, tokens)]).tolist()
    return list(zip(ends, ends[1:], strict=False))


def plain_alignment(texts, tokenizer_path, model_path):
    """The same results by comparing every token of one side with every token of the other."""
    a_side = Tokenizer.from_file(tokenizer_path)
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=model_path)
    letters = {**{chr(b): b for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}}
    letters |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if chr(b) not in letters)}
    rows, held = [], defaultdict(set)
    for n, text in enumerate(texts):
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != (" " + text).encode() or b"".join(b_bytes) != (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        at, bt = spans(a_bytes), spans(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a, at, strict=True) for y, (t, f) in zip(b, bt, strict=True) if s < f and t < e]
        ends = sorted({e for _, e in at} & {e for _, e in bt})
        groups = [([x for x, (_, e) in zip(a, at, strict=True) if low < e <= high], [y for y, (_, e) in zip(b, bt, strict=True) if low < e <= high]) for low, high in zip([0, *ends], ends, strict=False)]
        rows.append((len(a), len(b), groups, links))
        for pair in links:
            held[pair].add(n)
    best = Counter()
    for (x, _), documents in held.items():
        best[x] = max(best[x], len(documents))
    out = []
    for n_a, n_b, groups, links in rows:
        counts = [len(held[pair]) for pair in links]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((n_a, n_b, len(groups), len(links), sum(len(x) * len(y) for x, y in groups), text, sum(c == best[p[0]] for c, p in zip(counts, links, strict=True)), sum(counts)))
    return out


def test_alignment_equals_comparing_all_tokens(spark, scratch, tokenizer_path, model_path, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_CHARACTERS", 300)
    rng = random.Random(2)
    texts = [None, "", "a", "a", " ", *("".join(rng.choices(PARTS, k=rng.randint(0, 9))) for _ in range(150)), "word " * 500]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS chunk", "1 AS links").repartition(3)
    rows = count_links(align_documents(spark, documents, tokenizer_path, model_path), f"{scratch}/w").orderBy("doc_id").collect()
    expected = plain_alignment([t or "" for t in texts], tokenizer_path, model_path)
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_group_links, r.groups, r.n_best, r.count_sum) for r in rows] == expected
    assert sum(r.n_a == 0 and bool(texts[r.doc_id]) for r in rows) > 0  # some texts can't be reproduced
    assert count_links(align_documents(spark, documents.limit(0), tokenizer_path, model_path), f"{scratch}/e").count() == 0


def test_products_equal_dense_ones():
    rng = np.random.default_rng(4)
    for _ in range(30):
        n, m, k = rng.integers(1, 9, 3)
        dense = [rng.random((n, m)) < 0.4, rng.random((m, k)) < 0.4]
        a, b = (Rows(np.concatenate([[0], np.cumsum(d.sum(axis=1))]), np.nonzero(d)[1]) for d in dense)
        found = np.zeros((n, k), int)
        i, j, value = row_product(a, b, k)
        found[i, j] = value
        assert (found == dense[0].astype(int) @ dense[1].astype(int)).all()
        back = transposed(a, m)
        assert (back.columns == np.nonzero(dense[0].T)[1]).all() and (np.diff(back.starts) == dense[0].sum(axis=0)).all()


def test_varints_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 2**35 - 1, 5])
    assert from_varints(to_varints(values)[0].tobytes()).tolist() == values.tolist()
    assert len(from_varints(b"")) == 0


def test_sentencepiece_ids_equal_the_library_on_whole_texts(model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rng = random.Random(6)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(3000)]
    with open(model_path, "rb") as file:
        ids, sizes = SentencePieceEncoder(file.read()).encode_step(texts)
    assert [found.tolist() for found in np.split(ids, np.cumsum(sizes)[:-1])] == library.encode(texts)


def test_corpus_query(spark, data_dir, tokenizer_path, model_path):
    folder = os.path.join(data_dir, "sf0.001")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet")).orderBy("doc_id").collect()
    short = [r for r in documents if len(r.text or "") < 2000]
    rows = {r.doc_id: r for r in queries.tokenizer_alignment(spark, folder).collect()}
    assert len(rows) == len(documents)
    for r, expected in zip(short, plain_alignment([r.text or "" for r in short], tokenizer_path, model_path), strict=True):
        row = rows[r.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == expected[:4]
        assert row.groups_sha256 == (hashlib.sha256(expected[5].encode()).hexdigest() if expected[5] else "")
        assert row.count_sum >= expected[7] and row.n_best <= row.n_links
