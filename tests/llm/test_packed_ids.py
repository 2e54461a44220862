import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickscope.llm import library_encoder, packed_ids, queries
from tickscope.llm.library_encoder import LibraryEncoder
from tickscope.llm.packed_ids import pack, read_tokens, unpack, write_tokens

# Made-up parts that texts are put together from.
PARTS = [" ", "  ", "\n", "\t", "\x85", "\xa0", "\x1c", "'s", "the", " The", "é", "漢字", "😀", "1", "...", " <|endoftext|>", "x" * 50, "\ufdd0", "\ufdd2", "\0"]


@pytest.mark.parametrize("n", [0, 1, 61, 1023, 1024, 1025, 4000])
@pytest.mark.parametrize("bits", [0, 1, 17, 60, 61, 64, None])
def test_values_of_any_width_come_back(n, bits):
    rng = random.Random(n)
    values = np.array([rng.getrandbits(rng.randint(0, 64) if bits is None else bits) if bits != 0 else 0 for _ in range(n)], np.uint64)
    words, blocks = pack(values)
    assert unpack(words).tolist() == values.tolist()
    ends = np.cumsum(blocks)
    for k, (start, end) in enumerate(zip([0, *ends[:-1]], ends, strict=False)):  # every block can be read alone
        assert unpack(words[start:end]).tolist() == values[k * 1024 : (k + 1) * 1024].tolist()


def test_small_values_share_words():
    assert len(pack(np.zeros(600, np.uint64))[0]) == 10
    assert len(pack(np.full(300, 50_000, np.uint64))[0]) == 100


@pytest.mark.parametrize("special", [True, False])
def test_ids_equal_the_library_on_whole_texts(tokenizer_path, special, monkeypatch):
    library = Tokenizer.from_file(tokenizer_path)
    library.encode_special_tokens = not special
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = LibraryEncoder(file.read(), special)
    rng = random.Random(5)
    texts = [None, "", *("".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(3000))]
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    monkeypatch.setattr(library_encoder, "STEP_CHARACTERS", 5000)
    found = [ids for _, step, sizes in encoder.encode(texts) for ids in np.split(step, np.cumsum(sizes)[:-1])]
    assert [ids.tolist() for ids in found] == expected


def test_files_hold_documents_in_order(spark, scratch, tokenizer_path, monkeypatch):
    monkeypatch.setattr(packed_ids, "STEP_BLOCKS", 1)
    monkeypatch.setattr(packed_ids, "FILE_IDS", 5000)
    rows = [(i * 7 - 100, f"word {i} " * (i % 40)) for i in range(300)] + [(3, None), (-(2**63), "low"), (None, "no id"), (None, None), (5, "long " * 4000), (3, "again")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS ids").repartition(5)
    write_tokens(spark, documents, tokenizer_path, f"{scratch}/files", end_id=9)
    out = sorted(read_tokens(spark, f"{scratch}/files").collect(), key=lambda r: r.start)
    assert len(out) == len(rows)
    assert [r.doc_id for r in out] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i or 0))
    at, library, texts = 0, Tokenizer.from_file(tokenizer_path), sorted((r[0] or 0, r[1] or "") for r in rows)
    for r in out:
        assert r.start == at
        at += len(r.ids) // 4
    found = sorted((r.doc_id or 0, library.decode(np.frombuffer(r.ids, "<u4")[:-1].tolist())) for r in out)
    assert found == texts and all(r.ids[-4:] == (9).to_bytes(4, "little") for r in out)
    write_tokens(spark, documents.limit(0), tokenizer_path, f"{scratch}/none")
    assert read_tokens(spark, f"{scratch}/none").count() == 0


def test_corpus_query_counts_and_checksums(spark, data_dir, tokenizer_path):
    folder = os.path.join(data_dir, "sf0.001")
    library, at = Tokenizer.from_file(tokenizer_path), 0
    found = {r.doc_id: r for r in queries.packed_token_files(spark, folder).collect()}
    for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).orderBy("doc_id").collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 0]
        row = found.pop(r.doc_id)
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert not found
