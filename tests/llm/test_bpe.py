import random

import numpy as np
from tokenizers import Tokenizer

from tickscope.llm.bpe import codec_of, encode_documents, read_definition

# Made-up parts that texts are put together from.
PARTS = [" ", "  ", "\n", "\t", "\x85", "\xa0", "'s", "'LL", "the", " The", "aaaa", "é", "ñandú", "漢字", "😀", "é", "1", "12345", "...", "<|endoftext|>", "x" * 50, " " * 70]


def test_ids_and_texts_equal_the_tokenizers_library(tokenizer_path):
    codec, library = codec_of(read_definition(None, tokenizer_path)), Tokenizer.from_file(tokenizer_path)
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 12)))
        expected = library.encode(text, add_special_tokens=False).ids
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == expected
        assert codec.decode(packed) == library.decode(expected, skip_special_tokens=False)


def test_long_word_and_unknown_bytes(tokenizer_path):
    codec, library = codec_of(read_definition(None, tokenizer_path)), Tokenizer.from_file(tokenizer_path)
    text = "ab" * 4000 + "é" * 3000
    assert np.frombuffer(codec.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert codec.decode(codec.encode("é")[:4]) == library.decode(library.encode("é").ids[:1], skip_special_tokens=False)


def test_documents_with_nulls_repeats_and_clashing_columns(spark, tokenizer_path):
    rows = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "a b", 5), (3, "a b", 5), (None, "c", 5)], "doc_id long, text string, n_tokens int")
    out = encode_documents(spark, rows, tokenizer_path).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.decoded) for r in out) == [(0, 1, "c"), (1, 0, ""), (2, 0, ""), (3, 2, "a b"), (3, 2, "a b")]
    assert encode_documents(spark, rows.limit(0), tokenizer_path).count() == 0
