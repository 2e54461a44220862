"""Exact byte-pair encoding in linear time, and table-driven decoding.

A text is split into words by the tokenizer's own pattern. Within a word an
Aho-Corasick automaton over the vocabulary gives every token that starts at
each position. The encoder takes the longest one whose pair with the token
before it is compatible, and backs up where none is. Two tokens are compatible
when merging the bytes of both, by rank, leaves exactly these two; only one
token sequence of a word has compatible neighbours everywhere, and that is the
one the merge rules produce.

Encoded pieces of text are kept in a bounded per-process table, as most words repeat.
Decoding copies each token's bytes out of one buffer by an offset table.

Results: a null or empty text has no tokens and decodes to an empty text.
Every other row is encoded whole, whatever its length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Splits a text into words: contractions, letters, digits, other signs, each
# with at most one leading space, and white space.
WORD_PATTERN = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space that starts a word, and one that does not.
BEFORE_PIECE = re.compile(r" (?=\S)")
LOOSE_SPACE = re.compile(r" (?:\s|$)").search

# Pieces of text whose encoding one process keeps before it starts afresh.
KEPT_PIECES = 250_000
# Token pairs whose compatibility one process keeps.
KEPT_PAIRS = 1_000_000
# Tokens that are decoded in one step.
DECODE_STEP = 1 << 20

# Documents whose ids and texts a task holds before it passes them on.
ENCODED_AT_ONCE = 200


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class CompatiblePairs(dict):
    """Whether ranked merging keeps two neighbouring tokens apart, worked out on first use.

    Goes back in time from the finished tokens: at every moment one part of
    each lies at the border, and no earlier merge may have joined the two.
    """

    def __init__(self, pair_rank: dict, born: list[int], parts: list) -> None:
        super().__init__()
        self.pair_rank, self.born, self.parts = pair_rank, born, parts

    def __missing__(self, pair: tuple[int, int]) -> bool:
        (a, b), born = pair, self.born
        a_ends = b_ends = len(self.pair_rank)
        answer = None
        while answer is None:
            rank = self.pair_rank.get((a, b))
            if rank is not None and rank < a_ends and rank <= b_ends:
                answer = False
            elif born[a] < 0 and born[b] < 0:
                answer = True
            elif born[a] > born[b]:
                a_ends, a = born[a], self.parts[a][1]
            else:
                b_ends, b = born[b], self.parts[b][0]
        if len(self) >= KEPT_PAIRS:
            self.clear()
        self[pair] = answer
        return answer


class PieceTable(dict):
    """Packed ids of pieces of text, encoded on first use.

    Holds two generations: when the younger is full it becomes the older, and
    pieces that are met again move back, so frequent ones stay.
    """

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(self) >= KEPT_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class BytePairCodec:
    """Encoder and decoder of one byte-level BPE vocabulary."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        letters = _byte_letters()
        as_bytes = lambda text: bytes(letters[c] for c in text)
        self.tokens = {as_bytes(t): i for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
        size = 1 + max([*self.tokens.values(), *self.special.values()])

        # A merge's rank is also the moment at which its token comes into being.
        self.pair_rank: dict[tuple[int, int], int] = {}
        self.born = [-1] * size
        self.parts: list[tuple[int, int] | None] = [None] * size
        for rank, merge in enumerate(model["merges"]):
            left, right = (as_bytes(x) for x in (merge if isinstance(merge, list) else merge.split(" ")))
            pair, whole = (self.tokens[left], self.tokens[right]), self.tokens[left + right]
            self.pair_rank.setdefault(pair, rank)
            if self.parts[whole] is None:
                self.parts[whole], self.born[whole] = pair, rank

        # Tokens that no merge makes can't come out of encoding.
        made = {t: i for t, i in self.tokens.items() if len(t) == 1 or self.parts[i] is not None}
        self.automaton = ahocorasick.Automaton()
        for token, i in made.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter = [-1] * size  # the longest other token that a token starts with
        for token, i in made.items():
            self.shorter[i] = next((made[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in made), -1)

        spelled = [b""] * size
        for token, i in self.tokens.items():
            spelled[i] = token
        for text, i in self.special.items():
            spelled[i] = text.encode()
        self.buffer = np.frombuffer(b"".join(spelled), np.uint8)
        self.token_lengths = [len(t) for t in spelled]
        self.lengths = np.array(self.token_lengths, np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths

        self.longest = max(self.token_lengths)
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        self.find_words = regex.compile(WORD_PATTERN).findall
        self.find_special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.compatible = CompatiblePairs(self.pair_rank, self.born, self.parts)
        self.pieces = PieceTable(self._packed_after_space)

    def encode_word(self, word: bytes) -> list[int]:
        """The tokens of one word: longest matches, with backtracking where neighbours clash."""
        letters = word.decode("latin-1")
        longest = self.automaton.iter_long
        greedy = [token for _, token in longest(letters)]
        compatible = self.compatible
        if all(map(compatible.__getitem__, zip(greedy, greedy[1:], strict=False))):
            return greedy
        size = self.token_lengths
        path = [greedy[0]]
        at = size[greedy[0]]
        untried: dict[int, int] = {0: self.shorter[greedy[0]]}  # by position, the longest token not yet tried there
        dead = set()  # positions from which no way on was found
        while at < len(word):
            token = untried.get(at)
            if token is None:
                token = next(longest(letters[at : at + self.longest]))[1]
            while token >= 0:
                on = at + size[token]
                if on not in dead and (not path or compatible[path[-1], token]):
                    untried[at] = self.shorter[token]
                    path.append(token)
                    at = on
                    break
                token = self.shorter[token]
            else:
                untried.pop(at, None)
                dead.add(at)
                at -= size[path.pop()]
        return path

    def _packed(self, piece: str) -> bytes:
        """Ids of a piece of text that may hold several words."""
        packed = self.packed.__getitem__
        return b"".join([b"".join(map(packed, self.encode_word(word.encode()))) for word in self.find_words(piece)])

    def _packed_after_space(self, piece: str) -> bytes:
        """Ids of a space and the piece behind it, which is most often one word."""
        if piece.isalpha():
            return b"".join(map(self.packed.__getitem__, self.encode_word(b" " + piece.encode())))
        return self._packed(" " + piece)

    def _ids_of(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        A word never reaches across a space that a letter or sign follows, so the
        text falls into pieces there, and each distinct piece is encoded once.
        """
        first, *pieces = BEFORE_PIECE.split(text) if LOOSE_SPACE(text) else text.split(" ")
        return self._packed(first) + b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: str | None, special: bool = True) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers, one after the other.

        Unless ``special``, the names of special tokens are ordinary text.
        """
        if not text:
            return b""
        if not special:
            return self._ids_of(text)
        out, at = [], 0
        for m in self.find_special.finditer(text):
            out += [self._ids_of(text[at : m.start()]), self.special[m.group()].to_bytes(4, "little")]
            at = m.end()
        return b"".join([*out, self._ids_of(text[at:] if at else text)])

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids; bytes that are no UTF-8 become replacement characters."""
        out = []
        every = np.frombuffer(ids, "<u4")
        for k in range(0, len(every), DECODE_STEP):
            step = every[k : k + DECODE_STEP]
            lengths = self.lengths[step]
            ends = np.cumsum(lengths)
            where = np.repeat(self.offsets[step] - ends + lengths, lengths)
            where += np.arange(len(where))
            out.append(self.buffer[where].tobytes())
        return b"".join(out).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec_of(definition: str) -> BytePairCodec:
    """The codec of a tokenizer definition (JSON text), built once per process."""
    return BytePairCodec(json.loads(definition))


def read_definition(spark: SparkSession, path: str) -> str:
    """The tokenizer's JSON text, from a file of this machine or, given a URI, from any store Spark reads."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).head()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, documents: DataFrame, tokenizer_path: str, decode: bool = True) -> DataFrame:
    """Every document's id, packed token ids, token count and decoded text.

    Columns: doc_id, n_tokens, ids (binary, four bytes a token), decoded (null
    unless ``decode``). Other columns of ``documents`` are not read. Repeated rows give repeated results.
    """
    shared = spark.sparkContext.broadcast(read_definition(spark, tokenizer_path))  # one vocabulary: a few megabytes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ENCODED_AT_ONCE):
                rows = batch.slice(start, ENCODED_AT_ONCE)
                ids = [codec.encode(text) for text in rows.column("text").to_pylist()]
                decoded = [codec.decode(i) if decode else None for i in ids]
                columns = [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", "n_tokens", "ids", "decoded"])

    texts = documents.select("doc_id", "text")
    schema = StructType([texts.schema["doc_id"]]).add("n_tokens", "long").add("ids", "binary").add("decoded", "string")
    return texts.mapInArrow(run, schema)
