"""Which tokens of one tokenizer cover the same bytes as which tokens of another.

Tokens and the bytes they cover make a sparse incidence matrix, held in compressed
rows. Multiplying one tokenizer's matrix with the other's transpose, row by row,
leaves an entry for every two tokens that overlap. Byte offsets where both have a
token end cut a text into groups; the product of the token-group matrices links
all tokens of a group. Many documents are laid end to end and multiplied at once.

How often an id pair is linked across the corpus is counted by chunk: a chunk of
documents numbers its distinct pairs, documents refer to these numbers, and only
the chunk's list of pairs meets the corpus-wide counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickscope.llm.bpe import read_definition
from tickscope.llm.components import Workspace
from tickscope.llm.library_encoder import library_encoder, ranges, sentencepiece_encoder

# Characters of the documents that are multiplied at once and share a list of pairs.
CHUNK_CHARACTERS = 1_500_000

ALIGNED_COLUMNS = (
    "chunk string, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string, "
    "links binary, pairs_a array<int>, pairs_b array<int>, pairs_documents array<int>"
)


class Rows(NamedTuple):
    """A sparse matrix of ones: row i has its entries in columns[starts[i]:starts[i + 1]]."""

    starts: np.ndarray
    columns: np.ndarray


def product_sizes(a: Rows, b: Rows) -> np.ndarray:
    """Entries that each row of the product ``a`` times ``b`` is summed from."""
    sizes = np.concatenate([[0], np.cumsum(np.diff(b.starts)[a.columns])])
    return np.diff(sizes[a.starts])


def row_product(a: Rows, b: Rows, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The product of ``a`` and ``b``, which has ``width`` columns: row, column and value of every entry.

    Each row of ``a`` names the rows of ``b`` that are summed up to its result.
    """
    lengths = np.diff(b.starts)[a.columns]
    columns = b.columns[ranges(b.starts[a.columns], lengths)]
    places = np.repeat(np.arange(len(a.starts) - 1), product_sizes(a, b)) * width + columns
    if np.any(places[1:] < places[:-1]):
        places.sort()
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1])[: len(places)])
    return places[first] // width, places[first] % width, np.diff(np.append(first, len(places)))


def token_bytes_matrix(lengths: np.ndarray) -> Rows:
    """Tokens, one after the other, against the bytes they cover."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return Rows(starts, np.arange(starts[-1]))


def transposed(matrix: Rows, width: int) -> Rows:
    """The matrix with rows and columns exchanged, for one with ``width`` columns."""
    rows = np.repeat(np.arange(len(matrix.starts) - 1), np.diff(matrix.starts))
    if np.any(matrix.columns[1:] < matrix.columns[:-1]):
        rows = rows[np.argsort(matrix.columns, kind="stable")]
    return Rows(np.concatenate([[0], np.cumsum(np.bincount(matrix.columns, minlength=width))]), rows)


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below 2^35 in seven bits a byte, lowest first, and the bytes each takes."""
    sizes = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    ends = np.cumsum(sizes)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(int(sizes.max(initial=0))):
        rows = np.flatnonzero(sizes > k) if k else slice(None)
        more = (sizes[rows] > k + 1).astype(np.int64) << 7
        out[(ends - sizes)[rows] + k] = values[rows] >> 7 * k & 127 | more
    return out, sizes


def from_varints(data: bytes) -> np.ndarray:
    """The numbers that :func:`to_varints` wrote."""
    raw = np.frombuffer(data, np.uint8).astype(np.int64)
    ends = np.flatnonzero(raw < 128)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    values = raw[starts] & 127
    for k in range(1, int((ends - starts).max(initial=0)) + 1):
        rows = np.flatnonzero(ends - starts >= k)
        values[rows] |= (raw[starts[rows] + k] & 127) << 7 * k
    return values


class TokenBytes:
    """The bytes of every token of a vocabulary, for joining many tokens in one step."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.lengths = np.array([len(t) for t in tokens])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.buffer = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.buffer[ranges(self.offsets[ids], self.lengths[ids])]


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A), with a space before the text, and a sentencepiece model (B)."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.encoders = library_encoder(definition, special=False), sentencepiece_encoder(model)
        self.bytes = tuple(TokenBytes(encoder.token_bytes) for encoder in self.encoders)
        # Every id as text with each sign that can follow it in a list of groups.
        signs = [[f"{i}{sign}" for i in range(len(b.lengths))] for b, s in zip(self.bytes, (",|", ",;"), strict=True) for sign in s]
        self.signed = np.array([text for texts in signs for text in texts], object)
        self.signed_from = np.cumsum([0, *map(len, signs)])[:-1].reshape(2, 2)

    def _tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and B, all documents' ids and the number of ids of each; none where the bytes aren't those of the text."""
        raw = [b" " + t.encode() if t else b"" for t in texts]
        there = np.array([len(r) for r in raw])
        sides, right = [], there > 0
        for encoder, table, texts_ in zip(self.encoders, self.bytes, ([" " + t if t else "" for t in texts], texts), strict=True):
            ids, sizes = encoder.encode_step(texts_)
            sums = np.concatenate([[0], np.cumsum(table.lengths[ids])])
            ends = np.cumsum(sizes)
            right &= sums[ends] - sums[ends - sizes] == there
            sides.append((ids, sizes))
        for side, table in zip(range(2), self.bytes, strict=True):
            keep = np.repeat(right, sides[side][1])
            joined, expected = table.join(sides[side][0][keep]), np.frombuffer(b"".join(r for r, ok in zip(raw, right, strict=True) if ok), np.uint8)
            wrong = np.flatnonzero(joined != expected)
            if len(wrong):
                ends = np.cumsum(there[right])
                bad = np.flatnonzero(right)[np.unique(np.searchsorted(ends, wrong, "right"))]
                right[bad] = False
        return [(ids[np.repeat(right, sizes)].astype(np.int64), np.where(right, sizes, 0)) for ids, sizes in sides]

    def align(self, texts: list[str | None]) -> pd.DataFrame:
        """One row per text, in the columns of :func:`align_documents` but for chunk and doc_id."""
        (a, sizes_a), (b, sizes_b) = self._tokens([t or "" for t in texts])
        n_texts, lengths_a, lengths_b = len(texts), self.bytes[0].lengths[a], self.bytes[1].lengths[b]
        ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
        text_a = np.repeat(np.arange(n_texts), sizes_a)

        # Links between tokens that overlap: tokens by bytes, times bytes by tokens.
        bytes_a, bytes_b = token_bytes_matrix(lengths_a), token_bytes_matrix(lengths_b)
        i, j, _ = row_product(bytes_a, transposed(bytes_b, len(bytes_b.columns)), max(len(b), 1))

        # Links within groups: tokens by groups, times groups by tokens.
        borders = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(borders, ends_a), np.searchsorted(borders, ends_b)
        by_group = Rows(np.arange(len(a) + 1), group_a), transposed(Rows(np.arange(len(b) + 1), group_b), len(borders))
        in_group = product_sizes(*by_group)

        out = pd.DataFrame({"n_a": sizes_a, "n_b": sizes_b})
        out["n_groups"] = np.bincount(text_a[np.append(group_a[1:] != group_a[:-1], True)[: len(a)]], minlength=n_texts)
        out["n_links"] = np.bincount(text_a[i], minlength=n_texts)
        out["n_group_links"] = np.bincount(text_a, weights=in_group, minlength=n_texts).astype(np.int64)
        out["groups"] = self._group_texts(a, b, group_a, group_b, sizes_a + sizes_b)

        pairs, slots = np.unique(a[i] << 32 | b[j], return_inverse=True)
        held, times = np.unique(text_a[i] * max(len(pairs), 1) + slots, return_counts=True)
        text, slot = held // max(len(pairs), 1), held % max(len(pairs), 1)
        step = np.where(np.append(True, text[1:] != text[:-1])[: len(text)], slot, np.diff(slot, prepend=0))
        data, taken = to_varints(np.stack([step, times], axis=1).reshape(-1))
        ends = np.concatenate([[0], np.cumsum(np.bincount(text, weights=taken.reshape(-1, 2).sum(axis=1), minlength=n_texts))]).astype(np.int64)
        whole = data.tobytes()
        out["links"] = [whole[s:e] for s, e in zip(ends, ends[1:], strict=False)]

        # The chunk's list of pairs stands in its first row.
        lists = {"pairs_a": pairs >> 32, "pairs_b": pairs & 0xFFFFFFFF, "pairs_documents": np.bincount(slot, minlength=len(pairs))}
        for name, values in lists.items():
            out[name] = pd.Series([values.astype(np.int32), *[None] * (n_texts - 1)], dtype=object)
        return out

    def _group_texts(self, a, b, group_a, group_b, sizes) -> list[str]:
        """Each text's groups: ids of A, a bar, ids of B; groups apart by semicolons."""
        last_a = np.append(group_a[1:] != group_a[:-1], True)[: len(a)]
        last_b = np.append(group_b[1:] != group_b[:-1], True)[: len(b)]
        n_groups = int(group_a[-1]) + 1 if len(a) else 0
        before_b = np.concatenate([[0], np.cumsum(np.bincount(group_b, minlength=n_groups))])
        through_a = np.cumsum(np.bincount(group_a, minlength=n_groups))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[group_a]] = a + self.signed_from[0][last_a.astype(int)]
        order[np.arange(len(b)) + through_a[group_b]] = b + self.signed_from[1][last_b.astype(int)]
        parts, ends = self.signed[order].tolist(), np.cumsum(sizes).tolist()
        return ["".join(parts[s:e])[:-1] for s, e in zip([0, *ends], ends, strict=False)]


@lru_cache(maxsize=1)
def aligner_of(definition: str, model: bytes) -> Aligner:
    """The aligner of two tokenizers, built once per process."""
    return Aligner(definition, model)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file's content, from this machine or, given a URI, from any store Spark reads."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).head().content)
    with open(path, "rb") as file:
        return file.read()


def align_documents(spark: SparkSession, documents: DataFrame, byte_level_path: str, sentencepiece_path: str) -> DataFrame:
    """How the tokens of every text in two tokenizers correspond.

    Tokenizer A is byte-level and reads the text behind a space; B is a
    sentencepiece model, which adds that space. Names of special tokens are
    ordinary text. Columns:

    * doc_id; n_a, n_b, n_groups: tokens of A and B, and groups between common ends
    * n_links, n_group_links: pairs of tokens that overlap, and that share a group
    * groups: the groups' ids in order, ``a1,a2|b1;a3|b2,b3``
    * chunk, links, pairs_*: the links by id pair, for :func:`count_links`

    Texts that are null or empty, or that a tokenizer can't reproduce byte for
    byte, have no tokens. Other columns of ``documents`` are not read; repeated
    rows give repeated results.
    """
    shared = spark.sparkContext.broadcast((read_definition(spark, byte_level_path), read_bytes(spark, sentencepiece_path)))  # a few megabytes

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            ends = (size + batch["text"].str.len().fillna(0).cumsum()) // CHUNK_CHARACTERS
            for full, part in batch.groupby(ends, sort=True):
                if full > 0 and held:
                    yield pd.concat(held, ignore_index=True)
                    held = []
                held.append(part)
            size = int(sum(p["text"].str.len().sum() for p in held))
        if held:
            yield pd.concat(held, ignore_index=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = aligner_of(*shared.value)
        for chunk in chunks(batches):
            rows = aligner.align(chunk["text"].tolist())
            rows.insert(0, "doc_id", chunk["doc_id"].astype("Int64"))
            rows.insert(0, "chunk", uuid.uuid4().hex)
            yield rows

    return documents.select("doc_id", "text").mapInPandas(run, ALIGNED_COLUMNS)


def count_links(aligned: DataFrame, folder: str) -> DataFrame:
    """Adds to each row of :func:`align_documents` what the whole corpus says about its links.

    An id pair's count is the number of documents that hold it linked. ``n_best``
    is the number of a document's links whose count is the highest of all pairs
    with the same id of A, ties included; ``count_sum`` adds up the counts of its
    links. The columns chunk, links and pairs_* are left out. ``folder`` is a new
    folder that all executors reach.
    """
    aligned = Workspace(folder).keep(aligned, "aligned")
    lists = F.arrays_zip("pairs_a", "pairs_b", "pairs_documents")
    listed = aligned.where("pairs_a IS NOT NULL").select("chunk", F.posexplode(lists).alias("slot", "p"))
    listed = listed.select("chunk", "slot", F.col("p.pairs_a").alias("a"), F.col("p.pairs_b").alias("b"), F.col("p.pairs_documents").alias("documents"))
    counts = listed.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    # At most as many rows for an id as the other vocabulary has tokens.
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    answers = listed.join(counts, ["a", "b"]).select(F.col("chunk").alias("asked_by"), "slot", "count", "best")

    rows = aligned.drop("pairs_a", "pairs_b", "pairs_documents")
    kept = [f for f in rows.schema.fields if f.name not in ("chunk", "links")]
    schema = StructType([*kept, StructField("n_best", LongType()), StructField("count_sum", LongType())])

    def look_up(documents: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        count, best = np.zeros((2, int(answers["slot"].max()) + 1 if len(answers) else 1), np.int64)
        count[answers["slot"]], best[answers["slot"]] = answers["count"], answers["best"]
        step, times = from_varints(b"".join(documents["links"])).reshape(-1, 2).T
        # A number ends with each byte below 128, so these tell how many a document has.
        sizes = np.array([np.count_nonzero(np.frombuffer(d, np.uint8) < 128) // 2 for d in documents["links"]])
        ends = np.cumsum(sizes)
        run = np.concatenate([[0], np.cumsum(step)])
        slots = run[1:] - np.repeat(run[ends - sizes], sizes)
        out = documents[[f.name for f in kept]].copy()
        for name, values in (("n_best", best), ("count_sum", count)):
            sums = np.concatenate([[0], np.cumsum(values[slots] * times)])
            out[name] = sums[ends] - sums[ends - sizes]
        return out

    return rows.groupBy("chunk").cogroup(answers.groupBy("asked_by")).applyInPandas(look_up, schema)
