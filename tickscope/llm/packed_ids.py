"""Token files in a word-aligned code, with one continuous stream of ids per file.

Every 64-bit word starts with a four-bit selector that tells how many values
share the other 60 bits and how wide each is. An escape word holds the upper four
bits of the next value, for values that need more than 60. Ids are packed in
blocks that begin with a word of their own, and the place of every block is kept,
so reading can start at any block and decodes many words in one step.

A file holds, one after the other: the packed ids of its documents, the packed
lengths of the blocks in words, of the documents in ids, and the documents' own
ids, then a fixed tail with the lengths of these parts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickscope.llm.bpe import read_definition
from tickscope.llm.components import qualified
from tickscope.llm.library_encoder import library_encoder
from tickscope.llm.token_counts import open_store

# Values that share a word, by selector. The first selector marks an escape.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([4, *(60 // COUNTS[1:])])
ESCAPE, SINGLE = 0, len(COUNTS) - 1
BLOCK_VALUES = 1024
# Blocks that are packed or read in one step, and ids after which a task starts a new file.
STEP_BLOCKS = 1024
FILE_IDS = 1 << 26
MAGIC = int.from_bytes(b"packids1", "little")


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned 64-bit values as code words, and the number of words of each block of values."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    blocks = -(-n // BLOCK_VALUES)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    flat = np.zeros(blocks * BLOCK_VALUES, np.uint64)
    flat[:n] = values
    # The first selector that is wide enough for each value.
    level = (1 + np.searchsorted(2.0 ** WIDTHS[1:-1], flat, "right")).astype(np.int8).reshape(blocks, BLOCK_VALUES)
    length = np.full(blocks, BLOCK_VALUES)
    length[-1] = n - (blocks - 1) * BLOCK_VALUES

    # The selector a word would have if it began at each value: the one that takes most values.
    choice = np.full(level.shape, SINGLE, np.int8)
    room = length[:, None] - np.arange(BLOCK_VALUES)
    for selector in range(SINGLE - 1, 0, -1):
        count, wide = int(COUNTS[selector]), level > selector
        if wide.all():
            break
        seen = np.zeros((blocks, BLOCK_VALUES + 1), np.int16)
        np.cumsum(wide, axis=1, out=seen[:, 1:])
        fits = (seen[:, count:] == seen[:, :-count]) & (room[:, : 1 - count or None] >= count)
        np.copyto(choice[:, : fits.shape[1]], selector, where=fits)

    # Walks through all blocks at once, one word of each at a time.
    starts = np.zeros(level.shape, bool)
    active, at = np.arange(blocks), np.zeros(blocks, np.int64)
    while len(active):
        starts[active, at] = True
        at = at + COUNTS[choice[active, at]]
        going = at < length[active]
        active, at = active[going], at[going]

    first = np.flatnonzero(starts)
    chosen = choice.reshape(-1)[first]
    escaped = flat[first] >> np.uint64(60)
    escaped[chosen != SINGLE] = 0
    size = 1 + (escaped > 0)
    place = np.cumsum(size) - 1
    words = np.zeros(int(size.sum()), np.uint64)
    for selector in np.unique(chosen):
        count, width, rows = int(COUNTS[selector]), int(WIDTHS[selector]), np.flatnonzero(chosen == selector)
        parts = flat[first[rows, None] + np.arange(count)] & np.uint64((1 << width) - 1)
        packed = np.bitwise_or.reduce(parts << (np.arange(count) * width).astype(np.uint64), axis=1)
        words[place[rows]] = packed | np.uint64(int(selector) << 60)
    rows = np.flatnonzero(escaped)
    words[place[rows] - 1] = escaped[rows]
    return words, np.bincount(first // BLOCK_VALUES, weights=size, minlength=blocks).astype(np.int64)


def unpack(words: np.ndarray) -> np.ndarray:
    """The values of whole code words, in order."""
    selectors = (words >> np.uint64(60)).astype(np.int8)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors[selectors != ESCAPE]):
        count, width, rows = int(COUNTS[selector]), int(WIDTHS[selector]), np.flatnonzero(selectors == selector)
        parts = words[rows, None] >> (np.arange(count) * width).astype(np.uint64)
        values[starts[rows, None] + np.arange(count)] = parts & np.uint64((1 << width) - 1)
    rows = np.flatnonzero(selectors == ESCAPE)
    values[starts[rows]] |= words[rows] << np.uint64(60)
    return values


class PackedFile:
    """Writes documents into one file, packing whole blocks as soon as enough ids are there."""

    def __init__(self, path: str) -> None:
        store, name = open_store(path)
        store.create_dir(name.rpartition("/")[0])
        self.path, self.file = path, store.open_output_stream(name)
        self.waiting, self.n_waiting, self.n_ids, self.n_words = [], 0, 0, 0
        self.blocks, self.lengths, self.documents = [], [], []

    def add(self, documents: list[int | None], sizes: np.ndarray, ids: np.ndarray) -> None:
        """Adds documents by their ids, with how many of the token ids belong to each."""
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        self.lengths.append(sizes)
        self.documents += documents
        if self.n_waiting >= STEP_BLOCKS * BLOCK_VALUES:
            self._flush(self.n_waiting // BLOCK_VALUES * BLOCK_VALUES)

    def _flush(self, n: int) -> None:
        ids = np.concatenate([np.zeros(0, np.uint32), *self.waiting])
        for at in range(0, n, STEP_BLOCKS * BLOCK_VALUES):
            words, blocks = pack(ids[at : min(at + STEP_BLOCKS * BLOCK_VALUES, n)])
            self.blocks.append(blocks)
            self.n_words += self._write(words)
        self.waiting, self.n_waiting = [ids[n:].copy()], len(ids) - n

    def _write(self, words: np.ndarray) -> int:
        self.file.write(words.astype("<u8").tobytes())
        return len(words)

    def close(self) -> tuple[str, int]:
        """Writes what is left and the file's index; returns its path and number of ids."""
        self._flush(self.n_waiting)
        unnamed = sum(d is None for d in self.documents)  # sorted, so these come first
        named = np.array(self.documents[unnamed:], np.int64).view(np.uint64)
        index = [*(np.concatenate([np.zeros(0, np.int64), *part]) for part in (self.blocks, self.lengths)), named]
        parts = [self._write(pack(part)[0]) for part in index]
        self._write(np.array([unnamed, self.n_words, *parts, MAGIC], np.uint64))
        self.file.close()
        return self.path, self.n_ids


def read_file(path: str) -> Iterator[tuple[list[int | None], list[int], list[bytes]]]:
    """Documents of a packed file in steps: their ids, the tokens before each in the file, and their token ids."""
    store, name = open_store(path)
    with store.open_input_file(name) as file:
        words = lambda start, n: np.frombuffer(file.read_at(8 * n, 8 * start), "<u8").astype(np.uint64)
        total = file.size() // 8
        unnamed, n_ids, n_blocks, n_lengths, n_documents, magic = (int(x) for x in words(total - 6, 6))
        if magic != MAGIC:
            raise ValueError(f"{path} is no file of packed token ids")
        blocks = np.concatenate([[0], np.cumsum(unpack(words(n_ids, n_blocks)).astype(np.int64))])
        ends = np.cumsum(unpack(words(n_ids + n_blocks, n_lengths)).astype(np.int64))
        documents = [None] * unnamed + unpack(words(n_ids + n_blocks + n_lengths, n_documents)).view(np.int64).tolist()
        done, begun, held = 0, 0, []  # documents finished, ids before what is held, ids not yet given out
        for block in range(0, max(len(blocks) - 1, 1), STEP_BLOCKS):
            first, last = blocks[block], blocks[min(block + STEP_BLOCKS, len(blocks) - 1)]
            held.append(unpack(words(first, last - first)).astype("<u4").tobytes())
            there = begun + sum(map(len, held)) // 4
            upto = int(np.searchsorted(ends, there, "right"))
            if upto == done:
                continue  # a document longer than a step
            data, cuts = b"".join(held), [begun, *ends[done:upto].tolist()]
            pieces = [data[4 * (a - begun) : 4 * (b - begun)] for a, b in zip(cuts, cuts[1:], strict=False)]
            yield documents[done:upto], cuts[:-1], pieces
            held, done, begun = [data[4 * (cuts[-1] - begun) :]], upto, cuts[-1]


def write_tokens(spark: SparkSession, documents: DataFrame, tokenizer_path: str, folder: str, end_id: int = 0) -> None:
    """Encode every document and write all ids, in ascending doc_id order, to files under the new folder ``folder``.

    ``documents`` needs doc_id (long) and text; other columns are not read. Each
    document's ids are followed by ``end_id``; a null or empty text has only that.
    Documents without an id come first, and documents of equal id follow in the
    order of their texts' hashes. A task that is repeated writes files of its own,
    and only finished ones are named in the folder's list of files.
    """
    definition = spark.sparkContext.broadcast(read_definition(spark, tokenizer_path))  # a few megabytes
    files = f"{qualified(spark, folder)}/files"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, file, written = library_encoder(definition.value), None, []
        for batch in batches:
            documents = [None if pd.isna(i) else int(i) for i in batch["doc_id"].astype(object)]
            for first, ids, sizes in encoder.encode(text if isinstance(text, str) else None for text in batch["text"]):
                file = file or PackedFile(f"{files}/{uuid.uuid4().hex}.ids")
                file.add(documents[first : first + len(sizes)], sizes + 1, np.insert(ids, np.cumsum(sizes), end_id))
                if file.n_ids >= FILE_IDS:
                    written.append(file.close())
                    file = None
        if file:
            written.append(file.close())
        yield pd.DataFrame(written, columns=["path", "n_ids"]).rename_axis("nth").reset_index()

    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    listed = ordered.mapInPandas(write, "nth long, path string, n_ids long")
    listed.select(F.spark_partition_id().alias("task"), "*").write.parquet(f"{folder}/list")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the packed files under ``folder``: doc_id, start, ids.

    ``start`` counts the ids of all documents before this one; ``ids`` holds the
    document's own as little-endian unsigned 32-bit integers, end id included.
    """
    files = spark.read.schema("task int, nth long, path string, n_ids long").parquet(f"{folder}/list")
    # One row per file of many megabytes: a running total over them is small work.
    before = F.sum("n_ids").over(Window.orderBy("task", "nth").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("path", F.coalesce(before, F.lit(0)).alias("base"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["base"], strict=True):
                for documents, starts, ids in read_file(path):
                    yield pd.DataFrame({"doc_id": pd.array(documents, "Int64"), "start": np.array(starts, np.int64) + base, "ids": ids})

    spread = files.repartition(max(files.count(), 1))
    return spread.mapInPandas(read, "doc_id long, start long, ids binary")
