"""Token counts of the documents in flat token files.

A flat file holds nothing but token ids, each document followed by the
end-of-document id; there is no index. Files are cut into blocks that tasks read
on their own. Each block finds its separators in one vectorised search and
reports the documents that end in it. Tokens that a document has in earlier
blocks come from a prefix scan over the blocks' summaries: first within runs of
blocks, then over the runs, so that one huge file doesn't end up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickscope.llm.components import Workspace

# Tokens of a block, and blocks of a run.
BLOCK_TOKENS = 1 << 20
RUN_BLOCKS = 1024


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if "://" not in path:
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def count_tokens(files: DataFrame, separator: int, folder: str, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Tokens of every document: path, position (from 0 in its file), first_token, n_tokens.

    ``files`` holds path and length in bytes. Ids are little-endian and unsigned,
    of two or four bytes. Separators aren't counted. Tokens behind a file's last
    separator make up one more document; a file without tokens has none.
    ``folder`` is a new folder that all executors reach.
    """
    work = Workspace(folder)
    size = block_tokens * token_bytes
    cuts = F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size)))
    blocks = files.where(F.col("length") >= token_bytes).select("path", "length", cuts.alias("block"))
    blocks = blocks.repartition("path", "block")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, length, block in zip(batch["path"], batch["length"], batch["block"], strict=True):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    raw = file.read_at(min(size, length - block * size) // token_bytes * token_bytes, block * size)
                tokens = np.frombuffer(raw, f"<u{token_bytes}")
                ends = np.flatnonzero(tokens == separator)
                # The last row stands for the tokens behind the last separator.
                starts = np.concatenate([[0], ends + 1])
                yield pd.DataFrame({"path": path, "block": block, "nth": np.arange(len(starts)), "start": starts + block * block_tokens, "n": np.append(ends, len(tokens)) - starts, "tail": np.arange(len(starts)) == len(ends)})

    found = work.keep(blocks.mapInPandas(scan, "path string, block long, nth long, start long, n long, tail boolean"), "found")

    # A block's summary: its separators, and the tokens behind the last one.
    summary = found.where("tail").select("path", "block", F.col("nth").alias("ends"), F.col("n").alias("open"), F.floor(F.col("block") / RUN_BLOCKS).alias("run"))

    def carried(rows: DataFrame, window, ends: str, opened: str) -> DataFrame:
        """Adds what comes before each row: separators, and tokens since the last of them."""
        before = window.rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumns({"ends_before": F.coalesce(F.sum(ends).over(before), F.lit(0)), "all_open": F.coalesce(F.sum(opened).over(before), F.lit(0))})
        # Open tokens up to, but without, the last row with a separator no longer count.
        closed = F.max(F.when(F.col(ends) > 0, F.col("all_open"))).over(before)
        return rows.withColumn("open_before", F.col("all_open") - F.coalesce(closed, F.lit(0))).drop("all_open")

    in_run = carried(summary, Window.partitionBy("path", "run").orderBy("block"), "ends", "open")
    last = F.max_by(F.struct((F.col("ends_before") + F.col("ends")).alias("ends"), (F.when(F.col("ends") > 0, 0).otherwise(F.col("open_before")) + F.col("open")).alias("open")), "block")
    runs = in_run.groupBy("path", "run").agg(last.alias("last")).select("path", "run", F.col("last.ends").alias("run_ends"), F.col("last.open").alias("run_open"))
    runs = carried(runs, Window.partitionBy("path").orderBy("run"), "run_ends", "run_open")
    runs = runs.select("path", "run", F.col("ends_before").alias("run_ends_before"), F.col("open_before").alias("run_open_before"))
    stitched = in_run.join(runs, ["path", "run"]).select(
        "path",
        "block",
        (F.col("ends_before") + F.col("run_ends_before")).alias("ends_before"),
        (F.col("open_before") + F.when(F.col("ends_before") == 0, F.col("run_open_before")).otherwise(0)).alias("open_before"),
    )
    carry = F.when(F.col("nth") == 0, F.col("open_before")).otherwise(0)
    ends = files.select("path", F.floor((F.col("length") - 1) / size).alias("final"))
    documents = found.join(work.keep(stitched, "stitched"), ["path", "block"]).join(ends, "path")
    # Tokens behind a block's last separator go on in the next block, except at the file's end.
    whole = ~F.col("tail") | ((F.col("block") == F.col("final")) & (F.col("n") + carry > 0))
    return documents.where(whole).select(
        "path", (F.col("ends_before") + F.col("nth")).alias("position"), (F.col("start") - carry).alias("first_token"), (F.col("n") + carry).alias("n_tokens")
    )
