"""A training corpus in five steps: filter, deduplicate, mix and tokenize documents.

Each step reads what the one before it kept and writes Parquet under the shared
folder, so a run that loses executors repeats at most one step's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.config import table_path, work_dir
from tickscope.llm.bpe import encode_documents
from tickscope.llm.mixing import mix_sources
from tickscope.llm.quality import fit_quality, quality_score
from tickscope.llm.queries import GOOD_FROM, MOST_PASSES, TOXIC_FROM, tokenizer_file
from tickscope.llm.simhash import without_near_duplicates
from tickscope.llm.toxicity import fit_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon, learned from the labels, does not reject."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity_score(F.col("text"), model) < TOXIC_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels, does not reject."""
    model = fit_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")), work_dir(spark, "quality"))
    return docs.where(quality_score(F.col("text"), model) >= GOOD_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return without_near_duplicates(docs, work_dir(spark, "simhash"), shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to the repetition limit, in training order."""
    mixed = mix_sources(docs, work_dir(spark, "mixing"), max_passes=MOST_PASSES)
    return mixed.orderBy("mix_pass", "mix_place", F.xxhash64("doc_id", "mix_pass")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's packed token ids and the text they decode to: doc_id, n_tokens, ids, decoded."""
    return encode_documents(spark, docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokenized corpus made of the folder's documents."""
    rows = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, rows, sf_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
