"""The operators applied to a folder of corpus tables, with production settings.

Every function takes (spark, tables folder) and returns one row per document,
page, vector or query, keyed by its id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickscope.config import table_path, work_dir
from tickscope.llm.alignment import align_documents, count_links
from tickscope.llm.bpe import encode_documents
from tickscope.llm.divergence import source_divergence
from tickscope.llm.embedding_dedup import near_duplicate_vectors
from tickscope.llm.labelled import id_remainder
from tickscope.llm.language import fit_language, language_of
from tickscope.llm.main_text import main_text
from tickscope.llm.mixing import mix_sources
from tickscope.llm.packed_ids import read_tokens, write_tokens
from tickscope.llm.quality import fit_quality, quality_score
from tickscope.llm.simhash import near_duplicate_groups
from tickscope.llm.top_k import top_k, whole_numbers
from tickscope.llm.toxicity import fit_toxicity, toxicity_score

# Scores from which a document counts as toxic, and as good.
TOXIC_FROM = 0.7
GOOD_FROM = 0.3
# No source is repeated more often than this when sources are mixed.
MOST_PASSES = 2.0


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of a document in the flattest mixture that repeats no source too often."""
    mixed = mix_sources(_table(spark, folder, "documents"), work_dir(spark, "mixing"), max_passes=MOST_PASSES)
    return mixed.select("doc_id", "source", "mix_tokens", "mix_pass", "mix_place")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    rows = encode_documents(spark, _table(spark, folder, "documents"), tokenizer_file())
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, folder, "documents"), work_dir(spark, "simhash"), shingle_words=3, max_distance=2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    documents, held_out = _table(spark, folder, "documents"), id_remainder("doc_id", 3) == 1
    model = fit_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    documents, held_out = _table(spark, folder, "documents"), id_remainder("doc_id", 5) == 0
    model = fit_quality(documents, _table(spark, folder, "labels").where(~held_out), work_dir(spark, "quality"))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that name theirs."""
    documents, held_out = _table(spark, folder, "documents"), id_remainder("doc_id", 3) == 1
    found = language_of(F.col("text"), fit_language(documents.where(~held_out)))
    rows = documents.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, in whole numbers."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", whole_numbers(F.col("embedding"), 256).alias("vector"))
    return top_k(vectors.where("vector IS NOT NULL"), F.col("vec_id") % 50 == 0, work_dir(spark, "top-k"), k=5)


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of every vector."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), work_dir(spark, "vectors"), threshold=0.93)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = _table(spark, folder, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in the packed token files made of the corpus."""
    files = work_dir(spark, "packed-ids")
    write_tokens(spark, _table(spark, folder, "documents"), tokenizer_file(), files, end_id=0)
    n_tokens = (F.length("ids") / 4).cast("long")
    return read_tokens(spark, files).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokenization of every document correspond."""
    aligned = align_documents(spark, _table(spark, folder, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    counted = count_links(aligned.withColumn("groups_sha256", digest).drop("groups"), work_dir(spark, "alignment"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links")


def source_vocabulary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their use of terms, and what is typical of each."""
    return source_divergence(_table(spark, folder, "documents"), work_dir(spark, "divergence"), min_documents=3, top=200)
