"""The operators of this package applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and reads whole tables.  Vocabulary
files are looked up in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (
    byte_pairs, decontamination, minhash_dedup, ranked_search, sentence_pieces, token_counts, toxicity, vector_dedup, wrappers)
from ledgerspark.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark."""
    return decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return wrappers.extract_main_text(read_table(spark, data_dir, "pages"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model fitted on the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_texts(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "abusive_patterns")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return byte_pairs.round_trip_digests(read_table(spark, data_dir, "documents"), byte_pairs.vocabulary_file("byte_bpe_multi_50k.tiktoken"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), byte_pairs.vocabulary_file("byte_bpe_50k.json"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return vector_dedup.near_vectors(read_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return minhash_dedup.near_documents(read_table(spark, data_dir, "documents"), percent=85)


def document_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests."""
    return sentence_pieces.round_trip_digests(read_table(spark, data_dir, "documents"), byte_pairs.vocabulary_file("piece_bpe_32k.model"))


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
