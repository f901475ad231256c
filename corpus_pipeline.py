"""The corpus pipeline: raw documents in, clean encoded training text out.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is all that the
stage before it kept, and returns a DataFrame that is written before the next
stage reads it.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import byte_pairs, decontamination, line_dedup, minhash_dedup, toxicity
from ledgerspark.session import stored
from ledgerspark.sources.tables import read_table


def _apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` done on ``docs`` while its other columns have names that no operator uses."""
    own = [name if name in ("doc_id", "text", "n_chars") else f"column_{i}" for i, name in enumerate(docs.columns)]
    return work(docs.toDF(*own)).select(*own).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold."""
    model = toxicity.fit(docs.select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    return _apart(docs, lambda docs: toxicity.score_texts(docs, model).where(F.col("toxicity") < toxicity.THRESHOLD))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without any text go."""
    def clean(docs: DataFrame) -> DataFrame:
        cleaned = line_dedup.drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
        if "n_chars" in docs.columns:
            cleaned = cleaned.withColumn("n_chars", F.when(F.col("n_dropped") == 0, F.col("n_chars")).otherwise(F.length("text")))
        return cleaned
    return _apart(docs, clean)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest id."""
    groups = minhash_dedup.near_documents(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, as little-endian unsigned 32-bit integers, instead of their texts."""
    encoded = byte_pairs.encode_texts(docs, byte_pairs.vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.drop("text").withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written to shared storage before the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
