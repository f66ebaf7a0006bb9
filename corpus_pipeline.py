"""From raw documents to token ids: five stages, each written before the next.

``STAGES`` lists them in order as (name, function). A function takes the
session, the documents so far and the folder of the other tables. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import decontamination, line_dedup, near_duplicates, quality_rules
from shelfcast.llm import queries
from shelfcast.sources import storage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.accepted(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of earlier documents; a text that was one goes entirely."""
    rewritten = line_dedup.remove_repeated_chunks(docs)
    something_left = (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    length = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (
        rewritten.where(something_left)
        .withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
        .select(docs.columns)
    )


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group, once."""
    text_hash = F.xxhash64("text").alias("text_hash")
    hashed = docs.select("doc_id", "text", text_hash)
    groups = near_duplicates.near_duplicate_groups(hashed, keep=("text_hash",))
    copies = groups.where(~F.col("kept")).select(
        F.col("doc_id").alias("copy_id"), F.col("text_hash").alias("copy_hash")
    )
    # The row travels as one struct, so that its columns may have any name.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_hash)
    # Rows without an id are found by their text.
    same = F.col("doc_id").eqNullSafe(F.col("copy_id")) & (F.col("text_hash") == F.col("copy_hash"))
    left = rows.join(copies.distinct(), same, "left_anti")
    return left.dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no window of words with a benchmark item."""
    return decontamination.clean_documents(docs, queries.read(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, and a digest of the text they decode to."""
    return queries.token_ids(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = storage.fresh_location(spark, "corpus-pipeline", name)
        docs = storage.store(spark, stage(spark, docs, sf_dir), folder)
    return docs
