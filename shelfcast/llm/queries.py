"""Corpus jobs over the tables ``documents``, ``benchmark``, ``labels``.

Each function reads whole tables from a folder, runs one operator of this
subpackage and returns one row per document with counts and digests of what
the operator produced, which makes two runs easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    chat_formatting,
    decontamination,
    filter_audit,
    lexical_search,
    line_dedup,
    near_duplicates,
    quality_classifier,
    quality_rules,
    resharding,
    secret_scan,
    similarity_join,
    surrogates,
)
from shelfcast.llm import sentencepiece_codec as codec
from shelfcast.sources import storage


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def encoded_documents(
    spark: SparkSession, tables_dir: str, model_file: str | None = None
) -> DataFrame:
    """Token counts and digests of every document's ids and of their decoded text."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return encoding_digests(documents, model_file)


def encoding_digests(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode texts, decode the ids again and digest both."""
    vocabulary = codec.read_vocabulary(model_file or codec.default_model())
    ids = codec.encode(documents.select("doc_id", "text"), vocabulary, drop=("text",))
    return codec.decode(ids, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark windows, and whose."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    benchmark = read(spark, tables_dir, "benchmark")
    found = decontamination.find_benchmarks(documents, benchmark, drop=("text",))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(documents, drop=("text",))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(secrets):
        span = F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(span, ",")

    by_form = F.filter("secrets", lambda s: s["kind"] != secret_scan.ENTROPY)
    return found.select(
        "doc_id",
        count(secret_scan.ASSIGN).alias("n_assign"),
        count(secret_scan.ACCESS).alias("n_access"),
        count(secret_scan.HEX).alias("n_hex"),
        F.sha2(listed(by_form), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and the verdict of the rule cascade."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("text"), F.lit(""))
    judged = quality_rules.judge(documents)
    measured = judged.select(
        "doc_id", "rejected_by", quality_rules.measures(text).alias("measures")
    ).select("doc_id", "measures.*", "rejected_by")
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias(
            "base_failed"
        ),
        F.col("rejected_by").isNull().alias("kept"),
        "rejected_by",
    )


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles."""
    documents = read(spark, tables_dir, "documents")
    return near_duplicates.near_duplicate_groups(documents, percent=85)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 90% common three-word shingles."""
    documents = read(spark, tables_dir, "documents")
    return similarity_join.similar_groups(documents, percent=90)


def best_documents_of_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language, in every order of them."""
    location = storage.fresh_location(spark, "filter-audit")
    path = f"{tables_dir.rstrip('/')}/documents.parquet"
    audited = filter_audit.audit_filters(spark, path, read(spark, tables_dir, "labels"), location)
    return audited.select(
        "part", "filter_order", F.col("step").cast("int"), "kept", "removed", "redundant",
        "unique_fails", "good_lost", "toxic_lost", "shapley",
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier documents have."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_chunks(documents)


def resharded_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Where each document lies after moving the table to eight even shards."""
    source = f"{tables_dir.rstrip('/')}/documents.parquet"
    folder = storage.fresh_location(spark, "resharded-documents")
    moved = resharding.reshard(spark, source, folder, shards)
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return moved.select(
        "doc_id",
        (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_with_surrogates(
    spark: SparkSession, tables_dir: str, key: str = "set a secret key in production"
) -> DataFrame:
    """Every document with its personal data replaced, and how much that was."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    rewritten = surrogates.replace_personal_data(documents, key)
    return rewritten.select("doc_id", "text", F.size("entities").alias("n_entities"), "entities")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores; a fifth of the documents, by a checksum of the id, is never learnt from."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read(spark, tables_dir, "labels").where(~held_out)
    field = quality_classifier.train(documents, labels)
    return quality_classifier.score(documents, field, drop=("text",)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"),
    )


def token_ids(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded_sha256) of every document.

    The digest is that of the text that the ids decode to.
    """
    vocabulary = codec.read_vocabulary(model_file or codec.default_model())
    ids = codec.encode(documents.select("doc_id", "text"), vocabulary, drop=("text",))
    return codec.decode(ids, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )


def conversation_digests(conversations: DataFrame, model_file: str | None = None) -> DataFrame:
    """Pack conversations into prefix trees, read them back and digest each.

    ``turns_sha256`` covers roles and texts, ``loss_sha256`` the texts to learn.
    """
    vocabulary = codec.read_vocabulary(model_file or codec.default_model())
    packed = storage.store(
        conversations.sparkSession,
        chat_formatting.pack_conversations(conversations, vocabulary),
        storage.fresh_location(conversations.sparkSession, "packed-conversations"),
    )
    turns = chat_formatting.read_back(packed, vocabulary)
    written = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.transform(F.filter("turns", lambda t: t["learnt"]), lambda t: t["text"])
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(written, ""), 256).alias("turns_sha256"),
        F.length(F.array_join(learnt, "")).cast("long").alias("loss_chars"),
        F.sha2(F.array_join(learnt, ""), 256).alias("loss_sha256"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["formatted_chars"]).alias(
            "formatted_chars"
        ),
    )
