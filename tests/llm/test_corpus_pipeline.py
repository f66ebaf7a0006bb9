"""Stages of the corpus pipeline, on texts made up for the test."""

import hashlib

import corpus_pipeline


def test_copies_without_an_id_are_removed(spark):
    rows = [(None, "same words here"), (4, "same words here"), (None, "other"), (None, "other"), (5, "more")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, df, "")
    assert left.columns == df.columns
    assert sorted(map(tuple, left.collect()), key=str) == [(4, "same words here"), (5, "more"), (None, "other")]


def test_encoded_documents_have_a_digest_of_the_decoded_text(spark):
    texts = ["Plain words", "é 漢  ▁ \n", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in corpus_pipeline.encode_documents(spark, df, "").collect():
        text = texts[row["doc_id"]].replace("▁", " ")  # the model writes spaces that way
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["n_tokens"] == len(row["ids"])


def test_stages_keep_columns_of_any_name(spark):
    words = " ".join(f"word{n}" for n in range(40))
    df = spark.createDataFrame([(1, words), (2, words), (3, "another text")], "doc_id long, text string")
    names = ["_id", "_text", "_copy", "row", "text_hash", "copy_id", "copy_hash"]
    df = df.select("*", *(df["doc_id"].alias(n) for n in names))
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, df, "")
    assert left.columns == df.columns
    rows = left.collect()
    assert sorted(r["doc_id"] for r in rows) == [1, 3]
    assert all(r[n] == r["doc_id"] for r in rows for n in names)
