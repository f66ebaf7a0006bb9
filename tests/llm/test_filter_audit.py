"""The filter audit against running every order, on texts made up for the test."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from shelfcast.llm.filter_audit import audit_filters


def failures(documents):
    """The failed filters of every row, by a plain reading of their definition."""
    found = []
    for doc_id, text, _ in documents:
        text = text or ""
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        failed = set()
        if len(words) < 200:
            failed.add("A")
        if 100 * len(set(words)) < 50 * len(words):
            failed.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text):
            failed.add("C")
        if re.search("[#$%&*|]", text):
            failed.add("D")
        if doc_id is not None and any(
            other is not None and other < doc_id and (t or "") == text for other, t, _ in documents
        ):
            failed.add("E")
        found.append(failed)
    return found


def plain_audit(documents, labels):
    failed = failures(documents)
    good_ids = {d for d, quality, _ in labels if quality == 1} - {None}
    toxic_ids = {d for d, _, toxic in labels if toxic == 1} - {None}
    rows, removals = {}, {}
    for part in {lang or "" for _, _, lang in documents}:
        own = [(d[0], f) for d, f in zip(documents, failed) if (d[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [(i, f) for i, f in left if letter in f]
                failing = sum(letter in f for _, f in own)
                left = [(i, f) for i, f in left if letter not in f]
                alone = sum(f == {letter} for _, f in own)
                good = sum(i in good_ids for i, _ in removed)
                toxic = sum(i in toxic_ids for i, _ in removed)
                rows[part, order, step] = [len(left), len(removed), failing - len(removed), alone, good, toxic]
                removals[part, letter] = removals.get((part, letter), 0) + len(removed)
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def made_up_documents():
    rng = random.Random(3)
    texts = [None, "", "Short ONE", "costs 5$", " ".join(["again"] * 300)]
    for n in range(25):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice((150, 210, 260)))]
        texts.append(" ".join(words) + rng.choice(("", " #", " ABCDEFGHIJ" * 5)))
    ids = rng.sample(range(-50, 1000), 160)
    documents = [(i, rng.choice(texts), rng.choice(("en", "de", None, ""))) for i in ids]
    return [*documents, documents[0], (None, texts[7], "en"), (None, texts[7], "en")]


def results(df):
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return {(r["part"], r["filter_order"], r["step"]): tuple(r[n] for n in names) for r in df.collect()}


def test_audit_equals_running_every_order(spark, tmp_path):
    documents = made_up_documents()
    labels = [(d[0], n % 3 % 2, n % 5 // 4) for n, d in enumerate(documents[:90])] + [(None, 1, 1)]
    labels = [(d, q or None, t) for d, q, t in labels]
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    table, location = str(tmp_path / "documents"), str(tmp_path / "audit")
    schema = "doc_id long, text string, lang string, failed string"
    half = len(documents) // 2
    for part in (documents[half:], documents[:half]):
        rows = spark.createDataFrame([(*d, "x") for d in part], schema)
        # Larger ids first, so that later files retract what earlier ones counted.
        rows.orderBy(F.desc("doc_id")).coalesce(1).write.mode("append").parquet(table)
        found = results(audit_filters(spark, table, marks, location, max_files=1, shelves=7))
    assert found == plain_audit(documents, labels)
    assert len(found) == 3 * 600


def test_empty_table_has_no_parts(spark, tmp_path):
    table = str(tmp_path / "documents")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(table)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark, table, marks, str(tmp_path / "audit")).count() == 0
