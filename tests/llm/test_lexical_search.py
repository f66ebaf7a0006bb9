"""Ranked search against a plain computation of every score."""

import math
import random
import re

from shelfcast.llm.lexical_search import search


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(documents, items, best):
    texts = [(doc_id, words(text)) for doc_id, text in documents]
    n_docs, n_all = sum(bool(w) for _, w in texts), sum(len(w) for _, w in texts)
    terms = {}
    for item, text in items:
        terms.setdefault(item, set()).update(words(text))
    holding = {t: sum(t in w for _, w in texts) for t in set().union(*terms.values())}
    rows = []
    for item, own in terms.items():
        scored = []
        for doc_id, found in texts:
            score = 0
            for term in own & set(found):
                tf, length = found.count(term), 10 + 90 * len(found) * n_docs // n_all
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * length))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, row in enumerate(sorted(scored)[:best], 1):
            rows.append((item, rank, row[3], -row[0]))
    return rows


def key(row):
    return (row[0] is None, row[0] or 0, row[1])


def test_ranks_equal_a_plain_search(spark):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(60)] + ["Été", "x1", "MUG", "mug", "teapot", "tea", "pot"]
    separators = [" ", ", ", "\n", "_", "\x7f", "[", "\x00", "''"]
    texts = [None, "", " ,", "tea", "TEA", "teapot tea-pot", "tea pot", "z" * 200_000]
    for _ in range(120):
        texts.append("".join(rng.choice(vocabulary) + rng.choice(separators) for _ in range(rng.randint(1, 80))))
    documents = [*enumerate(texts), (None, texts[20]), (7, texts[21]), *((1000 + i, texts[30]) for i in range(15))]
    items = [(n, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for n in range(12)]
    items += [(3, "tea Tea pot"), (None, "mug w1"), (None, "w2"), (50, None), (51, " - "), (52, "nowhere")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, score string")
    queries = spark.createDataFrame(items, "item_id long, text string").repartition(3)
    expected = sorted(plain_search(documents, items, 10), key=key)
    assert len(expected) > 100
    for block in (1 << 20, 100):  # one scan, and several
        found = search(docs.repartition(5), queries, item_bytes_per_scan=block)
        assert sorted(map(tuple, found.collect()), key=key) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a mug")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "mug")], "item_id string, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search(docs, items).collect()] == [("a", 1, 1)]
